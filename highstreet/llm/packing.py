"""Bin packing of documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so planning only needs a histogram of piece lengths,
which has at most `capacity` entries regardless of corpus size. The plan is a list of packing
patterns, each reused for many sequences. Spark then ranks the pieces of each length and maps each
rank to a sequence and offset.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from highstreet.llm.buffers import (
    to_binary_array,
    lengths_to_offsets,
    find_segment_indices,
    concat_ranges,
    split_texts_by_bytes,
)
from highstreet.llm.columns import temp_column_name, with_struct_fields
from highstreet.llm.tokenizing import make_document_encoder
from highstreet.llm.workers import SUB_BATCH_BYTES, Batches, make_arrow_udf, map_batches
from highstreet.workspace import materialize

_ID_BYTES = 4
# Rank pieces within blocks of 2**_STRETCH_BITS materialized rows so no length becomes a hot key.
_STRETCH_BITS = 20


class PackingPattern(NamedTuple):
    """A sequence layout: `pieces` maps length to count, and `sequences` is the number of uses."""

    pieces: Counter[int]
    sequences: int


def tokenize_and_split_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it only if it exceeds `capacity`.

    Returns one row per piece: `doc_id`, `start` within the document, `length`, `doc_tokens`, and
    `ids` as little-endian uint32 binary data. Null or empty text produces only the end token.
    Null IDs and duplicate rows are processed normally, and other columns are ignored.
    """
    encode = make_document_encoder(documents.sparkSession, tokenizer_path, end_id)
    texts_df = documents.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")
    )

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in batches:
            for sub_batch in (
                batch[row_slice]
                for row_slice in split_texts_by_bytes(batch["text"], SUB_BATCH_BYTES)
            ):
                token_ids, offsets = encode(sub_batch["text"])
                doc_lengths = np.diff(offsets)
                piece_counts = -(-doc_lengths // capacity)
                doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
                starts = capacity * concat_ranges(
                    np.zeros_like(piece_counts), piece_counts
                )
                piece_offsets = np.append(offsets[doc_indices] + starts, len(token_ids))
                fields = {
                    "doc_id": sub_batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": np.diff(piece_offsets),
                    "doc_tokens": doc_lengths[doc_indices],
                    "ids": to_binary_array(token_ids, piece_offsets),
                }
                yield pa.record_batch(fields)

    schema = f"doc_id {texts_df.dtypes[0][1]}, start long, length long, doc_tokens long, ids binary"
    return map_batches(texts_df, tokenize_and_split, schema)


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset` based on its `length` (1 to `capacity`).

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length,
    including duplicate rows, are assigned in input order. Existing `sequence_id` and `offset`
    columns are replaced and all others are preserved, so drop `ids` first if you only need the
    layout. Empty input gives an empty result. A null or out-of-range length raises ValueError.
    """
    row_id_column = temp_column_name()
    block_column = temp_column_name()
    rank_column = temp_column_name()
    materialized_df = materialize(
        pieces_df.withColumn(row_id_column, F.monotonically_increasing_id()), "pieces"
    )
    materialized_df = materialized_df.withColumn(
        block_column, F.shiftright(row_id_column, _STRETCH_BITS)
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(materialized_df.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}"
        )

    cumulative_window = Window.partitionBy("length").orderBy(block_column)
    block_offsets_df = materialized_df.groupBy("length", block_column).agg(
        (F.sum(F.count("*")).over(cumulative_window) - F.count("*")).alias(rank_column)
    )
    block_window = Window.partitionBy("length", block_column).orderBy(row_id_column)
    ranked_df = materialized_df.join(block_offsets_df, ["length", block_column]).select(
        materialized_df["*"],
        (F.col(rank_column) + F.row_number().over(block_window) - 1).alias(rank_column),
    )
    packed_df = with_struct_fields(
        ranked_df,
        _piece_placement(plan_sequences(length_counts, capacity), F.col(rank_column)),
    )
    return packed_df.drop(row_id_column, block_column, rank_column)


def assemble_sequences(packed_df: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Concatenate packed pieces, which must include `ids`, into one row per `sequence_id`.

    Each row has `n_tokens`, the piece `offsets` for attention masks, and `ids` padded to `capacity`
    with `pad_id`. Padding is skipped if the token count is already a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    n_tokens = F.col("n_tokens")
    pad_length = (
        F.when(F.bit_count(n_tokens) == 1, 0).otherwise(capacity - n_tokens).cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(_ID_BYTES, "little").hex()), pad_length)
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .withColumns(
            {"offsets": F.col("pieces.offset"), "ids": F.concat(token_ids, padding)}
        )
        .drop("pieces")
    )


def plan_sequences(
    length_counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Build packing patterns that cover every piece in the length histogram.

    Each pattern repeats until some length has too few pieces for another sequence, which leaves
    less than half the pieces of that length. The number of patterns is therefore bounded by a
    function of `capacity` alone.
    """
    remaining = dict(sorted(length_counts.items(), reverse=True))
    patterns = []
    while remaining:
        pieces = find_best_fit_sequence(remaining, capacity)
        n_sequences = min(
            remaining[length] // count for length, count in pieces.items()
        )
        patterns.append(PackingPattern(pieces, n_sequences))
        for length, count in pieces.items():
            remaining[length] -= count * n_sequences
            if not remaining[length]:
                del remaining[length]
    return patterns


def find_best_fit_sequence(
    length_counts: Mapping[int, int], capacity: int
) -> Counter[int]:
    """Select the longest piece, plus the pieces that minimize unused capacity.

    `length_counts` must be sorted by descending length. This solves subset sum with a bitset: bit s
    of `reachable` is set if some of the pieces seen so far sum to s. Backtracking through earlier
    bitsets recovers the count of each length. Short pieces are easy to place later, so they are
    used only when longer ones cannot reach the sum.
    """
    max_length = next(iter(length_counts))
    free_capacity = capacity - max_length
    reachable = 1
    capacity_mask = (2 << free_capacity) - 1
    history = []
    for length in (length for length in length_counts if length <= free_capacity):
        history.append((length, reachable))
        for _ in range(
            min(length_counts[length] - (length == max_length), free_capacity // length)
        ):
            reachable |= reachable << length & capacity_mask
        if reachable >> free_capacity:
            break
    pieces = Counter([max_length])
    target_sum = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> target_sum & 1:
            pieces[length] += 1
            target_sum -= length
    return pieces


def _piece_placement(patterns: list[PackingPattern], rank: Column) -> Column:
    """Return a piece's `sequence_id` and `offset` from its zero-based `rank` within its `length`."""
    allocations, sequence_id = [], 0
    for pieces, n_sequences in patterns:
        offset = 0
        for length, count in pieces.items():
            allocations.append(
                (length, sequence_id, offset, count, count * n_sequences)
            )
            offset += length * count
        sequence_id += n_sequences
    lengths, first_sequence_ids, offsets, counts, totals = (
        np.array(sorted(allocations), np.int64).reshape(-1, 5).T
    )
    slot_offsets = lengths_to_offsets(totals)

    def assign_positions(length: pa.Array, rank: pa.Array) -> pa.Array:
        slot = (
            slot_offsets[np.searchsorted(lengths, length.to_numpy())] + rank.to_numpy()
        )
        allocation_index = find_segment_indices(slot_offsets, slot)
        repetition, position = np.divmod(
            slot - slot_offsets[allocation_index], counts[allocation_index]
        )
        fields = {
            "sequence_id": first_sequence_ids[allocation_index] + repetition,
            "offset": offsets[allocation_index] + position * lengths[allocation_index],
        }
        return pa.record_batch(fields).to_struct_array()

    return make_arrow_udf(assign_positions, "sequence_id long, offset long")(
        "length", rank
    )
