"""Exact substring deduplication using a depth-limited radix sort of suffixes.

Suffixes are sorted by their first `window` bytes, most significant digit first. The groups still
equal at that depth are exactly the duplicate windows. Shuffling every suffix would move `window`
times the corpus size, so the first digit and partition key is the *anchor*: the minimum hash of the
window's shorter substrings (a minimizer; Roberts et al., 2004). Equal windows have equal anchors,
and adjacent windows usually share an anchor and are shuffled together as one *run*. An anchor that
occurs once cannot have duplicates, so its bytes are never sent to a bucket. All remaining digits
are the raw bytes, so hash collisions cannot affect the result.

Oversized buckets are sorted in shards. One copy of each distinct window per shard goes on to
another pass with longer anchors, until every bucket fits in a task.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highstreet.llm import suffix_sorting
from highstreet.llm.buffers import (
    flatten,
    merge_spans,
    find_segment_indices,
    split_by_size,
    concat_ranges,
    split_texts_by_bytes,
)
from highstreet.llm.columns import text_or_empty
from highstreet.llm.workers import SUB_BATCH_BYTES, Batches, map_batches, make_text_udf
from highstreet.operators.skew import skew_join
from highstreet.session import default_settings
from highstreet.workspace import ScratchTable, materialize

# A piece is a slice (`data`) of the text identified by `digest`, beginning at byte `start`.
# In the first pass, each piece is a full text.
_POSITION_COLUMNS = ["digest", "start"]
_DIGEST_BYTES = 16
_RUNS_SCHEMA = "piece binary, offset long, length long, anchor long, places long"
_FETCHED_SCHEMA = "digest binary, start long, data binary, anchor long, shards long"
_SORTED_SCHEMA = "digest binary, start long, end long, data binary"
_REMOVAL_SCHEMA = "spans array<struct<start: long, end: long>>, kept binary"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
# Each step is materialized to shared storage, so shuffle files can be deleted without waiting for GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
    anchor_bytes: int = 32,
    bucket_bytes: int = 1 << 18,
) -> DataFrame:
    """Remove every byte covered by a substring of `window` UTF-8 bytes that occurs more than once.

    All occurrences are removed, so no tie-breaking is needed. Occurrences may overlap or be in the
    same document, but never cross document boundaries. Duplicate rows count as separate
    occurrences. Returns one row per input row, regardless of its ID or other columns: `doc_id`,
    `n_bytes`, the maximal removed `spans` (byte `start`, exclusive `end`) and the `kept` bytes,
    which may contain partial UTF-8 characters. Null is treated as empty, texts are never truncated,
    and empty input gives an empty result.

    `anchor_bytes` and `bucket_bytes` only tune performance and never change the result.
    """
    if min(window, anchor_bytes) < 1 or bucket_bytes < 2 * window:
        raise ValueError(
            "Windows and anchors need a byte, and a bucket must hold two windows"
        )
    text_bytes = text_or_empty(text_column).cast("binary")
    digest = F.substring(F.unhex(F.sha2(text_bytes, 256)), 1, _DIGEST_BYTES)
    hashed_df = documents.select(id_column, digest, text_bytes).toDF(
        "doc_id", "digest", "data"
    )
    pieces_df = hashed_df.select("digest", F.lit(0).cast("long").alias("start"), "data")
    with default_settings(documents.sparkSession, _SHUFFLE_CLEANUP_CONF):
        spans_df = _find_repeated_spans(pieces_df, window, anchor_bytes, bucket_bytes)
    spans_by_digest_df = spans_df.groupBy("digest").agg(
        F.collect_list(F.struct("start", "end")).alias("found")
    )
    removal_result = make_text_udf(_remove_spans, _REMOVAL_SCHEMA)(
        F.when(F.isnotnull("found"), F.col("data")), "found"
    )
    return (
        skew_join(hashed_df, spans_by_digest_df, "digest", "left")
        .withColumn("cut", removal_result)
        .select(
            "doc_id",
            F.length("data").cast("long").alias("n_bytes"),
            "cut.spans",
            F.coalesce("cut.kept", "data").alias("kept"),
        )
    )


def _find_repeated_spans(
    pieces_df: DataFrame, window: int, anchor_bytes: int, bucket_bytes: int
) -> DataFrame:
    """Return spans (`digest`, `start`, `end`) whose union covers exactly the duplicate windows."""
    anchor_slack = max(window - anchor_bytes, 0)
    span_dfs = []
    for seed in count():
        pieces_df = pieces_df.withColumn(
            "piece", F.concat("digest", F.hex("start").cast("binary"))
        )
        list_runs = partial(
            _list_runs, window=window, anchor_bytes=window - anchor_slack, seed=seed
        )
        runs_df = materialize(
            map_batches(pieces_df.select("piece", "data"), list_runs, _RUNS_SCHEMA),
            "runs",
        )
        buckets_df = _build_anchor_buckets(pieces_df, runs_df, bucket_bytes)
        sort_buckets = partial(_sort_buckets, window=window, block_bytes=bucket_bytes)
        result = ScratchTable(
            map_batches(buckets_df, sort_buckets, _SORTED_SCHEMA),
            "repeats",
            open=F.count("data"),
        )
        span_dfs.append(result.rows.filter("data IS NULL").drop("data"))
        if not result.metrics["open"]:
            return reduce(DataFrame.unionByName, span_dfs)
        pieces_df = result.rows.filter("data IS NOT NULL").drop("end")
        anchor_slack = anchor_slack // 8


def _build_anchor_buckets(
    pieces_df: DataFrame, runs_df: DataFrame, bucket_bytes: int
) -> DataFrame:
    """Group the runs of each repeated anchor into one row per shard, up to about `bucket_bytes`."""
    repeated_anchors_df = (
        runs_df.groupBy("anchor")
        .agg(F.sum("places").alias("places"), F.sum("length").alias("bytes"))
        .filter("places > 1")
        .select("anchor", F.ceil(F.col("bytes") / bucket_bytes).alias("shards"))
    )
    candidate_runs_df = materialize(
        skew_join(runs_df, repeated_anchors_df, "anchor")
        .groupBy("piece")
        .agg(
            F.collect_set(F.struct("offset", "length", "anchor", "shards")).alias(
                "runs"
            )
        ),
        "wanted-runs",
    )
    # Two copies of a text are enough to detect duplication, so cap the count at two.
    distinct_pieces_df = pieces_df.groupBy("piece").agg(
        *(F.any_value(name).alias(name) for name in [*_POSITION_COLUMNS, "data"]),
        F.least(F.count("*"), F.lit(2)).alias("copies"),
    )
    requests_df = distinct_pieces_df.join(candidate_runs_df, "piece").withColumn(
        "runs", F.flatten(F.array_repeat("runs", F.col("copies").cast("int")))
    )
    return (
        map_batches(requests_df, _fetch_runs, _FETCHED_SCHEMA)
        .withColumn("shard", F.pmod(F.xxhash64(*_POSITION_COLUMNS), "shards"))
        .repartition("anchor", "shard")
        .groupBy("anchor", "shard", (F.col("shards") > 1).alias("is_shard"))
        .agg(F.collect_list(F.struct(*_POSITION_COLUMNS, "data")).alias("runs"))
        .select("is_shard", "runs")
    )


def _list_runs(batches: Batches, window: int, anchor_bytes: int, seed: int) -> Batches:
    for batch in batches:
        for row_slice in split_texts_by_bytes(batch["data"], SUB_BATCH_BYTES):
            pieces = batch[row_slice]
            data, offsets = flatten(pieces["data"])
            runs = suffix_sorting.split_into_anchored_runs(
                data, offsets, window, anchor_bytes, seed
            )
            fields = {
                "piece": pieces["piece"].take(runs.texts),
                "offset": runs.starts - offsets[runs.texts],
                "length": runs.lengths,
                "anchor": runs.anchors,
                "places": runs.places,
            }
            yield pa.record_batch(fields)


def _fetch_runs(batches: Batches) -> Batches:
    for batch in batches:
        data, offsets = flatten(batch["data"])
        all_runs = batch["runs"].flatten()
        parent_indices = batch["runs"].value_parent_indices().to_numpy()
        for run_slice in split_by_size(
            all_runs.field("length").to_numpy(), SUB_BATCH_BYTES
        ):
            piece_indices, runs = parent_indices[run_slice], all_runs[run_slice]
            offset, length, anchor, shards = (
                field.to_numpy() for field in runs.flatten()
            )
            run_starts = offsets[piece_indices] + offset
            fields = {
                "digest": batch["digest"].take(piece_indices),
                "start": batch["start"].to_numpy()[piece_indices] + offset,
                "data": _slice_bytes(data, run_starts, run_starts + length),
                "anchor": anchor,
                "shards": shards,
            }
            yield pa.record_batch(fields)


def _sort_buckets(batches: Batches, window: int, block_bytes: int) -> Batches:
    """Yield duplicate spans (null `data`) and pieces that need another pass (non-null `data`)."""
    for batch in batches:
        run_offsets = flatten(batch["runs"].values.field("data"))[1]
        bucket_sizes = np.diff(run_offsets[batch["runs"].offsets.to_numpy()])
        blocks = [
            batch[row_slice] for row_slice in split_by_size(bucket_sizes, block_bytes)
        ]
        yield pa.concat_batches(
            [result for block in blocks for result in _sort_block(block, window)]
        )


def _sort_block(buckets: pa.RecordBatch, window: int) -> Batches:
    runs = buckets["runs"].flatten()
    bucket_indices = buckets["runs"].value_parent_indices().to_numpy()
    data, offsets = flatten(runs.field("data"))
    window_counts = np.diff(offsets) - window + 1
    suffixes = concat_ranges(offsets[:-1], window_counts)
    bucket_indices = np.repeat(bucket_indices, window_counts)
    duplicates, is_first = suffix_sorting.find_duplicate_windows(
        data, suffixes, bucket_indices, window
    )

    def mask_to_spans(mask: np.ndarray, with_data: bool) -> pa.RecordBatch:
        edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        # Mask positions are shifted by their run index so spans from adjacent runs never merge.
        run_indices = find_segment_indices(
            offsets + np.arange(len(offsets)), edges[::2]
        )
        starts = edges[::2] - run_indices
        ends = edges[1::2] - run_indices + window - 1
        shift = runs.field("start").to_numpy()[run_indices] - offsets[run_indices]
        span_data = (
            _slice_bytes(data, starts, ends)
            if with_data
            else pa.nulls(len(run_indices), pa.binary())
        )
        columns = [
            runs.field("digest").take(run_indices),
            starts + shift,
            ends + shift,
            span_data,
        ]
        return pa.record_batch(columns, [*_POSITION_COLUMNS, "end", "data"])

    def build_mask(
        include: np.ndarray, exclude: np.ndarray | None = None
    ) -> np.ndarray:
        mask = np.zeros(len(data), bool)
        mask[include] = True
        if exclude is not None:
            mask[exclude] = False
        return np.insert(mask, offsets[1:], False)

    yield mask_to_spans(build_mask(duplicates), with_data=False)
    is_shard = buckets["is_shard"].to_numpy(zero_copy_only=False)
    if is_shard.any():
        yield mask_to_spans(
            build_mask(
                suffixes[is_shard[bucket_indices]], exclude=duplicates[~is_first]
            ),
            with_data=True,
        )


def _slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    view = memoryview(data)
    bounds = zip(starts.tolist(), ends.tolist())
    return pa.array([view[start:end].tobytes() for start, end in bounds], pa.binary())


def _remove_spans(texts: pa.Array, found: pa.Array) -> pa.Array:
    """Merge and remove the `found` spans of each text. Texts with no spans are passed as null."""
    all_starts, all_ends = (field.to_numpy() for field in found.values.flatten())
    offsets = found.offsets.to_pylist()
    spans = [[]] * len(texts)
    cleaned_texts = [None] * len(texts)
    for row_index, text in enumerate(texts.to_pylist()):
        if text is not None:
            span_slice = slice(offsets[row_index], offsets[row_index + 1])
            starts, ends = (
                bounds.tolist()
                for bounds in merge_spans(all_starts[span_slice], all_ends[span_slice])
            )
            spans[row_index] = list(zip(starts, ends))
            cleaned_texts[row_index] = b"".join(
                text[start:end] for start, end in zip([0, *ends], [*starts, None])
            )
    fields = {
        "spans": pa.array(spans, _SPANS_TYPE),
        "kept": pa.array(cleaned_texts, pa.binary()),
    }
    return pa.record_batch(fields).to_struct_array()
