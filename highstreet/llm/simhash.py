"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

If two fingerprints differ in at most r bits and are split into m segments, some segment differs in
at most r // m bits (Norouzi, Punjani and Fleet, 2012). Each fingerprint therefore probes the
Hamming ball of that radius around each of its segments, and candidates are verified on all bits.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from highstreet.llm.columns import select_with_row_key
from highstreet.llm.workers import Batches, map_batches, make_text_udf
from highstreet.operators.adjacency import build_simple_edges
from highstreet.operators.graph import connected_components
from highstreet.operators.skew import skew_join
from highstreet.workspace import ScratchTable, materialize

_BITS = 64
_HASH_SEED = 42
# A tile has at most about half as many words as bytes, so its per-bit counts fit in uint16.
_TILE_BYTES = 1 << 16
_WHITE_SPACE = re.compile(rb"\s")
# Bucket key: `free` masks the unconstrained bits, and `value` is the probed value of the rest.
_BUCKET_COLUMNS = ["free", "value"]


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents into connected components of fingerprints within `max_distance` bits.

    Returns one row per input row: `doc_id`, `row_key`, the 64-bit `fingerprint`, `component_id`
    (the component's minimum id, null only if all ids are null), `component_size`, and `represents`
    (true for the row with the minimum id). Ties are broken by the lowest `row_key`. Exact
    duplicates of that row share its key, and `columns.filter_by_row_keys` keeps one of them. Other
    input columns are ignored.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    `shingle_words` words is a single shingle. Null and blank texts have fingerprint zero and are
    grouped together. Long texts are not truncated, and empty input produces an empty result.
    """
    simhash_udf = make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )
    fingerprints = materialize(
        select_with_row_key(documents, id_column, text_column).select(
            "doc_id", "row_key", simhash_udf("text").alias("fingerprint")
        ),
        "fingerprints",
    )
    labels = connected_components(
        build_simple_edges(find_near_duplicate_edges(fingerprints, max_distance))
    )
    members = skew_join(
        fingerprints, labels.toDF("fingerprint", "label"), "fingerprint", "left"
    )
    members = members.withColumn("label", F.coalesce("label", "fingerprint"))
    components = members.groupBy("label").agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_key")).alias("first"),
        F.count("*").alias("component_size"),
    )
    return skew_join(members, components, "label").select(
        *fingerprints.columns,
        F.col("first.doc_id").alias("component_id"),
        "component_size",
        (F.col("row_key") == F.col("first.row_key")).alias("represents"),
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segments: int = 2,
    bucket_size: int = 256,
) -> DataFrame:
    """Return edges (`node`, `neighbour`) that span each near-duplicate component.

    The components are the same as if every pair within Hamming distance `max_distance` had an edge.
    Fingerprints are deduplicated first, and each bucket emits fewer edges than it has members.
    Buckets larger than `bucket_size` are repeatedly split on additional bits without losing any
    matching pair, which avoids task skew and quadratic cost for large near-duplicate clusters.
    """
    probes = (
        fingerprints.select("fingerprint")
        .distinct()
        .select(
            "fingerprint", F.inline(_hamming_balls(segments, max_distance // segments))
        )
        .select("fingerprint", "free", F.explode("flips").alias("flip"))
        .selectExpr(
            "*", "fingerprint & ~free AS own", "(fingerprint & ~free) ^ flip AS value"
        )
    )
    bucket_keys = probes.filter("flip = 0").select(*_BUCKET_COLUMNS).distinct()
    # Pairs are symmetric, so probing in one direction is enough.
    entries = skew_join(
        probes.filter("value <= own"), bucket_keys, _BUCKET_COLUMNS, "left_semi"
    )
    entries = materialize(entries.select("fingerprint", *_BUCKET_COLUMNS), "buckets")

    needs_split = (F.col("count") > bucket_size) & (F.bit_count("free") > max_distance)
    final_entries = []
    while True:
        bucket_counts = ScratchTable(
            entries.groupBy(*_BUCKET_COLUMNS).count().filter("count > 1"),
            "bucket-sizes",
            crowded=F.count_if(needs_split),
        )
        final_entries.append(
            skew_join(
                entries,
                bucket_counts.rows.filter(~needs_split),
                _BUCKET_COLUMNS,
                "left_semi",
            )
        )
        if not bucket_counts.metrics["crowded"]:
            break
        oversized_df = skew_join(
            entries,
            bucket_counts.rows.filter(needs_split),
            _BUCKET_COLUMNS,
            "left_semi",
        )
        entries = materialize(_split_buckets(oversized_df, max_distance + 1), "buckets")
    buckets = reduce(DataFrame.unionByName, final_entries).groupBy(*_BUCKET_COLUMNS)
    members = buckets.agg(F.collect_set("fingerprint").alias("members")).select(
        "members"
    )
    verify = partial(_verify_candidate_edges, max_distance=max_distance)
    return map_batches(members, verify, "node long, neighbour long")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    bits = [
        _majority_bits(text, shingle_words)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return pa.array(np.packbits(bits, bitorder="little").view("<i8"))


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    bit_counts = np.zeros(_BITS, np.int64)
    num_shingles = 0
    for words in _iter_word_tiles(text, shingle_words):
        shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
            -1, _BITS
        )
        bit_counts += bits.sum(0, np.uint16)
        num_shingles += len(hashes)
    return 2 * bit_counts > num_shingles


def _iter_word_tiles(text: bytes, shingle_words: int) -> Iterator[list[bytes]]:
    """Yield chunks of words that overlap so that each shingle appears in exactly one chunk."""
    words, start, is_short = [], 0, True
    while start < len(text):
        boundary = _WHITE_SPACE.search(text, start + _TILE_BYTES)
        end = boundary.end() if boundary else len(text)
        # On bytes, `lower` and `split` only handle A-Z and ASCII whitespace.
        words = words + text[start:end].lower().split()
        start = end
        if len(words) >= shingle_words:
            yield words
            words = words[len(words) - shingle_words + 1 :]
            is_short = False
    if is_short:
        yield words


def _hamming_balls(segments: int, radius: int) -> Column:
    """Build each segment's masks: `free` (bits outside it) and `flips` (up to `radius` inside)."""

    def build_mask(bits: Iterable[int]) -> Column:
        signed = sum(-(1 << bit) if bit == _BITS - 1 else 1 << bit for bit in bits)
        return F.lit(signed).cast("long")

    def build_ball(bits: range) -> Column:
        flips = [
            build_mask(flip)
            for size in range(radius + 1)
            for flip in combinations(bits, size)
        ]
        return F.struct(
            F.bitwise_not(build_mask(bits)).alias("free"),
            F.array(*flips).alias("flips"),
        )

    boundaries = [_BITS * i // segments for i in range(segments + 1)]
    return F.array(
        *(build_ball(range(start, end)) for start, end in pairwise(boundaries))
    )


def _split_buckets(entries: DataFrame, num_parts: int) -> DataFrame:
    """Split buckets by partitioning their free bits round-robin into `num_parts` masks.

    A near-duplicate pair agrees on at least one mask, so it still shares a sub-bucket.
    """
    free_bits = F.expr(
        f"filter(sequence(0, {_BITS - 1}), bit -> bit_get(free, bit) = 1)"
    )

    def build_part_mask(part_index: int) -> Column:
        return F.aggregate(
            F.filter(free_bits, lambda _, position: position % num_parts == part_index),
            F.lit(0).cast("long"),
            lambda mask, bit: mask.bitwiseOR(
                F.call_function("shiftleft", F.expr("1L"), bit)
            ),
        )

    return (
        entries.withColumn(
            "part", F.explode(F.array(*map(build_part_mask, range(num_parts))))
        )
        .selectExpr(
            "fingerprint",
            "free & ~part AS free",
            "value | (fingerprint & part) AS value",
        )
        .distinct()
    )


def _verify_candidate_edges(batches: Batches, max_distance: int) -> Batches:
    """Compare all pairs in each bucket and emit edges to the first member of each component."""
    for batch in batches:
        members = batch["members"].values.to_numpy()
        roots = np.arange(len(members))
        for start, end in pairwise(batch["members"].offsets.to_pylist()):
            bucket = members[start:end].view(np.uint64)
            adjacency = np.bitwise_count(bucket[:, None] ^ bucket) <= max_distance
            roots[start:end] = start + _label_components(adjacency)
        non_roots = np.flatnonzero(members[roots] != members)
        yield pa.record_batch(
            {"node": members[non_roots], "neighbour": members[roots[non_roots]]}
        )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = adjacency.argmax(axis=1)
    while True:
        min_labels = np.where(adjacency, labels, len(labels)).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]
