"""Exact deduplication using composable polynomial fingerprints, verified chunk by chunk.

The hash of bytes s is ``sum(s[i] * B**i) mod P``, so partial hashes can be combined:
``H(a + b) = H(a) + B**len(a) * H(b)``. This lets different tasks hash the chunks of a large text,
and two texts get the same fingerprint even if whitespace shifts their chunk boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from highstreet.llm.columns import select_with_row_key
from highstreet.llm.workers import make_text_udf
from highstreet.operators.skew import broadcast_if_small, shard, skew_join
from highstreet.workspace import ScratchTable, materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
# Primes below 2**31, so that the product of two residues fits in a long.
MODULI = (2_147_483_647, 2_147_483_629)

_HASH_BASE = 911_382_323
_MAX_CHUNK_BYTES = 1 << 24
_DUPLICATES_PER_SHARD = 256
_PARTIAL_HASH_SCHEMA = "length long, hashes array<long>, shifts array<long>"


def find_exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    carry: Mapping[str, Column] | None = None,
    chunk_bytes: int = 1 << 16,
    moduli: Sequence[int] = MODULI,
) -> DataFrame:
    """Group texts that are identical ignoring ASCII whitespace, and mark one per group to keep.

    Returns one row per input row: `doc_id`, `row_key`, `keep_id`, `group_size`, `kept`, and the
    expressions in `carry`. Other input columns are ignored. The row with the most code points is
    kept, with ties broken by lowest id (nulls last); among identical rows, exactly one is kept.
    Null, empty and blank texts form one group, and empty input gives an empty result.

    Texts of any length are hashed and compared in full, in chunks of `chunk_bytes`. The result does
    not depend on `moduli`, because hash collisions are detected and resolved.
    """
    if not 0 < chunk_bytes <= _MAX_CHUNK_BYTES:
        raise ValueError(f"chunk_bytes must lie between 1 and {_MAX_CHUNK_BYTES}")
    names_by_alias = {f"carried_{i}": name for i, name in enumerate(carry or {})}
    extra_columns = [carry[name].alias(alias) for alias, name in names_by_alias.items()]
    texts = select_with_row_key(documents, id_column, text_column, *extra_columns)
    hash_udf = make_text_udf(
        partial(_hash_chunks, size=chunk_bytes, moduli=tuple(moduli)),
        _PARTIAL_HASH_SCHEMA,
    )
    text_bytes = F.col("text").cast("binary")
    rows = materialize(
        texts.withColumns(
            {
                "row": F.monotonically_increasing_id(),
                "n_chars": F.length("text"),
                "head": hash_udf(F.substring(text_bytes, 1, chunk_bytes)),
                "tail": F.substr(text_bytes, F.lit(chunk_bytes + 1)),
            }
        ).drop("text"),
        "chunk-hashes",
    )
    tail_hashes = (
        _split_into_chunks(
            rows.filter(F.length("tail") > 0), "row", "tail", chunk_bytes
        )
        .repartition("row", "number")
        .select("row", "number", hash_udf("chunk").alias("part"))
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_list(F.struct("number", "part")))["part"].alias(
                "parts"
            )
        )
    )
    full_hash = F.aggregate(
        "parts", F.col("head"), lambda acc, x: _combine_hashes(acc, x, moduli)
    )
    fingerprints = rows.drop("tail").join(tail_hashes, "row", "left")
    fingerprints = fingerprints.select(
        "row_key", F.coalesce(full_hash, "head").alias("fingerprint")
    )

    duplicates = _verify_duplicates(fingerprints.distinct(), texts, chunk_bytes)
    members = skew_join(rows, duplicates, "row_key", "left")
    members = members.withColumn("model", F.coalesce("model", "row_key"))
    groups = members.groupBy("model").agg(
        F.min(
            F.struct(-F.col("n_chars"), F.isnull("doc_id"), "doc_id", "row_key", "row")
        ).alias("best"),
        F.count("*").alias("group_size"),
    )
    return skew_join(members, groups, "model").select(
        "doc_id",
        "row_key",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        *(F.col(alias).alias(name) for alias, name in names_by_alias.items()),
    )


def remove_whitespace(text: Column) -> Column:
    """Remove ASCII whitespace to normalize the text for comparison."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, text)


def _verify_duplicates(
    fingerprints: DataFrame, texts: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Map each `row_key` with a shared fingerprint to a representative (`model`) with equal text.

    Rows are compared with one representative per fingerprint. Any that differ are hash collisions
    and are assigned a new representative from among themselves in the next pass.
    """
    candidates = _find_duplicate_candidates(fingerprints)
    candidate_keys = broadcast_if_small(
        candidates.rows.select("row_key"), candidates.size
    )
    candidate_texts = texts.dropDuplicates(["row_key"]).join(
        candidate_keys, "row_key", "left_semi"
    )
    chunks = materialize(
        _split_into_chunks(
            candidate_texts, "row_key", "text", chunk_bytes, WHITE_SPACE
        ),
        "chunks",
    )
    verified_dfs = []
    while True:
        collisions = ScratchTable(
            _find_hash_collisions(candidates.rows, chunks), "collisions"
        )
        verified_dfs.append(
            candidates.rows.join(collisions.rows, "row_key", "left_anti")
        )
        if not collisions.size:
            return reduce(DataFrame.unionByName, verified_dfs).select(
                "row_key", "model"
            )
        candidates = _find_duplicate_candidates(collisions.rows)


def _find_duplicate_candidates(fingerprints: DataFrame) -> ScratchTable:
    shared_fingerprints = (
        fingerprints.groupBy("fingerprint")
        .agg(F.min("row_key").alias("model"), F.count("*").alias("claimants"))
        .filter("claimants > 1")
    )
    return ScratchTable(
        skew_join(fingerprints, shared_fingerprints, "fingerprint"), "claims"
    )


def _find_hash_collisions(candidates: DataFrame, chunks: DataFrame) -> DataFrame:
    """Find candidates whose chunks differ from their representative's, salting large groups."""
    candidate_chunks = candidates.join(chunks, "row_key")
    is_representative = F.col("row_key") == F.col("model")
    shards = F.sequence(
        F.lit(0), F.ceil(F.col("claimants") / _DUPLICATES_PER_SHARD) - 1
    )
    expected_chunks = candidate_chunks.filter(is_representative).select(
        "model",
        "number",
        F.col("chunk").alias("expected"),
        F.explode(shards).alias("shard"),
    )
    return (
        candidate_chunks.filter(~is_representative)
        .withColumn("shard", shard("row_key", "claimants", _DUPLICATES_PER_SHARD))
        .join(expected_chunks, ["model", "number", "shard"])
        .filter("chunk <> expected")
        .select("row_key", "fingerprint")
        .distinct()
    )


def _split_into_chunks(
    df: DataFrame, key: str, column: str, size: int, drop_chars: str = ""
) -> DataFrame:
    """Remove `drop_chars` from `column` and split its bytes into (`key`, `number`, `chunk`) rows."""

    def split_values(values: pa.Array) -> pa.Array:
        stripped = (
            data.translate(None, drop_chars.encode()) for data in values.to_pylist()
        )
        chunks = [
            [data[i : i + size] for i in range(0, len(data), size)] for data in stripped
        ]
        return pa.array(chunks, pa.list_(pa.binary()))

    chunks = make_text_udf(split_values, "array<binary>")(
        F.col(column).cast("binary")
    ).alias("pieces")
    return df.select(key, chunks).select(
        key, F.posexplode("pieces").alias("number", "chunk")
    )


def _combine_hashes(left: Column, right: Column, moduli: Sequence[int]) -> Column:
    """Combine two partial hashes into the hash of `left`'s bytes followed by `right`'s."""
    hashes, shifts = [], []
    for i, modulus in enumerate(moduli):
        hashes.append(
            (left["hashes"][i] + left["shifts"][i] * right["hashes"][i]) % modulus
        )
        shifts.append(left["shifts"][i] * right["shifts"][i] % modulus)
    return F.struct(
        (left["length"] + right["length"]).alias("length"),
        F.array(*hashes).alias("hashes"),
        F.array(*shifts).alias("shifts"),
    )


def _hash_chunks(chunks: pa.Array, size: int, moduli: tuple[int, ...]) -> pa.Array:
    """Return each chunk's length, and its hash and B**length per modulus, ignoring whitespace."""
    powers = _base_powers(size, moduli)
    whitespace = WHITE_SPACE.encode()
    stripped = [
        np.frombuffer(chunk.translate(None, whitespace), np.uint8)
        for chunk in chunks.to_pylist()
    ]
    lengths = np.array([len(data) for data in stripped])
    hashes = np.array([powers[:, : len(data)] @ data for data in stripped]) % moduli
    fields = {
        "length": lengths,
        "hashes": hashes.tolist(),
        "shifts": powers.T[lengths].tolist(),
    }
    return pa.record_batch(fields).to_struct_array()


@cache
def _base_powers(highest: int, moduli: tuple[int, ...]) -> np.ndarray:
    """Return the powers from B**0 to at least B**highest, with one row per modulus."""
    mods = np.array(moduli)[:, None]
    powers = np.ones_like(mods)
    while powers.shape[1] <= highest:
        powers = np.hstack(
            [powers, powers * (powers[:, -1:] * _HASH_BASE % mods) % mods]
        )
    return powers
