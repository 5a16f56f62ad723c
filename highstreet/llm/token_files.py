"""Flat binary storage for token ids, with Elias-Fano encoded document boundaries.

Each shard has two files. ``<name>.ids`` contains the concatenated token ids, little-endian, as
uint16 if the vocabulary fits and uint32 otherwise; a trainer can memory-map it. ``<name>.index``
contains two `EliasFano` sequences: the document boundaries in that array, and the document ids as
deltas from the shard's first id. Instead of a 64-bit offset, each boundary takes about
``2 + log2(mean document length)`` bits and is decoded with one `select`. Shard names sort in
document id order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from highstreet.llm.buffers import (
    to_binary_array,
    lengths_to_offsets,
    split_by_size,
    find_equal_runs,
    split_texts_by_bytes,
)
from highstreet.llm.columns import select_with_row_key
from highstreet.llm.shard_folders import (
    ShardFolder,
    commit_manifest,
    repartition_manifest,
    read_manifest,
)
from highstreet.llm.succinct import EliasFano
from highstreet.llm.tokenizing import Encode, make_document_encoder, get_max_token_id
from highstreet.llm.workers import SUB_BATCH_BYTES, Batches, map_batches

_MANIFEST_SCHEMA = "name string, id_bytes long, n_documents long, n_tokens long, n_null_ids long, first_id long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_TOKENS_PER_READ = 1 << 21


def write_token_files(
    documents: DataFrame,
    location: str,
    tokenizer_path: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_tokens: int = 1 << 28,
) -> DataFrame:
    """Tokenize each row, append `end_id`, and write shards in ascending integer document id order.

    Returns the manifest, with one row per shard and its global token offset in `start`. A shard
    ends with the document that reaches `shard_tokens`; documents are never split. Null or empty
    text is encoded as `end_id` alone. Null ids sort first, rows with the same id are ordered by a
    hash of their text, and duplicate rows are preserved. Other columns are ignored, and empty
    input produces an empty manifest. `location` must be new or empty.
    """
    spark = documents.sparkSession
    encode = make_document_encoder(spark, tokenizer_path, end_id)
    id_bytes = 2 if max(get_max_token_id(tokenizer_path), end_id) < 1 << 16 else 4
    folder = ShardFolder.create(spark, location)

    def write_partition(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        for shard_id, blocks in groupby(
            _encode_blocks(batches, encode, shard_tokens), attrgetter("shard")
        ):
            entry = _write_shard(
                folder, f"{partition_id:07d}-{shard_id:07d}", blocks, id_bytes
            )
            yield pa.RecordBatch.from_pylist([entry])

    # Using the source partition id as the last range key lets duplicate rows span partitions.
    sorted_df = (
        select_with_row_key(
            documents, id_column, text_column, F.spark_partition_id().alias("source")
        )
        .withColumn("doc_id", F.col("doc_id").cast("long"))
        .repartitionByRange("doc_id", "row_key", "source")
        .sortWithinPartitions("doc_id", "row_key")
        .select("doc_id", "text")
    )
    # An unpartitioned window is fine here, as there is only one small row per shard.
    preceding_shards = Window.orderBy("name").rowsBetween(Window.unboundedPreceding, -1)
    manifest = map_batches(sorted_df, write_partition, _MANIFEST_SCHEMA)
    start_offset = F.zeroifnull(F.sum("n_tokens").over(preceding_shards))
    return commit_manifest(manifest.withColumn("start", start_offset), location)


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` is a binary column of little-endian uint32 token ids.
    """
    read_partition = partial(_read_shards, folder=ShardFolder.at(spark, location))
    return map_batches(
        repartition_manifest(read_manifest(spark, location)),
        read_partition,
        _DOCUMENTS_SCHEMA,
    )


class TokenShard:
    """A random-access document reader for the shard described by a manifest entry."""

    def __init__(self, folder: ShardFolder, entry: Mapping[str, Any]) -> None:
        self._folder, self._entry = folder, entry
        with folder.open(f"{entry['name']}.index") as index_file:
            self._bounds = EliasFano.read(index_file)
            self._distances = EliasFano.read(index_file)

    def bounds(self, start: int, end: int) -> np.ndarray:
        """Return shard-relative token offsets for documents ``[start, end)``, plus the end offset."""
        return self._bounds[np.arange(start, end + 1)].astype(np.int64)

    def documents(self, start: int, end: int) -> pa.RecordBatch:
        """Return documents ``[start, end)``, reading only their byte range of the token file."""
        offsets = self.bounds(start, end)
        id_bytes = self._entry["id_bytes"]
        num_bytes = int(offsets[-1] - offsets[0]) * id_bytes
        with self._folder.open(f"{self._entry['name']}.ids") as token_file:
            content = token_file.read_at(num_bytes, int(offsets[0]) * id_bytes)
        if len(content) < num_bytes:
            raise ValueError(f"The shard {self._entry['name']} is cut short")
        token_ids = np.frombuffer(content, f"<u{id_bytes}").astype("<u4")
        delta_indices = np.arange(start, end) - self._entry["n_null_ids"]
        non_null_ids = (
            self._distances[delta_indices[delta_indices >= 0]].view(np.int64)
            + self._entry["first_id"]
        )
        null_ids = pa.nulls(len(delta_indices) - len(non_null_ids), pa.int64())
        columns = {
            "doc_id": pa.concat_arrays([null_ids, pa.array(non_null_ids)]),
            "start": offsets[:-1] + self._entry["start"],
            "n_tokens": np.diff(offsets),
            "ids": to_binary_array(token_ids, offsets - offsets[0]),
        }
        return pa.record_batch(columns)


class _TokenBlock(NamedTuple):
    shard: int
    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray


def _encode_blocks(
    batches: Batches, encode: Encode, shard_tokens: int
) -> Iterator[_TokenBlock]:
    """Yield small blocks of tokenized documents that never cross a shard boundary."""
    total_tokens = 0
    for batch in batches:
        for sub_batch in (
            batch[part] for part in split_texts_by_bytes(batch["text"], SUB_BATCH_BYTES)
        ):
            token_ids, offsets = encode(sub_batch["text"])
            shard_ids = (total_tokens + offsets[:-1]) // shard_tokens
            lengths = np.diff(offsets)
            total_tokens += len(token_ids)
            for run in find_equal_runs(shard_ids):
                block_tokens = token_ids[offsets[run.start] : offsets[run.stop]]
                yield _TokenBlock(
                    shard_ids[run.start],
                    sub_batch["doc_id"][run],
                    lengths[run],
                    block_tokens,
                )


def _write_shard(
    folder: ShardFolder, name: str, blocks: Iterable[_TokenBlock], id_bytes: int
) -> dict[str, Any]:
    doc_ids, lengths = [], []
    with folder.writing(f"{name}.ids") as stream:
        for block in blocks:
            stream.write(block.ids.astype(f"<u{id_bytes}").tobytes())
            doc_ids.append(block.doc_ids.drop_null().to_numpy().copy())
            lengths.append(block.lengths)
    offsets = lengths_to_offsets(np.concatenate(lengths))
    non_null_ids = np.concatenate(doc_ids)
    first_id = int(non_null_ids[0]) if len(non_null_ids) else 0
    with folder.writing(f"{name}.index") as stream:
        stream.write(EliasFano.of(offsets).to_bytes())
        stream.write(EliasFano.of((non_null_ids - first_id).view(np.uint64)).to_bytes())
    return {
        "name": name,
        "id_bytes": id_bytes,
        "n_documents": len(offsets) - 1,
        "n_tokens": int(offsets[-1]),
        "n_null_ids": len(offsets) - 1 - len(non_null_ids),
        "first_id": first_id,
    }


def _read_shards(batches: Batches, folder: ShardFolder) -> Batches:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        shard = TokenShard(folder, entry)
        for part in split_by_size(
            np.diff(shard.bounds(0, entry["n_documents"])), _TOKENS_PER_READ
        ):
            yield shard.documents(part.start, part.stop)
