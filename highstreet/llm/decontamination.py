"""Benchmark contamination detection in training documents, using one FM-index per shard.

A shard is a few megabytes of consecutive documents within a task, so the corpus is read once and
never shuffled. The benchmark is written to shared storage, and each shard streams it in batches.
It is neither collected nor broadcast, so it can be of any size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highstreet.llm.buffers import (
    flatten,
    merge_spans,
    find_segment_indices,
    concat_ranges,
    find_equal_runs,
    split_texts_by_bytes,
)
from highstreet.llm.columns import with_struct_fields
from highstreet.llm.fm_index import FMIndex
from highstreet.llm.shard_folders import ShardFolder
from highstreet.llm.words import split_words
from highstreet.llm.workers import SUB_BATCH_BYTES, make_text_udf
from highstreet.sources import files
from highstreet.workspace import new_scratch_path

_RESULT_SCHEMA = (
    "n_words long, n_hit long, item_ids array<string>, "
    "spans array<struct<start: long, end: long>>, clean_text string"
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_ITEMS_PER_READ = 4096


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    text_column: str = "text",
    shard_bytes: int = SUB_BATCH_BYTES,
) -> DataFrame:
    """Flag the words of each document covered by an n-gram from `benchmark` (`item_id`, `text`).

    An n-gram is any `window_words` consecutive words of an item, or all words of a shorter item.
    Every row is returned, including duplicates, with these columns added or replaced:

    - `n_words`, `n_hit`: the total word count and the number of words covered by a match;
    - `item_ids`: the distinct ids of the matched items, as sorted strings (a null id is "");
    - `spans`: the merged spans to remove, as end-exclusive code point offsets;
    - `clean_text`: the text with those spans removed, or null if there is nothing to remove.

    Null and empty texts in either table have no words, and an empty benchmark matches nothing.
    Matches never cross document boundaries. A text longer than `shard_bytes` is indexed in full.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    spark = documents.sparkSession
    benchmark_path = new_scratch_path(spark, "benchmark")
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    benchmark.select(item_id, F.col("text").cast("string")).distinct().write.parquet(
        benchmark_path
    )
    part_paths = files.glob_paths(spark, files.join_path(benchmark_path, "*.parquet"))
    read_batches = partial(
        _read_benchmark_batches,
        ShardFolder.at(spark, benchmark_path),
        [path.rpartition("/")[2] for path in part_paths],
    )

    def search_shard(texts: pa.Array) -> pa.Array:
        shard = _IndexedShard(texts)
        for items in read_batches(shard_bytes):
            shard.mark(items, window_words)
        return shard.findings()

    return with_struct_fields(
        documents, make_text_udf(search_shard, _RESULT_SCHEMA, shard_bytes)(text_column)
    )


def _read_benchmark_batches(
    folder: ShardFolder, names: list[str], size: int
) -> Iterator[pa.RecordBatch]:
    for name in names:
        with folder.open(name) as source:
            for batch in pq.ParquetFile(source).iter_batches(
                _ITEMS_PER_READ, use_threads=False
            ):
                yield from (
                    batch[rows] for rows in split_texts_by_bytes(batch["text"], size)
                )


class _IndexedShard:
    """An FM-index over concatenated documents, each with a unique terminator, and their matches."""

    def __init__(self, texts: pa.Array) -> None:
        self._texts = texts
        self._words = split_words(texts)
        encoded_words = self._words.words.dictionary_encode()
        terminators = np.arange(len(texts))
        symbols = encoded_words.indices.to_numpy() + len(texts)
        self._vocabulary = encoded_words.dictionary
        self._offsets = self._words.offsets + np.arange(len(texts) + 1)
        self._index = FMIndex(np.insert(symbols, self._words.offsets[1:], terminators))
        self._hit_starts = self._hit_ends = np.empty(0, np.int64)
        self._item_ids: dict[int, set[str]] = defaultdict(set)

    def mark(self, items: pa.RecordBatch, window_words: int) -> None:
        """Search for all n-grams of a batch of benchmark items and record their matches."""
        words, _, offsets = split_words(items["text"])
        symbols = pc.add(
            pc.index_in(words, self._vocabulary), len(self._texts)
        ).fill_null(-1)
        n_words = np.diff(offsets)
        lengths = np.minimum(n_words, window_words)
        starts = concat_ranges(
            offsets[:-1], np.where(n_words > 0, n_words - lengths + 1, 0)
        )
        item_indices = find_segment_indices(offsets, starts)
        first_rows, counts = self._index.search(
            symbols.to_numpy(), starts, lengths[item_indices]
        )

        # Identical n-grams share a suffix array range and length, so each is located only once.
        item_ids_by_ngram: dict[tuple[int, int, int], set[str]] = defaultdict(set)
        item_ids = items["item_id"].to_pylist()
        for i in np.flatnonzero(counts):
            item_ids_by_ngram[first_rows[i], counts[i], lengths[item_indices[i]]].add(
                item_ids[item_indices[i]]
            )
        if not item_ids_by_ngram:
            return
        first_rows, counts, lengths = np.array(list(item_ids_by_ngram)).T
        positions = self._index.locate(concat_ranges(first_rows, counts))
        docs_by_ngram = np.split(
            find_segment_indices(self._offsets, positions), np.cumsum(counts)[:-1]
        )
        for matched_ids, doc_indices in zip(item_ids_by_ngram.values(), docs_by_ngram):
            for doc_index in set(doc_indices.tolist()):
                self._item_ids[doc_index] |= matched_ids
        self._hit_starts, self._hit_ends = merge_spans(
            np.append(self._hit_starts, positions),
            np.append(self._hit_ends, positions + np.repeat(lengths, counts)),
        )

    def findings(self) -> pa.Array:
        """Return a struct array with the contamination result for each document."""
        n_docs = len(self._texts)
        text_starts = flatten(self._texts)[1]
        doc_indices = find_segment_indices(self._offsets, self._hit_starts)
        first_words = self._hit_starts - doc_indices
        last_words = self._hit_ends - doc_indices - 1
        last_word_sizes = pc.binary_length(
            self._words.words.take(last_words)
        ).to_numpy()
        byte_spans = np.stack(
            [
                self._words.starts[first_words],
                self._words.starts[last_words] + last_word_sizes,
            ],
            1,
        )
        spans = [[]] * n_docs
        clean_texts = [None] * n_docs
        for doc_slice in find_equal_runs(doc_indices):
            doc_index = int(doc_indices[doc_slice.start])
            text = self._texts[doc_index].as_buffer().to_pybytes()
            byte_offsets = (
                byte_spans[doc_slice].ravel() - text_starts[doc_index]
            ).tolist()
            spans[doc_index], clean_texts[doc_index] = _remove_spans(text, byte_offsets)
        fields = {
            "n_words": np.diff(self._words.offsets),
            "n_hit": np.bincount(
                doc_indices, last_words - first_words + 1, n_docs
            ).astype(np.int64),
            "item_ids": pa.array(
                [sorted(self._item_ids.get(i, ())) for i in range(n_docs)],
                pa.list_(pa.string()),
            ),
            "spans": pa.array(spans, _SPANS_TYPE),
            "clean_text": pa.array(clean_texts, pa.string()),
        }
        return pa.record_batch(fields).to_struct_array()


def _remove_spans(
    text: bytes, byte_offsets: list[int]
) -> tuple[list[tuple[int, int]], str]:
    """Return code point spans and the remaining text, given alternating start/end byte offsets."""
    bounds = zip([0, *byte_offsets], [*byte_offsets, len(text)])
    parts = [text[start:end].decode(errors="replace") for start, end in bounds]
    char_offsets = np.cumsum([len(part) for part in parts]).tolist()
    return list(zip(char_offsets[::2], char_offsets[1::2])), "".join(parts[::2])
