"""Batch tokenization using a Hugging Face `tokenizers` file.

Byte-pair encoding never merges across word boundaries, and words repeat throughout a corpus. Each
worker therefore encodes a distinct word once and assembles each text's token ids from a cache.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from highstreet.llm.buffers import to_binary_array, flatten

# Maps texts to their concatenated token ids (little-endian uint32) and the text boundary offsets.
Encode = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_MAX_TOKENIZER_BYTES = 64 << 20
_WORD_CACHE_BYTES = 28 << 20
_WORDS_PER_CALL = 1024
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
# Fall back to whole-text encoding if encoding this sample word by word gives different token ids.
_PROBE_TEXT = (
    "It's 12.5,  or\n\n\tnot!! Café, naïve  (we'll see).\r\nA b  c; Straße: 語 語? "
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def make_document_encoder(spark: SparkSession, path: str, end_id: int) -> Encode:
    """Build an executor-side function that tokenizes each text and appends `end_id`.

    Null is treated as empty. The tokenizer file is read on the driver and broadcast, so executors
    need no local copy. No special tokens are added, and padding and truncation are disabled
    regardless of the file's settings.
    """
    if os.path.getsize(path) > _MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer")
    definition = spark.sparkContext.broadcast(Path(path).read_text("utf-8"))

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        token_ids, offsets = _get_worker_encoder(definition.value).encode(texts)
        ids_with_eos = np.insert(token_ids, offsets[1:], end_id).astype(
            "<u4", copy=False
        )
        return ids_with_eos, offsets + np.arange(len(offsets))

    return encode


def get_max_token_id(path: str) -> int:
    """Return the largest token id in the tokenizer's vocabulary."""
    return max(Tokenizer.from_file(path).get_vocab().values())


class CachedWordEncoder:
    """A tokenizer wrapper that caches token ids per word, evicting to fit in `memory_bytes`."""

    def __init__(self, definition: str, memory_bytes: int = _WORD_CACHE_BYTES) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._memory_bytes = memory_bytes
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = pa.array(
            [_PROBE_TEXT + "".join(f"a {token.content} b" for token in added_tokens)]
        )
        self._by_word = True
        self._by_word = (
            self.encode(probe)[0].tolist() == self._encode_each(probe)[0].as_py()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the text boundary offsets."""
        data, offsets = flatten(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        # Put cached words first so their dictionary indices stay stable.
        num_cached = len(self._words)
        dict_array = pa.concat_arrays(
            [self._words, to_binary_array(data, word_offsets)]
        ).dictionary_encode()
        self._words = dict_array.dictionary
        batch_starts = range(num_cached, len(self._words), _WORDS_PER_CALL)
        new_ids = [
            self._encode_each(self._words[i : i + _WORDS_PER_CALL])
            for i in batch_starts
        ]
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        token_ids = self._ids.take(dict_array.indices[num_cached:])
        while self._words.nbytes + self._ids.nbytes > self._memory_bytes and len(
            self._words
        ):
            # Frequent words tend to be cached early, so evict the newest entries.
            num_retained = len(self._words) * 3 // 4
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
        token_offsets = token_ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, offsets)
        ]
        return token_ids.values.to_numpy(), token_offsets.astype(np.int64)

    def _encode_each(self, segments: pa.Array) -> pa.Array:
        texts = [
            segment.decode(errors="replace")
            for segment in segments.cast(pa.binary()).to_pylist()
        ]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> CachedWordEncoder:
    # Spark already runs one task per core, so tokenizer threads would oversubscribe the CPU.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachedWordEncoder(definition)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark offsets where whitespace follows a visible character or punctuation follows a letter.

    Characters that could be Unicode whitespace count as neither visible nor whitespace, since
    missing a boundary is harmless.
    """
    is_space = (data == 0x20) | (data - np.uint8(0x09) < 5)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_visible = data - np.uint8(0x21) < 0x5E
    # Also include two-byte UTF-8 characters from U+00C0 onward, none of which are whitespace.
    is_visible[1:] |= data[:-1] - np.uint8(0xC3) < 0x1D
    is_punctuation = np.logical_or.reduce([data == mark for mark in b".,!?;:"])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_visible[:-1] & is_space[1:] | is_letter[:-1] & is_punctuation[1:]
    )
    return is_boundary
