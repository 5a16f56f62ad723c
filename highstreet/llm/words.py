"""Tokenise text for phrase matching. A word is a run of digits, letters or non-ASCII characters."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from highstreet.llm.buffers import to_binary_array, flatten, lengths_to_offsets

# `bytes.translate` table that lowercases A-Z and maps every non-word byte to a space.
CASE_FOLD_TABLE = bytes(
    code if code > 0x7F or chr(code).isalnum() else 0x20 for code in range(256)
).lower()


class Words(NamedTuple):
    """A tokenised batch of texts.

    `words` holds all tokens, `starts` their byte positions in the concatenated texts, and `offsets`
    the index of each text's first token.
    """

    words: pa.Array
    starts: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split a batch of texts into words, lowercasing A-Z. Null texts produce no words."""
    data, offsets = flatten(texts)
    case_folded = np.frombuffer(data.tobytes().translate(CASE_FOLD_TABLE), np.uint8)
    in_word = case_folded != 0x20
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    words = to_binary_array(
        case_folded.compress(in_word), lengths_to_offsets(ends - starts + 1)
    )
    return Words(words, starts, np.searchsorted(starts, offsets))
