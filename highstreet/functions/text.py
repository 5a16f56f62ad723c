"""Tokenization of text into words, sentences and n-grams."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from highstreet.functions.lists import evaluate_once


def words(text: Column | str) -> Column:
    """Lowercase the text and extract the tokens matching ``[a-z]+``, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z]+"), 0)


def sentences(text: Column | str) -> Column:
    """Split text into sentences on full stops, exclamation marks and question marks."""
    return F.regexp_extract_all(text, F.lit("[^.!?]+"), 0)


def word_ngrams(tokens: Column, n: int) -> Column:
    """Return all overlapping n-grams of `tokens` as space-separated strings."""

    def build_ngrams(items: Column) -> Column:
        start_tokens = F.slice(items, 1, F.greatest(F.size(items) - (n - 1), F.lit(0)))
        return F.transform(
            start_tokens,
            lambda _, i: F.concat_ws(
                " ", *(F.get(items, i + offset) for offset in range(n))
            ),
        )

    return evaluate_once(tokens, build_ngrams)
