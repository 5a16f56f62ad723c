"""Sentiment polarity scoring and classification as positive, neutral or negative.

A scorer is any function from a text column to a polarity column between -1 and 1. The built-in
scorers run inside the JVM; `python_scorer` and `batch_scorer` wrap external libraries.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from highstreet.functions.lists import array_mean, evaluate_once
from highstreet.functions.text import words

Scorer = Callable[[Column], Column]

# Polarities from -0.1 to 0.1 inclusive are neutral.
NEUTRAL_THRESHOLD = 0.1
# "Not good" is milder than "bad", so negation halves a polarity as well as reversing it.
NEGATION_FACTOR = -0.5


def sentiment_class(polarity: Column, threshold: float = NEUTRAL_THRESHOLD) -> Column:
    """Classify a polarity as 1 (positive), -1 (negative) or 0 (neutral or null)."""
    return F.when(polarity > threshold, 1).when(polarity < -threshold, -1).otherwise(0)


def make_word_lookup(lexicon: Mapping[str, float]) -> Callable[[Column], Column]:
    """Build a lookup function for a small lexicon that returns null for unknown words.

    Spark scans a map linearly but evaluates ``IN`` with a hash set, so membership is checked first.
    """
    lookup_map = F.from_json(F.lit(json.dumps(dict(lexicon))), "map<string,double>")
    return lambda word: F.when(
        word.isin(list(lexicon)), F.try_element_at(lookup_map, word)
    )


def word_list_scorer(polarities: Mapping[str, float]) -> Scorer:
    """Build a scorer that averages the polarity of lexicon words, including repeats; 0 if none."""
    get_polarity = make_word_lookup(polarities)
    return lambda text: mean_score(F.transform(words(text), get_polarity))


def negation_scorer(polarities: Mapping[str, float]) -> Scorer:
    """Build a scorer like `word_list_scorer` that negates any word directly following "not"."""
    get_polarity = make_word_lookup(polarities)

    def score_tokens(tokens: Column) -> Column:
        return F.transform(
            tokens, lambda word, i: get_polarity(word) * negation_weight(tokens, i)
        )

    return lambda text: mean_score(evaluate_once(words(text), score_tokens))


def negation_weight(tokens: Column, index: Column) -> Column:
    """Return `NEGATION_FACTOR` if the token at `index` follows "not", otherwise 1."""
    return F.when(F.get(tokens, index - 1) == "not", NEGATION_FACTOR).otherwise(1.0)


def mean_score(scores: Column) -> Column:
    """Return the mean of the non-null scores, or 0 if there are none."""
    return F.coalesce(array_mean(F.array_compact(scores)), F.lit(0.0))


def batch_scorer(score_texts: Callable[[pd.Series], pd.Series]) -> Scorer:
    """Build a scorer from a function that maps a pandas Series of texts to their polarities.

    The function runs on the executors, one Arrow batch at a time, and never receives a null text.
    """

    def polarity(texts: pd.Series) -> pd.Series:
        non_null_texts = texts.dropna()
        values = list(score_texts(non_null_texts)) if len(non_null_texts) else []
        scores = pd.Series(values, index=non_null_texts.index, dtype="float64")
        if not scores.between(-1, 1).all():
            raise ValueError("A scorer must return polarities between -1 and 1.")
        return scores.reindex(texts.index, fill_value=0.0)

    return lambda text: F.pandas_udf(polarity, "double")(text)


def python_scorer(score_text: Callable[[str], float]) -> Scorer:
    """Build a scorer from a function that maps a single text to its polarity."""
    return batch_scorer(lambda texts: texts.map(score_text))
