"""Add sentiment scores and vibe keywords to any DataFrame with a `text` column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from highstreet.functions.lists import evaluate_once
from highstreet.functions.sentiment import (
    Scorer,
    negation_scorer,
    negation_weight,
    sentiment_class,
    word_list_scorer,
)
from highstreet.functions.text import words
from highstreet.functions.vibes import VIBES, Taxonomy, vibe_keywords
from highstreet.operators.skew import skew_join

INLINE_WORD_LIMIT = 2000


class WordList:
    """A (`word`, `polarity`) lexicon that scores text by the mean polarity of its matching words.

    Lexicons of up to `inline_limit` words are inlined as the `scorer` expression, so scoring needs
    no shuffle. Larger ones are joined to the tokenised text, with identical results.
    With `negation`, a word that follows "not" counts as negated.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        negation: bool = False,
        inline_limit: int = INLINE_WORD_LIMIT,
    ) -> None:
        self._table = lexicon.select("word", "polarity")
        self._negation = negation
        entries = self._table.take(inline_limit + 1)
        build_scorer = negation_scorer if negation else word_list_scorer
        self.scorer: Scorer | None = (
            build_scorer(dict(entries)) if len(entries) <= inline_limit else None
        )

    def with_polarity(self, texts: DataFrame) -> DataFrame:
        """Add `polarity`, defaulting to 0 when no words match the lexicon."""
        if self.scorer:
            return texts.withColumn("polarity", self.scorer(F.col("text")))
        keyed = texts.withColumn("text_key", F.unhex(F.sha2("text", 256)))
        # Duplicate texts repeat every word equally, so they do not affect the mean.
        occurrences = keyed.select(
            "text_key", F.inline(evaluate_once(words("text"), self._weighted))
        )
        polarities = (
            skew_join(occurrences, self._table, "word")
            .groupBy("text_key")
            .agg(F.avg(F.col("polarity") * F.col("weight")).alias("polarity"))
        )
        scored = skew_join(keyed, polarities, "text_key", "left")
        return scored.fillna({"polarity": 0.0}).drop("text_key")

    def _weighted(self, tokens: Column) -> Column:
        def attach_weight(word: Column, index: Column) -> Column:
            weight = negation_weight(tokens, index) if self._negation else F.lit(1.0)
            return F.struct(word.alias("word"), weight.alias("weight"))

        return F.transform(tokens, attach_weight)


# Supported polarity models: a lexicon table, or any scorer from `functions.sentiment`.
Sentiment = WordList | Scorer


def with_sentiment(texts: DataFrame, sentiment: Sentiment) -> DataFrame:
    """Add `polarity`, from -1 to 1, and its class `sentiment_score`, which is -1, 0 or 1."""
    if isinstance(sentiment, WordList):
        scored = sentiment.with_polarity(texts)
    else:
        scored = texts.withColumn("polarity", sentiment(F.col("text")))
    return scored.withColumn("sentiment_score", sentiment_class(F.col("polarity")))


def label_texts(
    texts: DataFrame, sentiment: Sentiment, taxonomy: Taxonomy = VIBES
) -> DataFrame:
    """Add `vibe_keywords` and `sentiment_score`."""
    with_vibes = texts.withColumn("vibe_keywords", vibe_keywords("text", taxonomy))
    return with_sentiment(with_vibes, sentiment).drop("polarity")
