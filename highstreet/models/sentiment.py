"""Sentiment models trained on review text, with labels derived from star ratings."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.functions.text import words
from highstreet.models.holdout import HOLDOUT_YEAR, split_by_year
from highstreet.operators.reviews import deduplicate_reviews, build_binary_labels
from highstreet.sources import files, sinks
from highstreet.sources.readers import read_table
from highstreet.workspace import ScratchTable, new_scratch_path

# Tokenise a negation with the following word, so "not good" is a separate feature from "good".
_TERM_PATTERN = r"(?:(?:not|no|never) )?\p{L}+"
# Feature hashing keeps the model size fixed regardless of vocabulary size.
_NUM_HASH_FEATURES = 2**17


def train_sentiment_model(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression on hashed terms, using the `text` and `label` columns.

    One empty text per label is added as a prior, so a model can be fitted to any training set.
    """
    prior = train_df.sparkSession.range(2, numPartitions=1).select(F.lit(""), "id")
    stages = [
        RegexTokenizer(
            inputCol="text", outputCol="terms", pattern=_TERM_PATTERN, gaps=False
        ),
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
            binary=True,
        ),
        LogisticRegression(regParam=0.02, maxIter=20, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(train_df.select("text", "label").union(prior))


def with_positive_probability(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the model's `positive_probability`, dropping rows with a null `text`."""
    scored = model.transform(df.filter(F.col("text").isNotNull()))
    positive_probability = vector_to_array(F.col("probability"))[1]
    return scored.select(
        *df.columns, positive_probability.alias("positive_probability")
    )


def review_sentiment_model(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    holdout_year: int = HOLDOUT_YEAR,
) -> DataFrame:
    """Train on reviews before `holdout_year`, score all tips, and return the scored holdout reviews.

    The model and scored tips are saved under `output_root` as "model" and "tips". All scoring uses
    the reloaded model, so the returned predictions also test the saved artifact.
    """
    output_root = output_root or new_scratch_path(spark, "sentiment-model")
    model_path = files.join_path(output_root, "model")
    tips_path = files.join_path(output_root, "tips")
    sinks.require_absent(spark, [model_path, tips_path])

    reviews = build_binary_labels(read_table(spark, data_dir, "reviews"))
    train_df, holdout_df = split_by_year(reviews, holdout_year)
    train_sentiment_model(deduplicate_reviews(train_df, "text", "label")).save(
        model_path
    )
    model = PipelineModel.load(model_path)

    tips = with_positive_probability(read_table(spark, data_dir, "tips"), model)
    sinks.write(tips, tips_path, "parquet")
    return deduplicate_reviews(
        with_positive_probability(holdout_df, model), "label", "positive_probability"
    )


def learned_word_polarity(
    spark: SparkSession, data_dir: str, output: str | None = None, min_reviews: int = 20
) -> DataFrame:
    """Build a sentiment lexicon by comparing word frequencies in positive and negative reviews.

    Writes `word` and `polarity` to `output` as a drop-in replacement for `sentiment_words`. The
    result also includes each word's existing `sentiment_words` value as `listed_polarity`.
    """
    # Append a null sentinel to every review to compute the per-label totals in the same pass.
    review_words = F.array_append(
        F.array_distinct(words("text")), F.lit(None).cast("string")
    )
    counts = ScratchTable(
        deduplicate_reviews(
            build_binary_labels(read_table(spark, data_dir, "reviews")), "text", "label"
        )
        .select("label", F.explode(review_words).alias("word"))
        .groupBy("word")
        .agg(
            F.count_if(F.col("label") == 1).alias("positive_reviews"),
            F.count_if(F.col("label") == 0).alias("negative_reviews"),
        )
        .filter(F.col("positive_reviews") + F.col("negative_reviews") >= min_reviews),
        "word-counts",
        positive=F.max("positive_reviews"),
        negative=F.max("negative_reviews"),
    )
    positive_rate, negative_rate = (
        F.try_divide(f"{sentiment}_reviews", F.lit(counts.metrics[sentiment] or 0))
        for sentiment in ("positive", "negative")
    )
    learned_lexicon = counts.rows.withColumn(
        "polarity", (positive_rate - negative_rate) / (positive_rate + negative_rate)
    ).dropna()
    output = output or new_scratch_path(spark, "learned-words")
    sinks.write(learned_lexicon.select("word", "polarity"), output, "parquet")
    existing_lexicon = read_table(spark, data_dir, "sentiment_words").toDF(
        "word", "listed_polarity"
    )
    return learned_lexicon.join(existing_lexicon, "word", "left")
