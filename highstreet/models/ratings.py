"""Model star ratings as a global mean plus user and business bias offsets.

The offsets minimise squared error with an L2 penalty, which shrinks those with few ratings towards
zero (the baseline predictor of Koren, 2008). With one unknown per user and business, the linear
system is too large for one machine, so it is solved with distributed DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.models.holdout import HOLDOUT_YEAR, split_by_year
from highstreet.operators.adjacency import Adjacency
from highstreet.operators.linear_systems import conjugate_gradients
from highstreet.operators.ranking import numbered
from highstreet.operators.reviews import deduplicate_reviews
from highstreet.operators.rules import all_not_null
from highstreet.operators.skew import skew_join
from highstreet.session import run_concurrently
from highstreet.sources.readers import read_table
from highstreet.workspace import ScratchTable

_RATING_COLUMNS = ("user_id", "business_id", "stars")
_LOWEST_STARS, _HIGHEST_STARS = 1.0, 5.0


@dataclass(frozen=True)
class BiasModel:
    """A fitted baseline rating predictor.

    `users` contains `user_offset`; `businesses` contains `business_offset`, `reviews` and `rating`.
    """

    mean: float
    users: DataFrame
    businesses: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `predicted_stars`. Unseen users and businesses get an offset of zero."""
        joined = skew_join(pairs, self.users, "user_id", "left")
        joined = skew_join(joined, self.businesses, "business_id", "left")
        stars = (
            self.mean + F.zeroifnull("user_offset") + F.zeroifnull("business_offset")
        )
        clipped_stars = F.greatest(
            F.least(stars, F.lit(_HIGHEST_STARS)), F.lit(_LOWEST_STARS)
        )
        return joined.select(*pairs.columns, clipped_stars.alias("predicted_stars"))


def fit_bias_model(ratings: DataFrame, penalty: float, tolerance: float) -> BiasModel:
    """Fit offsets to (`user_id`, `business_id`, `stars`) rows, each within `tolerance` of its optimum.

    User offsets have a closed-form solution given the business offsets. Substituting it leaves a
    smaller, better-conditioned system in the business offsets alone.
    """
    if penalty <= 0:
        raise ValueError("Without a positive penalty the offsets are not unique.")
    ratings_table = ScratchTable(
        ratings.select(*_RATING_COLUMNS), "ratings", mean=F.avg("stars")
    )
    global_mean = ratings_table.metrics["mean"] or (_LOWEST_STARS + _HIGHEST_STARS) / 2

    def aggregate_ratings(id_column: str) -> DataFrame:
        totals = ratings_table.rows.groupBy(id_column).agg(
            F.count("*").alias("reviews"),
            F.avg("stars").alias("rating"),
            F.sum(F.col("stars") - global_mean).alias("excess"),
            (F.count("*") + float(penalty)).alias("weight"),
        )
        return numbered(totals, "node").rows

    spark = ratings.sparkSession
    users, businesses = run_concurrently(
        spark, aggregate_ratings, ["user_id", "business_id"]
    )
    edges = skew_join(
        ratings_table.rows,
        users.select("user_id", F.col("node").alias("user")),
        "user_id",
    )
    edges = numbered(
        skew_join(edges, businesses, "business_id").select("node", "user"), "arc"
    ).rows
    edge_lists = [
        edges.toDF("node", "neighbour", "arc"),
        edges.toDF("neighbour", "node", "arc"),
    ]
    to_users, to_businesses = run_concurrently(
        spark, lambda df: Adjacency(df, ratings_table.size), edge_lists
    )

    def compute_user_means(business_values: DataFrame) -> DataFrame:
        regularised_mean = F.sum("value") / (F.count("*") + float(penalty))
        return (
            to_users.send(business_values)
            .groupBy("node")
            .agg(regularised_mean.alias("value"))
        )

    def with_user_sums(df: DataFrame, user_values: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(f"user_{name}") for name in user_values.columns[1:])
        return df.join(
            to_businesses.send(user_values).groupBy("node").agg(*sums), "node"
        )

    def multiply(df: DataFrame, vector: Column) -> DataFrame:
        propagated = with_user_sums(
            df, compute_user_means(df.select("node", vector.alias("value")))
        )
        product = F.col("weight") * vector - F.col("user_value")
        return propagated.withColumn("product", product).drop("user_value")

    unadjusted_offset = F.col("excess") / F.col("weight")
    shrinkage_factor = (F.col("reviews") / F.col("weight")).alias("uptake")
    business_totals = with_user_sums(
        businesses,
        users.select("node", unadjusted_offset.alias("offset"), shrinkage_factor),
    )
    system = business_totals.selectExpr(
        "node",
        "weight",
        "weight - user_uptake AS row_sum",
        "excess - user_offset AS target",
    )
    business_offsets = conjugate_gradients(system, multiply, tolerance)
    return BiasModel(
        global_mean,
        users.join(compute_user_means(business_offsets), "node").select(
            "user_id", (unadjusted_offset - F.col("value")).alias("user_offset")
        ),
        businesses.join(business_offsets, "node").select(
            "business_id", "reviews", "rating", F.col("value").alias("business_offset")
        ),
    )


def rating_bias_adjusted(
    spark: SparkSession, data_dir: str, penalty: float = 5.0
) -> DataFrame:
    """Return each business's mean rating and a rating adjusted for reviewer bias and sample size."""
    reviews = read_table(spark, data_dir, "reviews").filter(
        all_not_null(_RATING_COLUMNS)
    )
    model = fit_bias_model(
        deduplicate_reviews(reviews, *_RATING_COLUMNS), penalty, tolerance=1e-8
    )
    return model.businesses.select(
        "business_id",
        F.col("reviews").alias("num_reviews"),
        F.col("rating").alias("average_rating"),
        (model.mean + F.col("business_offset")).alias("adjusted_rating"),
    )


def star_rating_prediction(
    spark: SparkSession,
    data_dir: str,
    holdout_year: int = HOLDOUT_YEAR,
    penalty: float = 3.0,
) -> DataFrame:
    """Predict stars for reviews from `holdout_year` onwards, training only on earlier ratings."""
    reviews = read_table(spark, data_dir, "reviews").filter(
        all_not_null(_RATING_COLUMNS)
    )
    train_df, holdout_df = split_by_year(reviews, holdout_year)
    model = fit_bias_model(
        deduplicate_reviews(train_df, *_RATING_COLUMNS), penalty, tolerance=0.01
    )
    return model.predict(deduplicate_reviews(holdout_df, *_RATING_COLUMNS))
