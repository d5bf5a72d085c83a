"""Model ratings as a global mean plus a business bias and a user bias."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit

from starloom.functions.reviews import NEUTRAL_RATING, clamp_rating, is_rated
from starloom.operators.bipartite import BipartiteGraph
from starloom.operators.joins import lookup_join, lookup_join_all
from starloom.plans.models.holdout import split_reviews
from starloom.sources.scratch import materialize
from starloom.sources.tables import read_table


@dataclass(frozen=True)
class RatingBiasModel:
    """``businesses`` and ``users`` hold the rated_count, avg_rating and offset (bias) per id."""

    mean: float
    businesses: DataFrame
    users: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, iterations: int = 10, damping: float = 5
    ) -> RatingBiasModel:
        """Fit business and user biases alternately, each on the other's residuals.

        ``damping`` is a pseudo-count of average ratings that shrinks low-count biases toward zero.
        """
        pairs = ratings.groupBy("user_id", "gmap_id")
        pairs = pairs.agg(count("*").alias("rows"), F.sum("rating").alias("stars"))
        graph = BipartiteGraph(pairs, "user_id", "gmap_id")
        avg_rating = F.sum("stars") / F.sum("rows")
        mean = graph.links.agg(avg_rating).first()[0] or NEUTRAL_RATING
        residual = col("stars") - col("rows") * (col("offset") + mean)
        bias_aggs = [
            F.sum("rows").alias("rated_count"),
            avg_rating.alias("avg_rating"),
            (F.sum(residual) / (F.sum("rows") + damping)).alias("offset"),
        ]
        initial = (
            graph.links.withColumn("offset", lit(0.0))
            .groupBy("gmap_id")
            .agg(*bias_aggs)
        )
        with graph:
            businesses = graph.bounce(
                initial, "gmap_id", 2 * (iterations - 1), *bias_aggs
            )
        with_bias = lookup_join(
            graph.links, businesses.select("gmap_id", "offset"), ["gmap_id"]
        )
        users = with_bias.groupBy("user_id").agg(*bias_aggs)
        return cls(mean, businesses, users)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_rating``, using zero bias for ids not seen in training."""
        users = materialize(self.users.selectExpr("user_id", "offset AS of_user"))
        businesses = self.businesses.selectExpr("gmap_id", "offset AS of_business")
        with_biases = lookup_join_all(pairs, user_id=users, gmap_id=businesses)
        estimate = expr("coalesce(of_user, 0) + coalesce(of_business, 0)") + self.mean
        return with_biases.select(
            *pairs.columns, clamp_rating(estimate).alias("predicted_rating")
        )


def select_valid_ratings(review_records: DataFrame) -> DataFrame:
    rated = review_records.filter(
        isnotnull("user_id") & isnotnull("gmap_id") & is_rated()
    )
    return rated.select("user_id", "gmap_id", "review_time", "rating")


def bias_adjusted_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each business's rating adjusted for user bias."""
    model = RatingBiasModel.fit(
        select_valid_ratings(read_table(spark, tables_dir, "review_records"))
    )
    adjusted = (col("offset") + model.mean).alias("adjusted_rating")
    return model.businesses.select("gmap_id", "rated_count", "avg_rating", adjusted)


def rating_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each held-out review's rating from its user and business alone."""
    ratings = select_valid_ratings(read_table(spark, tables_dir, "review_records"))
    training, holdout = split_reviews(ratings)
    return RatingBiasModel.fit(training, iterations=3, damping=3).predict(holdout)
