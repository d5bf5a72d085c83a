"""Recommend businesses by their popularity among users with the same home state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, desc, expr, isnull, lit

from starloom.operators.joins import lookup_join
from starloom.operators.ranking import top_n_per_group
from starloom.operators.running import OrderedSlices
from starloom.operators.sizing import task_count
from starloom.plans.models.holdout import split_reviews
from starloom.sources.scratch import materialize
from starloom.sources.tables import read_table

# State ranking keys are prefixed so that no state name can collide with this key.
_OVERALL_RANKING = "overall"


def recommend(reviews: DataFrame, top_k: int = 10) -> DataFrame:
    """Return up to ``top_k`` of the highest-scoring businesses that each user has not reviewed.

    A user's home state is the one where they reviewed the most businesses. A business's score is
    its number of reviewers from that home state. If it has none, it falls back to a score below 1
    based on overall popularity.

    For a user with n reviewed businesses, the top unseen ones are within the first n + ``top_k``
    entries of a ranking. The result is therefore exact, and the cost scales with the number of
    interactions rather than with users times businesses.
    """
    interactions = materialize(
        reviews.groupBy("user_id", "gmap_id").agg(F.min("state").alias("state"))
    )
    users = materialize(
        interactions.groupBy("user_id", "state")
        .count()
        .groupBy("user_id")
        .agg(
            expr("concat('state ', min(struct(-count, state)).state) AS chart"),
            (F.sum("count") + top_k).alias("depth"),
        )
    )
    rankings = _build_rankings(interactions, users)

    ranking_sizes = rankings.groupBy("chart").agg(count("*").alias("length"))
    ranking_keys = (
        f"if(length < depth, array(chart, '{_OVERALL_RANKING}'), array(chart))"
    )
    user_rankings = lookup_join(users, ranking_sizes, ["chart"])
    user_rankings = user_rankings.selectExpr(
        "user_id", "depth", f"explode({ranking_keys}) AS chart"
    )
    candidates = lookup_join(
        _explode_ranks(user_rankings), rankings, ["chart", "rank"], "inner"
    )
    unseen = (
        candidates.select("user_id", "gmap_id", "score")
        .unionByName(
            interactions.select("user_id", "gmap_id"), allowMissingColumns=True
        )
        .groupBy("user_id", "gmap_id")
        .agg(
            F.max("score").alias("score"), bool_or(isnull("score")).alias("is_reviewed")
        )
        .filter("NOT is_reviewed")
    )
    recommendations = top_n_per_group(
        unseen, ["user_id"], [desc("score"), "gmap_id"], top_k
    )
    return recommendations.select("user_id", "place", "gmap_id", "score")


def _build_rankings(interactions: DataFrame, users: DataFrame) -> DataFrame:
    """Build the per-state and overall business rankings, with ``score`` and 1-based ``rank``."""
    by_state = (
        lookup_join(interactions, users, ["user_id"], "inner")
        .groupBy("chart", "gmap_id")
        .count()
    )
    overall = by_state.groupBy("gmap_id").agg(
        expr("sum(count) / (sum(count) + 1) AS score")
    )
    scores = by_state.selectExpr(
        "chart", "gmap_id", "double(count) AS score"
    ).unionByName(overall.withColumn("chart", lit(_OVERALL_RANKING)))
    scores = materialize(scores).withColumn("descending", -col("score"))
    slices = OrderedSlices(scores, ["chart"], ["descending", "gmap_id"])
    return materialize(slices.running_sums(scores, rank=lit(1)).drop("descending"))


def _explode_ranks(user_rankings: DataFrame, chunk_size: int = 10_000) -> DataFrame:
    """Explode ranks 1 to ``depth``, repartitioning by chunk to avoid skew from heavy users."""
    chunks = user_rankings.withColumn(
        "first", expr(f"explode(sequence(1L, depth, {chunk_size}))")
    )
    ranks = f"explode(sequence(first, least(first + {chunk_size - 1}, depth))) AS rank"
    repartitioned = chunks.repartition(
        task_count(user_rankings.sparkSession), "user_id", "first"
    )
    return repartitioned.selectExpr("user_id", "chart", ranks)


def business_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommend ten businesses that each user has not reviewed, using training rows only."""
    reviews = read_table(spark, tables_dir, "review_records").dropna(
        subset=["user_id", "gmap_id"]
    )
    training, _ = split_reviews(reviews)
    return recommend(training)
