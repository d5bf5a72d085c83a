"""Reviewer segmentation with k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, isnotnull, lit, log, stddev_pop

from starloom.functions.reviews import has_picture, has_text, is_rated
from starloom.sources.scratch import materialize
from starloom.sources.tables import read_table

_FEATURE_COLUMNS = ["review_count", "avg_rating", "text_rate", "picture_rate"]
_MIN_STDDEV = 1e-12


def build_user_features(review_records: DataFrame) -> DataFrame:
    return (
        review_records.filter(isnotnull("user_id") & is_rated())
        .groupBy("user_id")
        .agg(
            count("*").alias("review_count"),
            avg("rating").alias("avg_rating"),
            avg(has_text().cast("int")).alias("text_rate"),
            avg(has_picture().cast("int")).alias("picture_rate"),
        )
    )


def segment_users(
    user_features: DataFrame, n_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add each user's ``segment`` by clustering standardised features, with log review count.

    Most users have few reviews, so many share a feature vector. Fitting on the distinct vectors,
    weighted by user count, optimises the same objective on far fewer rows.
    """
    user_features = materialize(user_features)
    cols = [log(_FEATURE_COLUMNS[0]), *map(F.col, _FEATURE_COLUMNS[1:])]
    moments = user_features.agg(array(*map(avg, cols)), array(*map(stddev_pop, cols)))
    means, stddevs = moments.first()
    standardised = [
        (col - mean) / stddev
        for col, mean, stddev in zip(cols, means, stddevs)
        if stddev is not None and stddev > _MIN_STDDEV
    ]
    if not standardised:
        return user_features.withColumn("segment", lit(0))

    feature_vector = array_to_vector(array(*standardised))
    points = (
        user_features.groupBy(*_FEATURE_COLUMNS)
        .count()
        .withColumn("features", feature_vector)
    )
    kmeans = KMeans(k=n_segments, weightCol="count", predictionCol="segment", seed=seed)
    model = kmeans.setMaxIter(50).setTol(0.01).fit(points)
    return model.transform(user_features.withColumn("features", feature_vector)).drop(
        "features"
    )


def reviewer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster reviewers into five segments by activity, mean rating, and text and picture rates."""
    return segment_users(
        build_user_features(read_table(spark, tables_dir, "review_records"))
    )
