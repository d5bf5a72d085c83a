"""Publish a flat table of processed reviews for downstream teams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnull,
    length,
    sha2,
    struct,
    when,
)

from starloom.functions import epoch
from starloom.functions.reviews import valid_rating
from starloom.session import run_concurrently
from starloom.sources.scratch import new_temp_path
from starloom.sources.tables import read_table, replace_table


def invalid_reason() -> Column:
    """Return a review record's first validation failure, or null if it is valid."""
    return (
        when(isnull("gmap_id"), "null_gmap_id")
        .when(isnull("user_id"), "null_user_id")
        .when(
            ~epoch.is_valid_epoch_ms("review_time").eqNullSafe(True), "bad_review_time"
        )
        .when(valid_rating().isNull(), "bad_rating")
    )


def processed_reviews(review_records: DataFrame) -> DataFrame:
    """Return the latest valid version of each review, with an ID hashed from its natural key."""
    key_columns = ["gmap_id", "user_id", "review_time"]
    reviews = (
        review_records.filter(invalid_reason().isNull())
        .groupBy(*key_columns)
        .agg(
            F.max(struct("loaded_at", "rating", "text")).alias("latest"),
            count("*").alias("version_count"),
        )
    )
    # The length prefix prevents collisions when IDs contain the separator.
    hash_input = concat_ws(":", length("gmap_id"), *key_columns)
    return reviews.select(
        sha2(hash_input, 256).alias("review_id"),
        col("gmap_id").alias("product_id"),
        col("user_id").alias("reviewer_id"),
        "review_time",
        "latest.rating",
        col("latest.text").alias("review_text"),
        epoch.to_date("review_time").alias("review_date"),
        "version_count",
    )


def publish_reviews(review_records: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the processed reviews table and the quarantine table of invalid records."""
    invalid = review_records.withColumn("reason", invalid_reason()).filter(
        "reason IS NOT NULL"
    )
    published, _ = run_concurrently(
        review_records.sparkSession,
        lambda: replace_table(
            processed_reviews(review_records), f"{output_dir}/processed_reviews"
        ),
        lambda: replace_table(invalid, f"{output_dir}/invalid_reviews"),
    )
    return published


def published_reviews(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the latest valid version of each review, with a unique ID."""
    records = read_table(spark, tables_dir, "review_records")
    return publish_reviews(records, output_dir or new_temp_path(spark, "published"))
