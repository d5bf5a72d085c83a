"""Reviewer analytics: profiles, cohort retention and term frequencies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    expr,
    grouping,
    isnotnull,
    month,
    trunc,
    year,
)

from starloom.functions import epoch, text
from starloom.functions.reviews import valid_rating
from starloom.operators.sizing import ensure_parallelism
from starloom.sources.tables import read_table


def profile_users(review_records: DataFrame) -> DataFrame:
    """Profile each ``user_id`` in a single pass, with grouping sets on business, name and state."""
    dimensions = ["gmap_id", "name", "state"]
    dimension_stats = (
        review_records.filter("user_id IS NOT NULL")
        .groupingSets([["user_id", dim] for dim in dimensions], "user_id", *dimensions)
        .agg(
            (grouping("state") == 0).alias("by_state"),
            count("*").alias("reviews"),
            count(valid_rating()).alias("rated"),
            F.sum(valid_rating()).alias("stars"),
            F.min("review_time").alias("first_time"),
            F.max("review_time").alias("last_time"),
            F.max("loaded_at").alias("loaded_at"),
        )
    )
    return dimension_stats.groupBy("user_id").agg(
        expr("sum(if(by_state, reviews, 0)) AS review_count"),
        expr("count(gmap_id) AS business_count"),
        expr("count(name) AS name_count"),
        expr(
            "max(if(name IS NULL, NULL, struct(loaded_at, name))).name AS latest_name"
        ),
        expr("min(if(by_state, struct(-reviews, state), NULL)).state AS home_state"),
        expr("try_divide(sum(stars), sum(rated)) AS avg_rating"),
        expr("min(first_time) AS first_review_time"),
        expr("max(last_time) AS last_review_time"),
    )


def compute_cohort_retention(review_records: DataFrame) -> DataFrame:
    """Compute monthly cohort retention. Window partitions hold at most one row per month."""
    active_months = (
        review_records.filter(
            isnotnull("user_id") & epoch.is_valid_epoch_ms("review_time")
        )
        .select("user_id", trunc(epoch.to_date("review_time"), "month").alias("active"))
        .distinct()
    )
    first_month = F.min("active").over(Window.partitionBy("user_id"))
    year_diff = year("active") - year("cohort_month")
    elapsed_months = 12 * year_diff + month("active") - month("cohort_month")
    # Every user is active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_reviewers").over(Window.partitionBy("cohort_month"))
    return (
        active_months.withColumn("cohort_month", first_month)
        .groupBy("cohort_month", elapsed_months.alias("months_since"))
        .agg(count("*").alias("active_reviewers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_reviewers") / col("cohort_size"))
    )


def compare_terms_by_rating(
    review_records: DataFrame, min_reviews: int = 20
) -> DataFrame:
    """Compute each word's smoothed document frequency ratio of 1-2 star to 4-5 star reviews."""
    is_low = col("rating").between(1, 2)
    reviews = review_records.filter(
        isnotnull("text") & (is_low | col("rating").between(4, 5))
    )
    reviews = reviews.select("text", is_low.alias("is_low"))

    def smoothed_odds(pseudocount: int) -> Column:
        return expr(
            f"(count_if(is_low) + {pseudocount}) / (count_if(NOT is_low) + {pseudocount})"
        )

    overall_odds = reviews.agg(smoothed_odds(2)).scalar()
    return (
        ensure_parallelism(reviews)
        .select("is_low", explode(array_distinct(text.words("text"))).alias("word"))
        .groupBy("word")
        .agg(
            expr("count_if(is_low) AS low_reviews"),
            expr("count_if(NOT is_low) AS high_reviews"),
            smoothed_odds(1).alias("odds"),
        )
        .filter(col("low_reviews") + col("high_reviews") >= min_reviews)
        .withColumn("complaint_ratio", col("odds") / overall_odds)
        .drop("odds")
    )


def reviewer_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each reviewer's activity, mean rating, latest name, home state and active period."""
    return profile_users(read_table(spark, tables_dir, "review_records"))


def reviewer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how many reviewers are active in each month after their first review."""
    return compute_cohort_retention(read_table(spark, tables_dir, "review_records"))


def review_terms_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the terms associated with negative and positive reviews."""
    return compare_terms_by_rating(read_table(spark, tables_dir, "review_records"))
