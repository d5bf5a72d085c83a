"""Approximate aggregates: each task shuffles a fixed-size, mergeable sketch instead of its rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
    year,
)

from starloom.functions import epoch
from starloom.sources.scratch import materialize, new_temp_path
from starloom.sources.tables import read_table, replace_table

# Sketch sizes and their error bounds.
_HLL_LOG_BUCKETS = 15  # 0.6% standard error on a distinct count
_THETA_LOG_ENTRIES = 16  # 0.4% standard error on a union
_QUANTILE_ACCURACY = 10_000  # rank error of at most 0.01%
_TRACKED_ITEMS = 10_000  # count error of at most 0.035% of all rows

_PERCENTILES = [50, 90, 99]
_MERGE_PARTITIONS = 256


def build_yearly_reviewer_sketches(review_records: DataFrame) -> DataFrame:
    """Compute the review count and a HyperLogLog sketch of reviewers per state and year."""
    return (
        review_records.filter(
            isnotnull("user_id") & epoch.is_valid_epoch_ms("review_time")
        )
        .groupBy("state", year(epoch.to_date("review_time")).alias("year"))
        .agg(
            count("*").alias("review_count"),
            # Hash the ID first because sketches ignore empty strings.
            hll_sketch_agg(xxhash64("user_id"), _HLL_LOG_BUCKETS).alias("sketch"),
        )
    )


def merge_reviewer_sketches(yearly_sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct reviewers at year, state and overall grain."""
    merged = yearly_sketches.rollup("state", "year").agg(
        expr("elt(bit_count(grouping_id()) + 1, 'year', 'state', 'all') AS grain"),
        F.sum("review_count").alias("review_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("reviewer_estimate"),
    )
    return merged.select("grain", "state", "year", "review_count", "reviewer_estimate")


def estimate_arrival_delay_quantiles(review_records: DataFrame) -> DataFrame:
    """Estimate per-state percentiles of the delay between review time and load time."""
    delay = epoch.from_timestamp("loaded_at") - col("review_time")
    quantiles = [pct / 100 for pct in _PERCENTILES]
    per_state = (
        review_records.filter(epoch.is_valid_epoch_ms("review_time"))
        .select("state", delay.alias("delay"))
        .groupBy("state")
        .agg(
            count("*").alias("row_count"),
            percentile_approx("delay", quantiles, _QUANTILE_ACCURACY).alias("delay_ms"),
        )
        .withColumn("pct", lit(_PERCENTILES))
    )
    exploded = per_state.select(
        "state", "row_count", inline(arrays_zip("pct", "delay_ms"))
    )
    return exploded.select("state", "pct", "row_count", "delay_ms")


def find_heavy_hitter_businesses(
    review_records: DataFrame, min_share: float = 0.0025
) -> DataFrame:
    """Find businesses whose estimated share of all reviews is at least ``min_share``.

    The frequent-items sketches are merged in two stages so that no single task receives them all.
    """
    partial_sketches = (
        review_records.filter("gmap_id IS NOT NULL")
        .select("gmap_id", (spark_partition_id() % _MERGE_PARTITIONS).alias("lane"))
        .groupBy("lane")
        .agg(
            count("*").alias("reviews"),
            expr(f"approx_top_k_accumulate(gmap_id, {_TRACKED_ITEMS}) AS sketch"),
        )
    )
    # Spark cannot combine zero sketches. Grouping by a constant skips the merge on empty input.
    merged = partial_sketches.groupBy(lit("all")).agg(
        F.sum("reviews").alias("total_reviews"),
        expr(f"approx_top_k_combine(sketch, {_TRACKED_ITEMS}) AS sketch"),
    )
    # At most 1 / min_share businesses can qualify. Fetch twice as many to allow for overestimates.
    top_k = min(math.ceil(2 / min_share), _TRACKED_ITEMS)
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_reviews"
        )
        .toDF("gmap_id", "review_estimate", "total_reviews")
        .filter(col("review_estimate") >= min_share * col("total_reviews"))
    )


def estimate_reviewer_overlap(review_records: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of the reviewer sets for each pair of states.

    Reviews are first aggregated to one theta sketch per state, so only the sketches are joined.
    """
    sketches = materialize(
        review_records.filter("user_id IS NOT NULL")
        .groupBy("state")
        .agg(theta_sketch_agg(xxhash64("user_id"), _THETA_LOG_ENTRIES).alias("sketch"))
    )
    states = sketches.agg(collect_list("state")).scalar()
    pairs = (
        sketches.toDF("state_a", "a")
        .withColumn("states", states)
        .withColumn(
            "state_b", expr("explode(filter(states, later -> later > state_a))")
        )
        .join(sketches.toDF("state_b", "b"), "state_b")
    )
    union = theta_sketch_estimate(theta_union("a", "b", _THETA_LOG_ENTRIES))
    overlap = least(
        theta_sketch_estimate(theta_intersection("a", "b")), "union_estimate"
    )
    estimates = pairs.withColumn("union_estimate", union).withColumn(
        "shared_estimate", overlap
    )
    return estimates.select("state_a", "state_b", "union_estimate", "shared_estimate")


def approx_distinct_reviewers(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sketches per state and year, then estimate distinct reviewers at three grains."""
    sketches = build_yearly_reviewer_sketches(
        read_table(spark, tables_dir, "review_records")
    )
    sketch_dir = output_dir or new_temp_path(spark, "sketches")
    return merge_reviewer_sketches(
        replace_table(sketches, f"{sketch_dir}/audience_sketches")
    )


def approx_arrival_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate review arrival delays per state, to help choose a watermark for late data."""
    return estimate_arrival_delay_quantiles(
        read_table(spark, tables_dir, "review_records")
    )


def approx_heavy_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report businesses with a large share of all reviews: the fact table's hot keys."""
    return find_heavy_hitter_businesses(read_table(spark, tables_dir, "review_records"))


def approx_state_audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the number of reviewers shared by each pair of states."""
    return estimate_reviewer_overlap(read_table(spark, tables_dir, "review_records"))
