"""State-level metrics for review volume, timing and owner responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    inline,
    isnull,
    lag,
    lit,
    month,
    row_number,
    struct,
    weekday,
    when,
    year,
)

from starloom.functions import epoch
from starloom.functions.reviews import has_response, is_rated, valid_rating
from starloom.operators.quantiles import values_at_ranks
from starloom.sources.tables import read_table

# Grouping columns for each grain, ordered from finest to coarsest.
_GRAINS = {
    "month": ["state", "year", "month"],
    "year": ["state", "year"],
    "state": ["state"],
    "all": [],
}
_HOURS_PER_WEEK = 7 * 24


def roll_up_months(review_records: DataFrame) -> DataFrame:
    """Roll up review counts, exact distinct counts and mean rating at four grains.

    A rollup with two distinct counts would expand every review into twelve rows. Instead, each ID
    is flagged at its first occurrence in each grain, which turns distinct counts into sums. Each
    ID's window partition holds at most one row per state and month.
    """
    dims = _GRAINS["month"]
    review_date = epoch.to_date("review_time")
    monthly_id_stats = (
        review_records.select(
            "state",
            year(review_date).alias("year"),
            month(review_date).alias("month"),
            valid_rating().alias("rating"),
            expr("stack(2, true, user_id, false, gmap_id) AS (is_user, id)"),
        )
        .groupBy("is_user", "id", *dims)
        .agg(
            count("*").alias("reviews"),
            count("rating").alias("rated"),
            F.sum("rating").alias("stars"),
        )
    )
    id_window = Window.partitionBy("is_user", "id").orderBy(*dims)
    # Number of grains, starting from the finest, in which this row is the ID's first occurrence.
    new_grains = when(isnull("id"), 0).when(
        row_number().over(id_window) == 1, len(_GRAINS)
    )
    for depth, name in enumerate(dims):
        has_changed = ~lag(name).over(id_window).eqNullSafe(col(name))
        new_grains = new_grains.when(has_changed, len(dims) - depth)
    partial_aggs = (
        monthly_id_stats.withColumn("new_in", new_grains)
        .groupBy("is_user", "new_in", *dims)
        .agg(
            count("*").alias("ids"),
            *[F.sum(c).alias(c) for c in ("reviews", "rated", "stars")],
        )
    )

    def build_grain_struct(level: int, grain: str) -> Column:
        keys = [
            when(lit(name in _GRAINS[grain]), col(name)).alias(name) for name in dims
        ]
        is_new = col("new_in") > level
        return struct(lit(grain).alias("grain"), *keys, is_new.alias("is_new"))

    grain_cols = inline(
        array(*[build_grain_struct(*grain) for grain in enumerate(_GRAINS)])
    )
    return (
        partial_aggs.select(grain_cols, "is_user", "ids", "reviews", "rated", "stars")
        .groupBy("grain", *dims)
        .agg(
            expr("sum(if(is_user, reviews, 0)) AS review_count"),
            expr("sum(if(is_new AND is_user, ids, 0)) AS reviewer_count"),
            expr("sum(if(is_new AND NOT is_user, ids, 0)) AS business_count"),
            expr("try_divide(sum(stars), sum(rated)) AS avg_rating"),
        )
    )


def build_weekday_hour_grid(review_records: DataFrame) -> DataFrame:
    """Aggregate reviews per state for all 168 hours of the week, including hours with none."""
    hour_of_week = weekday(epoch.to_date("review_time")) * 24 + epoch.hour_of_day(
        "review_time"
    )
    per_state = (
        review_records.filter(epoch.is_valid_epoch_ms("review_time"))
        .groupBy("state", hour_of_week.alias("slot"))
        .agg(count("*").alias("reviews"), avg(valid_rating()).alias("rating"))
        .groupBy("state")
        .agg(
            F.sum("reviews").alias("total"),
            expr(
                "map_from_entries(collect_list((slot, struct(reviews, rating)))) AS slots"
            ),
        )
    )
    return (
        per_state.withColumn(
            "slot", expr(f"explode(sequence(0, {_HOURS_PER_WEEK - 1}))")
        )
        .withColumn("review_count", expr("coalesce(slots[slot].reviews, 0)"))
        .select(
            "state",
            get(lit(epoch.WEEKDAYS), expr("int(slot DIV 24)")).alias(
                "day_of_week_name"
            ),
            (col("slot") % 24).alias("hour"),
            "review_count",
            (col("review_count") / col("total")).alias("share"),
            expr("slots[slot].rating AS avg_rating"),
        )
    )


def compute_response_time_stats(review_records: DataFrame) -> DataFrame:
    """Compute response rates and exact delay percentiles per state and whole-star rating."""
    has_valid_delay = (
        has_response()
        & epoch.is_valid_epoch_ms("review_time")
        & epoch.is_valid_epoch_ms("resp.time")
        & expr("resp.time >= review_time")
    )
    reviews = review_records.filter(is_rated()).select(
        "state",
        floor("rating").cast("int").alias("stars"),
        has_response().alias("is_answered"),
        when(has_valid_delay, expr("resp.time - review_time")).alias("delay"),
    )
    keys = ["state", "stars"]
    counts = reviews.groupBy(*keys).agg(
        count("*").alias("review_count"),
        count_if("is_answered").alias("answered_count"),
        avg(col("is_answered").cast("int")).alias("response_rate"),
        count("delay").alias("timed_count"),
    )
    delay_percentiles = values_at_ranks(
        reviews,
        keys,
        "delay",
        median_delay_ms="(n + 1) DIV 2",
        p90_delay_ms="(9 * n + 9) DIV 10",
    )
    return counts.join(delay_percentiles, keys, "left")


def state_month_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report review metrics by state, year and month, with subtotals and a grand total."""
    return roll_up_months(read_table(spark, tables_dir, "review_records"))


def weekday_hour_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report review activity as a complete weekday-by-hour grid for every state."""
    return build_weekday_hour_grid(read_table(spark, tables_dir, "review_records"))


def owner_response_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report owner response rates and response times by state and star rating."""
    return compute_response_time_stats(read_table(spark, tables_dir, "review_records"))
