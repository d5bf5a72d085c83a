"""Business metrics. Reviews are always aggregated per business before joining business records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    grouping_id,
    isnotnull,
    lit,
    month,
    trunc,
    unix_date,
    year,
)

from starloom.functions import epoch
from starloom.functions.reviews import (
    has_picture,
    has_response,
    is_rated,
    main_category,
    valid_rating,
)
from starloom.operators.quantiles import values_at_ranks
from starloom.operators.ranking import top_n_per_group
from starloom.plans.warehouse.records import current_businesses
from starloom.sources.tables import read_table, read_tables

_INPUT_TABLES = ("review_records", "business_records")
_BURST_HISTORY_DAYS = 28


def score_businesses(
    review_records: DataFrame, business_records: DataFrame
) -> DataFrame:
    """Compute metrics per listed business; those without reviews get zero counts and null rates."""
    reviews = review_records.filter("gmap_id IS NOT NULL").withColumn(
        "rating", valid_rating()
    )
    metrics = reviews.groupBy("gmap_id").agg(
        F.count("*").alias("review_count"),
        count_distinct("user_id").alias("reviewer_count"),
        F.count("rating").alias("rated_count"),
        avg("rating").alias("avg_rating"),
        avg(has_response().cast("int")).alias("response_rate"),
        avg(has_picture().cast("int")).alias("picture_rate"),
    )
    median_bounds = values_at_ranks(
        reviews, ["gmap_id"], "rating", low="(n + 1) DIV 2", high="n DIV 2 + 1"
    )
    count_cols = ["review_count", "reviewer_count", "rated_count"]
    return (
        current_businesses(business_records, "name", "state")
        .join(metrics, "gmap_id", "left")
        .join(median_bounds, "gmap_id", "left")
        .fillna(0, count_cols)
        .selectExpr(
            "gmap_id",
            "name AS business_name",
            "state",
            *count_cols,
            "avg_rating",
            "(low + high) / 2 AS median_rating",
            "response_rate",
            "picture_rate",
        )
    )


def rank_businesses_by_category(
    review_records: DataFrame,
    business_records: DataFrame,
    top_n: int = 5,
    min_ratings: int = 10,
) -> DataFrame:
    """Return the top-rated businesses per state and category, ranking each in all its categories."""
    ratings = (
        review_records.filter(is_rated())
        .groupBy("gmap_id")
        .agg(F.count("*").alias("rated_count"), avg("rating").alias("avg_rating"))
        .filter(col("rated_count") >= min_ratings)
    )
    candidates = (
        current_businesses(business_records, "name", "state", "category")
        .join(ratings, "gmap_id")
        .withColumn("category", explode(array_distinct(array_compact("category"))))
    )
    order_by = [desc("avg_rating"), desc("rated_count"), "gmap_id"]
    group_cols = ["state", "category"]
    return top_n_per_group(candidates, group_cols, order_by, top_n).selectExpr(
        *group_cols,
        "place",
        "gmap_id",
        "name AS business_name",
        "rated_count",
        "avg_rating",
    )


def build_rating_cube(
    review_records: DataFrame, business_records: DataFrame
) -> DataFrame:
    """Build a cube of star rating counts over state, main category and price."""
    counts = {"review_count": F.count("*")}
    counts |= {f"stars_{n}": count_if(floor("rating") == n) for n in range(1, 6)}
    per_business = (
        review_records.filter(is_rated())
        .groupBy("gmap_id")
        .agg(
            F.sum("rating").alias("stars"),
            *[count.alias(name) for name, count in counts.items()],
        )
    )
    dims = ["state", "main_category", "price"]
    businesses = current_businesses(
        business_records, "state", main_category().alias(dims[1]), "price"
    )
    cube = businesses.join(per_business, "gmap_id").cube(*dims)
    return cube.agg(
        grouping_id().cast("int").alias("rolled_up"),
        *[F.sum(name).alias(name) for name in counts],
        (F.sum("stars") / F.sum("review_count")).alias("avg_rating"),
    ).select("rolled_up", *dims, *counts, "avg_rating")


def compute_monthly_trend(review_records: DataFrame) -> DataFrame:
    """Compute monthly and rolling ratings. Window partitions hold at most one row per month."""
    monthly_ratings = (
        review_records.filter(
            isnotnull("gmap_id") & is_rated() & epoch.is_valid_epoch_ms("review_time")
        )
        .groupBy(
            "gmap_id", trunc(epoch.to_date("review_time"), "month").alias("month_start")
        )
        .agg(F.count("*").alias("rated_count"), F.sum("rating").alias("stars"))
        .withColumn("month_no", year("month_start") * 12 + month("month_start"))
    )

    def rolling_avg(start_offset: int, end_offset: int) -> Column:
        month_window = Window.partitionBy("gmap_id").orderBy("month_no")
        frame = month_window.rangeBetween(start_offset, end_offset)
        return F.sum("stars").over(frame) / F.sum("rated_count").over(frame)

    return monthly_ratings.select(
        "gmap_id",
        "month_start",
        "rated_count",
        (col("stars") / col("rated_count")).alias("avg_rating"),
        rolling_avg(-1, -1).alias("previous_avg"),
        rolling_avg(-2, 0).alias("trailing_avg"),
        rolling_avg(Window.unboundedPreceding, 0).alias("cumulative_avg"),
    )


def find_bursts(
    review_records: DataFrame, min_reviewers: int = 5, factor: int = 5
) -> DataFrame:
    """Find days with at least ``factor`` times a business's prior 28-day mean daily reviewers."""
    is_valid = (
        isnotnull("gmap_id")
        & isnotnull("user_id")
        & epoch.is_valid_epoch_ms("review_time")
    )
    daily_stats = (
        review_records.filter(is_valid)
        .groupBy("gmap_id", epoch.to_date("review_time").alias("review_date"))
        .agg(
            count_distinct("user_id").alias("reviewer_count"),
            avg(valid_rating()).alias("avg_rating"),
        )
    )
    day_window = Window.partitionBy("gmap_id").orderBy(unix_date("review_date"))
    prior_count = F.sum("reviewer_count").over(
        day_window.rangeBetween(-_BURST_HISTORY_DAYS, -1)
    )
    return (
        daily_stats.withColumn("prior_count", coalesce(prior_count, lit(0)))
        .filter(col("reviewer_count") >= min_reviewers)
        .filter(
            _BURST_HISTORY_DAYS * col("reviewer_count") >= factor * col("prior_count")
        )
        .select("gmap_id", "review_date", "reviewer_count", "prior_count", "avg_rating")
    )


def business_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each business's counts, mean and median rating, and response and picture rates."""
    return score_businesses(*read_tables(spark, tables_dir, *_INPUT_TABLES))


def top_businesses_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the five top-rated businesses per state and category."""
    return rank_businesses_by_category(*read_tables(spark, tables_dir, *_INPUT_TABLES))


def price_category_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the rating distribution by state, main category and price, with all subtotals."""
    return build_rating_cube(*read_tables(spark, tables_dir, *_INPUT_TABLES))


def business_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each business's monthly rating alongside its trailing and cumulative averages."""
    return compute_monthly_trend(read_table(spark, tables_dir, "review_records"))


def review_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report spikes in a business's daily reviewer count, which may indicate a review campaign."""
    return find_bursts(read_table(spark, tables_dir, "review_records"))
