"""Data quality checks on reviews and businesses before a load, and on the star schema after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_distinct, expr, lit, struct

from starloom.functions.reviews import (
    MAX_RATING,
    MIN_RATING,
    valid_rating,
    null_if_zero,
)
from starloom.operators import checks
from starloom.plans.warehouse.full_load import read_star_schema
from starloom.plans.warehouse.records import current_businesses, to_typed_businesses
from starloom.plans.warehouse.star import StarSchema, business_members
from starloom.sources.scratch import new_temp_path
from starloom.sources.tables import read_tables, replace_table

_INPUTS = ("review_records", "business_records")


def check_records(review_records: DataFrame, business_records: DataFrame) -> DataFrame:
    """Count nulls, out-of-range values, duplicate keys and references to unknown businesses."""
    review_checks = [
        *map(checks.not_null, ("gmap_id", "user_id", "review_time", "rating")),
        checks.in_range("rating", MIN_RATING, MAX_RATING),
        checks.foreign_key("gmap_id", business_records.select("gmap_id")),
    ]
    business_checks = [
        *map(checks.not_null, ("gmap_id", "name")),
        checks.unique("gmap_id"),
        checks.in_range("latitude", -90, 90),
        checks.in_range("longitude", -180, 180),
        checks.in_range("avg_rating", MIN_RATING, MAX_RATING),
    ]
    return checks.run_checks(
        {
            "review_records": (review_records, review_checks),
            "business_records": (business_records, business_checks),
        }
    )


def check_star_schema(tables: StarSchema) -> DataFrame:
    """Count key violations that would drop or duplicate facts when joining the four tables.

    A correct load has no duplicate keys or dangling references. Duplicate natural keys, timestamps
    outside the calendar and facts without a business are source data issues, and are also counted.
    """
    users, dates, businesses, facts = tables
    business_checks = [checks.unique("business_sk"), checks.unique("business_gmap_id")]
    fact_checks = [
        checks.not_null("business_sk"),
        checks.foreign_key("business_sk", businesses.select("business_sk")),
        checks.foreign_key("user_id", users.select("user_id")),
        checks.foreign_key("date_id", dates.select("date_id")),
    ]
    return checks.run_checks(
        {
            "dim_user": (users, [checks.unique("user_sk"), checks.unique("user_id")]),
            "dim_date": (
                dates,
                [checks.unique("date_id"), checks.not_null("review_date")],
            ),
            "dim_business": (businesses, business_checks),
            "fact_review": (facts, fact_checks),
        }
    )


def audit_fact_join(
    review_records: DataFrame, business_records: DataFrame
) -> DataFrame:
    """Find reviewed ids without exactly one dimension row, using counts instead of the fact join."""
    review_counts = review_records.groupBy("gmap_id").agg(
        count("*").alias("review_rows")
    )
    dimension_counts = (
        business_members(to_typed_businesses(business_records))
        .distinct()
        .groupBy(col("business_gmap_id").alias("gmap_id"))
        .agg(count("*").alias("dimension_rows"))
    )
    return (
        review_counts.join(dimension_counts, "gmap_id", "left")
        .fillna({"dimension_rows": 0})
        .filter("dimension_rows <> 1")
        .selectExpr(
            "gmap_id",
            "if(dimension_rows = 0, 'orphan', 'fan_out') AS problem",
            "review_rows",
            "dimension_rows",
            "review_rows * greatest(dimension_rows, 1) AS fact_rows",
        )
    )


def reconcile_listed_metrics(
    review_records: DataFrame, business_records: DataFrame
) -> DataFrame:
    """Compare each business's listed review count and rating with its delivered reviews."""
    listed = current_businesses(
        business_records,
        col("num_of_reviews").alias("listed_reviews"),
        null_if_zero("avg_rating").alias("listed_rating"),
        lit(True).alias("is_listed"),
    )
    delivered = (
        review_records.filter("gmap_id IS NOT NULL")
        .groupBy("gmap_id")
        .agg(
            count_distinct(struct("user_id", "review_time")).alias("delivered_reviews"),
            avg(valid_rating()).alias("delivered_rating"),
        )
    )
    status = expr("""
        CASE WHEN is_listed IS NULL THEN 'no_business'
             WHEN listed_reviews IS NULL THEN 'no_figure'
             WHEN delivered_reviews < listed_reviews THEN 'short'
             WHEN delivered_reviews > listed_reviews THEN 'excess'
             ELSE 'complete' END""")
    comparison = listed.join(delivered, "gmap_id", "full").fillna(
        {"delivered_reviews": 0}
    )
    return comparison.withColumn("status", status).drop("is_listed")


def review_quality_report(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the failed row count per check for the review and business records."""
    report = check_records(*read_tables(spark, tables_dir, *_INPUTS))
    return replace_table(
        report, f"{output_dir or new_temp_path(spark, 'quality')}/quality_report"
    )


def star_schema_integrity(
    spark: SparkSession, tables_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Run read-only key and referential integrity checks on a stored star schema.

    Reads the load output in ``star_dir`` if given, otherwise the four ``stored_`` input tables.
    """
    if star_dir:
        return check_star_schema(read_star_schema(spark, star_dir))
    table_names = [f"stored_{name}" for name in StarSchema._fields]
    return check_star_schema(StarSchema(*read_tables(spark, tables_dir, *table_names)))


def fact_join_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the businesses that cause orphaned rows or join fan-out in the review fact table."""
    return audit_fact_join(*read_tables(spark, tables_dir, *_INPUTS))


def listed_rating_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile each business's delivered review count with the count listed on the site."""
    return reconcile_listed_metrics(*read_tables(spark, tables_dir, *_INPUTS))
