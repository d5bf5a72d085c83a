"""Drift and novelty checks that compare incoming review files with stored data before a merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from starloom.functions.file_names import state_from_file_name
from starloom.functions.reviews import has_text, valid_rating
from starloom.plans.ingest.decode import decode_reviews
from starloom.plans.warehouse.records import to_typed_reviews
from starloom.plans.warehouse.upserts import REVIEW_KEY_COLUMNS
from starloom.sources.tables import read_tables

_INPUTS = ("review_records", "raw_lines")
_MIN_STDDEV = 1e-9


def measure_drift(
    review_records: DataFrame, lines: DataFrame, max_z: float = 4
) -> DataFrame:
    """Compare each metric's mean per review file with its mean over the state's stored reviews.

    ``z_score`` is the difference in standard errors, given the file's sample size. It is null if
    the file has no non-null values, or the state's baseline is missing or has zero variance.
    """
    metrics = {
        "rating": valid_rating(),
        "is_rated": valid_rating().isNotNull(),
        "has_text": has_text(),
        "has_response": col("has_response"),
        "has_picture": col("has_picture"),
    }

    def summarize(reviews: DataFrame, key: str) -> DataFrame:
        values = reviews.select(
            key, *[m.cast("double").alias(n) for n, m in metrics.items()]
        )
        agg_exprs = [
            expr(
                f"struct(count({name}) AS n, avg({name}) AS mean, stddev_pop({name}) AS spread)"
            )
            for name in metrics
        ]
        wide = values.groupBy(key).agg(*agg_exprs).toDF(key, *metrics)
        return wide.unpivot(key, list(metrics), "measure", "figures")

    baseline_stats = summarize(to_typed_reviews(review_records, "state"), "state")
    file_stats = summarize(decode_reviews(lines, "file_name"), "file_name")
    joined = file_stats.withColumn("state", state_from_file_name()).join(
        baseline_stats.withColumnRenamed("figures", "stored"),
        ["state", "measure"],
        "left",
    )
    scored = joined.selectExpr(
        "file_name",
        "state",
        "measure",
        "figures.n AS value_count",
        "figures.mean AS delivered_mean",
        "stored.mean AS stored_mean",
        f"""CASE WHEN stored.spread > {_MIN_STDDEV}
                 THEN (figures.mean - stored.mean) * sqrt(figures.n) / stored.spread
            END AS z_score""",
    )
    return scored.withColumn(
        "has_drifted", coalesce(F.abs("z_score") > max_z, lit(False))
    )


def measure_novelty(review_records: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the null-key, duplicate, already stored and new records in each review file."""
    has_key = " AND ".join(f"{name} IS NOT NULL" for name in REVIEW_KEY_COLUMNS)
    incoming = (
        decode_reviews(lines, "file_name")
        .groupBy("file_name", *REVIEW_KEY_COLUMNS)
        .count()
    )
    stored = (
        review_records.select(*REVIEW_KEY_COLUMNS)
        .distinct()
        .withColumn("is_stored", lit(True))
    )
    return (
        incoming.join(stored, REVIEW_KEY_COLUMNS, "left")
        .groupBy("file_name")
        .agg(
            expr("sum(count) AS review_rows"),
            expr(f"sum(if({has_key}, 0, count)) AS unidentified_rows"),
            expr(f"sum(if({has_key}, count - 1, 0)) AS repeated_rows"),
            expr("count(is_stored) AS stored_reviews"),
            expr(f"count_if({has_key} AND is_stored IS NULL) AS new_reviews"),
        )
    )


def delivery_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag files whose rating, text, response or picture metrics drift from the state baseline."""
    return measure_drift(*read_tables(spark, tables_dir, *_INPUTS))


def delivery_novelty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how much of each review file is new, to detect sources that resend old files."""
    return measure_novelty(*read_tables(spark, tables_dir, *_INPUTS))
