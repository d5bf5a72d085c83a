"""SCD Type 2 listing history and point-in-time joins of reviews to listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, struct

from starloom.functions import epoch
from starloom.operators.as_of import as_of_join
from starloom.operators.running import OrderedSlices
from starloom.plans.warehouse.star import BUSINESS_ATTRIBUTES
from starloom.sources.scratch import materialize, new_temp_path
from starloom.sources.tables import read_table, read_tables, replace_table


def build_listing_history(business_records: DataFrame) -> DataFrame:
    """Collapse a business's consecutive unchanged records into versions with validity periods."""
    records = business_records.filter("gmap_id IS NOT NULL")
    records = records.withColumnRenamed("name", "business_name").select(
        "gmap_id",
        "record_no",
        "loaded_at",
        struct(*BUSINESS_ATTRIBUTES).alias("listing"),
    )
    slices = OrderedSlices(records, ["gmap_id"], ["record_no"])
    with_previous = slices.previous(records, before=col("listing"))
    with_starts = materialize(
        with_previous.selectExpr(
            "gmap_id",
            "record_no",
            "if(listing <=> before, NULL, struct(record_no, loaded_at, listing)) AS start",
        )
    )
    versioned = slices.running_sums(
        with_starts, version_no=expr("int(start IS NOT NULL)")
    )

    # A version's first record also closes the previous version.
    end_flags = expr(
        "if(start IS NOT NULL AND version_no > 1, array(false, true), array(false))"
    )
    versions = (
        versioned.withColumn("ends", explode(end_flags))
        .groupBy("gmap_id", expr("int(version_no - int(ends)) AS version_no"))
        .agg(
            expr("max(start) FILTER (WHERE NOT ends) AS start"),
            expr("max(start.loaded_at) FILTER (WHERE ends) AS valid_to"),
            expr("count_if(NOT ends) AS record_count"),
        )
    )
    return versions.selectExpr(
        "gmap_id",
        "version_no",
        "start.record_no AS first_record_no",
        "start.listing.*",
        "start.loaded_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        "record_count",
    )


def join_listings_as_of(
    review_records: DataFrame, business_records: DataFrame
) -> DataFrame:
    """Return one row per review, joined to the latest business record loaded as of review time."""
    reviews = review_records.select(
        "gmap_id",
        "user_id",
        "review_time",
        "rating",
        epoch.to_timestamp("review_time").alias("at"),
    )
    listings = business_records.selectExpr(
        "gmap_id", "loaded_at AS at", "record_no", "name AS business_name", "price"
    )
    return as_of_join(reviews, listings, "gmap_id", "at", sequence="record_no").drop(
        "at"
    )


def business_history(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all listing versions and return them with the name, address and price attributes."""
    versions = build_listing_history(read_table(spark, tables_dir, "business_records"))
    folder = output_dir or new_temp_path(spark, "history")
    stored = replace_table(versions, f"{folder}/business_history")
    output_attributes = ("business_name", "address", "price")
    return stored.drop(
        *[name for name in BUSINESS_ATTRIBUTES if name not in output_attributes]
    )


def fact_review_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each review with the business record that was current at review time."""
    tables = read_tables(spark, tables_dir, "review_records", "business_records")
    return join_listings_as_of(*tables)
