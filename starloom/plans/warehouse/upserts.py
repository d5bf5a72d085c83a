"""Upsert newly landed lines into tables with one current row per review or business."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, to_json

from starloom.operators.merge import with_merge_action
from starloom.operators.ranking import latest_per_key
from starloom.plans.ingest.decode import (
    DELIVERY_ORDER,
    decode_businesses,
    decode_reviews,
)
from starloom.plans.warehouse.records import to_typed_businesses, to_typed_reviews
from starloom.plans.warehouse.star import BUSINESS_ATTRIBUTES
from starloom.session import run_concurrently
from starloom.sources.batch_tables import BatchTable, KeyedTable
from starloom.sources.scratch import materialize, new_temp_path
from starloom.sources.tables import read_tables

REVIEW_KEY_COLUMNS = ["gmap_id", "user_id", "review_time"]
REVIEW_VALUE_COLUMNS = ["rating", "text", "has_response", "has_picture"]


def merge_reviews(
    review_records: DataFrame, lines: DataFrame, folder: str
) -> DataFrame:
    """Upsert the reviews in ``lines``, keyed by business, reviewer and review time."""
    return _merge(
        folder,
        keys=REVIEW_KEY_COLUMNS,
        values=REVIEW_VALUE_COLUMNS,
        initial=to_typed_reviews(review_records, "loaded_at"),
        initial_order=["loaded_at", *REVIEW_VALUE_COLUMNS],
        delivered=decode_reviews(lines, *DELIVERY_ORDER),
    )


def merge_businesses(
    business_records: DataFrame, lines: DataFrame, folder: str
) -> DataFrame:
    """Upsert the business metadata in ``lines``. Updates overwrite all columns, even with nulls."""
    return _merge(
        folder,
        keys=["gmap_id"],
        values=BUSINESS_ATTRIBUTES,
        initial=to_typed_businesses(business_records, "record_no"),
        initial_order=["record_no"],
        delivered=decode_businesses(lines, *DELIVERY_ORDER),
    )


def _merge(
    folder: str,
    keys: Sequence[str],
    values: Sequence[str],
    initial: DataFrame,
    initial_order: Sequence[str],
    delivered: DataFrame,
) -> DataFrame:
    """Upsert into ``<folder>/current``, seeding it from ``initial`` if it does not exist.

    Rows with a null key go to ``<folder>/quarantine``. Returns the merged table with an ``action``
    per row: inserted, updated, unchanged, or kept if its key is absent from ``delivered``.
    """
    spark = initial.sparkSession
    columns = [*keys, *values]
    has_key = expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    seed_rows = latest_per_key(initial.filter(has_key), keys, initial_order).select(
        *columns
    )
    table = KeyedTable(spark, f"{folder}/current", seed_rows.schema, keys)
    batch_no = max(table.next_batch_no(), 1)

    def create_if_absent() -> None:
        if not table.batch_numbers():
            table.upsert(seed_rows, 0)

    decoded, _ = run_concurrently(
        spark,
        lambda: materialize(delivered.select(*columns, *DELIVERY_ORDER)),
        create_if_absent,
    )
    invalid = decoded.filter(~has_key)
    if batch_no == 1:
        initial_invalid = initial.filter(~has_key).select(*columns)
        invalid = invalid.unionByName(initial_invalid, allowMissingColumns=True)
    BatchTable(spark, f"{folder}/quarantine", decoded.schema).write(invalid, batch_no)

    latest = latest_per_key(decoded.filter(has_key), keys, DELIVERY_ORDER).select(
        *columns
    )
    upserted = table.upsert(latest, batch_no)
    return with_merge_action(upserted, table.read(before=batch_no), keys)


def review_upsert(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert newly landed reviews and return the merged table."""
    records, lines = read_tables(spark, tables_dir, "review_records", "raw_lines")
    return merge_reviews(records, lines, output_dir or new_temp_path(spark, "reviews"))


def business_upsert(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert newly landed metadata and return the current row for each business."""
    records, lines = read_tables(spark, tables_dir, "business_records", "raw_lines")
    merged = merge_businesses(
        records, lines, output_dir or new_temp_path(spark, "businesses")
    )
    return merged.withColumn("hours", to_json("hours"))
