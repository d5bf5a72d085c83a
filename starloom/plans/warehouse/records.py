"""Convert stored review and business records to the same typed schemas as decoded lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from starloom.functions.reviews import has_picture, has_response, null_if_zero
from starloom.operators.ranking import latest_per_key


def to_typed_reviews(review_records: DataFrame, *passthrough_columns: str) -> DataFrame:
    return review_records.select(
        *passthrough_columns,
        "user_id",
        "name",
        "gmap_id",
        "text",
        null_if_zero("rating"),
        "review_time",
        has_response().alias("has_response"),
        has_picture().alias("has_picture"),
    )


def to_typed_businesses(
    business_records: DataFrame, *passthrough_columns: str
) -> DataFrame:
    return business_records.select(
        *passthrough_columns,
        col("name").alias("business_name"),
        "address",
        "url",
        "gmap_id",
        "state",
        "description",
        null_if_zero("longitude"),
        null_if_zero("latitude"),
        expr("nullif(array_join(category, ', '), '')").alias("category"),
        null_if_zero("avg_rating"),
        "num_of_reviews",
        "price",
        "hours",
    )


def current_businesses(
    business_records: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select ``columns`` from the latest record, by ``record_no``, per non-null ``gmap_id``."""
    valid = business_records.filter("gmap_id IS NOT NULL")
    projected = valid.select("gmap_id", *columns, col("record_no").alias("_record_no"))
    return latest_per_key(projected, ["gmap_id"], ["_record_no"]).drop("_record_no")
