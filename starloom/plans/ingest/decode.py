"""Parse raw JSON lines into typed review and business records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, isnull, struct, to_json, when

from starloom.functions import json_fields
from starloom.functions.file_names import (
    is_source_file,
    is_meta_file,
    is_review_file,
    state_from_file_name,
)
from starloom.functions.json_fields import JsonField
from starloom.operators.sizing import ensure_parallelism
from starloom.sources import landing
from starloom.sources.scratch import materialize
from starloom.sources.tables import read_table

# Declared fields of the two source record types.
REVIEW_FIELDS = ["user_id", "name", "text", "gmap_id", "rating", "time", "resp", "pics"]
META_FIELDS = [
    "name",
    "description",
    "address",
    "url",
    "gmap_id",
    "longitude",
    "latitude",
    "category",
    "avg_rating",
    "num_of_reviews",
    "price",
    "hours",
]
ALL_FIELDS = tuple(dict.fromkeys(REVIEW_FIELDS + META_FIELDS))
# Fields parsed as strings regardless of their JSON type.
_TEXT_FIELDS = {
    "user_id",
    "name",
    "text",
    "gmap_id",
    "description",
    "address",
    "url",
    "price",
}

REVIEW_SCHEMA = """
    user_id string, name string, gmap_id string, text string, rating double, review_time bigint,
    has_response boolean, has_picture boolean"""
BUSINESS_SCHEMA = """
    business_name string, address string, url string, gmap_id string, state string,
    description string, longitude double, latitude double, category string, avg_rating double,
    num_of_reviews bigint, price string, hours array<array<string>>"""
SKIPPED_SCHEMA = "file_name string, line_no bigint, reason string, line_text string"

# Sort key that orders lines from earliest to latest delivery.
DELIVERY_ORDER = ["landed_at", "file_name", "line_no"]
# Source lineage: a table of lines provides line numbers, while a file scan provides positions.
_LINEAGE_COLUMNS = ("file_name", "line_no", "first_line", "stated_line_no", "position")


def with_fields_struct(
    lines: DataFrame, field_names: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Add a ``fields`` struct of the given fields, null if the line is not a JSON object."""
    field_types = {
        name: "string" if name in _TEXT_FIELDS else "variant" for name in field_names
    }
    parsed = json_fields.parse_wrapped_object("line_text", field_types)
    return _parse_once(
        lines, parsed, json_fields.unwrap_object("_parsed", "line_text"), "fields"
    )


def with_members_map(lines: DataFrame) -> DataFrame:
    """Add a ``members`` map of all fields, null if the line is not a JSON object."""
    value = json_fields.unwrap_value(col("_parsed"), "line_text")
    members = value.try_cast("map<string, variant>")
    return _parse_once(
        lines, json_fields.parse_wrapped_value("line_text"), members, "members"
    )


def _parse_once(
    lines: DataFrame, parse_expr: Column, output_expr: Column, name: str
) -> DataFrame:
    """Parse each line once and add ``output_expr`` as column ``name``.

    The generator blocks predicate pushdown, so filtering on the output does not reparse the JSON.
    """
    json_fields.allow_duplicate_json_keys(lines.sparkSession)
    parsed = ensure_parallelism(lines).withColumn("_parsed", parse_expr)
    return parsed.select(*lines.columns, explode(array(output_expr)).alias(name))


def skip_reason() -> Column:
    """Return why a line from :func:`with_fields_struct` is skipped, or null if it is a record."""
    value = json_fields.unwrap_value(
        json_fields.parse_wrapped_value("line_text"), "line_text"
    )
    return when(
        isnull("fields"), when(value.isNull(), "malformed").otherwise("not_object")
    )


def review_columns() -> list[Column]:
    return [
        *_text_columns("user_id", "name", "gmap_id", "text"),
        JsonField("rating").as_number().alias("rating"),
        JsonField("time").as_integer().alias("review_time"),
        JsonField("resp").as_flag(member="text").alias("has_response"),
        JsonField("pics").as_flag().alias("has_picture"),
    ]


def business_columns() -> list[Column]:
    return [
        col("fields.name").alias("business_name"),
        *_text_columns("address", "url", "gmap_id"),
        state_from_file_name().alias("state"),
        *_text_columns("description"),
        *[
            JsonField(name).as_number().alias(name)
            for name in ("longitude", "latitude")
        ],
        JsonField("category").as_labels().alias("category"),
        JsonField("avg_rating").as_number().alias("avg_rating"),
        JsonField("num_of_reviews").as_integer().alias("num_of_reviews"),
        *_text_columns("price"),
        JsonField("hours").as_string_lists().alias("hours"),
    ]


def _text_columns(*field_names: str) -> list[Column]:
    return [col(f"fields.{name}").alias(name) for name in field_names]


def decode_reviews(lines: DataFrame, *carried: str) -> DataFrame:
    """Parse JSON objects from review files into typed reviews, with ``carried`` columns first."""
    parsed = with_fields_struct(lines.filter(is_review_file()), REVIEW_FIELDS)
    return parsed.filter("fields IS NOT NULL").select(*carried, *review_columns())


def decode_businesses(lines: DataFrame, *carried: str) -> DataFrame:
    """Parse JSON objects from metadata files into businesses, with ``carried`` columns first."""
    parsed = with_fields_struct(lines.filter(is_meta_file()), META_FIELDS)
    return parsed.filter("fields IS NOT NULL").select(*carried, *business_columns())


@dataclass(frozen=True)
class ParsedDelivery:
    """Source lines, decompressed and parsed once for reuse by all downstream tables.

    ``lines`` has one row per source line, with nullable ``review`` and ``business`` structs.
    """

    lines: DataFrame

    @classmethod
    def decode(cls, lines: DataFrame, **extra_cols: Column) -> ParsedDelivery:
        """Parse ``lines`` and materialize the result in scratch storage.

        ``extra_cols`` may reference the columns returned by :func:`with_fields_struct`.
        """
        is_record = col("fields").isNotNull()
        lineage_cols = [name for name in _LINEAGE_COLUMNS if name in lines.columns]
        decoded = with_fields_struct(lines.filter(is_source_file())).select(
            *lineage_cols,
            when(is_record & is_review_file(), struct(*review_columns())).alias(
                "review"
            ),
            when(is_record & is_meta_file(), struct(*business_columns())).alias(
                "business"
            ),
            skip_reason().alias("reason"),
            when(~is_record, col("line_text")).alias("line_text"),
            *[column.alias(name) for name, column in extra_cols.items()],
        )
        return cls(materialize(decoded))

    def reviews(self, *carried: str) -> DataFrame:
        # Filter on one never-null field instead of the struct to allow nested column pruning.
        return self.lines.filter("review.has_picture IS NOT NULL").select(
            *carried, "review.*"
        )

    def businesses(self, *carried: str) -> DataFrame:
        return self.lines.filter("business.state IS NOT NULL").select(
            *carried, "business.*"
        )

    def skipped_lines(self) -> DataFrame:
        """Return lines that are not exactly one JSON object, with file name and line number."""
        skipped = self.lines.filter("reason IS NOT NULL")
        if "line_no" not in skipped.columns:
            skipped = landing.with_line_numbers(skipped, self.lines)
        return skipped.select("file_name", "line_no", "reason", "line_text")


def review_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project raw review lines onto the typed review schema."""
    return decode_reviews(
        read_table(spark, tables_dir, "raw_lines"), "file_name", "line_no"
    )


def business_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project raw metadata lines onto the typed business schema, with ``hours`` as JSON text."""
    lines = read_table(spark, tables_dir, "raw_lines")
    return decode_businesses(lines, "file_name", "line_no").withColumn(
        "hours", to_json("hours")
    )
