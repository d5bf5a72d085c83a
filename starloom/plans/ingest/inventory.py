"""Inventory of the files in the landing directory, without parsing their contents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from starloom.functions.file_names import (
    is_source_file,
    is_meta_file,
    is_review_file,
    state_from_file_name,
)
from starloom.sources.landing import as_one_line
from starloom.sources.scratch import new_temp_path
from starloom.sources.tables import read_table


def route_files(lines: DataFrame) -> DataFrame:
    """Return each file's type (metadata or reviews), state, line count and landing time."""
    files = lines.groupBy("file_name").agg(
        count("*").alias("line_count"), F.max("landed_at").alias("landed_at")
    )
    return files.select(
        "file_name",
        is_meta_file().alias("is_meta"),
        is_review_file().alias("is_review"),
        when(is_source_file(), state_from_file_name()).alias("state"),
        "line_count",
        "landed_at",
    )


def count_lines_containing(
    text_lines: DataFrame, substrings: Sequence[str] = ("a", "b")
) -> DataFrame:
    """Return one row with a ``lines_with_<substring>`` count per substring, in a single scan."""
    counts = [
        count_if(col("value").contains(s)).alias(f"lines_with_{s}") for s in substrings
    ]
    return text_lines.agg(*counts)


def raw_file_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the inventory of landed files."""
    return route_files(read_table(spark, tables_dir, "raw_lines"))


def line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoke test: round-trip the raw lines through text files and count lines with 'a' and 'b'."""
    temp_dir = new_temp_path(spark, "text")
    lines = read_table(spark, tables_dir, "raw_lines")
    lines.select(as_one_line("line_text")).write.text(temp_dir, lineSep="\n")
    return count_lines_containing(spark.read.text(temp_dir, lineSep="\n"))
