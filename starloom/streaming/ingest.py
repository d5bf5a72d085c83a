"""Streaming ingestion of files from the landing directory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from starloom.functions.file_names import is_source_file
from starloom.plans.ingest.decode import (
    BUSINESS_SCHEMA,
    REVIEW_SCHEMA,
    SKIPPED_SCHEMA,
    ParsedDelivery,
)
from starloom.session import run_concurrently
from starloom.sources import folders, landing
from starloom.sources.batch_tables import BatchTable
from starloom.sources.scratch import new_temp_path
from starloom.sources.tables import read_table
from starloom.streaming.runner import files_per_batch, run_stream


class IngestedTables:
    """Output tables for the reviews, businesses and quarantined lines parsed from landed files."""

    def __init__(self, spark: SparkSession, output_dir: str):
        def open_table(name: str, schema: str) -> BatchTable:
            return BatchTable(spark, f"{output_dir}/{name}", schema)

        self.spark = spark
        self.folder = output_dir
        self.reviews = open_table("reviews", f"file_name string, {REVIEW_SCHEMA}")
        self.businesses = open_table(
            "businesses", f"file_name string, {BUSINESS_SCHEMA}"
        )
        self.quarantine = open_table("quarantine", SKIPPED_SCHEMA)

    def watch(
        self, landing_dir: str, max_files: int = 10_000, interval: str | None = None
    ) -> None:
        """Ingest unprocessed files, at most ``max_files`` per micro-batch."""
        reader = self.spark.readStream.option("maxFilesPerTrigger", max_files)
        # A file may arrive with an old modification time and must still be picked up.
        reader = reader.option("maxFileAge", "36500d")
        is_multipart = landing.is_in_parts(self.spark, landing_dir)
        lines = landing.scan_lines(reader, landing_dir, is_multipart)
        run_stream(
            lines.filter(is_source_file()), self._append, self.folder, interval=interval
        )

    def file_totals(self) -> DataFrame:
        """Count the reviews, businesses, rated reviews and quarantined lines per source file."""
        dfs = [
            self.reviews.read().selectExpr("file_name", "true AS review", "rating"),
            self.businesses.read().selectExpr("file_name", "true AS business"),
            self.quarantine.read().selectExpr("file_name", "true AS skipped"),
        ]
        combined = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )
        return combined.groupBy("file_name").agg(
            count("review").alias("review_rows"),
            count("business").alias("business_rows"),
            count("rating").alias("rated_rows"),
            count("skipped").alias("quarantined_lines"),
        )

    def _append(self, lines: DataFrame, batch_no: int) -> None:
        parsed = ParsedDelivery.decode(landing.with_positions(lines))
        run_concurrently(
            lines.sparkSession,
            lambda: self.reviews.write(parsed.reviews("file_name"), batch_no),
            lambda: self.businesses.write(parsed.businesses("file_name"), batch_no),
            lambda: self.quarantine.write(parsed.skipped_lines(), batch_no),
        )


def stream_raw_ingest(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the raw files, ingest each exactly once as a stream, and return row counts per file."""
    tables = IngestedTables(spark, output_dir or new_temp_path(spark, "stream"))
    landing_dir = f"{tables.folder}/landing"
    if not folders.is_complete(spark, landing_dir):
        lines = read_table(spark, tables_dir, "raw_lines")
        landing.land_files(lines.filter(is_source_file()), landing_dir)
    tables.watch(
        landing_dir, files_per_batch(folders.count_matches(spark, f"{landing_dir}/*/*"))
    )
    return tables.file_totals()
