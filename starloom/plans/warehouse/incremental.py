"""Incremental star schema loads, with fact backfills for late-arriving businesses."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_date

from starloom.functions.file_names import is_source_file
from starloom.operators.joins import lookup_join
from starloom.operators.keys import new_keyed_rows
from starloom.operators.ranking import latest_per_key
from starloom.plans.ingest.decode import (
    DELIVERY_ORDER,
    SKIPPED_SCHEMA,
    ParsedDelivery,
    decode_businesses,
)
from starloom.plans.warehouse import star
from starloom.plans.warehouse.records import to_typed_businesses, to_typed_reviews
from starloom.session import run_concurrently
from starloom.sources import landing
from starloom.sources.batch_tables import BATCH_NO, BatchTable
from starloom.sources.scratch import cleared_afterwards, materialize, new_temp_path
from starloom.sources.tables import STAR_SCHEMAS, read_table, read_tables

_NEEDS_BACKFILL = "business_sk IS NULL AND gmap_id IS NOT NULL"
# Loads use even batch numbers and backfills odd, so neither commits the other's partial writes.
_LOAD, _REPAIR = 0, 1


class IncrementalStarSchema:
    """Four star schema tables under one folder, loaded incrementally with stable surrogate keys.

    A batch is committed by its ``loaded_files`` entry, which is written last. An interrupted
    batch is therefore invisible to readers and safe to retry.

    Each fact is stored once: in ``waiting`` while its business is unknown, otherwise in ``facts``.
    A backfill moves facts from ``waiting`` to ``facts`` and never modifies resolved facts.
    """

    def __init__(self, spark: SparkSession, folder: str):
        def make_table(name: str, schema: str) -> BatchTable:
            return BatchTable(
                spark, f"{folder}/{name}", schema, committed_by=self.loaded_files
            )

        self.spark = spark
        self.loaded_files = BatchTable(
            spark, f"{folder}/loaded_files", "file_name string, load_date date"
        )
        self.users = make_table("dim_user", STAR_SCHEMAS["dim_user"])
        self.dates = make_table("dim_date", STAR_SCHEMAS["dim_date"])
        self.businesses = make_table("dim_business", STAR_SCHEMAS["dim_business"])
        fact_schema = f"{STAR_SCHEMAS['fact_review']}, gmap_id string"
        self.facts = make_table("fact_review", fact_schema)
        self.waiting = make_table("waiting_facts", fact_schema)
        self.arrived_waiting = make_table("arrived_waiting", "count bigint")
        self.skipped_lines = make_table("skipped_lines", SKIPPED_SCHEMA)

    def tables(self) -> star.StarSchema:
        """Return the current star schema, including facts pending backfill."""
        facts = self.facts.read().unionByName(self.waiting.read())
        dimensions = (self.users.read(), self.dates.read(), self.businesses.read())
        return star.StarSchema(*dimensions, facts.drop("gmap_id"))

    def load_new_lines(self, lines: DataFrame) -> None:
        """Load unprocessed files from a table of raw lines."""

        def read_lines(files: DataFrame) -> DataFrame:
            return lookup_join(lines, files, ["file_name"], "left_semi")

        self._load_new_files(lines, read_lines)

    def load_new_files(self, landing_dir: str) -> None:
        """Load unprocessed files from a landing folder without opening any other files."""

        def read_lines(files: DataFrame) -> DataFrame:
            names = [row.file_name for row in files.toLocalIterator()]
            return landing.read_deliveries(
                self.spark, landing_dir, col("file_name").isin(names)
            )

        self._load_new_files(landing.list_files(self.spark, landing_dir), read_lines)

    def _load_new_files(
        self, incoming: DataFrame, read_lines: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Load new files in one batch per landing date, oldest first."""
        files = incoming.filter(is_source_file()).groupBy("file_name")
        file_dates = files.agg(F.max("landed_at").cast("date").alias("load_date"))
        pending = materialize(
            file_dates.join(self.loaded_files.read(), "file_name", "left_anti")
        )
        days = pending.select(unix_date("load_date")).distinct().collect()
        for (day,) in sorted(days):
            batch_files = pending.filter(unix_date("load_date") == day)
            with cleared_afterwards(self.spark):
                decoded = ParsedDelivery.decode(
                    read_lines(batch_files.select("file_name"))
                )
                skipped = decoded.skipped_lines()
                self.append(
                    decoded.reviews(), decoded.businesses(), batch_files, skipped
                )

    def append(
        self,
        reviews: DataFrame,
        businesses: DataFrame,
        files: DataFrame | None = None,
        skipped_lines: DataFrame | None = None,
    ) -> None:
        """Load one batch: insert new dimension rows and append all ``reviews`` as facts."""
        batch_no = self._next_batch_no(_LOAD)

        def add_skipped_lines() -> None:
            if skipped_lines is not None:
                self.skipped_lines.write(skipped_lines, batch_no)

        def add_users() -> None:
            new_users = new_keyed_rows(
                star.user_members(reviews), self.users.read(), "user_sk"
            )
            self.users.write(new_users, batch_no)

        def add_dates() -> None:
            existing = self.dates.read().selectExpr("date_id AS known_id")
            new_dates = star.date_members(reviews).join(
                existing, expr("date_id <=> known_id"), "anti"
            )
            self.dates.write(star.with_calendar(new_dates), batch_no)

        def add_businesses_and_facts() -> None:
            new_businesses = self._add_businesses(businesses, batch_no)
            dimension = self.businesses.read().unionByName(new_businesses)
            facts = star.review_facts(reviews, dimension, "gmap_id")
            self.facts.write(facts.filter(f"NOT ({_NEEDS_BACKFILL})"), batch_no)
            pending = self.waiting.write(facts.filter(_NEEDS_BACKFILL), batch_no)
            self.arrived_waiting.write(pending.groupBy().count(), batch_no)

        run_concurrently(
            self.spark,
            add_businesses_and_facts,
            add_users,
            add_dates,
            add_skipped_lines,
        )
        self._commit(batch_no, files)

    def repair(self, lines: DataFrame) -> DataFrame:
        """Backfill pending facts with the latest incoming version of their business, if any.

        Returns one row per business referenced by the pending facts, resolved or not.
        """
        batch_no = self._next_batch_no(_REPAIR)
        pending = self.waiting.read().drop("business_sk")
        incoming = decode_businesses(lines, *DELIVERY_ORDER)
        latest = latest_per_key(incoming, ["gmap_id"], DELIVERY_ORDER)
        matched = materialize(
            latest.join(pending.select("gmap_id").distinct(), "gmap_id", "semi")
        )
        # A regular load may have already stored this version.
        dimension = self.businesses.read().unionByName(
            self._add_businesses(matched, batch_no)
        )
        versions = dimension.withColumnRenamed("business_gmap_id", "gmap_id")
        conditions = [
            versions[name].eqNullSafe(matched[name])
            for name in star.BUSINESS_ATTRIBUTES
        ]
        lookup = versions.join(
            matched, [versions.gmap_id == matched.gmap_id, *conditions], "semi"
        )
        lookup = materialize(
            lookup.select("gmap_id", "business_sk", "business_name", "state")
        )

        joined = lookup_join(
            pending, lookup.select("gmap_id", "business_sk"), ["gmap_id"]
        )
        resolved, unresolved = run_concurrently(
            self.spark,
            lambda: self.facts.write(
                joined.filter("business_sk IS NOT NULL"), batch_no
            ),
            lambda: self.waiting.write_snapshot(
                joined.filter("business_sk IS NULL"), batch_no
            ),
        )
        self._commit(batch_no)

        counts = (
            resolved.unionByName(unresolved).groupBy("gmap_id", "business_sk").count()
        )
        summary = counts.join(
            lookup.select("gmap_id", "business_name", "state"), "gmap_id", "left"
        )
        return summary.selectExpr(
            "gmap_id",
            "count AS waiting_reviews",
            "business_sk IS NOT NULL AS is_resolved",
            "business_sk",
            "business_name",
            "state",
        )

    def load_history(self) -> DataFrame:
        """Count the files loaded and rows added per load date, based on the stored tables."""
        files = self.loaded_files.read_numbered()
        facts = self.facts.read_numbered()
        metrics = {
            "file_count": files,
            "new_users": self.users.read_numbered(),
            "new_dates": self.dates.read_numbered(),
            "new_businesses": self.businesses.read_numbered(),
            "new_facts": facts,
            "orphan_facts": facts.filter("business_sk IS NULL"),
        }
        labelled = [
            df.selectExpr(BATCH_NO, f"'{name}' AS kind") for name, df in metrics.items()
        ]
        counts = (
            reduce(DataFrame.unionByName, labelled).groupBy(BATCH_NO, "kind").count()
        )
        kind_expr = "explode(array('new_facts', 'orphan_facts')) AS kind"
        counts = counts.unionByName(
            self.arrived_waiting.read_numbered().selectExpr("*", kind_expr)
        )
        return (
            counts.join(files.select(BATCH_NO, "load_date").distinct(), BATCH_NO)
            .groupBy("load_date")
            .agg(
                *[
                    expr(f"sum(if(kind = '{name}', count, 0)) AS {name}")
                    for name in metrics
                ]
            )
        )

    def _add_businesses(self, businesses: DataFrame, batch_no: int) -> DataFrame:
        members = star.business_members(businesses)
        new_businesses = new_keyed_rows(members, self.businesses.read(), "business_sk")
        return self.businesses.write(new_businesses, batch_no)

    def _next_batch_no(self, parity: int) -> int:
        candidate = self.loaded_files.next_batch_no()
        return candidate if candidate % 2 == parity else candidate + 1

    def _commit(self, batch_no: int, files: DataFrame | None = None) -> None:
        empty_df = self.loaded_files.read(before=0)
        self.loaded_files.write(empty_df if files is None else files, batch_no)


def star_schema_incremental_load(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new files into the star schema in daily batches and return counts per load date."""
    warehouse = IncrementalStarSchema(
        spark, output_dir or new_temp_path(spark, "growing-star")
    )
    warehouse.load_new_lines(read_table(spark, tables_dir, "raw_lines"))
    return warehouse.load_history()


def late_business_backfill(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing business keys on facts from late-arriving metadata.

    If the folder has no star schema yet, it is first initialized from the stored records.
    """
    warehouse = IncrementalStarSchema(
        spark, output_dir or new_temp_path(spark, "growing-star")
    )
    if not warehouse.loaded_files.batch_numbers():
        reviews, businesses = read_tables(
            spark, tables_dir, "review_records", "business_records"
        )
        warehouse.append(to_typed_reviews(reviews), to_typed_businesses(businesses))
    return warehouse.repair(read_table(spark, tables_dir, "raw_lines"))
