"""Reviews partitioned by state, so that each state can be reloaded independently."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from starloom.functions.file_names import state_from_file_name
from starloom.plans.ingest.decode import REVIEW_SCHEMA, decode_reviews
from starloom.plans.ingest.listings import TARGET_STATES
from starloom.plans.warehouse.records import to_typed_reviews
from starloom.sources import folders
from starloom.sources.scratch import materialize, new_temp_path
from starloom.sources.tables import read_tables, overwrite_writer


def write_by_state(reviews: DataFrame, folder: str) -> None:
    """Write typed reviews partitioned by ``state``, with no shuffle so large states span tasks."""
    overwrite_writer(reviews).partitionBy("state").parquet(folder)


def reload_states(lines: DataFrame, folder: str, states: Sequence[str]) -> list[str]:
    """Overwrite the partitions of ``states`` with reviews in ``lines`` and return those states."""
    state_lines = lines.withColumn("state", state_from_file_name()).filter(
        col("state").isin(list(states))
    )
    incoming = materialize(decode_reviews(state_lines, "state"))
    writer = incoming.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy("state").parquet(folder)
    return sorted(
        row.state for row in incoming.select("state").distinct().take(len(states))
    )


def read_by_state(spark: SparkSession, folder: str) -> DataFrame:
    # An empty-string partition value is read back as null.
    stored = spark.read.schema(f"{REVIEW_SCHEMA}, state string").parquet(folder)
    return stored.fillna({"state": ""})


def state_folder_reload(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    states: Sequence[str] = TARGET_STATES,
) -> DataFrame:
    """Overwrite the target states with their incoming reviews and return counts for all states."""
    folder = f"{output_dir or new_temp_path(spark, 'states')}/reviews_by_state"
    records, lines = read_tables(spark, tables_dir, "review_records", "raw_lines")
    if not folders.is_complete(spark, folder):
        write_by_state(to_typed_reviews(records, "state"), folder)
    reloaded = reload_states(lines, folder, states)
    return (
        read_by_state(spark, folder)
        .groupBy("state", col("state").isin(reloaded).alias("was_reloaded"))
        .agg(
            count("*").alias("review_count"),
            count_distinct("user_id").alias("reviewer_count"),
            count_distinct("gmap_id").alias("business_count"),
            count("rating").alias("rated_count"),
        )
    )
