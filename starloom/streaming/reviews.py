"""Streaming jobs that maintain tables from review and business records."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    sha2,
    struct,
    to_json,
    unhex,
)

from starloom.functions import epoch
from starloom.functions.reviews import has_response, valid_rating
from starloom.operators.joins import lookup_join
from starloom.plans.warehouse.records import current_businesses, to_typed_reviews
from starloom.sources.batch_tables import BatchTable, KeyedTable
from starloom.sources.scratch import materialize, new_temp_path
from starloom.sources.tables import read_table
from starloom.streaming.runner import replay_as_stream, run_stream

LATE_AFTER_MS = 7 * epoch.DAY_MS
_VERSION_COLUMNS = ["gmap_id", "user_id", "review_time", "rating", "text"]
_FACT_SCHEMA = """
    gmap_id string, user_id string, date_id bigint, rating double, has_response boolean,
    has_picture boolean, review_text string, record_no bigint, business_name string"""


def append_facts(
    reviews: DataFrame,
    business_records: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Append reviews to the fact table, using a stateless join to the current business records."""
    business_name = col("name").alias("business_name")
    businesses = materialize(
        current_businesses(business_records, "record_no", business_name)
    )
    table = BatchTable(reviews.sparkSession, f"{output_dir}/facts", _FACT_SCHEMA)
    column_mapping = {"review_time": "date_id", "text": "review_text"}

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        table.write(lookup_join(batch_df, businesses, ["gmap_id"]), batch_no)

    facts = to_typed_reviews(reviews).drop("name").withColumnsRenamed(column_mapping)
    run_stream(facts, write_batch, output_dir, interval=interval)
    return table.read()


def append_new_versions(
    reviews: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Append each distinct review version once, dropping duplicates however late they arrive.

    The state store holds one SHA-256 digest per version and no text. Each Arrow batch is
    deduplicated before the shuffle, so a heavily duplicated review does not cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch["digest"].unique(), batch["digest"]))

    versions = reviews.select(*_VERSION_COLUMNS)
    # Adding zero normalizes -0.0 to 0.0 so both produce the same digest.
    row_json = to_json(
        struct(*_VERSION_COLUMNS).withField("rating", col("rating") + 0.0)
    )
    hashed = versions.withColumn("digest", unhex(sha2(row_json, 256)))
    new_versions = hashed.mapInArrow(deduplicate_batches, hashed.schema).dropDuplicates(
        ["digest"]
    )
    table = BatchTable(reviews.sparkSession, f"{output_dir}/versions", versions.schema)
    run_stream(new_versions, table.write, output_dir, interval=interval)
    return table.read()


def upsert_daily_ratings(
    reviews: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Upsert review metrics per state and day. Late reviews still count toward their event date."""
    event_time = epoch.to_timestamp("review_time")
    is_late = col("loaded_at") - event_time > expr(
        f"INTERVAL {LATE_AFTER_MS} MILLISECONDS"
    )
    metrics = (
        reviews.filter(epoch.is_valid_epoch_ms("review_time"))
        .groupBy("state", epoch.to_date("review_time").alias("review_date"))
        .agg(
            count("*").alias("review_count"),
            avg(valid_rating()).alias("avg_rating"),
            count_if(has_response()).alias("answered_count"),
            count_if(is_late).alias("late_count"),
        )
    )
    return _upsert_aggregates(
        metrics, ["state", "review_date"], output_dir, "daily_ratings", interval
    )


def upsert_current_businesses(
    records: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Upsert the record with the highest ``record_no`` per business, regardless of arrival order."""
    fields = "record_no, name AS business_name, address, price, avg_rating, num_of_reviews, state"
    current = (
        records.filter("gmap_id IS NOT NULL")
        .groupBy("gmap_id")
        .agg(
            expr(f"max_by(struct({fields}), record_no) AS latest"),
            count("*").alias("record_count"),
            F.min("loaded_at").alias("first_loaded_at"),
        )
        .select("gmap_id", "latest.*", "record_count", "first_loaded_at")
    )
    return _upsert_aggregates(
        current, ["gmap_id"], output_dir, "current_businesses", interval
    )


def _upsert_aggregates(
    aggregated: DataFrame,
    keys: list[str],
    output_dir: str,
    table_name: str,
    interval: str | None,
) -> DataFrame:
    """Upsert the aggregates updated by each micro-batch into a keyed table."""
    table = KeyedTable(
        aggregated.sparkSession, f"{output_dir}/{table_name}", aggregated.schema, keys
    )
    run_stream(aggregated, table.upsert, output_dir, "update", interval)
    return table.read()


def stream_fact_review(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay reviews as a stream and return facts enriched with the current business record."""
    job_dir = output_dir or new_temp_path(spark, "stream")
    reviews = replay_as_stream(
        read_table(spark, tables_dir, "review_records"), f"{job_dir}/arrivals"
    )
    return append_facts(
        reviews, read_table(spark, tables_dir, "business_records"), job_dir
    )


def stream_review_dedup(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay reviews as a stream and return the deduplicated review versions."""
    job_dir = output_dir or new_temp_path(spark, "stream")
    reviews = read_table(spark, tables_dir, "review_records").select(*_VERSION_COLUMNS)
    return append_new_versions(
        replay_as_stream(reviews, f"{job_dir}/arrivals"), job_dir
    )


def stream_daily_ratings(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay reviews as a stream and return daily counts and average ratings per state."""
    job_dir = output_dir or new_temp_path(spark, "stream")
    reviews = read_table(spark, tables_dir, "review_records")
    projected = reviews.select("state", "review_time", "rating", "resp", "loaded_at")
    return upsert_daily_ratings(
        replay_as_stream(projected, f"{job_dir}/arrivals"), job_dir
    )


def stream_business_current(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay business records as an out-of-order stream and return the current row per business."""
    job_dir = output_dir or new_temp_path(spark, "stream")
    records = replay_as_stream(
        read_table(spark, tables_dir, "business_records"), f"{job_dir}/arrivals"
    )
    return upsert_current_businesses(records, job_dir)
