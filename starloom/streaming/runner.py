"""Helpers for running ``foreachBatch`` queries and replaying static tables as streams."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from starloom.sources import folders
from starloom.sources.scratch import TEMP_WRITE_OPTIONS, cleared_afterwards
from starloom.sources.tables import overwrite_writer

REPLAY_BATCHES = 3

# Late rows must never be dropped, so there is no watermark to evict state. RocksDB keeps the state
# on disk and checkpoints only each batch's changes. Explicit session settings take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a mounted file system, Spark's default checkpoint file manager spawns several shell commands
# per commit. A plain rename is atomic there, and Hadoop already keeps a checksum per file.
_MOUNTED_FOLDER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
_settings_lock = threading.Lock()


def run_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    output_dir: str,
    output_mode: str = "append",
    interval: str | None = None,
) -> None:
    """Call ``write_batch`` on each micro-batch, resuming from the checkpoint in ``output_dir``.

    On restart, Spark replays an uncommitted batch with the same number and rows, so a writer that
    overwrites by batch number has exactly-once semantics. Returns once all available input is
    processed, unless a trigger ``interval`` such as "1 minute" keeps the query running.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        with cleared_afterwards(spark):
            write_batch(batch_df, batch_no)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    checkpoint_settings = (
        _MOUNTED_FOLDER_SETTINGS if folders.is_mounted(spark, output_dir) else {}
    )
    with _default_settings(spark, _STATE_SETTINGS | checkpoint_settings):
        query = writer.start(checkpointLocation=f"{output_dir}/checkpoint")
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set defaults for unset config keys. Queries started in the block retain them."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, settings[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def replay_as_stream(
    df: DataFrame, staging_dir: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a static DataFrame in about ``num_batches`` micro-batches, not ordered by event time.

    Used to backfill a streaming job from historical data. The batches are written to
    ``staging_dir`` only once, so a restarted job finds the files that its checkpoint references.
    """
    if not folders.is_complete(df.sparkSession, staging_dir):
        batched = df.withColumn("arrival", monotonically_increasing_id() % num_batches)
        overwrite_writer(batched).options(**TEMP_WRITE_OPTIONS).partitionBy(
            "arrival"
        ).parquet(staging_dir)
    reader = df.sparkSession.readStream.schema(df.schema).option(
        "recursiveFileLookup", True
    )
    num_files = folders.count_matches(df.sparkSession, f"{staging_dir}/*/*.parquet")
    return reader.option(
        "maxFilesPerTrigger", files_per_batch(num_files, num_batches)
    ).parquet(staging_dir)


def files_per_batch(num_files: int, num_batches: int = REPLAY_BATCHES) -> int:
    return max(math.ceil(num_files / num_batches), 1)
