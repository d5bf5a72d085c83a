"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from starloom.session import session_settings
from starloom.sources import folders
from starloom.sources.tables import replace_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Disabling dictionary encoding speeds up temporary table writes and makes the size on disk a
# better estimate of whether a table can be broadcast.
TEMP_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_run_folders: dict[tuple[str, str], str] = {}
_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_lock = threading.Lock()
_scoped_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which must be configured unless running in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return sc.getCheckpointDir()


def _get_run_folder(spark: SparkSession) -> str:
    """Get or create this application's scratch folder, which is deleted on exit."""
    with _lock:
        root = get_shared_folder(spark)
        run_key = (spark.sparkContext.applicationId, root)
        if run_key not in _run_folders:
            path = f"{root}/starloom-{uuid.uuid4().hex}"
            fs, hadoop_path = folders.resolve(spark, path)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _run_folders[run_key] = path
        return _run_folders[run_key]


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, valid until the application or enclosing scratch scope ends."""
    return f"{_scoped_folder.get() or _get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def cleared_afterwards(spark: SparkSession) -> Iterator[None]:
    """Create a scratch folder scoped to the ``with`` block and delete it on exit.

    A job that runs many batches would otherwise fill the shared folder.
    """
    path = new_temp_path(spark, "block")
    fs, hadoop_path = folders.resolve(spark, path)
    fs.mkdirs(hadoop_path)
    token = _scoped_folder.set(path)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        fs.delete(hadoop_path, True)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily configure Spark to delete each query's shuffle files as soon as it finishes.

    Chained materialized steps never reread these files, which would otherwise fill executor disks.
    """
    return session_settings(spark, {_SHUFFLE_CLEANUP_SETTING: "true"})


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Write ``df`` to scratch storage and return a DataFrame that reads it back.

    This truncates the lineage and survives executor loss. Downstream steps also get column pruning
    and accurate size statistics for join planning. ``options`` are passed to the Parquet writer.
    """
    path = new_temp_path(df.sparkSession, "step")
    materialized = replace_table(df, path, **TEMP_WRITE_OPTIONS, **options)
    _materialized_folders[materialized] = path
    return materialized


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from :func:`materialize`, which must not be read again.

    Other DataFrames are ignored.
    """
    for df in dfs:
        if path := _materialized_folders.pop(df, None):
            fs, hadoop_path = folders.resolve(df.sparkSession, path)
            fs.delete(hadoop_path, True)
