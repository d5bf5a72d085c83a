"""Tests for batch tables and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from starloom.session import run_concurrently
from starloom.sources import scratch
from starloom.sources.batch_tables import BatchTable, KeyedTable
from tests.support import assert_same_rows, make_df, to_tuples

SCHEMA = "key string, value int"


def test_batches_are_visible_only_when_complete_and_committed(spark, tmp_path):
    commit_log = BatchTable(spark, f"{tmp_path}/ledger", SCHEMA)
    table = BatchTable(spark, f"{tmp_path}/table", SCHEMA, committed_by=commit_log)
    table.write(make_df(spark, [("first try", 1)], SCHEMA), 0)
    assert to_tuples(table.read()) == []
    table.write(make_df(spark, [("second try", 2)], SCHEMA), 0)
    commit_log.write(make_df(spark, [], SCHEMA), 0)
    assert to_tuples(table.read()) == [("second try", 2)]

    # Simulate the incomplete batch directory left by an interrupted write.
    (tmp_path / "ledger" / "0000000001-batch").mkdir()
    assert commit_log.next_batch_no() == 1


def test_upserts_are_compacted_into_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_batches=3)
    batches = [{"a": 1, None: 1}, {"b": 2}, {None: 3, "b": None}, {"a": 4}, {"c": 5}]
    expected = {}
    for batch_no, batch in enumerate(batches):
        for _ in range(2):
            table.upsert(make_df(spark, batch.items(), SCHEMA), batch_no)
        expected |= batch
        assert_same_rows(table.read(), expected.items())
    assert table.batch_numbers() == [3, 4]
    assert_same_rows(table.read(before=2), [("a", 1), (None, 1), ("b", 2)])


def test_materialize_writes_to_configured_directory(spark):
    [file] = scratch.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get(scratch.SHARED_FOLDER_SETTING) in file


def test_cleanup_removes_only_files_materialized_in_its_context(spark):
    def write_scratch_file():
        [file] = scratch.materialize(spark.range(3, numPartitions=1)).inputFiles()
        return Path(file.removeprefix("file://"))

    existing_file = write_scratch_file()
    with scratch.cleared_afterwards(spark):
        scoped_files = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file),
        ]
        assert all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert existing_file.exists() and write_scratch_file().exists()


def test_cluster_requires_shared_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
