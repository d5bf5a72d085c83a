"""Tests for streaming checkpoint recovery and late-arriving data."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from starloom import catalog
from starloom.functions.epoch import MINUTE_MS
from starloom.sources.batch_tables import MAX_LOOKUP_KEYS, BatchTable, SortedTable
from starloom.sources.scratch import materialize
from starloom.sources.tables import SCHEMAS
from starloom.streaming.ingest import IngestedTables
from starloom.streaming.runner import REPLAY_BATCHES
from starloom.streaming.sessions import maintain_sessions
from starloom.streaming.shop import append_first_day_orders, waiting_orders
from tests.support import (
    assert_same_rows,
    failing,
    make_df,
    sql_rows,
    to_tuples,
    write_gzip,
)

STREAMS = {
    name: job
    for name, job in catalog.discover_jobs().items()
    if name.startswith("stream_")
}
WRITES_PER_BATCH = {
    "stream_raw_ingest": 3,
    "stream_reviewer_sessions": 2,
    "stream_signup_orders": 2,
}


@pytest.mark.parametrize("name", STREAMS)
def test_output_is_exactly_once_after_pre_commit_failure(
    spark, awkward_tables, tmp_path, name
):
    last_write_of_second_batch = 2 * WRITES_PER_BATCH.get(name, 1) - 1
    with failing(BatchTable, "write", after=last_write_of_second_batch, late=True):
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            STREAMS[name](spark, awkward_tables, str(tmp_path))
    resumed_df = STREAMS[name](spark, awkward_tables, str(tmp_path))
    assert_same_rows(
        resumed_df, sql_rows(awkward_tables, catalog.load_expected_sql(name))
    )
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]*"))) == REPLAY_BATCHES
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize("batches_per_snapshot", [1, 16])
def test_late_review_merges_two_sessions(
    spark, tmp_path, monkeypatch, batches_per_snapshot
):
    monkeypatch.setattr(
        "starloom.sources.batch_tables.MAX_BATCHES", batches_per_snapshot
    )

    def process_batch(*events):
        rows = [
            {"user_id": "u", "review_time": minute * MINUTE_MS, "gmap_id": gmap_id}
            for minute, gmap_id in events
        ]
        make_df(spark, rows, "review_records").write.mode("append").parquet(
            f"{tmp_path}/in"
        )
        stream = spark.readStream.schema(SCHEMAS["review_records"]).parquet(
            f"{tmp_path}/in"
        )
        sessions = to_tuples(maintain_sessions(stream, str(tmp_path)).drop("user_id"))
        return sorted(
            (start // MINUTE_MS, end // MINUTE_MS, *counts)
            for start, end, *counts in sessions
        )

    assert process_batch((0, "a"), (60, "a"), (91, None)) == [
        (0, 0, 1, 1),
        (60, 60, 1, 1),
        (91, 91, 1, 0),
    ]
    assert process_batch((30, "b")) == [(0, 60, 3, 2), (91, 91, 1, 0)]
    assert process_batch((-30, "a"), (-30, "a")) == [(-30, 60, 5, 2), (91, 91, 1, 0)]


@pytest.mark.parametrize("batches_per_snapshot", [2, 16])
def test_order_is_pending_only_until_its_user_arrives(
    spark, tmp_path, monkeypatch, batches_per_snapshot
):
    monkeypatch.setattr(
        "starloom.sources.batch_tables.MAX_BATCHES", batches_per_snapshot
    )

    def process_batch(**rows_by_table):
        streams = []
        for name in ("shop_users", "shop_orders"):
            source_dir = f"{tmp_path}/{name}"
            make_df(spark, rows_by_table.get(name, []), name).write.mode(
                "append"
            ).parquet(source_dir)
            streams.append(spark.readStream.schema(SCHEMAS[name]).parquet(source_dir))
        matched_df = append_first_day_orders(*streams, str(tmp_path))
        pending_df = waiting_orders(spark, str(tmp_path))
        return [
            sorted(row.order_id for row in df.collect())
            for df in (matched_df, pending_df)
        ]

    monday, tuesday, wednesday = (datetime(2024, 1, day) for day in (1, 2, 3))
    orders = [
        (1, 7, None, 1, tuesday),
        (2, 7, None, 1, wednesday),
        (3, 8, None, 1, monday),
    ]
    assert process_batch(shop_orders=orders) == [[], [1, 2, 3]]
    assert process_batch(shop_users=[{"id": 7, "created_at": monday}]) == [[1], [3]]
    assert process_batch(
        shop_users=[{"id": 8}], shop_orders=[(4, 7, 1, 1, monday)]
    ) == [[1, 4], []]


def test_small_batch_lookup_avoids_full_history_scan(spark, tmp_path):
    history = SortedTable(spark, str(tmp_path), "user_id bigint", "user_id")
    history.write(
        spark.range(0, 500_000, 1, 1).selectExpr("id * 7919 % 500000 AS user_id"), 0
    )
    matched_df = history.read_around(
        make_df(spark, [(5,), (400_000,)], "user_id bigint")
    )
    assert sorted(row.user_id for row in matched_df.collect()) == [5, 400_000]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 50_000


def test_key_collection_stops_once_lookup_limit_is_exceeded(spark, tmp_path):
    history = SortedTable(spark, str(tmp_path), "user_id bigint", "user_id")
    df = spark.range(0, 100_000, 1, 4)
    many_keys_df = df.selectExpr(
        "if(id < 50000, id, raise_error('read too far')) AS user_id"
    )
    assert len(history.keys_to_seek(many_keys_df)) > MAX_LOOKUP_KEYS
    few_keys_df = df.selectExpr("nullif(id div 40000, 1) AS user_id")
    assert set(history.keys_to_seek(few_keys_df)) == {0, None, 2}
    assert history.keys_to_seek(few_keys_df.limit(0)) == []


def test_dedup_state_stores_digests_instead_of_text(spark, small_tables, tmp_path):
    STREAMS["stream_review_dedup"](spark, small_tables, str(tmp_path))
    state_df = spark.read.format("statestore").load(f"{tmp_path}/checkpoint")
    assert state_df.select("key.*").dtypes == [("digest", "binary")]
    assert "string" not in state_df.schema.simpleString()


def test_new_files_are_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    tables = IngestedTables(spark, str(tmp_path / "tables"))
    # The second line is intentionally malformed.
    write_gzip(
        landing_dir / "review-Ohio.json.gz", ['{"rating":4}', "{", '{"rating":0}']
    )
    (landing_dir / "review-Iowa.json.gz.tmp").write_text("still being downloaded")
    tables.watch(str(landing_dir))
    write_gzip(landing_dir / "meta-review-Utah.json.gz", ['{"name":"Inn"}'])
    tables.watch(str(landing_dir))
    assert sorted(to_tuples(tables.file_totals())) == [
        ("meta-review-Utah.json.gz", 1, 1, 0, 0),
        ("review-Ohio.json.gz", 2, 0, 1, 1),
    ]
    assert to_tuples(tables.quarantine.read()) == [
        ("review-Ohio.json.gz", 2, "malformed", "{")
    ]
