"""Tests for the warehouse jobs' persisted output, idempotency and failure recovery."""

import os
from datetime import date, datetime
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starloom import catalog
from starloom.plans.warehouse import incremental, upserts
from starloom.plans.warehouse.history import business_history
from starloom.plans.warehouse.publishing import published_reviews
from starloom.plans.warehouse.state_folders import state_folder_reload
from starloom.sources.batch_tables import KeyedTable
from starloom.sources.tables import STAR_SCHEMAS, read_table, replace_table
from tests.awkward import link
from tests.support import (
    assert_same_rows,
    failing,
    make_df,
    read_rows,
    sql_rows,
    to_tuples,
    write_gzip,
)


def expected_daily_totals(tables_dir):
    [totals] = sql_rows(
        tables_dir,
        catalog.inline_sql_dependencies("""
-- uses: parsed_lines, delivered_reviews, delivered_businesses
        WITH r AS (FROM delivered_reviews WHERE state IN ('Alaska', 'Arizona')),
             b AS (FROM delivered_businesses WHERE state IN ('Alaska', 'Arizona')),
             d AS (SELECT DISTINCT * EXCLUDE (file_name, line_no, landed_at, avg_rating,
                                              num_of_reviews) FROM b)
        SELECT (SELECT count(*) FROM parsed_lines
                WHERE state IN ('Alaska', 'Arizona') AND NOT is_object),
               (SELECT count(*) FROM r), (SELECT count(*) FROM b),
               count(DISTINCT (user_id, name)), count(DISTINCT [review_time]),
               (SELECT count(*) FROM d), count(*), count(*) - count(d.gmap_id)
        FROM r LEFT JOIN d ON r.gmap_id = d.gmap_id"""),
    )
    metric_names = [
        "skipped_lines",
        "reviews",
        "businesses",
        *STAR_SCHEMAS,
        "orphan_reviews",
    ]
    return [("listed_files", 6), ("missing_files", 2), *zip(metric_names, totals)]


def test_incremental_load_skips_already_loaded_files(spark, tmp_path):
    old_file, new_file = (
        tmp_path / "landing" / f"review-Ohio.{n}.json.gz" for n in (1, 2)
    )
    warehouse = incremental.IncrementalStarSchema(spark, str(tmp_path / "star"))
    write_gzip(old_file, ['{"user_id":"a"}'])
    os.utime(old_file, (86_400, 86_400))
    warehouse.load_new_files(str(old_file.parent))
    # Corrupt the already loaded file so that reopening it would fail the load.
    old_file.write_text("spoiled")
    write_gzip(new_file, ['{"user_id":"a"}', "", '{"user_id":"b"}'])
    os.utime(new_file, (3 * 86_400, 3 * 86_400))
    warehouse.load_new_files(str(old_file.parent))
    history_df = warehouse.load_history().select("load_date", "new_users", "new_facts")
    assert_same_rows(history_df, [(date(1970, 1, 2), 1, 1), (date(1970, 1, 4), 1, 2)])
    assert to_tuples(warehouse.skipped_lines.read()) == [
        (new_file.name, 2, "malformed", "")
    ]


def test_backfill_sets_surrogate_keys_and_preserves_other_data(
    spark, awkward_tables, tmp_path
):
    warehouse = incremental.IncrementalStarSchema(spark, str(tmp_path))
    with failing(incremental.IncrementalStarSchema, "repair"), pytest.raises(OSError):
        incremental.late_business_backfill(spark, awkward_tables, str(tmp_path))
    before = warehouse.tables()
    results = incremental.late_business_backfill(
        spark, awkward_tables, str(tmp_path)
    ).collect()
    after = warehouse.tables()

    resolved_counts = {
        row.business_sk: row.waiting_reviews for row in results if row.is_resolved
    }
    is_late = col("business_sk").isin(list(resolved_counts))
    assert resolved_counts and before.dim_business.filter(is_late).isEmpty()
    assert after.dim_business.count() == before.dim_business.count() + len(
        resolved_counts
    )
    assert (
        dict(
            to_tuples(after.fact_review.filter(is_late).groupBy("business_sk").count())
        )
        == resolved_counts
    )
    assert_same_rows(
        *[tables.fact_review.drop("business_sk") for tables in (after, before)]
    )
    assert_same_rows(
        *[tables.fact_review.filter(~is_late) for tables in (after, before)]
    )
    rerun_df = incremental.late_business_backfill(spark, awkward_tables, str(tmp_path))
    assert_same_rows(rerun_df, [row for row in results if not row.is_resolved])


def test_backfill_resolves_business_from_later_load(spark, tmp_path):
    rows = [
        ("review-Ohio.json.gz", 1, datetime(2024, 1, 1), '{"gmap_id":"a"}'),
        (
            "meta-Ohio.json.gz",
            1,
            datetime(2024, 1, 2),
            '{"gmap_id":"a","name":"Old inn"}',
        ),
        (
            "meta-Ohio.json.gz",
            2,
            datetime(2024, 1, 2),
            '{"gmap_id":"a","name":"New inn"}',
        ),
    ]
    lines_df = make_df(spark, rows, "raw_lines")
    warehouse = incremental.IncrementalStarSchema(spark, str(tmp_path))
    warehouse.load_new_lines(lines_df)
    assert [warehouse.facts.read().count(), warehouse.waiting.read().count()] == [0, 1]
    [result] = warehouse.repair(lines_df).collect()
    assert (
        result.business_name == "New inn" and warehouse.businesses.read().count() == 2
    )
    assert to_tuples(warehouse.tables().fact_review.select("business_sk")) == [
        (result.business_sk,)
    ]
    assert spark.read.parquet(f"{tmp_path}/fact_review/*").count() == 1
    assert_same_rows(
        warehouse.load_history().select("new_facts", "orphan_facts"), [(1, 1), (0, 0)]
    )


@pytest.mark.parametrize("merge", [upserts.review_upsert, upserts.business_upsert])
def test_upsert_is_idempotent(spark, awkward_tables, tmp_path, merge):
    first_run = to_tuples(merge(spark, awkward_tables, str(tmp_path)))
    second_run = to_tuples(merge(spark, awkward_tables, str(tmp_path)))
    expected = [
        (*row[:-1], "kept" if row[-1] == "kept" else "unchanged") for row in first_run
    ]
    assert {"inserted", "updated", "kept"} <= {row[-1] for row in first_run}
    assert_same_rows(second_run, expected)
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/*").filter(
        "gmap_id IS NULL"
    )
    assert {row.file_name is None for row in quarantined_df.collect()} == {True, False}


def test_upsert_scans_each_stored_batch_once(spark, awkward_tables, tmp_path):
    with mock.patch(
        "starloom.sources.batch_tables.replace_table", wraps=replace_table
    ) as write_spy:
        merged_df = upserts.review_upsert(spark, awkward_tables, str(tmp_path))
    input_files = [
        file for call in write_spy.call_args_list for file in call.args[0].inputFiles()
    ]
    assert input_files and not any("/current/" in file for file in input_files)
    assert merged_df._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 2
    assert_same_rows(
        merged_df, sql_rows(awkward_tables, catalog.load_expected_sql("review_upsert"))
    )


@pytest.mark.parametrize("batches_per_snapshot", [1, 16])
def test_upsert_result_matches_target_table(
    spark, awkward_tables, empty_tables, tmp_path, monkeypatch, batches_per_snapshot
):
    monkeypatch.setattr(
        "starloom.sources.batch_tables.MAX_BATCHES", batches_per_snapshot
    )
    expected = sql_rows(awkward_tables, catalog.load_expected_sql("review_upsert"))
    merged_df = upserts.review_upsert(spark, awkward_tables, str(tmp_path))
    assert_same_rows(merged_df, expected)
    reviews_df = merged_df.drop("action")
    table = KeyedTable(
        spark, f"{tmp_path}/current", reviews_df.schema, upserts.REVIEW_KEY_COLUMNS
    )
    assert_same_rows(table.read(), reviews_df)
    noop_upsert_df = upserts.review_upsert(spark, empty_tables, str(tmp_path))
    assert_same_rows(noop_upsert_df, [(*row[:-1], "kept") for row in expected])


def test_state_reload_leaves_other_partitions_untouched(
    spark, awkward_tables, tmp_path
):
    def get_file_mtimes(state):
        return {
            (p.name, p.stat().st_mtime_ns)
            for p in tmp_path.glob(f"*/state={state}/*.parquet")
        }

    first_run = to_tuples(state_folder_reload(spark, awkward_tables, str(tmp_path)))
    before = {state: get_file_mtimes(state) for state in ("Ohio", "Alabama", "Alaska")}
    assert_same_rows(
        state_folder_reload(spark, awkward_tables, str(tmp_path)), first_run
    )
    assert all(before.values())
    assert [state for state in before if get_file_mtimes(state) != before[state]] == [
        "Alaska"
    ]


def test_every_review_record_is_published_or_quarantined(
    spark, awkward_tables, tmp_path
):
    published_df = published_reviews(spark, awkward_tables, str(tmp_path))
    invalid_count = spark.read.parquet(f"{tmp_path}/invalid_reviews").count()
    version_count = published_df.agg(F.sum("version_count")).first()[0]
    assert version_count + invalid_count == len(
        read_rows(awkward_tables, "review_records")
    )
