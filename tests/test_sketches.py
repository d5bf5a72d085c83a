"""Verify that each sketch estimate is within its stated error bound of the exact value."""

import bisect
import itertools

import pytest

from starloom import catalog
from starloom.plans.analytics import sketches
from tests.support import sql_rows, to_tuples


@pytest.fixture(params=["sample", "awkward", "empty"])
def tables(request, data_dir, awkward_tables, empty_tables):
    table_dirs = {
        "sample": str(data_dir / "sf0.1"),
        "awkward": awkward_tables,
        "empty": empty_tables,
    }
    return table_dirs[request.param]


def run_exact_query(tables_dir, query):
    return sql_rows(
        tables_dir, catalog.inline_sql_dependencies(f"-- uses: dated_reviews\n{query}")
    )


def test_distinct_reviewers_within_error_bounds(spark, tables, tmp_path):
    exact_rows = run_exact_query(
        tables,
        """SELECT ['year', 'state', '', 'all'][grouping(state, year) + 1], state, year, count(*),
                  count(DISTINCT user_id)
           FROM (SELECT *, year(written_at) AS year FROM dated_reviews)
           WHERE user_id IS NOT NULL AND year IS NOT NULL
           GROUP BY ROLLUP (state, year) HAVING count(*) > 0""",
    )
    rows = to_tuples(sketches.approx_distinct_reviewers(spark, tables, str(tmp_path)))
    estimates = {row[:4]: row[4] for row in rows}
    assert len(rows) == len(exact_rows)
    assert all(
        abs(estimates[row[:4]] - row[4]) <= max(2, 0.05 * row[4]) for row in exact_rows
    )
    sketches_df = spark.read.parquet(f"{tmp_path}/audience_sketches")
    assert sketches_df.count() == sum(row[0] == "year" for row in exact_rows)


def test_arrival_delay_quantiles_within_error_bounds(spark, tables):
    query = """SELECT state,
                      list_sort(list(floor(epoch_us(loaded_at) / 1000)::BIGINT - review_time))
               FROM dated_reviews WHERE written_at IS NOT NULL GROUP BY state"""
    delays = dict(run_exact_query(tables, query))
    rows = to_tuples(sketches.approx_arrival_delay_quantiles(spark, tables))
    assert sorted(row[:2] for row in rows) == sorted(
        itertools.product(delays, (50, 90, 99))
    )
    for state, pct, row_count, delay in rows:
        assert row_count == len(delays[state])
        assert (
            bisect.bisect_right(delays[state], delay) >= (pct - 0.2) / 100 * row_count
        )
        assert bisect.bisect_left(delays[state], delay) <= (pct + 0.2) / 100 * row_count


def test_heavy_hitters_within_error_bounds(spark, tables):
    query = "SELECT gmap_id, count(*) FROM review_records WHERE gmap_id IS NOT NULL GROUP BY 1"
    counts = dict(run_exact_query(tables, query))
    total = sum(counts.values())
    rows = to_tuples(sketches.approx_heavy_businesses(spark, tables))
    assert {key for key, n in counts.items() if n >= 0.003 * total} <= {
        row[0] for row in rows
    }
    for gmap_id, estimate, reported_total in rows:
        assert reported_total == total and counts[gmap_id] >= 0.002 * total
        assert abs(estimate - counts[gmap_id]) <= max(1, 0.001 * total)


def test_audience_overlap_within_error_bounds(spark, tables):
    query = "SELECT state, list(user_id) FROM review_records WHERE user_id IS NOT NULL GROUP BY 1"
    users_by_state = {
        state: set(users) for state, users in run_exact_query(tables, query)
    }
    rows = to_tuples(sketches.approx_state_audience_overlap(spark, tables))
    assert sorted(row[:2] for row in rows) == list(
        itertools.combinations(sorted(users_by_state), 2)
    )
    for state_a, state_b, union, intersection in rows:
        exact_union = len(users_by_state[state_a] | users_by_state[state_b])
        assert abs(union - exact_union) <= max(2, 0.05 * exact_union)
        assert abs(
            intersection - len(users_by_state[state_a] & users_by_state[state_b])
        ) <= max(2, 0.02 * exact_union)
        assert 0 <= intersection <= union


def test_error_bounds_hold_beyond_sketch_capacity(spark):
    reviews_df = spark.range(0, 1_200_000, numPartitions=6).selectExpr(
        "if(id < 3600, 'early', if(id % 300 = 7, 'steady', string(id))) AS gmap_id",
        "string(id % 900000) AS user_id",
        "if(id < 600000, 'Iowa', 'Ohio') AS state",
    )
    heavy_hitters = {
        row[0]: row[1]
        for row in to_tuples(sketches.find_heavy_hitter_businesses(reviews_df))
    }
    assert heavy_hitters == pytest.approx({"early": 3600, "steady": 3988}, abs=1200)
    [(_, _, union, intersection)] = to_tuples(
        sketches.estimate_reviewer_overlap(reviews_df)
    )
    assert union == pytest.approx(900_000, rel=0.05)
    assert intersection == pytest.approx(300_000, abs=18_000)
