"""Tests comparing the iterative graph jobs with pure-Python reference implementations."""

from collections import Counter

import pytest

from starloom import catalog
from starloom.plans.analytics import graph
from starloom.sources.scratch import materialize
from tests.support import assert_same_rows, make_df, sql_rows


def expected_links(tables_dir):
    return sql_rows(tables_dir, catalog.load_expected_sql("review_links"))


def expected_k_core(edges, min_degree):
    user_degrees = Counter(u for u, _ in edges)
    business_degrees = Counter(b for _, b in edges)
    remaining_edges = [
        (u, b)
        for u, b in edges
        if min(user_degrees[u], business_degrees[b]) >= min_degree
    ]
    if len(remaining_edges) < len(edges):
        return expected_k_core(remaining_edges, min_degree)
    return [(u, b, user_degrees[u], business_degrees[b]) for u, b in edges]


def expected_components(edges):
    rows, remaining_edges = [], set(edges)
    while remaining_edges:
        businesses, size = {min(b for _, b in remaining_edges)}, 0
        while size < len(businesses):
            size = len(businesses)
            users = {u for u, b in remaining_edges if b in businesses}
            businesses |= {b for u, b in remaining_edges if u in users}
        rows += [(b, min(businesses), size, len(users)) for b in businesses]
        remaining_edges = {(u, b) for u, b in remaining_edges if u not in users}
    return rows


def test_k_core_matches_reference_on_sample_tables(spark, sample_tables):
    expected = expected_k_core(expected_links(sample_tables), 5)
    assert expected
    assert_same_rows(graph.review_graph_core(spark, sample_tables), expected)


def test_k_core_prunes_long_chain_without_one_iteration_per_edge(spark):
    cycle_edges = [(u, b) for u in "xy" for b in ("0", "corner")]
    chain_edges = [(f"u{n}", str(n + offset)) for n in range(1000) for offset in (0, 1)]
    core_df = graph.compute_k_core(
        make_df(spark, cycle_edges + chain_edges, "user_id string, gmap_id string"), 2
    )
    assert_same_rows(core_df, [(*edge, 2, 2) for edge in cycle_edges])


def test_pruning_few_edges_does_not_rematerialize_remaining_edges(spark, monkeypatch):
    core_edges = [(f"user{u}", str(-b)) for u in range(30) for b in range(30)]
    chain_edges = [(f"u{n}", str(n + offset)) for n in range(2) for offset in (0, 1)]
    materialized_edge_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        materialized_edge_counts.append(
            materialized_df.count() if materialized_df.columns == ["a", "b"] else 0
        )
        return materialized_df

    monkeypatch.setattr(graph, "materialize", materialize_and_count)
    core_df = graph.compute_k_core(
        make_df(spark, core_edges + chain_edges, "user_id string, gmap_id string"), 2
    )
    assert_same_rows(core_df, [(*edge, 30, 30) for edge in core_edges])
    assert sum(materialized_edge_counts) == len(core_edges + chain_edges)


def test_top_five_similar_businesses_are_exact_with_high_degree_users(spark):
    """Two users share every business, so enumerating all five billion pairs is infeasible."""
    users_expr = "array_compact(array('x', 'y', if(id IN (0, 70000), 'z', NULL)))"
    edges_df = spark.range(100_000).selectExpr(
        f"explode({users_expr}) AS user_id", "id AS gmap_id"
    )
    similar_pdf = (
        graph.find_similar_businesses(edges_df).toPandas().sort_values("place")
    )
    assert len(similar_pdf) == 500_000
    similar_ids = {
        n: similar_pdf.other_gmap_id[similar_pdf.gmap_id == n].tolist()
        for n in (0, 3, 99_999)
    }
    assert similar_ids == {
        0: [70_000, 1, 2, 3, 4],
        3: [1, 2, 4, 5, 6],
        99_999: [1, 2, 3, 4, 5],
    }


def test_connected_components_match_reference_on_sample_tables(spark, sample_tables):
    components_df = graph.review_graph_components(spark, sample_tables)
    assert_same_rows(components_df, expected_components(expected_links(sample_tables)))


def test_empty_graph_returns_no_rows(spark, empty_tables):
    assert graph.review_graph_core(spark, empty_tables).isEmpty()
    assert graph.review_graph_components(spark, empty_tables).isEmpty()
