"""Analytics on the bipartite graph of users and the businesses they reviewed."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit

from starloom.operators.bipartite import BipartiteGraph
from starloom.operators.components import connected_components, build_star_edges
from starloom.operators.joins import lookup_join, lookup_join_all
from starloom.operators.overlap import count_shared_groups
from starloom.operators.ranking import top_n_per_group
from starloom.sources.scratch import materialize, release
from starloom.sources.tables import read_table

USER, BUSINESS = "user_id", "gmap_id"
_DAMPING = 0.85
_PASSES_PER_CASCADE = 5


def review_links(review_records: DataFrame) -> DataFrame:
    """Return the distinct (user, business) pairs in which neither ID is null."""
    return review_records.select(USER, BUSINESS).dropna().distinct()


def find_similar_businesses(
    links: DataFrame, top_n: int = 5, min_shared: int = 2
) -> DataFrame:
    """Return each business's ``top_n`` matches by Jaccard similarity of their reviewer sets."""
    links = materialize(links)
    reviewer_counts = materialize(links.groupBy(BUSINESS).count())
    pairs = count_shared_groups(links, BUSINESS, [USER], min_shared, top_n)
    for side in "ab":
        key, size_col = f"item_{side}", f"size_{side}"
        keyed_links = links.withColumnRenamed(BUSINESS, key)
        pairs = lookup_join(
            pairs, reviewer_counts.toDF(key, size_col), [key], like=keyed_links
        )
    symmetric_pairs = pairs.selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (gmap_id, other_gmap_id)",
        "shared AS shared_reviewers",
        "shared / (size_a + size_b - shared) AS similarity",
    )
    order_by = [desc("similarity"), desc("shared_reviewers"), "other_gmap_id"]
    top_matches = top_n_per_group(symmetric_pairs, [BUSINESS], order_by, top_n)
    return top_matches.select(
        BUSINESS, "place", "other_gmap_id", "shared_reviewers", "similarity"
    )


def compute_k_core(links: DataFrame, min_links: int = 5) -> DataFrame:
    """Return the k-core: the largest subgraph in which every node has degree >= ``min_links``.

    Each iteration prunes low-degree nodes and decrements their neighbours' degrees. Edges are only
    rematerialized once half of them have been removed, so all rewrites together cost less than one
    full write. Every few iterations, removals cascade along entire chains that would otherwise be
    pruned one node at a time.
    """
    edges = materialize(
        links.selectExpr(f"'u' || {USER} AS a", f"'b' || {BUSINESS} AS b")
    )
    degrees = materialize(
        _symmetrize_edges(edges).groupBy("node").agg(count("*").alias("degree"))
    )
    stored_degree_sum = 0
    is_low_degree = col("degree") < min_links
    for iteration in itertools.count(1):
        num_to_prune, degree_sum = degrees.agg(
            count_if(is_low_degree), F.sum("degree")
        ).first()
        if not num_to_prune:
            break
        stored_degree_sum = stored_degree_sum or degree_sum
        if 2 * degree_sum < stored_degree_sum:
            remaining_edges = _filter_edges_by_endpoints(
                edges, degrees.select("node"), "left_semi"
            )
            previous = edges
            edges = materialize(remaining_edges)
            stored_degree_sum = degree_sum
            release(previous)
        to_prune = degrees.filter(is_low_degree).select("node")
        if iteration % _PASSES_PER_CASCADE == 0:
            at_risk = degrees.filter(col("degree") <= min_links).select("node")
            to_prune = _cascade_removals(
                to_prune, _filter_edges_by_endpoints(edges, at_risk, "left_semi")
            )
        previous = degrees
        degrees = _decrement_degrees(to_prune, degrees, edges)
        release(previous)
    with_degrees = lookup_join_all(
        edges,
        a=degrees.toDF("a", "reviewer_links"),
        b=degrees.toDF("b", "business_links"),
    )
    id_exprs = [f"substr(a, 2) AS {USER}", f"substr(b, 2) AS {BUSINESS}"]
    core_edges = with_degrees.filter(
        "reviewer_links IS NOT NULL AND business_links IS NOT NULL"
    )
    return core_edges.selectExpr(*id_exprs, "reviewer_links", "business_links")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")


def _decrement_degrees(
    to_prune: DataFrame, degrees: DataFrame, edges: DataFrame
) -> DataFrame:
    """Drop the ``to_prune`` nodes and decrement their neighbours' degrees.

    Materializing ``to_prune`` gives it an accurate size estimate, so when it is small the edges
    are scanned without a shuffle.
    """
    to_prune = materialize(to_prune)
    pruned_edges = lookup_join(
        _symmetrize_edges(edges), to_prune.toDF("neighbour"), ["neighbour"], "left_semi"
    )
    decrements = pruned_edges.groupBy("node").agg(count("*").alias("lost"))
    remaining = degrees.join(to_prune, "node", "left_anti").join(
        decrements, "node", "left"
    )
    updated_degrees = materialize(
        remaining.selectExpr("node", "degree - nvl(lost, 0) AS degree")
    )
    release(to_prune)
    return updated_degrees


def _filter_edges_by_endpoints(
    edges: DataFrame, nodes: DataFrame, how: str
) -> DataFrame:
    filtered_on_a = lookup_join(edges, nodes.toDF("a"), ["a"], how)
    return lookup_join(filtered_on_a, nodes.toDF("b"), ["b"], how, like=edges).select(
        "a", "b"
    )


def _cascade_removals(to_prune: DataFrame, at_risk_edges: DataFrame) -> DataFrame:
    """Extend ``to_prune`` with every node reachable from it through ``at_risk_edges``.

    A node at the minimum degree is pruned if any neighbour is, so one removal propagates through
    the whole connected component.
    """
    labels = connected_components(materialize(at_risk_edges))
    pruned_labels = materialize(
        labels.join(to_prune, "node").select("label").distinct()
    )
    return (
        lookup_join(labels, pruned_labels, ["label"], "left_semi")
        .select("node")
        .union(to_prune)
    )


def find_business_components(review_records: DataFrame) -> DataFrame:
    """Label each business with the minimum business ID and the size of its connected component."""
    pairs = review_records.select(USER, BUSINESS).dropna()
    labels = connected_components(build_star_edges(pairs, BUSINESS, [USER])).toDF(
        BUSINESS, "label"
    )
    # A user's businesses all share one component, so count each user under just one of them.
    user_counts = (
        pairs.groupBy(USER)
        .agg(F.min(BUSINESS).alias(BUSINESS))
        .groupBy(BUSINESS)
        .count()
    )
    components = (
        labels.join(user_counts, BUSINESS, "left")
        .groupBy("label")
        .agg(
            F.min(BUSINESS).alias("component_id"),
            count("*").alias("business_count"),
            F.sum("count").alias("reviewer_count"),
        )
    )
    return lookup_join(labels, materialize(components), ["label"]).drop("label")


def compute_page_rank(links: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each business's PageRank after ``iterations`` updates, with all scores starting at 1.

    Scores on one side of the bipartite graph depend only on the other side's previous scores, so
    each iteration computes only the side needed for the final result.
    """
    graph = BipartiteGraph(links, USER, BUSINESS)
    start_side = USER if iterations % 2 else BUSINESS
    degree = count("*").alias("degree")
    initial_scores = graph.links.groupBy(start_side).agg(
        degree, lit(1.0).alias("score")
    )
    score = (1 - _DAMPING) + _DAMPING * F.sum(col("score") / col("degree"))
    with graph:
        scores = graph.bounce(
            initial_scores, start_side, iterations, degree, score.alias("score")
        )
    return scores.withColumnRenamed("degree", "reviewer_count")


def co_reviewed_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the five most similar businesses for each business, by reviewer overlap."""
    return find_similar_businesses(
        review_links(read_table(spark, tables_dir, "review_records"))
    )


def review_graph_core(
    spark: SparkSession, tables_dir: str, min_links: int = 5
) -> DataFrame:
    """Return the review graph's k-core, in which every node has at least ``min_links`` edges."""
    return compute_k_core(
        review_links(read_table(spark, tables_dir, "review_records")), min_links
    )


def review_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group businesses into components connected by shared reviewers, exposing isolated ones."""
    return find_business_components(read_table(spark, tables_dir, "review_records"))


def business_influence_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score businesses by their PageRank in the review graph."""
    return compute_page_rank(
        review_links(read_table(spark, tables_dir, "review_records"))
    )
