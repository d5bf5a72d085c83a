"""Exact Jaccard similarity self-join on word shingles, using parity sketches.

1. Deduplicate identical shingle sets into one node each, and prune nodes that cannot have a match.
2. Apply prefix filtering within each size band: index a node under just enough of its rarest sketch
   segments that, by the pigeonhole principle, it shares one with every similar node. Segments that
   occur in the same nodes are collapsed into one representative.
3. Assign each node to its most typical candidate, its leader. Each tile of followers is verified
   together with its leader, which connects a group of near-duplicates in linear time. Leaders that
   become connected merge their follower groups.
4. Verify the remaining candidates, those neither compared nor connected, one tile pair at a time.
   Candidate pairs are never materialized: a tile emits at most one edge per node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    count,
    desc,
    expr,
    first,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    struct,
    xxhash64,
)

from starloom.llm.buffers import offsets_from_counts, to_byte_buffer
from starloom.llm.corpus import join_results, read_corpus_table
from starloom.llm.parity_sketch import JaccardThreshold
from starloom.llm.shingle_sets import ShingleSets, document_key, segments_per_band
from starloom.operators.components import connected_components
from starloom.operators.joins import lookup_join
from starloom.operators.sizing import task_count
from starloom.sources.scratch import materialize, release, shuffle_cleanup

# Approximate tile size in shingles, including a fixed overhead per node.
SHINGLES_PER_TILE = 1 << 20
_SHINGLES_PER_NODE = 400
_NODE_BITS = 55


def cluster_near_duplicates(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, component_size) for each document.

    Shingles are the distinct n-grams of ``shingle_words`` words after ASCII lowercasing; a shorter
    text forms one shingle. Two documents are linked if their Jaccard similarity is at least
    ``percent``, and ``component_id`` is the smallest id in the connected component. Null, empty and
    blank texts match nothing. Rows with duplicate ids are each compared on their own text, and
    ``component_id`` is null only if the component has no non-null id.
    """
    clusters = _assign_clusters(docs, JaccardThreshold(percent), shingle_words)
    return clusters.selectExpr(
        "key.doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "copies AS component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5
) -> DataFrame:
    """Keep the full row with the smallest id in each :func:`cluster_near_duplicates` cluster.

    Rows with the same id and text are deduplicated. Rows with no words are all kept.
    """
    clusters = _assign_clusters(docs, JaccardThreshold(percent), shingle_words).filter(
        "copies > 1"
    )
    keep_flags = materialize(
        clusters.selectExpr("key", "key = first AS stays").distinct()
    )
    keyed = docs.select(struct("*").alias("row"), document_key().alias("key"))
    flagged = join_results(keyed, keep_flags, "key", "left")
    canonical = flagged.filter("stays").groupBy("key").agg(first("row").alias("row"))
    return (
        flagged.filter("stays IS NULL")
        .select("row")
        .union(canonical.drop("key"))
        .select("row.*")
    )


def parity_sketch_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and an 80% Jaccard threshold."""
    return cluster_near_duplicates(read_corpus_table(spark, tables_dir, "documents"))


def _assign_clusters(
    docs: DataFrame, threshold: JaccardThreshold, shingle_words: int
) -> DataFrame:
    """Return (key, n_shingles, first, copies): each row with its cluster's minimum key and size."""
    shingle_sets = ShingleSets(docs.select("doc_id", "text"), shingle_words, threshold)
    with shuffle_cleanup(docs.sparkSession):
        profiles = materialize(shingle_sets.profiles())
        distinct_sets = materialize(_deduplicate_sets(profiles))
        nodes = materialize(_find_candidate_sets(distinct_sets, shingle_sets))
        labels = _label_components(shingle_sets.build(nodes), threshold)
        clusters = materialize(_summarize_set_clusters(distinct_sets, nodes, labels))
    return lookup_join(profiles, clusters, ["set_id"]).selectExpr(
        "key",
        "n_shingles",
        "coalesce(first, key) AS first",
        "coalesce(copies, 1) AS copies",
    )


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    return (
        profiles.filter("n_shingles > 0")
        .groupBy("set_id", "n_shingles", "sketches")
        .agg(F.min("key").alias("key"), count("*").alias("copies"))
    )


def _find_candidate_sets(
    distinct_sets: DataFrame, shingle_sets: ShingleSets
) -> DataFrame:
    """Return the sets with enough shared segments to have a match, each with a ``node`` id."""
    total_shingles = distinct_sets.agg(expr("sum(copies * n_shingles)")).first()[0] or 0
    shared = shingle_sets.shared_segments(
        total_shingles, segments_per_band(distinct_sets)
    )
    sketches = distinct_sets.select("set_id", "key", "copies", inline("sketches"))
    candidates = sketches.join(shared, "sketch_id").filter("n_shared > spare")
    sets = candidates.select("set_id", "key", "copies").distinct()
    return sets.withColumn("node", monotonically_increasing_id())


def _summarize_set_clusters(
    distinct_sets: DataFrame, nodes: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return (set_id, first, copies) for sets whose cluster has more than one row."""
    labeled = materialize(nodes.join(labels, "node"))
    components = labeled.groupBy("label").agg(
        expr("min(key) first"), expr("sum(copies) copies")
    )
    near_duplicates = lookup_join(
        labeled.select("set_id", "label"), components, ["label"]
    ).drop("label")
    exact_duplicates = distinct_sets.filter("copies > 1").selectExpr(
        "set_id", "key AS first", "copies"
    )
    by_set = exact_duplicates.unionByName(near_duplicates).groupBy("set_id")
    return by_set.agg(expr("min(first) first"), expr("max(copies) copies"))


def _label_components(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return the connected component (node, label) of each set that has a match."""
    # Unlike a written table, persisted sets stay partitioned by node, so joins don't shuffle them.
    sets = sets.persist(StorageLevel.DISK_ONLY)
    try:
        edges = _find_edges(sets, threshold)
    finally:
        sets.unpersist()
    return connected_components(edges)


def _find_edges(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return enough (node, root) edges to connect all similar sets."""
    postings = _build_prefix_postings(sets, threshold)
    followers = materialize(_assign_leaders(postings, sets))
    verified = materialize(_verify(_build_leader_tiles(followers), sets, threshold))
    remainder = _verify(
        _find_pending_tile_pairs(
            postings, _assign_comparison_groups(followers, verified)
        ),
        sets,
        threshold,
    )
    edges = materialize(
        verified.union(remainder).filter("node <> root").select("node", "root")
    )
    release(postings, followers, verified)
    return edges


def _build_prefix_postings(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Build (segment, node, rank) postings. A lower rank means more of the segments are shared.

    All nodes use the same segment ordering, and each drops its ``spare`` most frequent segments.
    """

    def build_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = [
                (node, band, threshold.spare_segments(tokens, keys), keys)
                for node, tokens in zip(
                    batch["node"].to_pylist(), _unpack_token_sets(batch["tokens"])
                )
                for band in threshold.bands(len(tokens))
                for keys in [threshold.segments(tokens, band)]
            ]
            nodes, bands, spares, keys = zip(*sketches)
            values = np.concatenate(keys).view(np.int64)
            offsets = offsets_from_counts(list(map(len, keys)))
            columns = {"node": nodes, "band": bands, "spare": spares}
            yield pa.record_batch(
                columns | {"segments": pa.ListArray.from_arrays(offsets, values)}
            )

    schema = "node long, band long, spare long, segments array<long>"
    sketches = materialize(
        sets.select("node", "tokens").mapInArrow(build_sketches, schema)
    )
    segments = sketches.selectExpr(
        "node",
        "band",
        "spare",
        "size(segments) AS n_segments",
        "explode(segments) AS segment",
    )
    frequencies = materialize(_select_representative_segments(segments))
    shared = lookup_join(segments, frequencies, ["segment"], "inner")

    by_frequency = Window.partitionBy("node", "band").orderBy(desc("count"), "segment")
    full_window = by_frequency.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rarity = 1 - expr("sum(weight * (1 - 1 / count))").over(full_window) / col(
        "n_segments"
    )
    rank = shiftleft((255 * rarity).cast("long"), _NODE_BITS) + col("node")
    running_window = by_frequency.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = shared.withColumns(
        {"place": F.sum("weight").over(running_window), "rank": rank}
    )
    postings = materialize(
        ranked.filter("place > spare").select("segment", "node", "rank")
    )
    release(sketches, frequencies)
    return postings


def _select_representative_segments(segments: DataFrame) -> DataFrame:
    """Return one (segment, count, weight) row per group of segments that occur in the same nodes.

    Each row represents ``weight`` segments shared by ``count`` nodes. Near-duplicates share
    hundreds of segments, but one is enough to make them a candidate pair.
    """
    segment_stats = segments.groupBy("segment").agg(
        count("*").alias("count"),
        F.min("node").alias("first_holder"),
        bit_xor(xxhash64("node", "band")).alias("holders_hash"),
    )
    by_node_set = segment_stats.filter("count > 1").groupBy(
        "count", "first_holder", "holders_hash"
    )
    merged = by_node_set.agg(
        F.min("segment").alias("segment"), count("*").alias("weight")
    )
    return merged.select("segment", "count", "weight")


def _assign_leaders(postings: DataFrame, sets: DataFrame) -> DataFrame:
    """Return (node, n_shingles, leader, tiles), where ``tiles`` is the leader's tile count."""
    min_ranks = postings.groupBy("segment").agg(
        F.min("rank").alias("best"), count("*").alias("n")
    )
    candidates = lookup_join(
        postings, materialize(min_ranks.filter("n > 1").drop("n")), ["segment"], "inner"
    )
    leader = F.min("best").bitwiseAND((1 << _NODE_BITS) - 1).alias("leader")
    followers = (
        candidates.groupBy("node")
        .agg(leader)
        .join(sets.select("node", "n_shingles"), "node")
    )
    return _with_tile_counts(materialize(followers), "leader")


def _with_tile_counts(nodes: DataFrame, group_col: str) -> DataFrame:
    load = F.sum(col("n_shingles") + _SHINGLES_PER_NODE)
    n_tiles = least(ceil(load / SHINGLES_PER_TILE), count("*")).alias("tiles")
    large_groups = nodes.groupBy(group_col).agg(n_tiles).filter("tiles > 1")
    return lookup_join(nodes, large_groups, [group_col]).fillna({"tiles": 1})


def _tile_key(group_col: str) -> Column:
    return array(group_col, pmod(xxhash64("node"), "tiles"))


def _build_leader_tiles(followers: DataFrame) -> DataFrame:
    """Return (meeting, node, side), with each follower in one tile and the leader first in each."""
    members = followers.filter("node <> leader").select(
        _tile_key("leader").alias("meeting"), "node"
    )
    leaders = members.selectExpr("meeting", "meeting[0] AS node").distinct()
    return members.withColumn("side", lit(0)).union(leaders.withColumn("side", lit(-1)))


def _assign_comparison_groups(followers: DataFrame, verified: DataFrame) -> DataFrame:
    """Return (node, party, tiles), where ``party`` is the comparison group id.

    Groups with an even id need no further internal comparisons: their followers either shared a
    single tile or are connected to leaders in the same component.
    """
    unmatched = verified.filter("root <> meeting[0]").selectExpr(
        "node", "true AS is_stray"
    )
    with_components = lookup_join(
        followers, _group_connected_leaders(verified), ["leader"]
    )
    is_pending = "int((tiles > 1 OR family IS NOT NULL) AND is_stray IS NOT NULL)"
    groups = with_components.join(unmatched, "node", "left").selectExpr(
        "node", "n_shingles", f"2 * coalesce(family, leader) + {is_pending} AS party"
    )
    return _with_tile_counts(materialize(groups), "party").drop("n_shingles")


def _group_connected_leaders(verified: DataFrame) -> DataFrame:
    """Return (leader, family) for connected leaders, where ``family`` is their component id.

    Larger near-duplicate clusters have more leaders. With one comparison group per leader, every
    member would be replicated to every group, only to find edges that change no component.
    """
    leaders = verified.filter("node = meeting[0]").select("node")
    edges = verified.filter("root = meeting[0] AND node <> root").select("node", "root")
    return connected_components(edges.join(leaders, "node", "left_semi")).toDF(
        "leader", "family"
    )


def _find_pending_tile_pairs(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """Return (meeting, node, side), pairing each node with every tile of its pending groups."""
    group_postings = materialize(postings.drop("rank").join(groups, "node"))
    segment_groups = group_postings.selectExpr(
        "segment", "party AS other", "tiles AS other_tiles"
    ).distinct()
    candidates = lookup_join(
        group_postings, materialize(segment_groups), ["segment"], "inner"
    )
    pending = (
        candidates.filter("party <> other OR party % 2 = 1").drop("segment").distinct()
    )
    tile_pairs = pending.select(
        "node",
        _tile_key("party").alias("own"),
        expr(
            "explode(transform(sequence(0, other_tiles - 1), t -> array(other, t))) AS visited"
        ),
    )
    return tile_pairs.selectExpr(
        "concat(least(own, visited), greatest(own, visited)) AS meeting",
        "node",
        "int(own > visited) AS side",
    )


def _verify(
    meetings: DataFrame, sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Run exact comparisons within each tile or tile pair, returning (meeting, node, root).

    ``root`` is the first node of the component within that ``meeting``, ordered by ``side``. If any
    nodes are on side 1, only pairs that include one of them are compared.
    """

    def find_roots(group: pa.Table) -> pa.Table:
        group = group.sort_by("side")
        split = int(np.searchsorted(group["side"].to_numpy(), 1))
        tokens = _unpack_token_sets(group["tokens"].combine_chunks())
        roots = threshold.link(tokens, split if split < len(group) else None)
        members = group.select(["meeting", "node"])
        return members.append_column("root", group["node"].take(roots))

    with_tokens = meetings.join(sets.select("node", "tokens"), "node")
    grouped = with_tokens.repartition(task_count(sets.sparkSession), "meeting").groupBy(
        "meeting"
    )
    return grouped.applyInArrow(find_roots, "meeting array<long>, node long, root long")


def _unpack_token_sets(packed: pa.Array) -> list[np.ndarray]:
    data, offsets = to_byte_buffer(packed)
    return np.split(data.view(np.uint64), offsets[1:-1] // 8)
