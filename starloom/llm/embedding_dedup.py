"""Find near-duplicate embeddings using inverted lists of product-quantised codes (IVF-PQ).

Each vector is stored in one list and queries the other lists that it probes. Lookup tables bound
its distance to every stored code, and the few remaining candidate pairs are verified by exact
cosine similarity. Large lists are split into tiles. Each tile pair emits one row per vector, with
its link count in that pair and one vector that it is connected to.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    first,
    lit,
    when,
    xxhash64,
)

from starloom.llm.corpus import bounded_sample, read_corpus_table
from starloom.llm.vector_index import VectorIndex
from starloom.operators.components import connected_components
from starloom.operators.joins import lookup_join
from starloom.operators.sizing import task_count
from starloom.sources.scratch import materialize

VECTORS_PER_TILE = 1024

_IVF_LIST_KEYS = ["label", "dimensions", "list"]
_TILE_PAIR_KEYS = [*_IVF_LIST_KEYS, "stored_tile", "query_tile"]
_IS_COMPARABLE = """label IS NOT NULL AND exists(vector, x -> x <> 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    recall: float = 0.99,
    sample_size: int = 32_768,
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each input row (vec_id, embedding, label).

    Two rows are linked only if they have the same label and dimension and their double-precision
    cosine similarity is at least ``min_cosine``. The index is trained on at most ``sample_size``
    vectors, but all vectors are indexed. It probes enough lists to reach ``recall`` for pairs at
    the threshold, with higher recall for closer pairs. Search within a probed list is exact.

    A row has no links if its label is null or its vector is null, empty, all zeros, or contains a
    null or non-finite element. Duplicate rows are linked to each other. ``component_id`` is the
    smallest id in the connected component (null only if all ids are null), and ``kept`` marks the
    rows with that id.
    """
    df = embeddings.selectExpr(
        "vec_id", "label", "CAST(embedding AS array<double>) AS vector"
    )
    hashes = [xxhash64(lit(seed), "label", "vector") for seed in (1, 2)]
    df = df.withColumn("digest", when(expr(_IS_COMPARABLE), array(*hashes)))
    vectors = materialize(_deduplicate_vectors(df))

    max_label_count = (
        vectors.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    )
    sample = bounded_sample(vectors, "digest", sample_size).select(
        "dimensions", "vector"
    )
    index = VectorIndex.fit(
        sample.toArrow(), math.isqrt(max_label_count), min_cosine, recall
    )
    clusters = _assign_clusters(
        vectors, materialize(_search_neighbours(vectors, index))
    )

    component = coalesce("component_id", "vec_id")
    return lookup_join(
        df.select("vec_id", "digest"), materialize(clusters), ["digest"]
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each embedding's link count and cluster within its label, at cosine >= 0.93."""
    return cluster_embeddings(read_corpus_table(spark, tables_dir, "embeddings"))


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    by_digest = df.filter("digest IS NOT NULL").groupBy("digest", "label")
    vectors = by_digest.agg(
        first("vector").alias("vector"),
        count("*").alias("copies"),
        F.min("vec_id").alias("first_id"),
    )
    return vectors.selectExpr(
        "*", "monotonically_increasing_id() node", "size(vector) dimensions"
    )


def _search_neighbours(vectors: DataFrame, index: VectorIndex) -> DataFrame:
    """Return one (node, n_links, root) row for each tile pair in which a node has links."""
    projected = vectors.select("node", "copies", "label", "dimensions", "vector")
    schema = f"{projected.schema.toDDL()}, probed array<long>, code binary, error float"
    indexed = materialize(
        projected.mapInArrow(lambda batches: index.place(batches), schema)
    )
    tiles = _explode_tile_pairs(indexed).repartition(
        task_count(vectors.sparkSession), *_TILE_PAIR_KEYS
    )
    return tiles.groupBy(*_TILE_PAIR_KEYS).applyInArrow(
        lambda table: index.search(table), "node long, n_links long, root long"
    )


def _explode_tile_pairs(indexed: DataFrame) -> DataFrame:
    """Replicate each vector once per tile pair that it belongs to.

    A list's stored vectors fill its first tiles, and query vectors from other lists fill the rest.
    A vector only queries other lists numbered above its own, so each pair is compared at most once.
    """
    entries = indexed.selectExpr(
        "* EXCEPT (probed)",
        "probed[0] AS home",
        "explode(filter(probed, list -> list >= probed[0])) AS list",
    )
    tile_counts = entries.groupBy(*_IVF_LIST_KEYS).agg(
        expr(f"ceil(count_if(list = home) / {VECTORS_PER_TILE}) AS own_tiles"),
        expr(f"ceil(count_if(list > home) / {VECTORS_PER_TILE}) AS visitor_tiles"),
    )
    tiled = lookup_join(
        entries,
        materialize(tile_counts.filter("own_tiles > 0")),
        _IVF_LIST_KEYS,
        "inner",
    ).selectExpr(
        "*",
        """if(list = home, pmod(xxhash64(node), own_tiles),
            own_tiles + pmod(xxhash64(node), visitor_tiles)) AS tile""",
        "explode(sequence(0, own_tiles + if(list = home, visitor_tiles, 0) - 1)) AS other_tile",
    )
    return tiled.selectExpr(
        *[*_IVF_LIST_KEYS, "tile", "node", "copies", "vector", "code", "error"],
        "least(tile, other_tile) AS stored_tile",
        "greatest(tile, other_tile) AS query_tile",
    )


def _assign_clusters(vectors: DataFrame, matches: DataFrame) -> DataFrame:
    """Return (digest, n_links, component_id) for distinct vectors with a link or a duplicate."""
    components = connected_components(
        matches.filter("node <> root").select("node", "root")
    )
    degrees = (
        matches.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components, "node")
    )
    members = (
        vectors.drop("label")
        .join(degrees, "node", "left")
        .selectExpr(
            "digest",
            "first_id",
            "nvl(n_links, 0) + copies - 1 AS n_links",
            "nvl(label, node) AS label",
        )
    )
    members = materialize(members.filter("n_links > 0"))
    component_ids = materialize(
        members.groupBy("label").agg(F.min("first_id").alias("component_id"))
    )
    return lookup_join(members, component_ids, ["label"]).select(
        "digest", "n_links", "component_id"
    )
