"""Contiguous shards of nearly equal size in bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    expr,
    get,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from starloom.llm.corpus import read_corpus_table
from starloom.llm.prefix_sums import PrefixSums, array_literal, append_row_id
from starloom.operators.joins import find_hot_keys, is_hot_key
from starloom.sources.scratch import materialize, new_temp_path

# Per-document overhead on top of the text: the 64-bit id.
ID_BYTES = 8


def assign_shards(docs_df: DataFrame, shards: int) -> DataFrame:
    """Return each input row as a ``document`` struct with its ``size``, ``shard`` and ``slot``.

    Documents are ordered by ``doc_id``, with nulls first and ties broken by text hash. The total
    byte range is split into ``shards`` equal ranges, and each document is assigned to the one
    containing its midpoint. A shard therefore deviates from its target size by at most the size of
    the largest document, and can only be empty next to a document larger than the target. ``slot``
    is the zero-based position within the shard.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    keyed_df = docs_df.select(
        struct("*").alias("document"),
        array(col("doc_id").cast("long"), xxhash64("text")).alias("key"),
        (coalesce(octet_length("text"), lit(0)).cast("long") + ID_BYTES).alias("size"),
        lit(1).alias("rows"),
    )
    keyed_df, sizes_df = _number_duplicate_rows(
        keyed_df, materialize(keyed_df.drop("document"))
    )
    sums = PrefixSums(sizes_df, ["size", "rows"])
    twice_midpoint = "CAST(2 * size_before + size AS decimal(20))"
    shard = expr(
        f"int({twice_midpoint} * {shards} div {2 * max(sums.total('size'), 1)})"
    )

    offsets_df = sums.add_to(sizes_df).groupBy(shard).agg(F.min("rows_before"))
    offset_by_shard = dict(offsets_df.collect())
    row_offsets = array_literal(
        [offset_by_shard.get(shard_id, 0) for shard_id in range(shards)]
    )
    slot = col("rows_before") - get(row_offsets, shard)
    return sums.add_to(keyed_df).select(
        "document", "size", shard.alias("shard"), slot.alias("slot")
    )


def _number_duplicate_rows(
    keyed_df: DataFrame, sizes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt hot keys with the same row ids in both inputs. Only hot rows' text is materialized."""
    hot_keys = find_hot_keys(sizes_df, ["key"])
    if not hot_keys:
        return keyed_df, sizes_df
    is_hot = is_hot_key(["key"], hot_keys)
    salted_df = materialize(
        keyed_df.filter(is_hot).withColumn("key", append_row_id(col("key")))
    )
    salted_sizes_df = salted_df.drop("document")
    return keyed_df.filter(~is_hot).union(salted_df), sizes_df.filter(~is_hot).union(
        salted_sizes_df
    )


def write_shards(docs_df: DataFrame, path: str, shards: int) -> DataFrame:
    """Write :func:`assign_shards` output to a new path, partitioned by shard, and read it back."""
    sharded_df = assign_shards(docs_df, shards).sortWithinPartitions("shard", "slot")
    sharded_df.write.partitionBy("shard").parquet(path, compression="zstd")
    return docs_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def balanced_shards(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    shards: int = 24,
) -> DataFrame:
    """Write the documents as size-balanced shards and return each document's shard and slot."""
    docs_df = read_corpus_table(spark, tables_dir, "documents")
    sharded_df = write_shards(
        docs_df, output_dir or new_temp_path(spark, "shards"), shards
    )
    return sharded_df.select(
        "document.doc_id",
        "size",
        crc32(coalesce("document.text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
