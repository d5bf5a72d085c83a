"""Build training sequences that need no padding and never cross document boundaries.

Each document is split into power-of-two chunks by the binary decomposition of its length. Chunks
are bucketed by length, and each bucket yields batches with a fixed token count ("Dataset
Decomposition", Pouransari et al., 2024).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    inline,
    lit,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from starloom.llm.corpus import bind_once, read_corpus_table
from starloom.llm.prefix_sums import PrefixSums, append_row_id
from starloom.llm.tokens import Vocabulary, ids_crc32, tokenize
from starloom.sources.scratch import materialize


def decompose_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_length: int = 4096,
    batch_tokens: int = 1 << 19,
    seed: int = 0,
) -> DataFrame:
    """Return one row per sequence: (sequence_id, length, batch, doc_id, doc_tokens, start, ids).

    Each document yields as many ``max_length`` chunks as fit, then one chunk per set bit of the
    remaining length, longest first. Null or empty text yields only the end token, and duplicate
    rows yield duplicate chunks. ``ids`` are packed as ``vocabulary.id_type``.

    Sequence ids are contiguous from 0, longest bucket first. Within a bucket, document order is
    randomized by ``seed``, and ``batch`` increments every ``batch_tokens`` tokens.
    """
    if max_length < 1 or max_length.bit_count() != 1 or batch_tokens % max_length:
        raise ValueError("max_length must be a power of two that divides batch_tokens.")
    lengths = [max_length >> shift for shift in range(max_length.bit_length())]
    counts = {f"of_{length}": expr(f"n_tokens div {length} % 2") for length in lengths}
    counts[f"of_{max_length}"] = expr(f"n_tokens div {max_length}")

    sort_key = append_row_id(array(xxhash64(lit(seed), "doc_id", "ids"), "doc_id"))
    tokens = materialize(
        tokenize(docs, vocabulary).withColumn("key", sort_key), compression="zstd"
    )
    with_counts = tokens.withColumns(counts)
    prefix_sums = PrefixSums(with_counts, ["n_tokens", *counts])

    def build_chunks(ids: Column) -> Column:
        buckets, first_id = [], 0
        for length in lengths:
            start_expr = (
                "0" if length == max_length else f"n_tokens - n_tokens % {2 * length}"
            )
            buckets.append(_chunks_of_length(ids, length, expr(start_expr), first_id))
            first_id += prefix_sums.total(f"of_{length}")
        return concat(*buckets)

    chunks = inline(bind_once(col("ids"), build_chunks))
    sequences = prefix_sums.add_to(with_counts).select(
        "doc_id", col("n_tokens").alias("doc_tokens"), chunks
    )
    batch = expr(f"place * length div {batch_tokens} AS batch")
    return sequences.select(
        "sequence_id", "length", batch, "doc_id", "doc_tokens", "start", "ids"
    )


def _chunks_of_length(
    ids: Column, length: int, first_token: Column, first_id: int
) -> Column:
    """Return a document's chunks of one length; ``place`` is the position within the bucket."""
    count = col(f"of_{length}")
    id_bytes = (F.length(ids) / col("n_tokens")).cast("int")

    def build_chunk(index: Column) -> Column:
        start = first_token + index * length
        position = col(f"of_{length}_before") + index
        return struct(
            (position + first_id).alias("sequence_id"),
            position.alias("place"),
            start.alias("start"),
            lit(length).cast("long").alias("length"),
            substring(ids, (start * id_bytes + 1).cast("int"), length * id_bytes).alias(
                "ids"
            ),
        )

    indices = when(count > 0, sequence(lit(0), count - 1)).otherwise(array())
    return transform(indices, build_chunk)


def describe_sequences(sequences: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a token id checksum to each sequence. Each holds one chunk, so ``offset`` is always 0."""
    return sequences.select(
        "doc_id",
        "start",
        "length",
        ids_crc32("ids", vocabulary.id_type).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        lit(0).cast("long").alias("offset"),
        "batch",
        "ids",
    )


def summarize_sequences(
    spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return one row per document chunk, with the sequence it is assigned to."""
    vocabulary = Vocabulary.load(tokenizer_file)
    docs = read_corpus_table(spark, tables_dir, "documents")
    return describe_sequences(decompose_documents(docs, vocabulary), vocabulary).drop(
        "ids"
    )
