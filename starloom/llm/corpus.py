"""Input table schemas and helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from starloom.operators.joins import SaltedRows, find_hot_keys
from starloom.operators.sizing import estimated_bytes, ensure_parallelism

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>", "label": "bigint"},
}

# In the JVM, only space, tab, line feed, vertical tab, form feed and carriage return delimit words.
WORD_PATTERN = r"\S+"

_SMALL_TABLE_BYTES = 128 << 20


def read_corpus_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Read ``<tables_dir>/<table>.parquet`` and cast it to its declared schema."""
    return cast_to_schema(spark.read.parquet(f"{tables_dir}/{table}.parquet"), table)


def cast_to_schema(df: DataFrame, table: str) -> DataFrame:
    return df.select(
        *[col(column).cast(dtype) for column, dtype in TABLE_SCHEMAS[table].items()]
    )


def split_words(text: Column) -> Column:
    """Split the text into words, preserving order. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if used in a higher-order function."""
    return transform(array(value), lambda x: func(x))[0]


def nulls_last_key(id_column: str, *tie_breakers: Column | str) -> Column:
    """Build a struct sort key that orders by id with nulls last, then by the tie-breakers."""
    return struct(isnull(id_column).alias("lacks_id"), id_column, *tie_breakers)


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Deterministically sample at most ``max_rows`` rows by hashing their unique ``key``."""
    oversample_fraction = 2 * max_rows / max(df.count(), 1)
    return (
        df.filter(uniform(key) < oversample_fraction)
        .orderBy(uniform(key))
        .limit(max_rows)
    )


def join_results(df: DataFrame, results_df: DataFrame, key: str, how: str) -> DataFrame:
    """Join results to ``df``, salting hot keys to mitigate skew.

    The results grow with the corpus, so they are never broadcast.
    """
    return SaltedRows(df, [key], find_hot_keys(df, [key])).join(
        results_df.hint("merge"), how
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table with fewer files than cores. Other tables are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = estimated_bytes(df) <= _SMALL_TABLE_BYTES
    return ensure_parallelism(df) if is_small and len(df.inputFiles()) < cores else df
