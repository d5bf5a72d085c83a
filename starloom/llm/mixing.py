"""Mix sources according to target weights, in fixed-size word blocks.

Each source's documents are concatenated and split into blocks. A schedule assigns a block to every
slot of every output shard, and slots are joined to blocks on source and block index. These steps
use only offsets; document text is joined once, on demand.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from starloom.llm.corpus import (
    WORD_PATTERN,
    bind_once,
    read_corpus_table,
    repartition_if_small,
    split_words,
)
from starloom.llm.mix_schedule import MixSchedule, allocate_capped_targets
from starloom.llm.prefix_sums import PrefixSums, append_row_id
from starloom.operators.joins import SaltedRows, find_hot_keys
from starloom.operators.sizing import task_count
from starloom.sources.scratch import materialize

Weights = Mapping[str | None, float]

# Capped because every task holds one row of statistics per source.
MAX_SOURCES = 100_000
_MIN_SALTS = 64
_PADDED_WORD_PATTERN = rf"\s*{WORD_PATTERN}\s*"


def cycled_weights(
    sources: Sequence[str | None], pattern: Sequence[float] = (5, 2, 1)
) -> Weights:
    """Assign weights by cycling ``pattern`` over the sources in code point order, nulls last."""
    return dict(
        zip(sorted(sources, key=lambda name: (name is None, name)), cycle(pattern))
    )


@dataclass(frozen=True)
class MixResult:
    """Result of :func:`mix_sources`. ``spans`` has one row per word span in each slot."""

    docs: DataFrame
    layout: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's size, its source's size and target, and its sampled word count."""
        sampled_counts = self.spans.groupBy("row").agg(F.sum("n_words").alias("taken"))
        doc_usage = self.layout.join(sampled_counts, "row", "left").fillna({"taken": 0})
        return doc_usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self) -> DataFrame:
        """Return the mix as training blocks: (shard, slot, source, n_words, passages)."""
        span = struct("shard", "slot", "offset", "first_word", "n_words")
        doc_spans = self.spans.groupBy("row", "key").agg(
            collect_list(span).alias("spans")
        )
        passages = self._with_texts(doc_spans).select(
            "doc_id", "source", inline(_extract_passages())
        )
        passage = struct("offset", "doc_id", "first_word", "n_words", "text")
        return passages.groupBy("shard", "slot", "source").agg(
            F.sum("n_words").alias("n_words"),
            sort_array(collect_list(passage)).alias("passages"),
        )

    def documents(self) -> DataFrame:
        """Return the mix as a documents table, with one row per sampled document per epoch.

        A document sampled in full is unchanged. Otherwise ``text`` is the sampled passages
        concatenated in order, and ``n_chars`` is their combined length.
        """
        spans = sort_array(collect_list(struct("first_word", "n_words")))
        doc_spans = self.spans.groupBy("row", "key", "epoch").agg(
            spans.alias("spans"), (F.sum("n_words") == F.max("size")).alias("is_whole")
        )
        excerpt = array_join(
            transform(_extract_passages(), lambda passage: passage["text"]), ""
        )
        text = when(col("is_whole"), col("text")).otherwise(excerpt)
        n_chars = when(col("is_whole"), col("n_chars")).otherwise(length("text"))
        sampled = self._with_texts(doc_spans).withColumn("text", text)
        return sampled.select(
            "doc_id", "text", "lang", "source", n_chars.alias("n_chars")
        )

    def _with_texts(self, doc_spans: DataFrame) -> DataFrame:
        distinct_docs = self.docs.withColumn("key", _row_key()).dropDuplicates(["key"])
        hot_keys = find_hot_keys(self.layout, ["key"])
        salted = SaltedRows(doc_spans, ["key"], hot_keys, col("row"), _MIN_SALTS)
        return salted.join(distinct_docs, "inner")


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[list[str | None]], Weights] = cycled_weights,
    budget: float = 1.5,
    max_epochs: int = 2,
    block_words: int = 1024,
    shard_blocks: int = 8192,
    seed: int = 0,
) -> MixResult:
    """Sample ``budget`` times the corpus word count, allocated across sources by weight.

    ``weights`` is a source-to-weight mapping or a callable that builds one from the source names;
    sources missing from it are excluded. No source is read more than ``max_epochs`` times, and any
    shortfall is redistributed to the others. Each source meets its target to the nearest word.

    Documents with no words have size 0 and are never sampled. Duplicate rows count separately. The
    mix is deterministic for the same rows and seed, regardless of partitioning.
    """
    spark = docs.sparkSession
    docs = docs.select(col("doc_id").cast("long"), "text", "lang", "source", "n_chars")
    size = F.size(split_words(col("text"))).cast("long")
    sort_key = append_row_id(_row_key())
    word_counts = repartition_if_small(docs).select(
        "doc_id", "source", sort_key.alias("key"), size.alias("size")
    )
    sizes = materialize(word_counts).withColumns(
        {"rows": lit(1), "source_key": col("key")[0]}
    )

    sources = _compute_source_targets(sizes, weights, budget, max_epochs)
    with_offsets = PrefixSums(sizes, ["rows", "size"]).add_to(sizes)
    source_stats = broadcast(spark.createDataFrame(sources))
    layout = materialize(
        with_offsets.join(source_stats, "source_key").selectExpr(
            *["doc_id", "source", "source_key", "size", "source_size", "target"],
            "slice(key, 1, size(key) - 1) AS key",
            "rows_before AS row",
            "size_before - source_start AS start",
        )
    )
    keys = sources["source_key"].to_numpy()
    source_sizes = sources["source_size"].to_numpy()
    target_words = np.rint(sources["target"].to_numpy()).astype(np.int64)
    schedule = MixSchedule(
        keys, source_sizes, target_words, block_words, shard_blocks, seed
    )
    return MixResult(
        docs, layout, _join_blocks(layout, _build_slots(spark, schedule), block_words)
    )


def weighted_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's sampled word count for a mix 1.5 times the size of the corpus."""
    return mix_sources(read_corpus_table(spark, tables_dir, "documents")).usage()


def _row_key() -> Column:
    """Build a key that sorts by source hash and id, with a content hash to distinguish rows."""
    null_flags = [isnull(name) for name in ("text", "lang")]
    return array(
        xxhash64("source"), "doc_id", xxhash64("text", "lang", "n_chars", *null_flags)
    )


def _compute_source_targets(
    sizes: DataFrame,
    weights: Weights | Callable[[list[str | None]], Weights],
    budget: float,
    max_epochs: int,
) -> pa.Table:
    """Return (source_key, source_size, source_start, target) for each source, in layout order."""
    totals = sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    sources = totals.limit(MAX_SOURCES + 1).toArrow().sort_by("source_key")
    if len(sources) > MAX_SOURCES:
        raise ValueError(
            f"More than {MAX_SOURCES} sources: merge some before weighing them."
        )
    names = sources["source"].to_pylist()
    n_words = sources["source_size"].to_numpy()
    weights_by_name = weights(names) if callable(weights) else weights
    source_weights = np.array([weights_by_name.get(name, 0) for name in names], float)
    return pa.table(
        {
            "source_key": sources["source_key"],
            "source_size": n_words,
            "source_start": np.cumsum(n_words) - n_words,
            "target": allocate_capped_targets(
                source_weights, max_epochs * n_words, budget * n_words.sum()
            ),
        }
    )


def _build_slots(spark: SparkSession, schedule: MixSchedule) -> DataFrame:
    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                pa.record_batch(schedule.slots(shard))
                for shard in batch["id"].to_pylist()
            )

    n_partitions = max(1, min(schedule.shards, task_count(spark)))
    schema = "shard long, slot long, source_key long, epoch long, block long, slot_words long"
    return materialize(
        spark.range(0, schedule.shards, 1, n_partitions).mapInArrow(
            generate_slots, schema
        )
    )


def _join_blocks(layout: DataFrame, slots: DataFrame, block_words: int) -> DataFrame:
    """Return each document's word span in each slot, with its ``offset`` within the slot."""
    block_range = (
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})"
    )
    blocks = layout.filter("size > 0").withColumn("block", explode(expr(block_range)))
    block_start = col("block") * block_words
    span_start = greatest("start", block_start)
    span_stop = least(col("start") + col("size"), block_start + col("slot_words"))
    overlaps = blocks.join(slots, ["source_key", "block"]).filter(
        span_stop > span_start
    )
    return overlaps.select(
        *["shard", "slot", "epoch", "source", "doc_id", "row", "key", "size"],
        (span_start - block_start).alias("offset"),
        (span_start - col("start")).cast("int").alias("first_word"),
        (span_stop - span_start).cast("int").alias("n_words"),
    )


def _extract_passages() -> Column:
    """Return the row's ``spans``, each with its slice of ``text``, preserving whitespace."""

    def with_text(words: Column, span: Column) -> Column:
        span_words = F.slice(words, span["first_word"] + 1, span["n_words"])
        return span.withField("text", array_join(span_words, ""))

    words = regexp_extract_all("text", lit(_PADDED_WORD_PATTERN), 0)
    return bind_once(
        words, lambda words: transform("spans", lambda span: with_text(words, span))
    )
