"""Quality rules whose thresholds adapt to each language and source.

Baselines vary: German words are longer than English ones, and a programming forum is full of
symbols. Each signal's quartiles are therefore estimated per peer group (language and source), and
only extreme outliers are rejected. Unlike a fixed percentile cutoff, this removes nothing from a
clean source. Everything here runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    explode,
    greatest,
    inline,
    lit,
    md5,
    min_by,
    sqrt,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
)

from starloom.llm import quantile_sketch
from starloom.llm.corpus import join_results, read_corpus_table, repartition_if_small
from starloom.llm.text_measures import text_measures
from starloom.operators.joins import lookup_join
from starloom.sources.scratch import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
_FAILS_BASE_RULES = (
    f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
)


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two text metrics. Its interquartile range (IQR) is floored at ``least_spread``."""

    name: str
    count: str
    per: str
    least_spread: float
    low_is_bad: bool = False

    @property
    def value(self) -> Column:
        return try_divide(self.count, self.per)


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.5, low_is_bad=True),
    QualitySignal("symbols", "n_symbols", "n_words", 0.04),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.05),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.15),
)


@dataclass(frozen=True)
class QualityRules:
    """Two base rules, plus Tukey fences ``tolerance`` IQRs beyond each signal's quartiles.

    The base rules reject texts with fewer than ten words (including null and empty texts) or more
    than 20% repeated words. Quartiles are computed from the remaining texts, counting duplicates
    once. A peer group with fewer than ``min_peers`` such texts falls back to the quartiles of its
    language, then of the corpus. If the corpus is also too small, only the base rules apply. A
    value exactly on a fence is kept.
    """

    signals: Sequence[QualitySignal] = SIGNALS
    tolerance: float = 3.0
    min_peers: int = 30
    relative_error: float = 0.005

    def judge(self, docs_df: DataFrame) -> DataFrame:
        """Return each document's doc_id, metrics, base_failed, kept and ``outlying`` signals."""
        return self._judge(docs_df, col("doc_id"))

    def filter(self, docs_df: DataFrame) -> DataFrame:
        """Return the rows of ``docs_df`` that pass the rules, preserving all columns."""
        # Results depend only on these columns, so join on their hash to avoid materializing the text.
        content_hash = unhex(md5(to_json(struct("text", "lang", "source")))).alias(
            "content"
        )
        rejected_df = (
            self._judge(docs_df, content_hash)
            .filter("NOT kept")
            .select("content")
            .distinct()
        )
        keyed_df = docs_df.select(struct("*").alias("row"), content_hash)
        return join_results(
            keyed_df, materialize(rejected_df), "content", "left_anti"
        ).select("row.*")

    def _judge(self, docs_df: DataFrame, key_col: Column) -> DataFrame:
        peer_group = struct("lang", "source").alias("peers")
        metrics = inline(array(text_measures(col("text"))))
        metrics_df = materialize(
            repartition_if_small(docs_df).select(key_col, peer_group, metrics)
        )
        metrics_df = metrics_df.withColumn("base_failed", F.expr(_FAILS_BASE_RULES))
        joined_df = lookup_join(
            metrics_df, materialize(self.quartiles(metrics_df)), ["peers"]
        )
        outlier_names = [
            when(self._is_outlying(signal), signal.name) for signal in self.signals
        ]
        flagged_df = joined_df.withColumn(
            "outlying", array_compact(array(*outlier_names))
        )
        passes_rules = F.expr("NOT base_failed AND size(outlying) = 0")
        return flagged_df.withColumn("kept", passes_rules).drop("peers", "quartiles")

    def quartiles(self, metrics_df: DataFrame) -> DataFrame:
        """Return the signal and word count ``quartiles`` that apply to each peer group.

        Each group is sketched once. Those sketches are merged to the language and corpus levels,
        so the result does not depend on how the rows are partitioned.
        """
        signal_exprs = {signal.name: signal.value for signal in self.signals}
        signal_exprs["n_words"] = col("n_words").cast("double")
        signal_cols = [expr.alias(name) for name, expr in signal_exprs.items()]
        valid_df = (
            metrics_df.filter("NOT base_failed")
            .select("peers", *signal_cols)
            .distinct()
        )
        long_df = valid_df.unpivot("peers", list(signal_exprs), "signal", "value")
        sketches_df = quantile_sketch.sketch(
            long_df, ["peers", "signal"], "value", self.relative_error
        )
        scoped_df = materialize(sketches_df).withColumn(
            "scope", explode(_peer_group_scopes())
        )

        merged_df = quantile_sketch.merge(scoped_df, ["scope", "signal"])
        quartiles_df = quantile_sketch.quantiles(
            merged_df, ["scope", "signal"], [0.25, 0.75]
        )
        pivot_cols = [
            F.max(when(col("signal") == name, col("quantiles"))).alias(name)
            for name in signal_exprs
        ]
        scope_stats_df = quartiles_df.groupBy("scope").agg(
            F.max("count").alias("n_peers"), struct(*pivot_cols).alias("quartiles")
        )
        eligible_df = materialize(
            scope_stats_df.filter(col("n_peers") >= self.min_peers)
        )
        candidates_df = scoped_df.select("peers", "scope").distinct()
        most_specific = min_by("quartiles", "scope.level").alias("quartiles")
        return (
            lookup_join(candidates_df, eligible_df, ["scope"], "inner")
            .groupBy("peers")
            .agg(most_specific)
        )

    def _is_outlying(self, signal: QualitySignal) -> Column:
        """Flag outliers. Short texts get wider fences because their ratios have higher variance."""
        q1, q3 = (col(f"quartiles.{signal.name}")[i] for i in (0, 1))
        length_factor = greatest(
            try_divide(col("quartiles.n_words")[0], "n_words"), lit(1)
        )
        iqr = greatest(q3 - q1, lit(signal.least_spread))
        margin = self.tolerance * iqr * sqrt(length_factor)
        is_high = signal.value > q3 + margin
        return is_high | (signal.value < q1 - margin) if signal.low_is_bad else is_high


def _peer_group_scopes() -> Column:
    """Return the scopes in fallback order, numbered by ``level``: peer group, language, corpus."""
    lang = col("peers.lang")
    source = col("peers.source")
    wildcard = lit(None)
    hierarchy = [(lang, source), (lang, wildcard), (wildcard, wildcard)]
    scopes = [
        struct(
            lit(level).alias("level"),
            lang_col.alias("lang"),
            source_col.alias("source"),
        )
        for level, (lang_col, source_col) in enumerate(hierarchy)
    ]
    return array(*scopes)


def adaptive_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the base and peer group rules."""
    results_df = QualityRules().judge(read_corpus_table(spark, tables_dir, "documents"))
    return results_df.select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        *["base_failed", "kept", array_join("outlying", ",").alias("outlying")],
    )
