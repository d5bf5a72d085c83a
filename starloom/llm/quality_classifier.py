"""Document quality scoring with a factorisation machine.

The model is fitted on a bounded sample of the labelled documents, and then scores every document
map-side, without a shuffle. Its size is fixed by the number of hash buckets: about 2.5 MB.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    crc32,
    lit,
    struct,
    xxhash64,
)

from starloom.llm.corpus import bounded_sample, read_corpus_table, repartition_if_small
from starloom.llm.factorization_machine import FactorizationMachine
from starloom.llm.quality_features import N_FEATURES, extract_features
from starloom.sources.scratch import materialize

# SQL expressions for categorical features: a document's size bucket and whether it is ASCII.
# Language or source can be added, but the model may then learn provenance instead of text quality.
TEXT_METADATA = (
    "floor(log2(1 + octet_length(nvl(text, ''))))",
    "length(nvl(text, '')) = octet_length(nvl(text, ''))",
)


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted quality model. Scoring is deterministic, and null text is treated as empty."""

    machine: FactorizationMachine
    metadata: Sequence[str] = TEXT_METADATA

    @classmethod
    def train(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        metadata: Sequence[str] = TEXT_METADATA,
        max_examples: int = 16_000,
    ) -> QualityClassifier:
        """Fit on at most ``max_examples`` documents with quality 0 or 1 in ``labels_df``.

        Other labels and null ids are ignored. Multiple labels for an id are averaged, and documents
        are deduplicated by id. With no training examples, every score is 0.5.
        """
        labels_by_doc = labels_df.filter("quality IN (0, 1)").groupBy("doc_id")
        targets_df = labels_by_doc.agg(avg("quality").alias("target"))
        matched_df = materialize(
            targets_df.join(docs_df.select("doc_id").distinct(), "doc_id")
        )
        sampled_df = broadcast(bounded_sample(matched_df, "doc_id", max_examples))
        inputs_df = repartition_if_small(docs_df).select(
            "doc_id", "text", _hash_metadata(metadata).alias("tags")
        )
        features_df = inputs_df.join(sampled_df, "doc_id").mapInArrow(
            _featurize, f"{matched_df.schema.toDDL()}, features binary, values binary"
        )
        example = F.min(struct("target", "features", "values")).alias("example")
        sample = (
            features_df.groupBy("doc_id")
            .agg(example)
            .select("doc_id", "example.*")
            .toArrow()
        )

        rows = sorted(sample.to_pylist(), key=lambda row: row["doc_id"])
        examples = [
            (
                np.frombuffer(row["features"], np.int32),
                np.frombuffer(row["values"], np.float32),
            )
            for row in rows
        ]
        model = FactorizationMachine.fit(
            examples, [row["target"] for row in rows], N_FEATURES
        )
        return cls(model, metadata)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row Parquet table. ``path`` must not already exist."""
        params = {
            "bias": [float(self.machine.bias)],
            "weights": [self.machine.weights],
            "factors": [self.machine.factors.ravel()],
            "metadata": pa.array([self.metadata], pa.list_(pa.string())),
        }
        spark.createDataFrame(pa.table(params)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityClassifier:
        """Load a model written by :meth:`save`. Raise ValueError if its feature count differs."""
        [params] = spark.read.parquet(path).toArrow().to_pylist()
        if len(params["weights"]) != N_FEATURES:
            raise ValueError(f"The model in {path} was fitted on other features.")
        weights, factors = (
            np.array(params[name], np.float32) for name in ("weights", "factors")
        )
        model = FactorizationMachine(
            params["bias"], weights, factors.reshape(N_FEATURES, -1)
        )
        return cls(model, tuple(params["metadata"]))

    def score(self) -> Column:
        """Return the probability that a row's ``text`` is high quality."""
        model = self.machine

        @arrow_udf("double")
        def probabilities(texts: pa.Array, tags: pa.Array) -> pa.Array:
            return pa.array(
                map(model.probability, extract_features(texts, tags)), pa.float64()
            )

        return probabilities("text", _hash_metadata(self.metadata))

    def filter(self, docs_df: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the rows that score at least ``min_score``, preserving all columns."""
        return repartition_if_small(docs_df).filter(self.score() >= min_score)


def is_held_out() -> Column:
    """Flag the third of the ids held out as the test set. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def train_on_tables(spark: SparkSession, tables_dir: str) -> QualityClassifier:
    """Train a classifier on the documents in ``tables_dir``, excluding held-out labels."""
    docs_df, labels_df = (
        read_corpus_table(spark, tables_dir, name) for name in ("documents", "labels")
    )
    return QualityClassifier.train(docs_df, labels_df.filter(~is_held_out()))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    score = train_on_tables(spark, tables_dir).score()
    docs_df = repartition_if_small(read_corpus_table(spark, tables_dir, "documents"))
    scored_df = docs_df.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _hash_metadata(metadata: Sequence[str]) -> Column:
    hashes = [xxhash64(lit(expr), F.expr(expr).cast("string")) for expr in metadata]
    return F.array(*hashes).cast("array<long>")


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indices, values = zip(*extract_features(batch["text"], batch["tags"]))
        examples = batch.select(["doc_id", "target"])
        examples = examples.append_column(
            "features", [array.tobytes() for array in indices]
        )
        yield examples.append_column("values", [array.tobytes() for array in values])
