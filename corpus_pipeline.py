"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory. Its output
is written as Parquet and read back as the next stage's ``docs``, so an interrupted run can resume.
All stages except the last return only the columns of the ``documents`` schema. Every stage accepts
an empty table.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from starloom.llm.corpus import cast_to_schema, read_corpus_table
from starloom.llm.jaccard_join import drop_near_duplicates
from starloom.llm.mixing import mix_sources
from starloom.llm.packing import decompose_documents, describe_sequences
from starloom.llm.quality_classifier import train_on_tables
from starloom.llm.quality_rules import QualityRules
from starloom.llm.tokens import Vocabulary
from starloom.session import build_session
from starloom.sources.batch_tables import BatchTable
from starloom.sources.scratch import cleared_afterwards, new_temp_path
from starloom.sources.tables import replace_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, very short, repetitive, or language and source outliers."""
    return QualityRules().filter(cast_to_schema(docs, "documents"))


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that score below 0.5. If there are no labels, nothing is dropped.

    The model is trained on the unfiltered tables because the rules remove most negative examples.
    """
    return train_on_tables(spark, sf_dir).filter(cast_to_schema(docs, "documents"))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster."""
    return drop_near_duplicates(cast_to_schema(docs, "documents"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated documents keep their id."""
    return mix_sources(cast_to_schema(docs, "documents")).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into sequences of power-of-two length, with their token ``ids``."""
    vocabulary = Vocabulary.load()
    return describe_sequences(decompose_documents(docs, vocabulary), vocabulary)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", keep_one_of_each_class),
    ("source_mix", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on ``documents``, writing each to a subdirectory, and return the sequences.

    With ``resume``, stages completed by the previous run in this directory are skipped. Their
    output is reused without validation, so the input tables should not have changed since.
    """
    folder = output_dir or new_temp_path(spark, "corpus")
    progress = _progress_table(spark, folder)
    if not resume:
        progress.write_snapshot(progress.read(before=0), progress.next_batch_no())
    n_completed = progress.read().count()
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_no, (name, stage) in enumerate(STAGES, 1):
        if stage_no <= n_completed:
            docs = spark.read.parquet(f"{folder}/{name}")
            continue
        with cleared_afterwards(spark):
            docs = replace_table(stage(spark, docs, sf_dir), f"{folder}/{name}")
        entry_df = docs.select(lit(stage_no), lit(name), count("*")).toDF(
            *progress.schema.names
        )
        progress.write(entry_df, progress.next_batch_no())
    return docs


def read_progress(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return (stage_no, stage, n_rows) for each stage completed by the directory's latest run."""
    return _progress_table(spark, output_dir).read().orderBy("stage_no")


def _progress_table(spark: SparkSession, folder: str) -> BatchTable:
    return BatchTable(
        spark, f"{folder}/progress", "stage_no int, stage string, n_rows bigint"
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables", required=True, help="folder of the tables documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of every stage"
    )
    parser.add_argument(
        "--resume", action="store_true", help="go on where the last run stopped"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)
    spark = build_session("corpus pipeline", args.master)
    run(spark, args.tables, args.output, args.resume)
    read_progress(spark, args.output).show()


if __name__ == "__main__":
    main()
