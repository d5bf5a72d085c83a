from collections import Counter

import pytest

import corpus_pipeline
from starloom.llm.corpus import TABLE_SCHEMAS
from tests.llm.samples import (
    document,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    token_ids,
    with_conflicting_columns,
    words,
    write_corpus,
)
from tests.support import to_tuples


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean = [
        document(n, generate_text(n, 150 + n), source=f"s{n % 3}") for n in range(120)
    ]
    # Synthetic spam documents.
    spam = [
        document(
            200 + n,
            " ".join(f"{word} jackpot!" for word in words(generate_text(200 + n, 80))),
        )
        for n in range(30)
    ]
    rule_violations = [
        document(300, None),
        document(301, generate_text(1, 200).replace(" ", " ### ")),
    ]
    duplicates = [
        clean[0],
        document(400, clean[1][1]),
        document(401, clean[2][1] + " the end"),
    ]
    labels = [(row[0], 1) for row in clean] + [(row[0], 0) for row in spam]
    documents = clean + spam + rule_violations + duplicates
    tables_dir = write_corpus(tmp_path, documents=documents, labels=labels)
    sequences = corpus_pipeline.run(spark, tables_dir, str(tmp_path / "out")).collect()

    def read_stage_output(stage):
        return spark.read.parquet(str(tmp_path / "out" / stage)).collect()

    def sorted_ids(rows):
        return sorted(row[0] for row in rows)

    assert sorted_ids(read_stage_output("quality_rules")) == sorted_ids(
        clean + spam + duplicates
    )
    assert sorted_ids(read_stage_output("quality_classifier")) == sorted_ids(
        clean + duplicates
    )
    assert sorted(map(tuple, read_stage_output("near_duplicates"))) == clean
    mixed = read_stage_output("source_mix")
    target_words = 1.5 * sum(len(words(row[1])) for row in clean)
    assert abs(sum(len(words(row.text)) for row in mixed) - target_words) <= 2
    packed_counts = Counter(row.doc_id for row in sequences for _ in range(row.length))
    assert packed_counts == Counter(
        row.doc_id for row in mixed for _ in token_ids(row.text)
    )


def test_each_stage_handles_edge_case_rows_and_extra_columns(spark, odd_corpus):
    docs = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_documents())
    )
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, odd_corpus)
        assert name == "packing" or result.dtypes == list(
            TABLE_SCHEMAS["documents"].items()
        )
        assert 7 in {row.doc_id for row in result.collect()}


def test_empty_table_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0


def test_resume_skips_only_stages_completed_by_failed_run(
    spark, odd_corpus, tmp_path, monkeypatch
):
    output_dir, calls = str(tmp_path), []

    def patch_stages(**conditions):
        def make_stage(name):
            def stage(spark, docs, sf_dir):
                calls.append(name)
                if conditions[name] is None:
                    raise OSError("stopped by the test")
                return docs.filter(conditions[name])

            return stage

        calls.clear()
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [(n, make_stage(n)) for n in conditions]
        )

    patch_stages(first="doc_id = 1", second="true")
    corpus_pipeline.run(spark, odd_corpus, output_dir, resume=True)
    assert calls == ["first", "second"]

    patch_stages(first="doc_id IN (9, 10)", second=None)
    with pytest.raises(OSError):
        corpus_pipeline.run(spark, odd_corpus, output_dir)
    assert to_tuples(corpus_pipeline.read_progress(spark, output_dir)) == [
        (1, "first", 5)
    ]

    patch_stages(first=None, second="doc_id = 9")
    corpus_pipeline.main(["--tables", odd_corpus, "--output", output_dir, "--resume"])
    assert to_tuples(corpus_pipeline.read_progress(spark, output_dir)) == [
        (1, "first", 5),
        (2, "second", 3),
    ]
    assert corpus_pipeline.run(spark, odd_corpus, output_dir, resume=True).count() == 3
    assert calls == ["second"]
