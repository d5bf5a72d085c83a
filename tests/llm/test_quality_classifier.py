import itertools
from zlib import crc32

import numpy as np
import pytest

from starloom.llm.factorization_machine import FactorizationMachine
from starloom.llm.quality_classifier import QualityClassifier, quality_scores
from tests.llm.samples import (
    SCHEMAS,
    document,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, make_df, read_rows


def is_held_out(doc_id):
    return crc32(str(doc_id).encode()) % 3 == 1


def test_linear_time_logit_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.3, rng.normal(size=20), rng.normal(size=(20, 4)))
    features = np.array([1, 4, 5, 11, 19])
    values = rng.normal(size=5)
    pairwise_sum = sum(
        model.factors[i] @ model.factors[j] * x * y
        for (i, x), (j, y) in itertools.combinations(zip(features, values), 2)
    )
    expected = 0.3 + model.weights[features] @ values + pairwise_sum
    assert model.logit((features, values)) == pytest.approx(expected)


def test_learns_xor_feature_interactions():
    examples = [(np.array([a, 2 + b]), np.ones(2)) for a in (0, 1) for b in (0, 1)]
    model = FactorizationMachine.fit(examples * 50, [0, 1, 1, 0] * 50, n_features=4)
    assert list(map(model.probability, examples)) == pytest.approx(
        [0, 1, 1, 0], abs=0.05
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_tables, tmp_path):
    rows = quality_scores(spark, sample_tables).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    quality = {
        label["doc_id"]: label["quality"]
        for label in read_rows(sample_tables, "labels")
    }
    for value in (0, 1):
        predictions = [
            r.predicted for r in rows if r.held_out and quality.get(r.doc_id) == value
        ]
        assert predictions.count(value) >= 0.9 * len(predictions)

    flipped_labels = [
        (doc_id, value ^ is_held_out(doc_id)) for doc_id, value in quality.items()
    ]
    reversed_docs = read_rows(sample_tables, "documents")[::-1]
    docs_without_metadata = [
        document(row["doc_id"], row["text"], None, None) for row in reversed_docs
    ]
    modified_dir = write_corpus(
        tmp_path, documents=docs_without_metadata, labels=flipped_labels
    )
    assert_same_rows(quality_scores(spark, modified_dir), rows)


def test_scores_every_row_with_edge_case_documents_and_labels(spark, tmp_path):
    labels = [
        (1, 0),
        (7, 1),
        (9, 0),
        (9, 1),
        (10, 1),
        (100, None),
        (101, 7),
        (None, 1),
        (99, 0),
    ]
    tables_dir = write_corpus(
        tmp_path, documents=make_edge_case_documents(), labels=labels
    )
    rows = quality_scores(spark, tables_dir).collect()
    assert_same_rows(
        [row[:1] for row in rows], [row[:1] for row in make_edge_case_documents()]
    )
    assert all(0 <= row.score <= 1 and row.held_out is not None for row in rows)


def test_filter_uses_metadata_features_and_preserves_columns(spark):
    documents = [
        document(n, generate_text(n // 2, 50), source="ab"[n % 2]) for n in range(200)
    ]
    docs = with_conflicting_columns(make_documents_df(spark, documents))
    labels = make_df(spark, [(n, n % 2) for n in range(200)], SCHEMAS["labels"])
    labels = with_conflicting_columns(labels)
    filtered_df = QualityClassifier.train(
        docs, labels, ["source"], max_examples=80
    ).filter(docs)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(1, 200, 2))


def test_scores_default_to_one_half_without_labels(spark, odd_corpus, empty_corpus):
    assert {row.score for row in quality_scores(spark, odd_corpus).collect()} == {0.5}
    assert quality_scores(spark, empty_corpus).count() == 0


def test_save_and_load_preserves_scores(spark, tmp_path):
    docs = make_documents_df(spark, make_edge_case_documents())
    labels = docs.selectExpr("doc_id", "int(source = 's1') AS quality")
    fitted = QualityClassifier.train(docs, labels, metadata=["source"])
    fitted.save(spark, str(tmp_path / "model"))
    loaded = QualityClassifier.load(spark, str(tmp_path / "model"))
    before, after = zip(*docs.select(fitted.score(), loaded.score()).collect())
    assert before == after and min(before) < 0.5 < max(before)


def test_load_rejects_model_with_incompatible_features(spark, tmp_path):
    incompatible = QualityClassifier(
        FactorizationMachine.fit([], [], n_features=3), metadata=()
    )
    incompatible.save(spark, str(tmp_path / "model"))
    with pytest.raises(ValueError, match="other features"):
        QualityClassifier.load(spark, str(tmp_path / "model"))
