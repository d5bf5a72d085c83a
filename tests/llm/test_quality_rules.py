import random
from collections import Counter

from starloom.llm.quality_rules import QualityRules, adaptive_quality_rules
from tests.llm.samples import (
    document,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    words,
    write_corpus,
)
from tests.support import assert_same_rows, read_rows


def expected_quality_metrics(text):
    tokens = words(text)
    ngrams = list(zip(*(tokens[offset:] for offset in range(5))))
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def test_metrics_match_python_reference(spark, tmp_path):
    rng = random.Random(1)
    parts = ["a ", "b ", "a ", "A ", "#|", "\n", "\r\n", " \n"]
    repetitive = [
        document(n, "".join(rng.choices(parts, k=n % 150))) for n in range(1000, 1300)
    ]
    at_threshold = document(11, f"a b c d e {generate_text(1, 40)} a b c d e")
    documents = [
        *make_edge_case_documents(),
        *repetitive,
        at_threshold,
        document(12, "la " * 30_000),
    ]
    rows = adaptive_quality_rules(
        spark, write_corpus(tmp_path, documents=documents)
    ).collect()
    assert_same_rows(
        [row[:7] for row in rows],
        [(d[0], *expected_quality_metrics(d[1])) for d in documents],
    )
    assert not any(row.kept and row.base_failed for row in rows)
    assert [row[5:7] for row in rows if row.doc_id == 11] == [(10, False)]


def test_keeps_high_quality_and_drops_low_quality_documents(spark, sample_tables):
    results = {
        row.doc_id: row
        for row in adaptive_quality_rules(spark, sample_tables).collect()
    }
    kept_by_label = {0: [], 1: []}
    for label in read_rows(sample_tables, "labels"):
        if not results[label["doc_id"]].base_failed:
            kept_by_label[label["quality"]].append(results[label["doc_id"]].kept)
    assert sum(kept_by_label[1]) >= 0.99 * len(kept_by_label[1])
    assert sum(kept_by_label[0]) <= 0.1 * len(kept_by_label[0])


def test_small_corpus_uses_only_base_rules(spark, empty_corpus):
    assert adaptive_quality_rules(spark, empty_corpus).count() == 0
    docs = make_documents_df(
        spark, [document(1, generate_text(1, 50).upper()), document(2, "too short")]
    )
    assert [row.doc_id for row in QualityRules().filter(docs).collect()] == [1]
