import random
import re

import pytest

from starloom.llm.license_templates import NOTICE_TEMPLATES
from starloom.llm.licenses import license_scan, scan_licenses
from tests.llm.samples import (
    document,
    make_documents_df,
    lower_ascii,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, read_rows

BASE_LICENSE_LABELS = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
MIT = re.sub("[{}]", "", NOTICE_TEMPLATES[3][1])


def expected_base_matches(text):
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    matches = [
        (start, label)
        for phrase, label in (
            (phrase.split(), label) for phrase, label in BASE_LICENSE_LABELS.items()
        )
        for start in range(len(tokens))
        if tokens[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(tokens),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_matches_base_phrases_at_any_position(spark, sample_tables, tmp_path):
    rng = random.Random(1)
    parts = "CC cc by BY-NC General_Public license All rights\nreserved. é".split(" ")
    documents = [
        *make_edge_case_documents(),
        *[tuple(row.values()) for row in read_rows(sample_tables, "documents")],
        *[
            document(n, " ".join(rng.choices(parts, k=n % 40)))
            for n in range(2000, 2300)
        ],
        document(11, generate_text(1, 30_000) + " cc:by"),
        document(12, "écc by, cc byé, ÇC BY"),
    ]
    rows = license_scan(spark, write_corpus(tmp_path, documents=documents)).collect()
    assert_same_rows(
        [row[:6] for row in rows],
        [(d[0], *expected_base_matches(d[1])) for d in documents],
    )
    for row in rows:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0.7 <= row.score <= 1 if row.labels else row.score == 0


def test_notice_matching_tolerates_edits_but_requires_key_phrases(spark):
    # The modified notices are synthetic test data.
    cases = [
        *[(re.sub("[{}]", "", text), {label}) for label, text in NOTICE_TEMPLATES],
        (
            MIT.replace("any person", "any natural or legal person").replace(
                "merge, ", ""
            ),
            {"mit"},
        ),
        (MIT.replace("without restriction", "without any restriction"), set()),
        (MIT.replace("free of charge", "for a fee"), set()),
        (
            f"Permission is hereby granted, free of charge {generate_text(1, 20)} without restriction",
            set(),
        ),
        (f"Apache License {generate_text(2, 30)} 2.0", set()),
        ("Released under the MIT License, or CC BY-NC-SA 4.0", {"mit", "cc-by-nc-sa"}),
    ]
    documents = [
        document(n, f"{generate_text(n, 10)} {text}")
        for n, (text, _) in enumerate(cases)
    ]
    filler = [document(None, generate_text(n, 5)) for n in range(200)]
    scanned_df = scan_licenses(
        with_conflicting_columns(make_documents_df(spark, documents + filler))
    )
    notices = {
        row.doc_id: [n for n in row.notices if not n.is_base]
        for row in scanned_df.collect()
    }
    assert [{n.label for n in notices[i]} for i in range(len(cases))] == [
        c[1] for c in cases
    ]
    assert all(notices[i][0].start == 10 for i in range(len(NOTICE_TEMPLATES)))
    assert notices[3][0].score == 1 > notices[len(NOTICE_TEMPLATES)][0].score


def test_empty_table_returns_no_rows(spark, empty_corpus):
    assert license_scan(spark, empty_corpus).count() == 0


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(make_documents_df(spark, []), [("vague", "some words")])
