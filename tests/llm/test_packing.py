import os
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from starloom.llm import tokens
from starloom.llm.packing import decompose_documents, summarize_sequences
from starloom.llm.tokens import Vocabulary, tokenize
from tests.llm.samples import (
    checksum,
    make_documents_df,
    make_edge_case_documents,
    token_ids,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_tuples


def split_into_chunks(ids, max_length):
    start = 0
    while start < len(ids):
        length = min(max_length, 1 << (len(ids) - start).bit_length() - 1)
        yield start, ids[start : start + length]
        start += length


@pytest.mark.parametrize(
    "file, end_id", [("word_bpe_49k.json", 2), ("byte_bpe_50k.json", 70_000)]
)
def test_token_ids_match_full_text_tokenization(spark, monkeypatch, file, end_id):
    monkeypatch.setattr(tokens, "_PORTION_BYTES", 400)
    monkeypatch.setattr(tokens, "_TABLE_BITS", 6)
    monkeypatch.setattr(tokens, "_POOL_BYTES", 1000)
    rng = random.Random(1)
    parts = [*"aEsT'.,=<|1 \n\x1cÉİΣ\u0301\u0338\xa0", "ll", "re"]
    documents = [(n, "".join(rng.choices(parts, k=n % 30))) for n in range(2000)]
    documents += [(0, "<|ENDOFTEXT|>"), *make_edge_case_documents()]
    path = str(Path(os.environ["TOKENIZER_DIR"], file))
    vocabulary = Vocabulary.load(path, end_id)
    tokenizer = Tokenizer.from_file(path)
    encoded = to_tuples(
        tokenize(make_documents_df(spark, documents).coalesce(1), vocabulary)
    )
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id])
        for doc_id, text, *_ in documents
    ]
    actual = [
        (i, n, np.frombuffer(ids, vocabulary.id_type).tolist()) for i, n, ids in encoded
    ]
    assert_same_rows(actual, [(doc_id, len(ids), ids) for doc_id, ids in expected])


def test_each_token_belongs_to_one_power_of_two_chunk(spark, odd_corpus):
    rows = summarize_sequences(spark, odd_corpus).collect()
    expected = [
        (doc_id, start, len(chunk), checksum(chunk), len(ids))
        for doc_id, ids in (
            (row[0], token_ids(row[1])) for row in make_edge_case_documents()
        )
        for start, chunk in split_into_chunks(ids, 4096)
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    assert sorted(row.sequence_id for row in rows) == list(range(len(rows)))
    assert {row.offset for row in rows} == {0}


def test_buckets_produce_full_batches_regardless_of_partitioning(spark):
    docs = make_documents_df(spark, make_edge_case_documents()[:45])
    vocabulary = Vocabulary.load()
    rows = decompose_documents(
        with_conflicting_columns(docs), vocabulary, 64, batch_tokens=128
    ).collect()
    assert_same_rows(
        decompose_documents(docs.repartition(3), vocabulary, 64, batch_tokens=128), rows
    )

    rows.sort(key=lambda row: row.sequence_id)
    assert [row.length for row in rows] == sorted(
        (row.length for row in rows), reverse=True
    )
    for length in {row.length for row in rows}:
        batches = [row.batch for row in rows if row.length == length]
        assert batches == [i * length // 128 for i in range(len(batches))]


def test_empty_table_returns_no_sequences(spark, empty_corpus):
    assert summarize_sequences(spark, empty_corpus).count() == 0


def test_max_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError):
        decompose_documents(
            make_documents_df(spark, []), Vocabulary.load(), max_length=1000
        )
