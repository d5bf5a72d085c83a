import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from starloom.llm import token_files
from starloom.llm.huffman import (
    HuffmanCode,
    block_sizes,
    count_blocks,
    compute_code_lengths,
)
from starloom.llm.token_files import TokenFiles, huffman_token_files, write_token_files
from starloom.llm.tokens import Vocabulary
from tests.llm.samples import (
    checksum,
    document,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    token_ids,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_tuples


@settings(deadline=None, max_examples=50, database=None)
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    lengths = compute_code_lengths(np.array(counts), max_bits).tolist()
    options = itertools.product(range(1, max_bits + 1), repeat=len(counts))
    min_cost = min(
        np.dot(option, counts) for option in options if sum(0.5**n for n in option) <= 1
    )
    assert max(lengths) <= max_bits and sum(0.5**n for n in lengths) == 1
    assert np.dot(lengths, counts) == min_cost


@settings(deadline=None, max_examples=50, database=None)
@given(st.lists(st.integers(1, 900), min_size=1, max_size=8), st.integers(1, 60))
def test_encode_decode_round_trip(sizes, vocab_size):
    n_tokens = np.array(sizes)
    ids = np.random.default_rng(vocab_size).geometric(0.4, n_tokens.sum()) % vocab_size
    code = HuffmanCode(compute_code_lengths(np.bincount(ids), max_bits=6))
    data, bounds, checkpoints = code.encode(ids, n_tokens)
    checkpoints += np.repeat(8 * bounds[:-1], count_blocks(n_tokens))
    decoded = code.decode(data[: bounds[-1]], checkpoints, block_sizes(n_tokens))
    assert decoded.tolist() == ids.tolist()


def test_huffman_code_is_canonical():
    code = HuffmanCode(np.array([2, 1, 3, 0, 3], np.uint8))
    data, bounds, _ = code.encode(np.array([0, 1, 2, 4]), np.array([4]))
    assert data[: bounds[-1]].tolist() == [0b10_0_110_11, 0b1_0000000]


def test_rejects_too_many_symbols_for_max_bits():
    with pytest.raises(ValueError):
        compute_code_lengths(np.ones(9, int), 3)


def test_edge_case_documents_round_trip_in_doc_id_order(spark, odd_corpus):
    rows = sorted(
        huffman_token_files(spark, odd_corpus).collect(), key=lambda row: row.start
    )
    encoded = [
        (doc_id, token_ids(text)) for doc_id, text, *_ in make_edge_case_documents()
    ]
    actual = [(row.doc_id, row.n_tokens, row.ids_crc32) for row in rows]
    assert_same_rows(
        actual, [(doc_id, len(ids), checksum(ids)) for doc_id, ids in encoded]
    )
    ids = [(row.doc_id is not None, row.doc_id) for row in rows]
    assert ids == sorted(ids)
    assert [row.start for row in rows] == [
        0,
        *itertools.accumulate(r.n_tokens for r in rows),
    ][:-1]


def test_reads_arbitrary_spans_and_detects_corruption(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "FRAME_BYTES", 2000)
    documents = [document(n, generate_text(n, 400)) for n in range(30)]
    docs = with_conflicting_columns(make_documents_df(spark, documents[::-1]))
    write_token_files(docs, str(tmp_path), Vocabulary.load())
    stream = [token for _, text, *_ in documents for token in token_ids(text)]
    assert sum(file.stat().st_size for file in tmp_path.glob("tokens-*")) < 1.5 * len(
        stream
    )

    files = TokenFiles(spark, str(tmp_path))
    stored_rows = sorted(to_tuples(files.documents().select("start", "ids")))
    assert (
        np.frombuffer(b"".join(ids for _, ids in stored_rows), "<u2").tolist() == stream
    )
    chunks = sorted(to_tuples(files.span(1234, 9876)))
    assert chunks[0][0] == 1234 and len(chunks) > 1
    assert (
        np.frombuffer(b"".join(ids for _, ids in chunks), "<u2").tolist()
        == stream[1234:9876]
    )

    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), Vocabulary.load())
    # Simulate corruption by truncating the file.
    file = tmp_path / "tokens-000000.bin"
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(PythonException, match="is damaged"):
        files.documents().collect()


def test_empty_table_returns_no_rows(spark, empty_corpus):
    assert huffman_token_files(spark, empty_corpus).count() == 0
