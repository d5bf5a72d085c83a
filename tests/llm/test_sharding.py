from collections import defaultdict
from zlib import crc32

import pytest

from starloom.llm.sharding import assign_shards, balanced_shards
from tests.llm.samples import (
    document,
    make_documents_df,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_rows, to_tuples


def assert_valid_shards(result, documents, n_shards):
    rows = sorted(result.collect(), key=lambda row: (row.shard, row.slot))
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in documents]
    assert_same_rows(
        [row[:3] for row in rows], [(i, len(t) + 8, crc32(t)) for i, t in texts]
    )

    ids = [(row.doc_id is not None, row.doc_id) for row in rows]
    assert ids == sorted(ids)
    total_bytes = sum(row.size for row in rows)
    offset = 0
    slots = defaultdict(list)
    for row in rows:
        assert row.shard == (2 * offset + row.size) * n_shards // (2 * total_bytes)
        slots[row.shard].append(row.slot)
        offset += row.size
    assert all(
        shard_slots == list(range(len(shard_slots))) for shard_slots in slots.values()
    )


def test_shards_are_contiguous_and_balanced_by_bytes(spark, sample_tables):
    documents = [tuple(row.values()) for row in read_rows(sample_tables, "documents")]
    assert_valid_shards(balanced_shards(spark, sample_tables), documents, 24)


def test_assigns_all_edge_case_rows_to_shards(spark, odd_corpus, tmp_path):
    result = balanced_shards(spark, odd_corpus, str(tmp_path / "shards"), shards=50)
    assert_valid_shards(result, make_edge_case_documents(), 50)
    assert (tmp_path / "shards" / "shard=49").is_dir()


def test_preserves_extra_columns_in_document_struct(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, [document(2, "b"), document(1, "a")])
    )
    sharded_df = assign_shards(docs, 2).select(
        "document.text", "document.shard", "shard", "slot"
    )
    assert sorted(to_tuples(sharded_df.toDF(*"abcd"))) == [
        ("a", "extra", 0, 0),
        ("b", "extra", 1, 0),
    ]


def test_empty_table_returns_no_rows(spark, empty_corpus):
    assert balanced_shards(spark, empty_corpus).count() == 0


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError):
        assign_shards(make_documents_df(spark, []), 0)
