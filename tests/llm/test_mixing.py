from collections import Counter

import numpy as np
import pytest

from starloom.llm.mix_schedule import MixSchedule, allocate_capped_targets, permute
from starloom.llm.mixing import cycled_weights, mix_sources, weighted_source_mix
from tests.llm.samples import (
    document,
    make_documents_df,
    generate_text,
    words,
)
from tests.support import assert_same_rows


def test_weights_are_assigned_in_code_point_order_with_nulls_last():
    weights = cycled_weights(["b", None, "é", "B", "a"])
    assert weights == {"B": 5, "a": 2, "b": 1, "é": 5, None: 2}


def test_excess_is_redistributed_until_all_targets_are_within_caps():
    weights = np.array([5.0, 2, 1, 0])
    assert allocate_capped_targets(
        weights, np.array([20, 50, 900, 9]), 160
    ).tolist() == [20, 50, 90, 0]
    assert allocate_capped_targets(weights, np.array([20, 50, 0, 9]), 160).tolist() == [
        20,
        50,
        0,
        0,
    ]


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1000])
def test_different_keys_produce_different_permutations(count):
    first, second = (
        permute(
            np.arange(count), np.full(count, count), np.full(count, key, np.uint64)
        ).tolist()
        for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(count))
    assert first != second or count < 16


def test_shards_follow_weights_and_use_each_block_once_per_epoch():
    sizes = np.array([50_003, 90_000, 7, 0])
    targets = np.array([100_006, 30_001, 10, 0])
    schedule = MixSchedule(
        np.arange(4), sizes, targets, block_words=10, shard_blocks=1000, seed=0
    )
    shards = [schedule.slots(shard) for shard in range(schedule.shards)]
    assert all(sorted(shard["slot"]) == list(range(1000)) for shard in shards[:-1])
    shares = [np.mean(shard["source_key"] == 0) for shard in shards[:-1]]
    assert len(set(shares)) > 1 and shares == pytest.approx([10 / 13] * 13, abs=0.07)

    slots = {
        name: np.concatenate([shard[name] for shard in shards]) for name in shards[0]
    }
    assert len(set(zip(slots["source_key"], slots["epoch"], slots["block"]))) == len(
        slots["slot"]
    )
    assert (
        np.bincount(slots["source_key"], slots["slot_words"], 4).tolist()
        == targets.tolist()
    )


def test_blocks_and_documents_contain_sampled_words(spark):
    texts = {
        n: f" {generate_text(n, 10 + 7 * n)}\n\n{generate_text(-n, 9)} "
        for n in range(30)
    }
    docs = make_documents_df(
        spark, [document(n, t, source="abc"[n % 3]) for n, t in texts.items()]
    )
    mix = mix_sources(
        docs, {"a": 4, "b": 1}, budget=0.7, block_words=32, shard_blocks=20
    )

    blocks = mix.blocks().collect()
    assert sorted(20 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert {block.source for block in blocks} == {"a", "b"}
    assert sum(block.n_words != 32 for block in blocks) <= 3
    sampled_counts = Counter()
    for passage in (passage for block in blocks for passage in block.passages):
        doc_words = words(texts[passage.doc_id])
        assert words(passage.text) == doc_words[passage.first_word :][: passage.n_words]
        sampled_counts[passage.doc_id] += passage.n_words

    rows = mix.documents().collect()
    assert {row.text == texts[row.doc_id] for row in rows} == {True, False}
    assert all(row.n_chars == len(row.text) for row in rows)
    assert (
        Counter(row.doc_id for row in rows for _ in words(row.text)) == sampled_counts
    )


def test_corpus_without_words_returns_empty_mix(spark, empty_corpus):
    assert weighted_source_mix(spark, empty_corpus).count() == 0
    mix = mix_sources(make_documents_df(spark, [document(1, None), document(2, " ")]))
    assert_same_rows(mix.usage(), [(1, 0, 0, 0.0, 0, "web"), (2, 0, 0, 0.0, 0, "web")])
