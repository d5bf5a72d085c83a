import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import jaccard_join, shingle_sets
from starloom.llm.jaccard_join import drop_near_duplicates, parity_sketch_join
from starloom.llm.parity_sketch import JaccardThreshold, build_folded_sketches
from starloom.llm.word_hashes import iter_word_hashes
from tests.llm.samples import (
    connected_components,
    document,
    make_documents_df,
    lower_ascii,
    make_edge_case_documents,
    generate_text,
    min_ids_by_component,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, make_df, read_rows


def make_shingles(text, width):
    tokens = words(lower_ascii(text))
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, 1))
        if tokens
    }


def brute_force_clusters(documents, percent=80, width=5):
    sets = [make_shingles(row[1], width) for row in documents]
    inverted_index = defaultdict(list)
    for doc_index, shingles in enumerate(sets):
        for shingle in shingles:
            inverted_index[shingle].append(doc_index)
    groups = set(map(tuple, inverted_index.values()))
    pairs = {pair for group in groups for pair in itertools.combinations(group, 2)}
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    ids = [row[0] for row in documents]
    roots = connected_components(len(sets), edges)
    sizes = Counter(roots)
    return list(
        zip(
            ids,
            map(len, sets),
            min_ids_by_component(ids, roots),
            (sizes[r] for r in roots),
        )
    )


def apply_random_edits(text, n_edits, rng):
    tokens = words(text)
    for _ in range(n_edits):
        i = rng.randrange(len(tokens))
        tokens[i : i + rng.randint(0, 1)] = [f"w{rng.randrange(10**9)}"]
    return " ".join(tokens)


def make_adversarial_documents():
    """Build near-threshold clusters, a chain of edits, a shared passage and boundary pairs."""
    rng = random.Random(3)
    texts = [
        apply_random_edits(generate_text(1, 130), rng.randint(0, 5), rng)
        for _ in range(150)
    ]
    texts += [
        apply_random_edits(generate_text(2, 40), rng.randint(0, 2), rng)
        for _ in range(60)
    ]
    texts += itertools.accumulate(
        range(40),
        lambda t, _: apply_random_edits(t, 3, rng),
        initial=generate_text(3, 200),
    )
    texts += [
        f"{generate_text(4, 70)} {generate_text(1000 + n, 3 + n % 25)}"
        for n in range(80)
    ]
    for n_shingles in (5, 10, 65, 70, 80, 130, 160, 260, 320):
        tokens = [f"u{n_shingles}x{n}" for n in range(n_shingles + 4)]
        min_length = n_shingles * 4 // 5 + 4
        texts += [
            " ".join(part)
            for part in (tokens, tokens[:min_length], tokens[1 - min_length :])
        ]
    ids = rng.sample(range(1000, 9000), len(texts))
    return [*make_edge_case_documents(), *map(document, ids, texts)]


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aAbé\x00 \n", max_size=40), max_size=6))
def test_hashes_are_equal_iff_words_are_equal(texts):
    expected = [words(lower_ascii(text)) for text in texts]
    hashes = [
        doc_hashes.tolist()
        for doc_hashes in iter_word_hashes(pa.array(texts, pa.string()))
    ]
    assert list(map(len, hashes)) == list(map(len, expected))
    pairs = set(zip(itertools.chain(*expected), itertools.chain(*hashes)))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({value for _, value in pairs})
    )


@settings(deadline=None, max_examples=300, database=None)
@given(st.integers(1, 400), st.integers(0, 60), st.integers(0, 60), st.integers(0, 6))
def test_sketches_never_overestimate_symmetric_difference(
    common, only_a, only_b, skew_bits
):
    random_bits = np.random.default_rng(common).integers(
        0, 2**64, common + only_a + only_b, "u8"
    )
    tokens = random_bits >> skew_bits
    a = np.sort(tokens[: common + only_a])
    b = np.sort(tokens[only_a:])
    assert (
        np.bitwise_count(np.bitwise_xor(*build_folded_sketches([a, b]))).sum()
        <= only_a + only_b
    )

    threshold = JaccardThreshold(80)
    if threshold.holds(a, b):
        band = threshold.bands(max(len(a), len(b)))[0]
        assert band in threshold.bands(min(len(a), len(b)))
        segments_a = threshold.segments(a, band)
        segments_b = threshold.segments(b, band)
        assert (
            len(np.intersect1d(segments_a, segments_b))
            > threshold.spare_segments(a, segments_a)
            >= 0
        )


def test_sample_documents_match_brute_force(spark, sample_tables):
    documents = [tuple(row.values()) for row in read_rows(sample_tables, "documents")]
    assert_same_rows(
        parity_sketch_join(spark, sample_tables), brute_force_clusters(documents)
    )


@pytest.fixture
def verifications(monkeypatch):
    """Record candidate row counts per node and the physical plan for each verification round."""
    verify, calls = jaccard_join._verify, []

    def verify_spy(candidates_df, sets_df, threshold):
        verified_df = verify(candidates_df, sets_df, threshold)
        plan = verified_df._jdf.queryExecution().executedPlan().toString()
        calls.append((Counter(row.node for row in candidates_df.collect()), plan))
        return verified_df

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    return calls


def test_near_duplicate_pair_is_posted_under_one_segment(spark):
    tokens = np.sort(np.random.default_rng(1).integers(0, 2**64, 300, "u8"))
    rows = [(1, tokens.tobytes()), (2, tokens[5:].tobytes())]
    sets_df = make_df(spark, rows, "node long, tokens binary")
    postings = jaccard_join._build_prefix_postings(
        sets_df, JaccardThreshold(80)
    ).collect()
    assert sorted(row.node for row in postings) == [1, 2]
    assert postings[0].segment == postings[1].segment


def test_sketch_is_routed_only_to_buckets_of_its_band():
    keys = np.random.default_rng(1).integers(0, 2**64, 1000, "u8")
    keys[:2] = 0, 2**64 - 1

    def get_buckets(band):
        packed = shingle_sets._pack_by_bucket(
            [(band, keys)], 20, {6: 100, 7: 600, 9: 300}
        )
        return packed["bucket"].to_pylist()

    assert [get_buckets(6), get_buckets(7), get_buckets(9)] == [
        [0, 1],
        [*range(2, 14)],
        [*range(14, 20)],
    ]


def test_keeps_one_row_per_duplicate_cluster(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    expected = [
        document(1, text),
        document(1, generate_text(3, 200)),
        document(None, other_text),
        *[document(7, None), document(8, "")] * 2,
    ]
    duplicates = [
        document(1, text),
        document(2, text.upper()),
        document(None, f"{text} and more"),
        document(None, other_text),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, duplicates + expected))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows([row[:5] for row in deduplicated_df.collect()], expected)


def test_empty_table_returns_no_rows(spark, empty_corpus):
    assert parity_sketch_join(spark, empty_corpus).count() == 0
