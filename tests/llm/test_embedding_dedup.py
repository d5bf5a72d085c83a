import math

import numpy as np
from starloom.llm.embedding_dedup import cluster_embeddings, embedding_near_duplicates
from starloom.llm.product_quantizer import ProductQuantizer
from tests.llm.samples import write_corpus
from tests.support import assert_same_rows


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosines(vectors, cosines, rng):
    """Return random unit vectors with the given cosine similarities to ``vectors``."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def test_distance_error_is_bounded_by_quantization_error():
    vectors = normalize(np.random.default_rng(0).normal(size=(900, 30)))
    quantizer = ProductQuantizer.fit(
        vectors[:600], lists=4, min_cosine=0.93, recall=0.99
    )
    indexed = vectors[quantizer.nearest_lists(vectors)[:, 0] == 2]
    codes, errors = quantizer.encode(indexed, np.full(len(indexed), 2))
    exact = np.linalg.norm(indexed[:, None] - vectors, axis=2)
    assert codes.shape == (len(indexed), 8) and errors.mean() < 0.3
    assert (
        abs(quantizer.distances(vectors, 2, codes) - exact) <= errors[:, None] + 1e-3
    ).all()


def test_handles_edge_case_vectors(spark, tmp_path):
    def from_polar(degrees, norm=1.0):
        return [
            norm * math.cos(math.radians(degrees)),
            norm * math.sin(math.radians(degrees)),
        ]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    cases = [
        *[
            ((20 + n, vector, 1), 0, 20 + n)
            for n, vector in enumerate(invalid_vectors * 2)
        ],
        ((3, from_polar(0), 1), 1, 1),
        ((2, from_polar(20, 1e-200), 1), 2, 1),
        ((1, from_polar(40, 1e200), 1), 1, 1),
        ((4, from_polar(62), 1), 0, 4),
        ((5, from_polar(0), None), 0, 5),
        ((6, from_polar(0), None), 0, 6),
        ((7, [*from_polar(0), 0.0], 1), 0, 7),
        *[((8, from_polar(0), 2), 2, 8)] * 2,
        ((None, from_polar(1), 2), 2, 8),
        ((None, from_polar(0), 3), 0, None),
    ]
    tables_dir = write_corpus(tmp_path, embeddings=[row for row, _, _ in cases])
    expected = [
        (row[0], degree, component, row[0] == component)
        for row, degree, component in cases
    ]
    assert_same_rows(embedding_near_duplicates(spark, tables_dir), expected)
    embeddings_df = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    assert_same_rows(cluster_embeddings(embeddings_df, sample_size=0), expected)


def test_empty_table_returns_no_rows(spark, empty_corpus):
    assert embedding_near_duplicates(spark, empty_corpus).count() == 0
