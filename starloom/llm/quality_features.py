"""Sparse document features: structural text statistics, metadata and a hashed bag of words."""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from starloom.llm.buffers import to_byte_buffer
from starloom.llm.factorization_machine import Example
from starloom.llm.word_hashes import shingle_set, iter_word_hashes

WORD_BUCKETS = 1 << 16
METADATA_BUCKETS = 1 << 12

# Byte classes whose relative frequencies in a text are used as features.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"#*$%&",
    b"|<>{}[]=_/\\",
    b" \t",
    b"\n",
    bytes(range(128, 256)),
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)], float
)
_N_STATISTICS = len(_BYTE_CLASSES) + 5
# Scale up the statistics to balance them against the word features, which have unit L2 norm.
_STATISTIC_SCALE = 3

N_FEATURES = _N_STATISTICS + METADATA_BUCKETS + WORD_BUCKETS


def extract_features(texts: pa.Array, metadata: pa.Array) -> Iterator[Example]:
    """Yield sparse (indices, values) for each full text and its list of ``metadata`` hashes."""
    data, offsets = to_byte_buffer(texts.fill_null(""))
    spans = pairwise(offsets.tolist())
    for words, (start, stop), tags in zip(
        iter_word_hashes(texts), spans, metadata.to_pylist()
    ):
        buckets, counts = np.unique(
            (words % WORD_BUCKETS).astype(np.int32), return_counts=True
        )
        statistics = _STATISTIC_SCALE * _text_statistics(
            data[start:stop], words, counts
        )
        tags = sorted({_N_STATISTICS + tag % METADATA_BUCKETS for tag in tags})
        indices = [
            [*range(_N_STATISTICS), *tags],
            _N_STATISTICS + METADATA_BUCKETS + buckets,
        ]
        values = [statistics, np.ones(len(tags)), np.sqrt(counts / max(len(words), 1))]
        yield np.concatenate(indices, dtype=np.int32), np.concatenate(
            values, dtype=np.float32
        )


def _text_statistics(
    text: np.ndarray, words: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Return byte and word ratios, square-root transformed to better separate small values."""
    n_words = max(len(words), 1)
    byte_ratios = (
        np.bincount(text, minlength=256) @ _BYTE_CLASS_MATRIX / max(len(text), 1)
    )
    word_ratios = [
        1 / n_words,
        len(words) / max(len(text), 1),
        len(word_counts) / n_words,
        word_counts.max(initial=0) / n_words,
        1 - len(shingle_set(words, 5)) / (n_words - 4) if n_words > 4 else 0,
    ]
    return np.sqrt(np.concatenate([byte_ratios, word_ratios]))
