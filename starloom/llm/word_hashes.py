"""Vectorized 64-bit hashing of words and word shingles, run on batches of texts within a task."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.buffers import (
    GOLDEN_GAMMA,
    concat_ranges,
    to_byte_buffer,
    iter_chunk_slices,
    mix64,
)
from starloom.llm.corpus import WORD_PATTERN

# Small enough for a chunk's temporary arrays to fit in the CPU cache.
CHUNK_BYTES = 256 << 10

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def build_byte_mask(word_pattern: str) -> np.ndarray:
    """Return a mask of the byte values allowed in words. The pattern may only exclude ASCII."""
    return np.array(
        [bool(re.match(word_pattern, chr(byte), re.ASCII)) for byte in range(256)]
    )


_NON_WHITESPACE_MASK = build_byte_mask(WORD_PATTERN)


def hash_words(
    texts: pa.Array, byte_mask: np.ndarray = _NON_WHITESPACE_MASK
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ASCII-lowercased words and each text's offsets into that array."""
    data, text_offsets = to_lowercase_buffer(texts)
    boundaries = np.flatnonzero(np.diff(byte_mask.take(data), prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    return hash_spans(data, starts, ends), np.searchsorted(starts, text_offsets)


def to_lowercase_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of the ASCII-lowercased texts, each followed by eight spaces."""
    lowercased = pc.ascii_lower(texts.fill_null("").cast(pa.string()))
    return to_byte_buffer(pc.binary_join_element_wise(lowercased, "", " " * 8))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash non-empty spans of a :func:`to_lowercase_buffer` buffer in eight-byte blocks."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def hash_blocks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        blocks = uint64_view[positions] & _LOW_BYTE_MASKS.take(
            np.minimum(bytes_left, 8)
        )
        return mix64(blocks + bytes_left.view(np.uint64) * GOLDEN_GAMMA)

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) >> 3
    span_idx = np.repeat(long_spans, extra_blocks)
    offsets = 8 + 8 * concat_ranges(extra_blocks)
    np.add.at(
        hashes,
        span_idx,
        hash_blocks(starts[span_idx] + offsets, lengths[span_idx] - offsets),
    )
    return hashes


def iter_word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield an array of word hashes for each text."""
    for chunk_slice in iter_chunk_slices(texts, CHUNK_BYTES):
        hashes, offsets = hash_words(texts[chunk_slice])
        yield from (hashes[start:stop] for start, stop in pairwise(offsets.tolist()))


def shingle_set(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all shingles of ``width`` words.

    A non-empty input shorter than ``width`` forms a single shingle.
    """
    if not len(word_hashes):
        return word_hashes
    num_shingles = max(len(word_hashes) - width + 1, 1)
    shingles = word_hashes[:num_shingles].copy()
    for offset in range(1, min(width, len(word_hashes))):
        shingles *= GOLDEN_GAMMA
        shingles += word_hashes[offset : offset + num_shingles]
    shingles.sort()
    return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]
