"""Canonical, length-limited Huffman coding of token ids, vectorised across documents.

Each document is byte-aligned and encoded in blocks of ``BLOCK_TOKENS`` ids. The bit offset of each
block is stored as a checkpoint, so blocks can be decoded independently and in parallel.
"""

from __future__ import annotations

import numpy as np

from starloom.llm.buffers import offsets_from_counts, concat_ranges

BLOCK_TOKENS = 256
# A code must fit a 32-bit window that starts up to seven bits before it.
MAX_CODE_BITS = 25


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths up to ``max_bits`` using package-merge. Unused ids get 0."""
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"Cannot code {len(used_ids)} ids with a limit of {max_bits} bits."
        )
    lengths = np.zeros(len(counts), np.uint8)
    if len(used_ids) < 2:
        lengths[used_ids] = 1
        return lengths

    ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[ids_by_count]
    items = counts[:0]
    leaf_masks = []
    for _ in range(max_bits):
        candidates = np.concatenate([leaves, items[:-1:2] + items[1::2]])
        order = np.argsort(candidates, kind="stable")
        items = candidates[order]
        leaf_masks.append(order < len(leaves))

    n_selected = 2 * len(leaves) - 2
    for is_leaf in reversed(leaf_masks):
        n_selected_leaves = int(is_leaf[:n_selected].sum())
        lengths[ids_by_count[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return lengths


def count_blocks(n_tokens: np.ndarray) -> np.ndarray:
    """Return the number of blocks in each document."""
    return -(-n_tokens // BLOCK_TOKENS)


def block_sizes(n_tokens: np.ndarray) -> np.ndarray:
    """Return the number of tokens in each block across all documents."""
    n_blocks = count_blocks(n_tokens)
    return np.minimum(
        np.repeat(n_tokens, n_blocks) - BLOCK_TOKENS * concat_ranges(n_blocks),
        BLOCK_TOKENS,
    )


class HuffmanCode:
    """A canonical Huffman code built from code lengths, ordered by length and then by token id."""

    def __init__(self, lengths: np.ndarray):
        self._lengths = lengths.astype(np.int64)
        self._table_bits = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        sorted_ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        # A code covers all lookup entries it prefixes, so its padded value is the first one's index.
        n_entries = 1 << self._table_bits - self._lengths[sorted_ids]
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[sorted_ids] = offsets_from_counts(n_entries)[:-1]
        self._left_aligned <<= 64 - self._table_bits
        self._id_at = np.resize(
            np.repeat(sorted_ids, n_entries), 1 << self._table_bits
        ).astype("<u4")
        self._length_at = lengths[self._id_at]

    def encode(
        self, ids: np.ndarray, n_tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode concatenated documents, each of which must have at least one token.

        Returns the encoded bytes, the documents' byte offsets, and all block checkpoints, each
        relative to the start of its document.
        """
        token_offsets = offsets_from_counts(n_tokens)
        widths = self._lengths.take(ids)
        widths[token_offsets[1:] - 1] += (
            -np.add.reduceat(widths, token_offsets[:-1]) % 8
        )
        bit_offsets = offsets_from_counts(widths)

        # A code starts in one 32-bit word and may spill into the next.
        word = bit_offsets[:-1] >> 5
        bit = (bit_offsets[:-1] & 31).view(np.uint64)
        first_in_word = np.flatnonzero(np.diff(word, prepend=-1))
        packed = np.bitwise_or.reduceat(
            self._left_aligned.take(ids) >> bit, first_in_word
        )
        words = np.zeros(len(packed) + 1, np.uint32)
        words[:-1] = packed >> 32
        words[1:] |= packed.astype(np.uint32)

        n_blocks = count_blocks(n_tokens)
        doc_starts = np.repeat(token_offsets[:-1], n_blocks)
        checkpoints = (
            bit_offsets[doc_starts + BLOCK_TOKENS * concat_ranges(n_blocks)]
            - bit_offsets[doc_starts]
        )
        return (
            words.astype(">u4").view(np.uint8),
            bit_offsets[token_offsets] // 8,
            checkpoints,
        )

    def decode(
        self, data: np.ndarray, checkpoints: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode the blocks at the given bit offsets in ``data``, with one table lookup per id."""
        max_size = int(sizes.max(initial=0))
        # Blocks decode in lockstep, so shorter ones read past their end. The extra ids are dropped.
        padded = np.concatenate([data, np.zeros(4 * max_size + 4, np.uint8)])
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        unused_bits = 32 - self._table_bits
        mask = (1 << self._table_bits) - 1
        bit_offsets = checkpoints.astype(np.int64)
        ids = np.empty((max_size, len(bit_offsets)), self._id_at.dtype)
        for step in range(max_size):
            table_index = (
                windows.take(bit_offsets >> 3) >> unused_bits - (bit_offsets & 7) & mask
            )
            ids[step] = self._id_at.take(table_index)
            bit_offsets += self._length_at.take(table_index)
        return ids.T[np.arange(max_size) < sizes[:, None]]
