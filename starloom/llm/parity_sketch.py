"""Parity sketches of sets, used to bound Jaccard similarity.

Each token flips one bit of a sketch. Tokens shared by two sets cancel out, so the Hamming distance
between their sketches is a lower bound on the size of their symmetric difference. Two widths are
used:

- The wide sketch has one bit per 64-bit hash. It is split into segments, each identified by the XOR
  of its tokens. If two sets differ in at most d tokens, then at most d segments differ, and by the
  pigeonhole principle any d + 1 segments of one set include one that matches the other set.
- The folded sketch has a few bits per token. Its Hamming distance prunes most pairs in nanoseconds.

A set is represented as a sorted array of distinct, uniformly distributed 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from starloom.llm.buffers import GOLDEN_GAMMA, mix64

_MIN_BAND = 6
_FOLDED_BITS_PER_TOKEN = 8


@dataclass(frozen=True)
class JaccardThreshold:
    """Two sets are similar if their intersection is at least ``percent`` % of their union."""

    percent: int

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("The similarity must be from 1 to 100 percent.")

    def max_difference(self, size: int) -> int:
        """Return the maximum symmetric difference between a set of this size and a similar set."""
        return size * (100 - self.percent) // self.percent

    def bands(self, size: int) -> range:
        """Return the size bands of this set and any larger similar set. Band b ends at 2 ** b."""
        size_bounds = (size, 100 * size // self.percent)
        min_band, max_band = (max((n - 1).bit_length(), _MIN_BAND) for n in size_bounds)
        return range(min_band, max_band + 1) if size else range(0)

    def segments(self, tokens: np.ndarray, band: int) -> np.ndarray:
        """Return keys for more than ``max_difference`` segments of the wide sketch in ``band``.

        Empty segments match too many sets, so they are only used as padding to reach that count.
        """
        prefix_bits = max(self.max_difference(1 << band).bit_length(), 1)
        prefixes = tokens >> 64 - prefix_bits
        starts = np.flatnonzero(np.concatenate([[True], prefixes[1:] != prefixes[:-1]]))
        ids = prefixes[starts]
        parities = np.bitwise_xor.reduceat(tokens, starts)
        if (n_missing := self.max_difference(len(tokens)) + 1 - len(ids)) > 0:
            empty_ids = np.setdiff1d(np.arange(1 << prefix_bits, dtype=np.uint64), ids)[
                :n_missing
            ]
            ids = np.append(ids, empty_ids)
            parities = np.append(parities, np.zeros_like(empty_ids))
        return mix64(parities + (ids << 6 | band) * GOLDEN_GAMMA)

    def spare_segments(self, tokens: np.ndarray, segments: np.ndarray) -> int:
        """Return how many of these segments can be ignored without missing a similar set."""
        return len(segments) - self.max_difference(len(tokens)) - 1

    def holds(self, a: np.ndarray, b: np.ndarray) -> bool:
        n_shared = np.count_nonzero(b.take(b.searchsorted(a), mode="clip") == a)
        return 100 * n_shared >= self.percent * (len(a) + len(b) - n_shared)

    def link(self, sets: Sequence[np.ndarray], split: int | None = None) -> np.ndarray:
        """Label each set with the lowest index in its connected component of similar sets.

        If ``split`` is given, only pairs between ``sets[:split]`` and ``sets[split:]`` are compared.
        Candidates are verified in order of sketch distance, skipping those already connected.
        """
        sizes = np.array([len(tokens) for tokens in sets])
        sketches = build_folded_sketches(sets)
        roots = np.arange(len(sets))
        for i in range(len(sets) - 1 if split is None else split):
            start = i + 1 if split is None else split
            candidates = start + np.flatnonzero(roots[start:] != roots[i])
            distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
                axis=1, dtype=int
            )
            min_diff = np.maximum(distances, abs(sizes[candidates] - sizes[i]))
            max_diff = (
                (100 - self.percent)
                * (sizes[candidates] + sizes[i])
                // (100 + self.percent)
            )
            may_match = min_diff <= max_diff
            pending = candidates[may_match][np.argsort(distances[may_match])]
            while len(pending):
                j, pending = pending[0], pending[1:]
                if self.holds(sets[i], sets[j]):
                    new_root, old_root = sorted(roots[[i, j]])
                    roots[roots == old_root] = new_root
                    pending = pending[roots[pending] != new_root]
        return roots


def build_folded_sketches(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one row of 64-bit words per set, with a common width based on the mean set size."""
    n_bits = 64 * (_FOLDED_BITS_PER_TOKEN * sum(map(len, sets)) // len(sets) // 64 + 1)
    flip_counts = (
        np.bincount((tokens >> 32).view(np.int64) % n_bits, minlength=n_bits)
        for tokens in sets
    )
    return np.stack(
        [np.packbits(counts & 1 == 1).view(np.uint64) for counts in flip_counts]
    )
