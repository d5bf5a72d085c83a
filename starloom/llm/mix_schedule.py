"""Assign a source block to each slot of a training mix.

A shard's slots are derived from the seed and one row of statistics per source, so tasks compute
shards in parallel without materializing the full list of blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from starloom.llm.buffers import GOLDEN_GAMMA, concat_ranges, mix64

_FEISTEL_ROUNDS = 6


def allocate_capped_targets(
    weights: np.ndarray, caps: np.ndarray, total: float
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess until no cap is exceeded."""
    targets = np.zeros(len(caps))
    is_active = weights > 0
    while is_active.any():
        shares = (total - targets.sum()) * weights / weights[is_active].sum()
        exceeds_cap = is_active & (shares > caps)
        if not exceeds_cap.any():
            return np.where(is_active, shares, targets)
        targets[exceeds_cap] = caps[exceeds_cap]
        is_active &= ~exceeds_cap
    return targets


def permute(index: np.ndarray, count: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map each index to its position in a keyed pseudorandom permutation of 0..count-1.

    Uses a Feistel network over the next power of four, cycle-walking until the result is in range.
    """
    half_bits = (np.frexp(count - 1)[1].astype(np.uint64) + 1) // 2
    positions = index.astype(np.uint64)
    pending = np.arange(len(index))
    while len(pending):
        bits, round_key = half_bits[pending], key[pending]
        mask = (np.uint64(1) << bits) - 1
        left = positions[pending] >> bits
        right = positions[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            round_key = round_key + GOLDEN_GAMMA
            left, right = right, left ^ mix64(round_key ^ right) & mask
        positions[pending] = left << bits | right
        pending = pending[positions[pending] >= count[pending]]
    return positions.astype(np.int64)


@dataclass(frozen=True)
class MixSchedule:
    """Schedule for sampling ``wanted`` words from sources of ``sizes`` words, keyed by ``keys``.

    Each epoch reads a source's full blocks in a new order, followed by its trailing partial block.
    The block that reaches the target word count is truncated there.
    """

    keys: np.ndarray
    sizes: np.ndarray
    wanted: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    @property
    def quotas(self) -> np.ndarray:
        """Number of slots allocated to each source."""
        epochs, remainder = np.divmod(self.wanted, np.maximum(self.sizes, 1))
        return epochs * self._blocks_for(self.sizes) + self._blocks_for(remainder)

    @property
    def shards(self) -> int:
        return -(-int(self.quotas.sum()) // self.shard_blocks)

    def source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-source slot counts for this shard and for all preceding shards combined.

        Bisects the shard range until one shard remains. At each step, a multinomial sample splits
        the range's slots between its halves, so the counts across all shards sum to the quotas.
        """
        start = 0
        stop = self.shards
        counts = self.quotas
        offsets = np.zeros_like(self.sizes)
        while stop - start > 1:
            middle = (start + stop) // 2
            rng = np.random.default_rng([self.seed, start, stop])
            left_counts = _sample_capped_multinomial(
                counts, (middle - start) * self.shard_blocks, rng
            )
            if shard < middle:
                stop, counts = middle, left_counts
            else:
                start = middle
                counts = counts - left_counts
                offsets = offsets + left_counts
        return counts, offsets

    def slots(self, shard: int) -> dict[str, np.ndarray]:
        """Return the shard, slot, source_key, epoch, block and slot_words columns for one shard."""
        counts, offsets = self.source_counts(shard)
        source = np.repeat(np.arange(len(counts)), counts)
        size = self.sizes[source]
        epoch, position = np.divmod(
            offsets[source] + concat_ranges(counts), self._blocks_for(size)
        )
        epoch_words = np.minimum(size, self.wanted[source] - epoch * size)

        block = position.copy()
        full_blocks = size // self.block_words
        is_full = position < full_blocks
        source_seeds = mix64(self.keys.view(np.uint64) + np.uint64(self.seed))
        key = mix64(source_seeds[source] + epoch.view(np.uint64))
        block[is_full] = permute(position[is_full], full_blocks[is_full], key[is_full])
        return {
            "shard": np.full(len(source), shard),
            "slot": np.random.default_rng([self.seed, shard, shard + 1]).permutation(
                len(source)
            ),
            "source_key": self.keys[source],
            "epoch": epoch,
            "block": block,
            "slot_words": np.minimum(
                epoch_words - position * self.block_words, self.block_words
            ),
        }

    def _blocks_for(self, n_words: np.ndarray) -> np.ndarray:
        return -(-n_words // self.block_words)


def _sample_capped_multinomial(
    caps: np.ndarray, n_slots: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample multinomial counts proportional to ``caps``, resampling any excess over a cap."""
    counts = np.zeros_like(caps)
    while remaining := n_slots - counts.sum():
        capacity = caps - counts
        counts += np.minimum(
            rng.multinomial(remaining, capacity / capacity.sum()), capacity
        )
    return counts
