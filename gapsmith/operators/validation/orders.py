"""Distributed random permutations of large datasets, where each task computes its part without coordination."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from gapsmith.scaling.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

KEYS_PER_PERMUTATION = 6

_MIN_HALF_BITS = 4
# The odd multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Block(NamedTuple):
    """A block's position in the binary tree that splits its group by the bits of the block numbers."""

    number: int
    lower_halves: Sequence[int]
    """Row count of the lower half at each split on the path from the root (the whole group) to this block."""

    def halvings(self) -> list[tuple[int, int, bool]]:
        """Return each split's node ID, its lower-half row count, and whether this block is in the upper half."""
        leaf_id = int(self.number) + (1 << len(self.lower_halves))
        shifts = range(len(self.lower_halves), 0, -1)
        return [
            (leaf_id >> shift, n_lower, bool(leaf_id >> shift - 1 & 1))
            for shift, n_lower in zip(shifts, self.lower_halves)
        ]


class BlockPairing(NamedTuple):
    """Per-permutation counts of rows paired between two blocks, with start offsets in each block's random order."""

    counts: np.ndarray
    first_starts: np.ndarray
    second_starts: np.ndarray


def meet(
    first: Block, second: Block, n_rows: int, n_permutations: int, seed: Sequence[int]
) -> BlockPairing:
    """Compute the pair counts and offsets for two blocks when two sets of `n_rows` are paired uniformly at random.

    The pair counts between two halves of one set and two halves of the other follow a hypergeometric
    distribution. Tasks that share both splits use the same seed, so their results are consistent.
    """
    pair_counts = [n_rows]
    for _, n_lower, is_upper in first.halvings():
        pair_counts.append(pair_counts[-1] - n_lower if is_upper else n_lower)
    # Row d counts the pairs between the second set's current node and the first set's node at depth d.
    pair_counts = np.repeat(np.array(pair_counts)[:, None], n_permutations, axis=1)
    first_starts = np.zeros(n_permutations, int)

    for second_node_id, n_lower, second_is_upper in second.halvings():
        lower_counts = np.full_like(pair_counts, n_lower)
        for depth, (first_node_id, _, is_upper) in enumerate(first.halvings()):
            child_counts = np.array(
                [pair_counts[depth + 1], pair_counts[depth] - pair_counts[depth + 1]]
            )[:: -1 if is_upper else 1]
            rng = np.random.default_rng([*seed, first_node_id, second_node_id])
            lower_counts[depth + 1] = _draw(rng, child_counts, lower_counts[depth])[
                int(is_upper)
            ]
        pair_counts, first_starts = (
            (pair_counts - lower_counts, first_starts + lower_counts[-1])
            if second_is_upper
            else (lower_counts, first_starts)
        )

    upper_mask = [is_upper for _, _, is_upper in first.halvings()]
    return BlockPairing(
        pair_counts[-1],
        first_starts,
        (pair_counts[:-1] - pair_counts[1:])[upper_mask].sum(axis=0),
    )


def deal(
    category_counts: np.ndarray, block: Block, n_permutations: int, seed: Sequence[int]
) -> np.ndarray:
    """Randomly allocate `category_counts` across all blocks and return the counts for `block` in each permutation.

    Each split divides the items using one random sample, whose seed is shared by all blocks in its subtree.
    """
    node_counts = np.repeat(category_counts[:, None], n_permutations, axis=1)
    for node_id, n_lower, is_upper in block.halvings():
        lower_counts = _draw(
            np.random.default_rng([*seed, node_id]),
            node_counts,
            np.full(n_permutations, n_lower),
        )
        node_counts = node_counts - lower_counts if is_upper else lower_counts
    return node_counts.T


def permute_indices(positions: np.ndarray, size: int, keys: np.ndarray) -> np.ndarray:
    """Return the indices at `positions` in a random permutation of `size` rows.

    Each row of `positions` uses the corresponding row of `keys`. A Feistel network permutes a slightly larger
    range and is reapplied to out-of-range results (cycle walking, Black and Rogaway 2002).
    The cost scales with the number of requested positions, not with `size`.
    """
    low_bits = max(_MIN_HALF_BITS, int(size).bit_length() // 2)
    n_high = np.uint64(max(1 << _MIN_HALF_BITS, -(-int(size) >> low_bits)))

    def permute(values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        high = values >> low_bits
        low = values & (1 << low_bits) - 1
        for low_key, high_key in zip(round_keys[::2], round_keys[1::2]):
            low ^= _mix_bits(high + low_key) >> 64 - low_bits
            high += (_mix_bits(low + high_key) >> 32) * n_high >> 32
            np.minimum(high, high - n_high, out=high)
        return high << low_bits | low

    indices = permute(positions.astype(np.uint64), keys.T[:, :, None]).ravel()
    out_of_range = np.flatnonzero(indices >= size)
    while len(out_of_range):
        indices[out_of_range] = permute(
            indices[out_of_range], keys[out_of_range // positions.shape[1]].T
        )
        out_of_range = out_of_range[indices[out_of_range] >= size]
    return indices.view(np.int64).reshape(positions.shape)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values *= _HASH_MULTIPLIERS[0]
    values ^= values >> 29
    values *= _HASH_MULTIPLIERS[1]
    return values


def _draw(
    rng: np.random.Generator, category_counts: np.ndarray, sample_sizes: np.ndarray
) -> np.ndarray:
    """Draw one hypergeometric sample of any size per column.

    Each size correction adds or removes items with equal probability, so the samples are unbiased.
    """
    sampled_counts = np.zeros_like(category_counts)
    while len(pending := np.flatnonzero(sample_sizes != sampled_counts.sum(axis=0))):
        current_counts = sampled_counts[:, pending]
        deficit = sample_sizes[pending] - current_counts.sum(axis=0)
        candidate_counts = np.where(
            deficit > 0, category_counts[:, pending] - current_counts, current_counts
        )
        sampled_counts[:, pending] += np.sign(deficit) * rng.binomial(
            candidate_counts, np.abs(deficit) / candidate_counts.sum(axis=0)
        )
    return sampled_counts
