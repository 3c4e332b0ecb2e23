"""Allocation of each source's block quota across shards, equivalent to a global shuffle.

Each tree node represents a range of shards and holds their block count per source. A multivariate
hypergeometric sample of those blocks goes to the left child and the remainder to the right.
Sampling is seeded by the node's range, so any task can compute any shard independently.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from mailtally.llm.kernels.arrays import (
    mix64,
    segment_ids,
    concat_ranges,
    golden_ratio_hash,
)

# NumPy's hypergeometric sampler requires a population of less than one billion.
MOST_BLOCKS = 10**9 - 1

_FEISTEL_PASSES = 4


def _iter_shard_allocations(
    quotas: np.ndarray, num_shards: int, shard_range: range, seed: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each shard in ``shard_range`` with its per-source block offsets and block counts."""
    total = int(quotas.sum())
    stack = [(0, num_shards, np.zeros_like(quotas), quotas)]
    while stack:
        low, high, offsets, counts = stack.pop()
        if high <= shard_range.start or low >= shard_range.stop:
            continue
        if high - low == 1:
            yield low, offsets, counts
            continue
        mid = (low + high) // 2
        left_size = total * mid // num_shards - total * low // num_shards
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(
            counts, left_size
        )
        stack += [(mid, high, offsets + left, counts - left), (low, mid, offsets, left)]


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the permutation of ``range(size)`` determined by its key.

    Uses a Feistel network with cycle walking: out-of-range results are permuted again.
    """
    half_widths = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    result = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        half_width = half_widths[pending]
        key = keys[pending]
        mask = (np.uint64(1) << half_width) - np.uint64(1)
        left = result[pending] >> half_width
        right = result[pending] & mask
        for _ in range(_FEISTEL_PASSES):
            key = mix64(key)
            left, right = right, left ^ mix64(right + key) & mask
        result[pending] = left << half_width | right
        pending = pending[result[pending] >= sizes[pending]]
    return result.astype(np.int64)


def deal(
    quotas: np.ndarray, num_shards: int, shard_range: range, seed: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each shard in ``shard_range`` with the source ids and indices of its blocks.

    Across all shards, every block index below a source's quota is assigned exactly once, and shard
    sizes differ by at most one block.
    """
    for shard, offsets, counts in _iter_shard_allocations(
        quotas, num_shards, shard_range, seed
    ):
        source_ids = segment_ids(counts)
        keys = mix64(golden_ratio_hash(source_ids + 1)) + np.uint64(seed)
        yield shard, source_ids, permute_indices(
            concat_ranges(offsets, counts), quotas[source_ids], keys
        )
