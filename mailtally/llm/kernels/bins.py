"""Bin packing for one shard: best-fit decreasing, followed by a swap-based local search."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

Bin = list[int]


class _SizeIndex:
    """Ids indexed by a small integer size, with a bitmask for nearest-size lookups."""

    def __init__(self) -> None:
        self._things: defaultdict[int, dict[int, None]] = defaultdict(dict)
        self._in_use = 0

    def add(self, size: int, entry_id: int) -> None:
        self._things[size][entry_id] = None
        self._in_use |= 1 << size

    def remove(self, size: int, entry_id: int) -> None:
        del self._things[size][entry_id]
        if not self._things[size]:
            self._in_use ^= 1 << size

    def latest(self, size: int) -> int:
        return next(reversed(self._things[size]))

    def largest_up_to(self, limit: int) -> int:
        """Return the largest indexed size <= ``limit``, or -1 if there is none."""
        return (self._in_use & ((2 << limit) - 1)).bit_length() - 1

    def smallest_from(self, limit: int) -> int:
        """Return the smallest indexed size >= ``limit``, or -1 if there is none."""
        mask = self._in_use >> limit
        return limit + (mask & -mask).bit_length() - 1 if mask else -1


def best_fit(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, longest first, to the fullest bin with enough free space."""
    bins: list[Bin] = []
    by_free_space = _SizeIndex()
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        free_space = by_free_space.smallest_from(lengths[item])
        if free_space < 0:
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        else:
            bin_id = by_free_space.latest(free_space)
            by_free_space.remove(free_space, bin_id)
        bins[bin_id].append(item)
        by_free_space.add(free_space - lengths[item], bin_id)
    return bins


def _best_exchange(
    items: Bin, free_space: int, candidates: _SizeIndex, lengths: Sequence[int]
) -> tuple[int, tuple[int, ...], int]:
    """Find the swap of up to two items for one candidate that most increases a bin's load.

    Returns the gain, the outgoing items and the length of the incoming item.
    """
    by_length: defaultdict[int, list[int]] = defaultdict(list)
    for item in items:
        by_length[lengths[item]].append(item)
    # A swap never needs more than two items of the same length.
    swappable = [item for group in by_length.values() for item in group[:2]]
    best: tuple[int, tuple[int, ...], int] = (0, (), 0)
    for count in range(3):
        for outgoing in combinations(swappable, count):
            freed = sum(map(lengths.__getitem__, outgoing))
            incoming_length = candidates.largest_up_to(freed + free_space)
            if incoming_length - freed == free_space:
                return free_space, outgoing, incoming_length
            if incoming_length - freed > best[0]:
                best = incoming_length - freed, outgoing, incoming_length
    return best


def _run_exchange_pass(
    underfull: list[Bin], lengths: Sequence[int], capacity: int
) -> bool:
    """Fill each bin, fullest first, from less loaded bins. Return whether any item moved.

    Tokens only move to a bin that is at least as full, so each swap increases the sum of squared
    loads. Free space accumulates in the least loaded bins until they are empty.
    """
    underfull.sort(key=lambda items: -sum(map(lengths.__getitem__, items)))
    candidates, bin_by_item = _SizeIndex(), {}
    for items in underfull:
        for item in items:
            candidates.add(lengths[item], item)
            bin_by_item[item] = items

    moved = False
    for items in underfull:
        for item in items:
            candidates.remove(lengths[item], item)
        load = sum(map(lengths.__getitem__, items))
        while 0 < load < capacity:
            gain, outgoing, length = _best_exchange(
                items, capacity - load, candidates, lengths
            )
            if not gain:
                break
            incoming = candidates.latest(length)
            source_bin = bin_by_item[incoming]
            # Earlier swaps may have reduced this bin's load below that of the source bin.
            if load + gain <= sum(map(lengths.__getitem__, source_bin)):
                break
            candidates.remove(length, incoming)
            source_bin.remove(incoming)
            items.append(incoming)
            for item in outgoing:
                items.remove(item)
                source_bin.append(item)
                candidates.add(lengths[item], item)
                bin_by_item[item] = source_bin
            load += gain
            moved = True
    return moved


def improve_packing(
    bins: list[Bin], lengths: Sequence[int], capacity: int
) -> list[Bin]:
    """Swap items between underfull bins until convergence or the lower bound on bin count."""
    min_bins = -(-sum(lengths) // capacity)
    full: list[Bin] = []
    underfull = [list(items) for items in bins]
    while True:
        loads = [sum(map(lengths.__getitem__, items)) for items in underfull]
        full += [items for items, load in zip(underfull, loads) if load == capacity]
        underfull = [
            items for items, load in zip(underfull, loads) if 0 < load < capacity
        ]
        if len(full) + len(underfull) == min_bins or not _run_exchange_pass(
            underfull, lengths, capacity
        ):
            return full + underfull
