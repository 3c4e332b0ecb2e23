"""A word-level FM-index for one shard, with search vectorized across patterns.

The index is from Ferragina and Manzini, "Opportunistic Data Structures with Applications", 2000.
Matching statistics by backward search are from Ohlebusch, Gog and Kuegel, 2010. The compressed
layout is from Claude, Navarro and Ordonez, "The Wavelet Matrix", 2015.
"""

from __future__ import annotations

import numpy as np

from mailtally.llm.kernels.arrays import lengths_to_offsets

_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(64)], np.uint64)


class BitVector:
    """A packed bit vector with cumulative popcounts for rank and select queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.zeros(bits.size // 64 + 1, "<u8")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._before = lengths_to_offsets(np.bitwise_count(self._words)).astype(
            np.int32
        )

    def rank(self, pos: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word = pos >> 6
        low_bits = self._words.take(word) & _LOW_BIT_MASKS.take(pos & 63)
        return self._before.take(word) + np.bitwise_count(low_bits)

    def select(self, rank: np.ndarray) -> np.ndarray:
        """Return the position of the set bit with each zero-based ``rank``."""
        word = np.searchsorted(self._before, rank, side="right") - 1
        bits = self._words[word]
        local_rank = rank - self._before[word]
        pos = np.zeros_like(word)
        for step in (32, 16, 8, 4, 2, 1):
            pos += step * (
                np.bitwise_count(bits & _LOW_BIT_MASKS.take(pos + step)) <= local_rank
            )
        return word * 64 + pos


def huffman_lengths(weights: np.ndarray) -> np.ndarray:
    """Compute Huffman code lengths. ``weights`` must be positive and sorted in ascending order."""
    num_leaves = num_nodes = len(weights)
    nodes, merges = np.arange(num_leaves), []
    while len(nodes) > 1:
        # Nodes no heavier than the lightest pair are all merged before any of their parents.
        paired = (
            int(np.searchsorted(weights, weights[0] + weights[1], side="right"))
            // 2
            * 2
        )
        parents = num_nodes + np.arange(paired // 2)
        merges.append((nodes[:paired], parents))
        num_nodes += len(parents)
        weights = np.concatenate(
            [weights[paired:], weights[:paired:2] + weights[1:paired:2]]
        )
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        nodes = np.concatenate([nodes[paired:], parents])[order]
    depths = np.zeros(num_nodes, np.int64)
    for children, parents in reversed(merges):
        depths[children] = np.repeat(depths[parents], 2) + 1
    return np.sort(depths[:num_leaves])[::-1]


def _matrix_codes(lengths: np.ndarray) -> np.ndarray:
    """Assign LSB-first codes for descending ``lengths``. Codes ending at a level sort last."""
    max_length = int(lengths[0])
    codes = np.zeros(len(lengths), np.min_scalar_type(1 << max_length))
    prefixes = np.zeros(1, codes.dtype)
    for bit in range(max_length):
        prefixes = np.concatenate([prefixes, prefixes | (1 << bit)])
        leaves = np.flatnonzero(lengths == bit + 1)
        prefixes, codes[leaves] = np.split(prefixes, [len(prefixes) - len(leaves)])
    return codes


class WaveletTree:
    """A Huffman-shaped wavelet tree in the pointerless matrix layout, one bit vector per level.

    The levels use at most one bit per symbol more than the sequence's entropy. Symbols must be
    numbered by ascending frequency, so that each level contains a prefix of the alphabet.
    """

    def __init__(self, symbols: np.ndarray, alphabet: int) -> None:
        counts = np.bincount(symbols, minlength=alphabet)
        lengths = huffman_lengths(np.maximum(counts, 1))
        self._codes = _matrix_codes(lengths)
        self._levels: list[tuple[BitVector, int, int]] = []
        encoded = self._codes[symbols]
        for bit in range(lengths[0]):
            num_symbols = np.count_nonzero(lengths > bit)
            encoded = encoded[: counts[:num_symbols].sum()]
            ones = (encoded & (1 << bit)).astype(bool)
            zeros = encoded.compress(~ones)
            self._levels.append((BitVector(ones), len(zeros), num_symbols))
            encoded = np.concatenate([zeros, encoded.compress(ones)])

    def sorted_place(self, symbols: np.ndarray, pos: np.ndarray) -> np.ndarray:
        """Compute the LF mapping: the count of all smaller symbols plus equal ones before ``pos``.

        A symbol's final position follows all rarer symbols, so traversal ends in sorted order.
        """
        order = np.argsort(symbols, kind="stable")
        symbols = symbols[order].astype(np.int64)
        pos = pos.take(order, axis=-1)
        codes = self._codes[symbols]
        for bit, (vector, zeros, num_symbols) in enumerate(self._levels):
            if not (num_active := np.searchsorted(symbols, num_symbols)):
                break
            current = pos[..., :num_active]
            go_right = (codes[:num_active] & (1 << bit)).astype(bool)
            ones = vector.rank(current)
            current[:] = np.where(go_right, zeros + ones, current - ones)
        result = np.empty_like(pos)
        result[..., order] = pos
        return result


def _sorted_rotations(text: np.ndarray, alphabet: int, depth: int) -> np.ndarray:
    """Return rotation offsets, sorted by their first ``depth`` symbols and then by position."""
    ranks = text.astype(np.int64)
    prefix_length = 1
    base = max(len(text), alphabet)
    while prefix_length < depth:
        step = min(prefix_length, depth - prefix_length)
        ranks = np.unique(ranks * base + np.roll(ranks, -step), return_inverse=True)[1]
        prefix_length += step
    return np.sort(ranks * base + np.arange(len(text))) % base


def _lcp_array(text: np.ndarray, rotations: np.ndarray, depth: int) -> np.ndarray:
    """Build the longest common prefix (LCP) array, capped at ``depth``, with -1 at both ends."""
    lcp = np.zeros(len(text) + 1, np.min_scalar_type(-depth - 1))
    matching = np.ones(len(text) - 1, bool)
    for shift in range(depth):
        column = np.roll(text, -shift).take(rotations)
        matching &= column[1:] == column[:-1]
        lcp[1:-1] += matching
    lcp[[0, -1]] = -1
    return lcp


class FMIndex:
    """An index for finding repeated substrings of up to ``depth`` symbols.

    Stores only the Burrows-Wheeler transform in a wavelet tree, the LCP interval boundaries and one
    position per repeated substring of length ``depth``, not the text or its suffix array. Symbols
    must be less than ``alphabet``, and the text must end with a sentinel that is in no pattern.
    """

    def __init__(self, text: np.ndarray, alphabet: int, depth: int) -> None:
        counts = np.bincount(text, minlength=alphabet)
        self._first_rows = lengths_to_offsets(np.sort(counts)).astype(np.int32)
        self._rank_by_count = np.empty(alphabet, np.int32)
        self._rank_by_count[np.argsort(counts)] = np.arange(alphabet)
        text = self._rank_by_count[text]
        rotations = _sorted_rotations(text, alphabet, depth)
        self._rows, self._depth = len(text), depth
        self._transform = WaveletTree(text[rotations - 1], alphabet)
        self._shared = lcp = _lcp_array(text, rotations, depth)
        self._borders = BitVector(lcp < np.arange(depth, dtype=lcp.dtype)[:, None])
        is_repeat_start = (lcp[:-1] < depth) & (lcp[1:] == depth)
        self._sampled = BitVector(is_repeat_start)
        self._samples = rotations[is_repeat_start].astype(np.int32)

    def _extended(self, rows: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Prepend ``symbols`` to the matches and return the row intervals, valid only for repeats.

        Empty matches and non-repeating symbols skip the wavelet tree lookup. Queries with the same
        interval and symbol are deduplicated.
        """
        intervals = self._first_rows.take(symbols + np.array([[0], [1]]))
        idx = np.flatnonzero(
            (rows[1] - rows[0] < self._rows) & (intervals[1] - intervals[0] > 1)
        )
        idx = idx[np.argsort(symbols[idx].astype(np.int64) * self._rows + rows[0, idx])]
        queries = np.vstack([symbols[idx], rows.take(idx, axis=1)])
        is_new = np.diff(queries, prepend=-1).any(axis=0)
        queries = queries.compress(is_new, axis=1)
        positions = self._transform.sorted_place(queries[0], queries[1:])
        intervals[:, idx] = positions.take(np.cumsum(is_new) - 1, axis=1)
        return intervals

    def _widened(self, rows: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Return the row intervals of the matches truncated to ``length`` symbols."""
        layer_offset = length * (self._rows + 1)
        include_start = np.array([[1], [0]], np.int32)
        boundary_ranks = (
            self._borders.rank(layer_offset + rows + include_start) - include_start
        )
        return self._borders.select(boundary_ranks) - layer_offset

    def matching_statistics(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute matching statistics for the patterns ``symbols[start:end]`` by backward search.

        For each position, returns the length (capped at the index depth) of the longest substring
        starting there that occurs at least twice in the text. Also returns the position of its
        first occurrence for full-depth matches, and -1 otherwise.
        """
        symbols = self._rank_by_count[symbols]
        lengths = np.zeros(len(symbols), np.int64)
        first_occurrence = np.full(len(symbols), -1)
        rows = np.tile([[0], [self._rows]], len(starts))
        pos = ends - 1
        match_len = np.zeros(len(starts), np.int64)
        while (active := pos >= starts).any():
            if not active.all():
                state = pos, starts, match_len, rows
                pos, starts, match_len, rows = (
                    array.compress(active, axis=-1) for array in state
                )
            intervals = self._extended(rows, symbols.take(pos))
            is_repeat = intervals[1] - intervals[0] > 1
            rows = np.where(is_repeat, intervals, rows)
            match_len = match_len + is_repeat
            lengths[pos] = match_len
            full = np.flatnonzero(match_len == self._depth)
            first_occurrence[pos[full]] = self._samples[
                self._sampled.rank(rows[0, full])
            ]

            # On a mismatch, fall back to the parent LCP interval and retry the same symbol.
            # Truncate full-depth matches so they can be extended by the next symbol.
            advance = is_repeat | (match_len == 0)
            parent_lcp = self._shared.take(rows).max(axis=0)
            match_len = np.where(
                advance, np.minimum(match_len, self._depth - 1), parent_lcp
            )
            truncated = np.flatnonzero(parent_lcp >= match_len)
            rows[:, truncated] = self._widened(
                rows.take(truncated, axis=1), match_len[truncated]
            )
            pos -= advance
        return lengths, first_occurrence
