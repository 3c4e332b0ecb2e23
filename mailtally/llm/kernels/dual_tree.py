"""Exact top-k inner product search over sparse non-negative vectors by dual-tree traversal.

The approach is from Ram and Gray, "Maximum Inner-Product Search Using Cone Trees", 2012, with
bounding boxes of coordinate-wise maxima instead of cones and balls.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from mailtally.llm.kernels.arrays import concat_ranges

FAN_OUT = 4
# Approximate limit on both the matches and the node pairs held in one traversal step.
STEP_SIZE = 1 << 16


class TreeLevel(NamedTuple):
    """The non-zero coordinates of one level's nodes, sorted by term and then by node.

    Entry ``i`` is the maximum of entries ``first[i]:first[i + 1]`` in the child level.
    """

    term: np.ndarray
    node: np.ndarray
    value: np.ndarray
    first: np.ndarray | None


def build_tree_levels(
    leaf: np.ndarray, term: np.ndarray, value: np.ndarray
) -> list[TreeLevel]:
    """Build the levels from the leaf vectors to the root, grouping leaves by consecutive id."""
    order = np.argsort(term.astype(np.int64) << 32 | leaf)
    levels = [TreeLevel(term[order], leaf[order].astype(np.int64), value[order], None)]
    while (child := levels[-1]).node.any():
        parent = child.node // FAN_OUT
        starts = np.flatnonzero(
            np.diff(child.term, prepend=-1) | np.diff(parent, prepend=-1)
        )
        maxima = np.maximum.reduceat(child.value, starts)
        offsets = np.append(starts, len(parent))
        levels.append(TreeLevel(child.term[starts], parent[starts], maxima, offsets))
    return levels


class TopK:
    """The running top ``k`` documents for each item, with ties broken by smallest id.

    ``bar`` and ``bar_id`` are the threshold score and id that a document must beat to enter an
    item's top k. They come from the current kth document or from one supplied by the caller.
    """

    def __init__(
        self, k: int, thresholds: np.ndarray, threshold_ids: np.ndarray
    ) -> None:
        self.k = k
        self.bar = thresholds.copy()
        self.bar_id = threshold_ids.copy()
        self._scores = np.zeros((len(thresholds), k), np.int64)
        self._ids = np.zeros_like(self._scores)

    def weakest(self, level: int, nodes: range) -> np.ndarray:
        """Return the minimum score threshold of the items under each node, floored at 1."""
        width = FAN_OUT**level
        thresholds = self.bar[nodes.start * width : nodes.stop * width]
        return np.maximum(
            np.minimum.reduceat(thresholds, np.arange(0, len(thresholds), width)), 1
        )

    def offer(self, item: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        accept = (score > self.bar[item]) | (
            (score == self.bar[item]) & (ids < self.bar_id[item])
        )
        updated = np.unique(item[accept])
        item = np.concatenate([item[accept], np.repeat(updated, self.k)])
        score = np.concatenate([score[accept], self._scores[updated].ravel()])
        ids = np.concatenate([ids[accept], self._ids[updated].ravel()])
        order = np.lexsort((ids, -score, item))
        best = order[np.searchsorted(item[order], updated)[:, None] + np.arange(self.k)]
        self._scores[updated], self._ids[updated] = score[best], ids[best]
        full = updated[self._scores[updated, -1] > 0]
        self.bar[full], self.bar_id[full] = self._scores[full, -1], self._ids[full, -1]

    def found(self) -> dict[str, np.ndarray]:
        item, rank = np.nonzero(self._scores)
        return {
            "item": item,
            "id": self._ids[item, rank],
            "score": self._scores[item, rank],
        }


class _MatchSide(NamedTuple):
    """One tree's side of a batch of matches, stored as entry indices into a single level."""

    tree: list[TreeLevel]
    level: int
    entries: np.ndarray

    def nodes(self) -> tuple[np.ndarray, range]:
        """Return the entries' node ids relative to the smallest, and the id range they span."""
        nodes = self.tree[self.level].node.take(self.entries)
        span = range(nodes.min(), nodes.max() + 1)
        return nodes - span.start, span

    def values(self) -> np.ndarray:
        return self.tree[self.level].value.take(self.entries)

    def keep(self, mask: np.ndarray) -> _MatchSide:
        return self._replace(entries=self.entries.compress(mask))

    def descend(self, other: _MatchSide) -> tuple[_MatchSide, _MatchSide]:
        offsets = self.tree[self.level].first
        starts = offsets.take(self.entries)
        counts = offsets.take(self.entries + 1) - starts
        children = _MatchSide(self.tree, self.level - 1, concat_ranges(starts, counts))
        return children, other._replace(entries=np.repeat(other.entries, counts))


def search(
    item_tree: list[TreeLevel],
    document_tree: list[TreeLevel],
    ids: np.ndarray,
    top_k: TopK,
) -> int:
    """Update ``top_k`` with all qualifying documents and return the number of pairs scored.

    The traversal tracks *matches*: pairs of an item node entry and a document node entry with the
    same term. Summing the products of a node pair's matches gives an upper bound on all descendant
    scores. A pair is pruned if its bound is below its items' minimum threshold; for two leaves, the
    bound is the exact score. Pairs are processed in batches, and oversized batches are split in
    half and traversed depth-first.
    """
    root_terms = item_tree[-1].term, document_tree[-1].term
    _, *matches = np.intersect1d(*root_terms, assume_unique=True, return_indices=True)
    trees = item_tree, document_tree
    stack = [
        tuple(_MatchSide(tree, len(tree) - 1, idx) for tree, idx in zip(trees, matches))
    ]
    num_scored = 0
    while stack:
        items, documents = stack.pop()
        if not len(items.entries):
            continue
        if documents.level > items.level:
            documents, items = documents.descend(items)
        elif items.level:
            items, documents = items.descend(documents)

        (row, rows), (column, columns) = items.nodes(), documents.nodes()
        pair = row * len(columns) + column
        bounds = np.zeros((len(rows), len(columns)), np.int64)
        np.add.at(bounds.ravel(), pair, items.values() * documents.values())
        is_candidate = bounds >= top_k.weakest(items.level, rows)[:, None]
        if not items.level and not documents.level:
            num_scored += np.count_nonzero(bounds)
            row, column = np.nonzero(is_candidate)
            top_k.offer(
                row + rows.start, bounds[row, column], ids[column + columns.start]
            )
            continue

        masks = [active := is_candidate.take(pair)]
        if bounds.size > 1 and max(np.count_nonzero(active), bounds.size) > STEP_SIZE:
            split_by_row = len(rows) >= len(columns)
            upper_half = (
                row >= len(rows) // 2 if split_by_row else column >= len(columns) // 2
            )
            masks = [active & upper_half, active & ~upper_half]
        stack += [(items.keep(mask), documents.keep(mask)) for mask in masks]
    return num_scored
