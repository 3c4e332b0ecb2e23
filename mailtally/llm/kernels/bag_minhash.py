"""Word shingling, BagMinHash signatures and exact weighted Jaccard similarity.

BagMinHash is from Otmar Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets", 2018.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from mailtally.llm.kernels.arrays import (
    ngram_hashes,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    split_words,
    golden_ratio_hash,
)

_SHINGLE_BITS = 48
_TAG_MASK = np.uint64((1 << 24) - 1)
_EMPTY_REGISTER = np.float64(np.inf).view(np.uint64)


class Bags(NamedTuple):
    """A batch of ``count`` multisets, with one entry per (bag, element) pair, sorted by bag."""

    count: int
    bag: np.ndarray
    element: np.ndarray
    weight: np.ndarray


def shingle_bags(texts: pa.Array, n: int) -> Bags:
    """Build a bag of ``n``-word shingles per text. Shorter texts are padded to one shingle."""
    if len(texts) >> (64 - _SHINGLE_BITS):
        raise ValueError("too many texts to shingle at once")
    words = split_words(texts)
    word_counts = np.diff(words.first)
    padded_counts = np.maximum(word_counts, n)
    offsets = lengths_to_offsets(padded_counts)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = words.hashes()

    num_shingles = padded_counts - n + 1
    shingles = ngram_hashes(padded, n)[concat_ranges(offsets[:-1], num_shingles)] >> (
        64 - _SHINGLE_BITS
    )
    entries, weight = np.unique(
        segment_ids(num_shingles).astype(np.uint64) << _SHINGLE_BITS | shingles,
        return_counts=True,
    )
    element = entries & np.uint64((1 << _SHINGLE_BITS) - 1)
    return Bags(
        len(texts), (entries >> _SHINGLE_BITS).astype(np.int64), element, weight
    )


def compute_signatures(bags: Bags, size: int) -> np.ndarray:
    """Compute a BagMinHash signature of ``size`` registers for each bag.

    Two bags match in each register with probability equal to their weighted Jaccard similarity.

    Every element has a rate-1 Poisson process for each weight level 1, 2, 3, ..., and a bag uses
    the levels up to the element's weight. Each point is assigned to a random register, which stores
    the tag of its earliest point. All randomness is seeded by the element, so bags generate the
    same points for the levels they have in common.

    Levels are grouped into tiers (0, 1], (1, 2], (2, 4], (4, 8], ... with one merged process per
    tier. A point's level is chosen with one random bit per bisection, so the cost is logarithmic
    in the weight. A process stops once its time exceeds every register of its bag.
    """
    num_tiers = np.frexp(bags.weight - 1)[1].astype(np.int64) + 1
    entry = segment_ids(num_tiers)
    tier = concat_ranges(0, num_tiers)
    tier_start = (1 << tier) >> 1
    rate = np.maximum(tier_start, 1)
    cutoff = np.minimum(bags.weight[entry] - tier_start, rate)
    bag = bags.bag[entry]
    seed = mix64(bags.element[entry] + golden_ratio_hash(tier))
    last_time = np.zeros(len(entry))

    # Each register stores a time's order-preserving bit pattern, with a tag in the low bits.
    registers = np.full((bags.count, size), _EMPTY_REGISTER)
    emitted = 0
    while len(bag):
        batch_size = emitted // 2 + 1
        draws = mix64(
            seed + golden_ratio_hash(np.arange(emitted, emitted + batch_size))[:, None]
        )
        uniform = ((draws >> 11).view(np.int64) + 1) * 2.0**-53
        times = last_time - np.cumsum(np.log(uniform), axis=0) / rate
        random_bits = mix64(draws)
        level = random_bits.view(np.int64) & (rate - 1)
        register = ((random_bits >> 32) * np.uint64(size) >> 32).view(np.int64)
        points = np.where(
            level < cutoff,
            times.view(np.uint64) & ~_TAG_MASK | draws & _TAG_MASK,
            _EMPTY_REGISTER,
        )
        np.minimum.at(
            registers.ravel(), (bag * size + register).ravel(), points.ravel()
        )

        emitted += batch_size
        active = np.flatnonzero(
            times[-1].view(np.uint64) <= (registers.max(axis=1) | _TAG_MASK)[bag]
        )
        bag = bag[active]
        seed = seed[active]
        rate = rate[active]
        cutoff = cutoff[active]
        last_time = times[-1, active]
    return registers & _TAG_MASK


def band_hashes(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each signature's LSH bands of consecutive registers, seeded by band index."""
    bands = signatures.reshape(len(signatures), num_bands, -1)
    hashes = golden_ratio_hash(np.arange(1, num_bands + 1))
    for i in range(bands.shape[2]):
        hashes = mix64(hashes + bands[:, :, i])
    return hashes


class WeightedJaccardIndex:
    """An inverted index for exact weighted Jaccard similarity of one bag to all bags in a batch.

    Bags are converted to sets by treating each occurrence of an element as a distinct item. Each
    set is stored as its symmetric difference from the items present in a majority of sets. This
    preserves pairwise distances and keeps posting lists short in batches of near-duplicates.
    """

    def __init__(self, bags: Bags) -> None:
        bag = np.repeat(bags.bag, bags.weight)
        occurrences = np.repeat(bags.element, bags.weight) + golden_ratio_hash(
            concat_ranges(0, bags.weight)
        )
        _, item, doc_freq = np.unique(
            occurrences, return_inverse=True, return_counts=True
        )
        self._sizes = np.bincount(bag, minlength=bags.count)

        is_majority = 2 * doc_freq > bags.count
        majority_items = np.flatnonzero(is_majority)
        majority_mask = is_majority[item]
        is_missing = np.ones((bags.count, len(majority_items)), bool)
        is_missing[
            bag[majority_mask], lengths_to_offsets(is_majority)[item[majority_mask]]
        ] = False
        missing_bag, missing_item = np.nonzero(is_missing)
        bag = np.concatenate([bag[~majority_mask], missing_bag])
        item = np.concatenate([item[~majority_mask], majority_items[missing_item]])

        self._deviations = np.bincount(bag, minlength=bags.count)
        self._first_item = lengths_to_offsets(self._deviations)
        self._items = item[np.argsort(bag, kind="stable")]
        self._first_bag = lengths_to_offsets(np.bincount(item, minlength=len(doc_freq)))
        self._bags = bag[np.argsort(item)]

    def similarity(self, bag: int) -> np.ndarray:
        items = self._items[self._first_item[bag] : self._first_item[bag + 1]]
        starts = self._first_bag[items]
        postings = self._bags[
            concat_ranges(starts, self._first_bag[items + 1] - starts)
        ]
        overlap = np.bincount(postings, minlength=len(self._sizes))
        distance = self._deviations[bag] + self._deviations - 2 * overlap
        total_size = self._sizes[bag] + self._sizes
        return (total_size - distance) / (total_size + distance)
