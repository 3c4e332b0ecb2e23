"""Tests for near-duplicate detection, MinHash signatures and connected components."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mailtally.llm import linking
from mailtally.llm.components import connected_components
from mailtally.llm.kernels.bag_minhash import (
    Bags,
    WeightedJaccardIndex,
    shingle_bags,
    compute_signatures,
)
from mailtally.llm.near_dedup import SimilarityConfig, mark_near_copies
from mailtally.llm.queries import near_duplicates
from mailtally.storage.scratch import ScratchSpace
from tests.comparing import rows
from tests.llm.corpora import (
    replace_random_words,
    make_random_text,
    load_sample_texts,
    split_words,
)


def count_shingles(text, length=5):
    words = split_words(text)
    return Counter(
        tuple(words[i : i + length]) for i in range(max(len(words) - length + 1, 1))
    )


def jaccard(left, right):
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def brute_force_clusters(texts):
    bags = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, bag in bags.items():
        for shingle in bag:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in texts}
    candidate_groups = set(map(tuple, inverted_index.values()))
    for a, b in {pair for ids in candidate_groups for pair in combinations(ids, 2)}:
        if b not in clusters[a] and jaccard(bags[a], bags[b]) >= 0.8:
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return {
        (i, min(members), len(members), i == min(members))
        for i, members in clusters.items()
    }


def test_clusters_match_brute_force(spark, data_dir):
    expected = brute_force_clusters(load_sample_texts(data_dir))
    assert set(rows(near_duplicates(spark, data_dir))) == expected


@pytest.mark.parametrize("block_bytes", [SimilarityConfig.block_bytes, 20_000])
def test_dense_chained_and_borderline_clusters_match_brute_force(docs, block_bytes):
    base = make_random_text(150, "base")
    variant = replace_random_words(base, 4, "cousin")
    texts = [
        replace_random_words(origin, n % 6, n)
        for n in range(90)
        for origin in (base, variant)
    ]
    for step in range(40):
        texts.append(replace_random_words(texts[-1], 2, ("chain", step)))
    texts += [f"{base[:500]} {make_random_text(n, n)}" for n in range(0, 60, 2)]
    texts = dict(zip(np.random.default_rng(0).permutation(len(texts)).tolist(), texts))

    marked_df = mark_near_copies(
        docs(texts.items()), SimilarityConfig(block_bytes=block_bytes)
    )
    actual = rows(marked_df, "doc_id", "class_id", "class_size", "kept")
    assert set(actual) == brute_force_clusters(texts)


def test_templated_pages_are_pruned_before_block_pairing(docs, monkeypatch):
    template = make_random_text(120, "template")
    texts = {n: f"{template} {make_random_text(20 + n % 5, n)}" for n in range(300)}
    texts |= {1000 + n: f"{texts[n]} again" for n in range(6)}
    row_counts = []
    original_links = linking._links_in_tiles

    def spy_links(members, tiles, matcher):
        row_counts.append(members.select(F.explode(tiles)).count())
        return original_links(members, tiles, matcher)

    monkeypatch.setattr(linking, "_links_in_tiles", spy_links)
    marked_df = mark_near_copies(
        docs(texts.items()), SimilarityConfig(block_bytes=30_000)
    )
    assert rows(marked_df.filter("NOT kept"), "doc_id", "class_id") == [
        (1000 + n, n) for n in range(6)
    ]
    assert row_counts[-1] <= 12


def test_work_scales_linearly_for_templated_pages_with_duplicates(docs, monkeypatch):
    template = make_random_text(120, "template")
    original_links = linking._links_in_tiles
    tile_sizes = []

    def spy_links(members, tiles, matcher):
        by_tile = members.select("group", F.explode(tiles).alias("tile")).groupBy(
            "group", "tile"
        )
        tile_sizes.extend(size for (size,) in rows(by_tile.count(), "count"))
        return original_links(members, tiles, matcher)

    def count_rows_and_pairs(num_pages):
        tile_sizes.clear()
        texts = {
            n: f"{template} {make_random_text(40, n // 2)} end{n}"
            for n in range(num_pages)
        }
        marked_df = mark_near_copies(
            docs(texts.items()), SimilarityConfig(block_bytes=30_000)
        )
        assert dict(rows(marked_df, "doc_id", "class_id")) == {
            n: n - n % 2 for n in texts
        }
        return sum(tile_sizes), sum(size**2 for size in tile_sizes)

    monkeypatch.setattr(linking, "_links_in_tiles", spy_links)
    (base_rows, base_pairs), (scaled_rows, scaled_pairs) = count_rows_and_pairs(
        500
    ), count_rows_and_pairs(2000)
    assert scaled_rows < 4.6 * base_rows and scaled_pairs < 4.6 * base_pairs


def test_weights_thresholds_and_ties_match_hand_computed_clusters(docs):
    words = split_words(make_random_text(104, 1))
    phrase = make_random_text(10, 2) + " "
    input_rows = [
        # Sharing 80 of 100 shingles meets the similarity threshold; 63 of 80 does not.
        (1, " ".join(words)),
        (2, " ".join(words[:84])),
        (3, " ".join(words[:67])),
        # These have the same distinct shingles but different shingle counts.
        (4, phrase * 3),
        (5, phrase * 30),
        (5, phrase * 31),
        (5, phrase * 31),
        (None, phrase * 32),
        (6, None),
        (7, " "),
    ]
    assert rows(
        mark_near_copies(docs(input_rows)), "doc_id", "class_id", "class_size", "kept"
    ) == [
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 5, 4, False),
        (5, 5, 4, False),
        (5, 5, 4, True),
        (6, 6, 2, True),
        (7, 6, 2, False),
        (None, 5, 4, False),
    ]


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1], [3]),
        ([5], [7]),
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([1000, 3, 0], [700, 90, 41]),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(one, other):
    weights = np.array([one, other])
    num_hashes = 20_000
    bag, element = np.nonzero(weights)
    signatures = compute_signatures(
        Bags(2, bag, element.astype(np.uint64), weights[bag, element]), num_hashes
    )
    expected = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    std_error = (expected * (1 - expected) / num_hashes) ** 0.5
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        expected, abs=4 * std_error
    )


@settings(deadline=None)
@given(st.lists(st.text("ab \n", max_size=40), min_size=1, max_size=7))
def test_similarity_is_exact_and_signatures_are_batch_independent(texts):
    bags = shingle_bags(pa.array(texts), 2)
    expected = [
        jaccard(count_shingles(texts[-1], 2), count_shingles(text, 2)) for text in texts
    ]
    assert WeightedJaccardIndex(bags).similarity(len(texts) - 1).tolist() == expected
    unbatched = compute_signatures(shingle_bags(pa.array(texts[-1:]), 2), 16)
    assert compute_signatures(bags, 16)[-1].tolist() == unbatched[0].tolist()


def test_connected_components_handles_long_chains_and_stars(spark):
    chain_df = spark.range(1, 300).selectExpr(
        "id * 7919 % 307 node", "(id + 1) * 7919 % 307 other"
    )
    star_df = spark.range(1000, 3000).selectExpr("id AS node", "5000L AS other")
    with ScratchSpace() as scratch:
        actual = rows(
            connected_components(chain_df.union(star_df), scratch)
            .groupBy("root")
            .count()
        )
    assert actual == [(1, 299), (1000, 2000)]
