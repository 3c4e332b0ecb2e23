"""Tests for source mixing and the splitting tree that assigns blocks to shards."""

from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest

from mailtally.errors import DataQualityError
from mailtally.llm import mixing
from mailtally.llm.kernels.splitting_tree import deal
from mailtally.llm.mixing import MixConfig, mix_sources, source_targets
from mailtally.llm.queries import MIX_CONFIG, source_mixing
from tests.comparing import assert_tables_equal, rows
from tests.llm.corpora import load_sample_texts, split_words

FINE_GRAINED_RECIPE = MixConfig(
    {"hot": 1, "mid": 2, None: 1}, volume=1.1, block_size=200, shard_size=30_000
)


@pytest.fixture(scope="module")
def sized(spark):
    source_expr = "CASE id % 6 WHEN 0 THEN NULL WHEN 1 THEN 'mid' WHEN 2 THEN 'unwanted' ELSE 'hot' END"
    return spark.range(6_000).selectExpr(
        "id AS doc_id", f"{source_expr} AS source", "id % 97 AS size"
    )


def test_source_targets_match_hand_computed_values():
    # In code point order, B, a, b and null get weights 3, 1, 2 and 3. Capping B pushes b over its cap.
    sizes = {"a": 600, "b": 200, "B": 50, None: 750}
    assert source_targets(sizes, MIX_CONFIG) == {
        "B": 100,
        "a": 475,
        "b": 400,
        None: 1425,
    }
    assert source_targets({"a": 0, "b": 10}, MIX_CONFIG) == {"a": 0, "b": 15}
    assert source_targets({"a": 1, "b": 10}, MixConfig({"a": 1})) == {"a": 2, "b": 0}


def reference_capped_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        if not (
            over_cap := [
                source for source in uncapped if shares[source] > 2 * sizes[source]
            ]
        ):
            return capped | shares
        capped |= {source: 2 * sizes[source] for source in over_cap}


def test_sampled_source_sizes_approximate_targets(spark, data_dir):
    texts = load_sample_texts(data_dir)
    rows_by_source = defaultdict(list)
    for row in source_mixing(spark, data_dir).collect():
        assert row.size == len(split_words(texts.pop(row.doc_id)))
        assert row.taken in (0, row.size, 2 * row.size)
        rows_by_source[row.source].append(row)
    assert not texts

    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_capped_targets(sizes).items():
        source_rows = rows_by_source[source]
        (source_stats,) = {(row.source_size, row.target) for row in source_rows}
        assert source_stats == (sizes[source], pytest.approx(target, rel=1e-12))
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )


def test_placements_follow_splitting_tree_shard_assignment(
    spark, small_dir, monkeypatch
):
    def count_source_shards():
        shards_by_source = defaultdict(set)
        for row in source_mixing(spark, small_dir).filter("taken > 0").collect():
            placements = [
                placement.split(":") for placement in row.placements.split(",")
            ]
            assert len(placements) * row.size == row.taken
            shards_by_source[row.source] |= {int(shard) for _, shard, _ in placements}
        assert set().union(*shards_by_source.values()) == set(range(8))
        return sum(map(len, shards_by_source.values())), len(shards_by_source)

    def assign_sequentially(quotas, shards, shard_ids, seed):
        source = np.repeat(range(len(quotas)), quotas)
        slot = np.hstack([*map(np.arange, quotas)])
        for shard in shard_ids:
            yield shard, np.array_split(source, shards)[shard], np.array_split(
                slot, shards
            )[shard]

    # With sequential assignment, each of the seven shard boundaries splits at most one source.
    num_source_shard_pairs, num_sources = count_source_shards()
    monkeypatch.setattr(mixing, "deal", assign_sequentially)
    assert count_source_shards()[0] <= num_sources + 7 < num_source_shard_pairs / 1.5


def test_mix_meets_targets_when_blocks_and_partitions_are_capped(sized, monkeypatch):
    monkeypatch.setattr(mixing, "MOST_BLOCKS", 300)
    monkeypatch.setattr(mixing, "_MOST_PARTITIONS", 4)
    mix = mix_sources(sized, FINE_GRAINED_RECIPE)
    mixed_rows = mix.rows.selectExpr("*", "spark_partition_id() AS task").collect()
    for source, target in rows(mix.sources, "source", "target"):
        assert (
            abs(sum(row.size for row in mixed_rows if row.source == source) - target)
            <= 48
        )
    assert {(row.task, row.shard) for row in mixed_rows} == {
        (shard % 4, shard) for shard in range(11)
    }
    assert mixed_rows == sorted(
        mixed_rows, key=lambda row: (row.task, row.shard, row.order)
    )


def test_shards_are_balanced_mixed_and_shuffled(sized):
    mix = mix_sources(sized, FINE_GRAINED_RECIPE)
    mixed_rows = mix.rows.collect()
    targets = dict(rows(mix.sources, "source", "target"))
    assert len({(row.doc_id, row.epoch) for row in mixed_rows}) == len(mixed_rows)
    for source, target in targets.items():
        assert (
            abs(sum(row.size for row in mixed_rows if row.source == source) - target)
            <= 48
        )

    assert mix.rows.filter("shard != spark_partition_id()").isEmpty()
    for shard in range(11):
        shard_rows = [row for row in mixed_rows if row.shard == shard]
        assert [row.order for row in shard_rows] == sorted(
            row.order for row in shard_rows
        )
        assert sum(row.size for row in shard_rows) == pytest.approx(
            sum(targets.values()) / 11, rel=0.2
        )
        assert all(
            0.15 < n / len(shard_rows) < 0.5
            for n in Counter(row.source for row in shard_rows).values()
        )


def test_mix_depends_on_seed_but_not_partitioning(sized, monkeypatch):
    baseline = mix_sources(sized, FINE_GRAINED_RECIPE).rows.toArrow()
    monkeypatch.setattr(mixing, "_DIGIT_BITS", 3)
    assert_tables_equal(
        mix_sources(sized.repartition(5), FINE_GRAINED_RECIPE).rows, baseline
    )
    assert rows(
        mix_sources(sized, replace(FINE_GRAINED_RECIPE, seed=1)).rows, "doc_id"
    ) != rows(baseline, "doc_id")


def test_duplicate_rows_are_sampled_individually(spark):
    duplicates_df = spark.range(1_000).selectExpr(
        "bigint(NULL) AS doc_id", "'a' AS source", "10 AS size"
    )
    assert mix_sources(duplicates_df, MIX_CONFIG).rows.count() == 1_500


def test_rejects_too_many_sources(sized):
    with pytest.raises(DataQualityError, match="more than 3 sources"):
        mix_sources(sized, replace(FINE_GRAINED_RECIPE, max_sources=3))


@pytest.mark.parametrize("shards", [1, 7, 300])
def test_each_block_is_assigned_once_when_shards_are_computed_independently(shards):
    quotas = np.array([130, 0, 1, 64, 17])
    assignments = [
        next(deal(quotas, shards, range(n, n + 1), seed=3)) for n in range(shards)
    ]
    blocks = sorted(
        block for _, source, slot in assignments for block in zip(source, slot)
    )
    assert blocks == [
        (source, slot) for source, n in enumerate(quotas) for slot in range(n)
    ]
    assert np.ptp([len(slot) for *_, slot in assignments]) <= 1


def test_per_shard_source_distribution_matches_global_shuffle():
    assignments = deal(np.array([30_000, 70_000]), 1_000, range(1_000), seed=0)
    counts = [(source == 0).sum() for _, source, _ in assignments]
    assert np.mean(counts) == 30 and np.var(counts) == pytest.approx(
        100 * 0.3 * 0.7, rel=0.15
    )
