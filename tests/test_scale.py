"""Tests for performance optimizations and for code paths that only large or skewed tables trigger."""

import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from mailtally import vocabulary as v
from mailtally.jobs.monthly_aggregate import merge_loads, monthly_aggregate_table
from mailtally.models import propensity
from mailtally.operators import counters, crawls, segments, skew, timeline
from mailtally.operators.catalog import MetricCatalog
from mailtally.operators.events import aggregate_id_bitmaps, with_id_bit
from mailtally.plans.definitions import load_definition
from mailtally.plans.registry import JOBS
from mailtally.settings import DEFAULTS
from mailtally.sources.account import Account
from tests.accounts import make_event
from tests.comparing import assert_tables_equal, physical_plan, run_sql


def count_nodes(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}", plan, re.MULTILINE))


def test_event_counters_use_one_pruned_scan_and_one_hash_shuffle(spark, small_dir):
    plan = physical_plan(JOBS["event_counters"](spark, small_dir))
    assert count_nodes(plan, "Scan") == plan.count("hashpartitioning") == 1
    assert "Join" not in plan and "recorded_at" not in plan
    assert re.search(r"PushedFilters:.*LessThan\(event_time.*In\(metric_id", plan)


@pytest.mark.parametrize(
    ("job", "bodies"),
    [
        ("aggregate_restatements", 1),
        ("landed_event_counters", 2),
        ("landed_audience_counters", 4),
    ],
)
def test_each_response_body_is_parsed_once(spark, small_dir, job, bodies):
    assert physical_plan(JOBS[job](spark, small_dir)).count("parseJson") == bodies


@pytest.mark.parametrize("job", ["top_messages_by_revenue", "timeline_fanout"])
def test_rank_limit_is_applied_before_shuffle(spark, small_dir, job):
    assert (
        count_nodes(physical_plan(JOBS[job](spark, small_dir)), "WindowGroupLimit") == 2
    )


def count_event_scans(spark, small_dir, action):
    """Return how many times ``action`` evaluates the events DataFrame passed to it."""
    scan_count = spark.sparkContext.accumulator(0)

    def record_scan(batches):
        scan_count.add(1)
        yield from batches

    events = Account(spark, small_dir).events
    action(events.coalesce(1).mapInArrow(record_scan, events.schema))
    return scan_count.value


def test_merge_loads_scans_events_once(spark, small_dir, target):
    table = monthly_aggregate_table(spark, target)
    merge = partial(merge_loads, table, period=DEFAULTS.period)
    assert count_event_scans(spark, small_dir, merge) == 1


def test_timeline_fanout_scans_events_twice(spark, small_dir):
    assert (
        count_event_scans(
            spark,
            small_dir,
            lambda df: timeline.get_first_page_per_metric(df).collect(),
        )
        == 2
    )


def test_large_catalog_join_matches_small_catalog_result(spark, awkward_dir):
    account = Account(spark, awkward_dir)
    large_catalog = MetricCatalog(account.read("metric_catalog"), small_rows=3)
    counters_df = counters.event_counters(account.events, large_catalog, DEFAULTS)
    assert_tables_equal(
        counters_df, run_sql(load_definition("event_counters"), awkward_dir)
    )
    assert_tables_equal(
        large_catalog.label(account.events), account.catalog.label(account.events)
    )
    assert large_catalog.lists(v.OPENED) and not large_catalog.lists("Renamed")


def test_filter_by_keys_join_fallback_preserves_results(spark):
    df = spark.range(100)
    keys_df = spark.range(90, 120)
    assert_tables_equal(
        skew.filter_by_keys(df, keys_df, "id", few=5),
        skew.filter_by_keys(df, keys_df, "id"),
    )


def test_splitting_memberships_into_blocks_preserves_segment_overlap(
    spark, awkward_dir
):
    overlap_df = segments.overlap(Account(spark, awkward_dir).members, block_size=2)
    assert_tables_equal(
        overlap_df, run_sql(load_definition("segment_overlap"), awkward_dir)
    )


def test_salting_splits_hot_key_with_minimal_replication(spark):
    fact_df = spark.range(600_000).selectExpr(
        "id", "if(id % 3 = 0, 7, id % 50000) as key"
    )
    lookup_df = spark.range(50_000).selectExpr("id as key", "id * 2 as doubled")
    salted_df, replicated_df, join_keys = skew.salt_join_inputs(
        fact_df, lookup_df, ["key"]
    )

    assert (
        salted_df.groupBy(join_keys).count().agg(F.max("count")).first()[0]
        < 600_000 / 8
    )
    assert replicated_df.count() < 1.1 * 50_000
    agg_exprs = [F.count("*"), F.sum("id"), F.sum("doubled")]
    joined_df = skew.salted_join(fact_df, lookup_df, ["key"])
    assert_tables_equal(
        joined_df.agg(*agg_exprs), fact_df.join(lookup_df, "key").agg(*agg_exprs)
    )
    assert skew.salt_join_inputs(lookup_df, fact_df, ["key"])[2] == ["key"]


@pytest.mark.parametrize(
    "job",
    [
        "message_funnel",
        "profile_engagement",
        "sends_after_unsubscribe",
        "segment_membership_changes",
        "page_chain_walk",
        "stream_unopened_deliveries",
        "approx_open_delay_quantiles",
        "kpi_anomaly_detection",
    ],
)
def test_salting_preserves_results(spark, awkward_dir, monkeypatch, caplog, job):
    unsalted = JOBS[job](spark, awkward_dir).toArrow()
    monkeypatch.setattr(skew, "MIN_ROWS_PER_SALT", 1)
    monkeypatch.setattr(skew, "BUCKETS_PER_TASK", 1)
    with caplog.at_level("INFO", skew.log.name):
        assert_tables_equal(JOBS[job](spark, awkward_dir), unsalted)
    assert "salting" in caplog.text


@pytest.mark.parametrize("job", ["profile_engagement", "last_click_attribution_audit"])
def test_lost_shuffle_outputs_are_recomputed_deterministically(
    spark, awkward_dir, monkeypatch, job
):
    monkeypatch.setattr(skew, "MIN_ROWS_PER_SALT", 1)
    result = JOBS[job](spark, awkward_dir)
    expected = set(result.collect())
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert set(result.collect()) == expected


def test_salted_repartition_bounds_partition_size_and_colocates_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 40_000)
    skewed_df = spark.range(300_000).selectExpr(
        "id", "if(id % 2 = 0, 7, id % 50000) as key"
    )
    repartitioned_df = skew.repartition_with_salt(
        skewed_df.union(skewed_df), "key", "id", 600_000
    )
    tagged_df = repartitioned_df.withColumn("task", F.spark_partition_id())
    assert tagged_df.groupBy("task").count().agg(F.max("count")).first()[0] < 3 * 40_000
    assert tagged_df.count() == 2 * tagged_df.distinct().count() == 600_000


def test_snapshot_partitions_scale_with_event_count_and_preserve_results(
    spark, account, monkeypatch
):
    profile_ids = [*(f"p{i}" for i in range(300)), *["scanner"] * 300]
    events = [
        make_event(v.PLACED_ORDER, p, f"2024-0{n}-15", "5.00")
        for p in profile_ids
        for n in (2, 3, 4)
    ]
    source = Account(spark, account(email_events=events + events[::7]))
    build_snapshots = partial(
        propensity.person_snapshots,
        source.events,
        source.catalog,
        DEFAULTS.forecast_period,
    )
    baseline_df = build_snapshots()
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100, raising=False)
    monkeypatch.setattr(skew, "MIN_ROWS_PER_SALT", 1)
    monkeypatch.setattr(propensity, "checkpointed", lambda df: df)
    repartitioned_df = build_snapshots()
    partition_sizes = repartitioned_df.groupBy(F.spark_partition_id()).count()
    assert partition_sizes.agg(F.max("count")).first()[0] <= 100
    assert_tables_equal(repartitioned_df, baseline_df)


def test_page_chain_traversal_scales_to_long_crawls(spark):
    page_count = 70_000
    pages_df = spark.range(page_count).selectExpr(
        "-id as response_id",
        "1L as crawl_id",
        "string(nullif(id, 0)) as page_link",
        f"string(nullif(id + 1, {page_count})) as next_link",
    )
    valid_df = crawls.traverse_page_chains(pages_df).filter(
        "crawl_complete and page_no = 1 - response_id"
    )
    assert valid_df.count() == page_count


def test_consecutive_event_ids_share_a_bitmap_row(spark):
    events = spark.range(12_800).select((F.col("id") % 6_400).alias("event_id"))
    assert aggregate_id_bitmaps(with_id_bit(events), []).count() == 100
