"""Tests for single-shuffle daily, weekly and monthly aggregation. All profiles are synthetic."""

from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from mailtally import session
from mailtally import vocabulary as v
from mailtally.functions.dates import GRAINS
from mailtally.operators import aggregates
from mailtally.operators.aggregates import calendar_aggregate, distinct_parts
from mailtally.operators.events import mark_deduplicated
from mailtally.plans.definitions import load_definition
from mailtally.plans.events.aggregates import metric_aggregate_local_calendar
from mailtally.sources.account import Account
from tests.accounts import make_event
from tests.comparing import assert_tables_equal, rows, run_sql, count_shuffle_rows

ZONE = "Asia/Bangkok"


def test_profile_is_shuffled_once_per_month_not_per_bucket(spark):
    january_df = spark.range(0, 500 * 31, 1, 2).selectExpr(
        "id as event_id",
        "'M01' as metric_id",
        "string(id % 500) as profile_id",
        "timestamp_seconds(1704067200 + 86400 * (id div 500)) as event_time",
        "cast(null as decimal(18,2)) as value",
    )
    result = calendar_aggregate(january_df, ZONE)
    assert 2 * 500 < count_shuffle_rows(result) < 3 * 500
    assert rows(result, "unique_count") == [(500,)] * (31 + 5 + 1)


def test_partition_size_stays_bounded_as_events_grow(spark, account, monkeypatch):
    max_partition_rows = []

    def spy_distinct_parts(*args):
        parts = distinct_parts(*args)
        max_partition_rows.append(
            parts.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        )
        return parts

    monkeypatch.setattr(aggregates, "distinct_parts", spy_distinct_parts)
    monkeypatch.setattr(session, "SMALL_SPLIT_BYTES", 16_000)
    monkeypatch.setattr(session, "SMALL_PARTITION_BYTES", 8_000)
    single_partition_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with session.configured(spark, single_partition_conf):
        original_conf = spark.conf.getAll
        for num_profiles in (2_000, 10_000):
            events = [
                make_event(v.OPENED, f"p{n}", "2024-01-05") for n in range(num_profiles)
            ]
            result = metric_aggregate_local_calendar(
                spark, account(email_events=events)
            )
            assert (
                rows(result, "event_count", "unique_count")
                == [(num_profiles, num_profiles)] * 3
            )
        assert spark.conf.getAll == original_conf
    assert max_partition_rows[1] < 2 * max_partition_rows[0]


@pytest.mark.parametrize("grains", [GRAINS, *combinations(GRAINS, 2)])
def test_cross_month_weeks_and_edge_cases_match_reference_sql(spark, account, grains):
    # Two months have a Monday on the 31st, one has a Monday on the 1st, and one predates 1970.
    start_dates = (
        date(2023, 7, 20),
        date(2023, 12, 20),
        date(2025, 3, 20),
        date(1969, 12, 20),
    )
    days = [start + timedelta(n) for start in start_dates for n in range(45)]
    events = [
        make_event(v.PLACED_ORDER, profile_id, f"{day} 17:00:00", value)
        for profile_id, value, step in (
            ("daily", "1.50", 1),
            ("", None, 4),
            (None, "2.00", 9),
        )
        for day in days[::step]
    ]
    events += [make_event(v.OPENED, None, "2024-01-31"), {**events[0], "event_id": -1}]
    events[-1]["event_time"] = None
    data_dir = account(email_events=events + events[::3])
    expected = spark.createDataFrame(
        run_sql(load_definition("metric_aggregate_local_calendar"), data_dir)
    ).filter(F.col("grain").isin(*grains))

    assert_tables_equal(
        metric_aggregate_local_calendar(spark, data_dir, grains=grains), expected
    )
    raw_df = Account(spark, data_dir).events
    assert_tables_equal(calendar_aggregate(raw_df, ZONE, grains), expected)
    assert_tables_equal(
        calendar_aggregate(mark_deduplicated(raw_df.distinct()), ZONE, grains), expected
    )
    assert calendar_aggregate(raw_df.limit(0), ZONE, grains).isEmpty()
