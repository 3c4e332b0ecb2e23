"""Tests for the profile dictionary and stored bitmaps used for exact distinct counts."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from mailtally import vocabulary as v
from mailtally.jobs.monthly_aggregate import monthly_aggregate_table
from mailtally.jobs.people_sets import ProfileSets
from mailtally.operators.skew import with_exclusive_running_total
from mailtally.plans.events import loads
from mailtally.session import configured
from mailtally.storage.scratch import ScratchSpace
from tests.accounts import make_event, utc, write_account
from tests.comparing import physical_plan, rows

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    def make_opens(profile_numbers, day, flow, **columns):
        return [
            make_event(v.OPENED, f"p{n:04}", day, flow=flow, **columns)
            for n in profile_numbers
        ]

    base_dir = tmp_path_factory.mktemp("sets")
    events = [
        *make_opens(range(640), "2024-01-10", "welcome"),
        *make_opens(range(600, 700), "2024-02-10", "sale"),
        *make_opens(
            range(630, 650), "2024-01-11", "welcome", recorded_at=utc("2024-03-01")
        ),
        *make_opens(range(590, 610), "2024-03-10", "sale"),
    ]
    data_dir = write_account(base_dir / "account", email_events=events)
    target = str(base_dir / "sums")
    loads.monthly_aggregate_late_merge(spark, data_dir, target=target)
    return data_dir, target, ProfileSets(monthly_aggregate_table(spark, target))


def test_profile_indexes_are_consecutive_and_each_bit_is_stored_once(stored):
    *_, profile_sets = stored
    assert sorted(rows(profile_sets.dictionary.read())) == [
        (f"p{n:04}", n) for n in range(700)
    ]
    january_by_load = profile_sets.bitmaps.read([JANUARY]).groupBy("load")
    counts_df = january_by_load.agg(F.count("*"), F.sum(F.bit_count("bits")))
    assert rows(counts_df) == [(JANUARY, 10, 640), (MARCH, 1, 10)]


def test_load_reads_only_affected_month_and_shards(spark, stored):
    *_, profile_sets = stored
    stored_word = profile_sets.bitmaps.read([FEBRUARY]).filter("word = 10").toArrow()
    affected_df = profile_sets.touched_by(
        spark.createDataFrame(stored_word).withColumn("bits", F.lit(-1))
    )
    assert f"EqualTo(shard,{stored_word['shard'][0]})" in physical_plan(affected_df)
    assert all("month=2024-02-01" in file for file in affected_df.inputFiles())
    assert rows(affected_df.select("word", F.bit_count("bits"))) == [(10, 60)]


def test_bitmaps_merge_across_months_and_flows(spark, stored):
    data_dir, target, _ = stored
    assert rows(loads.monthly_reach(spark, data_dir, target=target, loads=[])) == [
        ("M04", JANUARY, 650, 650, 0, 0, 650),
        ("M04", FEBRUARY, 100, 50, 50, 0, 700),
        ("M04", MARCH, 20, 0, 10, 10, 700),
    ]
    assert rows(
        loads.flow_exclusive_reach(spark, data_dir, target=target, loads=[])
    ) == [
        ("M04", "sale", 110, 50, 50 / 110 * 100),
        ("M04", "welcome", 650, 590, 590 / 650 * 100),
    ]


def test_bulk_merge_matches_incremental_merge_and_commits_once(spark, stored, target):
    data_dir, incremental_target, _ = stored
    loads.monthly_aggregate_late_merge(spark, data_dir, target=target, at_once=True)
    tables = [
        monthly_aggregate_table(spark, path) for path in (target, incremental_target)
    ]
    actual, expected = ((rows(table.read()), table.notes) for table in tables)
    assert actual == expected
    assert len(list(Path(target, "_replaced").iterdir())) == 1


def test_recipient_response_counts_only_recipients_of_each_flow(spark, account):
    def make_events(metric, profile_ids, flow, day="2024-01-10"):
        return [
            make_event(metric, profile_id, day, flow=flow) for profile_id in profile_ids
        ]

    events = [
        *make_events(v.RECEIVED, [*"abcdd", None], "welcome"),
        *make_events(v.RECEIVED, "a", "sale"),
        *make_events(v.OPENED, "aaxyz", "welcome"),
        *make_events(v.OPENED, "d", "welcome", "2024-02-01"),
        *make_events(v.CLICKED, "b", "welcome"),
        *make_events(v.CLICKED, "d", "sale"),
        *make_events(v.PLACED_ORDER, "acx", None),
    ]
    assert rows(loads.recipient_response(spark, account(email_events=events))) == [
        ("sale", JANUARY, 1, 0, 0, 1, 0, 0.0, 0.0, 100.0),
        ("welcome", JANUARY, 4, 1, 1, 2, 1, 25.0, 25.0, 50.0),
    ]


def test_running_totals_carry_across_partitions(spark):
    input_df = spark.range(1000).selectExpr("id", "least(id % 10, 1) as key")
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with configured(spark, no_coalesce_conf), ScratchSpace() as scratch:
        totals_df = with_exclusive_running_total(
            input_df, ["key"], ["id"], F.col("id"), "before", scratch
        )
        actual = dict(rows(totals_df, "id", "before"))
    preceding_ids_in_group = {
        n: [m for m in range(n) if (m % 10 == 0) == (n % 10 == 0)] for n in range(1000)
    }
    assert actual == {n: sum(ids) for n, ids in preceding_ids_in_group.items()}
