"""Tests for the co-bucketed profile and segment membership tables."""

import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from mailtally import vocabulary as v
from mailtally.jobs.audience_tables import AudienceTables
from mailtally.plans.audience.subscribers import audience_tables_load
from mailtally.plans.definitions import load_definition
from mailtally.plans.registry import JOBS
from mailtally.session import configured
from mailtally.settings import DEFAULTS
from mailtally.sources.account import Account
from tests.comparing import (
    assert_tables_equal,
    data_files,
    physical_plan,
    rows,
    run_sql,
)
from tests.faults import Stopped, stops_after_commits


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def from_buckets(spark, awkward_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("audience") / "it's stored")
    audience_tables_load(spark, awkward_dir, path, buckets=4)
    return replace(DEFAULTS, audience_tables=path)


@pytest.mark.parametrize(
    "job", ["audience_counters", "subscriber_roster", "segment_subscriber_counts"]
)
def test_bucketed_member_profile_join_avoids_shuffle(
    spark, awkward_dir, from_buckets, job
):
    shuffle_pattern = r"hashpartitioning\([^)]*profile_id"
    result = JOBS[job](spark, awkward_dir, from_buckets)
    plan = physical_plan(result)
    assert plan.count("Bucketed: true") == 2 and not re.search(shuffle_pattern, plan)
    assert re.search(shuffle_pattern, physical_plan(JOBS[job](spark, awkward_dir)))
    assert_tables_equal(result, run_sql(load_definition(job), awkward_dir))


def test_incremental_load_upserts_profiles_without_shuffling_existing_rows(
    spark, account, target
):
    def write_audience(consents, memberships):
        return account(
            profile_snapshot=[
                {"profile_id": p, "consent": c} for p, c in consents.items()
            ],
            segment_members=[
                {"profile_id": p, "segment_id": s} for p, s in memberships
            ],
        )

    profile_ids = [f"p{n}" for n in range(40)]
    full_dir = write_audience(
        dict.fromkeys(profile_ids, v.SUBSCRIBED), [(p, "A") for p in profile_ids * 2]
    )
    changes_dir = write_audience(
        {"p0": v.UNSUBSCRIBED, "p1": None}, [("p0", "B"), ("p2", "B"), ("p99", "B")]
    )
    audience_tables_load(spark, full_dir, target, buckets=4)
    with stops_after_commits() as fault_paths, pytest.raises(Stopped):
        fault_paths.add(target)
        audience_tables_load(spark, changes_dir, target, changes_only=True)
    counts = audience_tables_load(spark, changes_dir, target, changes_only=True)
    assert rows(counts) == [("A", 37, 37, 37, 0), ("B", 3, 2, 1, 1)]
    assert pq.read_table(f"{target}/profile_snapshot").num_rows == 40
    assert len(data_files(target)) <= 2 * 2 * 4

    updates_df = Account(spark, changes_dir).profiles
    merged_df = AudienceTables(spark, target).profiles.with_keys_replaced(
        updates_df, updates_df
    )
    plan = physical_plan(merged_df)
    assert "Bucketed: true" in plan and "ENSURE_REQUIREMENTS" not in plan
