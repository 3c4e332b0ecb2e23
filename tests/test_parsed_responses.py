"""Tests for jobs that read from the parsed response store."""

import re
from dataclasses import replace
from datetime import date
from inspect import signature

import pytest

from mailtally import vocabulary as v
from mailtally.errors import StorageError
from mailtally.plans.definitions import load_definition
from mailtally.plans.landed.stores import landed_profile_fields, landed_responses_parse
from mailtally.plans.registry import JOBS
from mailtally.settings import DEFAULTS
from mailtally.sources import responses
from mailtally.sources.account import Account
from tests.accounts import RUN_DATE, add_file, make_page, make_profile, make_response
from tests.awkward import make_edge_case_tables
from tests.comparing import (
    assert_tables_equal,
    data_files,
    physical_plan,
    rows,
    run_sql,
)

READER_JOBS = [
    name
    for name, job in JOBS.items()
    if ".landed." in job.__module__ and "settings" in signature(job).parameters
]
JOBS_WITHOUT_SETTINGS = ["consent_history", "profile_snapshot_merge"]


@pytest.fixture(scope="module")
def from_store(spark, awkward_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("parsed"))
    landed_responses_parse(spark, awkward_dir, path)
    return replace(DEFAULTS, parsed_responses=path)


@pytest.fixture(scope="module")
def results(spark, awkward_dir, from_store, start_cases):
    def run(job):
        if job in JOBS_WITHOUT_SETTINGS:
            return JOBS[job](
                spark, awkward_dir, parsed_responses=from_store.parsed_responses
            )
        return JOBS[job](spark, awkward_dir, from_store).toArrow()

    return start_cases(test_reading_the_store_changes_no_result, run)


@pytest.mark.parametrize(
    "job", [*READER_JOBS, *JOBS_WITHOUT_SETTINGS, "segment_membership_changes"]
)
def test_reading_the_store_changes_no_result(request, results, awkward_dir, job):
    assert_tables_equal(
        results[request.node.nodeid].result(),
        run_sql(load_definition(job), awkward_dir),
    )


def test_downstream_job_skips_json_parsing_and_prunes_columns(
    spark, awkward_dir, from_store
):
    plan = physical_plan(
        JOBS["landed_audience_counters"](spark, awkward_dir, from_store)
    )
    assert not re.search("parseJson|variant", plan)
    consent_schema = "struct<email:struct<marketing:struct<consent:string,consent_timestamp:string>>>"
    item_schema = f"struct<id:string,attributes:struct<subscriptions:{consent_schema}>>"
    assert (
        f"ReadSchema: struct<segment_id:string,fault:string,items:array<{item_schema}>>"
        in plan
    )
    assert "parseJson" in physical_plan(
        JOBS["landed_audience_counters"](spark, awkward_dir)
    )


def test_reads_only_selected_attributes(spark, awkward_dir, from_store):
    store_path = from_store.parsed_responses
    run_date = make_edge_case_tables()["profile_pages"][0]["run_date"]
    selected_df = landed_profile_fields(
        spark, awkward_dir, store_path, ["location.country"], [run_date]
    )
    item_schema = "struct<id:string,attributes:struct<location:struct<country:string>>>"
    assert f"items:array<{item_schema}>>" in physical_plan(selected_df)
    assert set(rows(selected_df, "run_date")) == {(run_date,)}
    with pytest.raises(ValueError, match="no fields"):
        landed_profile_fields(spark, awkward_dir, store_path, ["location.planet"])


def test_late_page_is_visible_immediately_and_only_its_partition_is_reparsed(
    spark, account, target
):
    run_dates = {"p0": date(2024, 4, 28), "p1": RUN_DATE}
    pages = [
        make_response(make_page(make_profile(profile_id, v.SUBSCRIBED)), day)
        for profile_id, day in run_dates.items()
    ]
    data_dir = account(profile_pages=pages)
    settings = replace(DEFAULTS, parsed_responses=target)

    def read_profiles():
        responses_df = Account(spark, data_dir, settings).responses("profile_pages")
        return responses.consent_items(responses_df).select("profile_id", "body")

    with pytest.raises(StorageError, match="no stored table"):
        read_profiles()
    landed_profile_fields(spark, data_dir, target)
    files_before = data_files(target)
    add_file(
        data_dir,
        "profile_pages",
        [make_response(make_page(make_profile("p2", None))), make_response("<html>")],
    )
    expected = [("p0", None), ("p1", None), ("p2", None), (None, "<html>")]
    assert rows(read_profiles()) == expected and data_files(target) == files_before

    landed_profile_fields(spark, data_dir, target)
    assert {file.parent.name for file in files_before - data_files(target)} == {
        f"run_date={RUN_DATE}"
    }
    assert rows(read_profiles()) == expected and "parseJson" not in physical_plan(
        read_profiles()
    )
