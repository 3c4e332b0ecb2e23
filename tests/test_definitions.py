"""Verify that each job with a SQL definition matches the result of that SQL."""

import re
from datetime import date
from inspect import signature
from operator import attrgetter

import pytest

from mailtally.plans.definitions import load_definition, has_definition
from mailtally.plans.registry import JOBS
from mailtally.settings import DEFAULTS, Period, Settings
from tests.comparing import assert_tables_equal, physical_plan, run_sql

JOBS_WITH_SQL_DEFINITION = [name for name in JOBS if has_definition(name)]
ALTERNATE_SETTINGS = Settings(
    period=Period(date(2024, 1, 1), date(2024, 3, 20)),
    run_day=date(2024, 3, 19),
    zone="America/Los_Angeles",
    focus_message="msg_2",
)


@pytest.fixture(scope="module")
def folders(small_dir, awkward_dir, empty_dir):
    return {"usual": small_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(spark, folders, start_cases):
    def run(job, tables):
        result_df = JOBS[job](spark, folders[tables])
        assert not re.search(
            "Cartesian|NestedLoop|EvalPython", physical_plan(result_df)
        )
        return result_df.toArrow()

    return start_cases(test_job_matches_its_statement, run)


@pytest.mark.parametrize("tables", ["usual", "awkward", "empty"])
@pytest.mark.parametrize("job", JOBS_WITH_SQL_DEFINITION)
def test_job_matches_its_statement(request, results, folders, job, tables):
    expected = run_sql(load_definition(job), folders[tables])
    assert expected.num_rows or tables == "empty"
    assert_tables_equal(results[request.node.nodeid].result(), expected)


@pytest.fixture(scope="module")
def results_elsewhere(spark, small_dir, start_cases):
    def run(job):
        return JOBS[job](spark, small_dir, ALTERNATE_SETTINGS).toArrow()

    return start_cases(test_job_follows_other_settings, run)


@pytest.mark.parametrize(
    "job",
    [
        j
        for j in JOBS_WITH_SQL_DEFINITION
        if "settings" in signature(JOBS[j]).parameters
    ],
)
def test_job_follows_other_settings(request, results_elsewhere, small_dir, job):
    get_sql_literals = attrgetter(
        "period.start", "period.end", "run_day", "zone", "focus_message"
    )
    query = load_definition(job)
    for default, alternate in zip(
        get_sql_literals(DEFAULTS), get_sql_literals(ALTERNATE_SETTINGS)
    ):
        query = query.replace(str(default), str(alternate))
    assert_tables_equal(
        results_elsewhere[request.node.nodeid].result(), run_sql(query, small_dir)
    )


def test_only_estimate_model_and_maintenance_jobs_lack_sql_definitions():
    jobs_without_sql = {
        name: job.__module__ for name, job in JOBS.items() if not has_definition(name)
    }
    tested_separately = ("estimates", "predictions")
    remaining_jobs = {
        name
        for name, module in jobs_without_sql.items()
        if not module.endswith(tested_separately)
    }
    maintenance_jobs = {
        "raw_response_files_load",
        "report_schema_reconcile",
        "report_view",
    }
    assert remaining_jobs == {"flow_removal_attribution", *maintenance_jobs}
