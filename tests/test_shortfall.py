"""Tests for counter shortfalls caused by lost aggregate responses. Malformed bodies are synthetic."""

import random
from datetime import date, timedelta
from itertools import count

import pyarrow as pa
import pytest

from mailtally import vocabulary as v
from mailtally.operators.shortfall import estimate_shortfall
from mailtally.plans.landed import nightly
from tests.accounts import (
    aggregate,
    make_named_item,
    make_page,
    make_response,
    utc,
    write_account,
)
from tests.comparing import rows

RUN_DATES = [date(2024, 4, day) for day in (1, 2, 3, 4, 5, 20)]
FIRST, SECOND, THIRD, FOURTH, FIFTH, LATE = RUN_DATES
SHORTFALL_COLUMNS = (
    "run_date",
    "landed_total",
    "lost_responses",
    "missing_groups",
    "mended_total",
)
CLICK_COUNTER_FILTER = "counter = 'clicked_email_count'"


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    seconds = count()

    def build_response(
        run_date, groups, request="clicked_email_count", metric_id="M05"
    ):
        series = (
            {"dimensions": [m], "measurements": {"unique": [groups[m], 0]}}
            for m in groups
        )
        return make_response(
            aggregate(*series) if groups else '{"data": {"attr',
            run_date,
            fetched_at=utc("2024-04-01") + timedelta(seconds=next(seconds)),
            metric_id=metric_id,
            request=request,
            measurement="unique",
            by_fields=["$message"],
        )

    failed = build_response(FIFTH, {})
    retry = build_response(FIFTH, {"a": 14})
    responses = [
        *(
            build_response(FIRST, groups)
            for groups in ({"a": 10}, {"b": 100, "c": 1000})
        ),
        *(build_response(SECOND, groups) for groups in ({"a": 11, "b": 110}, {})),
        *(build_response(THIRD, groups) for groups in ({}, {"a": 12}, {})),
        build_response(FOURTH, {"a": 13}),
        *(failed, retry | {"fetched_at": failed["fetched_at"]}),
        build_response(LATE, {}),
        build_response(
            FIRST, {"msg_0": 2000, "msg_1": 7}, "delivered_email_count", "M01"
        ),
        build_response(THIRD, {}, "delivered_email_count", "M01"),
        build_response(FIRST, {"of the wrong metric": 5}, metric_id="M01"),
        build_response(SECOND, {}, metric_id="M01"),
    ]
    metrics = [
        make_response(
            make_page(
                make_named_item("M01", v.RECEIVED), make_named_item("M05", v.CLICKED)
            ),
            r,
        )
        for r in RUN_DATES
    ]
    account_dir = tmp_path_factory.mktemp("shortfall")
    return write_account(
        account_dir, aggregate_responses=responses, metric_pages=metrics
    )


@pytest.fixture(scope="module")
def shortfalls(spark, data_dir):
    return spark.createDataFrame(
        nightly.landed_counter_shortfall(spark, data_dir).toArrow()
    )


def test_carries_recent_values_forward_only_for_requests_with_lost_responses(
    shortfalls,
):
    assert sorted(
        rows(shortfalls.filter(CLICK_COUNTER_FILTER), *SHORTFALL_COLUMNS)
    ) == [
        (FIRST, 1110, 0, 0, 1110),
        (SECOND, 121, 1, 1, 1121),
        (THIRD, 12, 2, 2, 1122),
        (FOURTH, 13, 0, 0, 13),
        (FIFTH, 14, 0, 0, 14),
        (LATE, 0, 1, 0, 0),
    ]


def test_groups_excluded_from_counter_are_not_counted_as_missing(shortfalls):
    delivered_df = shortfalls.filter(
        "counter = 'delivered_email_count' and lost_responses > 0"
    )
    assert rows(delivered_df, *SHORTFALL_COLUMNS) == [(THIRD, 0, 1, 1, 2000)]


def test_single_run_is_imputed_from_runs_within_lookback_window(spark, data_dir):
    imputed_df = nightly.landed_event_counters(
        spark, data_dir, run_days=[THIRD], carry_forward_days=1
    )
    assert rows(imputed_df.filter("total != 0")) == [
        (THIRD, "clicked_email_count", 122)
    ]


def test_report_load_carries_missing_groups_forward(spark, data_dir, target):
    report_df = nightly.landed_report_load(
        spark, data_dir, target=target, run_days=[THIRD], carry_forward_days=7
    )
    assert (
        rows(report_df, "date", "click_rate") == [("04-03-2024", 1122 / 2000 * 100)] * 2
    )


def test_shortfall_estimate_matches_brute_force_lookback(spark):
    rng = random.Random(3)
    days = [FIRST + timedelta(day) for day in range(40)]
    run_dates = rng.sample(days, 30)
    messages = [f"msg_{i}" for i in range(25)]
    observed = {
        (r, m): rng.randrange(99)
        for r in run_dates
        for m in messages
        if rng.random() < 0.4
    }
    incomplete_runs = rng.sample(run_dates, 15)
    expected = []
    for run_date in incomplete_runs:
        lookback_dates = [run_date - timedelta(age) for age in (1, 2, 3)]
        missing = [
            message for message in messages if (run_date, message) not in observed
        ]
        history = [
            [observed[day, m] for day in lookback_dates if (day, m) in observed]
            for m in missing
        ]
        latest_values = [values[0] for values in history if values]
        expected.append((run_date, len(latest_values), sum(latest_values)))

    def make_df(records):
        request_key = {"metric_id": "M05", "request": "clicked_email_count"}
        return spark.createDataFrame(
            pa.Table.from_pylist([request_key | record for record in records])
        )

    groups_df = make_df(
        {"run_date": r, "dimensions": [m], "value": n / 1}
        for (r, m), n in observed.items()
    )
    lost_responses_df = make_df({"run_date": run_date} for run_date in incomplete_runs)
    actual = rows(
        estimate_shortfall(groups_df, lost_responses_df, 3),
        "run_date",
        "missing_groups",
        "shortfall",
    )
    assert sorted(actual) == sorted(expected)
    with pytest.raises(ValueError, match="at least one day old"):
        estimate_shortfall(groups_df, lost_responses_df, 0)
