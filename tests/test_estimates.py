"""Tests that approximate aggregates stay within their error bounds of the exact results."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from mailtally import vocabulary as v
from mailtally.plans.definitions import load_definition
from mailtally.plans.events import estimates
from mailtally.plans.registry import JOBS
from mailtally.settings import DEFAULTS, Period
from tests.accounts import add_file, make_event, utc
from tests.comparing import rows, run_sql


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(query: str, data_dir: str) -> list[tuple]:
    ctes = f"touches AS ({load_definition('period_events')}), days AS ({load_definition('period_days')})"
    return rows(run_sql(f"WITH {ctes} {query}", data_dir))


def assert_counts_close(estimated: list[tuple], exact: list[tuple]) -> None:
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    pairs = [
        (approx_row[-1], exact_row[-1])
        for approx_row, exact_row in zip(estimated, exact)
    ]
    assert all(
        abs(approx - n) <= (max(4, 0.15 * n) if approx and n else 0)
        for approx, n in pairs
    )
    assert sum(
        abs(approx - n) <= max(2, 0.05 * n) for approx, n in pairs
    ) >= 0.99 * len(pairs)


def assert_quantiles_close(
    estimated: list[tuple], groups: dict, levels: list[float]
) -> None:
    assert {row[0]: row[1] for row in estimated} == {
        key: len(groups[key]) for key in groups
    }
    for key, size, *quantiles in estimated:
        assert quantiles == sorted(quantiles)
        for level, quantile in zip(levels, quantiles, strict=True):
            assert quantile in groups[key]
            assert (
                sum(value < quantile for value in groups[key]) <= (level + 0.01) * size
            )
            assert (
                sum(value <= quantile for value in groups[key]) >= (level - 0.01) * size
            )


def test_monthly_uniques(spark, data_dir):
    exact_sql = """
        SELECT metric_id, message, month, count(DISTINCT profile_id)
        FROM touches WHERE profile_id IS NOT NULL GROUP BY ALL
    """
    estimated = rows(estimates.approx_monthly_uniques(spark, data_dir))
    assert_counts_close(estimated, run_exact_query(exact_sql, data_dir))


def test_rolling_reach(spark, data_dir):
    exact_sql = """
        , active AS (
            SELECT DISTINCT metric_id AS id, event_time::DATE AS seen, profile_id
            FROM touches WHERE profile_id IS NOT NULL
        ),
        spine AS (
            SELECT id, unnest((SELECT list(day) FROM days)) AS day
            FROM (SELECT DISTINCT id FROM active)
        )
        SELECT spine.id, day, count(DISTINCT profile_id)
        FROM spine LEFT JOIN active ON active.id = spine.id AND seen BETWEEN day - 29 AND day
        GROUP BY ALL
    """
    estimated = rows(estimates.approx_rolling_reach(spark, data_dir))
    assert_counts_close(estimated, run_exact_query(exact_sql, data_dir))


def test_stored_sketches_estimate_other_periods_without_events(
    spark, small_dir, empty_dir, target
):
    def estimate_reach(data_dir, start_month, end_month):
        period = Period(date(2024, start_month, 1), date(2024, end_month, 1))
        settings = replace(DEFAULTS, period=period)
        return rows(estimates.approx_period_reach(spark, data_dir, settings, target))

    estimate_reach(small_dir, 1, 3)
    estimate_reach(small_dir, 3, 4)
    exact_sql = """
        SELECT metric_id, count(DISTINCT profile_id) FROM touches
        WHERE month IN ('2024-02-01', '2024-03-01') AND profile_id IS NOT NULL GROUP BY ALL
    """
    assert_counts_close(
        estimate_reach(empty_dir, 2, 4), run_exact_query(exact_sql, small_dir)
    )


def test_late_events_update_existing_daily_sketches(spark, account, target):
    def make_open(profile_id, day, recorded):
        return make_event(
            v.OPENED, profile_id, f"2024-{day}", recorded_at=utc(f"2024-{recorded}")
        )

    on_time_events = [
        make_open("p1", "01-05", "01-05"),
        make_open("p2", "01-20", "01-20"),
    ]
    data_dir = account(email_events=on_time_events)
    assert rows(estimates.approx_period_reach(spark, data_dir, target=target)) == [
        ("M04", 2)
    ]
    late_events = [
        make_open("recorded late", "01-05", "03-01"),
        make_open("in a file that landed late", "01-05", "01-05"),
        make_open("on a day that was empty", "02-10", "02-10"),
        make_open("p1", "02-10", "02-10"),
    ]
    add_file(data_dir, "email_events", late_events)
    assert rows(estimates.approx_period_reach(spark, data_dir, target=target)) == [
        ("M04", 5)
    ]
    incremental_rows = rows(
        estimates.approx_rolling_reach(spark, data_dir, target=target)
    )
    assert incremental_rows == rows(estimates.approx_rolling_reach(spark, data_dir))


def test_order_value_quantiles(spark, data_dir):
    values_sql = """
        SELECT flow, list(value) FROM touches
        WHERE name = 'Placed Order' AND value IS NOT NULL GROUP BY ALL
    """
    estimated = rows(estimates.approx_order_value_quantiles(spark, data_dir))
    assert_quantiles_close(
        estimated, dict(run_exact_query(values_sql, data_dir)), [0.5, 0.9, 0.99]
    )


def test_large_order_value_preserves_decimal_precision(spark, account):
    max_value = "9999999999999999.99"
    data_dir = account(
        email_events=[make_event(v.PLACED_ORDER, "p1", "2024-01-01", max_value)]
    )
    estimated = estimates.approx_order_value_quantiles(spark, data_dir)
    assert rows(estimated, "p99") == [(Decimal(max_value),)]


def test_open_delay_quantiles(spark, data_dir):
    delays_sql = """
        , delivered AS (
            SELECT profile_id, message, min(event_time) AS since
            FROM touches WHERE name = 'Received Email' AND message <> '' GROUP BY ALL
        ),
        delays AS (
            SELECT message, (epoch_us(min(event_time)) - epoch_us(since)) // 1000000 AS delay
            FROM delivered JOIN touches USING (profile_id, message)
            WHERE name = 'Opened Email' AND event_time >= since
            GROUP BY profile_id, message, since
        )
        SELECT message, list(delay) FROM delays GROUP BY ALL
    """
    estimated = rows(estimates.approx_open_delay_quantiles(spark, data_dir))
    assert_quantiles_close(
        estimated, dict(run_exact_query(delays_sql, data_dir)), [0.5, 0.9]
    )


def assert_heavy_hitters_found(spark, data_dir):
    counts_sql = """
        SELECT profile_id, count(DISTINCT event_id)
        FROM email_events WHERE profile_id IS NOT NULL GROUP BY ALL
    """
    exact = dict(run_exact_query(counts_sql, data_dir))
    threshold = sum(exact.values()) / 1000
    estimated = rows(estimates.approx_heavy_profiles(spark, data_dir))
    assert len(dict(estimated)) == len(estimated) > 0
    assert {profile for profile, n in exact.items() if n >= threshold} <= dict(
        estimated
    ).keys()
    assert all(
        exact[p] >= threshold / 2 >= abs(estimate - exact[p])
        for p, estimate in estimated
    )


def test_heavy_profiles(spark, data_dir):
    assert_heavy_hitters_found(spark, data_dir)


def test_heavy_profiles_at_threshold_with_more_profiles_than_buckets(spark, account):
    profile_ids = (
        [f"p{n}" for n in range(99_751)]
        + ["scanner"] * 100
        + ["shared"] * 100
        + ["keen"] * 49
    )
    events = [
        make_event(v.OPENED, profile_ids[n * 7919 % len(profile_ids)], None)
        for n in range(len(profile_ids))
    ]
    assert_heavy_hitters_found(spark, account(email_events=events + events[:1] * 500))


@pytest.mark.parametrize("job", [name for name in JOBS if name.startswith("approx")])
def test_empty_input_returns_no_estimates(spark, empty_dir, job):
    assert rows(JOBS[job](spark, empty_dir)) == []
