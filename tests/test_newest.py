"""Tests that timeline pages read only the required date partitions of the event log."""

import re
from dataclasses import replace
from datetime import date

import pytest

from mailtally import vocabulary as v
from mailtally.plans.events import timelines
from mailtally.plans.events.loads import event_log_load
from mailtally.settings import DEFAULTS
from mailtally.storage.table import Table
from tests.accounts import make_event, write_account
from tests.comparing import assert_tables_equal, rows


@pytest.fixture(scope="module")
def logged(spark, tmp_path_factory):
    """Load a log with four opens per day in January, three orders and unlisted-metric events."""
    timestamps = (
        f"2024-01-{day:02} {hour:02}:00"
        for day in range(1, 32)
        for hour in (0, 6, 12, 18)
    )
    events = [
        *(make_event(v.OPENED, "p1", event_time) for event_time in timestamps),
        *(
            make_event(v.PLACED_ORDER, "p1", f"2024-01-{day} 20:00")
            for day in (10, 25, 31)
        ),
        *(
            make_event("M99", "p1", event_time)
            for event_time in ("2023-06-01", "2024-02-03", None)
        ),
    ]
    base_dir = tmp_path_factory.mktemp("newest")
    data_dir = write_account(base_dir / "account", email_events=events * 2)
    event_log_load(spark, data_dir, str(base_dir / "log"))
    return data_dir, replace(DEFAULTS, event_log=str(base_dir / "log"))


@pytest.mark.parametrize(
    ("job", "options", "days_read", "most_probed"),
    [
        (timelines.timeline_recent, {"page_size": 6}, 1, 1),
        (timelines.timeline_recent, {"page_size": 7}, 2, 3),
        (timelines.timeline_recent, {"page_size": 2, "metric_id": "M09"}, 7, 7),
        (timelines.timeline_recent, {"page_size": 4, "metric_id": "M09"}, 31, 31),
        (timelines.timeline_fanout, {"page_size": 1}, 1, 1),
        (timelines.timeline_fanout, {"page_size": 3}, 31, 31),
    ],
)
def test_timeline_prunes_partitions_without_changing_results(
    spark, logged, monkeypatch, job, options, days_read, most_probed
):
    probed_partitions = set()
    original_read = Table.read

    def spy_read(table, partitions=None):
        assert partitions is not None or not table.partition_by
        probed_partitions.update(set(partitions or ()) - {date.min})
        return original_read(table, partitions)

    monkeypatch.setattr(Table, "read", spy_read)
    data_dir, settings = logged
    timeline_df = job(spark, data_dir, settings, **options)
    assert_tables_equal(timeline_df, job(spark, data_dir, **options))
    assert (
        len(set(re.findall(r"event_date=[\d-]+", str(timeline_df.inputFiles()))))
        == days_read
    )
    assert len(probed_partitions) == most_probed


def test_historical_timeline_ends_at_shop_local_midnight(spark, logged):
    data_dir, settings = logged
    historical_settings = replace(settings, run_day=date(2024, 1, 10))
    timeline_df = timelines.timeline_on_day(
        spark, data_dir, historical_settings, page_size=2
    )
    assert {str(event_time) for (event_time,) in rows(timeline_df, "event_time")} == {
        "2024-01-10 06:00:00",
        "2024-01-10 12:00:00",
    }
    assert set(re.findall(r"event_date=([\d-]+)", str(timeline_df.inputFiles()))) == {
        "2024-01-10"
    }
