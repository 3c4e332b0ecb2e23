"""Tests for reconciling the report stream's running counters with its persisted state."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from mailtally import vocabulary as v
from mailtally.errors import DataQualityError
from mailtally.jobs.report_table import report_table
from mailtally.plans.streams.refreshes import report_stream_audit
from mailtally.settings import DEFAULTS
from mailtally.streaming.report import audit_counters, running_counters
from tests.accounts import add_file, make_event
from tests.comparing import rows


def test_audit_detects_and_repairs_injected_drift(spark, account, target):
    received_events = [
        make_event(v.RECEIVED, f"p{n}", "2024-01-05", message="msg_0") for n in range(4)
    ]
    open_event = make_event(v.OPENED, "p0", "2024-01-06", message="msg_0")
    data_dir = account(email_events=[*received_events[:3], open_event])
    assert set(rows(report_stream_audit(spark, data_dir, target=target), "drift")) == {
        (0,)
    }

    report = report_table(spark, target)
    counters = running_counters(report, DEFAULTS)
    counters.replace(counters.read().withColumn("delivered_email_count", F.lit(7)))
    add_file(data_dir, "email_events", received_events)
    audit_df = report_stream_audit(spark, data_dir, target=target)
    assert rows(audit_df.filter("drift != 0")) == [("delivered_email_count", 8, 4, 4)]
    assert set(rows(report.read(), "open_rate")) == {(12.5,)}
    with pytest.raises(DataQualityError, match="delivered_email_count"):
        audit_counters(report, replace(DEFAULTS, strict=True))

    report_stream_audit(spark, data_dir, target=target, repair=True)
    assert set(rows(report.read(), "open_rate")) == {(25.0,)}
    assert set(rows(audit_counters(report, DEFAULTS), "drift")) == {(0,)}
