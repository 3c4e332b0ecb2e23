"""Property-based tests comparing optimized operators with plain Python reference implementations."""

from collections import defaultdict
from datetime import timedelta

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from mailtally import vocabulary as v
from mailtally.operators.report_history import (
    find_conflicting_keys,
    compact_batches,
    upsert,
)
from mailtally.operators.resends import find_unopened_deliveries
from mailtally.operators.sessions import merge_sessions, build_partial_sessions
from mailtally.operators.skew import with_previous_non_null
from mailtally.schemas import EVENTS, INPUT_SCHEMAS
from tests.accounts import make_report_row, utc
from tests.comparing import rows

few_examples = settings(max_examples=12, deadline=None, derandomize=True, database=None)

TEN_MINUTES = timedelta(minutes=10)
# Tuples of (profile ID, minutes since the Unix epoch, flag). Each test defines what the flag means.
TOUCHES = st.lists(
    st.tuples(st.sampled_from("ab"), st.integers(-45, 45), st.booleans()),
    min_size=8,
    max_size=30,
)
REPORT_ROWS = st.lists(
    st.tuples(
        st.sampled_from(["01-01-2024", "01-02-2024", None]),
        st.sampled_from([v.ACTIVE_ON_SITE, v.VIEWED_PRODUCT, None]),
        st.sampled_from([1.0, 2.0, None]),
    ),
    min_size=2,
    max_size=6,
)


def make_df(spark, schema, records):
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    )


def make_events_df(spark, touches):
    """Build one event per touch, with its index as ``event_id`` and its flag as ``flagged``."""
    records = (
        {
            "event_id": index,
            "profile_id": profile_id,
            "event_time": utc("1970-01-01") + timedelta(minutes=minute),
            "message": "msg_0",
            "conversion_count": int(flagged),
        }
        for index, (profile_id, minute, flagged) in enumerate(touches)
    )
    return make_df(spark, EVENTS, records).withColumns(
        {
            "flagged": F.col("conversion_count") == 1,
            "metric_name": F.lit(v.ACTIVE_ON_SITE),
        }
    )


@few_examples
@given(history=REPORT_ROWS, batches=st.lists(REPORT_ROWS, min_size=2, max_size=5))
def test_compacted_upsert_matches_sequential_upserts(spark, history, batches):
    expected = set(history)
    for batch in map(set, batches):
        keys = [row[:2] for row in batch if None not in row[:2]]
        if len(keys) == len(set(keys)):
            expected = {row for row in expected if row[:2] not in keys} | batch

    batch_rows = (
        make_report_row(*row, batch_id=n)
        for n, batch in enumerate(batches)
        for row in batch
    )
    staged_df = make_df(spark, INPUT_SCHEMAS["report_batches"], batch_rows)
    accepted_df = staged_df.join(
        find_conflicting_keys(staged_df, "batch_id"), "batch_id", "left_anti"
    )
    history_df = make_df(
        spark,
        INPUT_SCHEMAS["report_history"],
        (make_report_row(*row) for row in history),
    )
    merged = rows(
        upsert(history_df, compact_batches(accepted_df)), "date", "title", "open_rate"
    )
    assert set(merged) == expected and len(merged) == len(expected)


@few_examples
@given(touches=TOUCHES)
def test_previous_non_null_carries_forward_across_slices(spark, touches):
    expected, latest_by_profile = {}, {}
    for index, (profile_id, _, flagged) in sorted(
        enumerate(touches), key=lambda pair: pair[1][1]
    ):
        expected[index] = latest_by_profile.get(profile_id)
        if flagged:
            latest_by_profile[profile_id] = index

    flagged_id = F.when(F.col("flagged"), F.col("event_id"))
    events = make_events_df(spark, touches)
    result = with_previous_non_null(
        events, "profile_id", ["event_id"], flagged_id, "latest", slices=7
    )
    assert dict(rows(result, "event_id", "latest")) == expected


@few_examples
@given(touches=TOUCHES)
def test_unopened_deliveries_match_brute_force_search(spark, touches):
    opens = {(profile_id, minute) for profile_id, minute, is_open in touches if is_open}
    expected = [
        (index,)
        for index, (profile_id, minute, is_open) in enumerate(touches)
        if not is_open
        and not any((profile_id, minute + delay) in opens for delay in range(11))
    ]
    events = make_events_df(spark, touches)
    result = find_unopened_deliveries(
        events.where("not flagged"), events.where("flagged"), TEN_MINUTES
    )
    assert sorted(rows(result, "event_id")) == expected


@few_examples
@given(touches=TOUCHES)
def test_sessionization_is_independent_of_arrival_order(spark, touches):
    sessions = defaultdict(list)
    for profile_id, minute, _ in sorted(touches):
        if not sessions[profile_id] or minute - sessions[profile_id][-1][-1] > 10:
            sessions[profile_id].append([])
        sessions[profile_id][-1].append(minute)
    expected = [
        (p, s[0] * 60, s[-1] * 60, len(s)) for p in sessions for s in sessions[p]
    ]

    events = make_events_df(spark, touches)
    early, late = (
        build_partial_sessions(events.where(c), TEN_MINUTES)
        for c in ("not flagged", "flagged")
    )
    result = merge_sessions(
        merge_sessions(early, TEN_MINUTES).unionByName(late), TEN_MINUTES
    ).select(
        "profile_id",
        F.unix_seconds("session_start"),
        F.unix_seconds("session_end"),
        "event_count",
    )
    assert sorted(rows(result)) == expected
