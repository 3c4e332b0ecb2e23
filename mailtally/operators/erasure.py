"""Erase profiles from events, memberships and landed API pages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtally.functions.documents import remove_array_entries
from mailtally.functions.numbers import total
from mailtally.operators.events import has_person
from mailtally.operators.shaping import union_by_name
from mailtally.operators.skew import is_broadcastable, salted_join

RECORD_COUNT_COLUMNS = ("event_rows", "member_rows", "page_items")


def vanished(
    profiles: DataFrame,
    events: DataFrame,
    members: DataFrame,
    recorded_before: datetime,
) -> DataFrame:
    """Return profile ids that appear in memberships or events but not in ``profiles``.

    Events recorded at or after ``recorded_before`` are ignored, since they may belong to profiles
    created after the profile snapshot was taken.
    """
    older_events = events.filter(F.col("recorded_at") < recorded_before)
    referenced_ids = older_events.select("profile_id").union(
        members.select("profile_id")
    )
    return (
        referenced_ids.filter(has_person())
        .distinct()
        .join(profiles, "profile_id", "left_anti")
    )


def _row_count(df: DataFrame) -> Column:
    return F.sum("row_count") if "row_count" in df.columns else F.count("*")


def count_profile_records(
    people: DataFrame, events: DataFrame, members: DataFrame, items: DataFrame
) -> DataFrame:
    """Count the rows and page items that reference each id in ``people``, including duplicates.

    Inputs with a ``row_count`` column are treated as pre-aggregated, and that column is summed.
    """
    table_counts = (
        df.groupBy("profile_id").agg(_row_count(df).alias(name))
        for name, df in zip(RECORD_COUNT_COLUMNS, (events, members, items))
    )
    matched_counts = (
        counts.join(people, "profile_id", "left_semi") for counts in table_counts
    )
    sums = (total(name).alias(name) for name in RECORD_COUNT_COLUMNS)
    return union_by_name([people, *matched_counts]).groupBy("profile_id").agg(*sums)


def affected_items(items: DataFrame, people: DataFrame) -> DataFrame:
    """Return the page items for ``people``, plus invalid pages, which may contain any profile."""
    flagged = items.join(people.withColumn("erased", F.lit(True)), "profile_id", "left")
    return flagged.filter("erased or item_no = 0").select(items.columns)


def _flag_erased_profiles(df: DataFrame, people: DataFrame) -> DataFrame:
    erasure_flags = people.withColumn("erased", F.lit(True))
    # A broadcast join does not shuffle the rows, so hot key detection can be skipped.
    skew_sample = df.limit(0) if is_broadcastable(erasure_flags) else df
    return salted_join(df, erasure_flags, ["profile_id"], "left", skew_sample)


def anonymised(events: DataFrame, people: DataFrame) -> DataFrame:
    """Null out ``profile_id`` for ``people``, keeping their events for counts and revenue."""
    masked_id = F.when(F.isnull("erased"), F.col("profile_id"))
    return (
        _flag_erased_profiles(events, people)
        .withColumn("profile_id", masked_id)
        .select(events.columns)
    )


def without_people(members: DataFrame, people: DataFrame) -> DataFrame:
    return (
        _flag_erased_profiles(members, people)
        .filter(F.isnull("erased"))
        .select(members.columns)
    )


def without_items(pages: DataFrame, item_positions: DataFrame) -> DataFrame:
    """Remove the ``item_nos`` in ``item_positions`` from page bodies, matched on ``response_id``."""
    body = F.nvl2(
        "item_nos",
        remove_array_entries(F.col("body"), "data", F.col("item_nos")),
        "body",
    )
    return (
        pages.join(item_positions, "response_id", "left")
        .withColumn("body", body)
        .select(pages.columns)
    )
