"""Exact copies: texts that are identical once each run of white space is one space.

Rows are grouped by a 128-bit hash of that content. The contents of rows that share a hash are then
compared byte for byte, so even a forged collision cannot make a document vanish. Every grouping
step aggregates before it shuffles, so a text with millions of copies travels once per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtally.llm.frames import (
    AliasedFrame,
    lookup_join,
    mark_kept,
    find_duplicate_keys,
)
from mailtally.llm.text import content_hash, collapse_whitespace
from mailtally.storage.scratch import ScratchSpace, checkpointed

_GROUP_COLUMNS = ("group", "keep_id", "group_size")


def _find_duplicate_groups(
    rows: DataFrame, census: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """One row per distinct content among the rows that share their hash with another."""
    shared = scratch.write(find_duplicate_keys(census, "hash"))
    groups = (
        lookup_join(
            rows.select("hash", "content", "id"), shared, ["hash"], census=census
        )
        .groupBy("hash", "content")
        .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return scratch.write(groups.withColumn("group", F.monotonically_increasing_id()))


def _with_groups(rows: DataFrame) -> DataFrame:
    """Add the columns of ``_GROUP``, which stay null where a row's hash is its own."""
    with ScratchSpace() as scratch:
        census = scratch.write(rows.select("hash"))
        groups = _find_duplicate_groups(rows, census, scratch)
        collided = find_duplicate_keys(groups, "hash").withColumn(
            "collided", F.lit(True)
        )
        keys = ["hash"]
        if not collided.isEmpty():
            # Where one hash stands for several contents, the content itself extends the key.
            collided = checkpointed(collided)
            tail = (
                F.when(F.col("collided"), F.col("content")).otherwise("").cast("binary")
            )
            rows, groups = (
                lookup_join(side, collided, keys, "left", census).withColumn(
                    "hash", F.concat("hash", tail)
                )
                for side in (rows, groups)
            )
            census = rows
        return lookup_join(
            rows,
            checkpointed(groups.select(*keys, *_GROUP_COLUMNS)),
            keys,
            "left",
            census,
        )


def _mark_duplicates(
    docs: AliasedFrame,
    id_column: str,
    text_column: str,
    hasher: Callable[[Column], Column],
) -> DataFrame:
    content = collapse_whitespace(docs[text_column])
    # A key that cannot be null keeps joins from adding a filter that would hash each text again.
    hashed = F.coalesce(hasher(content), F.lit(b""))
    rows = docs.rows.withColumns(
        {"id": docs[id_column], "content": content, "hash": hashed}
    )
    grouped = _with_groups(rows).drop("content").fillna({"group_size": 1})
    grouped = grouped.withColumn("keep_id", F.coalesce("keep_id", "id"))
    return mark_kept(grouped, "group", "keep_id", rows.select("id"))


def mark_exact_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    hasher: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """Every row of ``docs`` with ``keep_id``, ``group_size`` and ``kept``.

    Of equal texts the row with the smallest id is kept. Null ids come last, and of rows that tie,
    such as repeated ones, exactly one is kept. A null text equals the empty one, and long texts
    are compared whole. No rows give no rows. Other columns are carried along, unless a result has
    their name. ``hasher`` turns contents into binary hashes; the result does not depend on it.
    """
    carried = AliasedFrame(docs)
    marked = _mark_duplicates(carried, id_column, text_column, hasher)
    return carried.restore(marked, ["keep_id", "group_size", "kept"])


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The rows that ``mark_exact_copies`` keeps, unchanged."""
    carried = AliasedFrame(docs)
    return carried.restore(
        _mark_duplicates(carried, id_column, text_column, content_hash).filter("kept"),
        [],
    )
