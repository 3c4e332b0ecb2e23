"""Shared DataFrame helpers for column aliasing, lookup joins and duplicate tie-breaking."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailtally.operators.skew import salted_join
from mailtally.storage.scratch import checkpointed

BROADCAST_BYTES = 16 << 20
_FIELD_BYTES = 16
# Duplicates are numbered in chunks of at most 2**20 rows.
_RUN_BITS = 20


class AliasedFrame:
    """A DataFrame with columns aliased by position to avoid collisions with internal columns."""

    def __init__(self, df: DataFrame) -> None:
        self._names = {f"carried_{i}": name for i, name in enumerate(df.columns)}
        self.rows = df.toDF(*self._names)

    def __getitem__(self, name: str) -> Column:
        matches = [alias for alias, original in self._names.items() if original == name]
        if len(matches) != 1:
            raise ValueError(
                f"expected one column {name!r} among {list(self._names.values())}"
            )
        return F.col(matches[0])

    def restore(self, df: DataFrame, added_columns: Sequence[str]) -> DataFrame:
        """Restore the original columns and append ``added_columns``, which win name conflicts."""
        replaced = {name.lower() for name in added_columns}
        present = set(df.columns)
        original_columns = [
            F.col(alias).alias(name)
            for alias, name in self._names.items()
            if alias in present and name.lower() not in replaced
        ]
        return df.select(*original_columns, *added_columns)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    census: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a materialized lookup table with a flat schema.

    The table is broadcast if its estimated size is at most ``BROADCAST_BYTES``. Otherwise both
    sides are shuffled, salting the hot keys found in ``census`` (``df`` by default).
    """
    row_bytes = F.lit(_FIELD_BYTES * len(lookup_df.columns)).cast("long")
    for name, dtype in lookup_df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
    if (lookup_df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how, census)


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur in more than one row."""
    return df.groupBy(key).count().filter(F.col("count") > 1).select(key)


def exclusive_running_sum(
    value: Column | str, keys: Sequence[str], order_by: str
) -> Column:
    """Sum ``value`` over the preceding rows in a window partitioned by ``keys``."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def number_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Add ``copy``, a zero-based row number within each non-null ``key``.

    Rows are numbered in bounded chunks, so no single task processes all rows of a hot key.
    """
    indexed_df = checkpointed(df.withColumn("ticket", F.monotonically_increasing_id()))
    indexed_df = indexed_df.withColumn("run", F.shiftright("ticket", _RUN_BITS))
    chunks = indexed_df.groupBy(key, "run").count()
    chunks = chunks.select(
        key, "run", exclusive_running_sum("count", [key], "run").alias("copy")
    )
    offset = exclusive_running_sum(F.lit(1), [key, "run"], "ticket")
    numbered_df = indexed_df.join(chunks, [key, "run"]).withColumn(
        "copy", F.col("copy") + offset
    )
    return numbered_df.drop("ticket", "run")


def mark_kept(
    df: DataFrame, group: str, min_id_column: str, ids: DataFrame
) -> DataFrame:
    """Add a ``kept`` flag, true for one row per ``group`` and for all rows with a null group.

    The kept row is the one whose ``id`` equals ``min_id_column``. Tie-breaking needs an extra pass,
    which runs only if ``ids``, a projection of the ``id`` column, contains duplicates.
    """
    has_min_id = F.col("id").eqNullSafe(F.col(min_id_column))
    marked_df = df.withColumn("kept", has_min_id)
    if find_duplicate_keys(ids, "id").isEmpty():
        return marked_df
    is_candidate = has_min_id & F.col(group).isNotNull()
    candidates_df = number_duplicates(df.filter(is_candidate), group)
    resolved_df = candidates_df.withColumn("kept", F.col("copy") == 0).drop("copy")
    return marked_df.filter(~is_candidate).unionByName(resolved_df)
