"""Reshape aggregates: fill time series gaps and combine several results into one row per key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtally.functions.dates import bucket_range
from mailtally.settings import Period


def calendar_buckets(period: Period, grain: str = "day") -> Column:
    """Return an array of the start dates of the period's days, weeks or months."""
    return bucket_range(F.lit(period.start), F.lit(period.last_day), grain)


def to_series(
    df: DataFrame, keys: Sequence[str], bucket_col: str, buckets: Column
) -> DataFrame:
    """Return one row per key with a zero-filled ``series`` array of one struct per bucket.

    ``df`` must have at most one row per key and bucket, so the number of time buckets bounds the
    series length. If ``keys`` is empty, the result always has exactly one row.
    """
    measures = [f for f in df.schema if f.name not in (*keys, bucket_col)]
    entry = F.struct(bucket_col, F.struct(*(f.name for f in measures)))
    bucket_maps = df.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(entry)).alias("known")
    )
    zeros = ", ".join(
        f"cast(0 as {f.dataType.simpleString()}) as {f.name}" for f in measures
    )

    def build_point(start: Column) -> Column:
        values = F.coalesce(
            F.try_element_at("known", start), F.expr(f"struct({zeros})")
        )
        return values.withField(bucket_col, start)

    return bucket_maps.select(*keys, F.transform(buckets, build_point).alias("series"))


def fill_gaps(
    df: DataFrame, keys: Sequence[str], bucket_col: str, buckets: Column
) -> DataFrame:
    """Return one row per key and bucket, filling missing buckets with zeros."""
    series = to_series(df, keys, bucket_col, buckets)
    return series.select(*keys, F.inline_outer("series")).selectExpr(*df.columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_on_keys(dfs: Iterable[DataFrame], keys: Sequence[str] = ()) -> DataFrame:
    """Combine the columns of DataFrames that each have one row per key."""
    unioned = union_by_name(dfs)
    agg_exprs = (
        F.expr(f"max({name}) as {name}") for name in unioned.columns if name not in keys
    )
    return unioned.groupBy(*keys).agg(*agg_exprs)
