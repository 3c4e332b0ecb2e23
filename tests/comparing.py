"""Compare results as multisets of plain rows."""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import datetime, timezone
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from mailtally.schemas import INPUT_SCHEMAS


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return tuple(map(_normalize_value, value)) if isinstance(value, list) else value


def _row_sort_key(row: tuple) -> list:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys + [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps converted to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    return sorted(
        (tuple(map(_normalize_value, row.values())) for row in table.to_pylist()),
        key=_row_sort_key,
    )


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b and type(a) is type(b)


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, column order and rows match, ignoring row order."""
    assert actual.schema.names == expected.schema.names
    actual_rows = rows(actual)
    expected_rows = rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def data_files(table_path: str) -> set[Path]:
    """Return the current data files of a table and its side tables."""
    return {
        file
        for file in Path(table_path).rglob("part-*.parquet")
        if "_replaced" not in file.parts
    }


def physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def count_shuffle_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the number of rows written by its shuffles."""
    return _sum_shuffle_metric(df, "shuffleRecordsWritten")


def count_shuffle_bytes(df: DataFrame) -> int:
    """Execute ``df`` and return the number of compressed bytes written by its shuffles."""
    return _sum_shuffle_metric(df, "shuffleBytesWritten")


def _sum_shuffle_metric(df: DataFrame, metric_name: str) -> int:
    def sum_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_metric = node.metrics().get(metric_name)
        children = node.children()
        children_total = sum(
            sum_subtree(children.apply(i)) for i in range(children.size())
        )
        return children_total + (
            node_metric.get().value() if node_metric.isDefined() else 0
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


def count_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the total number of rows read by its scans."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        job()
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    tracker = sc.statusTracker()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, scala_sc.statusTracker().getJobIdsForTag(tag))
    # In a long session, Spark quickly evicts skipped stages from the status store.
    stage_ids = {
        stage_id
        for info in jobs
        for stage_id in info.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        scala_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(statement).to_arrow_table()
