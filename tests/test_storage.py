"""Tests for table storage and the scratch directory."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mailtally.errors import StorageError
from mailtally.storage.scratch import scratch_root, staged
from mailtally.storage.table import Table
from tests.comparing import rows
from tests.faults import Stopped, stop_after_renames, stop_before_commit

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


@pytest.fixture
def frame(spark):
    schema = pa.schema({"key": pa.int64(), "day": pa.date32(), "text": pa.string()})
    return lambda *records: spark.createDataFrame(
        pa.table(list(zip(*records)), schema=schema)
    )


@pytest.fixture
def opened(spark, target):
    return lambda: Table(spark, target, "key bigint, day date, text string", "day")


def test_missing_table_reads_as_empty(opened):
    assert not opened().exists()
    assert rows(opened().read(), "key", "day", "text") == []


def test_partition_overwrite_preserves_other_partition_files(
    spark, target, opened, frame
):
    opened().replace(
        frame((1, MONDAY, "a"), (2, TUESDAY, "b"), (3, None, "c")), note="kept"
    )
    monday_files = opened().read([MONDAY]).inputFiles()
    opened().replace(frame((4, None, "d")), [None, TUESDAY])

    assert rows(opened().read()) == [(1, MONDAY, "a"), (4, None, "d")]
    assert opened().read([MONDAY]).inputFiles() == monday_files
    assert opened().notes == {"note": "kept"}
    assert len(list(Path(target).glob("_replaced/*/day=*"))) == 2


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_standard_parquet_readers_see_only_current_rows(
    spark, target, frame, partition_by
):
    table = Table(spark, target, "key bigint, day date, text string", partition_by)
    table.replace(frame((1, MONDAY, "old")))
    table.replace(frame((2, MONDAY, "new")))
    table.append(frame((3, MONDAY, "added"), (4, TUESDAY, "added")))
    table.side_table("quarantine", "key bigint").replace(frame((5, MONDAY, "unfit")))
    for actual in (spark.read.parquet(target), pq.read_table(target)):
        assert rows(actual, "key") == [(2,), (3,), (4,)]


@pytest.mark.parametrize("renames", range(6))
def test_interrupted_swap_is_completed_on_open(spark, target, opened, frame, renames):
    opened().replace(frame((1, MONDAY, "old"), (2, TUESDAY, "old")), batch=1)
    with stop_after_renames(renames):
        opened().replace(frame((3, MONDAY, "new")), batch=2)
    assert opened().notes == {"batch": 2}
    assert rows(spark.read.parquet(target), "key", "day") == [(3, MONDAY)]


def test_read_only_open_does_not_recover_interrupted_swap(spark, target, opened, frame):
    opened().replace(frame((1, MONDAY, "old")))
    with stop_after_renames(1):
        opened().replace(frame((2, MONDAY, "new")))
    paths_before = set(Path(target).rglob("*"))
    with pytest.raises(StorageError, match="is being changed"):
        Table(spark, target, "key bigint", read_only=True)
    assert set(Path(target).rglob("*")) == paths_before


def test_rejects_rows_outside_replaced_partitions(opened, frame):
    with pytest.raises(StorageError, match="outside"):
        opened().replace(frame((1, MONDAY, "a")), [TUESDAY])


def test_merge_upserts_rows(opened, frame):
    opened().replace(frame((1, MONDAY, "old"), (2, MONDAY, "old")))
    opened().merge(frame((2, MONDAY, "new"), (3, TUESDAY, "new")), ["key"])
    assert rows(opened().read(), "key", "text") == [(1, "old"), (2, "new"), (3, "new")]


def test_uncommitted_write_is_not_visible(opened, frame):
    opened().replace(frame((1, MONDAY, "a")))
    with stop_before_commit():
        opened().replace(frame((2, MONDAY, "lost")))
    opened().append(frame((3, MONDAY, "c")))
    assert rows(opened().read(), "key") == [(1,), (3,)]


def test_concurrent_writer_fails_on_pending_swap(opened, frame):
    stale_writer = opened()
    with stop_after_renames(0):
        opened().replace(frame((1, MONDAY, "first")))
    with pytest.raises(StorageError, match="another run"):
        stale_writer.replace(frame((1, MONDAY, "second")))
    assert rows(opened().read(), "text") == [("first",)]


def test_read_and_replace_reject_directory_with_unmanaged_files(
    spark, opened, frame, target
):
    spark.range(1).write.parquet(target)
    for operation in (opened().read, lambda: opened().replace(frame((1, MONDAY, "a")))):
        with pytest.raises(StorageError, match="do not belong"):
            operation()
    assert spark.read.parquet(target).count() == 1


def test_staging_directory_is_removed_only_on_success(spark):
    def get_staging_dir(staged_df):
        return Path(urlparse(staged_df.inputFiles()[0]).path).parent

    with staged(spark.range(3)) as staged_df:
        succeeded_dir = get_staging_dir(staged_df)
    with pytest.raises(Stopped), staged(spark.range(3)) as staged_df:
        failed_dir = get_staging_dir(staged_df)
        raise Stopped
    assert failed_dir.exists() and not succeeded_dir.exists()


def test_cluster_requires_configured_scratch_directory():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.conf.get.return_value = "hdfs:///shared/"
    assert scratch_root(cluster_session) == "hdfs:///shared"
    cluster_session.conf.get.return_value = None
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        scratch_root(cluster_session)
