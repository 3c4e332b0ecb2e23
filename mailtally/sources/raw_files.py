"""Read raw response files, each containing one unmodified API response body.

Files for a landed table are stored under ``RAW/<table>/<drop>/``, at any depth. A *drop* is any
directory a fetcher writes to, such as one per run or per hour. Files must appear atomically, so a
fetcher writes each under a name starting with ``_`` or ``.`` and then renames it. Fetch metadata
comes from one of two sources:

- Fetch logs: ``*.log`` files in the drop, with one JSON line per response. Each line has the
  table's columns except ``body``, plus ``file``, the body's path relative to the log's directory.
- File paths, such as ``run_date=2024-04-29/segment_id=S1/17.json``. Values are percent-encoded, the
  file stem is the ``response_id``, and ``fetched_at`` defaults to the file's modification time.

On mounted file systems, tasks list and read the files directly. Others use Spark's file source.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtally.schemas import (
    FETCH_METADATA,
    TIMESTAMP,
    LANDED_TABLES,
    STRING,
    extend_struct,
)
from mailtally.storage import mounted
from mailtally.storage.files import DirectorySummary, Location, input_files
from mailtally.storage.scratch import ScratchSpace

_LOG_SUFFIX = ".log"
# Maximum number of logs to read by explicit path; above this, the drops are listed again.
_MAX_EXPLICIT_LOG_PATHS = 1_000
# Spark interprets these characters in a path as glob syntax.
_GLOB_METACHARACTERS = re.compile(r"[][{}*?\\]")
# Matches the hidden paths that Spark excludes from file listings.
_HIDDEN_PATH_PATTERN = r"/\.|(/_[^/=]*|\._COPYING_)(/|$)"


def _url_decode(text: Column) -> Column:
    return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _relative_path(root: Location, uri: Column | str) -> Column:
    absolute_path = _url_decode(F.regexp_replace(uri, "^[^/]*(//[^/]*)?", ""))
    return F.substr(absolute_path, F.lit(len(root.absolute_path()) + 2)).alias("path")


def _escape_drop_paths(root: Location, drops: Sequence[str]) -> list[str]:
    return [
        _GLOB_METACHARACTERS.sub(r"\\\g<0>", f"{root.path}/{drop}") for drop in drops
    ]


def list_drops(
    spark: SparkSession, raw_dir: str, drop_names: Sequence[str] | None = None
) -> dict[str, DirectorySummary]:
    """Return drop summaries keyed by path relative to ``raw_dir``.

    If ``drop_names`` is set, only drops with those names are included, across all tables.
    Otherwise, a table directory with no subdirectories is itself treated as a drop.
    """
    root, paths = Location(spark, raw_dir), []
    for table_name in set(LANDED_TABLES) & set(root.names()):
        table_dir = root / table_name
        if drop_names is not None:
            paths += [
                f"{table_name}/{name}"
                for name in set(drop_names) & set(table_dir.names())
            ]
        elif table_dir.has_folders():
            paths += [f"{table_name}/{name}" for name in table_dir.names()]
        else:
            paths.append(table_name)
    if root.is_mounted():
        return mounted.summarize_directories(spark, root.absolute_path(), paths)
    return {path: (root / path).contents() for path in paths}


class _MountedFiles:
    """Reader for mounted file systems. Tasks list the files and open only those requested."""

    def __init__(
        self,
        spark: SparkSession,
        root: Location,
        drops: Sequence[str],
        scratch: ScratchSpace,
    ) -> None:
        self._root = root.absolute_path()
        is_visible_file = ~F.col("is_folder") & ~F.col("path").rlike(
            _HIDDEN_PATH_PATTERN
        )
        self.listed = scratch.write(
            mounted.entries(spark, self._root, drops).filter(is_visible_file)
        )

    def times(self) -> DataFrame:
        modified_at = F.timestamp_millis("modified").alias("modified")
        return self.listed.filter(F.col("size") > 0).select("path", modified_at)

    def with_content(self, files_df: DataFrame) -> DataFrame:
        repartitioned_df = files_df.repartition(
            mounted.estimate_read_tasks(self.listed), "path"
        )
        return mounted.with_content(repartitioned_df, self._root)


class _SparkSourceFiles:
    """Reader backed by Spark's file source, whose scan skips zero-byte files."""

    def __init__(
        self, spark: SparkSession, root: Location, drops: Sequence[str]
    ) -> None:
        binary_df = spark.read.load(
            _escape_drop_paths(root, drops), "binaryFile", recursiveFileLookup=True
        )
        self.listed = input_files(binary_df).select(_relative_path(root, "uri"))
        self._bodies = binary_df.filter(
            ~F.col("_metadata.file_name").endswith(_LOG_SUFFIX)
        ).select(
            _relative_path(root, "_metadata.file_path"),
            F.col("_metadata.file_modification_time").alias("modified"),
            "content",
        )

    def times(self) -> DataFrame:
        return self._bodies.drop("content")

    def with_content(self, files_df: DataFrame) -> DataFrame:
        empty_files_df = files_df.join(self._bodies, "path", "left_anti").withColumn(
            "content", F.lit(b"")
        )
        return (
            self._bodies.drop("modified")
            .join(files_df, "path")
            .unionByName(empty_files_df)
        )


class RawFiles:
    """Files in the given drops, listed once and keyed by ``path`` relative to ``raw_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        drops: Sequence[str],
        scratch: ScratchSpace,
    ) -> None:
        self._spark = spark
        self._root = Location(spark, raw_dir)
        self._drops = drops
        if self._root.is_mounted():
            self._files = _MountedFiles(spark, self._root, drops, scratch)
        else:
            self._files = _SparkSourceFiles(spark, self._root, drops)

    def _present(self) -> DataFrame:
        response_files_df = self._files.listed.filter(
            ~F.col("path").endswith(_LOG_SUFFIX)
        )
        return response_files_df.select("path", F.lit(True).alias("present"))

    def _log_places(self) -> list[str]:
        """Return explicit log paths to avoid relisting responses, falling back to drop paths."""
        logs_df = (
            self._files.listed.select("path")
            .filter(F.col("path").endswith(_LOG_SUFFIX))
            .orderBy("path")
        )
        log_paths = [
            f"{self._root.path}/{path}"
            for (path,) in logs_df.take(_MAX_EXPLICIT_LOG_PATHS + 1)
        ]
        if 0 < len(log_paths) <= _MAX_EXPLICIT_LOG_PATHS and not any(
            map(_GLOB_METACHARACTERS.search, log_paths)
        ):
            return log_paths
        return _escape_drop_paths(self._root, self._drops)

    def with_content(self, files_df: DataFrame) -> DataFrame:
        """Add a ``content`` column with the bytes of the existing file at each row's ``path``."""
        return self._files.with_content(files_df)

    def described_by_log(self) -> DataFrame:
        """Return each ``path`` that is logged or ``present``, with ``FETCH_METADATA`` columns."""
        log_entries_df = self._spark.read.json(
            self._log_places(),
            extend_struct(FETCH_METADATA, file=STRING),
            mode="DROPMALFORMED",
            pathGlobFilter=f"*{_LOG_SUFFIX}",
            recursiveFileLookup=True,
        )
        log_dir = F.regexp_replace(
            _relative_path(self._root, "_metadata.file_path"), "[^/]*$", ""
        )
        metadata_df = (
            log_entries_df.filter(F.col("file").isNotNull())
            .groupBy(F.concat(log_dir, "file").alias("path"))
            .agg(F.max(F.struct(*FETCH_METADATA.names)).alias("fetch"))
        )
        return (
            self._present()
            .join(metadata_df, "path", "full")
            .select("path", "present", "fetch.*")
        )

    def described_by_path(self) -> DataFrame:
        """Parse fetch metadata from paths. Empty files default to their directory's latest mtime."""

        def extract_partition_value(name: str) -> Column:
            values = F.regexp_extract_all("path", F.lit(f"/{name}=([^/]*)(?=/)"))
            return _url_decode(F.try_element_at(values, F.lit(-1)))

        metadata_exprs = {
            name: extract_partition_value(name) for name in FETCH_METADATA.names
        } | {
            "response_id": F.regexp_extract("path", r"/(-?\d+)\.json$", 1),
            "by_fields": F.array_remove(
                F.split(extract_partition_value("by_fields"), ","), ""
            ),
            "fetched_at": F.coalesce(
                extract_partition_value("fetched_at").try_cast(TIMESTAMP),
                "modified",
                "newest",
            ),
        }
        files_df = self._present().join(self._files.times(), "path", "left")
        files_df = files_df.withColumn("folder", F.regexp_replace("path", "[^/]*$", ""))
        latest_mtime_df = files_df.groupBy("folder").agg(
            F.max("modified").alias("newest")
        )
        columns = (
            metadata_exprs[f.name].try_cast(f.dataType).alias(f.name)
            for f in FETCH_METADATA
        )
        return files_df.join(latest_mtime_df, "folder").select(
            "path", "present", *columns
        )
