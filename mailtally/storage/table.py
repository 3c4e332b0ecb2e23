"""Plain Parquet tables, updated through a staged, crash-recoverable swap.

Any Parquet reader can read a table's current rows from its directory. Overwriting in place would
delete the old rows before the new ones exist, so Spark writes to ``_staging`` first. The renames
that commit the write are journaled in ``_swap.json`` and then applied. After an interruption, the
next writer replays the journal. Old files are moved to ``_replaced``, which is never read and can
be purged by a retention policy.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from mailtally.errors import StorageError
from mailtally.storage.files import Location
from mailtally.storage.layout import aligned

Partitions = Collection[date | int | None]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_METADATA_FILE = "_notes.json"
_SWAP_JOURNAL_FILE = "_swap.json"


def _finish_swap(table_dir: Location) -> None:
    """Replay the swap journal, if any. A rename whose destination exists was already applied."""
    if (journal := table_dir / _SWAP_JOURNAL_FILE).exists():
        for source, destination in json.loads(journal.read_text()):
            if not (target := table_dir / destination).exists():
                (table_dir / source).move_to(target)


class Table:
    """A Parquet table stored at ``path``. Supports only one writer at a time.

    Args:
        schema: The declared schema. Columns are matched by name on read and write.
        partition_by: A date or integer partition column. Partitions can be overwritten separately.
        sort_by: Columns to sort each file by, so that filters on them skip row groups.
        rebalance: Shuffle each partition into evenly sized files. If false, every task writes
            its own files, which suits data already clustered by partition.
        read_only: Never rename files, and fail if a swap is in progress.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
        rebalance: bool = True,
        read_only: bool = False,
    ) -> None:
        self.spark = spark
        self.folder = Location(spark, path)
        declared_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self.schema = declared_schema.toNullable()
        self.partition_by = partition_by
        self._sort_by = sort_by
        self._rebalance = rebalance
        self._read_only = read_only
        if not read_only:
            _finish_swap(self.folder)
        elif (self.folder / _SWAP_JOURNAL_FILE).exists():
            raise StorageError(
                f"{path} is being changed; let its job finish, or run that again"
            )

    def side_table(self, name: str, schema: StructType | str, **options: Any) -> Table:
        """Return an auxiliary table, such as this table's quarantine, stored in ``_<name>``."""
        path = f"{self.folder.path}/_{name}"
        return Table(self.spark, path, schema, read_only=self._read_only, **options)

    def exists(self) -> bool:
        return (self.folder / _METADATA_FILE).exists() or bool(self._entries())

    def required(self) -> Table:
        """Return this table, or raise ``StorageError`` if it does not exist."""
        if not self.exists():
            raise StorageError(f"there is no stored table at {self.folder.path}")
        return self

    @property
    def notes(self) -> Mapping[str, Any]:
        """Metadata committed with the data, such as the last batch applied."""
        file = self.folder / _METADATA_FILE
        return json.loads(file.read_text()) if file.exists() else {}

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the whole table or the given partitions. A missing table reads as empty."""
        if not (entries := self._within(self._entries(), partitions)):
            return self.spark.range(0).drop("id").to(self.schema).limit(0)
        root = self.folder.path
        paths = (
            [root] if partitions is None else [f"{root}/{entry}" for entry in entries]
        )
        reader = self.spark.read.schema(self.schema).option("basePath", root)
        return reader.parquet(*paths).select(*self.schema.names)

    def as_stored(self) -> DataFrame:
        """Read all rows using the schema inferred from the files instead of the declared one."""
        return self.spark.read.parquet(self.folder.path)

    def partitions_of(self, df: DataFrame) -> list:
        """Collect the distinct partition values in ``df``: dates or a fixed number of buckets."""
        return [value for (value,) in df.select(self.partition_by).distinct().collect()]

    def replace(
        self, df: DataFrame, partitions: Partitions | None = None, **metadata: Any
    ) -> None:
        """Overwrite the whole table, or the given partitions, with ``df``."""
        staging_dir = self._stage(df)
        new_entries = (self.folder / staging_dir).names()
        if self._within(new_entries, partitions) != new_entries:
            raise StorageError(
                f"rows for {self.folder.path} lie outside the partitions to replace"
            )
        self._swap_in(
            staging_dir,
            new_entries,
            self._within(self._entries(), partitions),
            metadata,
        )

    def append(self, df: DataFrame, **metadata: Any) -> None:
        staging_dir = self._stage(df)
        existing_entries = set(self._entries())
        new_entries = []
        for entry in (self.folder / staging_dir).names():
            if entry in existing_entries:
                new_entries += [
                    f"{entry}/{file}"
                    for file in (self.folder / staging_dir / entry).names()
                ]
            else:
                new_entries.append(entry)
        self._swap_in(staging_dir, new_entries, [], metadata)

    def merge(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` by key, rewriting only the affected partitions."""
        affected_partitions = self._partitions_to_compare(df)
        unchanged_df = self.read(affected_partitions).join(df, list(keys), "left_anti")
        self.replace(unchanged_df.unionByName(df), affected_partitions)

    def lacking(
        self,
        df: DataFrame,
        key: str,
        among: Column | str = "true",
        laid_out: bool = False,
    ) -> DataFrame:
        """Return the deduplicated rows that match ``among`` and whose key is not in the table.

        Duplicates are identical, so only existing rows matching the same partitions and filter are
        read. With ``laid_out``, the result is clustered by partition and needs no ``rebalance``.
        That costs an extra pass over ``df`` but saves the second of two shuffles on a large load.
        """
        df = df.filter(among)
        existing_df = self.read(self._partitions_to_compare(df)).filter(among)
        if laid_out and (
            copartitioned := aligned(df, existing_df, self.partition_by, key)
        ):
            df, existing_df, join_keys = copartitioned
            return (
                df.dropDuplicates(join_keys)
                .join(existing_df, join_keys, "left_anti")
                .drop("task")
            )
        new_df = df.dropDuplicates([key]).join(existing_df, key, "left_anti")
        return new_df.hint("rebalance", self.partition_by) if laid_out else new_df

    def _partitions_to_compare(self, df: DataFrame) -> Partitions | None:
        return self.partitions_of(df) if self.partition_by and self.exists() else None

    def _entries(self) -> list[str]:
        """List the partition directories, or the data files if the table is unpartitioned."""
        names = self.folder.names()
        prefix = f"{self.partition_by}=" if self.partition_by else "part-"
        if not all(name.startswith(prefix) for name in names):
            raise StorageError(
                f"{self.folder.path} holds files that do not belong to this table"
            )
        return names

    def _within(self, entries: list[str], partitions: Partitions | None) -> list[str]:
        if partitions is None:
            return entries
        values = (_NULL_PARTITION if value is None else value for value in partitions)
        partition_dirs = {f"{self.partition_by}={value}" for value in values}
        return [entry for entry in entries if entry in partition_dirs]

    def _stage(self, df: DataFrame) -> str:
        partition_cols = [self.partition_by] if self.partition_by else []
        casts = (
            f"cast(`{f.name}` as {f.dataType.simpleString()}) `{f.name}`"
            for f in self.schema
        )
        df = df.selectExpr(*casts)
        if partition_cols and self._rebalance:
            df = df.hint("rebalance", *partition_cols)
        if self._sort_by:
            df = df.sortWithinPartitions(*partition_cols, *self._sort_by)
        staging_dir = f"_staging/{uuid4().hex}"
        self._write(df, f"{self.folder.path}/{staging_dir}", partition_cols)
        return staging_dir

    def _write(self, df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
        df.write.partitionBy(*partition_cols).parquet(path)

    def _swap_in(
        self,
        staging_dir: str,
        new_entries: list[str],
        old_entries: list[str],
        metadata: dict[str, Any],
    ) -> None:
        (self.folder / staging_dir).publish_text(
            _METADATA_FILE, json.dumps({**self.notes, **metadata})
        )
        if (self.folder / _METADATA_FILE).exists():
            old_entries = [*old_entries, _METADATA_FILE]
        archive_dir = f"_replaced/{uuid4().hex}"
        renames = [(entry, f"{archive_dir}/{entry}") for entry in old_entries]
        renames += [
            (f"{staging_dir}/{entry}", entry)
            for entry in [*new_entries, _METADATA_FILE]
        ]
        self.folder.publish_text(
            _SWAP_JOURNAL_FILE,
            json.dumps(
                [*renames, (_SWAP_JOURNAL_FILE, f"{archive_dir}/{_SWAP_JOURNAL_FILE}")]
            ),
        )
        _finish_swap(self.folder)
        (self.folder / staging_dir).remove()
