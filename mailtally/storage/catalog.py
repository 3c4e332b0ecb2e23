"""Tables registered in the SQL catalog as external tables over plain Parquet directories.

The directory is the source of truth. A session with a non-persistent catalog re-registers them.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from typing import Any
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mailtally.errors import StorageError
from mailtally.storage.files import Location
from mailtally.storage.table import Partitions, Table

_CATALOG_NAMES_PATH = "_catalog"


def identifier(part: str) -> str:
    """Quote a single SQL identifier."""
    return "`" + part.replace("`", "``") + "`"


def quote_qualified_name(name: str) -> str:
    """Quote each part of a dot-separated SQL name."""
    return ".".join(map(identifier, name.split(".")))


def _create_external_table(
    table: Table, name: str, schema: StructType, layout_clause: str = ""
) -> None:
    location = table.folder.uri().replace("\\", "\\\\").replace("'", "\\'")
    table.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet {layout_clause} "
        f"LOCATION '{location}'"
    )


class CatalogTable(Table):
    """An unpartitioned table whose catalog entries, if any, are refreshed after each swap."""

    def enter(self, name: str) -> list[str]:
        """Register the table in the catalog and add any declared columns missing from its entry.

        No files are rewritten: new columns are null for existing rows. Returns the added columns.
        """
        spark = self.spark
        quoted_name = quote_qualified_name(name)
        if not spark.catalog.tableExists(quoted_name):
            _create_external_table(self, quoted_name, self.as_stored().schema)
        details = spark.sql(f"DESCRIBE TABLE EXTENDED {quoted_name}").collect()
        location = {row.col_name: row.data_type for row in details}.get("Location")
        if not location or Location(spark, location).uri() != self.folder.uri():
            raise StorageError(
                f"{name} is taken by something other than {self.folder.path}"
            )

        catalog_types = {
            field.name: field.dataType for field in spark.table(quoted_name).schema
        }
        declared_types = {field.name: field.dataType for field in self.schema}
        if mismatched_cols := [
            column
            for column, dtype in catalog_types.items()
            if declared_types.get(column) != dtype
        ]:
            raise StorageError(
                f"{name} has columns that are not declared so: {mismatched_cols}"
            )
        new_fields = StructType(
            [field for field in self.schema if field.name not in catalog_types]
        )
        if new_fields.names:
            spark.sql(f"ALTER TABLE {quoted_name} ADD COLUMNS ({new_fields.toDDL()})")
        if not (self.folder / _CATALOG_NAMES_PATH / quote(quoted_name)).exists():
            (self.folder / _CATALOG_NAMES_PATH).publish_text(quote(quoted_name), "")
        return new_fields.names

    def _swap_in(
        self,
        staging_dir: str,
        new_entries: list[str],
        old_entries: list[str],
        metadata: dict[str, Any],
    ) -> None:
        super()._swap_in(staging_dir, new_entries, old_entries, metadata)
        for quoted_name in map(unquote, (self.folder / _CATALOG_NAMES_PATH).names()):
            if self.spark.catalog.tableExists(quoted_name):
                self.spark.catalog.refreshTable(quoted_name)


class BucketedTable(Table):
    """A table hash-bucketed by ``key``. Tables with equal bucket counts join without a shuffle.

    ``buckets`` takes effect on the next full overwrite; until then the stored count applies.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        buckets: int,
        read_only: bool = False,
    ) -> None:
        super().__init__(spark, path, schema, read_only=read_only)
        self.key, self._wanted_buckets = key, buckets
        self.buckets = self.notes.get("buckets", buckets)

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read all rows through the catalog, Spark's only source of bucketing metadata."""
        if not self.exists():
            return super().read()
        layout_clause = f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets} BUCKETS"
        table_spec = f"{self.folder.uri()} {self.schema.simpleString()} {layout_clause}"
        name = f"mailtally_{sha256(table_spec.encode()).hexdigest()[:24]}"
        _create_external_table(self, name, self.schema, layout_clause)
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def replace(
        self, df: DataFrame, partitions: Partitions | None = None, **metadata: Any
    ) -> None:
        self.buckets = self._wanted_buckets
        super().replace(self._dealt(df), buckets=self.buckets, **metadata)

    def replace_keys(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Replace the rows matching ``keys_df`` with ``df``, without shuffling existing rows."""
        super().replace(self.with_keys_replaced(keys_df, df), buckets=self.buckets)

    def with_keys_replaced(self, keys_df: DataFrame, df: DataFrame) -> DataFrame:
        unchanged_df = self.read().join(
            keys_df.repartition(self.buckets, self.key), self.key, "left_anti"
        )
        return unchanged_df.select(*self.schema.names).union(self._dealt(df))

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names).repartition(self.buckets, self.key)

    def _write(self, df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
        # Bucketed writes require a catalog table. Dropping an external table keeps its files.
        name = f"mailtally_stage_{uuid4().hex}"
        writer = df.write.bucketBy(self.buckets, self.key).sortBy(self.key)
        writer.saveAsTable(name, "parquet", path=Location(self.spark, path).uri())
        self.spark.sql(f"DROP TABLE {name}")
