"""Read the input tables for a shop's account."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtally.jobs.audience_tables import AudienceTables
from mailtally.jobs.event_loads import event_log_table, read_logged_events
from mailtally.jobs.parsed_responses import ParsedResponses
from mailtally.operators.catalog import MetricCatalog
from mailtally.schemas import INPUT_SCHEMAS
from mailtally.settings import DEFAULTS, Settings
from mailtally.storage.files import Location
from mailtally.storage.table import Table

# Cap the micro-batch size so a stream with a large backlog checkpoints its progress regularly.
MAX_BYTES_PER_BATCH = 2**40
# By default, a file stream skips files more than a week older than the newest file.
MAX_FILE_AGE = "36500d"


class Account:
    """Reader for the tables in one directory, using their declared schemas.

    Each table is stored as ``NAME.parquet`` or ``NAME.json`` (JSON Lines). Either may be a file
    or a directory, and directories may be partitioned, for example by ``run_date=``.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.settings = settings
        self._folder = Location(spark, data_dir)

    def has(self, name: str) -> bool:
        return self._locate(name)[1].exists()

    def read(self, name: str, run_days: Sequence[date] | None = None) -> DataFrame:
        """Read a table, optionally filtered to the responses landed on the given run dates."""
        file_format, location = self._locate(name)
        reader = self.spark.read.format(file_format).schema(INPUT_SCHEMAS[name])
        df = reader.load(location.path, mode="FAILFAST")
        return (
            df
            if run_days is None
            else df.filter(F.col("run_date").isin(list(run_days)))
        )

    def responses(self, name: str, run_days: Sequence[date] | None = None) -> DataFrame:
        """Read a landed response table, using the parsed response store if one is configured."""
        landed_df = self.read(name, run_days)
        if not (store_dir := self.settings.parsed_responses):
            return landed_df
        return ParsedResponses(self.spark, store_dir, name, read_only=True).in_place_of(
            landed_df
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream, including files added later."""
        file_format, location = self._locate(name)
        reader = self.spark.readStream.format(file_format).schema(INPUT_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        if location.exists() and not location.is_folder():
            # File streams require a directory or a glob, so pass a single file as a glob.
            location = self._folder / f"{{{name}.{file_format}}}"
        return reader.load(location.path, mode="FAILFAST", maxFileAge=MAX_FILE_AGE)

    @cached_property
    def event_log(self) -> Table | None:
        """The cleaned event log table, or None if not configured."""
        path = self.settings.event_log
        return (
            event_log_table(self.spark, path, read_only=True).required()
            if path
            else None
        )

    @cached_property
    def events(self) -> DataFrame:
        """All events, read from the event log if configured and otherwise from the raw table."""
        return (
            read_logged_events(self.event_log)
            if self.event_log
            else self.read("email_events")
        )

    @cached_property
    def catalog(self) -> MetricCatalog:
        return MetricCatalog(self.read("metric_catalog"))

    @cached_property
    def profiles(self) -> DataFrame:
        tables = self._audience
        return (
            tables.profiles.required().read()
            if tables
            else self.read("profile_snapshot")
        )

    @cached_property
    def segments(self) -> DataFrame:
        return self.read("segment_catalog")

    @cached_property
    def members(self) -> DataFrame:
        tables = self._audience
        return (
            tables.members.required().read() if tables else self.read("segment_members")
        )

    @cached_property
    def _audience(self) -> AudienceTables | None:
        audience_dir = self.settings.audience_tables
        return (
            AudienceTables(self.spark, audience_dir, read_only=True)
            if audience_dir
            else None
        )

    def _locate(self, name: str) -> tuple[str, Location]:
        parquet_path = self._folder / f"{name}.parquet"
        if (
            not parquet_path.exists()
            and (json_path := self._folder / f"{name}.json").exists()
        ):
            return "json", json_path
        return "parquet", parquet_path
