"""Incrementally load raw response files into the landed tables and track each file's status.

A ledger records the loaded files and the state of each drop at load time, so a load scans only
changed drops and reads only files missing from the ledger. The ledger is written last and all
earlier writes are idempotent, so retrying an interrupted load creates no duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtally.errors import StorageError
from mailtally.jobs.ingest import raise_on_invalid_rows
from mailtally.operators.shaping import union_by_name
from mailtally.schemas import INPUT_SCHEMAS, LANDED_TABLES
from mailtally.session import configured
from mailtally.sources.raw_files import RawFiles, list_drops
from mailtally.sources.responses import with_outcome
from mailtally.storage.files import DirectorySummary, Location
from mailtally.storage.scratch import ScratchSpace
from mailtally.storage.table import Table

FILES_PER_BATCH = 200_000

_LEDGER_SCHEMA = """source string, response_id bigint, fetched_at timestamp, body_bytes bigint,
    body_sha256 string, status string, items bigint, path string"""
_QUARANTINE_SCHEMA = (
    "path string, source string, response_id bigint, reason string, content binary"
)
# Spark's default file open cost of 4 MB would limit each task to a few dozen of these small files.
_SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": str(64 << 10)}


def landed_table(spark: SparkSession, folder: str, source: str) -> Table:
    """Return the response table for ``source``, at the path jobs expect within a data folder."""
    partition_column = "run_date" if "run_date" in INPUT_SCHEMAS[source].names else None
    return Table(
        spark,
        f"{folder}/{source}.parquet",
        INPUT_SCHEMAS[source],
        partition_column,
        rebalance=False,
    )


class LandedStore:
    """The five landed ``tables`` in one folder, plus audit tables for their source files.

    Attributes:
        ledger: One row per loaded file, with its size, digest and status.
        quarantine: Loaded files with an invalid body, including their original bytes.
        strays: Files that could not be loaded: logged but ``missing``, lacking metadata
            (``undescribed``), or with a ``repeated_id``. They are retried when their drop changes.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.tables = {
            source: landed_table(spark, folder, source) for source in LANDED_TABLES
        }
        self.ledger = Table(spark, f"{folder}/_files", _LEDGER_SCHEMA)
        self.quarantine = Table(spark, f"{folder}/_quarantine", _QUARANTINE_SCHEMA)
        self.strays = Table(
            spark, f"{folder}/_strays", "path string, source string, reason string"
        )


def _batch_drops(
    drops: Mapping[str, DirectorySummary], files_per_batch: int
) -> Iterator[list[str]]:
    """Batch drops up to ``files_per_batch`` files to bound each listing. Drops are never split."""
    batch, file_count = [], 0
    for drop in sorted(drops):
        if batch and file_count + drops[drop].files > files_per_batch:
            yield batch
            batch, file_count = [], 0
        batch.append(drop)
        file_count += drops[drop].files
    if batch:
        yield batch


def _find_new_files(file_metadata: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the files not yet in the ledger, with a ``reason`` for any that cannot be loaded."""
    source = F.substring_index("path", "/", 1)
    join_keys = ["source", "response_id"]
    partitioned_sources = [
        name for name in LANDED_TABLES if "run_date" in INPUT_SCHEMAS[name].names
    ]
    lacks_metadata = F.isnull("response_id") | F.isnull("fetched_at")
    lacks_metadata |= source.isin(partitioned_sources) & F.isnull("run_date")
    reason = F.when(F.isnull("present"), "missing").when(lacks_metadata, "undescribed")
    new_files = file_metadata.join(ledger, "path", "left_anti")
    new_files = new_files.withColumns({"source": source, "reason": reason})

    # For duplicate ids, prefer the file that is already loaded, then the first by path.
    candidates = new_files.filter(F.isnull("reason"))
    combined = union_by_name(
        [ledger.join(candidates, join_keys, "left_semi"), candidates]
    )
    canonical_files = combined.groupBy(*join_keys).agg(
        F.min(F.struct("present", "path")).alias("owner")
    )
    duplicate_reason = F.when(F.col("path") != F.col("owner.path"), "repeated_id")
    validated = (
        candidates.join(canonical_files, join_keys)
        .withColumn("reason", duplicate_reason)
        .drop("owner")
    )
    return validated.unionByName(new_files.filter(F.isnotnull("reason")))


def _read_files(raw_files: RawFiles, files_to_load: DataFrame) -> DataFrame:
    """Read ``files_to_load``, parsing each body once. Only invalid files retain their raw bytes."""
    body = F.make_valid_utf8(F.col("content").cast("string"))
    validated = with_outcome(
        raw_files.with_content(files_to_load).withColumn("body", body)
    )
    return validated.withColumns(
        {
            "body_bytes": F.length("content"),
            "body_sha256": F.sha2("content", 256),
            "status": F.coalesce("reason", F.lit("good")),
            "content": F.when(F.isnotnull("reason"), F.col("content")),
        }
    )


def _append_missing_rows(
    table: Table, df: DataFrame, key: str, scratch: ScratchSpace
) -> None:
    """Append rows, skipping any already written by an interrupted load.

    Few keys overlap, so the anti join does not shuffle response bodies.
    """
    if table.exists():
        existing = table.read(table.partitions_of(df) if table.partition_by else None)
        existing_keys = scratch.write(existing.select(key).join(df, key, "left_semi"))
        df = df.join(existing_keys, key, "left_anti")
    table.append(df)


def _load_batch(
    store: LandedStore,
    raw_dir: str,
    drops: list[str],
    from_paths: bool,
    strict: bool,
    loaded_states: dict,
) -> None:
    spark = store.ledger.spark
    with configured(spark, _SMALL_FILES_CONF), ScratchSpace() as scratch:
        raw_files = RawFiles(spark, raw_dir, drops, scratch)
        file_metadata = (
            raw_files.described_by_path()
            if from_paths
            else raw_files.described_by_log()
        )
        new_files = scratch.write(
            _find_new_files(scratch.write(file_metadata), store.ledger.read())
        )
        responses = scratch.write(
            _read_files(raw_files, new_files.filter(F.isnull("reason"))), "source"
        )
        rejected_files, invalid_responses = (
            df.filter(F.isnotnull("reason")) for df in (new_files, responses)
        )
        if strict:
            raise_on_invalid_rows(union_by_name([rejected_files, invalid_responses]))

        invalid_counts = responses.groupBy("source").agg(F.count("reason")).collect()
        for source, _ in invalid_counts:
            source_responses = responses.filter(F.col("source") == source)
            _append_missing_rows(
                store.tables[source], source_responses, "response_id", scratch
            )
        if any(count for _, count in invalid_counts):
            _append_missing_rows(store.quarantine, invalid_responses, "path", scratch)
        in_batch = F.col("source").isin(*drops) | F.substring_index(
            "path", "/", 2
        ).isin(*drops)
        store.strays.replace(
            union_by_name([store.strays.read().filter(~in_batch), rejected_files])
        )
        store.ledger.append(responses, drops=loaded_states)


def load_raw_files(
    store: LandedStore,
    raw_dir: str,
    from_paths: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
    strict: bool = False,
    drops: Sequence[str] | None = None,
) -> None:
    """Load new files from ``raw_dir``, optionally limited to the given ``drops``.

    Invalid bodies are landed alongside valid ones so downstream jobs can detect failed fetches.
    Invalid UTF-8 is landed as replacement characters. Strict mode rejects a batch with an invalid
    or unloadable file before writing any of it. Raw files are never modified.
    """
    spark = store.ledger.spark
    if not Location(spark, raw_dir).exists():
        raise StorageError(f"there is no folder of raw files at {raw_dir}")
    summaries, loaded_states = list_drops(spark, raw_dir, drops), dict(
        store.ledger.notes.get("drops", {})
    )
    current_states = {
        drop: [*summary, from_paths] for drop, summary in summaries.items()
    }
    changed_drops = {
        drop: summary
        for drop, summary in summaries.items()
        if current_states[drop] != loaded_states.get(drop)
    }
    for batch in _batch_drops(changed_drops, files_per_batch):
        loaded_states |= {drop: current_states[drop] for drop in batch}
        _load_batch(store, raw_dir, batch, from_paths, strict, loaded_states)
    for table in store.tables.values():
        if not table.exists():
            table.append(table.read())
