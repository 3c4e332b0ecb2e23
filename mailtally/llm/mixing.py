"""Mix sources by target weight into shuffled, evenly sized shards.

Each source's documents are hashed into small blocks, and its target size is converted to an exact
block quota: all blocks for each full epoch, plus as many as fit in the remainder, with the last few
trimmed at document level. A hypergeometric splitting tree distributes the quotas across shards, and
each shard is shuffled independently. Planning reads only sizes, and no step collects an entire
source in one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtally.errors import DataQualityError
from mailtally.llm.frames import (
    AliasedFrame,
    lookup_join,
    number_duplicates,
    find_duplicate_keys,
    exclusive_running_sum,
)
from mailtally.llm.kernels.splitting_tree import MOST_BLOCKS, deal
from mailtally.llm.text import expand_struct
from mailtally.storage.scratch import ScratchSpace, checkpointed

Source = str | None
Weights = Mapping[Source, float]

_DIGIT_BITS = 7
# One partition per shard up to this limit. Above it, shards are spread evenly across partitions.
_MOST_PARTITIONS = 50_000
# Number of blocks sampled at document level, starting at the one where a source reaches its target.
_TRIMMED_BLOCKS = 4


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing. Sizes may be in words, tokens or any other unit.

    Attributes:
        weights: Weights by source, or a function that computes them from the sources sorted by code
            point, null last. Sources without a weight are excluded.
        volume: Output size as a multiple of the input size.
        max_epochs: Cap on each source's contribution, as a multiple of its size. Any shortfall is
            redistributed among the other sources by weight.
        block_size, shard_size: Approximate block and shard sizes. The splitting tree supports fewer
            than a billion blocks, so the block size grows if the mix would exceed half that limit.
        min_shards: Minimum number of shards even for a small mix, e.g. one per reader.
        max_sources: Maximum number of sources allowed, since one row per source is collected and
            broadcast.
    """

    weights: Weights | Callable[[Sequence[Source]], Weights]
    volume: float = 1.0
    max_epochs: float = 2.0
    block_size: int = 1 << 13
    shard_size: int = 1 << 22
    min_shards: int = 1
    seed: int = 0
    max_sources: int = 100_000


class MixResult(NamedTuple):
    """The mixed ``rows``, and the ``sources`` with their ``source_size`` and ``target``."""

    rows: DataFrame
    sources: DataFrame


def cyclic_weights(*pattern: float) -> Callable[[Sequence[Source]], Weights]:
    """Return a function that assigns weights to sources by cycling through ``pattern``."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def source_targets(
    sizes: Mapping[Source, int], config: MixConfig
) -> dict[Source, Fraction]:
    """Allocate the output volume by weight using exact arithmetic, handling capped sources first."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    raw_weights = (
        config.weights(sources) if callable(config.weights) else config.weights
    )
    weights = {
        source: Fraction(raw_weights[source])
        for source in sources
        if raw_weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sources, Fraction(0))
    remaining_volume = Fraction(config.volume) * sum(sizes.values())
    remaining_weight = sum(weights.values())
    for source in sorted(weights, key=lambda source: sizes[source] / weights[source]):
        cap = Fraction(config.max_epochs) * sizes[source]
        targets[source] = min(
            cap, remaining_volume * weights[source] / remaining_weight
        )
        remaining_volume -= targets[source]
        remaining_weight -= weights[source]
    return targets


def _build_source_plan(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's target as full ``epochs`` plus a remainder (``rest``), and its block count."""
    totals = doc_sizes.groupBy("source").agg(F.sum("size")).orderBy("source")
    sizes = dict(totals.take(config.max_sources + 1))
    if len(sizes) > config.max_sources:
        raise DataQualityError(
            f"there are more than {config.max_sources} sources to mix"
        )
    targets = source_targets(sizes, config)
    # Grow blocks to stay within the splitting tree's limit, reserving half of it for rounding up.
    block_size = max(
        config.block_size, math.ceil(2 * sum(targets.values()) / MOST_BLOCKS)
    )

    def build_row(source_index: int, source: Source) -> tuple:
        size, target = sizes[source], targets[source]
        epochs, remainder = divmod(round(target), max(size, 1))
        return (
            source,
            source_index,
            size,
            float(target),
            epochs,
            remainder,
            max(-(-size // block_size), 1),
        )

    schema = pa.schema(
        {"source": pa.string(), "number": pa.int64(), "source_size": pa.int64()}
        | {
            "target": pa.float64(),
            "epochs": pa.int64(),
            "rest": pa.int64(),
            "blocks": pa.int64(),
        }
    )
    rows = [dict(zip(schema.names, build_row(*entry))) for entry in enumerate(targets)]
    return doc_sizes.sparkSession.createDataFrame(pa.Table.from_pylist(rows, schema))


def _assign_blocks(df: DataFrame, sources: DataFrame) -> DataFrame:
    layout = F.broadcast(sources.withColumnRenamed("source", "name"))
    joined = df.filter("size > 0").join(
        layout, F.col("source").eqNullSafe(F.col("name"))
    )
    return joined.withColumn("block", F.pmod("lot", "blocks"))


def _find_cutoff_blocks(blocks: DataFrame, sources: DataFrame) -> DataFrame:
    """Find each source's first block that overflows its last epoch, and the remaining ``gap``.

    The block index is resolved one radix digit at a time, so each running sum covers at most
    ``2 ** _DIGIT_BITS`` rows, regardless of source size.
    """
    (max_blocks,) = sources.agg(F.max("blocks")).first()
    cutoffs = sources.selectExpr("number", "0L AS cut", "rest AS gap")
    for shift in reversed(range(0, (max_blocks or 1).bit_length(), _DIGIT_BITS)):
        cutoffs = (
            blocks.withColumn("cut", F.shiftright("block", shift + _DIGIT_BITS))
            .join(F.broadcast(cutoffs), ["number", "cut"])
            .groupBy("number", "gap", F.shiftright("block", shift).alias("cut"))
            .agg(F.sum("size").alias("size"))
            .withColumn(
                "gap", F.col("gap") - exclusive_running_sum("size", ["number"], "cut")
            )
            .filter(F.col("gap").between(0, F.col("size") - 1))
            .drop("size")
        )
    return cutoffs


def _fill_gap(candidates: pa.Table) -> pa.Table:
    """Greedily select documents that fit, then the smallest skipped one if it reduces the error."""
    candidates = candidates.sort_by([("block", "ascending"), ("lot", "ascending")])
    sizes = candidates["size"].to_pylist()
    gap = candidates["gap"][0].as_py()
    selected, skipped = [], []
    for index, size in enumerate(sizes):
        if size <= gap:
            selected.append(index)
            gap -= size
        else:
            skipped.append((size, index))
    if skipped and min(skipped)[0] < 2 * gap:
        selected.append(min(skipped)[1])
    return candidates.select(["number", "block", "lot"]).take(
        pa.array(selected, pa.int64())
    )


def _assign_slots_to_shards(
    spark: SparkSession, quotas: np.ndarray, shards: int, seed: int
) -> DataFrame:
    """Assign a ``shard`` to every ``slot`` in each source's quota."""

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_range = range(batch["id"][0].as_py(), batch["id"][-1].as_py() + 1)
            for shard, source_indices, slots in deal(quotas, shards, shard_range, seed):
                shard_column = np.full(len(slots), shard)
                yield pa.record_batch(
                    {"number": source_indices, "slot": slots, "shard": shard_column}
                )

    return spark.range(shards).mapInArrow(
        assign_slots, "number long, slot long, shard long"
    )


def _build_sampling_plan(
    doc_blocks: DataFrame, sources: DataFrame, shards: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return each block's shard per epoch, and the documents selected from the trimmed blocks."""
    with ScratchSpace() as scratch:
        blocks = scratch.write(
            doc_blocks.groupBy("number", "block").agg(F.sum("size").alias("size"))
        )
        cutoffs = F.broadcast(scratch.write(_find_cutoff_blocks(blocks, sources)))
        selected_docs = checkpointed(
            doc_blocks.join(cutoffs, "number")
            .filter((F.col("block") - F.col("cut")).between(0, _TRIMMED_BLOCKS - 1))
            .select("number", "block", "lot", "size", "gap")
            .groupBy("number")
            .applyInArrow(_fill_gap, "number long, block long, lot long")
        )
        selected_blocks = selected_docs.groupBy("number").agg(
            (F.max("block") + 1).alias("picked")
        )
        layout = sources.join(cutoffs, "number", "left")
        quota = F.col("epochs") * F.col("blocks") + F.coalesce(
            "picked", "cut", F.lit(0)
        )
        by_source = layout.join(F.broadcast(selected_blocks), "number", "left")
        quotas = [
            count for _, count in sorted(by_source.select("number", quota).collect())
        ]

        assignments = _assign_slots_to_shards(
            doc_blocks.sparkSession, np.array(quotas, np.int64), shards, seed
        )
        assignments = assignments.join(F.broadcast(layout), "number").selectExpr(
            "number",
            "slot % blocks AS block",
            "slot DIV blocks AS epoch",
            "slot < epochs * blocks + cut AS whole",
            "shard",
        )
        return checkpointed(assignments), selected_docs.select(
            "lot", F.lit(True).alias("picked")
        )


def _resolve_sampling_key_collisions(
    df: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Rehash duplicate sampling keys (``lot``), returning the rows and a materialized size table."""
    planning_columns = "source", "size", "lot"
    doc_sizes = scratch.write(df.select(*planning_columns))
    duplicate_keys = find_duplicate_keys(doc_sizes, "lot").withColumn(
        "shared", F.lit(True)
    )
    if duplicate_keys.isEmpty():
        return df, doc_sizes
    flagged = lookup_join(df, checkpointed(duplicate_keys), ["lot"], "left", doc_sizes)
    rekeyed = number_duplicates(flagged.filter("shared"), "lot")
    rekeyed = rekeyed.withColumn("lot", F.xxhash64("lot", "copy")).drop("copy")
    df = flagged.filter("shared IS NULL").unionByName(rekeyed)
    return df, scratch.write(df.select(*planning_columns))


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    size_column: str = "size",
    id_column: str = "doc_id",
    source_column: str = "source",
) -> MixResult:
    """Sample or repeat rows to meet the source targets, adding ``epoch``, ``shard`` and ``order``.

    The output is partitioned by shard and sorted by the random ``order`` key. Documents are never
    split, and each source is within half a document of its target. Sampling is determined by ids,
    sources, sizes and the seed, and is independent of input partitioning.

    Null is treated as a regular source. Rows with a null or non-positive size are excluded.
    Duplicate rows and rows with null or duplicate ids count as separate documents. Empty input
    returns no rows. Other columns are passed through unless they share a name with a result column.
    """
    aliased = AliasedFrame(docs)
    source = aliased[source_column].cast("string")
    size = F.greatest(aliased[size_column].cast("long"), F.lit(0))
    df = aliased.rows.select(
        "*", expand_struct(F.struct(source.alias("source"), size.alias("size")))
    )
    sampling_key = F.xxhash64(F.lit(config.seed), aliased[id_column], "source", "size")
    with ScratchSpace() as scratch:
        df, doc_sizes = _resolve_sampling_key_collisions(
            df.withColumn("lot", sampling_key), scratch
        )
        sources = _build_source_plan(doc_sizes, config)
        (volume,) = sources.agg(F.sum("target")).first()
        num_shards = max(
            math.ceil(round(volume or 0) / config.shard_size), config.min_shards, 1
        )
        doc_blocks = _assign_blocks(doc_sizes, sources)
        assignments, selected_docs = _build_sampling_plan(
            doc_blocks, sources, num_shards, config.seed
        )
        df = lookup_join(
            _assign_blocks(df, sources),
            selected_docs,
            ["lot"],
            "left",
            census=doc_blocks,
        )
        df = lookup_join(df, assignments, ["number", "block"], census=doc_blocks)

    sampled = df.filter("whole OR picked").withColumn(
        "order", F.xxhash64("lot", "epoch")
    )
    mixed = aliased.restore(sampled, ["epoch", "shard", "order"])
    mixed = mixed.repartitionById(
        min(num_shards, _MOST_PARTITIONS), F.col("shard").cast("int")
    )
    return MixResult(
        mixed.sortWithinPartitions("shard", "order"),
        sources.select("source", "source_size", "target"),
    )
