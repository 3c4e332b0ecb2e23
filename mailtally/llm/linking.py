"""Link similar members within arbitrarily large groups, without materializing all pairs.

Each task processes a tile of bounded weight and emits at most one link per member. A group that
exceeds one tile is split into blocks, and its most central member (the hub) is replicated to each.
This resolves large clusters of near-duplicates in linear time. Members linked to the hub are marked
``settled``. The rest are then compared with all other members, block by block, unless they span
several blocks and the caller provides a fallback. Connected components are preserved exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtally.llm.batches import limit_arrow_batch_size, rebatch_by_key
from mailtally.llm.frames import lookup_join
from mailtally.storage.scratch import ScratchSpace

# Takes a tile's payloads and returns a function mapping a member index to a mask of similar members.
Matcher = Callable[[pa.Array], Callable[[int], np.ndarray]]


def _label_components(
    labels: np.ndarray, settled: np.ndarray, similar_to: Callable[[int], np.ndarray]
) -> None:
    """Label a tile's connected components in place. Settled members come first and keep their label."""

    def merge_neighbors(member: int) -> None:
        neighbors = similar_to(member) & (labels != labels[member])
        if neighbors.any():
            component = np.isin(labels, labels[neighbors]) | (labels == labels[member])
            labels[component] = labels[component.argmax()]

    # Members that match the first one directly do not need to be compared with each other.
    merge_neighbors(0)
    for member in np.flatnonzero(~settled & (labels != labels[0])):
        merge_neighbors(member)


def _links_in_tiles(members: DataFrame, tiles: Column, matcher: Matcher) -> DataFrame:
    """Replicate each member to its ``tiles`` (an array of per-group keys) and link within each tile."""

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            initial_labels = batch["label"].to_numpy()
            labels = initial_labels.copy()
            settled = batch["settled"].to_numpy(zero_copy_only=False)
            starts = np.unique(batch["tile"].to_numpy(), return_index=True)[1]
            payloads = batch["payload"]
            for start, stop in pairwise([*starts.tolist(), len(batch)]):
                _label_components(
                    labels[start:stop],
                    settled[start:stop],
                    matcher(payloads[start:stop]),
                )
            links = {"group": batch["group"], "node": batch["node"], "other": labels}
            yield pa.record_batch(links).filter(labels != initial_labels)

    limit_arrow_batch_size(members.sparkSession)
    label = F.when(F.col("settled"), F.col("hub")).otherwise(F.col("node"))
    return (
        members.withColumn("tile", F.explode(tiles))
        .withColumn("tile", F.xxhash64("group", "tile"))
        .repartition("tile")
        .sortWithinPartitions("tile", F.desc("settled"), F.desc("centrality"), "node")
        .select("tile", "group", "node", label.alias("label"), "settled", "payload")
        .mapInArrow(link_partition, "group long, node long, other long")
    )


def _assign_block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), blocks)


def _plan_block_layouts(members: DataFrame, block_weight: int) -> DataFrame:
    """Count the open (unsettled) and settled blocks for each group that has unsettled members."""

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("weight")).otherwise(0)) / block_weight
        )

    settled = F.col("settled")
    layouts = members.groupBy("group").agg(
        count_blocks(~settled).alias("open_blocks"),
        count_blocks(settled).alias("settled_blocks"),
    )
    return layouts.filter("open_blocks > 0")


def _block_pairs() -> Column:
    """Return a member's tiles: the block pairs that include its block and at least one open block."""
    settled, open_blocks, settled_blocks = map(
        F.col, ("settled", "open_blocks", "settled_blocks")
    )
    # Open blocks are numbered first.
    block = F.when(settled, open_blocks + _assign_block(settled_blocks))
    block = block.otherwise(_assign_block(open_blocks))
    num_pairs = F.when(settled, open_blocks).otherwise(open_blocks + settled_blocks)
    return F.transform(
        F.sequence(F.lit(0), num_pairs - 1),
        lambda other_block: F.array(
            F.least(block, other_block), F.greatest(block, other_block)
        ),
    )


def spanning_links(
    members: DataFrame,
    matcher: Matcher,
    block_weight: int,
    scratch: ScratchSpace,
    fallback_linker: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return links (``node``, ``other``) with the same connectivity as all similar in-group pairs.

    Args:
        members: A materialized table with ``group`` and ``node`` (longs), the ``payload`` to
            compare, its positive ``weight``, and a ``centrality`` that is high for typical members.
        block_weight: Approximate weight per tile. A tile of two blocks holds twice as much.
        fallback_linker: Computes the links for groups whose unsettled members exceed one block.
            Receives all members of those groups, with the ``hub`` and ``settled`` columns.
    """
    # Cap weights so that an oversized member cannot produce more blocks than there are members.
    members = members.withColumn("weight", F.least("weight", F.lit(block_weight / 2)))
    large_groups = members.groupBy("group").agg(
        F.ceil(F.sum("weight") / block_weight).alias("blocks"),
        F.max_by("node", "centrality").alias("hub"),
    )
    large_groups = scratch.write(large_groups.filter("blocks > 1"))
    members = lookup_join(members, large_groups, ["group"], "left")

    is_hub = F.col("node").eqNullSafe(F.col("hub"))
    blocks = F.coalesce("blocks", F.lit(1))
    all_blocks = F.sequence(F.lit(0), blocks - 1)
    own_block = F.array(_assign_block(blocks))
    tiles = F.when(is_hub, all_blocks).otherwise(own_block)
    links = scratch.write(
        _links_in_tiles(members.withColumn("settled", is_hub), tiles, matcher)
    )
    if large_groups.isEmpty():
        return links

    large_group_members = members.filter(F.col("hub").isNotNull()).join(
        links, ["group", "node"], "left"
    )
    large_group_members = large_group_members.withColumn(
        "settled", is_hub | F.col("other").eqNullSafe(F.col("hub"))
    )
    layouts = scratch.write(_plan_block_layouts(large_group_members, block_weight))
    (max_open_blocks,) = layouts.agg(F.max("open_blocks")).first()
    if not max_open_blocks:
        return links
    if fallback_linker and max_open_blocks > 1:
        fallback_groups = layouts.filter("open_blocks > 1").select("group")
        links = links.unionByName(
            fallback_linker(
                lookup_join(large_group_members, fallback_groups, ["group"])
            )
        )
        if (layouts := layouts.filter("open_blocks = 1")).isEmpty():
            return links
    members_with_layout = lookup_join(large_group_members, layouts, ["group"])
    return links.unionByName(
        _links_in_tiles(members_with_layout, _block_pairs(), matcher)
    )
