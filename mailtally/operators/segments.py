"""Segment overlap and membership changes between nightly runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtally.operators.skew import salted_join
from mailtally.storage.scratch import checkpointed

# Approximate number of a profile's segments per block when generating pairs.
BLOCK_SIZE = 256


def _count_shared_members(members: DataFrame, block_size: int) -> DataFrame:
    """Count the profiles in both ``segment_a`` and ``segment_b`` for each overlapping pair.

    Profiles with the same segment set are pre-aggregated, so pairs are generated per distinct set
    rather than per profile, and only for segments that overlap. Large sets are split into blocks
    so that each pair of blocks can be processed in a separate task.
    """
    multi_block_profiles = (
        members.groupBy("profile_id")
        .agg(F.ceil(F.count("*") / block_size).alias("blocks"))
        .filter(F.col("blocks") > 1)
    )
    block = F.col("block")
    other_block = F.col("partner")
    replicated = (
        members.join(multi_block_profiles, "profile_id", "left")
        .fillna({"blocks": 1})
        .withColumn("block", F.pmod(F.xxhash64("segment_id"), F.col("blocks")))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    lower, upper = (
        F.sort_array(F.collect_list(F.when(condition, F.col("segment_id"))))
        for condition in (block <= other_block, block > other_block)
    )
    block_pairs = (
        replicated.groupBy(
            "profile_id", F.least(block, other_block), F.greatest(block, other_block)
        )
        .agg(
            lower.alias("lower"),
            F.when(F.bool_or(block != other_block), upper).alias("upper"),
        )
        .groupBy("lower", "upper")
        .agg(F.count("*").alias("people"))
    )
    # Within a single block, "upper" is null, so pair each segment with those that follow it.
    other_segments = F.coalesce(
        "upper", F.slice("lower", F.col("index") + 2, F.size("lower"))
    )
    return (
        block_pairs.select("*", F.posexplode("lower").alias("index", "one"))
        .select("people", "one", F.explode(other_segments).alias("other"))
        .groupBy(
            F.least("one", "other").alias("segment_a"),
            F.greatest("one", "other").alias("segment_b"),
        )
        .agg(F.sum("people").alias("shared"))
    )


def overlap(members: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return the sizes, shared member count and Jaccard index of each overlapping segment pair."""
    members = members.select("segment_id", "profile_id").dropna().distinct()
    sizes = members.groupBy("segment_id").count()
    union_size = F.col("size_a") + F.col("size_b") - F.col("shared")
    return (
        _count_shared_members(members, block_size)
        .join(sizes.toDF("segment_a", "size_a"), "segment_a")
        .join(sizes.toDF("segment_b", "size_b"), "segment_b")
        .select("segment_a", "segment_b", "size_a", "size_b", "shared")
        .withColumn("jaccard", F.col("shared") / union_size)
    )


def membership_changes(members: DataFrame) -> DataFrame:
    """Return profiles added to or removed from a segment between consecutive runs that listed it."""
    member_runs = checkpointed(
        members.groupBy("segment_id", "profile_id").agg(
            F.collect_set("run_date").alias("seen")
        )
    )
    segment_runs = (
        member_runs.select("segment_id", F.explode("seen").alias("run_date"))
        .distinct()
        .groupBy("segment_id")
        .agg(F.sort_array(F.collect_list("run_date")).alias("runs"))
    )
    is_member, was_member = (
        F.array_contains("seen", F.col(c)) for c in ("run_date", "previous_run")
    )
    return (
        salted_join(member_runs, segment_runs, ["segment_id"])
        .select("*", F.posexplode("runs").alias("index", "run_date"))
        .withColumn("previous_run", F.get("runs", F.col("index") - 1))
        .filter(is_member != was_member)
        .withColumn("change", F.when(is_member, "appeared").otherwise("vanished"))
        .select("segment_id", "run_date", "profile_id", "previous_run", "change")
    )
