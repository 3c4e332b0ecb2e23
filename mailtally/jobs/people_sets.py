"""Append-only profile sets, stored as a profile id dictionary and one bitmap per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailtally.operators.bitmaps import to_bitmap_words, bitmap_union_over
from mailtally.operators.shaping import union_by_name
from mailtally.operators.skew import with_exclusive_running_total
from mailtally.storage.scratch import ScratchSpace
from mailtally.storage.table import Table

GROUP_KEYS = ["metric_id", "flow", "month"]
GROUP_SCHEMA = "metric_id string, flow string, month date"
_BITMAP_WORD_KEYS = [*GROUP_KEYS, "word"]

# Each group's bitmap is hashed into shards in runs of 1,024 words (65,536 profiles).
_NUM_SHARDS = 1024
_RUN_BITS = 10


class ProfileSets:
    """Distinct profiles per metric, flow and month, stored in side tables of ``owner``.

    Attributes:
        dictionary: Maps each ``profile_id`` to a ``person`` surrogate key. Keys are consecutive and
            immutable, and profiles first seen in the same load get adjacent keys.
        bitmaps: Each group's bitmap words. A bit is stored once, under the load that first set it,
            so rows are never rewritten. Partitioned by month and sorted by ``shard``.
    """

    def __init__(self, owner: Table) -> None:
        self.dictionary = owner.side_table(
            "persons", "profile_id string, person bigint"
        )
        schema = f"{GROUP_SCHEMA}, shard int, word bigint, bits bigint, load date"
        self.bitmaps = owner.side_table(
            "bitmaps", schema, partition_by="month", sort_by=["shard"], rebalance=False
        )

    def _enrol(self, profiles: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Assign surrogate keys to new profiles and return the keys of all ``profiles``."""
        dictionary = self.dictionary.read()
        # Spark broadcasts a small set of profiles, which avoids shuffling the dictionary.
        existing = scratch.write(dictionary.join(profiles, "profile_id", "left_semi"))
        new_profiles = profiles.join(existing, "profile_id", "left_anti")
        indexed = with_exclusive_running_total(
            new_profiles, [], ["load", "profile_id"], F.lit(1), "place", scratch
        )
        new_profiles = indexed.select(
            "profile_id", (F.col("place") + dictionary.count()).alias("person")
        )
        self.dictionary.append(new_profiles)
        return existing.unionByName(new_profiles)

    def _words_of(self, observations: DataFrame, scratch: ScratchSpace) -> DataFrame:
        profiles = scratch.write(
            observations.groupBy("profile_id").agg(F.min("load").alias("load"))
        )
        encoded = observations.join(self._enrol(profiles, scratch), "profile_id")
        run_hash = F.xxhash64("metric_id", "flow", F.shiftright("word", _RUN_BITS))
        return to_bitmap_words(encoded, ["load", *GROUP_KEYS]).withColumn(
            "shard", F.pmod(run_hash, _NUM_SHARDS)
        )

    def touched_by(self, words: DataFrame) -> DataFrame:
        """Return the stored rows matching ``words``, pruning the scan to their months and shards."""
        shards_by_month = words.groupBy("month").agg(F.collect_set("shard")).collect()
        shard = F.col("shard")
        scans = [
            self.bitmaps.read([month]).filter(shard.isin(shards))
            for month, shards in shards_by_month
        ]
        return union_by_name(scans or [self.bitmaps.read([])]).join(
            words, _BITMAP_WORD_KEYS, "left_semi"
        )

    def add(self, observations: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Add rows of ``load``, group keys and ``profile_id``, and return their bitmap words.

        A word's ``own`` bits mark the profiles first added by its load, in this or an earlier run.
        This is idempotent: adding the same observations again stores nothing and returns the same
        ``own`` bits.
        """
        words = scratch.write(self._words_of(observations, scratch))
        combined = union_by_name(
            [words.withColumnRenamed("bits", "offered"), self.touched_by(words)]
        )
        by_load = combined.groupBy(*_BITMAP_WORD_KEYS, "shard", "load").agg(
            *(F.zeroifnull(F.bit_or(name)).alias(name) for name in ("offered", "bits"))
        )
        word_window = Window.partitionBy(*_BITMAP_WORD_KEYS)
        prior_loads_window = word_window.orderBy("load").rowsBetween(
            Window.unboundedPreceding, -1
        )
        seen_bits = bitmap_union_over("bits", word_window).bitwiseOR(
            bitmap_union_over("offered", prior_loads_window)
        )
        attributed_words = scratch.write(
            by_load.withColumn(
                "new", F.col("offered").bitwiseAND(F.bitwise_not(seen_bits))
            )
            .selectExpr(*_BITMAP_WORD_KEYS, "shard", "new", "bits | new as own", "load")
            .sortWithinPartitions("load")
        )
        new_words = attributed_words.filter("new != 0").withColumnRenamed("new", "bits")
        self.bitmaps.append(new_words.repartition("month", "shard"))
        return attributed_words
