"""Near-duplicate detection by weighted Jaccard similarity over multisets of word shingles.

1. Collapse identical texts into one node with one BagMinHash signature.
2. Build candidate groups from nodes that share an LSH band and match on enough of the remaining
   signature registers. This step shuffles no text.
3. Verify the exact multiset overlap within each candidate group. Large groups that do not cluster
   around a single text, such as templated pages, are first split using exact bounds.
4. Compute the duplicate clusters as the connected components of the verified edges.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailtally.llm.batches import text_slices, text_udf
from mailtally.llm.components import connected_components
from mailtally.llm.frames import AliasedFrame, lookup_join, mark_kept
from mailtally.llm.kernels.arrays import from_bytes
from mailtally.llm.kernels.bag_minhash import (
    WeightedJaccardIndex,
    band_hashes,
    shingle_bags,
    compute_signatures,
)
from mailtally.llm.linking import spanning_links
from mailtally.llm.text import hash_text, null_to_empty, word_count
from mailtally.operators.skew import salted_join
from mailtally.storage.scratch import ScratchSpace, checkpointed

# Sketch match margin. A pair at the threshold is missed with probability below 1 in 100,000.
_NUM_STD_DEVS = 4.75
# Per-row overhead added to a text's byte size, which caps the number of short texts in a tile.
_ROW_BYTES = 512
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle. Matching is exact and case-sensitive.
        threshold: Minimum weighted Jaccard similarity for two texts to be near duplicates.
        bands, band_registers: Signature dimensions. A pair with similarity ``s`` shares no band
            with probability ``(1 - s**band_registers)**bands``: by default 6 in 100,000 at 0.8.
        block_bytes: Approximate bytes of one group's text per block. Signature blocks are an
            eighth of this size. Does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_registers: int = 6
    block_bytes: int = 2 << 20

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    def sign(self, texts: pa.Array) -> pa.Array:
        """Compute each text's band hashes and a sketch with one byte per register."""
        registers = compute_signatures(
            shingle_bags(texts, self.shingle_words), self.registers
        )
        row_offsets = np.arange(len(texts) + 1, dtype=np.int32)
        hashes = band_hashes(registers, self.bands).view(np.int64).ravel()
        sketches = from_bytes(
            registers.astype(np.uint8), row_offsets * self.registers, pa.binary()
        )
        buckets = pa.ListArray.from_arrays(row_offsets * self.bands, hashes)
        return pa.StructArray.from_arrays([buckets, sketches], ["buckets", "sketch"])

    def match_sketches(self, sketches: pa.Array) -> Callable[[int], np.ndarray]:
        """Return a function that maps a sketch index to a mask of its candidate near duplicates."""
        std_dev = math.sqrt(self.threshold * (1 - self.threshold) * self.registers)
        min_matches = self.threshold * self.registers - _NUM_STD_DEVS * std_dev
        matrix = np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(
            len(sketches), -1
        )
        return (
            lambda index: (matrix == matrix[index]).sum(axis=1, dtype=np.uint16)
            >= min_matches
        )

    def match_texts(self, texts: pa.Array) -> Callable[[int], np.ndarray]:
        """Return a function that maps a text index to a mask of its verified near duplicates."""
        jaccard_index = WeightedJaccardIndex(shingle_bags(texts, self.shingle_words))
        return lambda index: jaccard_index.similarity(index) >= self.threshold


def _build_signature_nodes(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text with its signature, row count and minimum id."""
    return_type = "struct<buckets: array<bigint>, sketch: binary>"
    signature = text_udf(rows.sparkSession, similarity.sign, return_type)("text")
    return (
        rows.select("digest", "id", signature.alias("signature"))
        .groupBy("digest")
        .agg(
            F.min("id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("signature.buckets").alias("buckets"),
            F.first("signature.sketch").alias("sketch"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _find_bucket_collisions(nodes: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the nodes that share an LSH bucket, with their ``groups`` and ``centrality``.

    Centrality is the total size of a node's shared buckets. A group id is a hash of its members,
    so buckets from different bands that contain the same nodes are searched only once.
    """
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    buckets = node_buckets.groupBy("bucket").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("group")
    )
    shared_buckets = scratch.write(buckets.filter("size > 1"))
    collisions = (
        salted_join(node_buckets, shared_buckets, ["bucket"])
        .groupBy("node")
        .agg(F.collect_set("group").alias("groups"), F.sum("size").alias("centrality"))
    )
    return scratch.write(
        collisions.join(nodes.select("node", "digest", "sketch"), "node")
    )


def _with_roots(components: DataFrame) -> DataFrame:
    roots = components.select(F.col("root").alias("node"), "root").distinct()
    return components.unionByName(roots).withColumnRenamed("root", "group")


def _build_candidate_groups(
    nodes: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Assign each node that may have a near duplicate to a ``group`` with all its candidates."""

    def link_to_hub(large_groups: DataFrame) -> DataFrame:
        # Pairwise sketch comparison would be quadratic, and the texts can be split in a single pass.
        return large_groups.filter("NOT settled").selectExpr(
            "group", "node", "hub AS other"
        )

    collisions = _find_bucket_collisions(nodes, scratch)
    members = collisions.select(
        F.explode("groups").alias("group"),
        "node",
        "centrality",
        F.col("sketch").alias("payload"),
        F.lit(similarity.registers).alias("weight"),
    )
    block_bytes = math.ceil(similarity.block_bytes / 8)
    candidate_edges = spanning_links(
        members, similarity.match_sketches, block_bytes, scratch, link_to_hub
    )
    components = _with_roots(connected_components(candidate_edges, scratch))
    return scratch.write(
        components.join(collisions.select("node", "digest", "centrality"), "node")
    )


def _filter_by_shingle_overlap(
    members: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Keep the members that share enough shingles with their group to have a near duplicate.

    Two multisets at threshold t overlap in t / (1 + t) of their combined size, so the shingles
    unique to a text give an upper bound, ``reach``, on the size of any match. The smaller text of
    a matching pair has a reach of at least its own size. This prunes large groups of templated
    pages without pairwise comparisons.
    """

    def count_shingle_nodes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["payload"]):
                bags = shingle_bags(batch["payload"][chunk], similarity.shingle_words)
                keys = (
                    bags.element.view(np.int64)
                    ^ batch["group"][chunk].to_numpy()[bags.bag]
                )
                keys, first_indices, node_counts = np.unique(
                    keys, return_index=True, return_counts=True
                )
                node_ids = batch["node"][chunk].take(bags.bag[first_indices])
                occurrences = bags.weight[first_indices]
                yield pa.record_batch(
                    dict(
                        shingle=keys,
                        holders=node_counts,
                        node=node_ids,
                        times=occurrences,
                    )
                )

    unshared_counts = (
        members.select("group", "node", "payload")
        .mapInArrow(
            count_shingle_nodes, "shingle long, holders long, node long, times long"
        )
        .groupBy("shingle")
        .agg(
            F.sum("holders").alias("holders"),
            *(F.max(c).alias(c) for c in ("node", "times")),
        )
        .filter("holders = 1")
        .groupBy("node")
        .agg(F.sum("times").alias("private"))
    )
    shingle_count = F.greatest(
        word_count(F.col("payload")) - similarity.shingle_words + 1, F.lit(1)
    )
    shared_count = F.col("size") - F.zeroifnull("private")
    bounds = scratch.write(
        members.select("group", "node", shingle_count.alias("size"))
        .join(unshared_counts, "node", "left")
        .withColumn(
            "reach",
            F.ceil(shared_count * (1 + 1 / similarity.threshold)) - F.col("size"),
        )
    )
    min_sizes = (
        bounds.filter("reach >= size")
        .groupBy("group")
        .agg(F.min("size").alias("smallest"))
    )
    min_match_size = F.greatest(
        "smallest", F.floor(F.col("size") * similarity.threshold)
    )
    bounds = lookup_join(bounds, scratch.write(min_sizes), ["group"])
    return members.join(
        bounds.filter(F.col("reach") >= min_match_size), "node", "left_semi"
    )


def _split_by_rare_shingles(
    members: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Split groups into subgroups with no matches between them, dropping singletons.

    Each multiset is sorted by shingle frequency, rarest first. At threshold t, the first shingle
    shared by a matching pair falls in the first 1 - t of both multisets, and in the first
    (1 - t) / (1 + t) of the smaller one. This is the prefix filter of Xiao, Wang, Lin and Yu,
    "Efficient Similarity Joins for Near Duplicate Detection", 2008.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["payload"]):
                bags = shingle_bags(batch["payload"][chunk], similarity.shingle_words)
                keys = (
                    bags.element.view(np.int64)
                    ^ batch["group"][chunk].to_numpy()[bags.bag]
                )
                node_ids = batch["node"][chunk].take(bags.bag)
                yield pa.record_batch(
                    dict(shingle=keys, node=node_ids, times=bags.weight)
                )

    texts = members.select("group", "node", "payload")
    shingles = scratch.write(
        texts.mapInArrow(explode_shingles, "shingle long, node long, times long")
    )
    shared_shingles = scratch.write(
        shingles.groupBy("shingle").count().filter("count > 1")
    )
    node_window = Window.partitionBy("node")
    prefix_fraction = 1 - similarity.threshold + _ROUNDING_TOLERANCE
    preceding_count = F.sum("times").over(
        node_window.orderBy("count", "shingle")
    ) - F.col("times")
    probe_prefixes = scratch.write(
        lookup_join(shingles, shared_shingles, ["shingle"], "left")
        .withColumn("depth", preceding_count / F.sum("times").over(node_window))
        .filter(F.isnotnull("count") & (F.col("depth") <= prefix_fraction))
    )
    index_prefixes = probe_prefixes.filter(
        F.col("depth") <= prefix_fraction / (1 + similarity.threshold)
    )
    shingle_index = scratch.write(
        index_prefixes.groupBy("shingle").agg(F.min("node").alias("other"))
    )
    edges = (
        lookup_join(probe_prefixes, shingle_index, ["shingle"])
        .select("node", "other")
        .filter("node != other")
    )
    subgroups = _with_roots(connected_components(edges.distinct(), scratch))
    return members.drop("group").join(subgroups, "node")


def _find_duplicate_clusters(
    rows: DataFrame,
    nodes: DataFrame,
    key_counts: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Map each ``digest`` in a multi-row cluster to its group, cluster id and cluster size."""

    def find_verified_edges(
        members: DataFrame, *large_group_handlers: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        matcher = similarity.match_texts
        block_bytes = similarity.block_bytes
        return spanning_links(
            members, matcher, block_bytes, scratch, *large_group_handlers
        )

    def split_and_verify(large_groups: DataFrame) -> DataFrame:
        candidates = scratch.write(
            _filter_by_shingle_overlap(
                large_groups.select(members.columns), similarity, scratch
            )
        )
        return find_verified_edges(
            scratch.write(_split_by_rare_shingles(candidates, similarity, scratch))
        )

    candidate_groups = _build_candidate_groups(nodes, similarity, scratch)
    texts = lookup_join(
        rows.select("digest", "text"), candidate_groups, ["digest"], census=key_counts
    )
    members = texts.select(
        "group",
        "node",
        "centrality",
        F.col("text").alias("payload"),
        (F.octet_length("text").cast("long") + _ROW_BYTES).alias("weight"),
    )
    members = scratch.write(members.dropDuplicates(["node"]))
    components = _with_roots(
        connected_components(find_verified_edges(members, split_and_verify), scratch)
    )

    clustered_nodes = scratch.write(
        nodes.join(components, "node", "left")
        .filter(F.col("group").isNotNull() | (F.col("copies") > 1))
        .select(
            "digest", "first_id", "copies", F.coalesce("group", "node").alias("group")
        )
    )
    clusters = clustered_nodes.groupBy("group").agg(
        F.min("first_id").alias("class_id"), F.sum("copies").alias("class_size")
    )
    return lookup_join(
        clustered_nodes.select("digest", "group"), scratch.write(clusters), ["group"]
    )


def _mark_duplicates(
    docs: AliasedFrame, similarity: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    text = docs[text_column]
    columns = {
        "id": docs[id_column],
        "text": null_to_empty(text),
        "digest": hash_text(text),
    }
    rows = docs.rows.withColumns(columns)
    with ScratchSpace() as scratch:
        nodes = scratch.write(_build_signature_nodes(rows, similarity))
        key_counts = nodes.select("digest", F.col("copies").alias("key_rows"))
        clusters = checkpointed(
            _find_duplicate_clusters(rows, nodes, key_counts, similarity, scratch)
        )
        clustered = lookup_join(
            rows.drop("text"), clusters, ["digest"], "left", key_counts
        )
    clustered = clustered.fillna({"class_size": 1}).withColumn(
        "class_id", F.coalesce("class_id", "id")
    )
    return mark_kept(clustered, "group", "class_id", rows.select("id"))


def mark_near_copies(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Mark near duplicates by adding ``class_id``, ``class_size`` and ``kept`` to ``docs``.

    A cluster contains the rows that are transitively connected as near duplicates. Its
    ``class_id`` is the minimum row id, and that row is kept. Null ids sort last, and exactly one
    row is kept on a tie, including between duplicate rows. The threshold is inclusive.

    A text shorter than one shingle only matches texts with the same words, so null, empty and
    blank texts form one cluster. Long texts are not truncated. Empty input returns an empty
    DataFrame. Other columns are passed through unless an output column has the same name.
    """
    aliased = AliasedFrame(docs)
    marked = _mark_duplicates(aliased, similarity, id_column, text_column)
    return aliased.restore(marked, ["class_id", "class_size", "kept"])


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop near duplicates, returning the rows kept by ``mark_near_copies`` unchanged."""
    aliased = AliasedFrame(docs)
    return aliased.restore(
        _mark_duplicates(aliased, similarity, id_column, text_column).filter("kept"), []
    )
