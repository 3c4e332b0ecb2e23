"""Align two tokenizations of a corpus and count the token pairs that share an end offset.

1. The first pass aligns every text, and each task counts its *links*: pairs of an A token and a B
   token that end at the same byte.
2. A minimal perfect hash is built over the distinct pairs. One token in each pair is a suffix of
   the other, so the number of pairs is bounded by the vocabularies, regardless of corpus size.
3. The partial counts become dense vectors indexed by that hash and are summed by tree reduction.
4. The second pass aligns the texts again and looks up their links in the broadcast vector.

Texts, tokens and individual links are never shuffled, and a hot pair causes no skew because it is
just one vector element.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtally.errors import DataQualityError
from mailtally.llm.batches import limit_arrow_batch_size, text_slices, text_udf
from mailtally.llm.frames import AliasedFrame
from mailtally.llm.kernels.perfect_hash import PerfectHash
from mailtally.llm.kernels.token_groups import AlignedBatch, TokenizerPair
from mailtally.llm.text import sanitize_utf8
from mailtally.llm.tokenizer import broadcast_tokenizer, get_worker_encoder
from mailtally.storage.scratch import staged

METRIC_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
FAN_IN = 16

_RESULT_TYPES = dict.fromkeys(METRIC_COLUMNS, "bigint") | {
    "groups": "string",
    "link_counts": "array<bigint>",
}


@dataclass(frozen=True)
class LinkCounts:
    """The result of ``count_links``. ``counts`` has one element per hash slot of ``pairs``."""

    tokenizers: Broadcast
    pairs: PerfectHash
    counts: np.ndarray

    def is_best(self) -> np.ndarray:
        """Return a mask, indexed by slot, of the pairs with the highest count for their B id."""
        b_ids = self.pairs.keys.astype(np.uint32)
        max_counts = np.zeros(int(b_ids.max(initial=0)) + 1, np.int64)
        np.maximum.at(max_counts, b_ids, self.counts)
        return self.counts == max_counts[b_ids]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary mapping: ``a_id``, ``b_id``, ``count`` and ``is_best``."""
        keys = self.pairs.keys
        ids = {"a_id": (keys >> 32).astype(np.int32), "b_id": keys.astype(np.int32)}
        metrics = {"count": self.counts, "is_best": self.is_best()}
        return spark.createDataFrame(pa.table(ids | metrics))


def _count_pairs_per_partition(texts: DataFrame, tokenizers: Broadcast) -> DataFrame:
    """Count the occurrences of each distinct token pair within each partition."""

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_worker_encoder(tokenizers, TokenizerPair)
        pairs = np.zeros(0, np.uint64)
        counts = np.zeros(0, np.int64)
        for texts in (batch["text"] for batch in batches):
            alignments = (
                AlignedBatch.of(texts[row_slice], encoder)
                for row_slice in text_slices(texts)
            )
            slice_counts = [
                np.unique(aligned.links(), return_counts=True) for aligned in alignments
            ]
            all_pairs, all_counts = map(
                np.concatenate, zip((pairs, counts), *slice_counts)
            )
            pairs, inverse = np.unique(all_pairs, return_inverse=True)
            np.add.at(counts := np.zeros(len(pairs), np.int64), inverse, all_counts)
        yield pa.record_batch({"pair": pairs.view(np.int64), "count": counts})

    limit_arrow_batch_size(texts.sparkSession)
    return texts.mapInArrow(count_pairs, "pair long, count long")


def _tree_sum(partial_counts: DataFrame, pair_hash: PerfectHash) -> np.ndarray:
    """Sum counts by slot with a tree reduction, merging about ``FAN_IN`` vectors per task."""
    broadcast_hash = partial_counts.sparkSession.sparkContext.broadcast(
        tuple(pair_hash)
    )
    num_slots = len(pair_hash.keys)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(num_slots, np.int64)
        for batch in batches:
            slots = PerfectHash(*broadcast_hash.value).slots(
                batch["pair"].to_numpy().view(np.uint64)
            )
            np.add.at(vector, slots, batch["count"].to_numpy())
        yield pa.record_batch({"vector": [vector.tobytes()]})

    def sum_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(num_slots, np.int64)
        for batch in batches:
            for partial_vector in batch["vector"]:
                vector += np.frombuffer(partial_vector.as_py(), np.int64)
        yield pa.record_batch({"vector": [vector.tobytes()]})

    vectors = partial_counts.mapInArrow(scatter, "vector binary")
    num_partitions = len(partial_counts.inputFiles())
    while (num_partitions := math.ceil(num_partitions / FAN_IN)) > 1:
        vectors = vectors.repartition(num_partitions).mapInArrow(
            sum_vectors, "vector binary"
        )
    (root,) = vectors.repartition(1).mapInArrow(sum_vectors, "vector binary").collect()
    return np.frombuffer(root.vector, np.int64)


def count_links(
    docs: DataFrame, tokenizer_a: str, tokenizer_b: str, text_column: str = "text"
) -> LinkCounts:
    """Count links, as defined by ``align_tokens``, over all full texts, including duplicate rows.

    Args:
        tokenizer_a, tokenizer_b: Paths to byte-level ``tokenizers`` files or SentencePiece models.
    """
    aliased = AliasedFrame(docs)
    texts = aliased.rows.select(sanitize_utf8(aliased[text_column]).alias("text"))
    tokenizers = broadcast_tokenizer(docs.sparkSession, tokenizer_a, tokenizer_b)
    max_pairs = TokenizerPair(*tokenizers.value["contents"]).most_links()
    with staged(_count_pairs_per_partition(texts, tokenizers)) as partial_counts:
        distinct_pairs = (
            partial_counts.select("pair")
            .distinct()
            .limit(max_pairs + 1)
            .toArrow()["pair"]
        )
        if len(distinct_pairs) > max_pairs:
            raise DataQualityError(
                f"more pairs are linked than the {max_pairs} that can end together"
            )
        pair_hash = PerfectHash.of(distinct_pairs.to_numpy().view(np.uint64))
        counts = (
            _tree_sum(partial_counts, pair_hash)
            if len(distinct_pairs)
            else np.zeros(0, np.int64)
        )
    return LinkCounts(tokenizers, pair_hash, counts)


def align_tokens(
    docs: DataFrame, links: LinkCounts, text_column: str = "text"
) -> DataFrame:
    """Add aligned token groups and alignment metrics to every row of ``docs``.

    Both tokenizers encode the full text, prefixed with one space and never truncated. Special token
    strings are treated as plain text. ``groups`` lists the ids between shared token boundaries, in
    the form ``a1,a2|b1;a3|b2,b3``. A group's last A and B ids form its link. ``link_counts`` holds
    each link's count in ``links`` (0 for an unseen pair), and ``count_sum`` is their sum.
    ``n_best`` is the number of links with the highest count for their B id, including ties.

    Null or empty texts, and texts whose bytes either tokenizer alters, have no tokens. Duplicate
    rows get identical results, and empty input yields empty output. Other columns are passed
    through, unless their name collides with an output column.
    """
    aliased = AliasedFrame(docs)
    spark = docs.sparkSession
    tokenizers = links.tokenizers
    # Unknown pairs map to slot -1, which selects the sentinel appended here.
    lookup_arrays = np.append(links.counts, 0), np.append(links.is_best(), False)
    broadcast_lookup = spark.sparkContext.broadcast(
        (tuple(links.pairs), *lookup_arrays)
    )

    def align(texts: pa.Array) -> pa.Array:
        encoder, (pairs, counts, is_best) = (
            get_worker_encoder(tokenizers, TokenizerPair),
            broadcast_lookup.value,
        )
        aligned = AlignedBatch.of(texts, encoder)
        slots = PerfectHash(*pairs).slots(aligned.links())
        link_counts = counts.take(slots)
        group_counts = np.diff(aligned.first_group)
        b_token_counts = aligned.sum_by_text(aligned.last_b - aligned.last_a)
        results = {
            "n_a": np.diff(aligned.first_code) - b_token_counts,
            "n_b": b_token_counts,
            "n_groups": group_counts,
            "n_links": group_counts,
            "n_best": aligned.sum_by_text(is_best.take(slots)),
            "count_sum": aligned.sum_by_text(link_counts),
            "groups": aligned.written(encoder.vocabulary.written_codes),
            "link_counts": pa.ListArray.from_arrays(aligned.first_group, link_counts),
        }
        return pa.record_batch(results).to_struct_array()

    result_type = f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in _RESULT_TYPES.items())}>"
    aligned = text_udf(spark, align, result_type)(sanitize_utf8(aliased[text_column]))
    aligned_docs = aliased.rows.withColumn("aligned", aligned).select(
        "*", F.col("aligned.*")
    )
    return aliased.restore(aligned_docs, list(_RESULT_TYPES))
