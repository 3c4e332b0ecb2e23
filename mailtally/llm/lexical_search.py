"""Exact batch BM25 top-k search over a corpus, using dual-tree pruning.

1. Query items are processed in size-bounded blocks. One pass converts each document to a sparse
   vector over the block's vocabulary, and corpus statistics are aggregated from those vectors.
2. Each task builds a tree of per-term maxima over a batch of vectors and traverses it against the
   item tree. Node pairs whose upper bound cannot reach their items' lowest kth score are pruned.
3. Documents are searched in random waves, each 16 times larger than the last. Every task starts
   with the kth scores from all earlier waves as thresholds, so it prunes more, and a whole wave
   emits only about 16 * k documents per item, regardless of corpus size.

Texts and vectors are never shuffled. Scores are integers, so summation order does not affect them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailtally.llm.batches import limit_arrow_batch_size, text_slices
from mailtally.llm.frames import AliasedFrame
from mailtally.llm.kernels.arrays import (
    from_bytes,
    lengths_to_offsets,
    segment_ids,
    find_byte_runs,
    text_bytes,
)
from mailtally.llm.kernels.dual_tree import TopK, TreeLevel, build_tree_levels, search
from mailtally.llm.text import sanitize_utf8
from mailtally.operators.shaping import union_by_name
from mailtally.storage.scratch import ScratchSpace, checkpointed

_IS_TERM_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_MAX_ID = (1 << 63) - 1
_HIT_BYTES = 16
_WAVE_GROWTH = 16
_FIRST_WAVE_DOCUMENTS = 1024
_HITS_SCHEMA = "item long, id long, score long"


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 scoring, with ``k1`` in tenths and ``b`` in hundredths."""

    k1_tenths: int = 20
    b_hundredths: int = 50

    def weights(self, holders: np.ndarray, num_docs: int) -> np.ndarray:
        """Return IDF weights in thousandths, given the document frequencies in ``holders``."""
        ratios = (
            (2 * num_docs + 2) / (2 * doc_freq + 1) for doc_freq in holders.tolist()
        )
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def norms(self, lengths: np.ndarray, num_docs: int, terms: int) -> np.ndarray:
        """Return document length norms in hundredths. Intermediate products may exceed 64 bits."""
        b = self.b_hundredths
        return (100 - b + lengths.astype(object) * (b * num_docs) // terms).astype(
            np.int64
        )

    def impacts(self, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the saturated term-frequency factors in millionths."""
        return 10**9 * counts // (1000 * counts + self.k1_tenths * norms)


def _extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts, returning a flat array of terms and the term count of each text."""
    data, offsets = text_bytes(pc.ascii_lower(texts))
    spans = find_byte_runs(data, offsets, term_mask := _IS_TERM_BYTE[data])
    terms = from_bytes(
        data[term_mask], lengths_to_offsets(spans.ends - spans.starts), pa.string()
    )
    return terms, np.diff(spans.first)


def _term_frequencies(
    text: np.ndarray, term: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (text, term) pairs and their counts."""
    packed_keys, counts = np.unique(text << 32 | term, return_counts=True)
    return packed_keys >> 32, packed_keys.astype(np.int32), counts


def _build_term_vectors(texts: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Compute ``length`` and vocabulary term ``counts`` for each document with at least one term."""

    def vectorize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens, lengths = _extract_terms(batch["text"])
        term_ids = pc.index_in(tokens, vocabulary.value).fill_null(-1).to_numpy()
        text, term, count = _term_frequencies(
            segment_ids(lengths)[term_ids >= 0], term_ids[term_ids >= 0]
        )
        offsets = np.searchsorted(text, np.arange(len(batch) + 1)).astype(np.int32)
        columns = {
            "id": batch["id"],
            "length": lengths,
            "terms": pa.ListArray.from_arrays(offsets, term),
            "counts": pa.ListArray.from_arrays(offsets, count.astype(np.int32)),
        }
        return pa.record_batch(columns).filter(lengths > 0)

    def vectorize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            vectorize_batch(batch[part])
            for batch in batches
            for part in text_slices(batch["text"])
        )

    vectors = texts.mapInArrow(
        vectorize_partition, "id long, length long, terms array<int>, counts array<int>"
    )
    return vectors.withColumn(
        "wave", F.floor(-F.log(float(_WAVE_GROWTH), 1 - F.rand(seed=0)))
    )


def _assign_leaves(
    vector: np.ndarray, term: np.ndarray, frequency: np.ndarray, size: np.ndarray
) -> np.ndarray:
    """Return each vector's leaf index, ordering by most frequent term and then by size.

    That term indicates the language or type of text, so grouping by it gives tight upper bounds.
    """
    top_terms = np.zeros(len(size), np.int64)
    np.maximum.at(top_terms, vector, frequency << 32 | term)
    return np.argsort(np.lexsort((size, top_terms.astype(np.int32))))


def _search_wave(
    vectors: DataFrame, block: Broadcast, thresholds: Broadcast, k: int, scorer: Bm25
) -> DataFrame:
    """Return each partition's top-k hits per item among those that beat ``thresholds``."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_levels, num_docs, total_terms = block.value
        item_tree = [TreeLevel(*level) for level in item_levels]
        top_k = TopK(k, *thresholds.value)
        for batch in batches:
            sizes = pc.list_value_length(batch["terms"]).to_numpy()
            vector = segment_ids(sizes)
            term = batch["terms"].flatten().to_numpy()
            counts = batch["counts"].flatten().to_numpy().astype(np.int64)
            norms = scorer.norms(batch["length"].to_numpy(), num_docs, total_terms)
            leaves = _assign_leaves(vector, term, counts, sizes)
            doc_tree = build_tree_levels(
                leaves[vector], term, scorer.impacts(counts, norms[vector])
            )
            search(
                item_tree, doc_tree, batch["id"].to_numpy()[np.argsort(leaves)], top_k
            )
        yield pa.record_batch(top_k.found())

    return vectors.drop("wave").mapInArrow(search_partition, _HITS_SCHEMA)


def _search_block(texts: DataFrame, items: pa.Table, k: int, scorer: Bm25) -> DataFrame:
    """Return the ranked hits for each ``row`` in a block of query items."""
    spark = texts.sparkSession
    broadcast = spark.sparkContext.broadcast
    tokens, lengths = _extract_terms(items["text"].combine_chunks())
    encoded = pc.dictionary_encode(tokens)
    item, term, _ = _term_frequencies(segment_ids(lengths), encoded.indices.to_numpy())

    with ScratchSpace() as scratch:
        vectors = scratch.write(
            _build_term_vectors(texts, broadcast(encoded.dictionary)), "wave"
        )
        num_docs, total_terms = vectors.agg(F.count("*"), F.sum("length")).first()
        doc_counts = (
            vectors.select(F.explode("terms").alias("term"))
            .groupBy("term")
            .count()
            .toArrow()
        )
        doc_freqs = np.zeros(len(encoded.dictionary), np.int64)
        doc_freqs[doc_counts["term"].to_numpy()] = doc_counts["count"].to_numpy()

        freq_ranks = np.argsort(np.argsort(doc_freqs))
        leaves = _assign_leaves(item, term, freq_ranks[term], lengths)
        item_tree = build_tree_levels(
            leaves[item], term, scorer.weights(doc_freqs, num_docs)[term]
        )
        block = broadcast(
            ([tuple(level) for level in item_tree], num_docs, total_terms)
        )

        rank = F.row_number().over(
            Window.partitionBy("item").orderBy(F.desc("score"), "id")
        )
        first_wave = int(
            math.log(max(num_docs / _FIRST_WAVE_DOCUMENTS, 1), _WAVE_GROWTH)
        )
        thresholds, top_hits = np.zeros((2, len(items)), np.int64), None
        for wave in range(first_wave, -1, -1):
            wave_vectors = vectors.filter(F.least("wave", F.lit(first_wave)) == wave)
            hits = _search_wave(wave_vectors, block, broadcast(thresholds), k, scorer)
            hits = hits if top_hits is None else hits.unionByName(top_hits.drop("rank"))
            top_hits = scratch.write(
                hits.withColumn("rank", rank).filter(F.col("rank") <= k)
            )
            if wave:
                kth = top_hits.filter(F.col("rank") == k).toArrow()
                thresholds[:, kth["item"].to_numpy()] = (
                    kth["score"].to_numpy(),
                    kth["id"].to_numpy(),
                )
        item_rows = spark.createDataFrame(
            pa.table({"item": leaves, "row": items["row"]})
        )
        return checkpointed(top_hits.join(item_rows, "item").drop("item"))


def _iter_item_blocks(items: DataFrame, k: int, block_bytes: int) -> Iterator[pa.Table]:
    """Yield blocks of items that either fit within ``block_bytes`` or contain a single item."""
    size = F.sum(F.octet_length("text").cast("long") + _HIT_BYTES * k)
    pending = [(items, 0)]
    while pending:
        block, depth = pending.pop()
        count, total_bytes = block.agg(F.count("*"), size).first()
        if count > 1 and total_bytes > block_bytes:
            num_buckets = min(math.ceil(1.25 * total_bytes / block_bytes), count)
            bucket = F.pmod(F.xxhash64("row", F.lit(depth)), num_buckets)
            pending += [
                (block.filter(bucket == i), depth + 1) for i in range(num_buckets)
            ]
        elif count:
            yield block.select("row", "text").toArrow()


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 50,
    scorer: Bm25 = Bm25(),
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return each item's top ``k`` hits as ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each
    item's terms are deduplicated. Only positive scores are returned, with ties broken by ascending
    integer id, nulls last.

    Texts are never truncated. A null or empty text has no terms: such documents are excluded from
    results and corpus statistics, and such items return no hits. Every row is a separate document
    or item, including duplicates and rows with a null id. If either input is empty, so is the
    result. Other columns are ignored, regardless of their names.

    Args:
        block_bytes: Maximum bytes of item texts and hits to collect and broadcast at a time. Each
            block requires one pass over the corpus. Does not affect the result.
    """
    if k < 1:
        raise ValueError(f"at least one document must be asked for, not {k}")
    corpus = AliasedFrame(docs)
    queries = AliasedFrame(items)
    texts = corpus.rows.select(
        F.coalesce(corpus[id_column].cast("long"), F.lit(_MAX_ID)).alias("id"),
        sanitize_utf8(corpus[text_column]).alias("text"),
    )
    indexed_items = checkpointed(
        queries.rows.select(
            F.monotonically_increasing_id().alias("row"),
            queries[item_id_column].alias("item_id"),
            sanitize_utf8(queries[item_text_column]).alias("text"),
        )
    )
    limit_arrow_batch_size(docs.sparkSession)
    block_hits = [
        _search_block(texts, block, k, scorer)
        for block in _iter_item_blocks(indexed_items, k, block_bytes)
    ]
    empty_hits = indexed_items.selectExpr(
        "row", "0 AS rank", "0L AS id", "0L AS score"
    ).limit(0)
    hits = union_by_name(block_hits or [empty_hits]).join(indexed_items, "row")
    return hits.select(
        "item_id", "rank", F.nullif("id", F.lit(_MAX_ID)).alias("doc_id"), "score"
    )
