"""Substring deduplication: remove passages seen earlier in the corpus, using an FM-index per shard.

Querying every shard with every document would be quadratic in corpus size. Instead, the corpus is
sharded by content: each word window is routed by an anchor computed from the window alone, so all
its occurrences land in the same shard.

1. Split documents into passages whose windows share an anchor. A passage with a unique anchor
   contains no duplicates, so its words are never shuffled.
2. Route every occurrence of the remaining candidate passages to its anchor's shard. Passages with
   a hot anchor are searched map-side first to avoid skewed shards.
3. Index each shard and stream its passages through the index. Their matching statistics identify
   the windows that also occur earlier.
4. Remove exactly those windows from their documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtally.llm.batches import (
    limit_arrow_batch_size,
    text_slices,
    text_udf,
    rebatch_by_key,
)
from mailtally.llm.frames import AliasedFrame
from mailtally.llm.kernels.windows import (
    split_anchored_passages,
    cut_repeats,
    unmasked_windows,
    find_duplicate_windows,
    extract_candidate_passages,
)
from mailtally.operators.skew import salted_join
from mailtally.storage.scratch import ScratchSpace, checkpointed

RESULT_COLUMNS = ("kept_text", "n_words", "n_removed", "removed_spans")

_RESULT_TYPE = """struct<kept_text: string, n_words: bigint, n_removed: bigint,
    removed_spans: array<struct<start: bigint, end: bigint>>>"""
# Documents are ordered by id, with a hash of the text as the tiebreaker.
_DOCUMENT_KEY = ["id", "tie"]
_POSITION_KEY = [*_DOCUMENT_KEY, "start"]
# A routed row holds either a passage to search or a mask of duplicates already found.
_ROUTED_SCHEMA = "id long, tie long, start int, anchor long, passage string, mask int"
_HOT_ANCHOR_PASSAGES = 50_000
_MAX_ID = (1 << 63) - 1


def _find_candidate_passages(texts: DataFrame, window: int, crowd: int) -> DataFrame:
    """Return the passages whose anchor occurs more than once, grouped by document."""

    def assign_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                passages = split_anchored_passages(batch["text"][chunk], window)
                doc_indices = passages.pop("text")
                doc_keys = {
                    name: batch[name][chunk].take(doc_indices) for name in _DOCUMENT_KEY
                }
                yield pa.record_batch(doc_keys | passages)

    with ScratchSpace() as scratch:
        schema = "id long, tie long, start int, windows int, anchor long"
        passages = scratch.write(texts.mapInArrow(assign_anchors, schema))
        counts = passages.groupBy("anchor").count().filter("count > 1")
        shared_anchors = scratch.write(
            counts.select("anchor", (F.col("count") > crowd).alias("crowded"))
        )
        candidate = F.struct("start", "windows", "anchor", "crowded")
        by_document = salted_join(passages, shared_anchors, ["anchor"]).groupBy(
            *_DOCUMENT_KEY
        )
        return checkpointed(by_document.agg(F.collect_set(candidate).alias("suspects")))


def _search_shard(
    shard: pa.RecordBatch, window: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return a shard's passages, sorted and deduplicated by corpus position, and their masks."""
    shard = shard.sort_by([(name, "ascending") for name in _POSITION_KEY])
    key_changed = np.any(
        [np.diff(shard[name].to_numpy()) != 0 for name in _POSITION_KEY], axis=0
    )
    shard = shard.filter(np.append(True, key_changed))
    return shard, find_duplicate_windows(shard["passage"], window)


def _build_routed_batch(
    rows: pa.RecordBatch, overrides: Mapping[str, object]
) -> pa.RecordBatch:
    defaults = {
        "passage": pa.nulls(len(rows), pa.string()),
        "mask": np.zeros(len(rows), np.int32),
    }
    return pa.record_batch(
        {name: rows[name] for name in [*_POSITION_KEY, "anchor"]} | defaults | overrides
    )


def _redistribute_hot_anchors(
    crowd: pa.RecordBatch, window: int
) -> Iterator[pa.RecordBatch]:
    """Find duplicates in hot-anchor passages locally, then route remaining windows by their hash.

    A frequent window is therefore sent to its hash's shard only once per batch of documents.
    """
    crowd, masks = _search_shard(crowd, window)
    shuffle_keys = pc.add(pc.bit_wise_xor(crowd["id"], crowd["tie"]), crowd["start"])
    yield _build_routed_batch(crowd, {"anchor": shuffle_keys, "mask": masks}).filter(
        masks != 0
    )
    first_occurrences = unmasked_windows(crowd["passage"], masks, window)
    rows = crowd.take(first_occurrences.pop("owner"))
    starts = pc.add(rows["start"], first_occurrences.pop("shift"))
    yield _build_routed_batch(rows, {"start": starts, **first_occurrences})


def _find_duplicate_windows(candidate_docs: DataFrame, window: int) -> DataFrame:
    """Return each document's masks of candidate windows that also occur earlier in the corpus.

    A shard is one Arrow batch of complete anchor groups, which keeps each index small regardless
    of task size.
    """

    def extract_passages(batch: pa.RecordBatch) -> pa.RecordBatch:
        passages = extract_candidate_passages(batch["text"], batch["suspects"], window)
        doc_indices = passages.pop("text")
        return pa.record_batch(
            {name: batch[name].take(doc_indices) for name in _DOCUMENT_KEY} | passages
        )

    def route_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passages = pa.concat_batches(
                [extract_passages(batch[s]) for s in text_slices(batch["text"])]
            )
            regular = passages.filter(pc.invert(passages["crowded"]))
            hot = passages.filter(passages["crowded"])
            yield _build_routed_batch(regular, {"passage": regular["passage"]})
            for start in range(0, len(hot), _HOT_ANCHOR_PASSAGES):
                yield from _redistribute_hot_anchors(
                    hot.slice(start, _HOT_ANCHOR_PASSAGES), window
                )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "anchor"):
            yield batch.filter(batch["passage"].is_null()).select(
                [*_POSITION_KEY, "mask"]
            )
            if len(shard := batch.drop_null()):
                shard, masks = _search_shard(shard, window)
                with_masks = shard.select(_POSITION_KEY).append_column(
                    "mask", pa.array(masks)
                )
                yield with_masks.filter(masks != 0)

    return (
        candidate_docs.mapInArrow(route_passages, _ROUTED_SCHEMA)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(search_partition, "id long, tie long, start int, mask int")
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.collect_set(F.struct("start", "mask")).alias("repeats"))
    )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    crowd: int = 1_000,
) -> DataFrame:
    """Add ``kept_text``, ``n_words``, ``n_removed`` and ``removed_spans`` to ``docs``.

    A word is removed if it is part of ``window`` consecutive words that also occur earlier, either
    in a document with a smaller integer id or in the same document. Windows are compared word by
    word against the original input. Spans are half-open ranges of word indices.

    Null texts and texts shorter than a window are unchanged; long texts are searched in full. Null
    ids sort last, and different texts with the same id are ordered by hash. Duplicate rows count
    as one document and all get its result. Empty input gives empty output. Other columns pass
    through unless they share a name with a result column.

    Args:
        crowd: Hot-anchor threshold. Passages whose anchor occurs more often than this are
            distributed across all shards. This does not affect the result.
    """
    aliased = AliasedFrame(docs)
    text = aliased[text_column].cast("string")
    doc_id = F.coalesce(aliased[id_column].cast("long"), F.lit(_MAX_ID))
    rows = aliased.rows.withColumns({"id": doc_id, "tie": F.xxhash64(text)})
    texts = rows.select(*_DOCUMENT_KEY, text.alias("text"))
    limit_arrow_batch_size(docs.sparkSession)

    candidates = _find_candidate_passages(texts, window, crowd)
    with ScratchSpace() as scratch:
        # Duplicate rows share a join key, which can cause skew.
        doc_keys = scratch.write(rows.select(*_DOCUMENT_KEY))
        candidate_docs = salted_join(texts, candidates, _DOCUMENT_KEY, census=doc_keys)
        duplicates = checkpointed(_find_duplicate_windows(candidate_docs, window))
        annotated = salted_join(rows, duplicates, _DOCUMENT_KEY, "left", doc_keys)

    dedup_udf = text_udf(
        docs.sparkSession, partial(cut_repeats, window=window), _RESULT_TYPE
    )
    annotated = annotated.withColumn("cut", dedup_udf(text, "repeats"))
    return aliased.restore(annotated.select("*", "cut.*"), RESULT_COLUMNS)
