"""Compute exact token counts in one map-side pass by looking up each pre-token's encoded length.

The first lookup tier is a compact hash table of the most frequent pre-tokens, broadcast to every
worker. The second is a per-worker cache that calls the tokenizer on a miss. Pre-tokens are never
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtally.llm.batches import limit_arrow_batch_size, text_slices, text_udf
from mailtally.llm.frames import AliasedFrame
from mailtally.llm.kernels.arrays import lengths_to_offsets
from mailtally.llm.kernels.pretokens import HashTable
from mailtally.llm.text import sanitize_utf8
from mailtally.llm.tokenizer import broadcast_tokenizer, get_worker_encoder

_SAMPLE_TASKS = 8
_MAX_TABLE_TOKEN_COUNT = np.iinfo(np.int8).max


def _get_most_frequent(partial_counts: list[pa.Table], max_entries: int) -> pa.Table:
    by_pretoken = pa.concat_tables(partial_counts).group_by(
        ["hash", "length"], use_threads=False
    )
    totals = by_pretoken.aggregate([("count", "sum")]).rename_columns(
        {"count_sum": "count"}
    )
    return totals.sort_by([("count", "descending")]).slice(0, max_entries)


def build_token_count_table(
    texts: DataFrame, tokenizer: Broadcast, max_entries: int, sample_docs: int
) -> HashTable:
    """Build a token count lookup table for the most frequent pre-tokens in a sample of ``text``.

    A fixed number of tasks each return their top ``max_entries`` pre-tokens, which bounds the data
    collected to the driver.
    """

    def count_pretokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_worker_encoder(tokenizer)
        partial_counts = []
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                spans = encoder.vocabulary.split(batch["text"][chunk])
                hashes, first_indices, counts = np.unique(
                    spans.hashes(encoder.key), return_index=True, return_counts=True
                )
                lengths = encoder.lengths(spans, first_indices, hashes)
                chunk_counts = pa.table(
                    dict(hash=hashes.view(np.int64), length=lengths, count=counts)
                )
                partial_counts.append(
                    chunk_counts.filter(lengths <= _MAX_TABLE_TOKEN_COUNT)
                )
            partial_counts = [_get_most_frequent(partial_counts, max_entries)]
        for totals in partial_counts:
            yield from totals.to_batches()

    limit_arrow_batch_size(texts.sparkSession)
    fraction = min(sample_docs / max(texts.count(), 1), 1.0)
    sample = texts.sample(fraction, seed=0).repartition(_SAMPLE_TASKS)
    task_counts = sample.mapInArrow(
        count_pretokens, "hash long, length long, count long"
    ).toArrow()
    top_pretokens = _get_most_frequent([task_counts], max_entries)
    table = HashTable.with_room(len(top_pretokens), np.int8)
    table.put(
        top_pretokens["hash"].to_numpy().view(np.uint64),
        top_pretokens["length"].to_numpy(),
    )
    return table


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text_column: str = "text",
    table_entries: int = 1 << 17,
    sample_docs: int = 10_000,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, computed over each row's full text, to ``docs``.

    Counts match the tokenizer's without added special tokens; a special token's string inside a
    text counts as that token. Null and empty texts have zero tokens. Duplicate rows are each
    counted, and empty input gives empty output. Other columns pass through unless they share a
    name with a result column.

    Args:
        tokenizer_path: A ``tokenizers`` JSON file or a SentencePiece model.
        table_entries: Maximum number of entries in the broadcast table, at 18 to 36 bytes each.
        sample_docs: Approximate number of documents sampled to build that table. This only affects
            performance, since every lookup miss is encoded.
    """
    aliased = AliasedFrame(docs)
    text = sanitize_utf8(aliased[text_column])
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    texts = aliased.rows.select(text.alias("text"))
    table = build_token_count_table(texts, tokenizer, table_entries, sample_docs)
    broadcast_table = spark.sparkContext.broadcast((table.keys, table.values))

    def count_batch_tokens(batch: pa.Array) -> pa.Array:
        encoder = get_worker_encoder(tokenizer)
        spans = encoder.vocabulary.split(batch)
        hashes = spans.hashes(encoder.key)
        lengths = HashTable(*broadcast_table.value).get(hashes).astype(np.int64)
        misses = np.flatnonzero(lengths < 0)
        lengths[misses] = encoder.lengths(spans, misses, hashes[misses])
        return pa.array(np.diff(lengths_to_offsets(lengths)[spans.first]))

    result_columns = {
        "n_bytes": F.octet_length(text).cast("long"),
        "n_tokens": text_udf(spark, count_batch_tokens, "long")(text),
    }
    return aliased.restore(
        aliased.rows.withColumns(result_columns), list(result_columns)
    )
