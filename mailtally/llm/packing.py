"""Pack documents into training sequences without splitting any document that fits in one.

``tokenize_into_pieces`` tokenizes, ``pack_pieces`` assigns pieces to sequences, and
``assemble_sequences`` concatenates each sequence's token ids. Packing uses only piece lengths.
Pieces are randomly assigned to shards of bounded size, so each shard has the corpus's length
distribution and packs about as efficiently as the full corpus would.

A source mix is already randomly sharded. ``pack_within_partitions`` and
``assemble_within_partitions`` process it partition by partition, which preserves its shard
assignments and avoids shuffling tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtally.errors import DataQualityError
from mailtally.llm.batches import limit_arrow_batch_size, text_slices, rebatch_by_key
from mailtally.llm.frames import AliasedFrame
from mailtally.llm.kernels.arrays import (
    from_bytes,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from mailtally.llm.kernels.bins import best_fit, improve_packing
from mailtally.llm.text import sanitize_utf8
from mailtally.llm.tokenizer import broadcast_tokenizer, get_worker_encoder
from mailtally.storage.scratch import checkpointed

SEQUENCE_TOKENS = 2048
SHARD_PIECES = 50_000
ID_TYPE = np.dtype("<u4")

_PACKING_BATCH_TOKENS = 1 << 24


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into pieces of ``capacity`` tokens.

    Returns the id column, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length`` and ``ids`` (binary, little-endian uint32). A document's last piece may be shorter.
    A null or empty text produces only ``end_id``. Each row is a separate document, even if its id
    is null or duplicated. Columns listed in ``keep`` follow the id column; others are dropped.
    Empty input returns an empty DataFrame.
    """
    aliased = AliasedFrame(docs)
    alias_to_name = {
        f"label_{index}": name for index, name in enumerate([id_column, *keep])
    }
    texts = aliased.rows.select(
        *(aliased[name].alias(alias) for alias, name in alias_to_name.items()),
        sanitize_utf8(aliased[text_column]).alias("text"),
    )
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = get_worker_encoder(tokenizer).encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype(ID_TYPE, copy=False)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = segment_ids(piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        piece_lengths = np.minimum(
            doc_lengths[doc_indices] - piece_indices * capacity, capacity
        )
        columns = {
            **{alias: batch[alias].take(doc_indices) for alias in alias_to_name},
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": piece_lengths,
            "ids": from_bytes(
                ids, lengths_to_offsets(piece_lengths) * ID_TYPE.itemsize, pa.binary()
            ),
        }
        return pa.record_batch(columns)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            tokenize_batch(batch[chunk])
            for batch in batches
            for chunk in text_slices(batch["text"])
        )

    schema = f"{texts.drop('text').schema.toDDL()}, piece int, start long, length long, ids binary"
    return texts.mapInArrow(tokenize_partition, schema).withColumnsRenamed(
        alias_to_name
    )


def _assign_sequence_offsets(
    row_ids: np.ndarray, lengths: np.ndarray, capacity: int
) -> dict[str, np.ndarray]:
    """Bin-pack the pieces and return the ``sequence_id`` and ``offset`` for each ``row``."""
    length_list = lengths.tolist()
    bins = improve_packing(best_fit(length_list, capacity), length_list, capacity)
    order = np.fromiter(chain.from_iterable(bins), np.int64)
    piece_counts = np.fromiter(map(len, bins), np.int64)
    bin_starts = np.repeat(lengths_to_offsets(piece_counts)[:-1], piece_counts)
    offsets = lengths_to_offsets(lengths[order])[:-1]
    # Use the first row id as the sequence id because it is unique across shards.
    return {
        "row": row_ids[order],
        "sequence_id": row_ids[order[bin_starts]],
        "offset": offsets - offsets[bin_starts],
    }


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    length_column: str = "length",
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, laying pieces out contiguously from 0.

    Each shard of about ``shard_pieces`` rows is packed with best fit, then improved by swapping
    pieces between underfilled sequences. Duplicate rows and equal-length pieces are assigned
    individually. Raises ``DataQualityError`` if a length is null or outside 1 to ``capacity``.
    Empty input returns an empty DataFrame. Other columns are passed through unless an output
    column has the same name.
    """
    aliased = AliasedFrame(pieces)
    length = aliased[length_column].cast("long")
    indexed = checkpointed(
        aliased.rows.withColumn("row", F.monotonically_increasing_id())
    )
    total_count, valid_count = indexed.agg(
        F.count("*"), F.count_if(length.between(1, capacity))
    ).first()
    if valid_count < total_count:
        raise DataQualityError(
            f"{total_count - valid_count} pieces have no length from 1 to {capacity}"
        )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("row")
        return pa.table(
            _assign_sequence_offsets(
                shard["row"].to_numpy(), shard["length"].to_numpy(), capacity
            )
        )

    num_shards = max(math.ceil(total_count / shard_pieces), 1)
    assignments = (
        indexed.select("row", length.alias("length"))
        .groupBy(F.pmod(F.xxhash64("row"), num_shards))
        .applyInArrow(pack_shard, "row long, sequence_id long, offset long")
    )
    return aliased.restore(indexed.join(assignments, "row"), ["sequence_id", "offset"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``length`` and piece start ``offsets``.

    Group size is bounded because a sequence cannot have more pieces than tokens. If any piece has
    null ids, the sequence's ids are null. Other columns are dropped. Empty input returns an empty
    DataFrame.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences = packed.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("length")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        "length",
        ids.alias("ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _iter_packing_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Batch consecutive pieces by shard, flushing once the piece or token limit is reached."""
    buffer, num_pieces, num_tokens = [], 0, 0
    for batch in filter(len, batches):
        boundaries = np.flatnonzero(np.diff(batch["shard"].to_numpy())) + 1
        for chunk in (
            batch[start:stop] for start, stop in pairwise([0, *boundaries, len(batch)])
        ):
            is_full = num_pieces >= SHARD_PIECES or num_tokens >= _PACKING_BATCH_TOKENS
            if buffer and (is_full or buffer[0]["shard"][0] != chunk["shard"][0]):
                yield pa.concat_batches(buffer)
                buffer, num_pieces, num_tokens = [], 0, 0
            buffer.append(chunk)
            num_pieces = num_pieces + len(chunk)
            num_tokens = num_tokens + chunk["length"].to_numpy().sum()
    if buffer:
        yield pa.concat_batches(buffer)


def pack_within_partitions(
    pieces: DataFrame, alike: Sequence[str], capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Pack pieces like ``pack_pieces``, but within each partition.

    Expects the output of ``tokenize_into_pieces`` with a ``shard`` column. Consecutive pieces from
    the same shard are packed together, and null is treated as its own shard. Pieces with equal
    values in the ``alike`` columns are duplicates and never share a sequence. Output rows are
    grouped by sequence, and sequences follow the input order of their first pieces.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_packing_batches(batches):
            row_ids, lengths, content_hashes = (
                batch[n].to_numpy() for n in ("row", "length", "content")
            )
            # Keep duplicates apart by packing the nth occurrence of each piece in round n.
            occurrence, (_, copy_counts) = np.empty_like(row_ids), np.unique(
                content_hashes, return_counts=True
            )
            occurrence[np.argsort(content_hashes, kind="stable")] = concat_ranges(
                0, copy_counts
            )
            rounds = np.split(
                np.argsort(occurrence, kind="stable"),
                np.cumsum(np.bincount(occurrence))[:-1],
            )
            results = [
                pa.record_batch(
                    _assign_sequence_offsets(row_ids[idx], lengths[idx], capacity)
                )
                for idx in rounds
            ]
            assignments = pa.concat_batches(results).sort_by("sequence_id")
            packed = batch.take(np.searchsorted(row_ids, assignments["row"].to_numpy()))
            for name in ("sequence_id", "offset"):
                packed = packed.append_column(name, assignments[name])
            yield packed

    aliased = AliasedFrame(pieces)
    helper_columns = {
        "row": F.monotonically_increasing_id(),
        "shard": F.xxhash64(aliased["shard"]),
        "length": aliased["length"],
        "content": F.xxhash64(*(aliased[name] for name in alike)),
    }
    rows = aliased.rows.withColumns(helper_columns)
    schema = f"{rows.schema.toNullable().toDDL()}, sequence_id long, offset long"
    return aliased.restore(
        rows.mapInArrow(pack_partition, schema), ["sequence_id", "offset"]
    )


def assemble_within_partitions(packed: DataFrame) -> DataFrame:
    """Assemble ``pack_within_partitions`` output like ``assemble_sequences``, keeping ``shard``."""

    def assemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "sequence_id"):
            sequence_starts = np.flatnonzero(batch["offset"].to_numpy() == 0)
            boundaries = np.append(sequence_starts, len(batch))
            columns = {
                "sequence_id": batch["sequence_id"].take(sequence_starts),
                "length": np.add.reduceat(batch["length"].to_numpy(), sequence_starts),
                "ids": pc.binary_join(
                    pa.ListArray.from_arrays(boundaries, batch["ids"]), b""
                ),
                "offsets": pa.ListArray.from_arrays(boundaries, batch["offset"]),
                "shard": batch["shard"].take(sequence_starts),
            }
            yield pa.record_batch(columns)

    schema = (
        "sequence_id long, length long, ids binary, offsets array<long>, shard long"
    )
    projected = packed.select(
        "sequence_id", "offset", "length", "ids", F.col("shard").cast("long")
    )
    return projected.mapInArrow(assemble_partition, schema)
