"""Tests for packing documents into sequences."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from mailtally.errors import DataQualityError
from mailtally.llm import packing
from mailtally.llm.kernels.bins import best_fit, improve_packing
from mailtally.llm.packing import (
    assemble_within_partitions,
    assemble_sequences,
    tokenize_into_pieces,
    pack_within_partitions,
    pack_pieces,
)
from mailtally.llm.queries import PACKING_TOKENIZER, sequence_packing
from mailtally.llm.tokenizer import tokenizer_file
from mailtally.session import configured
from tests.comparing import assert_tables_equal, physical_plan, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, load_sample_texts
from tests.llm.test_tokens import reference_token_ids


def sequence_lengths(packed):
    """Return each sequence's length, asserting that its pieces have no gaps or overlaps."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        rows(packed, "sequence_id", "offset", "length")
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


def test_manifest_matches_reference_token_ids(spark, data_dir):
    expected = set()
    for doc_id, text in load_sample_texts(data_dir).items():
        ids = np.array([*reference_token_ids(text, PACKING_TOKENIZER), 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), 2048)):
            chunk = ids[start : start + 2048]
            expected.add(
                (doc_id, piece, start, len(chunk), zlib.crc32(chunk.tobytes()))
            )

    packed = sequence_packing(spark, data_dir).toArrow()
    actual = rows(packed, "doc_id", "piece", "start", "length", "ids_crc32")
    assert sorted(actual) == sorted(expected)
    lengths = sequence_lengths(packed)
    assert max(lengths) <= 2048 and len(lengths) <= 1.01 * sum(lengths) / 2048 + 1


def test_documents_round_trip_through_multi_shard_packing(docs):
    pieces_df = tokenize_into_pieces(
        docs(enumerate(EDGE_CASE_TEXTS)), tokenizer_file(PACKING_TOKENIZER), capacity=16
    )
    packed_df = pack_pieces(pieces_df, capacity=16, shard_pieces=20)
    sequences = dict(rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    restored = defaultdict(list)
    for piece in packed_df.orderBy("piece").collect():
        ids = np.frombuffer(sequences[piece.sequence_id], "<u4")
        restored[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert restored == {
        n: [*reference_token_ids(t, PACKING_TOKENIZER), 0]
        for n, t in enumerate(EDGE_CASE_TEXTS)
    }
    assert max(sequence_lengths(packed_df)) == 16


def test_packs_and_assembles_within_partitions_without_shuffle(
    spark, docs, monkeypatch
):
    monkeypatch.setattr(packing, "SHARD_PIECES", 100)
    input_rows = [
        (n % 5, text, (None, "1")[n > 9])
        for n, text in enumerate(EDGE_CASE_TEXTS)
        for _ in "abc"
    ]
    mixed_df = docs(input_rows).coalesce(1).selectExpr("*", "bigint(source) AS shard")
    pieces_df = tokenize_into_pieces(
        mixed_df, tokenizer_file(PACKING_TOKENIZER), capacity=16, keep=["shard"]
    )
    packed_df = pack_within_partitions(
        pieces_df, alike=["doc_id", "piece", "ids"], capacity=16
    )
    sequences_df = assemble_within_partitions(packed_df)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert "Exchange" not in physical_plan(sequences_df)
        assert rows(packed_df, *pieces_df.columns) == rows(pieces_df)
        assert max(sequence_lengths(packed_df)) == 16
        assert (
            len(set(rows(packed_df, "sequence_id", "doc_id", "piece", "ids")))
            == pieces_df.count()
        )
        key_columns = ["sequence_id", "shard"]
        assert_tables_equal(
            packed_df[key_columns].distinct(), sequences_df[key_columns]
        )
        assert_tables_equal(sequences_df.drop("shard"), assemble_sequences(packed_df))


def test_assemble_handles_null_ids_extra_columns_and_empty_input(spark):
    packed_df = spark.sql(
        "SELECT 1 sequence_id, 0 offset, 2 length, binary(NULL) ids, 'x' pieces"
    )
    assert rows(assemble_sequences(packed_df)) == [(1, 2, None, (0,))]
    assert assemble_sequences(packed_df.limit(0)).isEmpty()


def test_splits_only_documents_exceeding_capacity(docs):
    input_df = docs([(1, "a " * 7), (2, "a " * 8), (None, None), (None, None)])
    pieces_df = tokenize_into_pieces(
        input_df, tokenizer_file(PACKING_TOKENIZER), capacity=8
    )
    actual = rows(pieces_df, "doc_id", "start", "length")
    assert actual == [(1, 0, 8), (2, 0, 8), (2, 8, 1), (None, 0, 1), (None, 0, 1)]


@pytest.mark.parametrize("length", ["NULL", "0", "2049"])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(DataQualityError, match="1 pieces"):
        pack_pieces(spark.sql(f"SELECT int({length}) AS length"))


def test_improve_packing_uses_fewer_bins_than_best_fit():
    lengths = [4, 4, 3, 3, 3, 3]
    initial_bins = best_fit(lengths, 10)
    assert (len(initial_bins), len(improve_packing(initial_bins, lengths, 10))) == (
        3,
        2,
    )

    rng = random.Random(0)
    lengths = [rng.randrange(400, 900) for _ in range(3_000)]
    initial_bins = best_fit(lengths, 2048)
    lower_bound = sum(lengths) / 2048
    assert (
        len(improve_packing(initial_bins, lengths, 2048)) - lower_bound
        < (len(initial_bins) - lower_bound) / 2
    )


@given(st.lists(st.integers(1, 30), max_size=60))
def test_improve_packing_preserves_items_and_never_lowers_sum_of_squared_loads(lengths):
    def compute_loads(bins):
        return np.array([sum(lengths[item] for item in items) for items in bins])

    initial_bins = best_fit(lengths, 30)
    improved_bins = improve_packing(initial_bins, lengths, 30)
    assert sorted(item for items in improved_bins for item in items) == list(
        range(len(lengths))
    )
    assert len(improved_bins) <= len(initial_bins) and all(
        0 < load <= 30 for load in compute_loads(improved_bins)
    )
    assert (compute_loads(improved_bins) ** 2).sum() >= (
        compute_loads(initial_bins) ** 2
    ).sum()


def brute_force_min_bins(lengths, capacity, loads=()):
    """Return the minimum number of bins by trying every bin for every item."""
    if not lengths:
        return len(loads)
    first, *rest = lengths
    feasible_bins = (n for n, load in enumerate(loads) if load + first <= capacity)
    choices = [(*loads[:n], loads[n] + first, *loads[n + 1 :]) for n in feasible_bins]
    return min(
        brute_force_min_bins(rest, capacity, choice)
        for choice in [*choices, (*loads, first)]
    )


def test_small_packings_are_almost_always_optimal():
    improved_gaps, greedy_gaps = [], []
    for seed in range(300):
        lengths = random.Random(seed).choices(range(18, 52), k=8)
        min_bins = brute_force_min_bins(lengths, 100)
        initial_bins = best_fit(lengths, 100)
        greedy_gaps.append(len(initial_bins) - min_bins)
        improved_gaps.append(
            len(improve_packing(initial_bins, lengths, 100)) - min_bins
        )
    assert set(improved_gaps) <= {0, 1} and sum(improved_gaps) <= min(
        9, sum(greedy_gaps) / 2
    )
