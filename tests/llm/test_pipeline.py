"""End-to-end tests for the pipeline from raw documents to packed sequences."""

import zlib
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mailtally.llm import __main__ as command_line
from mailtally.llm.queries import read_documents
from mailtally.storage import scratch
from tests.comparing import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, replace_random_words, make_random_text
from tests.llm.test_packing import sequence_lengths

CLEAN_DOCS = [
    (n, make_random_text(200 + n, n), (None, "a", "b")[n % 3]) for n in range(60)
]
CLEAN_DOCS += [
    (60, make_random_text(20_000, "long"), "a"),
    (None, make_random_text(99, "no id"), "b"),
]
LOW_QUALITY_DOCS = [(100 + n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)]
EXACT_DUPLICATES = [CLEAN_DOCS[0], (200, CLEAN_DOCS[1][1].replace(" ", "\n"), "b")]
NEAR_DUPLICATES = [
    (300 + n, replace_random_words(CLEAN_DOCS[2][1], 2, n), "b") for n in range(5)
]


def ids(records):
    return Counter(doc_id for doc_id, *_ in records)


@pytest.fixture(scope="module")
def planted_dir(corpus):
    return corpus(LOW_QUALITY_DOCS + NEAR_DUPLICATES + EXACT_DUPLICATES + CLEAN_DOCS)


@pytest.fixture(scope="module")
def staged(spark, planted_dir):
    conflicting_columns = dict.fromkeys(
        ["kept", "size", "id", "shard", "length", "n_words"], F.lit("mine")
    )
    results = {
        "input": (
            docs := read_documents(spark, planted_dir).withColumns(conflicting_columns)
        )
    }
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = scratch.checkpointed(stage(spark, docs, planted_dir))
    return results


def test_each_filter_drops_only_its_target_documents(staged):
    assert ids(rows(staged["quality_rules"])) == ids(
        CLEAN_DOCS + EXACT_DUPLICATES + NEAR_DUPLICATES
    )
    assert ids(rows(staged["exact_dedup"])) == ids(CLEAN_DOCS + NEAR_DUPLICATES)
    assert ids(rows(staged["near_dedup"])) == ids(CLEAN_DOCS)


def test_stages_before_packing_preserve_columns_and_values(staged):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert staged[name].columns == staged["input"].columns
        assert set(rows(staged[name])) <= set(rows(staged["input"]))


def test_every_mixed_row_is_packed(spark, staged, planted_dir):
    mixed_counts = ids(rows(staged["source_mixing"]))
    packed_df = corpus_pipeline.run(spark, planted_dir)
    assert (
        max(mixed_counts.values()) == 2
        and mixed_counts.keys() <= ids(CLEAN_DOCS).keys()
    )
    assert ids(rows(packed_df.filter("piece = 0"))) == mixed_counts
    assert rows(packed_df, "ids_crc32") == rows(staged["sequence_packing"], "ids_crc32")
    assert max(sequence_lengths(packed_df)) == 2048


def test_sequences_stay_within_shards_and_have_no_duplicate_pieces(spark, staged):
    mixed_df = corpus_pipeline.source_mixing(spark, staged["near_dedup"], "")
    packed_df = staged["sequence_packing"]
    shard_assignments = rows(mixed_df.selectExpr("doc_id", "spark_partition_id()"))
    assert rows(packed_df.filter("piece = 0"), "doc_id", "shard") == shard_assignments
    assert len({shard for _, shard in shard_assignments}) > 2
    assert len(set(rows(packed_df, "sequence_id", "shard"))) == len(
        set(rows(packed_df, "sequence_id"))
    )
    assert len(set(rows(packed_df, "doc_id", "copy", "shard"))) == len(
        shard_assignments
    )
    for column in ("sequence_id", "copy"):
        assert max(Counter(rows(packed_df, "doc_id", "piece", column)).values()) == 1


@pytest.mark.parametrize("given", [[], LOW_QUALITY_DOCS], ids=["no rows", "only junk"])
def test_empty_or_fully_filtered_input_returns_no_sequences(spark, corpus, given):
    assert corpus_pipeline.run(spark, corpus(given)).isEmpty()


def test_query_runs_from_command_line(spark, planted_dir, target, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    monkeypatch.setattr(scratch, "_RUN", "run-of-its-own")
    command_line.main(
        ["exact_duplicates", "--data-dir", planted_dir, "--output", target]
    )
    assert rows(spark.read.parquet(target).filter("doc_id = 200"), "keep_id") == [(1,)]


def test_script_writes_token_ids_matching_manifest(
    spark, staged, planted_dir, target, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda name: spark)
    monkeypatch.setattr(scratch, "_RUN", "run-of-the-script")
    corpus_pipeline.main(["--data-dir", planted_dir, "--output", target])
    written_pieces = [
        (end - start, zlib.crc32(sequence.ids[4 * start : 4 * end]))
        for sequence in spark.read.parquet(target).collect()
        for start, end in pairwise([*sequence.offsets, sequence.length])
    ]
    assert Counter(written_pieces) == Counter(
        rows(staged["sequence_packing"], "length", "ids_crc32")
    )


def test_script_fails_fast_on_missing_tokenizer(planted_dir, target, capsys):
    with pytest.raises(SystemExit):
        corpus_pipeline.main(
            ["--data-dir", planted_dir, "--output", target, "--tokenizer", target]
        )
    assert "no tokenizer" in capsys.readouterr().err


def test_document_queries_handle_empty_table(spark, corpus, pool):
    data_dir = corpus([])
    excluded = "url_filter", "lexical_search"
    document_queries = [
        query for name, query in command_line.QUERIES.items() if name not in excluded
    ]
    assert all(
        pool.map(lambda query: query(spark, data_dir).collect() == [], document_queries)
    )
