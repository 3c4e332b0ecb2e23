"""Tests for exact deduplication."""

import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from mailtally.llm.exact_dedup import drop_exact_duplicates, mark_exact_copies
from mailtally.llm.queries import exact_duplicates
from mailtally.llm.text import content_hash
from tests.comparing import assert_tables_equal, rows
from tests.llm.corpora import load_sample_texts, run_reference_sql

TEXTS = [(5, "a  b"), (3, "a\nb"), (3, "a b"), (4, " a b"), (None, "a b"), (6, "a c")]
TEXTS += [(7, None), (8, ""), (9, " "), (None, "z"), (None, "z")]


def test_duplicate_groups_match_reference_sql(spark, data_dir):
    assert_tables_equal(
        exact_duplicates(spark, data_dir),
        run_reference_sql("exact_duplicates", data_dir),
    )


def test_duplicate_groups_match_brute_force(spark, data_dir):
    groups = defaultdict(list)
    for doc_id, text in load_sample_texts(data_dir).items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    assert set(rows(exact_duplicates(spark, data_dir))) == {
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    }


def colliding_hash(content):
    return (F.length(content) % 2).cast("string").cast("binary")


@pytest.mark.parametrize("hasher", [content_hash, colliding_hash])
def test_duplicate_groups_are_correct_despite_hash_collisions(docs, hasher):
    marked_df = mark_exact_copies(docs(TEXTS), hasher=hasher)
    assert rows(marked_df, "doc_id", "keep_id", "group_size", "kept") == [
        (3, 3, 4, False),
        (3, 3, 4, True),
        (4, 4, 1, True),
        (5, 3, 4, False),
        (6, 6, 1, True),
        (7, 7, 2, True),
        (8, 7, 2, False),
        (9, 9, 1, True),
        (None, 3, 4, False),
        (None, None, 2, False),
        (None, None, 2, True),
    ]


def test_deduplicates_identical_rows_across_partitions(spark):
    ids_df = spark.range(30_000, numPartitions=7).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id"
    )
    deduped_df = drop_exact_duplicates(
        ids_df.withColumn("text", F.col("doc_id").cast("string"))
    )
    assert tuple(deduped_df.agg(F.count("*"), F.count_distinct("doc_id")).first()) == (
        20_001,
        20_001,
    )
