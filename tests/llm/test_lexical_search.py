import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mailtally.llm import lexical_search as module
from mailtally.llm.kernels import dual_tree
from mailtally.llm.kernels.dual_tree import TopK, build_tree_levels, search
from mailtally.llm.lexical_search import Bm25, search_documents
from mailtally.llm.queries import lexical_search
from tests.comparing import assert_tables_equal, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_random_text, run_reference_sql


def count_terms(text):
    terms = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return Counter(term.encode().lower() for term in terms)


def brute_force_search(documents, items, k):
    doc_term_freqs = [
        (doc_id, tf) for doc_id, text in documents if (tf := count_terms(text))
    ]
    num_docs = len(doc_term_freqs)
    total_length = sum(tf.total() for _, tf in doc_term_freqs)
    doc_freqs = Counter(term for _, tf in doc_term_freqs for term in tf)

    def score_document(tf, query_terms):
        norm = 50 + 50 * tf.total() * num_docs // total_length
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * tf[term] // (1000 * tf[term] + 20 * norm))
            for term in query_terms
        )

    hits = []
    for item_id, text in items:
        query_terms = count_terms(text)
        ranked = sorted(
            (-score_document(tf, query_terms), i is None, i or 0, i)
            for i, tf in doc_term_freqs
        )[:k]
        hits += [
            (item_id, rank, i, -neg_score)
            for rank, (neg_score, *_, i) in enumerate(ranked, 1)
            if neg_score
        ]
    return Counter(hits)


@pytest.fixture
def searched(docs):
    def run_search(documents, items, k, **options):
        queries_df = docs(items).withColumnRenamed("doc_id", "item_id")
        return Counter(
            rows(search_documents(docs(documents), queries_df, k, **options))
        )

    return run_search


def test_lexical_search_matches_reference_sql(spark, small_dir):
    assert_tables_equal(
        lexical_search(spark, small_dir), run_reference_sql("lexical_search", small_dir)
    )


def test_edge_case_rankings_match_brute_force(searched):
    long_text = make_random_text(60_000, "long", 500)
    documents = [
        *enumerate([*EDGE_CASE_TEXTS, long_text, "One ONE \xc9 \xe9"]),
        (None, "one"),
        (4, "one"),
    ]
    items = [
        *enumerate([*EDGE_CASE_TEXTS, long_text, "\xc9", "absent"]),
        (None, "a"),
        (4, "one"),
    ]
    assert searched(documents, items, 4) == brute_force_search(documents, items, 4)


def test_batched_search_matches_brute_force_with_many_duplicates(searched, monkeypatch):
    monkeypatch.setattr(module, "_FIRST_WAVE_DOCUMENTS", 2)
    texts = [
        make_random_text(5 + n % 40, n if n % 3 else "copy", 300) for n in range(900)
    ]
    documents = list(zip(random.Random(0).sample(range(-500, 500), 900), texts))
    items = list(
        enumerate([texts[0], *(make_random_text(6, -n, 300) for n in range(1, 12))])
    )
    assert searched(documents, items, 5, block_bytes=1000) == brute_force_search(
        documents, items, 5
    )


@pytest.mark.parametrize(
    ("documents", "items"),
    [
        ([], [(1, "a")]),
        ([(1, "a")], []),
        ([(1, None)], [(1, "a")]),
        ([(1, "a")], [(1, None)]),
    ],
)
def test_empty_or_null_inputs_return_no_rows(searched, documents, items):
    assert not searched(documents, items, 3)


def test_extra_columns_are_ignored(docs):
    extra_columns = {
        name: F.lit("x") for name in ("id", "row", "rank", "score", "item", "wave")
    }
    documents = [(1, "a b"), (2, "b c"), (3, "d")]
    input_df = docs(documents).withColumns(extra_columns)
    result_df = search_documents(input_df, input_df, 2, item_id_column="doc_id")
    assert Counter(rows(result_df)) == brute_force_search(documents, documents, 2)


def test_length_norms_avoid_int64_overflow():
    assert Bm25().norms(np.array([10**8]), 10**11, 10**13).tolist() == [50 + 50 * 10**6]


def reference_search_scores(items, documents, k):
    def build_tree(matrix):
        leaf, term = np.nonzero(matrix)
        return build_tree_levels(leaf, term, matrix[leaf, term])

    top_k = TopK(k, *np.zeros((2, len(items)), np.int64))
    num_scored_pairs = search(
        build_tree(items), build_tree(documents), np.arange(len(documents)), top_k
    )
    expected = [
        (item, doc_id, scores[doc_id])
        for item, scores in enumerate(items @ documents.T)
        for doc_id in np.argsort(-scores, kind="stable")[:k]
        if scores[doc_id]
    ]
    assert list(zip(*top_k.found().values())) == expected
    return num_scored_pairs


@settings(deadline=None, max_examples=150)
@given(
    st.integers(0, 10**6),
    st.integers(1, 30),
    st.integers(1, 200),
    st.sampled_from([8, 10**6]),
)
def test_dual_tree_search_finds_top_k_inner_products(
    seed, num_items, num_docs, step_size
):
    rng = np.random.default_rng(seed)
    vectors = [rng.integers(-6, 4, (n, 12)).clip(0) for n in (num_items, num_docs)]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dual_tree, "STEP_SIZE", step_size)
        reference_search_scores(*vectors, k=3)


def test_bounds_prune_most_pairs_for_topic_clustered_documents(monkeypatch):
    monkeypatch.setattr(dual_tree, "STEP_SIZE", 256)
    rng = np.random.default_rng(0)

    def make_vectors(count):
        topics = np.repeat(np.eye(16, dtype=int), count // 16, axis=0)
        return np.column_stack(
            [np.ones(count, int), topics * rng.integers(50, 99, (count, 1))]
        )

    # Every pair shares the first term, and one in sixteen shares a topic.
    documents = np.vstack([make_vectors(64), make_vectors(4096)])
    assert reference_search_scores(
        make_vectors(64), documents, k=3
    ) < 2 / 16 * 64 * len(documents)
