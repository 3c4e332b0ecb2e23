"""Test each Python-based operator on a single 20 MB document."""

import pytest

from mailtally.llm.alignment import align_tokens, count_links
from mailtally.llm.language_id import fit_language_model, identify_languages
from mailtally.llm.lexical_search import search_documents
from mailtally.llm.near_dedup import mark_near_copies
from mailtally.llm.packing import tokenize_into_pieces
from mailtally.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER, read_documents
from mailtally.llm.secret_scan import scan_secrets
from mailtally.llm.substring_dedup import remove_repeated_passages
from mailtally.llm.token_counts import count_tokens
from mailtally.llm.tokenizer import tokenizer_file
from tests.comparing import rows
from tests.llm.corpora import make_random_text
from tests.llm.test_alignment import reference_alignment_groups, tokenizer_paths
from tests.llm.test_tokens import reference_token_ids

WORDS, TIMES = 10_000, 100
REPEATED_CHUNK = f" {make_random_text(WORDS, 'part')}".replace("w", "internationalis")
# Dummy token, not a real credential.
SECRET_SUFFIX = " token=0a1b2c3d"
LONG_TEXT = REPEATED_CHUNK * TIMES + SECRET_SUFFIX


@pytest.fixture(scope="module")
def results(spark, corpus, docs, pool):
    long_df = read_documents(spark, corpus([(1, LONG_TEXT)]))
    labeled_df = docs([(1, "international", None, "long"), (2, "token", None, "short")])
    counting_path, packing_path = map(
        tokenizer_file, (COUNTING_TOKENIZER, PACKING_TOKENIZER)
    )
    jobs = {
        "tokens": lambda: count_tokens(long_df, counting_path)[["n_tokens"]],
        "pieces": lambda: tokenize_into_pieces(long_df, packing_path).agg(
            {"length": "sum"}
        ),
        "language": lambda: identify_languages(long_df, fit_language_model(labeled_df))[
            ["lang_pred"]
        ],
        "passages": lambda: remove_repeated_passages(long_df)[["n_removed"]],
        "copies": lambda: mark_near_copies(long_df.union(long_df))[
            ["class_size"]
        ].distinct(),
        "search": lambda: search_documents(
            long_df, labeled_df, item_id_column="doc_id"
        )[["item_id"]],
        "secrets": lambda: scan_secrets(long_df).selectExpr("secrets[0].end"),
        "groups": lambda: align_tokens(
            long_df, count_links(long_df, *tokenizer_paths())
        )[["n_groups"]],
    }
    return {
        name: pool.submit(lambda job: rows(job()), job) for name, job in jobs.items()
    }


def expected_token_count(name):
    return TIMES * len(reference_token_ids(REPEATED_CHUNK, name)) + len(
        reference_token_ids(SECRET_SUFFIX, name)
    )


EXPECTED = {
    "tokens": lambda: expected_token_count(COUNTING_TOKENIZER),
    "pieces": lambda: expected_token_count(PACKING_TOKENIZER) + 1,
    "language": lambda: "long",
    "passages": lambda: (TIMES - 1) * WORDS,
    "copies": lambda: 2,
    "search": lambda: 2,
    "secrets": lambda: len(LONG_TEXT),
    "groups": lambda: len(reference_alignment_groups(REPEATED_CHUNK + SECRET_SUFFIX))
    + (TIMES - 1) * len(reference_alignment_groups(REPEATED_CHUNK[1:])),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_processes_long_text_without_truncation(results, name):
    assert len(LONG_TEXT) > 20_000_000
    assert results[name].result() == [(EXPECTED[name](),)]
