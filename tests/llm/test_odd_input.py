"""Tests for all operators on edge cases, empty input, column conflicts and large-table plans."""

import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mailtally.llm import frames
from mailtally.llm.alignment import align_tokens, count_links
from mailtally.llm.batches import rebatch_by_key
from mailtally.llm.exact_dedup import mark_exact_copies
from mailtally.llm.language_id import fit_language_model, identify_languages
from mailtally.llm.licenses import scan_licenses
from mailtally.llm.mixing import MixConfig, mix_sources, cyclic_weights
from mailtally.llm.near_dedup import mark_near_copies
from mailtally.llm.packing import tokenize_into_pieces, pack_pieces
from mailtally.llm.quality import judge_quality
from mailtally.llm.queries import (
    ALIGNED_TOKENIZERS,
    COUNTING_TOKENIZER,
    URL_RULES,
    read_documents,
)
from mailtally.llm.secret_scan import learn_identifiers, scan_secrets
from mailtally.llm.substring_dedup import remove_repeated_passages
from mailtally.llm.token_counts import count_tokens
from mailtally.llm.tokenizer import tokenizer_file
from mailtally.llm.url_filter import judge_urls
from mailtally.operators import skew
from mailtally.storage import scratch
from tests.comparing import physical_plan, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, replace_random_words, make_random_text

SINGLE_EPOCH_RECIPE = MixConfig(cyclic_weights(1), volume=1, max_epochs=1)
OPERATORS = {
    "quality": judge_quality,
    "near_dedup": mark_near_copies,
    "licenses": scan_licenses,
    "packing": lambda docs: pack_pieces(docs, length_column="weight_given"),
    "language_id": lambda docs: identify_languages(docs, fit_language_model(docs)),
    "substring_dedup": remove_repeated_passages,
    "url_filter": lambda docs: judge_urls(docs, URL_RULES, url_column="source"),
    "mixing": lambda docs: mix_sources(
        docs, SINGLE_EPOCH_RECIPE, size_column="weight_given"
    ).rows,
    "token_counts": lambda docs: count_tokens(docs, tokenizer_file(COUNTING_TOKENIZER)),
    "exact_dedup": mark_exact_copies,
    "secret_scan": lambda docs: scan_secrets(docs, learn_identifiers(docs)),
    "alignment": lambda docs: align_tokens(
        docs, count_links(docs, *map(tokenizer_file, ALIGNED_TOKENIZERS))
    ),
}
NATIVE_OPERATORS = ["quality", "licenses", "url_filter", "exact_dedup"]
CONFLICTING_COLUMNS = """id KEPT count size host hash digest group node row tie key label rule verdict n_words
    score shard offset copy lot block cut licenses n_tokens content carried_0 a.b scan aligned
    secrets n_best""".split()


@pytest.fixture(scope="module")
def odd(spark, corpus):
    long_text = make_random_text(60_000, "long")
    texts = [*EDGE_CASE_TEXTS, long_text, replace_random_words(long_text, 3, 0)]
    sources = None, "s://a.com/", "s://a.net/fr/", ""
    input_rows = [
        (n, text, sources[n % 4], (None, "x", "y")[n % 3])
        for n, text in enumerate(texts)
    ]
    input_rows += [
        *input_rows[:8],
        (None, None, None, None),
        (None, "no id"),
        (4, "a second text"),
    ]
    return read_documents(spark, corpus(input_rows)).withColumn(
        "weight_given", F.lit(700)
    )


@pytest.fixture(scope="module")
def results(odd, pool):
    extra_columns = {
        name: F.create_map(F.lit(name), F.lit(1)) for name in CONFLICTING_COLUMNS
    }
    inputs = {
        "plain": odd,
        "empty": odd.where("doc_id < 0"),
        "clashing": odd.withColumns(extra_columns),
    }
    futures = {
        (name, scenario): pool.submit(lambda f, docs: f(docs).toArrow(), operator, docs)
        for name, operator in OPERATORS.items()
        for scenario, docs in inputs.items()
    }
    for future in futures.values():
        future.exception()
    return lambda name, scenario: futures[name, scenario].result()


@pytest.mark.parametrize("name", OPERATORS)
def test_edge_case_rows_are_returned_exactly_once(odd, results, name):
    columns = "doc_id", "source", "lang"
    assert rows(results(name, "plain"), *columns) == rows(odd, *columns)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output_with_same_columns(results, name):
    empty = results(name, "empty")
    assert (
        empty.num_rows == 0
        and empty.schema.names == results(name, "plain").schema.names
    )


@pytest.mark.parametrize("name", ["language_id", "token_counts", "alignment"])
def test_invalid_utf8_is_decoded_as_replacement_characters(spark, name):
    # A deliberately corrupted text and its expected decoding.
    input_df = spark.sql(
        "SELECT explode(array(string(X'61FF62'), 'a\ufffdb')) AS text, 'x' AS lang"
    )
    corrupted_row, valid_row = rows(OPERATORS[name](input_df).drop("text"))
    assert corrupted_row == valid_row


def test_tokenizing_empty_input_returns_no_pieces(docs):
    assert tokenize_into_pieces(docs([]), tokenizer_file(COUNTING_TOKENIZER)).isEmpty()


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_are_preserved_or_overwritten_without_affecting_results(
    results, name
):
    baseline = results(name, "plain")
    actual = results(name, "clashing")
    passthrough = [
        column
        for column in CONFLICTING_COLUMNS
        if column.lower() not in baseline.schema.names
    ]
    assert sorted(actual.schema.names) == sorted(baseline.schema.names + passthrough)
    assert rows(actual, *baseline.schema.names) == rows(baseline)
    assert set(rows(actual, *passthrough)) == {
        tuple(((column, 1),) for column in passthrough)
    }


@pytest.mark.parametrize(
    "name",
    ["quality", "near_dedup", "substring_dedup", "url_filter", "mixing", "exact_dedup"],
)
def test_salted_shuffle_joins_match_broadcast_joins(
    odd, results, monkeypatch, caplog, name
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "MIN_ROWS_PER_SALT", 1)
    monkeypatch.setattr(skew, "BUCKETS_PER_TASK", 1)
    with caplog.at_level("INFO", skew.log.name):
        assert rows(OPERATORS[name](odd)) == rows(results(name, "plain"))
    assert "salting" in caplog.text


@pytest.mark.parametrize("name", NATIVE_OPERATORS)
def test_native_operator_plans_avoid_python_udfs_and_cross_joins(
    odd, monkeypatch, name
):
    plans, original_write = [], scratch._written

    def spy_write(df, *layout):
        plans.append(physical_plan(df))
        return original_write(df, *layout)

    monkeypatch.setattr(scratch, "_written", spy_write)
    plans.append(physical_plan(OPERATORS[name](odd)))
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans))


def test_rebatch_by_key_splits_at_key_boundaries():
    batches = (
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1], [2, 2], [2, 3, 4], [4])
    )
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert rebatched == [[1, 1, 1], [2, 2, 2, 3], [4, 4]]
