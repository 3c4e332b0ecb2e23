"""Tests for document- and host-level quality rules."""

from collections import Counter

import numpy as np
import pytest

from mailtally.llm.quality import (
    QualityPolicy,
    drop_low_quality,
    host_verdicts,
    judge_quality,
    estimate_prior_strength,
)
from mailtally.llm.queries import quality_rules
from tests.comparing import assert_tables_equal, rows
from tests.llm.corpora import (
    make_random_text,
    load_sample_texts,
    run_reference_sql,
    split_words,
)


def test_metrics_match_reference_sql(spark, data_dir):
    expected = run_reference_sql("quality_measures", data_dir)
    assert_tables_equal(
        quality_rules(spark, data_dir).select(expected.schema.names), expected
    )


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def test_metrics_match_brute_force(spark, data_dir):
    expected = {
        (n, *reference_quality_metrics(text or ""))
        for n, text in load_sample_texts(data_dir).items()
    }
    assert {row[:7] for row in rows(quality_rules(spark, data_dir))} == expected


def test_smoothed_host_rates_match_method_of_moments_fit(docs):
    sizes = np.array([10, 15, 20, 40, 60])
    failures = np.array([6, 3, 12, 8, 20])
    input_rows = [
        (n, make_random_text(10 if n < failures[host] else 60, (host, n)), str(host))
        for host, size in enumerate(sizes)
        for n in range(size)
    ]
    mean = np.mean(failures / sizes)
    mean_inverse_size = np.mean(1 / sizes)
    variance_ratio = np.var(failures / sizes, ddof=1) / (mean * (1 - mean))
    prior_strength = (1 - mean_inverse_size) / (variance_ratio - mean_inverse_size) - 1
    assert (
        2 < prior_strength < 1000
    ), "beyond these limits the prior would be set and not fitted"
    actual = [
        rate for _, rate in rows(host_verdicts(docs(input_rows)), "host", "host_rate")
    ]
    assert actual == pytest.approx(
        (failures + mean * prior_strength) / (sizes + prior_strength), abs=1e-8
    )


def test_metrics_match_hand_computed_values(docs):
    quality_df = judge_quality(
        docs([(1, "a b c d\nx #1\na b c d\n \n \nx #1\nb c \U0001f600")])
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_lines",
    )
    assert rows(quality_df, *metric_columns) == [(15, 17, 2, 2, 12, 5)]


def test_base_rules_at_threshold_boundaries(docs):
    phrase = make_random_text(15, "twice")
    texts = [
        make_random_text(49, 1),
        make_random_text(50, 2),
        *(f"{phrase} {make_random_text(n, 3)} {phrase}" for n in (30, 29)),
    ]
    quality_df = judge_quality(docs(enumerate(texts)))
    assert rows(quality_df, "doc_id", "kept", "failed_rules") == [
        (0, False, ("too_short",)),
        (1, True, ()),
        (2, True, ()),
        (3, False, ("repetitive",)),
    ]


@pytest.fixture(scope="module")
def hosts(docs):
    doc_counts = {f"plain{n}": (20 - n % 4, n % 4) for n in range(12)}
    doc_counts |= {"spam": (4, 36), "unlucky": (1, 2), None: (1, 30)}
    # Symbol-heavy documents pass the base rules, so they only affect their host's failure rate.
    return docs(
        (n, make_random_text(60, (host, n)) + " |" * 20 * (n >= num_good), host)
        for host, (num_good, num_bad) in doc_counts.items()
        for n in range(num_good + num_bad)
    )


def test_high_failure_rate_rejects_large_host_but_not_small_host(hosts):
    verdicts = {row.host: row for row in host_verdicts(hosts).collect()}
    assert {host for host, row in verdicts.items() if row.host_rejected} == {"spam"}
    assert verdicts["plain3"].host_rate < verdicts["unlucky"].host_rate < 0.5
    assert 0.8 < verdicts["spam"].rates.symbol_heavy < 0.9
    assert verdicts["spam"].failures.symbol_heavy == 36

    expected_df = hosts.filter("source IS DISTINCT FROM 'spam'")
    assert_tables_equal(drop_low_quality(hosts), expected_df)
    assert rows(judge_quality(hosts).filter("kept"), "source") == rows(
        expected_df, "source"
    )


def test_keeps_host_exactly_at_threshold(docs):
    input_df = docs([(1, make_random_text(60, 1), "host"), (2, None, "host")])
    assert rows(drop_low_quality(input_df), "doc_id") == [(1,)]
    assert drop_low_quality(input_df, QualityPolicy(max_host_rate=0.49)).isEmpty()


def test_duplicate_pages_count_once_toward_host_failure_rate(docs):
    articles = [(n, make_random_text(60, n), f"host{n % 3}") for n in range(30)]
    crawl = docs(
        [*articles, *((100 + n, "page not found", "host0") for n in range(500))]
    )
    assert rows(drop_low_quality(crawl), "doc_id") == rows(docs(articles), "doc_id")


def test_keeps_small_clean_host_in_low_quality_corpus(docs):
    crawl = [
        (n, make_random_text(60 if n % 10 == 0 else 5, n), f"junk{n // 10}")
        for n in range(400)
    ]
    crawl = docs([*crawl, (400, make_random_text(60, "clean"), "clean")])
    assert host_verdicts(crawl).filter("host = 'clean'").first().host_rate > 0.5
    assert rows(drop_low_quality(crawl), "doc_id") == [(400,)]


def test_recovers_prior_strength_from_hosts_of_varying_size():
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 50_000)
    rates = rng.binomial(sizes, rng.beta(3, 17, len(sizes))) / sizes
    actual = estimate_prior_strength(
        rates.mean(), rates.var(ddof=1), (1 / sizes).mean()
    )
    assert actual == pytest.approx(20, rel=0.1)
