"""Tests for URL rules and character n-gram models. All URLs are synthetic."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from statistics import fmean

import pyarrow as pa
import pytest

from mailtally.llm.queries import URL_RULES, url_filter
from mailtally.llm.url_filter import UrlRule, judge_urls
from tests.comparing import assert_tables_equal, rows
from tests.llm.corpora import run_reference_sql


@pytest.fixture
def pages(spark):
    return lambda urls: spark.createDataFrame(
        pa.table({"url": pa.array(urls, pa.string())})
    )


@pytest.fixture(scope="module")
def judged(spark, small_dir):
    return url_filter(spark, small_dir).toArrow()


def test_rules_match_reference_sql(judged, small_dir):
    expected = run_reference_sql("url_rulings", small_dir)
    assert_tables_equal(judged.select(["page_id", "host", "path", "rule"]), expected)


def test_scores_match_reference_witten_bell_models(spark, judged, small_dir):
    def ngrams(address):
        padded = ("begin",) * 4 + (*address, "end")
        return [(padded[i - 4 : i], padded[i]) for i in range(4, len(padded))]

    urls = rows(spark.read.parquet(f"{small_dir}/pages.parquet"), "page_id", "url")
    suffixes = {page_id: re.sub("^[^?#]*", "", url) for page_id, url in urls}
    scored_urls = {
        (host + path + suffixes[page_id], host + path, rule and verdict, score)
        for page_id, host, path, rule, verdict, score, _ in rows(judged)
    }
    alphabet = {char for address, *_ in scored_urls for _, char in ngrams(address)}
    ngram_counts = defaultdict(Counter)
    for address, page, label, _ in scored_urls:
        for context, char in ngrams(address) if zlib.crc32(page.encode()) % 5 else ():
            for offset in range(5):
                ngram_counts[label, context[offset:]][char] += 1

    def log_prob(label, context, char):
        prob = 1 / len(alphabet)
        for offset in reversed(range(5)):
            if counts := ngram_counts[label, context[offset:]]:
                prob = (counts[char] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        return math.log(prob)

    for address, *_, score in scored_urls:
        ratios = [
            log_prob("block", *gram) - log_prob("allow", *gram)
            for gram in ngrams(address)
        ]
        assert score == pytest.approx(sum(ratios) / len(ratios), abs=1e-8)


def test_probabilities_match_bayes_rule_on_held_out_scores(pages):
    rng = random.Random(4)
    letters = {"allow": "aabcd", "block": "abcdd"}
    labels = ["allow"] * 300 + ["block"] * 150
    paths = [
        "".join(rng.choices(letters[label], k=rng.randint(8, 60))) for label in labels
    ]
    urls = {
        f"s://a.{tld}/{path}"
        for label, path in zip(labels, paths)
        for tld in (label, "x")
    }
    result = judge_urls(
        pages(sorted(urls)), [UrlRule(label, label) for label in letters]
    )
    actual = rows(result, "host", "path", "log_ratio", "block_probability")

    held_out = defaultdict(list)
    for host, path, score, _ in actual:
        if zlib.crc32((host + path).encode()) % 5 == 0:
            held_out[host.removeprefix("a.")].append(score)
    means = {label: fmean(held_out[label]) for label in letters}
    variance = fmean(
        (score - means[label]) ** 2 for label in letters for score in held_out[label]
    )
    for *_, score, probability in actual:
        allow, block = (
            labels.count(label)
            * math.exp(-((score - means[label]) ** 2) / (2 * variance))
            for label in letters
        )
        assert probability == pytest.approx(block / (allow + block), abs=1e-5)
    assert sum(0.05 < probability < 0.95 for *_, probability in actual) > 20


def test_rules_match_hand_computed_examples(pages):
    matched = {
        "S://WWW.Example.COM/en/A?x": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "s://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "s://awww.example.com/en/\n": (
            "awww.example.com",
            "/en/\n",
            "example.com/en/",
            "block",
        ),
        "s://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "s://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "://net/fr/x://b.com/": ("net", "/fr/x://b.com/", "net/fr/", "block"),
    }
    unmatched = {
        "s://\xc9.com": ("\xc9.com", ""),
        "s://a.com?u=/en/": ("a.com", ""),
        "s://a.com:80/": ("a.com:80", "/"),
        "s://a.org/" + "long" * 50_000: ("a.org", "/" + "long" * 50_000),
        "example.com/en/": ("", ""),
        None: ("", ""),
    }
    result = judge_urls(pages([*matched, *unmatched]), URL_RULES)
    actual = {
        row[0]: row[1:]
        for row in rows(result, "url", "host", "path", "rule", "verdict")
    }
    assert {url: actual[url] for url in matched} == matched
    assert all(actual[url][:3] == (*parts, None) for url, parts in unmatched.items())
    assert all(actual[url][3] in ("allow", "block") for url in unmatched)


def test_rule_host_is_case_insensitive(pages):
    rules = [UrlRule("block", "Casino.Test", "/A")]
    result = judge_urls(pages(["s://www.CASINO.test/A", "s://casino.test/a"]), rules)
    assert dict(rows(result, "path", "rule")) == {"/A": "casino.test/A", "/a": None}


def test_unmatched_urls_are_classified_by_model(pages):
    rng = random.Random(0)
    topics = {
        "block": "casino poker bonus jackpot",
        "allow": "library garden museum recipe",
    }

    def make_url(label, tld):
        first, second, third = rng.choices(topics[label].split(), k=3)
        return f"https://{first}-{second}.{tld}/{third}/{rng.randrange(1000)}"

    matched = [make_url(label, label) for label in topics for _ in range(150)]
    unmatched = {make_url(label, "test"): label for label in topics for _ in range(50)}
    rules = [UrlRule(label, label) for label in topics]
    result = judge_urls(pages([*matched, *unmatched]), rules).filter("rule IS NULL")
    assert dict(rows(result, "url", "verdict")) == unmatched


def test_query_strings_and_fragments_are_counted_and_scored(pages):
    topics = {"block": "casino", "allow": "garden"}
    suffixes = {
        sep + topic: label
        for label, topic in topics.items()
        for sep in ("?q=", "#", "?\n")
    }
    matched = [
        f"s://a.{label}/{n}{suffix}"
        for suffix, label in suffixes.items()
        for n in range(40)
    ]
    unmatched = {
        f"s://a.test/page{suffix}": label for suffix, label in suffixes.items()
    }
    result = judge_urls(
        pages([*matched, *unmatched]), [UrlRule(label, label) for label in topics]
    )
    assert dict(rows(result.filter("path = '/page'"), "url", "verdict")) == unmatched


def test_control_characters_score_like_their_percent_encoding(pages):
    matched = [f"s://a.{label}/{n}" for label in ("allow", "block") for n in range(20)]
    pages_df = pages([*matched, "s://a.test/?\x02\x03", "s://a.test/?%02%03"])
    result = judge_urls(
        pages_df, [UrlRule("allow", "allow"), UrlRule("block", "block")]
    )
    raw, encoded = rows(result.filter("rule IS NULL"), "log_ratio")
    assert raw == encoded


def test_allows_all_urls_without_blocked_examples(pages):
    result = judge_urls(
        pages(["s://a.com/", "s://b.org/", "s://b.org/", None]), URL_RULES
    )
    assert rows(result, "verdict", "block_probability") == [("allow", 0.0)] * 4
