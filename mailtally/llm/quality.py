"""Quality rules that judge a document by itself and by the host that it came from.

Rule failures are counted over each host's distinct texts, since copies of one error page are no
new evidence. A small host's rate says little, so each rate is shrunk towards a beta prior that is
fitted to all hosts. A host whose rate is too high, and stays so when shrunk, loses all its
documents, also those that pass the rules. Only built-in functions are used, and words are never
shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtally.llm.frames import AliasedFrame, lookup_join
from mailtally.llm.text import (
    WORD_PATTERN,
    bind,
    hash_text,
    expand_struct,
    null_to_empty,
    split_words,
)
from mailtally.storage.scratch import checkpointed, staged

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
VERDICT_COLUMNS = ("base_failed", "kept", "failed_rules", "host_rate", "host_rejected")

# Each rule is a condition on the measures under which a document fails it.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
}

_SYMBOL = "[#*$%&|<>]"
_WINDOW = 3
_ANY_RULE = "any_rule"
# A prior counts for at least and at most so many documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityPolicy:
    """Which failures count.

    Attributes:
        rules: All of them count against a document's host.
        base_rules: Failing one of these rejects the document itself.
        max_host_rate: A host is rejected if its rate of failing any rule is above this, both as
            counted and as shrunk. So the prior can clear a host, but never condemns one by itself.
    """

    rules: Mapping[str, str] = field(default_factory=RULES.copy)
    base_rules: tuple[str, ...] = ("too_short", "repetitive")
    max_host_rate: float = 0.5


def _items_with_duplicate_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items that share their ``key``, by which they sort, with another one."""

    def among(ordered: Column) -> Column:
        def has_twin(item: Column, place: Column) -> Column:
            before = F.get(ordered, place - 1)
            after = F.get(ordered, place + 1)
            return (key(item) == key(before)) | (key(item) == key(after))

        return F.filter(ordered, has_twin)

    return bind(F.sort_array(items), among)


def _count_repeated_words(all_words: Column) -> Column:
    """How many words lie in a window that occurs twice or more.

    Sorting longs that hold a window's hash above its start finds the few candidates. Only these
    are then compared by their words.
    """

    def hash_and_start(start: Column) -> Column:
        window = F.hash(*(F.get(all_words, start + shift) for shift in range(_WINDOW)))
        return F.shiftleft(window.cast("long"), 32).bitwiseOR(start.cast("long"))

    def words_and_start(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        window = F.array_join(F.slice(all_words, start + 1, _WINDOW), " ")
        return F.struct(window.alias("window"), start.alias("start"))

    def covered(starts: Column) -> Column:
        new_words = F.transform(
            starts,
            lambda start, place: F.least(
                start - F.get(starts, place - 1), F.lit(_WINDOW)
            ),
        )
        return F.aggregate(new_words, F.lit(0), lambda total, count: total + count)

    hashed = F.transform(
        F.sequence(F.lit(0), F.size(all_words) - _WINDOW), hash_and_start
    )
    candidates = _items_with_duplicate_key(
        hashed, lambda packed: F.shiftright(packed, 32)
    )
    twins = _items_with_duplicate_key(
        F.transform(candidates, words_and_start), lambda c: c["window"]
    )
    count = bind(F.sort_array(twins["start"]), covered)
    return F.when(F.size(all_words) > _WINDOW, count).otherwise(0)


def _compute_text_metrics(text: Column) -> Column:
    def of(all_words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(all_words),
            "word_chars": F.length(F.concat_ws("", all_words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(all_words),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *(values[name].cast("long").alias(name) for name in METRIC_COLUMNS)
        )

    worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind(
        split_words(text),
        lambda found: bind(worded_lines, lambda lines: of(found, lines)),
    )


def _with_quality_metrics(
    docs: AliasedFrame, text: str, host: str, policy: QualityPolicy
) -> DataFrame:
    failures = (
        F.when(F.expr(condition), name) for name, condition in policy.rules.items()
    )
    content = null_to_empty(docs[text])
    measured = docs.rows.select(
        "*",
        docs[host].cast("string").alias("host"),
        F.xxhash64(content).alias("text_hash"),
        expand_struct(_compute_text_metrics(content)),
    )
    return measured.withColumn("failed_rules", F.array_compact(F.array(*failures)))


def estimate_prior_strength(
    mean: float, variance: float | None, mean_inverse_size: float
) -> float:
    """Alpha plus beta of the beta prior, from the moments of the hosts' raw rates.

    Sampling alone would give these rates a variance of ``mean * (1 - mean) * mean_inverse_size``.
    What exceeds it is the real difference between hosts; the less there is, the stronger the prior.
    """
    widest = mean * (1 - mean)
    between_hosts = (variance or 0.0) - widest * mean_inverse_size
    if between_hosts <= 0 or mean_inverse_size >= 1:
        return _STRONGEST_PRIOR
    strength = widest * (1 - mean_inverse_size) / between_hosts - 1
    return min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR)


def _compute_host_verdicts(measured: DataFrame, policy: QualityPolicy) -> DataFrame:
    failed = {name: F.array_contains("failed_rules", name) for name in policy.rules}
    failed[_ANY_RULE] = F.size("failed_rules") > 0
    failures = F.struct(
        *(F.count_if(fails).alias(name) for name, fails in failed.items())
    )
    hosted = measured.filter(F.col("host").isNotNull())
    texts = hosted.select("host", "text_hash", "failed_rules").distinct()
    counts = texts.groupBy("host").agg(
        F.count("*").alias("n_texts"), failures.alias("failures")
    )
    size = F.col("n_texts")

    with staged(counts) as hosts:
        raw = {name: F.col("failures")[name] / size for name in failed}
        moments = hosts.select(
            [
                F.array(F.avg(rate), F.var_samp(rate), F.avg(1 / size))
                for rate in raw.values()
            ]
        )
        rates = {}
        for name, (mean, variance, inverse_size) in zip(
            failed, moments.first(), strict=True
        ):
            strength = estimate_prior_strength(
                mean or 0.0, variance, inverse_size or 1.0
            )
            shrunk = (F.col("failures")[name] + (mean or 0.0) * strength) / (
                size + strength
            )
            # Rounding keeps the order in which the moments were summed out of the verdicts.
            rates[name] = F.round(shrunk, 9)
        verdicts = {
            "rates": F.struct(*(rate.alias(name) for name, rate in rates.items())),
            "host_rate": rates[_ANY_RULE],
            "host_rejected": F.least(raw[_ANY_RULE], rates[_ANY_RULE])
            > policy.max_host_rate,
        }
        return checkpointed(hosts.withColumns(verdicts))


def host_verdicts(
    docs: DataFrame,
    policy: QualityPolicy = QualityPolicy(),
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Per non-null host: its distinct texts, failures and shrunk rates by rule, and verdict."""
    return _compute_host_verdicts(
        _with_quality_metrics(AliasedFrame(docs), text_column, host_column, policy),
        policy,
    )


def judge_quality(
    docs: DataFrame,
    policy: QualityPolicy = QualityPolicy(),
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Every row of ``docs`` with ``MEASURES`` and ``VERDICTS`` in place of its text.

    A null or empty text has no words and is too short; a long one is measured whole. A row without
    a host is judged by the base rules alone. Rows with one host and text count once and get the
    same verdict, and a host exactly at the limit stays. No rows give no rows. Other columns are
    carried along, unless a result has their name.
    """
    carried = AliasedFrame(docs)
    measured = _with_quality_metrics(carried, text_column, host_column, policy)
    measured = checkpointed(measured.drop(carried[text_column]))
    hosts = _compute_host_verdicts(measured, policy).select(
        "host", "host_rate", "host_rejected"
    )
    judged = (
        lookup_join(measured, hosts, ["host"], "left")
        .fillna({"host_rejected": False})
        .withColumn(
            "base_failed",
            F.exists("failed_rules", lambda r: r.isin(*policy.base_rules)),
        )
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected"))
    )
    return carried.restore(judged, [*METRIC_COLUMNS, *VERDICT_COLUMNS])


def drop_low_quality(
    docs: DataFrame,
    policy: QualityPolicy = QualityPolicy(),
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """The rows that ``judge_quality`` keeps, unchanged.

    Measuring costs far more than reading. So each text is measured once, and the rejected rows are
    then found again by a digest of their host and text, on which alone a verdict depends.
    """
    carried = AliasedFrame(docs)
    host = carried[host_column].cast("string")
    text = null_to_empty(carried[text_column])
    key = hash_text(F.concat(F.coalesce(F.md5(host), F.lit("no host")), text)).alias(
        "digest"
    )
    keyed = carried.rows.select(key, text.alias("text"), host.alias("source"))
    judged = judge_quality(keyed, policy)
    rejected = checkpointed(
        judged.filter("NOT kept").select("digest", "kept").distinct()
    )
    marked = lookup_join(
        carried.rows.select("*", key), rejected, ["digest"], "left", census=judged
    )
    return carried.restore(marked.filter("kept IS NULL"), [])
