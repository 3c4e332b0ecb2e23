"""Filtering URLs by rules, and by character language models where no rule fits.

The rules label part of the URLs. One Markov model of characters is counted from the allowed ones
and one from the blocked ones. Witten-Bell smoothing lets each context lean on its shorter one as
far as its own evidence is thin, so the order in effect varies. A URL's score is the difference of
its two log likelihoods per character. Labelled URLs that were held out of the counts turn that
score into a probability. Only built-in functions are used, and the models stay in tables.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailtally.llm.frames import AliasedFrame, lookup_join
from mailtally.llm.text import expand_struct, null_to_empty
from mailtally.storage.scratch import ScratchSpace, checkpointed

RESULT_COLUMNS = ("host", "path", "rule", "verdict", "log_ratio", "block_probability")
ALLOW, BLOCK = _VERDICTS = "allow", "block"

# The host, the path, and the tail: the query string and the fragment.
_URL_PARTS_PATTERN = "(?s)://([^/?#]*)([^?#]*)(.*)"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# These mark an address's two ends. Within one they are percent-encoded, as a valid URL has them.
_BEGIN, _END = "\x02", "\x03"
# Log ratios are summed as integers, so that the order of the sum cannot change a verdict.
_FIXED_POINT_SCALE = 1e9
_MIN_VARIANCE = 1e-4


class UrlRule(NamedTuple):
    """Fits ``host`` and its subdomains, where the URL's path starts with ``path``.

    As in URLs, the case of A to Z counts in the path but not in the host.
    """

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """How URLs without a rule are judged.

    Attributes:
        order: The longest context, in characters.
        folds: One in so many labelled addresses calibrates the score instead of being counted.
        block_above: A URL is blocked if its probability of being a blocked one is above this.
    """

    order: int = 4
    folds: int = 5
    block_above: float = 0.5


def _parse_url(url: Column) -> Column:
    host, path, tail = (
        F.regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return F.struct(host.alias("host"), path.alias("path"), tail.alias("tail"))


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, and its verdict as ``label``. Of equal ones a block wins."""
    cases = []
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK)
    ):
        if rule.verdict not in _VERDICTS:
            raise ValueError(f"{rule} must allow or block")
        host = rule.host.translate(_LOWER_CASE)
        in_domain = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        ruling = F.lit(host + rule.path).alias("rule"), F.lit(rule.verdict).alias(
            "label"
        )
        cases.append(
            F.when(in_domain & F.col("path").startswith(rule.path), F.struct(*ruling))
        )
    none = F.lit(None).cast("string")
    return F.coalesce(*cases, F.struct(none.alias("rule"), none.alias("label")))


def _char_ngrams(address: Column, order: int) -> Column:
    """Each character of the address, and its end, with the ``order`` characters before it."""
    for mark in (_BEGIN, _END):
        address = F.replace(address, F.lit(mark), F.lit(f"%{ord(mark):02X}"))
    padded = F.concat(F.lit(_BEGIN * order), address, F.lit(_END))
    return F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)


def _compute_smoothing_terms(counts: DataFrame, order: int) -> DataFrame:
    """For grams of every length and both models: P(gram) = own + backoff * P(shorter gram)."""
    endings = F.array(
        *(F.substring("gram", -length, length) for length in range(1, order + 2))
    )
    steps = (
        counts.withColumn("gram", F.explode(endings))
        .groupBy("gram")
        .agg(*(F.sum(model).alias(model) for model in _VERDICTS))
    )
    # A context has at most one row per character of the alphabet.
    context = Window.partitionBy(F.left("gram", F.length("gram") - 1))
    terms = {"alphabet": F.count("*").over(context)}
    for model in _VERDICTS:
        followers = F.count_if(F.col(model) > 0).over(context)
        evidence = F.sum(model).over(context) + followers
        terms[f"{model}_own"] = F.coalesce(F.try_divide(model, evidence), F.lit(0.0))
        terms[f"{model}_backoff"] = F.coalesce(
            F.try_divide(followers, evidence), F.lit(1.0)
        )
    return steps.withColumns(terms).drop(*_VERDICTS)


def _compute_log_ratios(steps: DataFrame, order: int) -> DataFrame:
    """For each longest gram, how much likelier the blocked model finds its last character.

    The orders are joined one by one, so a key has at most one row per character of the alphabet.
    """

    def interpolated(level: DataFrame) -> DataFrame:
        blends = (
            f"{model}_own + {model}_backoff * {model} AS {model}" for model in _VERDICTS
        )
        return level.selectExpr("gram", *blends)

    uniform = dict.fromkeys(_VERDICTS, 1 / F.col("alphabet"))
    known = interpolated(steps.filter(F.length("gram") == 1).withColumns(uniform))
    for length in range(2, order + 2):
        level = steps.filter(F.length("gram") == length)
        level = level.withColumn("shorter", F.substring("gram", 2, length))
        known = interpolated(
            level.join(known.withColumnRenamed("gram", "shorter"), "shorter")
        )
    ratio = F.round((F.log(BLOCK) - F.log(ALLOW)) * _FIXED_POINT_SCALE).cast("long")
    return known.select("gram", ratio.alias("ratio"))


def _scores(addresses: DataFrame, order: int, scratch: ScratchSpace) -> DataFrame:
    """The mean ``log_ratio`` of each distinct address, by its ``key``."""
    gram = F.explode(_char_ngrams(F.col("address"), order)).alias("gram")
    grams = addresses.select(
        "key", F.when(~F.col("held_out"), F.col("label")).alias("model"), gram
    )
    counts = grams.groupBy("gram").agg(
        F.count("*").alias("key_rows"),
        *(F.count_if(F.col("model") == model).alias(model) for model in _VERDICTS),
    )
    counts = scratch.write(counts)
    ratios = scratch.write(
        _compute_log_ratios(
            scratch.write(_compute_smoothing_terms(counts, order)), order
        )
    )
    scored = lookup_join(grams.drop("model"), ratios, ["gram"], census=counts).groupBy(
        "key"
    )
    return scored.agg(
        (F.sum("ratio") / F.count("*") / _FIXED_POINT_SCALE).alias("log_ratio")
    )


def _log_odds(scored: DataFrame) -> Column:
    """The log odds of a block, by normal laws of one variance for the held-out scores."""
    score = F.col("log_ratio")
    held_out = F.when(F.col("held_out"), score)
    by_label = scored.filter(F.col("label").isNotNull()).groupBy("label")
    moments = by_label.agg(
        F.count_if(~F.col("held_out")).alias("counted"),
        F.count(held_out).alias("size"),
        F.round(F.avg(held_out), 9).alias("mean"),
        F.round(F.var_pop(held_out), 9).alias("variance"),
    )
    classes = sorted(moments.filter("counted > 0").collect())
    if len(classes) < len(_VERDICTS):
        return F.lit(-math.inf)
    allowed, blocked = classes
    if not (allowed.size and blocked.size):
        return score
    prior = math.log(
        (blocked.counted + blocked.size) / (allowed.counted + allowed.size)
    )
    variance = sum(one.size * one.variance for one in classes) / (
        allowed.size + blocked.size
    )
    slope = max(blocked.mean - allowed.mean, 0.0) / max(variance, _MIN_VARIANCE)
    return slope * (score - (allowed.mean + blocked.mean) / 2) + prior


def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel = UrlModel(),
    url_column: str = "url",
) -> DataFrame:
    """Every row of ``pages`` with the columns ``RESULTS``; ``verdict`` is allow or block.

    The rules see a URL's host, with A to Z in lower case, and its path. The models see its address:
    that host and all that follows it, however long, query string and fragment included. Each
    distinct address counts once, however many rows repeat it. A URL that is null or lacks ``://``
    has an empty address, and the models judge it as such. Unless both models have an address to
    count, all URLs without a rule are allowed. If either has none held out, the raw score is taken
    as log odds. A probability exactly at the limit allows. No rows give no rows. Other columns are
    carried along, unless a result has their name.
    """
    carried = AliasedFrame(pages)
    address = F.concat("host", "path", "tail")
    # Addresses of one host and path are held out together, lest near copies flatter the models.
    held_out = (F.crc32(F.concat("host", "path")) % model.folds == 0).alias("held_out")
    rows = (
        carried.rows.select(
            "*", expand_struct(_parse_url(null_to_empty(carried[url_column])))
        )
        .select("*", expand_struct(_match_longest_rule(rules)))
        .withColumns({"address": address, "key": F.unhex(F.md5(address))})
    )
    with ScratchSpace() as scratch:
        addresses = scratch.write(
            rows.groupBy("key", "address", "label", held_out).agg(
                F.count("*").alias("key_rows")
            )
        )
        scores = _scores(addresses, model.order, scratch)
        scored = scratch.write(
            addresses.select("key", "label", "held_out").join(scores, "key")
        )
        probability = (1 / (1 + F.exp(-_log_odds(scored)))).alias("block_probability")
        judged = checkpointed(scored.select("key", "log_ratio", probability))
        rows = lookup_join(rows, judged, ["key"], "left", census=addresses)

    by_model = F.when(F.col("block_probability") > model.block_above, BLOCK).otherwise(
        ALLOW
    )
    return carried.restore(
        rows.withColumn("verdict", F.coalesce("label", by_model)), RESULT_COLUMNS
    )
