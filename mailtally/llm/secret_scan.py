"""Detect secrets in text using three regex patterns and a compression-based novelty score.

A *candidate* is a long contiguous string in a sensitive context: after a keyword such as
"password", in a URL's userinfo, after a vendor's key prefix or in a PEM private key block.
Identifiers and placeholders also appear there, but they consist of words found in the surrounding
code or in an identifier dictionary. Primed with both, Zstandard compresses them well, whereas a
real secret is incompressible.

The scan is a single map-side pass. Learning the dictionary shuffles only word counts.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, starmap
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtally.llm.batches import limit_arrow_batch_size, text_udf
from mailtally.llm.frames import AliasedFrame
from mailtally.llm.kernels.novelty import NoveltyScorer
from mailtally.llm.text import sanitize_utf8

NOVEL = "novel"
# Maps each kind to (regex, minimum secret length). The regex's last group captures the secret.
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
KINDS = (*PATTERNS, NOVEL)

# Words and phrases commonly used in identifiers and placeholders in code and configuration.
COMMON_IDENTIFIERS = tuple(
    """access account address admin application authentication authorization backend bearer bucket
    cache callback certificate change client config configuration connection consumer context create
    credentials current database decode default development directory dummy encode encrypted
    encryption endpoint environ environment example expires factory fetch field file format from
    generate handler hash header here identifier insert internal invalid length load local location
    login manager master message method missing name number options parameter password path
    placeholder prefix private process production profile properties provider public random read
    redacted refresh replace request required reset resource response sample secret security server
    service session settings signature signing storage store string system test timeout token type
    update user username validate value variable vault verify version with your
    access_token api_key auth_token client_secret private_key refresh_token secret_key change_me
    goes_here key_here replace_me token_here your_access your_api your_secret""".split()
)

# Markers of a sensitive context: preceding keywords, token prefixes, URL userinfo and PEM headers.
_SECRET_KEYWORDS = (
    "pass(?:word|wd|phrase)|pwd|secret|token|credential|bearer|authorization|signature"
    "|(?:api|access|private|account|app|auth|client|signing|encryption|master|[_.-])key"
)
_TOKEN_PREFIXES = "gh[opsru]_|github_pat_|glpat-|xox[abprs]-|[rs]k_(?:live|test)_|sk-|AIza|npm_|hf_|eyJ"
_URL_USERNAME = r"://[^\s:/@]{1,128}:"
_PEM_KEY_MARKER = "PRIVATE KEY-----"
_SENSITIVE = (
    f"(?i:{_SECRET_KEYWORDS})|{_TOKEN_PREFIXES}|{_URL_USERNAME}|{_PEM_KEY_MARKER}"
)

_SENSITIVE_WORD = re.compile(_SECRET_KEYWORDS, re.ASCII | re.IGNORECASE)
_PREFIX = re.compile(_TOKEN_PREFIXES)
_URL_PASSWORD = re.compile(rf"{_URL_USERNAME}([^\s/@]+)@")
_KEY_BODY = re.compile(
    rf"BEGIN [A-Z ]{{0,16}}{_PEM_KEY_MARKER}\s*+([A-Za-z0-9+/=\\\s]*[A-Za-z0-9+/=])"
)
_CANDIDATE_PATTERN = re.compile(
    r"""(?<=["'])(?:(?!://)[!#-&(-~])++(?=["'])|[\w+/~-]++(?:\.[\w+/~-]++)*+(?:=++(?![\w"']))?""",
    re.ASCII,
)
_WORD_PART_PATTERN = "[A-Z]?[a-z]{4,24}|[A-Z]{4,24}"
_END_CHARACTERS = 8

_FINDING_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
    | {"novelty": pa.float64(), "incompressible": pa.bool_(), "match_start": pa.int64()}
)
_RESULT_TYPE = """struct<redacted_text: string, secrets: array<struct<
    kind: string, start: bigint, end: bigint, novelty: double, incompressible: boolean,
    match_start: bigint>>>"""


@dataclass(frozen=True)
class Sensitivity:
    """Thresholds that control which strings are scored and which are reported.

    Attributes:
        shortest: Minimum candidate length.
        reach: Number of characters before a candidate to search for a secret keyword.
        surroundings: Number of context characters on each side used to prime the compressor.
        least_share, least_bytes_per_character: Minimums that a secret's ``NoveltyScore`` must both
            meet. The second is below the entropy of decimal digits, so it only excludes
            repetitive strings.
    """

    shortest: int = 16
    reach: int = 40
    surroundings: int = 512
    least_share: float = 0.85
    least_bytes_per_character: float = 0.4


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    novelty: float
    incompressible: bool
    match_start: int


def _find_pattern_matches(text: str) -> Iterator[tuple[str, int, int, int]]:
    for kind, (pattern, min_length) in PATTERNS.items():
        for match in re.finditer(pattern, text):
            start, end = match.span(match.lastindex)
            if end - start >= min_length:
                yield kind, start, end, match.start()


def _find_candidates(text: str, sensitivity: Sensitivity) -> list[tuple[int, int]]:
    """Return candidate spans sorted by start, keeping the first of any that overlap."""
    spans = [
        match.span(1)
        for regex in (_URL_PASSWORD, _KEY_BODY)
        for match in regex.finditer(text)
    ]
    for match in _CANDIDATE_PATTERN.finditer(text):
        start, end = match.span()
        if end - start < sensitivity.shortest:
            continue
        preceding = text[max(start - sensitivity.reach, 0) : start]
        # A long natural-language word is a candidate only when it is assigned as a value.
        is_prose = match[0].isalpha() and match[0][1:].islower()
        if is_prose and not preceding.rstrip(" \"'").endswith((":", "=")):
            continue
        if _PREFIX.match(text, start) or _SENSITIVE_WORD.search(preceding):
            spans.append((start, end))

    disjoint: list[tuple[int, int]] = []
    for start, end in sorted(spans, key=lambda span: (span[0], -span[1])):
        if end - start >= sensitivity.shortest and (
            not disjoint or disjoint[-1][1] <= start
        ):
            disjoint.append((start, end))
    return disjoint


def _extract_context(
    text: str, start: int, end: int, width: int, spans: list[tuple[int, int]]
) -> str:
    """Return the text around a span, excluding candidates and quoted copies that may repeat it."""
    cursor, stop = max(start - width, 0), end + width
    first = max(bisect_left(spans, (cursor,)) - 1, 0)
    last = bisect_left(spans, (stop,))
    parts = []
    for span_start, span_end in sorted([*spans[first:last], (start, end)]):
        parts.append(text[cursor:span_start])
        cursor = max(cursor, span_end)
    context = "".join([*parts, text[cursor:stop]])
    return context.replace(f'"{text[start:end]}"', "").replace(
        f"'{text[start:end]}'", ""
    )


def find_secrets(
    text: str, scorer: NoveltyScorer, sensitivity: Sensitivity
) -> list[Finding]:
    """Return the findings in one text, sorted by start offset and then in ``KINDS`` order."""
    matches = sorted(_find_pattern_matches(text), key=lambda match: match[1])
    candidates = _find_candidates(text, sensitivity)

    def score_span(kind: str, start: int, end: int, match_start: int) -> Finding:
        prefix = _PREFIX.match(text, start, end - 1)
        context = _extract_context(
            text, start, end, sensitivity.surroundings, candidates
        )
        density, novelty = scorer.measure(
            text[prefix.end() if prefix else start : end], context
        )
        is_dense = density >= sensitivity.least_bytes_per_character
        incompressible = is_dense and novelty >= sensitivity.least_share
        return Finding(kind, start, end, novelty, incompressible, match_start)

    starts = [start for _, start, _, _ in matches]
    max_ends = [0, *accumulate((end for _, _, end, _ in matches), max)]
    uncovered = (
        span for span in candidates if max_ends[bisect_right(starts, span[0])] < span[1]
    )
    scored = (score_span(NOVEL, start, end, start) for start, end in uncovered)
    novel = (finding for finding in scored if finding.incompressible)
    return sorted(
        [*starmap(score_span, matches), *novel], key=lambda finding: finding.start
    )


def _find_occurrences(text: str, secrets: set[str]) -> Iterator[tuple[int, int]]:
    """Yield the span of every occurrence of any secret, in a single pass over the text."""
    if not secrets:
        return
    # Index only suffixes, so the automaton's size is independent of secret length.
    prefixes = {secret[:_END_CHARACTERS] for secret in secrets}
    automaton = ahocorasick.Automaton()
    for secret in secrets:
        suffix = secret[-_END_CHARACTERS:]
        automaton.add_word(suffix, tuple({*automaton.get(suffix, ()), len(secret)}))
    automaton.make_automaton()
    for last_index, lengths in automaton.iter(text):
        end = last_index + 1
        for start in (end - length for length in lengths if length <= end):
            prefix = text[start : min(start + _END_CHARACTERS, end)]
            if prefix in prefixes and text[start:end] in secrets:
                yield start, end


def _redact_text(text: str, findings: list[Finding], mask: str, min_length: int) -> str:
    """Mask all findings, plus every other occurrence of the long, incompressible ones."""
    confident = (
        f for f in findings if f.incompressible and f.end - f.start >= min_length
    )
    copies = _find_occurrences(
        text, {text[finding.start : finding.end] for finding in confident}
    )
    parts, cursor = [], 0
    for start, end in sorted(
        {*copies, *((finding.start, finding.end) for finding in findings)}
    ):
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def learn_identifiers(
    docs: DataFrame, size: int = 4096, text_column: str = "text"
) -> list[str]:
    """Return ``COMMON_IDENTIFIERS`` plus the top ``size`` words in texts with a sensitive context.

    Words are identifier parts of 4 to 25 letters, ranked by document frequency with ties broken
    alphabetically. A secret contains few such words, so even a widely copied one does not end up
    in the dictionary.
    """

    def filter_sensitive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            b.filter(pc.match_substring_regex(b["text"], _SENSITIVE)) for b in batches
        )

    aliased = AliasedFrame(docs)
    limit_arrow_batch_size(docs.sparkSession)
    parts = F.array_distinct(F.regexp_extract_all("text", F.lit(_WORD_PART_PATTERN), 0))
    word_counts = (
        aliased.rows.select(sanitize_utf8(aliased[text_column]).alias("text"))
        .mapInArrow(filter_sensitive, "text string")
        .select(F.explode(parts).alias("part"))
        .groupBy(F.lower("part").alias("word"))
        .count()
        .filter((F.col("count") > 1) & ~F.col("word").isin(*COMMON_IDENTIFIERS))
    )
    top_words = word_counts.orderBy(F.desc("count"), "word").take(size)
    return [*COMMON_IDENTIFIERS, *(word for word, _ in top_words)]


def scan_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] = COMMON_IDENTIFIERS,
    sensitivity: Sensitivity = Sensitivity(),
    text_column: str = "text",
    mask: str = "[SECRET]",
) -> DataFrame:
    """Add ``secrets`` and ``redacted_text`` (with secrets replaced by ``mask``) to ``docs``.

    Each secret has a ``kind``, a half-open code point range, a ``novelty`` score and an
    ``incompressible`` flag. Secrets are sorted by start, then in ``KINDS`` order. Pattern matches
    are always reported, even if they are compressible or overlap another kind. An incompressible
    candidate is reported as ``novel`` unless a pattern match covers it. ``match_start`` is the
    offset of the full match: the name in an assignment, or ``start`` for other kinds.

    An incompressible secret that meets the minimum candidate length is masked everywhere in its
    text, even outside sensitive contexts. These extra occurrences are not listed in ``secrets``.

    Texts are never truncated. Null and empty texts have no secrets and are returned unchanged.
    Duplicate rows get the same result, and empty input gives empty output. Other columns pass
    through unless they share a name with a result column.
    """
    aliased = AliasedFrame(docs)
    spark = docs.sparkSession
    broadcast_state = spark.sparkContext.broadcast({"identifiers": list(identifiers)})
    # Every assignment contains a secret keyword, so a text matching none of these has no findings.
    prefilter_pattern = "|".join(
        [_SENSITIVE, PATTERNS["access"][0], PATTERNS["hex"][0]]
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        if "meter" not in (state := broadcast_state.value):
            state["meter"] = NoveltyScorer(state["identifiers"])
        redacted = [None] * len(texts)
        secrets = [[]] * len(texts)
        for index in np.flatnonzero(pc.match_substring_regex(texts, prefilter_pattern)):
            text = texts[index].as_py()
            if findings := find_secrets(text, state["meter"], sensitivity):
                secrets[index] = findings
                redacted[index] = _redact_text(
                    text, findings, mask, sensitivity.shortest
                )
        columns = pa.array(redacted, pa.string()), pa.array(
            secrets, pa.list_(_FINDING_TYPE)
        )
        return pa.StructArray.from_arrays(columns, ["redacted_text", "secrets"])

    text = aliased[text_column].cast("string")
    scanned = aliased.rows.withColumn(
        "scan", text_udf(spark, scan_batch, _RESULT_TYPE)(sanitize_utf8(text))
    )
    result_columns = {
        "secrets": F.col("scan.secrets"),
        "redacted_text": F.coalesce("scan.redacted_text", text),
    }
    return aliased.restore(scanned.withColumns(result_columns), list(result_columns))
