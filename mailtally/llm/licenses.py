"""Recognising licences by their sentences, in one map-side pass of built-in functions.

A text is split into sentences. Each is normalised and mapped to the identifiers of the known
licence sentences in it. Ordered rules are then matched against that sequence of identifiers. The
approach is from German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License
Identification of Source Code Files", 2010.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtally.llm.frames import AliasedFrame
from mailtally.llm.license_catalog import (
    CATEGORIES,
    PUBLIC_LICENSES,
    Catalog,
    LicenseRule,
)
from mailtally.llm.text import bind, expand_struct, null_to_empty

RESULT_COLUMNS = ("licenses", "license_category", "license_sentences")
UNKNOWN = "unknown"

# A sentence ends at a blank line, or at a stop that is not that of "v." or "Inc.".
_SENTENCE_END = r"[.!?](?<!\bv\.|\binc\.)\s|\n[^\p{L}\p{N}\n]*\n"
_NON_ALPHANUMERIC = r"[^\p{L}\p{N}]+"
_LICENSE_MENTION = " licens(?:e|es|ed|ing) "
_LICENSE_TAG = r"""licen[cs]e["']? ?[:=](?!\s*v)"""
_PROSE = "prose"
# The longest licences have some 300 sentences, whose identifiers take up half as many characters.
_GAP = ".{0,6000}?"
_QUANTIFIERS = {"?": "?", "*": "{0,64}"}


def _has_keyword(lowered: Column, catalog: Catalog) -> Column:
    return reduce(or_, (lowered.contains(keyword) for keyword in catalog.keywords))


def _normalize_sentence(sentence: Column, catalog: Catalog) -> Column:
    tagged = F.regexp_replace(sentence, _LICENSE_TAG, "license tag ")
    spaced = F.regexp_replace(
        F.concat(F.lit(" "), tagged, F.lit(" ")), _NON_ALPHANUMERIC, " "
    )
    normalised = F.replace(spaced, F.lit("licence"), F.lit("license"))
    for pattern, replacement in catalog.rewordings:
        normalised = F.regexp_replace(normalised, pattern, replacement)
    return normalised


def _match_sentence_ids(normalised: Column, catalog: Catalog) -> Column:
    """The known sentences in order. There can be several, since lists and tags lack full stops."""

    def in_order(places: Column) -> Column:
        found = F.sort_array(F.array_distinct(F.array_remove(places, 0)))
        names = F.lit(list(catalog.sentences))
        known = F.transform(
            found, lambda at: F.get(names, F.array_position(places, at) - 1)
        )
        unknown = F.when(normalised.rlike(_LICENSE_MENTION), UNKNOWN).otherwise(_PROSE)
        return F.when(F.array_max(places) > 0, F.array_join(known, " ")).otherwise(
            unknown
        )

    patterns = (F.lit(f" (?:{pattern}) ") for pattern in catalog.sentences.values())
    return bind(
        F.array(*(F.regexp_instr(normalised, pattern) for pattern in patterns)),
        in_order,
    )


def _build_sentence_sequence(lowered: Column, catalog: Catalog) -> Column:
    """The identifiers of all sentences with a letter, each after a space."""

    def identify(sentence: Column) -> Column:
        known = bind(
            _normalize_sentence(sentence, catalog),
            lambda plain: _match_sentence_ids(plain, catalog),
        )
        return F.when(_has_keyword(sentence, catalog), known).when(
            sentence.rlike(r"\p{L}"), _PROSE
        )

    sentences = F.split(lowered, _SENTENCE_END)
    identifiers = F.concat_ws(" ", F.lit(""), F.transform(sentences, identify))
    return F.when(_has_keyword(lowered, catalog), identifiers).otherwise("")


def _rule_pattern(rule: LicenseRule) -> str:
    def pattern(step: str) -> str:
        names = step.rstrip("?*").split("+")
        parts = (
            _GAP if name == "..." else f" {re.escape(name)}(?![^ ])" for name in names
        )
        return f"(?:{''.join(parts)}){_QUANTIFIERS.get(step[-1], '')}"

    return "".join(map(pattern, rule.sentences.split()))


def _match_licenses(sequence: Column, catalog: Catalog) -> Column:
    def apply(left: Column, rule: Column) -> Column:
        # Compiling a pattern costs far more than seeing that it cannot match.
        marked = F.regexp_replace(left, rule[1], rule[2])
        return F.when(left.contains(rule[0]), marked).otherwise(left)

    def described(licenses: Column) -> Column:
        idle = "", _PROSE, *catalog.context
        legal = F.filter(F.split(sequence, " "), lambda name: ~name.isin(*idle))
        categories = []
        for category in CATEGORIES:
            members = [
                rule.license for rule in catalog.rules if rule.category == category
            ]
            stated = F.arrays_overlap(licenses, F.lit(members).cast("array<string>"))
            categories.append(F.when(stated, category))
        category = F.coalesce(
            *categories, F.when(F.size(legal) > 0, UNKNOWN), F.lit("none")
        )
        return F.struct(
            *(
                value.alias(n)
                for n, value in zip(RESULT_COLUMNS, (licenses, category, legal))
            )
        )

    def required(rule: LicenseRule) -> str:
        return next(
            step for step in rule.sentences.split() if step[-1] not in "?*"
        ).split("+")[0]

    rules = F.lit(
        [[required(r), _rule_pattern(r), f" <{r.license}>"] for r in catalog.rules]
    )
    marked = F.when(sequence != "", F.aggregate(rules, sequence, apply)).otherwise("")
    return bind(
        F.array_distinct(F.regexp_extract_all(marked, F.lit("<([^>]+)>"))), described
    )


def scan_licenses(
    docs: DataFrame, catalog: Catalog = PUBLIC_LICENSES, text_column: str = "text"
) -> DataFrame:
    """Every row of ``docs`` with what its whole text says about licences.

    ``licenses`` are the distinct ones found, in the text's order. ``license_category`` is the most
    restrictive of their categories; it is ``unknown`` if there are licence sentences that complete
    no rule, such as a refusal, and otherwise ``none``. ``license_sentences`` are those sentences'
    identifiers. Of sentences that match at one place, and of rules, the catalogue's first counts.

    A null or empty text has none. Repeated rows get the same result, and no rows give no rows.
    Other columns are carried along, unless a result has their name.
    """
    carried = AliasedFrame(docs)
    lowered = F.lower(null_to_empty(carried[text_column]))
    sequence = bind(lowered, lambda text: _build_sentence_sequence(text, catalog))
    findings = bind(sequence, lambda identifiers: _match_licenses(identifiers, catalog))
    return carried.restore(
        carried.rows.select("*", expand_struct(findings)), RESULT_COLUMNS
    )
