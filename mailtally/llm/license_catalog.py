"""Sentence patterns and matching rules for detecting common public licenses."""

from __future__ import annotations

from typing import NamedTuple

# Ordered from most to least restrictive.
CATEGORIES = ("proprietary", "restricted", "copyleft", "permissive", "public_domain")


class LicenseRule(NamedTuple):
    """A license and the ordered sequence of sentence IDs that identifies it.

    Each step is one ID, or several joined by ``+``. A ``?`` suffix makes the step optional, and
    ``*`` also lets it repeat. The wildcard ``...`` matches any sentences, up to one license's length.
    """

    license: str
    category: str
    sentences: str


class Catalog(NamedTuple):
    """The patterns and rules used by a license scan.

    Attributes:
        keywords: Prefilter terms. Every known sentence contains one, so other texts are skipped.
        sentences: Regular expressions keyed by sentence ID, matched against sentences normalized to
            lowercase words and numbers delimited by single spaces. If several match at the same
            position, the first listed takes precedence.
        rules: Applied in order. Each rule consumes the sentences it matches.
        rewordings: (pattern, replacement) pairs, applied in order to each normalized sentence
            before matching.
        context: Sentence IDs that rules may reference but that do not indicate a license alone.
    """

    keywords: tuple[str, ...]
    sentences: dict[str, str]
    rules: tuple[LicenseRule, ...]
    rewordings: tuple[tuple[str, str], ...] = ()
    context: tuple[str, ...] = ()


_KEYWORDS = (
    "licen",
    "copyright",
    "reserved",
    "permission",
    "distribut",
    "released",
    "published",
    "available",
    "modify",
    "subject",
    "governed",
    "warrant",
    "endorse",
    "advertising",
    "domain",
)

# Distinctive phrases from the MIT, ISC, BSD and Unlicense texts.
_CLAUSES = {
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy of"
    " this software",
    "mit_notice": "the above copyright notice and this permission notice shall be included",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any"
    " purpose with or without fee is hereby granted provided that",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification"
    " are permitted",
    "bsd_source": "redistributions of source code must retain the above copyright",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "unlicense_grant": "free and unencumbered software released into the public domain",
    "no_warranty": "(?:provided|distributed) .{0,80}as is .{0,40}warrant(?:y|ies)",
    "copyright_line": r"copyright (?:c|\d{4})",
    "rights_reserved": "all rights reserved",
    "public_domain": "(?:is|are) (?:hereby )?(?:in|placed in|released into|dedicated to) the public"
    " domain",
}
_BSD_START = "bsd_grant bsd_source bsd_binary"
_FULL_TEXTS = (
    LicenseRule(
        "BSD-4-Clause", "permissive", f"{_BSD_START} bsd_advertising bsd_endorsement"
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", f"{_BSD_START} bsd_endorsement no_warranty?"
    ),
    LicenseRule("BSD-2-Clause", "permissive", f"{_BSD_START} no_warranty"),
    LicenseRule("MIT", "permissive", "mit_grant mit_notice no_warranty?"),
    LicenseRule("ISC", "permissive", "isc_grant no_warranty?"),
    LicenseRule("Unlicense", "public_domain", "unlicense_grant"),
)

# Distinctive sentences from the bodies of the long licenses.
_LONG_CLAUSES = {
    "gnu_verbatim": "everyone is permitted to copy and distribute verbatim copies of this license",
    "gnu_no_warranty": "there is no warranty for the (?:program|library) to the extent permitted",
    "lgpl_basis": "incorporates the terms and conditions of version 3 of the gnu general public"
    " license",
    "gfdl_purpose": "the purpose of this license is to make a manual textbook",
    "apache_terms": "terms and conditions for use reproduction and distribution",
    "apache_patents": "grant of patent license",
    "mpl_grant": "hereby grants you a world wide royalty free non exclusive license",
}
_GPL_BODY = "gnu_verbatim ... gnu_no_warranty"
_GFDL_BODY = "gnu_verbatim ... gfdl_purpose"
# Titles and bodies of the GNU licenses. Each rule also consumes the sample notice in the appendix.
_LONG_TEXTS = {
    "GPL-3.0": ("general public license version 3 29 june 2007", _GPL_BODY),
    "GPL-2.0": ("general public license version 2 june 1991", _GPL_BODY),
    "GPL-1.0": ("general public license version 1 february 1989", _GPL_BODY),
    "AGPL-3.0": ("affero general public license version 3 19 november 2007", _GPL_BODY),
    "LGPL-3.0": (
        "lesser general public license version 3 29 june",
        "gnu_verbatim ... lgpl_basis",
    ),
    "LGPL-2.1": ("lesser general public license version 2 1 february 1999", _GPL_BODY),
    "LGPL-2.0": ("library general public license version 2 june 1991", _GPL_BODY),
    "GFDL-1.3": ("free documentation license version 1 3 3 november 2008", _GFDL_BODY),
    "GFDL-1.2": ("free documentation license version 1 2 november 2002", _GFDL_BODY),
}
_TITLES = {
    **{
        f"title_{license}": f"gnu {title}"
        for license, (title, _) in _LONG_TEXTS.items()
    },
    "title_Apache-2.0": "apache license version 2 0 january 2004",
    "title_MPL-2.0": "(?<!the )mozilla public license version 2 0",
    "title_MPL-1.1": "(?<!the )mozilla public license version 1 1",
}
_LONG_RULES = (
    *(
        LicenseRule(license, "copyleft", f"{body} ...+under_{license}-or-later?")
        for license, (_, body) in _LONG_TEXTS.items()
    ),
    LicenseRule("Apache-2.0", "permissive", "apache_terms ... apache_patents"),
    LicenseRule("MPL-2.0", "copyleft", "mpl_grant ... no_warranty"),
    LicenseRule(
        "MPL-1.1", "copyleft", "mpl_grant ...+under_MPL-1.1+...+rights_reserved?"
    ),
)

# Phrases that precede a license name in a notice or tag. Each alternative must contain a keyword.
_LICENSE_NAME_PREFIX = "(?:the terms of )?(?:either (?:of )?|both )?(?:the |an? )?"
_GRANT_VERB = "(?:licensed|released|distributed|published|available|modify it)"
_GRANT_PREFIX = f"(?:{_GRANT_VERB} under|(?:is|are) subject to|governed by|license (?:identifier|tag)) {_LICENSE_NAME_PREFIX}"
# Words allowed between a negation and its verb. For a negated subject, an expression of doubt or a
# question, any words in the same clause are allowed.
_FILLER_WORDS = (
    "(?: (?:be|been|being|to|yet|ever|hereby|(?!only)[a-z]+ly|it|or|and or|made|placed"
    "|used?|copy|copied|modified|shared?|(?:re)?distributed?|released|dedicated)){0,8}"
)
_NEGATION = (
    "(?<= )(?:not|never|cannot|no longer|nor|neither|[a-z]+n t|formerly|previously)"
)
_DOUBT = "whether|(?:not|[a-z]+n t) (?:think|believe|know|mean|claim|true|clear|sure)"
_CLAUSE = "(?: (?!and |but )[^ ]+){0,10}?"
_NEGATED_SUBJECT = (
    f"(?:(?<= )(?:none|nothing|neither|not all|{_DOUBT})|^ no){_CLAUSE} (?:is|are|was|were|be|been)"
    f"|^ (?:is|are|was|were) (?:it|the|this|that|these|they){_CLAUSE}"
)
_NEGATED_PREFIX = f"((?:{_NEGATION}|{_NEGATED_SUBJECT}){_FILLER_WORDS}"
# License names shared with institutions, and following nouns that indicate the institution.
_AMBIGUOUS_LICENSE_NAMES = "(?:mit|isc|bsd|expat)"
_NON_LICENSE_NOUNS = "(?:approval|auspices|contract|funding|guidelines|polic(?:y|ies)|press|rules|supervision)"
# Replace a negated grant's preposition with the sentinel "!", which normalized text never contains.
_NEGATION_REWRITES = (
    (
        f"{_NEGATED_PREFIX} (?:{_GRANT_VERB}|subject|governed)) (?:under|to|by) ",
        "$1 ! ",
    ),
    (f"{_NEGATED_PREFIX}) (?:in|into|to) (?=the public domain )", "$1 ! "),
    (
        f" subject to (?:the )?{_AMBIGUOUS_LICENSE_NAMES} (?!licens|terms |style |and |or |[0-9]|$)",
        " subject ",
    ),
    (f" {_AMBIGUOUS_LICENSE_NAMES}(?: s)? {_NON_LICENSE_NOUNS} ", " "),
)
# Separator between names in a license list. May be empty, since normalization strips commas.
_LICENSE_SEPARATOR = "(?: only| licenses?)?(?: and| or){0,2}(?: under)?"
_VERSION = "(?: license)?(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?"
_OR_LATER = "(?: of the license)? or (?:at your option )?(?:any )?later"

# GNU license families: abbreviation, distinguishing word in the full name, and versions.
_GNU_FAMILIES = (
    ("AGPL", "affero ", ("3.0",)),
    ("LGPL", "(?:lesser|library) ", ("3.0", "2.1", "2.0")),
    ("GPL", "", ("3.0", "2.0", "1.0")),
)
# Creative Commons conditions, their combinations (longest first), and versions.
_CC_CONDITIONS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
    "SA": "(?:sa|share ?alike)",
}
_CC_CATEGORIES = {
    "BY-NC-ND": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC": "restricted",
    "BY-ND": "restricted",
    "BY-SA": "copyleft",
    "BY": "permissive",
}
_CC_VERSIONS = ("4.0", "3.0")


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return _VERSION + (
        f"{major}(?: 0|(?! [1-9] ))" if minor == "0" else f"{major} {minor}"
    )


def _named_licenses() -> list[tuple[str, str, str]]:
    """Return (ID, category, name pattern) for each license that a single sentence can grant."""
    licenses = [
        ("MIT", "permissive", "(?:mit|expat)"),
        ("ISC", "permissive", "isc"),
        ("Apache-2.0", "permissive", "apache(?: software)?" + _version_pattern("2.0")),
        (
            "BSD-3-Clause",
            "permissive",
            "(?:bsd 3 clause|(?:3 clause|new|modified) bsd)",
        ),
        ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
        ("BSL-1.0", "permissive", "(?:bsl|boost software)" + _version_pattern("1.0")),
        ("Apache", "permissive", "apache(?: software)? license"),
        ("BSD", "permissive", "bsd"),
        ("Zlib", "permissive", "zlib"),
        ("GFDL", "copyleft", "(?:gfdl|gnu (?:fdl|free documentation))"),
        ("MPL-2.0", "copyleft", "(?:mpl|mozilla public)" + _version_pattern("2.0")),
        ("MPL-1.1", "copyleft", "(?:mpl|mozilla public)" + _version_pattern("1.1")),
        ("EPL-2.0", "copyleft", "(?:epl|eclipse public)" + _version_pattern("2.0")),
        ("CC0-1.0", "public_domain", "(?:cc0|creative commons (?:cc0|zero))"),
        ("Unlicense", "public_domain", "unlicense"),
    ]
    for family, qualifier, versions in _GNU_FAMILIES:
        acronym = family.lower()
        name = (
            f"(?:gnu )?(?:{acronym}|{qualifier}general public(?: license {acronym})?)"
        )
        for version in versions:
            versioned_name = name + _version_pattern(version)
            licenses.append(
                (f"{family}-{version}-or-later", "copyleft", versioned_name + _OR_LATER)
            )
            licenses.append((f"{family}-{version}", "copyleft", versioned_name))
        licenses.append((family, "copyleft", name))
    for terms, category in _CC_CATEGORIES.items():
        name = "(?:cc|creative commons) " + " ".join(
            _CC_CONDITIONS[term] for term in terms.split("-")
        )
        licenses += [
            (f"CC-{terms}-{v}", category, name + _version_pattern(v))
            for v in _CC_VERSIONS
        ]
        licenses.append((f"CC-{terms}", category, name))
    return licenses


def _build_multi_license_rewrite(names: list[str]) -> tuple[str, str]:
    """Build a rewrite that gives each name in "licensed under A, B and C" its own grant prefix.

    Each match consumes one name that is followed by another, and the next match resumes from there.
    """
    name = f"(?>(?:{'|'.join(names)})(?= ))"
    return (
        rf"((?: {_GRANT_PREFIX}|\G(?!^)){name}){_LICENSE_SEPARATOR} {_LICENSE_NAME_PREFIX}(?={name})",
        "$1 licensed under ",
    )


def _build_public_catalog() -> Catalog:
    licenses = _named_licenses()
    notices = {
        f"under_{license}": _GRANT_PREFIX + name for license, _, name in licenses
    }
    grants = [
        *(
            r._replace(sentences=f"title_{r.license} ... {r.sentences}")
            for r in _LONG_RULES
        ),
        *_FULL_TEXTS,
        *(
            LicenseRule(license, category, f"under_{license}")
            for license, category, _ in licenses
        ),
    ]
    # Treat "all rights reserved" as part of the license notice when it appears in the header above
    # a grant or in the copyright line below it.
    reserved = "copyright_line+rights_reserved*"
    header = f"{reserved} rights_reserved? copyright_line* prose? prose?"
    rules = (
        *(
            rule._replace(sentences=f"{header} {rule.sentences} {reserved}")
            for rule in grants
        ),
        LicenseRule("Public-Domain", "public_domain", "public_domain"),
        LicenseRule("All-Rights-Reserved", "proprietary", "rights_reserved"),
    )
    names = [name for *_, name in licenses]
    negated_grant = {
        "refusal": f"! {_LICENSE_NAME_PREFIX}(?:{'|'.join(names)}|public domain)"
    }
    sentences = _CLAUSES | _LONG_CLAUSES | _TITLES | notices | negated_grant
    rewrites = (*_NEGATION_REWRITES, _build_multi_license_rewrite(names))
    return Catalog(_KEYWORDS, sentences, rules, rewrites, context=("copyright_line",))


PUBLIC_LICENSES = _build_public_catalog()
