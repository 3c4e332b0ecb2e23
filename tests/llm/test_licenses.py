"""Tests for license scanning. Copyright holders are fictional; clauses come from public licenses."""

import random
from pathlib import Path
from string import ascii_lowercase

import pytest

from mailtally.llm.license_catalog import PUBLIC_LICENSES, Catalog, LicenseRule
from mailtally.llm.licenses import RESULT_COLUMNS, scan_licenses
from mailtally.llm.queries import license_scan
from tests.comparing import rows
from tests.llm.corpora import make_random_text, load_sample_texts

BSD_GRANT = """ * Copyright (c) 2020 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY_CLAUSE = " * 2. Redistributions in binary form must reproduce the above\n * copyright notice.\n"
BSD_ADVERTISING_CLAUSE = " * 3. All advertising materials mentioning features or use of this software say so.\n"
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Example Inc. nor the names of its contributors may
 * be used to endorse or promote products derived from this software without permission.
"""
BSD_DISCLAIMER = """ * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY
 * EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."""
MIT_GRANT = """# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software, to deal in it, subject to the following conditions:
#
"""
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in copies. "
GNU = """This program is free software: you can redistribute it and/or modify it under the terms
of the GNU {}General Public License as published by the Free Software Foundation, {}."""
OR_LATER_CLAUSE = (
    "either version {} of the License, or (at your option) any later version"
)
RESERVED = "Copyright 2020 Acme. All rights reserved."
RESERVATION = "All-Rights-Reserved"
APACHE_NOTICE = "Licensed under the Apache License, Version 2.0; you may not use this file otherwise."

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "All-Rights-Reserved",
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}
CASES = [
    (
        BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + BSD_DISCLAIMER,
        ["BSD-2-Clause"],
        "permissive",
    ),
    (
        BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_ENDORSEMENT_CLAUSE
        + BSD_DISCLAIMER,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_ADVERTISING_CLAUSE
        + BSD_ENDORSEMENT_CLAUSE
        + BSD_DISCLAIMER,
        ["BSD-4-Clause"],
        "permissive",
    ),
    (MIT_GRANT + MIT_NOTICE, ["MIT"], "permissive"),
    (MIT_NOTICE + MIT_GRANT, [], "unknown"),
    (MIT_GRANT + "Never use it on a Sunday. " + MIT_NOTICE, [], "unknown"),
    (GNU.format("", OR_LATER_CLAUSE.format(3)), ["GPL-3.0-or-later"], "copyleft"),
    (
        GNU.format("Lesser ", OR_LATER_CLAUSE.format(2.1)),
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    (GNU.format("Affero ", "version 3"), ["AGPL-3.0"], "copyleft"),
    ("Distributed under the GPLv2.", ["GPL-2.0"], "copyleft"),
    ("Distributed under the GPL.", ["GPL"], "copyleft"),
    (
        "It is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: GPL-2.0-or-later\nint x;",
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    ("LICENCED  UNDER\tTHE apache licence 2.0", ["Apache-2.0"], "permissive"),
    (
        "Available under a Creative Commons Attribution-ShareAlike licence",
        ["CC-BY-SA"],
        "copyleft",
    ),
    (
        "Released under MIT\nPublished under CC BY-ND 3.0",
        ["MIT", "CC-BY-ND-3.0"],
        "restricted",
    ),
    ("Published under CC BY-NC-ND 3.0", ["CC-BY-NC-ND-3.0"], "restricted"),
    ("Released under CC0 1.0. Released under CC0.", ["CC0-1.0"], "public_domain"),
    (
        "// SPDX-License-Identifier: MIT AND GPL-3.0-only",
        ["MIT", "GPL-3.0"],
        "copyleft",
    ),
    (
        "SPDX-License-Identifier: (GPL-2.0-or-later OR BSD-2-Clause) AND Zlib",
        ["GPL-2.0-or-later", "BSD-2-Clause", "Zlib"],
        "copyleft",
    ),
    ("Dual licensed under the MIT and GPL licenses.", ["MIT", "GPL"], "copyleft"),
    (
        "Released under the MIT, BSD, and GPL Licenses.",
        ["MIT", "BSD", "GPL"],
        "copyleft",
    ),
    (
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    (
        "Available under CC BY 4.0 and under the terms of the GNU Free Documentation License.",
        ["CC-BY-4.0", "GFDL"],
        "copyleft",
    ),
    ("Licensed under the GNU Lesser General Public License.", ["LGPL"], "copyleft"),
    (
        "Licensed under the GNU General Public License (GPL), version 2.",
        ["GPL-2.0"],
        "copyleft",
    ),
    ("Released under the new BSD license.", ["BSD-3-Clause"], "permissive"),
    (
        "This file is subject to the terms of the GNU GPL version 2.",
        ["GPL-2.0"],
        "copyleft",
    ),
    ("This work is subject to CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    ("You may copy and modify it under the terms of the GNU GPL.", ["GPL"], "copyleft"),
    (
        "Released under the MIT License. The rest is subject to the GPL.",
        ["MIT", "GPL"],
        "copyleft",
    ),
    ("The plan is subject to change, so modify it under supervision.", [], "none"),
    ("This is not licensed under the MIT or GPL licenses.", [], "unknown"),
    ("The study was published by Example College and MIT.", [], "none"),
    ("It was published under a grant from Example College and MIT.", [], "none"),
    (
        make_random_text(100_000, 1) + "\nAll rights reserved",
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("Use it under the Sunday License.", [], "unknown"),
    ("They studied at MIT and reserved a table. Mit Recht.", [], "none"),
    ("This work may not be distributed under the MIT License.", [], "unknown"),
    ("This code isn't licensed under the MIT License.", [], "unknown"),
    ("This work cannot be released under CC0.", [], "unknown"),
    ("None of these photos are in the public domain.", [], "unknown"),
    ("These photos are not yet in the public domain.", [], "unknown"),
    ("No part of this book may be copied or distributed under the GPL.", [], "unknown"),
    ("We do not believe that these photos are in the public domain.", [], "unknown"),
    ("Is this library licensed under the MIT License?", [], "unknown"),
    ("It was formerly released under the MIT License.", [], "unknown"),
    ("It is not released under the GPL but licensed under MIT.", ["MIT"], "permissive"),
    (
        "If not stated otherwise, all is licensed under CC BY 4.0.",
        ["CC-BY-4.0"],
        "permissive",
    ),
    (
        "It has no warranty and is released under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    ("This thesis is subject to MIT approval.", [], "none"),
    ("The study was published under MIT's supervision.", [], "none"),
    ("This file is subject to the MIT license.", ["MIT"], "permissive"),
    (f"Released under the MIT License. {RESERVED}", ["MIT"], "permissive"),
    (
        f"{RESERVED}\nAuthor: Sam Example\n\n{APACHE_NOTICE}",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        f"{RESERVED} {RESERVED} Its use is governed by a BSD-style license.",
        ["BSD"],
        "permissive",
    ),
    (
        f"{APACHE_NOTICE} That is our library. {RESERVED}",
        ["Apache-2.0", RESERVATION],
        "proprietary",
    ),
    ("Copyright 2020 Acme.", [], "none"),
    ("Name: example\nLicense: GPL-3.0", ["GPL-3.0"], "copyleft"),
    ('{"name": "example", "license": "ISC"}', ["ISC"], "permissive"),
    ("", [], "none"),
    (None, [], "none"),
]


@pytest.fixture(scope="module")
def scanned(docs):
    input_df = docs((n, text) for n, (text, *_) in enumerate(CASES))
    return {row.doc_id: row for row in scan_licenses(input_df).collect()}


@pytest.mark.parametrize("case", range(len(CASES)))
def test_detects_expected_licenses_and_category(scanned, case):
    assert (scanned[case].licenses, scanned[case].license_category) == CASES[case][1:]


def test_license_sentences_preserve_document_order(scanned):
    expected = "rights_reserved bsd_grant bsd_source bsd_binary no_warranty"
    assert scanned[0].license_sentences == expected.split()


def test_keyword_prefilter_keeps_known_sentences(docs):
    verbs = (
        "Licensed",
        "Released",
        "Distributed",
        "Published",
        "Available",
        "Modify it",
    )
    prefixes = [
        "Is subject to",
        "SPDX-License-Identifier:",
        *(f"{verb} under" for verb in verbs),
    ]
    notices = [f"{prefix} GPL." for prefix in prefixes]
    input_df = docs(enumerate([*notices, *(text for text, *_ in CASES)]))
    # Use every letter as a keyword so that any sentence containing a word passes the prefilter.
    unfiltered_df = scan_licenses(
        input_df, PUBLIC_LICENSES._replace(keywords=tuple(ascii_lowercase))
    )

    actual = sorted(rows(scan_licenses(input_df), "doc_id", *RESULT_COLUMNS))
    assert actual == sorted(rows(unfiltered_df, "doc_id", *RESULT_COLUMNS))
    assert {row[1:3] for row in actual[: len(notices)]} == {(("GPL",), "copyleft")}


def test_sample_corpus_licenses_match_substring_search(spark, small_dir):
    actual = {
        doc_id: set(names) for doc_id, names, *_ in rows(license_scan(spark, small_dir))
    }
    assert actual == {
        doc_id: {
            name for notice, name in NOTICES.items() if notice in " ".join(text.split())
        }
        for doc_id, text in load_sample_texts(small_dir).items()
    }


def test_supports_custom_catalog(docs):
    rule = LicenseRule("Lend", "restricted", "lend thanks? back")
    catalog = Catalog(
        ("book",), {"lend": "take this book", "back": "bring the book back"}, (rule,)
    )
    result_df = scan_licenses(
        docs([(1, "Take this book. Bring the book back!")]), catalog
    )
    assert rows(result_df, "licenses", "license_category") == [
        (("Lend",), "restricted")
    ]


def test_full_license_texts_match_only_in_sentence_order(docs):
    names = "Apache-2.0 GFDL-1.2 GFDL-1.3 GPL-1 GPL-2 GPL-3 LGPL-2 LGPL-2.1 LGPL-3 MPL-1.1 MPL-2.0"
    files = [Path("/usr/share/common-licenses", name) for name in names.split()]
    if not all(file.exists() for file in files):
        pytest.skip("this system does not keep the common licences")
    texts = [file.read_text() for file in files]
    reversed_texts = [
        "\n\n".join(text.split("\n\n")[::-1]) for text in texts if "GNU" in text[:200]
    ]
    actual = sorted(
        rows(
            scan_licenses(docs(enumerate(texts + reversed_texts))), "doc_id", "licenses"
        )
    )
    expected = [file.name if "." in file.name else f"{file.name}.0" for file in files]
    assert [licenses for _, licenses in actual[: len(files)]] == [
        (name,) for name in expected
    ]
    assert not {
        name for _, licenses in actual[len(files) :] for name in licenses
    } & set(expected)


def find_match_end(steps, sentence_ids, start):
    """Match a rule's steps against ``sentence_ids`` at ``start``; return the end index or None."""
    if not steps:
        return start
    expected_ids = steps[0].rstrip("?*").split("+")
    quantifier = steps[0][-1]
    if sentence_ids[start : start + len(expected_ids)] == expected_ids:
        if end := find_match_end(
            steps if quantifier == "*" else steps[1:],
            sentence_ids,
            start + len(expected_ids),
        ):
            return end
    return (
        find_match_end(steps[1:], sentence_ids, start) if quantifier in "?*" else None
    )


def test_generated_texts_agree_with_reference_matcher(docs):
    sentences = {
        "prose": "The weather was fine",
        "unknown": "Ask us about licensing",
        "refusal": "It cannot be released under the GPL",
        "copyright_line": "Copyright 2021 Acme",
        "rights_reserved": "All rights reserved",
        "public_domain": "The map is in the public domain",
        "under_MIT": "Released under the MIT License",
        "under_CC-BY-NC": "Licensed under CC BY-NC",
        "mit_grant": MIT_GRANT.strip("#\n"),
        "mit_notice": MIT_NOTICE.strip(". "),
        "no_warranty": BSD_DISCLAIMER.strip("."),
    }
    samples = [random.Random(n).choices(list(sentences), k=n % 12) for n in range(600)]
    texts = [". ".join(map(sentences.get, sequence)) for sequence in samples]
    for sequence in samples:
        for rule in PUBLIC_LICENSES.rules:
            for start in range(len(sequence)):
                if end := find_match_end(rule.sentences.split(), sequence, start):
                    sequence[start:end] = [rule]
    expected = [
        tuple(
            dict.fromkeys(
                item.license for item in sequence if isinstance(item, LicenseRule)
            )
        )
        for sequence in samples
    ]
    actual = rows(scan_licenses(docs(enumerate(texts))), "doc_id", "licenses")
    assert sorted(actual) == list(enumerate(expected))
