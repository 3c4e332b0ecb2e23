"""Tests for secret scanning. All keys, tokens and passwords are fake; most are random."""

import random
import re
import string
import sysconfig
from hashlib import sha256
from pathlib import Path

import pytest

from mailtally.llm.kernels.novelty import NoveltyScorer
from mailtally.llm.queries import secret_scan
from mailtally.llm.secret_scan import (
    COMMON_IDENTIFIERS,
    NOVEL,
    Sensitivity,
    _find_occurrences,
    find_secrets,
    learn_identifiers,
    scan_secrets,
)
from tests.comparing import physical_plan, rows
from tests.llm.corpora import make_random_text, load_sample_texts

ALPHABETS = [
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_lowercase + string.digits,
    string.ascii_uppercase + "234567",
    "0123456789ABCDEF",
]
# Sensitive contexts that none of the base patterns match.
SECRET_TEMPLATES = [
    'headers = {{"Authorization": "Bearer {}"}}',
    "client.set_credentials(user, '{}')",
    "export SIGNING_KEY={}",
    "<password>{}</password>",
    "the passphrase is {} from now on",
]
FRAGMENTS = [
    *"password PassWD secret TOKEN api_key ApiKey \u017fecret to\u212aen AKIA akia".split(),
    *("=", ":", " ", " = ", '"', "'", "\t", "\n", "\U0001f600", "\xe9", "a.b", "12345"),
    *("0123456789ab", "QRSTUVWX", "-"),
]


def make_random_string(seed, length=32, alphabet=ALPHABETS[0]):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def find_novel_secrets(text, scorer=NoveltyScorer(COMMON_IDENTIFIERS)):
    findings = find_secrets(text, scorer, Sensitivity())
    return [
        text[finding.start : finding.end]
        for finding in findings
        if finding.kind == NOVEL
    ]


def reference_base_spans(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assign_pattern, lowered)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return [
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    ]


def assert_base_matches_reference(spark, data_dir):
    scanned_df = secret_scan(spark, data_dir)
    texts = load_sample_texts(data_dir)
    assert "Exchange" not in physical_plan(scanned_df)
    actual = rows(scanned_df)
    assert len(actual) == len(texts)
    for doc_id, *counts, digest, spans, _, _ in actual:
        expected = reference_base_spans(texts[doc_id] or "")
        assert counts == [
            str(expected).count(kind) for kind in ("assign", "access", "hex")
        ]
        assert digest == sha256(",".join(expected).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span and NOVEL not in span
        ] == expected
    return actual


def test_patterns_match_brute_force_with_no_extra_findings_in_prose(spark, data_dir):
    assert not any(row[-1] for row in assert_base_matches_reference(spark, data_dir))


def test_patterns_match_brute_force_on_synthetic_texts(spark, corpus):
    texts = ["".join(random.Random(n).choices(FRAGMENTS, k=60)) for n in range(2000)]
    texts += [
        "token: token: abcdefgh",
        "AKIA" + "Q" * 15,
        "AKIA" + "Q" * 16,
        "f" * 23,
        "f" * 24,
    ]
    actual = assert_base_matches_reference(spark, corpus(enumerate(texts)))
    assert all(any(row[column] for row in actual) for column in (1, 2, 3))


def test_assignment_span_starts_at_key_name(spark, corpus):
    texts = [
        "\U0001f600 Password: 'hunter22'",
        "token=short",
        "0" * 23 + "api_key=" + "f" * 24,
    ]
    expected = ["assign:2:21", "", "hex:0:24,assign:23:55,hex:31:55"]
    actual = rows(
        secret_scan(spark, corpus(enumerate(texts))), "doc_id", "spans", "base_sha256"
    )
    assert actual == [
        (n, spans, sha256(spans.encode()).hexdigest())
        for n, spans in enumerate(expected)
    ]


@pytest.fixture(scope="module")
def modules():
    files = sorted(Path(sysconfig.get_path("stdlib")).glob("*.py"))
    return [file.read_text(encoding="utf-8") for file in files]


def test_distinguishes_random_keys_from_identifiers_in_held_out_code(docs, modules):
    scorer = NoveltyScorer(learn_identifiers(docs(enumerate(modules[::2]))))
    rng = random.Random(0)
    key_flags = []
    identifier_flags = []
    for code in modules[1::2]:
        identifiers = list(re.finditer(r"\b[A-Za-z][A-Za-z_]{15,}\b", code))
        for identifier in rng.sample(identifiers, min(len(identifiers), 10)):
            key = make_random_string(
                rng.random(), rng.randint(16, 64), rng.choice(ALPHABETS)
            )
            before = code[: identifier.start()][-600:]
            after = code[identifier.end() :][:600]
            for value, flags in ((key, key_flags), (identifier[0], identifier_flags)):
                text = "\n".join(
                    [before, rng.choice(SECRET_TEMPLATES).format(value), after]
                )
                flags.append(value in find_novel_secrets(text, scorer))
    assert len(key_flags) > 300
    assert sum(key_flags) >= 0.98 * len(key_flags) and sum(
        identifier_flags
    ) <= 0.05 * len(identifier_flags)


@pytest.mark.parametrize(
    ("place", "secret"),
    [
        (
            "db = postgres://app:{}@db.example.com/shop",
            "x!9" + make_random_string(1, 15),
        ),
        ("see {} for access", "ghp_" + make_random_string(2, 36)),
        ('password = "{}"', "a#" + make_random_string(3, 16) + "$%"),
        (
            "-----BEGIN RSA PRIVATE KEY-----\n{}\n-----END",
            make_random_string(4, 64) + "\n" + make_random_string(5, 64),
        ),
    ],
)
def test_finding_covers_entire_secret(place, secret):
    assert find_novel_secrets(place.format(secret)) == [secret]


@pytest.mark.parametrize(
    "text",
    [
        "Authorization: Bearer YOUR_ACCESS_TOKEN_HERE",
        "credentials = load_default_service_account()",
        "<password>xxxxxxxxxxxxxxxxxxxxxxxxxxxx0</password>",
        "the secret Donaudampfschifffahrtsgesellschaft sails on",
        f"the build is called {make_random_string(6)}",
    ],
)
def test_ignores_placeholders_identifiers_and_non_sensitive_contexts(text):
    assert find_novel_secrets(text) == []


def test_compressible_pattern_matches_are_kept_and_flagged():
    text = f"password = load_default_service_account\ntoken = {make_random_string(9)}\n{'0' * 40}"
    findings = find_secrets(text, NoveltyScorer(COMMON_IDENTIFIERS), Sensitivity())
    actual = [(finding.kind, finding.incompressible) for finding in findings]
    assert actual == [("assign", False), ("assign", True), ("hex", False)]


def test_ignores_identifiers_seen_in_surrounding_code_or_dictionary():
    call_site = "credentials = qwixZorblatMufgrenVeld()"
    assert find_novel_secrets(call_site) == ["qwixZorblatMufgrenVeld"]
    assert (
        find_novel_secrets(f"def qwix_zorblat_mufgren_veld(): ...\n{call_site}") == []
    )
    assert find_novel_secrets(call_site, NoveltyScorer(["mufgren", "zorblat"])) == []


def test_repeated_secret_is_still_detected(docs):
    key = make_random_string(7)
    text = f'connect("{key}")\nbearer {key}\nbearer {key}'
    scorer = NoveltyScorer(learn_identifiers(docs((n, text) for n in range(50))))
    assert find_novel_secrets(text, scorer) == [key, key]


def test_redacts_secrets_even_at_end_of_long_text(docs):
    long_text = make_random_text(200_000, "long")
    texts = [
        None,
        "clean",
        f"\U0001f600 token={'ab12' * 8}!",
        f"{long_text} bearer {make_random_string(8)}",
    ]
    redacted = [
        None,
        "clean",
        "\U0001f600 token=[SECRET]!",
        f"{long_text} bearer [SECRET]",
    ]
    scanned_df = scan_secrets(docs(enumerate(texts)))
    assert rows(scanned_df, "doc_id", "redacted_text") == list(enumerate(redacted))


def test_redacts_unflagged_occurrences_of_secrets_but_not_identifiers(docs):
    template = (
        "api_key = {0}\n"
        + "\U0001f600 step\n" * 100
        + "mysql -p{1} && curl h.test/{1}/list"
    )
    secret = make_random_string("copied")
    identifier = "default_access_configuration"
    texts = [template.format(value, value) for value in (secret, identifier)]
    scanned_df = scan_secrets(docs(enumerate(texts)))
    assert rows(scanned_df.selectExpr("doc_id", "size(secrets)", "redacted_text")) == [
        (0, 1, template.format("[SECRET]", "[SECRET]")),
        (1, 1, template.format("[SECRET]", identifier)),
    ]


@pytest.mark.parametrize("seed", range(20))
def test_find_occurrences_matches_brute_force(seed):
    rng = random.Random(seed)
    text = make_random_string(seed, 600, "aaab\U0001f600")
    starts = [0, len(text) - 3, *rng.sample(range(len(text)), 30)]
    secrets = {text[start : start + rng.randint(1, 24)] for start in starts} | {
        "c" + text
    }
    expected = {
        (n, n + len(s))
        for s in secrets
        for n in range(len(text))
        if text.startswith(s, n)
    }
    assert set(_find_occurrences(text, secrets)) == expected
