"""Tests for language identification."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from mailtally.errors import DataQualityError
from mailtally.llm.language_id import (
    NgramHasher,
    fit_language_model,
    identify_languages,
)
from mailtally.llm.queries import language_id, read_documents
from tests.comparing import rows

TRAINING_DOCS = [
    (1, "the cat and the dog went through the woods", None, "en"),
    (2, "what they thought was right", None, "en"),
    (3, "der Hund und die Katze gehen durch den Wald", None, "de"),
    (4, "\u732b\u548c\u72d7\u7a7f\u8fc7\u68ee\u6797", None, "zh"),
    (5, "nobody labelled this one", None, None),
    (6, None, None, "fr"),
    (7, "1234", None, "es"),
]


def test_classifies_held_out_documents_accurately(spark, small_dir):
    labels_df = read_documents(spark, small_dir).select("doc_id", "lang")
    predictions = language_id(spark, small_dir).join(labels_df, "doc_id").collect()
    assert all(
        r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in predictions
    )
    assert all(0 <= r.score <= 1 for r in predictions)
    is_correct = [r.lang_pred == r.lang for r in predictions if r.held_out]
    assert sum(is_correct) / len(is_correct) > 0.97


def test_held_out_documents_are_excluded_from_training(spark, corpus):
    held_out_ids = {n for n in range(40) if zlib.crc32(str(n).encode()) % 5 == 0}
    documents = [(n, "qqq", None, "hidden") for n in held_out_ids]
    documents += [(n, "abc", None, "en") for n in range(40) if n not in held_out_ids]
    assert set(rows(language_id(spark, corpus(documents)), "lang_pred")) == {("en",)}


def test_handles_multiple_scripts_long_texts_and_texts_without_letters(docs):
    model = fit_language_model(docs(TRAINING_DOCS))
    mostly_german_text = "the woods " * 2_000 + "durch den Wald " * 60_000
    texts = [
        "THROUGH THE\nWOODS",
        "\u68ee\u6797",
        mostly_german_text,
        None,
        "",
        "12 + 3 \U0001f600",
    ]
    actual = rows(
        identify_languages(docs(enumerate(texts)), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert model.languages == ("de", "en", "zh")
    assert [language for _, language, _ in actual] == [
        "en",
        "zh",
        "de",
        "und",
        "und",
        "und",
    ]
    assert [score for *_, score in actual[3:]] == [0.0] * 3


def test_score_matches_naive_bayes_posterior(docs):
    def extract_ngrams(text):
        padded = f"  {text}  "
        return [
            padded[start : start + n]
            for start in range(len(text) + 2)
            for n in (1, 2, 3)
        ]

    def compute_likelihood(training_text):
        counts = Counter(extract_ngrams(training_text))
        return math.prod(
            0.99 * counts[g] / counts.total() + 0.01 / 2**17
            for g in extract_ngrams("ab")
        )

    model = fit_language_model(docs([(1, "abab", None, "x"), (2, "abbbab", None, "y")]))
    x = compute_likelihood("abab")
    y = compute_likelihood("abbbab")
    actual = rows(identify_languages(docs([(1, "ab")]), model), "lang_pred", "score")
    assert actual == [("x", pytest.approx(x / (x + y), rel=1e-5))]


def test_similar_imbalanced_languages_match_reference_hashed_naive_bayes(docs):
    def hash_ngrams(text):
        padded = f"  {text.lower()}  ".replace("\n", " ")
        for start in range(len(padded) - 2):
            state = 1
            for char in padded[start : start + 3]:
                state = (state + ord(char)) * 0x9E3779B1 % 2**32
                yield state >> 15
                state ^= state >> 15

    def generate_text(language, length):
        return "a" + "".join(rng.choices(alphabets[language], k=length))

    rng = random.Random(5)
    alphabets = {"x": "aabC \xe9\n", "y": "abbc \xc9", "z": "ABcc \xe9\u732b"}
    training_docs = [
        (n, generate_text(label, 80), None, label)
        for n, label in enumerate("xxxyyz" * 10)
    ]
    texts = [generate_text(language, rng.randrange(12)) for language in "xyz" * 50]
    priors = Counter(language for *_, language in training_docs)
    counts = defaultdict(Counter)
    for _, text, _, language in training_docs:
        counts[language].update(hash_ngrams(text))

    predictions_df = identify_languages(
        docs(enumerate(texts)), fit_language_model(docs(training_docs))
    )
    assert len(actual := rows(predictions_df, "text", "lang_pred", "score")) == len(
        texts
    )
    for text, predicted, score in actual:
        joint = {
            language: priors[language]
            * math.prod(
                0.99 * bucket_counts[bucket] / bucket_counts.total() + 0.01 / 2**17
                for bucket in hash_ngrams(text)
            )
            for language, bucket_counts in counts.items()
        }
        assert predicted == max(joint, key=joint.get)
        assert score == pytest.approx(joint[predicted] / sum(joint.values()), rel=1e-4)


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(docs):
    same_text_df = docs([(1, "same", None, "b"), (2, "same", None, "a")])
    tied_df = identify_languages(same_text_df, fit_language_model(same_text_df))
    untrained_df = identify_languages(
        same_text_df, fit_language_model(same_text_df.limit(0))
    )
    assert set(rows(tied_df, "lang_pred", "score")) == {("a", 0.5)}
    assert set(rows(untrained_df, "lang_pred", "score")) == {("und", 0.0)}


def test_ngram_counts_are_independent_of_other_texts_in_batch():
    text_indices, buckets, counts = NgramHasher().count(
        pa.array(["left", "middle", "right"])
    )
    _, expected_buckets, expected_counts = NgramHasher().count(pa.array(["middle"]))
    assert buckets[text_indices == 1].tolist() == expected_buckets.tolist()
    assert counts[text_indices == 1].tolist() == expected_counts.tolist()


def test_rejects_too_many_languages(docs):
    with pytest.raises(DataQualityError, match="more than 2 languages"):
        fit_language_model(docs(TRAINING_DOCS), max_languages=2)
