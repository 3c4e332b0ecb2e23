"""Tests for token counting and the cached encoder shared by counting and packing."""

from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from mailtally.llm.kernels.pretokens import CachedEncoder, HashTable, Vocabulary
from mailtally.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER, token_counts
from mailtally.llm.token_counts import count_tokens
from mailtally.llm.tokenizer import tokenizer_file
from tests.comparing import physical_plan, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_random_text, load_sample_texts

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u1680\u180e\u2003\u2028\u3000\ufeff.,;:!?'<|>aZ7\xb2\xe9"
]
FRAGMENTS += [
    *"\u0130\u0301\u0338\u037e\u03a3\u4e2d\U0001f600\x00",
    "'s",
    "'ll",
    "word",
    "  ",
]
FRAGMENTS += ["<|endoftext|>", "<|startoftext|>"]


@cache
def library(name):
    return Tokenizer.from_file(tokenizer_file(name))


@cache
def vocabulary(name):
    return Vocabulary(Path(tokenizer_file(name)).read_bytes())


def make_small_cache_encoder(name):
    return CachedEncoder(vocabulary(name), entries=64)


def reference_token_ids(text, name=COUNTING_TOKENIZER):
    return library(name).encode(text or "", add_special_tokens=False).ids


def test_counts_match_reference_tokenizer(spark, data_dir):
    counts_df = token_counts(spark, data_dir)
    expected = {
        (
            doc_id,
            len((text or "").encode()),
            count := len(reference_token_ids(text)),
            count > 1024,
        )
        for doc_id, text in load_sample_texts(data_dir).items()
    }
    assert "Exchange" not in physical_plan(counts_df)
    assert set(rows(counts_df)) == expected


@pytest.mark.parametrize(("table_entries", "sample_docs"), [(3, 1000), (1000, 0)])
def test_broadcast_table_does_not_affect_counts(docs, table_entries, sample_docs):
    path = tokenizer_file(COUNTING_TOKENIZER)
    input_df = docs(enumerate(EDGE_CASE_TEXTS))
    counts_df = count_tokens(
        input_df, path, table_entries=table_entries, sample_docs=sample_docs
    )
    assert all(
        count == len(reference_token_ids(text))
        for text, count in rows(counts_df, "text", "n_tokens")
    )


def test_count_tokens_supports_sentencepiece_models(docs):
    path = tokenizer_file("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    actual = rows(
        count_tokens(docs(enumerate(EDGE_CASE_TEXTS)), path), "text", "n_tokens"
    )
    assert all(count == len(model.encode(text or "")) for text, count in actual)


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=4)
)
def test_cached_encoder_matches_reference_tokenizer(name, texts):
    encoder = make_small_cache_encoder(name)
    for batch in (texts[:2], texts, texts[::-1]):
        ids, offsets = encoder.encode(pa.array(batch, pa.string()))
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [reference_token_ids(text, name) for text in batch]


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
def test_crafted_hash_collision_does_not_affect_encoding(docs, name):
    # The first word is crafted to collide with the second under the unkeyed hash.
    pair = ["ehqjhbsiScrwPEYd", "responsibilities"]
    assert len(set(vocabulary(name).split(pa.array(pair)).hashes())) == 1
    ids, _ = make_small_cache_encoder(name).encode(pa.array(pair))
    assert ids.tolist() == reference_token_ids(pair[0], name) + reference_token_ids(
        pair[1], name
    )
    counts_df = count_tokens(docs(enumerate(pair)).coalesce(1), tokenizer_file(name))
    assert rows(counts_df, "text", "n_tokens") == [
        (word, len(reference_token_ids(word, name))) for word in pair
    ]


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
def test_pretokenization_handles_all_boundary_characters(name):
    text = "".join(f"{char}.{char}  \n" for char in map(chr, range(0x3100)))
    assert make_small_cache_encoder(name).encode(pa.array([text]))[
        0
    ].tolist() == reference_token_ids(text, name)


@pytest.mark.parametrize("added", [[], ["ord"]])
def test_words_bypassing_normalizer_match_reference_tokenizer(added):
    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))
    tokenizer.add_tokens(added)
    text = "".join(
        f" {char}\x0bWord{char}\r\n{char}word" for char in map(chr, range(0x250))
    )
    ids, _ = CachedEncoder(Vocabulary(tokenizer.to_str().encode())).encode(
        pa.array([text])
    )
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_texts_are_split_only_for_supported_tokenizers():
    text = pa.array([make_random_text(9, 1)])
    assert (
        len(make_small_cache_encoder(COUNTING_TOKENIZER).vocabulary.split(text).starts)
        == 9
    )
    assert (
        len(make_small_cache_encoder(PACKING_TOKENIZER).vocabulary.split(text).starts)
        == 9
    )
    unsupported_tokenizer = Tokenizer.from_file(tokenizer_file(COUNTING_TOKENIZER))
    unsupported_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    assert (
        len(Vocabulary(unsupported_tokenizer.to_str().encode()).split(text).starts) == 1
    )


def test_hash_table_resolves_slot_collisions():
    table = HashTable.with_room(50, np.int8)
    hashes = np.arange(60, dtype=np.uint64) << 32
    table.put(hashes[:50], np.arange(50))
    assert table.get(hashes).tolist() == [*range(50), *[-1] * 10]
