from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from mailtally.llm import alignment
from mailtally.llm.alignment import align_tokens, count_links
from mailtally.llm.kernels.perfect_hash import PerfectHash
from mailtally.llm.kernels.pretokens import CachedEncoder
from mailtally.llm.kernels.token_groups import AlignedBatch, TokenizerPair
from mailtally.llm.queries import ALIGNED_TOKENIZERS, token_alignment
from mailtally.llm.tokenizer import tokenizer_file
from tests.comparing import physical_plan, rows
from tests.llm.corpora import make_random_text, load_sample_texts
from tests.llm.test_tokens import FRAGMENTS

ALIGNMENT_FRAGMENTS = [*FRAGMENTS, "\u2581", "<s>", "<0x41>", ";\r", "\xb2.", "http"]


def tokenizer_paths():
    return [tokenizer_file(name) for name in ALIGNED_TOKENIZERS]


@cache
def libraries():
    tokenizer_a = Tokenizer.from_file(tokenizer_paths()[0])
    tokenizer_b = SentencePieceProcessor(model_file=tokenizer_paths()[1])
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, tokenizer_b


@cache
def pair():
    return TokenizerPair(*(Path(path).read_bytes() for path in tokenizer_paths()))


def reference_alignment_groups(text):
    """Compute alignment groups by running both tokenizer libraries directly on the full text."""
    if not text:
        return []
    tokenizer_a, tokenizer_b = libraries()
    encoding = tokenizer_a.encode(" " + text, add_special_tokens=False)
    b_ids = tokenizer_b.encode(text)
    pieces = [
        (
            bytes([int(piece[3:5], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("\u2581", " ").encode()
        )
        for token_id, piece in zip(b_ids, tokenizer_b.id_to_piece(b_ids))
    ]
    if (
        b"".join(pieces) != f" {text}".encode()
        or tokenizer_a.decode(encoding.ids, False) != f" {text}"
    ):
        return []
    end_offsets = [
        list(accumulate(map(len, tokens))) for tokens in (encoding.tokens, pieces)
    ]
    shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])

    def group_tokens(token_ids, token_ends):
        groups = [[]]
        for token_id, end in zip(token_ids, token_ends):
            groups[-1].append(token_id)
            if end in shared_boundaries:
                groups.append([])
        return groups[:-1]

    return list(
        zip(
            group_tokens(encoding.ids, end_offsets[0]),
            group_tokens(b_ids, end_offsets[1]),
            strict=True,
        )
    )


def written(groups):
    return ";".join(
        "|".join(",".join(map(str, token_ids)) for token_ids in group)
        for group in groups
    )


def groups_to_links(groups):
    return [(a[-1], b[-1]) for a, b in groups]


def test_token_alignment_matches_brute_force(spark, data_dir):
    groups_by_doc = {
        doc_id: reference_alignment_groups(text)
        for doc_id, text in load_sample_texts(data_dir).items()
    }
    counts = Counter(
        link for groups in groups_by_doc.values() for link in groups_to_links(groups)
    )
    max_counts = {b: count for (_, b), count in reversed(counts.most_common())}
    expected = {
        (
            doc_id,
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(groups),
            sum(
                counts[link] == max_counts[link[1]] for link in groups_to_links(groups)
            ),
            sum(counts[link] for link in groups_to_links(groups)),
            sha256(written(groups).encode()).hexdigest() if groups else "",
        )
        for doc_id, groups in groups_by_doc.items()
    }
    aligned_df = token_alignment(spark, data_dir)
    assert "Exchange" not in physical_plan(aligned_df)
    assert set(rows(aligned_df)) == expected
    assert len(counts) <= pair().most_links() < 500_000


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(ALIGNMENT_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_cached_pretoken_alignment_matches_full_text_alignment(texts):
    encoder = CachedEncoder(pair(), entries=64)
    for batch in (texts, texts[::-1]):
        actual = AlignedBatch.of(pa.array(batch), encoder).written(pair().written_codes)
        assert actual.to_pylist() == [
            written(reference_alignment_groups(text)) for text in batch
        ]


def test_multilevel_tree_aggregation_matches_reference_counts(spark, docs, monkeypatch):
    monkeypatch.setattr(alignment, "FAN_IN", 2)
    texts = [make_random_text(30, n % 20, 50) for n in range(60)]
    links = count_links(docs(enumerate(texts)).repartition(9), *tokenizer_paths())
    expected = Counter(
        link
        for text in texts
        for link in groups_to_links(reference_alignment_groups(text))
    )
    assert {(a, b): count for a, b, count, _ in rows(links.table(spark))} == expected


def test_unseen_token_pair_has_zero_count(docs):
    links = count_links(docs([(1, "the the")]), *tokenizer_paths())
    aligned_df = align_tokens(docs([(1, "the house")]), links)
    assert rows(aligned_df, "link_counts", "n_best", "count_sum") == [((2, 0), 1, 2)]


@pytest.mark.parametrize("count", [0, 1, 2, 3, 50, 100_000])
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(count):
    keys = (
        np.random.default_rng(count).permutation(2 * count + 5).astype(np.uint64) << 31
    )
    perfect_hash = PerfectHash.of(keys[:count])
    assert sorted(perfect_hash.slots(keys[:count])) == list(range(count))
    assert (perfect_hash.slots(keys[count:]) == -1).all()
