"""Pre-token-level tokenization with caching, so each distinct word is encoded only once.

A BPE tokenizer splits a text into pre-tokens and encodes each independently. It always splits at
the start of a whitespace run and before punctuation that follows a letter or digit. Both boundaries
can be detected in the raw bytes. The span between two boundaries is almost always one pre-token;
otherwise the tokenizer splits it further, so the token ids match those of the unsplit text.
"""

from __future__ import annotations

import json
import secrets
import unicodedata
from collections.abc import Collection
from itertools import chain
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from mailtally.llm.kernels.arrays import (
    Spans,
    lengths_to_offsets,
    concat_ranges,
    text_bytes,
)

CACHE_ENTRIES = 1 << 20

_SPACES = b" \t\n\x0b\x0c\r"
_PUNCTUATION = b".,;:!?"
# Character ranks: splitting before a byte requires the preceding character to have a minimum rank.
_MAYBE_SPACE, _SOLID, _LETTER, _NEVER = range(4)
_MAX_WHITESPACE_CODEPOINT = 0x3000

# Tokenizer pipeline steps that never read across a split boundary, with their required options.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_SPLIT_SAFE_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)
# For a word of Latin-1 letters, these steps reduce to trimming, lowercasing and byte-level mapping.
_LOWERCASING_STEPS = ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]
_PLAIN_WORD = r"^[ \t-\r]*[A-Za-zÀ-ÖØ-öø-ÿ]+$"


def _flatten_steps(step: dict[str, Any] | None) -> list[dict[str, Any]]:
    if step is None:
        return []
    children = step.get("normalizers") or step.get("pretokenizers")
    return (
        [leaf for child in children for leaf in _flatten_steps(child)]
        if children
        else [step]
    )


def supports_pretokenization(config: dict[str, Any]) -> bool:
    """Return whether the tokenizer is known to split at every ``PretokenSplitter`` boundary."""

    def matches_any(
        step: dict[str, Any], known_steps: tuple[dict[str, Any], ...]
    ) -> bool:
        return any(options.items() <= step.items() for options in known_steps)

    def is_split_safe(token: dict[str, Any]) -> bool:
        uses_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        return not uses_context and set(token["content"].encode()).isdisjoint(
            _SPACES + _PUNCTUATION
        )

    steps = _flatten_steps(config["normalizer"]) + _flatten_steps(
        config["pre_tokenizer"]
    )
    return (
        any(matches_any(step, _SPLITTING_STEPS) for step in steps)
        and all(
            matches_any(step, _SPLITTING_STEPS + _SPLIT_SAFE_STEPS) for step in steps
        )
        and all(map(is_split_safe, config["added_tokens"]))
    )


def _model_only_tokenizer(
    tokenizer: Tokenizer, config: dict[str, Any]
) -> Tokenizer | None:
    """Build a fast-path tokenizer for trimmed, lowercased plain words, or None if unsupported.

    Per-word preprocessing costs more than the model itself, so the caller does it in bulk.
    """
    steps = _flatten_steps(config["normalizer"]) + _flatten_steps(
        config["pre_tokenizer"]
    )
    has_added_words = any(
        token["content"].isalpha() for token in config["added_tokens"]
    )
    if has_added_words or [step["type"] for step in steps] != _LOWERCASING_STEPS:
        return None
    model_only = Tokenizer(tokenizer.model)
    model_only.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    return model_only


def _encode_pretokens(
    tokenizer: Tokenizer, pretokens: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    strings = pretokens.to_pylist()
    encoding = tokenizer.encode(strings, is_pretokenized=True, add_special_tokens=False)
    lengths = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(strings))
    return np.array(encoding.ids, np.uint32), lengths


def _rank_by_last_two_bytes() -> np.ndarray:
    ranks = np.full((256, 256), _SOLID, np.uint8)
    for char in map(chr, range(_MAX_WHITESPACE_CODEPOINT + 1)):
        encoded = char.encode()
        suffix = (slice(None), encoded[0]) if len(encoded) == 1 else tuple(encoded[-2:])
        if char.isspace():
            ranks[suffix] = _MAYBE_SPACE
        elif (
            len(encoded) <= 2
            and (char + unicodedata.normalize("NFC", char).lower()).isalnum()
        ):
            ranks[suffix] = _LETTER
    return ranks


class PretokenSplitter:
    """Splits texts into pre-tokens unless ``whole`` is set. Never splits a protected byte pair."""

    def __init__(
        self, whole: bool = False, protected_pairs: Collection[tuple[int, int]] = ()
    ) -> None:
        self._ranks = _rank_by_last_two_bytes()
        self._needed = np.full((256, 256), _NEVER, np.uint8)
        if not whole:
            self._needed[:, list(_SPACES)] = _SOLID
            self._needed[:, list(_PUNCTUATION)] = _LETTER
        for pair in protected_pairs:
            self._needed[pair] = _NEVER

    def __call__(self, texts: pa.Array) -> Spans:
        """Return the pre-token spans, which together cover every input byte."""
        data, offsets = text_bytes(texts)
        candidates = np.flatnonzero(data[2:] <= max(_SPACES + _PUNCTUATION)) + 2
        is_boundary = np.zeros(len(data) + 1, bool)
        prev = data[candidates - 1]
        is_boundary[candidates] = (
            self._ranks[data[candidates - 2], prev]
            >= self._needed[prev, data[candidates]]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Spans(
            data, boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, offsets)
        )


class Encoding(Protocol):
    """Splits texts into pre-tokens and encodes them as flat ids plus an id count per pre-token."""

    split: PretokenSplitter
    ids_per_pretoken: int

    def encode(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]: ...


class Vocabulary:
    """A tokenizer loaded from the bytes of a ``tokenizers`` JSON file or a SentencePiece model.

    If the tokenizer is not known to support pre-token splitting, texts are encoded whole, which is
    slower but yields the same ids. Truncation and padding are off, and no special tokens are added.
    """

    ids_per_pretoken = 6

    def __init__(self, content: bytes) -> None:
        self._bare = None
        if content.lstrip().startswith(b"{"):
            self._tokenizer = Tokenizer.from_buffer(content)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
            config = json.loads(content)
            if splittable := supports_pretokenization(config):
                self._bare = _model_only_tokenizer(self._tokenizer, config)
        else:
            self._tokenizer = SentencePieceProcessor(model_proto=content)
            splittable = False
        self.split = PretokenSplitter(whole=not splittable)

    def encode(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``pretokens`` and the token count of each."""
        if isinstance(self._tokenizer, SentencePieceProcessor):
            encoded = [
                self._tokenizer.encode(pretoken) for pretoken in pretokens.to_pylist()
            ]
            ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
            return ids, np.fromiter(map(len, encoded), np.int64)
        if self._bare is None:
            return _encode_pretokens(self._tokenizer, pretokens)
        is_plain = pc.match_substring_regex(pretokens, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        words = pc.utf8_lower(pc.ascii_ltrim_whitespace(pretokens.filter(is_plain)))
        parts = _encode_pretokens(self._bare, words), _encode_pretokens(
            self._tokenizer, pretokens.filter(~is_plain)
        )
        ids, lengths = map(np.concatenate, zip(*parts))
        order = (
            np.where(is_plain, np.cumsum(is_plain), len(words) + np.cumsum(~is_plain))
            - 1
        )
        return (
            ids[concat_ranges(lengths_to_offsets(lengths)[order], lengths[order])],
            lengths[order],
        )


class HashTable:
    """Maps 64-bit hashes to non-negative integers, using two flat arrays and linear probing."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.keys, self.values = keys, values

    @classmethod
    def with_room(cls, entries: int, value_dtype: type[np.signedinteger]) -> HashTable:
        num_slots = 2 << max(entries - 1, 1).bit_length()
        return cls(np.zeros(num_slots, np.uint64), np.full(num_slots, -1, value_dtype))

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's slot, or the empty slot where probing stops if it is absent."""
        mask = len(self.keys) - 1
        slots = (hashes & np.uint64(mask)).view(np.int64)
        probing = np.flatnonzero(self.keys[slots] != hashes)
        while len(probing := probing[self.values[slots[probing]] >= 0]):
            slots[probing] = (slots[probing] + 1) & mask
            probing = probing[self.keys[slots[probing]] != hashes[probing]]
        return slots

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value for each hash, or -1 if it is absent."""
        return self.values[self._slots(hashes)]

    def put(self, hashes: np.ndarray, values: np.ndarray) -> None:
        """Insert distinct hashes, retrying those that lose a collision on an empty slot."""
        while len(hashes):
            slots = self._slots(hashes)
            self.keys[slots] = hashes
            inserted = self.keys[slots] == hashes
            self.values[slots[inserted]] = values[inserted]
            hashes = hashes[~inserted]
            values = values[~inserted]


class CachedEncoder:
    """Caches token ids by pre-token. The whole cache is cleared when it fills up.

    Pre-tokens are identified by a hash with a secret ``key``, which guards against crafted
    collisions. Encoders that exchange hashes must share the same key.
    """

    def __init__(
        self, vocabulary: Encoding, entries: int = CACHE_ENTRIES, key: int | None = None
    ) -> None:
        self.vocabulary = vocabulary
        self.key = key or secrets.randbits(64)
        self._capacity = entries
        self._id_capacity = entries * vocabulary.ids_per_pretoken
        self._start_afresh(entries)

    def _start_afresh(self, entries: int) -> None:
        self._table = HashTable.with_room(entries, np.int32)
        self._offsets = np.zeros(entries + 1, np.int64)
        self._ids = np.empty(self._id_capacity, np.uint32)
        self._count = 0

    def _entries(
        self, spans: Spans, indices: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Get or create cache entries for the spans at ``indices``, valid until the next call."""
        oversized = len(self._ids) > self._id_capacity
        if oversized or self._count + len(hashes) > self._capacity:
            self._start_afresh(max(self._capacity, len(hashes)))
        entries = self._table.get(hashes)
        misses = np.flatnonzero(entries < 0)
        new_hashes, unique_idx, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        ids, lengths = self.vocabulary.encode(
            spans.strings(indices[misses[unique_idx]])
        )

        first_entry = self._count
        id_offset = self._offsets[self._count]
        if id_offset + len(ids) > len(self._ids):
            self._ids = np.resize(self._ids, id_offset + len(ids))
        self._count += len(new_hashes)
        self._ids[id_offset : id_offset + len(ids)] = ids
        self._offsets[first_entry : self._count + 1] = id_offset + lengths_to_offsets(
            lengths
        )
        self._table.put(new_hashes, np.arange(first_entry, self._count))
        entries[misses] = first_entry + inverse
        return entries

    def lengths(
        self, spans: Spans, indices: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Return the token counts of the spans at ``indices``, given their ``hashes``."""
        entries = self._entries(spans, indices, hashes)
        return self._offsets[entries + 1] - self._offsets[entries]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``texts`` and the per-text offsets."""
        spans = self.vocabulary.split(texts)
        entries = self._entries(
            spans, np.arange(len(spans.starts)), spans.hashes(self.key)
        )
        starts = self._offsets[entries]
        lengths = self._offsets[entries + 1] - starts
        return (
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[spans.first],
        )
