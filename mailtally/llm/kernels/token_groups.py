"""Alignment of two tokenizations of a text by byte offset.

A *group* is the span between two consecutive token boundaries shared by both tokenizers. An aligned
text is a stream of codes: for each group, tokenizer A's ids followed by B's. A code packs a token
id with a role in the low bits. Every pre-token boundary is a token boundary for both tokenizers, so
a text's stream is the concatenation of its pre-tokens' streams, which can be cached.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from mailtally.llm.kernels.arrays import (
    from_bytes,
    lengths_to_offsets,
    segment_ids,
    text_bytes,
)
from mailtally.llm.kernels.pretokens import (
    CachedEncoder,
    PretokenSplitter,
    supports_pretokenization,
)

# Roles and their trailing separators when serialized. The last role marks lossy tokenization.
_INNER_A, _LAST_A, _INNER_B, _LAST_B, _UNFAITHFUL = range(5)
_SEPARATORS = ",|,;"
_ROLE_BITS = 3
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_SPACE_MARK = "▁"
# Serialized protobuf "normalizer_spec { add_dummy_prefix: false }"; overrides any earlier value.
_NO_LEADING_SPACE = b"\x1a\x02\x18\x00"


def _build_byte_decoder() -> dict[str, int]:
    """Map BPE symbols to bytes. Printable bytes represent themselves; others use U+0100 onward."""
    printable = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    unprintable = sorted(set(range(0x100)) - set(printable))
    return {chr(b): b for b in printable} | {
        chr(0x100 + i): b for i, b in enumerate(unprintable)
    }


class _ByteLevelTokenizer:
    """Wraps a byte-level ``tokenizers`` file, encoding special-token strings as plain text."""

    def __init__(self, content: bytes) -> None:
        config = json.loads(content)
        if (config["decoder"] or {}).get("type") != "ByteLevel":
            raise ValueError(
                "only byte-level and SentencePiece tokenizers can be aligned"
            )
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        byte_decoder = _build_byte_decoder()
        id_to_token = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        }
        self.spellings = [
            (
                bytes(map(byte_decoder.get, token))
                if byte_decoder.keys() >= set(token)
                else token.encode()
            )
            for token in (
                id_to_token.get(token_id, "")
                for token_id in range(max(id_to_token) + 1)
            )
        ]
        self.cuttable = supports_pretokenization(config)
        self.joined = set()
        self._symbols = {byte: symbol for symbol, byte in byte_decoder.items()}
        self._only_spells_words = (
            self.cuttable
            and config["normalizer"] is None
            and config["pre_tokenizer"]["type"] == "ByteLevel"
            and all(token["special"] for token in config["added_tokens"])
        )

    def encode(self, pretokens: list[str]) -> list[list[int]]:
        """Encode pre-tokens. Plain words skip preprocessing, which takes twice the model's time."""
        tokenize = self._tokenizer.model.tokenize
        symbols = self._symbols
        return [
            (
                [
                    token.id
                    for token in tokenize(
                        word.encode().decode("latin-1").translate(symbols)
                    )
                ]
                if self._only_spells_words and _PLAIN_WORD.fullmatch(word)
                else self._tokenizer.encode(word, add_special_tokens=False).ids
            )
            for word in pretokens
        ]


class _SentencePieceTokenizer:
    """Wraps a SentencePiece model. Texts must already start with the dummy-prefix space."""

    def __init__(self, content: bytes) -> None:
        self._model = model = SentencePieceProcessor(model_proto=content)
        piece_ids = range(model.get_piece_size())
        pieces = [
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            for piece_id in piece_ids
        ]
        self.spellings = [
            bytes.fromhex(piece[3:-1]) if model.is_byte(piece_id) else piece.encode()
            for piece_id, piece in enumerate(pieces)
        ]
        self.cuttable = model.normalize(" a  ").endswith(
            " a  ".replace(" ", _SPACE_MARK)
        )
        if self.cuttable:
            self._model = SentencePieceProcessor(
                model_proto=content + _NO_LEADING_SPACE
            )
        # A token can only span a split boundary if that boundary occurs inside a vocabulary piece.
        spans = PretokenSplitter()(pa.array(pieces))
        inner_starts = np.delete(spans.starts, spans.first[:-1])
        self.joined = set(zip(spans.data[inner_starts - 1], spans.data[inner_starts]))

    def encode(self, pretokens: list[str]) -> list[list[int]]:
        inputs = pretokens if self.cuttable else [text[1:] for text in pretokens]
        return self._model.encode(inputs, num_threads=1)


class TokenizerPair:
    """Combines two tokenizers, loaded from file contents, into an ``Encoding`` of aligned codes."""

    ids_per_pretoken = 12

    def __init__(self, *contents: bytes) -> None:
        classes = (
            (
                _ByteLevelTokenizer
                if c.lstrip().startswith(b"{")
                else _SentencePieceTokenizer
            )
            for c in contents
        )
        self._sides = a, b = [
            tokenizer_cls(content) for tokenizer_cls, content in zip(classes, contents)
        ]
        self._spellings = [
            pa.array(tokenizer.spellings, pa.binary()) for tokenizer in self._sides
        ]
        self.split = PretokenSplitter(
            not (a.cuttable and b.cuttable), a.joined | b.joined
        )
        ids = range(max(map(len, self._spellings)))
        separators = _SEPARATORS.ljust(1 << _ROLE_BITS)
        self.written_codes = pa.array(
            f"{token_id}{sep}" for token_id in ids for sep in separators
        )

    def most_links(self) -> int:
        """Count the id pairs that could be linked, i.e. where one token is a suffix of the other."""
        a, b = (Counter(tokenizer.spellings) for tokenizer in self._sides)
        return sum(
            count * other_vocab[token[start:]]
            for vocab, other_vocab, min_start in ((a, b, 0), (b, a, 1))
            for token, count in vocab.items()
            for start in range(min_start, len(token))
        )

    def encode(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened codes of ``pretokens`` and the code count of each."""
        encoded, is_lossless = [], np.ones(len(pretokens), bool)
        strings = pretokens.to_numpy(zero_copy_only=False).tolist()
        for tokenizer, vocab_bytes in zip(self._sides, self._spellings):
            id_lists = tokenizer.encode(strings)
            ids = np.fromiter(chain.from_iterable(id_lists), np.uint32)
            lengths = np.fromiter(map(len, id_lists), np.int64)
            token_bytes = vocab_bytes.take(ids)
            sizes = pc.binary_length(token_bytes).to_numpy()
            decoded = pc.binary_join(
                pa.ListArray.from_arrays(lengths_to_offsets(lengths), token_bytes), b""
            )
            is_lossless &= pc.equal(decoded, pretokens.cast(pa.binary())).to_numpy(
                False
            )
            encoded.append((ids, sizes, segment_ids(lengths)))

        (a_ids, a_sizes, a_pretoken_idx), (b_ids, b_sizes, b_pretoken_idx) = (
            [column[is_lossless[columns[-1]]] for column in columns]
            for columns in encoded
        )
        a_ends = lengths_to_offsets(a_sizes)[1:]
        b_ends = lengths_to_offsets(b_sizes)[1:]
        boundaries = np.intersect1d(a_ends, b_ends, assume_unique=True)
        ends = np.concatenate([a_ends, b_ends])
        group_idx = np.searchsorted(boundaries, ends)
        roles = np.repeat([_INNER_A, _INNER_B], [len(a_ids), len(b_ids)]) + (
            boundaries[group_idx] == ends
        )
        codes = (np.concatenate([a_ids, b_ids]) << _ROLE_BITS | roles)[
            np.argsort(group_idx, kind="stable")
        ]

        counts = np.bincount(
            np.concatenate([a_pretoken_idx, b_pretoken_idx]), minlength=len(pretokens)
        )
        codes = np.insert(
            codes, lengths_to_offsets(counts)[:-1][~is_lossless], _UNFAITHFUL
        )
        return codes.astype(np.uint32), counts + ~is_lossless


class AlignedBatch(NamedTuple):
    """A batch of aligned texts.

    Attributes:
        codes, first_code: The concatenated code streams and each text's start offset.
        last_a, last_b: The index in ``codes`` of each group's last A token and last B token.
        first_group: The index of each text's first group.
    """

    codes: np.ndarray
    first_code: np.ndarray
    last_a: np.ndarray
    last_b: np.ndarray
    first_group: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, encoder: CachedEncoder) -> AlignedBatch:
        """Align each text with a space prepended. Empty or lossily encoded texts get no codes."""
        texts = texts.cast(pa.string())
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
        )
        codes, offsets = encoder.encode(prefixed)
        roles = codes.astype(np.uint8) & ((1 << _ROLE_BITS) - 1)
        if len(lossy_idx := np.flatnonzero(roles == _UNFAITHFUL)):
            is_lossless = np.diff(np.searchsorted(lossy_idx, offsets)) == 0
            keep = np.repeat(is_lossless, np.diff(offsets))
            codes = codes[keep]
            roles = roles[keep]
            offsets = lengths_to_offsets(np.diff(offsets) * is_lossless)
        last_a = np.flatnonzero(roles == _LAST_A)
        last_b = np.flatnonzero(roles == _LAST_B)
        return cls(codes, offsets, last_a, last_b, np.searchsorted(last_b, offsets))

    def links(self) -> np.ndarray:
        """Pack each group's last token ids: A's in the high 32 bits and B's in the low 32 bits."""
        a_ids, b_ids = (
            self.codes.take(idx) >> _ROLE_BITS for idx in (self.last_a, self.last_b)
        )
        return a_ids.astype(np.uint64) << 32 | b_ids

    def sum_by_text(self, group_values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(group_values)[self.first_group])

    def written(self, code_strings: pa.Array) -> pa.Array:
        """Serialize each text's groups in the format ``a1,a2|b1;a3|b2,b3``."""
        data, offsets = text_bytes(code_strings.take(self.codes))
        return pc.ascii_rtrim(
            from_bytes(data, offsets[self.first_code], pa.string()), ";"
        )
