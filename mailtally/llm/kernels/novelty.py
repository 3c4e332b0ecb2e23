"""Score a string's novelty by how much it adds to the Zstandard-compressed size of its context."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import zstandard

# The lowest level whose parser evaluates the cost of matches as short as three bytes.
_COMPRESSION_LEVEL = 13
# Zstandard skips matching in an input's last bytes, and stores it raw if the savings are small.
_PADDING = bytes(64)


def _normalize_identifier(text: str) -> bytes:
    """Normalize camelCase, snake_case, kebab-case and dotted forms of a name to the same bytes."""
    return text.encode().lower().translate(None, b"_-./")


class NoveltyScore(NamedTuple):
    """A string's marginal compressed size, per character and relative to the reversed string.

    The reversed string has the same characters but no known words, so ``share`` is about 1 for a
    random string over any alphabet, and lower for an identifier.
    """

    bytes_per_character: float
    share: float


class NoveltyScorer:
    """Scores novelty using a compression dictionary of identifiers, given most frequent first."""

    def __init__(self, identifiers: Sequence[str]) -> None:
        # Entries near the end of the dictionary are the cheapest to reference.
        content = _PADDING + _normalize_identifier("".join(reversed(identifiers)))
        parameters = zstandard.ZstdCompressionParameters.from_level(
            _COMPRESSION_LEVEL, source_size=2048, dict_size=len(content), min_match=3
        )
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        self._zstandard = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        )

    def measure(self, candidate: str, context: str) -> NoveltyScore:
        prefix = _normalize_identifier(context) + b"\n"
        token = _normalize_identifier(candidate)
        inputs = (prefix + suffix + _PADDING for suffix in (b"", token, token[::-1]))
        base_size, forward_size, reversed_size = map(
            len, map(self._zstandard.compress, inputs)
        )
        marginal = forward_size - base_size
        return NoveltyScore(
            marginal / len(candidate), marginal / max(reversed_size - base_size, 1)
        )
