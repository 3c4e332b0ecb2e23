"""Vectorized helpers for ragged arrays, hashing and batch word tokenization."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def golden_ratio_hash(values: np.ndarray) -> np.ndarray:
    """Spread small integers across the 64-bit range so they can be added to a hash."""
    return values.astype(np.uint64) * GOLDEN_GAMMA


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of all texts and their offsets, treating nulls as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offset_buffer, byte_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(byte_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_bytes(data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType) -> pa.Array:
    """Build an Arrow string or binary array from ``data`` and its byte ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)


class Spans(NamedTuple):
    """Byte ranges in a batch of texts. Spans ``first[i]:first[i + 1]`` belong to text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def strings(self, selection: np.ndarray | slice = slice(None)) -> pa.Array:
        lengths = self.ends[selection] - self.starts[selection]
        content = self.data[concat_ranges(self.starts[selection], lengths)]
        return from_bytes(content, lengths_to_offsets(lengths), pa.string())

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Compute a 64-bit hash of each full span, reading eight bytes at a time.

        Anyone who knows ``seed`` can craft collisions, so caches must use a random seed.
        """
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        first_blocks = blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_blocks + np.uint64(seed)) + golden_ratio_hash(lengths)

        long_spans = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_spans] - 1) >> 3
        idx = concat_ranges(1, extra_blocks)
        offsets = np.repeat(self.starts[long_spans], extra_blocks) + 8 * idx
        remaining = np.repeat(self.ends[long_spans], extra_blocks) - offsets
        seeds = (
            mix64(golden_ratio_hash(idx) + np.uint64(seed))
            if seed
            else golden_ratio_hash(idx)
        )
        block_hashes = mix64(
            (blocks[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]) + seeds
        )
        hashes[long_spans] += np.add.reduceat(
            block_hashes, lengths_to_offsets(extra_blocks)[:-1]
        )
        return hashes


def split_words(texts: pa.Array) -> Spans:
    """Split each text on ASCII whitespace and return the word spans."""
    data, offsets = text_bytes(texts)
    return find_byte_runs(
        data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def find_byte_runs(data: np.ndarray, offsets: np.ndarray, mask: np.ndarray) -> Spans:
    """Find the maximal runs of bytes selected by ``mask`` within each text."""
    continues_run = np.zeros(len(data) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return Spans(data, starts, ends, np.searchsorted(starts, offsets))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of ``n`` consecutive hashes."""
    count = max(len(hashes) - n + 1, 0)
    ngrams = hashes[:count].copy()
    for shift in range(1, n):
        ngrams *= GOLDEN_GAMMA
        ngrams += hashes[shift : shift + count]
    return mix64(ngrams)
