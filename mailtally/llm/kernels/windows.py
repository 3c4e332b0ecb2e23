"""Deduplication of sliding word windows: anchor selection, duplicate detection and removal.

A passage is a run of consecutive windows that share an anchor. A subset of its windows is stored as
a bitmask, where bit ``i`` represents the window starting ``i`` words into the passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mailtally.llm.kernels.arrays import (
    Spans,
    from_bytes,
    ngram_hashes,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    split_words,
    text_bytes,
)
from mailtally.llm.kernels.fm_index import FMIndex

_MASK_BITS = 31
# Passages overlap and copying needs an index per byte, so extract in batches to limit memory use.
_EXTRACT_BATCH_SIZE = 4096


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` values."""
    indices = np.arange(len(values), dtype=np.int32)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        left, right = values[:-step], values[step:]
        indices = indices[:-step] + (right < left) * (indices[step:] - indices[:-step])
        values = np.minimum(left, right)
        current_width += step
    return indices


def split_anchored_passages(texts: pa.Array, window: int) -> dict[str, np.ndarray]:
    """Group all windows into passages, returning ``text``, ``start``, ``windows`` and ``anchor``.

    A window's anchor is its minimizer: the lowest hash among its shorter n-grams. It depends only
    on the window's content, so identical windows have equal anchors. They never share a passage.
    """
    ngrams_per_window = min(window * 3 // 5 + 1, window, _MASK_BITS)
    words = split_words(texts)
    hashes = ngram_hashes(words.hashes(), window - ngrams_per_window + 1)
    window_counts = np.maximum(np.diff(words.first) - window + 1, 0)
    window_starts = concat_ranges(words.first[:-1], window_counts)
    anchor_idx = _sliding_argmin(hashes, ngrams_per_window)[window_starts]
    run_starts = np.flatnonzero(np.diff(anchor_idx, prepend=-1))
    text_idx = np.searchsorted(words.first, window_starts[run_starts], side="right") - 1
    return {
        "text": text_idx,
        "start": (window_starts[run_starts] - words.first[text_idx]).astype(np.int32),
        "windows": np.diff(run_starts, append=len(window_starts)).astype(np.int32),
        "anchor": hashes[anchor_idx[run_starts]].view(np.int64),
    }


def _extract_word_spans(
    words: Spans, starts: np.ndarray, num_words: np.ndarray | int
) -> pa.Array:
    """Extract the substring of ``num_words`` words beginning at each word index in ``starts``."""
    spans = words._replace(
        starts=words.starts[starts], ends=words.ends[starts + num_words - 1]
    )
    batch_starts = range(0, max(len(starts), 1), _EXTRACT_BATCH_SIZE)
    return pa.concat_arrays(
        [spans.strings(slice(i, i + _EXTRACT_BATCH_SIZE)) for i in batch_starts]
    )


def extract_candidate_passages(
    texts: pa.Array, candidates: pa.Array, window: int
) -> dict[str, pa.Array]:
    """Explode per-text candidates into their fields, ``text`` index and ``passage`` string."""
    words = split_words(texts)
    flattened = candidates.flatten()
    starts, window_counts = _passage_positions(candidates, words.first, "windows")
    return {
        "text": pa.array(segment_ids(pc.list_value_length(candidates).to_numpy())),
        "passage": _extract_word_spans(words, starts, window_counts + window - 1),
        **{field.name: flattened.field(field.name) for field in flattened.type},
    }


def unmasked_windows(
    passages: pa.Array, masks: np.ndarray, window: int
) -> dict[str, np.ndarray]:
    """Return each unmasked window as a passage, with its source (``owner``) and offset (``shift``)."""
    words = split_words(passages)
    window_counts = np.diff(words.first) - window + 1
    passage_idx = segment_ids(window_counts)
    shift = concat_ranges(0, window_counts).astype(np.int32)
    is_unmasked = masks[passage_idx] >> shift & 1 == 0
    passage_idx = passage_idx[is_unmasked]
    shift = shift[is_unmasked]
    starts = words.first[passage_idx] + shift
    anchors = ngram_hashes(words.hashes(), window)[starts].view(np.int64)
    return dict(
        owner=passage_idx,
        shift=shift,
        anchor=anchors,
        passage=_extract_word_spans(words, starts, window),
    )


def find_duplicate_windows(passages: pa.Array, window: int) -> np.ndarray:
    """Return a bitmask of duplicate windows for each of a shard's passages, given in corpus order.

    A window is a duplicate if its matching statistic reaches the window length and the match first
    occurs earlier in the shard. Every passage is queried, but only the first two copies of each
    need to be indexed.
    """
    words = split_words(passages)
    encoded = pc.dictionary_encode(words.strings())
    # Symbol 0 terminates each passage.
    symbols = np.insert(encoded.indices.to_numpy() + 1, words.first[1:], 0)
    starts = words.first[:-1] + np.arange(len(passages))
    word_counts = np.diff(words.first)
    content_ids = pc.dictionary_encode(passages).indices.to_numpy()
    indexed = np.empty(len(passages), bool)
    indexed[np.argsort(content_ids, kind="stable")] = (
        concat_ranges(0, np.bincount(content_ids)) < 2
    )
    index = FMIndex(
        symbols[np.repeat(indexed, word_counts + 1)],
        len(encoded.dictionary) + 1,
        window,
    )
    match_lengths, first_match = index.matching_statistics(
        symbols, starts, starts + word_counts
    )

    window_counts = word_counts - window + 1
    window_starts = concat_ranges(starts, window_counts)
    positions = concat_ranges(starts[indexed], word_counts[indexed] + 1)
    is_duplicate = (match_lengths[window_starts] == window) & (
        positions[first_match[window_starts]] < window_starts
    )
    masks = np.add.reduceat(
        is_duplicate << concat_ranges(0, window_counts),
        lengths_to_offsets(window_counts)[:-1],
    )
    return masks.astype(np.int32)


def _passage_positions(
    passages: pa.Array, word_offsets: np.ndarray, field: str
) -> tuple[np.ndarray, ...]:
    """Flatten per-text passage lists into batch-wide starting word indices and ``field`` values."""
    text_idx = segment_ids(pc.list_value_length(passages).fill_null(0).to_numpy())
    flattened = passages.flatten()
    return (
        word_offsets[text_idx] + flattened.field("start").to_numpy(),
        flattened.field(field).to_numpy(),
    )


def cut_repeats(texts: pa.Array, repeats: pa.Array, window: int) -> pa.Array:
    """Remove the words of the duplicate windows in ``repeats``, a list of bitmasks per text."""
    words = split_words(texts)
    is_duplicate = np.zeros(len(words.starts), bool)
    passage_starts, masks = _passage_positions(repeats, words.first, "mask")
    passage_idx, bit = np.nonzero(
        masks[:, None] >> np.arange(_MASK_BITS, dtype=np.int32) & 1
    )
    is_duplicate[passage_starts[passage_idx] + bit] = True

    # Merge overlapping or adjacent windows within a text into a single span.
    starts = np.flatnonzero(is_duplicate)
    text_idx = np.searchsorted(words.first, starts, side="right") - 1
    is_new_span = (np.diff(starts, prepend=0) > window) | (
        np.diff(text_idx, prepend=-1) > 0
    )
    begin = starts[is_new_span]
    end = starts[np.roll(is_new_span, -1)] + window
    text_idx = text_idx[is_new_span]
    span_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))

    # Remove each span together with its trailing whitespace.
    data, offsets = text_bytes(texts)
    byte_starts = words.starts[begin]
    byte_ends = np.minimum(
        np.append(words.starts, len(data))[end], offsets[text_idx + 1]
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(data)]]
    )
    keep = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    deduped = from_bytes(
        data[keep],
        offsets - lengths_to_offsets(byte_ends - byte_starts)[span_offsets],
        pa.string(),
    )

    spans = pa.StructArray.from_arrays(
        [begin - words.first[text_idx], end - words.first[text_idx]], ["start", "end"]
    )
    results = {
        "kept_text": pc.if_else(texts.is_valid(), deduped, None),
        "n_words": pa.array(np.diff(words.first)),
        "n_removed": pa.array(np.diff(lengths_to_offsets(end - begin)[span_offsets])),
        "removed_spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
    }
    return pa.StructArray.from_arrays(list(results.values()), list(results))
