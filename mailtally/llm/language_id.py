"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text. The model is a languages-by-buckets matrix of
log probabilities whose size is independent of the corpus. It is broadcast to the executors, which
multiply it by the sparse count matrix of each batch of untruncated texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtally.errors import DataQualityError
from mailtally.llm.batches import (
    SLICE_ROWS,
    limit_arrow_batch_size,
    text_slices,
    text_udf,
)
from mailtally.llm.frames import AliasedFrame
from mailtally.llm.kernels.arrays import text_bytes
from mailtally.llm.text import sanitize_utf8

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes lowercased n-grams of 1 to ``longest`` characters into ``2**bits`` buckets."""

    longest: int = 3
    bits: int = 17

    def __post_init__(self) -> None:
        if SLICE_ROWS << self.bits > 1 << 32:
            raise ValueError("a text's number and a bucket must fit 32 bits together")

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse count matrix as (text indices, buckets, counts), sorted by text."""
        # Padding stops n-grams from crossing into the next text and ensures each text has an entry.
        padding = " " * max(self.longest - 1, 1)
        padded = pc.binary_join_element_wise(
            padding, pc.utf8_lower(texts.cast(pa.string())), ""
        )
        joined = str(text_bytes(padded)[0], "utf-8") + padding
        # Treat line breaks and other control characters as spaces.
        codepoints = np.maximum(
            np.frombuffer(joined.encode("utf-32-le"), np.uint32), ord(" ")
        )
        row_offsets = np.arange(len(texts), dtype=np.uint32) << self.bits
        text_bits = np.repeat(row_offsets, pc.utf8_length(padded).to_numpy())

        cells = np.empty((self.longest, len(text_bits)), np.uint32)
        rolling_hash = np.ones(len(text_bits), np.uint32)
        for shift, ngram_cells in enumerate(cells):
            rolling_hash += codepoints[shift : shift + len(rolling_hash)]
            rolling_hash *= _MULTIPLIER
            np.right_shift(rolling_hash, 32 - self.bits, out=ngram_cells)
            rolling_hash ^= ngram_cells
            ngram_cells |= text_bits
        cells, counts = np.unique(cells, return_counts=True)
        cells = cells.astype(np.int64)
        return cells >> self.bits, cells & ((1 << self.bits) - 1), counts


@dataclass(frozen=True)
class LanguageModel:
    """Model parameters fitted by ``fit_language_model``. The arrays have one row per language."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    hasher: NgramHasher


def _count_ngrams(
    examples_df: DataFrame, languages: list[str], hasher: NgramHasher
) -> np.ndarray:
    """Count n-grams by language and bucket. The last column holds each language's text count.

    Each task pre-aggregates its partition before the shuffle.
    """
    shape = len(languages), (1 << hasher.bits) + 1

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        for batch in batches:
            labels = (
                pc.index_in(batch["language"], pa.array(languages))
                .to_numpy()
                .astype(np.int64)
            )
            totals[:, -1] += np.bincount(labels, minlength=len(languages))
            for row_slice in text_slices(batch["text"]):
                text_idx, bucket, count = hasher.count(batch["text"][row_slice])
                np.add.at(
                    totals.ravel(),
                    labels[row_slice][text_idx] * shape[1] + bucket,
                    count,
                )
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "count": totals.ravel()[cells]})

    limit_arrow_batch_size(examples_df.sparkSession)
    partial_counts_df = examples_df.mapInArrow(
        aggregate_partition, "cell long, count long"
    )
    aggregated = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(shape, np.float32)
    counts.flat[aggregated["cell"].to_numpy()] = aggregated["count"].to_numpy()
    return counts


def fit_language_model(
    labelled: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    hasher: NgramHasher = NgramHasher(),
    smoothing: float = 0.01,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit the model on all labelled rows whose text contains a letter, including duplicate rows.

    Args:
        smoothing: The fraction of each language's probability mass spread uniformly over buckets.
            Unseen n-grams get the same penalty in every language, regardless of training set size.
        max_languages: The maximum number of distinct labels; more raise an error. This limits the
            matrix, which is collected and broadcast, to ``max_languages * 2**hasher.bits`` floats.
    """
    aliased = AliasedFrame(labelled)
    examples_df = aliased.rows.select(
        aliased[language_column].cast("string").alias("language"),
        sanitize_utf8(aliased[text_column]).alias("text"),
    ).filter(F.col("language").isNotNull())
    label_rows = (
        examples_df.select("language")
        .distinct()
        .orderBy("language")
        .take(max_languages + 1)
    )
    if len(label_rows) > max_languages:
        raise DataQualityError(
            f"{language_column} holds more than {max_languages} languages"
        )

    labels = [language for (language,) in label_rows]
    counts = _count_ngrams(
        examples_df.filter(F.col("text").rlike(_LETTER)), labels, hasher
    )
    has_examples = counts[:, -1] > 0
    ngram_counts = counts[has_examples, :-1]
    text_counts = counts[has_examples, -1]
    frequencies = ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    probabilities = (1 - smoothing) * frequencies + smoothing / ngram_counts.shape[1]
    languages = tuple(compress(labels, has_examples))
    return LanguageModel(
        languages,
        np.log(text_counts / text_counts.sum()),
        np.log(probabilities),
        hasher,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language (``lang_pred``) and its posterior probability (``score``).

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Long texts are not truncated, and ties resolve to the first language by name.
    Duplicate rows get the same result, and empty input yields empty output. Other columns pass
    through unchanged, except that existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    aliased = AliasedFrame(docs)
    text = sanitize_utf8(aliased[text_column])
    output_cols = {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
    if not model.languages:
        return aliased.restore(aliased.rows.withColumns(output_cols), list(output_cols))

    languages = model.languages
    log_priors = model.log_priors
    hasher = model.hasher
    log_probs_bc = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)

    def predict(texts: pa.Array) -> pa.Array:
        text_idx, bucket, count = hasher.count(texts)
        starts, count = np.searchsorted(text_idx, np.arange(len(texts))), count.astype(
            np.float64
        )
        log_likelihoods = [
            np.add.reduceat(row[bucket] * count, starts) for row in log_probs_bc.value
        ]
        log_joint = np.stack(log_likelihoods, axis=1) + log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        labels = pa.array(languages).take(log_joint.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, pa.array(posterior)], ["lang_pred", "score"]
        )

    predict_udf = text_udf(
        docs.sparkSession, predict, "struct<lang_pred: string, score: double>"
    )
    scored_df = aliased.rows.withColumns(
        {"guess": predict_udf(text), "lettered": text.rlike(_LETTER)}
    )
    output_cols = {
        name: F.when(F.col("lettered"), F.col("guess")[name]).otherwise(default)
        for name, default in output_cols.items()
    }
    return aliased.restore(scored_df.withColumns(output_cols), list(output_cols))
