"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes all rows of ``docs``. Every stage except
the last preserves its input columns, regardless of their names. All stages treat null text as
empty, process long text without truncation, and return an empty result for empty input.

``run`` returns the packing manifest. As a script, this module writes the sequences' token ids.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtally.llm.exact_dedup import drop_exact_duplicates
from mailtally.llm.frames import AliasedFrame, number_duplicates
from mailtally.llm.mixing import mix_sources
from mailtally.llm.near_dedup import drop_near_duplicates
from mailtally.llm.packing import (
    assemble_within_partitions,
    tokenize_into_pieces,
    pack_within_partitions,
)
from mailtally.llm.quality import drop_low_quality
from mailtally.llm.queries import (
    PACKING_TOKENIZER,
    MIX_CONFIG,
    read_documents,
    with_checksums,
)
from mailtally.llm.text import word_count
from mailtally.llm.tokenizer import tokenizer_file
from mailtally.session import build_session
from mailtally.storage.scratch import ScratchSpace, checkpointed, release_scratch


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and entire sources whose documents mostly fail the rules.

    The rules ignore ids, so duplicate rows are kept or dropped together.
    """
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences.

    Keeps the row with the smallest id (nulls last). On a tie, exactly one row is kept.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, selected as in ``exact_dedup``."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample sources to their target weights. Repeated rows keep their id.

    Rows are sampled independently, regardless of id. Each shard of the mix is one partition, so it
    is written as a separate Parquet file.
    """
    aliased = AliasedFrame(docs)
    required_columns = {name: aliased[name] for name in ("doc_id", "source")}
    sized_df = aliased.rows.withColumns(
        {**required_columns, "size": word_count(aliased["text"])}
    )
    return aliased.restore(mix_sources(sized_df, MIX_CONFIG).rows, [])


def _tokenize_mix(mix_df: DataFrame, tokenizer_path: str, end_id: int = 0) -> DataFrame:
    """Tokenize a persisted mix into pieces, deriving ``shard`` from the part file number."""
    part_number = F.regexp_extract(
        F.input_file_name(), r"/part-(\d+)[^/]*$", 1
    ).try_cast("long")
    sharded_df = mix_df.withColumn("shard", F.zeroifnull(part_number))
    return tokenize_into_pieces(
        sharded_df, tokenizer_path, end_id=end_id, keep=["shard"]
    )


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's pieces into sequences within its shard.

    Each occurrence of a repeated document gets its own ``copy`` number and separate sequences.
    """
    duplicate_keys = ["doc_id", "piece", "ids_crc32"]
    packed_df = pack_within_partitions(
        with_checksums(_tokenize_mix(docs, tokenizer_file(PACKING_TOKENIZER))),
        duplicate_keys,
    )
    numbered_df = number_duplicates(
        packed_df.withColumn("alike", F.xxhash64(*duplicate_keys)), "alike"
    )
    return numbered_df.select(*packed_df.columns, "copy")


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("sequence_packing", sequence_packing),
]


def _build_mix(spark: SparkSession, sf_dir: str, scratch: ScratchSpace) -> DataFrame:
    """Run every stage before packing on the ``documents`` table."""
    (_, first_stage), *middle_stages, _ = STAGES
    docs = scratch.write(first_stage(spark, read_documents(spark, sf_dir), sf_dir))
    for _, stage in middle_stages:
        docs, previous_docs = scratch.write(stage(spark, docs, sf_dir)), docs
        scratch.release(previous_docs)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing manifest.

    Each stage's output is materialized as Parquet in the shared scratch directory, then deleted as
    soon as the next stage's output has been written.
    """
    _, last_stage = STAGES[-1]
    with ScratchSpace() as scratch:
        return checkpointed(
            last_stage(spark, _build_mix(spark, sf_dir, scratch), sf_dir)
        )


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_path: str, end_id: int = 0
) -> DataFrame:
    """Like ``run``, but return one row per sequence with its token ids, ready for training."""
    # The result reads the mix lazily, so its scratch table is retained until ``release_scratch``.
    pieces_df = _tokenize_mix(
        _build_mix(spark, data_dir, ScratchSpace()), tokenizer_path, end_id
    )
    return assemble_within_partitions(
        pack_within_partitions(pieces_df, alike=["doc_id", "piece", "ids"])
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "--data-dir", required=True, help="the folder of documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    parser.add_argument(
        "--tokenizer", help=f"by default {PACKING_TOKENIZER} in TOKENIZER_DIR"
    )
    parser.add_argument(
        "--end-id", type=int, default=0, help="the id that ends each document"
    )
    args = parser.parse_args(argv)
    tokenizer_path = args.tokenizer or tokenizer_file(PACKING_TOKENIZER)
    # Fail fast: the tokenizer is not loaded until the last stage, which may be hours later.
    if not Path(tokenizer_path).is_file():
        parser.error(f"there is no tokenizer at {tokenizer_path}")

    spark = build_session("corpus pipeline")
    sequences_df = training_sequences(spark, args.data_dir, tokenizer_path, args.end_id)
    sequences_df.write.parquet(args.output)
    release_scratch(spark)


if __name__ == "__main__":
    main()
