"""Queries that run each operator on a full table in a data directory with production settings.

Each returns one narrow row per document, page or piece, with hashes replacing text and token ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtally.llm.alignment import METRIC_COLUMNS, align_tokens, count_links
from mailtally.llm.exact_dedup import mark_exact_copies
from mailtally.llm.language_id import fit_language_model, identify_languages
from mailtally.llm.lexical_search import search_documents
from mailtally.llm.licenses import scan_licenses
from mailtally.llm.mixing import MixConfig, mix_sources, cyclic_weights
from mailtally.llm.near_dedup import mark_near_copies
from mailtally.llm.packing import tokenize_into_pieces, pack_pieces
from mailtally.llm.quality import judge_quality
from mailtally.llm.secret_scan import (
    KINDS,
    NOVEL,
    PATTERNS,
    learn_identifiers,
    scan_secrets,
)
from mailtally.llm.substring_dedup import remove_repeated_passages
from mailtally.llm.text import collapse_whitespace, word_count
from mailtally.llm.token_counts import count_tokens
from mailtally.llm.tokenizer import tokenizer_file
from mailtally.llm.url_filter import UrlRule, judge_urls
from mailtally.storage.scratch import checkpointed

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
TOKEN_LIMIT = 1024
LANGUAGE_FOLDS = 5
MIX_CONFIG = MixConfig(cyclic_weights(3, 1, 2), volume=1.5, max_epochs=2, min_shards=8)
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and any extra columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _read_texts(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text", *extra_columns)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its host (``source``) pass."""
    leading_columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept"
    verdicts = judge_quality(_read_texts(spark, data_dir, "source"))
    return verdicts.select(*leading_columns.split(), "host_rate", "host_rejected")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return mark_near_copies(_read_texts(spark, data_dir)).drop("text")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and how restrictive they are."""
    return scan_licenses(_read_texts(spark, data_dir)).drop("text")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replace the ``ids`` column with its checksum, ``ids_crc32``."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    pieces = tokenize_into_pieces(
        _read_texts(spark, data_dir), tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    )
    return pack_pieces(with_checksums(pieces))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % LANGUAGE_FOLDS
    docs = _read_texts(spark, data_dir, "lang")
    model = fit_language_model(docs.filter(fold != 0))
    # A document with a null id has a null fold, so it is also excluded from training.
    held_out = F.coalesce(fold == 0, F.lit(True)).alias("held_out")
    return identify_languages(docs, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as repeated passages and hash the remaining text."""
    kept_sha256 = F.sha2(F.trim(collapse_whitespace(F.col("kept_text"))), 256).alias(
        "kept_sha256"
    )
    cleaned = remove_repeated_passages(_read_texts(spark, data_dir))
    return cleaned.select("doc_id", "n_words", "n_removed", kept_sha256)


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, with the matching rule or probability."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, URL_RULES).drop("url")


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document and the shard and order of each copy."""
    doc_sizes = checkpointed(
        read_documents(spark, data_dir).select(
            "doc_id",
            F.col("source").cast("string"),
            word_count(F.col("text")).alias("size"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    mix = mix_sources(doc_sizes, MIX_CONFIG)
    placements = F.sort_array(
        F.collect_list(F.concat_ws(":", "epoch", "shard", "order"))
    )
    sampled = mix.rows.groupBy("row").agg(
        F.sum("size").alias("taken"), F.array_join(placements, ",").alias("placements")
    )
    sources = F.broadcast(mix.sources.withColumnRenamed("source", "name"))
    return (
        doc_sizes.join(sampled, "row", "left")
        .join(sources, F.col("source").eqNullSafe(F.col("name")))
        .select(
            "doc_id", "size", "source_size", "target", "taken", "source", "placements"
        )
        .fillna({"taken": 0, "placements": ""})
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens and flag those over the model's context length."""
    tokenizer_path = tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir)
    counts = count_tokens(_read_texts(spark, data_dir), tokenizer_path).drop("text")
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether the document is kept."""
    docs = _read_texts(spark, data_dir).withColumn(
        "text_sha256", F.sha2(collapse_whitespace(F.col("text")), 256)
    )
    return mark_exact_copies(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 matching documents for each item in the ``benchmark`` table."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return search_documents(_read_texts(spark, data_dir), items)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans and the match count for each fixed pattern.

    A pattern's span covers its full match, so an assignment's span starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_span(secret: Column) -> Column:
        rank = F.array_position(F.lit(list(KINDS)), secret.kind).alias("rank")
        return F.struct(
            secret.match_start.alias("start"), rank, secret.kind, secret.end
        )

    def format_spans(*kinds: str) -> Column:
        spans = F.sort_array(F.transform(filter_by_kind(*kinds), to_span))
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)
        )
        return F.array_join(span_strings, ",")

    docs = _read_texts(spark, data_dir)
    incompressible = F.filter("secrets", lambda secret: secret["incompressible"])
    return scan_secrets(docs, learn_identifiers(docs)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(*PATTERNS), 256).alias("base_sha256"),
        format_spans(*PATTERNS, NOVEL).alias("spans"),
        F.size(incompressible).cast("long").alias("n_incompressible"),
        F.size(filter_by_kind(NOVEL)).cast("long").alias("n_novel"),
    )


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizers' output for each document and report how common its token links are."""
    docs = _read_texts(spark, data_dir)
    link_counts = count_links(
        docs, *(tokenizer_file(name, tokenizer_dir) for name in ALIGNED_TOKENIZERS)
    )
    groups_hash = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return align_tokens(docs, link_counts).select(
        "doc_id", *METRIC_COLUMNS, groups_hash.alias("groups_sha256")
    )
