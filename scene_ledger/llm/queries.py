"""Queries that run each corpus operator with production settings, given a session and a folder."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scene_ledger.llm.decontamination import find_benchmark_items
from scene_ledger.llm.documents import text_bytes
from scene_ledger.llm.language_id import identify_languages, train_language_id_model
from scene_ledger.llm.near_dedup import near_duplicate_classes
from scene_ledger.llm.quality_rules import QUALITY_METRICS, judge_quality
from scene_ledger.llm.secret_scan import ENTROPY_KIND, PATTERNS, scan_secrets
from scene_ledger.llm.sentence_pieces import encode_pieces
from scene_ledger.llm.substring_dedup import remove_repeated_words
from scene_ledger.llm.suffix_dedup import remove_repeated_bytes
from scene_ledger.llm.token_counts import count_tokens
from scene_ledger.llm.url_filter import RULE_SCHEMA, filter_urls

PIECE_MODEL_FILE = "piece_bpe_32k.model"

# Site allowlist and blocklist, plus URL patterns for gambling, adult, spam and tracking pages.
URL_RULES = (
    ("site", "block", "net/"),
    ("site", "allow", "example.net/en/"),
    ("site", "block", "example.com/de/"),
    ("site", "allow", "org/fr/"),
    ("pattern", "block", "^casino^"),
    ("pattern", "block", "^bets^"),
    ("pattern", "block", "^poker^"),
    ("pattern", "block", "^adult^"),
    ("pattern", "block", "^porn^"),
    ("pattern", "block", "^cheap^*pills^"),
    ("pattern", "block", "^spam^"),
    ("pattern", "block", "^ads^"),
    ("pattern", "block", "/wp-login.php"),
    ("pattern", "block", "^sessionid="),
)


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read the table `<name>.parquet` from a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def default_piece_model() -> str:
    """Return the URI of the SentencePiece model in the local directory `$TOKENIZER_DIR`."""
    return f"file://{Path(os.environ['TOKENIZER_DIR'], PIECE_MODEL_FILE).absolute()}"


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Apply `URL_RULES` to each page. A site `rule` or `pattern` decides; default is `allow`."""
    rules = spark.createDataFrame(URL_RULES, RULE_SCHEMA)
    annotated = filter_urls(read_corpus_table(spark, folder, "pages"), rules)

    def get_matched_rule(kind: str) -> Column:
        return F.when(F.col("rule_kind") == kind, F.col("rule"))

    rule = get_matched_rule("site").alias("rule")
    pattern = get_matched_rule("pattern").alias("pattern")
    return annotated.select("page_id", "host", "path", rule, "verdict", pattern)


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain items from the `benchmark` table and list the matches."""
    benchmark = read_corpus_table(spark, folder, "benchmark")
    annotated = find_benchmark_items(read_corpus_table(spark, folder), benchmark)
    return annotated.select("doc_id", "contaminated", "matches")


def minhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    clusters = near_duplicate_classes(read_corpus_table(spark, folder))
    return clusters.select("doc_id", "class_id", F.col("is_first").alias("kept"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's secrets by kind and list their spans as `kind:start:end`.

    `base_sha256` is a digest of that list, excluding spans detected by entropy.
    """

    def format_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            return F.concat_ws(":", span["kind"], span["start"], span["end"])

        return F.array_join(F.transform(spans, format_span), ",")

    def count_secrets(kind: str) -> Column:
        matching_spans = F.filter("secrets", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    pattern_spans = F.filter("secrets", lambda span: span["kind"] != ENTROPY_KIND)
    return scan_secrets(read_corpus_table(spark, folder)).select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in PATTERNS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(ENTROPY_KIND),
    )


def sentencepiece_encoding(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token ids, with SentencePiece parity and round-trip checks."""
    encoded = encode_pieces(
        read_corpus_table(spark, folder), model_path or default_piece_model()
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "parity", "round_trip")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, source boilerplate counts and filter result."""
    annotated = judge_quality(read_corpus_table(spark, folder))
    result_columns = ("base_failed", "kept", "n_frequent_lines", "n_words_left")
    return annotated.select("doc_id", *QUALITY_METRICS, *result_columns)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in previously seen 20-word sequences and hash the rest.

    `kept_sha256` is computed over the remaining words, joined by single spaces.
    """
    deduplicated = remove_repeated_words(read_corpus_table(spark, folder))
    normalized_text = F.trim(
        F.regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        _total_length("removed_spans").alias("n_removed"),
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in repeated 400-byte substrings and hash the rest."""
    return remove_repeated_bytes(read_corpus_table(spark, folder)).select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        _total_length("removed_spans").alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """For each token length, return its document count, quantile and tokens kept if truncated."""
    return count_tokens(
        read_corpus_table(spark, folder), model_path or default_piece_model()
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding a 25% `held_out` split from training."""
    hash_bucket = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    docs = read_corpus_table(spark, folder).withColumn(
        "held_out", hash_bucket.eqNullSafe(2)
    )
    model = train_language_id_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def _total_length(spans_col: str) -> Column:
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans_col, zero, lambda total, span: total + span["end"] - span["start"]
    )
