"""Quality filters for documents that are short, repetitive or mostly boilerplate.

Boilerplate such as menus, footers and notices is detected as lines that recur across a host's
documents. Lines are normalized and hashed, and only the hashes are shuffled for counting. Each
document is then joined with its host's list of frequent lines. That list stays small for any host
size: the lines found in over 1 percent of its texts cannot outnumber those of 100 average texts.
"""

from collections import Counter
from collections.abc import Iterator

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scene_ledger.llm.batches import map_partitions, apply_row_udf
from scene_ledger.llm.checkpoints import checkpoint
from scene_ledger.llm.documents import (
    text_bytes,
    temp_column_name,
    text_or_empty,
    with_struct_fields,
    with_text,
)
from scene_ledger.llm.expressions import let
from scene_ledger.operators.columns import with_computed_once
from scene_ledger.operators.skew import salted_join

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")


def judge_quality(
    docs: DataFrame,
    host: str = "source",
    max_documents: int = 3,
    max_share: float = 0.01,
    min_words_left: int = 25,
    min_share_left: float = 0.3,
) -> DataFrame:
    """Compute quality metrics, remove each host's frequent lines and flag the documents to keep.

    Words are split on ASCII whitespace and lines on line feeds. Lines are compared after
    lowercasing, mapping digits to zero and normalizing whitespace. A line is frequent if it occurs
    in more than `max_documents` of a host's distinct texts and in more than `max_share` of them.
    Exact duplicates therefore count once and are left for deduplication.

    Adds these columns, the first five computed on the original text:
        n_words, word_chars: Number of words, and of code points in them.
        n_symbols: Number of characters that are in `SYMBOLS`.
        n_dup_lines: Number of non-blank lines identical to an earlier line in the text.
        n_repeat_words: Number of words covered by a trigram that repeats within the text.
        base_failed: The text has fewer than `MIN_WORDS` words, or over `MAX_REPEAT_PERCENT` repeat.
        n_frequent_lines, n_words_left, clean_text: Lines removed, words remaining, cleaned text.
        kept: The base checks pass, and at least `min_words_left` words and `min_share_left` of
            the original words remain.

    Null text is treated as empty and fails. Rows with a null host are grouped as one host. Blank
    lines are never removed. See `documents` for other edge cases.
    """
    host_hash_col = temp_column_name()
    frequent_col = temp_column_name()
    stats_col = temp_column_name()
    frequent_lines = _find_frequent_lines(docs, host, max_documents, max_share).toDF(
        host_hash_col, frequent_col
    )
    keyed_docs = docs.withColumn(host_hash_col, F.xxhash64(host))
    joined = salted_join(
        keyed_docs,
        frequent_lines,
        [host_hash_col],
        "left",
        with_copies=True,
        salt_by=["text"],
    )
    metrics_schema = ", ".join(
        f"{name} long" for name in (*QUALITY_METRICS, "n_words_left")
    )
    stats = apply_row_udf(
        _compute_document_stats,
        f"{metrics_schema}, kept array<int>",
        text_bytes(),
        F.col(frequent_col),
    )
    # Evaluate once, or filtering on the result would rerun the UDF in a second Python worker.
    with_stats = with_computed_once(joined, **{stats_col: stats})
    metrics_df = with_struct_fields(with_stats, F.col(stats_col)).drop(
        host_hash_col, frequent_col, stats_col
    )

    # `kept` holds the indices of the lines to remove until the final flag overwrites it.
    n_words = F.col("n_words")
    n_words_left = F.col("n_words_left")
    removed_indices = F.col("kept")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    base_failed = (n_words < MIN_WORDS) | is_repetitive
    too_few_words_left = (n_words_left < min_words_left) | (
        n_words_left < min_share_left * n_words
    )
    result = F.struct(
        base_failed.alias("base_failed"),
        F.size(removed_indices).cast("long").alias("n_frequent_lines"),
        n_words_left.alias("n_words_left"),
        _remove_lines(removed_indices).alias("clean_text"),
        (~base_failed & ~too_few_words_left).alias("kept"),
    )
    return with_struct_fields(metrics_df, result)


def drop_low_quality(docs: DataFrame, host: str = "source", **thresholds) -> DataFrame:
    """Return the rows that pass `judge_quality`, with the original columns and cleaned text."""
    row_col = temp_column_name()
    clean_text_col = temp_column_name()
    packed = docs.select("text", host, F.struct(docs.drop("text")["*"]).alias(row_col))
    passing_docs = judge_quality(packed, host, **thresholds).filter("kept")
    unpacked = passing_docs.select(
        "text", f"{row_col}.*", F.col("clean_text").alias(clean_text_col)
    )
    return with_text(unpacked, F.col(clean_text_col)).to(docs.schema.toNullable())


def _compute_metrics(body: bytes) -> tuple[int, ...]:
    words = body.split()
    lines = [line for line in body.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    repeated = {trigram for trigram, count in Counter(trigrams).items() if count > 1}
    starts = (
        [i for i, trigram in enumerate(trigrams) if trigram in repeated]
        if repeated
        else []
    )
    return (
        len(words),
        len(b"".join(words).decode(errors="replace")),
        len(body) - len(body.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        sum(
            min(3, start - prev_start)
            for prev_start, start in zip([-3, *starts], starts)
        ),
    )


def _hash_normalized_lines(body: bytes) -> list[tuple[int, int, int]]:
    """Return (hash, line index, word count) for each non-blank line after normalization."""
    normalized = (
        body.decode(errors="replace").lower().encode().translate(_DIGITS_TO_ZERO)
    )
    return [
        (xxhash.xxh3_64_intdigest(b" ".join(words)) - 2**63, index, len(words))
        for index, words in enumerate(map(bytes.split, normalized.split(b"\n")))
        if words
    ]


def _compute_document_stats(body: bytes, frequent: list[int] | None) -> tuple:
    metrics = _compute_metrics(body)
    frequent_hashes = set(frequent or ())
    lines = _hash_normalized_lines(body) if frequent_hashes else []
    removed_word_counts = {
        index: n_words
        for line_hash, index, n_words in lines
        if line_hash in frequent_hashes
    }
    return (
        *metrics,
        metrics[0] - sum(removed_word_counts.values()),
        list(removed_word_counts),
    )


def _iter_distinct_line_hashes(rows: Iterator[tuple]) -> Iterator[tuple]:
    for host_hash, content_hash, body in rows:
        yield list(
            {line_hash for line_hash, _, _ in _hash_normalized_lines(body)}
        ), host_hash, content_hash


def _find_frequent_lines(
    docs: DataFrame, host: str, max_documents: int, max_share: float
) -> DataFrame:
    """Return the frequent line hashes for each host hash, omitting hosts that have none."""
    texts = docs.select(F.xxhash64(host), F.xxhash64("text"), text_bytes())
    schema = "line long, host long, content long"
    lines = checkpoint(
        map_partitions(
            texts.toDF("host", "content", "body"), _iter_distinct_line_hashes, schema
        )
    )

    n_distinct_texts = F.count_distinct("content")
    host_counts = checkpoint(
        lines.groupBy("host").agg(n_distinct_texts.alias("n_texts"))
    )
    line_counts = lines.groupBy("host", "line").agg(n_distinct_texts.alias("n_holders"))
    candidate_lines = checkpoint(line_counts.filter(F.col("n_holders") > max_documents))
    exceeds_max_share = F.col("n_holders") > max_share * F.col("n_texts")
    frequent_lines = salted_join(candidate_lines, host_counts, ["host"]).filter(
        exceeds_max_share
    )
    return checkpoint(
        frequent_lines.groupBy("host").agg(F.collect_list("line").alias("lines"))
    )


def _remove_lines(line_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_indices
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    text = text_or_empty()
    return F.when(
        F.size(line_indices) > 0, let(F.split(text, "\n"), join_remaining_lines)
    ).otherwise(text)
