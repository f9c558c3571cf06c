"""Compute exact corpus token statistics for all context limits from a single histogram.

A corpus of n tokens has at most `sqrt(2 * n) + 1` distinct document lengths, so the histogram stays
small regardless of the document count, and the texts are tokenized only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scene_ledger.llm.checkpoints import checkpoint
from scene_ledger.llm.sentence_pieces import encode_pieces

_LENGTHS_PER_BLOCK = 256


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Tokenize all texts with a SentencePiece model and return their `length_histogram`.

    Every row is counted regardless of its id, including duplicates. Null text has length 0.
    """
    return length_histogram(
        encode_pieces(docs.select("text"), model_path, verify=False)
    )


def length_histogram(encoded: DataFrame) -> DataFrame:
    """Return one row per distinct `n_tokens`, treating null as 0. Empty input yields no rows.

    Additional columns:
        n_docs: Number of documents with exactly this length.
        docs_at_least, tokens_at_least: Document and token counts for this length or longer.
        total_docs, total_tokens: Document and token counts for the whole corpus.
        quantile: Fraction of documents with at most this length.
        truncated_tokens: Total tokens remaining if all documents are truncated to this length.
    """
    length = F.coalesce(F.col("n_tokens").cast("long"), F.lit(0)).alias("n_tokens")
    counts = checkpoint(encoded.groupBy(length).agg(F.count("*").alias("n_docs")))
    counts = counts.withColumn("block", F.expr(f"n_tokens div {_LENGTHS_PER_BLOCK}"))
    doc_sum = F.sum("n_docs")
    token_sum = F.sum(F.col("n_docs") * F.col("n_tokens"))

    # This window runs in a single task, but lengths are below 2**31, so the block count is bounded.
    descending_window = Window.orderBy(F.desc("block"))
    higher_blocks = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_totals = counts.groupBy("block").agg(
        doc_sum.alias("docs"), token_sum.alias("tokens")
    )
    offsets = block_totals.select(
        "block",
        F.sum("docs").over(higher_blocks).alias("docs_above"),
        F.sum("tokens").over(higher_blocks).alias("tokens_above"),
        F.sum("docs").over(all_blocks).alias("total_docs"),
        F.sum("tokens").over(all_blocks).alias("total_tokens"),
    )
    block_window = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    cumulative_counts = counts.join(offsets.fillna(0), "block").select(
        "n_tokens",
        "n_docs",
        (doc_sum.over(block_window) + F.col("docs_above")).alias("docs_at_least"),
        (token_sum.over(block_window) + F.col("tokens_above")).alias("tokens_at_least"),
        "total_docs",
        "total_tokens",
    )
    return cumulative_counts.selectExpr(
        "*",
        "(total_docs - docs_at_least + n_docs) / total_docs AS quantile",
        "total_tokens - tokens_at_least + n_tokens * docs_at_least AS truncated_tokens",
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest `n_tokens` whose `quantile` is at least each probability (`share`)."""
    exploded = histogram.withColumn(
        "share", F.explode(F.lit([float(p) for p in probabilities]))
    )
    candidates = exploded.filter("quantile >= share")
    return candidates.groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `kept_tokens` and the truncated document count (`cut_docs`) per `context_limit`."""
    exploded = histogram.withColumn("context_limit", F.explode(F.lit(list(limits))))
    limit = F.col("context_limit")

    def count_over_limit(cumulative_col: str) -> Column:
        return F.max(
            F.when(F.col("n_tokens") > limit, F.col(cumulative_col)).otherwise(0)
        )

    kept_tokens = (
        F.max("total_tokens")
        - count_over_limit("tokens_at_least")
        + limit * count_over_limit("docs_at_least")
    )
    by_limit = exploded.groupBy("context_limit")
    return by_limit.agg(
        kept_tokens.alias("kept_tokens"),
        count_over_limit("docs_at_least").alias("cut_docs"),
    )
