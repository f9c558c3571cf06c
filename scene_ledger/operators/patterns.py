"""Match text against a table of wildcard patterns without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scene_ledger.functions.text import (
    WILDCARD_OR_ESCAPE,
    to_contains_pattern,
    contains_pattern,
)
from scene_ledger.operators.skew import SAMPLED_SHARE, salted_join
from scene_ledger.runtime.scratch import materialize

MAX_INLINED_PATTERNS = 64
ANCHOR_LENGTHS = (0, 1, 3, 5, 8, 15)


def match_patterns(
    rows: DataFrame,
    text_col: str,
    patterns: DataFrame,
    max_inlined: int = MAX_INLINED_PATTERNS,
) -> DataFrame:
    """Return each row once for every `pattern` found in `text_col`.

    Up to `max_inlined` patterns are inlined into the scan. Larger sets are joined on anchor n-grams.

    Args:
        patterns: Distinct, non-null wildcard patterns in the column `pattern`.
    """
    patterns = patterns.select("pattern")
    collected = sorted(row.pattern for row in patterns.take(max_inlined + 1))
    if len(collected) > max_inlined:
        return _match_by_anchor(rows, text_col, patterns)
    matches = F.array(
        *(F.when(contains_pattern(text_col, pattern), pattern) for pattern in collected)
    )
    exploded = rows.withColumn("pattern", F.explode(matches.cast("array<string>")))
    return exploded.filter(F.col("pattern").isNotNull())


def _match_by_anchor(rows: DataFrame, text_col: str, patterns: DataFrame) -> DataFrame:
    """Join on a literal substring that every match must contain, then test the full pattern."""
    sample = rows.select(text_col).sample(SAMPLED_SHARE, seed=0)
    anchors = materialize(_rarest_anchors(patterns, sample, text_col))
    lengths = anchors.agg(F.collect_set(F.length("anchor"))).first()[0]
    ngrams, sampled_ngrams = (
        _explode_ngrams(df, text_col, lengths) for df in (rows, sample)
    )
    candidates = salted_join(ngrams, anchors, ["anchor"], sampled=sampled_ngrams)
    return candidates.filter(F.like(text_col, F.col("like"))).select(
        *rows.columns, "pattern"
    )


def _rarest_anchors(patterns: DataFrame, sample: DataFrame, text_col: str) -> DataFrame:
    """Select each pattern's literal n-gram with the lowest document frequency in the sample.

    A wildcard-only pattern gets the empty string, which matches every text.
    """
    literals = patterns.withColumn("like", to_contains_pattern("pattern")).withColumn(
        "run", F.explode(F.split("like", WILDCARD_OR_ESCAPE))
    )
    length = F.array_max(
        F.filter(F.lit(list(ANCHOR_LENGTHS)), lambda n: n <= F.length("run"))
    )
    candidates = literals.withColumn("anchor", F.explode(_pieces("run", length))).drop(
        "run"
    )
    frequencies = (
        _explode_ngrams(sample, text_col, ANCHOR_LENGTHS).groupBy("anchor").count()
    )
    sort_key = F.struct(F.zeroifnull("count"), -F.length("anchor"), "anchor")
    scored = salted_join(candidates, frequencies, ["anchor"], "left")
    return scored.groupBy("pattern", "like").agg(
        F.min_by("anchor", sort_key).alias("anchor")
    )


def _explode_ngrams(
    rows: DataFrame, text_col: str, lengths: list[int] | tuple[int, ...]
) -> DataFrame:
    ngrams = F.concat(*(_pieces(text_col, F.lit(length)) for length in lengths))
    return rows.withColumn("anchor", F.explode(F.array_distinct(ngrams)))


def _pieces(text_col: str, length: Column) -> Column:
    """Return all substrings of the given length, or the whole text if it is shorter."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text_col) - length + 1, F.lit(1)))
    return F.transform(starts, lambda start: F.col(text_col).substr(start, length))
