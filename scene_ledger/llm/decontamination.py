"""Detect benchmark contamination in documents using only built-in Spark functions.

Each item uses the largest of `WINDOW_SIZES` that fits its length. Windows of all sizes in use slide
over every document word by word. Their SimHash fingerprints are looked up in a multi-index of the
items' windows, which returns all matches within the Hamming radius. Each match gives a candidate
start position for the item, and the span there is verified by shingle containment. Documents are
never shuffled; only the few candidate spans are.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scene_ledger.llm.checkpoints import checkpoint, checkpoint_with_count
from scene_ledger.llm.documents import (
    KEY,
    document_key,
    temp_column_name,
    text_or_empty,
    join_annotations,
    with_struct_fields,
)
from scene_ledger.llm.expressions import let
from scene_ledger.llm.simhash import (
    hamming_distance,
    window_fingerprints,
    with_block_keys,
)
from scene_ledger.operators.columns import union_all
from scene_ledger.operators.skew import salted_join

WINDOW_SIZES = (1, 3, 5, 7, 11, 15, 23, 31, 47, 63)
MAX_BROADCAST_ENTRIES = 1_000_000

_WORD = r"[\p{L}\p{M}\p{N}]+"
_STEPS_PER_WINDOW = 8
# Allow for inserted words: pad each side of a span by one word per this many item words.
_WORDS_PER_INSERTION = 10


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    radius: int = 7,
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Add a `contaminated` flag and a `matches` array of items with their highest `similarity`.

    `benchmark` has `item_id` and `text`. Words are case-insensitive runs of letters and digits.
    Similarity is the fraction of the item's shingles, weighted by their frequency in the item,
    contained in one span of the document. Verbatim items are always found. An edited item is found
    if one of its window fingerprints stays within `radius` bits, which is likely but not guaranteed.
    An index larger than `max_broadcast_entries` is searched in shards, with the same result.

    An item shorter than a shingle must match in full. Null items and items without words never
    match, and duplicate items count once. A null text is not contaminated. See `documents` for
    other edge cases.
    """
    doc_matches = _find_matches(
        docs, benchmark, threshold, shingle_size, radius, max_broadcast_entries
    )
    matches = F.col("matches.matches")
    result = F.struct(
        matches.isNotNull().alias("contaminated"),
        F.coalesce(matches, F.array()).alias("matches"),
    )
    return with_struct_fields(join_annotations(docs, doc_matches, "matches"), result)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows flagged by `find_benchmark_items`, leaving the columns unchanged."""
    row_column = temp_column_name()
    packed = docs.select("doc_id", "text", F.struct("*").alias(row_column))
    annotated = find_benchmark_items(packed, benchmark, **options)
    return annotated.filter("NOT contaminated").select(f"{row_column}.*")


def _words() -> Column:
    return F.regexp_extract_all(F.upper(text_or_empty()), F.lit(_WORD), 0).alias(
        "words"
    )


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float,
    shingle_size: int,
    radius: int,
    max_entries: int,
) -> DataFrame:
    """Return the `KEY` and `matches` of each contaminated document."""
    item_key = F.xxhash64("item_id", text_or_empty()).alias("item")
    items = benchmark.select(item_key, "item_id", _words()).filter("size(words) > 0")
    items = checkpoint(
        items.dropDuplicates(["item"]).withColumn("length", F.size("words"))
    )
    tokenized_docs = docs.select(*document_key(), _words())
    shards = _split_index(with_block_keys(_item_windows(items), radius), max_entries)
    spans = union_all(
        checkpoint(_find_candidate_spans(tokenized_docs, shard, radius))
        for shard in shards
    )

    width = F.least(F.lit(shingle_size), F.col("length"))
    item_shingles = items.select(
        "item", "item_id", _shingles(F.col("words"), width).alias("wanted")
    )
    candidates = salted_join(
        spans,
        item_shingles.withColumn("repeated", _duplicate_elements("wanted")),
        ["item"],
    )
    containment = let(_shingles(F.split("stretch", " "), width), _containment_score)
    best_scores = candidates.groupBy(*KEY, "item_id").agg(
        F.max(containment).alias("similarity")
    )
    matches = F.sort_array(F.collect_list(F.struct("item_id", "similarity"))).alias(
        "matches"
    )
    return (
        best_scores.filter(F.col("similarity") >= threshold).groupBy(*KEY).agg(matches)
    )


def _collect_window_sizes(df: DataFrame, size: Column) -> list[int]:
    """Collect the window sizes in use, defaulting to the smallest of `WINDOW_SIZES`."""
    return [row[0] for row in df.select(size).distinct().collect()] or [WINDOW_SIZES[0]]


def _item_windows(items: DataFrame) -> DataFrame:
    """Return overlapping windows that cover each item, with their word `offset` in the item."""
    length = F.col("length")
    size = F.col("size")
    start = F.col("start")
    item_window_size = F.array_max(
        F.filter(F.lit(list(WINDOW_SIZES)), lambda candidate: candidate <= length)
    )
    windows = window_fingerprints(
        items, _collect_window_sizes(items, item_window_size)
    ).filter(size == item_window_size)
    is_on_stride = start % F.ceil(size / _STEPS_PER_WINDOW) == 0
    selected = windows.filter(is_on_stride | (start + size == length))
    return selected.select(
        "item", "length", start.alias("offset"), "size", "fingerprint"
    )


def _split_index(entries: DataFrame, max_entries: int) -> Iterator[DataFrame]:
    """Hash-partition the index into shards, each verified to have at most `max_entries` rows."""
    entries, max_shard_size = checkpoint_with_count(entries)
    num_shards, shard_id = 1, F.lit(0)
    while max_shard_size > max_entries:
        num_shards = num_shards * max_shard_size // max_entries + 1
        shard_id = F.pmod(F.xxhash64(*entries.columns), F.lit(num_shards))
        max_shard_size = (
            entries.groupBy(shard_id).count().agg(F.max("count")).first()[0]
        )
    return (entries.filter(shard_id == i) for i in range(num_shards))


def _find_candidate_spans(docs: DataFrame, index: DataFrame, radius: int) -> DataFrame:
    """Return the span of words (`stretch`) that an item would cover at each candidate position."""
    probes = with_block_keys(
        window_fingerprints(docs, _collect_window_sizes(index, F.col("size")))
    )
    lookup = index.drop("size").withColumnRenamed("fingerprint", "wanted")
    hits = probes.join(F.broadcast(lookup), "block_key")
    candidates = hits.filter(hamming_distance("fingerprint", "wanted") <= radius)
    item_start = F.col("start") - F.col("offset")
    length = F.col("length")
    padding = F.ceil(length / _WORDS_PER_INSERTION)
    span_start = F.greatest(item_start - padding, F.lit(0))
    span = F.array_join(
        F.slice("words", span_start + 1, item_start + length + padding - span_start),
        " ",
    )
    return candidates.select(*KEY, "item", "length", span.alias("stretch")).distinct()


def _shingles(words: Column, width: Column) -> Column:
    def build_shingles(tokens: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(tokens) - width + 1, F.lit(1)))
        return F.transform(
            starts, lambda start: F.array_join(F.slice(tokens, start, width), " ")
        )

    return let(words, build_shingles)


def _duplicate_elements(column: str) -> Column:
    def find_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values, lambda value, i: value == F.get(sorted_values, i - 1)
        )

    return F.array_distinct(let(F.sort_array(column), find_adjacent_duplicates))


def _containment_score(present: Column) -> Column:
    """Return the fraction of multiset `wanted` in `present`. Only `repeated` shingles need counts."""
    item_shingles = F.col("wanted")

    def add_repeat_matches(total: Column, shingle: Column) -> Column:
        counts = (
            F.size(shingles) - F.size(F.array_remove(shingles, shingle))
            for shingles in (present, item_shingles)
        )
        return total + F.least(*counts) - 1

    distinct_matches = F.size(F.array_intersect(item_shingles, present))
    return F.aggregate(
        F.array_intersect("repeated", present), distinct_matches, add_repeat_matches
    ) / F.size(item_shingles)
