"""Minimizer-based partitioning that co-locates identical text spans in small blocks.

A window is a fixed number of consecutive units (words or bytes). Its anchor is its minimizer: the
seed (a shorter run of units) with the smallest hash, so identical windows have the same anchor
(Roberts et al., "Reducing storage requirements for biological sequence comparison", 2004).
Consecutive windows that share an anchor form a passage.

1. Count anchors without their text. Most occur once, so their windows cannot be duplicates.
2. Extract the remaining passages and deduplicate them before the shuffle, keeping the first.
3. Collect all passages of an anchor in one block, where a matcher flags the duplicate windows.
4. To avoid skew, an anchor with too many distinct passages is not sent to a single task. Repeat
   these steps on its passages with longer seeds, up to using the whole window as its own anchor.

Only first-seen windows are joined back to their documents, so a frequent passage is never a join
key. Hashes only determine grouping; matchers compare the actual text.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scene_ledger.llm.batches import map_partitions
from scene_ledger.llm.checkpoints import checkpoint, checkpoint_with_count
from scene_ledger.llm.documents import KEY, KEY_SCHEMA, document_key, text_bytes
from scene_ledger.llm.hashing import SpanHasher, tokenize_words
from scene_ledger.operators.columns import union_all
from scene_ledger.operators.skew import salted_join

SPANS_TYPE = "array<struct<start: int, end: int>>"
MAX_PASSAGES_PER_ANCHOR = 512

_BLOCK_BYTES = 1 << 16
_WINDOWS_PER_BATCH = 1 << 15
_NARROWING = 20
_POSITION_BITS = np.uint64((1 << 24) - 1)
_LOCATION_COLUMNS = (*KEY, "offset")
_LOCATION_SCHEMA = f"{KEY_SCHEMA}, offset int"


@dataclass(frozen=True)
class Windows:
    """Settings for sliding windows of `size` words or bytes, anchored by seeds of length `seed`."""

    size: int
    seed: int
    in_words: bool

    def __post_init__(self) -> None:
        if not 0 < self.seed <= self.size:
            raise ValueError("a window needs at least one unit, and must hold its seed")

    def units(self, body: bytes) -> tuple[bytes, np.ndarray]:
        """Return the text used for comparison and the byte offsets of its unit boundaries."""
        return (
            tokenize_words(body) if self.in_words else (body, np.arange(len(body) + 1))
        )

    def narrowed(self) -> "Windows":
        """Return a copy with longer seeds, so fewer distinct passages share an anchor."""
        return replace(self, seed=self.size - (self.size - self.seed) // _NARROWING)


class Passage(NamedTuple):
    """The first occurrence of a distinct passage. `copied` is true if it also occurs elsewhere."""

    anchor: int
    body: bytes
    anchor_at: int
    n_windows: int
    id: int
    tie: int
    offset: int
    copied: bool


# Takes passages sorted by anchor and location; returns a duplicate flag for each window, in order.
Matcher = Callable[[list[Passage]], np.ndarray]


def find_first_seen_windows(
    docs: DataFrame, windows: Windows, matcher: Matcher, max_passages: int
) -> DataFrame:
    """Return the `starts` and `ends` of the first-seen window ranges for each document `KEY`.

    Later occurrences of a passage are full duplicates, so the matcher only checks the first.
    `max_passages` limits how much one anchor adds to a block and does not affect the result.
    """
    texts = docs.select(*document_key(), F.lit(0), F.lit(False), text_bytes())
    texts = texts.toDF(*_LOCATION_COLUMNS, "copied", "body")
    first_seen_dfs, passage_dfs = [], []
    while True:
        unique_ranges = checkpoint(_find_unique_anchor_windows(texts, windows))
        first_seen_dfs.append(unique_ranges.drop("offset"))
        passages = checkpoint(
            _distinct_passages(
                texts.join(unique_ranges, list(_LOCATION_COLUMNS), "left"), windows
            )
        )
        anchor_counts = passages.groupBy("anchor").count()
        hot_anchors, n_hot_anchors = checkpoint_with_count(
            anchor_counts.filter(anchor_counts["count"] > max_passages)
        )
        if not n_hot_anchors or windows.seed == windows.size:
            passage_dfs.append(passages)
            break
        passage_dfs.append(salted_join(passages, hot_anchors, ["anchor"], "anti"))
        texts = salted_join(passages, hot_anchors, ["anchor"], "semi").select(
            *texts.columns
        )
        windows = windows.narrowed()
    first_seen_dfs.append(
        checkpoint(_find_unmatched_windows(union_all(passage_dfs), matcher))
    )
    range_aggs = (
        F.flatten(F.collect_list(name)).alias(name) for name in ("starts", "ends")
    )
    return union_all(first_seen_dfs).groupBy(*KEY).agg(*range_aggs)


def find_repeated_spans(
    n_units: int, window_size: int, first_seen: dict | None
) -> list[tuple[int, int]]:
    """Return the maximal spans of units covered by windows not in `find_first_seen_windows`."""
    starts, ends = (
        (sorted(first_seen["starts"]), sorted(first_seen["ends"]))
        if first_seen
        else ([], [])
    )
    spans = []
    for gap_start, gap_end in zip([0, *ends], [*starts, n_units - window_size + 1]):
        if gap_start < gap_end:
            start = spans.pop()[0] if spans and gap_start <= spans[-1][1] else gap_start
            spans.append((start, gap_end + window_size - 1))
    return spans


def _iter_anchored_passages(
    body: bytes, bounds: np.ndarray, windows: Windows, hasher: SpanHasher
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield a text's passages in batches of (anchor, anchor position, start window, end window)."""
    seeds_per_window = windows.size - windows.seed + 1
    for batch_start in range(0, len(bounds) - windows.size, _WINDOWS_PER_BATCH):
        batch_bounds = bounds[
            batch_start : batch_start + _WINDOWS_PER_BATCH + windows.size
        ]
        seed_hashes = hasher.grams(body, batch_bounds, windows.seed)
        minimizers = seed_hashes & ~_POSITION_BITS | np.arange(
            len(seed_hashes), dtype=np.uint64
        )
        width = 1
        while width < seeds_per_window:
            step = min(width, seeds_per_window - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        splits = np.flatnonzero(
            np.concatenate([[True], minimizers[1:] != minimizers[:-1], [True]])
        )
        positions = (minimizers[splits[:-1]] & _POSITION_BITS).view(np.int64)
        splits += batch_start
        yield seed_hashes[positions].view(np.int64), positions + batch_start, splits[
            :-1
        ], splits[1:]


def _find_unique_anchor_windows(texts: DataFrame, windows: Windows) -> DataFrame:
    """Return each text's ranges of windows whose anchor occurs exactly once."""

    def extract_anchors(rows: Iterator[tuple]) -> Iterator[tuple]:
        hasher = SpanHasher()
        for *key, offset, has_duplicates, body in rows:
            for anchor, _, start, end in _iter_anchored_passages(
                *windows.units(body), windows, hasher
            ):
                yield anchor, 1 + has_duplicates, *key, offset, offset + start, offset + end

    schema = f"anchor long, places int, {_LOCATION_SCHEMA}, start int, end int"
    location_aggs = (
        F.min(name).alias(name) for name in (*_LOCATION_COLUMNS, "start", "end")
    )
    by_anchor = map_partitions(texts, extract_anchors, schema).groupBy("anchor")
    unique_anchors = by_anchor.agg(
        F.sum("places").alias("places"), *location_aggs
    ).filter("places = 1")
    starts = F.collect_list("start")
    ends = F.collect_list("end")
    # Merge adjacent ranges by dropping offsets that are both a start and an end.
    return unique_anchors.groupBy(*_LOCATION_COLUMNS).agg(
        F.array_except(starts, ends).alias("starts"),
        F.array_except(ends, starts).alias("ends"),
    )


def _distinct_passages(texts: DataFrame, windows: Windows) -> DataFrame:
    """Return the distinct passages outside the unique-anchor ranges, with `Passage` columns."""
    schema = (
        f"anchor long, body binary, anchor_at int, n_windows int, {_LOCATION_SCHEMA}"
    )
    max_length = 2 * windows.size - windows.seed
    passages = map_partitions(
        texts,
        partial(_extract_passages, windows),
        f"{schema}, copied boolean",
        row_bytes=max_length,
    )
    first_location = F.min(F.struct(*_LOCATION_COLUMNS))
    last_location = F.max(F.struct(*_LOCATION_COLUMNS))
    dedup_keys = ("anchor", "body", "anchor_at", "n_windows")
    deduplicated = passages.groupBy(*dedup_keys).agg(
        first_location.alias("first"),
        (F.bool_or("copied") | (first_location != last_location)).alias("copied"),
    )
    return deduplicated.select(*dedup_keys, "first.*", "copied")


def _extract_passages(windows: Windows, rows: Iterator[tuple]) -> Iterator[tuple]:
    hasher = SpanHasher()
    for *key, offset, has_duplicates, text, unique_starts, unique_ends in rows:
        body, bounds = windows.units(text)
        unique_bounds = np.sort((unique_starts or []) + (unique_ends or [])) - offset
        if unique_bounds.tolist() == [0, len(bounds) - windows.size]:
            continue
        for batch in _iter_anchored_passages(body, bounds, windows, hasher):
            is_shared = unique_bounds.searchsorted(batch[2], "right") % 2 == 0
            anchor, position, start, end = (column[is_shared] for column in batch)
            byte_ranges = zip(
                bounds[start].tolist(), bounds[end + windows.size - 1].tolist()
            )
            bodies = [body[left:right] for left, right in byte_ranges]
            yield anchor, bodies, position - start, end - start, *key, offset + start, has_duplicates


def _find_unmatched_windows(passages: DataFrame, matcher: Matcher) -> DataFrame:
    """Return the window ranges the matcher does not flag, at each passage's first occurrence."""

    def match_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for block in _iter_blocks(map(Passage._make, rows)):
            is_duplicate = matcher(block)
            passage_bounds = np.cumsum([0, *(passage.n_windows for passage in block)])
            splits = np.union1d(
                passage_bounds,
                np.flatnonzero(is_duplicate[1:] != is_duplicate[:-1]) + 1,
            )
            unmatched_idx = np.flatnonzero(~is_duplicate[splits[:-1]])
            passage_idx = (
                passage_bounds.searchsorted(splits[unmatched_idx], "right") - 1
            )
            locations = np.array(
                [(passage.id, passage.tie, passage.offset) for passage in block]
            )
            ids, tiebreakers, offsets = locations[passage_idx].T
            shift = offsets - passage_bounds[passage_idx]
            yield ids, tiebreakers, splits[unmatched_idx] + shift, splits[
                unmatched_idx + 1
            ] + shift

    partitioned = passages.select(*Passage._fields).repartition("anchor")
    sorted_passages = partitioned.sortWithinPartitions("anchor", *_LOCATION_COLUMNS)
    unmatched = map_partitions(
        sorted_passages, match_partition, f"{KEY_SCHEMA}, start int, end int"
    )
    return unmatched.select(
        *KEY, F.array("start").alias("starts"), F.array("end").alias("ends")
    )


def _iter_blocks(passages: Iterator[Passage]) -> Iterator[list[Passage]]:
    """Yield blocks of about `_BLOCK_BYTES`, keeping passages with the same anchor together."""
    block, n_bytes = [], 0
    for passage in passages:
        if n_bytes >= _BLOCK_BYTES and passage.anchor != block[-1].anchor:
            yield block
            block, n_bytes = [], 0
        block.append(passage)
        n_bytes += len(passage.body)
    if block:
        yield block
