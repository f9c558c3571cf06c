"""Remove all long duplicate byte substrings using suffix arrays over blocks of the corpus.

Within a block (see `passages`), equal substrings have the same offset from their anchors. Passages
are therefore split into anchor-aligned cells of up to eight bytes, and only suffixes starting at a
cell boundary are sorted. Adjacent suffix array entries that share all full cells of a substring
form an equivalence class. The few bytes before and after those cells then determine exact matches.
"""

import math
import operator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scene_ledger.llm.batches import apply_row_udf, small_batches
from scene_ledger.llm.documents import text_bytes, join_annotations, with_struct_fields
from scene_ledger.llm.hashing import concat_ranges
from scene_ledger.llm.passages import (
    MAX_PASSAGES_PER_ANCHOR,
    SPANS_TYPE,
    Passage,
    Windows,
    find_first_seen_windows,
    find_repeated_spans,
)
from scene_ledger.llm.suffix_array import build_lcp_array, build_suffix_array

SEED_BYTES = 64


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, max_passages: int = MAX_PASSAGES_PER_ANCHOR
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `min_bytes` that occurs more than once.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never span documents. Duplicates are detected on the original input, before any removal.

    Adds `removed_spans` (maximal 0-based byte ranges, end exclusive) and `kept_bytes`, which is
    binary because a span may split a multibyte character. Null text yields empty `kept_bytes`, and
    text shorter than `min_bytes` is unchanged. See `documents` for other edge cases.
    """
    windows = Windows(min_bytes, min(SEED_BYTES, (min_bytes + 1) // 2), in_words=False)
    with small_batches(docs.sparkSession):
        unique_windows = find_first_seen_windows(
            docs, windows, partial(_match_block, min_bytes), max_passages
        )
    result = apply_row_udf(
        partial(_without_repeats, min_bytes),
        f"removed_spans {SPANS_TYPE}, kept_bytes binary",
        F.length(text_bytes()),
        _text_to_cut(min_bytes, F.col("removed_spans")),
        F.col("removed_spans"),
    )
    deduplicated = with_struct_fields(
        join_annotations(docs, unique_windows, "removed_spans"), result
    )
    kept_bytes = F.when(F.size("removed_spans") == 0, text_bytes()).otherwise(
        F.col("kept_bytes")
    )
    return deduplicated.withColumn("kept_bytes", kept_bytes)


def _text_to_cut(size: int, fresh: Column) -> Column:
    """Return the text if only some windows are unique, or empty bytes if fully kept or removed."""
    lengths = F.zip_with(fresh["ends"], fresh["starts"], operator.sub)
    n_unique = F.aggregate(lengths, F.lit(0), operator.add)
    is_partial_duplicate = fresh.isNotNull() & (
        n_unique < F.length(text_bytes()) - size + 1
    )
    return F.when(is_partial_duplicate, text_bytes()).otherwise(F.lit(b""))


def _match_block(size: int, passages: list[Passage]) -> np.ndarray:
    width = math.gcd(size, 8)
    cells, passage_offsets = _aligned_cells(passages, width)
    window_counts = np.array([passage.n_windows for passage in passages])
    window_starts = concat_ranges(passage_offsets, window_counts)
    n_full_cells = size // width - 1

    suffix_array = build_suffix_array(cells)
    class_ids = np.empty(len(cells), np.int64)
    class_ids[suffix_array] = np.cumsum(
        build_lcp_array(cells.tolist(), suffix_array, n_full_cells) < n_full_cells
    )

    first_full_cell = window_starts // width + 1
    candidates = np.flatnonzero(
        (np.bincount(class_ids)[class_ids] > 1)[first_full_cell]
    )
    first_full_cell = first_full_cell[candidates]
    offset_in_cell = window_starts[candidates] % width
    # A substring's bytes before and after its full cells pack into exactly one cell.
    prefix_mask = np.array([256**count - 1 for count in range(width)], cells.dtype)[
        offset_in_cell
    ]
    edge_bytes = (
        cells[first_full_cell - 1] & ~prefix_mask
        | cells[first_full_cell + n_full_cells] & prefix_mask
    )

    is_duplicate = np.repeat([passage.copied for passage in passages], window_counts)
    is_duplicate[
        candidates[
            _duplicate_pair_indices(
                class_ids[first_full_cell] * width + offset_in_cell, edge_bytes
            )
        ]
    ] = True
    return is_duplicate


def _aligned_cells(
    passages: list[Passage], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate passages, padded to cell-align each anchor; return the cells and byte offsets."""
    buffer, passage_offsets = bytearray(), []
    for passage in passages:
        buffer += bytes(-(len(buffer) + passage.anchor_at) % width)
        passage_offsets.append(len(buffer))
        buffer += passage.body
    buffer += bytes(-len(buffer) % width + width)
    return np.frombuffer(buffer, f"<u{width}"), np.array(passage_offsets)


def _duplicate_pair_indices(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the indices of (key, value) pairs that occur more than once."""
    order = np.lexsort((values, keys))
    equals_next = (np.diff(keys[order]) == 0) & (np.diff(values[order]) == 0)
    return np.concatenate([order[:-1][equals_next], order[1:][equals_next]])


def _without_repeats(size: int, n_bytes: int, body: bytes, fresh: dict | None) -> tuple:
    spans = find_repeated_spans(n_bytes, size, fresh)
    offsets = [0, *(bound for span in spans for bound in span), n_bytes]
    return spans, b"".join(
        body[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )
