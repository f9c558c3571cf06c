"""Tests for word- and byte-level substring deduplication against brute-force references."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scene_ledger.llm import queries, suffix_dedup
from scene_ledger.llm.batches import SLICE_BYTES
from scene_ledger.llm.substring_dedup import SuffixAutomaton, remove_repeated_words
from scene_ledger.llm.suffix_array import build_lcp_array, build_suffix_array
from scene_ledger.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import (
    index_by_doc_id,
    make_documents_df,
    replace_words,
    generate_text,
)

SMALL_ALPHABET_SEQUENCES = st.lists(st.integers(0, 2), max_size=60)
HYPOTHESIS_SETTINGS = settings(max_examples=500, deadline=None, database=None)


def expected_kept_words(rows: list[tuple], window_size: int) -> dict[int, list[bytes]]:
    seen_windows, kept_words = set(), {}
    for doc_id, text in sorted(rows):
        words, removed_positions = (text or "").encode().split(), set()
        for start in range(len(words) - window_size + 1):
            window = b" ".join(words[start : start + window_size])
            if window in seen_windows:
                removed_positions.update(range(start, start + window_size))
            seen_windows.add(window)
        kept_words[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return kept_words


def expected_removal_masks(
    rows: list[tuple], window_size: int
) -> dict[int, np.ndarray]:
    doc_bytes = {doc_id: (text or "").encode() for doc_id, text in rows}

    def hash_windows(data: bytes):
        return (
            hash(data[i : i + window_size]) for i in range(len(data) - window_size + 1)
        )

    counts = Counter(
        window_hash for data in doc_bytes.values() for window_hash in hash_windows(data)
    )
    masks = {doc_id: np.zeros(len(data), bool) for doc_id, data in doc_bytes.items()}
    for doc_id, data in doc_bytes.items():
        for start, window_hash in enumerate(hash_windows(data)):
            if counts[window_hash] > 1:
                masks[doc_id][start : start + window_size] = True
    return masks


def apply_removal_mask(text: str | None, mask: np.ndarray) -> bytes:
    return np.frombuffer((text or "").encode(), np.uint8)[~mask].tobytes()


def find_run_bounds(mask: np.ndarray) -> list[int]:
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()


def make_overlapping_corpus() -> list[tuple]:
    rng = random.Random(1)
    base = generate_text(0, 300)
    passage = generate_text(1, 90)
    texts = [
        None,
        "",
        " \t\n",
        base,
        base,
        base.replace(" ", "\r\n"),
        base.replace(" ", " "),
    ]
    texts += [replace_words(base, *rng.sample(range(300), 3)) for _ in range(12)]
    texts += [
        f"{generate_text(seed, seed)} {passage} {generate_text(-seed - 99, 9)}"
        for seed in range(2, 14)
    ]
    texts += [" ".join(rng.choices("ab", k=400)) for _ in range(4)]
    texts += [
        "la " * 300,
        "x" * 1000,
        "ab" * 200,
        f"{generate_text(50, 80)} " * 3,
        "🙂é" * 150,
    ]
    long_text = generate_text(60, 40_000)
    texts += [long_text, long_text[150_000:]]
    return list(zip(rng.sample(range(-20, 80), len(texts)), texts))


@HYPOTHESIS_SETTINGS
@given(SMALL_ALPHABET_SEQUENCES, st.integers(1, 4))
def test_suffix_and_lcp_arrays_match_brute_force(pattern, repeats):
    text = pattern * repeats
    suffix_array = build_suffix_array(np.array(text))
    assert suffix_array == sorted(range(len(text)), key=lambda start: text[start:])
    suffixes = [[], *(text[start:] for start in suffix_array)]
    expected_lcp = [
        min(5, len(os.path.commonprefix(pair))) for pair in zip(suffixes, suffixes[1:])
    ]
    assert build_lcp_array(text, suffix_array, 5).tolist() == expected_lcp


@HYPOTHESIS_SETTINGS
@given(
    st.lists(SMALL_ALPHABET_SEQUENCES, max_size=3),
    SMALL_ALPHABET_SEQUENCES,
    st.integers(1, 7),
)
def test_suffix_automaton_finds_all_indexed_windows(indexed_sequences, words, size):
    automaton = SuffixAutomaton()
    for sequence in indexed_sequences:
        automaton.add(sequence)

    def get_windows(sequence):
        return [
            sequence[start : start + size] for start in range(len(sequence) - size + 1)
        ]

    known = [
        window for sequence in indexed_sequences for window in get_windows(sequence)
    ]
    assert automaton.known_windows(words, size) == [
        window in known for window in get_windows(words)
    ]


def test_finds_duplicate_spanning_greedy_factor_boundary():
    automaton = SuffixAutomaton()
    automaton.add("abc")
    automaton.add("bcde")
    assert list(automaton.factors("abcde")) == [(0, 3), (3, 5)]
    assert automaton.known_windows("abcde", 4) == [False, True]


@pytest.mark.parametrize("size, max_passages", [(20, 512), (20, 2), (11, 3), (1, 512)])
def test_removes_repeated_words_regardless_of_anchor_partitioning(
    spark, size, max_passages
):
    rows = make_overlapping_corpus()
    actual = index_by_doc_id(
        remove_repeated_words(make_documents_df(spark, rows), size, max_passages)
    )
    kept_words = {
        doc_id: row.kept_text.encode().split() for doc_id, row in actual.items()
    }
    assert kept_words == expected_kept_words(rows, size)


@pytest.mark.parametrize(
    "size, max_passages", [(400, 512), (400, 2), (30, 3), (8, 512), (21, 512)]
)
def test_removes_repeated_bytes_regardless_of_anchor_partitioning(
    spark, size, max_passages
):
    rows = make_overlapping_corpus()
    actual = index_by_doc_id(
        remove_repeated_bytes(make_documents_df(spark, rows), size, max_passages)
    )
    masks = expected_removal_masks(rows, size)
    for doc_id, text in rows:
        assert actual[doc_id].kept_bytes == apply_removal_mask(text, masks[doc_id])
        assert np.ravel(actual[doc_id].removed_spans).tolist() == find_run_bounds(
            masks[doc_id]
        )


def test_arrow_batch_size_is_bounded_for_texts_and_passages(spark, monkeypatch):
    text = generate_text(0, 5000)
    docs_df = make_documents_df(
        spark, [(doc_id, text) for doc_id in range(3 * SLICE_BYTES // len(text))]
    )
    oversized_count = spark.sparkContext.accumulator(0)
    map_in_arrow = type(docs_df).mapInArrow

    def track_sizes(batches):
        for batch in batches:
            oversized_count.add(int(batch.nbytes > 2 * SLICE_BYTES))
            yield batch

    def map_in_arrow_spy(df, func, schema):
        return map_in_arrow(
            df, lambda batches: track_sizes(func(track_sizes(batches))), schema
        )

    monkeypatch.setattr(type(docs_df), "mapInArrow", map_in_arrow_spy)
    result_df = remove_repeated_bytes(docs_df.coalesce(1)).select(
        "removed_spans", "kept_bytes"
    )
    assert result_df.distinct().collect() == [([(0, len(text.encode()))], b"")]
    assert oversized_count.value == 0
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_only_partially_duplicated_texts_are_sent_for_span_removal(spark, monkeypatch):
    duplicate_text, unique_suffix, unique_text = (
        generate_text(0, 200),
        "#" + generate_text(1, 200),
        generate_text(2, 200),
    )
    rows = list(
        enumerate(
            [duplicate_text, duplicate_text + unique_suffix, unique_text, "short", None]
        )
    )
    bytes_sent = spark.sparkContext.accumulator(0)
    remove_spans = suffix_dedup._without_repeats

    def remove_spans_spy(*args):
        bytes_sent.add(sum(len(value) for value in args if isinstance(value, bytes)))
        return remove_spans(*args)

    monkeypatch.setattr(suffix_dedup, "_without_repeats", remove_spans_spy)
    actual = index_by_doc_id(remove_repeated_bytes(make_documents_df(spark, rows)))
    kept_texts = [actual[doc_id].kept_bytes.decode() for doc_id, _ in rows]
    assert kept_texts == ["", unique_suffix, unique_text, "short", ""]
    assert bytes_sent.value == len((duplicate_text + unique_suffix).encode())


def test_word_dedup_preserves_remaining_whitespace(spark):
    rows = [(1, "a b c"), (2, " title\n\na  b c\tend\n")]
    actual = index_by_doc_id(remove_repeated_words(make_documents_df(spark, rows), 3))
    assert (actual[1].kept_text, actual[2].kept_text) == ("a b c", " title\n\nend\n")


def test_substring_query_matches_brute_force(spark, samples):
    folder = str(samples / "sf0.01")
    rows = queries.read_corpus_table(spark, folder).select("doc_id", "text").collect()
    actual = index_by_doc_id(queries.substring_dedup(spark, folder))
    kept_words = expected_kept_words(rows, 20)
    for doc_id, text in rows:
        n_words = len(text.encode().split())
        digest = hashlib.sha256(b" ".join(kept_words[doc_id]))
        assert actual[doc_id][1:] == (
            n_words,
            n_words - len(kept_words[doc_id]),
            digest.hexdigest(),
        )


def test_suffix_array_query_matches_brute_force(spark, samples):
    folder = str(samples / "sf0.01")
    rows = queries.read_corpus_table(spark, folder).select("doc_id", "text").collect()
    actual = index_by_doc_id(queries.suffix_array_dedup(spark, folder))
    masks = expected_removal_masks(rows, 400)
    for doc_id, text in rows:
        mask = masks[doc_id]
        digest = hashlib.sha256(apply_removal_mask(text, mask)).hexdigest()
        assert actual[doc_id][1:] == (
            len(mask),
            mask.sum(),
            len(find_run_bounds(mask)) // 2,
            digest,
        )
