"""Deduplicate word sequences across a corpus using relative Lempel-Ziv parsing.

The corpus is indexed by anchors (see `passages`), and an anchor's earlier passages form a
reference block. Each document segment is greedily factorized against every block the index returns
for it; no other block can share a window with it. Factors at least one window long become
duplicate spans. A greedy parse may split a duplicate, so windows that cross a factor boundary are
also checked (Kuruppu, Puglisi and Zobel, "Relative Lempel-Ziv compression of genomes", 2010).
"""

from collections.abc import Hashable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scene_ledger.llm.batches import apply_row_udf
from scene_ledger.llm.documents import text_bytes, join_annotations, with_struct_fields
from scene_ledger.llm.passages import (
    MAX_PASSAGES_PER_ANCHOR,
    SPANS_TYPE,
    Passage,
    Windows,
    find_first_seen_windows,
    find_repeated_spans,
)

SEED_WORDS = 8


def remove_repeated_words(
    docs: DataFrame, window_words: int = 20, max_passages: int = MAX_PASSAGES_PER_ANCHOR
) -> DataFrame:
    """Remove every word covered by a window whose word sequence also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Earlier means a smaller
    document id, or a smaller offset in the same document, so the first occurrence is kept.
    Duplicates are detected on the original input, before any removal.

    Adds `n_words`, `removed_spans` (0-based word offsets, end exclusive) and `kept_text`, where
    each remaining word keeps its trailing whitespace. Null text yields an empty `kept_text`, and
    text shorter than a window is unchanged. See `documents` for other edge cases.
    """
    windows = Windows(window_words, min(SEED_WORDS, window_words), in_words=True)
    first_seen = find_first_seen_windows(
        docs, windows, partial(_match_block, window_words), max_passages
    )
    result = apply_row_udf(
        partial(_without_repeats, window_words),
        f"n_words long, removed_spans {SPANS_TYPE}, kept_text string",
        text_bytes(),
        F.col("removed_spans"),
    )
    return with_struct_fields(
        join_annotations(docs, first_seen, "removed_spans"), result
    )


class SuffixAutomaton:
    """A suffix automaton over word sequences that finds the longest match in one step per word."""

    def __init__(self) -> None:
        self._moves: list[dict] = [{}]
        self._links = [-1]
        self._lengths = [0]
        self._last = 0

    def add(self, words: Sequence[Hashable]) -> None:
        """Add a sequence to the index. Matches never cross sequence boundaries."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        last = self._last
        for word in (*words, None):
            state, last, link = last, len(transitions), 0
            transitions.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = links[state]
            if state >= 0:
                link = target = transitions[state][word]
                if lengths[target] > lengths[state] + 1:
                    link = len(transitions)
                    transitions.append(transitions[target].copy())
                    links.append(links[target])
                    lengths.append(lengths[state] + 1)
                    links[target] = link
                    while state >= 0 and transitions[state][word] == target:
                        transitions[state][word] = link
                        state = links[state]
            links[last] = link
        self._last = last

    def match_length(self, words: Sequence[Hashable]) -> int:
        """Return the length of the longest prefix of `words` that occurs in the block."""
        state, transitions = 0, self._moves
        for n_matched, word in enumerate(words):
            state = transitions[state].get(word)
            if state is None:
                return n_matched
        return len(words)

    def factors(self, words: Sequence[Hashable]) -> Iterator[tuple[int, int]]:
        """Yield greedy factors as (start, end); a word not in the block yields an empty factor."""
        start = 0
        while start < len(words):
            end = start + self.match_length(words[start:])
            yield start, end
            start = max(end, start + 1)

    def known_windows(self, words: Sequence[Hashable], size: int) -> list[bool]:
        """Return whether each window of `words` occurs in the block.

        A factor is the longest match from its start, so a match that starts in one factor cannot
        extend past the end of the next.
        """
        is_match = [False] * (len(words) - size + 1)
        factors = list(self.factors(words))
        for start, end in factors:
            for pos in range(start, end - size + 1):
                is_match[pos] = True
        for (start, _), (boundary, end) in pairwise(factors):
            for pos in range(
                max(start, boundary - size) + 1, min(boundary, end - size + 1)
            ):
                is_match[pos] = self.match_length(words[pos : pos + size]) == size
        return is_match


def _match_block(size: int, passages: list[Passage]) -> np.ndarray:
    is_duplicate = []
    for _, (first, *rest) in groupby(passages, key=lambda passage: passage.anchor):
        is_duplicate += [False] * first.n_windows
        automaton = SuffixAutomaton()
        for prev_words, words in pairwise(
            passage.body.split() for passage in (first, *rest)
        ):
            automaton.add(prev_words)
            is_duplicate += automaton.known_windows(words, size)
    return np.array(is_duplicate)


def _without_repeats(size: int, body: bytes, fresh: dict | None) -> tuple:
    symbols = np.frombuffer(b" " + body, np.uint8)
    is_whitespace = (symbols == ord(" ")) | (
        (symbols >= ord("\t")) & (symbols <= ord("\r"))
    )
    word_starts = np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:])
    spans = find_repeated_spans(len(word_starts), size, fresh)
    if spans:
        offsets = [0, *np.append(word_starts, len(body))[np.ravel(spans)], len(body)]
        body = b"".join(
            body[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )
    return len(word_starts), spans, body.decode(errors="replace")
