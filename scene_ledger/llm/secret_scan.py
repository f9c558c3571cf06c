"""Detect and mask credentials using only built-in Spark functions, without a shuffle.

Known formats are matched by `PATTERNS`. Other secrets are detected by entropy: in every long
token-like string that is not allow-listed, a window slides over each run of a character class. If
any window's Shannon entropy reaches the threshold for that class, the whole string is flagged.
"""

import math
import re
import string
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scene_ledger.llm.documents import text_or_empty, with_text
from scene_ledger.llm.expressions import let, running_sums


class Pattern(NamedTuple):
    """A known secret format. A match counts if its `group` has at least `min_length` characters."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 0


class CharacterClass(NamedTuple):
    """An alphabet with its sliding `window` size and entropy threshold in `bits` per character."""

    alphabet: str
    window: int
    bits: float


PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    Pattern("access", r"AKIA[A-Z0-9]{12,}"),
    Pattern("hex", r"[0-9a-f]{32,}"),
)
ENTROPY_KIND = "entropy"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}={0,2}"
CLASSES = (
    CharacterClass(string.hexdigits, window=24, bits=3.0),
    CharacterClass(string.ascii_uppercase + string.digits, window=20, bits=3.5),
    CharacterClass(string.ascii_letters + string.digits + "+/_-", window=24, bits=4.0),
)
ALLOW_LIST = (
    # Words, numbers, paths and slugs with no letter adjacent to a digit.
    r"^(?!.*(?:[A-Za-z][0-9]|[0-9][A-Za-z]))",
    # UUIDs.
    r"^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    # Placeholders and sequential characters.
    r"(?i)example|placeholder|abcdefgh|12345678",
)


def scan_secrets(docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST) -> DataFrame:
    """Add `secrets`, an array of (kind, start, end) spans in 0-based code points, end exclusive.

    A span covers the full match, so an assignment's span includes the variable name. Spans are
    sorted by start, then in `PATTERNS` order with entropy last; different kinds may overlap.
    If an `allow_list` regex matches within a string, only its entropy span is suppressed.

    Each row is scanned independently, regardless of its id. Null or empty text has no secrets.
    """
    return docs.withColumn("secrets", _find_secrets(text_or_empty(), allow_list))


def mask_secrets(
    docs: DataFrame, mask: str = "[SECRET]", allow_list: Sequence[str] = ALLOW_LIST
) -> DataFrame:
    """Replace the spans detected by `scan_secrets` with `mask`, merging overlapping spans.

    All rows and columns are preserved. Text without secrets, including null text, is unchanged.
    """
    text = F.col("text")

    def apply_mask(spans: Column) -> Column:
        segments = let(
            F.split(text, ""), lambda chars: _text_outside_spans(chars, spans)
        )
        return F.when(F.size(spans) > 0, F.array_join(segments, mask)).otherwise(text)

    return with_text(docs, let(_find_secrets(text_or_empty(), allow_list), apply_mask))


def peak_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return the maximum entropy, in bits per character, over all sliding windows of `run`.

    `run` must contain only characters from `char_class` and be at least one window long.
    Given character counts c, a window's entropy is `log2(window) - sum(c * log2(c)) / window`. Each
    step updates only the counts and terms of the incoming and outgoing characters.
    """
    terms = [count * math.log2(count or 1) for count in range(char_class.window + 1)]
    term_deltas = F.lit([after - before for before, after in zip(terms, terms[1:])])

    def min_window_sum(symbols: Column) -> Column:
        def step(state: Column, pos: Column) -> Column:
            counts, incoming = state["counts"], symbols[pos]
            outgoing = F.coalesce(F.get(symbols, pos - char_class.window), F.lit(-1))
            decrement = F.when(
                outgoing >= 0, term_deltas[counts[outgoing] - 1]
            ).otherwise(0.0)
            delta = F.when(
                incoming != outgoing, term_deltas[counts[incoming]] - decrement
            ).otherwise(0.0)
            total = state["total"] + delta
            new_counts = F.transform(
                counts,
                lambda n, i: n
                + (i == incoming).cast("int")
                - (i == outgoing).cast("int"),
            )
            min_total = F.when(
                pos >= char_class.window, F.least(state["least"], total)
            ).otherwise(total)
            return _entropy_state(new_counts, total, min_total)

        initial = _entropy_state(
            F.array_repeat(F.lit(0), len(char_class.alphabet)), F.lit(0.0), F.lit(0.0)
        )
        return F.aggregate(F.sequence(F.lit(0), F.size(symbols) - 1), initial, step)[
            "least"
        ]

    alphabet = F.lit(char_class.alphabet)
    symbol_ids = F.transform(F.split(run, ""), lambda char: F.instr(alphabet, char) - 1)
    return (
        math.log2(char_class.window)
        - let(symbol_ids, min_window_sum) / char_class.window
    )


def _entropy_state(counts: Column, total: Column, min_total: Column) -> Column:
    return F.struct(
        counts.alias("counts"), total.alias("total"), min_total.alias("least")
    )


def _find_secrets(text: Column, allow_list: Sequence[str]) -> Column:
    def make_length_check(pattern: Pattern) -> Callable[[Column], Column]:
        return lambda value: (
            F.length(F.regexp_extract(value, pattern.regex, pattern.group))
            >= pattern.min_length
        )

    def is_high_entropy_secret(value: Column) -> Column:
        allowed = reduce(or_, map(value.rlike, allow_list), F.lit(False))
        return ~allowed & reduce(
            or_, (_has_high_entropy_run(value, char_class) for char_class in CLASSES)
        )

    detectors = [
        (pattern.kind, pattern.regex, make_length_check(pattern))
        for pattern in PATTERNS
    ]
    detectors.append((ENTROPY_KIND, CANDIDATE, is_high_entropy_secret))
    spans = F.concat(
        *(
            _match_spans(text, rank, *detector)
            for rank, detector in enumerate(detectors)
        )
    )
    fields = ("kind", "start", "end")
    return F.transform(
        F.sort_array(spans),
        lambda span: F.struct(*(span[name].alias(name) for name in fields)),
    )


def _has_high_entropy_run(value: Column, char_class: CharacterClass) -> Column:
    runs = F.regexp_extract_all(
        value, F.lit(f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"), 0
    )
    return F.exists(runs, lambda run: peak_entropy(run, char_class) >= char_class.bits)


def _match_spans(
    text: Column,
    rank: int,
    kind: str,
    regex: str,
    predicate: Callable[[Column], Column],
) -> Column:
    """Return spans of matches satisfying `predicate`, with offsets from match and gap lengths."""

    def to_span(match: Column, end: Column) -> Column:
        span = F.struct(
            (end - match["length"]).alias("start"),
            F.lit(rank).alias("rank"),
            end.alias("end"),
            F.lit(kind).alias("kind"),
        )
        return F.when(match["accepted"], span)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, regex), 1, F.size(matches))
        steps = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + match["length"]
        )
        spans = F.array_compact(F.zip_with(matches, running_sums(steps), to_span))
        return F.when(F.array_contains(matches["accepted"], True), spans).otherwise(
            F.array()
        )

    def evaluate_match(value: Column) -> Column:
        return F.struct(
            F.length(value).alias("length"), predicate(value).alias("accepted")
        )

    return let(
        F.transform(F.regexp_extract_all(text, F.lit(regex), 0), evaluate_match),
        locate_matches,
    )


def _text_outside_spans(chars: Column, spans: Column) -> Column:
    """Return the text segments outside `spans`. A gap exists where n ends precede start n + 1."""
    gap_starts = F.concat(F.array(F.lit(0)), F.sort_array(spans["end"]))
    gap_ends = F.concat(spans["start"], F.array(F.size(chars)))

    def extract_segment(start: Column, end: Column) -> Column:
        positions = F.sequence(start, end - 1)
        segment = F.array_join(F.transform(positions, lambda pos: chars[pos]), "")
        return F.when(start < end, segment).when(start == end, "")

    return F.array_compact(F.zip_with(gap_starts, gap_ends, extract_segment))
