"""Regex extraction, wildcard matching and other string helpers."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Spark writes JSON timestamps with millisecond precision by default.
MICROSECOND_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# Splits a wildcard pattern into its literal substrings.
WILDCARD_OR_ESCAPE = r"(?s)\\.?|[%_]"

# Regex and replacement that keep valid LIKE escapes and drop the others.
LIKE_ESCAPES = r"(?s)(\\[%_\\])|\\(.)|(%)%+", "$1$2$3"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def null_if_blank(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return F.nullif(as_column(text), F.lit(""))


def blank_if_null(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def encode_category(categories: Sequence[str], text: ColumnOrName) -> Column:
    """Encode a string as its 1-based index in `categories`; 0 if unknown, null if null."""
    return F.array_position(F.lit(list(categories)), as_column(text)).cast("int")


def decode_category(categories: Sequence[str], index: ColumnOrName) -> Column:
    """Map an index from `encode_category` back to its category."""
    return F.get(F.lit(list(categories)), as_column(index) - 1)


def regexp_extract_or_null(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match; null if unmatched or empty."""
    return null_if_blank(F.regexp_extract(text, pattern, group))


def last_match_pattern(pattern: str) -> str:
    """Build a regex that finds the last match. Anchoring keeps a failed search linear in time."""
    return f"(?s)^.*{pattern}"


def first_line(text: ColumnOrName) -> Column:
    """Return the text before the first line feed."""
    return F.substring_index(text, "\n", 1)


def last_segment(path: ColumnOrName) -> Column:
    """Return the path segment after the last slash."""
    return F.substring_index(path, "/", -1)


def strip_suffix(text: ColumnOrName, *suffixes: str) -> Column:
    """Remove the first matching suffix, if any."""
    text = as_column(text)
    stems = (
        F.when(text.endswith(suffix), F.left(text, F.length(text) - len(suffix)))
        for suffix in suffixes
    )
    return F.coalesce(*stems, text)


def strip_quotes(json_text: ColumnOrName) -> Column:
    """Strip the outer double quotes from JSON text, leaving escape sequences unchanged."""
    return F.btrim(json_text, F.lit('"'))


def to_contains_pattern(pattern: ColumnOrName) -> Column:
    """Convert a wildcard pattern to a LIKE pattern that matches anywhere in a string.

    `%` matches any sequence and `_` any single character. A backslash escapes the next character;
    Spark accepts that only before `%`, `_` or a backslash, so other backslashes are dropped.
    """
    padded = F.concat(F.lit("%"), pattern, F.lit("%"))
    return F.regexp_replace(padded, *LIKE_ESCAPES)


def contains_pattern(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the text contains a constant wildcard pattern; see `to_contains_pattern`.

    Prefiltering on the longest literal substring rules out most rows at a fifth of the cost.
    """
    longest_literal = max(re.split(WILDCARD_OR_ESCAPE, pattern), key=len)
    return as_column(text).contains(longest_literal) & F.like(
        text, to_contains_pattern(F.lit(pattern))
    )
