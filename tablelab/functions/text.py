"""Tokenisers and path helpers for the text jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: U+0009..U+000D, U+0020, U+0085, U+00A0,
# U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITE_SPACE_CLASS = (
    r"\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# A token of the inverted index: a maximal run of characters that are not White_Space.
NON_SPACE_RUN = rf"[^{WHITE_SPACE_CLASS}]+"


def space_tokens(col: Column) -> Column:
    """Array of pieces between single U+0020 spaces; empty pieces are kept."""
    return F.split(col, " ", -1)


def whitespace_tokens(col: Column) -> Column:
    """Array of maximal runs of non White_Space characters; case and punctuation kept."""
    return F.regexp_extract_all(col, F.lit(NON_SPACE_RUN), 0)


def base_name(path: Column) -> Column:
    """The last segment of a slash-separated path."""
    return F.substring_index(path, "/", -1)
