"""Tokenizers and text decoding as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space for word splitting, as a Java regex class: U+0009-U+000D, U+001C-U+001F,
# U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
# This is the set Python's str.split() breaks on.
WHITESPACE_CLASS = (
    "[\\x{0009}-\\x{000D}\\x{001C}-\\x{001F}\\x{0020}\\x{0085}\\x{00A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
WHITESPACE_RUN = WHITESPACE_CLASS + "+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_space(text) -> Column:
    """Split at every single U+0020 and nowhere else, keeping empty tokens.

    ``"a  b "`` gives ``["a", "", "b", ""]`` and ``""`` gives ``[""]``; tabs and newlines
    stay inside tokens.
    """
    return F.split(_col(text), " ", -1)


def split_whitespace(text) -> Column:
    """Split on runs of white space, dropping empty tokens: the words of a line."""
    return F.array_remove(F.split(_col(text), WHITESPACE_RUN, -1), "")


def record_text(data) -> Column:
    """Record bytes as UTF-8 text: unchanged when valid, null when not."""
    return F.try_validate_utf8(_col(data).cast("string"))


def full_name(first, last) -> Column:
    """First and last name joined by one space; null when either part is null."""
    return F.concat(_col(first), F.lit(" "), _col(last))
