"""Plain text files read line by line: lines, words, counts, top and first words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.text import (
    first_n,
    first_or_fail,
    line_and_token_totals,
    token_rows as tokens_of,
    top_values,
    whitespace_word_count,
)
from ..sources.tables import read_table

_ORDER = ["path", "line_no", "position"]


def note_line_read(spark: SparkSession, base: str) -> DataFrame:
    """Every line with its file and number, unchanged."""
    return read_table(spark, base, "note_lines").select("path", "line_no", "value")


def token_rows(spark: SparkSession, base: str) -> DataFrame:
    """One row per word occurrence with its place in the line."""
    return tokens_of(note_line_read(spark, base))


def text_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every distinct word, words split on runs of white space."""
    return whitespace_word_count(note_line_read(spark, base))


def note_token_count(spark: SparkSession, base: str) -> DataFrame:
    """Number of lines and of words."""
    return line_and_token_totals(note_line_read(spark, base))


def top_tokens(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """The n largest words by value, duplicates kept."""
    return top_values(token_rows(spark, base), "token", n)


def take_tokens(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """The first n words in file, line and position order."""
    return first_n(token_rows(spark, base), _ORDER, n, ["path", "line_no", "position", "token"])


def first_token(spark: SparkSession, base: str) -> DataFrame:
    """The first word of the files; fails when there is none."""
    return first_or_fail(token_rows(spark, base), _ORDER, ["path", "line_no", "position", "token"], "words")


# Reference SQL (DuckDB, tables registered as views under their names). Words are the
# runs of characters outside the white space class of ``functions.text``.
_WORDS_SQL = r"""
WITH lines AS (
  SELECT path, line_no,
         list_filter(regexp_split_to_array(value,
           '[\x{0009}-\x{000D}\x{001C}-\x{001F}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'),
           lambda x: x <> '') AS ws
  FROM note_lines
), words AS (
  SELECT path, line_no, CAST(generate_subscripts(ws, 1) - 1 AS INTEGER) AS position, unnest(ws) AS token FROM lines
)
"""

NOTE_LINE_READ_SQL = "SELECT path, line_no, value FROM note_lines"

TOKEN_ROWS_SQL = _WORDS_SQL + "SELECT path, line_no, position, token FROM words"

TEXT_WORD_COUNT_SQL = _WORDS_SQL + "SELECT token AS word, count(*) AS count FROM words GROUP BY token"

NOTE_TOKEN_COUNT_SQL = _WORDS_SQL + """
SELECT (SELECT count(*) FROM note_lines) AS lines, (SELECT count(*) FROM words) AS tokens
"""

TOP_TOKENS_SQL = _WORDS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY token DESC) AS INTEGER) AS rank, token
FROM (SELECT token FROM words ORDER BY token DESC LIMIT 3)
"""

TAKE_TOKENS_SQL = _WORDS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY path, line_no, position) AS INTEGER) AS rank, path, line_no, position, token
FROM (SELECT * FROM words ORDER BY path, line_no, position LIMIT 3)
"""

FIRST_TOKEN_SQL = _WORDS_SQL + """
SELECT path, line_no, position, token FROM words ORDER BY path, line_no, position LIMIT 1
"""
