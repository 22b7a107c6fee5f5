"""Word-level work on lines of text: tokens, counts, top and first words."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import split_space, split_whitespace


def token_rows(lines: DataFrame, text: str = "value", keep=("path", "line_no")) -> DataFrame:
    """One row per word occurrence with its 0-based place among the line's words."""
    return lines.select(
        *keep,
        F.posexplode(split_whitespace(text)).alias("position", "token"),
    ).select(*keep, F.col("position").cast("int").alias("position"), "token")


def word_count(tokens: DataFrame, token: str = "token", by=()) -> DataFrame:
    """Occurrences per distinct word (and grouping columns); map-side partial counts first."""
    return tokens.groupBy(*by, F.col(token).alias("word")).agg(F.count(F.lit(1)).alias("count"))


def whitespace_word_count(lines: DataFrame, text: str = "value") -> DataFrame:
    """Words split on runs of white space, counted over all lines."""
    words = lines.select(F.explode(split_whitespace(text)).alias("token"))
    return word_count(words)


def space_word_count(texts: DataFrame, text: str = "text", by=()) -> DataFrame:
    """Words split at every single space, empty words included, counted per group."""
    words = texts.select(*by, F.explode(split_space(text)).alias("token"))
    return word_count(words, by=by)


def line_and_token_totals(lines: DataFrame, text: str = "value") -> DataFrame:
    """Number of lines and of word occurrences; both 0 for empty input."""
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.size(split_whitespace(text))), F.lit(0)).cast("long").alias("tokens"),
    )


def top_values(df: DataFrame, col: str, n: int) -> DataFrame:
    """The n largest values, duplicates kept (a top-k, not the most frequent)."""
    top = df.select(col).orderBy(F.col(col).desc()).limit(n)
    w = Window.orderBy(F.col(col).desc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), col)


def first_n(df: DataFrame, order_by: list[str], n: int, cols: list[str]) -> DataFrame:
    """The first n rows by an explicit order, numbered from 1."""
    head = df.select(*cols).orderBy(*order_by).limit(n)
    w = Window.orderBy(*order_by)
    return head.select(F.row_number().over(w).cast("int").alias("rank"), *cols)


def first_or_fail(df: DataFrame, order_by: list[str], cols: list[str], what: str = "rows") -> DataFrame:
    """The first row by an explicit order; the job fails when there is none.

    A single global ``min_by`` keeps the work distributed (partial minimum per
    partition) and lets the failure be raised inside the job itself.
    """
    packed = df.agg(F.min_by(F.struct(*cols), F.struct(*order_by)).alias("first"))
    checked = packed.select(
        F.when(F.col("first").isNull(), F.raise_error(F.lit(f"no {what} to take the first of")))
        .otherwise(F.col("first")).alias("first")
    )
    return checked.select("first.*")


def top_words_per_group(counts: DataFrame, group: str, k: int) -> DataFrame:
    """The k most frequent words per group, ties broken by the word in code point order."""
    w = Window.partitionBy(group).orderBy(F.col("count").desc(), F.col("word").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(group, "rank", "word", "count")
