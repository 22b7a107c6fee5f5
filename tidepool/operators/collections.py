"""Collection analytics over columns: set operations, reductions, sampling.

These are the DataFrame forms of the classic collection actions: append, distinct
intersection, subtraction that keeps the left side's repeats, reduce (fails on
empty input), fold (gives its zero on empty input) and exact-size sampling.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def celsius_to_fahrenheit(c) -> F.Column:
    """(9/5) * celsius + 32 in doubles, with 9/5 taken as the double 1.8."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lit(9.0 / 5.0) * col + F.lit(32.0)


def append(a: DataFrame, b: DataFrame) -> DataFrame:
    """All rows of both, duplicates kept."""
    return a.unionByName(b)


def intersection(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both; nulls compare equal."""
    return a.intersect(b)


def subtract_keep_repeats(a: DataFrame, b: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of ``a`` whose values occur nowhere in ``b``; ``a``'s repeats are kept.

    A null-safe anti join: a null in ``a`` is removed when ``b`` holds a null.
    """
    right = b.select(*[F.col(c).alias(f"_r_{c}") for c in cols]).distinct()
    cond = None
    for c in cols:
        eq = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = eq if cond is None else cond & eq
    return a.join(right, on=cond, how="left_anti")


def reduce_sum(df: DataFrame, col: str) -> DataFrame:
    """Sum and count of non-null values; the job fails when there is none (like reduce)."""
    agg = df.where(F.col(col).isNotNull()).agg(F.sum(col).alias("total"), F.count(col).alias("n"))
    return agg.select(
        F.when(F.col("n") == 0, F.raise_error(F.lit("reduce of an empty collection"))).otherwise(F.col("total")).alias("total"),
        "n",
    )


def fold_sum(df: DataFrame, col: str, zero: float = 0.0) -> DataFrame:
    """Sum of non-null values plus the zero, applied once; and their count.

    ``zero`` must be the identity of addition for the result to be a fold.
    """
    agg = df.where(F.col(col).isNotNull()).agg(F.sum(col).alias("total"), F.count(col).alias("n"))
    return agg.select((F.coalesce(F.col("total"), F.lit(0.0)) + F.lit(zero)).cast("double").alias("total"), "n")


def sample_n(df: DataFrame, n: int, seed: int | None = None) -> DataFrame:
    """Exactly min(n, count) different rows, every row equally likely.

    Rows are ordered by a hash of the seed, their values and the number of the copy, so a
    seed draws the same rows however the input is partitioned. Keeping the first n is
    planned as a distributed top-k: each partition keeps its n best before one small merge.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    seed = random.getrandbits(62) if seed is None else seed
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    rows = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
    return rows.orderBy(F.xxhash64(F.lit(seed), *df.columns, "_copy"), "_copy").limit(n).select(*df.columns)
