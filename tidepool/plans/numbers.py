"""Named integer collections: append, intersection, subtraction and exact-size samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.collections import append, intersection, sample_n, subtract_keep_repeats
from ..sources.tables import read_table


def _set(spark, base, name) -> DataFrame:
    return read_table(spark, base, "number_sets").where(F.col("set_name") == name).select("value")


def number_union(spark: SparkSession, base: str, a: str = "odd", b: str = "fib") -> DataFrame:
    """Collection ``a`` followed by collection ``b``, every duplicate kept."""
    return append(_set(spark, base, a), _set(spark, base, b))


def number_intersection(spark: SparkSession, base: str, a: str = "odd", b: str = "fib") -> DataFrame:
    """Distinct values present in both collections (null equals null)."""
    return intersection(_set(spark, base, a), _set(spark, base, b))


def number_subtract(spark: SparkSession, base: str, a: str = "odd", b: str = "fib") -> DataFrame:
    """Values of ``a`` that never occur in ``b``, repeats of ``a`` kept."""
    return subtract_keep_repeats(_set(spark, base, a), _set(spark, base, b), ["value"])


def number_sample_n(spark: SparkSession, base: str, set: str = "odd", n: int = 3, seed: int | None = 7) -> DataFrame:
    """Exactly min(n, size) members drawn without replacement."""
    return sample_n(_set(spark, base, set), n, seed)


# Reference SQL (DuckDB, tables registered as views under their names).
NUMBER_UNION_SQL = """
SELECT value FROM number_sets WHERE set_name = 'odd'
UNION ALL
SELECT value FROM number_sets WHERE set_name = 'fib'
"""

NUMBER_INTERSECTION_SQL = """
SELECT value FROM number_sets WHERE set_name = 'odd'
INTERSECT
SELECT value FROM number_sets WHERE set_name = 'fib'
"""

NUMBER_SUBTRACT_SQL = """
SELECT a.value FROM number_sets a
WHERE a.set_name = 'odd'
  AND NOT EXISTS (SELECT 1 FROM number_sets b WHERE b.set_name = 'fib' AND b.value IS NOT DISTINCT FROM a.value)
"""
