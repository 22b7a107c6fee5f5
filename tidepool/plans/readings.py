"""Temperature readings: conversion, distinct values, strict and folded sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.collections import celsius_to_fahrenheit, fold_sum, reduce_sum
from ..sources.tables import read_table


def fahrenheit_readings(spark: SparkSession, base: str) -> DataFrame:
    """Every reading with its Celsius value converted to Fahrenheit beside it."""
    r = read_table(spark, base, "readings")
    return r.select("reading_id", "celsius", celsius_to_fahrenheit("celsius").alias("fahrenheit"))


def distinct_celsius(spark: SparkSession, base: str) -> DataFrame:
    """Distinct non-null Celsius values (0.0 and -0.0 are one) with their reading counts."""
    r = read_table(spark, base, "readings").where(F.col("celsius").isNotNull())
    normalized = F.when(F.col("celsius") == 0.0, F.lit(0.0)).otherwise(F.col("celsius"))
    return r.groupBy(normalized.alias("celsius")).agg(F.count(F.lit(1)).alias("readings"))


def _station(spark, base, station):
    r = read_table(spark, base, "readings")
    return r if station is None else r.where(F.col("station") == station)


def reading_sum_strict(spark: SparkSession, base: str, station: str | None = None) -> DataFrame:
    """Sum of a station's readings; the job fails when there are none."""
    return reduce_sum(_station(spark, base, station), "celsius")


def reading_sum_fold(spark: SparkSession, base: str, station: str | None = None) -> DataFrame:
    """Sum of a station's readings, 0.0 when there are none."""
    return fold_sum(_station(spark, base, station), "celsius", 0.0)


# Reference SQL (DuckDB, tables registered as views under their names).
FAHRENHEIT_READINGS_SQL = """
SELECT reading_id, celsius, CAST(1.8 AS DOUBLE) * celsius + 32.0 AS fahrenheit FROM readings
"""

DISTINCT_CELSIUS_SQL = """
SELECT CASE WHEN celsius = 0 THEN 0.0 ELSE celsius END AS celsius, count(*) AS readings
FROM readings WHERE celsius IS NOT NULL GROUP BY 1
"""

READING_SUM_STRICT_SQL = """
SELECT sum(celsius) AS total, count(celsius) AS n FROM readings WHERE celsius IS NOT NULL
"""

READING_SUM_FOLD_SQL = """
SELECT coalesce(sum(celsius), 0.0) AS total, count(celsius) AS n FROM readings WHERE celsius IS NOT NULL
"""
