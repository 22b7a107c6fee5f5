"""Person records and JSON rosters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import people as ops
from ..sources.tables import read_table


def _people(spark, base) -> DataFrame:
    return read_table(spark, base, "people").select(*ops.PERSON)


def position_full_names(spark: SparkSession, base: str, pos: str = "president") -> DataFrame:
    """Full names of people holding ``pos``."""
    return ops.names_with_position(_people(spark, base), pos)


def people_with_tag(spark: SparkSession, base: str, tag: str = "stream") -> DataFrame:
    """Full names of people tagged ``tag``."""
    return ops.names_with_tag(_people(spark, base), tag)


def distinct_people(spark: SparkSession, base: str) -> DataFrame:
    """Distinct person records with their copy counts."""
    return ops.distinct_people(_people(spark, base))


def people_by_position(spark: SparkSession, base: str) -> DataFrame:
    """Whole person records grouped under each position."""
    return ops.people_by_position(_people(spark, base))


def roster_people_rows(spark: SparkSession, base: str) -> DataFrame:
    """One row per person listed in a roster document."""
    return ops.roster_people(read_table(spark, base, "roster_docs"))


def roster_tag_people(spark: SparkSession, base: str, tag: str = "stream") -> DataFrame:
    """Full names of roster people tagged ``tag``."""
    return ops.roster_names_with_tag(read_table(spark, base, "roster_docs"), tag)


# Reference SQL (DuckDB, tables registered as views under their names).
POSITION_FULL_NAMES_SQL = """
SELECT fname || ' ' || lname AS full_name FROM people WHERE pos = 'president'
"""

PEOPLE_WITH_TAG_SQL = """
SELECT fname || ' ' || lname AS full_name FROM people WHERE coalesce(list_contains(tags, 'stream'), false)
"""

DISTINCT_PEOPLE_SQL = """
SELECT fname, mi, lname, pos, tags, count(*) AS copies FROM people GROUP BY ALL
"""


def roster_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Roster documents that are not JSON objects with a people array."""
    return ops.roster_quarantine(read_table(spark, base, "roster_docs"))
