"""Gateway logs: status report, field picks, sorted pairs, quarantine and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import logs as ops
from ..sources.tables import read_table


def _lines(spark, base) -> DataFrame:
    return read_table(spark, base, "log_lines").select("path", "line_no", "value")


def log_path_status_report(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """Distinct request paths grouped under each status code."""
    return ops.status_report(_lines(spark, base), strict)


def log_field_pick(spark: SparkSession, base: str) -> DataFrame:
    """Request path and status of every well-formed line."""
    return ops.pick_fields(_lines(spark, base))


def log_route_health(spark: SparkSession, base: str) -> DataFrame:
    """Requests, server errors, bytes and slow responses per route and hour."""
    return ops.route_health(_lines(spark, base))


def sorted_log_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (status, path) pairs in sorted order with their position."""
    return ops.sorted_pairs(_lines(spark, base))


def log_line_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Lines too short to carry a status, with their field count."""
    return ops.short_lines(_lines(spark, base))


def log_sample_fraction(spark: SparkSession, base: str, fraction: float = 0.1, seed: int | None = 11) -> DataFrame:
    """A Bernoulli sample of the lines."""
    return ops.sample_lines(_lines(spark, base), fraction, seed)


def sampled_status_counts(spark: SparkSession, base: str, fraction: float = 0.1, seed: int | None = 11) -> DataFrame:
    """Lines per status estimated from a ten percent sample."""
    return ops.sampled_status_counts(_lines(spark, base), fraction, seed)


# Reference SQL (DuckDB, tables registered as views under their names). Fields are the
# pieces between single spaces; field 7 is the path and field 11 the status (0-based).
_FIELDS_SQL = """
WITH f AS (SELECT path, line_no, value, string_split(value, ' ') AS fs FROM log_lines)
"""

LOG_FIELD_PICK_SQL = _FIELDS_SQL + """
SELECT path, line_no, fs[8] AS request_path, fs[12] AS status FROM f WHERE len(fs) >= 12
"""

LOG_LINE_QUARANTINE_SQL = _FIELDS_SQL + """
SELECT path, line_no, value, CAST(len(fs) AS INTEGER) AS fields FROM f WHERE len(fs) < 12
"""

SORTED_LOG_PAIRS_SQL = _FIELDS_SQL + """
SELECT row_number() OVER (ORDER BY status, path) AS position, status, path
FROM (SELECT DISTINCT fs[12] AS status, fs[8] AS path FROM f WHERE len(fs) >= 12)
"""

LOG_PATH_STATUS_REPORT_SQL = _FIELDS_SQL + """
SELECT status, list({'status': status, 'path': path} ORDER BY path) AS pairs, count(*) AS n_pairs
FROM (SELECT DISTINCT fs[12] AS status, fs[8] AS path FROM f WHERE len(fs) >= 12)
GROUP BY status
"""


LOG_ROUTE_HEALTH_SQL = r"""
WITH f AS (SELECT string_split(value, ' ') AS f FROM log_lines),
t AS (
  SELECT f, TRY_CAST(f[1] AS DATE) AS day, CAST(left(f[2], 2) AS BIGINT) AS h FROM f
  WHERE len(f) >= 12 AND regexp_full_match(f[1], '\d{4}-\d{2}-\d{2}') AND regexp_full_match(f[2], '([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}')
)
SELECT day + to_hours(h) AS hour, string_split(f[8], '?')[1] AS route, count(*) AS requests,
       count(*) FILTER (WHERE regexp_full_match(f[12], '5\d\d')) AS server_errors,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(f[10], '\d{1,15}') THEN CAST(f[10] AS BIGINT) END), 0) AS BIGINT) AS bytes,
       quantile_disc(CASE WHEN regexp_full_match(f[11], '\d{1,15}(\.\d{1,15})?') THEN CAST(f[11] AS DOUBLE) END, 0.95) AS p95_ms
FROM t WHERE day IS NOT NULL GROUP BY ALL
"""
