"""Binary captures: catalog, plan, snapshots, manifests, ids, framed records, round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import captures as ops
from ..operators.roundtrip import round_trip
from ..sources.tables import read_table


def _captures(spark, base) -> DataFrame:
    return read_table(spark, base, "captures")


def capture_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Captures once each with sample width and validity."""
    return ops.catalog(_captures(spark, base))


def snapshot_plan(spark: SparkSession, base: str, snapshot_size: int = ops.DEFAULT_SNAPSHOT_SIZE) -> DataFrame:
    """Per valid capture: aligned size, snapshot count, last length and times."""
    return ops.snapshot_plan(_captures(spark, base), snapshot_size)


def capture_snapshots(spark: SparkSession, base: str, snapshot_size: int = ops.DEFAULT_SNAPSHOT_SIZE) -> DataFrame:
    """Every snapshot of every valid capture with payload and checksum."""
    return ops.snapshots(_captures(spark, base), snapshot_size)


def snapshot_manifests(spark: SparkSession, base: str, snapshot_size: int = ops.DEFAULT_SNAPSHOT_SIZE,
                       segment_size: int = ops.DEFAULT_SEGMENT_SIZE, source: str = ops.DEFAULT_SOURCE) -> DataFrame:
    """Manifest of every snapshot, as columns and as header JSON."""
    m = ops.manifests(_captures(spark, base), snapshot_size, segment_size, source)
    return m.select("capture_id", "byte_offset", "snapshot_id", "source", "length", "segments", "checksum",
                    "timestamp", "sample_rate", "format", "header")


def snapshot_ids(spark: SparkSession, base: str, snapshot_size: int = ops.DEFAULT_SNAPSHOT_SIZE) -> DataFrame:
    """Stable ids of every snapshot."""
    return ops.snapshot_ids(_captures(spark, base), snapshot_size)


def capture_snapshot_publish(spark: SparkSession, base: str, snapshot_size: int = ops.DEFAULT_SNAPSHOT_SIZE,
                             segment_size: int = ops.DEFAULT_SEGMENT_SIZE) -> DataFrame:
    """Header and segment records of every snapshot, in send order."""
    return ops.frame_records(_captures(spark, base), snapshot_size, segment_size)


def capture_round_trip_check(spark: SparkSession, base: str, snapshot_size: int = ops.DEFAULT_SNAPSHOT_SIZE,
                             segment_size: int = ops.DEFAULT_SEGMENT_SIZE) -> DataFrame:
    """Per valid capture: cut, frame, verify and reassemble, then compare digests."""
    return round_trip(_captures(spark, base), snapshot_size, segment_size)


# Reference SQL (DuckDB, tables registered as views under their names). Widths:
# cu8 1, cs8 1, cs16 2, cf32 4 bytes; default snapshot size 104857600 bytes.
_CATALOG_SQL = """
WITH c AS (SELECT DISTINCT capture_id, path, length, format, sample_rate, start_time FROM captures),
w AS (SELECT *, CASE format WHEN 'cu8' THEN 1 WHEN 'cs8' THEN 1 WHEN 'cs16' THEN 2 WHEN 'cf32' THEN 4 END AS width FROM c),
r AS (
  SELECT *, CASE WHEN width IS NULL THEN 'unknown_format'
                 WHEN sample_rate IS NULL OR sample_rate <= 0 THEN 'bad_sample_rate'
                 WHEN start_time IS NULL THEN 'no_start_time' END AS reason
  FROM w
)
"""

CAPTURE_CATALOG_SQL = _CATALOG_SQL + """
SELECT capture_id, path, length, format, CAST(width AS INTEGER) AS width, sample_rate, start_time,
       reason IS NULL AS valid, reason
FROM r
"""

SNAPSHOT_PLAN_SQL = _CATALOG_SQL + """
, p AS (
  SELECT capture_id, width, length, start_time, sample_rate,
         CAST(104857600 - 104857600 % width AS BIGINT) AS aligned_size
  FROM r WHERE reason IS NULL
), q AS (
  SELECT *, (aligned_size = 0 OR length = 0) AS empty,
         CAST(CASE WHEN aligned_size = 0 OR length = 0 THEN 0 ELSE (length + aligned_size - 1) // aligned_size END AS BIGINT) AS snapshots
  FROM p
)
SELECT capture_id, CAST(width AS INTEGER) AS width, aligned_size, snapshots,
       CASE WHEN NOT empty THEN length - (snapshots - 1) * aligned_size END AS last_length,
       CASE WHEN NOT empty THEN make_timestamp(CAST(round(start_time * 1000000.0) AS BIGINT)) END AS first_time,
       CASE WHEN NOT empty THEN make_timestamp(CAST(round((start_time + CAST((snapshots - 1) * aligned_size AS DOUBLE)
            / CAST(width AS DOUBLE) / CAST(sample_rate AS DOUBLE)) * 1000000.0) AS BIGINT)) END AS last_time
FROM q
"""


def capture_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Captures that cannot be cut, with the reason."""
    return ops.quarantined_captures(_captures(spark, base))
