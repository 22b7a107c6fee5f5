"""Gateway log lines: field picking, the status report, quarantine and sampling.

Fields come from splitting a line at every single space, so two spaces make an
empty field and a tab does not split. Field 7 is the request path and field 11
the status (0-based); lines with fewer than 12 fields cannot carry a status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import split_space
from .ordering import global_positions

MIN_FIELDS = 12
PATH_FIELD = 7
STATUS_FIELD = 11


def with_fields(lines: DataFrame, text: str = "value") -> DataFrame:
    return lines.withColumn("_fields", split_space(text)).withColumn("_n", F.size("_fields"))


def pick_fields(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Request path and status of every line with at least 12 fields.

    With ``strict`` a shorter line fails the job instead of being dropped.
    """
    f = with_fields(lines)
    if strict:
        f = f.withColumn(
            "_n",
            F.when(F.col("_n") < MIN_FIELDS, F.raise_error(F.concat(F.lit("log line too short: "), F.col("value"))))
            .otherwise(F.col("_n")),
        )
    return f.where(F.col("_n") >= MIN_FIELDS).select(
        "path", "line_no",
        F.get("_fields", PATH_FIELD).alias("request_path"),
        F.get("_fields", STATUS_FIELD).alias("status"),
    )


def route_health(lines: DataFrame) -> DataFrame:
    """Requests, server errors, bytes sent and the 95th percentile of latency per route and UTC hour.

    A route is the request path without its query. Lines that are too short or whose date
    and time aren't valid are left out. Sizes and latencies that aren't plain numbers don't
    count; ``p95_ms`` is the smallest latency that at least 95 percent don't exceed.
    """
    field = lambda i: F.get("_fields", i)
    matches = lambda i, pattern: field(i).rlike(rf"^{pattern}\z")
    day = F.when(matches(0, r"\d{4}-\d{2}-\d{2}"), field(0).try_cast("date"))
    timed = matches(1, r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}")
    hour = F.timestamp_seconds(F.unix_date(day).cast("long") * 86400 + F.substring(field(1), 1, 2).try_cast("long") * 3600)
    usable = with_fields(lines).where((F.col("_n") >= MIN_FIELDS) & timed & day.isNotNull())
    measured = usable.select(
        hour.alias("hour"), F.substring_index(field(PATH_FIELD), "?", 1).alias("route"), matches(STATUS_FIELD, r"5\d\d").alias("_failed"),
        F.when(matches(9, r"\d{1,15}"), field(9).try_cast("long")).alias("_bytes"),
        F.when(matches(10, r"\d{1,15}(\.\d{1,15})?"), field(10).try_cast("double")).alias("_ms"),
    )
    return measured.groupBy("hour", "route").agg(
        F.count("*").alias("requests"), F.count_if("_failed").alias("server_errors"), F.coalesce(F.sum("_bytes"), F.lit(0)).cast("long").alias("bytes"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY _ms)").alias("p95_ms"),
    )


def short_lines(lines: DataFrame) -> DataFrame:
    """Lines too short to carry a status, with their field count (an empty line has 1)."""
    f = with_fields(lines)
    return f.where(F.col("_n") < MIN_FIELDS).select("path", "line_no", "value", F.col("_n").cast("int").alias("fields"))


def status_path_pairs(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Distinct (status, path) pairs."""
    p = pick_fields(lines, strict)
    return p.select("status", F.col("request_path").alias("path")).distinct()


def status_report(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Distinct request paths grouped under each status, sorted by path."""
    pairs = status_path_pairs(lines, strict)
    return pairs.groupBy("status").agg(
        F.sort_array(F.collect_list(F.struct("status", "path"))).alias("pairs"),
        F.count(F.lit(1)).alias("n_pairs"),
    )


def sorted_pairs(lines: DataFrame) -> DataFrame:
    """Distinct (status, path) pairs in code point order, numbered from 1."""
    pairs = status_path_pairs(lines)
    return global_positions(pairs, ["status", "path"]).select("position", "status", "path")


def sample_lines(lines: DataFrame, fraction: float = 0.1, seed: int | None = None) -> DataFrame:
    """Keep each line independently with probability ``fraction``.

    The decision hashes the seed with the line's (path, line_no), so a seed keeps
    the same lines on every run, whatever the partitioning.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    if seed is None:
        import random

        seed = random.getrandbits(31)
    u = F.pmod(F.xxhash64(F.lit(seed), "path", "line_no"), F.lit(1 << 53)).cast("double") / float(1 << 53)
    return lines.where(u < fraction).select("path", "line_no", "value")


def sampled_status_counts(lines: DataFrame, fraction: float = 0.1, seed: int | None = None) -> DataFrame:
    """Lines per status estimated from a Bernoulli sample, scaled up by 1 / fraction."""
    s = pick_fields(sample_lines(lines, fraction, seed))
    return s.groupBy("status").agg(
        F.round(F.count(F.lit(1)) / F.lit(fraction)).cast("long").alias("estimated_lines")
    )
