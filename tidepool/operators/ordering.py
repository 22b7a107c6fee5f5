"""Order-dependent columns (ranks, running maxima, positions) without hot partitions.

A window partitioned by shard puts a whole shard in one task; a window with no
partition puts everything in one task. These helpers split the ordered key range
of each group into buckets of about ``bucket_rows`` rows, do the window work per
bucket in parallel, and carry what precedes a bucket in from a small per-bucket
table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.snapshot import ceil_div, floor_div
from ..session import work_root

BUCKET_ROWS = 1 << 20


def with_buckets(df: DataFrame, by: list[str], key: str, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add ``_bucket``: equal-width ranges of the numeric ``key`` within each ``by`` group.

    The width is chosen per group from its min, max and row count so that a bucket
    holds about ``bucket_rows`` rows when keys are spread evenly.
    """
    stats = df.groupBy(*by).agg(
        F.min(key).alias("_lo"), F.max(key).alias("_hi"), F.count(F.lit(1)).alias("_n")
    )
    buckets = F.greatest(F.lit(1).cast("long"), ceil_div(F.col("_n"), F.lit(bucket_rows)))
    span = F.col("_hi").cast("decimal(38,0)") - F.col("_lo").cast("decimal(38,0)") + F.lit(1)
    stats = stats.select(
        *by,
        "_lo",
        F.greatest(F.lit(1).cast("decimal(38,0)"), F.ceil(span / buckets)).alias("_width"),
    )
    joined = df.join(stats, on=by) if by else df.crossJoin(F.broadcast(stats))
    bucket = F.floor((F.col(key).cast("decimal(38,0)") - F.col("_lo")) / F.col("_width")).cast("long")
    return joined.withColumn("_bucket", bucket).drop("_lo", "_width")


def rank_within(df: DataFrame, by: list[str], order: list[Column | str], key: str,
                bucket_rows: int = BUCKET_ROWS, name: str = "rank") -> DataFrame:
    """Add a 1-based ``row_number`` over ``order`` within ``by`` groups.

    ``key`` is a numeric column that ``order`` sorts by first (ties then broken by
    the rest of ``order``).
    """
    b = with_buckets(df, by, key, bucket_rows)
    counts = b.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "_bucket", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*by, "_bucket").orderBy(*order)
    return (
        b.join(offsets, on=[*by, "_bucket"])
        .withColumn(name, (F.col("_off") + F.row_number().over(inside)).cast("long"))
        .drop("_bucket", "_off")
    )


def prior_max_within(df: DataFrame, by: list[str], key: str, value: str,
                     bucket_rows: int = BUCKET_ROWS, name: str = "prior_max") -> DataFrame:
    """Add the maximum of ``value`` over rows of the same group with a smaller ``key``."""
    b = with_buckets(df, by, key, bucket_rows)
    per_bucket = b.groupBy(*by, "_bucket").agg(F.max(value).alias("_bmax"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*by, "_bucket", F.max("_bmax").over(before).alias("_carry"))
    inside = Window.partitionBy(*by, "_bucket").orderBy(key).rangeBetween(Window.unboundedPreceding, -1)
    return (
        b.join(carried, on=[*by, "_bucket"])
        .withColumn(name, F.greatest(F.col("_carry"), F.max(value).over(inside)))
        .drop("_bucket", "_carry")
    )


def global_positions(df: DataFrame, order: list[Column | str], name: str = "position") -> DataFrame:
    """Number rows 1, 2, ... in a total order without a single-partition window.

    The data is range-partitioned and sorted once and checkpointed to the shared
    work folder, so partition ids and in-partition offsets stay fixed; a table of
    one row per partition then gives each partition its starting position.
    """
    work_root(df.sparkSession)
    sorted_df = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    fixed = sorted_df.checkpoint(eager=True)
    counts = fixed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_pid", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_start"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        fixed.join(F.broadcast(starts), on="_pid")
        .withColumn(name, (F.col("_start") + local + 1).cast("long"))
        .drop("_pid", "_mid", "_start")
    )
