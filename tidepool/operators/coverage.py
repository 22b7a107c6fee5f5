"""Recordings that senders' snapshots add up to, and the gaps between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.snapshot import sample_width
from ..schemas import RECORD_KEY
from ..session import stage
from .ordering import BUCKET_ROWS, prior_max_within

FRAME_KEY = ["stream", "shard_id", "attempt"]
SIGNAL = ["sender", "format", "sample_rate"]


def merge_intervals(intervals: DataFrame, by: list[str], tolerance: int = 1, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Merge intervals (``start``, ``end`` as whole numbers, ``end`` not below ``start``) of equal ``by``.

    An interval that starts at most ``tolerance`` after the latest end so far goes on with
    the merged one. Each comes with ``snapshots`` (how many it took in), their summed
    ``bytes`` and ``gap``, the distance to the one before. The latest end is carried over
    from block to block, so a group of any size is worked on in parallel. Each step reads its
    input several times, so both inputs are staged, and ``intervals`` are worked out once.
    """
    starts = stage(intervals.groupBy(*by, "start").agg(F.max("end").alias("end"), F.count("*").alias("snapshots"), F.sum("bytes").alias("bytes")))
    seen = prior_max_within(starts, by, "start", "end", bucket_rows, "_before")
    opens = F.col("_before").isNull() | (F.col("start") > F.col("_before") + tolerance)
    seen = stage(seen.withColumn("_opening", F.when(opens, F.col("start"))))
    placed = prior_max_within(seen, by, "start", "_opening", bucket_rows, "_earlier").withColumn("_own", F.coalesce("_opening", "_earlier"))
    return placed.groupBy(*by, F.col("_own").alias("start")).agg(
        F.max("end").alias("end"), F.sum("snapshots").alias("snapshots"), F.sum("bytes").alias("bytes"),
        F.max(F.when(F.col("_opening").isNotNull(), F.col("start") - F.col("_before"))).alias("gap"),
    )


def covered_time(frames: DataFrame, records: DataFrame) -> DataFrame:
    """Sender and time of each accepted frame: ``start`` and ``end`` in microseconds.

    A snapshot covers the time from its header's timestamp on that its bytes take at its
    rate. Frames without a usable timestamp, rate or format don't count. ``records`` are
    those that the frames came in.
    """
    width = sample_width("format")
    seconds = F.col("timestamp") + F.col("bytes_received").cast("double") / width.cast("double") / F.col("sample_rate").cast("double")
    micros = lambda x: F.round(x * 1_000_000.0).cast("long")
    usable = frames.where(F.col("accepted") & F.col("timestamp").isNotNull() & (F.col("sample_rate") > 0) & width.isNotNull())
    senders = records.select(*RECORD_KEY, F.col("partition_key").alias("sender")).dropDuplicates(RECORD_KEY).withColumnRenamed("seq", "attempt")
    return usable.join(senders, FRAME_KEY).select(
        *FRAME_KEY, *SIGNAL, micros(F.col("timestamp")).alias("start"), micros(seconds).alias("end"), F.col("bytes_received").alias("bytes")
    )


def signal_coverage(frames: DataFrame, records: DataFrame) -> DataFrame:
    """Continuous recordings per sender, sample format and rate, and the gap before each."""
    merged = merge_intervals(covered_time(frames, records), SIGNAL)
    return merged.select(
        *SIGNAL, F.timestamp_micros("start").alias("start_time"), F.timestamp_micros("end").alias("end_time"),
        "snapshots", "bytes", F.col("gap").alias("gap_us"),
    )


def recording_parts(frames: DataFrame, records: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Snapshots that make up continuous files, each with ``file_start``, the start of the file it belongs to.

    A snapshot goes on with the file of the one before it if it starts where that one ends,
    give or take a microsecond. Of snapshots with the same sender, format, rate and start
    only the longest counts, so one sent again under another id changes nothing.
    """
    best = F.min(F.struct((-F.col("bytes")).alias("shorter"), "attempt", "shard_id", "stream", "end")).alias("_best")
    parts = covered_time(frames, records).groupBy(*SIGNAL, "start").agg(best).select(*SIGNAL, "start", *[f"_best.{c}" for c in (*FRAME_KEY, "end")])
    follow = prior_max_within(parts.withColumn("_part", F.struct("start", "end")), SIGNAL, "start", "_part", bucket_rows, "_before")
    goes_on = F.coalesce(F.abs(F.col("start") - F.col("_before.end")) <= 1, F.lit(False))
    opened = follow.withColumn("_opening", F.when(~goes_on, F.col("start")))
    placed = prior_max_within(opened, SIGNAL, "start", "_opening", bucket_rows, "_earlier")
    return placed.select(*FRAME_KEY, *SIGNAL, F.coalesce("_opening", "_earlier").alias("file_start"), "start", "end")
