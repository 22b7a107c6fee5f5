"""End-to-end check of the snapshot transfer on the captures themselves.

Each valid capture is cut into snapshots and segments, laid out as a record shard
of its own (header, then segments, in send order), framed and verified by the same
consumer as the capture stream, and reassembled. The digest of the reassembled
bytes must equal the digest of the capture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .captures import DEFAULT_SEGMENT_SIZE, DEFAULT_SNAPSHOT_SIZE, frame_records, valid_captures
from .transfer import consume_frames
from ..session import stage

ROUND_TRIP_STREAM = "round-trip"


def capture_shard_records(framed: DataFrame) -> DataFrame:
    """Framed capture records as a record table: one shard per capture.

    ``seq`` = 2 * byte_offset + segment_index + 1 increases in send order: a header
    sits at 2 * offset and a snapshot's n <= A segments fit before the next header.
    """
    return framed.select(
        F.lit(ROUND_TRIP_STREAM).alias("stream"),
        F.col("capture_id").alias("shard_id"),
        (F.col("byte_offset") * 2 + F.col("segment_index") + 1).alias("seq"),
        F.col("capture_id").alias("partition_key"),
        F.timestamp_seconds(F.lit(0)).alias("arrival_ts"),
        "data",
    )


def round_trip(captures: DataFrame, snapshot_size: int = DEFAULT_SNAPSHOT_SIZE,
               segment_size: int = DEFAULT_SEGMENT_SIZE, chunk_rows: int | None = None) -> DataFrame:
    """Per valid capture: counts of what was cut and verified, and both digests."""
    framed = stage(frame_records(captures, snapshot_size, segment_size))
    cut = framed.groupBy("capture_id").agg(
        F.count_distinct("byte_offset").alias("snapshots"),
        F.count(F.when(F.col("segment_index") >= 0, 1)).alias("segments"),
    )
    kwargs = {} if chunk_rows is None else {"chunk_rows": chunk_rows}
    frames = consume_frames(capture_shard_records(framed), stream=ROUND_TRIP_STREAM, **kwargs)
    ok = frames.where(F.col("status") == "complete").select(
        F.col("shard_id").alias("capture_id"), "attempt", "payload"
    )
    rebuilt = ok.groupBy("capture_id").agg(
        F.count(F.lit(1)).alias("complete"),
        F.sha2(F.expr("listagg(payload) WITHIN GROUP (ORDER BY attempt)"), 256).alias("reassembled_sha256"),
    )
    v = valid_captures(captures).select("capture_id", F.sha2("content", 256).alias("content_sha256"))
    out = v.join(cut, on="capture_id", how="left").join(rebuilt, on="capture_id", how="left")
    empty_digest = F.sha2(F.lit(b"").cast("binary"), 256)
    out = out.select(
        "capture_id",
        F.coalesce("snapshots", F.lit(0)).cast("long").alias("snapshots"),
        F.coalesce("segments", F.lit(0)).cast("long").alias("segments"),
        F.coalesce("complete", F.lit(0)).cast("long").alias("complete"),
        "content_sha256",
        F.coalesce("reassembled_sha256", empty_digest).alias("reassembled_sha256"),
    )
    return out.withColumn(
        "round_trip_ok",
        (F.col("complete") == F.col("snapshots")) & (F.col("content_sha256") == F.col("reassembled_sha256")),
    )
