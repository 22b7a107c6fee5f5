"""Reassembly and verification of snapshot transfers on the capture stream.

``consume_frames`` is the batch consumer: it frames every shard (see ``framing``),
concatenates each frame's segment records in order, checks the SHA-256 against the
header and marks, per snapshot id, the lowest-attempt complete frame as accepted.
Every other query about transfers (accepted payloads, rejects, latency, health,
attempt history, duplicates, manifest store) starts from its result.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import utc_hour
from ..functions.snapshot import SAFE_ID_PATTERN, epoch_to_timestamp, is_safe_id
from ..functions.text import record_text
from ..schemas import RECORD_KEY, SHARD, VERIFIED_COLUMNS
from ..session import stage
from .framing import CHUNK_ROWS, assign_frames, rank_in_shard, record_candidates

CAPTURE_STREAM = "rf-snapshots"


def shard_keys(records: DataFrame) -> DataFrame:
    """Distinct records reduced to key, arrival time and byte length (no bytes moved)."""
    return (
        records.select(*RECORD_KEY, "arrival_ts", F.octet_length("data").cast("long").alias("bytes"))
        .dropDuplicates(RECORD_KEY)
    )


def consume_frames(records: DataFrame, stream: str | None = CAPTURE_STREAM, shard_id: str | None = None,
                   chunk_rows: int = CHUNK_ROWS, timeout_seconds: float | None = None,
                   with_payload: bool = True) -> DataFrame:
    """One row per opened frame with its verification outcome.

    Columns: the verified columns (stream, shard_id, attempt, snapshot_id,
    segments_expected, segments_received, bytes_received, checksum_expected,
    checksum_actual, status, accepted) plus header (text as received),
    header_arrival, last_arrival, signal_time, the header's timestamp, sample_rate and format, and - with ``with_payload`` - payload.
    """
    if stream is not None:
        records = records.where(F.col("stream") == stream)
    if shard_id is not None:
        records = records.where(F.col("shard_id") == shard_id)
    framed = frame_shards(records, chunk_rows, timeout_seconds)
    return verify_frames(records, framed, with_payload)


class Framed(NamedTuple):
    """Records of some shards by rank, all header candidates, the headers that open frames, and each record's place."""

    ranked: DataFrame
    candidates: DataFrame
    headers: DataFrame
    located: DataFrame


def frame_shards(records: DataFrame, chunk_rows: int = CHUNK_ROWS, timeout_seconds: float | None = None) -> Framed:
    """Find the frames of all shards in ``records``."""
    ranked = stage(rank_in_shard(shard_keys(records), bucket_rows=chunk_rows))
    cands = stage(record_candidates(records))
    return Framed(ranked, cands, *assign_frames(ranked, cands, chunk_rows, timeout_seconds))


def verify_frames(records: DataFrame, framed: Framed, with_payload: bool = True) -> DataFrame:
    """Put the frames' segments together and compare them with their headers (see ``consume_frames``)."""
    headers, located = framed.headers, framed.located
    # One pass over the segment records: join them to their bytes on the record key,
    # drop redelivered copies on that same partitioning, then count, sum and
    # concatenate per frame in index order. Frames cut short keep no bytes, so a header
    # that claims far more segments than follow costs no memory.
    members = located.where("segment_index >= 0")
    data = records.select(*RECORD_KEY, "data")
    joined = members.drop("snapshot_id").join(data, on=RECORD_KEY).dropDuplicates(RECORD_KEY)
    parts = joined.groupBy(*SHARD, "attempt").agg(
        F.count(F.lit(1)).alias("segments_received"),
        F.sum("bytes").alias("bytes_received"),
        F.max("arrival_ts").alias("last_segment_arrival"),
        F.expr("listagg(data) WITHIN GROUP (ORDER BY segment_index) FILTER (WHERE whole)").alias("payload"),
    )
    head = headers.select(
        *SHARD,
        "attempt",
        "snapshot_id",
        F.col("segments").alias("segments_expected"),
        F.col("checksum").alias("checksum_expected"),
        record_text("data").alias("header"),
        F.col("arrival_ts").alias("header_arrival"),
        epoch_to_timestamp(F.col("timestamp")).alias("signal_time"),
        "timestamp", "sample_rate", "format",
    )
    frames = head.join(parts, on=[*SHARD, "attempt"], how="left").select(
        *[c for c in head.columns],
        F.coalesce("segments_received", F.lit(0)).cast("long").alias("segments_received"),
        F.coalesce("bytes_received", F.lit(0)).cast("long").alias("bytes_received"),
        F.greatest("header_arrival", "last_segment_arrival").alias("last_arrival"),
        "payload",
    )
    full = F.col("segments_received") == F.col("segments_expected")
    actual = F.when(full, F.sha2(F.coalesce(F.col("payload"), F.lit(b"").cast("binary")), 256))
    frames = frames.withColumn("checksum_actual", actual).withColumn(
        "status",
        F.when(~full, F.lit("incomplete"))
        .when(F.col("checksum_actual") == F.col("checksum_expected"), F.lit("complete"))
        .otherwise(F.lit("checksum_failure")),
    )
    if with_payload:
        frames = frames.withColumn("payload", F.when(full, F.coalesce(F.col("payload"), F.lit(b"").cast("binary"))))
    else:
        frames = frames.drop("payload")
    return mark_accepted(frames)


def mark_accepted(frames: DataFrame) -> DataFrame:
    """``accepted`` is true only on the lowest-attempt complete frame of each snapshot id.

    A window per snapshot id (a handful of attempts each) finds the lowest complete
    attempt in one shuffle.
    """
    complete = F.col("status") == "complete"
    best = F.min(F.when(complete, F.struct("attempt", "shard_id", "stream"))).over(Window.partitionBy("snapshot_id"))
    is_best = complete & (best == F.struct("attempt", "shard_id", "stream"))
    return frames.withColumn("accepted", F.coalesce(is_best, F.lit(False)))


def verified(frames: DataFrame) -> DataFrame:
    """The verification columns only."""
    return frames.select(*VERIFIED_COLUMNS)


def accepted_snapshots(frames: DataFrame) -> DataFrame:
    """One row per snapshot id with its accepted payload and header exactly as received."""
    return frames.where("accepted").select(
        "snapshot_id",
        "stream",
        "shard_id",
        "attempt",
        "header",
        "payload",
        F.octet_length("payload").cast("long").alias("bytes"),
        F.col("checksum_actual").alias("checksum"),
        is_safe_id("snapshot_id").alias("safe"),
    )


def snapshot_rejects(frames: DataFrame) -> DataFrame:
    """Frames not accepted, and accepted frames whose id is unsafe as a file name, with a reason."""
    reason = (
        F.when(F.col("status") == "checksum_failure", F.lit("checksum_failure"))
        .when(F.col("status") == "incomplete", F.lit("incomplete"))
        .when(~F.col("accepted"), F.lit("superseded"))
        .when(~is_safe_id("snapshot_id"), F.lit("unsafe_id"))
    )
    return (
        frames.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("stream", "shard_id", "attempt", "snapshot_id", "reason", "header")
    )


def transfer_latency(frames: DataFrame) -> DataFrame:
    """Per accepted snapshot: signal-to-arrival delay and frame duration in microseconds."""
    return frames.where("accepted").select(
        "snapshot_id",
        "shard_id",
        "signal_time",
        "header_arrival",
        "last_arrival",
        (F.unix_micros("last_arrival") - F.unix_micros("header_arrival")).alias("frame_us"),
        (F.unix_micros("header_arrival") - F.unix_micros("signal_time")).alias("delay_us"),
    )


def status_summary(frames: DataFrame) -> DataFrame:
    """Frames per shard and hour of header arrival, counted by status."""
    st = F.col("status")
    return frames.groupBy(*SHARD, utc_hour("header_arrival").alias("hour")).agg(
        F.count(F.lit(1)).alias("frames"),
        F.count(F.when(st == "complete", 1)).alias("complete"),
        F.count(F.when(st == "checksum_failure", 1)).alias("checksum_failure"),
        F.count(F.when(st == "incomplete", 1)).alias("incomplete"),
        F.coalesce(F.sum(F.when(st == "complete", F.col("bytes_received"))), F.lit(0)).cast("long").alias("complete_bytes"),
    )


def attempt_history(frames: DataFrame) -> DataFrame:
    """Per snapshot id: attempts by status, the first attempt and the accepted one."""
    st = F.col("status")
    return frames.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(st == "complete", 1)).alias("complete_attempts"),
        F.count(F.when(st == "checksum_failure", 1)).alias("failed_attempts"),
        F.count(F.when(st == "incomplete", 1)).alias("incomplete_attempts"),
        F.min("attempt").alias("first_attempt"),
        F.min(F.when(st == "complete", F.col("attempt"))).alias("accepted_attempt"),
    )


def duplicate_payloads(accepted: DataFrame) -> DataFrame:
    """Checksums shared by two or more accepted snapshot ids (a capture sent again).

    Grouping is by checksum, never by payload bytes, so only short strings move.
    """
    return (
        accepted.groupBy("checksum")
        .agg(
            F.sort_array(F.collect_set("snapshot_id")).alias("ids"),
            F.max("bytes").alias("bytes"),
        )
        .withColumn("copies", F.size("ids").cast("long"))
        .where(F.col("copies") >= 2)
        .select("checksum", "ids", "copies", "bytes")
    )


__all__ = [
    "CAPTURE_STREAM",
    "SAFE_ID_PATTERN",
    "accepted_snapshots",
    "attempt_history",
    "consume_frames",
    "duplicate_payloads",
    "mark_accepted",
    "snapshot_rejects",
    "status_summary",
    "transfer_latency",
    "verified",
]


def frame_labels(records: DataFrame, stream: str = CAPTURE_STREAM, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Label every distinct record of the stream as header, segment or skipped."""
    records = records.where(F.col("stream") == stream)
    ranked = stage(rank_in_shard(shard_keys(records), bucket_rows=chunk_rows))
    _, located = assign_frames(ranked, stage(record_candidates(records)), chunk_rows)
    index = F.col("segment_index")
    kind = F.when(index.isNull(), F.lit("skipped")).when(index < 0, F.lit("header")).otherwise(F.lit("segment"))
    return located.select(*SHARD, "seq", kind.alias("kind"), "attempt", "snapshot_id", index.cast("int").alias("segment_index"), "bytes")


def stored_manifest_check(stored: DataFrame, records: DataFrame, stream: str = CAPTURE_STREAM) -> DataFrame:
    """Parse stored header files and check them against their file name and the stream.

    ``on_stream`` needs records whose bytes equal a stored body. Records are matched
    on (length, xxhash64) against the stored bodies first - a small table - and only
    the survivors are compared byte for byte.
    """
    from .framing import header_fields

    s = stored.select(
        F.col("snapshot_id").alias("_sid"), "path", "body", F.encode("body", "UTF-8").alias("data")
    )
    fields = header_fields(s)
    fingerprints = s.select(F.octet_length("data").alias("_len"), F.xxhash64("data").alias("_h")).distinct()
    recs = records.where(F.col("stream") == stream).select(
        F.octet_length("data").alias("_len"), F.xxhash64("data").alias("_h"), "data"
    )
    near = recs.join(fingerprints, on=["_len", "_h"], how="left_semi").select("data").distinct()
    out = fields.join(near.withColumn("on_stream", F.lit(True)), on="data", how="left")
    parsed = F.col("is_candidate")
    expected_path = F.concat(F.lit("store/"), F.col("_sid"), F.lit(".json"))
    return out.select(
        F.col("_sid").alias("snapshot_id"),
        parsed.alias("parsed"),
        F.when(parsed, F.col("snapshot_id")).alias("header_id"),
        F.when(parsed, F.col("segments")).alias("segments"),
        F.when(parsed, F.col("length")).alias("length"),
        F.when(parsed, F.col("checksum")).alias("checksum"),
        F.when(parsed, epoch_to_timestamp(F.col("timestamp"))).alias("time"),
        F.when(parsed, F.col("sample_rate")).alias("sample_rate"),
        F.when(parsed, F.col("format")).alias("format"),
        F.coalesce(parsed & (F.col("snapshot_id") == F.col("_sid")) & (F.col("path") == expected_path),
                   F.lit(False)).alias("id_matches"),
        F.coalesce("on_stream", F.lit(False)).alias("on_stream"),
    )


def merge_manifest_store(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """Upsert the headers of accepted, safely named snapshots into the manifest store."""
    now = accepted.where("safe").select(
        "snapshot_id",
        F.concat(F.lit("store/"), F.col("snapshot_id"), F.lit(".json")).alias("_new_path"),
        F.col("header").alias("_new_body"),
    )
    old = stored.select("snapshot_id", "path", "body")
    merged = old.join(now, on="snapshot_id", how="full_outer")
    written = F.col("_new_path").isNotNull()
    return merged.select(
        "snapshot_id",
        F.when(written, F.col("_new_path")).otherwise(F.col("path")).alias("path"),
        F.when(written, F.col("_new_body")).otherwise(F.col("body")).alias("body"),
        F.when(written & F.col("path").isNull(), F.lit("added"))
        .when(written, F.lit("replaced"))
        .otherwise(F.lit("kept")).alias("origin"),
    )
