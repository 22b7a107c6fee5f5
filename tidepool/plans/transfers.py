"""The capture-stream consumer and the reports built on its frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import transfer as ops
from ..operators.coverage import FRAME_KEY, recording_parts
from ..operators.coverage import signal_coverage as sender_coverage
from ..operators.framing import record_candidates
from ..operators.spectrum import signal_spectrum as sender_spectrum
from ..schemas import RECORD_KEY
from ..session import stage, work_path
from ..sinks.recordings import write_recordings
from ..sources.tables import read_table
from .runs import recover_and_store, repair_and_store


def _records(spark, base) -> DataFrame:
    return read_table(spark, base, "records")


def _frames(spark, base, **kwargs) -> DataFrame:
    return ops.consume_frames(_records(spark, base), **kwargs)


def snapshot_transfer_consume(spark: SparkSession, base: str, stream: str = ops.CAPTURE_STREAM,
                              shard_id: str | None = None) -> DataFrame:
    """Every opened frame of the capture stream with its verification outcome."""
    return ops.verified(_frames(spark, base, stream=stream, shard_id=shard_id, with_payload=False))


def accepted_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """One verified payload per snapshot id, with its header as received."""
    return ops.accepted_snapshots(_frames(spark, base))


def snapshot_recovery(spark: SparkSession, base: str) -> DataFrame:
    """Intact snapshots whose header a damaged frame swallowed, stored by id like accepted ones."""
    return recover_and_store(spark, _records(spark, base), work_path(spark, "recovered"))


def snapshot_repair(spark: SparkSession, base: str) -> DataFrame:
    """Damaged snapshots put right by leaving out a foreign record or swapping two segments back, stored by id."""
    return repair_and_store(spark, _records(spark, base), work_path(spark, "repaired"))


def signal_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Continuous recordings per sender and the gaps between them."""
    return sender_coverage(_frames(spark, base, with_payload=False), _records(spark, base).where(F.col("stream") == ops.CAPTURE_STREAM))


def _recording_parts(spark, base) -> DataFrame:
    frames = stage(_frames(spark, base).where("accepted"))
    parts = recording_parts(frames, _records(spark, base).where(F.col("stream") == ops.CAPTURE_STREAM))
    return parts.join(frames.select(*FRAME_KEY, "payload"), FRAME_KEY)


def recording_files(spark: SparkSession, base: str) -> DataFrame:
    """The continuous capture files that senders cut into snapshots, put together again and written as files."""
    return stage(write_recordings(_recording_parts(spark, base), work_path(spark, "recordings")))


def signal_spectrum(spark: SparkSession, base: str, size: int = 256) -> DataFrame:
    """Which frequencies each sender's signal occupies, hour by hour."""
    return sender_spectrum(_recording_parts(spark, base), size)


def snapshot_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Frames not accepted, and accepted ones with unsafe ids, with the reason."""
    return ops.snapshot_rejects(_frames(spark, base, with_payload=False))


def frame_assignment(spark: SparkSession, base: str) -> DataFrame:
    """Each capture-stream record labelled header, segment or skipped."""
    return ops.frame_labels(_records(spark, base))


def header_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Records on any stream that would be taken as a snapshot header."""
    c = record_candidates(_records(spark, base))
    return c.select(*RECORD_KEY, "snapshot_id", "segments", "length", "checksum", "timestamp",
                    "sample_rate", "format", "source")


def snapshot_transfer_latency(spark: SparkSession, base: str) -> DataFrame:
    """Per accepted snapshot: delay after its signal time and frame duration."""
    return ops.transfer_latency(_frames(spark, base, with_payload=False))


def snapshot_status_summary(spark: SparkSession, base: str) -> DataFrame:
    """Frames per shard and hour by status."""
    return ops.status_summary(_frames(spark, base, with_payload=False))


def snapshot_attempt_history(spark: SparkSession, base: str) -> DataFrame:
    """Per snapshot id: attempts by status, first and accepted attempt."""
    return ops.attempt_history(_frames(spark, base, with_payload=False))


def duplicate_payload_groups(spark: SparkSession, base: str) -> DataFrame:
    """Accepted snapshots sharing a payload under different ids."""
    frames = _frames(spark, base, with_payload=False).where("accepted").select(
        "snapshot_id", F.col("checksum_actual").alias("checksum"), F.col("bytes_received").alias("bytes")
    )
    return ops.duplicate_payloads(frames)


def frame_timeout_verification(spark: SparkSession, base: str, timeout_seconds: float = 60.0) -> DataFrame:
    """The consumer with frames closed as incomplete after an arrival gap above the timeout."""
    return ops.verified(_frames(spark, base, timeout_seconds=timeout_seconds, with_payload=False))


def stored_manifest_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Stored header files parsed and checked against their names and the stream."""
    return ops.stored_manifest_check(read_table(spark, base, "stored_manifests"), _records(spark, base))


def stored_manifest_merge(spark: SparkSession, base: str) -> DataFrame:
    """The manifest store with the headers accepted now upserted by id."""
    acc = ops.accepted_snapshots(_frames(spark, base, with_payload=False).withColumn("payload", F.lit(None).cast("binary")))
    return ops.merge_manifest_store(read_table(spark, base, "stored_manifests"), acc)


def snapshot_transfer_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per shard: frames opened, records and bytes by role (header, segment, skipped).

    The transfer ledger of the capture stream: what was framed as headers and
    segments and what the consumer skipped between frames.
    """
    labels = ops.frame_labels(_records(spark, base))
    return labels.groupBy("stream", "shard_id").agg(
        F.count(F.when(F.col("kind") == "header", 1)).alias("frames"),
        F.count(F.when(F.col("kind") == "segment", 1)).alias("segment_records"),
        F.count(F.when(F.col("kind") == "skipped", 1)).alias("skipped_records"),
        F.coalesce(F.sum(F.when(F.col("kind") == "header", F.col("bytes"))), F.lit(0)).alias("header_bytes"),
        F.coalesce(F.sum(F.when(F.col("kind") == "segment", F.col("bytes"))), F.lit(0)).alias("segment_bytes"),
        F.coalesce(F.sum(F.when(F.col("kind") == "skipped", F.col("bytes"))), F.lit(0)).alias("skipped_bytes"),
    )
