"""The capture-stream consumer as a stateful stream.

State is kept per (stream, shard_id): the last seq processed, the open frame's header
fields and counts, and a list of the byte pieces received for it, one per micro-batch.
A micro-batch only adds its own piece; the pieces are read when the frame is full. So
what a batch writes to state follows the batch, not the size of the open frame.

Records of a shard reach the processor in any order, so each call gathers and sorts its
rows by seq, ignores seqs at or below the saved one (redeliveries), and walks them with
the framing rules of the batch consumer. Closed frames are emitted as they close; every
call also emits one provisional row describing the shard's open frame (or that none is
open), so the result of a drained stream reports a frame still open at the end as
incomplete, exactly as the batch consumer does.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from ..operators.transfer import CAPTURE_STREAM, mark_accepted
from ..schemas import VERIFIED_COLUMNS
from .runner import batch_folder, computed_once, record_stream, run_stream

_I64_MAX = (1 << 63) - 1

FRAME_OUT = T.StructType([
    T.StructField("stream", T.StringType()),
    T.StructField("shard_id", T.StringType()),
    T.StructField("attempt", T.LongType()),
    T.StructField("snapshot_id", T.StringType()),
    T.StructField("segments_expected", T.LongType()),
    T.StructField("segments_received", T.LongType()),
    T.StructField("bytes_received", T.LongType()),
    T.StructField("checksum_expected", T.StringType()),
    T.StructField("checksum_actual", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("header", T.StringType()),
    T.StructField("payload", T.BinaryType()),
    T.StructField("provisional", T.BooleanType()),
    T.StructField("open", T.BooleanType()),
])

SHARD_STATE = T.StructType([
    T.StructField("last_seq", T.LongType()),
    T.StructField("attempt", T.LongType()),
    T.StructField("snapshot_id", T.StringType()),
    T.StructField("segments_expected", T.LongType()),
    T.StructField("checksum_expected", T.StringType()),
    T.StructField("header", T.StringType()),
    T.StructField("segments_received", T.LongType()),
    T.StructField("bytes_received", T.LongType()),
])


def _no_duplicate_keys(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def parse_header(data: bytes):
    """Manifest fields when ``data`` opens a frame (same rules as the batch consumer), else None."""
    try:
        doc = json.loads(bytes(data).decode("utf-8"), object_pairs_hook=_no_duplicate_keys,
                         parse_constant=_reject_constant)
    except (UnicodeDecodeError, ValueError, RecursionError):
        return None
    if not isinstance(doc, dict):
        return None
    payload = doc.get("payload")
    if not isinstance(payload, dict):
        return None
    sid, seg = payload.get("id"), payload.get("segments")
    if not isinstance(sid, str) or type(seg) is not int or not 0 < seg <= _I64_MAX:
        return None
    ck = payload.get("checksum")
    # Half of an escaped surrogate pair is no character; the batch consumer has '?' in its place.
    plain = lambda x: x.encode("utf-8", "replace").decode("utf-8")
    return {"snapshot_id": plain(sid), "segments": seg, "checksum": plain(ck) if isinstance(ck, str) else None,
            "header": bytes(data).decode("utf-8")}


def _output(rows: list[dict]) -> pd.DataFrame:
    # Nullable integers: a plain column with a null would turn into doubles and round large seqs.
    return pd.DataFrame({
        f.name: pd.array([r.get(f.name) for r in rows], dtype="Int64") if f.dataType.typeName() == "long"
        else pd.Series([r.get(f.name) for r in rows], dtype=object) for f in FRAME_OUT.fields
    })


class ShardConsumer(StatefulProcessor):
    """Walks one shard's records; ``timeout_ms`` closes a frame that gets no record for that long."""

    def __init__(self, timeout_ms: int | None = None):
        self.timeout_ms = timeout_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.shard = handle.getValueState("shard", SHARD_STATE)
        self.pieces = handle.getListState("pieces", "piece binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        last_seq, frame = self._load()
        batch = pd.concat(list(rows)).sort_values("seq").drop_duplicates("seq")
        if last_seq is not None:
            batch = batch[batch["seq"] > last_seq]
        closed, piece = [], []
        for seq, data in zip(batch["seq"].tolist(), batch["data"].tolist()):
            last_seq = seq
            if frame is None:
                header = parse_header(data)
                if header is not None:
                    frame = {"attempt": seq, "snapshot_id": header["snapshot_id"], "segments_expected": header["segments"],
                             "checksum_expected": header["checksum"], "header": header["header"],
                             "segments_received": 0, "bytes_received": 0}
                continue
            piece.append(data)
            frame["segments_received"] += 1
            frame["bytes_received"] += len(data)
            if frame["segments_received"] == frame["segments_expected"]:
                closed.append(self._verify(frame, piece))
                frame, piece = None, []
        if piece:
            self.pieces.appendValue((b"".join(piece),))
        self._save(last_seq, frame)
        if self.timeout_ms:
            for timer in list(self.handle.listTimers()):
                self.handle.deleteTimer(timer)
            if frame is not None:
                self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + self.timeout_ms)
        yield self._report(key, closed, frame)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        last_seq, frame = self._load()
        if frame is not None:
            self.pieces.clear()
            self._save(last_seq, None)
            yield self._report(key, [{**frame, "status": "incomplete"}], None)

    def _load(self) -> tuple[int | None, dict | None]:
        """The last seq processed and the open frame."""
        if not self.shard.exists():
            return None, None
        saved = dict(zip(SHARD_STATE.names, self.shard.get()))
        last_seq = saved.pop("last_seq")
        return last_seq, saved if saved["attempt"] is not None else None

    def _save(self, last_seq: int | None, frame: dict | None) -> None:
        self.shard.update((last_seq, *((frame or {}).get(name) for name in SHARD_STATE.names[1:])))

    def _verify(self, frame: dict, last_piece: list[bytes]) -> dict:
        """The full frame with its payload, made of the pieces in state and the last one."""
        payload = b"".join([*(bytes(p) for (p,) in self.pieces.get()), *last_piece])
        self.pieces.clear()
        checksum = hashlib.sha256(payload).hexdigest()
        if checksum != frame["checksum_expected"]:
            return {**frame, "checksum_actual": checksum, "status": "checksum_failure"}
        return {**frame, "checksum_actual": checksum, "status": "complete", "payload": payload}

    def _report(self, key, closed: list[dict], frame: dict | None) -> pd.DataFrame:
        """Closed frames, then the open one as it would be reported if the input ended now."""
        last = {**(frame or {}), "status": "incomplete" if frame else None, "provisional": True, "open": frame is not None}
        shard = dict(zip(("stream", "shard_id"), key))
        return _output([{"provisional": False, "open": False, **row, **shard} for row in [*closed, last]])


def _duration_ms(text: str) -> int:
    """'90 seconds', '10 minutes', '1 hour' as milliseconds."""
    amount, unit = text.split()
    scale = {"second": 1000, "minute": 60_000, "hour": 3_600_000}
    return int(float(amount) * scale[unit.rstrip("s")])


def transfer_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                    app_name: str = "snapshot-consumer", stream: str = CAPTURE_STREAM,
                    trigger: str | None = "1 second", timeout: str | None = None,
                    payload_folder: str | None = None, glob: str | None = None,
                    state_partitions: int | None = None, **source_options):
    """Run the capture-stream consumer continuously.

    Frames closed in a micro-batch go to ``output/frames``, those of them that failed or
    can't be stored by id also to ``output/rejects`` with the reason, and the provisional
    open-frame rows to ``output/open``; all by batch id, rewritten on retry. With
    ``payload_folder``, complete frames with safe ids are stored there as
    ``<id>.json`` and ``<id>.bin`` per micro-batch (overwriting by id). ``timeout``
    (e.g. '10 minutes') closes a frame that stays open that long in processing time.
    """
    from ..functions.snapshot import is_safe_id
    from ..sinks.files import write_snapshot_files

    from ..session import ship_package

    ship_package(spark)
    records = record_stream(spark, source, glob=glob, **source_options).where(F.col("stream") == stream)
    keyed = records.select("stream", "shard_id", "seq", "data")
    frames = keyed.groupBy("stream", "shard_id").transformWithStateInPandas(
        ShardConsumer(_duration_ms(timeout) if timeout else None), FRAME_OUT, "append", "processingTime" if timeout else "none")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("*", F.lit(batch_id).cast("long").alias("batch_id"))
        batch.where(~F.col("provisional")).drop("provisional", "open").write.mode("overwrite").parquet(
            batch_folder(f"{output}/frames", batch_id))
        reason = F.when(F.col("status") != "complete", F.col("status")).when(~is_safe_id("snapshot_id"), F.lit("unsafe_id"))
        batch.where(~F.col("provisional")).withColumn("reason", reason).where("reason is not null").select(
            "stream", "shard_id", "attempt", "snapshot_id", "reason", "header").write.mode("overwrite").parquet(
            batch_folder(f"{output}/rejects", batch_id))
        batch.where(F.col("provisional")).select("stream", "shard_id", "open", "attempt", "snapshot_id",
                                                 "segments_expected", "segments_received", "bytes_received",
                                                 "checksum_expected", "header", "batch_id").write.mode(
            "overwrite").parquet(batch_folder(f"{output}/open", batch_id))
        if payload_folder:
            # Of all frames so far with an id of this batch, only the accepted one is stored.
            closed = spark.read.parquet(f"{output}/frames")
            now = closed.where(F.col("batch_id") == batch_id).select("snapshot_id").distinct()
            done = mark_accepted(closed.join(now, "snapshot_id", "left_semi")).where("accepted")
            write_snapshot_files(done.select("snapshot_id", "header", "payload",
                                             is_safe_id("snapshot_id").alias("safe")), payload_folder)

    return run_stream(frames, computed_once(sink), checkpoint, trigger, state_partitions=state_partitions)


def stream_result(spark: SparkSession, output: str, with_payload: bool = False) -> DataFrame:
    """Frames of a transfer stream so far: closed frames plus each shard's open frame
    reported as incomplete, with acceptance marked as in the batch consumer."""
    closed = spark.read.parquet(f"{output}/frames").drop("batch_id")
    opened = spark.read.parquet(f"{output}/open")
    latest = opened.groupBy("stream", "shard_id").agg(F.max_by(F.struct(*opened.columns), "batch_id").alias("o")).select("o.*")
    still_open = latest.where("open").select(
        "stream", "shard_id", "attempt", "snapshot_id", "segments_expected", "segments_received", "bytes_received",
        "checksum_expected", F.lit(None).cast("string").alias("checksum_actual"), F.lit("incomplete").alias("status"),
        "header", F.lit(None).cast("binary").alias("payload"),
    )
    frames = closed.select(*still_open.columns).unionByName(still_open)
    marked = mark_accepted(frames)
    return marked if with_payload else marked.select(*VERIFIED_COLUMNS)
