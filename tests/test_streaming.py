"""Streams give the batch result however their input is cut into files, also when they are stopped and started again."""

import hashlib
import json
import os
import tempfile
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidepool.operators.feeds import entry_records
from tidepool.operators.transfer import consume_frames, verified
from tidepool.plans.records import interval_word_count
from tidepool.schemas import FEED_RESPONSE, RECORD
from tidepool.sources.tables import read_table
from tidepool.streaming.feeds import feed_entry_stream, published_entries
from tidepool.streaming.runner import drain
from tidepool.streaming.text import current_interval_counts, interval_word_count_stream
from tidepool.streaming.transfer import stream_result, transfer_stream

from normalize import rows as normal_rows


def _cut(df, folder, name, pieces, order):
    """Write ``df`` as ``pieces`` files landing in ``order``; return their paths in landing order."""
    ranked = df.withColumn("_piece", F.pmod(F.xxhash64(*order), F.lit(pieces)))
    paths = []
    for i in range(pieces):
        path = os.path.join(folder, f"part{i:03d}-{name}")
        ranked.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _land(paths, source, upto):
    """Move the first ``upto`` cut files into the folder that the stream reads."""
    for p in paths[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                target = os.path.join(source, f"{os.path.basename(p)}.parquet")
                if not os.path.exists(target):
                    os.link(os.path.join(p, f), target)


def test_transfer_stream_equals_batch_after_a_stop(spark, small_dir):
    recs = read_table(spark, small_dir, "records").where(F.col("stream") == "rf-snapshots")
    want = normal_rows(verified(consume_frames(recs)).collect())
    work = tempfile.mkdtemp(prefix="stream-test-")
    source = os.path.join(work, "source")
    os.makedirs(source)
    # Cut at seq quartiles so that frames go on in the next file, which comes later.
    bounds = recs.approxQuantile("seq", [0.25, 0.5, 0.75], 0.0)
    piece = sum((F.col("seq") > b).cast("int") for b in bounds)
    paths = []
    for i in range(4):
        path = os.path.join(work, f"part{i:03d}")
        recs.where(piece == i).coalesce(1).write.parquet(path)
        paths.append(path)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    _land(paths, source, 2)
    drain(transfer_stream(spark, source, out, ckpt, trigger=None, maxFilesPerTrigger=1))
    opened = spark.read.parquet(os.path.join(out, "open")).where("open").count()
    assert opened > 0
    _land(paths, source, 4)
    drain(transfer_stream(spark, source, out, ckpt, trigger=None, maxFilesPerTrigger=1))
    got = normal_rows(stream_result(spark, out).collect())
    assert got == want


def test_transfer_stream_single_batch(spark, small_dir):
    recs = read_table(spark, small_dir, "records")
    want = normal_rows(verified(consume_frames(recs)).collect())
    work = tempfile.mkdtemp(prefix="stream-test-")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    drain(transfer_stream(spark, small_dir, out, ckpt, trigger=None, glob="records.parquet"))
    assert normal_rows(stream_result(spark, out).collect()) == want


def _send(spark, folder, *records):
    """Land records (shard, seq, data) as one more file."""
    when = datetime(2026, 3, 2)
    rows = [("rf-snapshots", shard, seq, "node", when, bytearray(data)) for shard, seq, data in records]
    spark.createDataFrame(rows, RECORD).coalesce(1).write.mode("append").parquet(folder)


def _header(name, segments):
    """A made-up header for ``segments``."""
    payload = {"id": name, "segments": len(segments), "checksum": hashlib.sha256(b"".join(segments)).hexdigest()}
    return json.dumps({"payload": payload}).encode()


def test_open_frame_adds_one_piece_per_batch_to_the_state(spark, tmp_path):
    segments = [b"a" * 40, b"b" * 30, b"", b"c" * 20, b"d"]
    source, out, ckpt = f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/checkpoint"
    batches = [[("s", 10, _header("long", segments)), ("s", 12, segments[0])], [("s", 17, segments[2]), ("s", 13, segments[1])],
               [("s", 13, segments[1]), ("s", 20, segments[3])]]
    for batch in batches:
        _send(spark, source, *batch)
        drain(transfer_stream(spark, source, out, ckpt, trigger=None))
    pieces = lambda: spark.read.format("statestore").option("path", ckpt).option("stateVarName", "pieces").load()
    assert sorted(len(r[0]) for r in pieces().select("list_element.piece").collect()) == [20, 30, 40]
    _send(spark, source, ("s", 21, segments[4]))
    drain(transfer_stream(spark, source, out, ckpt, trigger=None))
    assert pieces().count() == 0
    frame, = stream_result(spark, out, with_payload=True).collect()
    assert (frame["status"], frame["bytes_received"], bytes(frame["payload"])) == ("complete", 91, b"".join(segments))


def test_frame_without_records_for_long_is_closed(spark, tmp_path):
    segments = [b"x", b"y"]
    source, out, ckpt = f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/checkpoint"
    for batch in [[("s", 1, _header("stuck", segments)), ("s", 2, b"x")], [("t", 1, b"no header")], [("s", 3, b"y")]]:
        _send(spark, source, *batch)
        drain(transfer_stream(spark, source, out, ckpt, trigger=None, timeout="1 second"))
        time.sleep(1.1)
    frame, = spark.read.parquet(f"{out}/frames").collect()
    assert (frame["snapshot_id"], frame["status"], frame["segments_received"]) == ("stuck", "incomplete", 1)
    assert stream_result(spark, out).count() == 1


def test_feed_stream_equals_batch_after_a_stop(spark, small_dir):
    responses = read_table(spark, small_dir, "feed_responses")
    want = normal_rows(entry_records(responses).select("response_id", "entry_index", "partition_key", "symbol", "data").collect())
    work = tempfile.mkdtemp(prefix="feed-test-")
    source = os.path.join(work, "source")
    os.makedirs(source)
    paths = _cut(responses, work, "f", 3, ["response_id"])
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    _land(paths, source, 1)
    drain(feed_entry_stream(spark, source, out, ckpt, trigger=None))
    _land(paths, source, 3)
    drain(feed_entry_stream(spark, source, out, ckpt, trigger=None))
    assert normal_rows(published_entries(spark, out).collect()) == want


@pytest.mark.parametrize("cut", ["shard_id", "arrival_ts"])
def test_interval_stream_equals_batch(spark, small_dir, cut):
    """One file per shard or per range of time, one file per micro-batch, with a stop in between."""
    want = normal_rows(interval_word_count(spark, small_dir).collect())
    work = tempfile.mkdtemp(prefix="interval-test-")
    records = spark.read.parquet(f"{small_dir}/records.parquet").where("stream = 'ops-text'")
    parts = records.repartitionByRange(4, cut)
    out, ckpt = f"{work}/out", f"{work}/checkpoint"
    parts.write.parquet(f"{work}/in/records.parquet")
    drain(interval_word_count_stream(spark, f"{work}/in", out, ckpt, trigger=None, glob="records.parquet", maxFilesPerTrigger=1))
    records.limit(50).write.mode("append").parquet(f"{work}/in/records.parquet")  # redelivered
    drain(interval_word_count_stream(spark, f"{work}/in", out, ckpt, trigger=None, glob="records.parquet", maxFilesPerTrigger=1))
    assert normal_rows(current_interval_counts(spark, out).collect()) == want


def test_bounds_refused_together(spark, small_dir):
    import pytest

    from tidepool.streaming.runner import record_stream

    with pytest.raises(ValueError):
        record_stream(spark, small_dir, max_bytes=1000, max_files=1)
    assert RECORD is not None and FEED_RESPONSE is not None
