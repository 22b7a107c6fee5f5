"""Appending to stream folders, archiving by hour, and reading capture files in ranges."""

import hashlib
import json
import os
from datetime import datetime, timedelta, timezone

import pytest

from tidepool.plans import runs
from tidepool.schemas import CAPTURE, FEED_RESPONSE, RECORD
from tidepool.sinks import records as record_sinks
from tidepool.sources.capture_files import list_ranges, read_ranges
from tidepool.streaming.archive import archive_contents, archive_stream, read_archive
from tidepool.streaming.runner import drain
from tidepool.streaming.transfer import stream_result, transfer_stream

from normalize import rows as normal_rows

START = datetime(2026, 3, 5, 22, tzinfo=timezone.utc)


def responses(spark, rows):
    """Landed responses from (id, seconds after the start, body)."""
    at = lambda s: START + timedelta(seconds=s)
    return spark.createDataFrame([(i, "top", at(s), at(s + 1), 200, body) for i, s, body in rows], FEED_RESPONSE)


def stored(spark, folder):
    return {tuple(r) for r in spark.read.schema(RECORD).parquet(folder).selectExpr("stream", "shard_id", "seq", "partition_key", "unix_seconds(arrival_ts)", "hex(data)").collect()}


def test_feed_records_are_appended_once_in_fetch_order(spark, tmp_path):
    folder = f"{tmp_path}/stream"
    body = '{"1": {"symbol": "A"}, "2": {"symbol": "B"}}'
    old = spark.createDataFrame([("market-feed", f"shardId-{i:012d}", 100 + i, "k", START, bytearray(b"old")) for i in range(4)] * 2, RECORD)
    first = runs.append_feed(spark, old, responses(spark, [(9, 5, body), (10, 5, body), (2, 9, "[]")]), folder)
    new = first.where("appended and stream = 'market-feed'").orderBy("seq").collect()
    assert [json.loads(bytes(r.data))["symbol"] for r in new] == ["A", "B", "A", "B"]
    assert len({r.shard_id for r in new}) == 1 and new[0].seq > 100 + int(new[0].shard_id[-1]) and [r.ordinal for r in new] == [2, 3, 4, 5]
    assert first.where("appended and stream = 'market-docs'").count() == 2 and first.where("not appended").count() == 4
    before = stored(spark, folder)
    # A response with the time and body of an earlier one is still a response of its own.
    again = responses(spark, [(9, 5, body), (10, 5, body), (11, 5, body)])
    runs.append_feed(spark, old, again, folder)
    after = stored(spark, folder)
    assert before < after and len(after - before) == 3
    runs.append_feed(spark, old, again, folder)
    assert stored(spark, folder) == after


def test_an_interrupted_append_is_completed_with_the_same_seqs(spark, tmp_path, monkeypatch):
    folder, feed = f"{tmp_path}/stream", responses(spark, [(1, 0, '{"1": 5, "2": 6}'), (2, 1, '{"1": 7}')])

    def fail(records, path):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(record_sinks, "write_records", fail)
        runs.publish_feed_entries(spark, feed, folder)
    planned = {(r.shard_id, r.seq) for r in record_sinks.read_ledger(spark, folder, "market-feed").collect()}
    runs.publish_feed_entries(spark, feed, folder)
    assert len(planned) == 3 and {x[1:3] for x in stored(spark, folder)} == planned
    assert runs.publish_feed_entries(spark, feed, folder).count() == 0


@pytest.mark.parametrize("cut", ["shard_id", "arrival_ts", "seq"])
def test_archive_does_not_depend_on_batches(spark, small_dir, tmp_path, cut):
    records = spark.read.parquet(f"{small_dir}/records.parquet").where("stream != 'rf-snapshots'")
    once = records.dropDuplicates(["stream", "shard_id", "seq"])
    want = normal_rows(archive_contents(once).collect())
    run = lambda name: drain(archive_stream(spark, f"{tmp_path}/in", f"{tmp_path}/archive", f"{tmp_path}/{name}", None, glob="records.parquet", max_files=1))
    records.repartitionByRange(3, cut).write.parquet(f"{tmp_path}/in/records.parquet")
    run("checkpoint")
    records.limit(40).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in/records.parquet")  # redelivered
    run("checkpoint")
    archive = read_archive(spark, f"{tmp_path}/archive")
    assert normal_rows(archive_contents(archive).collect()) == want
    assert normal_rows(archive.select(*[f.name for f in RECORD.fields]).collect()) == normal_rows(once.collect())
    if cut == "seq":  # a second archiver with a checkpoint of its own finds everything there
        run("other")
        assert read_archive(spark, f"{tmp_path}/archive").count() == once.count()
        assert {r.hour for r in archive.select("hour").distinct().collect()} == {
            r.h for r in once.selectExpr("date_format(arrival_ts, 'yyyy-MM-dd-HH') as h").distinct().collect()
        }


def test_capture_files_are_read_in_ranges(spark, tmp_path):
    contents = {"a.iq": bytes(range(256)) * 3, "b c.iq": b"", "d.iq": b"12345"}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    ranges = read_ranges(list_ranges(spark, str(tmp_path), "cf32", 10, 50.0, range_size=103)).orderBy("byte_offset").collect()
    for name, content in contents.items():
        own = [r for r in ranges if r.path.endswith(name.replace(" ", "%20")) or r.path.endswith(name)]
        assert b"".join(bytes(r.content) for r in own) == content and {r.file_bytes for r in own} == {len(content)}
        assert [r.byte_offset for r in own] == list(range(0, max(1, len(content)), 100))
        assert all(r.timestamp == 50.0 + r.byte_offset / 4 / 10 and len(r.content) == r.bytes <= 100 for r in own)
    for wrong in ({"fmt": "CS16"}, {"sample_rate": 0}, {"fmt": "cf32", "range_size": 3}):
        with pytest.raises(ValueError):
            list_ranges(spark, str(tmp_path), **wrong)


def test_ranges_of_a_file_beyond_two_gib(spark, tmp_path):
    size = (5 << 30) + 7
    with open(tmp_path / "large.iq", "wb") as sparse:
        sparse.truncate(size)
    ranges = list_ranges(spark, str(tmp_path), range_size=1 << 30)
    found = [(r.byte_offset, r.bytes) for r in ranges.orderBy("byte_offset").collect()]
    assert found == [(i << 30, 1 << 30) for i in range(5)] + [(5 << 30, 7)]
    last = read_ranges(ranges.where("byte_offset = 5368709120")).first()
    assert bytes(last.content) == bytes(7)


def test_stream_takes_headers_with_half_a_surrogate_pair(spark, tmp_path):
    # A made-up header whose id holds half of an escaped surrogate pair.
    body = b"xy"
    head = b'{"payload": {"id": "a\\ud800b", "segments": 1, "checksum": "%s"}}' % hashlib.sha256(body).hexdigest().encode()
    bad = b'{"payload": {"id": "c", "segments": 1, "checksum": "0"}}'
    rows = [("rf-snapshots", "1", i, "k", START, bytearray(x)) for i, x in enumerate([head, body, bad, body, head])]
    spark.createDataFrame(rows, RECORD).coalesce(1).write.parquet(f"{tmp_path}/in/records.parquet")
    drain(transfer_stream(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/checkpoint", trigger=None, glob="records.parquet"))
    found = stream_result(spark, f"{tmp_path}/out").orderBy("attempt").collect()
    assert [(r.snapshot_id, r.status) for r in found] == [("a?b", "complete"), ("c", "checksum_failure"), ("a?b", "incomplete")]
    rejects = spark.read.parquet(f"{tmp_path}/out/rejects").collect()
    assert {(r.snapshot_id, r.reason) for r in rejects} == {("a?b", "unsafe_id"), ("c", "checksum_failure")}


def test_empty_captures_have_no_last_snapshot(spark):
    from tidepool.operators.captures import snapshot_plan

    rows = [("a", "/a", None, 0, bytearray(b""), "cu8", 5, 1.0), ("b", "/b", None, 7, bytearray(b"1234567"), "cs16", 5, 1.0)]
    found = {r.capture_id: (r.snapshots, r.last_length) for r in snapshot_plan(spark.createDataFrame(rows, CAPTURE), 5).collect()}
    assert found == {"a": (0, None), "b": (2, 3)}
