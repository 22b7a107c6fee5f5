import hashlib

import pytest

from tidepool.operators import captures as cap
from tidepool.operators.roundtrip import round_trip
from tidepool.schemas import CAPTURE

CONTENT = bytes(range(0x80, 0x95))


def captures(spark, rows):
    full = []
    for cid, content, fmt, rate, start in rows:
        full.append((cid, f"/captures/{cid}.iq", None, len(content), bytearray(content), fmt, rate, start))
    return spark.createDataFrame(full, CAPTURE)


def test_small_capture_snapshots(spark):
    df = captures(spark, [("x2", CONTENT, "cs16", 2, 1000.0)])
    snaps = sorted(cap.snapshots(df, 9).collect(), key=lambda r: r.byte_offset)
    assert [(s.byte_offset, s.length, s.timestamp) for s in snaps] == [(0, 8, 1000.0), (8, 8, 1002.0), (16, 5, 1004.0)]
    assert [s.checksum for s in snaps] == [
        "f1a850c8b36cece8c992f96340868834098d969460cb5cb3638461e14c00e507",
        "533ae676b2e73ebfa34350a466e9e40a044f6fd1947dd361faa4c04ca4f6502e",
        "58e018e40233e54eb0534d550d9f0017f191b867df966d994b0bf56cea516089",
    ]
    assert b"".join(bytes(s.payload) for s in snaps) == CONTENT


def test_segments_and_headers(spark):
    df = captures(spark, [("x2", CONTENT, "cs16", 2, 1000.0)])
    recs = sorted(cap.frame_records(df, 9, 3).collect(), key=lambda r: (r.byte_offset, r.segment_index))
    segs = [bytes(r.data).hex() for r in recs if r.segment_index >= 0]
    assert segs == ["808182", "838485", "8687", "88898a", "8b8c8d", "8e8f", "909192", "9394"]
    headers = [r for r in recs if r.segment_index == -1]
    assert len(headers) == 3 and all(r.segment_sha256 is None for r in headers)
    import json

    h = json.loads(bytes(headers[1].data))
    assert h["payload"]["segments"] == 3 and h["payload"]["meta"]["timestamp"] == 1002.0
    assert ", " in bytes(headers[0].data).decode()


def test_empty_exact_multiple_and_invalid(spark):
    df = captures(spark, [
        ("empty", b"", "cu8", 1, 0.0), ("exact", bytes(16), "cu8", 1, 0.0), ("upper", CONTENT, "CS16", 2, 0.0),
        ("norate", CONTENT, "cs8", 0, 0.0), ("nostart", CONTENT, "cf32", 2, None), ("f32", CONTENT, "cf32", 4, 5.0),
    ])
    snaps = cap.snapshots(df, 8).collect()
    by = {}
    for s in snaps:
        by.setdefault(s.capture_id, []).append(s.length)
    assert "empty" not in by and sorted(by["exact"]) == [8, 8] and sorted(by["f32"]) == [5, 8, 8]
    cat = {r.capture_id: r.reason for r in cap.catalog(df).collect()}
    assert cat == {"empty": None, "exact": None, "upper": "unknown_format", "norate": "bad_sample_rate",
                   "nostart": "no_start_time", "f32": None}
    plan = {r.capture_id: (r.snapshots, r.first_time) for r in cap.snapshot_plan(df, 8).collect()}
    assert plan["empty"] == (0, None) and plan["exact"][0] == 2


def test_sizes_refused(spark):
    df = captures(spark, [("x2", CONTENT, "cs16", 2, 1000.0)])
    with pytest.raises(ValueError):
        cap.snapshots(df, 0)
    with pytest.raises(ValueError):
        cap.frame_records(df, 8, 0)


def test_round_trip(spark):
    df = captures(spark, [("x2", CONTENT, "cs16", 2, 1000.0), ("empty", b"", "cu8", 1, 0.0),
                          ("big", bytes(range(256)) * 3, "cf32", 7, 1.0)])
    got = {r.capture_id: r for r in round_trip(df, 9, 3, chunk_rows=4).collect()}
    assert all(r.round_trip_ok for r in got.values())
    assert got["x2"].snapshots == 3 and got["x2"].segments == 8 and got["x2"].complete == 3
    assert got["big"].content_sha256 == hashlib.sha256(bytes(range(256)) * 3).hexdigest()
    assert got["empty"].snapshots == 0


def test_snapshot_size_below_width_is_refused(spark):
    df = captures(spark, [("f32", CONTENT, "cf32", 4, 5.0)])
    with pytest.raises(Exception):
        cap.snapshots(df, 3).collect()
    plan = cap.snapshot_plan(df, 3).first()
    assert (plan.aligned_size, plan.snapshots) == (0, 0)
