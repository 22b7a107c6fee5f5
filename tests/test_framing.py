import hashlib
import json
import random
from datetime import datetime, timedelta, timezone

import pytest

from tidepool.operators.transfer import consume_frames, frame_labels, verified
from tidepool.schemas import RECORD

from framing_model import consume as model_consume

EPOCH = datetime(2026, 3, 1, tzinfo=timezone.utc)

# The 21-byte capture 0x80..0x94 cut into 8-byte snapshots of 3-byte segments.
CAPTURE = bytes(range(0x80, 0x95))
SNAPS = {"A": CAPTURE[0:8], "B": CAPTURE[8:16], "C": CAPTURE[16:21]}


def header(name, payload, sid=None, segments=None, length=None, checksum=True):
    body = {"id": sid or name, "length": len(payload) if length is None else length,
            "segments": segments if segments is not None else -(-len(payload) // 3),
            "meta": {"timestamp": 1000.0, "sample_rate": 2, "format": "cs16"}}
    if checksum:
        body["checksum"] = hashlib.sha256(payload).hexdigest()
    return json.dumps({"source": "test", "payload": body}).encode()


def segs(name):
    p = SNAPS[name]
    return [p[i:i + 3] for i in range(0, len(p), 3)]


H = {n: header(n, p) for n, p in SNAPS.items()}
S = {n: segs(n) for n in SNAPS}


def to_rows(datas, shard="s0", stream="rf-snapshots", start=10, step=7, arrivals=None):
    rows = []
    for i, d in enumerate(datas):
        arr = EPOCH + timedelta(seconds=(arrivals[i] if arrivals else i))
        rows.append((stream, shard, start + i * step, "k", arr, bytearray(d)))
    return rows


def run(spark, rows, chunk_rows=3, timeout=None):
    df = spark.createDataFrame(rows, RECORD)
    out = verified(consume_frames(df, chunk_rows=chunk_rows, timeout_seconds=timeout)).collect()
    return sorted((r.asDict() for r in out), key=lambda r: (r["shard_id"], r["attempt"]))


def by_id(frames):
    return {(f["snapshot_id"], f["attempt"]): f["status"] for f in frames}


def test_clean(spark):
    rows = to_rows([H["A"], *S["A"], H["B"], *S["B"], H["C"], *S["C"]])
    frames = run(spark, rows)
    assert [f["status"] for f in frames] == ["complete"] * 3
    assert all(f["accepted"] for f in frames)


def test_joined_mid_frame_and_noise(spark):
    rows = to_rows([S["A"][1], S["A"][2], b"junk", b'{"a":1}', b"5", b"[1]", H["C"], *S["C"]])
    frames = run(spark, rows)
    assert [(f["snapshot_id"], f["status"]) for f in frames] == [("C", "complete")]


def test_flipped_swapped_lost_and_foreign(spark):
    # Deliberately corrupted segment bytes, made up for the test.
    flipped = bytes([S["A"][1][0] ^ 1]) + S["A"][1][1:]
    rows = to_rows([H["A"], S["A"][0], flipped, S["A"][2], H["C"], *S["C"]], shard="flip")
    rows += to_rows([H["A"], S["A"][1], S["A"][0], S["A"][2]], shard="swap")
    rows += to_rows([H["A"], S["A"][0], S["A"][2], H["B"], *S["B"], H["C"], *S["C"]], shard="lost")
    rows += to_rows([H["C"], S["C"][0], b'{"a":1}', S["C"][1]], shard="foreign")
    frames = run(spark, rows)
    got = {(f["shard_id"], f["snapshot_id"]): f["status"] for f in frames}
    assert got[("flip", "A")] == "checksum_failure" and got[("flip", "C")] == "complete"
    assert got[("swap", "A")] == "checksum_failure"
    assert got[("lost", "A")] == "checksum_failure" and ("lost", "B") not in got and got[("lost", "C")] == "complete"
    assert got[("foreign", "C")] == "checksum_failure"


def test_payload_that_is_a_header(spark):
    hd = json.dumps({"source": "t", "payload": {"id": "D", "segments": 1,
                                                "checksum": hashlib.sha256(H["A"]).hexdigest()}}).encode()
    frames = run(spark, to_rows([hd, H["A"]]))
    assert [(f["snapshot_id"], f["status"]) for f in frames] == [("D", "complete")]


def test_wrong_length_truncated_and_bad_counts(spark):
    rows = to_rows([header("C", SNAPS["C"], length=999), *S["C"]], shard="len")
    rows += to_rows([H["A"], S["A"][0], S["A"][1]], shard="trunc")
    zero = header("Z", b"", segments=0)
    neg = header("N", b"", segments=-2)
    frac = json.dumps({"payload": {"id": "F", "segments": 1.5}}).encode()
    text = json.dumps({"payload": {"id": "T", "segments": "2"}}).encode()
    single = b"{'payload': {'id': 'Q', 'segments': 1}}"
    rows += to_rows([b"5", b"[1]", zero, neg, frac, text, single, H["C"], *S["C"]], shard="bad")
    frames = run(spark, rows)
    got = {(f["shard_id"], f["snapshot_id"]): f["status"] for f in frames}
    assert got == {("len", "C"): "complete", ("trunc", "A"): "incomplete", ("bad", "C"): "complete"}


def test_replay_and_resend(spark):
    # A deliberately corrupted first copy, made up for the test.
    bad = bytes([S["C"][0][0] ^ 0xFF]) + S["C"][0][1:]
    rows = to_rows([H["C"], *S["C"], H["C"], *S["C"]], shard="replay")
    rows += to_rows([H["B"], bad, *S["B"][1:], H["B"], *S["B"]], shard="resend", start=1000)
    frames = run(spark, rows)
    replay = [f for f in frames if f["shard_id"] == "replay"]
    assert [f["accepted"] for f in replay] == [True, False]
    resend = [f for f in frames if f["shard_id"] == "resend"]
    assert [(f["status"], f["accepted"]) for f in resend] == [("checksum_failure", False), ("complete", True)]


def test_missing_checksum_is_a_failure(spark):
    frames = run(spark, to_rows([header("C", SNAPS["C"], checksum=False), *S["C"]]))
    assert [(f["status"], f["checksum_expected"]) for f in frames] == [("checksum_failure", None)]


def test_duplicate_rows_count_once(spark):
    rows = to_rows([H["C"], *S["C"]])
    frames = run(spark, rows + rows[:2])
    assert [f["status"] for f in frames] == ["complete"]


@pytest.mark.parametrize("timeout", [None, 60])
def test_a_claim_of_far_more_segments_than_follow(spark, timeout):
    # A made-up header with an absurd segment count takes what follows and nothing more.
    rows = to_rows([header("A", SNAPS["A"], segments=10**12), *S["A"], H["B"], *S["B"]])
    frames = run(spark, rows, timeout=timeout)
    assert [(f["snapshot_id"], f["status"], f["segments_received"]) for f in frames] == [("A", "incomplete", 7)]


def test_a_header_behind_much_white_space(spark):
    frames = run(spark, to_rows([b" " * 200 + H["C"], *S["C"]]))
    assert [f["status"] for f in frames] == ["complete"]


def test_labels(spark):
    rows = to_rows([b"junk", H["C"], *S["C"], b"tail"])
    df = spark.createDataFrame(rows, RECORD)
    labels = sorted(frame_labels(df, chunk_rows=2).collect(), key=lambda r: r.seq)
    assert [(r.kind, r.segment_index) for r in labels] == [
        ("skipped", None), ("header", -1), ("segment", 0), ("segment", 1), ("skipped", None)]


def _random_stream(rng, shard, n_frames):
    datas = []
    for k in range(n_frames):
        payload = bytes(rng.randrange(256) for _ in range(rng.randrange(1, 12)))
        seg = rng.choice([1, 2, 4])
        parts = [payload[i:i + seg] for i in range(0, len(payload), seg)]
        sid = f"{shard}-{k % 4}"
        h = json.dumps({"payload": {"id": sid, "segments": len(parts),
                                    "checksum": hashlib.sha256(payload).hexdigest()}}).encode()
        roll = rng.random()
        if roll < 0.1:
            parts = parts[:-1]
        elif roll < 0.2 and parts:
            parts[0] = b"\xff" + parts[0][1:]
        elif roll < 0.3:
            parts.insert(0, h)
        datas.append(h)
        datas.extend(parts)
        if rng.random() < 0.2:
            datas.append(rng.choice([b"junk", b'{"x": 1}', b"\xc3\x28", b""]))
    return datas


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("timeout", [None, 2.5])
def test_matches_sequential_model(spark, seed, timeout):
    rng = random.Random(seed)
    rows = []
    for s in range(3):
        datas = _random_stream(rng, f"s{s}", 12)
        arrivals = []
        t = 0.0
        for _ in datas:
            t += rng.choice([0.5, 1.0, 1.0, 3.0, -1.0])
            arrivals.append(t)
        rows += to_rows(datas, shard=f"s{s}", start=5 + s, step=rng.choice([1, 3]), arrivals=arrivals)
    model_in = [(r[0], r[1], r[2], int(round((r[4] - EPOCH).total_seconds() * 1e6)), bytes(r[5])) for r in rows]
    expected = model_consume(model_in, None if timeout is None else int(timeout * 1e6))
    keys = ["stream", "shard_id", "attempt", "snapshot_id", "segments_expected", "segments_received",
            "bytes_received", "checksum_expected", "checksum_actual", "status", "accepted"]
    want = sorted(tuple(f[k] for k in keys) for f in expected)
    for chunk in (2, 1 << 20):
        got = sorted(tuple(f[k] for k in keys) for f in run(spark, rows, chunk_rows=chunk, timeout=timeout))
        assert got == want
