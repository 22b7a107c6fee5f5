"""Swallowed snapshots, recordings and price bars against plain models on small made-up rows."""

import hashlib
import json
import random
from datetime import datetime, timedelta, timezone

import pytest

from tidepool.operators import recovery
from tidepool.operators.coverage import FRAME_KEY, merge_intervals, recording_parts, signal_coverage
from tidepool.operators.feeds import price_bars
from tidepool.operators.recovery import recover_snapshots
from tidepool.operators.transfer import consume_frames
from tidepool.schemas import RECORD
from tidepool.sinks.recordings import write_recordings

START = datetime(2026, 3, 5, tzinfo=timezone.utc)


def header(name, parts, segments=None, checksum=None, **meta):
    """A made-up snapshot header for ``parts``."""
    digest = hashlib.sha256(b"".join(parts)).hexdigest() if checksum is None else checksum
    return json.dumps({"payload": {"id": name, "segments": segments or len(parts), "checksum": digest, "meta": meta}}).encode()


def record_table(spark, shards):
    rows = [(s, shard, 10 * i + 5, f"node-{shard}", START + timedelta(seconds=i), bytearray(data))
            for (s, shard), datas in shards.items() for i, data in enumerate(datas)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows + rows[:4], RECORD)


@pytest.mark.parametrize("block", [1, 2, 256])
def test_swallowed_snapshots_come_back(spark, monkeypatch, block):
    monkeypatch.setattr(recovery.claimed_records, "__defaults__", (block,))
    a, b, c = [b"a1", b"a2", b"a3"], [b"b1", b"b2"], [b"c1"]
    inner = header("inner", c)
    outer = [inner, *c, b"o3"]
    shard_1 = [
        # Two segments of the first frame are lost, so it swallows what follows: three claims that overlap.
        header("broken", [b"x"] * 2, segments=8, checksum="0"), b"x", header("outer", outer), *outer, header("b", b), *b,
        header("a", a), *a, header("late", [b"z"], segments=1 << 60), b"z",
    ]
    shard_2 = [header("lost", [b"y"] * 3, segments=4, checksum="1"), header("a", a), *a, header("b", b), *b, header("b2", b), b"b1"]
    records = record_table(spark, {("rf-snapshots", "1"): shard_1, ("rf-snapshots", "2"): shard_2, ("other", "1"): shard_1})
    found = {r.snapshot_id: r for r in recover_snapshots(records, chunk_rows=4).collect()}
    accepted = {r.snapshot_id for r in consume_frames(records).where("accepted").collect()}
    assert accepted == {"a", "b"} and set(found) == {"outer", "inner"}
    assert bytes(found["outer"].payload) == b"".join(outer) and bytes(found["inner"].payload) == b"c1"
    assert (found["outer"].attempt, found["outer"].lost_in, found["outer"].bytes) == (25, 5, len(b"".join(outer)))
    assert found["inner"].header == inner.decode() and found["inner"].attempt == 35


def test_damaged_snapshots_are_repaired(spark):
    parts = {name: [f"{name}{i}".encode() for i in range(4)] for name in ("foreign", "swapped", "last", "good", "torn")}
    head = {name: header(name, own) for name, own in parts.items()}
    f, w, t, g = (parts[x] for x in ("foreign", "swapped", "torn", "good"))
    shard_1 = [head["foreign"], f[0], b"?", *f[1:], head["swapped"], w[0], w[2], w[1], w[3], head["good"], g[1], g[0], *g[2:], head["torn"], *t[:3], b"!"]
    shard_2 = [head["good"], *g, head["last"], *parts["last"][:2], parts["last"][3], parts["last"][2]]
    records = record_table(spark, {("rf-snapshots", "1"): shard_1, ("rf-snapshots", "2"): shard_2})
    found = {r.snapshot_id: (r.fault, r.position, bytes(r.payload)) for r in recovery.repair_snapshots(records).collect()}
    assert found == {
        "foreign": ("foreign_record", 1, b"".join(f)), "swapped": ("swapped_segments", 1, b"".join(w)), "last": ("swapped_segments", 2, b"".join(parts["last"]))
    }


def sweep(intervals, tolerance=1):
    out = []
    for start, end, size in sorted(intervals):
        if out and start <= out[-1][1] + tolerance:
            out[-1][1:4] = [max(out[-1][1], end), out[-1][2] + 1, out[-1][3] + size]
        else:
            out.append([start, end, 1, size, start - out[-1][1] if out else None])
    return [tuple(x) for x in out]


@pytest.mark.parametrize("bucket_rows", [3, 1000])
def test_merged_intervals_equal_a_sweep(spark, bucket_rows):
    draw = random.Random(bucket_rows)
    groups = {}
    for name, longest in (("a", 3), ("b", 30), ("c", 0), (None, 5)):
        starts = [draw.randrange(200) for _ in range(60)]
        groups[name] = [(s, s + draw.randint(0, longest), draw.randrange(9)) for s in starts] + [(500, 900, 1), (501, 502, 1), (901, 905, 1), (907, 907, 1)]
    rows = [(g, *x) for g, own in groups.items() for x in own]
    found = merge_intervals(spark.createDataFrame(rows, "g string, start long, end long, bytes long"), ["g"], bucket_rows=bucket_rows).collect()
    for name, own in groups.items():
        if name is not None:
            assert sorted((r.start, r.end, r.snapshots, r.bytes, r.gap) for r in found if r.g == name) == sweep(own)


def counted_rows(df):
    """``df`` and an accumulator of the rows that were worked out for it."""
    rows = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            rows.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), rows


def test_intervals_are_worked_out_once(spark):
    intervals, rows = counted_rows(spark.createDataFrame([("a", 0, 5, 1), ("a", 3, 9, 1), ("a", 20, 21, 1), ("b", 0, 1, 1)], "g string, start long, end long, bytes long"))
    assert merge_intervals(intervals, ["g"], bucket_rows=2).count() == 3
    assert rows.value == 4


def test_recordings_of_senders(spark):
    meta = {"sample_rate": 4, "format": "cs16"}
    frames = []
    # Eight bytes at four samples of two bytes a second cover one second.
    for name, at, more in (("1", 100.0, {}), ("2", 101.0, {}), ("3", 100.5, {}), ("4", 103.25, {}), ("5", 1.0, {"format": "CS16"}), ("6", "7", {}), ("7", 5.0, {"sample_rate": 0})):
        part = name.encode() * 8
        frames += [header(name, [part], timestamp=at, **{**meta, **more}), part]
    records = record_table(spark, {("rf-snapshots", "1"): frames})
    found = signal_coverage(consume_frames(records, with_payload=False), records).orderBy("start_time").collect()
    seconds = lambda t: t.replace(tzinfo=timezone.utc).timestamp() if t.tzinfo is None else t.timestamp()
    assert [(r.sender, seconds(r.start_time), seconds(r.end_time), r.snapshots, r.bytes, r.gap_us) for r in found] == [
        ("node-1", 100.0, 102.0, 3, 24, None), ("node-1", 103.25, 104.25, 1, 8, 1_250_000)
    ]


@pytest.mark.parametrize("bucket_rows", [2, 1000])
def test_recordings_become_files_once(spark, tmp_path, bucket_rows):
    # Eight bytes cover one second. Made-up snapshots: (id, start, bytes)
    sent = [("a", 10.0, b"a" * 8), ("b", 11.000001, b"b" * 8), ("again", 11.000001, b"c" * 8), ("short", 11.000001, b"d" * 4), ("e", 12.0, b"e" * 16),
            ("inside", 13.0, b"f" * 8), ("g", 14.0, b"g" * 2), ("h", 14.250002, b"h" * 8)]
    records = record_table(spark, {("rf-snapshots", "1"): [
        x for name, at, part in sent for x in (header(name, [part], timestamp=at, sample_rate=4, format="cs16"), part)]})
    frames = consume_frames(records)
    parts = recording_parts(frames, records, bucket_rows).join(frames.select(*FRAME_KEY, "payload"), FRAME_KEY).checkpoint()
    folder = tmp_path / "recordings"
    wanted = {(10.0, 14.0, 3): b"a" * 8 + b"b" * 8 + b"e" * 16, (13.0, 14.25, 2): b"f" * 8 + b"g" * 2, (14.250002, 15.250002, 1): b"h" * 8}
    files = []
    for _ in range(2):
        found = write_recordings(parts, str(folder)).selectExpr("unix_micros(start_time) s", "unix_micros(end_time) e", "snapshots", "bytes", "checksum").collect()
        assert sorted(tuple(r) for r in found) == sorted(
            (round(s * 1e6), round(e * 1e6), n, len(data), hashlib.sha256(data).hexdigest()) for (s, e, n), data in wanted.items())
        files.append({f.name: (f.stat().st_mtime_ns, f.stat().st_ino) for f in folder.iterdir() if not f.name.endswith(".crc")})
    assert files[0] == files[1] and len(files[0]) == 6
    assert {f.read_bytes() for f in folder.glob("*.iq")} == set(wanted.values())
    described = [json.loads(f.read_text()) for f in folder.glob("*.json")]
    assert {(d["sender"], d["format"], d["sample_rate"], d["file_start"]) for d in described} == {("node-1", "cs16", 4, round(s * 1e6)) for s, _, _ in wanted}


def test_price_bars(spark):
    history = [("A", 3600, 5.0), ("A", 3700, 9.0), ("A", 7199, 2.0), ("A", 7200, 3.0), ("A", 90_000, 4.0), ("a", 0, 1.0), ("A", 90_001, None),
               ("A", 90_002, float("nan")), ("A", 90_003, float("inf")), ("A", -1, 1.0), ("A", 253402300800, 1.0)]
    found = price_bars(spark.createDataFrame(history, "symbol string, updated long, price double")).selectExpr("symbol", "unix_seconds(hour)", "open", "high", "low", "close", "updates", "prior_close")
    assert {tuple(r) for r in found.collect()} == {
        ("A", 3600, 5.0, 9.0, 2.0, 2.0, 3, None), ("A", 7200, 3.0, 3.0, 3.0, 3.0, 1, 2.0), ("A", 90_000, 4.0, 4.0, 4.0, 4.0, 1, 3.0), ("a", 0, 1.0, 1.0, 1.0, 1.0, 1, None)
    }


def test_price_bars_work_out_the_history_once(spark):
    history, rows = counted_rows(spark.createDataFrame([("A", 0, 5.0), ("A", 3600, 9.0), (None, 3600, 1.0), ("B", 7200, 3.0)], "symbol string, updated long, price double"))
    found = {(r.symbol, r.close, r.prior_close) for r in price_bars(history).collect()}
    assert found == {("A", 5.0, None), ("A", 9.0, 5.0), ("B", 3.0, None)}
    assert rows.value == 4
