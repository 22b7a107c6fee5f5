"""Reading on from saved positions, and reports over frames, against plain Python on made-up rows."""

import hashlib
from datetime import datetime, timedelta, timezone

import pytest

from tidepool.operators import transfer
from tidepool.plans.runs import resume_and_save_positions
from tidepool.schemas import RECORD
from tidepool.sources import records as src

START = datetime(2026, 3, 9, 11, 59, tzinfo=timezone.utc)


@pytest.fixture
def table(spark, tmp_path):
    rows = [(s, h, i, "k", START + timedelta(seconds=i), bytearray(b"x" * i)) for s in ("a", "b") for h in ("1", "2", "3") for i in range(1, 9)]
    spark.createDataFrame(rows + rows[:5], RECORD).write.parquet(f"{tmp_path}/records.parquet")
    return spark.read.parquet(f"{tmp_path}/records.parquet")


def positions(spark):
    saved = [("app", "a", "1", 5), ("app", "a", "2", 99), ("other", "a", "3", 8), ("app", "b", "9", 1)]
    return spark.createDataFrame([(*x, START) for x in saved], "app_name string, stream string, shard_id string, seq long, saved_at timestamp")


@pytest.mark.parametrize("most", [500, 1])
def test_reading_goes_on_after_saved_positions(spark, table, monkeypatch, capsys, most):
    monkeypatch.setattr(src, "FILTER_POSITIONS", most)
    left = src.resume(table, positions(spark), "app")
    done = {("a", "1"): 5, ("a", "2"): 99}
    assert {(r.stream, r.shard_id, r.seq) for r in left.collect()} == {
        (s, h, i) for s in "ab" for h in "123" for i in range(1, 9) if i > done.get((s, h), 0)
    }
    left.explain("formatted")
    pushed = [x for x in capsys.readouterr().out.splitlines() if "PushedFilters" in x]
    assert any("GreaterThan(seq,5)" in x for x in pushed) == (most == 500)


def test_a_second_run_has_nothing_left(spark, table, tmp_path):
    assert resume_and_save_positions(spark, table, f"{tmp_path}/positions").count() == 48
    assert resume_and_save_positions(spark, table, f"{tmp_path}/positions").count() == 0


def test_one_shard_is_selected(table):
    assert {(r.stream, r.shard_id) for r in src.select_shard(table, "a", "2").collect()} == {("a", "2")}
    assert src.select_shard(table, "b").select("shard_id").distinct().count() == 3


def test_reports_over_frames(spark):
    at = lambda s: START + timedelta(seconds=s)
    frames = spark.createDataFrame(
        [("s", "1", 1, "x", "complete", True, 10, at(0), at(4), at(-9), "h"), ("s", "1", 5, "x", "complete", False, 10, at(70), at(71), None, "h"),
         ("s", "1", 9, "../y", "complete", True, 3, at(80), at(80), at(0), "h"), ("s", "2", 2, "z", "checksum_failure", False, 7, at(1), at(2), at(0), "h"),
         ("s", "2", 4, "z", "incomplete", False, 1, at(1), at(2), at(0), "h")],
        "stream string, shard_id string, attempt long, snapshot_id string, status string, accepted boolean, bytes_received long, "
        "header_arrival timestamp, last_arrival timestamp, signal_time timestamp, header string",
    )
    late = {r.snapshot_id: (r.frame_us, r.delay_us) for r in transfer.transfer_latency(frames).collect()}
    assert late == {"x": (4_000_000, 9_000_000), "../y": (0, 80_000_000)}
    rejected = {(r.snapshot_id, r.attempt): r.reason for r in transfer.snapshot_rejects(frames).collect()}
    assert rejected == {("x", 5): "superseded", ("../y", 9): "unsafe_id", ("z", 2): "checksum_failure", ("z", 4): "incomplete"}
    hours = sorted(tuple(r)[3:] for r in transfer.status_summary(frames).collect())
    assert hours == [(1, 1, 0, 0, 10), (2, 0, 1, 1, 0), (2, 2, 0, 0, 13)]
    attempts = {r.snapshot_id: tuple(r)[1:] for r in transfer.attempt_history(frames).collect()}
    assert attempts == {"x": (2, 2, 0, 0, 1, 1), "../y": (1, 1, 0, 0, 9, 9), "z": (2, 0, 1, 1, 2, None)}


def test_duplicate_payloads_and_manifest_merge(spark):
    digest = hashlib.sha256(b"p").hexdigest()
    accepted = spark.createDataFrame(
        [("a", digest, 1, "new a", True), ("b", digest, 1, "new b", True), ("c", "0", 2, "c", True), ("d/", "1", 2, "d", False)],
        "snapshot_id string, checksum string, bytes long, header string, safe boolean",
    )
    assert [tuple(r) for r in transfer.duplicate_payloads(accepted).collect()] == [(digest, ["a", "b"], 2, 1)]
    stored = spark.createDataFrame([("a", "old/a.json", "old a"), ("d/", "store/d/.json", "old d")], "snapshot_id string, path string, body string")
    merged = {tuple(r) for r in transfer.merge_manifest_store(stored, accepted).collect()}
    assert merged == {("a", "store/a.json", "new a", "replaced"), ("b", "store/b.json", "new b", "added"), ("c", "store/c.json", "c", "added"), ("d/", "store/d/.json", "old d", "kept")}
