import hashlib
import json

import pytest
from pyspark.sql import functions as F

from tidepool.functions.json import integer_member, is_object, spaced_json, strict_json, string_member
from tidepool.functions.snapshot import (
    aligned_size, ceil_div, epoch_to_timestamp, is_safe_id, sample_width, snapshot_id, snapshot_time,
)
from tidepool.functions.text import record_text, split_space, split_whitespace


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first().r


def test_tokenizers(spark):
    assert one(spark, split_space("v"), "a  b ") == ["a", "", "b", ""]
    assert one(spark, split_whitespace("v"), "a  b ") == ["a", "b"]
    assert one(spark, split_space("v"), "") == [""]
    assert one(spark, split_whitespace("v"), "") == []
    assert one(spark, split_space("v"), "a\tb\nc") == ["a\tb\nc"]
    assert one(spark, split_whitespace("v"), "a\tb\nc") == ["a", "b", "c"]
    assert one(spark, split_whitespace("v"), "x　y z w") == ["x", "y", "z", "w"]


def test_record_text(spark):
    assert one(spark, record_text("v"), bytearray("héllo".encode()), "v binary") == "héllo"
    # Invalid UTF-8, made up for the test.
    assert one(spark, record_text("v"), bytearray(b"\xc3\x28"), "v binary") is None
    assert one(spark, record_text("v"), bytearray(b""), "v binary") == ""


def test_strict_json(spark):
    cases = {'{"a": 1}': True, '  {"a": 1}  ': True, '{"a":1} x': False, "{'a': 1}": False,
             '{"a":1}, {"b":2}': False, "1] , [2": False, "": False, "5": True, '"s"': True, "null": True}
    for text, ok in cases.items():
        assert (one(spark, strict_json("v"), text) is not None) == ok, text


def test_typed_members(spark):
    doc = '{"payload": {"id": "x", "segments": 5, "f": 5.0, "s": "5", "n": 7}}'
    df = spark.createDataFrame([(doc,)], "v string").select(strict_json("v").alias("j"))
    r = df.select(
        string_member("j", "$.payload.id").alias("id"), integer_member("j", "$.payload.segments").alias("seg"),
        integer_member("j", "$.payload.f").alias("f"), integer_member("j", "$.payload.s").alias("s"),
        string_member("j", "$.payload.n").alias("n"), is_object("j").alias("o"),
    ).first()
    assert (r.id, r.seg, r.f, r.s, r.n, r.o) == ("x", 5, None, None, None, True)


def test_spaced_json(spark):
    compact = '{"a":"x, y: z","b":[1,2],"c":{"d":"q\\"r,"}}'
    spaced = one(spark, spaced_json("v"), compact)
    assert spaced == '{"a": "x, y: z", "b": [1, 2], "c": {"d": "q\\"r,"}}'
    assert json.loads(spaced) == json.loads(compact)


def test_snapshot_math(spark):
    # At 50 samples a second and 4 bytes a sample, 1,000 bytes take 5 seconds.
    df = spark.createDataFrame([("cf32", 900.5)], "f string, t double")
    r = df.select(
        sample_width("f").alias("w"),
        aligned_size(F.lit(1003), sample_width("f")).alias("a"),
        ceil_div(F.lit(1000), F.lit(300)).alias("n"),
        snapshot_time("t", F.lit(1000), sample_width("f"), F.lit(50)).alias("t2"),
    ).first()
    assert (r.w, r.a, r.n, r.t2) == (4, 1000, 4, 905.5)


def test_widths_and_sizes(spark):
    df = spark.createDataFrame([(f,) for f in ["cu8", "cs8", "cs16", "cf32", "CS16", " cs16", "x", None]], "f string")
    assert [r.w for r in df.select(sample_width("f").alias("w")).collect()] == [1, 1, 2, 4, None, None, None, None]
    assert one(spark, ceil_div(F.lit(0), F.lit(3)), 1) == 0
    assert one(spark, ceil_div(F.lit(7), F.lit(3)), 1) == 3


def test_timestamps_round_to_microseconds(spark):
    r = one(spark, F.unix_micros(epoch_to_timestamp("v")), 1.0000015, "v double")
    assert r == 1000002


def test_snapshot_ids_stable_and_safe(spark):
    df = spark.createDataFrame([("c|1", 1.5, 0), ("c", 1.5, 8), ("c", 1.5, 0), ("c|1", 1.5, 0)], "c string, t double, o long")
    ids = [r.i for r in df.select(snapshot_id("c", "t", "o").alias("i")).collect()]
    assert ids[0] == ids[3] and len(set(ids)) == 3
    assert all(len(i) == 36 and i.count("-") == 4 for i in ids)
    flags = spark.createDataFrame([("ok-1_A",), ("../x",), ("a b",), ("",), (None,)], "v string")
    assert [r.s for r in flags.select(is_safe_id("v").alias("s")).collect()] == [True, False, False, False, False]


def test_checksum_helper(spark):
    payload = bytes(range(0x80, 0x88))
    got = one(spark, F.sha2("v", 256), bytearray(payload), "v binary")
    assert got == hashlib.sha256(payload).hexdigest()


def test_ids_that_are_safe_as_file_names(spark):
    from tidepool.functions.snapshot import is_safe_id
    from tidepool.sinks.files import UnsafeName, safe_file_name

    ids = ["a-B_9", "abc\n", "a b", "", None]
    rows = spark.createDataFrame([(i,) for i in ids], "id string").select(is_safe_id("id").alias("safe")).collect()
    assert [r.safe for r in rows] == [True, False, False, False, False]
    for name in ids[1:]:
        with pytest.raises(UnsafeName):
            safe_file_name(name, ".bin")


def test_hours_do_not_follow_the_session_time_zone(spark):
    from tidepool.functions.time import utc_hour

    df = spark.sql("select timestamp_seconds(1772326799) as t")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert df.select(F.unix_seconds(utc_hour("t"))).first()[0] == 1772326799 // 3600 * 3600
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
