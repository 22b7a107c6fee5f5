import os
import tempfile

from pyspark.sql import functions as F

from tidepool.operators.transfer import consume_frames, verified
from tidepool.operators.feeds import document_records
from tidepool.plans.runs import consume_and_store, copy_records, publish_captures, publish_feed_documents
from tidepool.schemas import CAPTURE, RECORD
from tidepool.sources.tables import read_table

from normalize import rows as normal_rows


def test_publish_then_consume_round_trip(spark):
    content = bytes(range(256)) * 5
    caps = spark.createDataFrame([("c1", "/c1", None, len(content), bytearray(content), "cs16", 4, 10.0),
                                  ("c2", "/c2", None, 3, bytearray(b"abc"), "cu8", 1, 0.0),
                                  ("c3", "/c3", None, 700, bytearray(bytes(700)), "cu8", 1, 0.0),
                                  ("c4", "/c4", None, 650, bytearray(b"q" * 650), "cu8", 1, 0.0),
                                  ("bad", "/b", None, 3, bytearray(b"abc"), "CU8", 1, 0.0)], CAPTURE)
    work = tempfile.mkdtemp(prefix="runs-test-")
    folder = os.path.join(work, "stream")
    first = publish_captures(spark, caps, folder, shards=1, snapshot_size=300, segment_size=64).count()
    again = publish_captures(spark, caps, folder, shards=1, snapshot_size=300, segment_size=64).count()
    assert first > 0 and again == 0
    recs = spark.read.parquet(folder).select(*[f.name for f in RECORD.fields])
    assert recs.count() == first
    store, rejects = os.path.join(work, "store"), os.path.join(work, "rejects")
    frames = consume_and_store(spark, recs, store, rejects).collect()
    assert frames and all(f.status == "complete" for f in frames)
    files = sorted(os.listdir(store))
    assert len(files) == 2 * len(frames)
    stamps = {f: os.stat(os.path.join(store, f)).st_mtime_ns for f in files}
    consume_and_store(spark, recs, store, rejects)
    assert {f: os.stat(os.path.join(store, f)).st_mtime_ns for f in sorted(os.listdir(store))} == stamps
    rebuilt = b"".join(open(os.path.join(store, f), "rb").read()
                       for f in sorted(files, key=lambda n: n) if f.endswith(".bin"))
    assert len(rebuilt) == len(content) + 3 + 700 + 650


def test_unsafe_ids_are_rejected_not_stored(spark):
    import hashlib
    import json
    from datetime import datetime, timezone

    body = b"xyz"
    # A made-up header whose id would escape the store folder.
    h = json.dumps({"payload": {"id": "../x", "segments": 1, "checksum": hashlib.sha256(body).hexdigest()}}).encode()
    t = datetime(2026, 3, 1, tzinfo=timezone.utc)
    recs = spark.createDataFrame([("rf-snapshots", "s", 1, "k", t, bytearray(h)),
                                  ("rf-snapshots", "s", 2, "k", t, bytearray(body))], RECORD)
    work = tempfile.mkdtemp(prefix="runs-test-")
    store, rejects = os.path.join(work, "store"), os.path.join(work, "rejects")
    consume_and_store(spark, recs, store, rejects)
    assert not os.path.exists(store) or os.listdir(store) == []
    assert [r.reason for r in spark.read.parquet(rejects).collect()] == ["unsafe_id"]
    assert normal_rows(verified(consume_frames(recs)).collect())


def test_documents_and_copied_records_read_back_and_a_rerun_adds_nothing(spark, small_dir):
    folder = os.path.join(tempfile.mkdtemp(prefix="runs-test-"), "stream")
    responses, records = read_table(spark, small_dir, "feed_responses"), read_table(spark, small_dir, "records")
    for _ in range(2):
        publish_feed_documents(spark, responses, folder)
        copy_records(spark, records, folder, shards=3)
    stored = spark.read.parquet(folder)
    docs = stored.where("stream = 'market-docs'").select("arrival_ts", "data").collect()
    assert normal_rows(docs) == normal_rows(document_records(responses).select(F.col("fetched_at").alias("arrival_ts"), "data").collect())
    copied = stored.where("stream = 'ops-text-copy'")
    texts = records.where("stream = 'ops-text'").dropDuplicates(["stream", "shard_id", "seq"])
    columns = ["partition_key", "arrival_ts", "data"]
    assert normal_rows(copied.select(*columns).collect()) == normal_rows(texts.select(*columns).collect())
    for shard in copied.groupBy("shard_id").agg(F.min("seq").alias("low"), F.max("seq").alias("high"), F.count_distinct("seq").alias("n")).collect():
        assert (shard.low, shard.high) == (1, shard.n)
    assert copied.select("partition_key", "shard_id").distinct().count() == copied.select("partition_key").distinct().count()
