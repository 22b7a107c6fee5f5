"""Declared schemas of the tables this library reads and writes."""

from pyspark.sql import types as T

RECORD = T.StructType([
    T.StructField("stream", T.StringType()),
    T.StructField("shard_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("data", T.BinaryType()),
])

RECORD_KEY = ["stream", "shard_id", "seq"]
SHARD = ["stream", "shard_id"]

CAPTURE = T.StructType([
    T.StructField("capture_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("format", T.StringType()),
    T.StructField("sample_rate", T.LongType()),
    T.StructField("start_time", T.DoubleType()),
])

FEED_RESPONSE = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

LINES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

VERIFIED = T.StructType([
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
    T.StructField("accepted", T.BooleanType()),
])

VERIFIED_COLUMNS = [f.name for f in VERIFIED.fields]
