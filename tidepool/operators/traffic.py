"""Record-stream health: per-shard traffic, per-minute throughput and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import record_text
from ..schemas import RECORD_KEY, SHARD
from .ordering import prior_max_within

# The write ceiling of one shard, in bytes per second.
SHARD_BYTES_PER_SECOND = 1024 * 1024


def traffic_summary(records: DataFrame) -> DataFrame:
    """Per shard: stored rows, distinct records, redeliveries, bytes and ranges.

    First one row per record key (partial aggregation collapses copies before the
    shuffle), then one row per shard.
    """
    per_record = records.groupBy(*RECORD_KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.octet_length("data")).alias("_bytes"),
        F.min("arrival_ts").alias("_first"),
        F.max("arrival_ts").alias("_last"),
    )
    per_shard = per_record.groupBy(*SHARD).agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.sum("_bytes").cast("long").alias("bytes"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min("_first").alias("first_arrival"),
        F.max("_last").alias("last_arrival"),
    )
    keys = records.select(*SHARD, "partition_key").distinct().groupBy(*SHARD).agg(
        F.count("partition_key").alias("partition_keys")
    )
    return per_shard.join(keys, on=SHARD, how="left").select(
        *SHARD, "rows", "records", (F.col("rows") - F.col("records")).alias("redelivered"), "bytes",
        "first_seq", "last_seq", "first_arrival", "last_arrival",
        F.coalesce("partition_keys", F.lit(0)).cast("long").alias("partition_keys"),
    )


def minute_throughput(records: DataFrame, ceiling: int = SHARD_BYTES_PER_SECOND) -> DataFrame:
    """Bytes and records per shard and minute, with the busiest second against the ceiling."""
    distinct = records.select(*RECORD_KEY, "arrival_ts", F.octet_length("data").alias("b")).dropDuplicates(RECORD_KEY)
    per_second = distinct.groupBy(*SHARD, F.date_trunc("second", "arrival_ts").alias("second")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("b").alias("sb")
    )
    per_minute = per_second.groupBy(*SHARD, F.date_trunc("minute", "second").alias("minute")).agg(
        F.sum("n").cast("long").alias("records"),
        F.sum("sb").cast("long").alias("bytes"),
        F.max("sb").cast("long").alias("peak_second_bytes"),
    )
    return per_minute.withColumn("over_ceiling", F.col("peak_second_bytes") > ceiling)


def out_of_order(records: DataFrame) -> DataFrame:
    """Records that arrived before some record sent earlier on the same shard."""
    distinct = records.select(*RECORD_KEY, "arrival_ts").dropDuplicates(RECORD_KEY)
    with_prior = prior_max_within(distinct, SHARD, "seq", "arrival_ts", name="prior_max")
    return with_prior.where(F.col("arrival_ts") < F.col("prior_max")).select(
        *RECORD_KEY, "arrival_ts", "prior_max",
        (F.unix_micros("prior_max") - F.unix_micros("arrival_ts")).alias("lag_us"),
    )


def decode_text(records: DataFrame) -> DataFrame:
    """Each distinct record's bytes as UTF-8 text (null when invalid) and a validity flag."""
    distinct = records.select(*RECORD_KEY, "data").dropDuplicates(RECORD_KEY)
    t = record_text("data")
    return distinct.select(*RECORD_KEY, t.alias("text"), t.isNotNull().alias("valid"))


def stream_texts(records: DataFrame, stream: str) -> DataFrame:
    """Distinct valid-UTF-8 records of one stream with their text and arrival time."""
    distinct = records.where(F.col("stream") == stream).select(*RECORD_KEY, "arrival_ts", "data").dropDuplicates(RECORD_KEY)
    return distinct.select(*RECORD_KEY, "arrival_ts", record_text("data").alias("text")).where(F.col("text").isNotNull())
