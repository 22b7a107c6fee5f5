"""Landed record streams: schema enforcement, validation, de-duplication, shard selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import RECORD, RECORD_KEY, SHARD


class SchemaMismatch(ValueError):
    """Raised when an input does not carry the declared record schema."""


def enforce_schema(df: DataFrame, schema=RECORD) -> DataFrame:
    """Return ``df`` projected to ``schema``; refuse inputs with other names or types."""
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in have]
    wrong = [f.name for f in schema.fields if f.name in have and have[f.name] != f.dataType]
    if missing or wrong:
        raise SchemaMismatch(f"records schema mismatch: missing={missing} wrong_type={wrong}")
    return df.select(*[f.name for f in schema.fields])


def read_records(spark: SparkSession, path: str, fmt: str = "parquet", streaming: bool = False,
                 **options) -> DataFrame:
    """Read a record table or stream under the declared schema.

    ``fmt`` and ``options`` pass through to the reader, so a deployment can bring its
    own stream connector; Parquet folders are the default.
    """
    if streaming:
        reader = spark.readStream.format(fmt).schema(RECORD)
    else:
        reader = spark.read.format(fmt)
    for key, value in options.items():
        reader = reader.option(key, value)
    return enforce_schema(reader.load(path))


def invalid_reason() -> F.Column:
    """Why a record row is invalid: the first null column, else null."""
    reason = None
    for name in [f.name for f in RECORD.fields]:
        cond = F.col(name).isNull()
        reason = F.when(cond, F.lit(f"null_{name}")) if reason is None else reason.when(cond, F.lit(f"null_{name}"))
    return reason


def validate_records(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into (valid distinct records, quarantined rows with a reason).

    Rows equal in (stream, shard_id, seq) are copies of one record: the landing may
    deliver a record twice. Validity is decided before de-duplication, so a null
    column never hides a valid copy.
    """
    df = enforce_schema(df)
    tagged = df.withColumn("reason", invalid_reason())
    valid = tagged.where(F.col("reason").isNull()).drop("reason").dropDuplicates(RECORD_KEY)
    quarantine = tagged.where(F.col("reason").isNotNull())
    return valid, quarantine


def distinct_records(df: DataFrame, *cols: str) -> DataFrame:
    """Distinct records projected to the key plus ``cols`` (computed before the shuffle).

    Selecting first lets a job that only needs, say, the byte length shuffle a long
    instead of the record bytes.
    """
    extra = [c for c in cols if c not in RECORD_KEY]
    return df.select(*RECORD_KEY, *extra).dropDuplicates(RECORD_KEY)


def select_shard(df: DataFrame, stream: str, shard_id: str | None = None) -> DataFrame:
    """Records of one stream, optionally one shard; both compared exactly.

    With a folder written by ``sinks.records.write_records`` these predicates prune
    partitions, otherwise they are pushed into the Parquet scan.
    """
    cond = F.col("stream") == stream
    if shard_id is not None:
        cond = cond & (F.col("shard_id") == shard_id)
    return df.where(cond)


def after_positions(records: DataFrame, positions: DataFrame, app_name: str) -> DataFrame:
    """Records past an application's saved per-shard read position.

    Positions hold at most one row per (app, stream, shard) - a handful per shard - so
    the join is small; adaptive execution broadcasts it when its measured size allows.
    Shards with no saved position are read from their first record.
    """
    saved = (
        positions.where(F.col("app_name") == app_name)
        .groupBy(*SHARD)
        .agg(F.max("seq").alias("saved_seq"))
    )
    joined = records.join(saved, on=SHARD, how="left")
    return joined.where(F.col("saved_seq").isNull() | (F.col("seq") > F.col("saved_seq"))).drop("saved_seq")


#: Most saved positions that are written into a filter; with more of them, records are joined with the positions.
FILTER_POSITIONS = 500


def resume(records: DataFrame, positions: DataFrame, app_name: str) -> DataFrame:
    """``records`` that an application still has to process, as ``after_positions`` has them.

    Its positions become part of the scan's filter, so files and row groups with nothing
    but processed records aren't read.
    """
    saved = positions.where(F.col("app_name") == app_name).groupBy(*SHARD).agg(F.max("seq").alias("seq")).limit(FILTER_POSITIONS + 1).collect()
    if len(saved) > FILTER_POSITIONS:
        return after_positions(records, positions, app_name)
    for row in saved:
        done = (F.col("stream") == row["stream"]) & (F.col("shard_id") == row["shard_id"]) & (F.col("seq") <= row["seq"])
        records = records.where(~done)
    return records


def consumer_lag(records: DataFrame, positions: DataFrame) -> DataFrame:
    """How far every application is behind on each shard of the streams that it has positions for.

    A shard without a position counts as unread, one without records as done. ``lag_us`` is
    the time between the oldest waiting arrival and the latest one of the shard.
    """
    narrow = distinct_records(records.withColumn("bytes", F.octet_length("data").cast("long")), "arrival_ts", "bytes")
    saved = positions.groupBy("app_name", *SHARD).agg(F.max("seq").alias("saved_seq"))
    latest = narrow.groupBy(*SHARD).agg(F.max("arrival_ts").alias("_latest"))
    place = ["app_name", *SHARD]
    read = saved.select("app_name", "stream").distinct().join(latest.select(*SHARD), "stream").select(place).union(saved.select(place)).distinct()
    places = read.join(saved, place, "left")
    left = narrow.join(places, SHARD).where(F.col("saved_seq").isNull() | (F.col("seq") > F.col("saved_seq")))
    waiting = left.groupBy(place).agg(
        F.count("*").alias("waiting"), F.sum("bytes").alias("waiting_bytes"), F.min("arrival_ts").alias("oldest_waiting")
    )
    return places.join(waiting, place, "left").join(latest, SHARD, "left").select(
        "app_name", *SHARD, "saved_seq", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("waiting", "waiting_bytes")), "oldest_waiting",
        (F.unix_micros("_latest") - F.unix_micros("oldest_waiting")).alias("lag_us"),
    )


def new_positions(processed: DataFrame, app_name: str) -> DataFrame:
    """Per-shard positions to save after a run: the largest processed seq."""
    return (
        processed.groupBy(*SHARD)
        .agg(F.max("seq").alias("seq"))
        .select(F.lit(app_name).alias("app_name"), *SHARD, "seq", F.current_timestamp().alias("saved_at"))
    )
