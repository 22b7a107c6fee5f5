"""Appending keyed records to a stream folder partitioned by stream and shard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordering import rank_within
from ..schemas import RECORD, RECORD_KEY
from ..session import stage


def shard_for_key(partition_key, shards: int) -> F.Column:
    """Shard name for a partition key: equal keys always share a shard."""
    key = F.col(partition_key) if isinstance(partition_key, str) else partition_key
    return F.concat(F.lit("shardId-"), F.lpad(F.pmod(F.xxhash64(key), F.lit(shards)).cast("string"), 12, "0"))


def read_existing(spark: SparkSession, path: str, stream: str, without_batch: int | None = None) -> DataFrame | None:
    """Existing records of ``stream`` under a record folder, or None when there are none.

    ``without_batch`` leaves out what an earlier try of that micro-batch wrote.
    """
    try:
        df = spark.read.parquet(path)
        if without_batch is not None and "batch_id" in df.columns:
            df = df.where(F.col("batch_id") != without_batch)
        df = df.select(*[f.name for f in RECORD.fields])
    except AnalysisException as error:  # no folder yet, or one without records
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    return df.where(F.col("stream") == stream)


def assign_shards_and_seq(records: DataFrame, stream: str, shards: int, send_order: list[str],
                          existing: DataFrame | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Re-key records onto ``shards`` shards of ``stream`` with increasing seq numbers.

    The shard depends only on the partition key. Within a shard, seq follows the
    send order (``send_order`` columns, the first being a timestamp or number) and
    starts above the largest seq already stored in that shard. The numbering is a
    pure function of the input, so a retried task assigns the same values. Columns in
    ``keep`` are returned as well.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    first = send_order[0]
    renamed = records.select(
        F.lit(stream).alias("stream"),
        shard_for_key("partition_key", shards).alias("_target"),
        "partition_key",
        "arrival_ts",
        "data",
        *keep,
        *[F.col(c).alias(f"_o_{c}") for c in send_order if c not in ("arrival_ts",)],
    )
    order_cols = [("arrival_ts" if c == "arrival_ts" else f"_o_{c}") for c in send_order]
    key_expr = F.unix_micros(F.col(order_cols[0])) if first == "arrival_ts" else F.col(order_cols[0])
    keyed = renamed.withColumn("_key", key_expr)
    ranked = rank_within(keyed, ["stream", "_target"], ["_key", *order_cols[1:]], "_key", name="_rank")
    if existing is not None:
        base = existing.groupBy(F.col("shard_id").alias("_target")).agg(F.max("seq").alias("_base"))
        ranked = ranked.join(base, on="_target", how="left")
    else:
        ranked = ranked.withColumn("_base", F.lit(None).cast("long"))
    return ranked.select(
        "stream",
        F.col("_target").alias("shard_id"),
        (F.coalesce("_base", F.lit(0)) + F.col("_rank")).alias("seq"),
        "partition_key",
        "arrival_ts",
        "data",
        *keep,
    )


def write_records(records: DataFrame, path: str) -> None:
    """Append records to a folder partitioned by stream and shard."""
    records.select(*[f.name for f in RECORD.fields]).write.mode("append").partitionBy("stream", "shard_id").parquet(path)


#: Folder inside a record folder that says which source row became which record; readers of records skip it.
LEDGER = "_ledger"
_LEDGER_FIELDS = "source string, shard_id string, seq long, stream string"


def read_ledger(spark: SparkSession, folder: str, stream: str) -> DataFrame:
    """Source rows that were given a place in ``stream``: source, shard_id, seq, stream."""
    try:
        return spark.read.schema(_LEDGER_FIELDS).parquet(f"{folder}/{LEDGER}").where(F.col("stream") == stream)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LEDGER_FIELDS)


def append_once(sent: DataFrame, folder: str, stream: str, shards: int, source: Sequence[str], order: list[str]) -> DataFrame:
    """Append to ``stream`` of a record folder the rows of ``sent`` whose ``source`` key was never sent before.

    ``sent`` has partition_key, arrival_ts, data and the columns of ``source`` and ``order``.
    Places are written to the ledger first and records after them. So a run that failed in
    between is completed by the next one, with the same seqs, and a rerun adds nothing.
    Returns the records that this run added.
    """
    spark = sent.sparkSession
    keyed = sent.withColumn("source", F.to_json(F.struct(*source)))
    ledger = read_ledger(spark, folder, stream)
    existing = read_existing(spark, folder, stream)
    held = ledger.select(*RECORD_KEY)
    if existing is not None:
        held = held.union(existing.select(*RECORD_KEY))
    fresh = keyed.join(ledger.select("source"), "source", "left_anti")
    placed = stage(assign_shards_and_seq(fresh, stream, shards, order, held, keep=["source"]).select("source", *RECORD_KEY))
    placed.write.mode("append").partitionBy("stream").parquet(f"{folder}/{LEDGER}")
    missing = read_ledger(spark, folder, stream)
    if existing is not None:
        missing = missing.join(existing.select(*RECORD_KEY), RECORD_KEY, "left_anti")
    content = keyed.select("source", "partition_key", "arrival_ts", "data")
    added = stage(content.join(missing, "source").select(*[f.name for f in RECORD.fields]))
    write_records(added, folder)
    return added
