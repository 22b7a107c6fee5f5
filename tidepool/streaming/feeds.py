"""Publishing feed entries from landed responses as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.feeds import entry_records, quarantined_responses
from ..schemas import FEED_RESPONSE
from ..sinks.records import assign_shards_and_seq, read_existing
from .runner import batch_folder, computed_once, run_stream, table_glob


def feed_entry_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                      partition_key: str = "feed-poller", trigger: str | None = "1 second",
                      glob: str | None = None, quarantine: str | None = None,
                      record_folder: str | None = None, target_stream: str = "market-feed", shards: int = 4,
                      state_partitions: int | None = None):
    """Turn newly landed responses into per-entry records, once per response id.

    Response ids seen so far are the query's state, on disk, so a micro-batch looks up only
    its own. It writes its entries to its own batch folder - rewritten if the batch is
    retried - sends non-object responses to ``quarantine`` and, with ``record_folder``,
    appends the records to the target stream with seqs continuing each shard.
    """
    responses = spark.readStream.schema(FEED_RESPONSE).parquet(table_glob(source, glob) if glob else source)
    responses = responses.dropDuplicates(["response_id"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        entries = entry_records(batch, partition_key)
        entries.select("response_id", "entry_index", "partition_key", "symbol", "data", "fetched_at",
                       F.lit(batch_id).cast("long").alias("batch_id")).write.mode("overwrite").parquet(
            batch_folder(output, batch_id))
        if quarantine:
            quarantined_responses(batch).write.mode("overwrite").parquet(batch_folder(quarantine, batch_id))
        if record_folder:
            sent = entries.select(
                "partition_key", F.col("fetched_at").alias("arrival_ts"), "data",
                F.col("response_id").alias("shard_id"), F.col("entry_index").cast("long").alias("seq"),
            )
            existing = read_existing(spark, record_folder, target_stream, without_batch=batch_id)
            recs = assign_shards_and_seq(sent, target_stream, shards, ["arrival_ts", "shard_id", "seq"], existing)
            recs.write.mode("overwrite").partitionBy("stream", "shard_id").parquet(
                batch_folder(record_folder, batch_id))

    return run_stream(responses, computed_once(sink), checkpoint, trigger, state_partitions=state_partitions)


def published_entries(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select("response_id", "entry_index", "partition_key", "symbol", "data")
