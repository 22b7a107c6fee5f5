"""Word counts on a record stream: per micro-batch and per arrival interval."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import record_text, split_space
from ..operators.text import word_count
from ..schemas import RECORD_KEY
from .runner import batch_folder, drain, new_checkpoint, record_stream, run_stream


def batch_word_counts(batch: DataFrame, batch_id: int, stream: str | None = "ops-text") -> DataFrame:
    """Space-separated word counts of one micro-batch, tagged with its id."""
    if stream is not None:
        batch = batch.where(F.col("stream") == stream)
    texts = batch.dropDuplicates(RECORD_KEY).select(record_text("data").alias("text")).where(F.col("text").isNotNull())
    words = texts.select(F.explode(split_space("text")).alias("token"))
    return word_count(words).select(F.lit(batch_id).cast("long").alias("batch_id"), "word", "count")


def stream_word_count(spark: SparkSession, source: str, output: str, checkpoint: str,
                      interval: str | None = "1 second", stream: str | None = "ops-text",
                      glob: str | None = None, **source_options):
    """Count words within each micro-batch, with no carry-over between batches.

    Each batch's counts replace that batch's folder, so a retried batch leaves
    exactly one copy.
    """
    df = record_stream(spark, source, glob=glob, **source_options)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch_word_counts(batch, batch_id, stream).write.mode("overwrite").parquet(batch_folder(output, batch_id))

    return run_stream(df, sink, checkpoint, interval)


def preview(df: DataFrame, n: int = 10, checkpoint: str | None = None, interval: str | None = "1 second"):
    """Print the first ``n`` rows of every micro-batch, unsorted, on the driver console."""
    writer = df.writeStream.format("console").option("numRows", n).option("truncate", "true")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**({"availableNow": True} if interval is None else {"processingTime": interval})).start()


def preview_batches(spark: SparkSession, source: str, output: str, checkpoint: str, n: int = 10,
                    interval: str | None = "1 second", glob: str | None = None, **source_options):
    """Keep the first ``n`` rows of each micro-batch (unsorted) in ``output``, by batch id."""
    df = record_stream(spark, source, glob=glob, **source_options)

    def sink(batch: DataFrame, batch_id: int) -> None:
        head = batch.limit(n).select(F.lit(batch_id).cast("long").alias("batch_id"), *batch.columns)
        head.write.mode("overwrite").parquet(batch_folder(output, batch_id))

    return run_stream(df, sink, checkpoint, interval)


def interval_word_count_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                               app_name: str = "interval-word-count", stream_name: str = "ops-text",
                               endpoint: str | None = None, region: str | None = None,
                               interval: str = "1 second",
                               trigger: str | None = "1 second", fmt: str = "parquet",
                               glob: str | None = None, state_partitions: int | None = None, **source_options):
    """Count space-separated words per arrival interval, continuously.

    A micro-batch counts only its own records, less those whose key an earlier one had. So
    records may arrive in any order and any time late. The keys are the query's state, on disk:
    a batch looks up as many as it has records, however long the stream has run. (Sequence
    numbers have gaps, so seen keys can't be kept as a few ranges.) Counts go to the batch's
    own folder, which a retried batch rewrites; ``current_interval_counts`` adds them up.
    ``endpoint`` and ``region`` pass through to a stream connector when ``fmt`` names one.
    """
    if endpoint:
        source_options.setdefault("endpointUrl", endpoint)
    if region:
        source_options.setdefault("regionName", region)
    records = record_stream(spark, source, glob=glob, fmt=fmt, **source_options).where(F.col("stream") == stream_name)
    texts = records.dropDuplicates(RECORD_KEY).select("arrival_ts", record_text("data").alias("text")).where(F.col("text").isNotNull())

    def sink(batch: DataFrame, batch_id: int) -> None:
        words = batch.select(F.window("arrival_ts", interval).start.alias("window_start"), F.explode(split_space("text")).alias("word"))
        counts = words.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("count"))
        counts.write.mode("overwrite").parquet(batch_folder(output, batch_id))

    return run_stream(texts, sink, checkpoint, trigger, state_partitions=state_partitions)


def current_interval_counts(spark: SparkSession, output: str) -> DataFrame:
    """The count per (window_start, word) over all micro-batches of an interval word count."""
    counts = spark.read.parquet(output)
    return counts.groupBy("window_start", "word").agg(F.sum("count").alias("count"))
