"""Streaming jobs run over a table folder until its current input is drained.

Each job reads the table as a file stream (later files landing in the folder
would feed later micro-batches), writes through an idempotent ``foreachBatch``
sink under the shared work folder and returns what the sink holds. State lasts for
one run only, so it has one partition per core.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.text import token_rows, whitespace_word_count
from ..schemas import RECORD
from ..session import work_path
from ..sinks.files import export_results, for_each_row
from ..sources.tables import read_table
from ..streaming import archive
from ..streaming import feeds as feed_streams
from ..streaming import text as text_streams
from ..streaming import transfer as transfer_streams
from ..streaming.runner import drain, record_stream


def _paths(spark, name):
    return work_path(spark, name, "out"), work_path(spark, name, "checkpoint")


def _cores(spark):
    return spark.sparkContext.defaultParallelism


def stream_word_count_per_batch(spark: SparkSession, base: str) -> DataFrame:
    """Words of the text stream counted within each micro-batch (batch_id, word, count)."""
    out, ckpt = _paths(spark, "batch-word-count")
    drain(text_streams.stream_word_count(spark, base, out, ckpt, interval=None, glob="records.parquet"))
    return spark.read.parquet(out).select("batch_id", "word", "count")


def batch_preview(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The first rows of every micro-batch of the record stream, unsorted."""
    out, ckpt = _paths(spark, "batch-preview")
    drain(text_streams.preview_batches(spark, base, out, ckpt, n=n, interval=None, glob="records.parquet"))
    return spark.read.parquet(out)


def bounded_intake_read(spark: SparkSession, base: str, max_bytes: int | None = None,
                        max_files: int | None = 1) -> DataFrame:
    """The record table read as a stream in bounded micro-batches; every stored row once."""
    out, ckpt = _paths(spark, "bounded-intake")
    df = record_stream(spark, base, glob="records.parquet", max_bytes=max_bytes, max_files=max_files)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    from ..streaming.runner import run_stream

    drain(run_stream(df, sink, ckpt, None))
    return spark.read.schema(RECORD).parquet(out).select(*[f.name for f in RECORD.fields])


def interval_word_count_stream(spark: SparkSession, base: str) -> DataFrame:
    """Interval word counts maintained by a stream, read back as the current table."""
    out, ckpt = _paths(spark, "interval-word-count")
    drain(text_streams.interval_word_count_stream(spark, base, out, ckpt, trigger=None, glob="records.parquet",
                                                  state_partitions=_cores(spark)))
    return text_streams.current_interval_counts(spark, out)


def feed_entry_stream_publish(spark: SparkSession, base: str) -> DataFrame:
    """Per-entry feed records published by a stream over the landed responses."""
    out, ckpt = _paths(spark, "feed-entry-stream")
    drain(feed_streams.feed_entry_stream(spark, base, out, ckpt, trigger=None, glob="feed_responses.parquet",
                                         quarantine=work_path(spark, "feed-quarantine"), state_partitions=_cores(spark)))
    return feed_streams.published_entries(spark, out)


def snapshot_transfer_stream(spark: SparkSession, base: str) -> DataFrame:
    """The capture-stream consumer run as a stateful stream, read back as frames."""
    out, ckpt = _paths(spark, "transfer-stream")
    drain(transfer_streams.transfer_stream(spark, base, out, ckpt, trigger=None, glob="records.parquet",
                                           state_partitions=_cores(spark)))
    return transfer_streams.stream_result(spark, out)


def stream_hour_archive(spark: SparkSession, base: str) -> DataFrame:
    """Archive the record stream in folders by stream and hour of arrival, then list what each holds."""
    target, ckpt = _paths(spark, "hour-archive")
    drain(archive.archive_stream(spark, base, target, ckpt, None, glob="records.parquet"))
    return archive.archive_contents(archive.read_archive(spark, target))


def per_row_side_effect(spark: SparkSession, base: str) -> DataFrame:
    """Run an action on every word of the text files on the executors; report how many ran."""
    words = token_rows(read_table(spark, base, "note_lines"))
    seen = spark.sparkContext.accumulator(0)

    def count_word(row) -> None:
        seen.add(1)

    for_each_row(words, count_word)
    return spark.createDataFrame([(int(seen.value),)], "rows_processed long")


def results_export(spark: SparkSession, base: str, fmt: str = "json") -> DataFrame:
    """Export the text word count as JSON files to a shared folder and read it back."""
    folder = work_path(spark, "export", "text-word-count")
    export_results(whitespace_word_count(read_table(spark, base, "note_lines")), folder, fmt)
    return spark.read.format(fmt).load(folder).select("word", F.col("count").cast("long"))
