"""A continuous archive of the record stream, in folders by stream and hour of arrival."""

from __future__ import annotations

import zlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.time import utc_hour
from ..schemas import RECORD, RECORD_KEY
from .runner import record_stream, run_stream

_HOUR_US = 3_600_000_000
_ARCHIVE = T.StructType([*RECORD.fields, T.StructField("hour", T.StringType()), T.StructField("batch", T.StringType())])


def hour_folder(arrival) -> F.Column:
    """Name of the UTC hour that holds a time, like ``2026-03-01-07``, whatever the session's time zone."""
    hours = F.floor(F.unix_micros(arrival) / _HOUR_US).cast("long")
    return F.concat_ws("-", F.date_from_unix_date(F.floor(hours / 24).cast("int")).cast("string"), F.lpad(F.pmod(hours, F.lit(24)).cast("string"), 2, "0"))


def read_archive(spark: SparkSession, target: str) -> DataFrame:
    """The archived records, with their ``hour`` folder and the ``batch`` that brought them."""
    return spark.read.schema(_ARCHIVE).parquet(target)


def archive_batch(records: DataFrame, batch: str, target: str) -> None:
    """Add those of ``records`` that the archive doesn't hold yet.

    Copies of a record share its arrival time, so only folders of these records' own hours
    are searched for them. A ``batch`` that runs again replaces what it wrote before.
    """
    new = records.dropDuplicates(RECORD_KEY).withColumn("hour", hour_folder("arrival_ts")).withColumn("batch", F.lit(batch))
    try:
        archive = read_archive(records.sparkSession, target)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        touched = [r["hour"] for r in new.select("hour").distinct().toLocalIterator()]
        held = archive.where(F.col("hour").isin(touched) & (F.col("batch") != batch)).select(*RECORD_KEY, "hour")
        new = new.join(held, [*RECORD_KEY, "hour"], "left_anti")
    new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("stream", "hour", "batch").parquet(target)


def archive_stream(spark: SparkSession, source: str, target: str, checkpoint: str, interval: str | None = "1 minute", **options) -> StreamingQuery:
    """Keep archiving the records that land in ``source`` to ``target``, any folder that Spark can write.

    ``options`` are those of ``record_stream``. Progress is kept in ``checkpoint``, so a
    restart neither loses nor repeats a record.
    """
    records = record_stream(spark, source, **options)
    run = f"{zlib.crc32(checkpoint.encode()):08x}"  # keeps batches apart that streams with other checkpoints wrote
    return run_stream(records, lambda batch, batch_id: archive_batch(batch, f"{run}-{batch_id}", target), checkpoint, interval)


def archive_contents(archive: DataFrame) -> DataFrame:
    """What each stream and hour of the archive holds."""
    return archive.groupBy("stream", utc_hour("arrival_ts").alias("hour")).agg(
        F.count("*").alias("records"), F.sum(F.octet_length("data")).cast("long").alias("bytes"), F.count_distinct("shard_id").alias("shards"),
        F.min("arrival_ts").alias("first_arrival"), F.max("arrival_ts").alias("last_arrival"),
    )
