"""Starting streaming queries with a checkpoint and a trigger."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..schemas import RECORD
from ..session import work_path


#: State on local disk, looked up by key; a micro-batch's checkpoint holds only what it changed.
_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the queries started inside the block, which keep a copy of them."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def trigger_options(interval: str | None) -> dict:
    """``interval`` like '1 second' runs micro-batches on that schedule; None drains
    what is available and stops (the replay and test mode)."""
    return {"availableNow": True} if interval is None else {"processingTime": interval}


def run_stream(df: DataFrame, sink, checkpoint: str, interval: str | None = "1 second",
               output_mode: str = "append", query_name: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Start ``df`` with ``sink`` - a ``foreachBatch`` function - and return the query.

    ``state_partitions`` is how many parts the query's state has, from its first start on;
    by default as many as a shuffle has. Each part costs some time in every micro-batch.
    """
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**trigger_options(interval))
    if query_name:
        writer = writer.queryName(query_name)
    settings = dict(_STATE_ON_DISK)
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    if interval is None:  # a query with timers would go on with empty batches and never be drained
        settings["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
    with _settings(df.sparkSession, settings):
        return writer.foreachBatch(sink).start()


def computed_once(sink):
    """``sink`` for use with ``run_stream`` when it reads its batch several times, which would repeat the work on state."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            sink(batch, batch_id)
        finally:
            batch.unpersist()

    return run


def drain(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait until an available-now query has consumed its input, and surface errors."""
    query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise query.exception()


def record_stream(spark: SparkSession, folder: str, glob: str | None = None,
                  max_bytes: int | str | None = None, max_files: int | None = None,
                  fmt: str = "parquet", **options) -> DataFrame:
    """Read a record folder as a stream, optionally bounding each micro-batch.

    ``glob`` names one table in ``folder``. ``max_bytes`` and ``max_files`` are the intake bound; they never drop input,
    they only spread it over more micro-batches. Setting both is refused.
    """
    if max_bytes is not None and max_files is not None:
        raise ValueError("bound a micro-batch by bytes or by files, not both")
    reader = spark.readStream.format(fmt).schema(RECORD)
    if max_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes))
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(table_glob(folder, glob) if glob else folder)


def table_glob(folder: str, name: str) -> str:
    """A pattern for table ``name`` in ``folder``, whether that is one file or a folder of part files.

    A file stream refuses the path of a single file but takes a pattern that matches it.
    """
    return f"{folder.rstrip('/')}/{name[:-1]}[{name[-1]}]"


def batch_folder(root: str, batch_id: int) -> str:
    """Folder of one micro-batch's output; rewriting it makes a retried batch idempotent."""
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def new_checkpoint(spark: SparkSession, name: str) -> str:
    return work_path(spark, name, "checkpoint")
