"""Binary capture files of a folder, read in byte ranges."""

from __future__ import annotations

import time
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.snapshot import SAMPLE_WIDTHS, snapshot_time
from ..session import ship_package
from ..sinks.files import _filesystem

RANGE_SIZE = 100 * 1024 * 1024


def list_ranges(spark: SparkSession, folder: str, fmt: str = "cs16", sample_rate: int = 2_000_000, start_time: float | None = None,
                range_size: int = RANGE_SIZE) -> DataFrame:
    """Every file of ``folder`` cut into ranges of whole samples, with the signal time of each; no content is read.

    Columns: path, file_bytes, byte_offset, bytes, timestamp (epoch seconds). The last range
    of a file may be shorter, and an empty file has one empty range. All files share the
    sample format, rate and start time, which is now unless given.
    """
    if fmt not in SAMPLE_WIDTHS:
        raise ValueError(f"unknown sample format: {fmt!r}")
    if sample_rate is None or sample_rate <= 0:
        raise ValueError("the sample rate must be positive")
    width = SAMPLE_WIDTHS[fmt]
    if range_size < width:
        raise ValueError("a range must hold at least one sample")
    size = F.lit(range_size - range_size % width).cast("long")
    found = spark.read.format("binaryFile").load(folder)
    # Spark lists empty files but doesn't scan them.
    names = [(unquote(x).replace("file:///", "file:/", 1),) for x in found.inputFiles()]
    sizes = found.select("path", F.col("length").alias("file_bytes"))
    files = spark.createDataFrame(names, "path string").join(sizes, "path", "left").fillna(0, "file_bytes")
    offsets = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("file_bytes") - 1, F.lit(0)), size)
    ranges = files.select("path", "file_bytes", F.explode(offsets).alias("byte_offset"))
    start = F.lit(float(time.time() if start_time is None else start_time))
    return ranges.withColumn("bytes", F.least(size, F.col("file_bytes") - F.col("byte_offset"))).withColumn(
        "timestamp", snapshot_time(start, F.col("byte_offset"), F.lit(width), F.lit(sample_rate))
    )


def read_ranges(ranges: DataFrame) -> DataFrame:
    """Add ``content``, the bytes of each range. Executors open the file and read that range only."""
    ship_package(ranges.sparkSession)
    # Ranges of one file are dealt over all tasks.
    dealt = ranges.repartition("path", "byte_offset")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                path, offset, size = (row.column(c)[0].as_py() for c in ("path", "byte_offset", "bytes"))
                filesystem, name = _filesystem(path)
                with filesystem.open_input_file(name) as source:
                    content = source.read_at(size, offset) if size else b""
                if len(content) != size:
                    raise OSError(f"{path} changed while it was read: {len(content)} of {size} bytes at {offset}")
                yield pa.RecordBatch.from_arrays([*row.columns, pa.array([content], pa.binary())], [*row.schema.names, "content"])

    return dealt.mapInArrow(read, dealt.withColumn("content", F.lit(b"")).schema)
