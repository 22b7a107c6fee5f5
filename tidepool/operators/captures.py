"""Binary captures: catalog, snapshot planning, cutting, manifests and framed records.

A capture is an evenly sampled recording whose bytes are never decoded. It is cut
into snapshots of A = S - (S mod width) bytes (the last may be short); each snapshot
gets a manifest (id, length, segment count, SHA-256, signal time, rate, format) and
is split into record-sized segments of D bytes for sending as a frame: the JSON
header first, then the segments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json import spaced_json
from ..functions.snapshot import (
    aligned_size,
    ceil_div,
    checksum,
    epoch_to_timestamp,
    sample_width,
    snapshot_id,
    snapshot_time,
)

DEFAULT_SNAPSHOT_SIZE = 100 * 1024 * 1024
DEFAULT_SEGMENT_SIZE = 1024 * 1024
DEFAULT_SOURCE = "rf-snapshot-sender"

_META = ["capture_id", "path", "length", "format", "sample_rate", "start_time"]


def check_sizes(snapshot_size: int, segment_size: int | None = None) -> None:
    """Refuse sizes that cannot cut anything (a segment size of 0 would divide by zero)."""
    if snapshot_size is None or snapshot_size < 1:
        raise ValueError("snapshot_size must be a positive number of bytes")
    if segment_size is not None and segment_size < 1:
        raise ValueError("segment_size must be a positive number of bytes")


def catalog(captures: DataFrame) -> DataFrame:
    """One row per capture id with its sample width and a validity verdict.

    Rows sharing a capture id are copies; de-duplication looks at metadata only, so
    the capture bytes are not shuffled.
    """
    meta = captures.select(*_META).dropDuplicates(["capture_id"])
    width = sample_width("format")
    reason = (
        F.when(width.isNull(), F.lit("unknown_format"))
        .when(F.col("sample_rate").isNull() | (F.col("sample_rate") <= 0), F.lit("bad_sample_rate"))
        .when(F.col("start_time").isNull(), F.lit("no_start_time"))
    )
    return meta.select(
        *_META[:4],
        width.alias("width"),
        "sample_rate",
        "start_time",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    ).select("capture_id", "path", "length", "format", "width", "sample_rate", "start_time", "valid", "reason")


def valid_captures(captures: DataFrame, with_content: bool = True) -> DataFrame:
    """Valid captures once per id, with width and (optionally) content."""
    cat = catalog(captures).where("valid").select("capture_id", "width")
    cols = ["capture_id", "length", "format", "sample_rate", "start_time"] + (["content"] if with_content else [])
    base = captures.select(*cols).dropDuplicates(["capture_id"])
    return base.join(cat, on="capture_id")


def snapshot_plan(captures: DataFrame, snapshot_size: int = DEFAULT_SNAPSHOT_SIZE) -> DataFrame:
    """Per valid capture: aligned size, snapshot count, last length and first/last times."""
    check_sizes(snapshot_size)
    v = valid_captures(captures, with_content=False)
    a = aligned_size(F.lit(snapshot_size).cast("long"), F.col("width"))
    v = v.withColumn("aligned_size", a.cast("long"))
    empty = (F.col("aligned_size") == 0) | (F.col("length") == 0)
    n = F.when(empty, F.lit(0).cast("long")).otherwise(ceil_div(F.col("length"), F.col("aligned_size")))
    v = v.withColumn("snapshots", n)
    last_offset = (F.col("snapshots") - 1) * F.col("aligned_size")
    return v.select(
        "capture_id",
        "width",
        "aligned_size",
        "snapshots",
        F.when(~empty, F.col("length") - last_offset).alias("last_length"),
        F.when(~empty, epoch_to_timestamp(snapshot_time("start_time", F.lit(0), "width", "sample_rate"))).alias("first_time"),
        F.when(~empty, epoch_to_timestamp(snapshot_time("start_time", last_offset, "width", "sample_rate"))).alias("last_time"),
    )


def cut_snapshots(captures: DataFrame, snapshot_size: int = DEFAULT_SNAPSHOT_SIZE) -> DataFrame:
    """Every aligned, timestamped byte range of every valid capture, with payload and checksum.

    Slices are taken inside one array expression and then exploded, so each output
    row carries only its own slice and never the parent capture bytes.
    """
    check_sizes(snapshot_size)
    v = valid_captures(captures)
    a = aligned_size(F.lit(snapshot_size).cast("long"), F.col("width")).cast("long")
    too_small = F.raise_error(F.concat(F.lit("snapshot size below one sample width for capture "), F.col("capture_id")))
    v = v.withColumn("_a", F.when(a > 0, a).otherwise(too_small.cast("long"))).where(F.col("length") > 0)
    offsets = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.col("_a"))
    slices = F.transform(
        offsets,
        lambda o: F.struct(o.alias("byte_offset"), F.substring(F.col("content"), (o + 1).cast("int"), F.col("_a").cast("int")).alias("payload")),
    )
    exploded = v.select(
        "capture_id", "width", "sample_rate", "format", "start_time",
        F.posexplode(slices).alias("snapshot_index", "_s"),
    )
    return exploded.select(
        "capture_id",
        F.col("snapshot_index").cast("long").alias("snapshot_index"),
        F.col("_s.byte_offset").alias("byte_offset"),
        F.octet_length("_s.payload").cast("long").alias("length"),
        snapshot_time("start_time", F.col("_s.byte_offset"), "width", "sample_rate").alias("timestamp"),
        "sample_rate",
        "format",
        checksum("_s.payload").alias("checksum"),
        F.col("_s.payload").alias("payload"),
        "start_time",
    )


def snapshots(captures: DataFrame, snapshot_size: int = DEFAULT_SNAPSHOT_SIZE) -> DataFrame:
    """The snapshot table (without the helper start_time column)."""
    return cut_snapshots(captures, snapshot_size).drop("start_time")


def header_json(source, sid, length, segments, digest, timestamp, sample_rate, fmt) -> F.Column:
    """The snapshot header as spaced JSON text: {source, payload: {id, length, segments,
    checksum, meta: {timestamp, sample_rate, format}}}."""
    doc = F.struct(
        F.lit(source).alias("source") if isinstance(source, str) else source.alias("source"),
        F.struct(
            sid.alias("id"),
            length.alias("length"),
            segments.alias("segments"),
            digest.alias("checksum"),
            F.struct(timestamp.alias("timestamp"), sample_rate.alias("sample_rate"), fmt.alias("format")).alias("meta"),
        ).alias("payload"),
    )
    return spaced_json(F.to_json(doc, {"ignoreNullFields": "false"}))


def manifests(captures: DataFrame, snapshot_size: int = DEFAULT_SNAPSHOT_SIZE,
              segment_size: int = DEFAULT_SEGMENT_SIZE, source: str = DEFAULT_SOURCE) -> DataFrame:
    """One manifest per snapshot, as columns and as header JSON text."""
    check_sizes(snapshot_size, segment_size)
    s = cut_snapshots(captures, snapshot_size)
    s = s.withColumn("snapshot_id", snapshot_id("capture_id", "start_time", "byte_offset")).withColumn(
        "segments", ceil_div(F.col("length"), F.lit(segment_size))
    )
    header = header_json(
        source, F.col("snapshot_id"), F.col("length"), F.col("segments"), F.col("checksum"),
        F.col("timestamp"), F.col("sample_rate"), F.col("format"),
    )
    return s.select(
        "capture_id", "byte_offset", "snapshot_id", F.lit(source).alias("source"), "length", "segments",
        "checksum", "timestamp", "sample_rate", "format", header.alias("header"), "payload", "snapshot_index",
    )


def snapshot_ids(captures: DataFrame, snapshot_size: int = DEFAULT_SNAPSHOT_SIZE) -> DataFrame:
    """Stable, file-name-safe ids of every snapshot; no payload is cut for this."""
    check_sizes(snapshot_size)
    v = valid_captures(captures, with_content=False)
    a = aligned_size(F.lit(snapshot_size).cast("long"), F.col("width")).cast("long")
    v = v.withColumn("_a", a).where((F.col("length") > 0) & (F.col("_a") > 0))
    off = v.select("capture_id", "start_time",
                   F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.col("_a"))).alias("byte_offset"))
    return off.select("capture_id", "byte_offset", snapshot_id("capture_id", "start_time", "byte_offset").alias("snapshot_id"))


def frame_records(captures: DataFrame, snapshot_size: int = DEFAULT_SNAPSHOT_SIZE,
                  segment_size: int = DEFAULT_SEGMENT_SIZE, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Per snapshot a header record (segment_index -1) followed by its segment records.

    Columns: capture_id, byte_offset, segment_index, snapshot_id, bytes,
    segment_sha256 (null for headers), data. Send order is
    (capture_id, byte_offset, segment_index).
    """
    m = manifests(captures, snapshot_size, segment_size, source)
    heads = m.select(
        "capture_id", "byte_offset", F.lit(-1).alias("segment_index"), "snapshot_id",
        F.encode("header", "UTF-8").alias("data"),
    )
    size = F.lit(segment_size).cast("long")
    parts = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("segments") - 1),
        lambda i: F.substring(F.col("payload"), (i * size + 1).cast("int"), F.lit(segment_size)),
    )
    segs = m.where(F.col("segments") > 0).select(
        "capture_id", "byte_offset", "snapshot_id", F.posexplode(parts).alias("segment_index", "data")
    ).select("capture_id", "byte_offset", F.col("segment_index").cast("int").alias("segment_index"), "snapshot_id", "data")
    both = heads.select("capture_id", "byte_offset", F.col("segment_index").cast("int"), "snapshot_id", "data").unionByName(segs)
    return both.select(
        "capture_id", "byte_offset", "segment_index", "snapshot_id",
        F.octet_length("data").cast("long").alias("bytes"),
        F.when(F.col("segment_index") >= 0, checksum("data")).alias("segment_sha256"),
        "data",
    )


def quarantined_captures(captures: DataFrame) -> DataFrame:
    """Invalid captures with the reason they cannot be cut."""
    return catalog(captures).where(~F.col("valid")).select("capture_id", "path", "format", "sample_rate", "start_time", "reason")
