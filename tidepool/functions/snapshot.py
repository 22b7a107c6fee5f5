"""Arithmetic and identity of capture snapshots as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import _col

# Sample formats and their width in bytes: the bits in the name over eight.
# The width counts one I/Q component, so time advances by offset / width / rate.
SAMPLE_WIDTHS = {"cu8": 1, "cs8": 1, "cs16": 2, "cf32": 4}

# Characters allowed in a snapshot id that becomes a file name.
SAFE_ID_PATTERN = "[A-Za-z0-9_-]+"


def sample_width(fmt) -> Column:
    """Bytes per sample component for an exactly spelled format, else null."""
    f = _col(fmt)
    expr = None
    for name, width in SAMPLE_WIDTHS.items():
        expr = (F.when(f == name, F.lit(width)) if expr is None else expr.when(f == name, F.lit(width)))
    return expr.otherwise(F.lit(None).cast("int"))


def aligned_size(size, width) -> Column:
    """Round a snapshot size down to a whole number of samples."""
    s, w = _col(size), _col(width)
    return s - F.pmod(s, w)


def ceil_div(a, b) -> Column:
    """Ceiling division of non-negative longs, exact for any size."""
    a, b = _col(a), _col(b)
    q = F.floor((a - 1).cast("decimal(20,0)") / b.cast("decimal(20,0)"))
    return F.when(a <= 0, F.lit(0).cast("long")).otherwise((q + 1).cast("long"))


def floor_div(a, b) -> Column:
    """Floor division of longs without a detour through doubles."""
    return F.floor(_col(a).cast("decimal(20,0)") / _col(b).cast("decimal(20,0)")).cast("long")


def segment_count(length, segment_size) -> Column:
    return ceil_div(length, segment_size)


def snapshot_time(start_time, offset, width, sample_rate) -> Column:
    """Signal time of a byte offset: start + offset / width / rate, in doubles, in that order."""
    return _col(start_time) + _col(offset).cast("double") / _col(width).cast("double") / _col(sample_rate).cast("double")


def epoch_to_timestamp(seconds) -> Column:
    """Epoch seconds (double) to a timestamp, rounded to the nearest microsecond."""
    return F.timestamp_micros(F.round(_col(seconds) * F.lit(1_000_000.0)).cast("long"))


def checksum(data) -> Column:
    """Lower-case hex SHA-256 of bytes."""
    return F.sha2(_col(data), 256)


def snapshot_id(capture_id, start_time, byte_offset) -> Column:
    """A UUID-shaped id that depends only on the capture, its start time and the offset.

    The inputs are written length-prefixed so that no two different triples share the
    text that is hashed; a rerun or a retried task computes the same id.
    """
    cid = _col(capture_id)
    key = F.concat_ws(
        "|",
        F.length(cid).cast("string"),
        cid,
        F.coalesce(_col(start_time).cast("string"), F.lit("null")),
        _col(byte_offset).cast("string"),
    )
    h = F.md5(key)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def is_safe_id(snapshot_id_col) -> Column:
    """True when an id can be used as a file name as is."""
    return F.coalesce(_col(snapshot_id_col).rlike(rf"^{SAFE_ID_PATTERN}\z"), F.lit(False))


def byte_slice(data, index, size) -> Column:
    """Zero-based slice ``index`` of ``size`` bytes; the last may be short."""
    return F.substring(_col(data), _col(index) * _col(size) + 1, _col(size))
