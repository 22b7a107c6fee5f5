"""Time columns that do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_hour(timestamp: str | Column) -> Column:
    """The start of the UTC hour that ``timestamp`` lies in."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
