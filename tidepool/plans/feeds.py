"""Feed responses and the feed streams built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import feeds as ops
from ..operators.text import space_word_count
from ..operators.traffic import stream_texts
from ..session import work_path
from ..sources.tables import read_table
from .runs import append_feed


def _responses(spark, base) -> DataFrame:
    return read_table(spark, base, "feed_responses")


def feed_response_read(spark: SparkSession, base: str) -> DataFrame:
    """Responses once each, with the kind of their body and its entry count."""
    return ops.classify(_responses(spark, base))


def feed_entry_publish(spark: SparkSession, base: str, partition_key: str = "feed-poller") -> DataFrame:
    """One stream record per feed entry, in send order (fetched_at, response_id, entry_index)."""
    e = ops.entry_records(_responses(spark, base), partition_key)
    return e.orderBy("fetched_at", "response_id", "entry_index").select(
        "response_id", "entry_index", "partition_key", "symbol", "data"
    )


def feed_document_publish(spark: SparkSession, base: str, partition_key: str = "docs-poller") -> DataFrame:
    """One stream record per response holding the whole document."""
    d = ops.document_records(_responses(spark, base), partition_key)
    return d.select("response_id", "partition_key", "entries", "data")


def latest_feed_entry_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The current row per symbol from the latest fetched response listing it."""
    return ops.latest_per_symbol(_responses(spark, base))


def feed_entry_history(spark: SparkSession, base: str) -> DataFrame:
    """Price history: one row per distinct (symbol, updated)."""
    return ops.price_history(_responses(spark, base))


def feed_price_bars(spark: SparkSession, base: str) -> DataFrame:
    """Hourly opening, highest, lowest and closing price per symbol."""
    return ops.price_bars(ops.price_history(_responses(spark, base)))


def record_folder_append(spark: SparkSession, base: str) -> DataFrame:
    """Append published feed records to a copy of the record stream's folder and read it back in shard order."""
    return append_feed(spark, read_table(spark, base, "records"), _responses(spark, base), work_path(spark, "stream-folder"))


def late_feed_responses(spark: SparkSession, base: str) -> DataFrame:
    """Responses that landed after a response fetched later had already landed."""
    return ops.late_responses(_responses(spark, base))


def feed_document_entries(spark: SparkSession, base: str, stream: str = "market-docs") -> DataFrame:
    """Whole-document records of the stream exploded into one row per entry."""
    texts = stream_texts(read_table(spark, base, "records"), stream)
    return ops.document_entries(texts)


def feed_record_word_count(spark: SparkSession, base: str, stream: str = "market-feed") -> DataFrame:
    """Space-separated word counts over the feed records of a stream."""
    texts = stream_texts(read_table(spark, base, "records"), stream)
    return space_word_count(texts, "text")


__all__ = [name for name in dir() if not name.startswith("_") and name not in ("F", "ops")]


# Reference SQL (DuckDB, tables registered as views under their names).
FEED_RECORD_WORD_COUNT_SQL = """
WITH d AS (SELECT DISTINCT stream, shard_id, seq, data FROM records WHERE stream = 'market-feed'),
t AS (SELECT try(decode(data)) AS txt FROM d)
SELECT w AS word, count(*) AS count FROM (SELECT unnest(string_split(txt, ' ')) AS w FROM t WHERE txt IS NOT NULL)
GROUP BY w
"""

LATE_FEED_RESPONSES_SQL = """
WITH r AS (SELECT DISTINCT response_id, fetched_at, landed_at FROM feed_responses),
l AS (
  SELECT a.response_id, a.fetched_at, a.landed_at,
         (SELECT min(b.landed_at) FROM r b WHERE b.fetched_at > a.fetched_at) AS later_landed
  FROM r a
)
SELECT response_id, fetched_at, landed_at, later_landed, epoch_us(landed_at) - epoch_us(fetched_at) AS lag_us
FROM l WHERE landed_at > later_landed
"""


def feed_response_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Responses that are not JSON objects, with their kind, kept out of the feed streams."""
    return ops.quarantined_responses(_responses(spark, base))
