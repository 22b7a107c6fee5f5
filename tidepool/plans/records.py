"""The landed record stream: loading, shards, positions, text, traffic and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import traffic
from ..operators.ordering import rank_within
from ..operators.text import space_word_count, top_words_per_group, word_count
from ..functions.time import utc_hour
from ..functions.text import split_whitespace
from ..schemas import RECORD_KEY
from ..sinks.records import assign_shards_and_seq
from ..sources import records as src
from ..sources.tables import read_table


def _records(spark, base) -> DataFrame:
    return read_table(spark, base, "records")


def load_records(spark: SparkSession, base: str) -> DataFrame:
    """Every valid record exactly once, under the declared schema."""
    valid, _ = src.validate_records(_records(spark, base))
    return valid


def single_shard_records(spark: SparkSession, base: str, stream: str = "rf-snapshots",
                         shard_id: str = "shardId-000000000100") -> DataFrame:
    """One shard of one stream in seq order, numbered from 1."""
    one = src.select_shard(_records(spark, base), stream, shard_id).dropDuplicates(RECORD_KEY)
    ranked = rank_within(one, ["stream", "shard_id"], ["seq"], "seq", name="ordinal")
    return ranked.select("ordinal", "seq", "partition_key", "arrival_ts", "data")


def resume_after_positions(spark: SparkSession, base: str, app_name: str = "snapshot-consumer") -> DataFrame:
    """Records an application still has to process after its saved positions."""
    left = src.resume(_records(spark, base), read_table(spark, base, "shard_positions"), app_name)
    return left.dropDuplicates(RECORD_KEY).select("stream", "shard_id", "seq", "partition_key", "arrival_ts", "data")


def consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    """How far each consuming application is behind on every shard of its streams."""
    return src.consumer_lag(_records(spark, base), read_table(spark, base, "shard_positions"))


def record_text_decode(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct record's bytes decoded as UTF-8."""
    return traffic.decode_text(_records(spark, base))


def shard_traffic_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per shard: rows, records, redeliveries, bytes, seq and arrival ranges, keys."""
    return traffic.traffic_summary(_records(spark, base))


def shard_minute_throughput(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and records per shard and minute against the per-shard write ceiling."""
    return traffic.minute_throughput(_records(spark, base))


def out_of_order_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Records that arrived earlier than a record sent before them on their shard."""
    return traffic.out_of_order(_records(spark, base))


def partitioned_record_write(spark: SparkSession, base: str, target_stream: str = "ops-text-copy",
                             shards: int = 16, source_stream: str = "ops-text",
                             target_path: str | None = None) -> DataFrame:
    """ops-text records re-keyed onto ``shards`` shards of a target stream, with new seqs."""
    recs = _records(spark, base).where(F.col("stream") == source_stream).dropDuplicates(RECORD_KEY)
    existing = None
    if target_path is not None:
        from ..sinks.records import read_existing

        existing = read_existing(spark, target_path, target_stream)
    return assign_shards_and_seq(recs, target_stream, shards, ["arrival_ts", "shard_id", "seq"], existing)


def interval_word_count(spark: SparkSession, base: str, interval: str = "1 second",
                        stream: str = "ops-text") -> DataFrame:
    """Space-separated words per interval of arrival time."""
    texts = traffic.stream_texts(_records(spark, base), stream)
    windowed = texts.select(F.window("arrival_ts", interval).start.alias("window_start"), "text")
    return space_word_count(windowed, "text", by=["window_start"])


def hourly_top_words(spark: SparkSession, base: str, k: int = 10, stream: str = "ops-text") -> DataFrame:
    """The k most frequent words of the text stream in every hour of arrival."""
    texts = traffic.stream_texts(_records(spark, base), stream)
    words = texts.select(utc_hour("arrival_ts").alias("hour"), F.explode(split_whitespace("text")).alias("token"))
    counts = word_count(words, by=["hour"])
    return top_words_per_group(counts, "hour", k)


# Reference SQL (DuckDB, tables registered as views under their names). Times are
# taken in UTC.
RECORD_TEXT_DECODE_SQL = """
WITH d AS (SELECT DISTINCT ON (stream, shard_id, seq) stream, shard_id, seq, data FROM records)
SELECT stream, shard_id, seq, try(decode(data)) AS text, try(decode(data)) IS NOT NULL AS valid FROM d
"""

SHARD_TRAFFIC_SUMMARY_SQL = """
WITH r AS (
  SELECT stream, shard_id, seq, count(*) AS n, max(octet_length(data)) AS b,
         min(arrival_ts) AS a0, max(arrival_ts) AS a1
  FROM records GROUP BY stream, shard_id, seq
), k AS (
  SELECT stream, shard_id, count(DISTINCT partition_key) AS partition_keys FROM records GROUP BY stream, shard_id
)
SELECT r.stream, r.shard_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS records,
       CAST(sum(n) - count(*) AS BIGINT) AS redelivered, CAST(sum(b) AS BIGINT) AS bytes,
       min(seq) AS first_seq, max(seq) AS last_seq, min(a0) AS first_arrival, max(a1) AS last_arrival,
       any_value(k.partition_keys) AS partition_keys
FROM r JOIN k USING (stream, shard_id)
GROUP BY r.stream, r.shard_id
"""

SHARD_MINUTE_THROUGHPUT_SQL = """
WITH d AS (SELECT DISTINCT stream, shard_id, seq, timezone('UTC', arrival_ts) AS ts, octet_length(data) AS b FROM records),
s AS (SELECT stream, shard_id, date_trunc('second', ts) AS sec, count(*) AS n, sum(b) AS sb FROM d GROUP BY ALL)
SELECT stream, shard_id, date_trunc('minute', sec) AS minute, CAST(sum(n) AS BIGINT) AS records,
       CAST(sum(sb) AS BIGINT) AS bytes, CAST(max(sb) AS BIGINT) AS peak_second_bytes, max(sb) > 1048576 AS over_ceiling
FROM s GROUP BY ALL
"""

OUT_OF_ORDER_ARRIVALS_SQL = """
WITH d AS (SELECT DISTINCT stream, shard_id, seq, arrival_ts FROM records),
w AS (
  SELECT *, max(arrival_ts) OVER (PARTITION BY stream, shard_id ORDER BY seq
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM d
)
SELECT stream, shard_id, seq, arrival_ts, prior_max, epoch_us(prior_max) - epoch_us(arrival_ts) AS lag_us
FROM w WHERE arrival_ts < prior_max
"""

INTERVAL_WORD_COUNT_SQL = """
WITH d AS (SELECT DISTINCT stream, shard_id, seq, arrival_ts, data FROM records WHERE stream = 'ops-text'),
t AS (SELECT date_trunc('second', timezone('UTC', arrival_ts)) AS ws, try(decode(data)) AS txt FROM d)
SELECT ws AS window_start, w AS word, count(*) AS count
FROM (SELECT ws, unnest(string_split(txt, ' ')) AS w FROM t WHERE txt IS NOT NULL)
GROUP BY ALL
"""

CONSUMER_LAG_SQL = """
WITH d AS (SELECT DISTINCT stream, shard_id, seq, arrival_ts, octet_length(data) AS n FROM records),
p AS (SELECT app_name, stream, shard_id, max(seq) AS saved_seq FROM shard_positions GROUP BY ALL),
s AS (SELECT DISTINCT app_name, p.stream, d.shard_id FROM p JOIN d USING (stream) UNION SELECT app_name, stream, shard_id FROM p),
l AS (SELECT stream, shard_id, max(arrival_ts) AS latest FROM d GROUP BY ALL),
w AS (SELECT s.*, p.saved_seq, l.latest FROM s LEFT JOIN p USING (app_name, stream, shard_id) LEFT JOIN l USING (stream, shard_id))
SELECT w.app_name, w.stream, w.shard_id, w.saved_seq, count(d.seq) AS waiting, CAST(coalesce(sum(d.n), 0) AS BIGINT) AS waiting_bytes,
       min(d.arrival_ts) AS oldest_waiting,
       epoch_us(max(w.latest)) - epoch_us(min(d.arrival_ts)) AS lag_us
FROM w LEFT JOIN d ON d.stream = w.stream AND d.shard_id = w.shard_id AND (w.saved_seq IS NULL OR d.seq > w.saved_seq)
GROUP BY w.app_name, w.stream, w.shard_id, w.saved_seq
"""

HOURLY_TOP_WORDS_SQL = r"""
WITH d AS (SELECT DISTINCT stream, shard_id, seq, arrival_ts, data FROM records WHERE stream = 'ops-text'),
t AS (SELECT date_trunc('hour', timezone('UTC', arrival_ts)) AS hour, try(decode(data)) AS txt FROM d),
w AS (
  SELECT hour, unnest(list_filter(regexp_split_to_array(txt,
    '[\x{0009}-\x{000D}\x{001C}-\x{001F}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'),
    lambda x: x <> '')) AS word
  FROM t WHERE txt IS NOT NULL
),
c AS (SELECT hour, word, count(*) AS count FROM w GROUP BY ALL),
r AS (SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY count DESC, word ASC) AS INTEGER) AS rank, word, count FROM c)
SELECT hour, rank, word, count FROM r WHERE rank <= 10
"""


def record_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Record rows refused by the loader, with the first null column as the reason."""
    _, quarantine = src.validate_records(_records(spark, base))
    return quarantine.select("stream", "shard_id", "seq", "partition_key", "arrival_ts", "reason")
