"""Landed feed responses: classification, per-entry and per-document records,
the current row per symbol, the price history, and late landings.

A response body is one JSON object whose members (keyed "1", "2", ...) are feed
entries. Members are read with their position in the body, since the position
is the send order of per-entry records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.json import (
    integer_member,
    is_object,
    json_type,
    number_member,
    number_or_numeric_string,
    spaced_json,
    strict_json,
    string_member,
)
from ..session import stage
from .ordering import prior_max_within

_RESPONSE_COLS = ["response_id", "endpoint", "fetched_at", "landed_at", "http_status", "body"]


def classify(responses: DataFrame) -> DataFrame:
    """One row per response id with ``kind`` (empty, invalid, not_object, object) and ``entries``."""
    once = responses.select(*_RESPONSE_COLS).dropDuplicates(["response_id"])
    v = strict_json("body")
    empty = F.col("body").isNull() | (F.col("body") == "")
    kind = (
        F.when(empty, F.lit("empty"))
        .when(v.isNull(), F.lit("invalid"))
        .when(is_object(v), F.lit("object"))
        .otherwise(F.lit("not_object"))
    )
    typed = once.withColumn("kind", kind)
    return typed.withColumn(
        "entries",
        F.when(F.col("kind") == "object", F.size(F.json_object_keys("body")).cast("int")),
    )


def object_responses(responses: DataFrame) -> DataFrame:
    return classify(responses).where(F.col("kind") == "object")


def quarantined_responses(responses: DataFrame) -> DataFrame:
    """Responses that are not JSON objects, with their kind."""
    return classify(responses).where(F.col("kind") != "object").select("response_id", "fetched_at", "kind", "http_status", "body")


def members(responses: DataFrame) -> DataFrame:
    """One row per top-level member of every object response, in body order.

    Columns: response_id, fetched_at, entry_index, entry_key, value (VARIANT).
    """
    obj = object_responses(responses)
    parsed = obj.select(
        "response_id", "fetched_at",
        F.posexplode(F.from_json("body", "map<string,variant>")).alias("entry_index", "entry_key", "value"),
    )
    return parsed.withColumn("entry_index", F.col("entry_index").cast("int"))


def entry_records(responses: DataFrame, partition_key: str = "feed-poller") -> DataFrame:
    """Per-entry stream records: each member's value as spaced JSON bytes, keys dropped."""
    m = members(responses)
    symbol = F.when(is_object("value"), string_member("value", "$.symbol"))
    return m.select(
        "response_id",
        "entry_index",
        F.lit(partition_key).alias("partition_key"),
        symbol.alias("symbol"),
        F.encode(spaced_json(F.to_json("value")), "UTF-8").alias("data"),
        "fetched_at",
    )


def document_records(responses: DataFrame, partition_key: str = "docs-poller") -> DataFrame:
    """One record per object response holding the whole document as spaced JSON bytes."""
    obj = object_responses(responses)
    return obj.select(
        "response_id",
        F.lit(partition_key).alias("partition_key"),
        "entries",
        F.encode(spaced_json(F.to_json(strict_json("body"))), "UTF-8").alias("data"),
        "fetched_at",
    )


def entry_fields(value) -> dict:
    """Typed members of a feed entry held in a VARIANT."""
    return {
        "symbol": string_member(value, "$.symbol"),
        "name": string_member(value, "$.name"),
        "rank": integer_member(value, "$.rank"),
        "price": number_or_numeric_string(value, "$.price"),
        "change_24h": number_member(value, "$.change_24h"),
        "updated": integer_member(value, "$.updated"),
    }


def object_entries(responses: DataFrame) -> DataFrame:
    """Object-valued members with typed fields, one row per (response, member)."""
    m = members(responses).where(is_object("value"))
    fields = entry_fields(F.col("value"))
    return m.select("response_id", "fetched_at", "entry_index", *[c.alias(k) for k, c in fields.items()])


def latest_per_symbol(responses: DataFrame) -> DataFrame:
    """The current row per symbol: the entry of the latest fetched response listing it.

    Ties go to the larger response id, then the earlier position in the body. The
    choice is a ``max`` over a struct, which aggregates partially before the
    shuffle, so a symbol listed in every response costs no more than a rare one.
    """
    e = object_entries(responses).where(F.col("symbol").isNotNull())
    pick = F.max(F.struct(
        "fetched_at", "response_id", (-F.col("entry_index")).alias("neg_pos"),
        "name", "rank", "price", "change_24h", "updated",
    )).alias("w")
    return e.groupBy("symbol").agg(pick).select(
        "symbol", "w.name", "w.rank", "w.price", "w.change_24h", "w.updated", "w.fetched_at", "w.response_id",
    )


def price_history(responses: DataFrame) -> DataFrame:
    """One row per distinct (symbol, updated) with the earliest sighting's price and rank."""
    e = object_entries(responses).where(F.col("symbol").isNotNull() & F.col("updated").isNotNull())
    first = F.min(F.struct("fetched_at", "response_id", "entry_index", "price", "rank")).alias("f")
    return e.groupBy("symbol", "updated").agg(
        first, F.count_distinct("response_id").alias("times_seen")
    ).select("symbol", "updated", "f.price", "f.rank", F.col("f.fetched_at").alias("first_seen"), "times_seen")


def price_bars(history: DataFrame) -> DataFrame:
    """Hourly open, high, low and close per symbol from a price history, with the close of the symbol's bar before.

    Prices that aren't finite numbers and times outside the years 1970 to 9999 are left out.
    The bar before is carried over from block to block of hours, so a symbol's bars need not meet in one task.
    That reads the bars several times, so they are staged, and ``history`` is worked out once.
    """
    price, seconds = F.col("price"), F.col("updated")
    usable = history.where(price.isNotNull() & ~F.isnan("price") & (F.abs("price") != float("inf")) & seconds.between(0, 253402300799))
    bars = usable.groupBy("symbol", F.floor(seconds / 3600).cast("long").alias("_hour")).agg(
        F.min_by("price", "updated").alias("open"), F.max("price").alias("high"), F.min("price").alias("low"), F.max_by("price", "updated").alias("close"),
        F.count("*").alias("updates"),
    )
    named = prior_max_within(stage(bars).withColumn("_bar", F.struct("_hour", "close")), ["symbol"], "_hour", "_bar", name="_before")
    return named.select(
        "symbol", F.timestamp_seconds(F.col("_hour") * 3600).alias("hour"), "open", "high", "low", "close", "updates", F.col("_before.close").alias("prior_close")
    )


def late_responses(responses: DataFrame, bucket: str = "hour") -> DataFrame:
    """Responses that landed after a response fetched later had already landed.

    ``later_landed`` is the earliest landing among responses with a strictly later
    fetch time. It is a suffix minimum in fetch order, computed per time bucket in
    parallel and carried across buckets through a table of one row per bucket.
    """
    once = responses.select("response_id", "fetched_at", "landed_at").dropDuplicates(["response_id"])
    b = once.withColumn("_b", F.date_trunc(bucket, "fetched_at")).withColumn("_nf", -F.unix_micros("fetched_at"))
    per_bucket = b.groupBy("_b").agg(F.min("landed_at").alias("_bmin"))
    after = Window.orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select("_b", F.min("_bmin").over(after).alias("_carry"))
    later = Window.partitionBy("_b").orderBy("_nf").rangeBetween(Window.unboundedPreceding, -1)
    with_later = b.join(carried, on="_b").withColumn(
        "later_landed", F.least(F.col("_carry"), F.min("landed_at").over(later))
    )
    return with_later.where(F.col("landed_at") > F.col("later_landed")).select(
        "response_id", "fetched_at", "landed_at", "later_landed",
        (F.unix_micros("landed_at") - F.unix_micros("fetched_at")).alias("lag_us"),
    )


def document_entries(records: DataFrame) -> DataFrame:
    """Explode whole-document feed records into one row per object-valued member.

    Input: distinct records (shard_id, seq, text) whose text is the document.
    """
    v = strict_json("text")
    docs = records.where(is_object(v)).select("shard_id", "seq", "text")
    m = docs.select(
        "shard_id", "seq",
        F.explode(F.from_json("text", "map<string,variant>")).alias("entry_key", "value"),
    ).where(is_object("value"))
    f = entry_fields(F.col("value"))
    return m.select("shard_id", "seq", "entry_key", f["symbol"].alias("symbol"), f["name"].alias("name"),
                    f["rank"].alias("rank"), f["price"].alias("price"), f["updated"].alias("updated"))


__all__ = [
    "classify", "document_entries", "document_records", "entry_records", "late_responses",
    "latest_per_symbol", "members", "object_entries", "price_history", "quarantined_responses",
    "json_type",
]
