"""Weighted rendezvous hashing of records onto shards, with gapless places inside each shard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table

#: Rows of a shard that are numbered together in one task.
ROWS_A_BLOCK = 100_000


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, with the highest weighted score for ``key``.

    Every shard scores a key on its own, so the key and the weights alone decide. A new
    shard takes only the keys it scores highest for, and no other key moves. A shard's
    share of the keys follows its weight. A null key counts as the empty string.
    """
    key = F.coalesce(key.cast("string"), F.lit(""))
    scores = []
    for shard, weight in enumerate(weights):
        if weight < 0:
            raise ValueError("weights must not be negative")
        if weight:
            # The upper 52 bits of the hash as a number strictly between 0 and 1.
            draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12).cast("double") + 0.5) / float(1 << 52)
            scores.append(F.struct((-F.lit(float(weight)) / F.ln(draw)).alias("score"), F.lit(shard).alias("shard")))
    if not scores:
        raise ValueError("at least one shard needs a weight above zero")
    return F.array_max(F.array(*scores))["shard"]


def assign_shards(records: DataFrame, key: str, weights: Sequence[float], order_by: Sequence[str] = ()) -> DataFrame:
    """Add ``shard`` and ``slot`` to every record: slots of a shard run from 0 without gaps.

    Slots follow blocks of hashed keys, inside a block the key and ``order_by``. Each
    block is numbered in a task of its own and starts where the blocks before it end, so
    no task holds a whole shard. Repeated records and records with equal keys share a
    shard and get a slot each; which of two equal records comes first is open. An empty
    table gives an empty one. ``shard`` and ``slot`` of the input are replaced.
    """
    blocks = max(1, -(-records.count() // (ROWS_A_BLOCK * len(weights))))
    spread = F.pmod(F.xxhash64(key, *order_by, F.lit("slot")), F.lit(blocks))
    placed = records.withColumns({"shard": rendezvous_shard(F.col(key), weights), "_block": spread})
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "_block").count()
        .select("shard", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy("shard", "_block").orderBy(key, *order_by)
    numbered = placed.withColumn("_place", F.row_number().over(inside))
    return (
        numbered.join(starts, ["shard", "_block"])
        .withColumn("slot", F.col("_start") + F.col("_place") - 1)
        .drop("_block", "_start", "_place")
    )


def document_shards(spark: SparkSession, base: str, shards: int = 16) -> DataFrame:
    """Place all documents on equally weighted shards by their id.

    ``size`` is the text's length in UTF-8 bytes plus one, ``text_crc32`` its checksum (a
    null text has no bytes), and ``grown_shard`` the shard after adding one more.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    narrow = read_table(spark, base, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return assign_shards(narrow, "doc_id", [1.0] * shards, ["text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), F.col("shard").cast("int"), F.col("slot").cast("long"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1)).cast("int").alias("grown_shard"),
    )
