"""Snapshots that the consumer lost: their header was swallowed by a damaged frame, or their records came with a fault."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.snapshot import floor_div, is_safe_id
from ..functions.text import record_text
from ..schemas import RECORD_KEY, SHARD
from ..session import ship_package, stage
from .framing import CHUNK_ROWS
from .transfer import CAPTURE_STREAM, Framed, frame_shards, verify_frames

#: Records that a claim is matched with at a time.
BLOCK_RECORDS = 256


def claimed_records(claims: DataFrame, ranked: DataFrame, block_records: int = BLOCK_RECORDS) -> DataFrame:
    """Pair every claim with the records that it covers.

    A claim (stream, shard_id, attempt, rank, segments) covers the next ``segments``
    ranks of its shard. Claims may overlap, so a record can belong to several. Both sides
    meet per block of ranks, which keeps a busy shard out of any single task.
    """
    block = lambda rank: floor_div(rank, F.lit(block_records))
    first, last = F.col("rank") + 1, F.col("rank") + F.col("segments")
    spread = claims.select(
        *SHARD, "attempt", first.alias("_first"), last.alias("_last"), F.explode(F.sequence(block(first), block(last))).alias("_block")
    )
    records = ranked.select(*SHARD, "seq", "rank", block(F.col("rank")).alias("_block"))
    inside = (F.col("rank") >= F.col("_first")) & (F.col("rank") <= F.col("_last"))
    return records.join(spread, [*SHARD, "_block"]).where(inside).select(*RECORD_KEY, "rank", "attempt")


def undelivered_claims(records: DataFrame, framed: Framed) -> DataFrame:
    """Header candidates whose snapshot no frame delivered and whose segments fit into what is left of their shard.

    ``left`` counts the records after the candidate, and ``lost_in`` is the attempt of the
    frame that took it for a segment, if one did. Longer claims are dropped here, before any bytes move.
    """
    accepted = verify_frames(records, framed, with_payload=False).where("accepted").select("snapshot_id").distinct()
    ends = framed.ranked.groupBy(*SHARD).agg(F.max("rank").alias("_end"))
    place = framed.located.select(*RECORD_KEY, "rank", F.when(F.col("segment_index") >= 0, F.col("attempt")).alias("lost_in"))
    claims = framed.candidates.where("checksum is not null").join(accepted, "snapshot_id", "left_anti").join(place, RECORD_KEY).join(ends, SHARD)
    return claims.withColumn("left", F.col("_end") - F.col("rank")).where(F.col("segments") <= F.col("left")).select(
        *SHARD, F.col("seq").alias("attempt"), "rank", "segments", "left", "snapshot_id", "checksum", "lost_in", record_text("data").alias("header")
    )


def claimed_data(records: DataFrame, claims: DataFrame, ranked: DataFrame) -> DataFrame:
    """The records that each claim covers, with their bytes."""
    covered = claimed_records(claims, ranked)
    data = records.join(covered.select(*RECORD_KEY).distinct(), RECORD_KEY, "left_semi").select(*RECORD_KEY, "data").dropDuplicates(RECORD_KEY)
    return covered.join(data, RECORD_KEY)


def first_claims(found: DataFrame) -> DataFrame:
    """Of several claims for one snapshot id the one with the lowest attempt, then the lowest shard."""
    first = found.groupBy("snapshot_id").agg(F.min(F.struct("attempt", "shard_id")).alias("_first")).select("snapshot_id", "_first.*")
    return found.join(first, ["snapshot_id", "attempt", "shard_id"])


def _recovered(records: DataFrame, claims: DataFrame, ranked: DataFrame) -> DataFrame:
    swallowed = claims.where("lost_in is not null")
    payloads = claimed_data(records, swallowed, ranked).groupBy(*SHARD, "attempt").agg(
        F.expr("listagg(data) WITHIN GROUP (ORDER BY rank)").alias("payload")
    ).withColumn("_actual", F.sha2("payload", 256))
    return first_claims(stage(swallowed.join(payloads, [*SHARD, "attempt"]).where(F.col("_actual") == F.col("checksum"))))


def recover_snapshots(records: DataFrame, stream: str = CAPTURE_STREAM, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """One row per snapshot id that no frame delivered although its header and all its bytes arrived in order.

    Every header candidate, also one inside a frame, claims the records after it. A claim
    counts when its shard holds that many more records and their bytes have the header's
    checksum. Of several for one id the lowest ``attempt`` (the header's seq) counts, then
    the lowest shard. ``lost_in`` is the attempt of the frame that took the header for a segment.
    """
    records = records.where(F.col("stream") == stream)
    framed = frame_shards(records, chunk_rows)
    return _recovered(records, stage(undelivered_claims(records, framed)), framed.ranked).select(
        "snapshot_id", "shard_id", "attempt", "lost_in", "header", "payload", F.octet_length("payload").cast("long").alias("bytes"), "checksum",
        is_safe_id("snapshot_id").alias("safe"),
    )


def find_repair(parts: list[bytes], segments: int, checksum: str) -> tuple[str, int, bytes] | None:
    """How to get the bytes with ``checksum`` from the records after a header: the fault, its place and the repaired bytes.

    Either one of the first ``segments + 1`` records is foreign and left out, or two
    neighbours of the first ``segments`` change places.
    """
    def search(fault: str, own: list[bytes], places: int, rest) -> tuple[str, int, bytes] | None:
        before = hashlib.sha256()  # what comes before the place is hashed once
        for i in range(places):
            trial = before.copy()
            for part in rest(own, i):
                trial.update(part)
            if trial.hexdigest() == checksum:
                return fault, i, b"".join([*own[:i], *rest(own, i)])
            before.update(own[i])
        return None

    found = None
    if len(parts) > segments:
        found = search("foreign_record", parts[: segments + 1], segments + 1, lambda own, i: own[i + 1 :])
    return found or search("swapped_segments", parts[:segments], segments - 1, lambda own, i: [own[i + 1], own[i], *own[i + 2 :]])


def repair_snapshots(records: DataFrame, stream: str = CAPTURE_STREAM, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """One row per snapshot id that was neither delivered nor recovered but can be repaired (see ``find_repair``).

    ``position`` is the place, from 0 after the header, of the foreign record or of the first of two swapped ones.
    """
    records = records.where(F.col("stream") == stream)
    framed = frame_shards(records, chunk_rows)
    claims = stage(undelivered_claims(records, framed))
    whole = stage(_recovered(records, claims, framed.ranked).select("snapshot_id"))
    broken = claims.join(whole, "snapshot_id", "left_anti")
    # One record more than the header asks for, where there is one.
    longer = broken.withColumn("segments", F.least(F.col("segments") + 1, F.col("left")))
    asked = broken.select(*SHARD, "attempt", F.col("segments").alias("wanted"), "checksum")
    parts = claimed_data(records, longer, framed.ranked).join(asked, [*SHARD, "attempt"])
    ship_package(records.sparkSession)

    def repair(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("rank")
        found = find_repair(rows.column("data").to_pylist(), rows.column("wanted")[0].as_py(), rows.column("checksum")[0].as_py())
        own = rows.select([*SHARD, "attempt"]).slice(0, 1 if found else 0)
        for name, kind, i in (("fault", pa.string(), 0), ("position", pa.int64(), 1), ("payload", pa.binary(), 2)):
            own = own.append_column(name, pa.array([found[i]] if found else [], kind))
        return own

    repaired = parts.select(*SHARD, "attempt", "rank", "wanted", "checksum", "data").groupBy(*SHARD, "attempt").applyInArrow(
        repair, "stream string, shard_id string, attempt long, fault string, position long, payload binary"
    )
    return first_claims(stage(broken.join(repaired, [*SHARD, "attempt"]))).select(
        "snapshot_id", "shard_id", "attempt", "fault", "position", "header", "payload", F.octet_length("payload").cast("long").alias("bytes"),
        is_safe_id("snapshot_id").alias("safe"),
    )
