"""Runs with side effects: the stores, stream folders and tables the jobs maintain.

Each run reads its inputs, writes its outputs idempotently (a rerun on the same
input leaves the same files and rows) and returns the DataFrame it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import feeds as feed_ops
from ..operators import transfer as transfer_ops
from ..operators.captures import DEFAULT_SEGMENT_SIZE, DEFAULT_SNAPSHOT_SIZE, frame_records, quarantined_captures
from ..operators.framing import rank_in_shard, record_candidates
from ..operators.recovery import recover_snapshots, repair_snapshots
from ..schemas import RECORD, RECORD_KEY
from ..session import stage, work_path
from ..sinks.files import write_snapshot_files
from ..sinks.records import append_once, assign_shards_and_seq, read_existing, read_ledger, write_records
from ..sources import records as src


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the new content of ``path``.

    The new rows are staged first, so a table can be rewritten from a plan that
    reads its old content.
    """
    staged = stage(df)
    staged.write.mode("overwrite").parquet(path)
    return staged


def consume_and_store(spark: SparkSession, records: DataFrame, store: str, rejects: str,
                      stream: str = transfer_ops.CAPTURE_STREAM, shard_id: str | None = None) -> DataFrame:
    """Frame and verify the capture stream; store accepted snapshots; write the rejects.

    Accepted snapshots with file-safe ids become ``<id>.json`` and ``<id>.bin`` in
    ``store`` (identical files are left untouched, so a rerun changes nothing);
    failed, incomplete, superseded and unsafe frames go to the ``rejects`` table.
    """
    frames = stage(transfer_ops.consume_frames(records, stream=stream, shard_id=shard_id))
    write_snapshot_files(transfer_ops.accepted_snapshots(frames), store)
    transfer_ops.snapshot_rejects(frames).write.mode("overwrite").parquet(rejects)
    return transfer_ops.verified(frames)


def publish_captures(spark: SparkSession, captures: DataFrame, folder: str, stream: str = "rf-snapshots",
                     shards: int = 4, snapshot_size: int = DEFAULT_SNAPSHOT_SIZE,
                     segment_size: int = DEFAULT_SEGMENT_SIZE, quarantine: str | None = None) -> DataFrame:
    """Append the framed records of every valid capture to a record folder.

    A capture's records share one partition key (its id), hence one shard, and get
    seqs in send order after the shard's current maximum, so each header precedes
    its segments. Snapshots whose ids already have a header in the folder are not
    sent again, so a rerun appends nothing.
    """
    framed = frame_records(captures, snapshot_size, segment_size)
    existing = read_existing(spark, folder, stream)
    if existing is not None:
        sent = record_candidates(existing).select("snapshot_id").distinct()
        framed = framed.join(sent, on="snapshot_id", how="left_anti")
    rows = framed.select(
        F.col("capture_id").alias("partition_key"),
        F.current_timestamp().alias("arrival_ts"),
        "data",
        F.col("byte_offset").alias("_offset"),
        F.col("segment_index").cast("long").alias("_index"),
    )
    # Send order: capture by capture (grouped by a hash of the id), then by offset and
    # segment, so the frames of two captures sharing a shard never interleave.
    keyed = rows.select("partition_key", "arrival_ts", "data",
                        F.xxhash64("partition_key").alias("_capture"),
                        F.col("partition_key").alias("shard_id"),
                        (F.col("_offset") * 2 + F.col("_index") + 1).alias("seq"))
    recs = stage(assign_shards_and_seq(keyed, stream, shards, ["_capture", "shard_id", "seq"], existing))
    write_records(recs, folder)
    if quarantine:
        quarantined_captures(captures).write.mode("overwrite").parquet(quarantine)
    return recs


def publish_feed_entries(spark: SparkSession, responses: DataFrame, folder: str, stream: str = "market-feed",
                         partition_key: str = "feed-poller", shards: int = 4,
                         quarantine: str | None = None) -> DataFrame:
    """Append one record per feed entry to a record folder, in fetch order."""
    entries = feed_ops.entry_records(responses, partition_key)
    sent = entries.select("partition_key", F.col("fetched_at").alias("arrival_ts"), "data", "response_id", "entry_index")
    source = ["response_id", "entry_index"]
    recs = append_once(sent, folder, stream, shards, source, ["arrival_ts", *source])
    if quarantine:
        feed_ops.quarantined_responses(responses).write.mode("overwrite").parquet(quarantine)
    return recs


def publish_feed_documents(spark: SparkSession, responses: DataFrame, folder: str, stream: str = "market-docs",
                           partition_key: str = "docs-poller", shards: int = 4) -> DataFrame:
    """Append one record per whole feed response to a record folder, in fetch order."""
    sent = feed_ops.document_records(responses, partition_key).select(
        "partition_key", F.col("fetched_at").alias("arrival_ts"), "data", "response_id")
    return append_once(sent, folder, stream, shards, ["response_id"], ["arrival_ts", "response_id"])


def copy_records(spark: SparkSession, records: DataFrame, folder: str, source_stream: str = "ops-text",
                 stream: str = "ops-text-copy", shards: int = 16) -> DataFrame:
    """Append the records of one stream to another, dealt over ``shards`` shards by partition key, in arrival order."""
    sent = records.where(F.col("stream") == source_stream).dropDuplicates(["stream", "shard_id", "seq"])
    return append_once(sent, folder, stream, shards, ["shard_id", "seq"], ["arrival_ts", "shard_id", "seq"])


def recover_and_store(spark: SparkSession, records: DataFrame, store: str) -> DataFrame:
    """Find snapshots that damaged frames swallowed and store them by id beside the accepted ones in ``store``."""
    found = stage(recover_snapshots(records))
    write_snapshot_files(found, store)
    return found.drop("safe")


def repair_and_store(spark: SparkSession, records: DataFrame, store: str) -> DataFrame:
    """Repair snapshots with a foreign record or two swapped segments and store them by id beside the accepted ones."""
    found = stage(repair_snapshots(records))
    write_snapshot_files(found, store)
    return found.drop("safe")


def append_feed(spark: SparkSession, records: DataFrame, responses: DataFrame, folder: str) -> DataFrame:
    """Put ``records`` and what ``responses`` hold, as entries and as documents, into a new stream folder, and read it back.

    Records come with their ``ordinal`` in their shard by seq and whether they were ``appended``.
    A folder that already has records keeps them and takes only what is new in ``responses``.
    """
    if read_existing(spark, folder, "") is None:
        write_records(records.dropDuplicates(RECORD_KEY), folder)
    publish_feed_entries(spark, responses, folder)
    publish_feed_documents(spark, responses, folder)
    published = read_ledger(spark, folder, "market-feed").union(read_ledger(spark, folder, "market-docs"))
    stored = spark.read.schema(RECORD).parquet(folder)
    placed = rank_in_shard(stored.select(*RECORD_KEY)).join(published.select(*RECORD_KEY, F.lit(True).alias("appended")), RECORD_KEY, "left")
    return stored.join(placed, RECORD_KEY).select(
        "stream", "shard_id", F.col("rank").alias("ordinal"), "seq", "partition_key", "arrival_ts", "data", F.coalesce("appended", F.lit(False)).alias("appended")
    )


def upsert_latest_entries(spark: SparkSession, responses: DataFrame, current: str) -> DataFrame:
    """Merge the latest entry per symbol into the current table at ``current``.

    The merge keeps, per symbol, the row of the latest fetched response (ties to
    the larger response id), so a late-landing older response never overwrites a
    newer row.
    """
    new = feed_ops.latest_per_symbol(responses)
    old = _read_or_none(spark, current)
    both = new if old is None else old.select(*new.columns).unionByName(new)
    pick = F.max(F.struct("fetched_at", "response_id", *[c for c in new.columns if c not in ("symbol", "fetched_at", "response_id")]))
    merged = both.groupBy("symbol").agg(pick.alias("w")).select("symbol", *[F.col(f"w.{c}").alias(c) for c in new.columns if c != "symbol"])
    return _replace_table(merged.select(*new.columns), current)


def append_price_history(spark: SparkSession, responses: DataFrame, history: str) -> DataFrame:
    """Append only the (symbol, updated) rows the history table does not hold yet."""
    rows = feed_ops.price_history(responses)
    old = _read_or_none(spark, history)
    fresh = rows if old is None else rows.join(old.select("symbol", "updated"), on=["symbol", "updated"], how="left_anti")
    fresh = stage(fresh)
    fresh.write.mode("append").parquet(history)
    return fresh


def resume_and_save_positions(spark: SparkSession, records: DataFrame, positions_path: str,
                              app_name: str = "snapshot-consumer") -> DataFrame:
    """Records still to process after the saved positions; the new positions are saved."""
    positions = _read_or_none(spark, positions_path)
    left = records if positions is None else src.resume(records, positions, app_name)
    todo = left.dropDuplicates(RECORD_KEY)
    todo = stage(todo.select(*[f.name for f in RECORD.fields]))
    src.new_positions(todo, app_name).write.mode("append").parquet(positions_path)
    return todo


def merge_manifest_store(spark: SparkSession, records: DataFrame, store_table: str) -> DataFrame:
    """Upsert the headers accepted now into the manifest store table at ``store_table``.

    Changed and new manifests are appended; of several rows with one id the last stored counts.
    Merging the same headers again appends nothing.
    """
    columns = ["snapshot_id", "path", "body", "stored_at"]
    every = spark.read.parquet(store_table).select(*columns)
    old = stage(every.groupBy("snapshot_id").agg(F.max_by(F.struct(*columns), "stored_at").alias("last")).select("last.*"))
    frames = transfer_ops.consume_frames(records, with_payload=False).withColumn("payload", F.lit(None).cast("binary"))
    merged = transfer_ops.merge_manifest_store(old, transfer_ops.accepted_snapshots(frames))
    merged = stage(merged)
    same = F.col("body").eqNullSafe(F.col("_body")) & F.col("path").eqNullSafe(F.col("_path"))
    changed = merged.join(old.select("snapshot_id", F.col("body").alias("_body"), F.col("path").alias("_path")), "snapshot_id", "left").where(~same)
    changed.select("snapshot_id", "path", "body", F.current_timestamp().alias("stored_at")).write.mode("append").parquet(store_table)
    return merged
