"""Framing of untagged snapshot records on a shard.

A snapshot travels as a JSON header record followed by exactly ``payload.segments``
raw records that carry no id or index: only their position after the header says
which snapshot they belong to. Per shard, records are walked in ``seq`` order;
outside a frame a header candidate opens a frame, inside a frame every record is a
segment - even one that looks like a header - and other records are skipped.

The walk is sequential by nature, yet one shard may hold a large share of all
records, so no step here gathers a whole shard in one task:

1. ``rank_in_shard`` numbers records 1, 2, ... within their shard with a two-level
   scheme: buckets of the shard's seq range are ranked in parallel, and a small
   per-bucket count table supplies the offsets.
2. Header candidates are cut into chunks of consecutive ranks. For each chunk the
   walk is summarised, in parallel, as a step function "entry rank -> last rank
   covered by a frame" (``_chunk_runs``); walks from different entry points merge
   quickly, so a chunk usually has one or two steps.
3. A scan over those step tables - a few rows per chunk - gives the true entry
   rank of every chunk (``_chunk_entries``).
4. Each chunk re-walks from its true entry (``_walk_chunk``) and emits the frames
   it accepts.
5. Accepted frames never overlap, so each record looks up the last accepted header
   at or before it (``locate_records``); a frame's size costs nothing by itself.

With a timeout, ``gap_closings`` first finds where arrival gaps end frames, again per
chunk with a small table that carries open frames on to later chunks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.json import integer_member, is_object, number_member, strict_json, string_member
from ..functions.snapshot import floor_div
from ..functions.text import record_text
from ..schemas import SHARD
from .ordering import rank_within
from ..session import ship_package, stage

# Records that are JSON objects start with '{' after optional JSON white space. Checking
# the hex of the first bytes spares parsing the raw sample records, which are the bulk.
_OBJECT_PREFIX_HEX = r"^(?:20|09|0A|0D)*(?:7B|$)"
_PREFIX_BYTES = 64

# Default number of consecutive records per walking chunk.
CHUNK_ROWS = 1 << 20


def header_fields(records: DataFrame) -> DataFrame:
    """Add the parsed manifest fields and ``is_candidate`` to every record.

    A candidate is valid UTF-8 text that parses as one strict JSON object whose
    ``payload.id`` is a string and ``payload.segments`` a positive integer written
    without decimal point or exponent.
    """
    maybe = F.hex(F.substring("data", 1, _PREFIX_BYTES)).rlike(_OBJECT_PREFIX_HEX)
    v = F.when(maybe, strict_json(record_text("data")))
    parsed = records.withColumn("_v", v)
    parsed = parsed.withColumn("_obj", F.coalesce(is_object("_v"), F.lit(False)))
    obj = F.col("_obj")
    parsed = (
        parsed.withColumn("snapshot_id", F.when(obj, string_member("_v", "$.payload.id")))
        .withColumn("segments", F.when(obj, integer_member("_v", "$.payload.segments")))
        .withColumn("length", F.when(obj, integer_member("_v", "$.payload.length")))
        .withColumn("checksum", F.when(obj, string_member("_v", "$.payload.checksum")))
        .withColumn("timestamp", F.when(obj, number_member("_v", "$.payload.meta.timestamp")))
        .withColumn("sample_rate", F.when(obj, integer_member("_v", "$.payload.meta.sample_rate")))
        .withColumn("format", F.when(obj, string_member("_v", "$.payload.meta.format")))
        .withColumn("source", F.when(obj, string_member("_v", "$.source")))
    )
    is_candidate = obj & F.col("snapshot_id").isNotNull() & F.coalesce(F.col("segments") > 0, F.lit(False))
    return parsed.withColumn("is_candidate", is_candidate).drop("_v", "_obj")


def header_candidates(records: DataFrame) -> DataFrame:
    """Records that would open a frame if met outside one, with their manifest fields."""
    return header_fields(records).where("is_candidate").drop("is_candidate")


def rank_in_shard(df: DataFrame, bucket_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add ``rank``: 1, 2, ... by ``seq`` within (stream, shard_id); seq must be unique there."""
    return rank_within(df, SHARD, ["seq"], "seq", bucket_rows)


# --- chunked walk -------------------------------------------------------------------

_RUNS = T.StructType([
    T.StructField("stream", T.StringType()),
    T.StructField("shard_id", T.StringType()),
    T.StructField("chunk", T.LongType()),
    T.StructField("upto", T.LongType()),
    T.StructField("exit", T.LongType()),
])

_ENTRIES = T.StructType([
    T.StructField("stream", T.StringType()),
    T.StructField("shard_id", T.StringType()),
    T.StructField("chunk", T.LongType()),
    T.StructField("entry", T.LongType()),
])

_ACCEPTED = T.StructType([
    T.StructField("stream", T.StringType()),
    T.StructField("shard_id", T.StringType()),
    T.StructField("rank", T.LongType()),
])


def _chunk_runs(pdf: pd.DataFrame) -> pd.DataFrame:
    """Summarise a chunk's walk as steps "first candidate at or after p -> exit rank".

    ``nxt[i]`` is the first candidate past the end of candidate i's frame. Following
    ``nxt`` from any candidate ends at a terminal candidate; the walk's exit (last rank
    covered) is that terminal's frame end. Pointer jumping finds terminals in
    log2(k) vectorised steps. Consecutive candidates with equal exits form one step.
    """
    pdf = pdf.sort_values("rank")
    r = pdf["rank"].to_numpy(np.int64)
    e = pdf["end"].to_numpy(np.int64)
    k = len(r)
    nxt = np.searchsorted(r, e, side="right")
    term = np.where(nxt < k, nxt, np.arange(k))
    while True:
        jumped = term[term]
        if np.array_equal(jumped, term):
            break
        term = jumped
    exits = e[term]
    last_of_run = np.nonzero(np.r_[exits[1:] != exits[:-1], True])[0]
    return pd.DataFrame({
        "stream": pdf["stream"].iloc[0],
        "shard_id": pdf["shard_id"].iloc[0],
        "chunk": pdf["chunk"].iloc[0],
        "upto": r[last_of_run],
        "exit": exits[last_of_run],
    })


def _chunk_entries(pdf: pd.DataFrame) -> pd.DataFrame:
    """Scan a shard's chunk steps in order and give each chunk its true entry rank."""
    pdf = pdf.sort_values(["chunk", "upto"])
    covered = 0
    chunks, entries = [], []
    for chunk, steps in pdf.groupby("chunk", sort=True):
        entry = covered + 1
        upto = steps["upto"].to_numpy(np.int64)
        j = np.searchsorted(upto, entry, side="left")
        if j < len(upto):
            covered = max(covered, int(steps["exit"].to_numpy(np.int64)[j]))
        chunks.append(chunk)
        entries.append(entry)
    return pd.DataFrame({
        "stream": pdf["stream"].iloc[0],
        "shard_id": pdf["shard_id"].iloc[0],
        "chunk": np.asarray(chunks, dtype=np.int64),
        "entry": np.asarray(entries, dtype=np.int64),
    })


def _walk_chunk(pdf: pd.DataFrame) -> pd.DataFrame:
    """Walk one chunk from its true entry rank and list the accepted header ranks."""
    pdf = pdf.sort_values("rank")
    r = pdf["rank"].to_numpy(np.int64)
    e = pdf["end"].to_numpy(np.int64)
    i = int(np.searchsorted(r, int(pdf["entry"].iloc[0]), side="left"))
    accepted = []
    while i < len(r):
        accepted.append(r[i])
        i = int(np.searchsorted(r, e[i], side="right"))
    return pd.DataFrame({
        "stream": pdf["stream"].iloc[0],
        "shard_id": pdf["shard_id"].iloc[0],
        "rank": np.asarray(accepted, dtype=np.int64),
    })


def walk_frames(candidates: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Accepted header ranks from candidates with (stream, shard_id, rank, end).

    ``end`` is the last rank a frame opened at ``rank`` would cover. Returns
    (stream, shard_id, rank) of the candidates the sequential walk accepts.
    """
    ship_package(candidates.sparkSession)
    c = candidates.select(*SHARD, "rank", "end").withColumn(
        "chunk", floor_div(F.col("rank") - 1, F.lit(chunk_rows))
    )
    runs = c.groupBy(*SHARD, "chunk").applyInPandas(_chunk_runs, _RUNS)
    entries = runs.groupBy(*SHARD).applyInPandas(_chunk_entries, _ENTRIES)
    return (
        c.join(entries, on=[*SHARD, "chunk"])
        .groupBy(*SHARD, "chunk")
        .applyInPandas(_walk_chunk, _ACCEPTED)
    )


class OpenFrames:
    """Open frames with the latest arrival that each has seen.

    A frame opened later has seen part of what an earlier one has, so its latest arrival
    is never greater. A gap therefore closes frames from the end of ``held``, and frames
    that have seen the same latest arrival share one entry and one fate.
    """

    def __init__(self, limit: int):
        self.limit = limit
        self.held: list[tuple[int, list]] = []
        self.closed: list[tuple] = []

    def pass_run(self, rank: int, arrival: int, top: int, opened=None) -> None:
        """Take records from ``rank`` on, the first at ``arrival``, the latest at ``top``; ``opened`` is a frame that the first opens."""
        while self.held and arrival - self.held[-1][0] > self.limit:
            self.closed += [(frame, rank) for frame in self.held.pop()[1]]
        frames = [] if opened is None else [opened]
        while self.held and self.held[-1][0] <= top:
            few, many = sorted((frames, self.held.pop()[1]), key=len)
            many += few
            frames = many
        if frames:
            self.held.append((top, frames))


def _chunk_gaps(limit: int):
    """Close a chunk's frames at its gaps; list those still open, and the runs that could close frames of earlier chunks."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("rank")
        frames, steps = OpenFrames(limit), []
        for rank, arrival, top, opens in zip(*(pdf[c].tolist() for c in ("rank", "arrival", "top", "opens"))):
            frames.pass_run(rank, arrival, top, rank if opens else None)
            if steps and arrival - peak <= limit:
                peak = steps[-1][3] = max(peak, top)
            else:
                steps.append([False, rank, arrival, top, None])
                peak = top
        rows = steps + [[True, frame, None, None, closing] for frame, closing in frames.closed]
        rows += [[True, frame, None, top, None] for top, held in frames.held for frame in held]
        out = pd.DataFrame({
            name: pd.array(values, "boolean" if name == "frame" else "Int64")
            for name, values in zip(("frame", "rank", "arrival", "top", "closing"), zip(*rows))
        })
        return out.assign(**{c: pdf[c].iloc[0] for c in (*SHARD, "chunk")})

    return run


def _carry_open_frames(limit: int):
    """Follow the frames left open by each chunk of a shard through the runs of later chunks."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["chunk", "frame", "rank"])
        frames = OpenFrames(limit)
        for chunk, is_frame, rank, arrival, top in zip(*(pdf[c].tolist() for c in ("chunk", "frame", "rank", "arrival", "top"))):
            if is_frame:
                frames.held.append((top, [(chunk, top)]))
            else:
                frames.pass_run(rank, arrival, top)
        return pd.DataFrame({
            "stream": pdf["stream"].iloc[0],
            "shard_id": pdf["shard_id"].iloc[0],
            "chunk": np.asarray([chunk for (chunk, _), _ in frames.closed], np.int64),
            "top": np.asarray([top for (_, top), _ in frames.closed], np.int64),
            "later": np.asarray([rank for _, rank in frames.closed], np.int64),
        })

    return run


def gap_closings(candidates: DataFrame, ranked: DataFrame, limit_us: int, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Where arrival gaps would close the frames that ``candidates`` open: (stream, shard_id, rank, closing).

    ``closing`` is the rank of the first record that arrives more than ``limit_us`` after
    the latest arrival since ``rank``; frames without one are left out. Only runs of
    records between gaps or candidates reach Python, not the records themselves.
    """
    ship_package(ranked.sparkSession)
    opens = candidates.select(*SHARD, "rank", F.lit(True).alias("opens"))
    timed = ranked.select(
        *SHARD, "rank", F.unix_micros("arrival_ts").alias("arrival"), floor_div(F.col("rank") - 1, F.lit(chunk_rows)).alias("chunk")
    ).where("arrival is not null").join(opens, [*SHARD, "rank"], "left")
    in_chunk = Window.partitionBy(*SHARD, "chunk").orderBy("rank")
    gap = F.coalesce(F.col("arrival") - F.lag("arrival").over(in_chunk) > limit_us, F.lit(True))
    runs = (
        timed.withColumn("starts", (gap | F.col("opens").isNotNull()).cast("long"))
        .withColumn("run", F.sum("starts").over(in_chunk))
        .groupBy(*SHARD, "chunk", "run")
        .agg(F.min_by("arrival", "rank").alias("arrival"), F.max("arrival").alias("top"), F.min("rank").alias("rank"),
             F.coalesce(F.max("opens"), F.lit(False)).alias("opens"))
    )
    fields = "stream string, shard_id string, chunk long, frame boolean, rank long, arrival long, top long, closing long"
    found = stage(runs.groupBy(*SHARD, "chunk").applyInPandas(_chunk_gaps(limit_us), fields))
    still_open = found.where("frame and closing is null")
    # Frames of a chunk with the same latest arrival close together, so one row stands for them.
    held = still_open.groupBy(*SHARD, "chunk", "frame", "top").agg(F.min("rank").alias("rank")).withColumn("arrival", F.col("top"))
    steps = found.where("not frame").select(*held.columns)
    later = steps.union(held).groupBy(*SHARD).applyInPandas(
        _carry_open_frames(limit_us), "stream string, shard_id string, chunk long, top long, later long"
    )
    carried = still_open.join(later, [*SHARD, "chunk", "top"]).select(*SHARD, "rank", F.col("later").alias("closing"))
    return found.where("frame and closing is not null").select(*carried.columns).union(carried)


def frame_ends(candidates: DataFrame, ranked: DataFrame, timeout_seconds: float | None = None,
               chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add ``end``, the last rank a candidate's frame covers, capped at the shard's last rank.

    Without a timeout a frame covers its header and the next ``segments`` ranks. With
    one, the frame closes before the first record that arrives more than the timeout
    after the latest arrival among the frame's records so far.
    """
    last = ranked.groupBy(*SHARD).agg(F.max("rank").alias("_last"))
    full_end = F.col("rank") + F.least(F.col("segments"), F.col("_last") - F.col("rank"))
    c = candidates.join(last, on=SHARD).withColumn("end", full_end).drop("_last")
    if timeout_seconds is None:
        return c
    closings = gap_closings(c, ranked, int(round(timeout_seconds * 1_000_000)), chunk_rows)
    return (
        c.join(closings, on=[*SHARD, "rank"], how="left")
        .withColumn("end", F.least("end", F.col("closing") - 1))
        .drop("closing")
    )


def record_candidates(records: DataFrame) -> DataFrame:
    """Distinct header candidates of a record table, with data and manifest fields.

    Only records whose bytes start like a JSON object reach the de-duplicating
    shuffle and the parser, so the raw sample records never move here.
    """
    maybe = F.hex(F.substring("data", 1, _PREFIX_BYTES)).rlike(_OBJECT_PREFIX_HEX)
    heads = records.where(maybe).select(*SHARD, "seq", "data").dropDuplicates([*SHARD, "seq"])
    return header_candidates(heads)


def locate_records(ranked: DataFrame, headers: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add to every record its frame's ``attempt`` and ``snapshot_id`` and its ``segment_index`` there.

    ``whole`` says whether the frame has all its segments. The index is -1 for the header;
    all four are null outside frames. Frames never
    overlap, so only the last header at or before a record can own it. It is looked up
    per chunk of ranks, with one row per chunk to bring in a header from before.
    """
    whole = (F.col("end") - F.col("rank") == F.col("segments")).alias("whole")
    frame = F.struct(F.col("rank").alias("open"), "end", "attempt", "snapshot_id", whole).alias("_frame")
    marked = ranked.join(headers.select(*SHARD, "rank", frame), on=[*SHARD, "rank"], how="left").withColumn(
        "_chunk", floor_div(F.col("rank") - 1, F.lit(chunk_rows))
    )
    before = Window.partitionBy(*SHARD).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = marked.groupBy(*SHARD, "_chunk").agg(F.max("_frame").alias("_last")).select(
        *SHARD, "_chunk", F.max("_last").over(before).alias("_carried")
    )
    inside = Window.partitionBy(*SHARD, "_chunk").orderBy("rank")
    owned = marked.withColumn("_frame", F.last("_frame", ignorenulls=True).over(inside)).join(carried, on=[*SHARD, "_chunk"])
    owned = owned.withColumn("_frame", F.coalesce("_frame", "_carried"))
    owned = owned.withColumn("_frame", F.when(F.col("rank") <= F.col("_frame.end"), F.col("_frame")))
    return owned.select(
        *ranked.columns, "_frame.attempt", "_frame.snapshot_id", "_frame.whole", (F.col("rank") - F.col("_frame.open") - 1).alias("segment_index")
    )


def assign_frames(ranked: DataFrame, candidates: DataFrame, chunk_rows: int = CHUNK_ROWS,
                  timeout_seconds: float | None = None) -> tuple[DataFrame, DataFrame]:
    """Frame a shard table.

    ``ranked`` has one row per distinct record: (stream, shard_id, seq, rank,
    arrival_ts, ...) without the bytes; ``candidates`` comes from
    ``record_candidates``. Returns ``(headers, located)``: the accepted headers with
    their manifest fields, ``rank``, ``end`` and ``arrival_ts``, and ``ranked`` with the place of
    every record (see ``locate_records``).
    """
    ranks = ranked.select(*SHARD, "seq", "rank", "arrival_ts")
    cands = frame_ends(candidates.join(ranks, on=[*SHARD, "seq"]), ranked, timeout_seconds, chunk_rows)
    accepted = walk_frames(cands, chunk_rows)
    headers = stage(cands.join(accepted, on=[*SHARD, "rank"], how="left_semi").withColumnRenamed("seq", "attempt"))
    return headers, locate_records(ranked, headers, chunk_rows)
