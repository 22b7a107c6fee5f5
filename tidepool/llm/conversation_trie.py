"""The prefix trie of many conversations, found by peeling turns off their ends."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .frames import map_batches, map_groups, staged
from .words import mix

#: Nodes with at most this many members are peeled together with all below them, in one group of rows.
LEAST_MEMBERS = 256
#: Most nodes with more members; a bound on what the driver and all executors hold. With more turns, groups get larger instead.
TOP_NODES = 1 << 17
#: Turns in a group of rows, about.
GROUP_TURNS = 2048
#: Conversation ids that are joined into one text at a time.
ID_SLICE_BITS = 16

_STEP, _DEPTH = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)
_NO_ENDS = hashlib.sha256().hexdigest()
_NODE = (
    "node long, above long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string"
)


def conversation_turns(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Per conversation ``key`` and array ``turns`` of what was ``said`` (a hash of role and text) and its number of ``words``.

    Turns are ordered by ``turn``, null first, then by role and text. A null role or text is
    empty. Rows without a key belong to no conversation. Repeated rows are turns of their own.
    """
    rows = turns.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias(key), F.col(turn).alias("turn"), *(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text")))
    )
    # The sort of the window can spill, so only hashes of a long conversation meet in one row.
    place = F.row_number().over(Window.partitionBy(key).orderBy(F.col("turn").asc_nulls_first(), "role", "text"))
    words = F.regexp_count("text", F.lit("[^ \\t\\n\\x0B\\f\\r]+")).cast("long")
    said = rows.select(key, F.struct(place.alias("place"), F.xxhash64("role", "text").alias("said"), words.alias("words")).alias("turn"))
    return said.groupBy(key).agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        key, F.transform("turns", lambda t: F.struct(t["said"].alias("said"), t["words"].alias("words"))).alias("turns")
    )


def _paths(conversations: DataFrame, key: str, turns: str) -> DataFrame:
    """Per conversation the hash of its first 0, 1, 2, ... turns, and the words of the last turn of each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            said, words = batch.column(1), batch.column(2)
            at = np.append(said.offsets.to_numpy()[: len(said)], said.offsets[len(said)].as_py()).astype(np.int64)
            values = mix(said.values.to_numpy()[at[0] : at[-1]].view(np.uint64))
            size = np.diff(at)
            first = np.repeat(at[:-1] - at[0], size)
            place = np.arange(len(values)) - first
            powers = np.cumprod(np.full(size.max(initial=0) + 1, _STEP, np.uint64))
            total = np.append(np.zeros(1, np.uint64), np.cumsum(values * powers[place]))
            hashes = mix(total[1:] - total[first] + (place + 1).astype(np.uint64) * _DEPTH)
            # A zero for the node without turns comes before the others.
            out = np.arange(len(values)) + np.repeat(np.arange(len(size)), size) + 1
            both = np.zeros((2, len(values) + len(size)), np.int64)
            both[0, out], both[1, out] = hashes.view(np.int64), words.values.to_numpy()[at[0] : at[-1]]
            bounds = pa.array((at - at[0] + np.arange(len(at))).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.ListArray.from_arrays(bounds, pa.array(x)) for x in both)], ["conv", "nodes", "words"])

    none = F.array().cast("array<long>")
    listed = conversations.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long"), *(F.coalesce(F.col(turns)[c].cast("array<long>"), none).alias(c) for c in ("said", "words"))
    )
    return map_batches(listed, run, "conv long, nodes array<long>, words array<long>")


def _ids_hash(ids: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()


def peel(rows: pa.Table) -> pa.Table:
    """All nodes of some subtrees, from ``conv``, its ``nodes`` and ``words`` from the subtree's parent on, and the ``depth`` of that parent.

    From the greatest depth up, conversations that end at a depth join the nodes that are
    left from below; equal prefixes become one node, which then loses its last turn.
    """
    rows = rows.combine_chunks()
    ids, above = rows.column("conv").to_numpy(), rows.column("depth").to_numpy()
    lists = [rows.column(c).chunk(0) for c in ("nodes", "words")]
    start = lists[0].offsets.to_numpy()[:-1].astype(np.int64)
    nodes, words = (x.values.to_numpy() for x in lists)
    last = above + np.diff(lists[0].offsets.to_numpy()) - 1
    by_end = np.argsort(-last, kind="stable")
    ends = np.searchsorted(-last[by_end], -np.arange(last.max() + 2), side="left")  # first place in by_end of each depth
    out: list[dict] = []
    left = {k: np.zeros(0, np.int64) for k in ("member", "conv_id", "n_convs", "n_leaves", "saved_tokens")}
    for depth in range(int(last.max()), int(above.min()), -1):
        ending = by_end[ends[depth] : ends[depth - 1]]
        goes_on = above[left["member"]] < depth
        up = {k: v[goes_on] for k, v in left.items()}
        member = np.append(ending, up["member"])
        at = start[member] + depth - above[member]
        found, one, place = np.unique(nodes[at], return_index=True, return_inverse=True)
        from_below = place[len(ending) :]
        add = lambda name: np.bincount(from_below, weights=up[name], minlength=len(found)).astype(np.int64)
        here = np.bincount(place[: len(ending)], minlength=len(found))
        lowest = np.full(len(found), np.iinfo(np.int64).max)
        np.minimum.at(lowest, place, np.append(ids[ending], up["conv_id"]))
        children = np.bincount(from_below, minlength=len(found))
        n = here + add("n_convs")
        if out:
            out[-1]["parent_conv_id"][goes_on] = lowest[from_below]
        hashes = np.full(len(found), _NO_ENDS, object)
        order = np.lexsort((ids[ending], place[: len(ending)]))
        cuts = np.append(0, np.cumsum(here))
        for i in np.flatnonzero(here):
            hashes[i] = _ids_hash(ids[ending[order[cuts[i] : cuts[i + 1]]]])
        left = {
            "member": member[one], "conv_id": lowest, "n_convs": n, "n_leaves": np.maximum(add("n_leaves"), children == 0),
            "saved_tokens": add("saved_tokens") + (n - 1) * words[at[one]],
        }
        out.append({
            "node": found, "above": nodes[at[one] - 1], "depth": np.full(len(found), depth), "parent_conv_id": np.full(len(found), np.iinfo(np.int64).min),
            "n_children": children, "ends_sha256": hashes, **{k: v for k, v in left.items() if k != "member"},
            "is_top": above[left["member"]] == depth - 1,
        })
    columns = {k: np.concatenate([x[k] for x in out]) for k in out[0]}
    columns["parent_conv_id"] = pa.array(columns["parent_conv_id"], mask=columns.pop("is_top"))
    return pa.table({name: pa.array(columns[name]) for name in (f.split()[0] for f in _NODE.split(", "))})


def _hash_long_lists(ends: DataFrame) -> DataFrame:
    """Per ``node`` the hash of its ``conv`` ids in order. A node's ids pass through a task in slices, never all at once."""
    part = F.shiftright("conv", ID_SLICE_BITS).alias("slice")
    joined = F.array_join(F.transform(F.sort_array(F.collect_list("conv")), lambda x: x.cast("string")), ",")
    slices = ends.groupBy("node", part).agg(joined.alias("ids")).repartition("node").sortWithinPartitions("node", "slice")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        row = lambda: pa.RecordBatch.from_arrays([pa.array([node], pa.int64()), pa.array([state.hexdigest()])], ["node", "ends_sha256"])
        for batch in batches:
            for name, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if name != node:
                    if state:
                        yield row()
                    node, state = name, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
        if state:
            yield row()

    return map_batches(slices.select("node", "ids"), run, "node long, ends_sha256 string")


def _finish_tops(tops: pa.Table, parts: pa.Table) -> pa.Table:
    """Peel the nodes with many members, given what ends at each and what the light nodes below add up to."""
    depth, order = tops.column("depth").to_numpy(), np.argsort(tops.column("node").to_numpy())
    names = tops.column("node").to_numpy()[order]
    find = lambda x: order[np.searchsorted(names, x)]
    sums = {k: np.zeros(len(tops), np.int64) for k in ("n_convs", "n_children", "n_leaves", "saved_tokens")}
    lowest = np.full(len(tops), np.iinfo(np.int64).max)
    at = find(parts.column("node").to_numpy())
    for name, total in sums.items():
        total[at] = parts.column(name).to_numpy()
    lowest[at] = parts.column("conv_id").to_numpy()
    parent = find(pc.fill_null(tops.column("above"), 0).to_numpy())  # 0 is the node without turns, which has no parent
    for level in range(int(depth.max()), -1, -1):
        here = np.flatnonzero(depth == level)
        sums["n_leaves"][here] = np.maximum(sums["n_leaves"][here], sums["n_children"][here] == 0)
        sums["saved_tokens"][here] += (sums["n_convs"][here] - 1) * tops.column("words").to_numpy()[here]
        if level:
            np.add.at(sums["n_children"], parent[here], 1)
            for name in ("n_convs", "n_leaves", "saved_tokens"):
                np.add.at(sums[name], parent[here], sums[name][here])
            np.minimum.at(lowest, parent[here], lowest[here])
    return pa.table({
        "node": tops.column("node"), "above": tops.column("above"), "conv_id": lowest, "depth": depth,
        "parent_conv_id": pa.array(lowest[parent], mask=depth == 0), **sums,
    })


def prefix_nodes(conversations: DataFrame, key: str = "conv_id", turns: str = "turns") -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one at depth 0 on.

    ``conversations`` has a row per integer ``key``, with ``turns`` as from
    ``conversation_turns``; a null array is a conversation without turns, rows with a null
    key are left out, and extra columns are ignored. An empty table has no nodes.

    Columns: ``node`` (a hash of the sequence) and ``above`` (that of its parent), ``conv_id``
    (smallest member), ``depth``, ``parent_conv_id``, ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (childless nodes of the subtree), ``saved_tokens`` (words that members share
    with others in the subtree) and ``ends_sha256`` (of the sorted ids of members that end here).

    Subtrees with few members are peeled in groups of rows. The nodes above them, whose
    members are too many for one task, get the sums of what lies below and are peeled last.
    """
    spark = conversations.sparkSession
    paths = staged(_paths(conversations, key, turns), "conversation-paths")
    size = paths.agg(F.sum(F.size("nodes"))).first()[0] or 0
    if not size:
        return spark.createDataFrame([], _NODE)
    most = max(LEAST_MEMBERS, size // TOP_NODES)
    steps = F.expr(
        "explode(transform(nodes, (x, i) -> struct(x as node, struct(cast(i as long) as depth, get(nodes, i - 1) as above, get(words, i) as words) as step)))"
    )
    counted = paths.select(steps.alias("x")).select("x.*").groupBy("node").agg(F.count("*").alias("n"), F.min("step").alias("step"))
    tops = counted.where((F.col("n") > most) | (F.col("step.depth") == 0)).select("node", "step.*").toArrow()
    shared = spark.sparkContext.broadcast(np.sort(tops.column("node").to_numpy()))
    groups = np.uint64(size // GROUP_TURNS + 1)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cut off the first turns that lead through nodes with many members. ``bucket`` is null if that is the whole conversation."""
        for batch in batches:
            lists = [batch.column(1), batch.column(2)]
            at = np.append(lists[0].offsets.to_numpy()[: len(batch)], lists[0].offsets[len(batch)].as_py()).astype(np.int64)
            nodes = lists[0].values.to_numpy()[: at[-1]]
            is_top = shared.value[np.minimum(np.searchsorted(shared.value, nodes), len(shared.value) - 1)] == nodes
            before = np.append(0, np.cumsum(is_top))
            depth = before[at[1:]] - before[at[:-1]] - 1
            whole = at[:-1] + depth == at[1:] - 1
            below = nodes[np.where(whole, 0, at[:-1] + depth + 1)]
            keep = np.concatenate([np.zeros(0, np.int64), *(np.arange(a + d, b) for a, b, d in zip(at[:-1], at[1:], depth))])
            bounds = pa.array(np.append(0, np.cumsum(np.diff(at) - depth)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                pa.array((below.view(np.uint64) % groups).astype(np.int64), mask=whole), batch.column(0), pa.array(depth),
                *(pa.ListArray.from_arrays(bounds, pa.array(x.values.to_numpy()[keep])) for x in lists),
            ], ["bucket", "conv", "depth", "nodes", "words"])

    cut = staged(map_batches(paths, split, "bucket long, conv long, depth long, nodes array<long>, words array<long>"), "conversation-ends")
    light = staged(map_groups(cut.where("bucket is not null"), "bucket", peel, _NODE), "conversation-nodes")
    ends = cut.where("bucket is null").select(F.col("nodes")[0].alias("node"), "conv")
    zero = F.lit(0).cast("long")
    below = light.where("parent_conv_id is null").select(F.col("above").alias("node"), "conv_id", "n_convs", F.lit(1).alias("n_children"), "n_leaves", "saved_tokens")
    parts = below.union(ends.select("node", "conv", F.lit(1), zero, zero, zero)).groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"))
    )
    top = spark.createDataFrame(_finish_tops(tops, parts.toArrow())).join(_hash_long_lists(ends), "node", "left")
    top = staged(top.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NO_ENDS))), "conversation-tops")
    names = [f.split()[0] for f in _NODE.split(", ")]
    # At most TOP_NODES rows, so every executor can hold them, and no parent's children meet in one task.
    parents = F.broadcast(top.select(F.col("node").alias("above"), F.col("conv_id").alias("top_conv_id")))
    named = light.join(parents, "above", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "top_conv_id"))
    return named.select(names).union(top.select(names))
