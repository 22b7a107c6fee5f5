"""Near vectors, found by counting the windows that they share on many sorted projections."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .components import connected_components
from .frames import map_batches, map_groups, staged

#: Least cosine of linked vectors, and the least share of links at that cosine that must be found.
COSINE, RECALL = 0.95, 0.998
#: Projections on which windows are counted, and half a window's width, in usual distances of two vectors at the least cosine.
PROJECTIONS, HALF_WINDOW = 24, 1.5
#: Vectors that meet in one cell, about, and most that one side of a comparison has, about.
CELL_ROWS, ROOM_ROWS = 512, 2048
#: Most groups of near copies that are counted as a whole, the fewest vectors in one, and the projections that find them.
PIVOTS, LEAST_AROUND, SIGNS = 2000, 64, 16


def directions(size: int, count: int, use: int = 0) -> np.ndarray:
    """``count`` random directions for vectors of ``size`` components; the same in every task."""
    return np.random.default_rng([size, use]).standard_normal((size, count))


def least_shared(recall: float = 0.9999) -> int:
    """The highest count of shared windows that still passes ``recall`` of the pairs at the least cosine.

    The distance of two vectors on a random direction is normal, so the count is binomial.
    """
    share = math.erf(HALF_WINDOW / math.sqrt(2))
    passing, least = 0.0, PROJECTIONS + 1
    while passing < recall:
        least -= 1
        passing += math.comb(PROJECTIONS, least) * share**least * (1 - share) ** (PROJECTIONS - least)
    return least


class Grid(NamedTuple):
    """How vectors are dealt into cells: in each of ``tables``, by ``digits`` times the end of the one of ``lines`` where they lie farthest out."""

    lines: int
    digits: int
    tables: int

    @classmethod
    def fit(cls, rows: int, cosine: float, recall: float) -> Grid:
        """Enough cells to hold ``rows`` and, by a trial with random pairs at the least cosine, enough tables to find ``recall`` of them."""
        cells = max(1.0, rows / CELL_ROWS)
        digits = max(1, math.ceil(math.log(cells) / math.log(128)))
        lines = max(1, math.ceil(cells ** (1 / digits) / 2))
        a, b = np.random.default_rng(1).standard_normal((2, 20_000, lines))
        meet = (_farthest(a) == _farthest(cosine * a + math.sqrt(1 - cosine**2) * b)).mean() ** digits
        return cls(lines, digits, 1 if meet == 1 else math.ceil(math.log(1 - recall) / math.log(1 - meet)))

    def cells(self, unit: np.ndarray) -> np.ndarray:
        """Per vector its cell in each table."""
        size = unit.shape[1]
        out = np.zeros((len(unit), self.tables), np.int64)
        for digit in range(self.digits):
            placed = (unit @ directions(size, self.lines * self.tables, 2 + digit)).reshape(len(unit), self.tables, self.lines)
            out = out * (2 * self.lines) + _farthest(placed)
        return out


def _farthest(placed: np.ndarray) -> np.ndarray:
    line = np.abs(placed).argmax(-1)
    return 2 * line + (np.take_along_axis(placed, line[..., None], -1)[..., 0] > 0)


def _unit(raw: list[bytes], kind: str) -> np.ndarray:
    x = np.frombuffer(b"".join(raw), kind).reshape(len(raw), -1).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _by_length(batch: pa.RecordBatch, kind: str) -> Iterator[tuple[np.ndarray, list[bytes], np.ndarray]]:
    """Rows of equal vector length: their ids, vectors as stored, and as unit vectors."""
    ids, raw = batch.column(0).to_numpy(), np.array(batch.column(1).to_pylist(), object)
    lengths = np.array([len(x) for x in raw], np.int64)
    for length in np.unique(lengths):
        here = lengths == length
        yield ids[here], raw[here].tolist(), _unit(raw[here].tolist(), kind)


def _usable(vectors: DataFrame, key: str, embedding: str, kind: str) -> DataFrame:
    """Ids and vectors that have a direction: without null, infinite or missing components, and not zero."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, x in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = x.values.to_numpy(zero_copy_only=False).astype(kind)  # a null component becomes NaN
                size = np.linalg.norm(own.astype(np.float64))
                if np.isfinite(size) and size > 0:
                    rows.append((name, own.tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())], ["id", "vector"])

    chosen = vectors.where(F.col(key).isNotNull() & F.col(embedding).isNotNull()).select(F.col(key).cast("long").alias("id"), embedding)
    return map_batches(chosen, run, "id long, vector binary")


def _signs(unit: np.ndarray) -> np.ndarray:
    size = unit.shape[1]
    return ((unit @ directions(size, SIGNS, 1) > 0) @ (1 << np.arange(SIGNS))) * np.int64(1 << 32) + size


def _pivots(usable: DataFrame, rows: int, kind: str, angle: float) -> list[np.ndarray]:
    """Centres of large groups of near copies, at least half of ``angle`` apart: a bounded number, however large the table."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, unit in _by_length(batch, kind):
                yield pa.RecordBatch.from_arrays([pa.array(_signs(unit))], ["signs"])

    counted = map_batches(usable, sign, "signs long").groupBy("signs").count()
    often = {r["signs"] for r in counted.where(F.col("count") > max(LEAST_AROUND, rows // PIVOTS)).collect()}
    if not often:
        return []

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, _, unit in _by_length(batch, kind):
                signs = _signs(unit)
                for name in often.intersection(signs.tolist()):
                    own = unit[signs == name]
                    sums[name] = sums.get(name, 0) + np.append(own.sum(axis=0), len(own))
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["signs", "total"])

    def total(group: pa.Table) -> pa.Table:
        whole = sum(np.frombuffer(x, np.float64) for x in group.column("total").to_pylist())
        return pa.table({"signs": group.column("signs")[:1], "total": pa.array([whole.tobytes()], pa.binary())})

    schema = "signs long, total binary"
    totals = [np.frombuffer(r["total"], np.float64) for r in map_groups(map_batches(usable, add, schema), "signs", total, schema).collect()]
    chosen: list[np.ndarray] = []
    for centre in sorted(totals, key=lambda x: (-x[-1], x.tobytes())):
        centre = centre[:-1] / max(np.linalg.norm(centre[:-1]), 1e-300)
        if all(len(x) != len(centre) or x @ centre < math.cos(angle / 2) for x in chosen):
            chosen.append(centre)
    return chosen


def _merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of ``a`` and ``b``, pair by pair; ``parent`` leads each row to the first one of its group."""
    while True:
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return parent
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (parent[parent] != parent).any():
            parent = parent[parent]


def compare_room(rows: pa.Table, kind: str, cosine: float, half_window: float, least: int) -> pa.Table:
    """Links between the two sides of a room, or within it if it has one side only.

    Every vector has a window around it on each sorted projection. Pairs are counted by the
    windows that they share, and those with ``least`` are verified. A pair that already met
    in the cell of an earlier table is left to that one.
    """
    ids, side = rows.column("id").to_numpy(), rows.column("side").to_numpy()
    table = rows.column("table")[0].as_py()
    unit = _unit(rows.column("vector").to_pylist(), kind)
    before = np.array([x[:table] for x in rows.column("cells").to_pylist()], np.int64) if table > 0 else np.zeros((len(ids), 0), np.int64)
    placed = unit @ directions(unit.shape[1], PROJECTIONS)
    order = placed.argsort(axis=0, kind="stable")
    rank = np.empty(placed.shape, np.uint32)
    np.put_along_axis(rank, order, np.arange(len(ids), dtype=np.uint32)[:, None], 0)
    line = np.take_along_axis(placed, order, 0)
    low, high = (
        np.stack([np.searchsorted(line[:, p], placed[:, p] + w, at) for p in range(PROJECTIONS)], axis=1).astype(np.uint32)
        for w, at in ((-half_window, "left"), (half_window, "right"))
    )
    left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    alone = not len(right) and rows.column("alone")[0].as_py()
    right = left if alone else right
    links, parent = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for first in range(0, len(left), 256):
        block = left[first : first + 256]
        shared = np.zeros((len(block), len(right)), np.uint8)
        for p in range(PROJECTIONS):
            shared += rank[right, p][None, :] - low[block, p][:, None] < (high[block, p] - low[block, p])[:, None]
        i, k = np.nonzero(shared >= least)
        i, k = block[i], right[k]
        met = (i < k) if alone else np.ones(len(i), bool)
        met &= ids[i] != ids[k]
        for t in range(before.shape[1]):
            met &= before[i, t] != before[k, t]
        i, k = i[met], k[met]
        near = np.concatenate([np.zeros(0, bool), *(
            np.einsum("ij,ij->i", unit[i[x : x + 65536]], unit[k[x : x + 65536]]) >= cosine for x in range(0, len(i), 65536)
        )])
        i, k = i[near], k[near]
        links += np.bincount(i, minlength=len(ids)) + np.bincount(k, minlength=len(ids))
        parent = _merge(parent, i, k)
    found = links > 0
    return pa.table({"id": ids[found], "links": links[found], "other": ids[parent[found]]})


def link_vectors(vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding", cosine: float = COSINE, recall: float = RECALL) -> DataFrame:
    """Per row its ``key``, ``n_links`` and ``component_id``, the smallest key that links lead to.

    Two vectors link when their cosine is at least ``cosine``. No link is below that, and at
    least ``recall`` of those right at it are expected to be found, more of closer ones.
    ``key`` is an integer column, ``embedding`` an array of floats or doubles. Null and zero
    vectors, those with a null or non-finite component, rows without a key, and vectors of
    different lengths link with nothing. Rows that share a key don't link with each other and
    get the links of all. Extra columns are ignored.

    Vectors are compared in cells of near ones. A large cell is compared in parts. Large
    groups of near copies are known by their centre: vectors within half the greatest angle
    of it are all linked, so they are counted, and only others near the group are compared with it.
    """
    kind = "<f4" if "float" in vectors.schema[embedding].dataType.simpleString() else "<f8"
    usable = _usable(vectors, key, embedding, kind)
    count = usable.count()
    grid, angle = Grid.fit(count, cosine, recall), math.acos(cosine)
    pivots = vectors.sparkSession.sparkContext.broadcast(_pivots(usable, count, kind, angle))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Give each vector its ball if it is near a pivot, the other balls that may hold links, and otherwise its cells."""
        for batch in batches:
            for ids, raw, unit in _by_length(batch, kind):
                own = [i for i, x in enumerate(pivots.value) if len(x) == unit.shape[1]]
                apart = np.full((len(ids), 1), np.inf)
                if own:
                    apart = np.arccos(np.clip(unit @ np.stack([pivots.value[i] for i in own]).T, -1, 1))
                nearest, offset = apart.argmin(axis=1), apart.min(axis=1)
                inside = offset <= angle / 2 - 1e-7
                asks = [[{"ball": own[b], "apart": float(apart[i, b])} for b in np.flatnonzero(apart[i] <= 1.5 * angle + 1e-7) if not (inside[i] and b == nearest[i])]
                        if offset[i] <= 1.5 * angle + 1e-7 else [] for i in range(len(ids))]
                cells = grid.cells(unit) * 65536 + unit.shape[1]
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids), pa.array(raw, pa.binary()), pa.array(np.array(own or [0])[nearest], pa.int64(), mask=~inside), pa.array(offset),
                    pa.array(asks, pa.list_(pa.struct({"ball": pa.int64(), "apart": pa.float64()}))), pa.array(cells.tolist(), pa.list_(pa.int64())),
                ], ["id", "vector", "ball", "offset", "asks", "cells"])

    schema = "id long, vector binary, ball long, offset double, asks array<struct<ball: long, apart: double>>, cells array<long>"
    placed = staged(map_batches(usable, place, schema), "placed-vectors")
    balls = staged(placed.where("ball is not null").groupBy("ball").agg(
        F.count("*").alias("around"), F.max("offset").alias("radius"), F.min("id").alias("first")
    ), "vector-balls")
    # At most PIVOTS rows, which every executor can hold.
    known = F.broadcast(balls)
    asks = placed.select("id", "vector", "cells", F.col("ball").alias("own"), F.inline("asks")).join(known, "ball").where(
        (F.col("apart") <= angle + F.col("radius") + 1e-7) & (F.col("own").isNull() | (F.col("own") > F.col("ball")))
    ).select(F.lit(-1).alias("table"), F.col("ball").alias("cell"), F.lit(1).alias("side"), "id", "vector", "cells")
    asked = F.broadcast(asks.select(F.col("cell").alias("ball")).distinct())
    filed = placed.join(asked, "ball", "left_semi").select(F.lit(-1), "ball", F.lit(0), "id", "vector", "cells")
    free = placed.where("ball is null").select(F.posexplode("cells").alias("table", "cell"), F.lit(0).alias("side"), "id", "vector", "cells")
    rows = free.union(filed).union(asks)

    # Both sides of a large room are cut into parts, and every two parts that may hold a link meet in a room of their own.
    parts = lambda s: F.greatest(F.ceil(F.count_if(F.col("side") == s) / ROOM_ROWS), F.lit(1))
    large = staged(rows.groupBy("table", "cell").agg(parts(0).alias("left"), parts(1).alias("right")).where("left > 1 or right > 1"), "large-rooms")
    cut = rows.join(large, ["table", "cell"], "left").fillna(1, ["left", "right"])
    own = F.pmod(F.xxhash64("id"), F.when(F.col("side") == 0, F.col("left")).otherwise(F.col("right")))
    others = F.when((F.col("table") < 0) & (F.col("side") == 0), F.col("right")).otherwise(F.col("left"))
    met = cut.withColumn("part", own).withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), others - 1)))
    ball = F.col("table") < 0
    first = F.when(ball & (F.col("side") == 0), F.col("part")).when(ball, F.col("with")).otherwise(F.least("part", "with"))
    second = F.when(ball & (F.col("side") == 0), F.col("with")).when(ball, F.col("part")).otherwise(F.greatest("part", "with"))
    room = F.concat_ws(":", "table", "cell", first, second).alias("room")
    side = F.when(ball, F.col("side")).otherwise((F.col("part") > F.col("with")).cast("int")).alias("side")
    dealt = met.select(room, "table", side, (~ball & (first == second)).alias("alone"), "id", "vector", "cells")
    width, least = HALF_WINDOW * math.sqrt(2 - 2 * cosine), least_shared()
    found = staged(map_groups(dealt, "room", lambda rows: compare_room(rows, kind, cosine, width, least), "id long, links long, other long"), "vector-links")

    inside = placed.join(known, "ball").select("id", (F.col("around") - 1).alias("links"), F.col("first").alias("other"))
    links = found.union(inside)
    counts = links.groupBy("id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("other").alias("b")))
    named = vectors.select(F.col(key).alias(key)).join(counts, F.col(key) == counts["id"], "left").drop("id").join(groups, F.col(key) == groups["id"], "left")
    return named.select(key, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", key).cast("long").alias("component_id"))


def near_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Links and groups of all vectors; of each group the one with the smallest id is ``kept``."""
    found = link_vectors(read_table(spark, base, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
