"""Count tokens over a whole corpus and credit the counts to the documents that hold them.

A task turns its documents into blocks of (token, document) entries and deals them out by
token. Whoever gets a range of tokens sees all blocks' entries for them, and answers with
one sum per document. Entries travel as packed arrays, a few bytes each, and a block names
a token that it has often only once, so no frequent token fills a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from .frames import map_batches, map_groups

#: Entries of a block; bounds the memory of a task.
BLOCK_ENTRIES = 2_000_000

#: What tells the entries of a block apart from rows of documents: ``tokens`` is null for the latter.
ENTRY_FIELDS = "part int, uid long, owners binary, tokens binary, amounts binary"


def part_count(spark: SparkSession) -> int:
    """Ranges of tokens: one for each shuffle partition."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def first_uid() -> int:
    """The first of a task's own numbers for its rows; the same when the task runs again."""
    return TaskContext.get().partitionId() << 33


def deal_out(parts: int, uid: int, tokens: np.ndarray, owners: np.ndarray, amounts: np.ndarray, kind=np.uint64) -> pa.Table:
    """One row per range of tokens. ``owners`` count from document ``uid``; -1 wants no answer.

    ``kind`` is ``uint32`` where the upper half of a token is enough to tell it apart.
    """
    part = tokens & np.uint64(0xFFFFFFFF)
    part *= np.uint64(parts)
    part >>= np.uint64(32)
    part = part.astype(np.min_scalar_type(parts))
    order = np.argsort(part, kind="stable")
    sizes = np.bincount(part, minlength=parts)
    found = np.flatnonzero(sizes)
    # Entries are put in order range by range, so that no second copy of them all is needed.
    cut = np.split(order, np.cumsum(sizes[found])[:-1]) if len(found) else []
    upper = (lambda x: x >> np.uint64(32)) if kind == np.uint32 else (lambda x: x)
    return pa.table({
        "part": pa.array(found.astype(np.int32)), "uid": pa.array(np.full(len(found), uid, np.int64)),
        "owners": pa.array([owners[c].astype(np.int32).tobytes() for c in cut], pa.binary()),
        "tokens": pa.array([upper(tokens[c]).astype(kind).tobytes() for c in cut], pa.binary()),
        "amounts": pa.array([amounts[c].astype(np.int32).tobytes() for c in cut], pa.binary()),
    })


def collect_entries(rows: pa.Table, kind=np.uint64) -> tuple[np.ndarray, ...]:
    """All entries of a range, sorted by token: index of the token, document, amount; and the number of tokens."""
    read = lambda name, t: np.frombuffer(b"".join(x.as_buffer() for x in rows.column(name)), t)
    tokens, owners, amounts = read("tokens", kind), read("owners", np.int32), read("amounts", np.int32)
    documents = np.repeat(np.asarray(rows.column("uid").to_pylist(), np.int64), [x.as_buffer().size // 4 for x in rows.column("owners")])
    documents += owners
    documents[owners < 0] = -1
    order = np.argsort(tokens, kind="stable")
    tokens = tokens[order]
    index = np.cumsum(np.r_[False, tokens[1:] != tokens[:-1]]) if len(tokens) else np.zeros(0, np.int64)
    return index, documents[order], amounts[order], int(index[-1]) + 1 if len(index) else 0


def sums_by_document(documents: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sum ``values`` per document, leaving out entries that want no answer."""
    wanted = documents >= 0
    found, place = np.unique(documents[wanted], return_inverse=True)
    return found, *(np.bincount(place, weights=v[wanted], minlength=len(found)) for v in values)


def add_up(rows: DataFrame, count: Callable[[pa.RecordBatch], Iterator[np.ndarray]], cells: int, slices: int = 64) -> np.ndarray:
    """Sum the arrays of ``cells`` whole numbers that ``count`` makes of batches of ``rows``.

    Each task adds up its own; the sums meet in ``slices``, so a task holds one slice of
    all tasks at a time. ``cells`` is a fixed number, a multiple of ``slices``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, np.int64)
        for batch in batches:
            for found in count(batch):
                total += found
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(slices, dtype=np.int32)), pa.array([x.tobytes() for x in total.reshape(slices, -1)], pa.binary())], ["slice", "counts"]
        )

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.int64) for x in group.column("counts").to_pylist())
        return pa.table({"slice": group.column("slice")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    out = np.zeros((slices, cells // slices), np.int64)
    kind = "slice int, counts binary"
    for row in map_groups(map_batches(rows, run, kind), "slice", add, kind).toLocalIterator():
        out[row["slice"]] = np.frombuffer(row["counts"], np.int64)
    return out.reshape(-1)
