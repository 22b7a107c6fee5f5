"""Small helpers that the operators share."""

from __future__ import annotations

import ctypes
import threading
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame

from ..session import ship_package, work_path


#: Seconds after which an idle worker forgets what it remembers.
IDLE_SECONDS = 5
#: Rows of a group above which its memory is given back before the next one, in bytes.
LARGE_GROUP = 1 << 24

_REMEMBERED: dict = {}


def remembered(make: Callable, *args):
    """``make(*args)``, which a Python worker keeps for its next tasks until it gets other work or stays idle."""
    key = (make, args)
    if key not in _REMEMBERED:
        _REMEMBERED[key] = make(*args)
    return _REMEMBERED[key]


def give_back() -> None:
    """Return freed memory to the system; an idle worker would hold it otherwise."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def forget() -> None:
    _REMEMBERED.clear()
    give_back()


def begin_work(name: str) -> None:
    """Forget what tasks of work with another name remembered, so that it takes no memory from this one."""
    timer = _REMEMBERED.pop("timer", None)
    if timer:
        timer.cancel()
    if _REMEMBERED.get("work") != name:
        forget()
        _REMEMBERED["work"] = name


def end_work() -> None:
    give_back()
    timer = _REMEMBERED["timer"] = threading.Timer(IDLE_SECONDS, forget)
    timer.daemon = True
    timer.start()


def map_batches(df: DataFrame, function: Callable, schema) -> DataFrame:
    """``mapInArrow`` with this package importable on every executor."""
    ship_package(df.sparkSession)
    work = f"{function.__module__}.{function.__qualname__}"

    def run(batches):
        begin_work(work)
        try:
            yield from function(batches)
        finally:
            end_work()

    return df.mapInArrow(run, schema)


def map_groups(df: DataFrame, key: str, function: Callable, schema) -> DataFrame:
    """``applyInArrow`` on groups of equal ``key``, with this package importable on every executor."""
    ship_package(df.sparkSession)
    work = f"{function.__module__}.{function.__qualname__}"

    def run(rows):
        begin_work(work)
        out = function(rows)
        if rows.nbytes > LARGE_GROUP:
            give_back()
        return out

    return df.groupBy(key).applyInArrow(run, schema)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` starts with it."""
    while any(c.lower().startswith(name.lower()) for c in df.columns):
        name += "_"
    return name


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table to the shared work folder and read it back.

    This cuts the lineage, so a lost executor costs a re-read, and it tells Spark the
    table's true size, so that a later join broadcasts it only when it is small.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
