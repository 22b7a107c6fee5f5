"""Per-id files (payloads and headers), result exports and per-row actions.

Files are written by the executors through ``pyarrow.fs``, so the target can be a
local, HDFS or object-store path that every executor reaches. A file is first
written under a temporary name and then moved over the final name, and a file
whose bytes are already equal is left alone, so reruns and retried tasks change
nothing.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from ..functions.snapshot import SAFE_ID_PATTERN

_SAFE = re.compile(SAFE_ID_PATTERN)


class UnsafeName(ValueError):
    """Raised when an id cannot be used as a file name."""


def safe_file_name(snapshot_id: str, suffix: str) -> str:
    """``<id><suffix>`` for an id made only of letters, digits, '_' and '-'."""
    if snapshot_id is None or not _SAFE.fullmatch(snapshot_id):
        raise UnsafeName(f"unsafe snapshot id for a file name: {snapshot_id!r}")
    return f"{snapshot_id}{suffix}"


def _filesystem(folder: str):
    from pyarrow import fs

    if "://" not in folder:  # Spark writes local paths as file:/folder
        return fs.LocalFileSystem(), folder.removeprefix("file:").rstrip("/")
    filesystem, root = fs.FileSystem.from_uri(folder)
    return filesystem, root.rstrip("/")


def _put(filesystem, root: str, name: str, content: bytes) -> bool:
    """Write ``content`` to ``root/name`` unless it already holds those bytes."""
    from pyarrow import fs

    target = f"{root}/{name}"
    info = filesystem.get_file_info(target)
    if info.type == fs.FileType.File and info.size == len(content):
        with filesystem.open_input_stream(target) as f:
            if hashlib.sha256(f.read()).digest() == hashlib.sha256(content).digest():
                return False
    staging = f"{root}/.{name}.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(staging) as out:
        out.write(content)
    filesystem.move(staging, target)
    return True


def write_snapshot_files(accepted: DataFrame, folder: str) -> None:
    """Store each accepted snapshot as ``<id>.json`` (header) and ``<id>.bin`` (payload).

    Only ids of the safe file-name alphabet are written; the others belong to the
    rejects table. Existing files of the same id are overwritten.
    """
    from ..session import ship_package

    ship_package(accepted.sparkSession)
    rows = accepted.where("safe").select("snapshot_id", "header", "payload")

    def write_partition(it: Iterable) -> None:
        filesystem, root = _filesystem(folder)
        filesystem.create_dir(root, recursive=True)
        for row in it:
            _put(filesystem, root, safe_file_name(row.snapshot_id, ".json"), row.header.encode("utf-8"))
            _put(filesystem, root, safe_file_name(row.snapshot_id, ".bin"), bytes(row.payload))

    rows.foreachPartition(write_partition)


def export_results(df: DataFrame, uri: str, fmt: str = "json", mode: str = "overwrite") -> None:
    """Write a result to any Hadoop-reachable folder (local, HDFS, object store)."""
    df.write.mode(mode).format(fmt).save(uri)


def for_each_row(df: DataFrame, action: Callable) -> None:
    """Run ``action(row)`` once per row on the executors."""
    df.foreach(action)
