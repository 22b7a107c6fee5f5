"""Continuous recordings written as one file each, with their sampling metadata beside them."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.coverage import SIGNAL
from ..session import ship_package
from .files import _filesystem, _put

_FILE = [*SIGNAL, "file_start"]
_WRITTEN = "sender string, format string, sample_rate long, file_start long, file_end long, snapshots long, bytes long, checksum string"
_BLOCK = 16 * 1024 * 1024


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def _checksum(filesystem, path: str) -> str:
    digest = hashlib.sha256()
    with filesystem.open_input_stream(path) as source:
        while block := source.read(_BLOCK):
            digest.update(block)
    return digest.hexdigest()


def _write_recording(filesystem, root: str, signal: dict, parts: Iterator[dict]) -> dict:
    """Write one recording part by part; a file that already has these bytes is left alone."""
    from pyarrow import fs

    name = f"{hashlib.sha256(json.dumps(list(signal.values())).encode()).hexdigest()[:32]}"
    target, staging = f"{root}/{name}.iq", f"{root}/.{name}.{uuid.uuid4().hex}.tmp"
    digest, size, count, end = hashlib.sha256(), 0, 0, None
    with filesystem.open_output_stream(staging) as out:
        for part in parts:
            out.write(part["payload"])
            digest.update(part["payload"])
            size, count, end = size + len(part["payload"]), count + 1, part["end"]
    held = filesystem.get_file_info(target)
    if held.type == fs.FileType.File and held.size == size and _checksum(filesystem, target) == digest.hexdigest():
        filesystem.delete_file(staging)
    else:
        filesystem.move(staging, target)
    written = {**signal, "file_end": end, "snapshots": count, "bytes": size, "checksum": digest.hexdigest()}
    _put(filesystem, root, f"{name}.json", json.dumps(written).encode())
    return written


def write_recordings(parts: DataFrame, folder: str) -> DataFrame:
    """Join ``parts`` (see ``recording_parts``, with each one's ``payload``) into files of ``folder``.

    The bytes of a recording are in ``<name>.iq``; sender, format, sample rate and times
    (microseconds) are in ``<name>.json``. The name follows from sender, format, rate and
    start. A task writes a file part by part and never holds it whole, so it may be of any
    size. Files are written when the result is read, which has one row per file.
    """
    ship_package(parts.sparkSession)
    ordered = parts.select(*_FILE, "start", "end", "payload").repartition(*_FILE).sortWithinPartitions(*_FILE, "start")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _filesystem(folder)
        filesystem.create_dir(root, recursive=True)
        for key, own in groupby(_rows(batches), key=lambda row: tuple(row[c] for c in _FILE)):
            yield pa.RecordBatch.from_pylist([_write_recording(filesystem, root, dict(zip(_FILE, key)), own)], schema)

    longs = {"sample_rate", "file_start", "file_end", "snapshots", "bytes"}
    schema = pa.schema([(c.split()[0], pa.int64() if c.split()[0] in longs else pa.string()) for c in _WRITTEN.split(", ")])
    return ordered.mapInArrow(write, _WRITTEN).select(
        *SIGNAL, F.timestamp_micros("file_start").alias("start_time"), F.timestamp_micros("file_end").alias("end_time"), "snapshots", "bytes", "checksum"
    )
