"""Average power spectra of the signals that senders' snapshots hold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import utc_hour
from ..session import ship_package
from .coverage import SIGNAL

# Component type, the value that means zero and the full scale, by sample format.
_COMPONENTS = {"cu8": ("u1", 127.5, 127.5), "cs8": ("i1", 0.0, 128.0), "cs16": ("<i2", 0.0, 32768.0), "cf32": ("<f4", 0.0, 1.0)}
_BLOCKS_AT_ONCE = 4096
_NOISE_FLOOR = 1e-18


def block_powers(payload: bytes, fmt: str, size: int) -> tuple[int, np.ndarray]:
    """How many blocks of ``size`` I/Q pairs ``payload`` has, and their summed power per frequency, lowest first.

    An incomplete last pair is left out and the last block filled up with zeros.
    NaN and infinite components count as 0.
    """
    kind, zero, scale = _COMPONENTS[fmt]
    width = np.dtype(kind).itemsize
    pairs = len(payload) // (2 * width)
    blocks, total = -(-pairs // size), np.zeros(size)
    for first in range(0, blocks, _BLOCKS_AT_ONCE):
        start = first * size
        count = min(pairs - start, _BLOCKS_AT_ONCE * size)
        parts = np.frombuffer(payload, kind, 2 * count, 2 * width * start).astype("f8")
        parts = np.where(np.isfinite(parts), (parts - zero) / scale, 0.0)
        signal = np.zeros(-(-count // size) * size, "c16")
        signal[:count] = parts[0::2] + 1j * parts[1::2]
        total += (np.abs(np.fft.fft(signal.reshape(-1, size))) ** 2).sum(axis=0)
    return blocks, np.fft.fftshift(total) / size**2


def signal_spectrum(parts: DataFrame, size: int = 256) -> DataFrame:
    """Mean power per frequency bin of each sender's signal, hour by hour.

    ``parts`` are snapshots as in ``recording_parts`` with their ``payload``. Bins go from
    ``-size/2`` to ``size/2 - 1``; bin k stands for ``k * sample_rate / size`` Hz off the centre.
    Each snapshot becomes one row of sums where it lies, so no signal is shuffled.
    """
    if size < 2 or size % 2:
        raise ValueError("the number of bins must be even and positive")
    ship_package(parts.sparkSession)
    timed = parts.select(*SIGNAL, utc_hour(F.timestamp_micros("start")).alias("hour"), "payload")

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [block_powers(data.as_py(), fmt.as_py(), size) for data, fmt in zip(batch["payload"], batch["format"])]
            columns = [*(batch[c] for c in (*SIGNAL, "hour")), pa.array([n for n, _ in found], pa.int64()), pa.array([list(p) for _, p in found], pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, [*SIGNAL, "hour", "blocks", "powers"])

    sums = timed.mapInArrow(transform, "sender string, format string, sample_rate long, hour timestamp, blocks long, powers array<double>")
    bins = sums.where("blocks > 0").select(*SIGNAL, "hour", "blocks", F.posexplode("powers").alias("place", "power"))
    mean = F.sum("power") / F.sum("blocks")
    return bins.groupBy(*SIGNAL, "hour", (F.col("place") - size // 2).alias("bin")).agg(
        F.sum("blocks").alias("blocks"), F.when(mean < _NOISE_FLOOR, 0.0).otherwise(mean).alias("power"))
