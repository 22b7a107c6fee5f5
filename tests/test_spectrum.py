"""Power spectra against the sum that defines them, on made-up signals."""

import cmath
import math
import random
import struct

import pytest

from tidepool.operators import spectrum
from tidepool.operators.spectrum import block_powers, signal_spectrum

CODES = {"cu8": ("B", lambda v: (v - 127.5) / 127.5), "cs8": ("b", lambda v: v / 128), "cs16": ("h", lambda v: v / 32768),
         "cf32": ("f", lambda v: v if math.isfinite(v) else 0.0)}


def plain_powers(payload, fmt, size):
    code, value = CODES[fmt]
    width = struct.calcsize(code)
    values = [value(v) for v in struct.unpack(f"<{len(payload) // width}{code}", payload[: len(payload) // width * width])]
    pairs = [complex(i, q) for i, q in zip(values[0::2], values[1::2])]
    blocks = [pairs[at:at + size] for at in range(0, len(pairs), size)]
    power = lambda z, k: abs(sum(x * cmath.exp(-2j * math.pi * k * t / size) for t, x in enumerate(z))) ** 2 / size**2
    return len(blocks), [sum(power(z, k) for z in blocks) for k in range(-size // 2, size // 2)]


@pytest.mark.parametrize("fmt", CODES)
@pytest.mark.parametrize("length", [0, 1, 7, 64, 331])
def test_powers_equal_the_defining_sum(monkeypatch, fmt, length):
    monkeypatch.setattr(spectrum, "_BLOCKS_AT_ONCE", 3)
    draw = random.Random(length)
    payload = draw.randbytes(length)
    if fmt == "cf32":
        values = [draw.choice([math.nan, math.inf, -math.inf, draw.uniform(-2, 2)]) for _ in range(length // 4)]
        payload = struct.pack(f"<{len(values)}f", *values) + b"x" * (length % 4)
    blocks, powers = block_powers(payload, fmt, 8)
    assert (blocks, list(powers)) == (plain_powers(payload, fmt, 8)[0], pytest.approx(plain_powers(payload, fmt, 8)[1], abs=1e-12))


def test_mean_over_the_snapshots_of_an_hour(spark):
    hour = 1_772_400_000_000_000 // 3_600_000_000 * 3_600_000_000
    tone = struct.pack("<16h", *[v for t in range(8) for v in (round(16384 * math.cos(math.pi * t / 2)), round(16384 * math.sin(math.pi * t / 2)))])
    silence = bytes(32)
    rows = [("n", "cs16", 8, hour, tone), ("n", "cs16", 8, hour + 3_599_999_999, silence), ("n", "cs16", 8, hour + 3_600_000_000, silence), ("n", "cs16", 8, hour, b"")]
    parts = spark.createDataFrame([(*r[:4], bytearray(r[4])) for r in rows], "sender string, format string, sample_rate long, start long, payload binary")
    found = {(r.h, r.bin): (r.blocks, r.power) for r in signal_spectrum(parts, 8).selectExpr("unix_micros(hour) h", "bin", "blocks", "power").collect()}
    # A quarter turn per sample is two of eight bins above the centre; half of full scale has a quarter of its power.
    assert len(found) == 16 and found[hour, 2] == (2, pytest.approx(0.125))
    assert all(power == 0 for (at, k), (_, power) in found.items() if (at, k) != (hour, 2))
    with pytest.raises(ValueError):
        signal_spectrum(parts, 7)
