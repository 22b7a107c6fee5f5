"""Engine-neutral form of query results for comparing Spark with DuckDB."""

import datetime as dt
import math
from decimal import Decimal


def value(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.10g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dict):
        return tuple(value(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        if hasattr(v, "asDict"):
            return tuple(value(x) for x in v)
        return tuple(value(x) for x in v)
    return v


def rows(rs):
    out = [tuple(value(x) for x in r) for r in rs]
    return sorted(out, key=repr)
