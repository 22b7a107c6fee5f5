"""Reference SQL of the jobs whose result plain SQL can state.

Each ``plans`` module keeps its SQL beside the job as a ``<JOB>_SQL`` constant,
written for DuckDB over the same tables registered as views under their names.
Tests run both and compare the results.
"""

from __future__ import annotations

from .plans import captures, feeds, logs, notes, numbers, people, readings, records

_MODULES = (readings, numbers, notes, logs, people, records, feeds, captures)


def all_queries() -> dict[str, str]:
    """Map of job name to its reference SQL."""
    out = {}
    for module in _MODULES:
        for attr, value in vars(module).items():
            if attr.endswith("_SQL") and not attr.startswith("_") and isinstance(value, str):
                out[attr[: -len("_SQL")].lower()] = value.strip()
    return out
