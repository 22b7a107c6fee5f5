"""Every job that has reference SQL returns the same rows as DuckDB on the same tables."""

import os

import duckdb
import pytest

from tidepool import reference_sql
from tidepool.plans import captures, feeds, logs, notes, numbers, people, readings, records

from normalize import rows as normal_rows

JOBS = {}
for _m in (readings, numbers, notes, logs, people, records, feeds, captures):
    for _name in dir(_m):
        JOBS.setdefault(_name, getattr(_m, _name))

TABLES = ["records", "captures", "feed_responses", "log_lines", "note_lines", "people",
          "roster_docs", "readings", "number_sets", "shard_positions", "stored_manifests"]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql.all_queries()))
def test_job_matches_sql(spark, data_dir, folder, name):
    base = os.path.join(data_dir, folder)
    sql = reference_sql.all_queries()[name]
    con = duck(base)
    want = normal_rows(con.execute(sql).fetchall())
    df = JOBS[name](spark, base)
    got = normal_rows(df.collect())
    assert len(got) == len(want)
    assert got == want
