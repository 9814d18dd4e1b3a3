"""Queries whose result plain SQL can state agree with SQL that states their expected result."""

from __future__ import annotations

import duckdb
import pytest

from folders import data_dir
from procura import jobs
from procura.oracles import ORACLES
from procura.sources.tables import EXPORT_TABLES, table_path


def _norm(v):
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_query_matches_sql(spark, name, folder):
    path = data_dir(folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in EXPORT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(path, t)}')")
    want = sorted((tuple(_norm(v) for v in row) for row in con.execute(ORACLES[name]).fetchall()), key=repr)
    got = sorted((tuple(_norm(v) for v in row) for row in getattr(jobs, name)(spark, path).collect()), key=repr)
    assert got == want
