"""The Spark transform agrees, row for row, with the plain-Python model of the rules."""

from __future__ import annotations

import datetime as dt

import pytest

import model
from folders import data_dir
from procura import config as C
from procura.operators import cleaning as K
from procura.sources import tables

COMPARED = [c for c in C.ORDER_COLUMNS if c not in ("_extracted_at", "_pipeline_version")]


def _spark_rows(spark, folder):
    lines = K.export_lines(tables.export_rows(spark, folder), tables.export_files(spark, folder))
    out = K.transform_orders(lines, as_of="2025-01-01").select(*COMPARED)
    return {r["order_id"]: r.asDict() for r in out.collect()}


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_transform_matches_model(spark, name):
    folder = data_dir(name)
    got = _spark_rows(spark, folder)
    want = model.transform(folder, as_of=dt.date(2025, 1, 1))
    assert set(got) == set(want)
    diffs = []
    for k, row in want.items():
        for c in COMPARED:
            if got[k][c] != row.get(c):
                diffs.append((k, c, got[k][c], row.get(c)))
    assert not diffs[:20], diffs[:20]
