from __future__ import annotations

import datetime as dt

import pytest

from procura import config as C
from procura.operators.cleaning import export_lines
from procura.sinks.store import OrderStore

LANDED = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def test_an_empty_batch_is_logged_as_a_run_without_rows(spark, tmp_path):
    store, before = OrderStore(spark, str(tmp_path / "store")), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        result = store.load_batch(spark.createDataFrame([], C.ORDER_SCHEMA), "run_1", LANDED, "empty.csv")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert (result["loaded"], result["skipped"], result["total_records"]) == (0, 0, 0)
    assert [(r.records_loaded, r.status) for r in store.run_log().collect()] == [(0, "success")]
