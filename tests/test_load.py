"""Loading: the one-pass replay equals loading each request in turn, in Python and in Spark."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import model
from folders import data_dir
from procura import config as C
from procura.operators import cleaning as K
from procura.plans.load import load_file, replay_requests, request_queue
from procura.session import new_work_dir
from procura.sinks.store import OrderStore
from procura.sources import tables

COMPARED = [c for c in C.ORDER_COLUMNS if c not in ("_extracted_at", "_pipeline_version")]


def _model_load(folder):
    info = model.file_info(folder)
    reqs = {r["request_id"]: r for r in model.read(folder, "load_requests")}
    stored, runs = {}, {}
    for r in sorted(reqs.values(), key=lambda r: (r["requested_at"], r["request_id"])):
        f = info.get(r["file_id"])
        if f is None or f["reader"] is None:
            runs[f"run_{r['request_id']}"] = (0, 0, "error")
            continue
        as_of = r["requested_at"].astimezone(dt.timezone.utc).date()
        batch = model.transform(folder, as_of=as_of, file_ids={r["file_id"]})
        new = [k for k in batch if k not in stored]
        for k in new:
            stored[k] = batch[k]
        runs[f"run_{r['request_id']}"] = (len(new), len(batch) - len(new), "success")
    return stored, runs


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_replay_matches_sequential_model(spark, name):
    folder = data_dir(name)
    store = OrderStore(spark, new_work_dir(spark, "test-store"))
    lines = K.export_lines(tables.export_rows(spark, folder), tables.export_files(spark, folder))
    replay_requests(store, lines, tables.load_requests(spark, folder), tables.export_files(spark, folder))
    want, want_runs = _model_load(folder)
    got = {r["order_id"]: r.asDict() for r in store.orders().select(*COMPARED).collect()}
    assert set(got) == set(want)
    diffs = [(k, c) for k in want for c in COMPARED if got[k][c] != want[k].get(c)]
    assert not diffs[:10]
    runs = {r["run_id"]: (r["records_loaded"], r["records_skipped"], r["status"]) for r in store.run_log().collect()}
    assert runs == want_runs
    assert sum(v[0] for v in runs.values()) == len(got)


def test_incremental_loads_equal_replay(spark):
    folder = data_dir("odd")
    files = tables.export_files(spark, folder)
    rows = tables.export_rows(spark, folder)
    bulk = OrderStore(spark, new_work_dir(spark, "test-bulk"))
    replay_requests(bulk, K.export_lines(rows, files), tables.load_requests(spark, folder), files)
    step = OrderStore(spark, new_work_dir(spark, "test-step"))
    queue = request_queue(tables.load_requests(spark, folder), files).orderBy("requested_at", "request_id").collect()
    for q in queue:
        file_lines = K.export_lines(rows.where(F.col("file_id") == q["file_id"]), files)
        load_file(step, file_lines, f"run_{q['request_id']}", q["requested_at"], q["file_name"],
                  readable=q["reader"] is not None)
    a = bulk.orders().select(*COMPARED)
    b = step.orders().select(*COMPARED)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    runs_a = {r["run_id"]: (r["records_loaded"], r["records_skipped"]) for r in bulk.run_log().collect()}
    runs_b = {r["run_id"]: (r["records_loaded"], r["records_skipped"]) for r in step.run_log().collect()}
    assert runs_a == runs_b
    qa = sorted(tuple(r) for r in bulk.quality_flags().drop("loaded_at").collect())
    qb = sorted(tuple(r) for r in step.quality_flags().drop("loaded_at").collect())
    assert qa == qb
    # A second run of the same requests adds nothing.
    again = load_file(step, K.export_lines(rows.where(F.col("file_id") == queue[0]["file_id"]), files),
                      "run_again", queue[0]["requested_at"], queue[0]["file_name"])
    assert again["loaded"] == 0
    assert step.orders().count() == b.count()
