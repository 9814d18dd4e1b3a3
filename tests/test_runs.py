"""What runs leave behind: stored tables, audit rows, and the same result after a stop."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from folders import data_dir
from procura import config as C
from procura import jobs
from procura.operators import cleaning as K
from procura.plans.load import load_file, rebuild, replay_upserts
from procura.plans.suite import load_summary
from procura.plans.transform import read_output, run_transform
from procura.session import new_work_dir, path_exists
from procura.sinks.store import OrderStore
from procura.sinks.table_sets import TableSets
from procura.sources import tables

LANDED = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
TABLES = ["orders", "run_log", "quality_flags", "load_effects"]


def _contents(store):
    return {t: sorted(map(str, getattr(store, t)().collect())) for t in TABLES}


def test_a_transform_run_stores_its_table_and_reports(spark):
    folder = data_dir("odd")
    root = run_transform(jobs.clean_stage(spark, folder), new_work_dir(spark, "test-transform"))
    rows = read_output(spark, root, "orders").count()
    assert read_output(spark, root, "summary").first()["rows"] == rows > 0
    assert {r["metric"]: r["value"] for r in read_output(spark, root, "step_metrics").collect()}["rows_out"] == rows
    assert [r["column"] for r in read_output(spark, root, "column_profile").collect()] == C.ORDER_COLUMNS


def test_a_rebuild_replaces_all_tables_and_repeats(spark):
    folder = data_dir("odd")
    clean = jobs.clean_stage(spark, folder)
    store = OrderStore(spark, new_work_dir(spark, "test-rebuild"))
    batch = K.transform_orders(clean, cleaned=True)
    store.load_batch(batch.limit(3), "run_1", LANDED, "first.csv")
    want = sorted(map(str, batch.collect()))
    for _ in range(2):
        rebuild(store, clean)
        assert sorted(map(str, store.orders().collect())) == want
        (run,) = store.run_log().collect()
        assert (run["status"], run["records_loaded"], run["records_skipped"]) == ("success", len(want), 0)
        assert store.quality_flags().first()["total_records"] == len(want)
    assert OrderStore(spark, store.root).orders().count() == len(want)
    assert store.load_batch(batch, "run_2", LANDED, "again.csv")["loaded"] == 0


def test_merging_again_keeps_orders_and_logs_every_request(spark):
    folder = data_dir("odd")
    files, requests = tables.export_files(spark, folder), tables.load_requests(spark, folder)
    clean = jobs.clean_stage(spark, folder)
    store = OrderStore(spark, new_work_dir(spark, "test-merge"))
    first = sorted(map(str, replay_upserts(store, clean, requests, files, cleaned=True).collect()))
    one = requests.orderBy(F.col("requested_at").desc(), F.col("request_id").desc()).limit(1)
    again = sorted(map(str, replay_upserts(store, clean, one, files, cleaned=True).collect()))
    assert first == again
    assert store.run_log().count() == requests.count() + 1


class Stop(BaseException):
    """Ends a run as a killed process would: no error handler runs."""


@pytest.mark.parametrize("kind", ["merge", "rebuild"])
def test_a_merge_or_rebuild_stopped_at_any_write_leaves_the_old_tables(spark, monkeypatch, kind):
    folder = data_dir("odd")
    files, requests = tables.export_files(spark, folder), tables.load_requests(spark, folder)
    clean = jobs.clean_stage(spark, folder)
    store = OrderStore(spark, new_work_dir(spark, "test-stops"))
    store.load_batch(K.transform_orders(clean, cleaned=True).limit(5), "run_0", LANDED, "first.csv")
    before, count, write, publish = _contents(store), 0, DataFrameWriter.parquet, TableSets.publish
    run = {"merge": lambda s: replay_upserts(s, clean, requests, files, cleaned=True), "rebuild": lambda s: rebuild(s, clean)}[kind]

    def counted(action):
        def act(*args, **options):
            nonlocal count
            count -= 1
            if count < 0:
                raise Stop
            return action(*args, **options)
        return act

    monkeypatch.setattr(DataFrameWriter, "parquet", counted(write))
    monkeypatch.setattr(TableSets, "publish", counted(publish))
    for stop in range(1, 40, 3):
        count = stop
        try:
            run(OrderStore(spark, store.root))
            break
        except Stop:
            assert _contents(OrderStore(spark, store.root)) == before
    after = _contents(OrderStore(spark, store.root))
    assert stop > 4 and after["orders"] != before["orders"] and _contents(store) == before
    if kind == "merge":
        assert set(before["quality_flags"]) < set(after["quality_flags"]) and len(after["quality_flags"]) > 1
        assert load_summary(OrderStore(spark, store.root)).agg(F.max("table_rows")).first()[0] == len(after["orders"])


def test_only_replaced_tables_are_removed(spark):
    store = OrderStore(spark, new_work_dir(spark, "test-sets")).create()
    first = store.tables
    assert store.remove_replaced() == []
    store.replace_by(store.successor())
    assert store.remove_replaced() == [first] and not path_exists(spark, first)
    assert OrderStore(spark, store.root).orders().count() == 0
    assert OrderStore(spark, store.root).remove_replaced() == []


@pytest.mark.parametrize("stopped_after", ["orders", "quality_flags", "load_effects"])
def test_a_load_stopped_after_any_write_resumes(spark, monkeypatch, stopped_after):
    folder = data_dir("odd")
    files = tables.export_files(spark, folder)
    name = files.where("file_name like '%.csv'").orderBy("file_id").first()
    lines = K.export_lines(tables.export_rows(spark, folder).where(F.col("file_id") == name["file_id"]), files)
    whole = OrderStore(spark, new_work_dir(spark, "test-whole"))
    load_file(whole, lines, "run_1", LANDED, name["file_name"])
    store = OrderStore(spark, new_work_dir(spark, "test-stopped"))
    append, append_orders = store.append, store.append_orders

    def stop_after(write, table):
        def run(*args):
            write(*args)
            if stopped_after in (table, args[0] if isinstance(args[0], str) else None):
                raise Stop
        return run

    monkeypatch.setattr(store, "append", stop_after(append, None))
    monkeypatch.setattr(store, "append_orders", stop_after(append_orders, "orders"))
    with pytest.raises(Stop):
        load_file(store, lines, "run_1", LANDED, name["file_name"])
    monkeypatch.undo()
    load_file(store, lines, "run_1", LANDED, name["file_name"])
    assert _contents(store) == _contents(whole)


def test_narrow_jobs_read_few_columns_and_see_new_files(spark):
    folder = new_work_dir(spark, "test-folder")
    source = data_dir("odd")
    for name in tables.EXPORT_TABLES:
        tables.read_table(spark, source, name).write.parquet(tables.table_path(folder, name))
    dates = jobs.parse_order_dates(spark, folder)
    plan = dates._jdf.queryExecution().executedPlan().toString()
    assert "accepted_date" in plan and "product_description" not in plan
    before = jobs.clean_stage(spark, folder).count()
    rows = tables.export_rows(spark, source)
    rows.withColumn("line_no", F.col("line_no") + 1_000_000).write.mode("append").parquet(tables.table_path(folder, "export_rows"))
    assert jobs.clean_stage(spark, folder).count() == 2 * before
