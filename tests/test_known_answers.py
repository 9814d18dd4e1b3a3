"""Reports, dashboard views and run records over a few made-up orders whose answers can be worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from folders import data_dir
from procura import config as C
from procura import jobs
from procura.operators import dashboard as V
from procura.operators import reports as R
from procura.operators.order_lines import transform_without_order_ids
from procura.plans.suite import load_summary, recent_runs, run_report_suite
from procura.session import new_work_dir
from procura.sinks import store as stores
from procura.sinks.store import OrderStore

NOON = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)


def table_of(spark, rows):
    """Stored orders with the given values; flags are false and all else is missing."""
    blank = dict.fromkeys(C.ORDER_COLUMNS) | dict.fromkeys(["is_cancelled", *C.FLAG_COLUMNS], False)
    return spark.createDataFrame([tuple((blank | r)[c] for c in C.ORDER_COLUMNS) for r in rows], C.ORDER_SCHEMA)


@pytest.fixture(scope="module")
def orders(spark):
    columns = ["order_id", "order_ym", "order_year", "order_quarter", "order_status", "value_tier", "subtotal_pen", "unit_price_pen", "supplier_name", "entity_ruc",
               "entity_name", "delivery_department", "delivery_quantity", "spec_model", "spec_processor_brand", "spec_processor_sku", "spec_ram", "spec_storage"]
    rows = [
        ("A1", "2024-01", 2024, 1, "Aceptada", "micro", D("100.00"), D("50.00"), "S1", 1, "E1", "LIMA", 2, "M1", "INTEL", "I5", "8 GB", "1 TB"),
        ("A2", "2023-12", 2023, 4, "Pagada", "micro", D("50.05"), D("50.05"), "S2", 1, "E1", "LIMA", 1, "M1", "INTEL", "I5", "8 GB", None),
        ("A3", "2024-04", 2024, 2, "Aceptada", "small", D("20000.00"), D("5000.00"), "S1", 2, "E2", "CUSCO", 4, "M2", "AMD", "R5", "16 GB", "1 TB"),
        ("A4", *[None] * 17),
        ("A5", "2024-04", 2024, 2, "Cancelada", "micro", D("999.00"), D("999.00"), "S3", 3, "E3", "CUSCO", 1, "M1", "INTEL", "I7", "8 GB", "1 TB"),
    ]
    more = {"A2": {"flag_future_date": True}, "A4": {"flag_missing_supplier": True, "flag_missing_entity": True}, "A5": {"is_cancelled": True}}
    return table_of(spark, [dict(zip(columns, r)) | more.get(r[0], {}) | ({"product_category": "LAPTOP"} if r[1] else {}) for r in rows]).cache()


REPORTS = {
    R.top_buyers: [(2, "E2", 1, D("20000.00"), D("20000.00")), (1, "E1", 2, D("150.05"), D("75.03"))],
    R.spend_by_department: [("CUSCO", 1, D("20000.00"), 1), ("LIMA", 2, D("150.05"), 1)],
    R.top_products: [("LAPTOP", "M2", 1, D("20000.00"), D("5000.00")), ("LAPTOP", "M1", 2, D("150.05"), D("50.03"))],
}
VIEWS = {
    V.filtered_monthly_spend: [("2023-12", D("50.05")), ("2024-01", D("100.00")), ("2024-04", D("20999.00"))],
    V.status_breakdown: [("Aceptada", 2), ("Cancelada", 1), ("Pagada", 1)],
    V.tier_distribution: [("micro", 3, 1), ("small", 1, 2)],
    V.supplier_table: [("S1", 2, D("20100.00"), 10050.0), ("S2", 1, D("50.05"), 50.05), ("S3", 1, D("999.00"), 999.0)],
    V.buyer_table: [("E1", 2, D("150.05"), 75.025, 2), ("E2", 1, D("20000.00"), 20000.0, 1), ("E3", 1, D("999.00"), 999.0, 1)],
    V.top_buyers_by_name: [("E1", 3, 2, D("150.05"), 75.025, 2), ("E2", 1, 1, D("20000.00"), 20000.0, 1), ("E3", 2, 1, D("999.00"), 999.0, 1)],
    V.top_departments: [("CUSCO", 1, D("20999.00")), ("LIMA", 2, D("150.05"))],
    V.processor_brand_kpis: [("AMD", 1, D("20000.00"), 25.0), ("INTEL", 3, D("1149.05"), 75.0)],
    V.top_processor_skus: [("AMD", "R5", 1, 4, D("20000.00"), "AMD R5"), ("INTEL", "I5", 2, 3, D("150.05"), "INTEL I5"), ("INTEL", "I7", 3, 1, D("999.00"), "INTEL I7")],
    V.top_models: [("LAPTOP", "M1", 2, 3, D("1149.05")), ("LAPTOP", "M2", 1, 1, D("20000.00"))],
    V.ram_distribution: [("16 GB", 2, 1), ("8 GB", 1, 3)],
    V.storage_distribution: [("1 TB", 1, 3)],
    V.flag_trend: sorted((m, f, int((m, f) == ("2023-12", "flag_future_date"))) for m in ("2023-12", "2024-01", "2024-04") for f in C.FLAG_COLUMNS),
    V.anomaly_explorer: [("flag_future_date", "A2", "E1", "S2", D("50.05"), None), ("flag_missing_entity", "A4", *[None] * 4), ("flag_missing_supplier", "A4", *[None] * 4)],
}


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_reports_count_active_orders(orders, report):
    assert [tuple(r) for r in report(orders).collect()] == REPORTS[report]


@pytest.mark.parametrize("view", VIEWS, ids=lambda f: f.__name__)
def test_views_count_selected_orders(orders, view):
    found = view(orders.withColumn("filter_id", F.lit(7))).collect()
    assert {r["filter_id"] for r in found} == {7}
    assert sorted((tuple(v for c, v in r.asDict().items() if c != "filter_id") for r in found), key=lambda r: r[:2]) == VIEWS[view]


def test_selectable_values(spark, orders):
    assert sorted(map(tuple, V.facet_domains(orders).collect())) == [
        ("delivery_department", "CUSCO"), ("delivery_department", "LIMA"), ("order_year", "2023"), ("order_year", "2024"), ("product_category", "LAPTOP")]
    filters = spark.createDataFrame([(1, [2024]), (2, []), (3, [1999])], "filter_id long, years array<int>")
    assert sorted(map(tuple, V.quarters_for_years(orders, filters).collect())) == [(1, 1), (1, 2), (2, 1), (2, 2), (2, 4)]


def test_a_failing_report_leaves_the_others(spark, orders):
    out = run_report_suite(orders, new_work_dir(spark, "test-suite"), {"bad": lambda o: o.select("no_such_column"), "buyers": R.top_buyers}).collect()
    assert sorted((r["report"], r["status"]) for r in out) == [("bad", "error"), ("buyers", "ok"), ("buyers", "ok")]
    assert all("no_such_column" in r["error"] for r in out if r["report"] == "bad")


def test_recent_runs_break_ties_by_id(spark):
    runs = [(name, NOON + dt.timedelta(days=day), None, 1, 0, "1", "success") for name, day in (("a", 0), ("b", 1), ("c", 1), ("d", -1))]
    assert [r["run_id"] for r in recent_runs(spark.createDataFrame(runs, C.RUN_LOG_SCHEMA), 3).collect()] == ["c", "b", "a"]


def test_repeated_lines_without_order_ids_become_one(spark):
    lines = jobs.lines(spark, data_dir("odd")).drop(C.ORDER_KEY)
    once, twice = (sorted(map(str, transform_without_order_ids(x).collect())) for x in (lines, lines.unionAll(lines)))
    assert once == twice and len(set(once)) == len(once) > 0


def rows_scanned(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().collectLeaves().apply(0).metrics().apply("numOutputRows").value()


def test_a_load_reads_only_ids_near_its_own(spark, monkeypatch):
    store = OrderStore(spark, new_work_dir(spark, "test-near"))

    def batch(year, n=50):
        return table_of(spark, [{"order_id": f"OCAM-{year}-{i}-1", "order_year": year, "subtotal_pen": D(1)} for i in range(n)])

    odd = table_of(spark, [{"order_id": None}, {"order_id": "x"}])
    assert [store.load_batch(b, f"r{i}", NOON + dt.timedelta(i), None)["loaded"] for i, b in enumerate([batch(2020), odd, odd])] == [50, 2, 0]
    again = batch(2020, 60)
    before = rows_scanned(store.orders_near(again))
    store.append_orders(table_of(spark, [{"order_id": f"OCAM-{y}-{i}-1", "order_year": y} for y in range(2000, 2020) for i in range(50)]))
    assert rows_scanned(store.orders_near(again)) == before == 50 and store.orders().count() == 1052
    monkeypatch.setattr(stores, "MAX_KEY_RANGES", 1)  # too many starts of ids: one range for all
    assert store.orders_near(again.unionAll(odd)).where("order_id is null or order_id = 'x'").count() == 2
    assert store.load_batch(again.unionAll(odd), "r9", NOON + dt.timedelta(9), None)["loaded"] == 10
    assert [(r["records_loaded"], r["table_rows"]) for r in load_summary(store).collect()] == [(50, 50), (2, 52), (0, 52), (10, 62)]
