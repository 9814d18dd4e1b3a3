"""Audit questions agree with plain Python over the same stored orders, lines and receipts."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations, groupby
from statistics import median

import pytest

import model
from folders import data_dir
from procura import jobs

FACETS = ["order_year", "order_quarter", "delivery_department", "framework_code", "product_category"]


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def stored(request, spark):
    folder = data_dir(request.param)
    rows = [r.asDict() for r in jobs.stored_orders(spark, folder).collect()]
    return spark, folder, [r for r in rows if not r["is_cancelled"] and not r["flag_zero_value"]]


def _groups(rows, *keys):
    out = defaultdict(list)
    for r in rows:
        out[tuple(r[k] for k in keys)].append(r)
    return out


def _known(rows, *columns):
    return [r for r in rows if all(r[c] is not None for c in columns)]


def test_price_index(stored):
    spark, folder, active = stored
    quarter = ["supplier_ruc", "order_year", "order_quarter"]
    rows = [r for r in _known(active, *quarter, "spec_model", "unit_price_pen") if r["unit_price_pen"] > 0]
    typical = {k: median(r["unit_price_pen"] for r in g) for k, g in _groups(rows, "product_category", "spec_model").items()}
    want = {}
    for key, g in _groups(rows, *quarter).items():
        medians = [typical[r["product_category"], r["spec_model"]] for r in g]
        want[key] = (len(g), len(_groups(g, "product_category", "spec_model")),
                     pytest.approx(sum(float(r["unit_price_pen"] / m) for r, m in zip(g, medians)) / len(g)),
                     pytest.approx(sum(r["unit_price_pen"] > m for r, m in zip(g, medians)) / len(g)))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in jobs.supplier_price_index(spark, folder).collect()} == want


def test_loyalty(stored):
    spark, folder, active = stored
    rows = [r for r in _known(active, "entity_ruc", "supplier_ruc", "order_year") if r["subtotal_pen"] > 0]
    want = {}
    for key, g in _groups(rows, "entity_ruc", "order_year").items():
        spend = {s: sum(r["subtotal_pen"] for r in rs) for (s,), rs in _groups(g, "supplier_ruc").items()}
        top = min(spend, key=lambda s: (-spend[s], s))
        total = sum(spend.values())
        want[key] = (total, len(spend), top, spend[top], pytest.approx(float(100 * spend[top] / total)))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in jobs.entity_supplier_loyalty(spark, folder).collect()} == want


def test_split_purchases(stored):
    spark, folder, active = stored
    rows = [r for r in _known(active, "entity_ruc", "supplier_ruc", "published_date") if 0 < r["subtotal_pen"] < 100_000]
    want = set()
    for pair, g in _groups(rows, "entity_ruc", "supplier_ruc").items():
        runs = []
        for r in sorted(g, key=lambda r: r["published_date"]):
            if runs and r["published_date"] - runs[-1][-1]["published_date"] <= dt.timedelta(days=7):
                runs[-1].append(r)
            else:
                runs.append([r])
        want |= {(*pair, run[0]["published_date"], run[-1]["published_date"], len(run), sum(r["subtotal_pen"] for r in run))
                 for run in runs if len(run) > 1 and sum(r["subtotal_pen"] for r in run) >= 100_000}
    assert {tuple(r) for r in jobs.split_purchases(spark, folder).collect()} == want


def test_split_purchases_joins_days_up_to_a_week_apart(spark):
    from procura.operators.market import split_purchases

    start = dt.datetime(2024, 1, 1, 12)
    hours = [0, 168, 169, 400]  # the last is more than a week after the one before
    rows = [(1, 2, start + dt.timedelta(hours=h), Decimal(60_000), False, False) for h in hours]
    orders = spark.createDataFrame(rows, "entity_ruc long, supplier_ruc long, published_date timestamp_ntz, subtotal_pen decimal(18,2), "
                                         "is_cancelled boolean, flag_zero_value boolean")
    (run,) = split_purchases(orders).collect()
    assert (run.orders, run.total_spend, run.last_published) == (3, 180_000, start + dt.timedelta(hours=169))


def test_spend_cube(stored):
    spark, folder, active = stored
    want = {}
    for n in range(6):
        for level in combinations(FACETS, n):
            for key, g in _groups(active, *level).items():
                at = dict(zip(level, key))
                want[(",".join(level), *[at.get(f) for f in FACETS])] = (
                    len(g), sum(r["subtotal_pen"] for r in g),
                    *[len({r[c] for r in g} - {None}) for c in ("supplier_name", "entity_name")])
    got = jobs.spend_cube(spark, folder).collect()
    assert len(got) == len(want)
    assert {tuple(r)[:6]: tuple(r)[6:] for r in got} == want


def test_lead_times(stored):
    spark, folder, active = stored
    delivered = {}
    for r in model.read(folder, "delivery_receipts"):
        if r["order_id"] is not None and r["received_at"] is not None and (r["received_quantity"] or 0) >= 0:
            at = r["received_at"].astimezone(dt.timezone.utc).replace(tzinfo=None)
            delivered[r["order_id"]] = max(at, delivered.get(r["order_id"], at))

    def quantiles(days):
        return [days[-(-len(days) * p // 100) - 1] if days else None for p in (50, 90)]

    want = {}
    for key, g in _groups(_known(active, "delivery_department", "supplier_ruc"), "delivery_department", "supplier_ruc").items():
        steps = [[(r["published_date"], r["accepted_date"]) for r in g],
                 [(r["accepted_date"], delivered.get(r["order_id"])) for r in g]]
        accepted, arrived = [sorted((b - a).days for a, b in s if a is not None and b is not None) for s in steps]
        want[key] = (len(g), len(accepted), *quantiles(accepted), len(arrived), *quantiles(arrived))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in jobs.delivery_lead_time(spark, folder).collect()} == want


def test_price_trend_and_outliers(stored):
    spark, folder, active = stored
    keys = ["spec_processor_brand", "spec_processor_sku", "order_year", "order_quarter"]
    want = {k: float(median(r["unit_price_pen"] for r in g)) for k, g in _groups(_known(active, *keys, "unit_price_pen"), *keys).items()}
    got = {tuple(r[k] for k in keys): r["median_unit_price"] for r in jobs.processor_price_trend(spark, folder).collect()}
    assert got == want
    outliers = Counter()
    for g in _groups(_known(active, "spec_model", "unit_price_pen"), "product_category", "spec_model").values():
        m = median(r["unit_price_pen"] for r in g)
        spread = median(abs(r["unit_price_pen"] - m) for r in g)
        if len(g) >= 5 and spread > 0:
            outliers.update(r["order_id"] for r in g if abs(float(r["unit_price_pen"] - m)) / (1.4826 * float(spread)) > 5)
    assert Counter(r["order_id"] for r in jobs.unit_price_outliers(spark, folder).collect()) == outliers


def test_similar_names(stored):
    spark, folder, _ = stored
    names = {r["supplier_name"] for r in jobs.clean_columns(spark, folder).select("supplier_name").distinct().collect()} - {None}
    pieces = {n: {n[i:i + 3] for i in range(max(len(n) - 2, 1))} for n in names}
    want = {}
    for a, b in combinations(sorted(names), 2):
        shared, either = len(pieces[a] & pieces[b]), len(pieces[a] | pieces[b])
        if shared * 10 >= either * 7:
            want[a, b] = shared / either
    got = jobs.similar_supplier_names(spark, folder).collect()
    assert len(got) == len(want) and {(r["name_a"], r["name_b"]): r["similarity"] for r in got} == want


def test_receipts_and_history(stored):
    spark, folder, _ = stored
    lines = [r.asDict() for r in jobs.clean_stage(spark, folder).collect()]
    lines.sort(key=lambda r: (r["_landed_at"], r["file_id"], r["line_no"]))
    ordered = {(r["order_id"], r["delivery_number"]): r for r in _known(lines, "order_id", "delivery_number")}
    receipts = {r["receipt_id"]: r for r in model.read(folder, "delivery_receipts")}
    received = _groups(_known(receipts.values(), "order_id", "delivery_number"), "order_id", "delivery_number")
    want = {}
    for key in {*ordered, *received}:
        line = ordered.get(key, {"is_cancelled": None, "delivery_quantity": None})
        quantity, got = line["delivery_quantity"], sum(r["received_quantity"] or 0 for r in received.get(key, []))
        want[key] = (line["is_cancelled"], quantity, got, None if quantity is None else quantity - got)
    assert {tuple(r)[:2]: tuple(r)[2:6] for r in jobs.order_receipt_matching(spark, folder).collect()} == want

    shown = {}
    for r in lines:
        priced = not r["_has_unit_price_pen"] or r["unit_price_pen"]
        computing = not r["_has_category"] or r["category"] in jobs.C.COMPUTING_CATEGORIES
        if r["order_id"] is not None and priced and computing:
            shown.setdefault(r["order_id"], {})[r["_landed_at"], r["file_id"]] = r["order_status"]
    history = {}
    for order, files in shown.items():
        runs = [list(g) for _, g in groupby(sorted(files.items(), key=lambda f: f[0]), key=lambda f: f[1])]
        for i, run in enumerate(runs):
            until = runs[i + 1][0][0][0] if i + 1 < len(runs) else None
            history[order, i + 1] = (run[0][1], run[0][0][0], until, len(run))
    got = jobs.order_state_history(spark, folder).drop("is_cancelled").collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == history
