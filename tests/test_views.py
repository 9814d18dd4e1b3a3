"""Reports and dashboard views agree with brute-force Python over the stored rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from folders import data_dir
from procura import jobs
from procura.sources import tables

FACETS = [("order_year", "years"), ("order_quarter", "quarters"), ("delivery_department", "departments"),
          ("framework_code", "framework_codes"), ("product_category", "product_categories")]
FLAGS = ["flag_zero_value", "flag_negative_value", "flag_future_date", "flag_missing_supplier", "flag_missing_entity"]
CENT = Decimal("0.01")


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def stored(request, spark):
    folder = data_dir(request.param)
    rows = [r.asDict() for r in jobs.stored_orders(spark, folder).collect()]
    filters = [f.asDict() for f in tables.saved_filters(spark, folder).collect()]
    return spark, folder, rows, filters


def _selected(rows, filters):
    present = {c: any(r[c] is not None for r in rows) for c, _ in FACETS}
    out = {}
    for f in filters:
        def ok(r):
            for c, field in FACETS:
                vals = f[field] or []
                if vals and r[c] not in vals:
                    return False
                if not vals and present[c] and r[c] is None:
                    return False
            if f["exclude_cancelled"] and r["is_cancelled"]:
                return False
            return not (f["exclude_zero"] and r["flag_zero_value"])
        out[f["filter_id"]] = [r for r in rows if ok(r)]
    return out


def _active(rows):
    return [r for r in rows if not r["is_cancelled"] and not r["flag_zero_value"]]


def _round(v: Decimal, places="0.01"):
    return v.quantize(Decimal(places), rounding=ROUND_HALF_UP)


def test_monthly_spend_trend(stored):
    spark, folder, rows, _ = stored
    groups = defaultdict(list)
    for r in _active(rows):
        if r["order_ym"] is not None:
            groups[r["order_ym"]].append(r["subtotal_pen"])
    want = [(m, len(v), _round(sum(v)), _round(sum(v) / len(v))) for m, v in sorted(groups.items())]
    got = [tuple(r) for r in jobs.monthly_spend_trend(spark, folder).collect()]
    assert got == want


def test_top_suppliers(stored):
    spark, folder, rows, _ = stored
    groups = defaultdict(list)
    for r in _active(rows):
        if r["supplier_name"] is not None:
            groups[(r["supplier_ruc"], r["supplier_name"])].append(r["subtotal_pen"])
    def key(kv):
        return (-sum(kv[1]), kv[0][0] is None, kv[0][0] or 0, kv[0][1])

    want = [(k[0], k[1], len(v), _round(sum(v)), _round(sum(v) / len(v))) for k, v in sorted(groups.items(), key=key)[:10]]
    got = [tuple(r) for r in jobs.top_suppliers(spark, folder).collect()]
    assert got == want


def test_value_tiers_and_brands(stored):
    spark, folder, rows, _ = stored
    a = _active(rows)
    tiers = Counter(r["value_tier"] for r in a if r["value_tier"])
    total = sum(tiers.values())
    got = {r["value_tier"]: (r["order_count"], r["pct_of_orders"]) for r in jobs.spend_by_value_tier(spark, folder).collect()}
    assert got == {t: (n, float(_round(Decimal(100 * n) / total, "0.1"))) for t, n in tiers.items()}
    brands = Counter(r["spec_processor_brand"] for r in a if r["spec_processor_brand"])
    got = [(r["brand"], r["order_count"]) for r in jobs.processor_brand_share(spark, folder).collect()]
    assert got == sorted(brands.items(), key=lambda kv: (-kv[1], kv[0]))


def test_saved_filter_selection(stored):
    spark, folder, rows, filters = stored
    want = {(fid, r["order_id"]) for fid, sel in _selected(rows, filters).items() for r in sel}
    got = {(r["filter_id"], r["order_id"]) for r in jobs.saved_filter_orders(spark, folder).collect()}
    assert got == want


def test_overview_and_flags(stored):
    spark, folder, rows, filters = stored
    sel = _selected(rows, filters)
    got = {r["filter_id"]: r for r in jobs.overview_kpis(spark, folder).collect()}
    assert set(got) == {fid for fid, s in sel.items() if s}
    for fid, s in sel.items():
        if not s:
            continue
        subs = [r["subtotal_pen"] for r in s if r["subtotal_pen"] is not None]
        g = got[fid]
        assert g["order_count"] == sum(r["order_id"] is not None for r in s)
        assert g["total_spend"] == sum(subs, Decimal(0))
        assert g["supplier_count"] == len({r["supplier_name"] for r in s if r["supplier_name"]})
        if subs:
            assert abs(g["avg_order_value"] - float(sum(subs) / len(subs))) < 1e-6
    flags = {(r["filter_id"], r["flag"]): r["flagged"] for r in jobs.flag_kpis(spark, folder).collect()}
    for fid, s in sel.items():
        for f in FLAGS if s else []:
            assert flags[(fid, f)] == sum(bool(r[f]) for r in s)


def test_supplier_ranking_and_concentration(stored):
    spark, folder, rows, filters = stored
    sel = _selected(rows, filters)
    top = defaultdict(list)
    for r in jobs.top_suppliers_by_name(spark, folder).orderBy("filter_id", "rank").collect():
        top[r["filter_id"]].append((r["supplier_name"], r["total_value"]))
    conc = {r["filter_id"]: r for r in jobs.supplier_concentration(spark, folder).collect()}
    for fid, s in sel.items():
        totals = defaultdict(Decimal)
        for r in s:
            if r["supplier_name"] is not None:
                totals[r["supplier_name"]] += r["subtotal_pen"] or Decimal(0)
        ranked = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))
        assert top.get(fid, []) == ranked[:15]
        if not s:
            continue
        t5 = sum((v for _, v in ranked[:5]), Decimal(0))
        rest = sum((v for _, v in ranked[5:]), Decimal(0))
        assert conc[fid]["top5_value"] == t5 and conc[fid]["others_value"] == rest


def test_brand_sku_matrix(stored):
    spark, folder, rows, filters = stored
    sel = _selected(rows, filters)
    got = defaultdict(dict)
    for r in jobs.brand_sku_matrix(spark, folder).collect():
        got[r["filter_id"]][(r["spec_processor_sku"], r["product_brand"])] = r["units"]
    for fid, s in sel.items():
        cells = defaultdict(int)
        for r in s:
            if r["product_brand"] is not None and r["spec_processor_sku"] is not None:
                cells[(r["spec_processor_sku"], r["product_brand"])] += r["delivery_quantity"] or 0
        by_sku, by_brand = defaultdict(int), defaultdict(int)
        for (sku, brand), u in cells.items():
            by_sku[sku] += u
            by_brand[brand] += u
        skus = {k for k, _ in sorted(by_sku.items(), key=lambda kv: (-kv[1], kv[0]))[:10]}
        brands = {k for k, _ in sorted(by_brand.items(), key=lambda kv: (-kv[1], kv[0]))[:10]}
        kept = {k: u for k, u in cells.items() if k[0] in skus and k[1] in brands}
        ks = {k[0] for k in kept}
        kb = {k[1] for k in kept}
        want = {(sku, b): kept.get((sku, b), 0) for sku in ks for b in kb}
        assert got.get(fid, {}) == want
