"""Hand-written cases for each cleaning rule, on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from procura import config as C
from procura.functions import attributes as A
from procura.functions.dates import parse_order_date
from procura.functions.numbers import parse_amount, parse_whole
from procura.functions.specs import spec_columns
from procura.functions.text import normalise_text
from procura.operators import cleaning as K


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_dates_per_value(spark):
    got = _one(spark, ["03/04/2024 10:15:00", "3/4/2024", "31/02/2024", "sin fecha", None, "2024-04-03 10:15:00",
                       "2024-4-3", "00/00/0000", "2023-13-45", " 3/4/2024 9:05 ", "12/12/2204 23:59:59",
                       "3/4/2024 10:15:60"], parse_order_date)
    assert got == [dt.datetime(2024, 4, 3, 10, 15), dt.datetime(2024, 4, 3), None, None, None,
                   dt.datetime(2024, 4, 3, 10, 15), dt.datetime(2024, 4, 3), None, None,
                   dt.datetime(2024, 4, 3, 9, 5), dt.datetime(2204, 12, 12, 23, 59, 59), None]


def test_money_comma_and_dot(spark):
    comma = _one(spark, ["1.234,50", "S/. 1.234,50", "-10,00", "abc", "N/A", "-", "S/.", None, "1,005", "0,004"],
                 lambda c: parse_amount(c, "comma"))
    assert comma == [Decimal("1234.50"), Decimal("1234.50"), Decimal("-10.00"), None, None, None, None, None,
                     Decimal("1.01"), Decimal("0.00")]
    dot = _one(spark, ["1234.5", "1,234.5", "99999999999999999999"], lambda c: parse_amount(c, "dot"))
    assert dot == [Decimal("1234.50"), None, None]


def test_whole_numbers(spark):
    assert _one(spark, ["1.000", "12,00", "2,5", "x", "--", "0,5"], lambda c: parse_whole(c, "comma")) == \
        [1000, 12, None, None, None, None]
    assert _one(spark, ["20123456789.0", "12.0", "007"], lambda c: parse_whole(c, "dot")) == [20123456789, 12, 7]
    assert _one(spark, ["99999999999"], lambda c: parse_whole(c, "dot", "int")) == [None]


def test_text_normalisation(spark):
    # Made-up cells with a tab, a no-break space and placeholders.
    got = _one(spark, ["\tBreña ", "none", "nan", "   ", " straße ", "Lima  Norte", None], normalise_text)
    assert got == ["BREÑA", None, None, None, "STRASSE", "LIMA  NORTE", None]


def test_tiers_and_flags(spark):
    amounts = [None if v is None else Decimal(v) for v in ["0", "9999.99", "10000", "100000", "500000", "1000000", "-5", None]]
    tiers = _one(spark, amounts, A.value_tier, "decimal(18,2)")
    assert tiers == ["micro", "micro", "small", "medium", "large", "mega", "mega", None]
    assert _one(spark, ["ANULADO", "ORDEN ANULADA", "FORMALIZADO", None], A.is_cancelled) == [True, True, False, False]
    subs = [Decimal(0), None, Decimal(-5), Decimal(5)]
    assert _one(spark, subs, A.flag_zero_value, "decimal(18,2)") == [True, True, False, False]
    assert _one(spark, subs, A.flag_negative_value, "decimal(18,2)") == [False, False, True, False]


def test_future_flag_boundary(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 4, 3),), (dt.datetime(2024, 4, 3, 0, 0, 1),), (None,)],
                               "p timestamp_ntz")
    got = [r[0] for r in df.select(A.flag_future_date(F.col("p"), F.lit("2024-04-03").cast("date"))).collect()]
    assert got == [False, True, False]


CASES = [
    ("PROCESADOR: INTEL CORE I5-1335U RAM: 16 GB DDR4 ALMACENAMIENTO: 512 GB SSD UNIDAD OPTICA: NO G. F: 36 MESES "
     "UNIDAD ACME BOOK 14 SIST. MANEJO RAEE: COLECTIVO",
     dict(spec_processor="INTEL CORE I5-1335U", spec_processor_brand="INTEL", spec_processor_sku="CORE I5-1335U",
          spec_ram="16 GB DDR4", spec_storage="512 GB SSD", spec_model="ACME BOOK 14")),
    ("PROCESADOR: 2 X INTEL XEON GOLD 6426Y RAM: 128 GB",
     dict(spec_processor="2 X INTEL XEON GOLD 6426Y", spec_processor_brand="INTEL",
          spec_processor_sku="XEON GOLD 6426Y", spec_ram="128 GB")),
    ("PROCESADOR: OTRO Z3 RAM: 8 GB", dict(spec_processor="OTRO Z3", spec_ram="8 GB")),
    ("ALMACENAMIENTO: 1 TB UNIDAD ACME T1", dict(spec_storage="1 TB")),
    ("VRAM: 8 GB RAM: 32 GB", dict(spec_ram="8 GB")),
    ("RAM: ALMACENAMIENTO: 1 TB", dict(spec_ram="ALMACENAMIENTO: 1 TB", spec_storage="1 TB")),
    ("PROCESADOR: AMD RYZEN 5 GRAFICOS: SI RAM: 8 GB",
     dict(spec_processor="AMD RYZEN 5 GRAFICOS: SI", spec_processor_brand="AMD",
          spec_processor_sku="RYZEN 5 GRAFICOS: SI", spec_ram="8 GB")),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_spec_grammar(spark, text, expected):
    df = spark.createDataFrame([("COMPUTADORA PORTATIL : " + text,)], "d string")
    row = df.select(*[c.alias(n) for n, c in spec_columns(F.col("d")).items()]).first().asDict()
    want = {c: None for c in C.SPEC_COLUMNS} | {"product_category": "COMPUTADORA PORTATIL"} | expected
    assert row == want
    staged = K.add_specs(df.withColumnRenamed("d", "product_description")).first().asDict()
    assert {c: staged[c] for c in C.SPEC_COLUMNS} == want


def test_no_sheet_gives_nulls(spark):
    df = spark.createDataFrame([("SIN FICHA",), (None,)], "product_description string")
    for r in K.add_specs(df).collect():
        assert all(r[c] is None for c in C.SPEC_COLUMNS)


def test_keep_last_per_order_null_keys_collapse(spark):
    rows = [("OC-1", 1, 1, "100"), ("OC-1", 1, 2, "200"), (None, 1, 3, "5"), (None, 2, 1, "6")]
    df = spark.createDataFrame(rows, "order_id string, file_id long, line_no long, v string") \
        .withColumn("_landed_at", F.lit("2024-01-01").cast("timestamp"))
    got = {r["order_id"]: r["v"] for r in K.keep_last(df, ["order_id"]).collect()}
    assert got == {"OC-1": "200", None: "6"}


def test_filters(spark):
    rows = [(Decimal(0), "COMPUTADORA PORTATIL"), (None, "COMPUTADORA PORTATIL"), (Decimal(-1), "COMPUTADORA PORTATIL"),
            (Decimal(5), "COMPUTADORA PORTÁTIL"), (Decimal(5), "IMPRESORA"), (Decimal(5), None)]
    df = spark.createDataFrame(rows, "unit_price_pen decimal(18,2), category string") \
        .withColumns({"_has_unit_price_pen": F.lit(True), "_has_category": F.lit(True)})
    kept = K.keep_priced_computing(df).collect()
    assert [(r[0], r[1]) for r in kept] == [(Decimal("-1.00"), "COMPUTADORA PORTATIL")]
    no_price_col = df.withColumn("_has_unit_price_pen", F.lit(False))
    assert K.keep_priced_computing(no_price_col).count() == 3


def outputs(node, kind):
    """The columns that the nodes of one kind in a physical plan pass on."""
    found = [node.output().mkString(" ")] if kind in node.nodeName() else []
    return found + [o for i in range(node.children().size()) for o in outputs(node.children().apply(i), kind)]


def test_the_last_line_of_an_order_is_found_without_sorting_whole_lines(spark):
    lines = spark.createDataFrame([(0, "a", 1, "x"), (1, "a", 2, "y"), (2, None, 1, "z"), (40_000, None, 3, "w"), (1 << 33, "b", 1, "v")],
                                  "_line_number long, order_id string, line_no long, product_description string")
    last = K.last_lines(lines, ["order_id"], ["line_no"])
    assert sorted(r["product_description"] for r in last.collect()) == ["v", "w", "y"]

    windows = outputs(last._jdf.queryExecution().sparkPlan(), "Window")
    assert windows and not any("product_description" in o for o in windows)


def test_repeated_lines_are_found_without_keeping_whole_lines(spark):
    cells = [("a", "b"), ("a", "b"), ("ab", ""), ("ab", None), ("ab", None), ("", "ab"), ("1:a", None)]
    rows = [(1, i, i, *pair) for i, pair in enumerate(cells)]
    lines = spark.createDataFrame(rows, "file_id long, line_no long, _position long, catalog string, product_description string")
    lines = lines.select("*", *[F.lit(None).cast("string").alias(c) for c in C.RAW_COLUMNS if c not in lines.columns])
    groups = K.distinct_lines(lines)
    assert sorted((r["line_no"], r["copies"]) for r in groups.collect()) == [(1, 2), (2, 1), (4, 2), (5, 1), (6, 1)]
    held = outputs(groups._jdf.queryExecution().sparkPlan(), "Aggregate")
    assert held and not any("product_description" in o for o in held)
