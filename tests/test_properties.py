"""Properties: parsing inverts formatting, and results do not depend on partitioning."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from folders import data_dir
from procura import config as C
from procura.functions.numbers import parse_amount, parse_whole
from procura.operators import cleaning as K
from procura.sources import tables

amounts = st.decimals(min_value=Decimal("-9999999999999.99"), max_value=Decimal("9999999999999.99"),
                      places=2, allow_nan=False, allow_infinity=False)


def comma_text(v: Decimal) -> str:
    sign = "-" if v < 0 else ""
    whole, frac = f"{abs(v):.2f}".split(".")
    groups = []
    while whole:
        groups.insert(0, whole[-3:])
        whole = whole[:-3]
    return f"{sign}{'.'.join(groups)},{frac}"


@settings(max_examples=1, deadline=None)
@given(st.lists(amounts, min_size=50, max_size=50))
def test_formatting_then_parsing_returns_the_amount(spark, values):
    texts = [(comma_text(v), f"S/. {comma_text(v)}", f"{v:.2f}") for v in values]
    df = spark.createDataFrame(texts, "comma string, symbol string, dot string")
    got = df.select(parse_amount(F.col("comma"), "comma"), parse_amount(F.col("symbol"), "comma"),
                    parse_amount(F.col("dot"), "dot")).collect()
    for v, row in zip(values, got):
        assert row[0] == row[1] == row[2] == v


@settings(max_examples=1, deadline=None)
@given(st.lists(st.integers(min_value=-(2 ** 62), max_value=2 ** 62), min_size=50, max_size=50))
def test_whole_numbers_round_trip(spark, values):
    df = spark.createDataFrame([(str(v), f"{v}.0", f"{v},00") for v in values], "a string, b string, c string")
    got = df.select(parse_whole(F.col("a"), "dot"), parse_whole(F.col("b"), "dot"),
                    parse_whole(F.col("c"), "comma")).collect()
    for v, row in zip(values, got):
        assert row[0] == row[1] == row[2] == v


def test_transform_does_not_depend_on_partitioning(spark):
    folder = data_dir("odd")
    rows = tables.export_rows(spark, folder)
    files = tables.export_files(spark, folder)
    cols = [c for c in C.ORDER_COLUMNS if c != "_extracted_at"]
    a = K.transform_orders(K.export_lines(rows, files)).select(*cols)
    shuffled = rows.repartition(13, F.rand(7)).sortWithinPartitions(F.rand(3))
    b = K.transform_orders(K.export_lines(shuffled, files)).select(*cols)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
