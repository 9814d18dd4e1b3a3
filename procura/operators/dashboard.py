"""Dashboard views over the stored orders, evaluated for every saved filter at once.

A saved filter pairs five facets with value lists (an empty list selects every
non-NULL value, or every row when the column is NULL throughout the table) and
can hide cancelled and zero-valued orders. Filters are compiled to column
predicates; one scan lists in each stored row the ids of the filters it
passes, and every view expands that list over its own few columns and is then
an ordinary ``groupBy(filter_id, ...)``.

Within a view, rows with a NULL grouping column are dropped, ``order_count``
counts non-NULL ``order_id``, sums ignore NULLs and are 0 when nothing is
summed, means ignore NULLs, and nothing is rounded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procura import config as C
from procura.functions.attributes import tier_rank

# Stored column each saved-filter list applies to.
FACETS: list[tuple[str, str]] = [
    ("order_year", "years"),
    ("order_quarter", "quarters"),
    ("delivery_department", "departments"),
    ("framework_code", "framework_codes"),
    ("product_category", "product_categories"),
]
# Facets offered as selectable values on the dashboard.
DOMAIN_FACETS: list[str] = ["order_year", "delivery_department", "framework_code", "product_category"]
# Stored columns that the views read.
VIEW_COLUMNS: list[str] = [
    "order_id", "order_status", "published_date", "order_ym", "value_tier", "subtotal_pen", "supplier_name", "entity_name",
    "delivery_department", "delivery_quantity", "product_brand", *C.SPEC_COLUMNS, *C.FLAG_COLUMNS,
]


def facet_presence(orders: DataFrame) -> dict[str, bool]:
    """Whether each facet column holds any non-NULL value in the stored table."""
    row = orders.agg(*[F.max(F.col(c).isNotNull()).alias(c) for c, _ in FACETS]).first()
    return {c: bool(row[c]) for c, _ in FACETS}


def filter_predicate(f, present: dict[str, bool]) -> Column:
    """Compile one saved filter (a row of ``saved_filters``) to a column predicate."""
    conds: list[Column] = []
    for col, field in FACETS:
        values = list(f[field] or [])
        if values:
            conds.append(F.coalesce(F.col(col).isin(values), F.lit(False)))
        elif present[col]:
            conds.append(F.col(col).isNotNull())
    if f["exclude_cancelled"]:
        conds.append(~F.col("is_cancelled"))
    if f["exclude_zero"]:
        conds.append(~F.col("flag_zero_value"))
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def _filter_ids(filters: list, predicate) -> Column:
    """Ids of the filters that select a row."""
    tests = [F.when(predicate(f), F.lit(int(f["filter_id"])).cast("bigint")) for f in filters]
    return F.array_compact(F.array(*tests)) if tests else F.array().cast("array<bigint>")


def tag_with_filters(orders: DataFrame, filters: DataFrame) -> DataFrame:
    """The view columns of every stored row that a saved filter selects, with ``filter_ids``, the list of those filters."""
    present = facet_presence(orders)
    ids = _filter_ids(filters.collect(), lambda f: filter_predicate(f, present))
    return orders.select(*VIEW_COLUMNS, ids.alias("filter_ids")).where(F.size("filter_ids") > 0)


def per_filter(tagged: DataFrame) -> DataFrame:
    """A row for each saved filter and row that it selects."""
    return tagged.withColumn("filter_id", F.explode("filter_ids")).drop("filter_ids")


def saved_filter_orders(sel: DataFrame) -> DataFrame:
    return sel.select("filter_id", "order_id")


def _dec(x: Column) -> Column:
    return F.coalesce(F.sum(x), F.lit(0)).cast("decimal(28,2)")


def _mean(x: Column) -> Column:
    """Mean of a decimal column as a double, from an exact decimal quotient."""
    return F.try_divide(F.sum(x).cast("decimal(28,2)"), F.count(x).cast("decimal(12,0)")).cast("double")


def _ranked(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    w = Window.partitionBy("filter_id").orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= k)


def overview_kpis(sel: DataFrame) -> DataFrame:
    return sel.groupBy("filter_id").agg(
        F.count("order_id").alias("order_count"),
        _dec(F.col("subtotal_pen")).alias("total_spend"),
        _mean(F.col("subtotal_pen")).alias("avg_order_value"),
        F.count_distinct("supplier_name").alias("supplier_count"),
    )


def filtered_monthly_spend(sel: DataFrame) -> DataFrame:
    return sel.where(F.col("order_ym").isNotNull()).groupBy("filter_id", F.col("order_ym").alias("month")) \
        .agg(_dec(F.col("subtotal_pen")).alias("total_spend"))


def status_breakdown(sel: DataFrame) -> DataFrame:
    out = sel.where(F.col("order_status").isNotNull()).groupBy("filter_id", F.col("order_status").alias("status")) \
        .agg(F.count(F.lit(1)).alias("order_count"))
    return out.orderBy("filter_id", F.col("order_count").desc(), "status")


def tier_distribution(sel: DataFrame) -> DataFrame:
    out = sel.where(F.col("value_tier").isNotNull()).groupBy("filter_id", F.col("value_tier").alias("tier")) \
        .agg(F.count(F.lit(1)).alias("order_count"))
    return out.withColumn("tier_rank", tier_rank(F.col("tier"))).orderBy("filter_id", "tier_rank")


def supplier_table(sel: DataFrame) -> DataFrame:
    return sel.where(F.col("supplier_name").isNotNull()).groupBy("filter_id", "supplier_name").agg(
        F.count("order_id").alias("order_count"),
        _dec(F.col("subtotal_pen")).alias("total_value"),
        _mean(F.col("subtotal_pen")).alias("avg_value"),
    )


def top_suppliers_by_name(sel: DataFrame, k: int = 15) -> DataFrame:
    out = _ranked(supplier_table(sel), [F.col("total_value").desc(), F.col("supplier_name")], k)
    return out.select("filter_id", "supplier_name", "rank", "order_count", "total_value", "avg_value")


def supplier_concentration(sel: DataFrame, k: int = 5) -> DataFrame:
    """Share of each filter's spend held by its ``k`` largest suppliers (by name)."""
    table = supplier_table(sel)
    top = _ranked(table, [F.col("total_value").desc(), F.col("supplier_name")], k) \
        .groupBy("filter_id").agg(F.sum("total_value").alias("top"))
    total = table.groupBy("filter_id").agg(F.sum("total_value").alias("all"))
    out = total.join(top, "filter_id", "left")
    top5 = F.coalesce(F.col("top"), F.lit(0)).cast("decimal(28,2)")
    rest = (F.col("all") - F.coalesce(F.col("top"), F.lit(0))).cast("decimal(28,2)")
    pct = F.when(F.col("all") != 0, top5.cast("double") * 100.0 / F.col("all").cast("double")).otherwise(0.0)
    return out.select("filter_id", top5.alias("top5_value"), rest.alias("others_value"), pct.alias("top5_pct"))


def buyer_table(sel: DataFrame) -> DataFrame:
    return sel.where(F.col("entity_name").isNotNull()).groupBy("filter_id", "entity_name").agg(
        F.count("order_id").alias("order_count"),
        _dec(F.col("subtotal_pen")).alias("total_spend"),
        _mean(F.col("subtotal_pen")).alias("avg_value"),
        F.count_distinct("supplier_name").alias("n_suppliers"),
    )


def top_buyers_by_name(sel: DataFrame, k: int = 15) -> DataFrame:
    out = _ranked(buyer_table(sel), [F.col("total_spend").desc(), F.col("entity_name")], k)
    return out.select("filter_id", "entity_name", "rank", "order_count", "total_spend", "avg_value", "n_suppliers")


def top_departments(sel: DataFrame, k: int = 10) -> DataFrame:
    out = sel.where(F.col("delivery_department").isNotNull()).groupBy("filter_id", "delivery_department") \
        .agg(_dec(F.col("subtotal_pen")).alias("total_spend"))
    out = _ranked(out, [F.col("total_spend").desc(), F.col("delivery_department")], k)
    return out.select("filter_id", "delivery_department", "rank", "total_spend")


def processor_brand_kpis(sel: DataFrame) -> DataFrame:
    out = sel.where(F.col("spec_processor_brand").isNotNull()) \
        .groupBy("filter_id", F.col("spec_processor_brand").alias("brand")).agg(
            F.count("order_id").alias("order_count"), _dec(F.col("subtotal_pen")).alias("total_spend"))
    whole = F.sum("order_count").over(Window.partitionBy("filter_id"))
    pct = F.when(whole != 0, F.col("order_count") * 100.0 / whole)
    return out.withColumn("pct_of_orders", pct.cast("double"))


def top_processor_skus(sel: DataFrame, k: int = 15) -> DataFrame:
    keys = ["spec_processor_brand", "spec_processor_sku"]
    out = sel.where(F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull()).groupBy("filter_id", *keys).agg(
        F.coalesce(F.sum("delivery_quantity"), F.lit(0)).cast("bigint").alias("unit_count"),
        _dec(F.col("subtotal_pen")).alias("total_spend"),
    )
    out = _ranked(out, [F.col("unit_count").desc(), *[F.col(c) for c in keys]], k)
    return out.select("filter_id", *keys, "rank", "unit_count", "total_spend",
                      F.concat_ws(" ", *keys).alias("label"))


def brand_sku_matrix(sel: DataFrame, k: int = 10) -> DataFrame:
    """Units per (product brand, processor SKU) among each filter's top brands and top SKUs.

    Top SKUs and top brands are chosen independently from the cell sums; the
    surviving cells form a zero-filled matrix over the SKUs and brands that
    keep at least one cell (at most ``k`` by ``k`` per filter).
    """
    cells = sel.where(F.col("product_brand").isNotNull() & F.col("spec_processor_sku").isNotNull()) \
        .groupBy("filter_id", "spec_processor_sku", "product_brand") \
        .agg(F.coalesce(F.sum("delivery_quantity"), F.lit(0)).cast("bigint").alias("units"))

    def top(col: str) -> DataFrame:
        sums = cells.groupBy("filter_id", col).agg(F.sum("units").alias("_u"))
        return _ranked(sums, [F.col("_u").desc(), F.col(col)], k, "_r").select("filter_id", col)

    kept = cells.join(top("spec_processor_sku"), ["filter_id", "spec_processor_sku"], "left_semi") \
        .join(top("product_brand"), ["filter_id", "product_brand"], "left_semi")
    skus = kept.select("filter_id", "spec_processor_sku").distinct()
    brands = kept.select("filter_id", "product_brand").distinct()
    grid = skus.join(brands, "filter_id")
    out = grid.join(kept, ["filter_id", "spec_processor_sku", "product_brand"], "left")
    return out.select("filter_id", "spec_processor_sku", "product_brand",
                      F.coalesce("units", F.lit(0)).cast("bigint").alias("units"))


def top_models(sel: DataFrame, k: int = 15) -> DataFrame:
    keys = ["product_category", "spec_model"]
    out = sel.where(F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull()).groupBy("filter_id", *keys).agg(
        F.count("order_id").alias("order_count"), _dec(F.col("subtotal_pen")).alias("total_spend"))
    out = _ranked(out, [F.col("total_spend").desc(), *[F.col(c) for c in keys]], k)
    return out.select("filter_id", *keys, "rank", "order_count", "total_spend")


def _frequent(sel: DataFrame, col: str, k: int) -> DataFrame:
    out = sel.where(F.col(col).isNotNull()).groupBy("filter_id", col).agg(F.count("order_id").alias("order_count"))
    out = _ranked(out, [F.col("order_count").desc(), F.col(col)], k)
    return out.select("filter_id", col, "rank", "order_count")


def ram_distribution(sel: DataFrame, k: int = 10) -> DataFrame:
    return _frequent(sel, "spec_ram", k)


def storage_distribution(sel: DataFrame, k: int = 10) -> DataFrame:
    return _frequent(sel, "spec_storage", k)


def _unpivot_flags(df: DataFrame, ids: list[str]) -> DataFrame:
    return df.unpivot(ids, C.FLAG_COLUMNS, "flag", "flagged")


def flag_kpis(sel: DataFrame) -> DataFrame:
    counts = sel.groupBy("filter_id").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c)).alias(c) for c in C.FLAG_COLUMNS])
    out = _unpivot_flags(counts, ["filter_id", "_rows"])
    pct = F.when(F.col("_rows") > 0, F.col("flagged") * 100.0 / F.col("_rows")).otherwise(0.0)
    return out.select("filter_id", "flag", F.col("flagged").cast("bigint").alias("flagged"),
                      pct.cast("double").alias("pct_flagged"), (F.col("flagged") > 0).alias("any_flagged"))


def flag_trend(sel: DataFrame) -> DataFrame:
    counts = sel.where(F.col("order_ym").isNotNull()).groupBy("filter_id", F.col("order_ym").alias("month")).agg(
        *[F.count_if(F.col(c)).alias(c) for c in C.FLAG_COLUMNS])
    out = _unpivot_flags(counts, ["filter_id", "month"])
    return out.select("filter_id", "month", "flag", F.col("flagged").cast("bigint").alias("flagged"))


def anomaly_explorer(sel: DataFrame, k: int = 100) -> DataFrame:
    """Per filter and flag, the first ``k`` flagged orders by ``order_id`` (NULL last)."""
    flags = F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in C.FLAG_COLUMNS]))
    rows = sel.select("filter_id", F.explode(flags).alias("flag"), "order_id", "entity_name",
                      "supplier_name", "subtotal_pen", "published_date")
    w = Window.partitionBy("filter_id", "flag").orderBy(F.col("order_id").asc_nulls_last())
    return rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def facet_domains(orders: DataFrame) -> DataFrame:
    """Selectable values of each facet in the unfiltered table, as text."""
    as_text = orders.select(*[F.col(c).cast("string").alias(c) for c in DOMAIN_FACETS])
    long = as_text.unpivot([], DOMAIN_FACETS, "facet", "value")
    return long.where(F.col("value").isNotNull()).distinct()


def quarters_for_years(orders: DataFrame, filters: DataFrame) -> DataFrame:
    """Per saved filter, the quarters present among rows of its chosen years (all years if none)."""
    def years_only(f) -> Column:
        years = list(f["years"] or [])
        return F.coalesce(F.col("order_year").isin(years), F.lit(False)) if years else F.lit(True)

    slim = orders.select("order_year", "order_quarter").where(F.col("order_quarter").isNotNull()).distinct()
    tagged = slim.withColumn("filter_ids", _filter_ids(filters.collect(), years_only))
    return per_filter(tagged).select("filter_id", F.col("order_quarter").alias("quarter")).distinct()
