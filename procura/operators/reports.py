"""The seven named spend reports over the stored order table.

All reports count only active orders (not cancelled, not zero-valued). Sums
are exact decimal sums; means are exact decimal means; both are rounded half
away from zero to 2 places, percentages to 1 place. Top-k reports break ties
on their group columns ascending, NULLs last.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procura.sinks.store import is_active


def active_orders(orders: DataFrame) -> DataFrame:
    """Stored orders every spend report counts; negative and future-dated orders stay."""
    return orders.where(is_active())


def exact_mean(total: Column, count: Column, scale: int = 2) -> Column:
    """``total / count`` as an exact decimal, rounded half away from zero to ``scale``.

    The division keeps 12 decimal places (``decimal(28,2) / decimal(12,0)``), so
    the rounding is exact for any group of fewer than 2e9 rows.
    """
    q = F.try_divide(total.cast("decimal(28,2)"), count.cast("decimal(12,0)"))
    return F.round(q, scale).cast(f"decimal(28,{scale})")


def exact_total(x: Column) -> Column:
    return F.sum(x).cast("decimal(28,2)")


def share_pct(part: Column, whole: Column, scale: int = 1) -> Column:
    """``100 * part / whole`` rounded half away from zero, as a double."""
    q = F.try_divide(part.cast("decimal(20,0)") * F.lit(100), whole.cast("decimal(20,0)"))
    return F.round(q, scale).cast("double")


def _top(df: DataFrame, metric: str, keys: list[str], k: int | None) -> DataFrame:
    ordered = df.orderBy(F.col(metric).desc(), *[F.col(c).asc_nulls_last() for c in keys])
    return ordered.limit(k) if k else ordered


def _grouped_spend(df: DataFrame, keys: list[str], total_name: str, avg_col: str | None, avg_name: str | None):
    aggs = [F.count(F.lit(1)).alias("order_count"), exact_total(F.col("subtotal_pen")).alias(total_name)]
    if avg_col:
        aggs += [F.sum(avg_col).alias("_avg_sum"), F.count(avg_col).alias("_avg_n")]
    out = df.groupBy(*keys).agg(*aggs)
    if avg_col:
        out = out.withColumn(avg_name, exact_mean(F.col("_avg_sum"), F.col("_avg_n"))).drop("_avg_sum", "_avg_n")
    return out


def monthly_spend_trend(orders: DataFrame) -> DataFrame:
    """Per month of active orders: order count, total and mean order value."""
    out = _grouped_spend(active_orders(orders).where(F.col("order_ym").isNotNull()), ["order_ym"],
                         "total_spend_pen", "subtotal_pen", "avg_order_value_pen")
    return out.select(F.col("order_ym").alias("month"), "order_count", "total_spend_pen",
                      "avg_order_value_pen").orderBy("month")


def top_suppliers(orders: DataFrame, k: int = 10) -> DataFrame:
    """Suppliers by (tax id, name) with the largest active spend; one name under two ids is two rows."""
    keys = ["supplier_ruc", "supplier_name"]
    out = _grouped_spend(active_orders(orders).where(F.col("supplier_name").isNotNull()), keys,
                         "total_value_pen", "subtotal_pen", "avg_order_value_pen")
    return _top(out.select(*keys, "order_count", "total_value_pen", "avg_order_value_pen"),
                "total_value_pen", keys, k)


def top_buyers(orders: DataFrame, k: int = 10) -> DataFrame:
    """Buying entities by (tax id, name) with the largest active spend."""
    keys = ["entity_ruc", "entity_name"]
    out = _grouped_spend(active_orders(orders).where(F.col("entity_name").isNotNull()), keys,
                         "total_spend_pen", "subtotal_pen", "avg_order_value_pen")
    return _top(out.select(*keys, "order_count", "total_spend_pen", "avg_order_value_pen"),
                "total_spend_pen", keys, k)


def _with_share(df: DataFrame) -> DataFrame:
    """Add ``pct_of_orders``: each row's share of the order count over all rows."""
    return df.withColumn("pct_of_orders", share_pct(F.col("order_count"), F.sum("order_count").over(Window.partitionBy())))


def spend_by_value_tier(orders: DataFrame) -> DataFrame:
    """Per value tier of active orders: count, spend and share of orders (the window is over tier rows)."""
    out = _grouped_spend(active_orders(orders).where(F.col("value_tier").isNotNull()), ["value_tier"],
                         "total_spend_pen", None, None)
    return _with_share(out).orderBy(F.col("total_spend_pen").desc(), "value_tier")


def spend_by_department(orders: DataFrame, k: int = 15) -> DataFrame:
    """Delivery departments with the largest active spend and their distinct buyers."""
    a = active_orders(orders).where(F.col("delivery_department").isNotNull())
    out = a.groupBy("delivery_department").agg(
        F.count(F.lit(1)).alias("order_count"),
        exact_total(F.col("subtotal_pen")).alias("total_spend_pen"),
        F.count_distinct("entity_name").alias("unique_entities"),
    )
    return _top(out, "total_spend_pen", ["delivery_department"], k)


def top_products(orders: DataFrame, k: int = 10) -> DataFrame:
    """Product models (with category) that drew the largest active spend; mean unit price unweighted."""
    keys = ["product_category", "spec_model"]
    out = _grouped_spend(active_orders(orders).where(F.col("spec_model").isNotNull()), keys,
                         "total_spend_pen", "unit_price_pen", "avg_unit_price_pen")
    return _top(out.select(*keys, "order_count", "total_spend_pen", "avg_unit_price_pen"),
                "total_spend_pen", keys, k)


def processor_brand_share(orders: DataFrame) -> DataFrame:
    """Per processor brand of active orders: count, spend and share of branded orders."""
    a = active_orders(orders).where(F.col("spec_processor_brand").isNotNull())
    out = _grouped_spend(a, ["spec_processor_brand"], "total_spend_pen", None, None)
    out = _with_share(out.withColumnRenamed("spec_processor_brand", "brand"))
    return out.orderBy(F.col("order_count").desc(), "brand")


REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "monthly_spend_trend": monthly_spend_trend,
    "top_suppliers": top_suppliers,
    "top_buyers": top_buyers,
    "spend_by_value_tier": spend_by_value_tier,
    "spend_by_department": spend_by_department,
    "top_products": top_products,
    "processor_brand_share": processor_brand_share,
}
