"""Questions an auditor asks of the stored orders: over-pricing, loyalty, split purchases, slow deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procura.functions.dates import utc_wall_time
from procura.operators.quantiles import medians, quantile, value_ranks
from procura.operators.reports import active_orders

CUBE_FACETS = ["order_year", "order_quarter", "delivery_department", "framework_code", "product_category"]


def _present(df: DataFrame, *columns: str) -> DataFrame:
    return df.dropna(subset=list(columns))


def supplier_price_index(orders: DataFrame) -> DataFrame:
    """Per supplier tax id and quarter: how its unit prices compare with the median price of the same models.

    ``price_index`` is the mean ratio of price to median (1 is typical) and
    ``above_share`` the share of orders priced above the median. Equal prices
    are counted first, so the join with the medians sees few rows.
    """
    quarter = ["supplier_ruc", "order_year", "order_quarter"]
    model = ["product_category", "spec_model"]
    a = _present(active_orders(orders), *quarter, "spec_model").where("unit_price_pen > 0")
    prices = a.groupBy(*quarter, *model, "unit_price_pen").agg(F.count(F.lit(1)).alias("_orders"))
    typical = medians(a, model, "unit_price_pen", "_median").withColumnsRenamed({c: f"_{c}" for c in model})
    same_model = prices["product_category"].eqNullSafe(typical["_product_category"]) & (prices["spec_model"] == typical["_spec_model"])
    ratio = F.col("unit_price_pen").cast("double") / F.col("_median").cast("double")
    per_model = prices.join(typical, same_model).groupBy(*quarter, *model).agg(
        F.sum("_orders").alias("_orders"),
        F.sum(ratio * F.col("_orders")).alias("_ratios"),
        F.sum(F.when(F.col("unit_price_pen") > F.col("_median"), F.col("_orders")).otherwise(0)).alias("_above"))
    return per_model.groupBy(*quarter).agg(
        F.sum("_orders").alias("orders"),
        F.count(F.lit(1)).alias("models"),
        (F.sum("_ratios") / F.sum("_orders")).alias("price_index"),
        (F.sum("_above") / F.sum("_orders")).alias("above_share"))


def entity_supplier_loyalty(orders: DataFrame) -> DataFrame:
    """Per buyer tax id and year: spend, suppliers, and the share of the largest supplier (ties: the smaller tax id)."""
    buyer = ["entity_ruc", "order_year"]
    a = _present(active_orders(orders), *buyer, "supplier_ruc").where("subtotal_pen > 0")
    pairs = a.groupBy(*buyer, "supplier_ruc").agg(F.sum("subtotal_pen").cast("decimal(28,2)").alias("top_spend"))
    every = Window.partitionBy(*buyer)
    ranked = pairs.withColumns({
        "total_spend": F.sum("top_spend").over(every).cast("decimal(28,2)"),
        "suppliers": F.count(F.lit(1)).over(every),
        "_rank": F.row_number().over(every.orderBy(F.col("top_spend").desc(), "supplier_ruc")),
    }).where("_rank = 1")
    share = F.when(F.col("suppliers") == 1, 100.0).otherwise(
        F.col("top_spend").cast("double") * 100 / F.col("total_spend").cast("double"))
    return ranked.select(*buyer, "total_spend", "suppliers", F.col("supplier_ruc").alias("top_supplier_ruc"),
                         "top_spend", share.alias("top_share"))


def split_purchases(orders: DataFrame, limit: int = 100_000, gap_hours: int = 168) -> DataFrame:
    """Runs of orders below ``limit`` that together reach it: one buyer, one supplier, no gap over ``gap_hours``.

    Orders of one day always belong together, so they are summed before the
    shuffle and the window walks days, not orders, even for the busiest pair.
    ``gap_hours`` must therefore be 24 or more.
    """
    pair = ["entity_ruc", "supplier_ruc"]
    a = _present(active_orders(orders), *pair, "published_date").where((F.col("subtotal_pen") > 0) & (F.col("subtotal_pen") < limit))

    def combined(df: DataFrame, key: str, first: str, last: str, count: Column, spend: str) -> DataFrame:
        return df.groupBy(*pair, key).agg(F.min(first).alias("first_published"), F.max(last).alias("last_published"),
                                          count.alias("orders"), F.sum(spend).cast("decimal(28,2)").alias("total_spend"))

    days = combined(a.withColumn("_day", F.to_date("published_date")), "_day", "published_date", "published_date",
                    F.count(F.lit(1)), "subtotal_pen")
    by_time = Window.partitionBy(*pair).orderBy("_day")
    gap = F.timestamp_diff("MICROSECOND", F.lag("last_published").over(by_time), F.col("first_published"))
    runs = days.withColumn("_starts", (gap > gap_hours * 3_600_000_000).cast("int")) \
        .withColumn("_run", F.coalesce(F.sum("_starts").over(by_time), F.lit(0)))
    out = combined(runs, "_run", "first_published", "last_published", F.sum("orders"), "total_spend")
    return out.where((F.col("orders") >= 2) & (F.col("total_spend") >= limit)).drop("_run")


def spend_cube(orders: DataFrame, facets: list[str] = CUBE_FACETS) -> DataFrame:
    """Orders, spend, suppliers and buyers for every combination of the facets, subtotals included.

    ``level`` names the facets a row is broken down by, so a NULL facet named
    there is a missing value and any other NULL stands for all values. Orders
    of the same facets and parties are combined before the cube multiplies them.
    """
    base = active_orders(orders).groupBy(*facets, "supplier_name", "entity_name").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("subtotal_pen").alias("_spend"))
    level = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in facets])
    return base.cube(*facets).agg(
        level.alias("level"),
        F.sum("_orders").alias("order_count"),
        F.coalesce(F.sum("_spend"), F.lit(0)).cast("decimal(28,2)").alias("total_spend"),
        F.count_distinct("supplier_name").alias("suppliers"),
        F.count_distinct("entity_name").alias("buyers"),
    ).select("level", *facets, "order_count", "total_spend", "suppliers", "buyers")


def _whole_days(start: Column, end: Column) -> Column:
    return F.floor(F.timestamp_diff("MICROSECOND", start, end) / F.lit(86_400_000_000)).cast("bigint")


def delivery_lead_time(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Days from publication to acceptance and on to the last delivery, per department and supplier, as quantiles.

    Returned goods are no delivery. A missing date leaves a duration out; negative ones stay.
    """
    group = ["delivery_department", "supplier_ruc"]
    a = _present(active_orders(orders), *group).select("order_id", *group, "published_date", "accepted_date")
    delivered = receipts.where(F.coalesce("received_quantity", F.lit(0)) >= 0).groupBy("order_id") \
        .agg(F.max("received_at").alias("_delivered"))
    days = a.join(delivered, "order_id", "left").select(
        *group, _whole_days(F.col("published_date"), F.col("accepted_date")).alias("acceptance"),
        _whole_days(F.col("accepted_date"), utc_wall_time(F.col("_delivered"))).alias("delivery"))
    ranks = value_ranks(days.unpivot(group, ["acceptance", "delivery"], "_step", "_days"), [*group, "_step"], "_days")

    def step(name: str, value: Column) -> Column:
        return F.when(F.col("_step") == name, value)

    def columns(name: str, count: str) -> list[Column]:
        return [F.max(step(name, F.col("_all"))).alias(count),
                *[quantile(step(name, F.col("_days")), p).alias(f"{name}_days_p{p}") for p in (50, 90)]]

    return ranks.groupBy(*group).agg(F.sum(step("acceptance", F.col("_n"))).alias("orders"),
                                     *columns("acceptance", "accepted_orders"), *columns("delivery", "delivered_orders"))
