"""Market and data-quality analytics over the stored orders and the export lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura import config as C
from procura.functions.dates import utc_wall_time
from procura.operators import cleaning as K
from procura.operators.quantiles import medians
from procura.operators.reports import active_orders

_MICROS_PER_DAY = 86_400_000_000


def supplier_buyer_spend(orders: DataFrame) -> DataFrame:
    """Spend and orders of every (buyer, supplier) pair among active orders."""
    a = active_orders(orders).where(F.col("entity_name").isNotNull() & F.col("supplier_name").isNotNull())
    return a.groupBy("entity_name", "supplier_name").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("subtotal_pen"), F.lit(0)).cast("decimal(28,2)").alias("total_spend"),
        F.min("published_date").alias("first_published"),
        F.max("published_date").alias("last_published"),
    )


def supplier_concentration_by_department_year(orders: DataFrame) -> DataFrame:
    """Per (department, year): supplier count, leader and its share, and the Herfindahl index."""
    keys = ["delivery_department", "order_year"]
    a = active_orders(orders).where(
        F.col("delivery_department").isNotNull() & F.col("order_year").isNotNull()
        & F.col("supplier_name").isNotNull() & (F.col("subtotal_pen") > 0))
    per_supplier = a.groupBy(*keys, "supplier_name").agg(F.sum("subtotal_pen").alias("_s"))
    totals = per_supplier.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("suppliers"),
        F.sum("_s").alias("_total"),
        F.min_by(F.struct("supplier_name", "_s"), F.struct(-F.col("_s"), F.col("supplier_name"))).alias("_top"),
    )
    shares = per_supplier.join(totals.select(*keys, "_total"), keys) \
        .withColumn("_share", F.col("_s").cast("double") * 100.0 / F.col("_total").cast("double"))
    hhi = shares.groupBy(*keys).agg(F.sum(F.col("_share") * F.col("_share")).alias("hhi"))
    out = totals.join(hhi, keys)
    return out.select(
        *keys, F.col("suppliers").cast("bigint"),
        F.col("_total").cast("decimal(28,2)").alias("total_spend"),
        F.col("_top.supplier_name").alias("top_supplier"),
        (F.col("_top._s").cast("double") * 100.0 / F.col("_total").cast("double")).alias("top_share"),
        F.col("hhi").cast("double"),
    )


def department_spend_growth(orders: DataFrame) -> DataFrame:
    """Year-over-year change of active spend per delivery department."""
    keys = ["delivery_department", "order_year"]
    a = active_orders(orders).where(F.col("delivery_department").isNotNull() & F.col("order_year").isNotNull())
    totals = a.groupBy(*keys).agg(F.coalesce(F.sum("subtotal_pen"), F.lit(0)).cast("decimal(28,2)").alias("total_spend"))
    prev = totals.select("delivery_department", (F.col("order_year") + 1).alias("order_year"),
                         F.col("total_spend").alias("prev_total_spend"))
    out = totals.join(prev, keys, "left")
    growth = F.when(F.col("prev_total_spend") != 0,
                    (F.col("total_spend") - F.col("prev_total_spend")).cast("double") * 100.0
                    / F.col("prev_total_spend").cast("double"))
    return out.select(*keys, "total_spend", "prev_total_spend", growth.alias("growth_pct"))


def processor_price_trend(orders: DataFrame) -> DataFrame:
    """Quarterly unit price range and exact median per processor brand and SKU."""
    keys = ["spec_processor_brand", "spec_processor_sku", "order_year", "order_quarter"]
    a = active_orders(orders)
    for c in [*keys, "unit_price_pen"]:
        a = a.where(F.col(c).isNotNull())
    ranges = a.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.min("unit_price_pen").alias("min_unit_price"),
        F.max("unit_price_pen").alias("max_unit_price"),
    )
    middle = medians(a, keys, "unit_price_pen", "_median").drop("_rows")
    return ranges.join(middle, keys).withColumn("median_unit_price", F.col("_median").cast("double")).drop("_median")


def unit_price_outliers(orders: DataFrame, min_rows: int = 5, threshold: float = 5.0) -> DataFrame:
    """Orders whose unit price is far from the median of the same model (robust z-score on the MAD)."""
    a = active_orders(orders).where(F.col("spec_model").isNotNull() & F.col("unit_price_pen").isNotNull()) \
        .select("order_id", "product_category", "spec_model", "unit_price_pen")
    keys = ["product_category", "spec_model"]
    med = medians(a, keys, "unit_price_pen", "_m").where(F.col("_rows") >= min_rows).drop("_rows")

    m = med.withColumnsRenamed({"product_category": "_c", "spec_model": "_sm"})
    with_m = a.join(m, a["product_category"].eqNullSafe(m["_c"]) & (a["spec_model"] == m["_sm"])).drop("_c", "_sm")
    dev = with_m.withColumn("_dev", F.abs(F.col("unit_price_pen") - F.col("_m")))
    mad = medians(dev, keys, "_dev", "_mad").drop("_rows") \
        .withColumnsRenamed({"product_category": "_c", "spec_model": "_sm"})
    scored = dev.join(mad, dev["product_category"].eqNullSafe(mad["_c"]) & (dev["spec_model"] == mad["_sm"]))
    z = (F.col("unit_price_pen") - F.col("_m")).cast("double") / (F.lit(1.4826) * F.col("_mad").cast("double"))
    out = scored.withColumn("robust_z", z).where((F.col("_mad") > 0) & (F.abs(F.col("robust_z")) > threshold))
    return out.select("order_id", "product_category", "spec_model", "unit_price_pen",
                      F.col("_m").cast("double").alias("median_price"), "robust_z")


def cancellation_rate_by_supplier(latest: DataFrame) -> DataFrame:
    """Share of each supplier tax id's orders that are cancelled, on the latest state of every order."""
    a = latest.where(F.col("supplier_ruc").isNotNull())
    out = a.groupBy("supplier_ruc").agg(F.count(F.lit(1)).alias("orders"), F.count_if("is_cancelled").alias("cancelled"))
    return out.withColumn("cancel_rate", F.col("cancelled") / F.col("orders"))


def approx_distinct_suppliers_by_department(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per department: exact rows and a HyperLogLog++ estimate of distinct supplier names."""
    a = active_orders(orders).where(F.col("delivery_department").isNotNull())
    return a.groupBy("delivery_department").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("supplier_name", rsd).cast("double").alias("approx_suppliers"),
    )


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Per department: exact rows and approximate 50th, 90th and 99th percentile order values."""
    a = active_orders(orders).where(F.col("delivery_department").isNotNull())
    q = F.percentile_approx(F.col("subtotal_pen").cast("double"), [0.5, 0.9, 0.99], accuracy)
    out = a.groupBy("delivery_department").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return out.select("delivery_department", "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def product_spec_catalog(orders_with_order: DataFrame) -> DataFrame:
    """One row per (brand, part number): orders, publication span and the latest parsed specs.

    Input rows carry their source line's file order (``_landed_at``, ``file_id``, ``line_no``).
    """
    keys = ["product_brand", "part_number"]
    specs = ["product_category", *[c for c in C.SPEC_COLUMNS if c != "product_category"]]
    a = orders_with_order.where(F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull())
    out = a.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("published_date").alias("first_published"),
        F.max("published_date").alias("last_published"),
        F.max_by(F.struct(*specs), F.struct(*K.FILE_ORDER)).alias("_s"),
    )
    return out.select(*keys, "orders", "first_published", "last_published", *[F.col(f"_s.{c}").alias(c) for c in specs])


def order_delivery_totals(lines: DataFrame) -> DataFrame:
    """Sum the delivery lines of each order within the last file that holds any of its kept lines.

    Exactly repeated kept lines count once. Lines are first combined per
    (order, file), so a very large order is reduced before the shuffle.
    """
    kept = K.keep_priced_computing(K.parse_values(lines.select("*", K.cells_digest(C.RAW_COLUMNS).alias("_cells"))))
    last = [F.max_by(c, "_position").alias(c) for c in ("file_id", "_landed_at", "delivery_quantity", "subtotal_pen")]
    distinct = kept.groupBy("_cells", C.ORDER_KEY).agg(*last)
    per_file = distinct.where(F.col(C.ORDER_KEY).isNotNull()).groupBy(C.ORDER_KEY, "file_id").agg(
        F.max("_landed_at").alias("_landed_at"),
        F.count(F.lit(1)).alias("delivery_lines"),
        F.coalesce(F.sum("delivery_quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
        F.coalesce(F.sum("subtotal_pen"), F.lit(0)).cast("decimal(28,2)").alias("total_subtotal"),
    )
    last = per_file.groupBy(C.ORDER_KEY).agg(F.max_by(
        F.struct("file_id", "delivery_lines", "total_quantity", "total_subtotal"),
        F.struct("_landed_at", "file_id")).alias("_f"))
    return last.select(C.ORDER_KEY, "_f.*")


def missed_cancellations(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Stored orders shown as not cancelled although some export line cancels them."""
    status = K.parse_values(lines).where(F.col(C.ORDER_KEY).isNotNull() & F.col("order_status").contains(C.CANCELLED_MARKER))
    cancels = status.groupBy(C.ORDER_KEY).agg(
        F.min(F.struct(*K.FILE_ORDER)).alias("_first"), F.count(F.lit(1)).alias("cancel_lines"))
    stored = orders.where(F.col(C.ORDER_KEY).isNotNull() & ~F.col("is_cancelled")) \
        .select(C.ORDER_KEY, F.col("order_status").alias("stored_status"))
    out = stored.join(cancels, C.ORDER_KEY)
    return out.select(C.ORDER_KEY, "stored_status", F.col("_first.file_id").alias("first_cancel_file_id"),
                      F.col("_first._landed_at").alias("first_cancel_landed_at"), F.col("cancel_lines").cast("bigint"))


def _floor_div(a: Column, b: int) -> Column:
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("bigint")


def ingest_lag_by_month(lines: DataFrame, late_days: int = 90) -> DataFrame:
    """Per landing month (UTC): lines, dated lines, late and future lines, largest lag and late share."""
    parsed = K.parse_values(lines)
    micros = F.timestamp_diff("MICROSECOND", F.col("published_date"), utc_wall_time(F.col("_landed_at")))
    lag = _floor_div(micros, _MICROS_PER_DAY)
    x = parsed.select(F.date_format(utc_wall_time(F.col("_landed_at")), "yyyy-MM").alias("landing_month"),
                      lag.alias("lag"))
    out = x.groupBy("landing_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("lag").alias("dated_lines"),
        F.count_if(F.col("lag") > late_days).alias("late_lines"),
        F.count_if(F.col("lag") < 0).alias("future_lines"),
        F.max("lag").alias("max_lag_days"),
    )
    share = F.when(F.col("dated_lines") > 0, F.col("late_lines") / F.col("dated_lines"))
    return out.withColumn("late_share", share.cast("double"))


def file_reconciliation(lines: DataFrame, catalog: DataFrame, run_log: DataFrame, requests: DataFrame) -> DataFrame:
    """Per readable file: lines read, dropped by each filter, batch rows, loaded and skipped.

    Runs belong to the file of the request that they are named after, so files
    of the same name are told apart.
    """
    parsed = K.parse_values(lines)
    price_ok = K.price_test(parsed)
    cat_ok = K.category_test(parsed)
    per_file = parsed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(~price_ok).alias("dropped_by_price"),
        F.count_if(price_ok & ~cat_ok).alias("dropped_by_category"),
    )
    kept = parsed.where(price_ok & cat_ok)
    batch = kept.groupBy("file_id").agg(
        (F.count_distinct(C.ORDER_KEY) + F.max(F.col(C.ORDER_KEY).isNull().cast("int"))).alias("batch_rows"))
    named = requests.select("file_id", F.concat(F.lit("run_"), F.col("request_id").cast("string")).alias("run_id"))
    loaded = run_log.join(named, "run_id").groupBy("file_id").agg(F.sum("records_loaded").alias("loaded"))
    files = catalog.where(F.col("reader").isNotNull()).select("file_id")
    out = files.join(per_file, "file_id", "left").fillna(0, ["rows_read", "dropped_by_price", "dropped_by_category"]).join(batch, "file_id", "left").join(loaded, "file_id", "left")
    b = F.coalesce("batch_rows", F.lit(0)).cast("bigint")
    ld = F.coalesce("loaded", F.lit(0)).cast("bigint")
    return out.select("file_id", "rows_read", "dropped_by_price", "dropped_by_category",
                      b.alias("batch_rows"), ld.alias("loaded"), (b - ld).alias("skipped"))
