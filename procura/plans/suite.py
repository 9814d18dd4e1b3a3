"""Running the named reports and summarising load runs."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.operators.reports import REPORTS
from procura.operators.running import running_sum
from procura.sinks.store import OrderStore

SUITE_SCHEMA = "report string, status string, error string, row_json string"


def run_report_suite(orders: DataFrame, out_dir: str, reports=REPORTS) -> DataFrame:
    """Run every named report on ``orders``, writing each result to ``out_dir/<name>``.

    A failing report does not stop the others: its row carries status ``error``
    and the message. Returns one row per result row (``row_json``), or one
    error row per failed report.
    """
    spark = orders.sparkSession
    parts, errors = [], []
    for name, report in reports.items():
        path = os.path.join(out_dir, name)
        try:
            result = report(orders)
            result.select(F.to_json(F.struct(*result.columns)).alias("row_json")).write.mode("errorifexists").parquet(path)
            parts.append(spark.read.parquet(path).select(
                F.lit(name).alias("report"), F.lit("ok").alias("status"),
                F.lit(None).cast("string").alias("error"), "row_json"))
        except Exception as exc:
            errors.append((name, "error", str(exc), None))
    if errors:
        parts.append(spark.createDataFrame(errors, SUITE_SCHEMA))
    if not parts:
        return spark.createDataFrame([], SUITE_SCHEMA)
    return reduce(DataFrame.unionByName, parts)


def load_summary(store: OrderStore) -> DataFrame:
    """After each load run, in run order: rows loaded and skipped, table size and active spend so far."""
    effects = store.load_effects().withColumn("_spend", F.coalesce("active_spend_added", F.lit(0)))
    out = running_sum(effects, ["loaded_at", "run_order"], {"table_rows": "records_loaded", "active_spend_pen": "_spend"})
    return out.orderBy("loaded_at", "run_order").select(
        "run_id", "records_loaded", "records_skipped", F.col("table_rows").cast("bigint"),
        F.col("active_spend_pen").cast("decimal(28,2)"))


def recent_runs(run_log: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` latest load runs (ties by run id, descending)."""
    return run_log.orderBy(F.col("loaded_at").desc(), F.col("run_id").desc()).limit(k)
