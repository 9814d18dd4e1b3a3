"""A transform run: the order table and what a run reports about it, stored side by side."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession

from procura import config as C
from procura.operators import cleaning as K
from procura.operators import profiling as P

log = logging.getLogger(__name__)


def run_transform(lines: DataFrame, root: str, as_of=C.DEFAULT_AS_OF, run_time=None) -> str:
    """Transform cleaned lines and store the result under ``root``, which must be new.

    Writes ``orders`` (with each row's place in the exports), ``column_profile``,
    ``step_metrics`` and ``summary``, and logs the summary. ``lines`` come from
    ``clean_lines(..., keep_raw_dates=True)``.
    """
    spark = lines.sparkSession
    K.transform_orders(lines, as_of, run_time, extra=list(K.FILE_ORDER), cleaned=True).write.parquet(os.path.join(root, "orders"))
    orders = read_output(spark, root, "orders")
    reports = {
        "column_profile": P.column_profile(orders, list(K.FILE_ORDER)),
        "step_metrics": P.step_metrics(lines, cleaned=True),
        "summary": P.transform_summary(orders.select(*C.ORDER_COLUMNS)),
    }
    for name, report in reports.items():
        report.coalesce(1).write.parquet(os.path.join(root, name))  # a row for each column or metric
    log.info("transformed: %s", read_output(spark, root, "summary").first())
    return root


def read_output(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the tables that :func:`run_transform` stored under ``root``."""
    return spark.read.parquet(os.path.join(root, name))
