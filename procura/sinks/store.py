"""The stored order table and its audit tables, kept as Parquet under one root.

Layout of a set of tables (see :mod:`procura.sinks.table_sets`) under ``root``:

* ``orders/``   one row per stored ``order_id`` (48 columns), partitioned by ``order_year``, each file sorted by id;
* ``run_log/``  one row per load attempt (status, rows loaded and skipped);
* ``quality_flags/`` flag totals of each successful load's incoming batch;
* ``load_effects/``  per load: rows added and active spend added, for running summaries.

Orders are only ever appended: a batch row whose ``order_id`` (NULL-safe) is
already stored is skipped, so the first stored row of an order never changes.
The store assumes a single writer. A rebuild or merge fills a new set of tables
and then makes it current in one step, so whoever opens the store finds either
the old tables or the new ones, whole. Readers of the old ones aren't disturbed;
``remove_replaced`` deletes them.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procura import config as C
from procura.session import path_exists
from procura.sinks.table_sets import TableSets

LOAD_EFFECTS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("run_order", T.LongType()),
    T.StructField("records_loaded", T.LongType()),
    T.StructField("records_skipped", T.LongType()),
    T.StructField("active_spend_added", T.DecimalType(28, 2)),
])

ORDERS_PARTITION = "order_year"
# Hidden column of the order files naming the run that stored each row; reads of the table ignore it.
RUN_COLUMN = "_run_id"
# An id's first two parts (scheme and year, as in OCAM-2019-4313-2) start a range of ids. A batch with more starts is looked up as one range.
MAX_KEY_RANGES = 64


def is_active() -> Column:
    """Orders every spend report counts: not cancelled and not zero-valued."""
    return ~F.col("is_cancelled") & ~F.col("flag_zero_value")


class OrderStore:
    """Stored orders plus audit tables under a root folder (local path or URI)."""

    def __init__(self, spark: SparkSession, root: str, tables: str | None = None):
        self.spark = spark
        self.root = root
        self.sets = TableSets(spark, root)
        self.tables = tables or self.sets.current()

    # -- layout -----------------------------------------------------------------
    def path(self, table: str) -> str:
        if self.tables is None:
            raise FileNotFoundError(f"no order tables in {self.root}; create them first")
        return os.path.join(self.tables, table)

    def successor(self) -> "OrderStore":
        """A store with empty tables that takes this one's place when given to ``replace_by``."""
        new = OrderStore(self.spark, self.root, self.sets.begin())
        return new._add_missing()

    def replace_by(self, successor: "OrderStore") -> "OrderStore":
        """Make the successor's tables those of the store, for everyone who opens it from now on."""
        self.sets.publish(successor.tables)
        self.tables = successor.tables
        return self

    def remove_replaced(self) -> list[str]:
        """Delete the tables that this object made and has replaced since, or never finished."""
        return self.sets.remove_replaced()

    def _exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def create(self) -> "OrderStore":
        """Create the order, run-log, flag-total and effect tables if there are none."""
        return self.replace_by(self.successor()) if self.tables is None else self

    def _add_missing(self) -> "OrderStore":
        for table, schema, parts in [
            ("orders", C.ORDER_SCHEMA, [ORDERS_PARTITION]),
            ("run_log", C.RUN_LOG_SCHEMA, []),
            ("quality_flags", C.QUALITY_SCHEMA, []),
            ("load_effects", LOAD_EFFECTS_SCHEMA, []),
        ]:
            if not self._exists(table):
                w = self._one_row(schema, (None,) * len(schema)).limit(0).write.mode("errorifexists")
                (w.partitionBy(*parts) if parts else w).parquet(self.path(table))
        return self

    # -- reads ------------------------------------------------------------------
    def orders(self) -> DataFrame:
        df = self.spark.read.schema(C.ORDER_SCHEMA).parquet(self.path("orders"))
        return df.select(*C.ORDER_COLUMNS)

    def run_log(self) -> DataFrame:
        return self.spark.read.schema(C.RUN_LOG_SCHEMA).parquet(self.path("run_log"))

    def quality_flags(self) -> DataFrame:
        """Flag totals, one row per run: a run repeated after a stop writes the same row again."""
        return self.spark.read.schema(C.QUALITY_SCHEMA).parquet(self.path("quality_flags")).dropDuplicates(["run_id"])

    def load_effects(self) -> DataFrame:
        """Rows and spend each run added; a failed or stopped attempt gives way to the one that succeeded."""
        written = self.spark.read.schema(LOAD_EFFECTS_SCHEMA).parquet(self.path("load_effects"))
        figures = ["records_loaded", "records_skipped", "active_spend_added"]
        return written.groupBy("run_id", "loaded_at", "run_order").agg(*[F.max(c).alias(c) for c in figures])

    # -- writes -----------------------------------------------------------------
    def orders_with_run(self) -> DataFrame:
        """Stored orders with the run that stored each one (``_run_id``)."""
        schema = T.StructType([*C.ORDER_SCHEMA.fields, T.StructField(RUN_COLUMN, T.StringType())])
        return self.spark.read.schema(schema).parquet(self.path("orders"))

    def orders_near(self, batch: DataFrame) -> DataFrame:
        """The part of ``orders_with_run`` that can hold an order of ``batch``.

        The ranges that the batch's ids lie in are pushed to the scan. As the files
        are sorted by id, it skips all row groups and pages outside them, so
        the cost follows the batch and not the table. ``batch`` is read for this,
        so it should be a written table.
        """
        key = F.col(C.ORDER_KEY)

        def ranges(start: Column) -> list:
            return batch.groupBy(start).agg(F.min(key).alias("low"), F.max(key).alias("high")).limit(MAX_KEY_RANGES + 1).collect()

        found = ranges(F.substring_index(key, "-", 2))
        if len(found) > MAX_KEY_RANGES:
            found = ranges(key.isNull())
        within = [key.isNull() if r["low"] is None else key.between(r["low"], r["high"]) for r in found]
        return self.orders_with_run().where(reduce(lambda a, b: a | b, within, F.lit(False)))

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a work table under the store and read it back, cutting its lineage."""
        path = self.path(f"_work/{name}-{uuid.uuid4().hex[:12]}")
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def append_orders(self, df: DataFrame, run_id: Column | None = None) -> None:
        run = run_id if run_id is not None else F.col(RUN_COLUMN) if RUN_COLUMN in df.columns else F.lit(None)
        conformed = df.select(*[F.col(c).cast(C.ORDER_TYPES[c]).alias(c) for c in C.ORDER_COLUMNS],
                              run.cast("string").alias(RUN_COLUMN))
        conformed.sortWithinPartitions(ORDERS_PARTITION, C.ORDER_KEY).write.mode("append").partitionBy(ORDERS_PARTITION).parquet(self.path("orders"))

    def append(self, table: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(table))

    def _one_row(self, schema: T.StructType, row: tuple) -> DataFrame:
        """A row made of literals, which one task writes without a Python worker."""
        return self.spark.range(0, 1, 1, 1).select(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)])

    def log_effects(self, run_id, loaded_at, loaded, skipped, run_order=0, spend=None):
        """Write what a run added to the table, for running summaries."""
        self.append("load_effects", self._one_row(LOAD_EFFECTS_SCHEMA, (run_id, loaded_at, run_order, loaded, skipped, spend)))

    def log_run(self, run_id, loaded_at, source_file, loaded, skipped, status, run_order=0, spend=None):
        """Write the run's audit rows, the run log last: a run that is in it is complete."""
        self.log_effects(run_id, loaded_at, loaded, skipped, run_order, spend)
        self.append("run_log", self._one_row(
            C.RUN_LOG_SCHEMA, (run_id, loaded_at, source_file, loaded, skipped, C.PIPELINE_VERSION, status)))

    def load_batch(self, batch: DataFrame, run_id: str, loaded_at, source_file: str | None,
                   run_order: int = 0) -> dict:
        """Append the batch rows whose ``order_id`` is not yet stored, then audit the run.

        The batch is written as a work table, and so are those of its orders that
        are stored, with the run that stored each. A run repeated after a stop thus counts what
        its first attempt stored. On a write failure an ``error`` run row is
        logged and the exception re-raised.
        """
        self.create()
        try:
            batch = self.materialize(batch, "batch")
            known = self.orders_near(batch).select(F.col(C.ORDER_KEY).alias("_stored_key"), F.col(RUN_COLUMN).alias("_stored_by"), F.lit(True).alias("_stored"))
            known = self.materialize(known.join(batch, known["_stored_key"].eqNullSafe(batch[C.ORDER_KEY]), "left_semi"), "stored")
            batch = batch.join(known, batch[C.ORDER_KEY].eqNullSafe(known["_stored_key"]), "left")
            new = batch.where(F.col("_stored").isNull())
            mine = F.col("_stored").isNull() | F.coalesce(F.col("_stored_by") == run_id, F.lit(False))
            b = batch.agg(F.count(F.lit(1)).alias("total_records"), *[F.count_if(F.col(c)).alias(c) for c in C.FLAG_COLUMNS],
                          F.count_if(F.greatest(*[F.col(c) for c in C.FLAG_COLUMNS])).alias("flagged")).first().asDict()
            a = batch.where(mine).agg(F.count(F.lit(1)).alias("loaded"), F.sum(F.when(is_active(), F.col("subtotal_pen"))).alias("spend")).first().asDict()
            self.append_orders(new, F.lit(run_id))
        except Exception:
            self.log_run(run_id, loaded_at, source_file, 0, 0, "error", run_order)
            raise
        loaded = int(a.get("loaded") or 0)
        total = int(b.get("total_records") or 0)
        self.append("quality_flags", self._one_row(C.QUALITY_SCHEMA, (
            run_id, loaded_at, total, *[int(b.get(c) or 0) for c in (
                "flag_zero_value", "flag_future_date", "flag_negative_value",
                "flag_missing_supplier", "flag_missing_entity")], 0)))
        self.log_run(run_id, loaded_at, source_file, loaded, total - loaded, "success", run_order, a.get("spend"))
        counts = {c: int(b.get(c) or 0) for c in [*C.FLAG_COLUMNS, "flagged"]}
        return {"loaded": loaded, "skipped": total - loaded, "loaded_at": loaded_at, "total_records": total, **counts}
