"""Running totals over an ordered table without moving it into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, order: list[str], values: dict[str, str], parts: int | None = None) -> DataFrame:
    """Add ``values`` (output name -> input column) as running sums in ``order``.

    A distributed prefix sum: the table is range-partitioned on ``order`` and
    checkpointed, each range's total is computed, the (few) range totals give
    each range its starting offset, and a window inside each range adds the
    local running sum. ``order`` must be unique per row.
    """
    spark = df.sparkSession
    n = parts or max(1, spark.sparkContext.defaultParallelism)
    ranged = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy("_range").agg(*[F.sum(src).alias(f"_t_{out}") for out, src in values.items()])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range", *[F.coalesce(F.sum(f"_t_{out}").over(before), F.lit(0)).alias(f"_o_{out}") for out in values]
    )
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = ranged.join(F.broadcast(offsets), "_range")
    out = out.withColumns({o: F.col(f"_o_{o}") + F.sum(src).over(within) for o, src in values.items()})
    return out.drop("_range", *[f"_o_{o}" for o in values])
