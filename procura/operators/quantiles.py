"""Exact medians and quantiles of many groups, however large one group is.

Equal values are counted before the shuffle; a sorted window, which can spill,
then walks the distinct values of a group. No task holds a group in memory.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_ranks(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """One row per distinct value of a group: its rows (``_n``), rows up to it (``_upto``) and rows in all (``_all``).

    NULL values keep a row of their own but do not count towards ``_upto`` and ``_all``.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    present = F.when(F.col(value).isNotNull(), F.col("_n")).otherwise(0)
    group = Window.partitionBy(*keys)
    upto = group.orderBy(F.col(value).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumns({"_upto": F.sum(present).over(upto), "_all": F.sum(present).over(group)})


def quantile(value: Column, percent: int) -> Column:
    """Aggregate over :func:`value_ranks`: the smallest value that ``percent`` of the values do not exceed."""
    return F.min(F.when(F.col("_upto") * 100 >= F.col("_all") * percent, value))


def medians(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Per group: the median of a decimal column as an exact decimal (``name``) and the number of values (``_rows``)."""
    def at(position: Column) -> Column:
        return F.max(F.when((F.col("_upto") >= position) & (F.col("_upto") - F.col("_n") < position), F.col(value)))

    middle = value_ranks(df.where(F.col(value).isNotNull()), keys, value).groupBy(*keys).agg(
        at(F.floor((F.col("_all") + 1) / 2)).alias("_low"), at(F.floor(F.col("_all") / 2) + 1).alias("_high"),
        F.max("_all").alias("_rows"))
    return middle.select(*keys, ((F.col("_low") + F.col("_high")) * F.lit(Decimal("0.5"))).alias(name), "_rows")
