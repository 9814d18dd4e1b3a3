"""Reading input tables and storing intermediate ones where every executor sees them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.session import new_work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps then start from files that outlive the executors that made
    them, and nothing above is computed twice.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def place(*of: Column) -> Column:
    """A fixed place between 0 and 1 for each row by these columns, evenly spread: those below a share make a sample of that share."""
    return F.pmod(F.xxhash64(*of), F.lit(1 << 32)) / float(1 << 32)


def excerpt(text: Column, max_chars: int) -> Column:
    """The whole text, or ``max_chars`` characters from anywhere in a longer one, always the same."""
    begin = F.pmod(F.xxhash64(text), F.greatest(F.length(text) - max_chars, F.lit(0)) + 1) + 1
    return F.substring(text, begin.cast("int"), F.lit(max_chars))
