"""Pairs of names that share most of their three-character pieces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pieces(name: Column, length: int = 3) -> Column:
    """Distinct runs of ``length`` characters; a shorter name is its own only piece."""
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(name) - (length - 1), F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(name, i, F.lit(length))))


def similar_names(names: DataFrame, percent: int = 70) -> DataFrame:
    """All pairs of different values of ``name`` whose shared pieces make up ``percent`` of the pieces of both.

    Two such names must share one of their rarest pieces, so only those are
    joined on: each name's pieces are sorted by rarity and as many are kept as
    a partner could miss, plus one. A pair is taken at its first shared piece.
    """
    distinct = names.where(F.col("name").isNotNull()).select("name").distinct()
    exploded = distinct.select("name", F.explode(pieces(F.col("name"))).alias("piece"))
    rarity = exploded.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    ranked = exploded.join(rarity, "piece").groupBy("name").agg(F.sort_array(F.collect_list(F.struct("n", "piece"))).alias("p")) \
        .select("name", F.col("p.piece").alias("pieces"), F.size("p").alias("size"))
    needed = F.ceil(F.col("size") * percent / 100).cast("int")
    keyed = ranked.withColumn("rare", F.slice("pieces", F.lit(1), F.col("size") - needed + 1)) \
        .select("*", F.posexplode("rare").alias("at", "piece"))
    a, b = keyed.alias("a"), keyed.alias("b")
    near = (F.col("a.piece") == F.col("b.piece")) & (F.col("a.name") < F.col("b.name")) \
        & (F.col("a.size") * 100 >= F.col("b.size") * percent) & (F.col("b.size") * 100 >= F.col("a.size") * percent)
    # Pieces still to come bound what two names can share; similar ones share percent / (100 + percent) of both sizes.
    possible = F.least(F.col("a.size") - F.col("a.at"), F.col("b.size") - F.col("b.at"))
    near &= possible * (100 + percent) >= (F.col("a.size") + F.col("b.size")) * percent
    first = F.array_intersect("a.rare", "b.rare")[0] == F.col("a.piece")
    shared = F.size(F.array_intersect("a.pieces", "b.pieces"))
    either = F.col("a.size") + F.col("b.size") - shared
    # One condition, cheapest tests first: a filter after the join would be tried before them.
    return a.join(b, near & first & (shared * 100 >= either * percent)).select(
        F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"), (shared / either).alias("similarity"))
