"""Connected components of very large graphs given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b: long) reaches, as (node, root).

    Alternates the large-star and small-star steps, which halve long chains in
    each round; only edges are kept, and each round is written as a table.
    Nodes without edges don't appear.
    """
    def least(pairs: DataFrame) -> DataFrame:
        """Join each node's smallest neighbour, itself included, to its edges."""
        smallest = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        return pairs.join(smallest, "a")

    edges, before = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = least(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        stars = least(large)
        edges = stored(stars.select(F.col("b").alias("a"), F.col("m").alias("b")).union(stars.select("a", "m")).where("a != b").distinct(), "edges")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        before = state
