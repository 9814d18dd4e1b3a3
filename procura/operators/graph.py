"""Connected components of the supplier identity graph (tax ids linked by shared names)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.operators import cleaning as K


def supplier_identity_clusters(lines: DataFrame, cleaned: bool = False,
                               work: str | None = None) -> DataFrame:
    """Group supplier tax ids linked, directly or through chains, by shared legal names.

    Nodes are distinct names and tax ids; every line with both links them.
    Labels (the smallest tax id reachable) propagate name -> tax id -> name
    with grouped minimums, and each tax id also takes the label of its label,
    so long chains shorten fast, until no label changes; each round is checkpointed
    so the lineage stays short. One row per tax id: ``cluster_id``, the number
    of tax ids and of names in its component. ``work`` names a folder for the
    per-round tables (written there instead of checkpointed when given).
    """
    spark = lines.sparkSession
    step = iter(range(10 ** 6))

    def keep(df: DataFrame) -> DataFrame:
        if work is None:
            return df.checkpoint()
        path = os.path.join(work, f"round-{next(step)}")
        df.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)

    parsed = (lines if cleaned else K.parse_values(lines)).select(
        F.col("supplier_ruc").alias("ruc"), F.col("supplier_name").alias("name"))
    edges = keep(parsed.where(F.col("ruc").isNotNull() & F.col("name").isNotNull()).distinct())
    labels = keep(parsed.where(F.col("ruc").isNotNull()).select("ruc").distinct().withColumn("label", F.col("ruc")))
    while True:
        name_label = edges.join(labels, "ruc").groupBy("name").agg(F.min("label").alias("label"))
        via_names = edges.join(name_label, "name").groupBy("ruc").agg(F.min("label").alias("_new"))
        updated = labels.join(via_names, "ruc", "left") \
            .select("ruc", F.least("label", F.coalesce("_new", "label")).alias("label"), "label") \
            .toDF("ruc", "label", "_old")
        hop = labels.toDF("label", "_hop")
        updated = keep(updated.join(hop, "label", "left").select("ruc", F.least("label", "_hop").alias("label"), "_old"))
        changed = updated.where(F.col("label") != F.col("_old")).limit(1).count()
        labels = updated.select("ruc", "label")
        if changed == 0:
            break
    rucs = labels.groupBy("label").agg(F.count(F.lit(1)).alias("rucs_in_cluster"))
    names = edges.join(labels, "ruc").select("label", "name").distinct() \
        .groupBy("label").agg(F.count(F.lit(1)).alias("names_in_cluster"))
    out = labels.join(rucs, "label").join(names, "label", "left")
    return out.select("ruc", "label", "rucs_in_cluster", F.coalesce("names_in_cluster", F.lit(0))).toDF(
        "supplier_ruc", "cluster_id", "rucs_in_cluster", "names_in_cluster")
