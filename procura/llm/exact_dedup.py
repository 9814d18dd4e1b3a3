"""Exact deduplication by a tree merge of sorted digest runs."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.llm.tables import stored

KEY = ["digest", "check"]


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                     normalise: Callable[[Column], Column] = lambda text: text,
                     rows_per_run: int = 2048, fan_in_bits: int = 6) -> DataFrame:
    """For every row of ``docs``: the id that stays of its group of equal texts, and the group's size.

    Each text becomes a SHA-256 digest, verified by a second, independent hash
    that stays part of the key. The digests are dealt into runs by id. In every
    round, 2**``fan_in_bits`` neighbouring runs merge, each digest keeping one
    id and its number of rows, until one logical run is left; Spark holds each
    round as sorted digests over many tasks. The winners then go back down the
    same tree. So a group with a third of all rows never meets in one task: a
    task sees at most one row of it per run, or its rows within one run.

    Returns ``id_col``, ``keep_id``, ``group_size``, ``text_sha256``. A null
    text counts as empty. A null id loses to any other id. Rows that repeat an
    id with the same text count towards the size and share one result.
    """
    text = F.coalesce(normalise(F.col(text_col)), F.lit(""))
    digests = stored(docs.select(F.col(id_col).alias("id"), F.unhex(F.sha2(text, 256)).alias("digest"),
                                 F.xxhash64(text).alias("check")), "digests")
    bits = max(0, math.ceil(math.log2(max(1, digests.count()) / rows_per_run)))
    leaves = digests.withColumn("run", F.pmod(F.xxhash64("id"), F.lit(1 << bits)))

    # A struct as the aggregate's buffer makes Spark sort by digest and merge, on both sides of the shuffle.
    best = F.max if keep == "largest" else F.min
    candidate = F.struct(F.col("id").isNull() == F.lit(keep != "largest"), "id")
    level = stored(leaves.groupBy(*KEY, "run").agg(best(candidate).alias("best"), F.count(F.lit(1)).alias("rows")),
                   "digest-runs")
    levels = [(level, 0)]
    while bits > 0:
        shift = min(fan_in_bits, bits)
        bits -= shift
        level = stored(level.withColumn("run", F.shiftright("run", shift)).groupBy(*KEY, "run")
                       .agg(best("best").alias("best"), F.sum("rows").alias("rows")), "digest-runs")
        levels.append((level, shift))

    winners = levels[-1][0]
    for (lower, _), (_, shift) in zip(levels[-2::-1], levels[:0:-1]):
        below = lower.select(*KEY, "run", F.shiftright("run", shift).alias("parent"))
        winners = below.join(winners.withColumnRenamed("run", "parent"), [*KEY, "parent"]).drop("parent")
    return leaves.join(winners, [*KEY, "run"]).select(
        F.col("id").alias(id_col), F.col("best.id").alias("keep_id"), F.col("rows").alias("group_size"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    normalise: Callable[[Column], Column] = lambda text: text, **options) -> DataFrame:
    """One row of ``docs`` for each group of equal texts, with all its columns.

    It has the id that stays of the group. Of rows that repeat this id with an
    equal text, or of a group without ids, any one stays. Options as in
    ``duplicate_groups``.
    """
    groups = duplicate_groups(docs, id_col, text_col, normalise=normalise, **options)
    kept = stored(groups.where(F.col(id_col).eqNullSafe(F.col("keep_id"))).groupBy(F.col("keep_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_text"))
                  .agg(F.count(F.lit(1)).alias("_rows")), "kept-texts")
    rows = docs.withColumn("_text", F.sha2(F.coalesce(normalise(F.col(text_col)), F.lit("")), 256))
    if not kept.where("_rows > 1").isEmpty():  # repeated rows merge before the shuffle, so many of them don't meet in one task
        rows = rows.dropDuplicates([id_col, "_text"])
    return rows.join(kept, rows[id_col].eqNullSafe(kept["_kept_id"]) & (rows["_text"] == kept["_kept_text"]), "left_semi").drop("_text")
