"""Mixing sources to target weights by entropy balancing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procura.llm.tables import stored
from procura.operators.running import running_sum

WORD = r"[^\x20\x09-\x0D]+"


def weighted_targets(sources: DataFrame, weights: tuple[float, ...], max_copies: int) -> DataFrame:
    """Add ``target`` to ``sources`` (source_key, source_size): a share of all words by weight.

    The sources take ``weights`` in turn, in order of their key. A target stops
    at ``max_copies`` times its source's size and the others share the excess by
    weight, until none is above. One small aggregation a step; no source list
    passes through the driver.
    """
    ranked = running_sum(sources.withColumn("one", F.lit(1)), ["source_key"], {"rank": "one"})
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = stored(ranked.select("source_key", "source_size", weight.alias("weight")), "source-weights")
    most, level, capped = F.col("source_size") * float(max_copies), 0.0, -1
    while True:
        full = F.col("weight") * level >= most
        now, total, fixed, free = sources.agg(F.count_if(full), F.sum("source_size"), F.sum(F.when(full, most).otherwise(0.0)),
                                              F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if now == capped or not free:
            break
        level, capped = ((total or 0) - fixed) / free, now
    return sources.select("source_key", "source_size", F.least(most, F.col("weight") * level).alias("target"))


def tilt(sizes: np.ndarray, counts: np.ndarray, target: float, max_copies: int) -> np.ndarray:
    """The rate of a document of each size: exp(tilt * sqrt(size)), ``max_copies`` at most, that takes ``target`` words.

    These rates are the closest to 1, in relative entropy weighted by the root
    of a document's size, among all that meet the target. Newton steps solve
    the convex dual; a step that would leave the known bracket halves it.
    """
    words, root = counts * sizes.astype(float), np.sqrt(sizes) / np.sqrt(max(1, sizes.max(initial=1)))
    low, high = -1e3, np.log(max_copies) / root[root > 0].min(initial=1)
    at = 0.0
    for _ in range(200):
        rate = np.minimum(np.exp(np.clip(at * root, -700, 700)), max_copies)
        off = rate @ words - target
        if abs(off) <= 1e-9 * max(1.0, target):
            break
        low, high = (low, at) if off > 0 else (at, high)
        slope = (rate * (rate < max_copies) * root) @ words
        step = at - off / slope if slope > 0 else np.inf
        at = step if low < step < high else (low + high) / 2
    return np.minimum(np.exp(np.clip(at * root, -700, 700)), max_copies)


def round_rates(cells: pd.DataFrame, max_copies: int) -> pd.DataFrame:
    """Whole copies for all documents of a size together, for one source; what rounding leaves goes on to the next smaller size."""
    cells = cells.sort_values("size", ascending=False)
    sizes, counts, target = cells["size"].to_numpy(), cells["docs"].to_numpy(), float(cells["target"].iloc[0])
    rates, left, copies = tilt(sizes, counts, target, max_copies), 0.0, []
    for size, docs, rate in zip(sizes.tolist(), counts.tolist(), rates.tolist()):
        words = rate * docs * size + left
        copies.append(min(max(round(words / size), 0), docs * max_copies) if size else docs)
        left = words - copies[-1] * size
    return cells[["source_key", "size"]].assign(copies=copies)


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (1, 2, 3), max_copies: int = 3, rows_per_bin: int = 100_000) -> DataFrame:
    """How many copies of each document the mix takes so that every source comes near its target.

    A document's size is its number of words; see ``weighted_targets`` for the
    targets. Documents of one source and size have one rate (``tilt``), so the
    counts by source and size are all that solving and rounding need; each
    source is solved in a task of its own. Which documents of a size get the
    extra copy follows a hash of their ids, so reruns agree.

    Returns ``id_col``, ``size``, ``source_size``, ``target``, ``copies``. A
    null text has size 0 and is taken once. A null source is a source of its
    own, last in order. Rows that repeat an id are separate documents.
    """
    named = F.coalesce(F.concat(F.lit("s"), F.col(source_col).cast("string")), F.lit("t"))
    sized = stored(docs.select(F.col(id_col).alias("id"), named.alias("source_key"),
                               F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "document-sizes")
    bins = sized.count() // rows_per_bin + 1
    sized = sized.withColumn("order", F.xxhash64("id")).withColumn("bin", F.pmod("order", F.lit(bins)))
    cell = ["source_key", "size"]
    binned = stored(sized.groupBy(*cell, "bin").agg(F.count(F.lit(1)).alias("docs")), "size-counts")
    targets = stored(weighted_targets(binned.groupBy("source_key").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size")),
                                      weights, max_copies), "source-targets")
    whole = binned.groupBy(*cell).agg(F.sum("docs").alias("docs")).join(targets, "source_key")
    copies = whole.groupBy("source_key").applyInPandas(lambda cells: round_rates(cells, max_copies),
                                                       "source_key string, size long, copies long")
    earlier = Window.partitionBy(*cell).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    spread = binned.withColumn("earlier", F.coalesce(F.sum("docs").over(earlier), F.lit(0))) \
        .join(whole.select(*cell, F.col("docs").alias("all"), "source_size", "target"), cell).join(copies, cell)
    rank = F.col("earlier") + F.row_number().over(Window.partitionBy(*cell, "bin").orderBy("order", "id"))
    each = F.floor(F.col("copies") / F.col("all")) + F.when(rank <= F.col("copies") % F.col("all"), 1).otherwise(0)
    return sized.join(spread.drop("docs"), [*cell, "bin"]).select(
        F.col("id").alias(id_col), "size", "source_size", "target", each.cast("int").alias("copies"))
