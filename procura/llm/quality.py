"""A text quality classifier: histogram gradient-boosted trees over document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.llm.tables import place
from procura.llm.text_batches import SPACED, slices, span_keys, utf8, word_spans

#: Kinds of bytes whose shares describe a text; everything else counts as a symbol.
KINDS = {"upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "blank": (9, 11, 12, 13, 32), "line_end": (10,),
         "stop": (44, 46), "mark": (33, 63), "bar": (124,), "beyond_ascii": range(128, 256)}
STATISTICS = ["log_bytes", "symbol", *KINDS, "log_words", "word_length", "distinct_words", "short_words", "capital_words", "words_a_line", "said_twice"]


class Trees(NamedTuple):
    """All trees as arrays (tree x node); the children of node i are 2i + 1 and 2i + 2."""
    feature: np.ndarray
    threshold: np.ndarray  # larger values go to the second child
    value: np.ndarray  # of the nodes at the last level
    base: float


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; all finite, also for empty texts."""
    data, offsets = utf8(texts)
    begins, ends, bounds = word_spans(data, offsets, SPACED)
    kind = np.zeros(256, np.int32)
    for i, values in enumerate(KINDS.values(), 1):
        kind[list(values)] = i
    n, size = len(texts), np.diff(offsets)
    width = len(KINDS) + 1
    kinds = np.bincount(np.repeat(np.arange(n, dtype=np.int32) * width, size) + kind[data], minlength=n * width).reshape(n, width)
    words = np.diff(bounds)
    text = np.repeat(np.arange(n), words)
    keys = span_keys(data, begins, ends, SPACED) >> np.uint64(24) | text.astype(np.uint64) << np.uint64(40)
    distinct = np.bincount((np.unique(keys) >> np.uint64(40)).astype(np.int64), minlength=n)
    some = np.maximum(words, 1)
    again = text[1:][keys[1:] == keys[:-1]]  # the key holds the text's number, so both words are in one text
    capital = (data[begins] >= 65) & (data[begins] <= 90)
    return np.column_stack([
        np.log1p(size), kinds / np.maximum(size, 1)[:, None], np.log1p(words), np.bincount(text, ends - begins, n) / some, distinct / some,
        np.bincount(text, ends - begins <= 3, n) / some, np.bincount(text, capital, n) / some, words / (kinds[:, list(KINDS).index("line_end") + 1] + 1),
        np.bincount(again, minlength=n) / some])


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15, smooth: float = 5.0) -> Trees:
    """Boost trees on the logistic loss; each node takes the best of all bin edges from sums of slopes by bin."""
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    inner, width = 2 ** depth - 1, rows.shape[1]
    out = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), float(np.log(share / (1 - share))))
    if not len(labels):
        return out
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T  # feature x edge
    binned = np.column_stack([np.searchsorted(edges[k], rows[:, k], "left") for k in range(width)])
    cell = binned + np.arange(width) * bins
    score = np.full(len(labels), out.base)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve, node = labels - p, p * (1 - p), np.zeros(len(labels), np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            at = ((node - first)[:, None] * (width * bins) + cell).ravel()
            g, h = (np.bincount(at, np.repeat(x, width), count * width * bins).reshape(count, width, bins).cumsum(axis=2) for x in (slope, curve))
            gain = g ** 2 / (h + smooth) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + smooth) - g[..., -1:] ** 2 / (h[..., -1:] + smooth)
            best = gain[..., :-1].reshape(count, -1).argmax(axis=1)
            useful = gain[..., :-1].reshape(count, -1).max(axis=1) > 1e-6
            feature, edge = np.divmod(best, bins - 1)
            out.feature[tree, first: first + count] = feature
            out.threshold[tree, first: first + count] = np.where(useful, edges[feature, edge], np.inf)
            here = node - first
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[here]] > out.threshold[tree, node])
        leaf = node - inner
        out.value[tree] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + smooth)
        score += out.value[tree, leaf]
    return out


def probabilities(rows: np.ndarray, trees: Trees) -> np.ndarray:
    """Walk all trees at once, one level at a time."""
    each, node = np.arange(len(trees.feature)), np.zeros((len(rows), len(trees.feature)), np.int64)
    for _ in range(int(np.log2(trees.value.shape[1]))):
        value = np.take_along_axis(rows, trees.feature[each, node], axis=1)
        node = 2 * node + 1 + (value > trees.threshold[each, node])
    return 1 / (1 + np.exp(-trees.base - trees.value[each, node - trees.feature.shape[1]].sum(axis=1)))


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", max_labelled: int = 20_000) -> DataFrame:
    """The probability, from 0 to 1, that each whole text of ``docs`` has label 1 (good).

    Learns from the rows of ``labels`` where ``learn`` (over its columns) is
    true and neither id nor label is null, or from a sample of about
    ``max_labelled`` of them; rows that repeat count once. Null texts score like empty ones. Without labels every score is 0.5.
    Returns ``id_col`` and ``score``.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    chosen = labels.where(learn & F.col(id_col).isNotNull() & F.col(label_col).isNotNull()) \
        .select(F.col(id_col).alias("id"), (F.col(label_col) > 0).cast("int").alias("label")).distinct()
    chosen = chosen.where(place(F.col("id")) < max_labelled / max(1, chosen.count()))
    kind = texts.schema["id"].dataType.simpleString()

    def describe(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows):
            values = text_statistics(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(list(values), pa.list_(pa.float64()))], ["id", "label", "values"])

    sample = texts.join(F.broadcast(chosen), "id").select("id", "text", "label") \
        .mapInArrow(describe, f"id {kind}, label int, values array<double>").distinct().orderBy("id", "label", "values").collect()
    trees = fit_trees(np.array([r["values"] for r in sample]).reshape(-1, len(STATISTICS)), np.array([r["label"] for r in sample], float))
    shared = docs.sparkSession.sparkContext.broadcast(tuple(trees))

    def score(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows):
            found = probabilities(text_statistics(batch.column(1)), Trees(*shared.value))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["id", "score"])

    return texts.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_col)
