"""Language identification for code-switched text with a linear-chain conditional random field."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.llm.chains import chain_sums
from procura.llm.tables import excerpt, place
from procura.llm.text_batches import byte_classes, mixed, slices, span_keys, utf8, word_spans

UNDETERMINED = "und"
#: Words are runs of ASCII letters and of all other characters beyond ASCII.
LETTERS = byte_classes(bytes([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # hashed features x languages
    moves: np.ndarray  # score of each step from language to language


def word_features(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each kind of feature, the row of the weights that each word uses.

    Affixes are the first and last one to three bytes, n-grams three bytes at
    the quarters of the word, the lexicon entry is the whole word.
    """
    def piece(at: np.ndarray, width: int, kind: int) -> np.ndarray:
        key = np.full(len(at), kind, np.uint64)
        for i in range(width):
            inside = (at + i >= begins) & (at + i < ends)
            key = key << np.uint64(8) | np.where(inside, LETTERS[data[np.clip(at + i, 0, len(data) - 1)]], 0).astype(np.uint64)
        return (mixed(key) % np.uint64(size)).astype(np.int64)

    for width in (1, 2, 3):
        yield piece(begins, width, width)
        yield piece(ends - width, width, 3 + width)
    for quarter in (1, 2, 3):
        yield piece(begins + (ends - begins) * quarter // 4 - 1, 3, 7)
    yield (span_keys(data, begins, ends, LETTERS) % np.uint64(size)).astype(np.int64)


def spliced(rows: np.ndarray, labels: np.ndarray, rng: np.random.Generator, length: int = 128) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code-switched training text: runs of 4 to 60 consecutive words, shuffled and cut into sequences of ``length``."""
    cuts = np.cumsum(rng.integers(4, 60, len(labels) // 4 + 1))
    runs = np.split(np.arange(len(labels)), cuts[cuts < len(labels)])
    order = np.concatenate([runs[i] for i in rng.permutation(len(runs))])
    return rows[:, order], labels[order], np.append(np.arange(0, len(labels), length), len(labels))


def fit(texts: list[str], languages: list[str], size: int = 1 << 18, epochs: int = 4, rate: float = 0.2, batch: int = 64) -> Model:
    """Learn feature weights and transitions by AdaGrad on the conditional likelihood of the words' languages."""
    names = sorted(set(languages))
    data, offsets = utf8(pa.array(texts, pa.string()))
    begins, ends, bounds = word_spans(data, offsets, LETTERS)
    rows = np.stack([*word_features(data, begins, ends, size)]) if len(begins) else np.zeros((10, 0), np.int64)
    labels = np.repeat(np.searchsorted(names, languages), np.diff(bounds))
    n, rng = len(names), np.random.default_rng(7)
    weights, moves = np.zeros((size, n)), np.zeros((n, n))
    seen, moved = np.full((size, n), 1e-8), np.full((n, n), 1e-8)
    for _ in range(epochs):
        mix, truth, edges = spliced(rows, labels, rng)
        for at in range(0, len(edges) - 1, batch):
            part = edges[at: at + batch + 1]
            use, want = mix[:, part[0]: part[-1]], truth[part[0]: part[-1]]
            total = weights[use].sum(axis=0)
            sums = chain_sums(np.exp(total - total.max(axis=1, keepdims=True)), part - part[0], np.ones(n), np.exp(moves))
            wrong = sums.labels
            wrong[np.arange(len(want)), want] -= 1
            used, where = np.unique(use, return_inverse=True)
            slope = np.stack([np.bincount(where.ravel(), np.tile(wrong[:, k], len(use)), len(used)) for k in range(n)], axis=1)
            seen[used] += slope ** 2
            weights[used] -= rate * slope / np.sqrt(seen[used])
            inner = np.setdiff1d(np.arange(1, len(want)), part - part[0])
            slope = sums.steps - np.bincount(want[inner - 1] * n + want[inner], minlength=n * n).reshape(n, n)
            moved += slope ** 2
            moves -= rate * slope / np.sqrt(moved)
    return Model(names, weights.astype(np.float32), moves)


def label(rows: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    """For each text the language with the largest share of its words, that share, and all shares."""
    n = len(model.languages)
    for batch in slices(rows, max_bytes=4 << 20):
        data, offsets = utf8(batch.column(1))
        begins, ends, bounds = word_spans(data, offsets, LETTERS)
        total = np.zeros((len(begins), n), np.float32)
        for row in word_features(data, begins, ends, len(model.weights)) if len(begins) else ():
            total += model.weights[row]
        total = np.exp(total - total.max(axis=1, keepdims=True))
        words = chain_sums(np.maximum(total, 1e-20), bounds, np.ones(n), np.exp(model.moves)).labels
        sums = np.concatenate([np.zeros((1, n)), np.cumsum(words, axis=0, dtype=float)])
        shares = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)[:, None]
        plain = np.concatenate([[0], np.cumsum((data < 128) & (LETTERS[data] > 0))])[offsets]
        known = np.diff(plain) > 0
        for i in np.flatnonzero(~known & (np.diff(bounds) > 0)):  # no ASCII letter: are the others letters?
            known[i] = any(map(str.isalpha, batch.column(1)[i].as_py()))
        best = shares.argmax(axis=1)
        names = [model.languages[k] if ok else UNDETERMINED for k, ok in zip(best, known)]
        score = np.where(known, np.clip(shares[np.arange(len(best)), best], 0, 1), 0.0)
        spread = [dict(zip(model.languages, s)) if ok else {} for s, ok in zip(shares.tolist(), known)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(score, pa.float64()),
                                          pa.array(spread, pa.map_(pa.string(), pa.float64()))], ["id", "language", "score", "shares"])


def identify_languages(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
                       per_language: int = 300, max_chars: int = 20_000) -> DataFrame:
    """Label every word of every text with a language, and each text with the one most of its words have.

    Learns from rows where ``learn`` is true and the label isn't null: for each
    language, a sample of about ``per_language`` texts, or all there are; of a longer
    one, ``max_chars`` characters from anywhere in it. Rows that repeat count once,
    and ids may be missing or repeated. A text of one language has that language in
    all words; transitions come from texts spliced together.

    Returns ``id_col``, ``language``, ``score`` (the language's share of the
    words, 0 to 1) and ``shares`` of all languages. The language is ``und``,
    with score 0, if the text is null or has no letter, or nothing can be learned.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    labelled = docs.where(learn & F.col(label_col).isNotNull() & F.col(text_col).isNotNull()) \
        .select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(text_col).cast("string").alias("text"))
    # One row for each language, as many as the model has columns.
    numbers = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("texts"))
    sample = labelled.join(F.broadcast(numbers), "label").where(place(F.col("id"), F.col("text")) < per_language / F.col("texts")) \
        .select("id", excerpt(F.col("text"), max_chars).alias("text"), "label").distinct().orderBy("id", "text", "label").collect()
    model = fit([r.text for r in sample], [r.label for r in sample])
    schema = f"id {texts.schema['id'].dataType.simpleString()}, language string, score double, shares map<string,double>"
    if not model.languages:
        return texts.select(F.col("id").alias(id_col), F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"),
                            F.create_map().cast("map<string,double>").alias("shares"))
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    return texts.mapInArrow(lambda rows: label(rows, Model(*shared.value)), schema).withColumnRenamed("id", id_col)
