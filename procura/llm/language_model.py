"""A hidden Markov language model: Baum-Welch over all training texts, exact sequence likelihood for every text."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.llm.chains import chain_sums
from procura.llm.tables import excerpt, place, stored
from procura.llm.text_batches import SPACED, mixed, slices, span_keys, utf8, word_spans

#: Classes that a word's form decides: the top bits of its key. Frequent words have classes of their own after them, the text's end comes last.
FORM_BITS = 10
FORMS = 1 << FORM_BITS
SLICE_BYTES = 3 << 20
#: How much of one text Baum-Welch starts on at most, in characters.
WARM_UP_CHARS = 20_000


class Frequent(NamedTuple):
    """Words with a fixed share of all training tokens at least, so their number is bounded; sorted by key."""
    keys: np.ndarray
    counts: np.ndarray
    classes: np.ndarray


class Chain(NamedTuple):
    start: np.ndarray
    move: np.ndarray  # state to state
    emit: np.ndarray  # state to class


def word_keys(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit key for each word; its top bits hash the word's form: first byte, last two bytes and rough length."""
    last, before = SPACED[data[ends - 1]].astype(np.uint64), SPACED[data[np.maximum(ends - 2, begins)]].astype(np.uint64)
    length = np.minimum(np.log2(ends - begins), 7).astype(np.uint64)
    form = mixed(length << np.uint64(24) | SPACED[data[begins]].astype(np.uint64) << np.uint64(16) | before << np.uint64(8) | last)
    return form >> np.uint64(64 - FORM_BITS) << np.uint64(64 - FORM_BITS) | span_keys(data, begins, ends, SPACED) >> np.uint64(FORM_BITS)


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    return (keys & np.uint64((1 << 40) - 1)) % np.uint64(shards)


def by_shard(keys: np.ndarray, shards: int) -> list[tuple[int, np.ndarray]]:
    """Each shard that some of the words belong to, with their places in ``keys``, in order; one sort, however many shards there are."""
    shard = shard_of(keys, shards)
    order = np.argsort(shard, kind="stable")
    found, begins = np.unique(shard[order], return_index=True)
    return [(int(k), order[a:b]) for k, a, b in zip(found, begins, [*begins[1:], len(order)])]


def count_words(rows: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Sorted distinct keys and their counts for each slice of the texts, dealt into shards of the vocabulary."""
    for batch in slices(rows, max_bytes=SLICE_BYTES):
        data, offsets = utf8(batch.column(1))
        begins, ends, _ = word_spans(data, offsets, SPACED)
        keys, counts = np.unique(word_keys(data, begins, ends), return_counts=True)
        found = [(k, keys[x].tobytes(), counts[x].tobytes()) for k, x in by_shard(keys, shards)]
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], t) for i, t in enumerate((pa.int64(), pa.binary(), pa.binary()))],
                                         ["shard", "keys", "counts"])


def joined(parts: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(parts), kind)


def merge_counts(rows: pd.DataFrame) -> pd.DataFrame:
    """One shard of the vocabulary: all its keys with their total counts."""
    keys, where = np.unique(joined(rows["keys"], np.uint64), return_inverse=True)
    counts = np.bincount(where, joined(rows["counts"], np.int64)).astype(np.int64)
    return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "keys": [keys.tobytes()], "counts": [counts.tobytes()],
                         "tokens": [int(counts.sum())], "types": [len(keys)]})


def classes_of(keys: np.ndarray, frequent: Frequent) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each key its class, its count if frequent, and whether it is."""
    if not len(frequent.keys):
        return (keys >> np.uint64(64 - FORM_BITS)).astype(np.int64), np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(frequent.keys, keys), len(frequent.keys) - 1)
    known = frequent.keys[at] == keys
    return np.where(known, frequent.classes[at], keys >> np.uint64(64 - FORM_BITS)).astype(np.int64), frequent.counts[at] * known, known


def with_ends(classes: np.ndarray, bounds: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Put the text's end after the last word of each text."""
    return np.insert(classes, bounds[1:], end), bounds + np.arange(len(bounds))


def expected_counts(classes: np.ndarray, bounds: np.ndarray, chain: Chain) -> np.ndarray:
    """The Baum-Welch counts of some texts in one array: starts, moves, emissions."""
    states, size = chain.emit.shape
    sums = chain_sums(chain.emit.T[classes].astype(np.float32), bounds, chain.start, chain.move)
    emitted = np.stack([np.bincount(classes, sums.labels[:, k], size) for k in range(states)])
    return np.concatenate([sums.labels[bounds[:-1]].sum(axis=0), sums.steps.ravel(), emitted.ravel()])


def improved(counts: np.ndarray, states: int, prior: float = 0.1) -> Chain:
    """The chain that makes the expected counts likeliest, with a small count added to each event."""
    start, move, emit = np.split(counts + prior, [states, states + states * states])
    move, emit = move.reshape(states, states), emit.reshape(states, -1)
    return Chain(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=1, keepdims=True))


def first_chain(states: int, classes: int) -> Chain:
    """States that tend to last and differ by chance in what they emit."""
    emit = np.random.default_rng(1).gamma(0.5, size=(states, classes)) + 0.05
    move = np.full((states, states), 0.2 / states) + 0.8 * np.eye(states)
    return Chain(np.full(states, 1 / states), move, emit / emit.sum(axis=1, keepdims=True))


def train_part(rows: Iterator[pa.RecordBatch], chain: Chain, frequent: Frequent) -> Iterator[pa.RecordBatch]:
    """One row for each task: the expected counts over all its texts."""
    total = None
    for batch in slices(rows, max_bytes=SLICE_BYTES):
        data, offsets = utf8(batch.column(1))
        begins, ends, bounds = word_spans(data, offsets, SPACED)
        classes, _, _ = classes_of(word_keys(data, begins, ends), frequent)
        counts = expected_counts(*with_ends(classes, bounds, chain.emit.shape[1] - 1), chain)
        total = counts if total is None else total + counts
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], ["counts"])


def score_part(rows: Iterator[pa.RecordBatch], chain: Chain, frequent: Frequent, sizes: np.ndarray, shards: int) -> Iterator[pa.RecordBatch]:
    """For each slice of the texts a row with their ids and sums so far, and a row for each shard with the rare words to look up there."""
    task = TaskContext.get().partitionId() if TaskContext.get() else 0
    for number, batch in enumerate(slices(rows, max_bytes=SLICE_BYTES)):
        data, offsets = utf8(batch.column(1))
        begins, ends, bounds = word_spans(data, offsets, SPACED)
        keys = word_keys(data, begins, ends)
        classes, counts, often = classes_of(keys, frequent)
        whole, whole_bounds = with_ends(classes, bounds, chain.emit.shape[1] - 1)
        sums = chain_sums(chain.emit.T[whole].astype(np.float32), whole_bounds, chain.start, chain.move, backward=False)
        logs = np.log10(counts + 1.0)
        within = np.where(classes < FORMS, logs - np.log10(sizes[np.minimum(classes, FORMS - 1)]), 0)
        add = lambda values: np.diff(np.concatenate([[0.0], np.cumsum(values)])[bounds])
        own = np.stack([np.diff(bounds), add(often), add(logs), sums.log_sums / np.log(10) + add(within)])
        rare = np.flatnonzero(~often)
        text = np.repeat(np.arange(len(batch), dtype=np.uint32), np.diff(bounds))[rare]
        parts = by_shard(keys[rare], shards)
        yield pa.RecordBatch.from_arrays([
            pa.array([task << 32 | number] * (len(parts) + 1), pa.int64()), pa.array([None, *(k for k, _ in parts)], pa.int64()),
            pa.array([None, *(keys[rare[x]].tobytes() for _, x in parts)], pa.binary()), pa.array([None, *(text[x].tobytes() for _, x in parts)], pa.binary()),
            pa.ListArray.from_arrays(pa.array([0] + [len(batch)] * (len(parts) + 1), pa.int32()), batch.column(0)),
            pa.array([own.tobytes(), *[None] * len(parts)], pa.binary())], ["slice", "shard", "keys", "texts", "ids", "sums"])


def look_up(asked: pd.DataFrame, vocabulary: pd.DataFrame) -> pd.DataFrame:
    """For the texts of each slice that have words in this shard: how many are known, and the sum of log10(count + 1)."""
    keys, counts = joined(vocabulary["keys"], np.uint64), joined(vocabulary["counts"], np.int64)
    texts, sums = [], []
    for want, text in zip(asked["keys"], asked["texts"]):
        want = np.frombuffer(want, np.uint64)
        at = np.minimum(np.searchsorted(keys, want), max(len(keys) - 1, 0))
        count = np.where(keys[at] == want, counts[at], 0) if len(keys) else np.zeros(len(want), np.int64)
        one, where = np.unique(np.frombuffer(text, np.uint32), return_inverse=True)
        texts.append(one.tobytes())
        sums.append(np.stack([np.bincount(where, count > 0), np.bincount(where, np.log10(count + 1.0))]).tobytes())
    return pd.DataFrame({"slice": asked["slice"], "texts": texts, "sums": sums})


def add_up(parts: pd.DataFrame) -> pd.DataFrame:
    """The texts of one slice with everything added that the shards have found."""
    own = parts[parts["ids"].notna()].iloc[0]
    total = np.frombuffer(own["sums"], float).reshape(4, -1).copy()
    for text, sums in zip(parts["texts"], parts["sums"]):
        if text is not None:
            known, logs = np.frombuffer(sums, float).reshape(2, -1)
            total[1:, np.frombuffer(text, np.uint32)] += [known, logs, logs]
    return pd.DataFrame({"id": list(own["ids"]), "words": total[0].astype(np.int64), "known": total[1].astype(np.int64), "count_logs": total[2], "score": total[3]})


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", states: int = 8, passes: int = 2,
                own_classes: int = 1024, frequent_share: float = 2.0 ** -17, warm_up: int = 400, shard_bytes: int = 32 << 20) -> DataFrame:
    """Score every whole text of ``docs`` with a hidden Markov model learned from the rows where ``learn`` is true.

    Words (A-Z in lower case) end at ASCII white space; each text ends with one
    more token. A hidden state emits a word's class and the class emits the
    word: the ``own_classes`` most frequent words have classes of their own,
    all others share one by form. A word's probability in its class comes from
    its count in all training texts plus one, with one more type for all unknown
    words. Baum-Welch starts on about ``warm_up`` texts, of longer ones on a part; then each of
    ``passes`` passes over all training texts sums expected counts within and across tasks.

    The vocabulary grows with the corpus, so it stays dealt into shards. Words
    with at least ``frequent_share`` of all tokens go to every task (1 /
    ``frequent_share`` words at most); texts ask the shards for the others.

    Returns a row for each text: ``id_col``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10 probability by add-one word counts) and ``score`` (by this model).
    Null texts are empty: only their end counts. Ids may be missing or repeated;
    each row is scored by itself, and rows that repeat count once in the start.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    training = docs.where(learn).select(F.col(id_col).alias("id"), text.alias("text"))
    n_texts, size = training.agg(F.count(F.lit(1)), F.sum(F.octet_length("text"))).first()
    shards = max(8, -(-(size or 0) // shard_bytes))

    counted = training.mapInArrow(lambda rows: count_words(rows, shards), "shard long, keys binary, counts binary")
    vocabulary = stored(counted.groupBy("shard").applyInPandas(merge_counts, "shard long, keys binary, counts binary, tokens long, types long"),
                        "vocabulary")
    words, types = vocabulary.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("types"), F.lit(0))).first()
    tokens, types = words + n_texts, types + (n_texts > 0)
    frequent = find_frequent(vocabulary, max(1.0, words * frequent_share), own_classes)
    end = FORMS + own_classes
    sizes = form_sizes(vocabulary, frequent)

    shared = spark.sparkContext.broadcast(tuple(frequent))
    chain = first_chain(states, end + 1)
    sample = training.where(place(F.col("id"), F.col("text")) < warm_up / max(1, n_texts)) \
        .select("id", excerpt(F.col("text"), WARM_UP_CHARS).alias("text")).distinct().orderBy("id", "text").toPandas()
    if len(sample):
        data, offsets = utf8(pa.array(sample["text"], pa.string()))
        begins, ends, bounds = word_spans(data, offsets, SPACED)
        sequences = with_ends(classes_of(word_keys(data, begins, ends), frequent)[0], bounds, end)
        for _ in range(30):
            chain = improved(expected_counts(*sequences, chain), states)
    for _ in range(passes if n_texts else 0):
        parts = training.mapInArrow(lambda rows, c=tuple(chain): train_part(rows, Chain(*c), Frequent(*shared.value)), "counts array<double>")
        total = parts.select(F.posexplode("counts").alias("at", "count")).groupBy("at").agg(F.sum("count").alias("count")).orderBy("at").collect()
        chain = improved(np.array([r["count"] for r in total]), states)

    model = spark.sparkContext.broadcast((tuple(chain), sizes))
    kind = texts.schema["id"].dataType.simpleString()
    parts = stored(texts.mapInArrow(lambda rows: score_part(rows, Chain(*model.value[0]), Frequent(*shared.value), model.value[1], shards),
                                    f"slice long, shard long, keys binary, texts binary, ids array<{kind}>, sums binary"), "text-parts")
    asked = parts.where(F.col("shard").isNotNull()).select("slice", "shard", "keys", "texts")
    found = asked.groupBy("shard").cogroup(vocabulary.select("shard", "keys", "counts").groupBy("shard")) \
        .applyInPandas(look_up, "slice long, texts binary, sums binary")
    own = parts.where(F.col("shard").isNull()).select("slice", "ids", "sums")
    whole = own.unionByName(found, allowMissingColumns=True).groupBy("slice").applyInPandas(
        add_up, f"id {kind}, words long, known long, count_logs double, score double")
    n_tokens = F.col("words") + 1
    return whole.select(F.col("id").alias(id_col), n_tokens.alias("n_tokens"), (F.col("known") + int(n_texts > 0)).alias("n_known"),
                        F.lit(tokens).cast("long").alias("train_tokens"),
                        (F.col("count_logs") + float(np.log10(n_texts + 1)) - n_tokens * float(np.log10(tokens + types + 1))).alias("base_score"), "score")


def find_frequent(vocabulary: DataFrame, least: float, own_classes: int) -> Frequent:
    """Collect the words counted ``least`` times or more; the most frequent get classes of their own."""
    def pick(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in rows:
            for keys, counts in zip(frame["keys"], frame["counts"]):
                counts = np.frombuffer(counts, np.int64)
                often = counts >= least
                yield pd.DataFrame({"key": np.frombuffer(keys, np.uint64)[often].view(np.int64), "count": counts[often]})

    found = vocabulary.select("keys", "counts").mapInPandas(pick, "key long, count long").toPandas()
    keys, counts = found["key"].to_numpy(np.int64).view(np.uint64), found["count"].to_numpy(np.int64)
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    classes = (keys >> np.uint64(64 - FORM_BITS)).astype(np.int64)
    top = np.lexsort((keys, -counts))[:own_classes]
    classes[top] = FORMS + np.arange(len(top))
    return Frequent(keys, counts, classes)


def form_sizes(vocabulary: DataFrame, frequent: Frequent) -> np.ndarray:
    """For each class by form: tokens + types + 1 of its words, without those that have a class of their own."""
    def add(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(FORMS)
        for frame in rows:
            for keys, counts in zip(frame["keys"], frame["counts"]):
                total += np.bincount((np.frombuffer(keys, np.uint64) >> np.uint64(64 - FORM_BITS)).astype(np.int64),
                                     np.frombuffer(counts, np.int64) + 1, FORMS)
        yield pd.DataFrame({"form": np.arange(FORMS), "size": total})

    sums = vocabulary.select("keys", "counts").mapInPandas(add, "form long, size double").groupBy("form").agg(F.sum("size").alias("size")).toPandas()
    sizes = np.ones(FORMS)
    sizes[sums["form"].to_numpy(np.int64)] += sums["size"].to_numpy(float)
    own = frequent.classes >= FORMS
    return sizes - np.bincount((frequent.keys[own] >> np.uint64(64 - FORM_BITS)).astype(np.int64), frequent.counts[own] + 1, FORMS)
