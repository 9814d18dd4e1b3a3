"""Benchmark decontamination with one Aho-Corasick automaton over normalised test items."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.llm.tables import stored
from procura.llm.text_batches import ALPHANUMERIC, slices, utf8, word_spans

HITS = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
LETTERS = bytes(ALPHANUMERIC).replace(b"\0", b" ")


def normalised(text: str | None) -> str:
    """Lower-case words between single spaces, with one before and after; empty if there are none."""
    words = (text or "").encode("utf-8", "replace").translate(LETTERS).split()
    return f" {b' '.join(words).decode()} " if words else ""


def windows(text: str | None, size: int, short_items: bool = True) -> list[str]:
    """Every ``size`` consecutive words of a test item; if there are fewer, all of them, or none without ``short_items``."""
    words = normalised(text).split(" ")[1:-1]
    least = 1 if short_items else size
    return [f" {' '.join(words[i:i + size])} " for i in range(max(1, len(words) - size + 1))] if len(words) >= least else []


def scan(rows: Iterator[pa.RecordBatch], automaton: ahocorasick.Automaton, last: bool) -> Iterator[pa.RecordBatch]:
    """Look each text up once, adding what is found to ``items`` and ``hits``; the ``last`` scan leaves the text out."""
    for batch in slices(rows):
        _, _, bounds = word_spans(*utf8(batch.column(1)), ALPHANUMERIC)
        items, hits = batch.column(3).to_pylist(), batch.column(4).to_pylist()
        for row, text in enumerate(batch.column(1).to_pylist()):
            plain = normalised(text)
            if found := list(automaton.iter(plain)) if plain else []:
                items[row] = sorted({*items[row], *(x for _, (_, ids) in found for x in ids)})
                hits[row] = sorted({(h["begin"], h["end"]) for h in hits[row]} | original_spans(text, plain, found))
        texts = pa.nulls(len(batch), pa.string()) if last else batch.column(1)
        yield pa.RecordBatch.from_arrays([batch.column(0), texts, pa.array(np.diff(bounds), pa.int64()),
                                          pa.array(items, pa.list_(pa.string())), pa.array(hits, HITS)], batch.schema.names)


def original_spans(text: str, plain: str, found: list[tuple[int, tuple[int, list[str]]]]) -> set[tuple[int, int]]:
    """Where the words that lie in ``found`` windows of the normalised text begin and end in the original, in characters."""
    before = np.cumsum(np.frombuffer(plain.encode("utf-32-le"), np.uint32) == 32)  # spaces up to each character
    change = np.zeros(before[-1], np.int64)
    for end, (length, _) in found:  # each window ends at a space
        change[before[end] - 1] -= 1
        change[before[end] - 1 - length] += 1
    hit = np.flatnonzero(np.cumsum(change))
    data, offsets = utf8(pa.array([text]))
    begins, ends, _ = word_spans(data, offsets, ALPHANUMERIC)
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # bytes of UTF-8 that begin a character
    return set(zip(characters[begins[hit]].tolist(), characters[ends[hit]].tolist()))


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", size: int = 10, max_windows: int = 500_000, short_items: bool = True) -> DataFrame:
    """What every row of ``docs`` shares with the test items of ``benchmark``.

    A document word is hit if it lies in an occurrence of ``size`` consecutive
    words of an item (of all its words, if it has fewer; without ``short_items``
    such an item hits nothing). Case, punctuation and spacing don't matter. Returns ``id_col``, ``n_words``, ``items`` (ids of the
    items found, as strings, sorted) and ``hits`` (where each word hit begins
    and ends in the original text, in characters). A null text has no words; an
    item without an id still hits words but isn't listed; repeated items count
    once.

    Every task gets all windows as one automaton of about ``max_windows`` at
    most. A benchmark beyond that is dealt into several automata, which scan
    the documents one after another; the result is the same.
    """
    split = F.udf(lambda text: windows(text, size, short_items), "array<string>")
    patterns = benchmark.select(F.col(item_col).cast("string").alias("item"), F.explode(split(F.col(text_col))).alias("window")) \
        .groupBy("window").agg(F.array_sort(F.collect_set("item")).alias("items"))
    parts = max(1, -(-patterns.count() // max_windows))
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.lit(0).cast("long").alias("n_words"),
                        F.array().cast("array<string>").alias("items"), F.array().cast("array<struct<begin:int,end:int>>").alias("hits"))
    for part in range(parts):
        automaton = ahocorasick.Automaton()
        for window, items in patterns.where(F.pmod(F.hash("window"), F.lit(parts)) == part).collect():
            automaton.add_word(window, (window.count(" ") - 1, items))
        if not len(automaton):
            automaton.add_word("\0", (0, []))  # no normalised text has this character
        automaton.make_automaton()
        shared, last = docs.sparkSession.sparkContext.broadcast(automaton), part == parts - 1
        found = found.mapInArrow(lambda rows, shared=shared, last=last: scan(rows, shared.value, last), found.schema)
        found = found if last else stored(found, "partly-scanned")
    return found.select(F.col("id").alias(id_col), "n_words", "items", "hits")


def contamination_report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts, a digest of the item ids, and a flag for each document that ``contamination`` returned."""
    return found.select(id_col, "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
