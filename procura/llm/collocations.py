"""Phrases whose words occur together far more often than apart, counted without loss in merged quotient filters."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procura.llm.key_filters import key_filter, may_hold
from procura.llm.tables import stored
from procura.llm.text_batches import byte_classes, cut_out, mixed, slices, span_keys, utf8, word_spans

BREAKS = b".,;:!?\n\v\f\r"
WORDS = byte_classes(b" \t" + BREAKS)
IS_BREAK = np.isin(np.arange(256), list(BREAKS))
#: A task merges its filters once they hold so many phrases.
PHRASES_AT_ONCE = 1 << 20
ODD = np.uint64(0xD6E8FEB86659FD93)


def unmixed(keys: np.ndarray) -> np.ndarray:
    """What ``mixed`` made these keys from."""
    def unshift(x: np.ndarray, by: int) -> np.ndarray:
        found = x
        for _ in range(64 // by):
            found = x ^ (found >> np.uint64(by))
        return found

    keys = unshift(keys, 31) * np.uint64(pow(0x94D049BB133111EB, -1, 1 << 64))
    keys = unshift(keys, 27) * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    return unshift(keys, 30)


def rest_key(words: list[np.ndarray]) -> np.ndarray:
    total = np.zeros(len(words[0]), np.uint64)
    for w in words:
        total = mixed(total * ODD + w)
    return total


def permuted(words: list[np.ndarray]) -> list[np.ndarray]:
    """Phrases with their first word, a 64-bit number, replaced by one that is spread evenly over all phrases; ``restored`` undoes it."""
    return [mixed(words[0] + rest_key(words[1:])), *words[1:]]


def restored(columns: list[np.ndarray]) -> list[np.ndarray]:
    return [unmixed(columns[0]) - rest_key(columns[1:]), *columns[1:]]


def summed(columns: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Each phrase once, sorted, with its total count."""
    order = np.lexsort(columns[::-1])
    columns, counts = [c[order] for c in columns], counts[order]
    new = np.ones(len(counts), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    at = np.flatnonzero(new)
    return [c[at] for c in columns], np.add.reduceat(counts, at) if len(at) else counts


def packed(columns: list[np.ndarray], counts: np.ndarray, bits: int) -> pa.RecordBatch:
    """Sorted phrases as a filter for each quotient, the top ``bits`` of the first column: full remainders, and counts that take a byte each if below 255."""
    quotient = columns[0] >> np.uint64(64 - bits) if bits else np.zeros(len(counts), np.uint64)
    cuts = [*np.flatnonzero(np.concatenate([[True], quotient[1:] != quotient[:-1]]))[:len(counts)], len(counts)]
    small = np.minimum(counts, 255).astype(np.uint8)
    parts = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
    return pa.RecordBatch.from_arrays([
        pa.array(quotient[cuts[:-1]].view(np.int64)), pa.array([b"".join(c[p].tobytes() for c in columns) for p in parts], pa.binary()),
        pa.array([small[p].tobytes() for p in parts], pa.binary()),
        pa.array([counts[p][small[p] == 255].tobytes() for p in parts], pa.binary())], ["quotient", "phrases", "counts", "large"])


def unpacked(phrases: bytes, counts: bytes, large: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    n = np.frombuffer(counts, np.uint8).astype(np.int64)
    n[n == 255] = np.frombuffer(large, np.int64)
    return np.frombuffer(phrases, np.uint64).reshape(size, -1), n


def merging(size: int, least: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function that merges all filters of one quotient into its phrases that occur ``least`` times or more."""
    def merge(filters: pd.DataFrame) -> pd.DataFrame:
        parts = [unpacked(*row, size) for row in zip(filters["phrases"], filters["counts"], filters["large"])]
        columns, counts = summed(list(np.concatenate([p for p, _ in parts], axis=1)), np.concatenate([n for _, n in parts]))
        often = counts >= least
        words = np.stack(restored([c[often] for c in columns]), axis=1).view(np.int64)
        return pd.DataFrame({"words": pd.Series(list(words), dtype=object), "f": counts[often]})

    return merge


def language_keys(column: pa.Array, attempt: int) -> np.ndarray:
    """A key for the language of each row."""
    found = pc.dictionary_encode(column)
    keys = [hashlib.blake2b(f"{attempt} {x}".encode(), digest_size=8).digest() for x in found.dictionary.to_pylist()]
    return np.frombuffer(b"".join(keys), np.uint64)[found.indices.to_numpy()]


def classes(attempt: int) -> np.ndarray:
    """The classes of bytes, numbered differently in each attempt, so that words get other keys."""
    return np.where(WORDS, (WORDS.astype(np.int64) - 1 + attempt) % 255 + 1, 0).astype(np.uint8)


def count_words(rows: Iterator[pa.RecordBatch], attempt: int) -> Iterator[pa.RecordBatch]:
    """Each word of each language once for every slice of the texts, with its key and count."""
    for batch in slices(rows):
        data, offsets = utf8(batch.column(1))
        begins, ends, bounds = word_spans(data, offsets, WORDS)
        words = cut_out(data, begins, ends, WORDS, pa.large_string())
        lang = batch.column(0).take(pa.array(np.repeat(np.arange(len(batch)), np.diff(bounds))))
        found = pa.table({"lang": lang, "word": words}).group_by(["lang", "word"]).aggregate([([], "count_all")])
        if not len(found):
            continue
        lang, word, n = (found.column(c).combine_chunks() for c in ("lang", "word", "count_all"))
        own, spans = utf8(word)
        keys = mixed(span_keys(own, spans[:-1], spans[1:], classes(attempt)) ^ language_keys(lang, attempt))
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), lang, word.cast(pa.string()), n], ["key", "lang", "word", "n"])


def count_phrases(rows: Iterator[pa.RecordBatch], size: int, attempt: int, known: Broadcast, bits: int) -> Iterator[pa.RecordBatch]:
    """Filters of all phrases of ``size`` words within a piece of text whose parts, one word shorter, may be frequent."""
    held, total = [], 0
    for batch in slices(rows, max_bytes=2 << 20):
        data, offsets = utf8(batch.column(1))
        begins, ends, bounds = word_spans(data, offsets, WORDS)
        if len(begins) < size:
            continue
        text = np.repeat(np.arange(len(batch)), np.diff(bounds))
        words = mixed(span_keys(data, begins, ends, classes(attempt)) ^ language_keys(batch.column(0), attempt)[text])
        piece = np.cumsum(IS_BREAK[data])[begins]
        last = len(words) - size + 1
        runs = [words[i: last + i] for i in range(size)]
        inside = (text[:last] == text[size - 1:]) & (piece[:last] == piece[size - 1:])
        at = np.flatnonzero(inside)
        for part in (slice(0, size - 1), slice(1, size)):
            at = at[may_hold(known.value, rest_key([r[at] for r in runs[part]]))]
        held.append(summed(permuted([r[at] for r in runs]), np.ones(len(at), np.int64)))
        total += len(held[-1][1])
        if total > PHRASES_AT_ONCE:
            held = [summed([np.concatenate(c) for c in zip(*(c for c, _ in held))], np.concatenate([n for _, n in held]))]
            total = len(held[0][1])
            if total > PHRASES_AT_ONCE // 2:
                yield packed(*held.pop(), bits)
                total = 0
    if held:
        yield packed(*summed([np.concatenate(c) for c in zip(*(c for c, _ in held))], np.concatenate([n for _, n in held])), bits)


def phrase_keys(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        words = batch.column(0)
        flat = words.flatten().to_numpy(zero_copy_only=False).view(np.uint64).reshape(len(words), -1)
        yield pa.RecordBatch.from_arrays([pa.array((rest_key(list(flat.T)) if len(words) else np.zeros(0, np.uint64)).view(np.int64))], ["key"])


def vocabulary(texts: DataFrame) -> tuple[DataFrame, int]:
    """All words of each language with a 64-bit key and their count, and the attempt that gave every word a key of its own."""
    attempt = 0
    while True:
        counted = texts.mapInArrow(lambda rows: count_words(rows, attempt), "key long, lang string, word string, n long")
        word = F.struct("lang", "word")
        words = stored(counted.groupBy("key").agg(F.min(word).alias("first"), F.max(word).alias("last"), F.sum("n").alias("n")), "vocabulary")
        if words.where("first != last").isEmpty():
            return words.select("key", "first.lang", "first.word", "n"), attempt
        attempt += 1


def frequent_phrases(texts: DataFrame, words: DataFrame, attempt: int, longest: int, least: int, phrases_per_filter: int) -> DataFrame:
    """Word keys (``words``) and number of occurrences (``f``) of every phrase of up to ``longest`` words that occurs ``least`` times.

    A frequent phrase has frequent parts, so each length only counts what a
    filter of the length before lets through.
    """
    levels = [words.where(F.col("n") >= least).select(F.array("key").alias("words"), F.col("n").alias("f"))]
    total = words.agg(F.sum("n")).first()[0] or 0
    bits = max(3, int(total // phrases_per_filter).bit_length())
    for size in range(2, longest + 1):
        known = texts.sparkSession.sparkContext.broadcast(key_filter(levels[-1].select("words").mapInArrow(phrase_keys, "key long")))
        filters = texts.mapInArrow(partial(count_phrases, size=size, attempt=attempt, known=known, bits=bits), "quotient long, phrases binary, counts binary, large binary")
        merged = filters.groupBy("quotient").applyInPandas(merging(size, least), "words array<long>, f long")
        levels.append(stored(merged, "frequent-phrases"))
    return reduce(DataFrame.unionByName, levels)


def with_scores(phrases: DataFrame) -> DataFrame:
    """For each phrase of two words or more its lowest ``score`` over all cuts in two, with the parts' counts ``l`` and ``r``.

    The score is 2,000,000 times the phrase's count over the sum of its parts'.
    """
    part = lambda name: phrases.select(F.col("words").alias(f"{name}_words"), F.col("f").alias(name))
    cuts = phrases.where(F.size("words") > 1).select("words", "f", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")) \
        .select("*", F.expr("slice(words, 1, k)").alias("l_words"), F.expr("slice(words, k + 1, size(words) - k)").alias("r_words"))
    score = F.expr("(2000000 * cast(f as decimal(20,0))) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    scored = cuts.join(part("l"), "l_words").join(part("r"), "r_words").select("words", F.struct(score.alias("score"), "k", "l", "r", F.col("f").alias("a")).alias("cut"))
    return scored.groupBy("words").agg(F.min("cut").alias("cut")).select("words", "cut.a", "cut.l", "cut.r", "cut.score")


def covering_counts(phrases: DataFrame) -> DataFrame:
    """For each phrase that lies in longer ones, the largest count of these, ``longer``."""
    begins = phrases.where(F.size("words") > 2).select("words", "f", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("at"))
    parts = begins.select("f", F.explode(F.expr("transform(sequence(2, size(words) - at + 1), n -> slice(words, at, n))")).alias("part"), "words").where("part != words")
    return parts.groupBy(F.col("part").alias("words")).agg(F.max("f").alias("longer"))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 4, least: int = 30, covered_percent: int = 80,
                 top: int = 2000, phrases_per_filter: int = 1 << 20) -> DataFrame:
    """The ``top`` phrases of each language by how much their words keep together.

    Words (A-Z in lower case) end at spaces and tabs, phrases also at line ends
    and ``.,;:!?``. Phrases of two to ``longest`` words with ``least``
    occurrences (``a``) count. A phrase is cut in two where that gives the lowest
    ``score`` (see ``with_scores``), at the first such place. It is left out if
    a longer one that holds it has ``covered_percent`` of its occurrences. Equal
    scores rank by ``a``, then by the phrase in order of its bytes.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words
    of the language) and ``score``. Null texts are empty; a null language is
    ``und``; repeated rows count each time.

    Word keys are numbers of 64 bits, proven distinct for distinct words. A
    phrase is a row of such keys, permuted so that its first number spreads
    evenly: the top bits (the quotient) name a filter, the rest is stored in
    full, so counts are exact. Tasks send sorted filters, which merge by quotient.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    words, attempt = vocabulary(texts)
    phrases = frequent_phrases(texts, words, attempt, longest, least, phrases_per_filter)
    covered = F.lit(100) * F.col("longer").cast("decimal(20,0)") >= F.lit(covered_percent) * F.col("a").cast("decimal(20,0)")
    own = with_scores(phrases).join(covering_counts(phrases), "words", "left").where(F.col("longer").isNull() | ~covered).drop("longer")
    known = words.where(F.col("n") >= least).select("key", "lang", "word")

    place = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    best = own.withColumn("key", F.col("words")[0]).join(known.drop("word"), "key").drop("key").withColumn("place", F.rank().over(place)).where(F.col("place") <= top)
    best = stored(best.drop("place"), "best-phrases")
    spelt = best.select("words", F.posexplode("words").alias("at", "key")).join(known.drop("lang"), "key").groupBy("words") \
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase"))
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(place.orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long")
    return best.join(spelt, "words").join(sizes, "lang").withColumn("rank", rank).where(F.col("rank") <= top) \
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
