"""An exact join of near-duplicate texts on the Jaccard distance of their word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.llm.components import components
from procura.llm.key_filters import key_filter, may_hold
from procura.llm.tables import stored
from procura.llm.text_batches import SPACED, mixed, slices, span_keys, utf8, word_spans

#: Sizes of sets are dealt into classes, each half as large again as the one before.
CLASS_RATIO = 1.5
SKETCH = 64


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct runs of ``width`` words of each text, sorted, and where each text's begin; a shorter text is one run."""
    data, offsets = utf8(texts)
    begins, ends, bounds = word_spans(data, offsets, SPACED)
    words, odd = span_keys(data, begins, ends, SPACED), np.uint64(0x9E3779B97F4A7C15)
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        w = min(width, b - a)
        run = np.zeros(b - a - w + 1 if w else 0, np.uint64)
        for i in range(w):
            run = mixed(run * odd + words[a + i: b - w + 1 + i])
        sets.append(np.unique(run))
    return np.concatenate(sets or [np.zeros(0, np.uint64)]), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def describe(rows: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """For each text the size of its set, a key that equal sets share, and how many of its hashes fall in each of 64 bins."""
    for batch in slices(rows):
        hashes, bounds = shingle_sets(batch.column(1), width)
        text = np.repeat(np.arange(len(batch)), np.diff(bounds))
        bins = np.bincount(text * SKETCH + (hashes & np.uint64(SKETCH - 1)).astype(np.int64), minlength=len(batch) * SKETCH)
        sketch = np.minimum(bins, 255).astype(np.uint8).reshape(-1, SKETCH)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(bounds), pa.int64()), pa.array(set_keys(hashes, bounds).view(np.int64)),
                                          pa.array([s.tobytes() for s in sketch], pa.binary())], ["id", "n", "node", "sketch"])


def set_keys(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return mixed(sums(mixed(hashes), bounds) + np.diff(bounds).astype(np.uint64))


def signatures(hashes: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which two linked sets share one at least, and the text of each.

    Two linked sets differ in at most D members, which follows from either
    set's size. Cut the hash range into more than D parts, and some part holds
    the same members in both. A set signs each part for the class of its own
    size, and for the class below if a linked set may lie there.

    A part without a difference may be empty, though, and then isn't signed. So
    a set first signs its parts of several members, as single ones are often
    shared by chance. If those aren't more than D, it also signs parts with one
    member; if even these aren't enough, its smallest hashes, so many that two
    linked sets always share one. What a set with more than D parts shares with
    any other is signed by both, so both need the next step only if each does.
    """
    n, found = np.diff(bounds), []
    level = np.floor(np.log(np.maximum(n, 1)) / np.log(CLASS_RATIO) + 1e-9)
    few = np.zeros(len(n), bool)
    for below in (0, 1):
        upper = CLASS_RATIO ** (level + 1 - below)
        signs = (n > 0) & ((below == 0) | (n * percent / 100 <= upper))
        differ = np.floor(upper * (100 - percent) / percent)
        parts = (differ + 3 + differ // 8).astype(np.uint64)
        text = np.repeat(np.arange(len(n)), np.where(signs, n, 0))
        members = hashes[np.repeat(signs, n)]
        part = ((members >> np.uint64(32)) * parts[text]) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (text[1:] != text[:-1])])) if len(text) else np.zeros(0, np.int64)
        edges = np.append(first, len(text))
        keys = mixed(sums(mixed(members), edges) + part[first] * np.uint64(0xD6E8FEB86659FD93) + parts[text[first]]) if len(first) else members
        owner, several = text[first], np.diff(edges) > 1
        most = np.minimum(differ, n * (100 - percent) // percent)
        use = several | (np.bincount(owner[several], minlength=len(n)) <= most)[owner]
        few |= signs & (np.bincount(owner, minlength=len(n)) <= most)
        found.append((keys[use], owner[use]))
    smallest = np.where(few, n - -(-n * percent // 100) + 1, 0)
    text = np.repeat(np.arange(len(n)), smallest)
    at = np.arange(len(text)) - np.repeat(np.cumsum(smallest) - smallest, smallest) + bounds[text]
    found.append((mixed(hashes[at] + np.uint64(0xA0761D6478BD642F)), text))
    return np.concatenate([k for k, _ in found]), np.concatenate([t for _, t in found])


def sign(rows: Iterator[pa.RecordBatch], width: int, percent: int, shards: int) -> Iterator[pa.RecordBatch]:
    """All signatures of each slice of the texts, dealt into shards by key."""
    for batch in slices(rows, text=0):
        hashes, bounds = shingle_sets(batch.column(0), width)
        keys, text = signatures(hashes, bounds, percent)
        node, shard = set_keys(hashes, bounds), (keys % np.uint64(shards)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(shards + 1))
        parts = [(k, *(x[order[cuts[k]: cuts[k + 1]]] for x in (keys, text))) for k in np.flatnonzero(np.diff(cuts))]
        yield pa.RecordBatch.from_arrays([
            pa.array([int(k) for k, _, _ in parts], pa.int64()), pa.array([k.tobytes() for _, k, _ in parts], pa.binary()),
            pa.array([np.unique(t, return_inverse=True)[1].astype(np.uint32).tobytes() for _, _, t in parts], pa.binary()),
            pa.array([node[np.unique(t)].tobytes() for _, _, t in parts], pa.binary())], ["shard", "keys", "texts", "nodes"])


def meet(rows: pd.DataFrame) -> pd.DataFrame:
    """The groups of different sets that share a signature, each group once, named by a hash of its members."""
    keys = np.frombuffer(b"".join(rows["keys"]), np.uint64)
    nodes = np.concatenate([np.frombuffer(n, np.uint64)[np.frombuffer(t, np.uint32)] for n, t in zip(rows["nodes"], rows["texts"])])
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])])
    keys, nodes = keys[new], nodes[new]
    edges = np.append(np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])), len(keys))
    group = np.repeat(mixed(sums(mixed(nodes), edges)), np.diff(edges))
    shared = np.repeat(np.diff(edges) > 1, np.diff(edges))
    pairs = pd.DataFrame({"place": group[shared].view(np.int64), "node": nodes[shared].view(np.int64)})
    return pairs.drop_duplicates()


def may_link(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Within each group, connect sets whose sketches don't rule a link out; of each connected part only a star is returned.

    The difference of two sketches is a metric, and never more than the number
    of members in which the sets differ.
    """
    rows = rows.sort_values(["place", "node"])
    place, node, n = (rows[c].to_numpy() for c in ("place", "node", "n"))
    sketch = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(-1, SKETCH).astype(np.int16)
    edges = np.append(np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]])), len(place))
    out = []

    def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        small, large = np.minimum(n[a], n[b]), np.maximum(n[a], n[b])
        return (100 * small >= percent * large) & (percent * np.abs(sketch[a] - sketch[b]).sum(axis=1) <= (100 - percent) * small)

    first = np.repeat(edges[:-1], np.diff(edges))
    close = near(first, np.arange(len(place)))
    out.append(np.stack([node[close], node[first[close]]]))
    whole = np.logical_and.reduceat(close, edges[:-1])
    for a, b in zip(edges[:-1][~whole], edges[1:][~whole]):  # not all are near the first: grow part after part
        todo = np.arange(a, b)
        while len(todo):
            ahead, todo, root = todo[:1], todo[1:], todo[0]
            while len(ahead) and len(todo):
                hit = near(np.full(len(todo), ahead[0]), todo)
                out.append(np.stack([node[todo[hit]], np.full(hit.sum(), node[root])]))
                ahead, todo = np.concatenate([ahead[1:], todo[hit]]), todo[~hit]
    pairs = np.concatenate(out, axis=1)
    return pd.DataFrame({"a": pairs[0], "b": pairs[1]}).query("a != b").drop_duplicates()


def join_region(members: np.ndarray, bounds: np.ndarray, percent: int, leaf: int = 256) -> np.ndarray:
    """For each set, a label that all sets share which links connect, within one region; exact.

    A large region gets pivots. Each set belongs to the Voronoi region of its
    nearest pivot and is repeated in every region that a linked set may belong
    to: by the triangle inequality, where the pivot is at most twice the linking
    distance farther than the nearest. Regions join recursively. Where they
    don't get smaller, sets are compared directly, unless they are connected
    already or their distances to a pivot differ too much.
    """
    n, (_, number) = np.diff(bounds), np.unique(members, return_inverse=True)
    label, reach = np.arange(len(n)), 1 - percent / 100 + 1e-9

    def shared(one: int, others: np.ndarray) -> np.ndarray:
        mark = np.zeros(number.max(initial=0) + 1, bool)
        mark[number[bounds[one]: bounds[one + 1]]] = True
        size = n[others]
        at = np.repeat(bounds[others] - np.concatenate([[0], np.cumsum(size)[:-1]]), size) + np.arange(size.sum())
        return sums(mark[number[at]].astype(np.int64), np.concatenate([[0], np.cumsum(size)]))

    def distance(one: int, others: np.ndarray) -> np.ndarray:
        both = shared(one, others)
        return 1 - both / (n[one] + n[others] - both)

    def join(sets: np.ndarray) -> None:
        pivots = sets[:: max(1, len(sets) // 8)][:8] if len(sets) > 8 else sets[:0]
        far = np.stack([distance(p, sets) for p in pivots]) if len(pivots) else np.zeros((0, len(sets)))
        if len(sets) > leaf:
            inside = far <= far.min(axis=0) + 2 * reach
            if inside.sum() < 2 * len(sets):
                for region in inside:
                    if region.sum() < len(sets):
                        join(sets[region])
                    else:
                        compare(sets, far)
                return
        compare(sets, far)

    def compare(sets: np.ndarray, far: np.ndarray) -> None:
        for i, one in enumerate(sets[:-1]):
            rest = np.flatnonzero((label[sets[i + 1:]] != label[one]) & (np.abs(far[:, i + 1:] - far[:, i: i + 1]) <= reach).all(axis=0)) + i + 1
            if len(rest):
                both = shared(one, sets[rest])
                linked = sets[rest[100 * both >= percent * (n[one] + n[sets[rest]] - both)]]
                label[np.isin(label, label[linked])] = label[one]

    join(np.arange(len(n)))
    return label


def link_region(rows: pd.DataFrame, width: int, percent: int) -> pd.DataFrame:
    """The links of one region as stars between its sets; other texts of a repeated id are left out."""
    node = rows["node"].to_numpy()
    hashes, bounds = shingle_sets(pa.array(rows["text"], pa.string()), width)
    meant, own = np.flatnonzero(set_keys(hashes, bounds).view(np.int64) == node), np.zeros(len(node), bool)
    own[meant[np.unique(node[meant], return_index=True)[1]]] = True
    size = np.diff(bounds)
    label = join_region(hashes[np.repeat(own, size)], np.concatenate([[0], np.cumsum(size[own])]), percent)
    return pd.DataFrame({"a": node[own], "b": node[own][label]}).query("a != b")


def only_known(rows: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Drop rows whose first column, a key, isn't among the ``known`` ones."""
    for batch in rows:
        yield batch.filter(pa.array(may_hold(known, batch.column(0).to_numpy().view(np.uint64))))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80,
                    region_size: int = 4000, shard_rows: int = 8192) -> DataFrame:
    """Connect texts whose sets of word n-grams have a Jaccard similarity of at least ``percent`` / 100.

    Words (A-Z in lower case) end at ASCII white space; a text with fewer than
    ``width`` words is one n-gram. Returns a row for each text: ``id_col``,
    ``n_shingles`` and ``component_id``, the smallest id that links reach, its
XX
    Jaccard distances between unrelated texts are all about 1, so pivots can't
    tell them apart. Hence signatures first bring together what may be linked,
    equal sets as one; sketches drop most of the rest. What stays connected is
    a region, which pivots split further (``join_region``). Regions above
    ``region_size`` sets are dealt into blocks, each pair of which is a task.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    slim = stored(texts.mapInArrow(lambda rows: describe(rows, width), f"id {kind}, n long, node long, sketch binary"), "shingle-sketches")
    shards = max(8, slim.count() // shard_rows)
    signed = texts.select("text").mapInArrow(lambda rows: sign(rows, width, percent, shards), "shard long, keys binary, texts binary, nodes binary")
    places = stored(signed.groupBy("shard").applyInPandas(meet, "place long, node long").distinct(), "shared-signatures")
    one = slim.where("n > 0 and id is not null").groupBy("node").agg(F.min("n").alias("n"), F.min("sketch").alias("sketch"), F.min("id").alias("id"))
    maybe = places.join(one.drop("id"), "node").groupBy(F.pmod("place", F.lit(shards)).alias("shard")).applyInPandas(
        lambda rows: may_link(rows.drop(columns="shard", errors="ignore"), percent), "a long, b long")

    regions = components(maybe)
    blocks = regions.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / region_size).alias("blocks"))
    dealt = regions.join(blocks, "root").withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = dealt.select("root", "node", "own", other.alias("other")) \
        .select("node", F.xxhash64("root", F.least("own", "other"), F.greatest("own", "other")).alias("region"))
    chosen = stored(dealt.join(one.select("node", "id"), "node"), "texts-to-compare")
    known = docs.sparkSession.sparkContext.broadcast(key_filter(chosen.select(F.xxhash64("id").alias("key")).distinct()))
    wanted = texts.select(F.xxhash64("id").alias("key"), "id", "text").mapInArrow(lambda rows: only_known(rows, known.value), f"key long, id {kind}, text string")
    links = wanted.join(chosen, "id").select("region", "node", "text").groupBy("region").applyInPandas(
        lambda rows: link_region(rows, width, percent), "a long, b long")

    classes = slim.select("id", "n", "node").join(components(links), "node", "left").withColumn("class", F.coalesce("root", "node"))
    classes = stored(classes.select("id", "n", "class"), "linked-classes")
    smallest = classes.where("n > 0").groupBy("class").agg(F.min("id").alias("least"))
    return classes.join(smallest, "class", "left").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                                                          F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("id")).alias("component_id"))
