from __future__ import annotations

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from procura.llm import exact_dedup, language_id, language_model, quality
from procura.llm.components import components
from procura.llm.decontamination import contamination
from procura.llm.jaccard_join import near_duplicates, signatures
from procura.llm.source_mixing import mix_sources

WORDS = {"en": "the of and to in that was with from they".split(), "es": "que los una para con del esta como pero donde".split()}


def prose(rng, lang, n):
    stems = ["ing", "tion", "ough"] if lang == "en" else ["ción", "mente", "illo"]
    return " ".join(rng.choice(WORDS[lang]) if rng.random() < 0.5 else "".join(rng.choices("bcdlmnrst", k=3)) + rng.choice(stems) for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    """Made-up prose in two languages, with empty, missing and repeated texts."""
    rng = random.Random(3)
    rows = [(i, prose(rng, lang, rng.randrange(5, 90)), f"s{i % 3}", lang) for i in range(160) for lang in [("en", "es")[i % 2]]]
    return rows + [(200, None, None, "en"), (201, "", "s1", None), (202, " \n ", "s1", "es"), (203, rows[0][1], "s2", "en"), (204, "!!! 42", "s0", "en")]


def test_exact_duplicates_keep_the_asked_id_at_any_number_of_runs(texts):
    rows = [(i, "same" if i % 3 else f"text {i // 9}") for i in range(90)] + [(90, None), (91, ""), (None, "same")]
    for keep, best in (("largest", max), ("smallest", min)):
        got = exact_dedup.duplicate_groups(texts(rows), keep=keep, rows_per_run=4, fan_in_bits=2).collect()
        groups = collections.defaultdict(list)
        for i, text in rows:
            groups[text or ""].append(i)
        want = {(i, best(x for x in ids if x is not None), len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
        assert len(got) == len(rows) and set(map(tuple, got)) == want


def test_dropping_duplicates_keeps_all_columns(texts):
    docs = texts([(1, "a"), (2, "a"), (3, "b")])
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_components_join_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1001), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in components(edges).collect()}
    assert roots == {i: 0 for i in range(301)} | {1000: 1000, 1001: 1000}


@pytest.mark.parametrize("region_size", [4000, 12])
def test_near_duplicates_match_a_comparison_of_all_pairs(texts, region_size):
    rng = random.Random(5)
    bases = [[rng.choice("abcdefghijklmnop") * rng.randrange(1, 5) for _ in range(n)] for n in (3, 12, 60, 60, 200)]
    rows = [(0, None), (1, ""), (2, "A b"), (3, "a B")]
    for base in bases * 9:
        copy = list(base)
        for _ in range(rng.choice([0, 0, 1, 2, 3, 6])):
            copy[rng.randrange(len(copy))] = rng.choice("xyz")
        rows.append((len(rows), " ".join(copy)))
    sets = {i: {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set() for i, t in rows for w in [(t or "").lower().split()]}
    least = {i: i for i in sets}
    for _ in range(len(sets)):
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0:
                    least[a] = min(least[a], least[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(texts(rows), width=4, percent=85, region_size=region_size).collect()}
    assert got == {i: (len(s), least[i]) for i, s in sets.items()}


@pytest.mark.parametrize("size", [4, 5, 9, 60, 99, 130])
def test_linked_sets_always_share_a_signature(size):
    """Pairs of sets that differ in as many members as a link allows."""
    rng, pairs = np.random.default_rng(1), 400_000 // size
    sets = rng.integers(0, 1 << 64, (pairs, size + size // 4), dtype=np.uint64)
    hashes = np.concatenate([np.sort(sets[:, :size]), np.sort(sets)], axis=1).ravel()
    keys, text = signatures(hashes, np.cumsum([0, *[size, size + size // 4] * pairs]), 80)
    one, other = (np.unique(np.stack([text[text % 2 == k] // 2, keys[text % 2 == k].view(np.int64)]), axis=1) for k in (0, 1))
    both, times = np.unique(np.concatenate([one, other], axis=1), axis=1, return_counts=True)
    assert len(np.unique(both[0, times == 2])) == pairs


@pytest.mark.parametrize("max_windows", [500_000, 4])
def test_contamination_maps_words_back_to_the_original(spark, texts, max_windows):
    item = "one two three four five six seven eight nine ten eleven"
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, "ünique Phrase"), (3, None), (None, "lost item")], "item_id long, text string")
    docs = texts([(1, "Say: ONE, two three four-five six seven eight\nnine ten. Über!"), (2, "an ünique  phrase; one two three"), (3, None), (4, "a lost item")])
    found = {r.doc_id: r for r in contamination(docs, benchmark, max_windows=max_windows).collect()}
    said = lambda i, text: [text[h.begin:h.end] for h in found[i].hits]
    assert found[1]["items"] == ["1"] and said(1, "Say: ONE, two three four-five six seven eight\nnine ten. Über!") == "ONE two three four five six seven eight nine ten".split()
    assert found[2]["items"] == ["2"] and said(2, "an ünique  phrase; one two three") == ["ünique", "phrase"]
    assert found[3].n_words == 0 and not found[3].hits and not found[4]["items"] and len(found[4].hits) == 2


def test_mix_reaches_its_targets(texts, corpus):
    rows = mix_sources(texts(corpus)).join(texts(corpus).select("doc_id", "source"), "doc_id").collect()
    taken, target = collections.Counter(), {}
    for r in rows:
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    assert len(rows) == len(corpus) and all(abs(taken[s] - target[s]) <= 0.02 * target[s] + 5 for s in target)
    assert sorted(rows) == sorted(mix_sources(texts(corpus).repartition(3)).join(texts(corpus).select("doc_id", "source"), "doc_id").collect())


def test_languages_of_held_out_texts(texts, corpus):
    found = {r.doc_id: r for r in language_id.identify_languages(texts(corpus), F.col("doc_id") % 4 != 0).collect()}
    assert all(found[i].language == lang for i, _, _, lang in corpus if i < 200 and i % 4 == 0)
    assert all(found[i].language == "und" and found[i].score == 0 for i in (200, 201, 202, 204))


def test_language_model_beats_word_counts_on_held_out_texts(texts, corpus):
    rows = {r.doc_id: r for r in language_model.score_texts(texts(corpus), F.col("doc_id") % 4 != 0).collect()}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None] for i, t, _, _ in corpus}
    seen = collections.Counter(w for i, ws in words.items() if i % 4 for w in ws)
    for i, ws in words.items():
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(ws), sum(w in seen for w in ws), sum(seen.values()))
        base = sum(math.log10((seen[w] + 1) / (sum(seen.values()) + len(seen) + 1)) for w in ws)
        assert math.isclose(rows[i].base_score, base, rel_tol=1e-9)
    held = [r for i, r in rows.items() if i % 4 == 0]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


@pytest.mark.parametrize("shards", [8, 100_000])
def test_words_are_dealt_to_any_number_of_shards(shards):
    keys = np.random.default_rng(3).integers(0, 1 << 63, 5000).astype(np.uint64)
    dealt = language_model.by_shard(keys, shards)
    assert sorted(np.concatenate([x for _, x in dealt])) == list(range(len(keys))) and len({k for k, _ in dealt}) == len(dealt)
    assert all((language_model.shard_of(keys[x], shards) == k).all() and (np.diff(x) > 0).all() for k, x in dealt)
    assert language_model.by_shard(keys[:0], shards) == []


def test_models_learn_from_long_texts_and_rows_without_ids(texts, corpus):
    long = [(None, " ".join([t] * (1 + 25_000 // len(t))), s, lang) for _, t, s, lang in corpus[:40]]
    short = [(1, t, s, lang) for _, t, s, lang in corpus[40:80]]
    learn = F.col("doc_id").isNull()
    found = language_id.identify_languages(texts(long + short), learn).where("doc_id = 1").collect()
    assert collections.Counter(r.language for r in found) == collections.Counter(lang for *_, lang in short)
    scores = language_model.score_texts(texts(long + short), learn).collect()
    assert len(scores) == 80 and all(r.score < 0 for r in scores)


def test_quality_learns_from_labels_and_scores_empty_texts(spark, texts, corpus):
    junk = [(i + 1000, re.sub(" ", "!!! ", t).upper(), s, lang) for i, t, s, lang in corpus[:80]]
    labels = spark.createDataFrame([(r[0], int(r[0] < 1000)) for r in corpus + junk] + [(5, None), (None, 1)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(texts(corpus + junk), labels, F.col("doc_id") % 4 != 0).collect()}
    assert len(scores) == len(corpus + junk) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.5) == (i < 1000) for i in scores if i % 4 == 0 and (i < 160 or i >= 1000))


def test_empty_tables(spark, texts):
    none = texts([(1, "a")]).where("doc_id = 0")
    labels, benchmark = none.select("doc_id", F.lit(1).alias("quality")), none.select(F.col("doc_id").alias("item_id"), "text")
    every = F.lit(True)
    for result in (exact_dedup.drop_duplicates(none), near_duplicates(none), contamination(none, benchmark), mix_sources(none),
                   language_id.identify_languages(none, every), language_model.score_texts(none, every), quality.score_quality(none, labels, every)):
        assert result.count() == 0
    assert contamination(texts([(1, "a")]), benchmark).first().n_words == 1
    assert language_id.identify_languages(texts([(1, "a")]), every).first().language == "und"


def test_near_duplicates_with_missing_and_repeated_ids(texts):
    """A text without an id links no others; texts that share an id link by their own words."""
    words = [f"w{i}" for i in range(60)]
    near = lambda k: " ".join([*words[:k], "x", *words[k + 1:]])
    rows = [(5, near(0)), (5, "something else entirely here"), (9, near(59)), (None, near(0)), (None, "no id at all"), (7, near(0))]
    got = near_duplicates(texts(rows), width=4, percent=80)
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in got.collect()) == [(0, 1, 0), (0, 57, 5), (5, 1, 5), (5, 57, 5), (7, 57, 5), (9, 57, 5)]
