from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from procura.llm import chat_examples, surrogates, token_counts
from procura.llm.chains import chain_sums


def test_chain_sums_equal_a_sum_over_all_paths():
    rng = np.random.default_rng(0)
    scores, bounds, start, move = rng.random((9, 3)), np.array([0, 4, 4, 5, 9]), rng.random(3), rng.random((3, 3))
    found, labels, steps = chain_sums(scores, bounds, start, move), np.zeros((9, 3)), np.zeros((3, 3))
    for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
        paths = {p: start[p[0]] * np.prod([move[s] for s in zip(p, p[1:])]) * np.prod([scores[a + i, x] for i, x in enumerate(p)])
                 for p in itertools.product(range(3), repeat=b - a) if p}
        total = sum(paths.values())
        assert found.log_sums[k] == pytest.approx(np.log(total) if paths else 0)
        for path, weight in paths.items():
            for i, x in enumerate(path):
                labels[a + i, x] += weight / total
            for s in zip(path, path[1:]):
                steps[s] += weight / total
    assert np.allclose(found.labels, labels) and np.allclose(found.steps, steps)


def test_chat_examples_train_each_reply_once_and_read_back(spark):
    # Made-up turns, some with the control strings of chat templates.
    odd = r"a\b <|end|> </s>[INST] <<SYS>> \<|turn|> <\| é"
    rows = [(1, 0, "system", odd), (1, 1, "user", None), (1, 2, "assistant", odd), (1, 3, "user", "more?"), (1, 4, "assistant", ""),
            (1, None, "user", "no turn"), (2, 0, "user", "alone"), (None, 1, None, "x")]
    examples = chat_examples.prefix_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    back = examples.withColumn("turns", chat_examples.read_turns(F.col("text"))).orderBy("conv_id", "example").collect()
    first = [r for r in back if r.conv_id == 1]
    turns = [(r[2] or "", r[3] or "") for r in rows[:6]]
    assert [[tuple(t) for t in r.turns] for r in first] == [turns[:3], turns[:5], turns]
    assert [r.text[r.loss_start:r.loss_end] if r.loss_end else None for r in first] == [spark.range(1).select(chat_examples.escape(F.lit(odd))).first()[0], "", None]
    assert len(back) == 5 and all(c not in first[0].text for c in ("</s>", "[INST]", "<<SYS>>"))


def test_surrogates_keep_type_format_and_identity(spark):
    # Made-up people, addresses and numbers.
    rows = [(1, "Mr. John Smith, Mrs. Anna Smith: +1 (743) 555-3824, jo@mail.example.com"), (2, "call +1 743 555 3824 or JO@mail.example.com on 2024-01-05"),
            (3, "card 4111 1111 1111 1111, host 10.1.2.3, Г-жа Анна Иванова"), (4, None), (5, "nothing here"), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in surrogates.replace_personal_data(docs, b"key").collect()}
    digits = lambda text: [c for c in text if c.isdigit()]
    assert got[4].text is None and got[5].text == "nothing here" and got[6].text == "" and got[2].replaced == 2 and "2024-01-05" in got[2].text
    assert got[1].text.split(":")[0].split()[2].rstrip(",") == got[1].text.split(":")[0].split()[5]  # the shared surname
    assert digits(got[1].text)[:11] == digits(got[2].text)[:11]
    card = got[3].text[5:24]
    assert card != "4111 1111 1111 1111" and card[4::5] == "   " and surrogates.luhn(card.replace(" ", "")) == 0
    assert "10.1.2.3" not in got[3].text and "Анна" not in got[3].text and got[3].text.split()[-1][0] > "А"


def test_surrogates_take_whole_names_and_their_other_mentions(spark):
    # Made-up people.
    rows = [(1, "Sr. Juan Carlos García López de la Cruz vino. García habló."), (2, "Mr. John F. Kennedy's car; KENNEDY, d'Kennedy."), (3, "Mr. O'Brien-Smith left. Smith and O’Brien.")]
    new = {r.doc_id: r for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), b"key").collect()}
    for i, names in ((1, "Juan Carlos García López Cruz"), (2, "John Kennedy KENNEDY F."), (3, "O'Brien Brien Smith")):
        assert not [name for name in names.split() if name in new[i].text]
    words = new[1].text.split()
    assert words[3] == words[9] and words[5:7] == ["de", "la"] and [new[i].replaced for i in (1, 2, 3)] == [6, 5, 4]
    assert new[2].text.split()[3].removesuffix("'s").upper() == new[2].text.split()[5].rstrip(",")


def test_surrogates_of_many_short_names_stay_distinct(spark):
    names = [a + b for a in "BCDFGHJKLMNPRSTV" for b in ("ao", "eu", "ia", "ou", "ei", "ua", "oe", "iu", "ae", "io")]
    docs = spark.createDataFrame([(i, f"Mr. {n}") for i, n in enumerate(names)], "doc_id long, text string")
    new = [r.text[4:] for r in surrogates.replace_personal_data(docs, b"key").collect()]
    assert len(set(new)) == len(names) and not set(new) & set(names)


@pytest.mark.parametrize("with_ids", [True, False])
def test_names_of_different_kinds_never_share_a_surrogate(spark, with_ids):
    # Made-up names: titles give them three kinds.
    names = [a + b + c for a in "BCDFGHJKLMNPRSTV" for b in ("ao", "eu", "ia", "ou", "ei", "ua", "oe", "iu", "ae", "io") for c in "lnr"]
    texts = [(i if with_ids else None, ("Mrs. {} Zyx", "Mr. {} Zyx", "Mr. {}")[i % 3].format(n)) for i, n in enumerate(names)]
    rows = surrogates.replace_personal_data(spark.createDataFrame(texts, "doc_id long, text string"), b"key").collect()
    new = [r.text.split()[1] for r in rows]
    assert len(set(new)) == len(names) and not set(new) & set(names)


def test_a_person_has_one_surrogate_with_and_without_a_first_name(spark):
    # Made-up people; the repeated and missing ids are on purpose.
    rows = [(1, "Mrs. Anna Smith"), (1, "Mrs. Anna"), (None, "Mr. Smith"), (None, None)]
    new = [r.text for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), b"key").collect() if r.text]
    whole = next(t for t in new if len(t.split()) == 3).split()
    assert f"Mrs. {whole[1]}" in new and f"Mr. {whole[2]}" in new


@pytest.mark.parametrize("text,kinds", [
    ("key AKQAIOSFODNN7EXAMPLE.", ["secret"]), ("DE89370400440532013000", ["iban"]), ("a state-of-the-art-in-2020 thing", []),
    ("internationalisations", []), ("12345678901234567890123", [])])  # made-up credentials
def test_secrets_are_found_among_long_words(text, kinds):
    assert [kind for _, _, kind, _ in surrogates.entities(text)] == kinds


def test_edits_leave_the_counts_of_a_full_encoding(spark):
    count, rng = token_counts.counter(token_counts.read_ranks()), random.Random(2)
    pieces = ["word", " ", "  ", "\n", "don't", " été", " 12", "...", " a b", "long" * 9]
    rows, wanted = [(-1, None, None)], {-1: (0, 0)}
    for i in range(60):
        text = new = "".join(rng.choices(pieces, [9, 9, 1, 1, 2, 2, 2, 1, 9, 1], k=rng.choice([0, 3, 400])))
        edits = [(rng.randrange(len(text) + 9), rng.choice([0, 3, 500]), rng.choice(["", " ", "x y " * 80, "'s"])) for _ in range(4)]
        for at, remove, insert in edits:
            new = new[:at] + insert + new[at + remove:]
        rows.append((i, text, edits))
        wanted[i] = (count(text), count(new))
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<at:int,remove:int,insert:string>>")
    trees = token_counts.token_trees(docs).join(docs.select("doc_id", "edits"), "doc_id")
    assert {r.doc_id: (r.tokens_before, r.tokens_after) for r in token_counts.apply_edits(trees).collect()} == wanted
