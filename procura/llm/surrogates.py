"""Replacing personal data by keyed surrogates of the same type and format."""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.llm.tables import stored
from procura.llm.text_batches import slices

#: Titles that come before a name, by the gender they show; (?i) isn't used, as case tells a name.
TITLES = {"female": "Mrs|Ms|Miss|Mme|Madame|Frau|Sra|Señora|Doña|Госпожа|Г-жа", "male": "Mr|Monsieur|Herr|Sr|Señor|Don|Господин|Г-н"}
LOWER = "".join(filter(str.islower, map(chr, range(0x2000))))
CAPITAL, LETTER = rf"[^\W\d_{LOWER}]", r"[^\W\d_]"
#: Apostrophes and hyphens join letters, but an English genitive isn't part of the name.
INNER = rf"['’](?![sS]\b)(?={LETTER})"
NAME = rf"{CAPITAL}(?:{LETTER}|{INNER}|-(?={LETTER}))+"
#: Small words within a name, which stay as they are.
PARTICLE = r"(?:(?:de(?: l[ao]s?)?|del|y|da|das|dos?|di|du|van(?: de[nr]?)?|von(?: de[rm])?|zu|ter|bin)[ \xa0]|d['’])"
#: After a title and perhaps a degree: names and initials. Two names in a row may have a title between them, which isn't a name.
FULL_NAME = (rf"(?:{NAME}|{PARTICLE}{NAME}|{CAPITAL}\b\.?)"
             rf"(?:(?:[ \xa0]|(?<=\.)-?)(?!(?:{'|'.join(TITLES.values())})\b){PARTICLE}?(?!(?:{'|'.join(TITLES.values())})\b)(?:{NAME}|{CAPITAL}(?:\.|(?=[ \xa0]{CAPITAL}))))*")
NAME_PART = re.compile(rf"(?:(?<!{LETTER}){CAPITAL}|(?<=-){LETTER})(?:{LETTER}|{INNER})*")
ENTITIES = re.compile("|".join([
    r"(?P<email>[\w.+-]{1,64}@[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,})",
    # Letters with digits: long ones may have hyphens, shorter ones are no account numbers.
    r"(?P<secret>\b(?=[A-Za-z_-]*\d)(?:[A-Za-z0-9_-]{32,}|(?=\d*[A-Za-z])(?![A-Z]{2}\d{2}[A-Z0-9]*\b)[A-Za-z0-9]{20,31})\b)",
    r"(?P<iban>\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b)",
    r"(?P<ip>\b(?:\d{1,3}\.){3}\d{1,3}\b)",
    r"(?P<card>\b\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}\b)",
    r"(?P<phone>(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\b\d{2,4}[ .-])\d{2,4}[ .-]\d{2,4}(?:[ .-]\d{2,4})?\b|\+\d{8,15}\b)",
    *(rf"(?:\b(?:{titles})\.?[ \xa0](?:(?:Dra?|Prof|Ing|Lic)\.?[ \xa0])*)(?P<{gender}>{FULL_NAME})" for gender, titles in TITLES.items())]))
HINT = re.compile("|".join(["[0-9@]", *TITLES.values()]))
SYLLABLES = {"latin": ("ba be do fa ga ja ka la le lo ma mi na no pa ra re ri ro sa so ta ti va vi".split(), "na", "n"),
             "cyrillic": ("ба бе до фа га жа ка ла ле ло ма ми на но па ра ре ри ро са со та ти ва ви".split(), "на", "н")}


def name_identity(name: str) -> str:
    return name.casefold().replace("’", "'")


def entities(text: str) -> list[tuple[int, int, str, str]]:
    """Begin, end, kind and identity of what is found, in order. Two spellings of one number, or two cases of one address, have one identity.

    A name found after a title is found in the rest of the text too. It has one
    kind in the whole text, so that it keeps referring to the same person.
    """
    places, kinds = [], {}
    for found in ENTITIES.finditer(text) if HINT.search(text) else ():
        kind = found.lastgroup
        begin, value = found.start(kind), found[kind]
        if kind in TITLES:
            parts = [*NAME_PART.finditer(value)]
            given = next((p for p in parts if len(p[0]) > 1), None)  # shows the gender if more words follow; a surname doesn't
            given = given if given and re.search("[ \xa0]", value[given.end():]) else None
            for part in parts:
                identity, is_kind = name_identity(part[0]), f"{kind} name" if part is given else "name" if len(part[0]) > 1 else "initial"
                places.append((begin + part.start(), begin + part.end(), is_kind, identity))
                if is_kind != "initial" and kinds.get(identity, "name") == "name":
                    kinds[identity] = is_kind
        elif kind != "phone" or sum(map(str.isdigit, value)) >= 9:  # shorter ones may be dates
            places.append((begin, found.end(kind), kind, value.casefold() if kind in ("email", "secret") else re.sub(r"[^0-9A-Z.]" if kind == "ip" else r"[^0-9A-Z]", "", value)))
    if not kinds:
        return places
    every, at = [], 0
    for place in [*places, (len(text), len(text), "", "")]:
        every += [(m.start(), m.end(), "name", name_identity(m[0])) for m in NAME_PART.finditer(text, at, place[0])
                  if not m[0].islower() and name_identity(m[0]) in kinds]
        every.append(place)
        at = place[1]
    return [(begin, end, kinds.get(identity, kind) if kind == "name" else kind, identity) for begin, end, kind, identity in every[:-1]]


def family(kind: str) -> str:
    """Kinds whose surrogates could be taken for each other: all those of names are one family."""
    return "name" if kind.endswith("name") else kind


def next_letters(key: bytes, alphabet: str) -> dict[str, str]:
    """A keyed circle of all letters: each has another one as its surrogate, and no two have the same."""
    circle = sorted(alphabet, key=lambda letter: hmac.digest(key, f"initial\n{letter}".encode(), "sha256"))
    return dict(zip(circle, circle[1:] + circle[:1]))


def surrogate(kind: str, identity: str, key: bytes, attempt: int) -> str:
    """What replaces an identity: the same types of characters, drawn by a keyed hash; a valid address or card number stays one."""
    if kind == "initial":
        alphabet = "абвгдежзиклмнопрстуфхцчшщэюя" if re.match("[а-яё]", identity) else "abcdefghijklmnopqrstuvwxyz"
        return next_letters(key, alphabet if identity in alphabet else alphabet + identity)[identity].upper()
    stream = hashlib.shake_256(hmac.digest(key, f"{kind}\n{identity}\n{attempt}".encode(), "sha256")).digest(2 * len(identity) + 16)
    if kind.endswith("name"):
        syllables, female, male = SYLLABLES["cyrillic" if re.match("[а-яё]", identity) else "latin"]
        stem = "".join(syllables[b % len(syllables)] for b in stream[: 2 + attempt // 4 + len(identity) // 4])
        return stem + {"female name": female, "male name": male}.get(kind, "")
    if kind == "ip":
        return ".".join(str(1 + b % 254) for b in stream[:4])
    keep = identity.rfind(".") if kind == "email" else len(identity)
    draw = identity[:2] if kind == "iban" else ""  # the country stays
    for c, b in zip(identity[len(draw): keep], stream):
        draw += str(b % 10 if draw else 1 + b % 9) if c.isdigit() else chr(97 + b % 26) if c.islower() else chr(65 + b % 26) if c.isupper() else c
    if kind == "card" and luhn(identity) == 0:
        draw = draw[:-1] + "0"
        draw = draw[:-1] + str(-luhn(draw) % 10)
    return draw + identity[keep:]


def luhn(digits: str) -> int:
    """The check sum of a card number, 0 if it is valid."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def in_format(value: str, drawn: str, kind: str) -> str:
    """Lay the surrogate out as ``value`` was: its separators and its upper case."""
    if kind.endswith("name"):
        return drawn.upper() if value.isupper() and len(value) > 1 else drawn if value.islower() else drawn.capitalize()
    if kind in ("ip", "initial"):
        return drawn
    letters = iter(drawn)
    if kind in ("email", "secret"):
        return "".join(c.upper() if v.isupper() else c for v, c in zip(value, letters))
    return "".join(next(letters) if v.isdigit() or v.isupper() else v for v in value)


def replace_personal_data(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace e-mail and IP addresses, phone, card and account numbers, secrets, and names in every whole text.

    A name is known by a title before it, and is replaced wherever the same text
    has it: all its words and initials, but not small words such as "de la".

    The same identity gets the same surrogate in all texts, in any spelling;
    without ``key`` it can't be traced back. A name keeps its script and, if it
    comes before a surname anywhere, the title's gender. Different identities, names
    of all kinds together, get different surrogates, and none, but for initials, is a
    real identity: all distinct ones are checked together, and those that collide draw
    again until none does. Ids may be missing or repeated.

    Returns ``id_col``, ``text`` (null stays null) and ``replaced``, how many
    places were replaced.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    row = F.md5(F.concat_ws("\n", F.col("id").cast("string"), "text"))  # rows with one key have one text, so they share all redraws
    kind = texts.schema["id"].dataType.simpleString()

    def find(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows):
            found = [(i, *e) for i, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) if text
                     for e in {(kind, identity) for _, _, kind, identity in entities(text) if kind != "initial"}]
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.string()) for column in (
                [f[0] for f in found], [family(f[1]) for f in found], [f[1] for f in found], [f[2] for f in found])], ["row", "family", "kind", "identity"])

    draw = F.udf(lambda kind, identity, attempt: surrogate(kind, identity, key, attempt), "string")
    seen = stored(texts.where(F.col("text").isNotNull()).select(row.alias("row"), "text")
                  .mapInArrow(find, "row string, family string, kind string, identity string"), "personal-data")
    known = seen.groupBy("family", "identity").agg(F.min("kind").alias("kind"))  # a given name's gender comes before a plain name
    drawn = stored(known.withColumn("attempt", F.lit(0)).withColumn("drawn", draw("kind", "identity", "attempt")), "surrogates")
    while True:
        real = known.select("family", F.col("identity").alias("drawn"), F.lit(True).alias("real"))
        taken = drawn.groupBy("family", "drawn").agg(F.min("identity").alias("owner"), F.count(F.lit(1)).alias("users")) \
            .join(real, ["family", "drawn"], "left").where((F.col("users") > 1) | F.col("real"))
        again = stored(drawn.join(taken, ["family", "drawn"]).where(F.col("real") | (F.col("identity") != F.col("owner")))
                       .select("family", "identity"), "collisions")
        if again.isEmpty():
            break
        more = drawn.join(again.withColumn("again", F.lit(1)), ["family", "identity"], "left") \
            .select("family", "identity", "kind", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt"))
        drawn = stored(more.withColumn("drawn", draw("kind", "identity", "attempt")), "surrogates")

    final = drawn.select("family", "identity", F.col("kind").alias("final_kind"), "attempt")
    later = seen.join(final, ["family", "identity"]).where((F.col("attempt") > 0) | (F.col("kind") != F.col("final_kind"))).groupBy("row").agg(
        F.map_from_entries(F.collect_set(F.struct(F.concat_ws("\n", "family", "identity"), F.struct("final_kind", "attempt")))).alias("changes"))

    def rewrite(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows):
            done = []
            for text, changes in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                out, at, changes, places = [], 0, dict(changes or ()), 0
                for begin, end, kind, identity in entities(text or ""):
                    change = changes.get(f"{family(kind)}\n{identity}", {"final_kind": kind, "attempt": 0})
                    new = surrogate(change["final_kind"], identity, key, change["attempt"])
                    out += [text[at:begin], in_format(text[begin:end], new, kind)]
                    at, places = end, places + 1
                done.append(("".join(out) + text[at:] if places else text, places))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], pa.int32())],
                                             ["id", "text", "replaced"])

    return texts.withColumn("row", row).join(stored(later, "repeated-draws"), "row", "left").select("id", "text", "changes") \
        .mapInArrow(rewrite, f"id {kind}, text string, replaced int").withColumnRenamed("id", id_col)
