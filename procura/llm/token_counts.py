"""Token counts that follow edits: a segment tree over each text, of which an edit re-encodes only what it touches."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.llm.text_batches import slices

#: How byte-level BPE vocabularies of this family cut text before merging: contractions, words, numbers, symbols, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 128


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """A vocabulary file with a token in base 64 and its rank on each line; by default the one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def counter(ranks: dict[bytes, int]) -> Callable[[str], int]:
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def parts_meet(text: str, at: int) -> bool:
    """Whether no token can cross ``at``, whatever lies beyond: a single space between two word characters begins a pre-token."""
    word = lambda c: c.isalnum() or c == "_"
    return 0 < at < len(text) - 1 and text[at] == " " and word(text[at - 1]) and word(text[at + 1])


class CountTree:
    """Tokens and characters of consecutive parts of a text, with the sums of all subtrees: node i has the children 2i and 2i + 1."""

    def __init__(self, tokens: np.ndarray, chars: np.ndarray):
        self.tokens, self.chars, self.leaves = tokens, chars, len(chars) // 2

    @classmethod
    def of(cls, text: str, count: Callable[[str], int]) -> CountTree:
        cuts = [0]
        at = text.find(" ", LEAF_CHARS)
        while at >= 0:
            if parts_meet(text, at):
                cuts.append(at)
                at += LEAF_CHARS
            at = text.find(" ", at + 1)
        cuts.append(len(text))
        leaves = 1 << (len(cuts) - 2).bit_length()
        tree = cls(np.zeros(2 * leaves, np.int32), np.zeros(2 * leaves, np.int32))
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            tree.tokens[leaves + i], tree.chars[leaves + i] = count(text[a:b]), b - a
        for sums in (tree.tokens, tree.chars):
            for node in range(leaves - 1, 0, -1):
                sums[node] = sums[2 * node] + sums[2 * node + 1]
        return tree

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place``, or the last one, and where it begins."""
        node, begin = 1, 0
        while node < self.leaves:
            node *= 2
            if place - begin >= self.chars[node] and self.chars[node + 1]:
                begin += int(self.chars[node])
                node += 1
        return node - self.leaves, begin

    def put(self, leaf: int, tokens: int, chars: int) -> None:
        node = leaf + self.leaves
        more_tokens, more_chars = tokens - self.tokens[node], chars - self.chars[node]
        while node:
            self.tokens[node] += more_tokens
            self.chars[node] += more_chars
            node //= 2

    def edit(self, text: str, at: int, remove: int, insert: str, count: Callable[[str], int]) -> tuple[str, int]:
        """Replace ``remove`` characters at ``at`` by ``insert``; returns the new text and how many characters were encoded."""
        at = min(max(at, 0), len(text))
        remove = min(max(remove, 0), len(text) - at)
        first, begin = self.leaf_at(at)
        last, end = self.leaf_at(at + remove)
        end += int(self.chars[last + self.leaves])
        longer = len(insert) - remove
        text = text[:at] + insert + text[at + remove:]
        while begin > 0 and not parts_meet(text, begin):
            first, begin = self.leaf_at(begin - 1)
        while end + longer < len(text) and not parts_meet(text, end + longer):
            last, start = self.leaf_at(end)
            end = start + int(self.chars[last + self.leaves])
        for leaf in range(first + 1, last + 1):
            self.put(leaf, 0, 0)
        self.put(first, count(text[begin: end + longer]), end + longer - begin)
        return text, end + longer - begin


def token_trees(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Count the tokens of every whole text: ``id_col``, ``text``, and its tree as ``tokens`` and ``chars``, to be stored.

    A null text is kept as an empty one.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    def build(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(ranks.value)
        for batch in slices(rows):
            trees = [CountTree.of(text, count) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array([x.tobytes() for x in sums], pa.binary()) for sums in (
                [t.tokens for t in trees], [t.chars for t in trees]))], ["id", "text", "tokens", "chars"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(build, f"id {kind}, text string, tokens binary, chars binary").withColumnRenamed("id", id_col)


def apply_edits(trees: DataFrame, id_col: str = "doc_id", edits_col: str = "edits", vocabulary: str | None = None) -> DataFrame:
    """Carry out each text's edits, in order, and bring its tree up to date.

    ``edits_col`` is an array of (``at``, ``remove``, ``insert``): from
    character ``at`` of the text as it then is, drop ``remove`` characters and
    put ``insert`` there. Values beyond the text are cut to it; null is no edit.
    Returns the columns of ``token_trees`` and ``tokens_before``,
    ``tokens_after`` and ``encoded_chars``, the characters that edits made it encode.
    """
    ranks = trees.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    rows = trees.select(F.col(id_col).alias("id"), "text", "tokens", "chars", F.col(edits_col).alias("edits"))

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(ranks.value)
        for batch in slices(batches):
            done = []
            for row in batch.select(["text", "tokens", "chars", "edits"]).to_pylist():
                tree = CountTree(*(np.frombuffer(row[k], np.int32).copy() for k in ("tokens", "chars")))
                text, before, encoded = row["text"], int(tree.tokens[1]), 0
                for edit in row["edits"] or []:
                    text, chars = tree.edit(text, edit["at"] or 0, edit["remove"] or 0, edit["insert"] or "", count)
                    encoded += chars
                done.append((text, tree.tokens.tobytes(), tree.chars.tobytes(), before, int(tree.tokens[1]), encoded))
            kinds = (pa.string(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([d[i] for d in done], k) for i, k in enumerate(kinds))],
                                             ["id", "text", "tokens", "chars", "tokens_before", "tokens_after", "encoded_chars"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(update, f"id {kind}, text string, tokens binary, chars binary, tokens_before long, tokens_after long, "
                                   "encoded_chars long").withColumnRenamed("id", id_col)
