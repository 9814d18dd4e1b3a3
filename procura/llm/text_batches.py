"""Words of whole Arrow columns of text as numpy arrays, without a Python object for each word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORDS_AT_ONCE = 1 << 17


def byte_classes(separators: bytes) -> np.ndarray:
    """For each byte of UTF-8: 0 if it separates words, else itself with A-Z in lower case."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[list(separators)] = 0
    return table


#: Words end at ASCII white space only.
SPACED = byte_classes(bytes([0x20, *range(0x09, 0x0E)]))
#: Words end at every ASCII character but letters and digits.
ALPHANUMERIC = byte_classes(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def slices(batches: Iterator[pa.RecordBatch], text: int = 1, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that column ``text`` holds at most ``max_bytes`` at a time, or one row."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(size):
            stop = int(np.searchsorted(size, (size[at - 1] if at else 0) + max_bytes, "right"))
            stop = max(stop, at + 1)
            yield batch.slice(at, stop - at)
            at = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of bytes, and where each begins, with the end of the last; a null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of each word in ``data``, and the number of the first word of each text, with their total."""
    inside = classes[data] != 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # words of neighbouring texts may touch
    first[edges] |= inside[edges]
    last[edges - 1] |= inside[edges - 1]
    begins, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return begins, ends, np.searchsorted(begins, offsets)


def cut_out(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, classes: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The spans of ``data``, which don't overlap, as one Arrow column of their classes of bytes."""
    edge = np.zeros(len(data) + 1, np.int8)
    edge[begins] += 1
    edge[ends] -= 1
    bounds = np.concatenate([[0], np.cumsum(ends - begins)]).astype(np.int64)
    return pa.Array.from_buffers(kind, len(begins), [None, pa.py_buffer(bounds), pa.py_buffer(classes[data[np.cumsum(edge[:-1]) > 0]])])


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the SplitMix64 generator)."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def span_keys(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``data``, equal where the spans' classes of bytes are.

    A polynomial over the bytes, from differences of running sums; works in
    parts, so memory follows the words at hand, not the whole text.
    """
    base = 0x9E3779B97F4A7C15
    value = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(base))[classes]
    keys = np.empty(len(begins), np.uint64)
    power = inverse = np.zeros(0, np.uint64)
    for at in range(0, len(begins), WORDS_AT_ONCE):
        b, e = begins[at: at + WORDS_AT_ONCE], ends[at: at + WORDS_AT_ONCE]
        low, high = int(b.min()), int(e.max())
        if len(power) < high - low:
            power = np.cumprod(np.full(high - low, base, np.uint64))
            inverse = np.cumprod(np.full(high - low, pow(base, -1, 1 << 64), np.uint64))
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(value[data[low:high]] * power[: high - low], out=total[1:])
        keys[at: at + WORDS_AT_ONCE] = (total[e - low] - total[b - low]) * inverse[np.minimum(b - low, len(inverse) - 1)]
    return mixed(keys + (ends - begins).astype(np.uint64))
