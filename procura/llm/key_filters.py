"""Fixed-size filters that tell which 64-bit keys a large table may hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_filter(keys: DataFrame, bits_per_key: int = 32, max_bytes: int = 16 << 20) -> np.ndarray:
    """A bitmap of the ``key`` column (long), of ``max_bytes`` at most, so it may be sent to every task.

    It never denies a key that is there. Tables that outgrow it only make it
    wave more keys through that aren't.
    """
    slots = 1 << int(np.clip(np.ceil(np.log2(bits_per_key * max(1, keys.count()))), 15, np.log2(max_bytes * 8)))
    slot = F.col("key").bitwiseAND(F.lit(slots - 1)) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    found = np.zeros(slots // 8, np.uint8)
    for part, bits in parts.collect():
        found[(part - 1) * len(bits): part * len(bits)] = np.frombuffer(bits, np.uint8)
    return found


def may_hold(found: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys & np.uint64(len(found) * 8 - 1)
    return (found[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 != 0
