"""Sets of words as bitmaps of one fixed size, small enough to send to every task.

A word belongs to the slot that its hash names. A set may seem to hold a word
that shares a slot with a member, never the other way round, so the bitmap can
drop rows early and the exact test follows on fewer rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^27 bits are 16 MB; Spark aggregates them in bitmaps of 32,768.
SLOT_BITS, BITMAP_SLOTS = 27, 32768
SEED = 42  # of Spark's xxhash64


def hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        (xxhash.xxh64_intdigest(word, SEED) for word in words.cast(pa.binary()).to_pylist()), np.uint64, len(words)
    )


def slots_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


def slot_column(word: Column | str) -> Column:
    """The same slot for a string column."""
    return F.shiftrightunsigned(F.xxhash64(word), 64 - SLOT_BITS).cast("int")


def slot_set(members: DataFrame) -> np.ndarray:
    """Bitmap of the `slot` column, gathered as `2 ** SLOT_BITS` bits at most."""
    place = F.col("slot") + 1
    maps = members.groupBy(F.bitmap_bucket_number(place).alias("number")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    found = np.zeros((2**SLOT_BITS // BITMAP_SLOTS, BITMAP_SLOTS // 8), np.uint8)
    for number, bits in maps.collect():
        found[number - 1] = np.frombuffer(bits, np.uint8)
    return found.ravel()


def in_set(bitmap: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bitmap[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)
