"""Fingerprints of whole documents by consistent weighted sampling.

A document is a set of words, each weighted by how often it occurs. For every
sample, each word gets a random value that depends on the word and its weight
alone, drawn from gamma distributions such that two documents choose the same
word at the same level with a probability equal to their generalised Jaccard
similarity: the sum of the smaller weights over the sum of the larger ones. A
fingerprint keeps one byte of what each sample chose, so the share of equal
bytes estimates the similarity, with a standard error of at most 0.063 for 64
samples.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelake.llm.text import fresh_name, split_words, text_blocks
from wagelake.session import ship_package

SAMPLES = 64
# Texts are worked off in blocks of about so many bytes, which bounds memory.
BLOCK_BYTES = 1 << 21
SLICE = 1 << 14


def _gamma_quantiles(bits: int) -> np.ndarray:
    """Values of Gamma(2, 1) at 2^bits evenly spread shares of its distribution."""
    values = np.geomspace(1e-6, 60, 1 << 18)
    below = -np.expm1(-values) - values * np.exp(-values)
    return np.interp((np.arange(1 << bits) + 0.5) / (1 << bits), below, values)


R = _gamma_quantiles(16).astype(np.float32)
LOG_C = np.log(_gamma_quantiles(18)).astype(np.float32)


def _choices(words: np.ndarray, log_weights: np.ndarray, sample: int) -> np.ndarray:
    """One number per word and weight; the smallest of a document is its choice.

    The high half orders the words, the low half names the word and the level
    that its weight reaches. With r and c from Gamma(2, 1) and b from [0, 1),
    the level is t = floor(ln(weight) / r + b), and ln(c) - r * (t - b + 1)
    the order. All three come from a hash of the word for this sample.
    """
    bits = words * np.uint64(xxhash.xxh64_intdigest(b"sample", sample) | 1)
    bits ^= bits >> np.uint64(32)
    bits *= np.uint64(0xD6E8FEB86659FD93)
    r = R.take((bits >> np.uint64(48)).view(np.int64), mode="wrap")
    b = (bits >> np.uint64(32)).astype(np.uint16).astype(np.float32) / np.float32(65536)
    level = np.floor(log_weights / r + b)
    log_c = LOG_C.take((bits >> np.uint64(14)).view(np.int64) & (len(LOG_C) - 1), mode="wrap")
    order = (log_c - r * (level - b + 1)).view(np.int32)
    order ^= (order >> 31) & 0x7FFFFFFF  # floats compare like these integers
    bits += level.astype(np.int64).view(np.uint64)
    bits *= np.uint64(0x9E3779B97F4A7C15)
    return (order.astype(np.int64) << 32) | (bits >> np.uint64(32)).view(np.int64)


def fingerprint_texts(texts: pa.Array, samples: int = SAMPLES) -> np.ndarray:
    """One row of `samples` bytes per text. Texts without words, null ones
    included, get zeros."""
    found = np.zeros((len(texts), samples), np.uint8)
    words = split_words(texts)
    if not len(words.codes):
        return found
    pairs, counts = np.unique(words.rows * len(words.vocabulary) + words.codes, return_counts=True)
    rows, codes = np.divmod(pairs, len(words.vocabulary))
    # Values depend on word and weight alone, so each combination is drawn once for the block.
    kinds, kind = np.unique(codes * (counts.max() + 1) + counts, return_inverse=True)
    code, weight = np.divmod(kinds, counts.max() + 1)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, words.vocabulary.cast(pa.binary()).to_pylist()), np.uint64, len(words.vocabulary)
    )[code]
    log_weights = np.log(weight).astype(np.float32)
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    values, drawn = np.empty(len(kinds), np.int64), np.empty(len(kind), np.int64)
    for sample in range(samples):
        for at in range(0, len(kinds), SLICE):  # temporary arrays stay in the processor's cache
            values[at : at + SLICE] = _choices(hashes[at : at + SLICE], log_weights[at : at + SLICE], sample)
        values.take(kind, out=drawn, mode="wrap")
        found[rows[starts], sample] = np.minimum.reduceat(drawn, starts) >> 24 & 0xFF
    return found


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Estimated similarity (0 to 1) of the texts behind rows of fingerprints.

    One byte in 256 is equal by chance, which is taken off. Texts without words
    are alike, and unlike all others.
    """
    share = (one == other).mean(axis=1)
    share = np.clip((share - 1 / 256) / (1 - 1 / 256), 0, 1)
    return np.where(one.any(axis=1) == other.any(axis=1), share, 0.0)


def likeness_column(one: Column | str, other: Column | str) -> Column:
    """Estimated similarity of two columns of fingerprints; null where one is null."""

    @F.arrow_udf("double")
    def compare(one: pa.Array, other: pa.Array) -> pa.Array:
        known = np.flatnonzero(pc.and_(one.is_valid(), other.is_valid()).to_numpy(zero_copy_only=False))
        found = np.full(len(one), np.nan)
        if len(known):
            sides = [bytes.fromhex("".join(side.take(pa.array(known)).to_pylist())) for side in (one, other)]
            found[known] = likeness(*(np.frombuffer(side, np.uint8).reshape(len(known), -1) for side in sides))
        return pa.array(found, from_pandas=True)

    return compare(one, other)


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """`docs` with a fingerprint of each whole text, two hex digits per sample.

    `columns` maps text columns to the new columns. Equal texts have equal
    fingerprints, also across columns; a null text counts as empty. The texts of
    a row are worked off together, since versions of a text share their words.
    """
    ship_package(docs.sparkSession)
    names = list(columns.values())

    @F.arrow_udf(", ".join(f"f{i} string" for i in range(len(names))))
    def fingerprints(*texts: pa.Array) -> pa.Array:
        found: list[list[str]] = [[] for _ in texts]
        rows = pa.RecordBatch.from_arrays(list(texts), names=[f"f{i}" for i in range(len(texts))])
        for block in text_blocks(iter([rows]), 0, BLOCK_BYTES):
            values = fingerprint_texts(pa.concat_arrays(block.columns))
            for i, column in enumerate(found):
                column += [value.tobytes().hex() for value in values[i * len(block) : (i + 1) * len(block)]]
        return pa.StructArray.from_arrays([pa.array(column, pa.string()) for column in found], [f"f{i}" for i in range(len(found))])

    # The temporary column gets a name that no column of the table has.
    made = fresh_name(docs, "fingerprints")
    docs = docs.withColumn(made, fingerprints(*columns))
    return docs.withColumns({name: F.col(made)[f"f{i}"] for i, name in enumerate(names)}).drop(made)
