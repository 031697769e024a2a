"""Small text helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# A word is a run of characters other than space and the ASCII controls \t..\r.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def fresh_name(frame: DataFrame, name: str) -> str:
    """`name`, or a variation of it that no column of `frame` has in any case."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def byte_texts(texts: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string array, without decoding them."""
    return texts.cast(pa.binary()).to_pylist()


def lower_words(text: bytes | None) -> list[bytes]:
    """Words of a text with A-Z in lower case; none for a null text.

    Both methods of `bytes` touch ASCII only: `lower` changes A-Z, and `split`
    cuts at the six characters that end a word.
    """
    return text.lower().split() if text else []


@dataclass(frozen=True)
class BlockWords:
    """The words of a block of texts in order, as arrays of equal length."""

    vocabulary: pa.Array  # the distinct words
    codes: np.ndarray  # place of each word in the vocabulary
    rows: np.ndarray  # which text it stands in
    pieces: np.ndarray  # which piece it stands in; texts share no pieces


def split_words(texts: pa.Array, breaks: bytes = b"") -> BlockWords:
    """Words of whole texts with A-Z in lower case; a null text has none.

    Space and the ASCII controls \\t..\\r end a word, and so do the ASCII
    characters `breaks`, which end a piece too.
    """
    kinds = np.zeros(256, np.uint8)
    kinds[[0x20, *range(0x09, 0x0E)]] = 1
    kinds[list(breaks)] = 2
    lower = np.frombuffer(bytes(range(256)).lower(), np.uint8)

    texts = texts.cast(pa.binary()).fill_null(b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    kind = kinds[data]
    inside = kind == 0
    # A word begins where the character before is not part of it, or at the start of a text.
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    ends = ~inside
    ends[1:] |= begins[1:]
    ends = np.append(np.flatnonzero(ends[1:] & inside[:-1]) + 1, len(data))[: len(starts)]
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(lower[data[inside]])]
    ).dictionary_encode()
    rows = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, bounds)))
    pieces = np.searchsorted(np.flatnonzero(kind == 2), starts) + rows if breaks else rows
    return BlockWords(words.dictionary, words.indices.to_numpy().astype(np.int64), rows, pieces)


def text_blocks(batches: Iterator[pa.RecordBatch], column: int, size: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Rows in blocks whose texts take about `size` bytes; one text is never divided."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        block = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            if start < end:
                yield batch.slice(start, end - start)
