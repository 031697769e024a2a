"""Byte-pair encoding and decoding of whole texts with a public tokenizer file.

White space never ends up inside a token, so a text is encoded run by run
between white space, and each distinct run once per task. A run too long for
that is halved until its pieces are short; the pieces of all long runs are
encoded together, and neighbours are joined pairwise, up a tree. Around each
join a window is encoded anew and grown until its tokens agree with those on
both sides, which makes the joined tokens exactly those of the whole run.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.session import ship_package

# Characters of a run above which it is cut into pieces of at most that many.
PIECE_CHARS = 4096
# Characters on either side of a join that are encoded anew at first.
WINDOW_CHARS = 64
# Consecutive equal tokens that count as agreement.
AGREEING_TOKENS = 3
# Distinct runs whose tokens a task remembers; beyond that it starts afresh.
REMEMBERED_RUNS = 300_000
# Runs encoded in one call; the library's results are large.
RUNS_AT_ONCE = 2048

Token = tuple[int, int, int]  # id, first character, end


@lru_cache(maxsize=2)
def load_tokenizer(definition: str):
    """Tokenizer of a JSON definition, without truncation and padding."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def read_definition(tokenizer_file: str) -> str:
    """The tokenizer file's JSON, for the tasks; only the calling process reads it."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return file.read()


def _tokens(encoding, offset: int) -> list[Token]:
    return [(i, a + offset, b + offset) for i, (a, b) in zip(encoding.ids, encoding.offsets)]


def _agreement(side: list[Token], window: list[Token], first: int, end: int) -> tuple[int, int] | None:
    """Where both lists go on with the same tokens, starting within first..end.

    Only tokens that begin a character count as a start: a character may take
    several tokens, which all carry its position.
    """
    starts: dict[int, int] = {}
    for at, token in enumerate(side):
        starts.setdefault(token[1], at)
    previous = -1
    for at, token in enumerate(window):
        if token[1] != previous and first <= token[1] and token[2] <= end:
            other = starts.get(token[1])
            if other is not None:
                mine = window[at : at + AGREEING_TOKENS]
                if mine == side[other : other + AGREEING_TOKENS] and len(mine) == AGREEING_TOKENS and mine[-1][2] <= end:
                    return other, at
        previous = token[1]
    return None


def join_tokens(tokenizer, run: str, left: list[Token], right: list[Token], start: int, cut: int, end: int) -> list[Token]:
    """Tokens of run[start:end] from those of its parts before and after `cut`."""
    reach = WINDOW_CHARS
    while True:
        low, high = max(start, cut - reach), min(end, cut + reach)
        window = _tokens(tokenizer.encode(run[low:high], add_special_tokens=False), low)
        before = (0, 0) if low == start else _agreement(left, window, low, cut)
        after = (len(right), len(window)) if high == end else _agreement(right, window, cut, high)
        if before and after:
            return left[: before[0]] + window[before[1] : after[1]] + right[after[0] :]
        reach *= 2


def encode_long_runs(tokenizer, runs: list[str], piece_chars: int = PIECE_CHARS) -> list[list[int]]:
    """Token ids of runs without white space, encoded as trees of pieces."""
    cuts = []
    for run in runs:
        points = [0, len(run)]
        while max(b - a for a, b in zip(points, points[1:])) > piece_chars:
            points = sorted({*points, *((a + b) // 2 for a, b in zip(points, points[1:]))})
        cuts.append(points)
    pieces = [run[a:b] for run, points in zip(runs, cuts) for a, b in zip(points, points[1:])]
    encodings = iter(tokenizer.encode_batch(pieces, add_special_tokens=False))
    result = []
    for run, points in zip(runs, cuts):
        parts = [(a, b, _tokens(next(encodings), a)) for a, b in zip(points, points[1:])]
        while len(parts) > 1:
            joined = [
                (a, b, join_tokens(tokenizer, run, left, right, a, cut, b))
                for (a, cut, left), (_, b, right) in zip(parts[::2], parts[1::2])
            ]
            parts = joined + parts[len(joined) * 2 :]
        result.append([token[0] for token in parts[0][2]])
    return result


def _runs(text: str | None) -> list[str]:
    """Runs between spaces and line feeds; other white space stays inside them."""
    return [run for run in text.replace("\n", " ").split(" ") if run] if text else []


def encode_runs(tokenizer, runs: list[str]) -> list[bytes]:
    """Token ids of each run as packed 32-bit integers."""
    short = [run for run in runs if len(run) <= PIECE_CHARS]
    long = [run for run in runs if len(run) > PIECE_CHARS]
    ids = dict(zip(short, (e.ids for e in tokenizer.encode_batch_fast(short, add_special_tokens=False))))
    ids.update(zip(long, encode_long_runs(tokenizer, long)))
    return [np.array(ids[run], "<i4").tobytes() for run in runs]


def _encode_batches(batches: Iterator[pa.RecordBatch], definition: str, decoded: str | None) -> Iterator[pa.RecordBatch]:
    tokenizer = load_tokenizer(definition)
    known: dict[str, bytes] = {}
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            texts = [_runs(text) for text in part.column(1).to_pylist()]
            if len(known) > REMEMBERED_RUNS:
                known.clear()
            new = list({run for text in texts for run in text}.difference(known))
            for first in range(0, len(new), RUNS_AT_ONCE):
                runs = new[first : first + RUNS_AT_ONCE]
                known.update(zip(runs, encode_runs(tokenizer, runs)))
            packed = [b"".join(map(known.__getitem__, text)) for text in texts]
            offsets = np.cumsum([0, *(len(p) // 4 for p in packed)])
            values = pa.array(np.frombuffer(b"".join(packed), "<i4"))
            ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
            columns = {batch.schema.names[0]: part.column(0), "ids": ids}
            if decoded:
                columns[decoded] = decode_arrays(ids, definition)
            yield pa.RecordBatch.from_pydict(columns)


def encode_texts(
    docs: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    decoded: str | None = None,
) -> DataFrame:
    """Token ids of every text: the id column and `ids` (array of int).

    One row per input row, without special tokens, truncation or padding.
    Null, empty and blank texts have no tokens. `decoded` names a third column
    for the text that the ids decode to.
    """
    ship_package(docs.sparkSession)
    definition = read_definition(tokenizer_file)
    narrow = docs.select(F.col(id_column), F.col(text_column))
    schema = f"`{id_column}` {narrow.schema[0].dataType.simpleString()}, ids array<int>"
    schema += f", `{decoded}` string" if decoded else ""
    return narrow.mapInArrow(lambda batches: _encode_batches(batches, definition, decoded), schema)


def decode_arrays(arrays: pa.ListArray, definition: str) -> pa.Array:
    """Texts of arrays of token ids, special tokens included.

    A tokenizer without a decoder of its own joins its tokens by a space.
    """
    tokenizer = load_tokenizer(definition)
    if tokenizer.decoder is not None:
        ids = arrays.to_pylist()
        return pa.array([None if a is None else tokenizer.decode(a, skip_special_tokens=False) for a in ids], pa.string())
    tokens, ends = _token_texts(definition), arrays.offsets.to_pylist()
    values, valid = arrays.values.to_numpy(zero_copy_only=False), arrays.is_valid().to_pylist()
    return pa.array(
        [
            " ".join(map(tokens.__getitem__, values[a:b].tolist())) if there else None
            for a, b, there in zip(ends, ends[1:], valid)
        ],
        pa.string(),
    )


def decoded_column(ids: str, tokenizer_file: str):
    """Column expression: text of an array of token ids (null for a null array)."""
    definition = read_definition(tokenizer_file)

    @F.arrow_udf("string")
    def decode(arrays: pa.Array) -> pa.Array:
        return decode_arrays(arrays, definition)

    return decode(F.col(ids))


@lru_cache(maxsize=2)
def _token_texts(definition: str) -> dict[int, str]:
    vocabulary = load_tokenizer(definition).get_vocab(with_added_tokens=True)
    return {number: token for token, number in vocabulary.items()}
