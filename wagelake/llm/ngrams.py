"""Language-model scores by deleted interpolation of word and word-pair counts.

The probability of a word after its predecessor is mixed from three estimates:
the pair's share among what follows the predecessor, the word's share of all
words, and an equal share for every word. The mixture weights depend on how
often the predecessor occurs, and are learned by expectation-maximisation on
counts from which the occurrence being predicted is deleted, so that every
training word serves as held-out data once.

Every task is told the words that make up at least one in 2^20 of all words,
which are 2^20 at most, with their counts. Each other word has a home task that
knows its count; pairs and texts meet at the home of the rarer word in a pair.
Only where both words of a pair are rare does a join bring in the count of the
predecessor. Pairs of two known words are spread over all tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, fields, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelake.llm.text import byte_texts, lower_words
from wagelake.session import ship_package

# Share of all words from which words, and pairs, are known to every task.
FREQUENT_SHARE, PAIR_SHARE = 2.0**-20, 2.0**-16
# Words by number: the edge of a text (its start as a predecessor, its end as a
# word), frequent words, and other words by their hash, never below `FIRST_HASH`.
EDGE, FREQUENT, CODE_BITS = 0, 1, 21
FIRST_HASH = 1 << CODE_BITS
# Words handled at a time, and per task that holds counts.
CHUNK_WORDS, TASK_WORDS = 1_000_000, 2_000_000
# What each task adds up for the texts of a chunk.
SUMS = ["row", "n_tokens", "n_known", "base", "score"]
# Steps per factor of two in which estimates are tallied for the weights.
STEPS = 4
BUCKETS = 64  # of predecessors, one per factor of two in their counts


@dataclass(frozen=True)
class Vocabulary:
    """Totals, frequent words and frequent pairs of the training texts."""

    tokens: int
    distinct: int
    words: np.ndarray  # hashes of frequent words, rising
    counts: np.ndarray  # by number: of texts, then of frequent words
    pairs: np.ndarray  # frequent pairs, rising
    pair_counts: np.ndarray

    def find_pairs(self, words: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where pairs are among the frequent ones, and whether they are there."""
        at, there = _find(self.pairs, words << CODE_BITS | before)
        return at, there & (words < FIRST_HASH) & (before < FIRST_HASH)


def word_hash(word: bytes) -> int:
    return max(xxhash.xxh64_intdigest(word) >> 1, FIRST_HASH)


def bucket_of(followed: np.ndarray) -> np.ndarray:
    """Bucket of predecessors by the order of magnitude of their counts; 0: never seen."""
    return np.ceil(np.log2(followed + 1.0)).astype(np.int64)


def _find(sorted_values: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where values would be, and whether they are there."""
    at = np.minimum(np.searchsorted(sorted_values, values), max(len(sorted_values) - 1, 0))
    return at, sorted_values[at] == values if len(sorted_values) else np.zeros(len(values), bool)


def pack(*columns: np.ndarray) -> bytes:
    """Integer columns, the first one rising, in few bytes."""
    head = np.array([len(column) for column in columns], "<i8").tobytes()
    first = np.diff(columns[0], prepend=columns[0].dtype.type(0))
    planes = [c.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes() for c in (first, *columns[1:])]
    return zstandard.ZstdCompressor(level=1).compress(np.int64(len(columns)).tobytes() + head + b"".join(planes))


def unpack(packed: bytes) -> list[np.ndarray]:
    data = zstandard.ZstdDecompressor().decompress(packed)
    count = int(np.frombuffer(data, "<i8", 1)[0])
    columns, at = [], 8 * (count + 1)
    for length in np.frombuffer(data, "<i8", count, 8).tolist():
        planes = np.frombuffer(data, np.uint8, 8 * length, at).reshape(8, length)
        columns.append(np.ascontiguousarray(planes.T).view("<i8").ravel())
        at += 8 * length
    columns[0] = np.cumsum(columns[0])
    return columns


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[list[bytes]]]]:
    """Row numbers and words of texts, about `CHUNK_WORDS` words at a time; longer texts come alone."""
    rows, texts, total = [], [], 0
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            for row, text in zip(part.column(0).to_pylist(), byte_texts(part.column(1))):
                words = lower_words(text)
                if rows and len(words) >= CHUNK_WORDS:
                    yield rows, texts
                    rows, texts, total = [], [], 0
                rows.append(row)
                texts.append(words)
                total += len(words) + 1
                if total >= CHUNK_WORDS:
                    yield rows, texts
                    rows, texts, total = [], [], 0
    if rows:
        yield rows, texts


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in _chunks(batches):
        counts = Counter(word for words in texts for word in words)
        hashes = np.fromiter(map(word_hash, counts), np.int64, len(counts))
        columns = [np.append(hashes, EDGE), np.append(np.fromiter(counts.values(), np.int64, len(counts)), len(texts))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["word", "count"])


def learn_vocabulary(counts: DataFrame) -> Vocabulary:
    """Totals and frequent words of (word, count) rows; frequent pairs come later."""
    tokens, distinct, texts = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*"), F.coalesce(F.sum(F.when(F.col("word") == EDGE, F.col("count"))), F.lit(0))
    ).first()
    frequent = counts.where((F.col("count") >= tokens * FREQUENT_SHARE) & (F.col("word") != EDGE)).toArrow().sort_by("word")
    columns, none = [frequent[name].to_numpy() for name in ("word", "count")], np.zeros(0, np.int64)
    return Vocabulary(tokens, distinct, columns[0], np.append(texts, columns[1]), none, none)


def _occurrences(texts: list[list[bytes]], vocabulary: Vocabulary, parts: int, chunk: int | None = None):
    """Per part: words, predecessors, texts (if `chunk` is given), and how often they occur.

    Sorted by word. A frequent pair in texts goes to another part from every chunk.
    """
    flat = [word for words in texts for word in words]
    known = {word: at for at, word in enumerate(set(flat))}
    hashes = np.fromiter(map(word_hash, known), np.int64, len(known))
    at, frequent = _find(vocabulary.words, hashes)
    codes = np.append(np.where(frequent, at + FREQUENT, hashes), EDGE)
    order = np.argsort(codes)  # the edge comes first
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    codes = codes[order]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    ends = np.cumsum(lengths) - 1
    ranks = np.zeros(int(lengths.sum()), np.int64)
    inside = np.ones(len(ranks), bool)
    inside[ends] = False
    ranks[inside] = rank[np.fromiter(map(known.__getitem__, flat), np.int64, len(flat))]
    before = np.append(0, ranks[:-1])  # what follows an end is the start of a text
    word_bits, text_bits = len(codes).bit_length(), len(texts).bit_length() if chunk is not None else 0
    keys = (ranks << word_bits | before) << text_bits
    if chunk is not None:
        keys |= np.repeat(np.arange(len(texts)), lengths)
    keys.sort()
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    counts, keys = np.diff(np.append(starts, len(keys))), keys[starts]
    own, keys = keys & ((1 << text_bits) - 1), keys >> text_bits
    words, before = codes[keys >> word_bits], codes[keys & ((1 << word_bits) - 1)]
    home = np.where(words >= FIRST_HASH, words, np.where(before >= FIRST_HASH, before, words * 7919 + before))
    part = home % parts
    if chunk is not None:
        part = np.where(vocabulary.find_pairs(words, before)[1], (part + chunk) % parts, part)
    by_part = np.argsort(part, kind="stable")
    bounds = np.flatnonzero(np.diff(part[by_part])) + 1
    for rows in np.split(by_part, bounds):
        yield int(part[rows[0]]), [words[rows], before[rows], *([own[rows]] if chunk is not None else []), counts[rows]]


@dataclass(frozen=True)
class _Counts:
    """Training counts of one part: of pairs, and of the rare words in them."""

    pairs: np.ndarray  # place of the word times the number of predecessors, plus place of the predecessor
    pair_counts: np.ndarray
    words: np.ndarray
    before: np.ndarray
    rare: np.ndarray
    rare_counts: np.ndarray

    @classmethod
    def merge(cls, blocks: list[bytes], rare: np.ndarray, rare_counts: np.ndarray) -> _Counts:
        columns = [unpack(block) for block in blocks] or [[np.zeros(0, np.int64)] * 3]
        words, before, counts = (np.concatenate(column) for column in zip(*columns))
        del columns
        words, word_at = np.unique(words, return_inverse=True)
        before, before_at = np.unique(before, return_inverse=True)
        pairs, pair_at = np.unique(word_at * len(before) + before_at, return_inverse=True)
        # Sums of whole numbers are exact in doubles up to 2^53.
        pair_counts = np.bincount(pair_at, counts, len(pairs)).astype(np.int64)
        rare, first = np.unique(rare, return_index=True)
        return cls(pairs, pair_counts, words, before, rare, rare_counts[first])

    def of_words(self, words: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
        """How often words occur, which is how often something follows them."""
        at, there = _find(self.rare, words)
        total = np.zeros(len(words), np.int64)
        total[there] = self.rare_counts[at[there]]
        frequent = words < FIRST_HASH
        total[frequent] = vocabulary.counts[words[frequent]]
        return total

    def of_pairs(self, words: np.ndarray, before: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
        (word_at, has_word), (before_at, has_before) = _find(self.words, words), _find(self.before, before)
        at, there = _find(self.pairs, word_at * len(self.before) + before_at)
        there &= has_word & has_before
        total = np.zeros(len(words), np.int64)
        total[there] = self.pair_counts[at[there]]
        at, there = vocabulary.find_pairs(words, before)
        total[there] = vocabulary.pair_counts[at[there]]
        return total


def _tally(counts: _Counts, vocabulary: Vocabulary) -> list[np.ndarray]:
    """Deleted estimates of all training pairs: bucket, steps above an equal
    share for the pair and for the word (-1: none left), and occurrences."""
    word_at, before_at = np.divmod(counts.pairs, max(len(counts.before), 1))
    followed = counts.of_words(counts.before, vocabulary)[before_at]
    equal = 1 / (vocabulary.distinct + 1)
    pair = (counts.pair_counts - 1) / np.maximum(followed - 1, 1)
    word = (counts.of_words(counts.words, vocabulary)[word_at] - 1) / max(vocabulary.tokens - 1, 1)
    pair, word = (
        np.where(p > 0, np.rint(np.log2(np.maximum(p / equal, 2.0**-20)) * STEPS) + 20 * STEPS, -1).astype(np.int64) for p in (pair, word)
    )
    found, index = np.unique((bucket_of(followed) << 32) + (pair + 1 << 16) + word + 1, return_inverse=True)
    seen = np.bincount(index, counts.pair_counts, len(found)).astype(np.int64)
    return [found >> 32, (found >> 16 & 0xFFFF) - 1, (found & 0xFFFF) - 1, seen]


def fit_weights(tally: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Mixture weights (pair, word, equal share) per bucket.

    `tally` has rows of bucket, the two steps, and occurrences. A bucket without
    any starts, and stays, at equal weights. A predecessor that was never seen
    has no pairs, so its bucket mixes the other two estimates as for one seen once.
    """
    weights = np.full((BUCKETS, 3), 1 / 3)
    if not len(tally):
        return weights
    bucket, seen = tally[:, 0], tally[:, 3].astype(float)
    steps = tally[:, 1:3]
    odds = np.concatenate([np.where(steps >= 0, 2.0 ** (steps / STEPS - 20), 0.0), np.ones((len(tally), 1))], axis=1)
    totals = np.bincount(bucket, seen, BUCKETS)
    for _ in range(rounds):
        parts = weights[bucket] * odds
        parts *= (seen / parts.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(bucket, column, BUCKETS) for column in parts.T], axis=1)
        weights = np.where(totals[:, None] > 0, sums / np.maximum(totals, 1)[:, None], weights)
    # An equal share of every word keeps all probabilities above zero.
    weights = np.maximum(weights, [0, 0, 1e-6])
    weights[0] = weights[1] * [0, 1, 1]
    return weights / weights.sum(axis=1, keepdims=True)


def _by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int | None, bytes]]:
    for batch in batches:
        for row in zip(*(batch.column(at) for at in range(3))):
            yield tuple(value.as_py() for value in row)


def score_texts(docs: DataFrame, is_training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Scores of all texts by a model of those for which `is_training` holds.

    One row per input row: the id, `n_tokens` (words and one end), `n_known`
    (those that occur in training), `train_tokens`, `base_score` (word counts
    with 0.5 added, as log10) and `score` (the model's log10 probability).
    Words are lower-cased in A-Z. Null and empty texts are just an end. Without
    training texts every score is 0. Rows are told apart by their place in the
    table, which must give its rows in the same order each time it is read, as
    stored tables do.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(text_column).alias("text"),
        F.coalesce(is_training, F.lit(False)).alias("training"),
        F.col(id_column).alias("id"),
    )
    training = rows.where("training").select("row", "text")
    word_counts = training.mapInArrow(_count_words, "word long, count long").groupBy("word").agg(F.sum("count").alias("count")).checkpoint()
    vocabulary = learn_vocabulary(word_counts)
    parts = max(1, -(-vocabulary.tokens // TASK_WORDS))
    frequent_from = vocabulary.tokens * PAIR_SHARE

    def rare_predecessors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _chunks(batches):
            for part, (words, before, _) in _occurrences(texts, vocabulary, parts):
                asked = np.unique(before[(before >= FIRST_HASH) & (words >= FIRST_HASH)])
                asked = asked[asked % parts != part]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(asked), part, np.int32)), pa.array(asked)], names=["part", "word"])

    def pair_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _chunks(batches):
            found = list(_occurrences(texts, vocabulary, parts))
            yield pa.RecordBatch.from_arrays(
                [pa.array([n for n, _ in found], pa.int32()), pa.array([pack(*c) for _, c in found], pa.binary())], names=["part", "block"]
            )

    def learn_part(table: pa.Table) -> pa.Table:
        rare = table.filter(pc.is_null(table["block"]))
        counts = _Counts.merge(table["block"].drop_null().to_pylist(), rare["word"].to_numpy(), rare["count"].to_numpy())
        tally = pa.StructArray.from_arrays([pa.array(column) for column in _tally(counts, vocabulary)], ["bucket", "pair", "word", "seen"])
        word_at, before_at = np.divmod(counts.pairs, max(len(counts.before), 1))
        known = (counts.words < FIRST_HASH)[word_at] & (counts.before < FIRST_HASH)[before_at]
        often = np.flatnonzero(known & (counts.pair_counts >= frequent_from))
        word_at, before_at = word_at[often], before_at[often]
        numbers = counts.words[word_at] << CODE_BITS | counts.before[before_at]
        frequent = pa.StructArray.from_arrays([pa.array(numbers), pa.array(counts.pair_counts[often])], ["pair", "count"])
        lists = [pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values) for values in (tally, frequent)]
        block = pack(*(getattr(counts, field.name) for field in fields(counts)))
        return pa.table([table["part"][:1], pa.array([block], pa.binary()), *lists], names=["part", "block", "tally", "frequent"])

    rare = word_counts.where((F.col("word") >= FIRST_HASH) & (F.col("count") < vocabulary.tokens * FREQUENT_SHARE))
    at_home = rare.select(F.pmod("word", F.lit(parts)).cast("int").alias("part"), "word", "count")
    followed = rows.mapInArrow(rare_predecessors, "part int, word long").join(rare, "word").select("part", "word", "count")
    learned = (
        training.mapInArrow(pair_blocks, "part int, block binary")
        .unionByName(at_home.union(followed), allowMissingColumns=True)
        .groupBy("part")
        .applyInArrow(
            learn_part,
            "part int, block binary, tally array<struct<bucket: long, pair: long, word: long, seen: long>>, "
            "frequent array<struct<pair: long, count: long>>",
        )
        .checkpoint()
    )
    tally = learned.select(F.inline("tally")).groupBy("bucket", "pair", "word").agg(F.sum("seen")).collect()
    weights = fit_weights(np.array([tuple(row) for row in tally], np.int64).reshape(-1, 4))
    frequent = np.array(sorted(map(tuple, learned.select(F.inline("frequent")).collect())), np.int64).reshape(-1, 2)
    vocabulary = replace(vocabulary, pairs=frequent[:, 0], pair_counts=frequent[:, 1])

    def text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for numbers, texts in _chunks(batches):
            numbers, found = np.array(numbers, np.int64), []
            for part, (words, before, own, times) in _occurrences(texts, vocabulary, parts, numbers[0]):
                own, at = np.unique(own, return_inverse=True)
                found.append((part, pack(words, before, at, times, numbers[own])))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part for part, _ in found], pa.int32()),
                    pa.array([numbers[0]] * len(found), pa.int64()),
                    pa.array([block for _, block in found], pa.binary()),
                ],
                names=["part", "chunk", "block"],
            )

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, counts = None, None
        for number, chunk, block in _by_part(batches):
            if number != part:
                # Counts come before texts; a part may have none.
                part, counts = number, _Counts(*unpack(block)) if chunk is None else _Counts.merge([], *[np.zeros(0, np.int64)] * 2)
            if chunk is None:
                continue
            words, before, text, times, own = unpack(block)
            word, pair = counts.of_words(words, vocabulary), counts.of_pairs(words, before, vocabulary)
            followed = counts.of_words(before, vocabulary)
            mix = weights[bucket_of(followed)]
            chance = (
                mix[:, 0] * pair / np.maximum(followed, 1)
                + mix[:, 1] * word / max(vocabulary.tokens, 1)
                + mix[:, 2] / (vocabulary.distinct + 1)
            )
            values = (times, times * (word > 0.0), times * np.log10(word + 0.5), times * np.log10(chance))
            sums = [np.bincount(text, value, len(own)) for value in values]
            lists = [pa.array([column], pa.list_(pa.from_numpy_dtype(column.dtype))) for column in (own, *sums)]
            yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int64()), *lists], names=["chunk", *SUMS])

    def add_up(table: pa.Table) -> pa.Table:
        own, *sums = (table[name].combine_chunks().flatten().to_numpy() for name in SUMS)
        texts, index = np.unique(own, return_inverse=True)
        return pa.table([pa.array(texts), *(pa.array(np.bincount(index, column)) for column in sums)], names=SUMS)

    blocks = rows.select("row", "text").mapInArrow(text_blocks, "part int, chunk long, block binary")
    blocks = blocks.unionByName(learned.select("part", F.lit(None).cast("long").alias("chunk"), "block"))
    scored = (
        blocks.repartition(parts, "part")
        .sortWithinPartitions("part", F.col("chunk").asc_nulls_first())
        .mapInArrow(scores, "chunk long, row array<long>, " + ", ".join(f"{name} array<double>" for name in SUMS[1:]))
        .groupBy("chunk")
        .applyInArrow(add_up, "row long, " + ", ".join(f"{name} double" for name in SUMS[1:]))
    )
    each = float(np.log10(vocabulary.tokens + 0.5 * (vocabulary.distinct + 1)))
    has_model = F.lit(vocabulary.tokens > 0)
    return rows.select("row", "id").join(scored, "row").select(
        F.col("id").alias(id_column),
        F.col("n_tokens").cast("long").alias("n_tokens"),
        F.col("n_known").cast("long").alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * each).alias("base_score"),
        F.when(has_model, F.col("score")).otherwise(0.0).alias("score"),
    )
