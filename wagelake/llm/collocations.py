"""Phrases whose words stand together more often than their parts suggest.

Every word opens one window: itself and the words after it in the same piece of
text, padded where the window ends early. Only these longest windows are
counted. ROLLUP then adds them up to the counts of all shorter phrases, since a
phrase occurs where a window begins with it.

A window also ends where it would become too rare to be a frequent phrase.
Which runs of words may be frequent is found one length after the other, from
counts by hash slot: a run can be frequent only if both its shorter parts are.
Two rare runs in one slot may look frequent, which makes some windows longer
than need be and changes no count that is reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagelake.llm.slots import hash_words, in_set, slot_set, slots_of
from wagelake.llm.text import BlockWords, split_words, text_blocks
from wagelake.session import run_dir, ship_package

# Characters that end a piece of text; phrases do not reach across them.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
NO_LANGUAGE = "und"
# Odd, so that multiplying by it spreads combined hashes over all slots.
SPREAD = np.uint64(0x9E3779B97F4A7C15)
# Texts are worked off in blocks of about so many bytes, which bounds memory.
BLOCK_BYTES = 1 << 22
# Groups that first choose their own best phrases of a language.
RANK_GROUPS = 64


def _runs(
    rows: pa.RecordBatch, words: BlockWords, frequent: np.ndarray | None, longest: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... words from each word on: their slots, whether their
    shorter parts may be frequent, and whether they may be so themselves.
    Without a set of frequent slots, all may be."""
    langs = rows.column(0).dictionary_encode()
    lang = hash_words(langs.dictionary)[langs.indices.to_numpy()][words.rows]
    run = word = hash_words(words.vocabulary)[words.codes]
    possible = np.ones(len(word), bool)
    for length in range(1, longest + 1):
        if length > 1:
            run = run[:-1] * np.uint64(3) + word[length - 1 :] + np.uint64(1)
            possible = known[:-1] & known[1:] & (words.pieces[: len(run)] == words.pieces[length - 1 :])
        slots = slots_of((run ^ lang[: len(run)]) * SPREAD)
        known = possible if frequent is None else possible & in_set(frequent, slots)
        yield slots, possible, known


def _count_slots(
    batches: Iterator[pa.RecordBatch], frequent: np.ndarray | None, lengths: tuple[int, ...]
) -> Iterator[pa.RecordBatch]:
    for rows in text_blocks(batches, 1, BLOCK_BYTES):
        runs = enumerate(_runs(rows, split_words(rows.column(1), PIECE_ENDS), frequent, max(lengths)), 1)
        found = [slots[possible] for length, (slots, possible, _) in runs if length in lengths]
        slots, counts = np.unique(np.concatenate(found), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts)], names=["slot", "count"])


def _frequent_slots(texts: DataFrame, least_count: int, most_words: int) -> np.ndarray:
    """The set of runs of up to `most_words` words that may reach the count."""
    context, frequent, sent = texts.sparkSession.sparkContext, None, None
    for lengths in [(1, 2), *((length,) for length in range(3, most_words + 1))]:
        counts = texts.mapInArrow(lambda b: _count_slots(b, sent and sent.value, lengths), "slot int, count long")
        counts = counts.groupBy("slot").agg(F.sum("count").alias("count")).where(F.col("count") >= least_count)
        found = slot_set(counts)
        frequent = found if frequent is None else frequent | found
        sent = context.broadcast(frequent)
    return frequent


def _windows(batches: Iterator[pa.RecordBatch], frequent: np.ndarray, most_words: int) -> Iterator[pa.RecordBatch]:
    """Distinct windows of each block with their counts; a rare word opens an empty one."""
    for rows in text_blocks(batches, 1, BLOCK_BYTES):
        words = split_words(rows.column(1), PIECE_ENDS)
        if not len(words.codes):
            continue
        langs = rows.column(0).dictionary_encode()
        lang = langs.indices.to_numpy()[words.rows]
        columns, window = [], lang.astype(np.int64)
        for _, _, known in _runs(rows, words, frequent, most_words):
            column = np.full(len(window), -1)
            column[: len(known)][known] = words.codes[len(columns) :][known]
            columns.append(column)
            window = pd.factorize(window * (len(words.vocabulary) + 1) + column + 1)[0]
        first = np.empty(window.max() + 1, np.int64)
        first[window[::-1]] = np.arange(len(window))[::-1]
        # Padding adds nothing to the text of a window.
        spaced = pa.concat_arrays([pc.binary_join_element_wise(" ", words.vocabulary, ""), pa.array([""])])
        found = [spaced.take(pa.array(column[first] % len(spaced))) for column in columns]
        yield pa.RecordBatch.from_arrays(
            [
                langs.dictionary.take(pa.array(lang[first])),
                pc.utf8_slice_codeunits(pc.binary_join_element_wise(*found, ""), 1),
                pa.array(np.bincount(window)),
            ],
            names=["lang", "window", "count"],
        )


def count_phrases(docs: DataFrame, least_count: int = 30, most_words: int = 4) -> DataFrame:
    """`lang`, `words` (an array of up to `most_words`), `phrase` and `count` of
    all phrases that occur `least_count` times in a language. The row without
    words counts all words of the language. `docs` has `lang` and `text`."""
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("lang", "text")
    frequent = spark.sparkContext.broadcast(_frequent_slots(texts, least_count, most_words))
    names = [f"w{i + 1}" for i in range(most_words)]
    windows = texts.mapInArrow(
        lambda batches: _windows(batches, frequent.value, most_words), "lang string, window string, count long"
    )
    # Equal windows meet first, so ROLLUP repeats each distinct one, not each block's.
    windows = windows.groupBy("lang", "window").agg(F.sum("count").alias("count"))
    words = F.split(F.nullif("window", F.lit("")), " ")
    windows = windows.select("lang", *(F.get(words, F.lit(i)).alias(name) for i, name in enumerate(names)), "count")
    length = most_words - F.length(F.replace(F.bin(F.grouping_id()), F.lit("0"), F.lit("")))
    totals = windows.rollup("lang", *names).agg(F.sum("count").alias("count"), length.alias("length"))
    # A null among the words that a sum is taken by is padding: no phrase of that length.
    return (
        totals.withColumn("words", F.array_compact(F.array(*names)))
        .where((F.size("words") == F.col("length")) & ((F.col("length") == 0) | (F.col("count") >= least_count)))
        .select("lang", "words", F.array_join("words", " ").alias("phrase"), "count")
    )


def _part(start: str, length: str):
    return F.expr(f"array_join(slice(words, {start}, {length}), ' ')")


def collocations(
    docs: DataFrame, least_count: int = 30, most_words: int = 4, covered_percent: int = 80, top: int = 2000
) -> DataFrame:
    """The strongest phrases of two to `most_words` words of every language.

    Reads `text` (null: empty) and `lang` (null: 'und'). A phrase with count `a`
    may be cut after each of its words; with `l` and `r` the counts of its two
    parts, the cut with the lowest floor(2000000 * a / (l + r)) gives the
    `score`, ties the shortest first part. A phrase is left out when a longer
    one that contains it has `covered_percent` of its count. Returns `lang`,
    `rank`, `phrase`, `a`, `l`, `r`, `n` (all words of the language) and
    `score` of the first `top` phrases by score, count and UTF-8 bytes.
    Repeated rows count again; a table without frequent phrases gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    folder = run_dir(spark, "collocations")
    count_phrases(docs, least_count, most_words).write.parquet(f"{folder}/phrases")
    phrases = spark.read.schema("lang string, words array<string>, phrase string, count long").parquet(f"{folder}/phrases")
    candidates = phrases.where(F.size("words") >= 2).withColumnRenamed("count", "a")

    def counts_of(part: str, name: str) -> DataFrame:
        return phrases.select("lang", F.col("phrase").alias(part), F.col("count").alias(name))

    cuts = candidates.select("*", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", _part("1", "cut").alias("head"), _part("cut + 1", "size(words)").alias("tail"))
    cuts = cuts.join(counts_of("head", "l"), ["lang", "head"]).join(counts_of("tail", "r"), ["lang", "tail"])
    score = F.expr("cast(a as decimal(19,0)) * cast(2000000 as decimal(7,0)) div (l + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    # Every shorter phrase inside a candidate, with the largest count of such a candidate.
    starts = candidates.select("*", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("start"))
    ends = starts.select("*", F.explode(F.expr("sequence(start + 1, size(words))")).alias("end"))
    inside = ends.where("end - start + 1 < size(words)").select("lang", _part("start", "end - start + 1").alias("phrase"), "a")
    longer = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a"))
    )

    order = [F.desc("best.score"), F.desc("a"), "phrase"]
    group = (F.xxhash64("phrase") % RANK_GROUPS).alias("group")
    kept = kept.withColumn("place", F.row_number().over(Window.partitionBy("lang", group).orderBy(*order)))
    kept = kept.where(F.col("place") <= top)
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    total = phrases.where(F.size("words") == 0).select("lang", F.col("count").alias("n"))
    return kept.where(F.col("rank") <= top).join(total, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "best.l", "best.r", "n", "best.score"
    )
