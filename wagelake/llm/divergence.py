"""How far the sources of a corpus differ in their use of words.

Terms are counted through white-space chunks ('word', 'word,' and '"Word' are
three). Each block of documents counts its chunks, every distinct chunk of the
corpus is cut into terms once, and the terms are joined back to the counts.
Most chunks hold only terms that are too rare to be kept. A first pass finds
them, so the second counts no more than the rest.

A term is kept if enough documents hold it. One of its chunks alone may settle
that, or all of them together be too few. Only for terms in between does the
second pass tell the documents apart.

Shares are whole numbers: 1 + floor(10^9 * (count + 5) / (N + 5 * V)), where N
counts the kept terms that the group uses and V the distinct kept terms of its
language. All arithmetic is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelake.llm.slots import hash_words, in_set, slot_column, slot_set, slots_of
from wagelake.llm.text import split_words, text_blocks
from wagelake.session import run_dir, ship_package

# A term is a run of ASCII letters and characters outside ASCII.
TERM_PATTERN = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
SHARE_UNITS = 1_000_000_000
PRIOR = 5

# An entry of a chunk's counts: the number of the source above these bits, the count below.
COUNT_BITS = 40


def _chunk_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of each block and language hold each chunk."""
    for rows in text_blocks(batches, 2):
        words = split_words(rows.column(2))
        held = np.unique(words.codes * len(rows) + words.rows)
        code, doc = np.divmod(held, len(rows))
        langs = rows.column(0).to_numpy()
        found, docs = np.unique(code << 32 | langs[doc], return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array((found & 0xFFFFFFFF).astype(np.int32)), words.vocabulary.take(pa.array(found >> 32)), pa.array(docs)],
            names=["lang", "chunk", "docs"],
        )


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)).astype(np.int32)), pa.array(values))


def _count_chunks(batches: Iterator[pa.RecordBatch], wanted: np.ndarray, open_: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The counts of wanted chunks in each block and language: one per source,
    or one per document (with its number) for chunks of open terms."""
    first = TaskContext.get().partitionId() << 36
    for rows in text_blocks(batches, 2):
        # Documents in the order of language and source, so sorted pairs fall into runs of both.
        langs, sources = rows.column(0).to_numpy(), rows.column(1).to_numpy()
        order = np.argsort(sources, kind="stable")
        place = np.argsort(order)
        words = split_words(rows.column(2))
        slots = slots_of(hash_words(words.vocabulary))
        counted = in_set(wanted, slots)[words.codes]
        pairs, counts = np.unique(words.codes[counted] * len(rows) + place[words.rows[counted]], return_counts=True)
        code, doc = np.divmod(pairs, len(rows))
        lang, source, by_doc = langs[order][doc], sources[order][doc], in_set(open_, slots)[code]
        new_row = np.diff(code, prepend=-1).astype(bool) | np.diff(lang, prepend=-1).astype(bool)
        starts = np.flatnonzero(new_row | by_doc | np.diff(source, prepend=-1).astype(bool))
        if len(starts):
            entries = source[starts].astype(np.int64) << COUNT_BITS | np.add.reduceat(counts, starts)
            docs = np.where(by_doc[starts], first + doc[starts], -1)
            heads = np.flatnonzero(new_row)
            lists = np.searchsorted(starts, heads)
            yield pa.RecordBatch.from_arrays(
                [pa.array(lang[heads]), words.vocabulary.take(pa.array(code[heads])), _lists(entries, lists), _lists(docs, lists)],
                names=["lang", "chunk", "entries", "docs"],
            )
        first += len(rows)


def count_terms(docs: DataFrame, least_docs: int) -> DataFrame:
    """`lang`, `source`, `term` and `count` of the terms that `least_docs`
    documents of the language hold. `docs` has `lang`, `source` and `text`,
    none of them null."""
    spark = docs.sparkSession
    ship_package(spark)
    folder = run_dir(spark, "term-counts")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    # Languages and sources go by number; sources of a language have neighbouring numbers.
    sources = docs.select("lang", "source").distinct().select(
        "lang",
        "source",
        F.dense_rank().over(Window.orderBy("lang")).alias("lang_id"),
        F.row_number().over(Window.orderBy("lang", "source")).alias("source_id"),
    )
    sources = stored(sources, "sources")
    numbered = docs.join(sources, ["lang", "source"]).select("lang_id", "source_id", "text")

    holders = numbered.mapInArrow(_chunk_holders, "lang int, chunk string, docs long")
    vocabulary = holders.groupBy("lang", "chunk").agg(F.sum("docs").alias("docs"))
    cut = stored(
        vocabulary.select("*", F.explode(F.regexp_extract_all("chunk", F.lit(TERM_PATTERN), F.lit(0))).alias("term")), "vocabulary"
    )
    possible = cut.groupBy("lang", "term").agg((F.max("docs") >= least_docs).alias("settled"), F.sum("docs").alias("most"))
    possible = possible.where(F.col("most") >= least_docs).drop("most")
    terms = stored(cut.join(possible, ["lang", "term"]).select("lang", "chunk", "term", "settled"), "terms")

    slots = terms.select(slot_column("chunk").alias("slot"), "settled")
    wanted = spark.sparkContext.broadcast(slot_set(slots))
    open_ = spark.sparkContext.broadcast(slot_set(slots.where("NOT settled")))
    counted = numbered.mapInArrow(
        lambda batches: _count_chunks(batches, wanted.value, open_.value),
        "lang int, chunk string, entries array<long>, docs array<long>",
    )
    entries = counted.join(terms, ["lang", "chunk"]).select(
        "lang", "term", "settled", "docs", F.posexplode("entries").alias("place", "entry")
    )
    counts = entries.groupBy(
        F.shiftright("entry", COUNT_BITS).cast("int").alias("source_id"),
        "term",
        F.when(~F.col("settled"), F.get("docs", "place")).alias("doc"),
    ).agg(F.sum(F.col("entry").bitwiseAND((1 << COUNT_BITS) - 1)).alias("count"))
    counts = stored(counts, "counts").join(sources, "source_id")

    undecided = counts.where("doc IS NOT NULL")
    rare = undecided.groupBy("lang", "term").agg(F.count_distinct("doc").alias("docs")).where(F.col("docs") < least_docs)
    counts = counts.join(rare, ["lang", "term"], "left_anti")
    return counts.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"))


def _share(count: Column, total: Column) -> Column:
    """1 + floor(10^9 * (count + 5) / total) in exact arithmetic."""
    scaled = (count + PRIOR).cast("decimal(19,0)") * F.lit(SHARE_UNITS).cast("decimal(10,0)")
    return F.call_function("div", scaled, total) + 1


def _add_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over terms of the distances between each two sources' shares."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, shares in zip(batch.column(0).to_pylist(), batch.column(1)):
            row = shares.values.to_numpy()
            total = sums.setdefault(lang, np.zeros((len(row), len(row)), np.int64))
            total += np.abs(row[:, None] - row)
    for lang, total in sums.items():
        one, other = np.divmod(np.arange(total.size, dtype=np.int32), len(total))
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * total.size), pa.array(one), pa.array(other), pa.array(total.ravel())],
            names=["lang", "one", "other", "value"],
        )


def source_divergence(docs: DataFrame, least_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Which sources of a language differ most, and by which terms.

    Reads `text`, `lang` and `source` (null counts as empty text) and returns
    `lang`, `source`, `part`, `item`, `value` and `rank`:

    - part 'pair': for every other source of the language, the distance of the
      two over all kept terms (0 without kept terms);
    - part 'term': the `top_terms` terms whose share in the source is furthest
      above their share in the language.

    A term is kept in a language that has it in `least_docs` documents. Larger
    values rank first, equal ones by the item's UTF-8 bytes. Repeated rows are
    documents of their own; an empty table gives no rows. Memory grows with the
    square of a language's number of sources, as the result does.
    """
    spark = docs.sparkSession
    docs = docs.select(*(F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    folder = run_dir(spark, "source-divergence")
    count_terms(docs, least_docs).write.parquet(f"{folder}/counts")
    counts = spark.read.schema("lang string, source string, term string, count long").parquet(f"{folder}/counts")

    in_lang = counts.groupBy("lang", "term").agg(
        F.sum("count").alias("count"), F.map_from_entries(F.collect_list(F.struct("source", "count"))).alias("counts")
    )
    langs = in_lang.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("count").alias("n"))
    used = counts.groupBy("lang", "source").agg(F.sum("count").alias("n"))
    groups = (
        docs.select("lang", "source").distinct()
        .join(used, ["lang", "source"], "left")
        .join(langs.select("lang", "terms"), "lang", "left")
        .select("lang", "source", (F.coalesce("n", F.lit(0)) + PRIOR * F.coalesce("terms", F.lit(0))).alias("total"))
    )
    sources = groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources"))
    sources = sources.checkpoint()

    shares = in_lang.join(sources, "lang").select(
        "lang",
        F.transform(
            "sources", lambda s: _share(F.coalesce(F.element_at("counts", s["source"]), F.lit(0)), s["total"])
        ).alias("shares"),
    )
    distances = shares.mapInArrow(_add_distances, "lang string, one int, other int, value long")
    distances = distances.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    places = sources.select("lang", F.posexplode("sources").alias("one", "s")).select("lang", "one", "s.source")
    pairs = (
        places.join(places.select("lang", F.col("one").alias("other"), F.col("source").alias("item")), "lang")
        .where("one != other")
        .join(distances, ["lang", "one", "other"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    )

    q = in_lang.join(langs.select("lang", (F.col("n") + PRIOR * F.col("terms")).alias("total")), "lang")
    q = q.select("lang", "term", _share(F.col("count"), F.col("total")).alias("q"))
    excess = counts.join(groups, ["lang", "source"]).join(q, ["lang", "term"])
    excess = excess.select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        (_share(F.col("count"), F.col("total")) - F.col("q")).alias("value"),
    ).where("value > 0")

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = excess.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(by_value)).unionByName(ranked)
