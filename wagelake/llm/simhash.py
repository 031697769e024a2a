"""Near-duplicate texts by the bit distance of their shingle fingerprints.

A fingerprint has 64 bits, so eight byte positions. If two fingerprints differ
in at most `d` bits, they differ in at most `d` bytes and share at least
`8 - d` of them in place. The index therefore lists each fingerprint under
sets of positional bytes chosen so that any two fingerprints sharing the
guaranteed number of bytes meet in at least one list. Pairs that meet are
tallied for shared bytes, those short of the guaranteed number are dropped,
and the rest is verified bit by bit. Nothing within the distance is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.llm.components import connected_components, spanning_links
from wagelake.llm.text import byte_texts, fresh_name, lower_words
from wagelake.session import ship_package

HASH_SEED = 42
# Fingerprints of one list that are compared in one piece; longer lists are
# cut into tiles of two such pieces.
TILE = 2048
# Links found before they are reduced to a spanning set.
LINK_BUFFER = 1 << 18


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Signed 64-bit fingerprint of the lower-cased text's word shingles.

    A bit is set if more than half of the shingle hashes have it. A text with
    fewer words than a shingle is one shingle; one without words gives zero.
    """
    words = lower_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        digests = xxhash.xxh64_digest(joined, HASH_SEED)
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = [0, *(ends[:-shingle_words] + 1).tolist()]
        digest = xxhash.xxh64_digest
        digests = b"".join(
            [digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[shingle_words - 1 :].tolist())]
        )
    rows = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(rows), 4096):
        counts += np.unpackbits(rows[at : at + 4096], axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(rows)).view(">i8")[0])


def fingerprint_column(text: str, shingle_words: int):
    """Column expression: fingerprint of the text column (null texts: zero)."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t, shingle_words) for t in byte_texts(texts)], pa.int64())

    return fingerprints(F.col(text))


def posting_positions(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions; sharing `8 - max_bits` bytes means sharing a set.

    For four or more shared bytes, twenty triples do: with the positions in
    three groups, all triples within a group and all with two positions in one
    group and one in the next. For fewer, every set of that many positions.
    """
    shared = 8 - max_bits
    if not 1 <= shared <= 8:
        raise ValueError("max_bits must be from 0 to 7")
    if shared < 4:
        return list(combinations(range(8), shared))
    groups = [(0, 1, 2), (3, 4, 5), (6, 7)]
    triples = [t for g in groups for t in combinations(g, 3)]
    for at, group in enumerate(groups):
        triples += [(*pair, one) for pair in combinations(group, 2) for one in groups[(at + 1) % 3]]
    return triples


def _posting_key(number: int, positions: tuple[int, ...]):
    """The list's number and the bytes at its positions, as one long."""
    key = F.lit(number).cast("long")
    for position in positions:
        byte = F.shiftrightunsigned("fingerprint", 8 * position).bitwiseAND(F.lit(255))
        key = F.shiftleft(key, 8).bitwiseOR(byte)
    return key


def _linked(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Count filter, then verification, of fingerprint pairs."""
    differing = a ^ b
    bytes_apart = differing.view(np.uint8).reshape(-1, 8) != 0
    close = np.flatnonzero(bytes_apart.sum(axis=1) <= max_bits)
    return close[np.bitwise_count(differing[close].view(np.uint64)) <= max_bits]


def _tile_links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each tile; rows come sorted by tile, tiles may span batches."""
    found: list[tuple[np.ndarray, np.ndarray]] = []
    rest: pa.Table | None = None

    def links() -> pa.RecordBatch:
        nodes, roots = spanning_links(*(np.concatenate(side) for side in zip(*found)))
        found.clear()
        return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(roots)], names=["a", "b"])

    def compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
        tile = [table[name].to_numpy() for name in ("key", "low", "high")]
        prints = table["fingerprint"].to_numpy()
        new = np.zeros(len(prints), bool)
        for part in tile:
            new[1:] |= part[1:] != part[:-1]
        starts = np.flatnonzero(new)
        end = np.append(starts, len(prints))[np.cumsum(new)]
        rows, apart, buffered = np.arange(len(prints)), 1, 0
        while len(rows := rows[end[rows] > rows + apart]):
            a, b = prints[rows], prints[rows + apart]
            if len(close := _linked(a, b, max_bits)):
                found.append((a[close], b[close]))
                buffered += len(close)
            apart += 1
            if buffered > LINK_BUFFER:
                yield links()
                buffered = 0
        if found:
            yield links()

    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        last = [table[name][-1].as_py() for name in ("key", "low", "high")] if len(table) else None
        keep = len(table)
        if last:
            same = np.ones(len(table), bool)
            for name, value in zip(("key", "low", "high"), last):
                same &= table[name].to_numpy() == value
            keep = int(np.argmax(same))
        rest = table.slice(keep)
        if keep:
            yield from compare(table.slice(0, keep))
    if rest is not None and len(rest):
        yield from compare(rest)


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (`a`, `b`) that connect what fingerprints within `max_bits` connect.

    `prints` has distinct longs in `fingerprint`. Lists with one entry are
    dropped; lists longer than a tile are cut into pieces, and every two
    pieces meet in a task of their own.
    """
    keys = [_posting_key(number, at) for number, at in enumerate(posting_positions(max_bits), 1)]
    postings = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    lengths = postings.groupBy("key").count().where("count > 1")
    pieces = F.ceil(F.col("count") / TILE).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), pieces).cast("int")
    tiles = (
        postings.join(lengths, "key")
        .select("key", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), pieces - 1)).alias("other"))
        .select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint")
    )
    return (
        tiles.repartition("key", "low", "high")
        .sortWithinPartitions("key", "low", "high")
        .mapInArrow(lambda batches: _tile_links(batches, max_bits), "a long, b long")
        .distinct()
    )


def fingerprint_components(prints: DataFrame, max_bits: int) -> DataFrame:
    """`fingerprint` and `component` for every distinct fingerprint given."""
    components = connected_components(fingerprint_links(prints, max_bits))
    return prints.join(components, prints.fingerprint == components.id, "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component")
    )


def simhash_groups(
    docs: DataFrame, shingle_words: int, max_bits: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Near-duplicate group of every document.

    One row per input row: the id, `fingerprint` (16 hex digits) and
    `component_id`, the smallest id that links of at most `max_bits` differing
    bits reach, itself included. Null, empty and blank texts have fingerprint
    zero and link like any other. Repeated rows stay; a null id never names a
    group unless all ids of the group are null. An empty table gives none.
    """
    ship_package(docs.sparkSession)
    printed = docs.select(
        F.col(id_column).alias("id"), fingerprint_column(text_column, shingle_words).alias("fingerprint")
    ).checkpoint()
    prints = printed.groupBy("fingerprint").agg(F.min("id").alias("least")).checkpoint()
    grouped = fingerprint_components(prints.select("fingerprint"), max_bits).join(prints, "fingerprint")
    names = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = grouped.join(names, "component").select("fingerprint", "component_id")
    return printed.join(named, "fingerprint").select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int, max_bits: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The documents with one row left of each near-duplicate group.

    The row with the smallest id stays (a null id only if the group has no
    other; then the smallest fingerprint decides). Rows repeated with the same
    id and fingerprint count as copies. Columns are those of `docs`.
    """
    ship_package(docs.sparkSession)
    own, least = fresh_name(docs, "fingerprint_"), fresh_name(docs, "least_id_")
    tagged = docs.withColumn(own, fingerprint_column(text_column, shingle_words))
    prints = tagged.groupBy(F.col(own).alias("fingerprint")).agg(F.min(id_column).alias("least")).checkpoint()
    grouped = fingerprint_components(prints.select("fingerprint"), max_bits).join(prints, "fingerprint")
    first = F.min(F.struct(F.col("least").isNull().alias("unnamed"), "least", "fingerprint")).alias("first")
    kept = grouped.groupBy("component").agg(first).select(
        F.col("first.fingerprint").alias(own), F.col("first.least").alias(least)
    )
    return (
        tagged.join(kept, own)
        .where(F.col(id_column).eqNullSafe(F.col(least)))
        .dropDuplicates([own])
        .select(*docs.columns)
    )
