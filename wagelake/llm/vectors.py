"""Near-duplicate and nearest vectors by tiled matrix products.

A table of vectors is dealt into blocks, and every pair of blocks that has to
be compared forms a tile, which one task multiplies out. The work grows with
the number of pairs asked for, and each task's memory only with the block size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelake.llm.components import connected_components, spanning_links
from wagelake.session import ship_package

# Vectors of a block, on average, and rows of a tile multiplied at a time.
BLOCK_ROWS = 8192
STRIP_ROWS = 1024
# Single precision holds integers up to this exactly.
SINGLE_EXACT = 1 << 24
# More than any rounding of sums in double precision here.
ROUNDING = 1e-9


def usable(vector: str) -> Column:
    """True for vectors with components, none of them null or non-finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def _quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit vectors, their scales and the lengths of what rounding took away."""
    scale = np.abs(unit).max(axis=1) / 127
    small = np.rint(unit / scale[:, None])
    # Held as floats so that the product runs at matrix speed; it is exact.
    kind = np.float32 if unit.shape[1] * 127 * 127 < SINGLE_EXACT else np.float64
    return small.astype(kind), scale, np.linalg.norm(unit - small * scale[:, None], axis=1)


def near_pairs(left: np.ndarray, right: np.ndarray, least: float):
    """Yields index arrays of pairs of unit vectors with a cosine of `least` or more.

    The product of the 8-bit vectors misses the true cosine by at most the
    rounding errors of both vectors, so only pairs that could reach `least`
    within that bound are computed again in double precision.
    """
    small_left, scale_left, error_left = _quantised(left)
    small_right, scale_right, error_right = _quantised(right)
    # |x.y - x'.y'| <= |x - x'| |y'| + |x| |y - y'|, with |y'| <= 1 + |y - y'|.
    slack = error_left * (1 + error_right.max()) + error_right.max() + ROUNDING
    lowest = (least - slack) / (scale_left * scale_right.max())
    for at in range(0, len(left), STRIP_ROWS):
        rows = slice(at, at + STRIP_ROWS)
        product = small_left[rows] @ small_right.T
        possible = product >= np.minimum(lowest[rows], lowest[rows] * scale_right.max() / scale_right.min())[:, None]
        i, j = np.nonzero(possible)
        bound = product[i, j] * scale_left[rows][i] * scale_right[j] + error_left[rows][i] * (1 + error_right[j]) + error_right[j]
        i, j = i[bound + ROUNDING >= least], j[bound + ROUNDING >= least]
        if not len(i):
            continue
        some_rows, some_columns = np.unique(i), np.unique(j)
        exact = left[rows][some_rows] @ right[some_columns].T
        cosine = exact[np.searchsorted(some_rows, i), np.searchsorted(some_columns, j)]
        yield i[cosine >= least] + at, j[cosine >= least]


def _tile_links(tile: pa.Table, least: float) -> pa.Table:
    """Per tile: links per vector (no root), and links (id, root) that connect them."""
    vectors = _matrix(tile["vector"])
    # Scaled first, so that very small and very large components square well.
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    nodes, copies = tile["node"].to_numpy(), tile["copies"].to_numpy()
    first = tile["block"].to_numpy() == tile["low"][0].as_py()
    same = bool(first.all()) and tile["low"][0] == tile["high"][0]
    left, right = (np.arange(len(nodes)),) * 2 if same else (np.flatnonzero(first), np.flatnonzero(~first))
    links, roots = np.zeros(len(nodes), np.int64), ([], [])
    for i, j in near_pairs(unit[left], unit[right], least) if len(left) and len(right) else ():
        i, j = left[i], right[j]
        i, j = (i[i != j], j[i != j]) if same else (i, j)
        np.add.at(links, i, copies[j])
        if not same:
            np.add.at(links, j, copies[i])
        if len(i):
            for side, found in zip(roots, spanning_links(nodes[i], nodes[j])):
                side.append(found)
    linked = links > 0
    a, b = (np.concatenate(side) if side else np.zeros(0, np.int64) for side in roots)
    return pa.table(
        {
            "node": np.concatenate([nodes[linked], a]),
            "root": pa.concat_arrays([pa.nulls(int(linked.sum()), pa.int64()), pa.array(b, pa.int64())]),
            "links": np.concatenate([links[linked], np.zeros(len(a), np.int64)]),
        }
    )


def near_duplicate_vectors(
    table: DataFrame, least_cosine: float, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Links and groups of vectors with a cosine of `least_cosine` or more.

    One row per input row: the id, `n_links` (other vectors linked directly),
    `component_id` (smallest id that links reach, itself included) and `kept`
    (whether that is the row's own). Vectors that are null, empty or zero, or
    hold a null or non-finite component, link with nothing; vectors of
    different lengths don't link. Equal vectors are compared once and counted
    as often as they occur.
    """
    ship_package(table.sparkSession)
    rows = table.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    comparable = F.when(usable("vector") & F.exists("vector", lambda x: x != 0), F.col("vector"))
    rows = rows.select("id", comparable.alias("vector"))
    distinct = (
        rows.where("vector IS NOT NULL")
        .groupBy("vector")
        .agg(F.min("id").alias("least"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
        .checkpoint()
    )
    blocks = max(1, -(-distinct.count() // BLOCK_ROWS))
    own = F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int")
    tiles = (
        distinct.select("node", "copies", "vector", F.size("vector").alias("length"), own.alias("block"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .drop("other")
    )
    found = (
        tiles.groupBy("low", "high", "length")
        .applyInArrow(lambda tile: _tile_links(tile, least_cosine), "node long, root long, links long")
        .checkpoint()
    )
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("root IS NOT NULL").select("node", "root"))
    known = (
        distinct.join(links, "node", "left")
        .join(groups.withColumnRenamed("id", "node"), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    names = known.groupBy("component").agg(F.min("least").alias("component_id"))
    known = known.join(names, "component").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    return rows.join(known, "vector", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.col("id").eqNullSafe(F.coalesce("component_id", "id")).alias("kept"),
    )


def _integer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of integer-valued vectors."""
    largest = np.abs(left).max() * np.abs(right).max() * left.shape[1]
    if largest < 1 << 53:
        kind = np.float32 if largest < SINGLE_EXACT else np.float64
        return (left.astype(kind) @ right.astype(kind).T).astype(np.int64)
    return left.astype(np.int64) @ right.astype(np.int64).T


def _tile_best(tile: pa.Table, count: int) -> pa.Table:
    """The best `count` candidates of the tile for each of its queries."""
    tile = tile.sort_by([("id", "ascending"), ("row", "ascending")])
    vectors, rows = _matrix(tile["vector"]), tile["row"].to_numpy()
    is_query = tile["query"].to_numpy()
    queries, others = np.flatnonzero(is_query), np.flatnonzero(~is_query)
    best: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 3]
    for at in range(0, len(queries) if len(others) else 0, STRIP_ROWS):
        strip = queries[at : at + STRIP_ROWS]
        scores = _integer_products(vectors[strip], vectors[others])
        # One more than asked for, as the query's own row may be among them.
        from_end = min(count + 1, len(others))
        least = np.partition(scores, len(others) - from_end, axis=1)[:, len(others) - from_end]
        query, other = np.nonzero(scores >= least[:, None])
        different = rows[strip][query] != rows[others][other]
        query, other = query[different], other[different]
        # Candidates are in order of id, so ties go to the smaller one.
        order = np.lexsort((other, -scores[query, other], query))
        query, other = query[order], other[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        query, other = query[rank < count], other[rank < count]
        best.append((strip[query], others[other], scores[query, other]))
    query, other, score = (np.concatenate(column) for column in zip(*best))
    found = tile.select(["id", "row"]).take(pa.array(other))
    asked = tile.select(["id", "row"]).take(pa.array(query)).rename_columns(["query_id", "query_row"])
    part = pa.array(np.full(len(query), tile["part"][0].as_py()), pa.int32())
    return pa.table([*asked.columns, *found.columns, part, pa.array(score)], names=["query_id", "query_row", "id", "row", "part", "score"])


def top_matches(
    table: DataFrame, is_query: Column, count: int, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The `count` vectors with the highest scores for each query.

    Every component x becomes floor(scale * x), and the score is the inner
    product of these integers. Queries are the rows for which `is_query` is
    true; candidates are all rows but the query's own. Columns: `query_id`,
    `rank` (from 1), the candidate's id, and `score`; ties go to the smaller
    id. Vectors that are null or empty, or hold a null or non-finite component,
    take no part, and vectors are only compared with those of their length.
    Each tile picks its own best, and the lists are merged up a tree: first
    those of neighbouring tiles, then the rest. Scores must fit 64 bits.
    """
    ship_package(table.sparkSession)
    id_type = table.schema[id_column].dataType.simpleString()
    rows = (
        table.where(usable(vector_column))
        .select(
            F.col(id_column).alias("id"),
            F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
            F.coalesce(is_query, F.lit(False)).alias("query"),
        )
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    total, asked = rows.agg(F.count("*"), F.count_if("query")).first()
    parts, groups = max(1, -(-total // BLOCK_ROWS)), max(1, -(-asked // BLOCK_ROWS))

    def tiled(frame: DataFrame, query: bool) -> DataFrame:
        own, copied = ("asked", "part") if query else ("part", "asked")
        own_count, copies = (groups, parts) if query else (parts, groups)
        return frame.select(
            "id", "row", "vector", F.size("vector").alias("length"), F.lit(query).alias("query"),
            F.pmod(F.xxhash64("row"), F.lit(own_count)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(copied),
        )

    tiles = tiled(rows.where("query"), True).unionByName(tiled(rows, False))
    best = tiles.groupBy("part", "asked", "length").applyInArrow(
        lambda tile: _tile_best(tile, count),
        f"query_id {id_type}, query_row long, id {id_type}, row long, part int, score long",
    )
    order = [F.desc("score"), F.asc("id"), F.asc("row")]
    neighbours = Window.partitionBy("query_row", F.floor(F.col("part") / 64)).orderBy(*order)
    best = best.withColumn("rank", F.row_number().over(neighbours)).where(F.col("rank") <= count)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("query_row").orderBy(*order)))
    return best.where(F.col("rank") <= count).select("query_id", "rank", F.col("id").alias(id_column), "score")
