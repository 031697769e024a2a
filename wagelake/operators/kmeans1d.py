"""One-dimensional k-means with a proven bound on its cost.

In one dimension the best clusters are contiguous ranges of the sorted values.
Spark reduces the rows to a fixed range of bins of neighbouring values (rows, sum,
sum of squares, smallest and largest value), whose number does not depend on
the data, and a dynamic program finds the best clusters of whole bins. A second
program, in which the bins that hold a break cost nothing, gives a lower bound
for any clustering. While the two differ by more than the tolerance, the bins
around the breaks are split and the rows are counted again. Each layer of
the programs is solved by divide and conquer on the monotone split points, one
recursion depth per vectorised numpy step.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.session import shared_dir

# Bins of the first pass. Later passes split the bins up to NEAR places from a
# possible break into PARTS each. BINS and PARTS are powers of two, so that the
# parts of a bin fall into it exactly.
BINS = 65536
NEAR = 512
PARTS = 16


def _layer(prev: np.ndarray, cost, m: int, first: int) -> tuple[np.ndarray, np.ndarray]:
    """best[i] = min over t of prev[t] + cost(t+1, i), for i >= first; argmin in `arg`.

    Divide and conquer on the monotone argmin, one recursion depth at a time:
    every open range's middle point is evaluated against its candidate split
    points in one vectorised step, so a layer costs O(m log m) work in
    O(log m) numpy calls. Ties go to the smallest split point.
    """
    best = np.full(m, np.inf)
    arg = np.full(m, -1, dtype=np.int64)
    lo = np.array([first], dtype=np.int64)
    hi = np.array([m - 1], dtype=np.int64)
    olo = np.array([first - 1], dtype=np.int64)
    ohi = np.array([m - 2], dtype=np.int64)
    while lo.size:
        mid = (lo + hi) // 2
        stop = np.minimum(mid - 1, ohi)
        lengths = stop - olo + 1
        seg = np.repeat(np.arange(mid.size), lengths)
        offsets = np.cumsum(lengths) - lengths
        ts = olo[seg] + (np.arange(int(lengths.sum())) - offsets[seg])
        vals = prev[ts] + cost(ts + 1, mid[seg])
        seg_min = np.minimum.reduceat(vals, offsets)
        hits = np.flatnonzero(vals == seg_min[seg])
        first_hit = hits[np.searchsorted(seg[hits], np.arange(mid.size))]
        opt = ts[first_hit]
        best[mid], arg[mid] = seg_min, opt
        left = lo <= mid - 1
        right = mid + 1 <= hi
        lo, hi, olo, ohi = (
            np.concatenate([lo[left], (mid + 1)[right]]),
            np.concatenate([(mid - 1)[left], hi[right]]),
            np.concatenate([olo[left], opt[right]]),
            np.concatenate([opt[left], ohi[right]]),
        )
    return best, arg


def _range_cost(rows: np.ndarray, sums: np.ndarray, squares: np.ndarray) -> Callable:
    """Sum of squares around the mean for the bins a to b (included)."""
    n, s1, s2 = (np.concatenate([[0.0], np.cumsum(c)]) for c in (rows, sums, squares))

    def cost(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        s = s1[b + 1] - s1[a]
        return np.maximum(s2[b + 1] - s2[a] - s * s / (n[b + 1] - n[a]), 0.0)

    return cost


def _best_starts(cost: Callable, m: int, k: int) -> tuple[list[int], float]:
    k = min(k, m)
    layer = cost(np.zeros(m, dtype=np.int64), np.arange(m))
    args = []
    for j in range(1, k):
        layer, arg = _layer(layer, cost, m, j)
        args.append(arg)
    starts = [0] * k
    end = m - 1
    for j in range(k - 1, 0, -1):
        t = int(args[j - 1][end])
        starts[j] = t + 1
        end = t
    return starts, float(layer[m - 1])


def optimal_breaks(values: np.ndarray, weights: np.ndarray, k: int) -> tuple[list[int], float]:
    """Exact k-means on sorted distinct `values` with multiplicities `weights`.

    Returns the start index of each cluster and the minimum total within-cluster
    sum of squares.
    """
    x = values - values.mean()
    return _best_starts(_range_cost(weights, weights * x, weights * x * x), len(values), k)


def lower_bound(cost: Callable, mixed: np.ndarray, k: int) -> tuple[float, list[int]]:
    """A cost that no k clusters of the rows can go below, and the bins left out for it.

    A break may fall inside a bin that is `mixed` (holds several values).
    Leaving such a bin's rows out can only lower the cost, so the best clusters
    with one bin left out at each break cost no more than any clustering.
    """
    m = len(mixed)
    layers = [cost(np.zeros(m, dtype=np.int64), np.arange(m))]
    relaxed, args = [], []
    for _ in range(1, k):
        without = np.where(mixed, np.concatenate([[0.0], layers[-1][:-1]]), np.inf)
        relaxed.append(np.minimum(layers[-1], without))
        best, arg = _layer(relaxed[-1], cost, m, 1) if m > 1 else (np.full(1, np.inf), np.zeros(1, np.int64))
        best = np.minimum(best, relaxed[-1])
        arg = np.where(best == relaxed[-1], np.arange(m), arg)
        layers.append(best)
        args.append(arg)
    left_out, end = [], m - 1
    for j in range(len(args) - 1, -1, -1):
        if end < 0:
            break
        end = int(args[j][end])
        if relaxed[j][end] < layers[j][end]:
            left_out.append(end)
            end -= 1
    return float(layers[-1][-1]), left_out


def kmeans_bands(
    df: DataFrame, value: str, k: int = 5, transform: str = "log", bins: int = BINS, tolerance: float = 0.0009
) -> DataFrame:
    """Split rows into k contiguous bands of the whole-number column `value` so that
    the within-band sum of squares of log(value) (or of value itself with
    transform='none') exceeds the smallest possible one by `tolerance` at most.
    Rows with a NULL value, and on the log scale values of zero or less, are left out.

    Returns (band, lower, upper, rows, center) with band 1 the lowest; center is
    exp(mean of log value) on the log scale and the plain mean otherwise. With
    fewer distinct values than k there is one band for each.
    """
    spark = df.sparkSession
    schema = "band int, lower bigint, upper bigint, rows bigint, center double"
    log = transform == "log"
    v = F.col(value).cast("double")
    present = df.where(v > 0) if log else df.where(v.isNotNull())
    shared_dir(spark)
    counted = present.groupBy(v.alias("v")).agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    x = F.log("v") if log else F.col("v")
    low, high, middle = counted.agg(F.min(x), F.max(x), F.avg(x)).first()
    if low is None:
        return spark.createDataFrame([], schema)
    place = (x - F.lit(low)) / F.lit(high - low or 1.0)
    counted = counted.select("v", "n", (x - F.lit(middle)).alias("x"), place.alias("place"))
    fineness, key = bins, F.floor(F.col("place") * bins)
    while True:
        summary = (
            counted.groupBy(key.alias("bin"))
            .agg(
                F.min("v"), F.max("v"), F.sum("n").cast("double"),
                F.sum(F.col("n") * F.col("x")), F.sum(F.col("n") * F.col("x") * F.col("x")),
            )
            .toPandas()
            .sort_values("bin")
        )
        keys = summary.pop("bin").tolist()
        least, most, rows, sums, squares = summary.to_numpy(np.float64).T
        cost = _range_cost(rows, sums, squares)
        starts, reached = _best_starts(cost, len(rows), k)
        bound, left_out = lower_bound(cost, least < most, k)
        done = not left_out or len(starts) == k and reached <= bound * (1 + tolerance)
        if done or fineness * PARTS > 2**53:
            break
        fineness *= PARTS
        near = F.lit(False)
        for at in {*left_out, *starts[1:]}:
            near |= key.between(keys[max(0, at - NEAR)], keys[min(len(keys) - 1, at + NEAR)])
        counted = counted.withColumn("bin", F.when(near, F.floor(F.col("place") * fineness)).otherwise(key * PARTS))
        key = F.col("bin")
    bands = []
    for band, (a, b) in enumerate(zip(starts, [*starts[1:], len(rows)]), 1):
        mean = float(sums[a:b].sum() / rows[a:b].sum()) + middle
        center = float(np.exp(mean)) if log else mean
        bands.append((band, int(least[a]), int(most[b - 1]), int(rows[a:b].sum()), center))
    return spark.createDataFrame(bands, schema)
