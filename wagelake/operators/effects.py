"""Two-way additive least squares: y = m + a(row key) + b(column key) + error.

The fitted values depend on the data only through the cells (row key,
column key) with their count and sum of y, so Spark reduces the rows to that
cell table first (a partial aggregate; its size is the number of observed
pairs, not rows) and writes it to the checkpoint folder. The normal
equations are then solved by Jacobi-preconditioned conjugate gradients, as
Spark jobs, to a relative residual far below the precision the fitted values
need.
The effects themselves are not unique (a constant can move between a and b),
but the fitted values m + a + b are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.session import shared_dir


def two_way_fit(df: DataFrame, row_key: str, col_key: str, y: str) -> DataFrame:
    """Per observed (row_key, col_key): rows and the least-squares fitted value of `y`.

    An empty table gives no rows. Raises when the solution has not converged.
    """
    spark = df.sparkSession
    cells = df.groupBy(row_key, col_key).agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col(y)).alias("total"))
    shared_dir(spark)
    cells = cells.checkpoint(eager=True)
    if cells.isEmpty():
        return cells.select(row_key, col_key, "rows", F.col("total").cast("double").alias("fitted"))
    return _solve_with_spark(cells, row_key, col_key)


def _solve_with_spark(cells: DataFrame, row_key: str, col_key: str, tol: float = 1e-13) -> DataFrame:
    """Exact fit of a cell table with Spark jobs.

    The key side with fewer values (say countries) is kept: the other side's
    effects are eliminated (a_t = (s_t - sum_c n_tc b_c) / n_t), leaving a
    small symmetric system M b = r over the kept side. Conjugate gradients
    solve it; each product M b is one Spark job (an aggregate by the
    eliminated key, joined back to the cells, aggregated by the kept key),
    and b is joined to the cells as a table.
    """
    n_rows = cells.select(row_key).distinct().count()
    n_cols = cells.select(col_key).distinct().count()
    keep, drop = (col_key, row_key) if n_cols <= n_rows else (row_key, col_key)
    total_n, total_s = cells.agg(F.sum("rows"), F.sum("total")).first()
    mean = float(total_s) / float(total_n)
    centred = cells.withColumn("_ybar", F.col("total") / F.col("rows") - F.lit(mean))
    dropped = centred.groupBy(drop).agg(
        F.sum("rows").alias("_nd"), F.sum(F.col("rows") * F.col("_ybar")).alias("_sd")
    )
    base = centred.join(dropped, drop).checkpoint(eager=True)
    stats = base.groupBy(keep).agg(
        F.sum("rows").alias("_nk"),
        F.sum(F.col("rows") * F.col("_ybar") - F.col("rows") * F.col("_sd") / F.col("_nd")).alias("_rhs"),
        F.sum(F.col("rows") - F.col("rows") * F.col("rows") / F.col("_nd")).alias("_diag"),
    ).collect()
    keys = [r[keep] for r in stats]
    index = {k: i for i, k in enumerate(keys)}
    nk = np.array([r["_nk"] for r in stats], dtype=np.float64)
    rhs = np.array([r["_rhs"] for r in stats], dtype=np.float64)
    diag = np.array([r["_diag"] for r in stats], dtype=np.float64)
    diag = np.where(diag > 0, diag, 1.0)

    kept = cells.schema[keep].dataType.simpleString()

    def with_vector(v: np.ndarray, name: str) -> DataFrame:
        vector = cells.sparkSession.createDataFrame(list(zip(keys, map(float, v))), f"`{keep}` {kept}, {name} double")
        return base.join(vector, keep)

    def product(v: np.ndarray) -> np.ndarray:
        through = with_vector(v, "_v").groupBy(drop).agg(
            (F.sum(F.col("rows") * F.col("_v")) / F.first("_nd")).alias("_u")
        )
        back = (
            base.select(keep, drop, "rows")
            .join(through, drop)
            .groupBy(keep)
            .agg(F.sum(F.col("rows") * F.col("_u")).alias("_w"))
            .collect()
        )
        w = np.zeros(len(keys))
        for r in back:
            w[index[r[keep]]] = r["_w"]
        return nk * v - w

    b = np.zeros(len(keys))
    res = rhs.copy()
    z = res / diag
    p = z.copy()
    rz = res @ z
    norm0 = np.sqrt(rhs @ rhs) or 1.0
    for _ in range(10 * len(keys) + 100):
        if np.sqrt(res @ res) <= tol * norm0:
            break
        q = product(p)
        pq = p @ q
        if pq <= 0:
            break
        alpha = rz / pq
        b += alpha * p
        res -= alpha * q
        z = res / diag
        rz_new = res @ z
        p = z + (rz_new / rz) * p
        rz = rz_new
    if np.sqrt(res @ res) > 1e-10 * norm0:
        raise RuntimeError(f"the fit has not converged: relative residual {np.sqrt(res @ res) / norm0:.1e}")
    with_b = with_vector(b, "_b")
    effects = with_b.groupBy(drop).agg(
        ((F.first("_sd") - F.sum(F.col("rows") * F.col("_b"))) / F.first("_nd")).alias("_a")
    )
    return (
        with_b.join(effects, drop)
        .select(row_key, col_key, "rows", (F.lit(mean) + F.col("_a") + F.col("_b")).alias("fitted"))
    )
