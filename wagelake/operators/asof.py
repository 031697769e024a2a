"""As-of join: attach the latest right-hand row on or before each left row's day.

Spark has no as-of join, and the usual union-then-window trick sorts every
row of a key in one task (all US-dollar lines, say). Instead the right side,
usually a small reference table, is turned into daily validity rows:

* each right row is valid from its day up to the day before the key's next
  row, expanded into one row per day (`sequence` + `explode`);
* the key's last row stays open-ended and is matched separately for left
  days after it.

Both are plain equi-joins on (key, day), so a hot key spreads over its days
and adaptive execution may broadcast the expanded side when it is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_on_or_before(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    left_day: str,
    right_key: str,
    right_day: str,
    values: Sequence[str],
) -> DataFrame:
    """Left rows with `right_day` and `values` of the latest right row whose key equals
    `left_key` and whose day is on or before `left_day` (NULLs when none).

    Right rows are taken as given; filter them first (e.g. drop NULL values).
    Every left row is kept exactly once, given at most one right row per
    (key, day).
    """
    w = Window.partitionBy(right_key).orderBy(right_day)
    spans = right.select(
        F.col(right_key).alias("_asof_k"),
        F.col(right_day).alias("_asof_from"),
        F.lead(right_day).over(w).alias("_asof_next"),
        *[F.col(v).alias(f"_asof_v_{v}") for v in values],
    )
    closed = spans.filter(F.col("_asof_next").isNotNull()).select(
        "_asof_k",
        F.explode(F.sequence(F.col("_asof_from"), F.date_sub(F.col("_asof_next"), 1))).alias("_asof_day"),
        "_asof_from",
        *[f"_asof_v_{v}" for v in values],
    )
    tail = spans.filter(F.col("_asof_next").isNull()).select(
        F.col("_asof_k").alias("_asof_tk"),
        F.col("_asof_from").alias("_asof_tfrom"),
        *[F.col(f"_asof_v_{v}").alias(f"_asof_t_{v}") for v in values],
    )
    day = F.col(left_day).cast("date")
    joined = left.join(
        closed, (F.col(left_key) == F.col("_asof_k")) & (day == F.col("_asof_day")), "left"
    ).join(tail, (F.col(left_key) == F.col("_asof_tk")) & (day >= F.col("_asof_tfrom")), "left")
    picked = {right_day: F.coalesce(F.col("_asof_from"), F.col("_asof_tfrom"))}
    for v in values:
        picked[v] = F.when(F.col("_asof_from").isNotNull(), F.col(f"_asof_v_{v}")).otherwise(F.col(f"_asof_t_{v}"))
    out = joined.withColumns(picked)
    return out.drop("_asof_k", "_asof_day", "_asof_from", "_asof_tk", "_asof_tfrom", *[f"_asof_v_{v}" for v in values], *[f"_asof_t_{v}" for v in values])
