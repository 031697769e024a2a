"""Aggregations, extremes, top-k lists and exact quantiles.

All grouped statistics are declarative `groupBy().agg()` calls, so Spark runs
a partial (map-side) aggregate before the shuffle and a hot key costs one
partial row per task, not one task holding all its rows. Top-k is a sort
fused with its limit (`TakeOrderedAndProject`): each task keeps k rows and
only those are merged, so no full sort of the input happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelake.operators.ranking import join_null_safe, smaller_counts


def group_mean(df: DataFrame, keys: Sequence[str], value: str, alias: str) -> DataFrame:
    """Arithmetic mean of `value` per group of `keys`, unrounded."""
    return df.groupBy(*keys).agg(F.avg(value).alias(alias))


def group_stats(df: DataFrame, keys: Sequence[str], value: str, prefix: str = "salary_usd") -> DataFrame:
    """Row count, mean, minimum and maximum of `value` per group.

    Columns: keys..., rows, average_<prefix>, min_<prefix>, max_<prefix>.
    """
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(value).alias(f"average_{prefix}"),
        F.min(value).alias(f"min_{prefix}"),
        F.max(value).alias(f"max_{prefix}"),
    )


def _order(by: str, descending: bool, tie_breakers: Sequence[str]) -> list[Column]:
    first = F.col(by).desc_nulls_last() if descending else F.col(by).asc_nulls_last()
    return [first] + [F.col(c).asc_nulls_last() for c in tie_breakers]


def top_k(
    df: DataFrame,
    by: str,
    k: int,
    cols: Sequence[str],
    descending: bool = True,
    tie_breakers: Sequence[str] | None = None,
) -> DataFrame:
    """The k rows with the largest (or smallest) `by`, as rows rather than distinct values.

    Ties are broken on `tie_breakers`, by default the other output columns in
    ascending order, so the answer is deterministic.
    """
    if tie_breakers is None:
        tie_breakers = [c for c in cols if c != by]
    return df.orderBy(*_order(by, descending, tie_breakers)).limit(k).select(*cols)


def row_with_max(df: DataFrame, by: str, cols: Sequence[str]) -> DataFrame:
    """One row holding the largest `by` with its companion columns; no row for empty input."""
    return top_k(df, by, 1, cols, descending=True)


def row_with_min(df: DataFrame, by: str, cols: Sequence[str]) -> DataFrame:
    """One row holding the smallest `by` with its companion columns; no row for empty input."""
    return top_k(df, by, 1, cols, descending=False)


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """At most n rows: an unordered limit, or the first n in `order_by` order."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probabilities: Sequence[float]
) -> DataFrame:
    """Exact p-quantiles per group: position (n-1)p, interpolated linearly.

    Distributed ranks (see `smaller_counts`) tell which values hold the two
    positions around each quantile, so no task needs all values of a group.
    Rows with a NULL value are left out. Returns keys, rows, average and an
    array column `quantiles` in the order of `probabilities`.
    """
    ranked = smaller_counts(df.where(F.col(value).isNotNull()), keys, value)
    v = F.col(value).cast("double")

    def at(position: Column) -> Column:
        here = (F.col("smaller") <= position) & (position < F.col("smaller") + F.col("rows_at_value"))
        return F.max(F.when(here, v))

    def quantile(p: float) -> Column:
        position = (F.col("group_rows") - 1) * F.lit(float(p))
        share = F.max(position - F.floor(position))
        return at(F.floor(position)) * (1 - share) + at(F.ceil(position)) * share

    rows = F.sum("rows_at_value")
    return ranked.groupBy(*keys).agg(
        rows.alias("rows"),
        (F.sum(v * F.col("rows_at_value")) / rows).alias("average"),
        F.array(*[quantile(p) for p in probabilities]).alias("quantiles"),
    )


def top_distinct_per_group(
    df: DataFrame, keys: Sequence[str], value: str, n: int, place: str = "place", count: str = "rows_at_value"
) -> DataFrame:
    """The n largest distinct values of `value` per group, with how many rows hold each.

    Rows are first reduced to distinct (group, value) counts with a partial
    aggregate. The dense-rank filter then lets Spark insert a partial
    `WindowGroupLimit` before the shuffle, so each task forwards at most n
    values per group and a hot group never lands whole in one task.
    """
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias(count))
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc())
    return (
        counted.withColumn(place, F.dense_rank().over(w))
        .filter(F.col(place) <= n)
        .select(*keys, F.col(place).cast("int").alias(place), value, count)
    )


def rank_by_average(
    df: DataFrame, partition: Sequence[str], item: str, value: str, block_width: int = 10
) -> DataFrame:
    """Per (partition, item): rows, mean of the whole-number column `value` and the
    competition rank of the mean within the partition (1 + the number of items
    with a strictly higher mean).

    Items are ranked within blocks of means `block_width` wide, and the items
    of higher blocks are added from a table of block totals, so a partition
    with very many items is spread over tasks.
    """
    mean = f"average_{value}"
    items = df.groupBy(*partition, item).agg(
        F.count(F.lit(1)).alias("rows"), (F.sum(value) / F.count(value)).alias(mean)
    )
    items = items.withColumn("_block", F.floor(F.col(mean) / F.lit(block_width)))
    above = Window.partitionBy(*partition).orderBy(F.col("_block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    blocks = items.groupBy(*partition, "_block").agg(F.count(F.lit(1)).alias("_items"))
    blocks = blocks.withColumn("_higher", F.coalesce(F.sum("_items").over(above), F.lit(0))).drop("_items")
    within = Window.partitionBy(*partition, "_block").orderBy(F.col(mean).desc())
    ranked = items.withColumn("_rank", F.rank().over(within))
    return join_null_safe(ranked, blocks, [*partition, "_block"]).select(
        *partition, item, "rows", mean, (F.col("_rank") + F.col("_higher")).cast("int").alias("rank")
    )
