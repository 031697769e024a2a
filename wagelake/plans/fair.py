"""Fair typical salaries of job titles: titles with few answers are drawn towards the overall level.

Log salaries follow a model with one normal effect per title and one normal
error per row. How strongly a title's own mean counts depends on the variance
between titles against that within them; both are fitted by maximum likelihood.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.plans.quality import latest_response_revisions_from_tables


@dataclass(frozen=True)
class Spread:
    """Overall mean, and variances between groups and within them."""

    mean: float
    between: float
    within: float


def fit_spread(groups: DataFrame) -> Spread:
    """Maximum-likelihood fit from one row per group: `n`, `mean` and `squares` (around that mean).

    Groups of equal size enter the likelihood through three sums, so the driver
    gets one row per distinct size: at most sqrt(2 N) for N rows of data.
    Where the data cannot tell the variances apart (no group has two rows, or
    all values are equal), the one between groups is 0.
    """
    centre = groups.agg(F.sum(F.col("n") * F.col("mean")) / F.sum("n")).first()[0]
    if centre is None:
        return Spread(0.0, 0.0, 0.0)
    off = F.col("mean") - F.lit(centre)
    sizes = groups.groupBy("n").agg(F.count("*"), F.sum(off), F.sum(off * off), F.sum("squares")).orderBy("n").collect()
    n, k, sums, squares, inside = np.array([tuple(row) for row in sizes], float).T
    rows, within = float(n @ k), float(inside.sum())

    def at(ratio: float) -> tuple[float, float, float, float]:
        """For between / within = ratio: best mean, within, likelihood term and its slope."""
        shrink = 1 + n * ratio
        mean = float((n / shrink) @ sums / ((n / shrink) @ k))
        apart = np.maximum(squares - 2 * mean * sums + k * mean * mean, 0)
        total = within + float((n / shrink) @ apart)
        slope = float((n / shrink) @ k) - rows * float((n / shrink) ** 2 @ apart) / max(total, 1e-300)
        return mean, total / rows, rows * np.log(max(total, 1e-300)) + float(np.log(shrink) @ k), slope

    if n.max() == 1 or at(0.0)[1] <= 1e-24:
        mean, variance, *_ = at(0.0)
        return Spread(centre + mean, 0.0, variance)
    grid = np.append(0.0, np.logspace(-12, 12, 481))
    best = int(np.argmin([at(ratio)[2] for ratio in grid]))
    low, high = grid[max(best - 1, 0)], grid[min(best + 1, len(grid) - 1)]
    if best == 0 and at(0.0)[3] >= 0:
        high = low
    for _ in range(200):  # halve the range in which the slope turns from falling to rising
        middle = (low + high) / 2
        low, high = (middle, high) if at(middle)[3] < 0 else (low, middle)
    mean, variance, *_ = at(high)
    return Spread(centre + mean, high * variance, variance)


def fair_title_averages(answers: DataFrame) -> DataFrame:
    """Per job title: responses, typical salary (geometric mean), the weight of the
    title's own answers, and the salary drawn towards the overall level."""
    logged = answers.select("job_title", F.log("salary_usd").alias("y"))
    titles = logged.groupBy("job_title").agg(
        F.count("*").alias("n"), F.avg("y").alias("mean"), (F.var_pop("y") * F.count("*")).alias("squares")
    ).checkpoint()
    spread = fit_spread(titles)
    own = F.col("n") * F.lit(spread.between)
    weight = own / (own + F.lit(spread.within)) if spread.between else F.lit(0.0)
    return titles.withColumn("weight", weight).select(
        "job_title",
        F.col("n").alias("responses"),
        F.exp("mean").alias("typical_usd"),
        "weight",
        F.exp(F.lit(spread.mean) + F.col("weight") * (F.col("mean") - F.lit(spread.mean))).alias("fair_usd"),
    )


def fair_title_averages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fair_title_averages(latest_response_revisions_from_tables(spark, tables_dir))
