"""Cleaning: drop incomplete rows, fill defaults, normalise text.

Each operator is one Spark call over the listed columns, so a chain of them
collapses into a single projection and filter in the optimised plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType


def complete_condition(cols: Sequence[str], floating: Sequence[str] = ()) -> Column:
    """True when none of `cols` is NULL, and none of the `floating` ones is NaN."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
        if c in floating:
            cond = cond & ~F.isnan(F.col(c))
    return cond


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of `cols` is NULL (NaN counts as missing for floating columns).

    Written as IS NOT NULL predicates so that Catalyst pushes the checks on
    stored columns down to the file scan.
    """
    floating = [f.name for f in df.schema.fields if f.name in cols and isinstance(f.dataType, FractionalType)]
    return df.filter(complete_condition(cols, floating))


def fill_numeric(df: DataFrame, cols: Sequence[str], value: int | float = 0) -> DataFrame:
    """Replace NULL in numeric `cols` by `value`; string columns are left alone."""
    return df.na.fill(value, subset=list(cols))


def fill_text(df: DataFrame, cols: Sequence[str], value: str = "unknown") -> DataFrame:
    """Replace NULL in string `cols` by `value`."""
    return df.na.fill(value, subset=list(cols))


def lowercase(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Lower-case `cols` by full Unicode rules (final sigma, dotted capital I)."""
    return df.withColumns({c: F.lower(F.col(c)) for c in cols})


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Strip leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return df.withColumns({c: F.trim(F.col(c)) for c in cols})
