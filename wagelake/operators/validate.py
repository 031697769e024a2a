"""Validation: keep rows whose values pass declared rules.

The predicate builders are public so that a quarantine of rejected rows and
per-stage counts use exactly the rules the filters use.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def allowed_condition(allowed: Mapping[str, Iterable]) -> Column:
    """True when every column holds one of its allowed values (case-sensitive)."""
    cond = F.lit(True)
    for c, values in allowed.items():
        cond = cond & F.col(c).isin(list(values))
    return cond


def positive_condition(cols: Sequence[str]) -> Column:
    """True when every column is strictly above zero."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) > 0)
    return cond


def resolve_year(as_of: int | _dt.date | None = None) -> int:
    """One as-of year per run: an explicit year, a date's year, or today's."""
    if as_of is None:
        return _dt.date.today().year
    if isinstance(as_of, _dt.date):
        return as_of.year
    return int(as_of)


def not_future_condition(year_col: str, as_of: int | _dt.date | None = None) -> Column:
    """True when `year_col` is at most the as-of year (inclusive, no lower bound)."""
    return F.col(year_col) <= F.lit(resolve_year(as_of))


def keep_allowed(df: DataFrame, allowed: Mapping[str, Iterable]) -> DataFrame:
    """Keep rows whose columns all hold allowed values."""
    return df.filter(allowed_condition(allowed))


def keep_positive(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows whose `cols` are all above zero."""
    return df.filter(positive_condition(cols))


def keep_not_future(df: DataFrame, year_col: str, as_of: int | _dt.date | None = None) -> DataFrame:
    """Keep rows whose `year_col` is not after the as-of year."""
    return df.filter(not_future_condition(year_col, as_of))
