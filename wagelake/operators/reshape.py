"""Projections: recode values, drop, rename and order columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def recode_expr(col: str, mapping: Mapping) -> Column:
    """A CASE expression over `mapping` with no default: other values become NULL."""
    expr = None
    for key, value in mapping.items():
        cond = F.col(col) == F.lit(key)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr if expr is not None else F.lit(None)


def recode(df: DataFrame, col: str, mapping: Mapping, into: str) -> DataFrame:
    """Add column `into` holding `mapping[col]`, NULL for unmapped values."""
    return df.withColumn(into, recode_expr(col, mapping))


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.drop(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def project(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pick and order the output columns."""
    return df.select(*cols)
