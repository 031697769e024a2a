"""Locating input tables and the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagelake.session import run_dir, shared_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table `name` stored as `<tables_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


# The shared work folder and per-run folders live in `wagelake.session`.
__all__ = ["read_table", "run_dir", "shared_dir"]
