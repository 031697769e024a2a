"""Rows with equal keys brought to one task, without sorting them beforehand.

Before a shuffle, Spark's aggregates sort all text rows of a task, which helps
little where keys hardly repeat and takes memory in proportion to the task's
input. Here repeated rows are dropped within each small batch that is read, so
a row repeated very often still arrives only a few times.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wagelake.session import ship_package

# Most rows, on average, that one task gets to group or order.
TASK_ROWS = 500_000


def _first_rows(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = pa.table([*(batch[key] for key in keys), pa.array(np.arange(len(batch)))], names=[*keys, "_at"])
        first = table.group_by(keys, use_threads=False).aggregate([("_at", "min")])["_at_min"]
        yield batch if len(first) == len(batch) else batch.take(first.combine_chunks())


def gather_rows(df: DataFrame, key: str, copy_keys: Sequence[str]) -> DataFrame:
    """`df` partitioned by `key`; most rows that repeat an earlier one's `copy_keys` are gone.

    Later steps that group or order by `key` need no further shuffle. Those that
    must see every row once still have to drop the remaining copies. A large
    `df`, whose rows are counted first, gets more partitions than the session's
    number for shuffles, so that a task's memory doesn't grow with the input.
    """
    spark = df.sparkSession
    ship_package(spark)
    keys = list(copy_keys)
    first = df.mapInArrow(lambda batches: _first_rows(batches, keys), df.schema)
    parts = df.count() // TASK_ROWS + 1
    return first.repartition(parts, key) if parts > int(spark.conf.get("spark.sql.shuffle.partitions")) else first.repartition(key)
