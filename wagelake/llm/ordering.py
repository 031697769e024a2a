"""A total order over a large table, without one task that sees all of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.session import shared_dir


def ordered_rows(frame: DataFrame, *columns: str) -> DataFrame:
    """`frame` in order, with `part` and `place` (rising within a part).

    Parts are ranges of the order and hold about equal numbers of rows however
    often a value repeats: rows with equal columns are told apart by a number
    of their own. Running sums over the whole order then need only the totals
    of the parts before and the rows of one part. The order is written to the
    shared folder, so later steps and repeated tasks see the same parts.
    """
    shared_dir(frame.sparkSession)
    numbered = frame.withColumn("row_number_", F.monotonically_increasing_id()).checkpoint()
    keys = [*columns, "row_number_"]
    return (
        numbered.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .drop("row_number_")
        .withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()})
        .checkpoint()
    )
