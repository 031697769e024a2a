"""Contiguous shards of about equal bytes from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagelake.llm.ordering import ordered_rows

# Bytes that a stored document takes besides its text.
ROW_BYTES = 16


def assign_shards(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Shard and slot of every document.

    One row per input row: the id, `size` (UTF-8 bytes of the text plus 16),
    `text_crc32` (unsigned; null texts count as empty), `shard` (0 to
    `shards` - 1) and `slot` (the position in the shard, from 0 without gaps).
    In the order of ids, a document belongs to the shard into whose equal
    share of all bytes its middle falls. Shards therefore hold contiguous ids,
    and their bytes differ by no more than a document. Repeated rows are rows
    of their own; null ids come first.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    sized = docs.select(
        F.col(id_column).alias("id"),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    ordered = ordered_rows(sized, "id")
    parts = ordered.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "part",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"),
    )
    within = Window.partitionBy("part").orderBy("place")
    reached = F.col("bytes_before") + F.sum("size").over(within)
    middle = reached - F.col("size") / 2
    placed = ordered.join(parts, "part").select(
        "id",
        "size",
        "text_crc32",
        F.floor(middle / F.col("total") * shards).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(within)).alias("row"),
    )
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    return placed.join(firsts, "shard").select(
        F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot")
    )


def write_shards(docs: DataFrame, shards: int, path: str, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Writes the documents as Parquet, one folder `shard=N` per shard, by slot.

    Ids must be unique and not null. The folder must not exist yet.
    """
    places = assign_shards(docs, shards, id_column, text_column).select(id_column, "shard", "slot")
    (
        docs.join(places, id_column)
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )
