"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words. Its documents then all have the
same expected number of copies, target over size. Expected copies are summed
along the source's documents in order of size, one random offset is added (of a
few drawn, the one that takes closest to the target), and
a document is taken once for every whole number that its stretch crosses. So a
document's copies differ from the expected number by less than one, and since
neighbours are of similar size, so does the source's word count by little more
than its longest document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagelake.llm.ordering import ordered_rows
from wagelake.llm.text import WORD_PATTERN, fresh_name

# No source or document is repeated more often than this.
MOST_COPIES = 3
# Expected copies are counted in units of 2^-30, so sums are exact.
UNIT_BITS = 30
# Random offsets drawn for each source; the one that comes closest to its target counts.
OFFSETS = 8


def source_targets(sources: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """Adds `target` to rows of (`source`, `source_size`).

    Sources in order (null last) weigh 1, 2, 3, 1, ... and share the total of
    all sizes by weight. A target stops at `most_copies` times its source's
    size, and what is cut off is shared among the others, until none is above.
    That is one common level times weight, found from running sums over the
    sources in the order in which they reach their limit.
    """
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.withColumn("weight", position % 3 + 1).withColumn("limit", most_copies * F.col("source_size"))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, on = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    left = total - F.coalesce(F.sum("limit").over(before), F.lit(0))
    levels = weighed.withColumn("level", left / F.sum("weight").over(on))
    fits = F.col("level") <= F.col("limit") / F.col("weight")
    level = F.min(F.when(fits, F.struct(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source", "level")))
    return levels.withColumn("common", level.over(Window.partitionBy())["level"]).select(
        "source",
        "source_size",
        F.least(F.col("limit").cast("double"), F.col("common") * F.col("weight")).alias("target"),
    )


def mixing_plan(
    docs: DataFrame,
    seed: int = 17,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """How often each document is taken.

    One row per input row: `id`, `source`, `size` (words), `source_size`,
    `target` (the source's, in words) and `copies` (0 to 3). Null and empty
    texts have size 0; a source without words has target 0. A null source is a
    source of its own. Reruns give the same copies; another seed moves the
    random offsets.
    """
    sized = docs.select(
        F.col(id_column).alias("id"),
        F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
    )
    ordered = ordered_rows(sized, "source", "size", "id")
    parts = ordered.groupBy("source", "part").agg(
        F.count("*").alias("rows"), F.sum("size").alias("words"), F.min("place").alias("first_place")
    )
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sources = source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")))
    parts = parts.withColumn("rows_before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    same_source = F.col("p.source").eqNullSafe(F.col("s.source"))
    known = parts.alias("p").join(sources.alias("s"), same_source).select(
        F.col("p.source").alias("own_source"), F.col("part").alias("own_part"), "rows_before", "first_place", "source_size", "target"
    )
    unit = F.lit(1 << UNIT_BITS).cast("long")
    expected = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * unit)).otherwise(0)
    index = F.col("rows_before") + F.col("place") - F.col("first_place")
    placed = (
        ordered.join(known, (F.col("part") == F.col("own_part")) & F.col("source").eqNullSafe(F.col("own_source")))
        .withColumn("expected", expected.cast("long"))
        .withColumn("reached", F.pmod(F.pmod(index, unit) * F.col("expected"), unit))
    )

    def copies(draw: int):
        offset = F.pmod(F.xxhash64(F.lit(seed + draw), F.coalesce("source", F.lit("")), F.col("source").isNull()), unit)
        return F.shiftright(F.pmod(F.col("reached") + offset, unit) + F.col("expected"), UNIT_BITS).cast("int")

    misses = [F.abs(F.sum(copies(draw) * F.col("size")) - F.first("target")) for draw in range(OFFSETS)]
    draws = placed.groupBy("source").agg(
        F.array_min(F.array(*[F.struct(miss, F.lit(draw)) for draw, miss in enumerate(misses)]))["col2"].alias("draw")
    )
    draws = draws.select(F.col("source").alias("drawn_source"), "draw")
    taken = F.element_at(F.array(*map(copies, range(OFFSETS))), F.col("draw") + 1)
    return placed.join(draws, F.col("source").eqNullSafe(F.col("drawn_source"))).select(
        "id", "source", "size", "source_size", "target", taken.alias("copies")
    )


def mix_documents(
    docs: DataFrame,
    seed: int = 17,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """The mixed documents: each row of `docs` as often as the plan takes it.

    Columns are those of `docs`. Rows that share id, source and size take
    their copies in any order.
    """
    plan = mixing_plan(docs, seed, id_column, source_column, text_column)
    number = F.row_number().over(Window.partitionBy("id", "source", "size").orderBy("copies"))
    plan = plan.select(
        F.struct("id", "source", "size").alias("key"), number.alias("number"), F.col("copies")
    ).where("copies > 0")
    key, own, copy = fresh_name(docs, "mix_key"), fresh_name(docs, "mix_number"), fresh_name(docs, "mix_copy")
    size = F.coalesce(F.regexp_count(text_column, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    keyed = docs.withColumn(
        key, F.struct(F.col(id_column).alias("id"), F.col(source_column).alias("source"), size.alias("size"))
    )
    keyed = keyed.withColumn(own, F.row_number().over(Window.partitionBy(key).orderBy(F.xxhash64(text_column))))
    plan = plan.select(F.col("key").alias(f"_{key}"), F.col("number").alias(f"_{own}"), F.col("copies").alias(copy))
    return (
        keyed.join(plan, (F.col(key) == F.col(f"_{key}")) & (F.col(own) == F.col(f"_{own}")))
        .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copy))))
        .select(*docs.columns)
    )
