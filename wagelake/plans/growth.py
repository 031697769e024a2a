"""Pay growth between years, with and without the change in who answered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagelake.plans.salaries import clean_from_tables

CELL = ["job_title", "experience_level", "company_country"]


def mix_adjusted_pay_growth(clean: DataFrame) -> DataFrame:
    """Per work year: growth of the typical (geometric mean) salary, and the growth
    left when the mix of titles, levels and countries is held fixed.

    The adjusted growth compares each cell present in both years with itself
    and weighs it by its rows in the earlier year. Everything after the first
    aggregate works on one row per year and cell.
    """
    cells = clean.groupBy("work_year", *CELL).agg(F.count("*").alias("n"), F.avg(F.ln("salary_usd")).alias("log_usd"))
    by_year = Window.orderBy("work_year")  # one row per year
    typical = F.exp(F.sum(F.col("n") * F.col("log_usd")) / F.sum("n"))
    years = (
        cells.groupBy("work_year")
        .agg(F.sum("n").alias("rows"), typical.alias("typical_usd"))
        .withColumn("previous_year", F.lag("work_year").over(by_year))
        .withColumn("growth_pct", 100 * (F.col("typical_usd") / F.lag("typical_usd").over(by_year) - 1))
    )
    earlier = cells.select(
        F.col("work_year").alias("previous_year"), *CELL, F.col("n").alias("weight"), F.col("log_usd").alias("log_before")
    )
    change = F.sum(F.col("weight") * (F.col("log_usd") - F.col("log_before"))) / F.sum("weight")
    matched = (
        cells.join(years.select("work_year", "previous_year"), "work_year")
        .join(earlier, ["previous_year", *CELL])
        .groupBy("work_year")
        .agg(F.count("*").alias("matched_cells"), (100 * (F.exp(change) - 1)).alias("adjusted_growth_pct"))
    )
    return years.join(matched, "work_year", "left").select(
        "work_year",
        "previous_year",
        "rows",
        "typical_usd",
        "growth_pct",
        F.coalesce("matched_cells", F.lit(0)).alias("matched_cells"),
        "adjusted_growth_pct",
    )


def mix_adjusted_pay_growth_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mix_adjusted_pay_growth(clean_from_tables(spark, tables_dir))
