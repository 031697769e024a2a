"""Currency checks: USD amounts against published exchange rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.operators.asof import latest_on_or_before
from wagelake.plans.inputs import read_table, run_dir
from wagelake.plans.salaries import (
    RESULTS,
    SURVEY_CLOSING_YEAR,
    clean_from_tables,
    salaries_clean,
    typed_lines_from_tables,
)
from wagelake.session import run_concurrently

# A USD amount is flagged when it differs from the converted amount by more than 10%.
CONVERSION_TOLERANCE = 0.10


def yearly_rates(rates: DataFrame) -> DataFrame:
    """Mean published rate per (currency, calendar year), NULL quotes ignored.

    Its size is bounded by currencies x years of the rate table.
    """
    return (
        rates.filter(F.col("usd_per_unit").isNotNull())
        .groupBy("currency", F.year("rate_date").alias("rate_year"))
        .agg(F.avg("usd_per_unit").alias("rate"))
    )


def usd_conversion_check(clean: DataFrame, rates: DataFrame, tolerance: float = CONVERSION_TOLERANCE) -> DataFrame:
    """Clean rows whose USD amount is more than `tolerance` away from salary x yearly rate."""
    yr = yearly_rates(rates)
    joined = clean.join(
        yr, (clean.salary_currency == yr.currency) & (clean.work_year == yr.rate_year), "inner"
    )
    expected = F.col("salary") * F.col("rate")
    flagged = joined.withColumn("expected_usd", expected).filter(
        F.abs(F.col("salary_usd") - F.col("expected_usd")) > F.lit(tolerance) * F.col("expected_usd")
    )
    return flagged.select(
        "response_id",
        "revision",
        "salary_currency",
        "salary",
        "salary_usd",
        "expected_usd",
        (F.try_divide(F.col("salary_usd"), F.col("expected_usd")) - F.lit(1.0)).alias("deviation"),
    )


def repair_unconverted_salaries(
    clean: DataFrame, rates: DataFrame, tolerance: float = CONVERSION_TOLERANCE
) -> DataFrame:
    """The clean rows with USD amounts mended where the sender left the local amount.

    Such an amount equals the local salary and is more than `tolerance` away
    from salary x yearly rate, which replaces it in whole dollars (at least 1).
    `delivered_usd` keeps the amount as sent; `repaired` marks the mended rows.
    """
    yr = yearly_rates(rates)
    joined = clean.join(yr, (clean.salary_currency == yr.currency) & (clean.work_year == yr.rate_year), "left")
    expected, sent = F.col("salary") * F.col("rate"), F.col("salary_usd")
    unconverted = (sent == F.col("salary")) & (F.abs(sent - expected) > F.lit(tolerance) * expected)
    marked = joined.withColumns({"delivered_usd": sent, "repaired": F.coalesce(unconverted, F.lit(False))})
    whole = F.greatest(F.round(expected).cast("bigint"), F.lit(1))
    mended = marked.withColumn("salary_usd", F.when(F.col("repaired"), whole).otherwise(sent))
    return mended.select(*clean.columns, "delivered_usd", "repaired")


def repair_salaries_job(spark: SparkSession, clean: DataFrame, rates: DataFrame, output_dir: str) -> DataFrame:
    """Write the repaired clean table and the five results recomputed from it.

    They go to new folders under `output_dir`, named `salaries_repaired` and as
    the results. Returns the repaired table as read back.
    """
    path = f"{output_dir.rstrip('/')}/salaries_repaired"
    repair_unconverted_salaries(clean, rates).write.parquet(path)
    repaired = spark.read.parquet(path)
    run_concurrently(lambda name: RESULTS[name](repaired).write.parquet(f"{output_dir.rstrip('/')}/{name}"), list(RESULTS))
    return repaired


def salary_usd_at_submission(clean: DataFrame, rates: DataFrame) -> DataFrame:
    """Each clean row converted at the latest non-null rate on or before its submission day.

    `clean` must carry `submitted_at` (see `salaries_clean(..., carry=[...])`).
    """
    published = rates.filter(F.col("usd_per_unit").isNotNull()).select("currency", "rate_date", "usd_per_unit")
    left = clean.select(
        "response_id", "revision", "salary_currency", "salary", F.to_date("submitted_at").alias("_day")
    )
    joined = latest_on_or_before(
        left, published, "salary_currency", "_day", "currency", "rate_date", ["usd_per_unit"]
    )
    return joined.select(
        "response_id",
        "revision",
        "salary_currency",
        "rate_date",
        "usd_per_unit",
        (F.col("salary") * F.col("usd_per_unit")).alias("usd_at_submission"),
    )


def usd_conversion_check_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = salaries_clean(typed_lines_from_tables(spark, tables_dir), SURVEY_CLOSING_YEAR)
    return usd_conversion_check(clean, read_table(spark, tables_dir, "currency_rates"))


def repair_unconverted_salaries_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    rates = read_table(spark, tables_dir, "currency_rates")
    return repair_salaries_job(spark, clean_from_tables(spark, tables_dir), rates, run_dir(spark, "repaired"))


def salary_usd_at_submission_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = salaries_clean(typed_lines_from_tables(spark, tables_dir), SURVEY_CLOSING_YEAR, carry=["submitted_at"])
    return salary_usd_at_submission(clean, read_table(spark, tables_dir, "currency_rates"))
