"""Approximate answers in one pass with bounded memory per task.

* distinct titles per country: HyperLogLog++ (`approx_count_distinct`);
* medians and deciles: Greenwald-Khanna sketches (`percentile_approx`), whose
  rank error is at most n / accuracy;
* a 10% Bernoulli sample for cheap averages;
* frequent titles: a mergeable frequent-items sketch (`approx_top_k`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.plans.inputs import read_table
from wagelake.plans.salaries import SURVEY_CLOSING_YEAR, clean_from_tables, salaries_clean, type_salary_lines

# HyperLogLog++ target relative standard deviation (1%).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000
# Sampling parameters of the sampled averages.
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 20250101
# Frequent titles: support threshold, and counters per task.
FREQUENT_SUPPORT = 0.01
FREQUENT_TRACKED = 10_000


def approx_distinct_titles_by_country(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return clean.groupBy("company_country").agg(
        F.approx_count_distinct("job_title", rsd).cast("double").alias("titles_estimate")
    )


def approx_median_salary_by_title(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    return clean.groupBy("job_title").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("salary_usd", 0.5, accuracy).alias("approx_median"),
    )


def approx_salary_quantiles_by_country(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    deciles = F.array(*[F.lit(d / 10) for d in range(1, 10)])
    per_country = clean.groupBy("company_country").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("salary_usd", deciles, accuracy).alias("values"),
    )
    return per_country.select(
        "company_country", "rows", F.posexplode("values").alias("pos", "value")
    ).select("company_country", (F.col("pos") + 1).cast("int").alias("decile"), "rows", "value")


def sample_stored_rows(stored: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """A Bernoulli sample of a table as read from its files.

    A row is drawn by its file name and its place in the file, so the same seed
    gives the same sample however the files are split into tasks, and repeated
    rows are drawn independently.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), 11)
    return stored.where(draw < F.lit(int(fraction * 2**53)))


def sampled_average_by_experience(clean_sample: DataFrame) -> DataFrame:
    """Mean salary per level over a sample of the clean rows."""
    return clean_sample.groupBy("experience_level").agg(
        F.count(F.lit(1)).alias("sample_rows"), F.avg("salary_usd").alias("estimated_average")
    )


def approx_frequent_titles(
    spark: SparkSession, clean: DataFrame, support: float = FREQUENT_SUPPORT, tracked: int = FREQUENT_TRACKED
) -> DataFrame:
    """Titles holding at least `support` of the rows, with approximate counts.

    One pass with a sketch of `tracked` counters per task; at most 1 / `support`
    titles can qualify, so asking for a few more loses none.
    """
    most = int(1 / support * 1.2)
    summary = clean.agg(F.count("job_title").alias("n"), F.expr(f"approx_top_k(job_title, {most}, {tracked})").alias("top"))
    titles = summary.select("n", F.inline("top"))
    return titles.where(F.col("count") >= F.col("n") * support).select(
        F.col("item").alias("job_title"), F.col("count").cast("bigint").alias("estimated_rows")
    )


# Table-level entry points.


def approx_distinct_titles_by_country_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_titles_by_country(clean_from_tables(spark, tables_dir))


def approx_median_salary_by_title_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_median_salary_by_title(clean_from_tables(spark, tables_dir))


def approx_salary_quantiles_by_country_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_salary_quantiles_by_country(clean_from_tables(spark, tables_dir))


def sampled_average_by_experience_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    sample = sample_stored_rows(read_table(spark, tables_dir, "salary_responses"))
    return sampled_average_by_experience(salaries_clean(type_salary_lines(sample), SURVEY_CLOSING_YEAR))


def approx_frequent_titles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_frequent_titles(spark, clean_from_tables(spark, tables_dir))
