"""Exact profiles of the clean salary table.

Every function takes the clean table (see `salaries.salaries_clean`) and
returns one result; the `*_from_tables` twins read the stored lines first.
Grouped statistics use partial aggregation, windows run only over already
aggregated rows, and per-row results join back on aggregated keys, so a hot
group (the most common title, country or level) never sits whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagelake.operators.ranking import percent_rank_within
from wagelake.operators.summarize import (
    exact_quantiles,
    group_stats,
    rank_by_average,
    top_distinct_per_group,
)
from wagelake.plans.salaries import clean_from_tables

# Parameters of the ranked title list: list length and the minimum rows a title needs.
TOP_TITLES_K = 10
TOP_TITLES_MIN_ROWS = 50
# Width of a salary histogram bucket, in US dollars.
HISTOGRAM_WIDTH = 10_000
# Tukey fences for outliers: titles need this many rows; fences lie 1.5 IQR out.
OUTLIER_MIN_ROWS = 20
OUTLIER_FENCE = 1.5


def salary_by(clean: DataFrame, key: str) -> DataFrame:
    """Headcount and USD salary statistics per value of `key`, compared exactly."""
    return group_stats(clean, [key], "salary_usd")


def salary_trend_by_level_year(clean: DataFrame) -> DataFrame:
    """Yearly mean per level and the percent change from the level's previous year present."""
    yearly = clean.groupBy("experience_level", "work_year").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("salary_usd").alias("average_salary_usd")
    )
    w = Window.partitionBy("experience_level").orderBy("work_year")
    previous = F.lag("average_salary_usd").over(w)
    return yearly.withColumn("change_pct", F.lit(100.0) * (F.col("average_salary_usd") / previous - F.lit(1.0)))


def median_salary_by_job_title(clean: DataFrame) -> DataFrame:
    q = exact_quantiles(clean, ["job_title"], "salary_usd", [0.5])
    return q.select("job_title", "rows", F.col("quantiles")[0].alias("median_salary_usd"))


def salary_quartiles_by_experience(clean: DataFrame) -> DataFrame:
    q = exact_quantiles(clean, ["experience_level"], "salary_usd", [0.25, 0.5, 0.75])
    return q.select(
        "experience_level",
        "rows",
        F.col("quantiles")[0].alias("q1"),
        F.col("quantiles")[1].alias("median"),
        F.col("quantiles")[2].alias("q3"),
    )


def top_titles_by_average(clean: DataFrame, k: int = TOP_TITLES_K, min_rows: int = TOP_TITLES_MIN_ROWS) -> DataFrame:
    """The k titles with the highest mean among titles with at least `min_rows` rows.

    Equal means are ordered by title (code-point order); rank is the position.
    """
    per_title = clean.groupBy("job_title").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("salary_usd").alias("average_salary_usd")
    )
    best = (
        per_title.filter(F.col("rows") >= min_rows)
        .orderBy(F.col("average_salary_usd").desc(), F.col("job_title").asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("average_salary_usd").desc(), F.col("job_title").asc())
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"), "job_title", "rows", "average_salary_usd"
    )


def top_salaries_per_experience(clean: DataFrame, n: int = 3) -> DataFrame:
    return top_distinct_per_group(clean, ["experience_level"], "salary_usd", n)


def title_rank_within_country(clean: DataFrame) -> DataFrame:
    ranked = rank_by_average(clean, ["company_country"], "job_title", "salary_usd")
    return ranked.select("company_country", "job_title", "rows", "average_salary_usd", "rank")


def salary_histogram(clean: DataFrame, width: int = HISTOGRAM_WIDTH) -> DataFrame:
    start = (F.floor(F.col("salary_usd") / F.lit(width)) * F.lit(width)).cast("bigint")
    return clean.groupBy(start.alias("bucket_start")).agg(F.count(F.lit(1)).alias("rows"))


def share_by_year(clean: DataFrame, key: str) -> DataFrame:
    """Responses per (work_year, key) and their share of the year's responses."""
    counts = clean.groupBy("work_year", key).agg(F.count(F.lit(1)).alias("responses"))
    year_total = F.sum("responses").over(Window.partitionBy("work_year"))
    return counts.withColumn("share", F.col("responses") / year_total)


def work_mode_share_by_year(clean: DataFrame) -> DataFrame:
    return share_by_year(clean, "work_mode")


def currency_mix_by_year(clean: DataFrame) -> DataFrame:
    return share_by_year(clean, "salary_currency")


def level_by_work_mode_pivot(clean: DataFrame) -> DataFrame:
    """Mean salary with levels as rows and work modes OS, HY, RM as columns."""
    pivoted = clean.groupBy("experience_level").pivot("work_mode", ["OS", "HY", "RM"]).agg(F.avg("salary_usd"))
    return pivoted.select(
        "experience_level",
        F.col("OS").alias("os_average"),
        F.col("HY").alias("hy_average"),
        F.col("RM").alias("rm_average"),
    )


def salary_rollup_level_size_mode(clean: DataFrame) -> DataFrame:
    """Rollup over level > size > mode with subtotals and a grand total (NULL = all)."""
    return clean.rollup("experience_level", "company_size", "work_mode").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("salary_usd").alias("average_salary_usd")
    )


def abroad_vs_local_salary(clean: DataFrame) -> DataFrame:
    """Per country of residence: pay of those employed locally versus from abroad.

    Local means the employer country, stripped of U+0020 spaces, equals the
    residence country exactly.
    """
    local = F.trim(F.col("company_country")) == F.col("employee_country")
    return clean.groupBy("employee_country").agg(
        F.count_if(local).alias("local_rows"),
        F.avg(F.when(local, F.col("salary_usd"))).alias("local_average"),
        F.count_if(~local).alias("abroad_rows"),
        F.avg(F.when(~local, F.col("salary_usd"))).alias("abroad_average"),
    )


def salary_outliers_by_title(
    clean: DataFrame, min_rows: int = OUTLIER_MIN_ROWS, fence: float = OUTLIER_FENCE
) -> DataFrame:
    """Clean rows outside their title's Tukey fences (q1 - 1.5 IQR, q3 + 1.5 IQR).

    The per-title quartiles are an aggregate whose size follows the number of
    titles; the join back to the rows is left to adaptive execution, which
    broadcasts it when small and splits a hot title's rows otherwise.
    """
    q = exact_quantiles(clean, ["job_title"], "salary_usd", [0.25, 0.75]).filter(F.col("rows") >= min_rows)
    q = q.select("job_title", F.col("quantiles")[0].alias("q1"), F.col("quantiles")[1].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    joined = clean.select("response_id", "revision", "job_title", "salary_usd").join(q, "job_title")
    return joined.filter(
        (F.col("salary_usd") < F.col("q1") - F.lit(fence) * iqr)
        | (F.col("salary_usd") > F.col("q3") + F.lit(fence) * iqr)
    ).select("response_id", "revision", "job_title", "salary_usd", "q1", "q3")


def distinct_titles_by_country(clean: DataFrame) -> DataFrame:
    return clean.groupBy("company_country").agg(F.count_distinct("job_title").alias("titles"))


def salary_percent_rank(clean: DataFrame) -> DataFrame:
    ranked = percent_rank_within(clean, ["experience_level"], "salary_usd")
    return ranked.select("response_id", "revision", "experience_level", "salary_usd", "percent_rank")


# Table-level entry points.


def salary_by_company_country_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_by(clean_from_tables(spark, tables_dir), "company_country")


def salary_by_employee_country_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_by(clean_from_tables(spark, tables_dir), "employee_country")


def salary_by_work_mode_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_by(clean_from_tables(spark, tables_dir), "work_mode")


def salary_by_company_size_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_by(clean_from_tables(spark, tables_dir), "company_size")


def salary_by_employment_type_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_by(clean_from_tables(spark, tables_dir), "employment_type")


def salary_trend_by_level_year_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_trend_by_level_year(clean_from_tables(spark, tables_dir))


def median_salary_by_job_title_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return median_salary_by_job_title(clean_from_tables(spark, tables_dir))


def salary_quartiles_by_experience_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_quartiles_by_experience(clean_from_tables(spark, tables_dir))


def top_titles_by_average_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_titles_by_average(clean_from_tables(spark, tables_dir))


def top_salaries_per_experience_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_salaries_per_experience(clean_from_tables(spark, tables_dir))


def title_rank_within_country_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_rank_within_country(clean_from_tables(spark, tables_dir))


def salary_histogram_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_histogram(clean_from_tables(spark, tables_dir))


def work_mode_share_by_year_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return work_mode_share_by_year(clean_from_tables(spark, tables_dir))


def currency_mix_by_year_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return currency_mix_by_year(clean_from_tables(spark, tables_dir))


def level_by_work_mode_pivot_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return level_by_work_mode_pivot(clean_from_tables(spark, tables_dir))


def salary_rollup_level_size_mode_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_rollup_level_size_mode(clean_from_tables(spark, tables_dir))


def abroad_vs_local_salary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return abroad_vs_local_salary(clean_from_tables(spark, tables_dir))


def salary_outliers_by_title_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_outliers_by_title(clean_from_tables(spark, tables_dir))


def distinct_titles_by_country_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_titles_by_country(clean_from_tables(spark, tables_dir))


def salary_percent_rank_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_percent_rank(clean_from_tables(spark, tables_dir))


def salary_by_title_and_level(clean: DataFrame) -> DataFrame:
    """Rows, mean and exact median USD salary per (job_title, experience_level)."""
    q = exact_quantiles(clean, ["job_title", "experience_level"], "salary_usd", [0.5])
    return q.select(
        "job_title",
        "experience_level",
        "rows",
        F.col("average").alias("average_salary_usd"),
        F.col("quantiles")[0].alias("median_salary_usd"),
    )


def salary_by_title_and_level_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_by_title_and_level(clean_from_tables(spark, tables_dir))


def salary_growth_by_title(clean: DataFrame) -> DataFrame:
    """Per (job_title, work_year): rows, exact median USD salary and its percent
    change from the title's latest earlier year present (NULL for its first year).

    The window runs over the aggregated (title, year) rows, a handful per title.
    """
    yearly = exact_quantiles(clean, ["job_title", "work_year"], "salary_usd", [0.5]).select(
        "job_title", "work_year", "rows", F.col("quantiles")[0].alias("median_salary_usd")
    )
    previous = F.lag("median_salary_usd").over(Window.partitionBy("job_title").orderBy("work_year"))
    return yearly.withColumn("change_pct", F.lit(100.0) * (F.col("median_salary_usd") / previous - F.lit(1.0)))


def salary_growth_by_title_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_growth_by_title(clean_from_tables(spark, tables_dir))
