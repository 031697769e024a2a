"""Canonical job titles: one spelling for titles that differ in case, accents or white space,
and misspelt titles merged with the far more frequent title that was meant."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wagelake.plans.inputs import read_table
from wagelake.plans.salaries import average_salary_by_job_title
from wagelake.session import ship_package
from wagelake.sources.files import write_parquet

# A title is misspelt when a correct one a single slip away has this many times its lines.
SLIP_RATIO = 20


@F.pandas_udf(StringType())
def without_accents(texts: pd.Series) -> pd.Series:
    """Text without the combining marks U+0300 to U+036F, in composed form."""
    return texts.str.normalize("NFD").str.replace("[\u0300-\u036f]", "", regex=True).str.normalize("NFC")


def canonical_title(title: str) -> Column:
    """Lower-cased title without accents, with single spaces and none around it."""
    return F.trim(F.regexp_replace(without_accents(F.lower(title)), r"\p{IsWhite_Space}+", " "))


def title_normalisation_map(lines: DataFrame) -> DataFrame:
    """Every job title spelling with its canonical title and number of lines.

    Spark has no function for Unicode normal forms, so that step runs in
    Python, once per distinct spelling. A blank title maps to ''.
    """
    ship_package(lines.sparkSession)
    spellings = lines.where("job_title IS NOT NULL").groupBy("job_title").agg(F.count("*").alias("lines"))
    return spellings.select("job_title", canonical_title("job_title").alias("canonical_title"), "lines")


def one_slip_apart(a: str, b: str) -> Column:
    """Whether one character inserted, deleted or replaced, or two neighbours
    swapped, turn one text into the other. Both begin with the same character."""
    swapped = F.exists(
        F.sequence(F.lit(2), F.greatest(F.length(a) - 1, F.lit(2))),
        lambda at: F.concat(F.substring(a, F.lit(1), at - 1), F.substring(a, at + 1, F.lit(1)), F.substring(a, at, F.lit(1)),
                            F.substring(a, at + 2, F.length(a))) == F.col(b),
    )
    distance = F.levenshtein(F.col(a), F.col(b), 2)
    return (distance == 1) | ((distance == 2) & (F.length(a) == F.length(b)) & swapped)


def misspelt_titles(lines: DataFrame, ratio: int = SLIP_RATIO) -> DataFrame:
    """Misspelt canonical titles, each with the correct title that was meant.

    Titles one slip apart are equal once a character is removed from one or from
    both, so candidates come from an equi-join on such remainders. From the most
    frequent title down, a title is misspelt when it is one slip away from a
    correct title with at least `ratio` times its lines; of several, the one with
    the most lines counts, then the first by code points. Blank titles take no part.
    """
    titles = title_normalisation_map(lines).groupBy(F.col("canonical_title").alias("title")).agg(F.sum("lines").alias("lines"))
    titles = titles.where("title <> ''").checkpoint()
    removed = F.transform(
        F.sequence(F.lit(2), F.greatest(F.length("title"), F.lit(2))),
        lambda at: F.xxhash64(F.concat(F.substring("title", F.lit(1), at - 1), F.substring("title", at + 1, F.length("title")))),
    )
    remainders = titles.select("title", "lines", F.explode(F.array_distinct(F.concat(F.array(F.xxhash64("title")), removed))).alias("rest"))
    meant = remainders.select(F.col("title").alias("other"), F.col("lines").alias("other_lines"), "rest")
    near = (
        remainders.join(meant, "rest")
        .where((F.col("other_lines") >= ratio * F.col("lines")) & (F.left("title", F.lit(1)) == F.left("other", F.lit(1))))
        .select("title", "lines", "other", "other_lines")
        .distinct()
        .where(one_slip_apart("title", "other"))
        .checkpoint()
    )
    # Whether a title is correct depends on titles with `ratio` times its lines,
    # and so on upwards: after as many steps as fit below the largest, all are settled.
    most = titles.agg(F.coalesce(F.max("lines"), F.lit(1))).first()[0]
    settled = near
    for _ in range(int(math.log(most, ratio)) + 1):
        misspelt = settled.select(F.col("title").alias("other")).distinct()
        settled = near.join(misspelt, "other", "left_anti")
    best = F.min(F.struct((-F.col("other_lines")).alias("rank"), "other"))
    return settled.groupBy("title", "lines").agg(best.alias("best")).select(
        F.col("title").alias("job_title"), F.col("best.other").alias("correct_title"), "lines", (-F.col("best.rank")).alias("correct_lines")
    )


def merge_misspelt_titles(lines: DataFrame, clean: DataFrame, averages_dir: str) -> DataFrame:
    """Misspelt titles of `lines`; the average salary per title of the clean rows,
    with misspelt titles merged, is written to `averages_dir`."""
    found = misspelt_titles(lines).checkpoint()
    titled = clean.withColumn("job_title", canonical_title("job_title"))
    merged = titled.join(found.select("job_title", "correct_title"), "job_title", "left")
    merged = merged.withColumn("job_title", F.coalesce("correct_title", "job_title")).drop("correct_title")
    write_parquet(average_salary_by_job_title(merged), averages_dir)
    return found


def title_normalisation_map_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_normalisation_map(read_table(spark, tables_dir, "salary_responses"))
