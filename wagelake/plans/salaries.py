"""Salary survey lines -> clean table -> the five published results.

The clean step follows a fixed order, and the order matters:

1. parse the four number fields strictly (see `wagelake.functions.parsing`);
2. drop lines missing a required field;
3. fill a missing salary with 0 and missing codes/countries with 'unknown';
4. lower-case the job title, then trim U+0020 spaces from every text field
   except company_location (so a padded employer country reaches the results);
5. keep allowed codes, positive amounts and work years up to the as-of year;
6. recode remote_ratio into work_mode and rename three columns.

Because fill and trim precede validation, ' SE ' passes and a missing size
passes as 'unknown', while a size of ' ' trims to '' and is rejected. Codes
are case-sensitive. Repeated lines and every revision are kept and counted.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wagelake.functions.parsing import strict_integer
from wagelake.operators.clean import (
    complete_condition,
    drop_missing,
    fill_numeric,
    fill_text,
    lowercase,
    trim_columns,
)
from wagelake.operators.reshape import drop_columns, project, recode, rename_columns
from wagelake.operators.summarize import group_mean, preview, row_with_max, row_with_min, top_k
from wagelake.operators.validate import (
    allowed_condition,
    keep_allowed,
    keep_not_future,
    keep_positive,
    not_future_condition,
    positive_condition,
    resolve_year,
)
from wagelake.plans.inputs import read_table

# The survey data covers work years 2020-2025; results are reported as of its
# closing year unless a caller passes another as_of.
SURVEY_CLOSING_YEAR = 2025

# The eleven survey fields of a delivered line, in file order.
SURVEY_FIELDS = [
    "work_year",
    "experience_level",
    "employment_type",
    "job_title",
    "salary",
    "salary_currency",
    "salary_in_usd",
    "employee_residence",
    "remote_ratio",
    "company_location",
    "company_size",
]
# Number fields and the integer type each parses into.
NUMBER_FIELDS = {"work_year": "int", "salary": "bigint", "salary_in_usd": "bigint", "remote_ratio": "int"}
TEXT_FIELDS = [f for f in SURVEY_FIELDS if f not in NUMBER_FIELDS]

# Clean-step rules.
REQUIRED = ["work_year", "experience_level", "employment_type", "job_title", "salary_in_usd", "remote_ratio"]
FILL_ZERO = ["salary"]
FILL_UNKNOWN = ["salary_currency", "employee_residence", "company_location", "company_size"]
LOWERCASE = ["job_title"]
TRIMMED = ["experience_level", "employment_type", "job_title", "salary_currency", "employee_residence", "company_size"]
# Allowed codes per column: experience level, employment type, remote share, company size.
ALLOWED = {
    "experience_level": ["EN", "MI", "SE", "EX"],
    "employment_type": ["FT", "PT", "CT", "FL"],
    "remote_ratio": [0, 50, 100],
    "company_size": ["S", "M", "L", "unknown"],
}
POSITIVE = ["salary", "salary_in_usd"]
# Work mode codes: on site, hybrid, remote.
WORK_MODES = {0: "OS", 50: "HY", 100: "RM"}
RENAMES = {
    "salary_in_usd": "salary_usd",
    "employee_residence": "employee_country",
    "company_location": "company_country",
}
CLEAN_FIELDS = [
    "work_year",
    "experience_level",
    "employment_type",
    "job_title",
    "salary",
    "salary_currency",
    "salary_usd",
    "employee_country",
    "company_country",
    "company_size",
    "work_mode",
]
ID_FIELDS = ["response_id", "revision"]

# Rejection reasons, in the order the stages run.
REASON_MISSING = "missing"
REASON_INVALID = "invalid_code"
REASON_NOT_POSITIVE = "not_positive"
REASON_FUTURE = "future_year"
STAGES = ["read", "complete", "allowed", "positive", "current"]


def type_salary_lines(lines: DataFrame) -> DataFrame:
    """Parse the four number fields of raw text lines; other columns are unchanged."""
    present = {c: t for c, t in NUMBER_FIELDS.items() if c in lines.columns}
    return lines.withColumns({c: strict_integer(F.col(c), t) for c, t in present.items()})


def _ids(df: DataFrame, carry: list[str] | None) -> list[str]:
    front = [c for c in ID_FIELDS if c in df.columns]
    return front + [c for c in (carry or []) if c not in front]


def _normalise(typed: DataFrame) -> DataFrame:
    df = fill_numeric(typed, FILL_ZERO, 0)
    df = fill_text(df, FILL_UNKNOWN, "unknown")
    df = lowercase(df, LOWERCASE)
    return trim_columns(df, TRIMMED)


def _reshape(df: DataFrame, ids: list[str]) -> DataFrame:
    df = recode(df, "remote_ratio", WORK_MODES, "work_mode")
    df = drop_columns(df, ["remote_ratio"])
    df = rename_columns(df, RENAMES)
    return project(df, ids + CLEAN_FIELDS)


def salaries_clean(typed: DataFrame, as_of: int | _dt.date | None = None, carry: list[str] | None = None) -> DataFrame:
    """Typed lines -> the clean table.

    `typed` holds the eleven survey fields with numbers already parsed (see
    `type_salary_lines`). response_id and revision, when present, lead the
    output; `carry` names further columns to pass through after them.
    """
    year = resolve_year(as_of)
    ids = _ids(typed, carry)
    df = drop_missing(typed, REQUIRED)
    df = _normalise(df)
    df = keep_allowed(df, ALLOWED)
    df = keep_positive(df, POSITIVE)
    df = keep_not_future(df, "work_year", year)
    return _reshape(df, ids)


def rejection_reason(as_of: int | _dt.date | None = None) -> Column:
    """The first clean-step stage a normalised line fails, NULL when it passes."""
    year = resolve_year(as_of)
    return (
        F.when(~complete_condition(REQUIRED), F.lit(REASON_MISSING))
        .when(~allowed_condition(ALLOWED), F.lit(REASON_INVALID))
        .when(~positive_condition(POSITIVE), F.lit(REASON_NOT_POSITIVE))
        .when(~not_future_condition("work_year", year), F.lit(REASON_FUTURE))
    )


def label_stages(typed: DataFrame, as_of: int | _dt.date | None = None) -> DataFrame:
    """Normalise every typed line and add `reason`: NULL for a clean line, else its first failed stage."""
    return _normalise(typed).withColumn("reason", rejection_reason(as_of))


def clean_from_labelled(labelled: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """The clean table from `label_stages` output: passing lines, reshaped."""
    ids = _ids(labelled, carry)
    return _reshape(labelled.filter(F.col("reason").isNull()), ids)


def stage_count_metrics() -> list[Column]:
    """Rows left after each stage, as aggregate expressions over labelled lines."""
    r = F.col("reason")
    return [
        F.count(F.lit(1)).alias("read"),
        F.count_if(r.isNull() | (r != REASON_MISSING)).alias("complete"),
        F.count_if(r.isNull() | r.isin(REASON_NOT_POSITIVE, REASON_FUTURE)).alias("allowed"),
        F.count_if(r.isNull() | (r == REASON_FUTURE)).alias("positive"),
        F.count_if(r.isNull()).alias("current"),
    ]


def observe_stage_counts(labelled: DataFrame, name: str = "salary_stage_counts") -> tuple[DataFrame, Observation]:
    """Attach per-stage row counts to `labelled`; they fill in when an action runs on it.

    The counts ride on the pass that produces the clean rows, so counting
    costs no extra scan.
    """
    obs = Observation(name)
    return labelled.observe(obs, *stage_count_metrics()), obs


def clean_once(typed: DataFrame, as_of: int | _dt.date | None = None) -> DataFrame:
    """`salaries_clean` for rows that are about to be stored: every number is parsed once.

    Spark would move the rules' filters ahead of the parsing and parse again for
    each of them. It does not move filters past the point where stages are counted.
    """
    observed, _ = observe_stage_counts(label_stages(typed, as_of))
    return clean_from_labelled(observed)


def stage_counts_frame(spark: SparkSession, counts: dict) -> DataFrame:
    """Five rows (stage, rows) from observed metrics, in stage order."""
    rows = [(s, int(counts.get(s, 0) or 0)) for s in STAGES]
    return spark.createDataFrame(rows, "stage string, rows bigint")


# The five published results.


def average_salary_by_experience(clean: DataFrame) -> DataFrame:
    return group_mean(clean, ["experience_level"], "salary_usd", "average_salary_usd")


def average_salary_by_job_title(clean: DataFrame) -> DataFrame:
    return group_mean(clean, ["job_title"], "salary_usd", "average_salary_usd")


def max_salary(clean: DataFrame) -> DataFrame:
    top = row_with_max(clean, "salary_usd", ["salary_usd", "job_title"])
    return rename_columns(top, {"salary_usd": "max_salary_usd"})


def min_salary(clean: DataFrame) -> DataFrame:
    low = row_with_min(clean, "salary_usd", ["salary_usd", "job_title"])
    return rename_columns(low, {"salary_usd": "min_salary_usd"})


def top_salaries(clean: DataFrame, k: int = 10) -> DataFrame:
    return top_k(clean, "salary_usd", k, ["salary_usd", "job_title", "experience_level", "company_country"])


def job_title_preview(by_title: DataFrame, n: int = 10) -> DataFrame:
    """The report's short preview: n rows of the per-title averages.

    Any n rows would do; taking the first titles in code-point order costs a
    fused top-k and shows the same rows on every run.
    """
    return preview(by_title, n, order_by=["job_title"])


RESULTS = {
    "average_salary_by_experience": average_salary_by_experience,
    "average_salary_by_job_title": average_salary_by_job_title,
    "max_salary": max_salary,
    "min_salary": min_salary,
    "top_salaries": top_salaries,
}


# Table-level entry points: read the stored tables, return the result.


def typed_lines_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return type_salary_lines(read_table(spark, tables_dir, "salary_responses"))


def clean_from_tables(spark: SparkSession, tables_dir: str, as_of: int = SURVEY_CLOSING_YEAR) -> DataFrame:
    """The clean table of the stored salary lines.

    A required number cell that is NULL can never parse, so those lines are
    skipped before parsing; the check reaches the file scan.
    """
    raw = read_table(spark, tables_dir, "salary_responses")
    required_numbers = [c for c in REQUIRED if c in NUMBER_FIELDS]
    raw = raw.filter(complete_condition(required_numbers))
    return salaries_clean(type_salary_lines(raw), as_of)


def salaries_clean_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_from_tables(spark, tables_dir)


def average_salary_by_experience_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return average_salary_by_experience(clean_from_tables(spark, tables_dir))


def average_salary_by_job_title_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return average_salary_by_job_title(clean_from_tables(spark, tables_dir))


def max_salary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return max_salary(clean_from_tables(spark, tables_dir))


def min_salary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return min_salary(clean_from_tables(spark, tables_dir))


def top_salaries_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_salaries(clean_from_tables(spark, tables_dir))


def job_title_preview_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return job_title_preview(average_salary_by_job_title(clean_from_tables(spark, tables_dir)))
