"""The clean step and the five published results against their reference SQL."""

from __future__ import annotations

import pytest

from wagelake.plans import salaries

CORE = [
    ("salaries_clean", salaries.salaries_clean_from_tables),
    ("average_salary_by_experience", salaries.average_salary_by_experience_from_tables),
    ("average_salary_by_job_title", salaries.average_salary_by_job_title_from_tables),
    ("max_salary", salaries.max_salary_from_tables),
    ("min_salary", salaries.min_salary_from_tables),
    ("top_salaries", salaries.top_salaries_from_tables),
    ("job_title_preview", salaries.job_title_preview_from_tables),
]


def _line(title, level="SE", location="US", currency="USD"):
    # Made-up delivered line with text cells as a sender writes them.
    return (1, 1, "2024", level, "FT", title, "100", currency, "100", "US", "0", location, "M")


LINE_DDL = (
    "response_id bigint, revision int, work_year string, experience_level string, employment_type string, "
    "job_title string, salary string, salary_currency string, salary_in_usd string, employee_residence string, "
    "remote_ratio string, company_location string, company_size string"
)


def test_titles_are_lowercased_by_full_unicode_rules(spark):
    titles = ["ΕΠΙΣΤΗΜΟΝΑΣ ΔΕΔΟΜΕΝΩΝ", "İş Zekâsı Analisti", "Straße Data Analyst", "ÉCOLE"]
    df = spark.createDataFrame([_line(t) for t in titles], LINE_DDL)
    got = [r.job_title for r in salaries.salaries_clean(salaries.type_salary_lines(df), 2025).collect()]
    assert got == ["επιστημονας δεδομενων", "i\u0307ş zekâsı analisti", "straße data analyst", "école"]


def test_only_plain_spaces_are_trimmed(spark):
    rows = [_line(" Data Engineer\u00a0"), _line("\tData Engineer "), _line("Data  Engineer")]
    df = spark.createDataFrame(rows, LINE_DDL)
    got = [r.job_title for r in salaries.salaries_clean(salaries.type_salary_lines(df), 2025).collect()]
    assert got == ["data engineer\u00a0", "\tdata engineer", "data  engineer"]


def test_codes_are_case_sensitive_and_na_is_a_country(spark):
    rows = [_line("a", level="se"), _line("b", location="NA"), _line("c", currency=None)]
    df = spark.createDataFrame(rows, LINE_DDL)
    got = [(r.job_title, r.company_country, r.salary_currency)
           for r in salaries.salaries_clean(salaries.type_salary_lines(df), 2025).collect()]
    assert got == [("b", "NA", "USD"), ("c", "US", "unknown")]
