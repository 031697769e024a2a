"""Data-quality and currency queries against their reference SQL."""

from __future__ import annotations

import pytest
from oracle import assert_matches

from wagelake.plans import currency, quality, salaries
from wagelake.plans.reference_sql import reference_sql

QUALITY = [
    "rejected_salary_rows",
    "salary_row_counts",
    "malformed_cell_counts",
    "duplicate_response_lines",
    "latest_response_revisions",
    "response_file_reconciliation",
    "late_arrivals",
    "title_spelling_variants",
    "warehouse_width_violations",
    "revision_field_changes",
    "delivery_latency_by_sender",
]
CURRENCY = ["usd_conversion_check", "salary_usd_at_submission"]


@pytest.mark.parametrize("name", QUALITY)
def test_quality_matches_reference(spark, tables_medium, name):
    job = getattr(quality, f"{name}_from_tables")
    assert_matches(job(spark, tables_medium), tables_medium, reference_sql(name))


@pytest.mark.parametrize("name", QUALITY + CURRENCY)
def test_quality_on_odd_tables(spark, tables_odd, name):
    module = quality if name in QUALITY else currency
    job = getattr(module, f"{name}_from_tables")
    assert_matches(job(spark, tables_odd), tables_odd, reference_sql(name))


@pytest.mark.parametrize("name", CURRENCY)
def test_currency_matches_reference(spark, tables_medium, name):
    job = getattr(currency, f"{name}_from_tables")
    assert_matches(job(spark, tables_medium), tables_medium, reference_sql(name))


def test_rejected_plus_clean_equals_input(spark, tables_medium):
    typed = salaries.typed_lines_from_tables(spark, tables_medium)
    rejected = quality.rejected_salary_rows(typed, 2025).count()
    clean = salaries.salaries_clean(typed, 2025).count()
    assert rejected + clean == typed.count()


def test_stage_counts_never_increase(spark, tables_small):
    rows = {r.stage: r.rows for r in quality.salary_row_counts_from_tables(spark, tables_small).collect()}
    seq = [rows[s] for s in salaries.STAGES]
    assert seq == sorted(seq, reverse=True)
    assert rows["current"] == salaries.clean_from_tables(spark, tables_small).count()


def test_as_of_join_edges(spark):
    from wagelake.operators.asof import latest_on_or_before

    # Made-up rates and salary days covering before-first, exact, between, after-last and unknown keys.
    rates = spark.createDataFrame(
        [("EUR", "2024-01-02", 1.1), ("EUR", "2024-01-05", 1.2), ("GBP", "2024-01-03", 1.3)],
        "currency string, rate_date string, usd_per_unit double",
    ).selectExpr("currency", "CAST(rate_date AS DATE) AS rate_date", "usd_per_unit")
    left = spark.createDataFrame(
        [(1, "EUR", "2024-01-01"), (2, "EUR", "2024-01-02"), (3, "EUR", "2024-01-04"), (4, "EUR", "2024-03-01"),
         (5, "GBP", "2024-01-03"), (6, "XXX", "2024-01-03"), (7, None, "2024-01-03"), (8, "EUR", "2024-01-04")],
        "id int, cur string, d string",
    ).selectExpr("id", "cur", "CAST(d AS DATE) AS d")
    got = {r.id: (str(r.rate_date) if r.rate_date else None, r.usd_per_unit)
           for r in latest_on_or_before(left, rates, "cur", "d", "currency", "rate_date", ["usd_per_unit"]).collect()}
    assert got == {
        1: (None, None), 2: ("2024-01-02", 1.1), 3: ("2024-01-02", 1.1), 4: ("2024-01-05", 1.2),
        5: ("2024-01-03", 1.3), 6: (None, None), 7: (None, None), 8: ("2024-01-02", 1.1),
    }


def test_duplicates_tell_null_positions_apart(spark):
    # Made-up lines: the first two differ only in where their NULL sits.
    ddl = "response_id bigint, revision int, source_file string, a string, b string"
    rows = [(1, 1, "f", None, "x"), (1, 1, "f", "x", None), (2, 1, "g", None, None), (2, 1, "g", None, None)]
    got = sorted(map(tuple, quality.duplicate_response_lines(spark.createDataFrame(rows, ddl)).collect()))
    assert got == [(2, 1, "g", 2)]
