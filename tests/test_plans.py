"""Physical plan shapes of the core results."""

from __future__ import annotations

import re

import pytest

from wagelake.plans import profiles, salaries


def _plan(df) -> str:
    """The executed (final adaptive) plan, without the initial plan's printout."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def clean(spark, tables_small):
    return salaries.clean_from_tables(spark, tables_small)


def test_top_k_is_fused_with_its_limit(clean):
    for df in (salaries.top_salaries(clean), salaries.max_salary(clean), salaries.min_salary(clean)):
        text = _plan(df)
        assert "TakeOrderedAndProject" in text
        assert "SortMergeJoin" not in text and "Exchange rangepartitioning" not in text


def test_averages_shuffle_once_after_a_partial_aggregate(clean):
    text = _plan(salaries.average_salary_by_experience(clean))
    assert text.count("Exchange hashpartitioning") == 1
    assert "partial_avg" in text


def test_core_plans_evaluate_no_python(clean):
    for name, compute in salaries.RESULTS.items():
        text = _plan(compute(clean))
        assert "Python" not in text and "ArrowEval" not in text, name


def test_scan_prunes_columns_and_pushes_null_checks(spark, tables_small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        df = salaries.average_salary_by_experience_from_tables(spark, tables_small)
        scan = df._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "IsNotNull(experience_level)" in scan and "IsNotNull(work_year)" in scan
    assert "source_file" not in scan and "submitted_at" not in scan


def test_percent_rank_has_no_window_over_whole_levels(clean):
    text = _plan(profiles.salary_percent_rank(clean))
    # Windows partition by (level, block) or run over per-block totals, never over raw rows of a level.
    assert "Window" in text
    assert "_block" in text


def test_generated_methods_are_small_enough_to_be_compiled(clean, capsys):
    # The JVM interprets methods of 8,000 bytes or more instead of compiling them.
    for df in (clean, salaries.top_salaries(clean)):
        df.explain("codegen")
        sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
        assert sizes and max(map(int, sizes)) < 8000
