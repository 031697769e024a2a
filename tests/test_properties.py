"""Properties of the clean step and the published results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wagelake.operators.clean import fill_numeric, fill_text, lowercase, trim_columns
from wagelake.plans import salaries


@pytest.fixture(scope="module")
def clean(spark, tables_medium):
    return salaries.clean_from_tables(spark, tables_medium)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("name", sorted(salaries.RESULTS))
def test_results_do_not_depend_on_partitioning(clean, name):
    compute = salaries.RESULTS[name]
    assert _rows(compute(clean)) == _rows(compute(clean.repartition(13, "job_title")))
    assert _rows(compute(clean)) == _rows(compute(clean.repartition(3)))


def test_cleaning_operators_are_idempotent(spark, tables_small):
    raw = salaries.typed_lines_from_tables(spark, tables_small)
    steps = [
        lambda d: fill_numeric(d, salaries.FILL_ZERO),
        lambda d: fill_text(d, salaries.FILL_UNKNOWN),
        lambda d: lowercase(d, salaries.LOWERCASE),
        lambda d: trim_columns(d, salaries.TRIMMED),
    ]
    for step in steps:
        once = step(raw)
        assert _rows(once) == _rows(step(once))


def test_every_mean_lies_between_min_and_max(clean):
    low = salaries.min_salary(clean).first().min_salary_usd
    high = salaries.max_salary(clean).first().max_salary_usd
    for df in (salaries.average_salary_by_experience(clean), salaries.average_salary_by_job_title(clean)):
        bounds = df.agg(F.min("average_salary_usd"), F.max("average_salary_usd")).first()
        assert low <= bounds[0] and bounds[1] <= high


def test_max_is_the_first_top_salary(clean):
    top = salaries.top_salaries(clean).collect()
    best = salaries.max_salary(clean).first()
    assert (top[0].salary_usd, top[0].job_title) == (best.max_salary_usd, best.job_title)
    assert [r.salary_usd for r in top] == sorted((r.salary_usd for r in top), reverse=True)


def test_empty_input_gives_no_extreme_rows(clean):
    empty = clean.limit(0)
    assert salaries.max_salary(empty).count() == 0 and salaries.min_salary(empty).count() == 0
    assert salaries.top_salaries(empty).count() == 0
