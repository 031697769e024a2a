"""Exact salary profiles against their reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest
from oracle import assert_matches

from wagelake.plans import profiles, salaries
from wagelake.plans.reference_sql import reference_sql

PROFILES = [
    "salary_by_company_country",
    "salary_by_employee_country",
    "salary_by_work_mode",
    "salary_by_company_size",
    "salary_by_employment_type",
    "salary_trend_by_level_year",
    "median_salary_by_job_title",
    "salary_quartiles_by_experience",
    "top_titles_by_average",
    "top_salaries_per_experience",
    "title_rank_within_country",
    "salary_histogram",
    "work_mode_share_by_year",
    "currency_mix_by_year",
    "level_by_work_mode_pivot",
    "salary_rollup_level_size_mode",
    "abroad_vs_local_salary",
    "salary_outliers_by_title",
    "distinct_titles_by_country",
    "salary_percent_rank",
    "salary_by_title_and_level",
    "salary_growth_by_title",
]


@pytest.mark.parametrize("name", ["salary_percent_rank", "top_salaries_per_experience", "salary_outliers_by_title"])
def test_skew_safe_profiles_on_odd_tables(spark, tables_odd, name):
    job = getattr(profiles, f"{name}_from_tables")
    assert_matches(job(spark, tables_odd), tables_odd, reference_sql(name))


def test_top_salaries_per_experience_uses_partial_group_limit(spark, tables_small):
    plan = profiles.top_salaries_per_experience(salaries.clean_from_tables(spark, tables_small))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_quantiles_of_a_hot_group(spark):
    from wagelake.operators.summarize import exact_quantiles

    rows = [("hot", v) for v in range(5001)] + [("few", 10), ("few", 20), (None, 7), ("few", None)]
    got = exact_quantiles(spark.createDataFrame(rows, "g string, v long"), ["g"], "v", [0.25, 0.5, 0.75, 1.0])
    assert {r.g: (r.rows, r.average, r.quantiles) for r in got.collect()} == {
        "hot": (5001, 2500.0, [1250.0, 2500.0, 3750.0, 5000.0]),
        "few": (2, 15.0, [12.5, 15.0, 17.5, 20.0]),
        None: (1, 7.0, [7.0, 7.0, 7.0, 7.0]),
    }


def test_rank_by_average_across_blocks_matches_window(spark):
    from wagelake.operators.summarize import rank_by_average

    rows = [("a", f"t{v % 37}", v * v % 101) for v in range(300)] + [("b", "t", 5), (None, "t", 5), ("b", "u", 5)]
    got = rank_by_average(spark.createDataFrame(rows, "p string, i string, v long"), ["p"], "i", "v", block_width=3)
    found = got.collect()
    assert len(found) == 40
    for r in found:
        assert r["rank"] == 1 + sum(o.p == r.p and o.average_v > r.average_v for o in found)
