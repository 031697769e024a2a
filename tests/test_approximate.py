"""Approximate queries checked against exact answers computed by brute force."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from wagelake.plans import approximate, salaries


@pytest.fixture(scope="module")
def clean_rows(spark, tables_medium):
    return [
        r.asDict()
        for r in salaries.clean_from_tables(spark, tables_medium)
        .select("job_title", "company_country", "experience_level", "salary_usd")
        .collect()
    ]


def _rank_ok(values, v, target, n):
    s = sorted(values)
    lo = s.index(v) + 1
    hi = len(s) - s[::-1].index(v)
    slack = 0.01 * n + 1
    return lo - slack <= target <= hi + slack


def test_distinct_titles_estimates(spark, tables_medium, clean_rows):
    exact = defaultdict(set)
    for r in clean_rows:
        exact[r["company_country"]].add(r["job_title"])
    got = approximate.approx_distinct_titles_by_country_from_tables(spark, tables_medium).collect()
    assert {r.company_country for r in got} == set(exact)
    for r in got:
        e = len(exact[r.company_country])
        assert abs(r.titles_estimate - e) <= max(0.05 * e, 1)


def test_median_rank_error(spark, tables_medium, clean_rows):
    by_title = defaultdict(list)
    for r in clean_rows:
        by_title[r["job_title"]].append(r["salary_usd"])
    got = approximate.approx_median_salary_by_title_from_tables(spark, tables_medium).collect()
    assert len(got) == len(by_title)
    for r in got:
        vals = by_title[r.job_title]
        assert r.rows == len(vals)
        assert _rank_ok(vals, r.approx_median, len(vals) / 2, len(vals))


def test_decile_rank_error(spark, tables_medium, clean_rows):
    by_country = defaultdict(list)
    for r in clean_rows:
        by_country[r["company_country"]].append(r["salary_usd"])
    got = approximate.approx_salary_quantiles_by_country_from_tables(spark, tables_medium).collect()
    assert len(got) == 9 * len(by_country)
    last = {}
    for r in sorted(got, key=lambda r: (r.company_country, r.decile)):
        vals = by_country[r.company_country]
        assert _rank_ok(vals, r.value, r.decile * len(vals) / 10, len(vals))
        assert r.value >= last.get(r.company_country, r.value)
        last[r.company_country] = r.value


def test_sampled_average_bounds_and_repeatability(spark, tables_medium, clean_rows):
    by_level = defaultdict(list)
    for r in clean_rows:
        by_level[r["experience_level"]].append(r["salary_usd"])
    first = {r.experience_level: r for r in approximate.sampled_average_by_experience_from_tables(spark, tables_medium).collect()}
    second = {r.experience_level: r for r in approximate.sampled_average_by_experience_from_tables(spark, tables_medium).collect()}
    assert first == second
    for level, r in first.items():
        vals = by_level[level]
        n, mu = len(vals), sum(vals) / len(vals)
        s = math.sqrt(sum((v - mu) ** 2 for v in vals) / n)
        assert abs(r.sample_rows - 0.1 * n) <= 5 * math.sqrt(0.09 * n)
        assert abs(r.estimated_average - mu) <= 5 * s / math.sqrt(r.sample_rows)


def test_frequent_titles(spark, tables_medium, clean_rows):
    counts = Counter(r["job_title"] for r in clean_rows)
    n = len(clean_rows)
    got = {r.job_title: r.estimated_rows for r in approximate.approx_frequent_titles_from_tables(spark, tables_medium).collect()}
    for t, c in counts.items():
        if c >= 0.01 * n:
            assert t in got
        if c < 0.009 * n:
            assert t not in got
    for t, e in got.items():
        assert abs(e - counts[t]) <= 0.001 * n


def test_sample_does_not_depend_on_splits(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(200_000, numPartitions=2).write.option("parquet.block.size", 100_000).parquet(path)
    samples = []
    for size in ["128m", "200k"]:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            samples.append({r.id for r in approximate.sample_stored_rows(spark.read.parquet(path)).collect()})
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert samples[0] == samples[1]
    assert abs(len(samples[0]) - 20_000) < 700
