"""Misspelt job titles and fair title averages, against brute-force versions."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from wagelake.plans import fair, titles


def _one_slip(a, b):
    if a[0] != b[0]:
        return False
    if len(a) == len(b):
        off = [i for i in range(len(a)) if a[i] != b[i]]
        return len(off) == 1 or (len(off) == 2 and off[1] == off[0] + 1 and a[off[0]] == b[off[1]] and a[off[1]] == b[off[0]])
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _brute_force(counts, ratio):
    correct, found = [], {}
    for title in sorted(counts, key=lambda t: (-counts[t], t)):
        meant = [other for other in correct if counts[other] >= ratio * counts[title] and _one_slip(title, other)]
        if meant:
            found[title] = min(meant, key=lambda t: (-counts[t], t))
        else:
            correct.append(title)
    return found


def test_misspelt_titles_equal_all_pairs(spark):
    rng = random.Random(3)
    # Made-up titles over few letters, so that many are one slip apart, in chains too.
    counts = {"".join(rng.choices("ab𝄞", k=rng.randrange(1, 6))): int(3 ** (7 * rng.random())) for _ in range(150)}
    counts |= {"engineer": 900, "enigneer": 40, "enigner": 2, "engineers": 45, "e": 1, "x": 700}
    rows = spark.createDataFrame(list(counts.items()), "job_title string, n int")
    lines = rows.select(F.explode(F.array_repeat("job_title", F.col("n"))).alias("job_title"))
    lines = lines.union(spark.createDataFrame([(None,), ("  ",), ("",)], "job_title string"))
    for ratio in (3, 20):
        found = {r.job_title: r for r in titles.misspelt_titles(lines, ratio).collect()}
        assert {title: r.correct_title for title, r in found.items()} == _brute_force(counts, ratio)
        assert all((r.lines, r.correct_lines) == (counts[t], counts[r.correct_title]) for t, r in found.items())
    assert titles.misspelt_titles(lines.limit(0)).count() == 0


def test_averages_merge_misspelt_titles(spark, tmp_path):
    clean = spark.createDataFrame([("analyst", 100)] * 40 + [("anlyst", 510)], "job_title string, salary_usd long")
    titles.merge_misspelt_titles(clean, clean, f"{tmp_path}/averages")
    (row,) = spark.read.parquet(f"{tmp_path}/averages").collect()
    assert row[0] == "analyst" and math.isclose(row[1], 110)


def _log_likelihood(groups, mean, between, within):
    total = 0.0
    for values in groups:
        cover = within * np.eye(len(values)) + between
        off = np.array(values) - mean
        total -= (np.linalg.slogdet(cover)[1] + off @ np.linalg.solve(cover, off)) / 2
    return total


def test_fair_averages_maximise_the_likelihood(spark):
    rng = np.random.default_rng(5)
    groups = [rng.normal(11 + rng.normal(0, 0.3), 0.5, size) for size in rng.integers(1, 30, 40)]
    rows = [(f"t{i}", float(np.exp(y))) for i, values in enumerate(groups) for y in values]
    answers = spark.createDataFrame(rows, "job_title string, salary_usd double")
    found = {r.job_title: r for r in fair.fair_title_averages(answers).collect()}
    stats = answers.groupBy("job_title").agg(
        F.count("*").alias("n"), F.avg(F.log("salary_usd")).alias("mean"), (F.var_pop(F.log("salary_usd")) * F.count("*")).alias("squares"))
    fit = fair.fit_spread(stats)
    best = _log_likelihood(groups, fit.mean, fit.between, fit.within)
    for step in (0.999, 1.001):
        assert _log_likelihood(groups, fit.mean * step, fit.between, fit.within) < best
        assert _log_likelihood(groups, fit.mean, fit.between * step, fit.within) < best
        assert _log_likelihood(groups, fit.mean, fit.between, fit.within * step) < best
    for i, values in enumerate(groups):
        weight = len(values) * fit.between / (len(values) * fit.between + fit.within)
        row = found[f"t{i}"]
        assert row.responses == len(values) and math.isclose(row.weight, weight, rel_tol=1e-9)
        assert math.isclose(row.fair_usd, math.exp(fit.mean + weight * (np.mean(values) - fit.mean)), rel_tol=1e-9)


def test_fair_averages_of_odd_tables(spark):
    schema = "job_title string, salary_usd long"
    assert fair.fair_title_averages(spark.createDataFrame([], schema)).count() == 0
    for rows in ([("a", 5), ("b", 9)], [("a", 7), ("a", 7), ("b", 7)]):  # one answer each; all equal
        assert {r.weight for r in fair.fair_title_averages(spark.createDataFrame(rows, schema)).collect()} == {0.0}
