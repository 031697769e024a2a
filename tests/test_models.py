"""Models: exact solvers against brute force, learners against their quality laws."""

from __future__ import annotations

import itertools
import math
import statistics
from collections import defaultdict

import numpy as np
import pytest

from wagelake.operators.effects import two_way_fit
from wagelake.operators.kmeans1d import kmeans_bands, optimal_breaks
from wagelake.plans import models, salaries


def _sse(x, w, starts):
    bounds = list(starts) + [len(x)]
    total = 0.0
    for a, b in zip(bounds, bounds[1:]):
        mu = np.average(x[a:b], weights=w[a:b])
        total += float((w[a:b] * (x[a:b] - mu) ** 2).sum())
    return total


@pytest.mark.parametrize("seed", range(6))
def test_kmeans_breaks_match_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    x = np.unique(np.round(rng.lognormal(11, 0.6, 14), 1))
    w = rng.integers(1, 5, len(x)).astype(float)
    k = 4
    starts, cost = optimal_breaks(x, w, k)
    best = min(_sse(x, w, (0,) + c) for c in itertools.combinations(range(1, len(x)), k - 1))
    assert math.isclose(cost, best, rel_tol=1e-9, abs_tol=1e-9)
    assert math.isclose(_sse(x, w, starts), best, rel_tol=1e-9, abs_tol=1e-9)


def test_kmeans_with_fewer_values_than_bands():
    starts, cost = optimal_breaks(np.array([1.0, 2.0]), np.array([3.0, 1.0]), 5)
    assert starts == [0, 1] and cost == 0.0


def test_two_way_fit_matches_dummy_least_squares(spark):
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(400):
        t, c = int(rng.integers(0, 9)), int(rng.integers(0, 5))
        if (t, c) in {(0, 4), (8, 0)}:
            continue
        rows.append((t, c, 10 + 0.3 * t - 0.2 * c + rng.normal(0, 0.1)))
    table = spark.createDataFrame([(t, c, float(y)) for t, c, y in rows], "t int, c int, y double")
    fitted = {(r.t, r.c): r.fitted for r in two_way_fit(table, "t", "c", "y").collect()}
    assert fitted.keys() == {(t, c) for t, c, _ in rows}
    design = np.zeros((len(rows), 1 + 9 + 5))
    for i, (t, c, _) in enumerate(rows):
        design[i, 0] = 1
        design[i, 1 + t] = 1
        design[i, 10 + c] = 1
    beta, *_ = np.linalg.lstsq(design, np.array([y for *_, y in rows]), rcond=None)
    for k, f in fitted.items():
        exact = beta[0] + beta[1 + k[0]] + beta[10 + k[1]]
        assert abs(f - exact) <= 1e-9 * abs(exact)


@pytest.fixture(scope="module")
def clean_medium(spark, tables_medium):
    return salaries.clean_from_tables(spark, tables_medium).cache()


def test_salary_bands_cover_rows_without_overlap(clean_medium):
    bands = sorted(models.salary_bands_kmeans(clean_medium).collect(), key=lambda r: r.band)
    assert [b.band for b in bands] == [1, 2, 3, 4, 5]
    assert sum(b.rows for b in bands) == clean_medium.count()
    for a, b in zip(bands, bands[1:]):
        assert a.upper_usd < b.lower_usd


def test_salary_prediction_quality(spark, clean_medium):
    rows = models.salary_prediction_model(clean_medium).collect()
    test_rows = clean_medium.filter("pmod(response_id, 5) = 0").count()
    assert len(rows) == test_rows and all(r.predicted_usd > 0 for r in rows)
    ly = [math.log(r.salary_usd) for r in rows]
    lp = [math.log(r.predicted_usd) for r in rows]
    mu = sum(ly) / len(ly)
    r2 = 1 - sum((a - b) ** 2 for a, b in zip(lp, ly)) / sum((a - mu) ** 2 for a in ly)
    assert r2 >= 0.5
    assert statistics.median(abs(r.predicted_usd / r.salary_usd - 1) for r in rows) <= 0.3


def test_level_classifier_quality_and_saved_model(spark, clean_medium, tmp_path):
    path = str(tmp_path / "levels")
    rows = models.experience_level_classifier(clean_medium, path).collect()
    total, right = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r.predicted_level in {"EN", "MI", "SE", "EX"}
        total[r.experience_level] += 1
        right[r.experience_level] += r.predicted_level == r.experience_level
    assert sum(right[k] / total[k] for k in total) / len(total) >= 0.35
    from pyspark.ml import PipelineModel

    again = models.label_levels(PipelineModel.load(path), clean_medium.limit(50)).collect()
    assert len(again) == 50


@pytest.mark.parametrize("model", [models.salary_prediction_model, models.experience_level_classifier])
def test_models_clean_every_line_once(spark, tables_small, model):
    rows = salaries.clean_from_tables(spark, tables_small)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    model(rows.mapInArrow(counted, rows.schema)).collect()
    assert read.value == rows.count()


def test_anomaly_scores_flag_unconverted_amounts(spark):
    # Made-up rows: one group of ordinary salaries and one amount left in a local currency.
    base = [(i, 1, 2024, "SE", "FT", "analyst", 50000 + 100 * i, "USD", 50000 + 100 * i, "US", "US", "M", "OS")
            for i in range(40)]
    base.append((99, 1, 2024, "SE", "FT", "analyst", 4_000_000, "INR", 4_000_000, "IN", "US", "M", "OS"))
    cols = "response_id long, revision int, work_year int, experience_level string, employment_type string, " \
           "job_title string, salary long, salary_currency string, salary_usd long, employee_country string, " \
           "company_country string, company_size string, work_mode string"
    scores = {r.response_id: r for r in models.salary_anomaly_scores(spark.createDataFrame(base, cols)).collect()}
    assert scores[99].flagged
    assert sum(r.flagged for r in scores.values()) == 1


def test_anomaly_peer_group_falls_back_when_small(spark):
    # Made-up rows: 25 analysts and 3 architects in one level and country.
    cols = "response_id long, revision int, work_year int, experience_level string, employment_type string, " \
           "job_title string, salary long, salary_currency string, salary_usd long, employee_country string, " \
           "company_country string, company_size string, work_mode string"
    rows = [(i, 1, 2024, "SE", "FT", "analyst", 60000 + 10 * i, "USD", 60000 + 10 * i, "US", "US", "M", "OS")
            for i in range(25)]
    rows += [(100 + i, 1, 2024, "SE", "FT", "architect", 90000, "USD", 90000, "US", "US", "M", "OS") for i in range(3)]
    got = {r.response_id: r.peer_group for r in models.salary_anomaly_scores(spark.createDataFrame(rows, cols)).collect()}
    assert got[0] == "job_title+experience_level+company_country"
    assert got[100] == "experience_level+company_country"


def test_kmeans_breaks_on_many_values_match_plain_dynamic_programming():
    rng = np.random.default_rng(11)
    x = np.unique(np.round(rng.lognormal(11, 0.7, 400), 0))
    w = rng.integers(1, 4, len(x)).astype(float)
    k = 5
    cum = lambda a: np.concatenate([[0.0], np.cumsum(a)])
    W, S1, S2 = cum(w), cum(w * x), cum(w * x * x)

    def cost(a, b):
        n = W[b + 1] - W[a]
        s = S1[b + 1] - S1[a]
        return S2[b + 1] - S2[a] - s * s / n

    m = len(x)
    d = np.array([cost(0, i) for i in range(m)])
    for j in range(1, k):
        d = np.array([min(d[t] + cost(t + 1, i) for t in range(j - 1, i)) if i >= j else np.inf for i in range(m)])
    _, got = optimal_breaks(x, w, k)
    assert math.isclose(got, d[m - 1], rel_tol=1e-7)


@pytest.mark.parametrize("distinct, bins", [(3, 8), (40, 4), (3000, 16), (3000, 4096)])
def test_kmeans_bands_stay_within_a_thousandth_of_the_optimum(spark, distinct, bins):
    rng = np.random.default_rng(distinct)
    values = np.unique(np.round(rng.lognormal(11, 0.7, distinct)).astype(int))
    counts = rng.integers(1, 4, len(values))
    counts[len(values) // 2] = 500
    rows = [(int(v),) for v, n in zip(values, counts) for _ in range(n)] + [(None,)]
    bands = sorted(kmeans_bands(spark.createDataFrame(rows, "v long"), "v", 5, bins=bins).collect())
    assert [b.band for b in bands] == list(range(1, min(5, len(values)) + 1))
    assert sum(b.rows for b in bands) == counts.sum()
    logs, weights = np.log(values), counts.astype(float)
    starts = [int(np.searchsorted(values, b.lower)) for b in bands]
    assert _sse(logs, weights, starts) <= 1.001 * optimal_breaks(logs, weights, 5)[1] + 1e-9


def test_kmeans_bands_of_an_empty_table(spark):
    assert kmeans_bands(spark.createDataFrame([], "v long"), "v").collect() == []


def test_anomaly_scores_join_rows_with_peer_groups_where_they_lie(spark, tables_small):
    scores = models.salary_anomaly_scores_from_tables(spark, tables_small)
    assert "Exchange hashpartitioning" not in scores._jdf.queryExecution().executedPlan().toString()
