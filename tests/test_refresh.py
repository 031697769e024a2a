"""Results kept current from changes equal a full recomputation after every batch. All answers are made up."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from wagelake.plans import refresh

LINE = (
    "response_id long, revision int, work_year string, experience_level string, employment_type string, job_title string, salary string,"
    " salary_currency string, salary_in_usd string, employee_residence string, remote_ratio string, company_location string, company_size string"
)


def _expected(answers):
    found, groups = {}, {"average_salary_by_experience": defaultdict(list), "average_salary_by_job_title": defaultdict(list)}
    for level, title, usd in answers:
        groups["average_salary_by_experience"][level].append(usd)
        groups["average_salary_by_job_title"][title].append(usd)
    for name, by_record in groups.items():
        means = [sum(values) / len(values) for values in by_record.values()]
        found[name] = (len(means), sum(means) if means else None)
    salaries = sorted(usd for _, _, usd in answers)
    for name, chosen in (("max_salary", salaries[-1:]), ("min_salary", salaries[:1]), ("top_salaries", salaries[-10:])):
        found[name] = (len(chosen), sum(chosen) if chosen else None)
    return found


def test_results_follow_corrections(spark, tmp_path, monkeypatch):
    rng, current, expected, state = random.Random(8), {}, {}, str(tmp_path / "state")
    batches = {}
    for number in range(6):
        rows = []
        for _ in range(60 if number else 1):
            response, revision = rng.randint(1, 90), rng.randint(1, 6)
            # The same revision always states the same; some revisions are invalid, and late ones erase the highest salaries.
            own = random.Random(response * 10 + revision)
            usd = 50 + response if revision > 3 else own.randint(100, 9000)
            level, title = own.choice(["EN", "SE", "se"] if number else ["xx"]), own.choice(["Analyst", "analyst ", "Clerk"])
            rows.append((response, revision, "2024", level, "FT", title, "1", "USD", str(usd), "US", "0", "US", "S"))
            if revision >= current.get(response, (0,))[0]:
                current[response] = (revision, level, title.lower().strip(), usd)
        batches[f"b{number}"] = spark.createDataFrame(rows + rows[:3], LINE)
        expected[f"b{number}"] = _expected([a[1:] for a in current.values() if a[1] in ("EN", "SE")])

    stop = {"b3"}
    publish = refresh._publish

    def stops_once(spark, state, entry, *tables):
        if entry.batch in stop:
            stop.remove(entry.batch)
            raise RuntimeError("stopped")
        publish(spark, state, entry, *tables)

    monkeypatch.setattr(refresh, "_publish", stops_once)
    drawn = []
    draw = refresh._draw_bounds
    monkeypatch.setattr(refresh, "_draw_bounds", lambda *a: drawn.append(draw(*a)) or drawn[-1])
    for _ in range(2):  # the second run resumes at the batch that failed
        try:
            for name, lines in batches.items():
                refresh.apply_batch(spark, lines, name, state, 2025, spare=12)
        except RuntimeError:
            continue
    assert not stop and len(refresh.applied_batches(spark, state)) == 6 and any(high for high, _ in drawn)
    found = defaultdict(dict)
    for row in refresh.result_totals(spark, state).collect():
        found[row.batch][row.result] = (row.rows, row.total_usd)
    for batch, results in expected.items():
        for name, (rows, total) in results.items():
            assert found[batch][name] == (rows, None if total is None else pytest.approx(total)), (batch, name)


def test_few_earlier_answers_are_shuffled_for_a_batch(spark):
    log = spark.range(200_000).withColumnRenamed("id", "response_id")
    ids = spark.range(-50, 1_000).selectExpr("id * 150 AS response_id")
    found = refresh._possibly_among(log, ids.union(ids))
    wanted = log.join(ids, "response_id", "left_semi")
    assert wanted.count() == wanted.join(found, "response_id").count() == 1_000
    assert found.count() < 1_100
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan
