"""Lines of a response are brought together in one shuffle, in little memory."""

from __future__ import annotations

import pytest

from wagelake.operators.gather import gather_rows
from wagelake.plans import history, quality

JOBS = [
    quality.latest_response_revisions_from_tables,
    quality.revision_field_changes_from_tables,
    history.response_history_from_tables,
]


@pytest.mark.parametrize("job", JOBS)
def test_nothing_is_sorted_before_the_only_shuffle(spark, tables_small, job):
    plan = job(spark, tables_small)._jdf.queryExecution().executedPlan().toString()
    _, *below = plan.split("Exchange hashpartitioning(response_id")
    assert len(below) == 1 and "Aggregate" not in below[0] and "Sort" not in below[0]


def test_copies_are_dropped_on_the_way_and_other_rows_kept(spark):
    rows = spark.range(0, 40_000, 1, 2).selectExpr("IF(id % 4 = 0, id, NULL) AS key", "CAST(id % 8 AS int) AS part", "'x' AS text")
    found = gather_rows(rows, "key", ["key", "part"])
    assert found.distinct().count() == rows.distinct().count()
    assert 10_000 < found.count() < 10_100


def test_tasks_get_no_more_rows_when_the_table_is_larger(spark, monkeypatch):
    monkeypatch.setattr("wagelake.operators.gather.TASK_ROWS", 100)
    shuffles = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = spark.range(200 * shuffles).withColumnRenamed("id", "key")
    found = gather_rows(rows, "key", ["key"])
    assert found.rdd.getNumPartitions() == 2 * shuffles + 1 and found.count() == 200 * shuffles
