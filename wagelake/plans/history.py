"""Survey answers over time: what each response stated, and from when until when.

Senders correct answers by later revisions. At any moment, the answer in force
is the highest revision submitted so far; a revision that arrives no earlier
than a higher one is never in force.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagelake.operators.gather import gather_rows
from wagelake.plans.inputs import read_table
from wagelake.plans.salaries import SURVEY_CLOSING_YEAR, SURVEY_FIELDS, salaries_clean, type_salary_lines


def answers_in_force(lines: DataFrame) -> DataFrame:
    """The revisions that were ever in force, once each.

    Copies are dropped first, so the window sees the few revisions of a
    response however often its lines were delivered.
    """
    so_far = Window.partitionBy("response_id").orderBy("submitted_at")
    copy_keys = ["response_id", "revision"]
    stated = gather_rows(lines.select(*copy_keys, "submitted_at", *SURVEY_FIELDS), "response_id", copy_keys)
    once = stated.dropDuplicates(copy_keys)
    # The default frame includes rows submitted at the same moment.
    return once.withColumn("_highest", F.max("revision").over(so_far)).where("revision = _highest").drop("_highest")


def response_history(lines: DataFrame) -> DataFrame:
    """One row per response and period in which its answer in force stays the same.

    Fields are compared as stored text, NULL equal to NULL. `valid_to` is the
    start of the next period, NULL for the answer in force now.
    """
    by_time = Window.partitionBy("response_id").orderBy("submitted_at")
    fields = F.struct(*SURVEY_FIELDS)
    periods = (
        answers_in_force(lines)
        .withColumn("_before", F.lag(fields).over(by_time))
        .where(F.col("_before").isNull() | ~fields.eqNullSafe(F.col("_before")))
    )
    return periods.select(
        "response_id",
        "revision",
        F.col("submitted_at").alias("valid_from"),
        F.lead("submitted_at").over(by_time).alias("valid_to"),
        *SURVEY_FIELDS,
    )


def averages_as_known(lines: DataFrame, as_of: int | _dt.date | None = None) -> DataFrame:
    """Average USD salary per experience level as it stood at each month end.

    Every response counts once, with the answer then in force, and not at all
    if that answer fails the clean rules. An answer adds its salary in the
    month it comes into force and takes it away in the month it is replaced,
    so the running totals need one row per level and month, not one per
    response and month.
    """
    by_time = Window.partitionBy("response_id").orderBy("submitted_at")
    month = F.trunc(F.to_date("submitted_at"), "MM")
    answers = answers_in_force(lines).withColumns({"_since": month, "_until": F.lead(month).over(by_time)})
    clean = salaries_clean(type_salary_lines(answers), as_of, carry=["_since", "_until"])
    salary = F.col("salary_usd").cast("decimal(38,0)")
    changes = clean.where("_until IS NULL OR _until > _since").select(
        "experience_level",
        F.inline(
            F.array(
                F.struct(F.col("_since").alias("month"), F.lit(1).alias("n"), salary.alias("usd")),
                F.struct(F.col("_until").alias("month"), F.lit(-1).alias("n"), (-salary).alias("usd")),
            )
        ),
    )
    monthly = (
        changes.where("month IS NOT NULL")
        .groupBy("experience_level", "month")
        .agg(F.sum("n").alias("n"), F.sum("usd").alias("usd"))
    )
    by_month = Window.partitionBy("experience_level").orderBy("month")
    last_month = lines.agg(F.max(month)).scalar()
    following = F.coalesce(F.lead("month").over(by_month), F.add_months(last_month, 1))
    totals = monthly.select(
        "experience_level",
        F.sum("n").over(by_month).alias("responses"),
        F.sum("usd").over(by_month).alias("usd"),
        "month",
        following.alias("following"),
    ).where("responses > 0")
    # Months without a change repeat the totals of the month before.
    months = F.sequence("month", F.add_months("following", -1), F.expr("INTERVAL 1 MONTH"))
    return totals.withColumn("month", F.explode(months)).select(
        F.last_day("month").alias("month_end"),
        "experience_level",
        "responses",
        (F.col("usd").cast("double") / F.col("responses")).alias("average_salary_usd"),
    )


def response_history_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return response_history(read_table(spark, tables_dir, "salary_responses"))


def averages_as_known_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return averages_as_known(read_table(spark, tables_dir, "salary_responses"), SURVEY_CLOSING_YEAR)
