"""The five published results, kept current from each batch of survey lines.

A batch changes few answers, so the results follow from the changes alone:

- averages: sums and counts per experience level and job title, to which a new
  answer adds and from which the answer that it replaces is taken away;
- highest and lowest salaries: all answers beyond two bounds. When corrections
  leave too few of them, new bounds are drawn from the current answers, so the
  top ten fills up again.

The folder given as `state` holds, per applied batch, the changed answers, the
sums, the extreme answers and the five results. A line in `applied`, written
last, makes a batch count. A run that stops midway leaves no such line, and the
next run starts again with that batch.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.plans.inputs import read_table
from wagelake.plans.salaries import (
    RESULTS,
    SURVEY_CLOSING_YEAR,
    label_stages,
    max_salary,
    min_salary,
    top_salaries,
    type_salary_lines,
)
from wagelake.session import run_concurrently, run_dir

# What an answer contributes to the results; null when the clean step drops it.
ANSWER = "salary_usd bigint, job_title string, experience_level string, company_country string"
CHANGES = f"response_id bigint, revision int, new struct<{ANSWER}>, old struct<{ANSWER}>"
SUMS = "field string, record string, usd bigint, answers bigint"
APPLIED = "number int, batch string, run string, extremes string, high bigint, low bigint"
AVERAGED = ["experience_level", "job_title"]
# Answers kept beyond each bound when bounds are drawn, at least the ten that the results need.
SPARE_ANSWERS = 1000
LEAST_EXTREMES = 10
# Response ids fall into 2^27 marks, 64 to a row, when earlier answers are looked up.
MARKS = 1 << 27


@dataclass(frozen=True)
class Applied:
    """A batch that the results include, and the salaries beyond which answers are kept."""

    number: int
    batch: str
    run: str  # names the folders that hold its tables
    extremes: str  # names the folder of the extreme answers
    high: int | None
    low: int | None


def applied_batches(spark: SparkSession, state: str) -> list[Applied]:
    """The applied batches in order; one short line each."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{state}/applied")
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return []
    return [Applied(*row) for row in spark.read.schema(APPLIED).parquet(f"{state}/applied").orderBy("number").collect()]


def _answers(lines: DataFrame, as_of: int | _dt.date) -> DataFrame:
    """The highest revision of each answer among the lines, and what it contributes."""
    labelled = label_stages(type_salary_lines(lines), as_of)
    answer = F.struct(F.col("salary_in_usd").alias("salary_usd"), "job_title", "experience_level", F.col("company_location").alias("company_country"))
    return labelled.groupBy("response_id").agg(
        F.max("revision").alias("revision"), F.max_by(F.when(F.col("reason").isNull(), answer), "revision").alias("new")
    )


def _current(changes: DataFrame) -> DataFrame:
    """The answers in force; every change has a higher revision than those before it."""
    return changes.groupBy("response_id").agg(F.max("revision").alias("revision"), F.max_by("new", "revision").alias("new"))


def _possibly_among(log: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of `log` with all the responses in `ids`, and few others.

    Every task gets the marks of the ids, 2^21 short rows at most whatever the
    batch, so the log is read where it lies and hardly any of it is shuffled.
    """
    mark = F.pmod(F.xxhash64("response_id"), F.lit(MARKS))
    row, bit = F.shiftright(mark, 6), F.call_function("shiftleft", F.lit(1).cast("bigint"), (mark % 64).cast("int"))
    marks = ids.groupBy(row.alias("_row")).agg(F.bit_or(bit).alias("_marks"))
    found = log.withColumns({"_row": row, "_bit": bit}).join(F.broadcast(marks), "_row")
    return found.where(F.col("_marks").bitwiseAND(F.col("_bit")) != 0).select(*log.columns)


def _extreme(high: int | None, low: int | None) -> Column:
    """Whether a salary lies beyond a bound; without bounds, every one does."""
    return F.lit(True) if high is None else (F.col("salary_usd") >= high) | (F.col("salary_usd") <= low)


def _draw_bounds(answers: DataFrame, spare: int) -> tuple[int | None, int | None]:
    """Bounds with `spare` answers beyond each, none for a small table."""
    top = answers.select("salary_usd").orderBy(F.desc("salary_usd")).limit(spare).agg(F.count("*"), F.min("salary_usd"))
    bottom = answers.select("salary_usd").orderBy("salary_usd").limit(spare).agg(F.count("*"), F.max("salary_usd"))
    (rows, high), (_, low) = top.first(), bottom.first()
    return (high, low) if rows == spare and high > low else (None, None)


def apply_batch(
    spark: SparkSession, lines: DataFrame, batch: str, state: str, as_of: int | _dt.date, spare: int = SPARE_ANSWERS
) -> None:
    """Brings the results in `state` up to date with the lines of one batch.

    A batch that was applied before changes nothing. One writer at a time.
    """
    done = applied_batches(spark, state)
    if batch in {entry.batch for entry in done}:
        return
    before = done[-1] if done else None
    number, run = len(done) + 1, uuid.uuid4().hex[:12]

    def part(name: str, entry_run: str = run) -> str:
        return f"{state}/{name}/run={entry_run}"

    def read(name: str, schema: str, runs: Sequence[str]) -> DataFrame:
        if not runs:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*(part(name, r) for r in runs))

    # Changed answers, each with the one that it replaces. Only the batch's own answers are looked up.
    log = read("changes", CHANGES, [entry.run for entry in done])
    arrived = _answers(lines, as_of)
    known = _current(_possibly_among(log, lines.select("response_id")) if done else log)
    known = known.select("response_id", F.col("revision").alias("known"), F.col("new").alias("old"))
    changes = arrived.join(known, "response_id", "left").where("known IS NULL OR revision > known")
    changes.select("response_id", "revision", "new", "old").write.parquet(part("changes"))
    changes = read("changes", CHANGES, [run])

    runs_before = [before.run] if before else []
    signed = changes.select(F.inline(F.array(F.struct(F.col("new").alias("answer"), F.lit(1).alias("sign")), F.struct(F.col("old").alias("answer"), F.lit(-1).alias("sign")))))
    signed = signed.where("answer IS NOT NULL").select("answer.*", "sign")
    fields = F.array(*(F.struct(F.lit(name).alias("field"), F.col(name).alias("record")) for name in AVERAGED))
    deltas = signed.select(F.inline(fields), (F.col("salary_usd") * F.col("sign")).alias("usd"), F.col("sign").cast("long").alias("answers"))
    sums = read("sums", SUMS, runs_before).unionByName(deltas).groupBy("field", "record")
    sums = sums.agg(F.sum("usd").alias("usd"), F.sum("answers").alias("answers")).where("answers > 0")

    high, low = (before.high, before.low) if before else (None, None)
    schema = f"response_id bigint, {ANSWER}"
    kept = read("extremes", schema, [before.extremes] if before else []).join(changes.select("response_id"), "response_id", "left_anti")
    added = changes.where("new IS NOT NULL").select("response_id", "new.*")
    extremes = kept.unionByName(added.where(_extreme(high, low)))
    run_concurrently(lambda pair: pair[0].write.parquet(part(pair[1])), [(sums, "sums"), (extremes, "extremes")])
    sums, extremes = read("sums", SUMS, [run]), read("extremes", schema, [run])

    rows, above, below = extremes.agg(
        F.count("*"), F.count_if(F.col("salary_usd") >= (high or 0)), F.count_if(F.col("salary_usd") <= (low or 0))
    ).first()
    too_few = high is not None and min(above, below) < LEAST_EXTREMES
    extremes_run = run
    if too_few or rows > 4 * spare:
        if too_few:
            everything = _current(read("changes", CHANGES, [*(entry.run for entry in done), run]))
            source, old = everything.where("new IS NOT NULL").select("response_id", "new.*"), None
        else:  # the answers beyond narrower bounds are among those at hand
            source, old = extremes, (high, low)
        high, low = _draw_bounds(source, spare)
        if old and old[0] is not None:
            high, low = max(high or old[0], old[0]), min(old[1] if low is None else low, old[1])
        extremes_run = uuid.uuid4().hex[:12]
        source.where(_extreme(high, low)).write.parquet(part("extremes", extremes_run))
        extremes = read("extremes", schema, [extremes_run])
    _publish(spark, state, Applied(number, batch, run, extremes_run, high, low), sums, extremes)


def _publish(spark: SparkSession, state: str, entry: Applied, sums: DataFrame, extremes: DataFrame) -> None:
    """Stores the five results of a batch, then the line that makes it count."""

    def averages(field: str) -> DataFrame:
        mean = F.col("usd") / F.col("answers")
        return sums.where(F.col("field") == field).select(F.col("record").alias(field), mean.alias("average_salary_usd"))

    results = {
        "average_salary_by_experience": averages("experience_level"),
        "average_salary_by_job_title": averages("job_title"),
        "max_salary": max_salary(extremes),
        "min_salary": min_salary(extremes),
        "top_salaries": top_salaries(extremes),
    }
    run_concurrently(lambda name: results[name].write.parquet(f"{state}/results/{name}/number={entry.number}-{entry.run}"), list(results))
    line = (entry.number, entry.batch, entry.run, entry.extremes, entry.high, entry.low)
    spark.createDataFrame([line], APPLIED).coalesce(1).write.mode("append").parquet(f"{state}/applied")


def result_totals(spark: SparkSession, state: str) -> DataFrame:
    """Row count and sum of the averages or salaries of every result, after every batch."""
    applied = spark.read.schema(APPLIED).parquet(f"{state}/applied")
    applied = applied.select("batch", F.concat_ws("-", "number", "run").alias("number"))
    values = {name: "average_salary_usd" for name in RESULTS}
    values |= {"max_salary": "max_salary_usd", "min_salary": "min_salary_usd", "top_salaries": "salary_usd"}
    found = None
    for name, value in values.items():
        kind = "double" if value.startswith("average") else "bigint"
        stored = spark.read.schema(f"{value} {kind}, number string").parquet(f"{state}/results/{name}")
        totals = stored.groupBy("number").agg(F.count("*").alias("rows"), F.sum(F.col(value).cast("double")).alias("total_usd"))
        rows = applied.join(totals, "number", "left").select(
            "batch", F.lit(name).alias("result"), F.coalesce("rows", F.lit(0)).alias("rows"), "total_usd"
        )
        found = rows if found is None else found.unionByName(rows)
    return found


def delivery_batches(lines: DataFrame, files: DataFrame) -> DataFrame:
    """`lines` with `batch`: the month of their file's first announcement, or 'unlisted'."""
    months = files.groupBy("source_file").agg(F.date_format(F.min("delivered_at"), "yyyy-MM").alias("batch"))
    return lines.join(months, "source_file", "left").withColumn("batch", F.coalesce("batch", F.lit("unlisted")))


def refresh_results(spark: SparkSession, batches: str, state: str, as_of: int | _dt.date) -> None:
    """Applies all batches stored under `batches`, one folder `batch=<name>` each, in order of their names."""
    stored = spark.read.parquet(batches)
    schema = stored.drop("batch").schema
    for row in stored.select("batch").distinct().orderBy("batch").collect():
        lines = spark.read.schema(schema).parquet(f"{batches}/batch={row.batch}")
        apply_batch(spark, lines, row.batch, state, as_of)


def refresh_results_from_changes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored lines applied month by month, and the results after every month."""
    folder = run_dir(spark, "refresh-results")
    lines = delivery_batches(read_table(spark, tables_dir, "salary_responses"), read_table(spark, tables_dir, "response_files"))
    lines.hint("rebalance", "batch").write.partitionBy("batch").parquet(f"{folder}/batches")
    refresh_results(spark, f"{folder}/batches", f"{folder}/state", SURVEY_CLOSING_YEAR)
    return result_totals(spark, f"{folder}/state")
