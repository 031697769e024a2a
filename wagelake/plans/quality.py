"""Data-quality jobs over the delivered lines and file announcements.

They make the clean step's silent drops visible (quarantine, stage counts),
profile malformed cells, find repeated deliveries, reconcile announced files
with received lines, measure late lines and check values against the
warehouse's column widths.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagelake.functions.parsing import unparsable_integer
from wagelake.functions.text import is_padded, utc_instant
from wagelake.operators.gather import gather_rows
from wagelake.plans.inputs import read_table, run_dir
from wagelake.plans.salaries import (
    NUMBER_FIELDS,
    SURVEY_CLOSING_YEAR,
    SURVEY_FIELDS,
    clean_from_labelled,
    label_stages,
    observe_stage_counts,
    salaries_clean,
    stage_counts_frame,
    type_salary_lines,
    typed_lines_from_tables,
)

# Reconciliation statuses, in the order they are tested.
STATUS_UNLISTED = "unlisted"
STATUS_MISSING = "missing"
STATUS_UNKNOWN = "unknown"
STATUS_SHORT = "short"
STATUS_LONG = "long"
STATUS_OK = "ok"


def rejected_salary_rows(typed: DataFrame, as_of: int | _dt.date | None = None) -> DataFrame:
    """Every typed line the clean step drops, with the first stage it fails."""
    labelled = label_stages(typed, as_of)
    return labelled.filter(F.col("reason").isNotNull()).select("response_id", "revision", "source_file", "reason")


def quarantine_rejected(typed: DataFrame, path: str, as_of: int | _dt.date | None = None) -> DataFrame:
    """Write the rejected lines with their reason to a quarantine table at `path`
    (replacing it) and return the table as read back."""
    rejected_salary_rows(typed, as_of).write.mode("overwrite").parquet(path)
    return typed.sparkSession.read.parquet(path)


def clean_with_stage_counts(
    spark: SparkSession, typed: DataFrame, clean_path: str, as_of: int | _dt.date | None = None
) -> DataFrame:
    """Write the clean table to `clean_path` and return the rows left after each stage.

    The counts are observed on the same pass that writes the clean rows.
    """
    observed, obs = observe_stage_counts(label_stages(typed, as_of))
    clean_from_labelled(observed).write.mode("overwrite").parquet(clean_path)
    return stage_counts_frame(spark, obs.get)


def malformed_cell_counts(lines: DataFrame) -> DataFrame:
    """Per raw survey field: NULL cells, padded cells and (number fields only)
    cells that do not parse, all in one aggregation pass."""
    metrics = []
    for f in SURVEY_FIELDS:
        metrics.append(F.count_if(F.col(f).isNull()).alias(f"{f}__nulls"))
        metrics.append(F.count_if(is_padded(f)).alias(f"{f}__padded"))
        if f in NUMBER_FIELDS:
            metrics.append(F.count_if(unparsable_integer(f, NUMBER_FIELDS[f])).alias(f"{f}__unparsable"))
    totals = lines.agg(*metrics)
    entries = [
        F.struct(
            F.lit(f).alias("column_name"),
            F.col(f"{f}__nulls").alias("nulls"),
            F.col(f"{f}__padded").alias("padded"),
            (F.col(f"{f}__unparsable") if f in NUMBER_FIELDS else F.lit(None).cast("bigint")).alias("unparsable"),
        )
        for f in SURVEY_FIELDS
    ]
    return totals.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def duplicate_response_lines(lines: DataFrame) -> DataFrame:
    """Lines that occur more than once, equal in every column (NULLs equal).

    Lines are grouped on their identifying columns, a 64-bit hash of all other
    columns and the positions of their NULL cells, so the shuffle carries a few
    narrow columns instead of the whole line; two different lines would have
    to share ids, file, NULL positions and hash to be counted together.
    """
    keys = ["response_id", "revision", "source_file"]
    rest = [c for c in lines.columns if c not in keys]
    fingerprint = F.xxhash64(*[F.col(c) for c in rest]) if rest else F.lit(0)
    # Hashing skips NULL cells, so the positions of NULLs are kept exactly as a bitmask.
    nulls = F.lit(0).cast("bigint")
    for i, c in enumerate(rest):
        nulls = nulls + F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint")
    counted = lines.groupBy(*keys, fingerprint.alias("_line_hash"), nulls.alias("_null_cells")).agg(
        F.count(F.lit(1)).alias("copies")
    )
    return counted.filter(F.col("copies") > 1).select(*keys, "copies")


def latest_lines(lines: DataFrame) -> DataFrame:
    """One line per response_id: the one with the highest revision (copies collapse).

    A `max_by` aggregate keeps one candidate per task before the shuffle, so a
    response with many copies costs nothing extra.
    """
    others = [c for c in lines.columns if c != "response_id"]
    best = lines.groupBy("response_id").agg(F.max_by(F.struct(*others), F.col("revision")).alias("_l"))
    return best.select("response_id", *[F.col(f"_l.{c}").alias(c) for c in others])


def latest_response_revisions(lines: DataFrame, as_of: int | _dt.date | None = None) -> DataFrame:
    """The clean state of each answer's latest revision; no row when that revision fails."""
    stated = gather_rows(lines.select("response_id", "revision", *SURVEY_FIELDS), "response_id", ["response_id", "revision"])
    return salaries_clean(type_salary_lines(latest_lines(stated)), as_of)


def response_file_reconciliation(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Announced deliveries versus received lines, one row per file name in either table."""
    announced = files.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("deliveries"), F.max("declared_rows").alias("declared_rows")
    )
    received = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))
    both = announced.join(received, "source_file", "full_outer")
    deliveries = F.coalesce(F.col("deliveries"), F.lit(0)).cast("int")
    n = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    expected = F.col("declared_rows") * deliveries
    status = (
        F.when(deliveries == 0, F.lit(STATUS_UNLISTED))
        .when(n == 0, F.lit(STATUS_MISSING))
        .when(F.col("declared_rows").isNull(), F.lit(STATUS_UNKNOWN))
        .when(n < expected, F.lit(STATUS_SHORT))
        .when(n > expected, F.lit(STATUS_LONG))
        .otherwise(F.lit(STATUS_OK))
    )
    return both.select(
        "source_file", deliveries.alias("deliveries"), "declared_rows", n.alias("lines"), status.alias("status")
    )


def file_sender(col: str = "source_file"):
    """The sending feed: the part of the file name before '/'."""
    return F.substring_index(F.col(col), "/", 1)


def file_date(col: str = "source_file"):
    """The YYYYMMDD date in a delivered file's name."""
    return F.to_date(F.regexp_extract(F.col(col), r"(\d{8})", 1), "yyyyMMdd")


def late_arrivals(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file with lines: lines, lines submitted on or before the sender's previous
    file date, and the largest lag in days from submission to the file's date.

    Lines are first reduced to counts per (file, submission day); the
    per-sender window runs over file dates only.
    """
    names = files.select("source_file").union(lines.select("source_file")).distinct()
    dated = names.select("source_file", file_sender().alias("sender"), file_date().alias("file_date"))
    days = dated.select("sender", "file_date").distinct()
    prev = days.withColumn(
        "prev_date", F.lag("file_date").over(Window.partitionBy("sender").orderBy("file_date"))
    )
    file_info = dated.join(prev, ["sender", "file_date"], "left").select("source_file", "file_date", "prev_date")
    per_day = lines.groupBy("source_file", F.to_date("submitted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n")
    )
    joined = per_day.join(file_info, "source_file", "left")
    late = F.when(F.col("day") <= F.col("prev_date"), F.col("n")).otherwise(F.lit(0))
    return joined.groupBy("source_file").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.sum(late).cast("bigint").alias("late_lines"),
        F.max(F.datediff(F.col("file_date"), F.col("day"))).cast("int").alias("max_lag_days"),
    )


def title_spelling_variants(lines: DataFrame) -> DataFrame:
    """Normalised titles reached by at least two distinct raw spellings."""
    titled = lines.filter(F.col("job_title").isNotNull())
    norm = F.trim(F.lower(F.col("job_title")))
    grouped = titled.groupBy(norm.alias("job_title")).agg(
        F.count_distinct(F.col("job_title")).cast("int").alias("spellings"),
        F.count(F.lit(1)).alias("lines"),
    )
    return grouped.filter(F.col("spellings") >= 2)


def warehouse_width_violations(clean: DataFrame, columns: DataFrame) -> DataFrame:
    """Distinct clean values longer (in characters) than their warehouse column allows.

    The column definitions are a small, fixed catalogue, read once on the
    driver; all columns are checked in one scan of the clean rows.
    """
    limits = (
        columns.filter(F.col("max_length").isNotNull())
        .groupBy("column_name")
        .agg(F.min("max_length").alias("max_length"))
        .collect()
    )
    too_long = []
    for name, most in limits:
        if name in clean.columns:
            length = F.char_length(name)
            found = F.struct(
                F.lit(name).alias("column_name"),
                F.col(name).alias("value"),
                length.alias("length"),
                F.lit(most).cast("int").alias("max_length"),
            )
            too_long.append(F.when(length > most, found))
    if not too_long:
        return clean.sparkSession.createDataFrame([], "column_name string, value string, length int, max_length int")
    return clean.select(F.inline(F.array_compact(F.array(*too_long)))).distinct()


# Table-level entry points.


def rejected_salary_rows_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the rejected lines under the shared folder and return them."""
    path = f"{run_dir(spark, 'quarantine')}/rejected_salary_rows"
    return quarantine_rejected(typed_lines_from_tables(spark, tables_dir), path, SURVEY_CLOSING_YEAR)


def salary_row_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{run_dir(spark, 'clean')}/salaries_clean"
    return clean_with_stage_counts(spark, typed_lines_from_tables(spark, tables_dir), path, SURVEY_CLOSING_YEAR)


def malformed_cell_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return malformed_cell_counts(read_table(spark, tables_dir, "salary_responses"))


def duplicate_response_lines_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_response_lines(read_table(spark, tables_dir, "salary_responses"))


def latest_response_revisions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_response_revisions(read_table(spark, tables_dir, "salary_responses"), SURVEY_CLOSING_YEAR)


def response_file_reconciliation_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return response_file_reconciliation(
        read_table(spark, tables_dir, "response_files"), read_table(spark, tables_dir, "salary_responses")
    )


def late_arrivals_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arrivals(
        read_table(spark, tables_dir, "response_files"), read_table(spark, tables_dir, "salary_responses")
    )


def title_spelling_variants_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_spelling_variants(read_table(spark, tables_dir, "salary_responses"))


def warehouse_width_violations_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    from wagelake.plans.salaries import clean_from_tables

    return warehouse_width_violations(
        clean_from_tables(spark, tables_dir), read_table(spark, tables_dir, "warehouse_columns")
    )


def revision_field_changes(lines: DataFrame) -> DataFrame:
    """Per survey field: how many later revisions were compared with the previous
    revision of the same response, and how many of them changed the field
    (NULL-safe). Copies of a revision count once. The window runs per
    response, whose revisions are few."""
    copy_keys = ["response_id", "revision"]
    stated = gather_rows(lines.select(*copy_keys, *SURVEY_FIELDS), "response_id", copy_keys)
    distinct = stated.dropDuplicates(copy_keys)
    w = Window.partitionBy("response_id").orderBy("revision")
    with_prev = distinct.select(
        "response_id",
        "revision",
        F.lag("revision").over(w).alias("_prev_revision"),
        *[F.col(f) for f in SURVEY_FIELDS],
        *[F.lag(f).over(w).alias(f"_prev_{f}") for f in SURVEY_FIELDS],
    ).filter(F.col("_prev_revision").isNotNull())
    totals = with_prev.agg(
        F.count(F.lit(1)).alias("revisions"),
        *[F.count_if(~F.col(f).eqNullSafe(F.col(f"_prev_{f}"))).alias(f"{f}__changed") for f in SURVEY_FIELDS],
    )
    entries = [
        F.struct(F.lit(f).alias("column_name"), F.col("revisions"), F.col(f"{f}__changed").alias("changed"))
        for f in SURVEY_FIELDS
    ]
    return totals.select(F.explode(F.array(*entries)).alias("e")).select(
        "e.column_name",
        "e.revisions",
        "e.changed",
        F.try_divide(F.col("e.changed"), F.col("e.revisions")).alias("share"),
    )


def delivery_latency_by_sender(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per sender: files announced, deliveries, repeated deliveries, files announced
    but never received, and the mean and largest delay in hours from the end
    of a file's day to its first announcement."""
    firsts = files.groupBy("source_file").agg(
        F.min("delivered_at").alias("first_delivery"), F.count(F.lit(1)).alias("deliveries")
    )
    received = lines.select("source_file").distinct().withColumn("_received", F.lit(True))
    day_end = F.date_add(file_date(), 1).cast("timestamp_ntz")
    # Both ends are zone-less; read them as UTC so the session time zone plays no part.
    delay = (F.unix_micros(utc_instant("first_delivery")) - F.unix_micros(utc_instant(day_end))) / F.lit(3.6e9)
    per_file = firsts.join(received, "source_file", "left").select(
        file_sender().alias("sender"),
        "deliveries",
        delay.alias("delay_hours"),
        F.col("_received").isNull().alias("missing"),
    )
    return per_file.groupBy("sender").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("deliveries").cast("bigint").alias("deliveries"),
        (F.sum("deliveries") - F.count(F.lit(1))).cast("bigint").alias("repeated_deliveries"),
        F.count_if("missing").alias("missing_files"),
        F.avg("delay_hours").alias("average_delay_hours"),
        F.max("delay_hours").alias("max_delay_hours"),
    )


def revision_field_changes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revision_field_changes(read_table(spark, tables_dir, "salary_responses"))


def delivery_latency_by_sender_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery_latency_by_sender(
        read_table(spark, tables_dir, "response_files"), read_table(spark, tables_dir, "salary_responses")
    )
