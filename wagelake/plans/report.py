"""HTML report of the published results, rendered by Spark expressions.

Rows are formatted on the executors (escaped text, six-decimal fractions)
and each section is folded into one string by sorting the formatted rows
inside an array, so the report is itself a DataFrame
(position, heading, rows, html). Sections are bounded by a row limit
before they are folded.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.functions.text import html_cell
from wagelake.sources.catalog import qualified

REPORT_TITLE = "Salary Report"


@dataclass(frozen=True)
class Section:
    """One report section: a result name, its rows, their order and a row limit."""

    name: str
    frame: DataFrame
    order: Sequence[Column]
    max_rows: int | None = None


def heading(name: str) -> str:
    """'average_salary_by_experience' -> 'Average Salary By Experience'."""
    return " ".join(w[:1].upper() + w[1:].lower() for w in name.split("_"))


def html_row(df: DataFrame) -> Column:
    """One '<tr>' per record: a '<td>' cell per column, in column order."""
    cells = [html_cell(F.col(f.name), f.dataType) for f in df.schema.fields]
    return F.concat(F.lit("<tr>"), *cells, F.lit("</tr>"))


def html_rows(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """`keep` columns plus `html`, the record's escaped table row."""
    return df.select(*keep, html_row(df).alias("html"))


def _table_head(df: DataFrame) -> str:
    # Column names are escaped on the driver; they are a handful of fixed strings.
    names = "".join(
        "<th>" + f.name.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;") + "</th>"
        for f in df.schema.fields
    )
    return f"<table><thead><tr>{names}</tr></thead><tbody>"


def render_section(section: Section, position: int) -> DataFrame:
    """One row (position, heading, rows, html) for a non-empty section, none otherwise."""
    df = section.frame
    if section.max_rows is not None:
        # The first rows in section order: a fused top-k, the same rows on every run.
        df = df.orderBy(*section.order).limit(section.max_rows)
    keys = [c.alias(f"_k{i}") for i, c in enumerate(section.order)]
    rows = df.select(F.struct(*keys, html_row(df).alias("html")).alias("r"))
    folded = rows.agg(
        F.count(F.lit(1)).cast("int").alias("rows"),
        F.array_join(F.transform(F.array_sort(F.collect_list("r")), lambda x: x["html"]), "").alias("body"),
    )
    title = heading(section.name)
    html = F.concat(
        F.lit(f"<h2>{title}</h2>{_table_head(section.frame)}"),
        F.col("body"),
        F.lit("</tbody></table><br><br>"),
    )
    return folded.filter(F.col("rows") > 0).select(
        F.lit(position).cast("int").alias("position"), F.lit(title).alias("heading"), "rows", html.alias("html")
    )


def html_report(spark: SparkSession, sections: Sequence[Section], title: str = REPORT_TITLE) -> DataFrame:
    """The title row (position 0) and one row per non-empty section, in the given order."""
    head = spark.createDataFrame(
        [(0, title, 0, f"<h1>{title}</h1>")], "position int, heading string, rows int, html string"
    )
    out = head
    for i, s in enumerate(sections, start=1):
        out = out.unionByName(render_section(s, i))
    return out


def html_document(report: DataFrame) -> DataFrame:
    """One row, one column `value`: the report's html joined in position order.

    A report has a title row plus one bounded row per section, so folding it
    into one string is safe.
    """
    parts = F.array_sort(F.collect_list(F.struct("position", "html")))
    return report.agg(F.array_join(F.transform(parts, lambda x: x["html"]), "").alias("value"))


def write_html_document(report: DataFrame, path: str) -> None:
    """Write the report as a single HTML text file inside the folder `path`."""
    html_document(report).coalesce(1).write.mode("overwrite").text(path)


def salary_sections(results: dict[str, DataFrame], preview_rows: int = 10) -> list[Section]:
    """The five results in report order; the per-title averages shown as a short preview."""
    return [
        Section(
            "average_salary_by_experience",
            results["average_salary_by_experience"],
            [F.col("experience_level")],
        ),
        Section(
            "average_salary_by_job_title",
            results["average_salary_by_job_title"],
            [F.col("job_title")],
            max_rows=preview_rows,
        ),
        Section("max_salary", results["max_salary"], [F.col("job_title")]),
        Section("min_salary", results["min_salary"], [F.col("job_title")]),
        Section(
            "top_salaries",
            results["top_salaries"],
            [-F.col("salary_usd"), F.col("job_title"), F.col("experience_level"), F.col("company_country")],
        ),
    ]


def salary_report(spark: SparkSession, database: str | None, title: str = REPORT_TITLE) -> DataFrame:
    """The report over the five published tables of `database`."""
    names = [
        "average_salary_by_experience",
        "average_salary_by_job_title",
        "max_salary",
        "min_salary",
        "top_salaries",
    ]
    return results_report(spark, {n: spark.table(qualified(database, n)) for n in names}, title)


def results_report(spark: SparkSession, results: dict[str, DataFrame], title: str = REPORT_TITLE) -> DataFrame:
    """The report over the five results, by name."""
    return html_report(spark, salary_sections(results), title)


def html_result_rows(by_title: DataFrame) -> DataFrame:
    """Each per-title average as its escaped HTML table row."""
    return html_rows(by_title, keep=["job_title"])


def html_result_rows_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    from wagelake.plans.salaries import average_salary_by_job_title, clean_from_tables

    return html_result_rows(average_salary_by_job_title(clean_from_tables(spark, tables_dir)))

