"""The HTML report: escaping, number format, section order and empty sections."""

from __future__ import annotations

from pyspark.sql import functions as F

from wagelake.plans.report import Section, heading, html_report, html_result_rows


def test_result_row_format(spark):
    # Made-up titles with HTML characters, quotes and accents.
    df = spark.createDataFrame(
        [("r&d <lead>, \"data\"", 1234.5), ("école", 2.0 / 3.0), ("plain", 100000.0)],
        "job_title string, average_salary_usd double",
    )
    got = {r.job_title: r.html for r in html_result_rows(df).collect()}
    assert got["r&d <lead>, \"data\""] == '<tr><td>r&amp;d &lt;lead&gt;, "data"</td><td>1234.500000</td></tr>'
    assert got["école"] == "<tr><td>école</td><td>0.666667</td></tr>"
    assert got["plain"] == "<tr><td>plain</td><td>100000.000000</td></tr>"


def test_report_sections(spark):
    a = spark.createDataFrame([("SE", 2.0), ("EN", 1.0)], "experience_level string, average_salary_usd double")
    empty = spark.createDataFrame([], "max_salary_usd bigint, job_title string")
    top = spark.createDataFrame([(5, "x"), (9, "y"), (7, None)], "salary_usd bigint, job_title string")
    report = html_report(
        spark,
        [
            Section("average_salary_by_experience", a, [F.col("experience_level")]),
            Section("max_salary", empty, [F.col("job_title")]),
            Section("top_salaries", top, [-F.col("salary_usd")], max_rows=2),
        ],
        "Salary Report",
    ).orderBy("position").collect()
    assert [(r.position, r.heading, r.rows) for r in report] == [
        (0, "Salary Report", 0), (1, "Average Salary By Experience", 2), (3, "Top Salaries", 2)]
    assert report[0].html == "<h1>Salary Report</h1>"
    body = report[1].html
    assert body.startswith("<h2>Average Salary By Experience</h2><table><thead><tr><th>experience_level</th>")
    assert body.index("<td>EN</td>") < body.index("<td>SE</td>") and body.endswith("</table><br><br>")


def test_heading():
    assert heading("average_salary_by_job_title") == "Average Salary By Job Title"
