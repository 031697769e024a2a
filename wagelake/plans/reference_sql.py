"""Reference SQL for the salary results, written for DuckDB over the stored tables.

Each `<name>.sql` file in `sql/` states what the query of that name returns,
independently of the Spark plan; the tests run it next to the Spark job and
compare rows. Files may use the clean-step CTEs of `_clean_cte.sql`, which
`reference_sql(name)` prepends.
"""

from __future__ import annotations

from importlib import resources

_CTE_FILE = "_clean_cte.sql"


def _read(name: str) -> str:
    return resources.files("wagelake.plans").joinpath("sql", name).read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files("wagelake.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))


def reference_sql(name: str) -> str:
    """The full reference statement of query `name`, clean-step CTEs included.

    A file may open with an `-- input` section defining `raw_lines`, ended by
    `-- query`; otherwise `raw_lines` is the stored salary_responses table.
    """
    body = _read(f"{name}.sql")
    raw = "raw_lines AS (SELECT * FROM salary_responses)"
    if body.startswith("-- input"):
        head, body = body.split("-- query", 1)
        raw = head[len("-- input") :].strip()
    cte = "\n".join(line for line in _read(_CTE_FILE).splitlines() if not line.startswith("--"))
    stripped = body.lstrip()
    if stripped[:5].upper() == "WITH ":
        return f"WITH {raw},\n{cte},\n{stripped[5:]}"
    return f"WITH {raw},\n{cte}\n{stripped}"
