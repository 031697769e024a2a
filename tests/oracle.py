"""Compare a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["salary_responses", "response_files", "currency_rates", "warehouse_columns"]


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return ("v", v)


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else str(v)) for v in row)


def rows_equal(a: list[tuple], b: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    """Multiset equality of rows; doubles compared with a relative tolerance."""
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"

    def rounded(row):
        out = []
        for v in row:
            if isinstance(v, float) and not math.isnan(v):
                out.append(round(v, 6))
            else:
                out.append(v)
        return tuple(out)

    sa = sorted((rounded(r) for r in a), key=_key)
    sb = sorted((rounded(r) for r in b), key=_key)
    for x, y in zip(sa, sb):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return False, f"{x} != {y}"
                elif not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=1e-6):
                    return False, f"{x} != {y}"
            elif u != v:
                return False, f"{x} != {y}"
    return True, ""


def assert_matches(df, tables_dir: str, sql: str) -> None:
    cols, expected = duck_rows(tables_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    ok, msg = rows_equal(got, expected)
    assert ok, msg
