"""The generic operators on a second schema (lineitem), against DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from wagelake.operators import clean, reshape, summarize, validate


@pytest.fixture(scope="module")
def lineitem(spark, tables_small):
    return spark.read.parquet(os.path.join(tables_small, "lineitem.parquet"))


def _duck(tables_small, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW lineitem AS SELECT * FROM read_parquet('{os.path.join(tables_small, 'lineitem.parquet')}')")
    return con.sql(sql).fetchall()


def test_filters_and_projection(lineitem, tables_small):
    df = validate.keep_allowed(lineitem, {"l_returnflag": ["R", "A"], "l_linestatus": ["F"]})
    df = validate.keep_positive(df, ["l_discount"])
    df = reshape.recode(df, "l_returnflag", {"R": "returned", "A": "accepted"}, "flag_name")
    df = reshape.project(reshape.rename_columns(df, {"l_quantity": "quantity"}), ["l_orderkey", "quantity", "flag_name"])
    want = _duck(tables_small, """
        SELECT l_orderkey, l_quantity, CASE l_returnflag WHEN 'R' THEN 'returned' WHEN 'A' THEN 'accepted' END
        FROM lineitem WHERE l_returnflag IN ('R', 'A') AND l_linestatus = 'F' AND l_discount > 0""")
    assert sorted(map(tuple, df.collect())) == sorted(want)


def test_group_mean_and_stats(lineitem, tables_small):
    got = {r.l_returnflag: r.mean_qty for r in summarize.group_mean(lineitem, ["l_returnflag"], "l_quantity", "mean_qty").collect()}
    want = dict(_duck(tables_small, "SELECT l_returnflag, avg(l_quantity) FROM lineitem GROUP BY 1"))
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-9 for k in got)
    stats = summarize.group_stats(lineitem, ["l_linestatus"], "l_quantity", "quantity").collect()
    want = {r[0]: r[1:] for r in _duck(tables_small, "SELECT l_linestatus, count(*), min(l_quantity), max(l_quantity) FROM lineitem GROUP BY 1")}
    assert {r.l_linestatus: (r.rows, r.min_quantity, r.max_quantity) for r in stats} == want


def test_top_k_and_extremes(lineitem, tables_small):
    cols = ["l_extendedprice", "l_orderkey", "l_linenumber"]
    top = [tuple(r) for r in summarize.top_k(lineitem, "l_extendedprice", 5, cols).collect()]
    want = _duck(tables_small, "SELECT l_extendedprice, l_orderkey, l_linenumber FROM lineitem "
                               "ORDER BY l_extendedprice DESC, l_orderkey, l_linenumber LIMIT 5")
    assert top == [tuple(r) for r in want]
    low = summarize.row_with_min(lineitem, "l_extendedprice", cols).collect()
    assert low[0].l_extendedprice == _duck(tables_small, "SELECT min(l_extendedprice) FROM lineitem")[0][0]
    assert summarize.preview(lineitem, 7).count() == 7


def test_cleaning_on_made_up_gaps(spark):
    # Made-up rows with gaps: NULL and NaN numbers, NULL and padded text.
    df = spark.createDataFrame(
        [(1, None, " a ", "x"), (2, float("nan"), None, "y"), (3, 2.5, "  ", None)], "id int, v double, s string, t string"
    )
    assert [r.id for r in clean.drop_missing(df, ["v"]).collect()] == [3]
    filled = clean.fill_text(clean.fill_numeric(df, ["v"], 0), ["s", "t"], "unknown")
    assert [(r.v, r.s, r.t) for r in filled.orderBy("id").collect()][0] == (0.0, " a ", "x")
    trimmed = clean.trim_columns(clean.lowercase(df, ["t"]), ["s"]).orderBy("id").collect()
    assert [r.s for r in trimmed] == ["a", None, ""]


def test_quantiles_and_top_distinct(lineitem, tables_small):
    q = summarize.exact_quantiles(lineitem, ["l_returnflag"], "l_quantity", [0.5]).collect()
    want = dict(_duck(tables_small, "SELECT l_returnflag, quantile_cont(l_quantity, 0.5) FROM lineitem GROUP BY 1"))
    assert {r.l_returnflag: r.quantiles[0] for r in q} == want
    top = summarize.top_distinct_per_group(lineitem, ["l_linestatus"], "l_quantity", 2).collect()
    want = _duck(tables_small, """
        SELECT l_linestatus, l_quantity, count(*) FROM lineitem
        GROUP BY 1, 2 QUALIFY dense_rank() OVER (PARTITION BY l_linestatus ORDER BY l_quantity DESC) <= 2""")
    assert sorted((r.l_linestatus, r.l_quantity, r.rows_at_value) for r in top) == sorted(want)
