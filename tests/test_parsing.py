"""Strict number parsing against a plain-Python statement of the rule."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from wagelake.functions.parsing import strict_integer

_RULE = re.compile(r"[+-]?[0-9]+")


def reference(cell, bits):
    if cell is None:
        return None
    core = cell.strip(" \t\r\n")
    if not _RULE.fullmatch(core):
        return None
    value = int(core)
    limit = 2 ** (bits - 1)
    return value if -limit <= value < limit else None


CELLS = st.one_of(
    st.none(),
    st.text(alphabet=list("0123456789+-. \t\r\n\x0b\x0c\x00\x7f\x85\xa0e,") + [" ", "٣"], max_size=8),
    st.integers(min_value=-(2**64), max_value=2**64).map(str),
)


@settings(max_examples=30, deadline=None)
@given(st.lists(CELLS, min_size=1, max_size=60))
def test_strict_integer_follows_the_rule(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "x string")
    got = df.select(strict_integer("x", "int").alias("i"), strict_integer("x", "bigint").alias("b")).collect()
    assert [r.i for r in got] == [reference(c, 32) for c in cells]
    assert [r.b for r in got] == [reference(c, 64) for c in cells]


def test_known_cells(spark):
    cells = ["2024", " 2024", "2024.0", "12e4", "123,456", "abc", "n/a", "-1", "0", "+7", "\t9\n", "1900", "123\x7f", "\x0b5", None]
    got = [r.v for r in spark.createDataFrame([(c,) for c in cells], "x string").select(strict_integer("x").alias("v")).collect()]
    assert got == [2024, 2024, None, None, None, None, None, -1, 0, 7, 9, 1900, None, None, None]
