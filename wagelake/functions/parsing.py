"""Strict parsing of numbers that arrive as text.

A cell is a number only when, once surrounding spaces, tabs and line breaks
are stripped, it is an optional sign followed by decimal digits that fit the
target type. Anything else ('1.5', '12e4', '123,456', 'n/a') becomes NULL.
Spark's `try_cast` already rejects fractions, exponents and separators; it
additionally ignores other control characters around the digits, which the
rule does not, so those cells are excluded first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped around a number cell before it is parsed.
NUMBER_PADDING = " \t\r\n"
# Characters that `try_cast` ignores around a number: U+0000 to U+0020, and U+007F.
CAST_PADDING = "".join(map(chr, [*range(0x21), 0x7F]))


def strict_integer(col: Column | str, dtype: str = "int") -> Column:
    """Parse `col` as an integer of `dtype` ('int' or 'bigint'); NULL when not a number.

    `try_cast` accepts exactly an optional sign and ASCII digits in range
    (whatever the ANSI setting), and out-of-range values become NULL rather
    than wrapping or raising. It may only see cells around which it ignores
    nothing but spaces, tabs and line breaks. Most cells have nothing to
    ignore and pass the first test. The expression is repeated in every filter
    on a parsed column, so it is kept small: the JVM leaves generated methods
    of 8,000 bytes or more uncompiled.
    """
    c = F.col(col) if isinstance(col, str) else col
    bare = F.btrim(c, F.lit(CAST_PADDING))
    return F.when(bare == c, c.try_cast(dtype)).when(bare == F.btrim(c, F.lit(NUMBER_PADDING)), bare.try_cast(dtype))


def unparsable_integer(col: Column | str, dtype: str = "int") -> Column:
    """True for a non-null cell that does not parse as an integer of `dtype`."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & strict_integer(c, dtype).isNull()
