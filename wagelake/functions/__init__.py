"""Column expressions shared by operators and plans."""

from wagelake.functions.parsing import strict_integer, unparsable_integer

__all__ = [
    "strict_integer",
    "unparsable_integer",
]
