"""Parsing of stat text from the feeds.

A missing value counts as 0. Text that is present but not a number of the
expected kind (empty, ``-``, ``34:12``, ``45.5`` for a count) is invalid and
sends the row to the rejects table instead of being hidden as 0.

Each helper builds one SQL expression, so wide projections over many stat
fields cost one expression parse per column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Plain decimal text; casts alone would also take NaN, 1d and 1e3.
_DECIMAL = "^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *$"


def _cast_sql(text: str, kind: str) -> str:
    if kind == "double":
        return f"CASE WHEN {text} RLIKE '{_DECIMAL}' THEN try_cast({text} AS double) END"
    return f"try_cast({text} AS {kind})"


def parsed_sql(text: str, kind: str = "int", null_as_zero: bool = True) -> str:
    """SQL: the value of ``text`` as ``kind``; invalid text is null, and null
    becomes 0 or, without ``null_as_zero``, stays unknown."""
    if not null_as_zero:
        return _cast_sql(text, kind)
    return f"CASE WHEN {text} IS NULL THEN CAST(0 AS {kind}) ELSE {_cast_sql(text, kind)} END"


def invalid_sql(text: str, kind: str = "int") -> str:
    """SQL: true when ``text`` is present but does not parse as ``kind``."""
    return f"({text} IS NOT NULL AND ({_cast_sql(text, kind)}) IS NULL)"


def first_invalid_sql(values: list[tuple[str, str]]) -> str:
    """SQL: the first invalid text among ``(expression, kind)`` pairs, else null."""
    return "coalesce(" + ", ".join(f"CASE WHEN {invalid_sql(t, k)} THEN {t} END" for t, k in values) + ")"
