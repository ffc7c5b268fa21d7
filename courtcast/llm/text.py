"""Column expressions on whole texts that stay inside Spark SQL."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: tab to carriage return, and the space.
WHITE_SPACE = r"[ \t-\r]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body
    (or a lambda inside it) refers to it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), lambda w: w != "")


def shingle_hashes(word_list: Column, size: int) -> Column:
    """A 64-bit hash of every run of ``size`` words, in text order. Shorter
    texts give one hash of all their words, texts without words none."""
    def windows(h: Column) -> Column:
        inner = F.transform(F.slice(h, 1, F.size(h) - (size - 1)),
                            lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, size)]))
        return F.when(F.size(h) >= size, inner).when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(
            F.array().cast("array<bigint>"))

    return let(F.transform(word_list, lambda w: F.xxhash64(w)), windows)


def literal_longs(values: list[int]) -> Column:
    """A constant array of longs, folded once when the plan is optimised."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def literal_doubles(values: list[float]) -> Column:
    """A constant array of doubles, folded once when the plan is optimised."""
    return F.split(F.lit(",".join(f"{v:.6g}" for v in values)), ",").cast("array<double>")
