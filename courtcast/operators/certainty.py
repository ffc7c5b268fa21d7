"""How far chance alone moves the figures of the forecast scorecard.

The graded forecasts are drawn again many times, with replacement, and every
figure is computed for each draw. One pass does all draws: how often a forecast
occurs in a draw is a Poisson number that depends on the forecast and the draw
only, so tasks add up their shares and the result never depends on the order
of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions.rounding import hundredths, round_2dp
from courtcast.operators.grading import SCORECARD_METRICS

DRAWS = 4000
ERRORS = [("predicted_home_points", "actual_home_points"), ("predicted_visitor_points", "actual_visitor_points"),
          ("predicted_total_points", "actual_total_points"), ("predicted_plus_minus", "actual_plus_minus")]
# Squared errors enter the draws as whole millionths, whose sums are exact in any order.
UNIT = 1e-6
_POISSON = np.cumsum([np.exp(-1.0) / m for m in (1, 1, 2, 6, 24, 120, 720, 5040, 40320, 362880)])


def occurrences(keys: np.ndarray, draws: int) -> np.ndarray:
    """How often each key occurs in each draw: Poisson numbers with mean 1, one
    row per key, from a 64-bit mix of key and draw."""
    x = keys.astype(np.uint64)[:, None] + np.arange(1, draws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    uniform = ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / float(1 << 53)
    return np.searchsorted(_POISSON, uniform, side="right")


def scorecard_certainty(validation: DataFrame, draws: int = DRAWS) -> DataFrame:
    """Per scorecard metric its value over all graded forecasts, and the range
    that holds the middle 95% of its values in random draws of as many forecasts."""
    wrong = (F.col("predicted_winner") != F.col("actual_winner")).cast("int")
    squares = [F.pow(F.col(a) - F.col(b), 2) for a, b in ERRORS]
    graded = validation.where("actual_winner is not null").select(
        F.xxhash64("game_id").alias("key"), *[s.alias(f"e{i}") for i, s in enumerate(squares)], wrong.alias("e4"))
    # Exact sums: decimals add up to the same figure in any order.
    sums = [F.sum(F.col(f"e{i}").cast("decimal(28,12)")).cast("double").alias(f"s{i}") for i in range(5)]
    n, *totals = graded.agg(F.count("*"), *sums).head()
    means = [t / n if n else 0.0 for t in totals]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((draws, 6), np.int64)
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                key, *errors = (c.to_numpy(zero_copy_only=False) for c in batch.slice(i, 256).columns)
                off = np.stack([np.rint((e - m) / UNIT) for e, m in zip(errors, means, strict=True)] + [np.ones(len(key))], 1)
                # Sums of 256 rows stay far below 2 ** 53, so this product is exact.
                sums += (occurrences(key, draws).T.astype(float) @ off).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(range(draws), pa.int32()), *map(pa.array, sums.T.copy())], names)

    names = ["draw", *[f"o{i}" for i in range(5)], "n"]
    drawn = graded.mapInArrow(add_up, "draw int, " + ", ".join(f"{c} long" for c in names[1:]))
    drawn = drawn.groupBy("draw").agg(*[F.sum(c).alias(c) for c in names[1:]]).where("n > 0")
    figures = []
    for i, mean in enumerate(means):
        average = F.greatest(F.lit(mean) + F.col(f"o{i}") * UNIT / F.col("n"), F.lit(0.0))
        figures.append(F.percentile(average * 100 if i == 4 else F.sqrt(average), F.array(F.lit(0.025), F.lit(0.975))).alias(f"r{i}"))
    ranges = drawn.agg(*figures)
    values = [round_2dp(F.sqrt(F.lit(m))) for m in means[:4]] + [hundredths(F.lit(int(totals[4] or 0)), F.lit(n), scale=100)]
    rows = F.array(*[F.struct(
        F.lit(name).alias("metric"), F.lit(n).cast("long").alias("forecasts"), F.when(F.lit(n > 0), values[i]).alias("value"),
        F.get(f"r{i}", F.lit(0)).alias("low"), F.get(f"r{i}", F.lit(1)).alias("high")) for i, name in enumerate(SCORECARD_METRICS)])
    return ranges.select(F.inline(rows))
