"""Level shifts against all possible cuts, chance ranges against plain resampling."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtcast.operators.certainty import scorecard_certainty
from courtcast.operators.levels import cut_levels


def cheapest_cut(points):
    """The rule spelled out: every way to cut, equal costs by fewer and earlier starts."""
    n = len(points)
    price = 2 * math.log(n) * np.var(points)
    best = None
    for k in range(n // 3):
        for cuts in itertools.combinations(range(3, n - 2), k):
            starts = [0, *cuts]
            parts = [points[a:b] for a, b in zip(starts, [*cuts, n])]
            if min(map(len, parts)) < 3:
                continue
            cost = sum(len(p) * np.var(p) for p in parts) + price * len(parts)
            rank = (len(parts), starts[::-1])
            if best is None or cost < best[0] * (1 - 1e-9) or (cost <= best[0] * (1 + 1e-9) and rank < best[1]):
                best = (cost, rank)
    return best[1][1][::-1]


def test_cuts_are_the_cheapest_and_ignore_the_height():
    rng = random.Random(5)
    for _ in range(150):
        points = [rng.choice((0, 4, 20)) + rng.randint(0, 3) for _ in range(rng.randint(6, 13))]
        assert cut_levels(points) == cheapest_cut(points) == cut_levels([p + 5 for p in points]), points
    assert cut_levels([7] * 40) == [0] and cut_levels([1, 30]) == [0] and cut_levels([]) == []
    assert cut_levels([5, 6, 5, 7] * 5 + [25, 27, 26, 24] * 5) == [0, 20]


@pytest.fixture(scope="module")
def graded(spark):
    rng = random.Random(11)
    rows = [(i, *(v for _ in range(4) for v in (100 + rng.gauss(0, 12), 100)), "A", rng.choice("AAB")) for i in range(300)]
    return spark.createDataFrame([*rows, (999, *[1.0, None] * 4, "A", None)], (
        "game_id long, predicted_home_points double, actual_home_points int, predicted_visitor_points double, actual_visitor_points int, "
        "predicted_total_points double, actual_total_points int, predicted_plus_minus double, actual_plus_minus int, "
        "predicted_winner string, actual_winner string"))


def test_ranges_agree_with_plain_resampling(graded):
    got = scorecard_certainty(graded).collect()
    assert [r["forecasts"] for r in got] == [300] * 5
    again = scorecard_certainty(graded.repartition(7, "predicted_home_points"))
    assert again.collect() == got
    rows = graded.where("actual_winner is not null").toPandas()
    draw = np.random.default_rng(1).integers(0, 300, (10_000, 300))
    for row, name in zip(got, ("home_points", "visitor_points", "total_points", "plus_minus"), strict=False):
        errors = ((rows[f"predicted_{name}"] - rows[f"actual_{name}"]) ** 2).to_numpy()
        low, high = np.percentile(np.sqrt(errors[draw].mean(1)), [2.5, 97.5])
        assert row["value"] == pytest.approx(math.sqrt(errors.mean()), abs=0.0051)
        assert max(abs(row["low"] - low), abs(row["high"] - high)) < 0.1 * (high - low)
    wrong = (rows["predicted_winner"] != rows["actual_winner"]).to_numpy()
    low, high = np.percentile(100 * wrong[draw].mean(1), [2.5, 97.5])
    assert max(abs(got[4]["low"] - low), abs(got[4]["high"] - high)) < 0.1 * (high - low) + 100 / 300


def test_equal_errors_have_no_range_and_no_forecasts_no_values(graded):
    same = graded.withColumn("predicted_home_points", F.col("actual_home_points") + 3.3)
    row = scorecard_certainty(same).head()
    assert row["low"] == row["high"] == pytest.approx(3.3, abs=1e-12)
    empty = scorecard_certainty(graded.where("actual_winner is null")).collect()
    assert [tuple(r)[1:] for r in empty] == [(0, None, None, None)] * 5
