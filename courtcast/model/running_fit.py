"""A linear model of every day, fitted on all games before it.

A least-squares fit needs only sums of products over its training games. Each
day's sums are added up once and accumulated over the days, so the exact fit of
any day is one small solve, however many games came before.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.model.features import FORM_FEATURES

FITTED = ["home_points", "visitor_points", "home_plus_minus", "visitor_plus_minus"]
INPUTS = 1 + len(FORM_FEATURES)  # a constant, then the form of both sides
SIZE = INPUTS + len(FITTED)
# Keeps the solve stable where form values move together; the constant is free.
RIDGE = 1.0
MIN_GAMES = 30


def solve(sums: np.ndarray, ridge: float = RIDGE) -> np.ndarray:
    """Weights, one row per target, from the sums of products of a training set."""
    products = sums.reshape(SIZE, SIZE)
    penalty = np.diag([0.0] + [ridge] * (INPUTS - 1))
    return np.linalg.solve(products[:INPUTS, :INPUTS] + penalty, products[:INPUTS, INPUTS:]).T


def daily_models(history: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """``(game_date, trained_on, weights)`` for every day with games in the range:
    the model fitted on all games of ``history`` dated before that day. Days with
    fewer than ``MIN_GAMES`` earlier games have none."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[dt.date, np.ndarray] = defaultdict(lambda: np.zeros((SIZE, SIZE)))
        for batch in batches:
            day, *columns = batch.to_pandas().astype({c: float for c in names}).items()
            values = np.stack([np.ones(batch.num_rows), *(c for _, c in columns)], 1)
            for date, at in pd.Series(range(batch.num_rows)).groupby(day[1].to_numpy()):
                sums[date] += values[at].T @ values[at]
        yield pa.RecordBatch.from_arrays(
            [pa.array(sums.keys(), pa.date32()), pa.array([s.ravel().tolist() for s in sums.values()], pa.list_(pa.float64()))],
            ["game_date", "sums"])

    @F.pandas_udf("array<double>")
    def weights(sums: pd.Series) -> pd.Series:
        return sums.map(lambda s: solve(np.asarray(s)).ravel().tolist())

    names = [*FORM_FEATURES, *FITTED]
    rows = history.where(F.col("game_date") <= F.lit(last_day)).select("game_date", *names).dropna()
    per_day = rows.mapInArrow(add_up, "game_date date, sums array<double>").select("game_date", F.posexplode("sums"))
    per_day = per_day.groupBy("game_date", "pos").agg(F.sum("col").alias("value"))
    # Each entry is accumulated over the days by itself; the table is as long as the calendar.
    before = Window.partitionBy("pos").orderBy("game_date").rowsBetween(Window.unboundedPreceding, -1)
    entries = per_day.select("game_date", "pos", F.sum("value").over(before).alias("value")).where(F.col("game_date") >= F.lit(first_day))
    sums = entries.where("value is not null").groupBy("game_date").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "value"))), lambda e: e["value"]).alias("sums"))
    games = F.get("sums", F.lit(0))
    return sums.where(games >= MIN_GAMES).select("game_date", games.cast("long").alias("trained_on"), weights("sums").alias("weights"))


def forecast(target: str) -> Column:
    """The forecast of ``target`` for a row with form columns and ``weights``."""
    start = FITTED.index(target) * INPUTS
    inputs = [F.lit(1.0), *[F.col(c).cast("double") for c in FORM_FEATURES]]
    return sum((F.get("weights", F.lit(start + i)) * x for i, x in enumerate(inputs)), F.lit(0.0))
