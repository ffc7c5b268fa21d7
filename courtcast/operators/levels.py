"""Stretches of games over which a player scores at one level.

A player's games are cut so that the points within each stretch lie close to
the stretch's mean, with a price per stretch that keeps noise from cutting.
The cheapest cut is found exactly, from all earlier cheapest cuts.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtcast.operators.players import game_dates, known_player_lines

MIN_GAMES = 3
PENALTY = 2.0
# Costs this close to each other, relative to their size, count as equal.
TIE = 1e-9


def cut_levels(points: list[int], min_games: int = MIN_GAMES, penalty: float = PENALTY) -> list[int]:
    """Starts of the stretches that ``points`` fall into at the least total cost.

    The cost is the sum of squared distances from each stretch's mean plus
    ``penalty`` * ln(n) * variance per stretch. Of equal costs, fewer stretches
    win, then the earlier start of the last stretch, of the one before, and so on.
    """
    n = len(points)
    if n < 2 * min_games:
        return [0] if n else []
    values = np.asarray(points, np.int64)
    total, squares = (np.concatenate(([0], np.cumsum(v))) for v in (values, values * values))
    # Whole numbers up to the last division, so equal points cost exactly nothing.
    price = penalty * math.log(n) * int(n * squares[n] - total[n] ** 2) / n**2
    cost, stretches, last = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    cost[0] = 0.0
    for end in range(min_games, n + 1):
        starts = np.arange(0, end - min_games + 1)
        length = end - starts
        spread = (length * (squares[end] - squares[starts]) - (total[end] - total[starts]) ** 2) / length
        costs = cost[starts] + spread + price
        least = costs.min()
        equal = starts[costs <= least + TIE * abs(least)]
        best = int(equal[np.argmin(stretches[equal])])  # the first of the fewest stretches
        cost[end], stretches[end], last[end] = costs[best], stretches[best] + 1, best
    cuts, end = [], n
    while end:
        end = int(last[end])
        cuts.append(end)
    return cuts[::-1]


def player_level_shifts(player_box_feed: DataFrame, team_games: DataFrame) -> DataFrame:
    """One row per player and stretch: its games, mean points and the change
    from the stretch before. A player's career is one row while it is cut."""
    games = known_player_lines(player_box_feed).where("played and points is not null").select("player_id", "game_id", "points")
    games = games.join(game_dates(team_games), "game_id")
    careers = games.groupBy("player_id").agg(F.sort_array(F.collect_list(F.struct("game_date", "game_id", "points"))).alias("games"))

    @F.pandas_udf("array<int>")
    def stretches(points: pd.Series) -> pd.Series:
        return points.map(lambda p: np.searchsorted(cut_levels(p), np.arange(len(p)), side="right").tolist())

    numbered = careers.select("player_id", F.inline(F.arrays_zip("games", stretches("games.points").alias("stretch"))))
    order = F.struct("games.game_date", "games.game_id")
    rows = numbered.groupBy("player_id", "stretch").agg(
        F.min_by("games.game_id", order).alias("first_game_id"), F.max_by("games.game_id", order).alias("last_game_id"),
        F.count("*").alias("games"), F.avg("games.points").alias("avg_points"))
    before = F.lag("avg_points").over(Window.partitionBy("player_id").orderBy("stretch"))
    return rows.withColumn("change", F.col("avg_points") - before)
