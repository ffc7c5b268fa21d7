"""League tables, opponent-adjusted ratings and form against the league's mean."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtcast.functions.rounding import hundredths
from courtcast.operators.form import FORM_COLUMNS, RATIOS, form_aggregates, recent_games

TEAM = ["league", "season", "team_code"]
DRIFT_STATS = ["points", "tot_reb", "fgm", "fga", "fgp", "tpm", "tpa", "tpp", "ftm", "fta", "ftp", "assists"]


def league_standings(results: DataFrame) -> DataFrame:
    """Wins, losses, points and place of every team per league and season.

    ``results`` has one row per game. Teams with equal win shares share a
    place. Places are ranked over one row per team of a league and season.
    """
    margin = F.col("home_plus_minus")
    sides = results.select("league", "season", F.explode(F.array(
        F.struct(F.col("home_code").alias("team_code"), F.lit(True).alias("home"), margin.alias("margin"),
                 F.col("home_points").alias("own"), F.col("visitor_points").alias("other")),
        F.struct(F.col("visitor_code").alias("team_code"), F.lit(False).alias("home"), (-margin).alias("margin"),
                 F.col("visitor_points").alias("own"), F.col("home_points").alias("other")))).alias("s"))
    sides = sides.select("league", "season", "s.*")
    won = F.col("margin") > 0
    table = sides.groupBy(*TEAM).agg(
        F.count("*").alias("games"), F.count_if(won).alias("wins"), F.count_if(F.col("margin") < 0).alias("losses"),
        F.count_if(F.col("margin") == 0).alias("ties"), F.count_if(won & F.col("home")).alias("home_wins"),
        F.count_if(won & ~F.col("home")).alias("away_wins"), F.sum("own").alias("points_for"),
        F.sum("other").alias("points_against"))
    by_share = Window.partitionBy("league", "season").orderBy((F.col("wins") / F.col("games")).desc())
    return table.select("*", hundredths(F.col("wins"), F.col("games"), 100).alias("win_pct"),
                        F.rank().over(by_share).alias("place"))


def _solve_ratings(pairs: pd.DataFrame) -> pd.DataFrame:
    """Ratings of one league and season from its summed pairings."""
    codes = pd.concat([pairs["home_code"], pairs["visitor_code"]])
    team, names = pd.factorize(codes, use_na_sentinel=False)
    home, visitor = np.split(team, 2)
    n, margin = pairs["n"].to_numpy(float), pairs["margin"].to_numpy(float)
    edge = margin.sum() / n.sum()
    # Least squares with a unit penalty: one equation per team.
    system, right, games = np.eye(len(names)), np.zeros(len(names)), np.zeros(len(names), np.int64)
    for a, b, sign in ((home, visitor, 1.0), (visitor, home, -1.0)):
        np.add.at(system, (a, a), n)
        np.add.at(system, (a, b), -n)
        np.add.at(right, a, sign * (margin - edge * n))
        np.add.at(games, a, n.astype(np.int64))
    return pd.DataFrame({"league": pairs["league"].iloc[0], "season": pairs["season"].iloc[0],
                         "team_code": [None if pd.isna(c) else c for c in names], "games": games, "home_edge": edge,
                         "rating": np.linalg.solve(system, right)})


def schedule_adjusted_ratings(results: DataFrame) -> DataFrame:
    """Margin ratings adjusted for opponents and home advantage.

    Games are first summed to one row per pairing, so a group holds at most
    the pairings of one league's teams, however many games they played.
    """
    pairs = results.groupBy("league", "season", "home_code", "visitor_code").agg(
        F.count("*").alias("n"), F.sum("home_plus_minus").alias("margin"))
    return pairs.groupBy("league", "season").applyInPandas(
        _solve_ratings, "league string, season int, team_code string, games long, home_edge double, rating double")


def league_form_drift(team_games: DataFrame, last_n: int = 5) -> DataFrame:
    """How far each code's current form lies from the mean of its league and season.

    Form is kept per team code, so a code that several leagues use has one form
    for all of them; ``foreign_games`` counts the games of that form that come
    from another league than the row's.
    """
    current = recent_games(team_games, last_n).groupBy("team_code").agg(
        *form_aggregates(), F.collect_list("league").alias("leagues")).withColumnRenamed("team_code", "form_code")
    sums = ["points", *[c for c in FORM_COLUMNS if c not in RATIOS]]
    teams = team_games.groupBy(*TEAM).agg(F.count("*").alias("n"), *[F.sum(c).alias(f"sum_{c}") for c in sums])
    league = teams.groupBy(F.col("league").alias("l"), F.col("season").alias("s")).agg(
        F.sum("n").alias("n"), *[F.sum(f"sum_{c}").alias(f"sum_{c}") for c in sums])

    def mean(stat: str):
        if stat in RATIOS:
            made, attempted = RATIOS[stat]
            return 100 * F.try_divide(F.col(f"sum_{made}"), F.col(f"sum_{attempted}"))
        return F.col(f"sum_{stat}") / F.col("n")

    means = league.select("l", "s", *[mean(c).alias(f"mean_{c}") for c in DRIFT_STATS])
    rows = (teams.select(*TEAM).join(means, F.col("league").eqNullSafe(F.col("l")) & F.col("season").eqNullSafe(F.col("s")))
            .join(current, F.col("team_code").eqNullSafe(F.col("form_code"))))
    foreign = F.size(F.filter("leagues", lambda x: x != F.col("league")))
    return rows.select(*TEAM, F.size("leagues").cast("long").alias("window_games"), foreign.cast("long").alias("foreign_games"),
                       *[(F.col(f"avg_{c}") - F.col(f"mean_{c}")).alias(f"drift_{c}") for c in DRIFT_STATS])
