"""Matchup rows: a game's home and visitor box scores side by side with each
side's form, and final results per game.

Form is attached to every team row first (one window pass keyed by team
code); pairing the home row with the visitor row is then a single join on
``game_id``, so the rolling features need no second join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions.grading import winner
from courtcast.operators.form import AVG_COLUMNS, with_point_in_time_features, with_rolling_features

# Box columns copied per side into a matchup row.
SIDE_BOX = ["fgm", "fga", "fgp", "ftm", "fta", "ftp", "tpm", "tpa", "tpp", "tot_reb", "assists",
            "steals", "turnovers", "blocks"]

MATCHUP_COLUMNS = (
    ["game_id", "game_date", "home_code", "visitor_code", "home_points", "visitor_points", "total_points",
     "home_plus_minus", "visitor_plus_minus"]
    + [f"home_{c}" for c in SIDE_BOX] + [f"visitor_{c}" for c in SIDE_BOX]
    + [f"home_{c}" for c in AVG_COLUMNS] + [f"visitor_{c}" for c in AVG_COLUMNS]
)


def _side(rows: DataFrame, is_home: int, prefix: str, keep: list[str]) -> DataFrame:
    side = rows.where((F.col("is_home") == is_home) & (F.col("team_name") != ""))
    return side.select("game_id", *[F.col(c).alias(f"{prefix}_{c}") for c in keep])


def pair_sides(rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Join each game's home row to its visitor row (both with non-empty names)."""
    keep = ["season", "league", "game_date", "team_code", "points", "plus_minus"] + SIDE_BOX + AVG_COLUMNS
    keep += list(extra)
    home = _side(rows, 1, "home", keep)
    visitor = _side(rows, 0, "visitor", keep)
    return home.join(visitor, "game_id").select(
        "game_id", "home_season", "home_league",
        F.col("home_game_date").alias("game_date"),
        F.col("home_team_code").alias("home_code"),
        F.col("visitor_team_code").alias("visitor_code"),
        F.col("home_points"), F.col("visitor_points"),
        (F.col("home_points") + F.col("visitor_points")).alias("total_points"),
        "home_plus_minus", "visitor_plus_minus",
        *[f"home_{c}" for c in SIDE_BOX], *[f"visitor_{c}" for c in SIDE_BOX],
        *[f"home_{c}" for c in AVG_COLUMNS], *[f"visitor_{c}" for c in AVG_COLUMNS],
        *[f"home_{c}" for c in extra], *[f"visitor_{c}" for c in extra],
    )


def newest(df: DataFrame, limit: int | None) -> DataFrame:
    """The ``limit`` newest rows by (game_date, game_id) descending; all when None."""
    if limit is None:
        return df
    return df.orderBy(F.col("game_date").desc(), F.col("game_id").desc()).limit(limit)


def full_matchup_history(team_games: DataFrame, window: int = 5, keep_partition_columns: bool = False) -> DataFrame:
    """Every paired game with both sides' rolling form, any season, no limit."""
    pairs = pair_sides(with_rolling_features(team_games, window))
    cols = MATCHUP_COLUMNS + (["home_season", "home_league"] if keep_partition_columns else [])
    return pairs.select(*cols)


def matchup_training_set(team_games: DataFrame, season: int | None = 2025, limit: int | None = 1000,
                         window: int = 5) -> DataFrame:
    """The model's training set: newest ``limit`` paired games of ``season``.

    Rolling windows run over every season before the season filter, so a
    season's first games carry the previous season's form.
    """
    pairs = pair_sides(with_rolling_features(team_games, window))
    if season is not None:
        pairs = pairs.where(F.col("home_season") == season)
    return newest(pairs.select(*MATCHUP_COLUMNS), limit)


def point_in_time_matchup_set(team_games: DataFrame, season: int | None = 2025, limit: int | None = 1000,
                              window: int = 5) -> DataFrame:
    """Leakage-free training set: each side's form uses only earlier games.

    Shooting ratios are put on the 0 to 100 scale used for scoring. Games where
    either side has no earlier game are dropped before the limit.
    """
    rows = with_point_in_time_features(team_games, window, scale=100.0)
    pairs = pair_sides(rows, extra=("prior_games",))
    pairs = pairs.where((F.col("home_prior_games") > 0) & (F.col("visitor_prior_games") > 0))
    if season is not None:
        pairs = pairs.where(F.col("home_season") == season)
    return newest(pairs.select(*MATCHUP_COLUMNS), limit)


GAME_RESULT_COLUMNS = ["game_id", "league", "season", "game_date", "home_code", "visitor_code",
                       "home_points", "visitor_points", "home_plus_minus", "winner"]


def game_results(team_games: DataFrame) -> DataFrame:
    """Final result per game with exactly one home and one visitor row.

    One aggregation on ``game_id`` (with map-side partial aggregation) instead
    of a self-join.
    """
    home = F.col("is_home") == 1
    visitor = F.col("is_home") == 0

    def pick(cond, c):
        return F.max(F.when(cond, F.col(c)))

    g = team_games.groupBy("game_id").agg(
        F.count(F.when(home, 1)).alias("n_home"),
        F.count(F.when(visitor, 1)).alias("n_visitor"),
        pick(home, "league").alias("league"),
        pick(home, "season").alias("season"),
        pick(home, "game_date").alias("game_date"),
        pick(home, "team_code").alias("home_code"),
        pick(visitor, "team_code").alias("visitor_code"),
        pick(home, "points").alias("home_points"),
        pick(visitor, "points").alias("visitor_points"),
        pick(home, "plus_minus").alias("home_plus_minus"),
    ).where((F.col("n_home") == 1) & (F.col("n_visitor") == 1))
    return g.select(
        *GAME_RESULT_COLUMNS[:-1],
        winner(F.col("home_plus_minus"), F.col("home_code"), F.col("visitor_code")).alias("winner"),
    )
