"""Flattening of finished games and box scores into typed, validated rows.

Every candidate row gets a ``reject_reason`` (null when it passes). Callers
split candidates with :func:`accepted` and :func:`rejected`, so accepted plus
rejected rows always equal the candidates and nothing is silently lost.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions.numbers import first_invalid_sql, invalid_sql, parsed_sql
from courtcast.functions.time import written_date
from courtcast.operators.snapshots import earliest, first_finished_snapshots, first_per_key, with_start
from courtcast.sources.schemas import STATISTICS_SCHEMA

TEAM_GAME_COLUMNS = [
    "game_id", "league", "season", "game_date", "team_name", "team_code", "is_home",
    "points", "q1", "q2", "q3", "q4", "plus_minus",
    "fgm", "fga", "fgp", "ftm", "fta", "ftp", "tpm", "tpa", "tpp",
    "off_reb", "def_reb", "tot_reb", "assists", "fouls", "steals", "turnovers", "blocks",
]

# Stored team-game column <- team box-score statistic field, and its type.
TEAM_STATS = [
    ("plus_minus", "plusMinus", "int"),
    ("fgm", "fgm", "int"), ("fga", "fga", "int"), ("fgp", "fgp", "double"),
    ("ftm", "ftm", "int"), ("fta", "fta", "int"), ("ftp", "ftp", "double"),
    ("tpm", "tpm", "int"), ("tpa", "tpa", "int"), ("tpp", "tpp", "double"),
    ("off_reb", "offReb", "int"), ("def_reb", "defReb", "int"), ("tot_reb", "totReb", "int"),
    ("assists", "assists", "int"), ("fouls", "pFouls", "int"), ("steals", "steals", "int"),
    ("turnovers", "turnovers", "int"), ("blocks", "blocks", "int"),
]

PLAYER_GAME_COLUMNS = [
    "player_id", "game_id", "season", "first_name", "last_name", "team_name", "team_code",
    "minutes", "points", "fgm", "fga", "fgp", "ftm", "fta", "ftp", "tpm", "tpa", "tpp",
    "tot_reb", "assists", "steals", "blocks",
]

# Stored player-game column <- player box-score field, and its type.
PLAYER_STATS = [
    ("points", "points", "int"),
    ("fgm", "fgm", "int"), ("fga", "fga", "int"), ("fgp", "fgp", "double"),
    ("ftm", "ftm", "int"), ("fta", "fta", "int"), ("ftp", "ftp", "double"),
    ("tpm", "tpm", "int"), ("tpa", "tpa", "int"), ("tpp", "tpp", "double"),
    ("tot_reb", "totReb", "int"), ("assists", "assists", "int"),
    ("steals", "steals", "int"), ("blocks", "blocks", "int"),
]

# How a player line is named among the rejects.
LINE_IDENTITY = ["'player_box' AS source",
                 "concat_ws(':', cast(game_id AS string), cast(player_id AS string)) AS record_key"]

REJECT_COLUMNS = ["source", "record_key", "reject_reason", "payload"]


def accepted(candidates: DataFrame, columns: list[str]) -> DataFrame:
    return candidates.where(F.col("reject_reason").isNull()).select(*columns)


def rejected(candidates: DataFrame) -> DataFrame:
    return candidates.where(F.col("reject_reason").isNotNull()).select(*REJECT_COLUMNS)


def linescore_problem_sql(scores: str) -> str:
    """SQL: fewer than four quarter scores, or one of the first four is not a number."""
    bad = " OR ".join(invalid_sql(f"get({scores}, {i})", "int") for i in range(4))
    return f"(coalesce(size({scores}), -1) < 4 OR {bad})"


def finished_games(game_feed: DataFrame, as_of: dt.date | str | None, since: dt.date | str | None = None) -> DataFrame:
    """Earliest Finished snapshot per game whose New York day lies in [since, as_of)."""
    games = first_finished_snapshots(game_feed).where(F.col("game_day").isNotNull())
    if as_of is not None:
        games = games.where(F.col("game_day") < F.lit(as_of).cast("date"))
    if since is not None:
        games = games.where(F.col("game_day") >= F.lit(since).cast("date"))
    return games


def first_box_deliveries(team_box_feed: DataFrame) -> DataFrame:
    """Earliest delivery per (game, team code); later re-deliveries are ignored.
    Teams without a code share one key, so the smaller team id wins a tie.
    Deliveries are dealt out by game before they are ranked, as player lines are."""
    return first_per_key(team_box_feed.repartition("game_id"), ["game_id", "team_code"], [F.col("fetched_at").asc(), F.col("team_id").asc()])


def _game_sides(games: DataFrame) -> DataFrame:
    """Per finished game: both sides' points and quarter scores, parsed and checked.

    Computed before the join so the per-row checks run once per game and the
    reject filter above the join only compares precomputed columns.
    """
    cols = ["id AS game_id", "league", "season", "date_start", "teams_home_id"]
    for side in ("home", "visitors"):
        pts = f"scores_{side}_points"
        scores = f"scores_{side}_linescore"
        cols += [
            f"{linescore_problem_sql(scores)} AS {side}_ls_bad",
            f"to_json({scores}) AS {side}_ls_text",
            f"CASE WHEN {invalid_sql(pts)} THEN {pts} END AS {side}_pts_bad",
            f"{parsed_sql(pts)} AS {side}_points",
            *[f"{parsed_sql(f'get({scores}, {i})')} AS {side}_q{i + 1}" for i in range(4)],
        ]
    return games.selectExpr(*cols)


def _box_stats(boxes: DataFrame) -> DataFrame:
    """Per chosen box delivery: the first statistics block parsed and checked."""
    parsed_json = boxes.select("game_id", "team_id", "team_name", "team_code", "statistics",
                               F.from_json(F.col("statistics"), STATISTICS_SCHEMA).alias("stats"))
    fields = [(f"get(stats, 0).{field}", kind) for _, field, kind in TEAM_STATS]
    return parsed_json.selectExpr(
        "game_id", "team_id", "team_name", "team_code", "statistics",
        "coalesce(size(stats), -1) < 1 AS no_stats",
        f"{first_invalid_sql(fields)} AS stats_bad",
        *[f"{parsed_sql(text, kind)} AS {name}" for (text, kind), (name, _, _) in zip(fields, TEAM_STATS)],
    )


def team_game_candidates(games: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join finished games to their first box deliveries and validate each team row.

    ``games`` are snapshots as given by :func:`finished_games`; ``boxes`` are the
    chosen deliveries. Output carries the stored columns, ``reject_reason``,
    ``payload`` and the reject identity.
    """
    joined = _box_stats(boxes).join(_game_sides(games), "game_id")
    home = F.col("team_id") == F.col("teams_home_id")

    def side(name: str):
        return F.when(home, F.col(f"home_{name}")).otherwise(F.col(f"visitors_{name}"))

    ls_bad = side("ls_bad")
    bad_value = F.coalesce(side("pts_bad"), F.col("stats_bad"))
    reason = (
        F.when(ls_bad, F.lit("linescore"))
        .when(F.col("no_stats"), F.lit("no_statistics"))
        .when(F.col("team_name").isNull(), F.lit("null_name"))
        .when(bad_value.isNotNull(), F.lit("bad_number"))
    )
    payload = (
        F.when(ls_bad, side("ls_text"))
        .when(F.col("no_stats"), F.col("statistics"))
        .when(F.col("team_name").isNull(), F.lit(None).cast("string"))
        .otherwise(bad_value)
    )
    return joined.select(
        "game_id", "league", "season",
        written_date("date_start").alias("game_date"),
        "team_name", "team_code",
        F.when(home, 1).otherwise(0).alias("is_home"),
        side("points").alias("points"),
        *[side(f"q{i + 1}").alias(f"q{i + 1}") for i in range(4)],
        *[F.col(name) for name, _, _ in TEAM_STATS],
        reason.alias("reject_reason"),
        payload.alias("payload"),
        F.lit("team_box").alias("source"),
        F.concat_ws(":", F.col("game_id").cast("string"), F.col("team_code")).alias("record_key"),
    )


def flatten_team_game_candidates(game_feed: DataFrame, team_box_feed: DataFrame,
                                 as_of: dt.date | str | None, since: dt.date | str | None = None) -> DataFrame:
    """Candidates of the New York days [since, as_of). With ``since`` both feeds
    are cut to the games that have a Finished snapshot in the range before any
    delivery is ranked, so a daily load moves about a day's rows."""
    if since is not None:
        finished = with_start(game_feed.where(F.col("status_long") == "Finished").select("id", "date_start"))
        wanted = finished.where(F.col("game_day") >= F.lit(since).cast("date"))
        if as_of is not None:
            wanted = wanted.where(F.col("game_day") < F.lit(as_of).cast("date"))
        wanted = wanted.select("id").distinct()
        game_feed = game_feed.join(wanted, "id", "left_semi")
        team_box_feed = team_box_feed.join(wanted.withColumnRenamed("id", "game_id"), "game_id", "left_semi")
    return team_game_candidates(finished_games(game_feed, as_of, since), first_box_deliveries(team_box_feed))


def flatten_team_games(game_feed: DataFrame, team_box_feed: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Validated team-game rows, two per finished game played before ``as_of``."""
    return accepted(flatten_team_game_candidates(game_feed, team_box_feed, as_of), TEAM_GAME_COLUMNS)


def first_player_lines(player_box_feed: DataFrame) -> DataFrame:
    """Earliest delivery per (game, player).

    Few lines come twice, so they are dealt out by game before any is ranked:
    no task has to sort a whole input file, and joins by game need no further shuffle.
    """
    return earliest(player_box_feed.repartition("game_id"), ["game_id", "player_id"])


def player_line_candidates(lines: DataFrame, season: str | None = None, null_as_zero: bool = True,
                           keep: tuple[str, ...] = ()) -> DataFrame:
    """Validate chosen player lines. ``season`` names a column overriding the
    envelope season, ``keep`` further feed columns to carry along."""
    numbers = [(f"`{field}`", kind) for _, field, kind in PLAYER_STATS]
    bad_value = first_invalid_sql(numbers)
    bad_minutes = invalid_sql("`min`", "int")
    checked = lines.selectExpr(
        "*", f"{bad_value} AS _bad_value", f"{bad_minutes} AS _bad_minutes")
    return checked.selectExpr(
        "player_id", "game_id", f"{season or 'season'} AS season",
        "player_firstname AS first_name", "player_lastname AS last_name", "team_name", "team_code",
        f"{parsed_sql('`min`', 'int', null_as_zero)} AS minutes",
        *[f"{parsed_sql(text, kind, null_as_zero)} AS {name}"
          for (text, kind), (name, _, _) in zip(numbers, PLAYER_STATS)],
        *keep,
        "CASE WHEN _bad_value IS NOT NULL THEN 'bad_number' WHEN _bad_minutes THEN 'bad_minutes' END AS reject_reason",
        "CASE WHEN _bad_value IS NOT NULL THEN _bad_value WHEN _bad_minutes THEN `min` END AS payload",
        *LINE_IDENTITY,
    )


def flatten_player_games(player_box_feed: DataFrame) -> DataFrame:
    """Every delivered player line as a typed row, earliest delivery per (game, player)."""
    return accepted(first_line_candidates(player_box_feed), PLAYER_GAME_COLUMNS)


def first_line_candidates(lines: DataFrame, season: str | None = None) -> DataFrame:
    """The validated earliest delivery per (game, player), with ``fetched_at``.
    Parsed numbers take less room than their text, so lines are parsed before they move."""
    parsed = player_line_candidates(lines, season, keep=("fetched_at",)).drop("source", "record_key")
    return first_player_lines(parsed).selectExpr("*", *LINE_IDENTITY)


def stored_games(team_games: DataFrame) -> DataFrame:
    """One (game_id, season) row per stored game."""
    return team_games.groupBy("game_id").agg(F.max("season").alias("season"))


def backfill_candidates(player_box_feed: DataFrame, team_games: DataFrame,
                        loaded_games: DataFrame | None = None) -> DataFrame:
    """Player lines of stored games not yet loaded, earliest delivery per (game, player).

    Season comes from the stored team game, not from the feed envelope.
    """
    pending = stored_games(team_games)
    if loaded_games is not None:
        pending = pending.join(loaded_games.select("game_id"), "game_id", "left_anti")
    # Cut the feed to pending games before ranking its deliveries.
    wanted = player_box_feed.drop("season").join(pending.withColumnRenamed("season", "stored_season"), "game_id")
    return first_line_candidates(wanted, season="stored_season").drop("fetched_at")


def backfill_player_games(player_box_feed: DataFrame, team_games: DataFrame,
                          loaded_games: DataFrame | None = None) -> DataFrame:
    return accepted(backfill_candidates(player_box_feed, team_games, loaded_games), PLAYER_GAME_COLUMNS)
