"""Team games rebuilt from player lines.

A side of a finished game whose team box score never came, or was refused, is
missing from the stored team games, and with it from form and training. Its
players' lines hold the same counts, so their sums stand in for the box score
wherever they agree with the final score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.functions.numbers import first_invalid_sql, parsed_sql
from courtcast.functions.time import written_date
from courtcast.operators.flatten import TEAM_STATS, first_player_lines, linescore_problem_sql

# Stored counts that are sums over the players' lines <- player feed field.
SUMMED = [("line_points", "points")] + [
    (name, field) for name, field, kind in TEAM_STATS if kind == "int" and name != "plus_minus"]


def game_sides(games: DataFrame) -> DataFrame:
    """Two rows per game snapshot: what it says about its home and its visiting side."""
    sides = []
    for side, other, is_home in (("home", "visitors", 1), ("visitors", "home", 0)):
        scores = f"scores_{side}_linescore"
        sides.append("named_struct("
                     f"'is_home', {is_home}, 'side_id', teams_{side}_id, 'team_name', teams_{side}_name, "
                     f"'team_code', teams_{side}_code, 'points', try_cast(scores_{side}_points AS int), "
                     f"'other_points', try_cast(scores_{other}_points AS int), "
                     f"'ls_bad', {linescore_problem_sql(scores)}, 'ls_text', to_json({scores}), "
                     + ", ".join(f"'q{i + 1}', {parsed_sql(f'get({scores}, {i})')}" for i in range(4)) + ")")
    return games.selectExpr("id AS game_id", "league", "season", "date_start", f"inline(array({', '.join(sides)}))")


def lost_sides(games: DataFrame, team_games: DataFrame) -> DataFrame:
    """Sides of ``games`` that have no row in ``team_games``, by side or by team code."""
    stored = team_games.select(F.col("game_id").alias("_game"), F.col("is_home").alias("_home"), F.col("team_code").alias("_code"))
    same = (F.col("is_home") == F.col("_home")) | F.col("team_code").eqNullSafe(F.col("_code"))
    return game_sides(games).join(stored, (F.col("game_id") == F.col("_game")) & same, "left_anti")


def _percentage(made: str, attempted: str) -> Column:
    """100 * made / attempted to one place, halves up; 0 without attempts."""
    tenths = F.floor(F.try_divide(F.col(made) * 2000 + F.col(attempted), F.col(attempted) * 2))
    return F.coalesce(tenths / 10.0, F.lit(0.0))


def recovery_candidates(games: DataFrame, player_box_feed: DataFrame, team_games: DataFrame) -> DataFrame:
    """The lost sides of ``games`` (first Finished snapshots) with the stored
    team-game columns summed from their players' first lines.

    ``reject_reason`` is set where a side cannot be rebuilt: broken quarter scores,
    no name, a final score missing, no lines, a count that is no number, or points
    that do not add up to the final score.
    """
    lost = lost_sides(games, team_games)
    # Few sides are lost, so the lines are cut to their games before any is ranked.
    lines = first_player_lines(player_box_feed.join(lost.select("game_id").distinct(), "game_id", "left_semi"))
    texts = [(f"`{field}`", "int") for _, field in SUMMED]
    counts = lines.selectExpr(
        "game_id", "team_id AS side_id", f"{first_invalid_sql(texts)} AS bad_text",
        *[f"{parsed_sql(text)} AS {name}" for (text, _), (name, _) in zip(texts, SUMMED)])
    sums = counts.groupBy("game_id", "side_id").agg(
        F.min("bad_text").alias("bad_text"), *[F.sum(name).alias(name) for name, _ in SUMMED])
    rows = lost.join(sums, ["game_id", "side_id"], "left")
    reason = (F.when(F.col("ls_bad"), "linescore").when(F.col("team_name").isNull(), "null_name")
              .when(F.col("points").isNull() | F.col("other_points").isNull(), "no_final_score")
              .when(F.col("line_points").isNull() & F.col("bad_text").isNull(), "no_player_lines")
              .when(F.col("bad_text").isNotNull(), "bad_number")
              .when(F.col("line_points") != F.col("points"), "points_differ"))
    payload = F.when(F.col("ls_bad"), F.col("ls_text")).otherwise(
        F.coalesce("bad_text", F.col("line_points").cast("string")))
    return rows.select(
        "game_id", "league", "season", written_date("date_start").alias("game_date"), "team_name", "team_code", "is_home",
        "points", "q1", "q2", "q3", "q4", (F.col("points") - F.col("other_points")).alias("plus_minus"),
        *[F.col(name).cast("int").alias(name) for name, _ in SUMMED[1:]],
        _percentage("fgm", "fga").alias("fgp"), _percentage("ftm", "fta").alias("ftp"), _percentage("tpm", "tpa").alias("tpp"),
        reason.alias("reject_reason"), payload.alias("payload"), F.lit("lost_team_game").alias("source"),
        F.concat_ws(":", F.col("game_id").cast("string"), F.when(F.col("is_home") == 1, "home").otherwise("visitors")).alias("record_key"))
