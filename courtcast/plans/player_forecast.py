"""Forecasts of the players' lines in a day's scheduled games."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.model import player_lines
from courtcast.operators import flatten
from courtcast.operators.odds import scheduled_games
from courtcast.operators.players import game_dates, known_player_lines
from courtcast.plans.defaults import RUN_DAY
from courtcast.session import run_dir, staged, use_utc
from courtcast.sources import read_table


def dated_lines(player_box_feed: DataFrame, team_games: DataFrame) -> DataFrame:
    """The players' first lines of stored games, with the game's date."""
    return known_player_lines(player_box_feed, keep=("league", "team_id")).join(game_dates(team_games), "game_id")


def slate_players(game_feed: DataFrame, lines: DataFrame, day) -> DataFrame:
    """The day's scheduled games with every player whose latest line is for one of their sides."""
    games = scheduled_games(game_feed, day)
    sides = games.selectExpr("id AS game_id", """inline(filter(array(
        named_struct('team_id', teams_home_id, 'team_code', teams_home_code, 'opp_code', teams_visitors_code),
        named_struct('team_id', teams_visitors_id, 'team_code', teams_visitors_code, 'opp_code', teams_home_code)),
        (side, i) -> i = 0 OR teams_home_id <> teams_visitors_id))""")
    teams = lines.groupBy("player_id").agg(F.max_by("team_id", F.struct("game_date", "game_id")).alias("team_id"))
    return teams.join(sides, "team_id").select("game_id", "player_id", "team_code", "opp_code")


def forecast_players(model: PipelineModel | None, players: DataFrame, after: DataFrame) -> DataFrame:
    """Forecasts for ``players`` who have played; ``after`` is their form after every game."""
    rows = player_lines.predict(model, players.join(player_lines.newest_form(after), "player_id"))
    return rows.select("game_id", "player_id", "team_code", "opp_code", F.col("games").alias("played"),
                       *[F.col(f"pred_{t}").alias(t) for t in player_lines.TARGETS])


def predict_player_lines(spark: SparkSession, data_dir: str, day=RUN_DAY, model_dir: str | None = None) -> DataFrame:
    """Points, rebounds and assists of every player in the day's games, should they
    play. Saves the model under ``model_dir``, with its error on later games in ``error``."""
    use_utc(spark)
    games, boxes, feed = (read_table(spark, data_dir, n) for n in ("game_feed", "team_box_feed", "player_box_feed"))
    lines, _ = staged(dated_lines(feed, flatten.flatten_team_games(games, boxes, day)).select(
        "player_id", "game_id", "game_date", "team_id", "played", "minutes", *player_lines.TARGETS))
    after, _ = staged(player_lines.form_after(lines.where("played")))
    rows, _ = staged(player_lines.training_rows(after))
    model = player_lines.fit(rows)
    if model is not None:
        target = model_dir or run_dir(spark, "models")
        model.write().save(f"{target}/model")
        player_lines.held_out_error(rows).write.parquet(f"{target}/error")
    return forecast_players(model, slate_players(games, lines, day), after)
