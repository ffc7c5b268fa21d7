"""Forecasts of players' lines keep their laws (built rows are made up for the tests)."""

import datetime as dt
import math

import pytest
from pyspark.ml import PipelineModel

from courtcast.model import player_lines
from courtcast.operators.odds import scheduled_games
from courtcast.operators.players import known_player_lines
from courtcast.plans import player_forecast
from courtcast.plans.reports import load_team_games
from courtcast.session import run_dir
from courtcast.sources import read_table

SCHEMA = "player_id long, game_id long, game_date date, minutes int, points int, tot_reb int, assists int"


def games(spark, points: list[int | None], player: int = 1):
    day = dt.date(2025, 1, 1)
    return spark.createDataFrame([(player, i, day + dt.timedelta(i), 20, p, 5, 2) for i, p in enumerate(points)], SCHEMA)


def test_a_games_own_line_never_enters_its_features(spark):
    def before(points):
        rows = player_lines.training_rows(player_lines.form_after(games(spark, points))).orderBy("game_id").collect()
        return [(r.game_id, r.points_3, r.points_10) for r in rows]

    assert before([10, 20, None, 40, 50]) == [(1, 10, 10), (2, 15, 15), (3, 15, 15), (4, 30, 70 / 3)]
    assert before([10, 20, None, 40, 99]) == before([10, 20, None, 40, 50])


def test_planted_pattern_beats_the_mean_of_the_last_games(spark):
    # Players who drift: the last 3 games tell more than the last 10.
    rows = None
    for player in range(1, 9):
        one = games(spark, [20 + round(15 * math.sin((i + 5 * player) / 6)) for i in range(80)], player)
        rows = one if rows is None else rows.union(one)
    error = {r.target: r for r in player_lines.held_out_error(player_lines.training_rows(player_lines.form_after(rows))).collect()}
    assert error["points"].mse < 0.5 * error["points"].last_games_mse
    assert error["points"].test_rows > 0 and error["assists"].mse == pytest.approx(0, abs=1e-6)


def test_no_games_no_model(spark):
    after = player_lines.form_after(games(spark, [12]))
    assert player_lines.fit(player_lines.training_rows(after)) is None
    (row,) = player_lines.predict(None, player_lines.newest_form(after)).collect()
    assert (row.games, row.pred_points, row.pred_tot_reb) == (1, 12, 5)


def test_slate_forecasts(spark, sf01):
    target = run_dir(spark, "tests")
    got = player_forecast.predict_player_lines(spark, sf01, model_dir=target)
    rows = {(r.game_id, r.player_id): r for r in got.collect()}
    assert len(rows) == got.count() > 0
    assert all(math.isfinite(r[t]) and r[t] >= 0 for r in rows.values() for t in player_lines.TARGETS)
    # Who is listed and how often they played, found another way.
    feed, games_feed = read_table(spark, sf01, "player_box_feed"), read_table(spark, sf01, "game_feed")
    lines = known_player_lines(feed, ("team_id",)).join(
        load_team_games(spark, sf01).select("game_id", "game_date").distinct(), "game_id").toPandas()
    team = lines.sort_values(["game_date", "game_id"]).groupby("player_id").team_id.last()
    played = lines[lines.played.eq(True)].groupby("player_id").size()
    want = {(g.id, p): played[p] for g in scheduled_games(games_feed, "2026-01-10").collect()
            for p in team[team.isin([g.teams_home_id, g.teams_visitors_id])].index if p in played}
    assert {k: r.played for k, r in rows.items()} == want
    # The saved model gives the same values.
    dated = player_forecast.dated_lines(feed, load_team_games(spark, sf01))
    again = player_forecast.forecast_players(
        PipelineModel.load(f"{target}/model"), player_forecast.slate_players(games_feed, dated, "2026-01-10"),
        player_lines.form_after(dated.where("played")))
    assert {(r.game_id, r.player_id): r.points for r in again.collect()} == {k: r.points for k, r in rows.items()}
    error = {r.target: r for r in spark.read.parquet(f"{target}/error").collect()}
    print({t: (round(e.mse, 2), round(e.last_games_mse, 2), e.test_rows) for t, e in error.items()})
    assert all(e.mse < e.last_games_mse for e in error.values())
