"""The daily run: load yesterday's finished games, refit the score model,
forecast today's slate with bookmaker prices, store the forecasts, then
backfill player lines of newly stored games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtcast.model import pipeline
from courtcast.plans import forecast, loads
from courtcast.plans.defaults import RUN_DAY
from courtcast.plans.store import TableStore
from courtcast.session import run_dir, use_utc
from courtcast.sources import read_table


def forecast_and_store(spark: SparkSession, store: TableStore, game_feed: DataFrame, odds_feed: DataFrame,
                       day=RUN_DAY, model_dir: str | None = None) -> DataFrame:
    """Fit and save the model on stored team games, score the day's slate with the
    saved model, append new forecasts and refused games; returns the day's forecasts."""
    team_games = store.read("team_games")
    model = forecast.fit(forecast.split_training_rows(team_games))
    path = pipeline.save(model, model_dir or run_dir(spark, "models"))
    saved = pipeline.load(path)
    out, refused = forecast.slate_forecasts(saved, team_games, game_feed, odds_feed, day)
    out = out.cache()
    loads.store_predictions(store, out)
    loads.write_rejects(store, refused)
    return out


def run_daily(spark: SparkSession, data_dir: str, store_root: str, day=RUN_DAY) -> DataFrame:
    """One daily run against the store at ``store_root`` (which holds the cursor)."""
    use_utc(spark)
    games, boxes, lines, odds_feed = (read_table(spark, data_dir, n) for n in
                                      ("game_feed", "team_box_feed", "player_box_feed", "odds_feed"))
    store = TableStore(spark, store_root)
    loads.load_finished_games(store, games, boxes, day)
    out = forecast_and_store(spark, store, games, odds_feed, day)
    loads.backfill_player_games(store, lines)
    return out
