"""Set win chances of scheduled games against the bookmaker's prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.model import win_probability
from courtcast.model.features import scoring_rows, unscorable_games
from courtcast.model.pipeline import with_split
from courtcast.operators import flatten, form, matchups, odds
from courtcast.plans.defaults import BOOK, FORM_WINDOW, ODDS_POLL_CUTOFF, RUN_DAY
from courtcast.plans.store import TableStore
from courtcast.session import run_dir, use_utc
from courtcast.sources import read_table


def moneyline_value_slate(spark: SparkSession, data_dir: str, day=RUN_DAY, folder: str | None = None) -> DataFrame:
    """Win chance and expected return per unit staked for each game of ``day``.

    Below ``folder`` lie the model (``model``), its held-out log loss beside
    that of the constant home-win rate (``holdout``) and, in ``rejects``, the
    games without team form.
    """
    use_utc(spark)
    folder = folder or run_dir(spark, "win_value")
    games, boxes, feed = (read_table(spark, data_dir, n) for n in ("game_feed", "team_box_feed", "odds_feed"))
    team_games = flatten.flatten_team_games(games, boxes, day)
    history = matchups.point_in_time_matchup_set(team_games, None, None, FORM_WINDOW)
    with_split(win_probability.labelled_games(history)).write.parquet(f"{folder}/training")
    rows = spark.read.parquet(f"{folder}/training")
    train, test = rows.where("not is_test"), rows.where("is_test")
    win_probability.log_loss_report(win_probability.fit_home_win(train), train, test).write.parquet(f"{folder}/holdout")
    model = win_probability.fit_home_win(rows)
    model.write().save(f"{folder}/model")

    slate, current = odds.eastern_day_slate(games, day), form.team_form(team_games, FORM_WINDOW)
    TableStore(spark, folder).append_new("rejects", unscorable_games(slate, current))
    scored = win_probability.home_win_probability(model, scoring_rows(slate, current, day))
    prices = odds.slate_with_odds(slate, odds.moneyline_odds(feed, day, BOOK, ODDS_POLL_CUTOFF))
    p, home, visitor = F.col("home_win_prob"), F.col("home_odds"), F.col("visitor_odds")
    return scored.join(prices.select("game_id", "home_odds", "visitor_odds"), "game_id").select(
        "game_id", "home_code", "visitor_code", "home_win_prob", "home_odds", "visitor_odds",
        F.when(home != 0, p * home - 1).alias("home_return"),
        F.when(visitor != 0, (1 - p) * visitor - 1).alias("visitor_return"))
