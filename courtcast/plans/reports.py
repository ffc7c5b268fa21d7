"""Read-only report jobs over the landed feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtcast.operators import (certainty, flatten, form, grading, levels, matchups, odds, players, quality,
                                 recovery, sketches, standings)
from courtcast.operators.snapshots import latest_snapshots
from courtcast.plans.defaults import (BOOK, FOCUS_LEAGUE, FORECAST_FIRST_DAY, FORM_WINDOW, LONG_GAMES,
                                      ODDS_POLL_CUTOFF, RUN_DAY, SCORECARD_GAMES, SEASON, SHORT_GAMES,
                                      TRAIN_LIMIT, TREND_MONTHS)
from courtcast.session import run_dir, use_utc
from courtcast.sources import read_table


def _feeds(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, data_dir, n) for n in names]


def load_team_games(spark: SparkSession, data_dir: str, as_of=RUN_DAY) -> DataFrame:
    """Validated team-game rows of every finished game before ``as_of``."""
    games, boxes = _feeds(spark, data_dir, "game_feed", "team_box_feed")
    return flatten.flatten_team_games(games, boxes, as_of)


def load_player_games(spark: SparkSession, data_dir: str, as_of=RUN_DAY) -> DataFrame:
    """Validated player rows of stored games (the backfill result)."""
    (lines,) = _feeds(spark, data_dir, "player_box_feed")
    return flatten.backfill_player_games(lines, load_team_games(spark, data_dir, as_of))


def recovered_team_games(spark: SparkSession, data_dir: str, as_of=RUN_DAY) -> DataFrame:
    """Team games lost for want of a usable box score, rebuilt from player lines."""
    games, lines = _feeds(spark, data_dir, "game_feed", "player_box_feed")
    candidates = recovery.recovery_candidates(
        flatten.finished_games(games, as_of), lines, load_team_games(spark, data_dir, as_of))
    return flatten.accepted(candidates, flatten.TEAM_GAME_COLUMNS)


def load_matchups(spark, data_dir, season=SEASON, limit=TRAIN_LIMIT, as_of=RUN_DAY) -> DataFrame:
    return matchups.matchup_training_set(load_team_games(spark, data_dir, as_of), season, limit, FORM_WINDOW)


# ---- flattening -------------------------------------------------------------------------------

def flatten_team_games(spark: SparkSession, data_dir: str, as_of=RUN_DAY) -> DataFrame:
    return load_team_games(spark, data_dir, as_of)


def flatten_player_games(spark: SparkSession, data_dir: str) -> DataFrame:
    (lines,) = _feeds(spark, data_dir, "player_box_feed")
    return flatten.flatten_player_games(lines)


def backfill_player_rows(spark: SparkSession, data_dir: str, as_of=RUN_DAY) -> DataFrame:
    return load_player_games(spark, data_dir, as_of)


def quarantine_rejects(spark: SparkSession, data_dir: str, as_of=RUN_DAY) -> DataFrame:
    """Every refused team-game and player-line candidate with its reason."""
    games, boxes, lines = _feeds(spark, data_dir, "game_feed", "team_box_feed", "player_box_feed")
    team_c = flatten.flatten_team_game_candidates(games, boxes, as_of)
    team_games = flatten.accepted(team_c, flatten.TEAM_GAME_COLUMNS)
    player_c = flatten.backfill_candidates(lines, team_games)
    return flatten.rejected(team_c).unionByName(flatten.rejected(player_c))


def load_reconciliation(spark: SparkSession, data_dir: str, as_of=RUN_DAY) -> DataFrame:
    games, boxes, lines = _feeds(spark, data_dir, "game_feed", "team_box_feed", "player_box_feed")
    team_c = flatten.flatten_team_game_candidates(games, boxes, as_of)
    team_games = flatten.accepted(team_c, flatten.TEAM_GAME_COLUMNS)
    player_c = flatten.backfill_candidates(lines, team_games)
    return quality.load_reconciliation(team_c, player_c)


def pending_player_games(spark: SparkSession, data_dir: str, as_of=RUN_DAY) -> DataFrame:
    """Stored games that have no loaded player rows."""
    team_games = load_team_games(spark, data_dir, as_of)
    (lines,) = _feeds(spark, data_dir, "player_box_feed")
    loaded = flatten.backfill_player_games(lines, team_games).select("game_id").distinct()
    return flatten.stored_games(team_games).join(loaded, "game_id", "left_anti").select("game_id", "season")


# ---- team form and matchups -------------------------------------------------------------------

def team_form(spark: SparkSession, data_dir: str, as_of=RUN_DAY) -> DataFrame:
    return form.team_form(load_team_games(spark, data_dir, as_of), FORM_WINDOW)


def team_rolling_features(spark: SparkSession, data_dir: str, as_of=RUN_DAY) -> DataFrame:
    return form.team_rolling_features(load_team_games(spark, data_dir, as_of), FORM_WINDOW)


def point_in_time_team_features(spark: SparkSession, data_dir: str, as_of=RUN_DAY) -> DataFrame:
    return form.point_in_time_team_features(load_team_games(spark, data_dir, as_of), FORM_WINDOW)


def team_recent_games(spark: SparkSession, data_dir: str, as_of=RUN_DAY) -> DataFrame:
    return form.team_recent_games(load_team_games(spark, data_dir, as_of), FORM_WINDOW)


def team_form_as_of(spark: SparkSession, data_dir: str, league=FOCUS_LEAGUE, first_day=FORECAST_FIRST_DAY,
                    last_day="2026-01-09", as_of=RUN_DAY) -> DataFrame:
    """Form per team code at the start of each game day of ``league`` in the range."""
    tg = load_team_games(spark, data_dir, as_of)
    days = form.premier_days(tg, league, first_day, last_day)
    return form.team_form_as_of(tg, days, first_day, last_day, FORM_WINDOW)


def matchup_training_set(spark: SparkSession, data_dir: str, season=SEASON, limit=TRAIN_LIMIT,
                         as_of=RUN_DAY) -> DataFrame:
    return load_matchups(spark, data_dir, season, limit, as_of)


def point_in_time_matchup_set(spark: SparkSession, data_dir: str, season=SEASON, limit=TRAIN_LIMIT,
                              as_of=RUN_DAY) -> DataFrame:
    return matchups.point_in_time_matchup_set(load_team_games(spark, data_dir, as_of), season, limit, FORM_WINDOW)


def full_matchup_history(spark: SparkSession, data_dir: str, as_of=RUN_DAY) -> DataFrame:
    return matchups.full_matchup_history(load_team_games(spark, data_dir, as_of), FORM_WINDOW)


def game_results(spark: SparkSession, data_dir: str, as_of=RUN_DAY) -> DataFrame:
    return matchups.game_results(load_team_games(spark, data_dir, as_of))


def league_standings(spark: SparkSession, data_dir: str, as_of=RUN_DAY) -> DataFrame:
    """The table of every league and season."""
    return standings.league_standings(game_results(spark, data_dir, as_of))


def schedule_adjusted_ratings(spark: SparkSession, data_dir: str, as_of=RUN_DAY) -> DataFrame:
    """Team ratings by margin, adjusted for opponents and home advantage."""
    return standings.schedule_adjusted_ratings(game_results(spark, data_dir, as_of))


def league_form_drift(spark: SparkSession, data_dir: str, as_of=RUN_DAY) -> DataFrame:
    """Current form of every team against the mean of its league and season."""
    return standings.league_form_drift(load_team_games(spark, data_dir, as_of), FORM_WINDOW)


# ---- slate and odds ---------------------------------------------------------------------------

def eastern_day_slate(spark: SparkSession, data_dir: str, day=RUN_DAY) -> DataFrame:
    (games,) = _feeds(spark, data_dir, "game_feed")
    return odds.eastern_day_slate(games, day)


def scoring_features(spark: SparkSession, data_dir: str, day=RUN_DAY) -> DataFrame:
    """Feature rows of the day's games; games without form go to the rejects of a new store."""
    from courtcast.model.features import scoring_rows, unscorable_games
    from courtcast.plans.store import TableStore
    games, boxes = _feeds(spark, data_dir, "game_feed", "team_box_feed")
    tf = form.team_form(flatten.flatten_team_games(games, boxes, day), FORM_WINDOW)
    slate = odds.eastern_day_slate(games, day)
    TableStore(spark, run_dir(spark, "stores")).append_new("rejects", unscorable_games(slate, tf))
    return scoring_rows(slate, tf, day)


def moneyline_odds(spark: SparkSession, data_dir: str, day=RUN_DAY, book=BOOK,
                   poll_cutoff=ODDS_POLL_CUTOFF) -> DataFrame:
    (feed,) = _feeds(spark, data_dir, "odds_feed")
    return odds.moneyline_odds(feed, day, book, poll_cutoff)


def slate_with_odds(spark: SparkSession, data_dir: str, day=RUN_DAY, book=BOOK,
                    poll_cutoff=ODDS_POLL_CUTOFF) -> DataFrame:
    games, feed = _feeds(spark, data_dir, "game_feed", "odds_feed")
    return odds.slate_with_odds(odds.eastern_day_slate(games, day), odds.moneyline_odds(feed, day, book, poll_cutoff))


def unmatched_odds_events(spark: SparkSession, data_dir: str) -> DataFrame:
    games, feed = _feeds(spark, data_dir, "game_feed", "odds_feed")
    return odds.unmatched_odds_events(feed, games)


def latest_event_prices(spark: SparkSession, data_dir: str, book=BOOK) -> DataFrame:
    (feed,) = _feeds(spark, data_dir, "odds_feed")
    return odds.latest_event_prices(feed, book)


def closing_price_value(spark: SparkSession, data_dir: str, book=BOOK) -> DataFrame:
    """Stored prices of forecast picks against the book's closing prices."""
    preds, games, feed = _feeds(spark, data_dir, "predictions", "game_feed", "odds_feed")
    return odds.closing_price_value(preds, games, feed, book)


# ---- grading ----------------------------------------------------------------------------------

def prediction_validation(spark: SparkSession, data_dir: str, as_of=RUN_DAY) -> DataFrame:
    (preds,) = _feeds(spark, data_dir, "predictions")
    return grading.prediction_validation(preds, load_matchups(spark, data_dir, as_of=as_of))


def validation_all_games(spark: SparkSession, data_dir: str, as_of=RUN_DAY) -> DataFrame:
    (preds,) = _feeds(spark, data_dir, "predictions")
    return grading.validation_all_games(preds, matchups.game_results(load_team_games(spark, data_dir, as_of)))


def model_scorecard(spark: SparkSession, data_dir: str, last_n=SCORECARD_GAMES, as_of=RUN_DAY) -> DataFrame:
    return grading.model_scorecard(prediction_validation(spark, data_dir, as_of), last_n)


def _graded(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    (preds,) = _feeds(spark, data_dir, "predictions")
    return grading.graded_pairs(preds, matchups.game_results(load_team_games(spark, data_dir, as_of)))


def scorecard_by_league_season(spark: SparkSession, data_dir: str, as_of=RUN_DAY) -> DataFrame:
    return grading.scorecard_by_league_season(_graded(spark, data_dir, as_of))


def daily_scorecard_trend(spark: SparkSession, data_dir: str, last_n=SCORECARD_GAMES, as_of=RUN_DAY) -> DataFrame:
    return grading.daily_scorecard_trend(_graded(spark, data_dir, as_of), last_n)


def hit_rate_by_team(spark: SparkSession, data_dir: str, as_of=RUN_DAY) -> DataFrame:
    return grading.hit_rate_by_team(_graded(spark, data_dir, as_of))


def moneyline_pick_returns(spark: SparkSession, data_dir: str, as_of=RUN_DAY) -> DataFrame:
    return grading.moneyline_pick_returns(_graded(spark, data_dir, as_of))


def underdog_pick_summary(spark: SparkSession, data_dir: str, as_of=RUN_DAY) -> DataFrame:
    return grading.underdog_pick_summary(_graded(spark, data_dir, as_of))


def odds_coverage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    (preds,) = _feeds(spark, data_dir, "predictions")
    return grading.odds_coverage_by_day(preds)


def unpredicted_games(spark: SparkSession, data_dir: str, first_day=FORECAST_FIRST_DAY, last_day=RUN_DAY) -> DataFrame:
    games, preds = _feeds(spark, data_dir, "game_feed", "predictions")
    return grading.unpredicted_games(latest_snapshots(games), preds, first_day, str(last_day))


# ---- players ----------------------------------------------------------------------------------

def player_game_log(spark: SparkSession, data_dir: str, as_of=RUN_DAY) -> DataFrame:
    tg = load_team_games(spark, data_dir, as_of)
    (lines,) = _feeds(spark, data_dir, "player_box_feed")
    return players.player_game_log(flatten.backfill_player_games(lines, tg), tg)


def player_trends(spark: SparkSession, data_dir: str, as_of=RUN_DAY) -> DataFrame:
    """Trends over games of the capped training set (as the daily report does)."""
    tg = load_team_games(spark, data_dir, as_of)
    (lines,) = _feeds(spark, data_dir, "player_box_feed")
    dated = matchups.matchup_training_set(tg, SEASON, TRAIN_LIMIT, FORM_WINDOW)
    return players.player_trends(flatten.backfill_player_games(lines, tg), dated, as_of,
                                 SHORT_GAMES, LONG_GAMES, TREND_MONTHS)


def player_trends_all_games(spark: SparkSession, data_dir: str, as_of=RUN_DAY) -> DataFrame:
    """Trends over every stored game of any league and season."""
    tg = load_team_games(spark, data_dir, as_of)
    (lines,) = _feeds(spark, data_dir, "player_box_feed")
    return players.player_trends(flatten.backfill_player_games(lines, tg), matchups.game_results(tg), as_of,
                                 SHORT_GAMES, LONG_GAMES, TREND_MONTHS)


def player_latest_identity(spark: SparkSession, data_dir: str, as_of=RUN_DAY) -> DataFrame:
    tg = load_team_games(spark, data_dir, as_of)
    (lines,) = _feeds(spark, data_dir, "player_box_feed")
    return players.player_latest_identity(flatten.backfill_player_games(lines, tg), tg)


def player_team_changes(spark: SparkSession, data_dir: str, as_of=RUN_DAY) -> DataFrame:
    tg = load_team_games(spark, data_dir, as_of)
    (lines,) = _feeds(spark, data_dir, "player_box_feed")
    return players.player_team_changes(flatten.backfill_player_games(lines, tg), tg)


def unmatched_player_teams(spark: SparkSession, data_dir: str, as_of=RUN_DAY) -> DataFrame:
    tg = load_team_games(spark, data_dir, as_of)
    (lines,) = _feeds(spark, data_dir, "player_box_feed")
    return players.unmatched_player_teams(flatten.backfill_player_games(lines, tg), tg)


def player_season_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season averages of every player over games actually played."""
    (lines,) = _feeds(spark, data_dir, "player_box_feed")
    return players.player_season_averages(lines)


def player_absence_effect(spark: SparkSession, data_dir: str, as_of=RUN_DAY) -> DataFrame:
    """Team margins with and without each player."""
    (lines,) = _feeds(spark, data_dir, "player_box_feed")
    return players.player_absence_effect(lines, load_team_games(spark, data_dir, as_of))


def player_level_shifts(spark: SparkSession, data_dir: str, as_of=RUN_DAY) -> DataFrame:
    """The stretches of games over which each player scored at one level."""
    (lines,) = _feeds(spark, data_dir, "player_box_feed")
    return levels.player_level_shifts(lines, load_team_games(spark, data_dir, as_of))


def scorecard_certainty(spark: SparkSession, data_dir: str, as_of=RUN_DAY) -> DataFrame:
    """Each scorecard figure over all graded forecasts, with the range that chance gives it."""
    return certainty.scorecard_certainty(validation_all_games(spark, data_dir, as_of))


def spread_total_returns(spark: SparkSession, data_dir: str, as_of=RUN_DAY) -> DataFrame:
    """The forecasts settled as bets on point spreads and totals."""
    predictions, games, events = _feeds(spark, data_dir, "predictions", "game_feed", "odds_feed")
    return odds.spread_total_returns(predictions, matchups.game_results(load_team_games(spark, data_dir, as_of)), games, events, BOOK)


# ---- feed health ------------------------------------------------------------------------------

def current_game_status(spark: SparkSession, data_dir: str) -> DataFrame:
    (games,) = _feeds(spark, data_dir, "game_feed")
    return quality.current_game_status(games)


def feed_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.feed_duplicate_report(*_feeds(spark, data_dir, "game_feed", "team_box_feed",
                                                 "player_box_feed", "odds_feed"))


def late_final_snapshots(spark: SparkSession, data_dir: str, as_of=RUN_DAY) -> DataFrame:
    (games,) = _feeds(spark, data_dir, "game_feed")
    return quality.late_final_snapshots(games, as_of)


def day_boundary_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    (games,) = _feeds(spark, data_dir, "game_feed")
    return quality.day_boundary_mismatches(games)


def team_code_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    (games,) = _feeds(spark, data_dir, "game_feed")
    return quality.team_code_collisions(games)


def ignored_box_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    (boxes,) = _feeds(spark, data_dir, "team_box_feed")
    return quality.ignored_box_corrections(boxes)


def approx_team_points_quantiles(spark: SparkSession, data_dir: str, as_of=RUN_DAY) -> DataFrame:
    return sketches.approx_team_points_quantiles(load_team_games(spark, data_dir, as_of))


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    (lines,) = _feeds(spark, data_dir, "player_box_feed")
    return sketches.approx_distinct_players(lines)


def forecast_calibration(spark: SparkSession, data_dir: str, as_of=RUN_DAY) -> DataFrame:
    """Winner accuracy per 5-point bucket of the forecast margin, over all graded forecasts."""
    return grading.forecast_calibration(_graded(spark, data_dir, as_of))
