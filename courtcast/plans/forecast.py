"""Model jobs: encode, split, train and evaluate the score model, and forecast
slates and what-if pairings with it."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtcast.functions.grading import hit_label, winner
from courtcast.model import pipeline, running_fit
from courtcast.model.features import FORM_FEATURES, TARGETS, scoring_rows, training_rows, unscorable_games
from courtcast.operators import flatten, form, matchups, odds
from courtcast.plans.defaults import BOOK, FORM_WINDOW, ODDS_POLL_CUTOFF, RUN_DAY, SEASON, TRAIN_LIMIT
from courtcast.plans.store import TableStore
from courtcast.session import run_dir, staged, use_utc
from courtcast.sources import read_table

FORECAST_COLUMNS = ["game_id", "prediction_date", "home_code", "visitor_code", "home_points", "visitor_points",
                    "total_points", "home_plus_minus", "visitor_plus_minus", "home_odds", "visitor_odds"]

# Forest size of the daily model: the full forest, with a depth that keeps
# each tree's node statistics small.
TREES = 100
DEPTH = 8


def _team_games(spark: SparkSession, data_dir: str, as_of=RUN_DAY) -> DataFrame:
    use_utc(spark)
    return flatten.flatten_team_games(read_table(spark, data_dir, "game_feed"),
                                      read_table(spark, data_dir, "team_box_feed"), as_of)


def split_training_rows(team_games: DataFrame, point_in_time: bool = False, season=SEASON,
                        limit=TRAIN_LIMIT) -> DataFrame:
    """Training-set rows with date parts and ``is_test``, cached for reuse."""
    if point_in_time:
        m = matchups.point_in_time_matchup_set(team_games, season, limit, FORM_WINDOW)
    else:
        m = matchups.matchup_training_set(team_games, season, limit, FORM_WINDOW)
    return pipeline.with_split(training_rows(m)).cache()


def fit(rows: DataFrame, trees: int = TREES, depth: int = DEPTH) -> PipelineModel:
    """Encoding from all training-set rows, forests from the training split."""
    return pipeline.fit_score_model(rows, trees=trees, depth=depth)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 holdout assignment per training-set game (seeded hash of game_id)."""
    m = matchups.matchup_training_set(_team_games(spark, data_dir), SEASON, TRAIN_LIMIT, FORM_WINDOW)
    return pipeline.with_split(m.select("game_id")).select("game_id", "is_test")


def encoded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vectors of the training set, one row per (game, position)."""
    rows = training_rows(matchups.matchup_training_set(_team_games(spark, data_dir), SEASON, TRAIN_LIMIT,
                                                       FORM_WINDOW)).cache()
    encoder = pipeline.fit_encoder(rows)
    return pipeline.feature_rows(encoder, rows)


def train_score_model(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                      trees: int = TREES, depth: int = DEPTH, point_in_time: bool = False) -> DataFrame:
    """Fit on the training split, save the model, report holdout error per target."""
    rows = split_training_rows(_team_games(spark, data_dir), point_in_time)
    model = fit(rows, trees, depth)
    pipeline.save(model, model_dir or run_dir(spark, "models"))
    return pipeline.holdout_report(model, rows)


def point_in_time_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """As train_score_model, on leakage-free features."""
    return train_score_model(spark, data_dir, point_in_time=True)


def model_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the five targets' holdout MSE averaged equally, and the test row count."""
    report = train_score_model(spark, data_dir)
    return report.agg(F.avg("holdout_mse").alias("mse"), F.max("test_rows").alias("test_rows"))


def score_with_saved_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Forecast the training set with the reloaded model and flag agreement with the fitted one."""
    rows = split_training_rows(_team_games(spark, data_dir))
    model = fit(rows)
    path = pipeline.save(model, model_dir or run_dir(spark, "models"))
    reloaded = pipeline.load(path)
    keep = ["game_id"] + [f"pred_{t}" for t in TARGETS]
    fresh = pipeline.predict(model, rows).select(*keep)
    again = pipeline.predict(reloaded, rows).select("game_id", *[F.col(f"pred_{t}").alias(f"re_{t}") for t in TARGETS])
    j = again.join(fresh, "game_id")
    same = F.lit(True)
    for t in TARGETS:
        same = same & (F.col(f"re_{t}") == F.col(f"pred_{t}"))
    return j.select("game_id", *[F.col(f"re_{t}").alias(t) for t in TARGETS], same.alias("same"))


def slate_forecasts(model: PipelineModel, team_games: DataFrame, game_feed: DataFrame, odds_feed: DataFrame,
                    day=RUN_DAY, book=BOOK, poll_cutoff=ODDS_POLL_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """Forecast rows for a day's slate and the rows refused (no form, or codes unseen in training)."""
    slate = odds.eastern_day_slate(game_feed, day)
    current = form.team_form(team_games, FORM_WINDOW)
    features = scoring_rows(slate, current, day)
    scorable = features.where(pipeline.seen_codes(model))
    unseen = unseen_code_rejects(model, features)
    prices = odds.slate_with_odds(slate, odds.moneyline_odds(odds_feed, day, book, poll_cutoff))
    scored = pipeline.predict(model, scorable).join(prices.select("game_id", "home_odds", "visitor_odds"),
                                                    "game_id", "left")
    out = scored.select(
        "game_id", F.lit(day).cast("date").alias("prediction_date"), "home_code", "visitor_code",
        *[F.col(f"pred_{t}").alias(t) for t in TARGETS],
        F.coalesce("home_odds", F.lit(0.0)).alias("home_odds"),
        F.coalesce("visitor_odds", F.lit(0.0)).alias("visitor_odds"))
    return out, unscorable_games(slate, current).unionByName(unseen)


def unseen_code_rejects(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Reject rows for games with a team code that the model never saw."""
    return features.where(~pipeline.seen_codes(model)).select(
        F.lit("slate").alias("source"), F.col("game_id").cast("string").alias("record_key"),
        F.lit("unseen_code").alias("reject_reason"), F.concat_ws(":", "home_code", "visitor_code").alias("payload"))


def encoded_scoring_features(spark: SparkSession, data_dir: str, day=RUN_DAY) -> DataFrame:
    """The day's scoring rows in the training encoding. Games without form or
    with codes that training never saw go to the rejects of a new store."""
    tg = _team_games(spark, data_dir, day)
    rows = training_rows(matchups.matchup_training_set(tg, SEASON, TRAIN_LIMIT, FORM_WINDOW)).cache()
    encoder = pipeline.fit_encoder(rows)
    slate = odds.eastern_day_slate(read_table(spark, data_dir, "game_feed"), day)
    current = form.team_form(tg, FORM_WINDOW)
    features = scoring_rows(slate, current, day)
    refused = unscorable_games(slate, current).unionByName(unseen_code_rejects(encoder, features))
    TableStore(spark, run_dir(spark, "stores")).append_new("rejects", refused)
    return pipeline.feature_rows(encoder, features.where(pipeline.seen_codes(encoder)))


def predict_pairings(model: PipelineModel, team_games: DataFrame, pairings: DataFrame) -> DataFrame:
    """What-if forecasts for (home_code, visitor_code, game_date) rows; nothing is stored."""
    current = form.team_form(team_games, FORM_WINDOW)
    rows = pairings.join(current.select(F.col("team_code").alias("home_code")), "home_code", "left_semi") \
                   .join(current.select(F.col("team_code").alias("visitor_code")), "visitor_code", "left_semi")
    rows = rows.where(pipeline.seen_codes(model))
    feats = scoring_rows_dated(rows, current)
    scored = pipeline.predict(model, feats)
    return scored.select("home_code", "visitor_code", "game_date", *[F.col(f"pred_{t}").alias(t) for t in TARGETS])


def scoring_rows_dated(pairs: DataFrame, current: DataFrame) -> DataFrame:
    from courtcast.model.features import FORM_FEATURES, attach_form
    d = F.col("game_date")
    rows = attach_form(pairs.select("home_code", "visitor_code", "game_date"), current)
    return rows.select("home_code", "visitor_code", "game_date", F.year(d).alias("year"), F.month(d).alias("month"),
                       F.dayofmonth(d).alias("day"), *FORM_FEATURES)


# Fewest training rows a league's forest is fitted on.
MIN_TRAIN_ROWS = 2


def league_matchups(team_games: DataFrame, leagues: list[str], season=SEASON, limit=TRAIN_LIMIT) -> DataFrame:
    """The newest ``limit`` paired games of ``season`` in each of ``leagues``, with their ``league``."""
    hist = matchups.full_matchup_history(team_games, FORM_WINDOW, keep_partition_columns=True)
    hist = hist.where(F.col("home_league").isin(leagues) & (F.col("home_season") == season))
    recency = Window.partitionBy("home_league").orderBy(F.col("game_date").desc(), F.col("game_id").desc())
    rows = hist.withColumn("recency", F.row_number().over(recency)).where(F.col("recency") <= limit)
    return rows.select(F.col("home_league").alias("league"), *matchups.MATCHUP_COLUMNS)


def forecast_by_league(spark: SparkSession, team_games: DataFrame, game_feed: DataFrame, day=RUN_DAY,
                       trees: int = TREES, depth: int = DEPTH, parallel_leagues: int = 4) -> DataFrame:
    """Fit one score model per league that has games scheduled on ``day`` and
    forecast that league's slate with it. Leagues are few; their fits run as
    concurrent Spark jobs. Games with codes a league model never saw are left out.

    Team games, the leagues' matchups and the slate's features are each computed
    once for all leagues, so a league costs only its own fit.
    """
    from concurrent.futures import ThreadPoolExecutor
    from courtcast.operators.snapshots import latest_snapshots

    team_games, _ = staged(team_games, "team_games")
    slate = odds.eastern_day_slate(game_feed, day)
    leagues_of = latest_snapshots(game_feed).select(F.col("id").alias("game_id"), "league")
    slate, _ = staged(slate.join(leagues_of, "game_id"), "slates")
    # The distinct leagues of one day's slate: a handful of names.
    leagues = sorted(r.league for r in slate.select("league").distinct().collect())
    history, _ = staged(league_matchups(team_games, leagues), "league_matchups")
    features = scoring_rows(slate, form.team_form(team_games, FORM_WINDOW), day)
    features, _ = staged(features.join(slate.select("game_id", "league"), "game_id"), "slates")

    def one(league: str) -> DataFrame | None:
        rows = matchups.newest(history.where(F.col("league") == league).drop("league"), TRAIN_LIMIT)
        rows = pipeline.with_split(training_rows(rows)).cache()
        # Forests need at least two training rows (one split on a 0/1 indicator).
        if rows.where(~F.col("is_test")).limit(MIN_TRAIN_ROWS).count() < MIN_TRAIN_ROWS:
            return None
        model = pipeline.fit_score_model(rows, trees=trees, depth=depth)
        rows.unpersist()
        feats = features.where(F.col("league") == league).where(pipeline.seen_codes(model))
        scored = pipeline.predict(model, feats)
        return scored.select("league", "game_id", "home_code", "visitor_code",
                             *[F.col(f"pred_{t}").alias(t) for t in TARGETS])

    with ThreadPoolExecutor(max_workers=parallel_leagues) as pool:
        parts = [p for p in pool.map(one, leagues) if p is not None]
    if not parts:
        parts = [spark.createDataFrame([], "league string, game_id long, home_code string, visitor_code string, "
                                           + ", ".join(f"{t} double" for t in TARGETS))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # Every game of the slate appears; those without a usable model or form say so.
    games = slate.select("league", "game_id", "home_code", "visitor_code")
    out = games.join(out.select("game_id", *TARGETS, F.lit(True).alias("scored")), "game_id", "left")
    return out.select("league", "game_id", "home_code", "visitor_code", *TARGETS,
                      F.when(F.col("scored").isNull(), F.lit("no_model_or_form")).alias("skip_reason"))


def forecast_by_league_models(spark: SparkSession, data_dir: str, day=RUN_DAY) -> DataFrame:
    """Per-league score models applied to each league's scheduled games of ``day``."""
    tg = _team_games(spark, data_dir, day)
    return forecast_by_league(spark, tg, read_table(spark, data_dir, "game_feed"), day)


def walk_forward(team_games: DataFrame, game_feed: DataFrame, odds_feed: DataFrame, first_day: dt.date, last_day: dt.date,
                 season: int = SEASON, book: str = BOOK) -> DataFrame:
    """Replay the days from ``first_day`` to ``last_day``: fit a model on all games
    before each day, forecast its games from the form teams had that morning, and
    grade the forecasts against the results and the book's prices of that day.

    A forest would have to be grown anew for every day; the linear model's exact
    fit follows from running sums. Games without form or model keep a row.
    """
    results = matchups.game_results(team_games).where(
        F.col("game_date").between(F.lit(first_day), F.lit(last_day)) & (F.col("season") == season))
    days = results.select(F.col("game_date").alias("day")).distinct()
    as_of = form.team_form_as_of(team_games, days, first_day, last_day, FORM_WINDOW).withColumnRenamed("as_of_day", "game_date")
    home, visitor = (as_of.select(F.col("team_code").alias(f"{side}_code"), "game_date",
                                  *[F.col(c).alias(f"{side}_{c}") for c in form.AVG_COLUMNS]) for side in ("home", "visitor"))
    # The same form as at scoring: earlier games only, ratios from 0 to 100.
    models = running_fit.daily_models(matchups.point_in_time_matchup_set(team_games, None, None, FORM_WINDOW), first_day, last_day)
    rows = (results.select("game_id", "game_date", "home_code", "visitor_code").join(home, ["home_code", "game_date"])
            .join(visitor, ["visitor_code", "game_date"]).join(models, "game_date").dropna(subset=FORM_FEATURES))
    forecasts = rows.select("game_id", "trained_on", *[running_fit.forecast(t).alias(t) for t in running_fit.FITTED])
    forecasts = forecasts.withColumn("total_points", F.col("home_points") + F.col("visitor_points"))
    events = odds.book_prices(odds_feed, book).where(F.col("has_book"))
    dated = results.select("game_id", F.col("game_date").alias("prediction_date"))
    prices = odds.events_at_forecast(dated, game_feed, events, ["home_price", "away_price"])
    return _grade_backtest(forecasts, results, prices)


def _grade_backtest(forecasts: DataFrame, results: DataFrame, prices: DataFrame) -> DataFrame:
    r = results.select("game_id", "game_date", "home_code", "visitor_code",
                       F.col("home_points").alias("actual_home_points"),
                       F.col("visitor_points").alias("actual_visitor_points"), F.col("winner").alias("actual_winner"))
    j = r.join(forecasts, "game_id", "left").join(prices, "game_id", "left")
    predicted = winner(F.col("home_plus_minus"), F.col("home_code"), F.col("visitor_code"))
    hit = hit_label(predicted, F.col("actual_winner"))
    price = F.when(F.col("home_plus_minus") > 0, F.col("home_price")).when(F.col("home_plus_minus") < 0, F.col("away_price"))
    scored = F.col("trained_on").isNotNull()
    return j.select("game_id", "game_date", "trained_on", "home_code", "visitor_code", *TARGETS,
                    "actual_home_points", "actual_visitor_points", predicted.alias("predicted_winner"),
                    "actual_winner", F.when(scored, hit).alias("correct_winner"), price.alias("pick_price"),
                    F.when(price.isNotNull(), F.when(predicted == F.col("actual_winner"), price - 1).otherwise(-1.0)).alias("profit"),
                    F.when(~scored, F.lit("no_model_or_form")).alias("skip_reason"))


def walk_forward_backtest(spark: SparkSession, data_dir: str, first_day: dt.date = dt.date(2025, 10, 1),
                          last_day: dt.date = dt.date(2026, 1, 9)) -> DataFrame:
    """Walk-forward replay of the forecast period with a model of its own for every day."""
    team_games, _ = staged(_team_games(spark, data_dir), "team_games")
    return walk_forward(team_games, read_table(spark, data_dir, "game_feed"),
                        read_table(spark, data_dir, "odds_feed"), first_day, last_day)
