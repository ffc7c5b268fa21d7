"""Load jobs: incremental game loads behind a date cursor, player backfills,
the prediction store, full rebuilds and the daily run.

Each load builds one plan for its whole date range (scan, choose deliveries,
join, validate) and appends only keys not stored yet; accepted rows are
written before rejects, and the cursor is moved last, so a job that dies
part-way can simply be run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.functions.time import instant, new_york_day, utc_day
from courtcast.operators import flatten, matchups, odds, recovery, revisions
from courtcast.operators.snapshots import first_per_key
from courtcast.plans.defaults import BOOK, FORM_WINDOW, LOOKBACK_DAYS, RUN_DAY
from courtcast.plans.store import PREDICTION_COLUMNS, TableStore
from courtcast.session import remove_staged, run_dir, staged, use_utc
from courtcast.sources import read_table
from courtcast.sources.responses import read_odds_responses, read_responses

LAST_DATE_CHECK = "LastDateCheck"


def _day(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def catch_up_days(load_cursor: DataFrame, as_of=RUN_DAY, name: str = LAST_DATE_CHECK) -> DataFrame:
    """Days a catch-up load reads (cursor <= day < as_of) and the cursor it leaves.

    A missing or null cursor raises when the result is computed, instead of
    passing as an empty range.
    """
    as_of_c = F.lit(_day(as_of)).cast("date")
    cur = load_cursor.where(F.col("name") == name).agg(F.max("cursor_date").alias("cursor"))
    checked = cur.select(F.when(F.col("cursor").isNull(),
                                F.raise_error(F.lit(f"load cursor {name} is missing"))
                                ).otherwise(F.col("cursor")).cast("date").alias("cursor"))
    days = checked.where(F.col("cursor") < as_of_c).select(
        F.explode(F.sequence(F.col("cursor"), F.date_sub(as_of_c, 1))).alias("load_day"))
    return days.select("load_day", F.date_sub(as_of_c, 1).alias("new_cursor"))


def load_finished_games(store: TableStore, game_feed: DataFrame, team_box_feed: DataFrame, as_of=RUN_DAY,
                        since: dt.date | None = None, all_history: bool = False,
                        cursor_name: str = LAST_DATE_CHECK, lookback_days: int = 1) -> None:
    """Append validated team games of New York days [cursor, as_of) and their rejects,
    then set the cursor to the day before ``as_of``.

    The cursor's day is read again; a larger ``lookback_days`` starts that many
    days before ``as_of`` in a daily run, so finals that arrive late are stored.

    ``since`` overrides the stored cursor; ``all_history`` loads every day
    before ``as_of`` (a rebuild).
    """
    as_of = _day(as_of)
    start = None if all_history else (since if since is not None else store.cursor(cursor_name))
    if start is None and not all_history:
        raise ValueError(f"load cursor {cursor_name} is missing; pass a start day for the first load")
    if start is not None:
        start = _day(start) - dt.timedelta(days=lookback_days - 1)
    if start is not None and start >= as_of:
        return
    candidates = flatten.flatten_team_game_candidates(game_feed, team_box_feed, as_of, start)
    candidates, folder = staged(candidates)
    rows = flatten.accepted(candidates, flatten.TEAM_GAME_COLUMNS)
    # The log tells the player, form and grading streams about new games.
    store.unseen("team_games", rows).write.mode("append").parquet(store.path("team_games_log"))
    store.append_new("team_games", rows)
    store.append_new("rejects", flatten.rejected(candidates))
    remove_staged(store.spark, folder)
    store.set_cursor(cursor_name, as_of - dt.timedelta(days=1))


def with_first_run(game_feed: DataFrame, team_box_feed: DataFrame, last_run: dt.date) -> DataFrame:
    """All team games before ``last_run``, with their New York day and ``run``: the
    day of the first run, one a day at 12:00 UTC, that sees both the game's first
    Finished snapshot and its first box score."""
    rows = flatten.flatten_team_games(game_feed, team_box_feed, last_run)
    finals = game_feed.where(F.col("status_long") == "Finished").groupBy(F.col("id").alias("game_id")).agg(
        F.min("fetched_at").alias("final_at"), new_york_day(instant(F.min_by("date_start", "fetched_at"))).alias("game_day"))
    boxes = team_box_feed.groupBy(F.col("game_id").alias("box_game"), F.col("team_code").alias("box_code")).agg(
        F.min("fetched_at").alias("box_at"))
    seen = rows.join(finals, "game_id").join(
        boxes, (F.col("game_id") == F.col("box_game")) & F.col("team_code").eqNullSafe(F.col("box_code")))
    # The first noon after both have arrived.
    noon = utc_day(F.greatest("final_at", "box_at") + F.expr("INTERVAL 12 HOURS"))
    return seen.withColumn("run", F.greatest(F.date_add("game_day", 1), noon))


def replay_daily_loads(store: TableStore, game_feed: DataFrame, team_box_feed: DataFrame, lookback_days: int,
                       last_run=RUN_DAY) -> DataFrame:
    """Fill ``team_games`` as one load a day at 12:00 UTC would have, and tell
    which day's run stored each row (null: none did).

    A row is stored by the first run that can see its game's first Finished
    snapshot and its first box score, if the game's day is still within the
    lookback. That day follows from the arrival times, so all runs are one plan.
    """
    last_run = _day(last_run)
    seen, run = with_first_run(game_feed, team_box_feed, last_run), F.col("run")
    in_time = (run <= F.date_add("game_day", lookback_days + 1)) & (run <= F.lit(last_run))
    seen = seen.withColumn("loaded_on", F.when(in_time, run)).drop("run")
    store.append_new("team_games", seen.where("loaded_on is not null"))
    return seen.select("game_id", "team_code", "game_day", "loaded_on")


def backfill_player_games(store: TableStore, player_box_feed: DataFrame) -> None:
    """Load player lines of stored games that have none yet; record loaded games.

    A game counts as loaded only when at least one of its lines was accepted.
    """
    candidates = flatten.backfill_candidates(player_box_feed, store.read("team_games"), store.read("player_loads"))
    candidates, folder = staged(candidates)
    rows = flatten.accepted(candidates, flatten.PLAYER_GAME_COLUMNS)
    store.append("player_games", store.unseen("player_games", rows))
    store.append_new("rejects", flatten.rejected(candidates))
    store.append_new("player_loads", rows.select("game_id").distinct())
    remove_staged(store.spark, folder)


def recover_lost_team_games(store: TableStore, game_feed: DataFrame, player_box_feed: DataFrame, as_of=RUN_DAY) -> DataFrame:
    """Add the team games that the store lacks and player lines can rebuild, and
    return them; lost sides that cannot be rebuilt go to the rejects.

    Run after the loads. A rerun finds nothing lost that it could add.
    """
    games = flatten.finished_games(game_feed, _day(as_of))
    candidates, _ = staged(recovery.recovery_candidates(games, player_box_feed, store.read("team_games")))
    rows = flatten.accepted(candidates, flatten.TEAM_GAME_COLUMNS)
    # The log tells the player, form and grading streams about new games.
    rows.write.mode("append").parquet(store.path("team_games_log"))
    store.append_new("team_games", rows)
    store.append_new("rejects", flatten.rejected(candidates))
    return rows


def store_predictions(store: TableStore, incoming: DataFrame) -> None:
    """Append forecasts for games not stored yet; the first forecast of a game is kept.

    Within one batch a game forecast twice keeps its lowest (home_code, visitor_code).
    """
    first = first_per_key(incoming, ["game_id"], [F.col("home_code").asc(), F.col("visitor_code").asc()])
    store.append_new("predictions", first.select(*PREDICTION_COLUMNS))


def write_rejects(store: TableStore, rejects: DataFrame) -> None:
    store.append_new("rejects", rejects)


def write_matchup_history(team_games: DataFrame, path: str, window: int = FORM_WINDOW) -> None:
    """Write the uncapped training table partitioned by season (of the home row)."""
    hist = matchups.full_matchup_history(team_games, window, keep_partition_columns=True)
    hist.withColumnRenamed("home_season", "season").drop("home_league").write.mode("append") \
        .partitionBy("season").parquet(path)


def rebuild(store: TableStore, game_feed: DataFrame, team_box_feed: DataFrame, player_box_feed: DataFrame,
            as_of=RUN_DAY) -> None:
    """Full backfill of an empty store from all landed history before ``as_of``."""
    load_finished_games(store, game_feed, team_box_feed, as_of, all_history=True)
    backfill_player_games(store, player_box_feed)


def load_responses(store: TableStore, folder: str, as_of=RUN_DAY) -> None:
    """Load the landed JSON responses below ``folder`` (a subfolder per feed)
    into the game and player tables; unusable documents go to the rejects.
    Loading files again adds nothing."""
    feeds = []
    for feed in ("game_feed", "team_box_feed", "player_box_feed"):
        rows, refused = read_responses(store.spark, f"{folder}/{feed}", feed)
        store.append_new("rejects", refused)
        feeds.append(rows)
    rebuild(store, *feeds, as_of)


def load_odds_responses(store: TableStore, folder: str, book: str = BOOK) -> None:
    """Load one bookmaker's prices from the landed odds responses below
    ``folder``; failed requests and broken documents go to the rejects.
    Loading files again adds nothing."""
    events, refused = read_odds_responses(store.spark, folder)
    store.append_new("odds_prices", odds.poll_prices(events, book))
    store.append_new("rejects", refused)


def game_player_counts(store: TableStore) -> DataFrame:
    """Stored team games with the number of stored player rows of their game."""
    per_game = store.read("player_games").groupBy("game_id").agg(F.count(F.lit(1)).alias("player_rows"))
    tg = store.read("team_games").select("game_id", "team_code", "season", "points")
    return tg.join(per_game, "game_id", "left").select(
        "game_id", "team_code", "season", "points",
        F.coalesce(F.col("player_rows"), F.lit(0)).cast("long").alias("player_rows"))


# ---- (spark, data_dir) jobs -------------------------------------------------------------------

def _feeds(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, data_dir, n) for n in names]


def advance_load_cursor(spark: SparkSession, data_dir: str, as_of=RUN_DAY) -> DataFrame:
    (cursor,) = _feeds(spark, data_dir, "load_cursor")
    return catch_up_days(cursor, as_of)


def rebuild_game_tables(spark: SparkSession, data_dir: str, as_of=RUN_DAY, store_root: str | None = None) -> DataFrame:
    """Rebuild team and player tables into a fresh store; one row per stored team game."""
    games, boxes, lines = _feeds(spark, data_dir, "game_feed", "team_box_feed", "player_box_feed")
    store = TableStore(spark, store_root or run_dir(spark, "stores"))
    rebuild(store, games, boxes, lines, as_of)
    return game_player_counts(store)


def lookback_game_load(spark: SparkSession, data_dir: str, lookback_days: int = LOOKBACK_DAYS, as_of=RUN_DAY) -> DataFrame:
    """Replay the daily loads into a fresh store; the day each team game was stored."""
    games, boxes = _feeds(spark, data_dir, "game_feed", "team_box_feed")
    return replay_daily_loads(TableStore(spark, run_dir(spark, "stores")), games, boxes, lookback_days, as_of)


def quarantine_rejects(spark: SparkSession, data_dir: str, as_of=RUN_DAY, store_root: str | None = None) -> DataFrame:
    """Write every refused team-game and player-line candidate to a rejects table and return it."""
    from courtcast.plans.reports import quarantine_rejects as refused
    store = TableStore(spark, store_root or run_dir(spark, "stores"))
    write_rejects(store, refused(spark, data_dir, as_of))
    return store.read("rejects")


def full_matchup_history(spark: SparkSession, data_dir: str, as_of=RUN_DAY, path: str | None = None) -> DataFrame:
    """Write the uncapped training table (partitioned by season) and return it."""
    from courtcast.plans.reports import load_team_games
    target = path or f"{run_dir(spark, 'tables')}/matchup_history"
    write_matchup_history(load_team_games(spark, data_dir, as_of), target)
    return spark.read.parquet(target).select(*matchups.MATCHUP_COLUMNS)


def repair_missing_odds(spark: SparkSession, data_dir: str, book: str = BOOK) -> DataFrame:
    """Write the stored forecasts with their missing prices filled from the odds
    polls as a new table, and return it."""
    predictions, games, events = _feeds(spark, data_dir, "predictions", "game_feed", "odds_feed")
    target = f"{run_dir(spark, 'tables')}/predictions"
    odds.repair_missing_odds(predictions, games, events, book).write.parquet(target)
    return spark.read.parquet(target)


def learn_team_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write what the odds feed's unknown team names mean as a table, and return it."""
    events, games = _feeds(spark, data_dir, "odds_feed", "game_feed")
    target = f"{run_dir(spark, 'tables')}/team_aliases"
    odds.learn_team_aliases(events, games).write.parquet(target)
    return spark.read.parquet(target)


def maintain_matchup_history(spark: SparkSession, data_dir: str, last_run=RUN_DAY) -> DataFrame:
    """Write the training history as daily runs up to ``last_run`` leave it, and
    tell when each game was added and when late games changed its form.

    Rows never change once they are seen, so what all runs did follows from the
    day each row arrived, and all runs are one plan.
    """
    games, boxes = _feeds(spark, data_dir, "game_feed", "team_box_feed")
    seen, _ = staged(with_first_run(games, boxes, _day(last_run)).where(F.col("run") <= F.lit(_day(last_run))), "team_games")
    write_matchup_history(seen, f"{run_dir(spark, 'tables')}/matchup_history")
    return revisions.matchup_revisions(seen, FORM_WINDOW)
