"""Scheduled-game slates and bookmaker head-to-head prices.

Odds arrive as JSON text per event and poll. Prices are read with higher-order
array functions (filter, get) inside the JVM; no event is exploded into rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.functions.time import instant, new_york_day
from courtcast.operators.snapshots import latest, latest_snapshots
from courtcast.sources.schemas import BOOKMAKERS_SCHEMA

# The odds feed spells one team family differently from the games feed:
# a leading "Port Halden " is written "PH " in the games feed.
NAME_ALIASES = [("Port Halden ", "PH ")]

# Forecasts are made after the poll of this hour (UTC).
FORECAST_HOUR = 14

SLATE_COLUMNS = ["game_id", "start_utc", "home_code", "visitor_code", "home_name", "visitor_name"]


def align_name(name: Column) -> Column:
    """Apply the team-name prefix aliases to an odds-feed name."""
    out = name
    for prefix, replacement in NAME_ALIASES:
        rest = F.substring(out, len(prefix) + 1, 1 << 30)
        out = F.when(out.startswith(prefix), F.concat(F.lit(replacement), rest)).otherwise(out)
    return out


def scheduled_games(game_feed: DataFrame, day: dt.date | str, status: str = "Scheduled") -> DataFrame:
    """Latest snapshots with ``status`` whose game starts on New York ``day``."""
    return latest_snapshots(game_feed).where(
        (F.col("status_long") == status) & (F.col("game_day") == F.lit(day).cast("date")))


def eastern_day_slate(game_feed: DataFrame, day: dt.date | str, status: str = "Scheduled") -> DataFrame:
    """Games whose latest snapshot has ``status`` and starts on New York ``day``."""
    return scheduled_games(game_feed, day, status).select(
        F.col("id").alias("game_id"), "start_utc",
        F.col("teams_home_code").alias("home_code"), F.col("teams_visitors_code").alias("visitor_code"),
        F.col("teams_home_name").alias("home_name"), F.col("teams_visitors_name").alias("visitor_name"),
    )


def book_prices(events: DataFrame, book: str) -> DataFrame:
    """Adds ``home_price``/``away_price`` from the first bookmaker titled ``book``
    and its first market; ``has_book`` tells whether the book was listed."""
    books = F.from_json(F.col("bookmakers"), BOOKMAKERS_SCHEMA)
    chosen = F.get(F.filter(books, lambda b: b["title"] == F.lit(book)), 0)
    outcomes = F.get(chosen["markets"], 0)["outcomes"]

    def price(team: str) -> Column:
        return F.get(F.filter(outcomes, lambda o: o["name"] == F.col(team)), 0)["price"]

    return events.select("*", chosen.isNotNull().alias("has_book"),
                         price("home_team").alias("home_price"), price("away_team").alias("away_price"))


def moneyline_odds(odds_feed: DataFrame, day: dt.date | str, book: str, poll_cutoff: dt.datetime | str) -> DataFrame:
    """One bookmaker's prices per event of the latest poll at or before the cutoff,
    for events starting on New York ``day``; names aligned to the games feed."""
    cutoff = F.lit(poll_cutoff).cast("timestamp")
    polls = odds_feed.where(F.col("polled_at") <= cutoff)
    # A one-row aggregate: the single poll instant used.
    poll = polls.agg(F.max("polled_at").alias("poll"))
    rows = polls.join(F.broadcast(poll), F.col("polled_at") == F.col("poll"))
    rows = rows.where(new_york_day(instant("commence_time")) == F.lit(day).cast("date"))
    rows = rows.dropDuplicates(["id"])
    priced = book_prices(rows, book).where(F.col("has_book"))
    return priced.select(
        F.col("id").alias("event_id"), instant("commence_time").alias("commence_utc"),
        align_name(F.col("home_team")).alias("home_team"), align_name(F.col("away_team")).alias("away_team"),
        "home_price", "away_price",
    )


def slate_with_odds(slate: DataFrame, odds: DataFrame) -> DataFrame:
    """Attach prices by exact team names; first event by id wins; missing prices are 0."""
    best = odds.groupBy("home_team", "away_team").agg(
        F.min_by(F.struct("home_price", "away_price"), F.col("event_id")).alias("p"))
    j = slate.join(best, (slate.home_name == best.home_team) & (slate.visitor_name == best.away_team), "left")
    return j.select(
        "game_id", "home_code", "visitor_code",
        F.coalesce(F.col("p.home_price"), F.lit(0.0)).alias("home_odds"),
        F.coalesce(F.col("p.away_price"), F.lit(0.0)).alias("visitor_odds"),
    )


def poll_prices(odds_feed: DataFrame, book: str) -> DataFrame:
    """The book's prices per event and poll, names aligned to the games feed."""
    priced = book_prices(odds_feed.dropDuplicates(["id", "polled_at"]), book).where(F.col("has_book"))
    return priced.select(
        F.col("id").alias("event_id"), "polled_at", instant("commence_time").alias("commence_utc"),
        align_name(F.col("home_team")).alias("home_team"), align_name(F.col("away_team")).alias("away_team"),
        "home_price", "away_price")


def events_at_forecast(predictions: DataFrame, game_feed: DataFrame, events: DataFrame, columns: list[str],
                       hour: int = FORECAST_HOUR) -> DataFrame:
    """Per forecast the ``columns`` of the newest of its game's ``events`` (odds-feed
    rows) polled by ``hour`` UTC on the forecast's day. Forecasts without one are absent."""
    games = latest_snapshots(game_feed).select(
        F.col("id").alias("game_id"), F.col("game_day").alias("day"), F.col("teams_home_name").alias("home_name"),
        F.col("teams_visitors_name").alias("visitor_name"))
    until = (F.unix_date("prediction_date").cast("long") * 24 + hour) * 3_600_000_000
    wanted = predictions.select("game_id", until.alias("until")).join(games, "game_id")
    seen = events.select(
        new_york_day(instant("commence_time")).alias("day"), align_name(F.col("home_team")).alias("home_name"),
        align_name(F.col("away_team")).alias("visitor_name"), F.unix_micros("polled_at").alias("polled"), F.col("id").alias("event_id"),
        F.struct(*columns).alias("event"))
    rows = wanted.join(seen, ["day", "home_name", "visitor_name"]).where("polled <= until")
    newest = F.min_by("event", F.struct(-F.col("polled"), F.col("event_id")))
    return rows.groupBy("game_id").agg(newest.alias("event")).select("game_id", "event.*")


def repair_missing_odds(predictions: DataFrame, game_feed: DataFrame, odds_feed: DataFrame, book: str) -> DataFrame:
    """Forecasts with each price of 0 filled from the poll that the forecast
    could have used; ``filled`` counts the prices set. Other prices stay."""
    events = book_prices(odds_feed, book).where(F.col("has_book"))
    found = events_at_forecast(predictions, game_feed, events, ["home_price", "away_price"])
    predictions = predictions.drop("filled")
    rows = predictions.join(found, "game_id", "left")

    def missing(stored: str, price: str) -> Column:
        return (F.col(stored) == 0) & F.coalesce(F.col(price) != 0, F.lit(False))

    home, visitor = missing("home_odds", "home_price"), missing("visitor_odds", "away_price")
    prices = {"home_odds": F.when(home, F.col("home_price")).otherwise(F.col("home_odds")),
              "visitor_odds": F.when(visitor, F.col("away_price")).otherwise(F.col("visitor_odds"))}
    return rows.select(*[prices[c].alias(c) if c in prices else F.col(c) for c in predictions.columns],
                       (home.cast("int") + visitor.cast("int")).alias("filled"))


def spread_total_returns(predictions: DataFrame, results: DataFrame, game_feed: DataFrame, odds_feed: DataFrame,
                         book: str) -> DataFrame:
    """Forecast margins and totals settled as one-unit bets on the book's point
    spread and total points, one row per forecast and market on offer."""
    books = F.from_json("bookmakers", BOOKMAKERS_SCHEMA)
    events = odds_feed.withColumn("chosen", F.get(F.filter(books, lambda b: b["title"] == F.lit(book)), 0)).where("chosen is not null")

    def outcome(market: str, name: Column) -> Column:
        outcomes = F.get(F.filter("chosen.markets", lambda m: m["key"] == market), 0)["outcomes"]
        return F.get(F.filter(outcomes, lambda o: o["name"] == name), 0)

    events = events.select("*", outcome("spreads", F.col("home_team")).alias("home"), outcome("spreads", F.col("away_team")).alias("visitor"),
                           outcome("totals", F.lit("Over")).alias("over"), outcome("totals", F.lit("Under")).alias("under"))
    offers = events_at_forecast(predictions, game_feed, events, ["home", "visitor", "over", "under"])
    actual = results.select("game_id", F.col("home_plus_minus").alias("margin"),
                            (F.col("home_points") + F.col("visitor_points")).alias("total"))
    rows = predictions.select("game_id", "home_plus_minus", "total_points").join(offers, "game_id").join(actual, "game_id", "left")

    def bet(market: str, first: str, second: str, names: tuple[str, str], forecast: str, result: str, sign: int) -> Column:
        """The side with the greater edge; ``sign`` says whether points add to the first side's edge."""
        a, b = F.col(first), F.col(second)
        on_first = F.col(forecast) + sign * a["point"] >= b["point"] - F.col(forecast)
        pick = F.when(on_first, a).otherwise(b)
        edge = F.when(on_first, F.col(result) + sign * a["point"]).otherwise(b["point"] - F.col(result))
        offered = a["point"].isNotNull() & a["price"].isNotNull() & b["point"].isNotNull() & b["price"].isNotNull()
        return F.when(offered, F.struct(F.lit(market).alias("market"), F.when(on_first, names[0]).otherwise(names[1]).alias("pick"),
                                        pick["point"].alias("point"), pick["price"].alias("price"), edge.alias("edge")))

    bets = F.array(bet("spreads", "home", "visitor", ("home", "visitor"), "home_plus_minus", "margin", 1),
                   bet("totals", "over", "under", ("Over", "Under"), "total_points", "total", -1))
    rows = rows.select("game_id", F.explode(F.array_compact(bets)).alias("b")).select("game_id", "b.*")
    won, lost = F.col("edge") > 0, F.col("edge") < 0
    return rows.select("game_id", "market", "pick", "point", "price",
                       F.when(won, "WIN").when(lost, "LOSS").when(F.col("edge") == 0, "PUSH").alias("result"),
                       F.when(won, F.col("price") - 1).when(lost, -1.0).when(F.col("edge") == 0, 0.0).alias("profit"))


def learn_team_aliases(odds_feed: DataFrame, game_feed: DataFrame) -> DataFrame:
    """What each name that only the odds feed knows means in the games feed.

    An event with one unknown name backs the team that its known side met that
    day, on the same side of the pairing. The team that more than half of a
    name's events back, and more than any other, is its meaning.
    """
    def known(name: str) -> Column:
        return F.nullif(F.trim(name), F.lit(""))

    events = odds_feed.select(
        F.regexp_replace("sport_key", "^basketball_", "").alias("league"), "id", new_york_day(instant("commence_time")).alias("day"),
        known("home_team").alias("home"), known("away_team").alias("visitor")).distinct()
    games = latest_snapshots(game_feed).select(
        "league", F.col("game_day").alias("day"), known("teams_home_name").alias("home"), known("teams_visitors_name").alias("visitor"))

    def sides(rows: DataFrame, *keep: str) -> DataFrame:
        """Each row once from either side: its name, and the other one."""
        pair = F.array(F.struct(F.lit(True).alias("at_home"), F.col("home").alias("name"), F.col("visitor").alias("other")),
                       F.struct(F.lit(False).alias("at_home"), F.col("visitor").alias("name"), F.col("home").alias("other")))
        return rows.select("league", "day", *keep, F.inline(pair)).where("name is not null")

    played = sides(games).distinct()
    unknown = sides(events, "id").join(played.select("league", "name").distinct(), ["league", "name"], "left_anti")
    unknown = unknown.withColumnRenamed("name", "odds_name")
    # The pairings grow with the games, so they are never collected for a broadcast.
    backed = (unknown.join(played.hint("merge"), ["league", "day", "at_home", "other"]).select("league", "odds_name", "name", "id").distinct()
              .groupBy("league", "odds_name", "name").agg(F.count("*").alias("support"))
              .groupBy("league", "odds_name").agg(F.max(F.struct("support", "name")).alias("best"),
                                                  F.sort_array(F.collect_list("support"), False).alias("supports")))
    rows = unknown.groupBy("league", "odds_name").agg(F.count_distinct("id").alias("events")).join(backed, ["league", "odds_name"], "left")
    sure = (F.col("best.support") * 2 > F.col("events")) & F.coalesce(F.get("supports", F.lit(1)) < F.col("best.support"), F.lit(True))
    return rows.select("league", "odds_name", "events", F.when(sure, F.col("best.name")).alias("games_name"),
                       F.when(sure, F.col("best.support")).otherwise(F.lit(0)).cast("long").alias("support"))


def unmatched_odds_events(odds_feed: DataFrame, game_feed: DataFrame) -> DataFrame:
    """Events that match no game of their New York day by aligned team names."""
    events = odds_feed.select("id", "home_team", "away_team", "commence_time").distinct().select(
        F.col("id").alias("event_id"),
        new_york_day(instant("commence_time")).alias("day"),
        align_name(F.col("home_team")).alias("home_team"),
        align_name(F.col("away_team")).alias("away_team"),
    )
    games = latest_snapshots(game_feed).where(F.col("game_day").isNotNull()).select(
        F.col("game_day").alias("day"), F.col("teams_home_name").alias("home_team"),
        F.col("teams_visitors_name").alias("away_team")).distinct()
    return events.join(games, ["day", "home_team", "away_team"], "left_anti").select(
        "event_id", "day", "home_team", "away_team")


def latest_event_prices(odds_feed: DataFrame, book: str) -> DataFrame:
    """Per event, the book's prices in its latest poll; events lacking the book there are absent."""
    rows = latest(odds_feed, ["id"], ts="polled_at")
    priced = book_prices(rows, book).where(F.col("has_book"))
    return priced.select(
        F.col("id").alias("event_id"), F.col("polled_at").alias("last_poll"),
        align_name(F.col("home_team")).alias("home_team"), align_name(F.col("away_team")).alias("away_team"),
        "home_price", "away_price",
    )


def closing_price_value(predictions: DataFrame, game_feed: DataFrame, odds_feed: DataFrame, book: str) -> DataFrame:
    """Each forecast's stored price of its pick against the book's last price before the game.

    Polls after the start are ignored. The closing row per day and pairing is
    chosen by an aggregation, so a pairing's many polls shrink before they move.
    """
    home = F.col("home_plus_minus") > 0
    picks = predictions.where("home_odds > 0 and visitor_odds > 0 and home_plus_minus <> 0").select(
        "game_id", "prediction_date", F.when(home, F.col("home_code")).otherwise(F.col("visitor_code")).alias("pick_code"),
        F.when(home, F.col("home_odds")).otherwise(F.col("visitor_odds")).alias("stored_price"), home.alias("home_pick"))
    games = latest_snapshots(game_feed).select(
        F.col("id").alias("game_id"), F.col("game_day").alias("day"), F.col("teams_home_name").alias("home_name"),
        F.col("teams_visitors_name").alias("visitor_name"))
    start = instant("commence_time")
    priced = book_prices(odds_feed.where(F.col("polled_at") < start), book).where("has_book")
    closing = priced.groupBy(
        new_york_day(start).alias("day"), align_name(F.col("home_team")).alias("home_name"),
        align_name(F.col("away_team")).alias("visitor_name")).agg(
        F.min_by(F.struct("home_price", "away_price"), F.struct(-F.unix_micros("polled_at"), F.col("id"))).alias("p"))
    rows = picks.join(games, "game_id", "left").join(closing, ["day", "home_name", "visitor_name"], "left")
    price = F.when(F.col("home_pick"), F.col("p.home_price")).otherwise(F.col("p.away_price"))
    return rows.select("game_id", "prediction_date", "pick_code", "stored_price", price.alias("closing_price"),
                       (F.try_divide(F.col("stored_price"), price) - 1).alias("value"))
