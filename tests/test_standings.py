"""Opponent-adjusted ratings obey their equations; closing prices are the last before the start."""

import datetime as dt
import json

import pytest

from courtcast.operators import odds, standings
from courtcast.plans import reports
from tests.builders import frame, game, ts


def test_ratings_solve_their_equations(spark, sf001):
    games = [r.asDict() for r in reports.game_results(spark, sf001).collect()]
    rows = reports.schedule_adjusted_ratings(spark, sf001).collect()
    rating = {(r["league"], r["season"], r["team_code"]): r for r in rows}
    sums = dict.fromkeys(rating, 0.0)
    counts = dict.fromkeys(rating, 0)
    for g in games:
        home, visitor = ((g["league"], g["season"], g[f"{s}_code"]) for s in ("home", "visitor"))
        margin = g["home_plus_minus"] - rating[home]["home_edge"]
        sums[home] += rating[visitor]["rating"] + margin
        sums[visitor] += rating[home]["rating"] - margin
        counts[home] += 1
        counts[visitor] += 1
    assert rating and all(r["games"] == counts[k] for k, r in rating.items())
    assert all(r["rating"] * (r["games"] + 1) == pytest.approx(sums[k], abs=1e-6) for k, r in rating.items())
    for part in {k[:2] for k in rating}:
        assert sum(r["rating"] for k, r in rating.items() if k[:2] == part) == pytest.approx(0, abs=1e-6)


def test_ratings_of_unmet_and_codeless_teams(spark):
    results = spark.createDataFrame(
        [("l", 1, "A", None, 10), ("l", 1, "C", "D", -4)],
        "league string, season int, home_code string, visitor_code string, home_plus_minus int")
    found = {r["team_code"]: r["rating"] for r in standings.schedule_adjusted_ratings(results).collect()}
    # The home edge is 3, so the margins count as 7 and -7; two teams share each in thirds.
    assert found == pytest.approx({"A": 7 / 3, None: -7 / 3, "C": -7 / 3, "D": 7 / 3})


def test_closing_price_ignores_polls_after_the_start(spark, sf001):
    feeds = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("game_feed", "odds_feed", "predictions")}
    games = frame(spark, feeds["game_feed"], [
        game(i, "2025-01-02T00:30:00.000Z", (1, "PHX", "PH One"), (2, "VIS", f"Side {i}")) for i in (1, 2)])

    def poll(event: str, at: str, home: float, away: float, title: str = "Book") -> dict:
        outcomes = [{"name": "Port Halden One", "price": home}, {"name": "Side 1", "price": away}]
        return {"id": event, "home_team": "Port Halden One", "away_team": "Side 1", "polled_at": ts(at),
                "commence_time": "2025-01-02T00:30:00Z", "sport_key": "basketball_x",
                "bookmakers": json.dumps([{"title": title, "markets": [{"key": "h2h", "outcomes": outcomes}]}])}

    polls = frame(spark, feeds["odds_feed"], [
        poll("a", "2025-01-01T06:00:00", 1.1, 5.0), poll("c", "2025-01-01T22:00:00", 1.9, 1.9),
        poll("b", "2025-01-01T22:00:00", 1.6, 2.5), poll("a", "2025-01-01T23:00:00", 9.0, 9.0, "Other"),
        poll("a", "2025-01-02T00:30:00", 3.0, 3.0)])
    base = {"prediction_date": dt.date(2025, 1, 1), "home_code": "PHX", "visitor_code": "VIS", "home_odds": 2.0,
            "visitor_odds": 3.0}
    preds = frame(spark, feeds["predictions"], [
        base | {"game_id": 1, "home_plus_minus": -2.0}, base | {"game_id": 2, "home_plus_minus": 2.0},
        base | {"game_id": 3, "home_plus_minus": 0.0}, base | {"game_id": 4, "home_plus_minus": 1.0}])
    rows = {r["game_id"]: tuple(r)[2:] for r in odds.closing_price_value(preds, games, polls, "Book").collect()}
    assert rows == {1: ("VIS", 3.0, 2.5, pytest.approx(0.2)), 2: ("PHX", 2.0, None, None), 4: ("PHX", 2.0, None, None)}
