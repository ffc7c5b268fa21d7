import json

import pytest

from courtcast.operators import odds
from courtcast.sources import read_table
from tests.builders import frame, game, ts


def event(eid, home, away, books, polled="2026-01-10T14:00:00", start="2026-01-10T23:00:00Z"):
    return {"id": eid, "sport_key": "basketball_test", "commence_time": start, "home_team": home,
            "away_team": away, "bookmakers": json.dumps(books), "polled_at": ts(polled)}


def book(title, prices, first_key="h2h"):
    return {"key": title.lower(), "title": title, "last_update": "x",
            "markets": [{"key": first_key, "last_update": "x",
                         "outcomes": [{"name": n, "price": p, "point": None} for n, p in prices]}]}


@pytest.fixture(scope="module")
def like(spark, sf001):
    return {n: read_table(spark, sf001, n) for n in ("game_feed", "odds_feed")}


def test_prices_alias_and_first_event(spark, like):
    # Made-up odds: one aliased team name, one event listed twice, one event without the chosen book.
    feed = frame(spark, like["odds_feed"], [
        event("b", "Port Halden Hawks", "Rivertown Owls",
              [book("Other", [("Port Halden Hawks", 9.0)]),
               book("Harbor Line", [("Port Halden Hawks", 1.8), ("Rivertown Owls", 2.1)])]),
        event("a", "Port Halden Hawks", "Rivertown Owls",
              [book("Harbor Line", [("Port Halden Hawks", 1.7), ("Rivertown Owls", 2.2)])]),
        event("c", "Lakeside Bears", "Hilltop Foxes", [book("Other", [("Lakeside Bears", 1.5)])]),
        event("d", "Old Poll", "Team", [book("Harbor Line", [])], polled="2026-01-10T06:00:00"),
    ])
    ml = {r.event_id: r for r in odds.moneyline_odds(feed, "2026-01-10", "Harbor Line",
                                                     "2026-01-10T14:00:00Z").collect()}
    assert set(ml) == {"a", "b"}
    assert (ml["b"].home_team, ml["b"].home_price, ml["b"].away_price) == ("PH Hawks", 1.8, 2.1)
    games = frame(spark, like["game_feed"], [
        game(1, "2026-01-10T23:00:00Z", (1, "PHH", "PH Hawks"), (2, "RIO", "Rivertown Owls"), status="Scheduled"),
        game(2, "2026-01-10T23:30:00Z", (3, "LAB", "Lakeside Bears"), (4, "HIF", "Hilltop Foxes"), status="Scheduled"),
    ])
    slate = odds.eastern_day_slate(games, "2026-01-10")
    got = {r.game_id: r for r in odds.slate_with_odds(slate, odds.moneyline_odds(
        feed, "2026-01-10", "Harbor Line", "2026-01-10T14:00:00Z")).collect()}
    assert (got[1].home_odds, got[1].visitor_odds) == (1.7, 2.2)
    assert (got[2].home_odds, got[2].visitor_odds) == (0.0, 0.0)


def test_aliases_are_learnt_without_broadcasting_the_pairings(spark, sf001):
    rows = odds.learn_team_aliases(read_table(spark, sf001, "odds_feed"), read_table(spark, sf001, "game_feed"))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [league" in "".join(p for p in plan.splitlines() if "at_home" in p)
