import math
import os
import tempfile

import pytest
from courtcast.plans import forecast
from courtcast.plans.reports import load_team_games


@pytest.fixture(scope="module")
def rows(spark, sf01):
    return forecast.split_training_rows(load_team_games(spark, sf01))


def test_league_matchups_keep_the_newest_games_of_each_league(spark):
    from courtcast.plans.store import TEAM_GAMES_SCHEMA
    from tests.builders import frame, team_game
    rows = [team_game(g, code, f"2025-11-{g:02}", home, league="ab"[g % 2], season=2025)
            for g in range(1, 9) for home, code in enumerate(("VIS", "HOM"))]
    team_games = frame(spark, spark.createDataFrame([], TEAM_GAMES_SCHEMA), rows)
    got = forecast.league_matchups(team_games, ["a", "b"], limit=2).select("league", "game_id").collect()
    assert sorted(map(tuple, got)) == [("a", 6), ("a", 8), ("b", 5), ("b", 7)]
