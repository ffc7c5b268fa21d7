"""Team games rebuilt from player lines (all games and lines are made up for the tests)."""

import pytest

from courtcast.operators import flatten
from courtcast.plans import loads
from courtcast.plans.store import TableStore
from courtcast.session import run_dir
from courtcast.sources import read_table
from tests.builders import box, frame, game, ts

HOME, AWAY = (1, "HOM", "Home Team"), (2, "AWY", "Away Team")
START = "2025-01-01T20:00:00Z"


def line(game_id: int, player_id: int, team: int, points: str | None, fetched: str = "2025-01-02T12:00:00", **values) -> dict:
    row = {"game_id": game_id, "player_id": player_id, "team_id": team, "points": points, "league": "test-league",
           "season": 2024, "fgm": "3", "fga": "7", "steals": "2", "turnovers": "1", "fetched_at": ts(fetched)}
    return row | values


@pytest.fixture()
def recovered(spark, sf001):
    """Stores the games, recovers twice, and gives the store, the first and the second result."""
    def run(games, boxes, lines):
        feeds = [frame(spark, read_table(spark, sf001, n), rows) for n, rows in
                 (("game_feed", games), ("team_box_feed", boxes), ("player_box_feed", lines))]
        store = TableStore(spark, run_dir(spark, "tests"))
        loads.load_finished_games(store, *feeds[:2], all_history=True)
        first = loads.recover_lost_team_games(store, feeds[0], feeds[2]).collect()
        second = loads.recover_lost_team_games(store, feeds[0], feeds[2]).collect()
        return store, first, second
    return run


def test_lost_side_is_summed_from_first_lines(recovered):
    lines = [line(1, 10, 2, "50"), line(1, 11, 2, "30", fgm=None, min="34:12"), line(1, 12, 1, "100"),
             line(1, 10, 2, "99", fetched="2025-01-03T12:00:00")]
    store, first, second = recovered([game(1, START, HOME, AWAY)], [box(1, HOME)], lines)
    (row,) = first
    assert (row.game_id, row.team_code, row.is_home, row.points, row.plus_minus) == (1, "AWY", 0, 80, -20)
    assert (row.fgm, row.fga, row.fgp, row.ftp, row.steals, row.turnovers, row.q1) == (3, 14, 21.4, 0.0, 4, 2, 20)
    assert second == [] and store.read("team_games").count() == 2 and store.read("rejects").count() == 0
    assert row.asDict().keys() == dict.fromkeys(flatten.TEAM_GAME_COLUMNS).keys()


def test_sides_that_cannot_be_rebuilt_are_rejected_once(recovered):
    games = [game(1, START, HOME, AWAY), game(2, START, HOME, AWAY), game(3, START, HOME, AWAY, visitor_ls=("20",)),
             game(4, START, HOME, AWAY), game(5, START, HOME, (2, "AWY", None)), game(6, START, HOME, AWAY, home_points=None)]
    lines = [line(1, 10, 2, "79"), line(3, 10, 2, "80"), line(4, 10, 2, "80", steals="-"), line(5, 10, 2, "80"), line(6, 10, 2, "80")]
    store, first, second = recovered(games, [box(g["id"], HOME) for g in games], lines)
    assert first == second == []
    rejects = store.read("rejects").where("source = 'lost_team_game'").collect()
    assert {r.record_key: r.reject_reason for r in rejects} == {
        "1:visitors": "points_differ", "2:visitors": "no_player_lines", "3:visitors": "linescore", "4:visitors": "bad_number",
        "5:visitors": "null_name", "6:visitors": "no_final_score"}
    assert len(rejects) == 6


def test_side_with_a_stored_code_is_not_lost(recovered):
    # The box score names the home team by another id, so it was stored as the visitor.
    odd_home = (3, "HOM", "Home Team")
    _, first, _ = recovered([game(1, START, HOME, AWAY)], [box(1, odd_home)], [line(1, 10, 1, "100"), line(1, 11, 2, "80")])
    assert first == []
