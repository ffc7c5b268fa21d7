"""Every stat lands in its own column: one team and one player line whose
values all differ, against columns written out by hand."""

import datetime as dt

from courtcast.operators import flatten
from courtcast.sources import read_table
from tests.builders import box, frame, game, stats, ts

HOME, VISITOR = (1, "HOM", "Home Team"), (2, "VIS", "Visitor Team")


def test_team_row_with_a_different_value_in_every_stat(spark, sf001):
    line = stats(plusMinus="-1", fgm="2", fga="3", fgp="4.5", ftm="5", fta="6", ftp="7.5", tpm="8", tpa="9", tpp="10.5", offReb="11",
                 defReb="12", totReb="13", assists="14", pFouls="15", steals="16", turnovers="17", blocks="18")
    games = frame(spark, read_table(spark, sf001, "game_feed"), [
        game(7, "2025-01-02T00:30:00.000Z", HOME, VISITOR, visitor_points="94", visitor_ls=("21", "22", "23", "24", "4"))])
    boxes = frame(spark, read_table(spark, sf001, "team_box_feed"), [box(7, VISITOR, line)])
    (row,) = flatten.flatten_team_games(games, boxes, "2025-02-01").collect()
    assert row.asDict() == {
        "game_id": 7, "league": "test-league", "season": 2024, "game_date": dt.date(2025, 1, 2), "team_name": "Visitor Team",
        "team_code": "VIS", "is_home": 0, "points": 94, "q1": 21, "q2": 22, "q3": 23, "q4": 24, "plus_minus": -1, "fgm": 2, "fga": 3,
        "fgp": 4.5, "ftm": 5, "fta": 6, "ftp": 7.5, "tpm": 8, "tpa": 9, "tpp": 10.5, "off_reb": 11, "def_reb": 12, "tot_reb": 13,
        "assists": 14, "fouls": 15, "steals": 16, "turnovers": 17, "blocks": 18}


def test_player_row_with_a_different_value_in_every_stat(spark, sf001):
    line = {"player_id": 5, "player_firstname": "First", "player_lastname": "Last", "team_id": 2, "team_name": "Visitor Team", "team_code": "VIS",
            "game_id": 7, "league": "test-league", "season": 2024, "min": "31", "points": "32", "fgm": "2", "fga": "3", "fgp": "4.5", "ftm": "5",
            "fta": "6", "ftp": "7.5", "tpm": "8", "tpa": "9", "tpp": "10.5", "offReb": "11", "defReb": "12", "totReb": "13", "assists": "14",
            "pFouls": "15", "steals": "16", "turnovers": "17", "blocks": "18", "plusMinus": "-1", "fetched_at": ts("2025-01-02T12:00:00")}
    lines = frame(spark, read_table(spark, sf001, "player_box_feed"), [line])
    (row,) = flatten.flatten_player_games(lines).collect()
    assert row.asDict() == {
        "player_id": 5, "game_id": 7, "season": 2024, "first_name": "First", "last_name": "Last", "team_name": "Visitor Team", "team_code": "VIS",
        "minutes": 31, "points": 32, "fgm": 2, "fga": 3, "fgp": 4.5, "ftm": 5, "fta": 6, "ftp": 7.5, "tpm": 8, "tpa": 9, "tpp": 10.5,
        "tot_reb": 13, "assists": 14, "steals": 16, "blocks": 18}
