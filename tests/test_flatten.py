import os

import pytest
from pyspark.sql import functions as F

from courtcast.functions.time import instant, new_york_day
from courtcast.operators import flatten
from courtcast.sources import read_table
from tests.builders import box, frame, game, stats

H = (1, "HOM", "Home Team")
V = (2, "VIS", "Visitor Team")


@pytest.fixture(scope="module")
def like(spark, sf001):
    return {n: read_table(spark, sf001, n) for n in ("game_feed", "team_box_feed", "player_box_feed")}


def candidates(spark, like, games, boxes, as_of="2025-02-01"):
    g = frame(spark, like["game_feed"], games)
    b = frame(spark, like["team_box_feed"], boxes)
    return {(r.game_id, r.team_code): r for r in flatten.flatten_team_game_candidates(g, b, as_of).collect()}


def test_two_rows_per_game_with_sides(spark, like):
    got = candidates(spark, like, [game(10, "2025-01-01T20:00:00.000Z", H, V)], [box(10, H), box(10, V)])
    home, visitor = got[(10, "HOM")], got[(10, "VIS")]
    assert (home.is_home, home.points, home.q4) == (1, 100, 25)
    assert (visitor.is_home, visitor.points) == (0, 80)
    assert home.plus_minus == 5 and home.fgp == 45.5
    assert home.reject_reason is None


def test_linescore_rules(spark, like):
    games = [game(11, "2025-01-01T20:00:00Z", H, V, home_ls=("25", "25", "25")),
             game(12, "2025-01-01T20:00:00Z", H, V, home_ls=("25", "25", "25", "20", "5")),
             game(13, "2025-01-01T20:00:00Z", H, V, home_ls=("25", "", "25", "25"))]
    got = candidates(spark, like, games, [box(g, H) for g in (11, 12, 13)])
    assert got[(11, "HOM")].reject_reason == "linescore"
    assert got[(12, "HOM")].reject_reason is None and got[(12, "HOM")].q4 == 20
    assert got[(13, "HOM")].reject_reason == "linescore"


def test_number_rules(spark, like):
    boxes = [box(21, H, stats(fgm=None)), box(22, H, stats(ftm="-")), box(23, H, stats(assists="")),
             box(24, H, "[]"), box(25, (1, "HOM", None))]
    games = [game(g, "2025-01-01T20:00:00Z", H, V) for g in (21, 22, 23, 24, 25)]
    got = candidates(spark, like, games, boxes)
    assert got[(21, "HOM")].reject_reason is None and got[(21, "HOM")].fgm == 0
    assert (got[(22, "HOM")].reject_reason, got[(22, "HOM")].payload) == ("bad_number", "-")
    assert (got[(23, "HOM")].reject_reason, got[(23, "HOM")].payload) == ("bad_number", "")
    assert got[(24, "HOM")].reject_reason == "no_statistics"
    assert got[(25, "HOM")].reject_reason == "null_name"


def test_earliest_finished_snapshot_and_delivery_win(spark, like):
    games = [game(31, "2025-01-01T20:00:00Z", H, V, status="Scheduled", fetched="2025-01-01T06:00:00"),
             game(31, "2025-01-01T20:00:00Z", H, V, home_points="101", fetched="2025-01-02T06:00:00"),
             game(31, "2025-01-01T20:00:00Z", H, V, home_points="999", fetched="2025-01-03T06:00:00")]
    boxes = [box(31, H, stats(fgm="30"), fetched="2025-01-02T07:00:00"),
             box(31, H, stats(fgm="99"), fetched="2025-01-04T07:00:00")]
    got = candidates(spark, like, games, boxes)
    assert got[(31, "HOM")].points == 101 and got[(31, "HOM")].fgm == 30


def test_games_on_or_after_as_of_are_not_loaded(spark, like):
    games = [game(41, "2025-02-01T20:00:00Z", H, V), game(42, "2025-02-01T04:30:00Z", H, V)]
    got = candidates(spark, like, games, [box(41, H), box(42, H)], as_of="2025-02-01")
    # 04:30 UTC on Feb 1 is still Jan 31 in New York; its stored date is the written Feb 1.
    assert set(got) == {(42, "HOM")}
    assert str(got[(42, "HOM")].game_date) == "2025-02-01"


def test_player_line_rules(spark, like):
    base = {"game_id": 5, "team_id": 1, "team_name": "Home Team", "team_code": "HOM", "league": "l", "season": 2024,
            "player_firstname": "Ada", "fetched_at": None}
    from tests.builders import ts
    rows = [dict(base, player_id=1, player_lastname="O'Neil", min="31", points="12", fetched_at=ts("2025-01-02")),
            dict(base, player_id=2, player_lastname="Bad", min="34:12", points="3", fetched_at=ts("2025-01-02")),
            dict(base, player_id=3, player_lastname="Sat", min=None, points=None, fetched_at=ts("2025-01-02")),
            dict(base, player_id=4, player_lastname="Dash", min="12", points="-", fetched_at=ts("2025-01-02"))]
    lines = frame(spark, like["player_box_feed"], rows)
    got = {r.player_id: r for r in flatten.player_line_candidates(flatten.first_player_lines(lines)).collect()}
    assert got[1].reject_reason is None and got[1].last_name == "O'Neil" and got[1].minutes == 31
    assert (got[2].reject_reason, got[2].payload) == ("bad_minutes", "34:12")
    assert got[3].reject_reason is None and (got[3].minutes, got[3].points) == (0, 0)
    assert got[4].reject_reason == "bad_number"


@pytest.mark.parametrize("start,day", [
    ("2025-11-02T03:59:59Z", "2025-11-01"), ("2025-11-02T04:00:00Z", "2025-11-02"),
    ("2025-11-03T04:59:59Z", "2025-11-02"), ("2025-11-03T05:00:00Z", "2025-11-03"),
    ("2026-03-09T03:59:59Z", "2026-03-08"), ("2026-03-09T04:00:00Z", "2026-03-09"),
    ("2023-12-23T13:00:00-05:00", "2023-12-23"), ("2023-10-02T00:30:00+00:00", "2023-10-01"),
])
def test_new_york_day_across_daylight_saving(spark, start, day):
    got = spark.range(1).select(new_york_day(instant(F.lit(start))).alias("d")).first().d
    assert str(got) == day


def test_new_york_day_does_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = spark.range(1).select(new_york_day(instant(F.lit("2025-11-02T03:59:59Z"))).alias("d")).first().d
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert str(got) == "2025-11-01"


def test_odd_tables_flatten_with_unique_keys(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    games, boxes, lines = (read_table(spark, odd, n) for n in ("game_feed", "team_box_feed", "player_box_feed"))
    cands = flatten.flatten_team_game_candidates(games, boxes, "2026-01-10")
    assert cands.count() == cands.select("game_id", "team_code").distinct().count()
    tg = flatten.accepted(cands, flatten.TEAM_GAME_COLUMNS)
    pc = flatten.backfill_candidates(lines, tg)
    assert pc.count() == pc.select("game_id", "player_id").distinct().count()


def test_player_lines_are_not_sorted_before_they_are_dealt_out(spark, like):
    lines = frame(spark, like["player_box_feed"], [{"game_id": 1, "player_id": 1}])
    plan = flatten.flatten_player_games(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Sort" not in plan[plan.index("Exchange"):]
