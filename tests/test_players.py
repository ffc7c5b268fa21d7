import datetime as dt

from courtcast.operators import players
from courtcast.plans.store import PLAYER_GAMES_SCHEMA

START = dt.date(2025, 12, 1)


def player_rows(spark, points, player_id=7, team="AAA", start=START):
    # Made-up player lines, newest game first in ``points``.
    rows = []
    for i, p in enumerate(points):
        game_id = 1000 - i
        row = {c: 0 for c in PLAYER_GAMES_SCHEMA.fieldNames()}
        row.update(player_id=player_id, game_id=game_id, season=2025, first_name="Pat", last_name="Doe",
                   team_name="Team", team_code=team, points=p, fgp=0.0, ftp=0.0, tpp=0.0)
        rows.append((row, start - dt.timedelta(days=i)))
    pg = spark.createDataFrame([tuple(r[c] for c in PLAYER_GAMES_SCHEMA.fieldNames()) for r, _ in rows],
                               PLAYER_GAMES_SCHEMA)
    dated = spark.createDataFrame([(r["game_id"], d) for r, d in rows], "game_id long, game_date date")
    return pg, dated


def test_trend_example(spark):
    pg, dated = player_rows(spark, [30, 20, 10, 12, 8, 10, 10, 10, 10, 10, 99])
    (row,) = players.player_trends(pg, dated, "2026-01-10").collect()
    assert (row.avg_pts_short, row.avg_pts_long, row.pts_change) == (20.0, 13.0, 7.0)


def test_single_game_player_has_no_change(spark):
    pg, dated = player_rows(spark, [17])
    (row,) = players.player_trends(pg, dated, "2026-01-10").collect()
    assert row.avg_pts_short == row.avg_pts_long == 17.0 and row.pts_change == 0.0


def test_three_month_cutoff_excludes_the_boundary_day(spark):
    pg, dated = player_rows(spark, [10, 20], start=dt.date(2025, 10, 11))
    # Games on 2025-10-11 (kept) and 2025-10-10 (exactly three months before as_of, excluded).
    (row,) = players.player_trends(pg, dated, "2026-01-10").collect()
    assert row.avg_pts_long == 10.0


def test_traded_player_shows_latest_team(spark):
    new, dated_new = player_rows(spark, [10], team="NEW")
    old, dated_old = player_rows(spark, [20], team="OLD", start=START - dt.timedelta(days=5))
    old = old.withColumn("game_id", old.game_id - 500)
    dated_old = dated_old.withColumn("game_id", dated_old.game_id - 500)
    (row,) = players.player_trends(new.unionByName(old), dated_new.unionByName(dated_old), "2026-01-10").collect()
    assert row.team_code == "NEW" and row.avg_pts_long == 15.0
