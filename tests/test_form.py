import pytest

from courtcast.operators import form
from courtcast.plans.store import TEAM_GAMES_SCHEMA
from tests.builders import team_game


@pytest.fixture()
def one_team(spark):
    # Made-up history of one team, oldest game first.
    made = [(40, 80), (42, 90), (38, 85), (45, 95), (35, 70), (50, 100)]
    rows = [team_game(i + 1, "AAA", f"2024-11-0{i + 1}", fgm=m, fga=a) for i, (m, a) in enumerate(made)]
    return spark.createDataFrame([tuple(r[c] for c in TEAM_GAMES_SCHEMA.fieldNames()) for r in rows],
                                 TEAM_GAMES_SCHEMA)


def test_rolling_window_includes_current_game(one_team):
    got = {r.game_id: r for r in form.team_rolling_features(one_team).collect()}
    assert [got[i].avg_fgm for i in range(1, 7)] == [40, 41, 40, 41.25, 40, 42]
    assert [round(got[i].avg_fgp, 4) for i in range(1, 7)] == [0.5, 0.4824, 0.4706, 0.4714, 0.4762, 0.4773]


def test_point_in_time_window_excludes_current_game(one_team):
    got = {r.game_id: r for r in form.point_in_time_team_features(one_team).collect()}
    assert got[1].prior_games == 0 and got[1].avg_fgm is None
    assert [got[i].avg_fgm for i in range(2, 7)] == [40, 41, 40, 41.25, 40]
    assert got[6].prior_games == 5


def test_current_form_is_percent_of_sums(one_team):
    (row,) = form.team_form(one_team).collect()
    assert (row.avg_fgm, row.avg_fga, row.avg_fgp) == (42, 88, 47.73)


def test_form_equals_latest_rolling_row(one_team):
    latest = {r.game_id: r for r in form.team_rolling_features(one_team).collect()}[6]
    (row,) = form.team_form(one_team).collect()
    assert row.avg_fgm == latest.avg_fgm
    assert row.avg_fgp == round(100 * latest.avg_fgp, 2)


def test_no_attempts_gives_null_ratio(spark):
    rows = [team_game(1, "BBB", "2024-11-01", fta=0, ftm=0)]
    df = spark.createDataFrame([tuple(r[c] for c in TEAM_GAMES_SCHEMA.fieldNames()) for r in rows], TEAM_GAMES_SCHEMA)
    assert form.team_rolling_features(df).first().avg_ftp is None
    assert form.team_form(df).first().avg_ftp is None


def test_windows_cross_seasons(spark):
    rows = [team_game(1, "CCC", "2024-06-01", season=2023, fgm=20), team_game(2, "CCC", "2024-10-01", season=2024,
                                                                              fgm=40)]
    df = spark.createDataFrame([tuple(r[c] for c in TEAM_GAMES_SCHEMA.fieldNames()) for r in rows], TEAM_GAMES_SCHEMA)
    got = {r.game_id: r.avg_fgm for r in form.team_rolling_features(df).collect()}
    assert got[2] == 30


def test_form_as_of_uses_only_earlier_days(one_team, spark):
    days = spark.createDataFrame([("2024-11-03",), ("2024-11-07",)], "day string").selectExpr("cast(day as date) day")
    got = {str(r.as_of_day): r for r in form.team_form_as_of(one_team, days, "2024-11-01", "2024-11-30").collect()}
    # On 11-03 only games 1 and 2 were played; on 11-07 games 2..6 are the last five.
    assert got["2024-11-03"].avg_fgm == 41
    assert got["2024-11-07"].avg_fgm == 42


@pytest.mark.parametrize("bucket_days", [1, 3, 30])
def test_bucketed_windows_equal_whole_history_windows(spark, sf01, bucket_days):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from courtcast.plans.reports import load_team_games
    tg = load_team_games(spark, sf01).cache()
    whole = Window.partitionBy("team_code").orderBy("game_date", "game_id").rowsBetween(-5, -1)
    want = tg.select("game_id", "team_code", F.count(F.lit(1)).over(whole).alias("n"),
                     F.sum("fgm").over(whole).alias("s"))
    rows = form.with_halo(tg, 5, bucket_days)
    part = Window.partitionBy("team_code", "_bucket").orderBy("game_date", "game_id").rowsBetween(-5, -1)
    got = rows.select("game_id", "team_code", "_own", F.count(F.lit(1)).over(part).alias("n"),
                      F.sum("fgm").over(part).alias("s")).where("_own").drop("_own")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
