import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from courtcast.operators import flatten
from courtcast.plans import loads
from courtcast.plans.store import CURSOR_SCHEMA, PREDICTIONS_SCHEMA, TableStore
from courtcast.sources import read_table


def new_store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="courtcast-store-"))


def test_catch_up_days(spark):
    cur = spark.createDataFrame([("LastDateCheck", dt.date(2026, 1, 5))], CURSOR_SCHEMA)
    rows = loads.catch_up_days(cur, dt.date(2026, 1, 8)).collect()
    assert [str(r.load_day) for r in rows] == ["2026-01-05", "2026-01-06", "2026-01-07"]
    assert {str(r.new_cursor) for r in rows} == {"2026-01-07"}
    assert loads.catch_up_days(cur, dt.date(2026, 1, 5)).count() == 0


def test_missing_cursor_is_an_error(spark):
    cur = spark.createDataFrame([("OtherCursor", dt.date(2026, 1, 5))], CURSOR_SCHEMA)
    with pytest.raises(Exception):
        loads.catch_up_days(cur, dt.date(2026, 1, 8)).collect()


def test_incremental_load_is_idempotent_and_complete(spark, sf001):
    games, boxes, lines = (read_table(spark, sf001, n) for n in ("game_feed", "team_box_feed", "player_box_feed"))
    store = new_store(spark)
    cursor = dt.date(2025, 12, 28)
    store.replace_seed("load_cursor", spark.createDataFrame([("LastDateCheck", cursor)], CURSOR_SCHEMA))
    store.replace_seed("team_games", flatten.flatten_team_games(games, boxes, cursor))
    loads.load_finished_games(store, games, boxes, dt.date(2026, 1, 10))
    first = store.read("team_games")
    n = first.count()
    assert store.cursor("LastDateCheck") == dt.date(2026, 1, 9)
    loads.load_finished_games(store, games, boxes, dt.date(2026, 1, 10))
    again = store.read("team_games")
    assert again.count() == n
    want = flatten.flatten_team_games(games, boxes, "2026-01-10")
    assert again.exceptAll(want).count() == 0 and want.exceptAll(again).count() == 0
    # Accepted plus rejected rows equal the candidates.
    cands = flatten.flatten_team_game_candidates(games, boxes, "2026-01-10", cursor)
    assert store.read("rejects").count() == cands.where(F.col("reject_reason").isNotNull()).count()

    loads.backfill_player_games(store, lines)
    players = store.read("player_games").count()
    loads.backfill_player_games(store, lines)
    assert store.read("player_games").count() == players
    loaded = store.read("player_loads")
    assert loaded.count() == store.read("player_games").select("game_id").distinct().count()


def test_first_prediction_is_kept(spark):
    store = new_store(spark)
    d = dt.date(2026, 1, 10)
    first = spark.createDataFrame([(1, d, "A", "B", 100.0, 90.0, 190.0, 10.0, -10.0, 1.5, 2.5)], PREDICTIONS_SCHEMA)
    second = spark.createDataFrame([(1, d, "A", "B", 1.0, 1.0, 2.0, 0.0, 0.0, 0.0, 0.0),
                                    (2, d, "C", "D", 1.0, 1.0, 2.0, 0.0, 0.0, 0.0, 0.0),
                                    (2, d, "B", "D", 3.0, 1.0, 4.0, 2.0, -2.0, 0.0, 0.0)], PREDICTIONS_SCHEMA)
    loads.store_predictions(store, first)
    loads.store_predictions(store, second)
    loads.store_predictions(store, second)
    got = {r.game_id: r for r in store.read("predictions").collect()}
    assert got[1].home_points == 100.0
    assert got[2].home_code == "B" and len(got) == 2


def test_appends_read_only_files_that_can_hold_their_keys(spark):
    def games(ids):
        return spark.createDataFrame([(i,) for i in ids], "game_id long")

    store = new_store(spark)
    for day in range(12):
        store.append_new("player_loads", games(range(1000 * day, 1000 * day + 40)).coalesce(1))
    stored = store.read("player_loads").inputFiles()
    assert len(stored) == 12
    assert store.files_for("player_loads", games(range(12_000, 12_040))) == []
    assert len(store.files_for("player_loads", games([5020, 12_000]))) == 1
    assert len(store.files_for("player_loads", games([20, 5039, 5040, 11_000]))) == 3
    assert len(store.files_for("player_loads", games(range(0, 12_000, 10)))) == 12
    # A late repeat far from the newest rows is noticed, and so is one in a file without a note.
    store.append_new("player_loads", games([3007, 3040]))
    assert store.read("player_loads").count() == 12 * 40 + 1
    games([77_000]).write.mode("append").parquet(store.path("player_loads"))
    store.append_new("player_loads", games([77_000, 77_001]))
    assert store.read("player_loads").where("game_id >= 77000").count() == 2


def test_first_append_joins_nothing(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="courtcast-first-"))
    rows = spark.range(3).selectExpr("id AS game_id", "id AS player_id")
    assert "Join" not in store.unseen("player_games", rows)._jdf.queryExecution().executedPlan().toString()
