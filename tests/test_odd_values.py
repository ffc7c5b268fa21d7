"""Odd stat text, start times, missing team codes and half-written game loads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtcast.functions.numbers import invalid_sql, parsed_sql
from courtcast.functions.time import instant
from courtcast.operators.form import team_form_as_of
from courtcast.operators.flatten import flatten_team_games
from courtcast.plans.store import TEAM_GAMES_SCHEMA, TableStore
from courtcast.session import run_dir
from courtcast.sources import read_table


@pytest.mark.parametrize("text, value", [("45.5", 45.5), ("-3", -3.0), (" .5", 0.5), (None, 0.0),
                                         ("NaN", None), ("1d", None), ("1e3", None), ("", None), ("-", None)])
def test_only_plain_decimals_are_numbers(spark, text, value):
    row = spark.createDataFrame([(text,)], "t string").selectExpr(
        f"{parsed_sql('t', 'double')} AS v", f"{invalid_sql('t', 'double')} AS bad").head()
    assert row["v"] == value and row["bad"] == (value is None)


def test_a_bare_time_is_no_start(spark):
    rows = spark.createDataFrame([("12:30",), ("2025-01-02T00:30:00.000Z",)], "t string")
    assert [r[0] is None for r in rows.select(instant("t")).collect()] == [True, False]


def test_past_form_keeps_teams_without_code(spark, sf001):
    games = flatten_team_games(read_table(spark, sf001, "game_feed"), read_table(spark, sf001, "team_box_feed"), "2026-01-10")
    code = games.where("team_code is not null").select("team_code").head()[0]
    blanked = games.withColumn("team_code", F.when(F.col("team_code") != code, F.col("team_code")))
    days = spark.createDataFrame([(dt.date(2026, 1, 9),)], "day date")
    before, after = (team_form_as_of(g, days, "2026-01-09", "2026-01-09", 5) for g in (games, blanked))
    assert before.count() == after.count() and after.where("team_code is null").count() == 1


def test_logged_games_count_as_stored_before_the_table_is_written(spark, sf001):
    games = flatten_team_games(read_table(spark, sf001, "game_feed"), read_table(spark, sf001, "team_box_feed"), "2026-01-10")
    store = TableStore(spark, run_dir(spark, "stores"))
    rows = games.select(*TEAM_GAMES_SCHEMA.fieldNames()).limit(40).cache()
    rows.write.mode("append").parquet(store.path("team_games_log"))
    assert store.read("team_games").count() == 0 and store.stored_team_games(rows).count() == 40
    store.append_new("team_games", rows)
    assert store.stored_team_games(rows).count() == 40
