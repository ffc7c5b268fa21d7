"""Choosing one row per entity from repeated feed deliveries.

Feeds deliver the same game, box score or player line several times. These
helpers keep the earliest or latest delivery per key with a ranked window;
Spark plans ``row_number() == 1`` as a per-partition group limit before the
shuffle, so repeats are dropped map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.functions.time import instant, new_york_day


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def earliest(df: DataFrame, keys: list[str], ts: str = "fetched_at") -> DataFrame:
    return first_per_key(df, keys, [F.col(ts).asc()])


def latest(df: DataFrame, keys: list[str], ts: str = "fetched_at") -> DataFrame:
    return first_per_key(df, keys, [F.col(ts).desc()])


def latest_snapshots(game_feed: DataFrame) -> DataFrame:
    """Each game's latest snapshot, with its start instant and New York day."""
    return with_start(latest(game_feed, ["id"]))


def first_finished_snapshots(game_feed: DataFrame) -> DataFrame:
    """Each game's earliest snapshot whose status is 'Finished'."""
    return with_start(earliest(game_feed.where(F.col("status_long") == "Finished"), ["id"]))


def with_start(games: DataFrame) -> DataFrame:
    start = instant("date_start")
    return games.withColumn("start_utc", start).withColumn("game_day", new_york_day(start))
