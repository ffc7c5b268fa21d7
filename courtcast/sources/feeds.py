"""Readers for the landed feed tables.

Each feed lands as one Parquet table per name under a data folder. Reading
through ``spark.read.parquet`` keeps column pruning and filter pushdown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = ("game_feed", "team_box_feed", "player_box_feed", "odds_feed", "predictions", "load_cursor")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}
