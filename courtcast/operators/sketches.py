"""Approximate statistics that stay cheap at scale: mergeable sketches
aggregated map-side, so a hot league or team never lands in one task whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_team_points_quantiles(team_games: DataFrame, accuracy: int = 10000) -> DataFrame:
    """10th, 50th and 90th percentile of points per team code (rank error <= n / accuracy)."""
    q = F.percentile_approx("points", [0.1, 0.5, 0.9], accuracy)
    g = team_games.groupBy("team_code").agg(F.count(F.lit(1)).alias("games"), q.alias("q"))
    return g.select("team_code", "games", F.col("q")[0].cast("int").alias("p10"),
                    F.col("q")[1].cast("int").alias("p50"), F.col("q")[2].cast("int").alias("p90"))


def approx_distinct_players(player_box_feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Row count and HyperLogLog++ distinct player estimate per (league, season)."""
    return player_box_feed.groupBy("league", "season").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("player_id", rsd).alias("players"))
