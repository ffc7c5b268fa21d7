"""Feed health reports: latest game state, duplication, late finals, day
boundary effects, team code collisions, ignored corrections and load
reconciliation. All are aggregations with map-side partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtcast.functions.time import instant, new_york_day, utc_day, written_date
from courtcast.operators.snapshots import earliest
from courtcast.sources.schemas import STAT_FIELDS, STATISTICS_SCHEMA


def current_game_status(game_feed: DataFrame) -> DataFrame:
    """Latest snapshot per game plus snapshot count and first/last fetch."""
    last = F.max_by(F.struct(
        "league", "season", "date_start", "status_long", "teams_home_id", "teams_home_name", "teams_home_code",
        "teams_visitors_id", "teams_visitors_name", "teams_visitors_code", "scores_home_points",
        "scores_visitors_points"), F.col("fetched_at")).alias("s")
    g = game_feed.groupBy("id").agg(
        last, F.count(F.lit(1)).alias("snapshots"),
        F.min("fetched_at").alias("first_fetched"), F.max("fetched_at").alias("last_fetched"))
    return g.select(
        F.col("id").alias("game_id"), "s.league", "s.season", F.col("s.date_start").alias("start_text"),
        F.col("s.status_long").alias("status"),
        F.col("s.teams_home_id").alias("home_id"), F.col("s.teams_home_name").alias("home_name"),
        F.col("s.teams_home_code").alias("home_code"),
        F.col("s.teams_visitors_id").alias("visitor_id"), F.col("s.teams_visitors_name").alias("visitor_name"),
        F.col("s.teams_visitors_code").alias("visitor_code"),
        F.col("s.scores_home_points").try_cast("int").alias("home_points"),
        F.col("s.scores_visitors_points").try_cast("int").alias("visitor_points"),
        "snapshots", "first_fetched", "last_fetched",
    )


def _duplication(df: DataFrame, feed: str, ts: str, entity: list[str], entity_per_day: bool) -> DataFrame:
    """Counts per fetch day from one scan. A feed sends an entity once per
    instant, so further rows of the same entity and instant are exact repeats."""
    per_day = (df.groupBy(*entity, ts).agg(F.count("*").alias("n"))
               .groupBy(*entity, utc_day(ts).alias("fetch_day"))
               .agg(F.sum("n").alias("rows"), F.sum(F.col("n") - 1).alias("exact_repeats")))
    # An entity's first row counts as new: on every day, or on its first day only.
    first_day = F.min("fetch_day").over(Window.partitionBy(*entity))
    new = F.lit(1) if entity_per_day else F.when(F.col("fetch_day") == first_day, 1).otherwise(0)
    return per_day.withColumn("new", new).groupBy("fetch_day").agg(
        F.sum("rows").alias("rows"), F.sum("exact_repeats").alias("exact_repeats"),
        (F.sum("rows") - F.sum("new")).alias("entity_repeats")).select(F.lit(feed).alias("feed"), "*")


def feed_duplicate_report(game_feed: DataFrame, team_box_feed: DataFrame, player_box_feed: DataFrame,
                          odds_feed: DataFrame) -> DataFrame:
    """Rows, exact repeats and repeated entities per feed and UTC fetch day."""
    parts = [
        _duplication(game_feed, "game", "fetched_at", ["id"], False),
        _duplication(team_box_feed, "team_box", "fetched_at", ["game_id", "team_id"], False),
        _duplication(player_box_feed, "player_box", "fetched_at", ["game_id", "player_id"], False),
        _duplication(odds_feed, "odds", "polled_at", ["id"], True),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_final_snapshots(game_feed: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Games before ``as_of`` whose first Finished snapshot came more than a day
    after their New York game day, or never came."""
    finished = F.col("status_long") == "Finished"
    g = game_feed.groupBy("id").agg(
        F.min(new_york_day(instant("date_start"))).alias("game_day"),
        F.min(F.when(finished, F.col("fetched_at"))).alias("first_final"),
        F.max_by("status_long", "fetched_at").alias("last_status"),
    ).where(F.col("game_day").isNotNull() & (F.col("game_day") < F.lit(as_of).cast("date")))
    late = F.col("first_final").isNull() | (new_york_day("first_final") > F.date_add("game_day", 1))
    return g.where(late).select(F.col("id").alias("game_id"), "game_day", "first_final", "last_status")


def day_boundary_mismatches(game_feed: DataFrame) -> DataFrame:
    """Per (league, season): games, and games whose written date is not their New York day."""
    first = earliest(game_feed.where(F.col("date_start").isNotNull()), ["id"])
    flagged = first.select(
        "league", "season",
        (written_date("date_start") != new_york_day(instant("date_start"))).alias("differs"))
    return flagged.groupBy("league", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("differs"), 1)).alias("mismatched"))


def team_code_collisions(game_feed: DataFrame) -> DataFrame:
    """Team codes worn by two or more team ids."""
    sides = game_feed.select(
        "id", "league",
        F.explode(F.array(
            F.struct(F.col("teams_home_code").alias("code"), F.col("teams_home_id").alias("team_id")),
            F.struct(F.col("teams_visitors_code").alias("code"), F.col("teams_visitors_id").alias("team_id")),
        )).alias("side"))
    # Reduce to distinct appearances first so the distinct counts stay cheap.
    apps = sides.select(F.col("side.code").alias("team_code"), F.col("side.team_id").alias("team_id"),
                        "league", "id").where(F.col("team_code").isNotNull()).distinct()
    g = apps.groupBy("team_code").agg(
        F.countDistinct("team_id").alias("team_ids"),
        F.countDistinct("league").alias("leagues"),
        F.countDistinct("id").alias("games"))
    return g.where(F.col("team_ids") >= 2)


def ignored_box_corrections(team_box_feed: DataFrame) -> DataFrame:
    """Later team box deliveries whose first statistics block differs from the first delivery's."""
    stats = F.get(F.from_json(F.col("statistics"), STATISTICS_SCHEMA), 0)
    deliveries = team_box_feed.select("game_id", "team_code", "fetched_at", stats.alias("s")).dropDuplicates(
        ["game_id", "team_code", "fetched_at"])
    firsts = earliest(deliveries, ["game_id", "team_code"]).select(
        "game_id", "team_code", F.col("fetched_at").alias("first_fetched"), F.col("s").alias("f"))
    later = deliveries.join(firsts, ["game_id", "team_code"]).where(F.col("fetched_at") > F.col("first_fetched"))
    changed = F.concat_ws(",", *[
        F.when(~F.col("s")[name].eqNullSafe(F.col("f")[name]), F.lit(name)) for name in STAT_FIELDS])
    return later.select("game_id", "team_code", "first_fetched", F.col("fetched_at").alias("later_fetched"),
                        changed.alias("changed_fields")).where(F.col("changed_fields") != "")


def load_reconciliation(team_candidates: DataFrame, player_candidates: DataFrame) -> DataFrame:
    """Candidates, accepted and rejected rows per source and season."""
    both = team_candidates.select("source", "season", "reject_reason").unionByName(
        player_candidates.select("source", "season", "reject_reason"))
    return both.groupBy("source", "season").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count(F.when(F.col("reject_reason").isNull(), 1)).alias("accepted"),
        F.count(F.when(F.col("reject_reason").isNotNull(), 1)).alias("rejected"))
