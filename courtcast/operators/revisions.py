"""When the rows of the training history were stored, and when late games
changed the form behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEEK = 7


def matchup_revisions(team_games: DataFrame, window: int = 5) -> DataFrame:
    """``(game_id, added_on, revised_on, revisions)`` for every paired game.

    ``team_games`` carry ``run``, the day of the run that first saw each row. A
    row that arrives late enters the form of the next ``window - 1`` games that
    its team code had stored by then, and of no others, so only those are
    looked up; runs that change a game's form count once, whichever side.
    """
    # A missing code is one code, as in the form windows.
    code = F.coalesce(F.concat(F.lit("="), "team_code"), F.lit(""))
    rows = team_games.select("game_id", code.alias("code"), "game_date", "run", "is_home", "team_name")
    named = rows.where("team_name <> ''")
    pairs = named.groupBy("game_id").agg(F.max("run").alias("added_on"), F.count_distinct("is_home").alias("sides"))
    pairs = pairs.where("sides = 2").drop("sides")

    def week(day):
        return F.floor(F.unix_date(day) / WEEK)

    # Later games stored by the late row's run are dated no later than that run.
    late = rows.select(F.col("code"), F.col("game_id").alias("late_game"), F.col("game_date").alias("late_date"),
                       F.col("run").alias("late_run"), F.explode(F.sequence(week("game_date"), F.greatest(week("run"), week("game_date")))).alias("week"))
    stored = rows.select("code", "game_id", "game_date", "run", week("game_date").alias("week"))
    after = F.struct("game_date", "game_id") > F.struct("late_date", "late_game")
    following = late.join(stored, ["code", "week"]).where(after & (F.col("run") <= F.col("late_run")))
    nearest = Window.partitionBy("code", "late_game").orderBy("game_date", "game_id")
    following = following.withColumn("nth", F.row_number().over(nearest)).where(F.col("nth") < window)
    changes = (following.select("game_id", "late_run").join(pairs, "game_id").where(F.col("late_run") > F.col("added_on"))
               .groupBy("game_id").agg(F.max("late_run").alias("revised_on"), F.count_distinct("late_run").alias("revisions")))
    return pairs.join(changes, "game_id", "left").select("game_id", "added_on", "revised_on", F.coalesce("revisions", F.lit(0)).alias("revisions"))
