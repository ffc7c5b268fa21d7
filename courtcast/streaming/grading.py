"""Forecast grading kept current as results are stored.

Grades follow the training view: a forecast is graded against its game only
while that game is among the newest ``limit`` paired games of ``season``.
Each micro-batch of stored team rows (``team_games_log``) pairs the touched
games, merges them into the previous newest-``limit`` set (a table of at most
``limit`` rows, versioned by batch id) and re-grades only the forecasts whose
game entered or left that set. The current grades are the newest update per
forecast, ungraded forecasts falling back to their own prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtcast.functions.grading import hit_label, winner
from courtcast.operators.snapshots import first_per_key
from courtcast.plans.store import TEAM_GAMES_SCHEMA, TableStore, read_folder
from courtcast.streaming.game_load import stage_batch
from courtcast.streaming.sources import feed_stream, run

PAIR_SCHEMA = T.StructType([
    T.StructField("game_id", T.LongType()), T.StructField("game_date", T.DateType()),
    T.StructField("a_home_code", T.StringType()), T.StructField("a_visitor_code", T.StringType()),
    T.StructField("a_home_plus_minus", T.IntegerType()),
])
GRADE_COLUMNS = ["game_id", "predicted_winner", "actual_winner", "correct_winner"]
GRADES_SCHEMA = T.StructType([T.StructField("game_id", T.LongType()), *[T.StructField(c, T.StringType()) for c in GRADE_COLUMNS[1:]],
                              T.StructField("batch_id", T.LongType())])


def pairs_of(team_games: DataFrame, season: int) -> DataFrame:
    """(game, date, codes, home margin) of paired games of ``season`` (both names non-empty)."""
    named = team_games.where(F.col("team_name") != "")
    home = named.where(F.col("is_home") == 1).select(
        "game_id", "game_date", "season", F.col("team_code").alias("a_home_code"),
        F.col("plus_minus").alias("a_home_plus_minus"))
    visitor = named.where(F.col("is_home") == 0).select("game_id", F.col("team_code").alias("a_visitor_code"))
    return home.join(visitor, "game_id").where(F.col("season") == season).select(*PAIR_SCHEMA.fieldNames())


def grade(predictions: DataFrame, actuals: DataFrame) -> DataFrame:
    j = predictions.join(actuals, "game_id", "left")
    predicted = winner(F.col("home_plus_minus"), F.col("home_code"), F.col("visitor_code"))
    actual = winner(F.col("a_home_plus_minus"), F.col("a_home_code"), F.col("a_visitor_code"))
    return j.select("game_id", predicted.alias("predicted_winner"), actual.alias("actual_winner"),
                    hit_label(predicted, actual).alias("correct_winner"))


class Grading:
    def __init__(self, store: TableStore, predictions: DataFrame, season: int, limit: int):
        self.store = store
        self.predictions = predictions
        self.season = season
        self.limit = limit

    def previous_top(self, batch_id: int) -> DataFrame:
        schema = T.StructType(PAIR_SCHEMA.fields + [T.StructField("batch", T.LongType())])
        tops = read_folder(self.store.spark, self.store.path("graded_top"), schema)
        tops = tops.where(F.col("batch") < batch_id)
        last = tops.agg(F.max("batch").alias("batch"))
        # Every attempt of a batch holds the same rows; keep one copy per game.
        return tops.join(last, "batch").select(*PAIR_SCHEMA.fieldNames()).dropDuplicates(["game_id"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        touched = batch.select("game_id").distinct()
        new_pairs = pairs_of(store.stored_team_games(touched), self.season)
        before = self.previous_top(batch_id)
        merged = before.unionByName(new_pairs).dropDuplicates(["game_id"])
        top = merged.orderBy(F.col("game_date").desc(), F.col("game_id").desc()).limit(self.limit)
        after = stage_batch(top, f"{store.path('graded_top')}/batch={batch_id}").select(*PAIR_SCHEMA.fieldNames())
        entered = after.select("game_id").join(before.select("game_id"), "game_id", "left_anti")
        left = before.select("game_id").join(after.select("game_id"), "game_id", "left_anti")
        changed = entered.unionByName(left)
        forecasts = self.predictions.join(changed, "game_id", "left_semi")
        grade(forecasts, after).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(
            store.path("grade_updates"))


def start_grading(spark: SparkSession, store_root: str, predictions: DataFrame, checkpoint: str,
                  season: int = 2025, limit: int = 1000, available_now: bool = True):
    store = TableStore(spark, store_root)
    rows = feed_stream(spark, store.path("team_games_log"), TEAM_GAMES_SCHEMA).select("game_id")
    writer = rows.writeStream.foreachBatch(Grading(store, predictions, season, limit)).option(
        "checkpointLocation", checkpoint)
    return run(writer, available_now)


def current_grades(store: TableStore, predictions: DataFrame) -> DataFrame:
    """Newest grade per forecast; forecasts never graded carry no actual winner."""
    updates = read_folder(store.spark, store.path("grade_updates"), GRADES_SCHEMA)
    latest = first_per_key(updates, ["game_id"], [F.col("batch_id").desc()]).select(*GRADE_COLUMNS)
    ungraded = grade(predictions.join(latest.select("game_id"), "game_id", "left_anti"),
                     store.spark.createDataFrame([], PAIR_SCHEMA))
    return latest.unionByName(ungraded)
