"""Latest bookmaker prices per betting event as odds polls stream in.

Prices are extracted per row, then a streaming aggregation keeps, per event
id, the row with the greatest ``polled_at`` (Spark's state store holds one
small row per event). Updated events are appended per micro-batch to
``event_price_updates``; the current prices are the newest update per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtcast.operators.odds import align_name, book_prices
from courtcast.plans.store import TableStore
from courtcast.streaming.sources import feed_stream, run

PRICE_COLUMNS = ["event_id", "last_poll", "home_team", "away_team", "home_price", "away_price"]


def start_latest_odds(spark: SparkSession, odds_dir: str, store_root: str, checkpoint: str,
                      odds_schema: T.StructType, book: str, available_now: bool = True):
    store = TableStore(spark, store_root)
    polls = book_prices(feed_stream(spark, odds_dir, odds_schema), book)
    latest = polls.groupBy(F.col("id").alias("event_id")).agg(
        F.max_by(F.struct(F.col("polled_at").alias("last_poll"), "has_book", "home_team", "away_team",
                          "home_price", "away_price"), F.col("polled_at")).alias("s"))
    rows = latest.select("event_id", "s.*")

    def sink(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch appends the same rows again; readers keep one per event.
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(
            store.path("event_price_updates"))

    writer = rows.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    return run(writer, available_now)


def current_prices(store: TableStore) -> DataFrame:
    """Newest state per event; events whose latest poll lacks the book are absent."""
    updates = store.spark.read.parquet(store.path("event_price_updates"))
    w = Window.partitionBy("event_id").orderBy(F.col("batch_id").desc())
    latest = updates.withColumn("_rn", F.row_number().over(w)).where((F.col("_rn") == 1) & F.col("has_book"))
    return latest.select("event_id", "last_poll", align_name(F.col("home_team")).alias("home_team"),
                         align_name(F.col("away_team")).alias("away_team"), "home_price", "away_price")
