"""Streams restarted from their checkpoints after each landed chunk end with
exactly the batch results, and repeated files add nothing."""

import tempfile

from pyspark.sql import functions as F

from courtcast.operators import flatten
from courtcast.operators.odds import latest_event_prices
from courtcast.plans.store import TableStore
from courtcast.sources import read_table
from courtcast.streaming import odds as odds_stream, team_form


def land_in_chunks(spark, feeds, cut, step):
    """Land rows fetched before ``cut``, then the rest, then the first chunk again."""
    early = [(df.where(F.col(ts) < F.lit(cut).cast("timestamp")), path) for df, ts, path in feeds]
    late = [(df.where(F.col(ts) >= F.lit(cut).cast("timestamp")), path) for df, ts, path in feeds]
    for chunk in (early, late, early):
        for df, path in chunk:
            df.write.mode("append").parquet(path)
        step()


def finish(q):
    q.awaitTermination()
    assert q.exception() is None


def test_latest_odds_stream(spark, sf001):
    feed = read_table(spark, sf001, "odds_feed")
    root = tempfile.mkdtemp(prefix="courtcast-odds-")
    spark.createDataFrame([], feed.schema).write.parquet(f"{root}/land")

    def step():
        finish(odds_stream.start_latest_odds(spark, f"{root}/land", f"{root}/store", f"{root}/ck", feed.schema,
                                             "Harbor Line"))

    land_in_chunks(spark, [(feed, "polled_at", f"{root}/land")], "2025-06-01 00:00:00", step)
    got = odds_stream.current_prices(TableStore(spark, f"{root}/store"))
    want = latest_event_prices(feed, "Harbor Line")
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
