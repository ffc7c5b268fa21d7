"""Team form kept current as team games are stored.

Reads ``team_games_log`` as a stream and keeps, per team code, the newest
games (by game_date, game_id) in Spark's state store with
``applyInPandasWithState``; state never exceeds the window per code. Every
micro-batch appends the changed codes' form to ``team_form_updates``; the
current form is the newest update per code.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from courtcast.operators.form import TEAM_FORM_COLUMNS
from courtcast.plans.store import TEAM_GAMES_SCHEMA, TableStore
from courtcast.streaming.sources import feed_stream, run

STATE_COLUMNS = ["game_date", "game_id", "points", "tot_reb", "fgm", "fga", "tpm", "tpa", "ftm", "fta", "assists"]
STATE_SCHEMA = ("game_date date, game_id long, points long, tot_reb long, fgm long, fga long, tpm long, "
                "tpa long, ftm long, fta long, assists long")
FORM_SCHEMA = ("team_code string, avg_points double, avg_tot_reb double, avg_fgm double, avg_fga double, "
               "avg_fgp double, avg_tpm double, avg_tpa double, avg_tpp double, avg_ftm double, avg_fta double, "
               "avg_ftp double, avg_assists double")


def _percent(made: int, attempted: int) -> float | None:
    """100 * made / attempted to two places, half away from zero, in exact integers."""
    if attempted == 0:
        return None
    return ((20000 * made + attempted) // (2 * attempted)) / 100.0


def form_of(rows: pd.DataFrame) -> dict:
    """Form over the given (at most window) rows, as team_form computes it."""
    total = {c: int(rows[c].sum()) for c in STATE_COLUMNS[2:]}
    n = len(rows)
    return {
        "avg_points": total["points"] / n, "avg_tot_reb": total["tot_reb"] / n,
        "avg_fgm": total["fgm"] / n, "avg_fga": total["fga"] / n, "avg_fgp": _percent(total["fgm"], total["fga"]),
        "avg_tpm": total["tpm"] / n, "avg_tpa": total["tpa"] / n, "avg_tpp": _percent(total["tpm"], total["tpa"]),
        "avg_ftm": total["ftm"] / n, "avg_fta": total["fta"] / n, "avg_ftp": _percent(total["ftm"], total["fta"]),
        "avg_assists": total["assists"] / n,
    }


def start_team_form(spark: SparkSession, store_root: str, checkpoint: str, window: int = 5,
                    available_now: bool = True):
    store = TableStore(spark, store_root)
    rows = feed_stream(spark, store.path("team_games_log"), TEAM_GAMES_SCHEMA).select("team_code", *STATE_COLUMNS)
    rows = rows.select("team_code", *[F.col(c).cast("long") if c not in ("game_date",) else F.col(c)
                                      for c in STATE_COLUMNS])
    form = rows.groupBy("team_code").applyInPandasWithState(
        _stateful(window), outputStructType=FORM_SCHEMA, stateStructType=_state_struct(),
        outputMode="update", timeoutConf=GroupStateTimeout.NoTimeout)

    def sink(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch appends the same rows again; readers keep one per code.
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(
            store.path("team_form_updates"))

    writer = form.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    return run(writer, available_now)


def _state_struct() -> str:
    return "rows array<struct<" + ", ".join(f"{c}:{t}" for c, t in (p.split(" ") for p in STATE_SCHEMA.split(", "))) + ">>"


def _stateful(window: int):
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        frames = [b[STATE_COLUMNS] for b in batches]
        if state.exists:
            (held,) = state.get
            frames.append(pd.DataFrame([tuple(r) for r in held], columns=STATE_COLUMNS))
        rows = pd.concat(frames, ignore_index=True).drop_duplicates("game_id")
        rows = rows.sort_values(["game_date", "game_id"], ascending=False).head(window)
        state.update(([tuple(r) for r in rows.itertuples(index=False, name=None)],))
        yield pd.DataFrame([{"team_code": key[0], **form_of(rows)}], columns=TEAM_FORM_COLUMNS)
    return update


def current_form(store: TableStore) -> DataFrame:
    """Newest form update per team code."""
    updates = store.spark.read.parquet(store.path("team_form_updates"))
    w = Window.partitionBy("team_code").orderBy(F.col("batch_id").desc())
    return (updates.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select(*TEAM_FORM_COLUMNS))
