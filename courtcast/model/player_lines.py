"""Forecasts of a player's points, rebounds and assists in their next game.

One linear regression per number, on the player's means over their last games.
:func:`form_after` gives those means as they stand after every game; training
sets each game against the row before it and scoring takes a player's newest
row, so both see the same figures and never the game's own.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TARGETS = ["points", "tot_reb", "assists"]
# Numbers of last games that means are taken over; the middle one is also the yardstick.
SPANS = (3, 10, 30)
YARDSTICK = 10
MEANS = [f"{stat}_{span}" for stat in ["minutes", *TARGETS] for span in SPANS]
# Share of the days, the latest ones, that the held-out error is measured on.
HELD_OUT = 0.2


def form_after(played: DataFrame) -> DataFrame:
    """Per played game (player_id, game_id, game_date and the numbers, null where
    unknown) the player's means up to and including it, and ``games`` so far.
    A mean of unknown numbers alone is 0."""
    history = Window.partitionBy("player_id").orderBy("game_date", "game_id")

    def mean(name: str):
        stat, span = name.rsplit("_", 1)
        known = F.avg(stat).over(history.rowsBetween(1 - int(span), 0))
        return F.coalesce(known, F.lit(0.0)).alias(name)

    return played.select("player_id", "game_id", "game_date", *TARGETS, F.row_number().over(history).cast("long").alias("games"),
                         *[mean(name) for name in MEANS])


def training_rows(after: DataFrame) -> DataFrame:
    """Each game's numbers with the player's means before it; first games have none."""
    history = Window.partitionBy("player_id").orderBy("game_date", "game_id")
    before = after.select("player_id", "game_id", "game_date", *TARGETS, F.lag(F.struct(*MEANS)).over(history).alias("before"))
    return before.where("before is not null").select("player_id", "game_id", "game_date", *TARGETS, "before.*")


def newest_form(after: DataFrame) -> DataFrame:
    """One row per player: the means after their newest game."""
    newest = F.max_by(F.struct("games", *MEANS), F.struct("game_date", "game_id")).alias("form")
    return after.groupBy("player_id").agg(newest).select("player_id", "form.*")


def fit(rows: DataFrame) -> PipelineModel | None:
    """One regression per number, over the rows where it is known; None where a
    number is known nowhere."""
    if any(n == 0 for n in rows.agg(*[F.count(t) for t in TARGETS]).first()):
        return None
    assembler = VectorAssembler(inputCols=MEANS, outputCol="means")
    assembled = assembler.transform(rows)
    # The means overlap, so a small penalty keeps the weights stable.
    models = [LinearRegression(featuresCol="means", labelCol=t, predictionCol=f"pred_{t}", regParam=0.01, solver="normal")
              .fit(assembled.where(F.col(t).isNotNull()).select("means", F.col(t).cast("double").alias(t))) for t in TARGETS]
    return PipelineModel([assembler, *models])


def predict(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """Adds ``pred_<number>``, at least 0. Without a model it is the mean over the last games."""
    if model is None:
        return rows.select("*", *[F.col(f"{t}_{YARDSTICK}").alias(f"pred_{t}") for t in TARGETS])
    return model.transform(rows).drop("means").withColumns({f"pred_{t}": F.greatest(f"pred_{t}", F.lit(0.0)) for t in TARGETS})


def held_out_error(rows: DataFrame) -> DataFrame:
    """Per number: the mean squared error on the latest days of a model fitted on
    the days before, and that of the player's mean over their last games."""
    cut = F.percentile_approx(F.unix_date("game_date"), 1 - HELD_OUT)
    last_day = rows.agg(cut.alias("cut")).first()["cut"]
    later = F.unix_date("game_date") > F.lit(last_day)
    scored = predict(fit(rows.where(~later)), rows.where(later))
    errors = [F.avg(F.pow(F.col(c) - F.col(t), 2)).alias(f"{kind}_{t}")
              for t in TARGETS for kind, c in (("model", f"pred_{t}"), ("mean", f"{t}_{YARDSTICK}"))]
    stack = ", ".join(f"'{t}', rows_{t}, model_{t}, mean_{t}" for t in TARGETS)
    return scored.agg(*[F.count(t).alias(f"rows_{t}") for t in TARGETS], *errors).selectExpr(
        f"stack({len(TARGETS)}, {stack}) AS (target, test_rows, mse, last_games_mse)")
