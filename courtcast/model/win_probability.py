"""Home-win probability: a logistic regression on what was known before a game."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.model.features import DATE_FEATURES, FORM_FEATURES, with_date_parts


def labelled_games(matchups: DataFrame) -> DataFrame:
    """Feature rows with ``home_won``; ties are left out. ``matchups`` must
    carry form from earlier games only."""
    rows = with_date_parts(matchups.where("home_plus_minus <> 0"))
    return rows.select("game_id", "home_code", "visitor_code", *DATE_FEATURES, *FORM_FEATURES,
                       (F.col("home_plus_minus") > 0).cast("double").alias("home_won"))


def fit_home_win(rows: DataFrame, penalty: float = 0.02) -> PipelineModel:
    """Codes unseen in training, and missing ones, share an indicator of their own."""
    return Pipeline(stages=[
        StringIndexer(inputCols=["home_code", "visitor_code"], outputCols=["home_idx", "visitor_idx"],
                      stringOrderType="alphabetAsc", handleInvalid="keep"),
        OneHotEncoder(inputCols=["home_idx", "visitor_idx"], outputCols=["home_vec", "visitor_vec"], dropLast=False),
        VectorAssembler(inputCols=DATE_FEATURES + ["home_vec", "visitor_vec"] + FORM_FEATURES, outputCol="features"),
        LogisticRegression(labelCol="home_won", regParam=penalty),
    ]).fit(rows.fillna(0.0, FORM_FEATURES))


def home_win_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with home_win_prob. A ratio of no attempts counts as 0."""
    scored = model.transform(rows.fillna(0.0, FORM_FEATURES))
    return scored.select(*rows.columns, vector_to_array("probability")[1].alias("home_win_prob"))


def log_loss_report(model: PipelineModel, train: DataFrame, test: DataFrame) -> DataFrame:
    """One row: held-out log loss of the model and of the constant home-win rate."""
    rate = train.agg(F.avg("home_won").alias("rate"))  # a single row

    def loss(p):
        return F.avg(-F.when(F.col("home_won") == 1, F.log(p)).otherwise(F.log(1 - p)))

    return home_win_probability(model, test).join(F.broadcast(rate)).agg(
        F.count("*").alias("test_games"), loss(F.col("home_win_prob")).alias("log_loss"),
        loss(F.col("rate")).alias("constant_log_loss"))
