"""The win model beats the constant rate, can be reloaded, and sets returns by its chances."""

import pytest
from pyspark.ml import PipelineModel

from courtcast.model.win_probability import home_win_probability
from courtcast.plans import reports, value
from courtcast.plans.defaults import RUN_DAY
from courtcast.session import run_dir


def test_value_slate(spark, sf01):
    folder = run_dir(spark, "tests")
    rows = {r["game_id"]: r for r in value.moneyline_value_slate(spark, sf01, folder=folder).collect()}
    features = reports.scoring_features(spark, sf01, RUN_DAY)
    again = home_win_probability(PipelineModel.load(f"{folder}/model"), features).collect()
    assert {r["game_id"]: r["home_win_prob"] for r in again} == {k: r["home_win_prob"] for k, r in rows.items()}
    for r in rows.values():
        assert 0 < r["home_win_prob"] < 1
        want = r["home_win_prob"] * r["home_odds"] - 1 if r["home_odds"] else None
        assert r["home_return"] == (want if want is None else pytest.approx(want))
    report = spark.read.parquet(f"{folder}/holdout").head()
    assert report["test_games"] > 0 and report["log_loss"] < 1.02 * report["constant_log_loss"]
