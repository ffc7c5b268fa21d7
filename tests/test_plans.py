"""Plan checks: no Python UDFs or cartesian products in the report plans,
group limits for top-N, and pushed-down scans."""

import pytest

from courtcast.plans import reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["team_form", "matchup_training_set", "player_trends", "prediction_validation",
                                  "team_form_as_of", "daily_scorecard_trend", "player_game_log",
                                  "feed_duplicate_report", "scorecard_by_league_season"])
def test_no_python_or_cartesian(spark, sf01, name):
    text = plan_text(getattr(reports, name)(spark, sf01))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plan contains {bad}"


def test_recent_games_use_group_limit(spark, sf01):
    assert "WindowGroupLimit" in plan_text(reports.team_form(spark, sf01))


def test_scan_reads_only_needed_columns(spark, sf01):
    df = reports.odds_coverage_by_day(spark, sf01)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "home_code" not in text.split("ReadSchema")[1].split("\n")[0]
