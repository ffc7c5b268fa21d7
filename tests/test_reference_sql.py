"""Each job equals its reference SQL evaluated by DuckDB on the same tables."""

import pytest

from courtcast.plans import loads, reports
from courtcast.plans.reference_queries import REFERENCE_SQL
from tests.compare import assert_same_rows

JOBS = {
    "backfill_player_games": reports.backfill_player_rows,
    "full_matchup_history": reports.full_matchup_history,
    "quarantine_rejects": reports.quarantine_rejects,
    "rebuild_game_tables": loads.rebuild_game_tables,
    "lookback_game_load": loads.lookback_game_load,
    "repair_missing_odds": loads.repair_missing_odds,
    "learn_team_aliases": loads.learn_team_aliases,
    "advance_load_cursor": loads.advance_load_cursor,
}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, sf01, duck01, name):
    job = JOBS.get(name) or getattr(reports, name)
    got = job(spark, sf01)
    want = duck01.execute(REFERENCE_SQL[name]).fetchdf()
    assert list(want.columns) == got.columns
    assert_same_rows(got, want)
