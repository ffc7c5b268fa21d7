"""Which jobs the reference SQL of :mod:`courtcast.plans.reference_sql` states."""

from courtcast.plans import reference_markets_sql as markets
from courtcast.plans import reference_sql as sql

REFERENCE_SQL = {
    "flatten_team_games": sql.FLATTEN_TEAM_GAMES_SQL,
    "team_form": sql.TEAM_FORM_SQL,
    "team_rolling_features": sql.TEAM_ROLLING_FEATURES_SQL,
    "matchup_training_set": sql.MATCHUP_TRAINING_SET_SQL,
    "full_matchup_history": sql.FULL_MATCHUP_HISTORY_SQL,
    "game_results": sql.GAME_RESULTS_SQL,
    "prediction_validation": sql.PREDICTION_VALIDATION_SQL,
    "validation_all_games": sql.VALIDATION_ALL_GAMES_SQL,
    "model_scorecard": sql.MODEL_SCORECARD_SQL,
    "flatten_player_games": sql.FLATTEN_PLAYER_GAMES_SQL,
    "backfill_player_games": sql.BACKFILL_PLAYER_GAMES_SQL,
    "player_game_log": sql.PLAYER_GAME_LOG_SQL,
    "player_trends": sql.PLAYER_TRENDS_SQL,
    "player_trends_all_games": sql.PLAYER_TRENDS_ALL_GAMES_SQL,
    "current_game_status": sql.CURRENT_GAME_STATUS_SQL,
    "eastern_day_slate": sql.EASTERN_DAY_SLATE_SQL,
    "team_code_collisions": sql.TEAM_CODE_COLLISIONS_SQL,
    "day_boundary_mismatches": sql.DAY_BOUNDARY_MISMATCHES_SQL,
    "odds_coverage_by_day": sql.ODDS_COVERAGE_BY_DAY_SQL,
    "team_recent_games": sql.TEAM_RECENT_GAMES_SQL,
    "scorecard_by_league_season": sql.SCORECARD_BY_LEAGUE_SEASON_SQL,
    "hit_rate_by_team": sql.HIT_RATE_BY_TEAM_SQL,
    "underdog_pick_summary": sql.UNDERDOG_PICK_SUMMARY_SQL,
    "moneyline_pick_returns": sql.MONEYLINE_PICK_RETURNS_SQL,
    "pending_player_games": sql.PENDING_PLAYER_GAMES_SQL,
    "unmatched_player_teams": sql.UNMATCHED_PLAYER_TEAMS_SQL,
    "player_latest_identity": sql.PLAYER_LATEST_IDENTITY_SQL,
    "quarantine_rejects": sql.QUARANTINE_REJECTS_SQL,
    "rebuild_game_tables": sql.REBUILD_GAME_TABLES_SQL,
    "point_in_time_team_features": sql.POINT_IN_TIME_TEAM_FEATURES_SQL,
    "moneyline_odds": sql.MONEYLINE_ODDS_SQL,
    "slate_with_odds": sql.SLATE_WITH_ODDS_SQL,
    "advance_load_cursor": sql.ADVANCE_LOAD_CURSOR_SQL,
    "unpredicted_games": sql.UNPREDICTED_GAMES_SQL,
    "late_final_snapshots": sql.LATE_FINAL_SNAPSHOTS_SQL,
    "team_form_as_of": sql.TEAM_FORM_AS_OF_SQL,
    "player_team_changes": sql.PLAYER_TEAM_CHANGES_SQL,
    "load_reconciliation": sql.LOAD_RECONCILIATION_SQL,
    "daily_scorecard_trend": sql.DAILY_SCORECARD_TREND_SQL,
    "ignored_box_corrections": sql.IGNORED_BOX_CORRECTIONS_SQL,
    "scoring_features": sql.SCORING_FEATURES_SQL,
    "unmatched_odds_events": sql.UNMATCHED_ODDS_EVENTS_SQL,
    "feed_duplicate_report": sql.FEED_DUPLICATE_REPORT_SQL,
    "forecast_calibration": sql.FORECAST_CALIBRATION_SQL,
    "lookback_game_load": sql.LOOKBACK_GAME_LOAD_SQL,
    "league_standings": sql.LEAGUE_STANDINGS_SQL,
    "league_form_drift": sql.LEAGUE_FORM_DRIFT_SQL,
    "player_season_averages": sql.PLAYER_SEASON_AVERAGES_SQL,
    "player_absence_effect": sql.PLAYER_ABSENCE_EFFECT_SQL,
    "repair_missing_odds": markets.REPAIRED_PREDICTIONS_SQL,
    "learn_team_aliases": markets.TEAM_ALIASES_SQL,
    "spread_total_returns": markets.SPREAD_TOTAL_RETURNS_SQL,
    "recovered_team_games": sql.RECOVERED_TEAM_GAMES_SQL,
    "latest_event_prices": sql.LATEST_EVENT_PRICES_SQL,
}

# Loads and streams whose stored result equals another job's result.
SAME_AS = {
    "recover_lost_team_games": "recovered_team_games",
    "load_finished_games": "flatten_team_games",
    "stream_latest_odds": "latest_event_prices",
}
