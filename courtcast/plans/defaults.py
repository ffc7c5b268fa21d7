"""Default run parameters of the daily jobs."""

import datetime as dt

# The day the daily run treats as today: games before it are played.
RUN_DAY = dt.date(2026, 1, 10)
# The season the training set is drawn from (seasons are named by their start year).
SEASON = 2025
# Newest matchups kept in the training set.
TRAIN_LIMIT = 1000
# Team form window and player trend windows, in games.
FORM_WINDOW = 5
SHORT_GAMES = 3
LONG_GAMES = 10
TREND_MONTHS = 3
# Graded games in the scorecard.
SCORECARD_GAMES = 100
# Bookmaker whose prices are stored with forecasts, and the odds poll used for a day.
BOOK = "Harbor Line"
ODDS_POLL_CUTOFF = "2026-01-10T14:00:00Z"
# Forecast period of the stored predictions.
FORECAST_FIRST_DAY = "2025-10-01"
# League used by the what-if and as-of reports.
FOCUS_LEAGUE = "premier"
# Days that a load with lookback reads again for finals that arrive late.
LOOKBACK_DAYS = 7
