"""Reference SQL (DuckDB dialect) for the jobs on odds polls: prices of all
polls, repaired forecasts, learnt team names, and spread and total bets."""

from courtcast.plans.reference_sql import GAME_RESULTS_CTE, TEAM_CANDIDATES_CTE, _ny_day

# Odds rows with the first bookmaker of the wanted title, names as the games feed writes them.
BOOK_CTE = f"""books AS (
  SELECT id, polled_at, commence_time, home_team, away_team, {_ny_day('commence_time')} AS day,
    regexp_replace(home_team, '^Port Halden ', 'PH ') AS home_name, regexp_replace(away_team, '^Port Halden ', 'PH ') AS visitor_name,
    list_filter(CAST(json_extract(bookmakers, '$[*]') AS JSON[]), lambda b: json_extract_string(b, '$.title') = 'Harbor Line')[1] AS book
  FROM (SELECT DISTINCT * FROM odds_feed)),
offers AS (
  SELECT *, CAST(json_extract(book, '$.markets[0].outcomes[*]') AS JSON[]) AS first_market,
    CAST(json_extract(list_filter(CAST(json_extract(book, '$.markets[*]') AS JSON[]), lambda m: json_extract_string(m, '$.key') = 'spreads')[1],
      '$.outcomes[*]') AS JSON[]) AS spreads,
    CAST(json_extract(list_filter(CAST(json_extract(book, '$.markets[*]') AS JSON[]), lambda m: json_extract_string(m, '$.key') = 'totals')[1],
      '$.outcomes[*]') AS JSON[]) AS totals
  FROM books WHERE book IS NOT NULL)"""


def _outcome(market: str, name: str, field: str) -> str:
    return (f"CAST(json_extract(list_filter({market}, lambda o: json_extract_string(o, '$.name') = {name})[1], '$.{field}') AS DOUBLE)")


ODDS_PRICES_SQL = f"""WITH {BOOK_CTE}
SELECT id AS event_id, polled_at, timezone('UTC', TRY_CAST(commence_time AS TIMESTAMPTZ)) AS commence_utc,
  home_name AS home_team, visitor_name AS away_team,
  {_outcome('first_market', 'home_team', 'price')} AS home_price, {_outcome('first_market', 'away_team', 'price')} AS away_price
FROM offers"""

# The newest poll of a forecast's game by 14:00 UTC on the forecast's day.
AT_FORECAST_CTE = f"""{BOOK_CTE},
games AS (
  SELECT id AS game_id, {_ny_day('date_start')} AS day, teams_home_name AS home_name, teams_visitors_name AS visitor_name
  FROM game_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
seen AS (
  SELECT p.*, o.* EXCLUDE (day, home_name, visitor_name)
  FROM predictions p JOIN games USING (game_id) JOIN offers o USING (day, home_name, visitor_name)
  WHERE o.polled_at <= timezone('UTC', CAST(p.prediction_date AS TIMESTAMP) + INTERVAL 14 HOURS)
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY polled_at DESC, id) = 1)"""

REPAIRED_PREDICTIONS_SQL = f"""WITH {AT_FORECAST_CTE},
found AS (
  SELECT game_id, {_outcome('first_market', 'home_team', 'price')} AS h, {_outcome('first_market', 'away_team', 'price')} AS v FROM seen)
SELECT p.* REPLACE (CASE WHEN home_odds = 0 THEN coalesce(h, 0) ELSE home_odds END AS home_odds,
                    CASE WHEN visitor_odds = 0 THEN coalesce(v, 0) ELSE visitor_odds END AS visitor_odds),
  CAST(home_odds = 0 AND h IS NOT NULL AS INT) + CAST(visitor_odds = 0 AND v IS NOT NULL AS INT) AS filled
FROM predictions p LEFT JOIN found USING (game_id)"""

SPREAD_TOTAL_RETURNS_SQL = f"""WITH {TEAM_CANDIDATES_CTE},
{GAME_RESULTS_CTE},
{AT_FORECAST_CTE},
edges AS (
  SELECT game_id, 'spreads' AS market, 'home' AS pick, 0 AS nth, {_outcome('spreads', 'home_team', 'point')} AS point,
    {_outcome('spreads', 'home_team', 'price')} AS price, home_plus_minus AS forecast, 1 AS side FROM seen
  UNION ALL
  SELECT game_id, 'spreads', 'visitor', 1, {_outcome('spreads', 'away_team', 'point')}, {_outcome('spreads', 'away_team', 'price')},
    home_plus_minus, -1 FROM seen
  UNION ALL
  SELECT game_id, 'totals', 'Over', 0, -{_outcome('totals', "'Over'", 'point')}, {_outcome('totals', "'Over'", 'price')}, total_points, 1 FROM seen
  UNION ALL
  SELECT game_id, 'totals', 'Under', 1, {_outcome('totals', "'Under'", 'point')}, {_outcome('totals', "'Under'", 'price')}, total_points, -1 FROM seen),
picks AS (
  SELECT * FROM edges
  QUALIFY count(point + price) OVER (PARTITION BY game_id, market) = 2
    AND row_number() OVER (PARTITION BY game_id, market ORDER BY side * forecast + point DESC, nth) = 1),
settled AS (
  SELECT picks.*, side * CASE market WHEN 'spreads' THEN r.home_plus_minus ELSE r.home_points + r.visitor_points END + point AS edge
  FROM picks LEFT JOIN results r USING (game_id))
SELECT game_id, market, pick, CASE pick WHEN 'Over' THEN -point ELSE point END AS point, price,
  CASE WHEN edge > 0 THEN 'WIN' WHEN edge < 0 THEN 'LOSS' WHEN edge = 0 THEN 'PUSH' END AS result,
  CASE WHEN edge > 0 THEN price - 1 WHEN edge < 0 THEN -1.0 WHEN edge = 0 THEN 0.0 END AS profit
FROM settled"""

TEAM_ALIASES_SQL = f"""WITH games AS (
  SELECT league, {_ny_day('date_start')} AS day, trim(teams_home_name) AS home, trim(teams_visitors_name) AS visitor
  FROM game_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
known AS (SELECT league, home AS name FROM games UNION SELECT league, visitor FROM games),
events AS (
  SELECT DISTINCT replace(sport_key, 'basketball_', '') AS league, {_ny_day('commence_time')} AS day, id,
    trim(home_team) AS home, trim(away_team) AS visitor FROM odds_feed),
unknown AS (
  SELECT league, day, id, home AS odds_name, 'home' AS side, visitor AS other FROM events
  UNION ALL SELECT league, day, id, visitor, 'visitor', home FROM events),
named AS (SELECT u.* FROM unknown u ANTI JOIN known k ON u.league = k.league AND u.odds_name = k.name WHERE odds_name <> ''),
backed AS (
  SELECT n.league, n.odds_name, CASE side WHEN 'home' THEN g.home ELSE g.visitor END AS games_name, count(DISTINCT n.id) AS support
  FROM named n JOIN games g ON n.league = g.league AND n.day = g.day AND n.other = CASE side WHEN 'home' THEN g.visitor ELSE g.home END
  GROUP BY 1, 2, 3 HAVING games_name <> ''),
best AS (
  SELECT *, count(*) OVER (PARTITION BY league, odds_name, support) AS equals FROM backed
  QUALIFY rank() OVER (PARTITION BY league, odds_name ORDER BY support DESC) = 1),
totals AS (SELECT league, odds_name, count(DISTINCT id) AS events FROM named GROUP BY ALL)
SELECT t.league, t.odds_name, events, games_name, coalesce(support, 0) AS support
FROM totals t LEFT JOIN best b ON t.league = b.league AND t.odds_name = b.odds_name AND equals = 1 AND 2 * support > events"""
