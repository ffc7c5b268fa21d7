"""Reference SQL (DuckDB dialect) stating what several jobs return, over the
landed tables registered as views under their own names. Tests run each
statement in DuckDB and compare it with the Spark job's result.

The statements are written from the definitions of the results, not from the
Spark code: windows and joins are spelled out directly.
"""

from __future__ import annotations

from courtcast.operators.flatten import PLAYER_STATS, TEAM_STATS

RUN_DAY = "2026-01-10"
NY = "'America/New_York'"


def _ny_day(text: str) -> str:
    return f"CAST(timezone({NY}, TRY_CAST({text} AS TIMESTAMPTZ)) AS DATE)"


def _bad(x: str, kind: str) -> str:
    """Text present but not a number of the kind."""
    if kind == "int":
        return f"({x} IS NOT NULL AND NOT regexp_full_match(trim({x}), '[+-]?[0-9]+'))"
    return f"({x} IS NOT NULL AND TRY_CAST({x} AS DOUBLE) IS NULL)"


def _val(x: str, kind: str) -> str:
    if kind == "int":
        return (f"CASE WHEN {x} IS NULL THEN 0 WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') "
                f"THEN CAST(trim({x}) AS INTEGER) END")
    return f"CASE WHEN {x} IS NULL THEN 0.0 ELSE TRY_CAST({x} AS DOUBLE) END"


def _first_bad(values: list[tuple[str, str]]) -> str:
    return "COALESCE(" + ", ".join(f"CASE WHEN {_bad(x, k)} THEN {x} END" for x, k in values) + ")"


_STAT_EXTRACT = ",\n".join(f"    json_extract_string(b.statistics, '$[0].{f}') AS s_{f}" for _, f, _ in TEAM_STATS)
_TEAM_NUMBERS = [("pts", "int")] + [(f"s_{f}", k) for _, f, k in TEAM_STATS]
_LS_BAD = " OR ".join(_bad(f"ls[{i}]", "int") for i in range(1, 5))

# Candidate team rows of finished games before the run day, with their reject reason.
TEAM_CANDIDATES_CTE = f"""
fin AS (
  SELECT * FROM (
    SELECT g.*, row_number() OVER (PARTITION BY id ORDER BY fetched_at) AS rn
    FROM game_feed g WHERE status_long = 'Finished') t
  WHERE rn = 1 AND {_ny_day('date_start')} < DATE '{RUN_DAY}'
),
box AS (
  SELECT * FROM (
    SELECT b.*, row_number() OVER (PARTITION BY game_id, team_code ORDER BY fetched_at, team_id) AS rn
    FROM team_box_feed b) t
  WHERE rn = 1
),
raw AS (
  SELECT b.game_id, f.league, f.season, TRY_CAST(substr(f.date_start, 1, 10) AS DATE) AS game_date,
    b.team_name, b.team_code,
    CASE WHEN b.team_id = f.teams_home_id THEN 1 ELSE 0 END AS is_home,
    CASE WHEN b.team_id = f.teams_home_id THEN f.scores_home_points ELSE f.scores_visitors_points END AS pts,
    CASE WHEN b.team_id = f.teams_home_id THEN f.scores_home_linescore ELSE f.scores_visitors_linescore END AS ls,
    b.statistics,
    COALESCE(json_array_length(b.statistics), 0) AS n_stats,
{_STAT_EXTRACT}
  FROM box b JOIN fin f ON b.game_id = f.id
),
team_cand AS (
  SELECT *,
    CASE WHEN COALESCE(len(ls), 0) < 4 OR {_LS_BAD} THEN 'linescore'
         WHEN n_stats < 1 THEN 'no_statistics'
         WHEN team_name IS NULL THEN 'null_name'
         WHEN {_first_bad(_TEAM_NUMBERS)} IS NOT NULL THEN 'bad_number' END AS reject_reason,
    CASE WHEN COALESCE(len(ls), 0) < 4 OR {_LS_BAD} THEN CAST(to_json(ls) AS VARCHAR)
         WHEN n_stats < 1 THEN statistics
         WHEN team_name IS NULL THEN NULL
         ELSE {_first_bad(_TEAM_NUMBERS)} END AS payload
  FROM raw
),
team_games AS (
  SELECT game_id, league, season, game_date, team_name, team_code, is_home,
    {_val('pts', 'int')} AS points,
    {', '.join(f"{_val(f'ls[{i}]', 'int')} AS q{i}" for i in range(1, 5))},
    {', '.join(f"{_val(f's_{f}', k)} AS {name}" for name, f, k in TEAM_STATS)}
  FROM team_cand WHERE reject_reason IS NULL
)"""

FLATTEN_TEAM_GAMES_SQL = f"WITH {TEAM_CANDIDATES_CTE}\nSELECT * FROM team_games"

def _rate(num: str, den: str) -> str:
    return f"CASE WHEN {den} = 0 THEN NULL ELSE CAST((20000 * {num} + {den}) // (2 * {den}) AS DOUBLE) / 100 END"


TEAM_FORM_SQL = f"""WITH {TEAM_CANDIDATES_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY team_code ORDER BY game_date DESC, game_id DESC) AS rk
  FROM team_games)
SELECT team_code,
  AVG(points) AS avg_points, AVG(tot_reb) AS avg_tot_reb, AVG(fgm) AS avg_fgm, AVG(fga) AS avg_fga,
  {_rate('SUM(fgm)', 'SUM(fga)')} AS avg_fgp,
  AVG(tpm) AS avg_tpm, AVG(tpa) AS avg_tpa,
  {_rate('SUM(tpm)', 'SUM(tpa)')} AS avg_tpp,
  AVG(ftm) AS avg_ftm, AVG(fta) AS avg_fta,
  {_rate('SUM(ftm)', 'SUM(fta)')} AS avg_ftp,
  AVG(assists) AS avg_assists
FROM ranked WHERE rk <= 5 GROUP BY team_code"""

_ROLL = "OVER (PARTITION BY team_code ORDER BY game_date, game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"
ROLLING_CTE = f"""rolled AS (
  SELECT game_id, team_code, game_date,
    AVG(tot_reb) {_ROLL} AS avg_tot_reb, AVG(fgm) {_ROLL} AS avg_fgm, AVG(fga) {_ROLL} AS avg_fga,
    SUM(fgm) {_ROLL} / NULLIF(SUM(fga) {_ROLL}, 0) AS avg_fgp,
    AVG(tpm) {_ROLL} AS avg_tpm, AVG(tpa) {_ROLL} AS avg_tpa,
    SUM(tpm) {_ROLL} / NULLIF(SUM(tpa) {_ROLL}, 0) AS avg_tpp,
    AVG(ftm) {_ROLL} AS avg_ftm, AVG(fta) {_ROLL} AS avg_fta,
    SUM(ftm) {_ROLL} / NULLIF(SUM(fta) {_ROLL}, 0) AS avg_ftp,
    AVG(assists) {_ROLL} AS avg_assists
  FROM team_games)"""

TEAM_ROLLING_FEATURES_SQL = f"WITH {TEAM_CANDIDATES_CTE},\n{ROLLING_CTE}\nSELECT * FROM rolled"

_BOX = ["fgm", "fga", "fgp", "ftm", "fta", "ftp", "tpm", "tpa", "tpp", "tot_reb", "assists", "steals",
        "turnovers", "blocks"]
_AVG = ["tot_reb", "fgm", "fga", "fgp", "tpm", "tpa", "tpp", "ftm", "fta", "ftp", "assists"]


def _pairs_cte(season_filter: str, limit: str) -> str:
    cols = ",\n    ".join(
        [f"h.{c} AS home_{c}" for c in _BOX] + [f"v.{c} AS visitor_{c}" for c in _BOX]
        + [f"hr.avg_{c} AS home_avg_{c}" for c in _AVG] + [f"vr.avg_{c} AS visitor_avg_{c}" for c in _AVG])
    return f"""pairs AS (
  SELECT h.game_id, h.game_date, h.team_code AS home_code, v.team_code AS visitor_code,
    h.points AS home_points, v.points AS visitor_points, h.points + v.points AS total_points,
    h.plus_minus AS home_plus_minus, v.plus_minus AS visitor_plus_minus, h.season AS home_season,
    {cols}
  FROM team_games h
  JOIN team_games v ON h.game_id = v.game_id AND h.is_home = 1 AND v.is_home = 0
  JOIN rolled hr ON hr.game_id = h.game_id AND hr.team_code = h.team_code
  JOIN rolled vr ON vr.game_id = v.game_id AND vr.team_code = v.team_code
  WHERE h.team_name <> '' AND v.team_name <> '' {season_filter}
  ORDER BY h.game_date DESC, h.game_id DESC {limit}
)"""


MATCHUP_CTE = _pairs_cte("AND h.season = 2025", "LIMIT 1000")
MATCHUP_TRAINING_SET_SQL = (f"WITH {TEAM_CANDIDATES_CTE},\n{ROLLING_CTE},\n{MATCHUP_CTE}\n"
                            "SELECT * EXCLUDE (home_season) FROM pairs")
FULL_MATCHUP_HISTORY_SQL = (f"WITH {TEAM_CANDIDATES_CTE},\n{ROLLING_CTE},\n{_pairs_cte('', '')}\n"
                            "SELECT * EXCLUDE (home_season) FROM pairs")

GAME_RESULTS_CTE = """results AS (
  SELECT game_id,
    MAX(CASE WHEN is_home = 1 THEN league END) AS league,
    MAX(CASE WHEN is_home = 1 THEN season END) AS season,
    MAX(CASE WHEN is_home = 1 THEN game_date END) AS game_date,
    MAX(CASE WHEN is_home = 1 THEN team_code END) AS home_code,
    MAX(CASE WHEN is_home = 0 THEN team_code END) AS visitor_code,
    MAX(CASE WHEN is_home = 1 THEN points END) AS home_points,
    MAX(CASE WHEN is_home = 0 THEN points END) AS visitor_points,
    MAX(CASE WHEN is_home = 1 THEN plus_minus END) AS home_plus_minus
  FROM team_games GROUP BY game_id
  HAVING SUM(CASE WHEN is_home = 1 THEN 1 ELSE 0 END) = 1 AND SUM(CASE WHEN is_home = 0 THEN 1 ELSE 0 END) = 1
)"""


def _winner(pm: str, home: str, visitor: str) -> str:
    return f"CASE WHEN {pm} = 0 THEN 'TIE' WHEN {pm} > 0 THEN {home} WHEN {pm} < 0 THEN {visitor} END"


GAME_RESULTS_SQL = f"""WITH {TEAM_CANDIDATES_CTE},
{GAME_RESULTS_CTE}
SELECT *, {_winner('home_plus_minus', 'home_code', 'visitor_code')} AS winner FROM results"""

_UNDERDOG = ("CASE WHEN (p.home_points > p.visitor_points AND p.home_odds > p.visitor_odds) OR "
             "(p.visitor_points > p.home_points AND p.visitor_odds > p.home_odds) THEN 1 ELSE 0 END")


def _validation(actuals: str) -> str:
    pw = _winner("p.home_plus_minus", "p.home_code", "p.visitor_code")
    aw = _winner("a.home_plus_minus", "a.home_code", "a.visitor_code")
    return f"""validation AS (
  SELECT p.game_id, p.prediction_date, p.home_code, p.visitor_code,
    {pw} AS predicted_winner, {aw} AS actual_winner,
    CASE WHEN ({pw}) = ({aw}) THEN 'HIT' ELSE '' END AS correct_winner,
    p.home_points AS predicted_home_points, a.home_points AS actual_home_points,
    p.visitor_points AS predicted_visitor_points, a.visitor_points AS actual_visitor_points,
    p.home_plus_minus AS predicted_plus_minus, a.home_plus_minus AS actual_plus_minus,
    p.total_points AS predicted_total_points, a.total_points AS actual_total_points,
    a.total_points - p.total_points AS total_points_diff,
    p.home_odds, p.visitor_odds, {_UNDERDOG} AS underdog_pick
  FROM predictions p LEFT JOIN {actuals} a ON p.game_id = a.game_id
)"""


PREDICTION_VALIDATION_SQL = (f"WITH {TEAM_CANDIDATES_CTE},\n{ROLLING_CTE},\n{MATCHUP_CTE},\n"
                             f"{_validation('pairs')}\nSELECT * FROM validation")
VALIDATION_ALL_GAMES_SQL = (f"WITH {TEAM_CANDIDATES_CTE},\n{GAME_RESULTS_CTE},\n"
                            "res AS (SELECT *, home_points + visitor_points AS total_points FROM results),\n"
                            f"{_validation('res')}\nSELECT * FROM validation")

MODEL_SCORECARD_SQL = f"""WITH {TEAM_CANDIDATES_CTE},
{ROLLING_CTE},
{MATCHUP_CTE},
{_validation('pairs')},
graded AS (
  SELECT * FROM validation WHERE actual_winner IS NOT NULL
  ORDER BY prediction_date DESC, game_id DESC LIMIT 100
),
m AS (
  SELECT
    ROUND(SQRT(AVG(POW(predicted_home_points - actual_home_points, 2))), 2) AS m0,
    ROUND(SQRT(AVG(POW(predicted_visitor_points - actual_visitor_points, 2))), 2) AS m1,
    ROUND(SQRT(AVG(POW(predicted_total_points - actual_total_points, 2))), 2) AS m2,
    ROUND(SQRT(AVG(POW(predicted_plus_minus - actual_plus_minus, 2))), 2) AS m3,
    {_rate('SUM(CASE WHEN predicted_winner <> actual_winner THEN 1 ELSE 0 END)', 'COUNT(*)')} AS m4
  FROM graded
)
SELECT 'RMSE homePoints' AS metric, m0 AS value FROM m
UNION ALL SELECT 'RMSE visitorPoints', m1 FROM m
UNION ALL SELECT 'RMSE TotalPoints', m2 FROM m
UNION ALL SELECT 'RMSE PlusMinus', m3 FROM m
UNION ALL SELECT 'Winner Misclassification Rate', m4 FROM m"""

_PLAYER_NUMBERS = [(f, k) for _, f, k in PLAYER_STATS]
PLAYER_CANDIDATES_CTE = f"""lines AS (
  SELECT * FROM (
    SELECT l.*, row_number() OVER (PARTITION BY game_id, player_id ORDER BY fetched_at) AS rn
    FROM player_box_feed l) t WHERE rn = 1
),
player_cand AS (
  SELECT *,
    CASE WHEN {_first_bad(_PLAYER_NUMBERS)} IS NOT NULL THEN 'bad_number'
         WHEN {_bad('"min"', 'int')} THEN 'bad_minutes' END AS reject_reason,
    CASE WHEN {_first_bad(_PLAYER_NUMBERS)} IS NOT NULL THEN {_first_bad(_PLAYER_NUMBERS)}
         WHEN {_bad('"min"', 'int')} THEN "min" END AS payload
  FROM lines
)"""


def _player_rows(season: str) -> str:
    stats = ", ".join(f"{_val(f, k)} AS {name}" for name, f, k in PLAYER_STATS)
    return (f"SELECT player_id, game_id, {season} AS season, player_firstname AS first_name, "
            f"player_lastname AS last_name, team_name, team_code, {_val('\"min\"', 'int')} AS minutes, {stats}")


FLATTEN_PLAYER_GAMES_SQL = (f"WITH {PLAYER_CANDIDATES_CTE}\n{_player_rows('season')}\n"
                            "FROM player_cand WHERE reject_reason IS NULL")

BACKFILL_CTE = f"""{PLAYER_CANDIDATES_CTE},
stored AS (SELECT game_id, MAX(season) AS stored_season FROM team_games GROUP BY game_id),
player_games AS (
  {_player_rows('s.stored_season')}
  FROM player_cand c JOIN stored s USING (game_id) WHERE c.reject_reason IS NULL
)"""

BACKFILL_PLAYER_GAMES_SQL = f"WITH {TEAM_CANDIDATES_CTE},\n{BACKFILL_CTE}\nSELECT * FROM player_games"

PLAYER_GAME_LOG_SQL = f"""WITH {TEAM_CANDIDATES_CTE},
{BACKFILL_CTE}
SELECT p.game_id, t.game_date, p.team_code, t.team_code AS opp_team, p.first_name, p.last_name, p.minutes,
  p.points, p.tpm, p.tpp, p.fgm, p.fgp, p.ftm, p.ftp, p.tot_reb, p.assists, p.steals, p.blocks,
  p.points + p.tot_reb + p.assists AS pra, p.points + p.assists AS pa, p.points + p.tot_reb AS pr,
  p.tot_reb + p.assists AS ra
FROM player_games p JOIN team_games t ON p.game_id = t.game_id AND p.team_code <> t.team_code"""


def _trend_sql(dated: str) -> str:
    measures = [("pts", "points"), ("tpm", "tpm"), ("reb", "tot_reb"), ("ast", "assists"),
                ("pra", "points + tot_reb + assists"), ("pr", "points + tot_reb"), ("pa", "points + assists"),
                ("ra", "tot_reb + assists"), ("minutes", "minutes")]
    aggs, outs = [], []
    for name, expr in measures:
        aggs.append(f"SUM({expr}) AS l_{name}, SUM(CASE WHEN rk <= 3 THEN {expr} END) AS s_{name}")
        short = f"CAST((200 * s_{name} + n_short) // (2 * n_short) AS DOUBLE)"
        long = f"CAST((200 * l_{name} + n_long) // (2 * n_long) AS DOUBLE)"
        outs.append(f"{short} / 100 AS avg_{name}_short, {long} / 100 AS avg_{name}_long")
        if name in ("pts", "tpm", "reb", "ast"):
            outs.append(f"({short} - {long}) / 100 AS {name}_change")
    return f"""dated AS (
  SELECT p.*, d.game_date FROM player_games p JOIN {dated} d ON p.game_id = d.game_id
  WHERE d.game_date > DATE '2025-10-10'
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY game_date DESC, game_id DESC) AS rk FROM dated
),
agg AS (
  SELECT player_id, COUNT(*) AS n_long, SUM(CASE WHEN rk <= 3 THEN 1 ELSE 0 END) AS n_short,
    {', '.join(aggs)}
  FROM ranked WHERE rk <= 10 GROUP BY player_id
)
SELECT a.player_id, r.team_name, r.team_code, r.first_name, r.last_name, {', '.join(outs)}
FROM agg a JOIN ranked r ON a.player_id = r.player_id AND r.rk = 1"""


PLAYER_TRENDS_SQL = (f"WITH {TEAM_CANDIDATES_CTE},\n{ROLLING_CTE},\n{MATCHUP_CTE},\n{BACKFILL_CTE},\n"
                     f"{_trend_sql('pairs')}")
PLAYER_TRENDS_ALL_GAMES_SQL = (f"WITH {TEAM_CANDIDATES_CTE},\n{GAME_RESULTS_CTE},\n{BACKFILL_CTE},\n"
                               f"{_trend_sql('results')}")

_LATEST = """latest AS (
  SELECT * FROM (
    SELECT g.*, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM game_feed g) t
  WHERE rn = 1
)"""

CURRENT_GAME_STATUS_SQL = f"""WITH {_LATEST},
counts AS (SELECT id, COUNT(*) AS snapshots, timezone('UTC', MIN(fetched_at)) AS first_fetched,
             timezone('UTC', MAX(fetched_at)) AS last_fetched
           FROM game_feed GROUP BY id)
SELECT l.id AS game_id, league, season, date_start AS start_text, status_long AS status,
  teams_home_id AS home_id, teams_home_name AS home_name, teams_home_code AS home_code,
  teams_visitors_id AS visitor_id, teams_visitors_name AS visitor_name, teams_visitors_code AS visitor_code,
  CASE WHEN regexp_full_match(trim(scores_home_points), '[+-]?[0-9]+') THEN CAST(trim(scores_home_points) AS INTEGER) END
    AS home_points,
  CASE WHEN regexp_full_match(trim(scores_visitors_points), '[+-]?[0-9]+')
    THEN CAST(trim(scores_visitors_points) AS INTEGER) END AS visitor_points,
  snapshots, first_fetched, last_fetched
FROM latest l JOIN counts c ON l.id = c.id"""

EASTERN_DAY_SLATE_SQL = f"""WITH {_LATEST}
SELECT id AS game_id, timezone('UTC', TRY_CAST(date_start AS TIMESTAMPTZ)) AS start_utc, teams_home_code AS home_code,
  teams_visitors_code AS visitor_code, teams_home_name AS home_name, teams_visitors_name AS visitor_name
FROM latest WHERE status_long = 'Scheduled' AND {_ny_day('date_start')} = DATE '{RUN_DAY}'"""

TEAM_CODE_COLLISIONS_SQL = """WITH sides AS (
  SELECT teams_home_code AS code, teams_home_id AS team_id, league, id FROM game_feed
  UNION ALL SELECT teams_visitors_code, teams_visitors_id, league, id FROM game_feed
)
SELECT code AS team_code, COUNT(DISTINCT team_id) AS team_ids, COUNT(DISTINCT league) AS leagues,
  COUNT(DISTINCT id) AS games
FROM sides WHERE code IS NOT NULL GROUP BY code HAVING COUNT(DISTINCT team_id) >= 2"""

DAY_BOUNDARY_MISMATCHES_SQL = f"""WITH first AS (
  SELECT * FROM (
    SELECT g.*, row_number() OVER (PARTITION BY id ORDER BY fetched_at) AS rn
    FROM game_feed g WHERE date_start IS NOT NULL) t WHERE rn = 1
)
SELECT league, season, COUNT(*) AS games,
  CAST(SUM(CASE WHEN TRY_CAST(substr(date_start, 1, 10) AS DATE) <> {_ny_day('date_start')} THEN 1 ELSE 0 END)
    AS BIGINT) AS mismatched
FROM first GROUP BY league, season"""

ODDS_COVERAGE_BY_DAY_SQL = """SELECT prediction_date, COUNT(*) AS forecasts,
  COUNT(*) FILTER (WHERE home_odds > 0 AND visitor_odds > 0) AS both_prices,
  COUNT(*) FILTER (WHERE (home_odds > 0) <> (visitor_odds > 0)) AS one_price,
  COUNT(*) FILTER (WHERE home_odds <= 0 AND visitor_odds <= 0) AS no_price
FROM predictions GROUP BY prediction_date"""

TEAM_RECENT_GAMES_SQL = f"""WITH {TEAM_CANDIDATES_CTE},
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY team_code ORDER BY game_date DESC, game_id DESC) AS INTEGER)
    AS recency_rank
  FROM team_games)
SELECT team_code, recency_rank, game_id, game_date, points, fgm, fga FROM ranked WHERE recency_rank <= 5"""

_GRADED_CTE = f"""graded AS (
  SELECT p.*, r.league, r.season, r.winner AS actual_winner,
    {_winner('p.home_plus_minus', 'p.home_code', 'p.visitor_code')} AS predicted_winner,
    POW(p.home_points - r.home_points, 2) AS se_home, POW(p.visitor_points - r.visitor_points, 2) AS se_visitor,
    POW(p.total_points - (r.home_points + r.visitor_points), 2) AS se_total,
    POW(p.home_plus_minus - r.home_plus_minus, 2) AS se_pm,
    {_UNDERDOG} AS underdog_pick
  FROM predictions p JOIN (SELECT *, {_winner('home_plus_minus', 'home_code', 'visitor_code')} AS winner
                           FROM results) r ON p.game_id = r.game_id
)"""


SCORECARD_BY_LEAGUE_SEASON_SQL = f"""WITH {TEAM_CANDIDATES_CTE},
{GAME_RESULTS_CTE},
{_GRADED_CTE}
SELECT league, season, COUNT(*) AS graded,
  ROUND(SQRT(AVG(se_home)), 2) AS rmse_home, ROUND(SQRT(AVG(se_visitor)), 2) AS rmse_visitor,
  ROUND(SQRT(AVG(se_total)), 2) AS rmse_total, ROUND(SQRT(AVG(se_pm)), 2) AS rmse_plus_minus,
  {_rate('SUM(CASE WHEN predicted_winner <> actual_winner THEN 1 ELSE 0 END)', 'COUNT(*)')} AS miss_rate
FROM graded GROUP BY league, season"""

HIT_RATE_BY_TEAM_SQL = f"""WITH {TEAM_CANDIDATES_CTE},
{GAME_RESULTS_CTE},
{_GRADED_CTE},
sides AS (
  SELECT home_code AS team_code, CASE WHEN predicted_winner = actual_winner THEN 1 ELSE 0 END AS hit FROM graded
  UNION ALL
  SELECT visitor_code, CASE WHEN predicted_winner = actual_winner THEN 1 ELSE 0 END FROM graded
)
SELECT team_code, COUNT(*) AS graded, CAST(SUM(hit) AS BIGINT) AS hits, {_rate('SUM(hit)', 'COUNT(*)')} AS hit_rate
FROM sides GROUP BY team_code"""

UNDERDOG_PICK_SUMMARY_SQL = f"""WITH {TEAM_CANDIDATES_CTE},
{GAME_RESULTS_CTE},
{_GRADED_CTE}
SELECT league, COUNT(*) AS graded, COUNT(*) FILTER (WHERE underdog_pick = 1) AS underdog_picks,
  COUNT(*) FILTER (WHERE underdog_pick = 1 AND predicted_winner = actual_winner) AS underdog_hits
FROM graded GROUP BY league"""

MONEYLINE_PICK_RETURNS_SQL = f"""WITH {TEAM_CANDIDATES_CTE},
{GAME_RESULTS_CTE},
{_GRADED_CTE},
bets AS (
  SELECT prediction_date, predicted_winner = actual_winner AS won,
    CASE WHEN home_plus_minus > 0 THEN home_odds ELSE visitor_odds END AS price
  FROM graded WHERE home_odds > 0 AND visitor_odds > 0 AND predicted_winner <> 'TIE'
)
SELECT prediction_date, COUNT(*) AS bets, CAST(SUM(CASE WHEN won THEN 1 ELSE 0 END) AS BIGINT) AS wins,
  SUM(CASE WHEN won THEN price - 1 ELSE -1 END) AS profit,
  SUM(CASE WHEN won THEN price - 1 ELSE -1 END) / COUNT(*) AS roi
FROM bets GROUP BY prediction_date"""

PENDING_PLAYER_GAMES_SQL = f"""WITH {TEAM_CANDIDATES_CTE},
{BACKFILL_CTE}
SELECT s.game_id, s.stored_season AS season FROM stored s
WHERE s.game_id NOT IN (SELECT game_id FROM player_games)"""

UNMATCHED_PLAYER_TEAMS_SQL = f"""WITH {TEAM_CANDIDATES_CTE},
{BACKFILL_CTE},
sides AS (SELECT game_id, list_sort(list_distinct(list(team_code))) AS codes FROM team_games GROUP BY game_id)
SELECT p.game_id, p.player_id, p.team_code, array_to_string(s.codes, ',') AS side_codes
FROM player_games p JOIN sides s ON p.game_id = s.game_id
WHERE NOT list_contains(s.codes, p.team_code)"""

PLAYER_LATEST_IDENTITY_SQL = f"""WITH {TEAM_CANDIDATES_CTE},
{BACKFILL_CTE},
dates AS (SELECT game_id, MAX(game_date) AS game_date FROM team_games GROUP BY game_id),
ranked AS (
  SELECT p.*, d.game_date,
    row_number() OVER (PARTITION BY player_id ORDER BY d.game_date DESC, p.game_id DESC) AS rk,
    COUNT(*) OVER (PARTITION BY player_id) AS games,
    MAX(d.game_date) OVER (PARTITION BY player_id) AS last_game_date
  FROM player_games p JOIN dates d ON p.game_id = d.game_id
)
SELECT player_id, team_name, team_code, first_name, last_name, games, last_game_date FROM ranked WHERE rk = 1"""

QUARANTINE_REJECTS_SQL = f"""WITH {TEAM_CANDIDATES_CTE},
{PLAYER_CANDIDATES_CTE},
stored AS (SELECT DISTINCT game_id FROM team_games)
SELECT 'team_box' AS source, CAST(game_id AS VARCHAR) || ':' || team_code AS record_key, reject_reason, payload
FROM team_cand WHERE reject_reason IS NOT NULL
UNION ALL
SELECT 'player_box', CAST(game_id AS VARCHAR) || ':' || CAST(player_id AS VARCHAR), reject_reason, payload
FROM player_cand WHERE reject_reason IS NOT NULL AND game_id IN (SELECT game_id FROM stored)"""

APPROX_DISTINCT_PLAYERS_EXACT_SQL = """SELECT league, season, COUNT(*) AS lines, COUNT(DISTINCT player_id) AS players
FROM player_box_feed GROUP BY league, season"""

REBUILD_GAME_TABLES_SQL = f"""WITH {TEAM_CANDIDATES_CTE},
{BACKFILL_CTE},
per_game AS (SELECT game_id, COUNT(*) AS player_rows FROM player_games GROUP BY game_id)
SELECT t.game_id, t.team_code, t.season, t.points, COALESCE(p.player_rows, 0) AS player_rows
FROM team_games t LEFT JOIN per_game p ON t.game_id = p.game_id"""

STREAM_PREDICTION_GRADING_SQL = (f"WITH {TEAM_CANDIDATES_CTE},\n{ROLLING_CTE},\n{MATCHUP_CTE},\n"
                                 f"{_validation('pairs')}\n"
                                 "SELECT game_id, predicted_winner, actual_winner, correct_winner FROM validation")

_PIT = "OVER (PARTITION BY team_code ORDER BY game_date, game_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)"
POINT_IN_TIME_TEAM_FEATURES_SQL = f"""WITH {TEAM_CANDIDATES_CTE}
SELECT game_id, team_code, CAST(COUNT(*) {_PIT} AS INTEGER) AS prior_games,
  AVG(tot_reb) {_PIT} AS avg_tot_reb, AVG(fgm) {_PIT} AS avg_fgm, AVG(fga) {_PIT} AS avg_fga,
  SUM(fgm) {_PIT} / NULLIF(SUM(fga) {_PIT}, 0) AS avg_fgp,
  AVG(tpm) {_PIT} AS avg_tpm, AVG(tpa) {_PIT} AS avg_tpa,
  SUM(tpm) {_PIT} / NULLIF(SUM(tpa) {_PIT}, 0) AS avg_tpp,
  AVG(ftm) {_PIT} AS avg_ftm, AVG(fta) {_PIT} AS avg_fta,
  SUM(ftm) {_PIT} / NULLIF(SUM(fta) {_PIT}, 0) AS avg_ftp,
  AVG(assists) {_PIT} AS avg_assists
FROM team_games"""

_BOOKS = ("CAST(bookmakers AS JSON)")
MONEYLINE_CTE = f"""poll AS (
  SELECT MAX(polled_at) AS poll FROM odds_feed WHERE polled_at <= TIMESTAMPTZ '2026-01-10 14:00:00+00'
),
ev AS (
  SELECT DISTINCT ON (id) o.* FROM odds_feed o JOIN poll ON o.polled_at = poll.poll
  WHERE {_ny_day('commence_time')} = DATE '{RUN_DAY}'
),
books AS (
  SELECT ev.*, b.idx, b.book FROM ev,
    LATERAL (SELECT generate_subscripts(j, 1) AS idx, unnest(j) AS book
             FROM (SELECT CAST(json_extract(bookmakers, '$[*]') AS JSON[]) AS j)) b
),
chosen AS (
  SELECT * FROM (
    SELECT books.*, row_number() OVER (PARTITION BY id ORDER BY idx) AS rn FROM books
    WHERE json_extract_string(book, '$.title') = 'Harbor Line') t WHERE rn = 1
),
outcomes AS (
  SELECT c.id, c.home_team, c.away_team, c.commence_time, o.idx, o.outcome FROM chosen c,
    LATERAL (SELECT generate_subscripts(j, 1) AS idx, unnest(j) AS outcome
             FROM (SELECT CAST(json_extract(c.book, '$.markets[0].outcomes[*]') AS JSON[]) AS j)) o
),
priced AS (
  SELECT c.id, c.home_team, c.away_team, c.commence_time,
    (SELECT CAST(json_extract(o.outcome, '$.price') AS DOUBLE) FROM outcomes o
      WHERE o.id = c.id AND json_extract_string(o.outcome, '$.name') = c.home_team ORDER BY o.idx LIMIT 1) AS home_price,
    (SELECT CAST(json_extract(o.outcome, '$.price') AS DOUBLE) FROM outcomes o
      WHERE o.id = c.id AND json_extract_string(o.outcome, '$.name') = c.away_team ORDER BY o.idx LIMIT 1) AS away_price
  FROM chosen c
),
moneyline AS (
  SELECT id AS event_id, timezone('UTC', TRY_CAST(commence_time AS TIMESTAMPTZ)) AS commence_utc,
    CASE WHEN starts_with(home_team, 'Port Halden ') THEN 'PH ' || substr(home_team, 13) ELSE home_team END
      AS home_team,
    CASE WHEN starts_with(away_team, 'Port Halden ') THEN 'PH ' || substr(away_team, 13) ELSE away_team END
      AS away_team,
    home_price, away_price
  FROM priced
)"""

MONEYLINE_ODDS_SQL = f"WITH {MONEYLINE_CTE}\nSELECT * FROM moneyline"

SLATE_WITH_ODDS_SQL = f"""WITH {MONEYLINE_CTE},
{_LATEST},
slate AS (
  SELECT id AS game_id, teams_home_code AS home_code, teams_visitors_code AS visitor_code,
    teams_home_name AS home_name, teams_visitors_name AS visitor_name
  FROM latest WHERE status_long = 'Scheduled' AND {_ny_day('date_start')} = DATE '{RUN_DAY}'
),
best AS (
  SELECT * FROM (
    SELECT m.*, row_number() OVER (PARTITION BY home_team, away_team ORDER BY event_id) AS rn FROM moneyline m) t
  WHERE rn = 1
)
SELECT s.game_id, s.home_code, s.visitor_code, COALESCE(b.home_price, 0.0) AS home_odds,
  COALESCE(b.away_price, 0.0) AS visitor_odds
FROM slate s LEFT JOIN best b ON s.home_name = b.home_team AND s.visitor_name = b.away_team"""

ADVANCE_LOAD_CURSOR_SQL = f"""WITH c AS (SELECT MAX(cursor_date) AS cursor FROM load_cursor WHERE name = 'LastDateCheck')
SELECT CAST(d AS DATE) AS load_day, CAST(DATE '{RUN_DAY}' - INTERVAL 1 DAY AS DATE) AS new_cursor
FROM c, generate_series(CAST(c.cursor AS TIMESTAMP), CAST(DATE '{RUN_DAY}' - INTERVAL 1 DAY AS TIMESTAMP),
                        INTERVAL 1 DAY) AS g(d)
WHERE c.cursor < DATE '{RUN_DAY}'"""

UNPREDICTED_GAMES_SQL = f"""WITH {_LATEST}
SELECT id AS game_id, {_ny_day('date_start')} AS game_day, league, status_long AS status
FROM latest
WHERE {_ny_day('date_start')} BETWEEN DATE '2025-10-01' AND DATE '{RUN_DAY}'
  AND id NOT IN (SELECT game_id FROM predictions)"""

LATE_FINAL_SNAPSHOTS_SQL = f"""WITH g AS (
  SELECT id, MIN({_ny_day('date_start')}) AS game_day,
    MIN(CASE WHEN status_long = 'Finished' THEN fetched_at END) AS first_final,
    arg_max(status_long, fetched_at) AS last_status
  FROM game_feed GROUP BY id
)
SELECT id AS game_id, game_day, timezone('UTC', first_final) AS first_final, last_status FROM g
WHERE game_day IS NOT NULL AND game_day < DATE '{RUN_DAY}'
  AND (first_final IS NULL OR CAST(timezone({NY}, first_final) AS DATE) > game_day + INTERVAL 1 DAY)"""

TEAM_FORM_AS_OF_SQL = f"""WITH {TEAM_CANDIDATES_CTE},
days AS (SELECT DISTINCT game_date AS day FROM team_games
         WHERE league = 'premier' AND game_date BETWEEN DATE '2025-10-01' AND DATE '2026-01-09'),
ranked AS (
  SELECT d.day, t.*, row_number() OVER (PARTITION BY d.day, t.team_code ORDER BY t.game_date DESC, t.game_id DESC)
    AS rk
  FROM days d JOIN team_games t ON t.game_date < d.day
)
SELECT team_code, day AS as_of_day,
  AVG(points) AS avg_points, AVG(tot_reb) AS avg_tot_reb, AVG(fgm) AS avg_fgm, AVG(fga) AS avg_fga,
  {_rate('SUM(fgm)', 'SUM(fga)')} AS avg_fgp, AVG(tpm) AS avg_tpm, AVG(tpa) AS avg_tpa,
  {_rate('SUM(tpm)', 'SUM(tpa)')} AS avg_tpp, AVG(ftm) AS avg_ftm, AVG(fta) AS avg_fta,
  {_rate('SUM(ftm)', 'SUM(fta)')} AS avg_ftp, AVG(assists) AS avg_assists
FROM ranked WHERE rk <= 5 GROUP BY team_code, day"""

PLAYER_TEAM_CHANGES_SQL = f"""WITH {TEAM_CANDIDATES_CTE},
{BACKFILL_CTE},
sides AS (SELECT DISTINCT game_id, team_code, game_date FROM team_games),
rows AS (
  SELECT p.player_id, p.game_id, p.team_code, s.game_date,
    lag(p.team_code) OVER (PARTITION BY p.player_id ORDER BY s.game_date, p.game_id) AS from_team
  FROM player_games p JOIN sides s ON p.game_id = s.game_id AND p.team_code = s.team_code
)
SELECT player_id, game_id, game_date AS change_date, from_team, team_code AS to_team
FROM rows WHERE from_team IS NOT NULL AND from_team <> team_code"""

LOAD_RECONCILIATION_SQL = f"""WITH {TEAM_CANDIDATES_CTE},
{PLAYER_CANDIDATES_CTE},
stored AS (SELECT game_id, MAX(season) AS season FROM team_games GROUP BY game_id),
both_sources AS (
  SELECT 'team_box' AS source, season, reject_reason FROM team_cand
  UNION ALL
  SELECT 'player_box', s.season, c.reject_reason FROM player_cand c JOIN stored s ON c.game_id = s.game_id
)
SELECT source, season, COUNT(*) AS candidates, COUNT(*) FILTER (WHERE reject_reason IS NULL) AS accepted,
  COUNT(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected
FROM both_sources GROUP BY source, season"""

DAILY_SCORECARD_TREND_SQL = f"""WITH {TEAM_CANDIDATES_CTE},
{GAME_RESULTS_CTE},
{_GRADED_CTE},
days AS (SELECT DISTINCT prediction_date AS d FROM graded),
win AS (
  SELECT days.d, g.*, row_number() OVER (PARTITION BY days.d ORDER BY g.prediction_date DESC, g.game_id DESC) AS rk
  FROM days JOIN graded g ON g.prediction_date <= days.d
)
SELECT d AS prediction_date, COUNT(*) AS window_size, ROUND(SQRT(AVG(se_total)), 2) AS rmse_total,
  {_rate('SUM(CASE WHEN predicted_winner <> actual_winner THEN 1 ELSE 0 END)', 'COUNT(*)')} AS miss_rate
FROM win WHERE rk <= 100 GROUP BY d"""

IGNORED_BOX_CORRECTIONS_SQL = """WITH d AS (
  SELECT DISTINCT ON (game_id, team_code, fetched_at) game_id, team_code, fetched_at,
    """ + ", ".join(f"json_extract_string(statistics, '$[0].{f}') AS {f}" for f in
                    ["plusMinus", "fgm", "fga", "fgp", "ftm", "fta", "ftp", "tpm", "tpa", "tpp", "offReb", "defReb",
                     "totReb", "assists", "pFouls", "steals", "turnovers", "blocks"]) + """
  FROM team_box_feed
),
f AS (SELECT * FROM (SELECT d.*, row_number() OVER (PARTITION BY game_id, team_code ORDER BY fetched_at) AS rn
      FROM d) t WHERE rn = 1),
c AS (
  SELECT l.game_id, l.team_code, timezone('UTC', f.fetched_at) AS first_fetched,
    timezone('UTC', l.fetched_at) AS later_fetched,
    concat_ws(',', """ + ", ".join(f"CASE WHEN l.{f} IS DISTINCT FROM f.{f} THEN '{f}' END" for f in
                                   ["plusMinus", "fgm", "fga", "fgp", "ftm", "fta", "ftp", "tpm", "tpa", "tpp",
                                    "offReb", "defReb", "totReb", "assists", "pFouls", "steals", "turnovers",
                                    "blocks"]) + """) AS changed_fields
  FROM d l JOIN f ON l.game_id = f.game_id AND l.team_code = f.team_code AND l.fetched_at > f.fetched_at
)
SELECT * FROM c WHERE changed_fields <> ''"""

_ALIAS = "CASE WHEN starts_with({c}, 'Port Halden ') THEN 'PH ' || substr({c}, 13) ELSE {c} END"

SCORING_FEATURES_SQL = f"""WITH {TEAM_CANDIDATES_CTE},
{_LATEST},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY team_code ORDER BY game_date DESC, game_id DESC) AS rk FROM team_games),
tf AS (
  SELECT team_code, AVG(tot_reb) AS avg_tot_reb, AVG(fgm) AS avg_fgm, AVG(fga) AS avg_fga,
    {_rate('SUM(fgm)', 'SUM(fga)')} AS avg_fgp, AVG(tpm) AS avg_tpm, AVG(tpa) AS avg_tpa,
    {_rate('SUM(tpm)', 'SUM(tpa)')} AS avg_tpp, AVG(ftm) AS avg_ftm, AVG(fta) AS avg_fta,
    {_rate('SUM(ftm)', 'SUM(fta)')} AS avg_ftp, AVG(assists) AS avg_assists
  FROM ranked WHERE rk <= 5 GROUP BY team_code),
slate AS (
  SELECT id AS game_id, teams_home_code AS home_code, teams_visitors_code AS visitor_code FROM latest
  WHERE status_long = 'Scheduled' AND {_ny_day('date_start')} = DATE '{RUN_DAY}')
SELECT s.game_id, s.home_code, s.visitor_code, 2026 AS year, 1 AS month, 10 AS day,
  {', '.join(f'h.avg_{c} AS home_avg_{c}' for c in _AVG)},
  {', '.join(f'v.avg_{c} AS visitor_avg_{c}' for c in _AVG)}
FROM slate s JOIN tf h ON s.home_code = h.team_code JOIN tf v ON s.visitor_code = v.team_code"""

UNMATCHED_ODDS_EVENTS_SQL = f"""WITH {_LATEST},
events AS (
  SELECT DISTINCT id AS event_id, {_ny_day('commence_time')} AS day,
    {_ALIAS.format(c='home_team')} AS home_team, {_ALIAS.format(c='away_team')} AS away_team
  FROM (SELECT DISTINCT id, home_team, away_team, commence_time FROM odds_feed) o),
games AS (
  SELECT DISTINCT {_ny_day('date_start')} AS day, teams_home_name AS home_team, teams_visitors_name AS away_team
  FROM latest WHERE {_ny_day('date_start')} IS NOT NULL)
SELECT e.* FROM events e
WHERE NOT EXISTS (SELECT 1 FROM games g WHERE g.day = e.day AND g.home_team = e.home_team
                  AND g.away_team = e.away_team)"""


def _dup(feed: str, table: str, ts: str, entity: str, per_day: bool) -> str:
    day = f"CAST(timezone('UTC', {ts}) AS DATE)"
    if per_day:
        firsts = f"SELECT fetch_day, COUNT(*) AS firsts FROM (SELECT DISTINCT {entity}, {day} AS fetch_day FROM {table}) GROUP BY 1"
    else:
        firsts = (f"SELECT fetch_day, COUNT(*) AS firsts FROM (SELECT {entity}, MIN({day}) AS fetch_day FROM {table} "
                  f"GROUP BY {entity}) GROUP BY 1")
    return f"""SELECT '{feed}' AS feed, t.fetch_day, t.rows, e.exact_repeats, t.rows - COALESCE(f.firsts, 0) AS entity_repeats
FROM (SELECT {day} AS fetch_day, COUNT(*) AS rows FROM {table} GROUP BY 1) t
JOIN (SELECT t2.fetch_day, t2.rows - d.n AS exact_repeats
      FROM (SELECT {day} AS fetch_day, COUNT(*) AS rows FROM {table} GROUP BY 1) t2
      JOIN (SELECT {day} AS fetch_day, COUNT(*) AS n FROM (SELECT DISTINCT * FROM {table}) GROUP BY 1) d
      ON t2.fetch_day = d.fetch_day) e ON t.fetch_day = e.fetch_day
LEFT JOIN ({firsts}) f ON t.fetch_day = f.fetch_day"""


FEED_DUPLICATE_REPORT_SQL = "\nUNION ALL\n".join([
    _dup("game", "game_feed", "fetched_at", "id", False),
    _dup("team_box", "team_box_feed", "fetched_at", "game_id, team_id", False),
    _dup("player_box", "player_box_feed", "fetched_at", "game_id, player_id", False),
    _dup("odds", "odds_feed", "polled_at", "id", True),
])

FORECAST_CALIBRATION_SQL = f"""WITH {TEAM_CANDIDATES_CTE},
{GAME_RESULTS_CTE},
{_GRADED_CTE},
b AS (SELECT CAST(floor(abs(home_plus_minus) / 5) AS INTEGER) AS margin_bucket,
        CASE WHEN predicted_winner = actual_winner THEN 1 ELSE 0 END AS hit FROM graded)
SELECT margin_bucket, margin_bucket * 5 AS margin_from, (margin_bucket + 1) * 5 AS margin_to, COUNT(*) AS graded,
  CAST(SUM(hit) AS BIGINT) AS hits, {_rate('SUM(hit)', 'COUNT(*)')} AS hit_rate
FROM b GROUP BY margin_bucket"""

LATEST_EVENT_PRICES_SQL = """WITH ev AS (
  SELECT * FROM (
    SELECT o.*, row_number() OVER (PARTITION BY id ORDER BY polled_at DESC) AS rn FROM odds_feed o) t
  WHERE rn = 1
),
books AS (
  SELECT ev.id, ev.home_team, ev.away_team, ev.polled_at, b.idx, b.book FROM ev,
    LATERAL (SELECT generate_subscripts(j, 1) AS idx, unnest(j) AS book
             FROM (SELECT CAST(json_extract(bookmakers, '$[*]') AS JSON[]) AS j)) b
),
chosen AS (
  SELECT * FROM (
    SELECT books.*, row_number() OVER (PARTITION BY id ORDER BY idx) AS rn2 FROM books
    WHERE json_extract_string(book, '$.title') = 'Harbor Line') t WHERE rn2 = 1
),
outcomes AS (
  SELECT c.id, o.idx, o.outcome FROM chosen c,
    LATERAL (SELECT generate_subscripts(j, 1) AS idx, unnest(j) AS outcome
             FROM (SELECT CAST(json_extract(c.book, '$.markets[0].outcomes[*]') AS JSON[]) AS j)) o
)
SELECT c.id AS event_id, timezone('UTC', c.polled_at) AS last_poll,
  """ + _ALIAS.format(c="c.home_team") + """ AS home_team, """ + _ALIAS.format(c="c.away_team") + """ AS away_team,
  (SELECT CAST(json_extract(o.outcome, '$.price') AS DOUBLE) FROM outcomes o
    WHERE o.id = c.id AND json_extract_string(o.outcome, '$.name') = c.home_team ORDER BY o.idx LIMIT 1) AS home_price,
  (SELECT CAST(json_extract(o.outcome, '$.price') AS DOUBLE) FROM outcomes o
    WHERE o.id = c.id AND json_extract_string(o.outcome, '$.name') = c.away_team ORDER BY o.idx LIMIT 1) AS away_price
FROM chosen c"""

LEAGUE_STANDINGS_SQL = f"""WITH {TEAM_CANDIDATES_CTE},
{GAME_RESULTS_CTE},
sides AS (
  SELECT league, season, home_code AS team_code, home_plus_minus AS m, 1 AS home, home_points AS pf, visitor_points AS pa
  FROM results
  UNION ALL
  SELECT league, season, visitor_code, -home_plus_minus, 0, visitor_points, home_points FROM results),
t AS (
  SELECT league, season, team_code, COUNT(*) AS games, COUNT(*) FILTER (m > 0) AS wins, COUNT(*) FILTER (m < 0) AS losses,
    COUNT(*) FILTER (m = 0) AS ties, COUNT(*) FILTER (m > 0 AND home = 1) AS home_wins,
    COUNT(*) FILTER (m > 0 AND home = 0) AS away_wins, SUM(pf) AS points_for, SUM(pa) AS points_against
  FROM sides GROUP BY league, season, team_code)
SELECT t.*, {_rate('wins', 'games')} AS win_pct,
  1 + (SELECT COUNT(*) FROM t o WHERE o.league = t.league AND o.season = t.season
       AND o.wins * t.games > t.wins * o.games) AS place
FROM t"""

_DRIFT = ["points", "tot_reb", "fgm", "fga", "fgp", "tpm", "tpa", "tpp", "ftm", "fta", "ftp", "assists"]
_MADE = {"fgp": "fgm", "tpp": "tpm", "ftp": "ftm"}
_DRIFT_MEANS = ", ".join(
    f"100.0 * SUM({_MADE[c]}) / NULLIF(SUM({_MADE[c][:2]}a), 0) AS m_{c}" if c in _MADE else f"AVG({c}) AS m_{c}"
    for c in _DRIFT)
LEAGUE_FORM_DRIFT_SQL = f"""WITH form AS ({TEAM_FORM_SQL}),
{TEAM_CANDIDATES_CTE},
recent AS (
  SELECT * FROM (SELECT team_code AS code, league AS form_league,
    row_number() OVER (PARTITION BY team_code ORDER BY game_date DESC, game_id DESC) AS rk FROM team_games) r WHERE rk <= 5),
means AS (SELECT league, season, {_DRIFT_MEANS} FROM team_games GROUP BY league, season),
teams AS (SELECT DISTINCT league, season, team_code FROM team_games)
SELECT t.league, t.season, t.team_code,
  (SELECT COUNT(*) FROM recent r WHERE r.code IS NOT DISTINCT FROM t.team_code) AS window_games,
  (SELECT COUNT(*) FROM recent r WHERE r.code IS NOT DISTINCT FROM t.team_code AND r.form_league <> t.league) AS foreign_games,
  {", ".join(f"f.avg_{c} - m.m_{c} AS drift_{c}" for c in _DRIFT)}
FROM teams t JOIN means m USING (league, season) JOIN form f ON f.team_code IS NOT DISTINCT FROM t.team_code"""


def _known(x: str) -> str:
    return f"TRY_CAST(trim({x}) AS INTEGER)"


_KNOWN_LINES_CTE = f"""{PLAYER_CANDIDATES_CTE},
known AS (
  SELECT *, CASE WHEN reject_reason IS NULL THEN NOT (COALESCE({_known('"min"')} = 0, FALSE)
    OR ("min" IS NULL AND points IS NULL)) END AS on_court
  FROM player_cand)"""


def _season_mean(field: str, name: str) -> str:
    total, n = (f"{f}({_known(field)}) FILTER (on_court)" for f in ("SUM", "COUNT"))
    return f"CASE WHEN {n} > 0 THEN CAST((200 * {total} + {n}) // (2 * {n}) AS DOUBLE) / 100 END AS avg_{name}"


def _season_percent(made: str, attempted: str, name: str) -> str:
    both = f"FILTER (on_court AND {made} IS NOT NULL AND {attempted} IS NOT NULL)"
    return _rate(f"SUM({_known(made)}) {both}", f"SUM({_known(attempted)}) {both}") + f" AS {name}"


PLAYER_SEASON_AVERAGES_SQL = f"""WITH {_KNOWN_LINES_CTE}
SELECT player_id, league, season, COUNT(*) AS listed, COUNT(*) FILTER (on_court) AS played,
  {_season_mean('"min"', 'minutes')}, {_season_mean('points', 'points')}, {_season_mean('totReb', 'tot_reb')},
  {_season_mean('assists', 'assists')}, {_season_mean('steals', 'steals')}, {_season_mean('blocks', 'blocks')},
  {_season_percent('fgm', 'fga', 'fgp')}, {_season_percent('tpm', 'tpa', 'tpp')}, {_season_percent('ftm', 'fta', 'ftp')}
FROM known WHERE reject_reason IS NULL GROUP BY player_id, league, season"""

PLAYER_ABSENCE_EFFECT_SQL = f"""WITH {TEAM_CANDIDATES_CTE},
{_KNOWN_LINES_CTE},
own AS (
  SELECT k.player_id, k.game_id, k.on_court, t.league, t.season, t.team_code, t.game_date, t.plus_minus
  FROM known k JOIN team_games t ON k.game_id = t.game_id AND k.team_code = t.team_code),
listed AS (SELECT DISTINCT league, season, team_code, game_id, game_date, plus_minus FROM own),
spans AS (
  SELECT player_id, league, season, team_code, MIN((game_date, game_id)) AS lo, MAX((game_date, game_id)) AS hi
  FROM own GROUP BY player_id, league, season, team_code),
games AS (
  SELECT s.player_id, s.league, s.season, s.team_code, l.plus_minus, o.player_id IS NOT NULL AND o.on_court AS here,
    o.player_id IS NOT NULL AND o.on_court IS NULL AS unread
  FROM spans s JOIN listed l ON l.league = s.league AND l.season = s.season AND l.team_code = s.team_code
    AND (l.game_date, l.game_id) BETWEEN s.lo AND s.hi
  LEFT JOIN own o ON o.player_id = s.player_id AND o.game_id = l.game_id AND o.team_code = l.team_code)
SELECT player_id, league, season, team_code, COUNT(*) FILTER (here) AS games_with,
  COUNT(*) FILTER (NOT here) AS games_without, AVG(plus_minus) FILTER (here) AS margin_with,
  AVG(plus_minus) FILTER (NOT here) AS margin_without,
  AVG(plus_minus) FILTER (here) - AVG(plus_minus) FILTER (NOT here) AS effect
FROM games WHERE NOT unread GROUP BY player_id, league, season, team_code
HAVING games_with > 0 AND games_without > 0"""

LOOKBACK_GAME_LOAD_SQL = f"""WITH {TEAM_CANDIDATES_CTE},
arrived AS (
  SELECT t.game_id, t.team_code, {_ny_day('f.date_start')} AS game_day, GREATEST(f.fetched_at, b.fetched_at) AS ready
  FROM team_games t JOIN fin f ON f.id = t.game_id
  JOIN box b ON b.game_id = t.game_id AND b.team_code IS NOT DISTINCT FROM t.team_code)
SELECT game_id, team_code, game_day,
  (SELECT MIN(game_day + CAST(k AS INTEGER)) FROM range(1, 9) r(k)
   WHERE CAST(game_day + CAST(k AS INTEGER) AS TIMESTAMP) + INTERVAL 12 HOURS > timezone('UTC', ready)
     AND game_day + CAST(k AS INTEGER) <= DATE '{RUN_DAY}') AS loaded_on
FROM arrived"""

# Team games that no usable team box score gave, summed from player lines.
_LINE_SUMS = {"fgm": "fgm", "fga": "fga", "ftm": "ftm", "fta": "fta", "tpm": "tpm", "tpa": "tpa", "off_reb": "offReb",
              "def_reb": "defReb", "tot_reb": "totReb", "assists": "assists", "fouls": "pFouls", "steals": "steals",
              "turnovers": "turnovers", "blocks": "blocks"}


def _side_rows(side: str, other: str, is_home: int) -> str:
    return f"""SELECT id AS game_id, league, season, TRY_CAST(substr(date_start, 1, 10) AS DATE) AS game_date,
    teams_{side}_id AS team_id, teams_{side}_name AS team_name, teams_{side}_code AS team_code, {is_home} AS is_home,
    TRY_CAST(scores_{side}_points AS INTEGER) AS points, TRY_CAST(scores_{other}_points AS INTEGER) AS other_points,
    scores_{side}_linescore AS ls FROM fin"""


def _one_place(made: str, attempted: str) -> str:
    return f"CASE WHEN {attempted} = 0 THEN 0.0 ELSE CAST((2000 * {made} + {attempted}) // (2 * {attempted}) AS DOUBLE) / 10 END"


RECOVERED_TEAM_GAMES_SQL = f"""WITH {TEAM_CANDIDATES_CTE},
sides AS ({_side_rows('home', 'visitors', 1)} UNION ALL {_side_rows('visitors', 'home', 0)}),
lost AS (
  SELECT * FROM sides s WHERE NOT EXISTS (
    SELECT 1 FROM team_games t
    WHERE t.game_id = s.game_id AND (t.is_home = s.is_home OR t.team_code IS NOT DISTINCT FROM s.team_code))),
first_lines AS (
  SELECT * FROM (
    SELECT p.*, row_number() OVER (PARTITION BY game_id, player_id ORDER BY fetched_at) AS rn FROM player_box_feed p) t
  WHERE rn = 1),
sums AS (
  SELECT l.game_id, l.is_home, SUM({_val('p.points', 'int')}) AS line_points,
    {', '.join(f'SUM({_val(f"p.{field}", "int")}) AS {name}' for name, field in _LINE_SUMS.items())},
    bool_or({' OR '.join(_bad(f'p.{field}', 'int') for field in ['points', *_LINE_SUMS.values()])}) AS bad
  FROM lost l JOIN first_lines p ON p.game_id = l.game_id AND p.team_id = l.team_id
  GROUP BY l.game_id, l.is_home)
SELECT game_id, league, season, game_date, team_name, team_code, is_home, points,
  {', '.join(f"{_val(f'ls[{i}]', 'int')} AS q{i}" for i in range(1, 5))}, points - other_points AS plus_minus,
  fgm, fga, {_one_place('fgm', 'fga')} AS fgp, ftm, fta, {_one_place('ftm', 'fta')} AS ftp,
  tpm, tpa, {_one_place('tpm', 'tpa')} AS tpp, off_reb, def_reb, tot_reb, assists, fouls, steals, turnovers, blocks
FROM lost JOIN sums USING (game_id, is_home)
WHERE NOT bad AND line_points = points AND other_points IS NOT NULL AND team_name IS NOT NULL
  AND COALESCE(len(ls), 0) >= 4 AND NOT ({_LS_BAD})"""
