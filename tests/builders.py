"""Small hand-built feed rows for unit tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from courtcast.sources.schemas import STAT_FIELDS

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def frame(spark: SparkSession, like: DataFrame, rows: list[dict]) -> DataFrame:
    """Rows with the schema of ``like``; missing fields are null."""
    names = like.schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], like.schema)


def game(game_id: int, start: str, home: tuple, visitor: tuple, status: str = "Finished",
         fetched: str = "2025-01-02T10:00:00", league: str = "test-league", season: int = 2024,
         home_ls=("25", "25", "25", "25"), visitor_ls=("20", "20", "20", "20"),
         home_points: str | None = "100", visitor_points: str | None = "80") -> dict:
    """One games-feed snapshot; ``home``/``visitor`` are (id, code, name)."""
    return {
        "id": game_id, "league": league, "season": season, "date_start": start, "status_long": status,
        "status_short": 3, "teams_home_id": home[0], "teams_home_code": home[1], "teams_home_name": home[2],
        "teams_visitors_id": visitor[0], "teams_visitors_code": visitor[1], "teams_visitors_name": visitor[2],
        "scores_home_points": home_points, "scores_visitors_points": visitor_points,
        "scores_home_linescore": list(home_ls) if home_ls is not None else None,
        "scores_visitors_linescore": list(visitor_ls) if visitor_ls is not None else None,
        "fetch_date": ts(fetched).date(), "fetched_at": ts(fetched),
    }


def stats(**values) -> str:
    block = {f: "10" for f in STAT_FIELDS}
    block.update({"plusMinus": "+5", "fgp": "45.5", "ftp": "80.0", "tpp": "33.3"})
    block.update(values)
    return json.dumps([block])


def box(game_id: int, team: tuple, statistics: str | None = None, fetched: str = "2025-01-02T12:00:00") -> dict:
    return {"game_id": game_id, "team_id": team[0], "team_code": team[1], "team_name": team[2],
            "statistics": statistics if statistics is not None else stats(), "fetched_at": ts(fetched)}


def team_game(game_id: int, code: str, date: str, is_home: int = 1, **values) -> dict:
    """One stored team-game row with default stats."""
    row = {"game_id": game_id, "league": "test-league", "season": 2024, "game_date": dt.date.fromisoformat(date),
           "team_name": f"Team {code}", "team_code": code, "is_home": is_home, "points": 100,
           "q1": 25, "q2": 25, "q3": 25, "q4": 25, "plus_minus": 0}
    for c in ["fgm", "fga", "ftm", "fta", "tpm", "tpa", "off_reb", "def_reb", "tot_reb", "assists", "fouls",
              "steals", "turnovers", "blocks"]:
        row[c] = 10
    row.update({"fgp": 50.0, "ftp": 50.0, "tpp": 50.0})
    row.update(values)
    return row
