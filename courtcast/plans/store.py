"""A folder of Parquet tables that the load jobs append to.

Tables: ``team_games`` and ``player_games`` (partitioned by season),
``player_loads`` (game ids whose player lines are loaded), ``rejects``,
``load_cursor`` (append-only named dates; the newest row per name counts),
``predictions`` and ``odds_prices``. Writes are appends of rows whose keys are not stored yet, so
a rerun with the same input adds nothing. The range of ids in every stored
file is noted under ``key_ranges``, so an append reads only the files that can
hold its keys. One writer per table at a time.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtcast.operators.flatten import PLAYER_GAME_COLUMNS, REJECT_COLUMNS, TEAM_GAME_COLUMNS
from courtcast.session import remove_staged, staged


def _schema(columns: list[str], types: dict[str, T.DataType], default: T.DataType = T.IntegerType()):
    return T.StructType([T.StructField(c, types.get(c, default)) for c in columns])


_STR, _LONG, _DBL, _DATE = T.StringType(), T.LongType(), T.DoubleType(), T.DateType()

TEAM_GAMES_SCHEMA = _schema(TEAM_GAME_COLUMNS, {
    "game_id": _LONG, "league": _STR, "game_date": _DATE, "team_name": _STR, "team_code": _STR,
    "fgp": _DBL, "ftp": _DBL, "tpp": _DBL})
PLAYER_GAMES_SCHEMA = _schema(PLAYER_GAME_COLUMNS, {
    "player_id": _LONG, "game_id": _LONG, "first_name": _STR, "last_name": _STR, "team_name": _STR,
    "team_code": _STR, "fgp": _DBL, "ftp": _DBL, "tpp": _DBL})
REJECTS_SCHEMA = _schema(REJECT_COLUMNS, {}, _STR)
PLAYER_LOADS_SCHEMA = T.StructType([T.StructField("game_id", _LONG)])
CURSOR_SCHEMA = T.StructType([T.StructField("name", _STR), T.StructField("cursor_date", _DATE)])
PREDICTION_COLUMNS = ["game_id", "prediction_date", "home_code", "visitor_code", "home_points", "visitor_points",
                      "total_points", "home_plus_minus", "visitor_plus_minus", "home_odds", "visitor_odds"]
PREDICTIONS_SCHEMA = _schema(PREDICTION_COLUMNS, {
    "game_id": _LONG, "prediction_date": _DATE, "home_code": _STR, "visitor_code": _STR}, _DBL)
ODDS_PRICE_COLUMNS = ["event_id", "polled_at", "commence_utc", "home_team", "away_team", "home_price", "away_price"]
ODDS_PRICES_SCHEMA = _schema(ODDS_PRICE_COLUMNS, {
    "polled_at": T.TimestampType(), "commence_utc": T.TimestampType(), "home_price": _DBL, "away_price": _DBL}, _STR)

TABLES = {
    "team_games": (TEAM_GAMES_SCHEMA, ["season"], ["game_id", "team_code"]),
    "player_games": (PLAYER_GAMES_SCHEMA, ["season"], ["game_id", "player_id"]),
    "player_loads": (PLAYER_LOADS_SCHEMA, [], ["game_id"]),
    "rejects": (REJECTS_SCHEMA, [], ["source", "record_key"]),
    "load_cursor": (CURSOR_SCHEMA, [], None),
    "predictions": (PREDICTIONS_SCHEMA, [], ["game_id"]),
    "odds_prices": (ODDS_PRICES_SCHEMA, [], ["event_id", "polled_at"]),
}


# The column whose range is noted for every stored file; spans of this many values
# describe a batch, and a batch of more than so many spans reads the whole table.
RANGE_COLUMNS = {"team_games": "game_id", "player_games": "game_id", "player_loads": "game_id", "predictions": "game_id",
                 "odds_prices": "polled_at"}
RANGE_STEP, MAX_SPANS = 256, 20_000
KEY_RANGES_SCHEMA = T.StructType([T.StructField("file", _STR), T.StructField("low", _LONG), T.StructField("high", _LONG)])


def anti_join(rows: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key is not in ``stored``; null key parts match null (a key
    with a missing team code is still one key)."""
    right = stored.select(*[F.col(k).alias(f"_s_{k}") for k in keys]).distinct()
    cond = [rows[k].eqNullSafe(right[f"_s_{k}"]) for k in keys]
    return rows.join(right, cond, "left_anti")


def read_folder(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of a Parquet folder; none if it was never written. Other faults are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        # The limit lets the optimizer see that there are no rows, so a join with them shuffles nothing.
        return spark.createDataFrame([], schema).limit(0)


class TableStore:
    """Parquet tables under one root folder (on storage all executors share)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, table: str, folder: str | None = None) -> DataFrame:
        """The table's rows; none if it was never written."""
        schema, _, _ = TABLES[table]
        return read_folder(self.spark, self.path(folder or table), schema).select(*schema.fieldNames())

    def append_new(self, table: str, rows: DataFrame) -> None:
        """Append ``rows`` whose key is not stored yet (all rows for keyless tables).

        The rows are staged first, so what they were computed from is read once
        and a table may be appended to from its own content.
        """
        schema, _, key = TABLES[table]
        rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        if key is None:
            self._append(table, rows)
            return
        rows, folder = staged(rows)
        self._append(table, self.unseen(table, rows))
        remove_staged(self.spark, folder)

    def append(self, table: str, rows: DataFrame) -> None:
        """Append ``rows`` that the caller has already found to be new."""
        schema, _, _ = TABLES[table]
        self._append(table, rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]))

    def _append(self, table: str, rows: DataFrame) -> None:
        _, partitions, _ = TABLES[table]
        writer = rows.write.mode("append")
        if partitions:
            writer = writer.partitionBy(*partitions)
        writer.parquet(self.path(table))
        if table in RANGE_COLUMNS:
            self._note_ranges(table)

    def unseen(self, table: str, rows: DataFrame, ids: DataFrame | None = None) -> DataFrame:
        """The ``rows`` whose key is not stored yet. Only stored files whose range
        of ids meets the rows' ids are read; where the rows are costly to compute,
        ``ids`` may hold their ids."""
        stored = self.stored_near(table, rows if ids is None else ids)
        return rows if stored is None else anti_join(rows, stored, TABLES[table][2])

    def stored_near(self, table: str, ids: DataFrame) -> DataFrame | None:
        """The rows of the stored files that may hold a key of ``ids``; None if no file may."""
        files = self.files_for(table, ids)
        if files is None:
            return self.read(table)
        schema, _, _ = TABLES[table]
        return self.spark.read.schema(schema).option("basePath", self.path(table)).parquet(*files) if files else None

    def without_settled(self, table: str, source: str, candidates: DataFrame, games: DataFrame) -> DataFrame:
        """The ``candidates`` of ``games`` whose key is neither in ``table`` nor
        among the rejects of ``source``.

        What is settled is gathered per game, so only short keys are shuffled
        and candidates that lie together by game stay where they are.
        """
        game, *rest = TABLES[table][2]
        refused = self.read("rejects").where(F.col("source") == source).select(
            F.substring_index("record_key", ":", 1).cast("long").alias("game_id"), "record_key")
        stored = self.stored_near(table, games)
        if stored is not None:
            refused = refused.union(stored.select(game, F.concat_ws(":", *[F.col(c).cast("string") for c in (game, *rest)])))
        settled = refused.join(games.select("game_id"), "game_id", "left_semi").groupBy("game_id").agg(
            F.collect_set("record_key").alias("_settled"))
        known = F.coalesce(F.array_contains("_settled", F.col("record_key")), F.lit(False))
        return candidates.join(settled, "game_id", "left").where(~known).drop("_settled")

    # ---- which stored files can hold a key ----

    def _name(self, table: str, file: str) -> str:
        """A file's path below the table's folder."""
        return unquote(file).rsplit(f"/{table}/", 1)[-1]

    def _ranges(self, table: str) -> DataFrame:
        return read_folder(self.spark, self.path(f"key_ranges/{table}"), KEY_RANGES_SCHEMA)

    def _note_ranges(self, table: str) -> None:
        """Note the smallest and largest id of every file that has no such note yet."""
        noted = {r["file"] for r in self._ranges(table).select("file").collect()}
        new = [f for f in self.read(table).inputFiles() if self._name(table, f) not in noted]
        if not new:
            return
        schema, _, _ = TABLES[table]
        value = F.col(RANGE_COLUMNS[table]).cast("long")
        rows = self.spark.read.schema(schema).option("basePath", self.path(table)).parquet(*new)
        ranges = rows.groupBy(F.col("_metadata.file_path").alias("path")).agg(
            F.min(value).alias("low"), F.max(value).alias("high"), F.count_if(value.isNull()).alias("unknown")).collect()
        notes = [(self._name(table, r["path"]), *((None, None) if r["unknown"] else (r["low"], r["high"]))) for r in ranges]
        self.spark.createDataFrame(notes, KEY_RANGES_SCHEMA).coalesce(1).write.mode("append").parquet(self.path(f"key_ranges/{table}"))

    def files_for(self, table: str, rows: DataFrame) -> list[str] | None:
        """The stored files that may hold a key of ``rows``; None stands for all.

        Ids rise with time, so a day's rows meet the newest files, and a late
        game the file of its day. A file without a note, as a load that died
        leaves it, always counts. One row per stored file reaches the driver,
        where Spark keeps its own list of files too.
        """
        if table not in RANGE_COLUMNS:
            return None
        ranges = {r["file"]: (r["low"], r["high"]) for r in self._ranges(table).collect()}
        if not ranges:
            return None
        value = F.col(RANGE_COLUMNS[table]).cast("long")
        spans = rows.groupBy(F.floor(value / RANGE_STEP)).agg(F.min(value).alias("low"), F.max(value).alias("high"))
        spans = sorted((r["low"], r["high"]) for r in spans.limit(MAX_SPANS + 1).collect() if r["low"] is not None)
        if len(spans) > MAX_SPANS:
            return None
        lows = [low for low, _ in spans]

        def meets(file: str) -> bool:
            low, high = ranges.get(self._name(table, file), (None, None))
            if low is None:
                return True
            last = bisect_right(lows, high) - 1  # the last span that starts by the file's end
            return last >= 0 and spans[last][1] >= low

        return [f for f in self.read(table).inputFiles() if meets(f)]

    def replace_seed(self, table: str, rows: DataFrame) -> None:
        """Write ``rows`` as the table's first content (for a fresh store)."""
        schema, partitions, _ = TABLES[table]
        writer = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode("errorifexists")
        if partitions:
            writer = writer.partitionBy(*partitions)
        writer.parquet(self.path(table))

    def stored_team_games(self, games: DataFrame) -> DataFrame:
        """Team rows of ``games`` (game_id) in the table or its log, one per key.

        A load writes the log first, so readers that the log sets off see its
        rows even while the table is still being written.
        """
        wanted = games.select("game_id").distinct()
        rows = self.read("team_games")
        log = self.read("team_games", folder="team_games_log")
        return rows.unionByName(log).join(wanted, "game_id", "left_semi").dropDuplicates(["game_id", "team_code"])

    def cursor(self, name: str) -> dt.date | None:
        """The newest date recorded for cursor ``name`` (a single value)."""
        row = self.read("load_cursor").where(F.col("name") == name).agg(F.max("cursor_date")).first()
        return row[0] if row else None

    def set_cursor(self, name: str, day: dt.date) -> None:
        rows = self.spark.createDataFrame([(name, day)], CURSOR_SCHEMA)
        self.append_new("load_cursor", rows)
