"""Team form: moving means of box-score stats over a team code's recent games.

Windows are keyed by team code (codes shared across leagues share a window)
and ordered by (game_date, game_id). Each team code's history is one window
partition; a code's games number in the hundreds per season, so partitions
stay small however many leagues and seasons the table holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtcast.functions.rounding import percent_2dp

# Form columns in model feature order: stat mean or (made, attempted) ratio.
FORM_COLUMNS = ["tot_reb", "fgm", "fga", "fgp", "tpm", "tpa", "tpp", "ftm", "fta", "ftp", "assists"]
RATIOS = {"fgp": ("fgm", "fga"), "tpp": ("tpm", "tpa"), "ftp": ("ftm", "fta")}
MEANS = [c for c in FORM_COLUMNS if c not in RATIOS]
AVG_COLUMNS = [f"avg_{c}" for c in FORM_COLUMNS]

# team_form's column order (avg_points first, then the reported stats).
TEAM_FORM_COLUMNS = [
    "team_code", "avg_points", "avg_tot_reb", "avg_fgm", "avg_fga", "avg_fgp", "avg_tpm", "avg_tpa",
    "avg_tpp", "avg_ftm", "avg_fta", "avg_ftp", "avg_assists",
]


# Trailing windows run per (team code, week) so no single code's history has to
# sit in one task; each week borrows the newest rows before it as a halo.
BUCKET_DAYS = 7


def _history(key: str = "team_code") -> Window:
    return Window.partitionBy(key).orderBy(F.col("game_date").asc(), F.col("game_id").asc())


def _bucketed_history(key: str = "team_code") -> Window:
    return Window.partitionBy(key, "_bucket").orderBy(F.col("game_date").asc(), F.col("game_id").asc())


def with_halo(team_games: DataFrame, lookback: int, bucket_days: int = BUCKET_DAYS, key: str = "team_code") -> DataFrame:
    """Rows tagged with a time bucket, plus for every bucket the ``lookback``
    newest rows of the same code from earlier buckets (``_own`` false).

    A trailing window of up to ``lookback`` preceding rows, computed per
    (team_code, _bucket) over this input and kept for ``_own`` rows, equals
    the same window over each code's whole history. Only each bucket's last
    ``lookback`` rows are re-ranked per code, a table bounded by the number
    of buckets, so a code with a huge history is still split by time.
    """
    rows = team_games.withColumn("_bucket", F.floor(F.unix_date("game_date") / bucket_days)).withColumn(
        "_own", F.lit(True))
    newest = Window.partitionBy(key, "_bucket").orderBy(F.col("game_date").desc(), F.col("game_id").desc())
    tails = rows.withColumn("_k", F.row_number().over(newest)).where(F.col("_k") <= lookback).drop("_k")
    ahead = _history(key).rowsBetween(1, lookback)
    tails = tails.withColumn("_targets", F.collect_set("_bucket").over(ahead))
    halo = tails.select("*", F.explode("_targets").alias("_target")).where(F.col("_target") != F.col("_bucket"))
    halo = halo.drop("_bucket", "_targets").withColumnRenamed("_target", "_bucket").withColumn("_own", F.lit(False))
    return rows.unionByName(halo.select(*rows.columns))


def _window_form(frame: Window, scale: float = 1.0) -> list:
    cols = []
    for c in FORM_COLUMNS:
        if c in RATIOS:
            made, att = RATIOS[c]
            ratio = F.try_divide(F.sum(made).over(frame), F.sum(att).over(frame))
            cols.append((ratio * scale if scale != 1.0 else ratio).alias(f"avg_{c}"))
        else:
            cols.append(F.avg(c).over(frame).cast("double").alias(f"avg_{c}"))
    return cols


def with_rolling_features(team_games: DataFrame, window: int = 5) -> DataFrame:
    """All team-game columns plus the rolling form columns.

    Form at each game covers that game and up to ``window - 1`` before it;
    ratios are sum(made) / sum(attempted) on a 0 to 1 scale, null when nothing
    was attempted. This is the training view: a game's own stats are included.
    """
    frame = _bucketed_history().rowsBetween(-(window - 1), Window.currentRow)
    rows = with_halo(team_games, window - 1)
    out = rows.select("*", *_window_form(frame)).where(F.col("_own"))
    return out.drop("_bucket", "_own")


def team_rolling_features(team_games: DataFrame, window: int = 5) -> DataFrame:
    return with_rolling_features(team_games, window).select("game_id", "team_code", "game_date", *AVG_COLUMNS)


def with_point_in_time_features(team_games: DataFrame, window: int = 5, scale: float = 1.0) -> DataFrame:
    """All team-game columns plus ``prior_games`` and the form over the
    ``window`` previous games only (no leakage); a code's first game has
    ``prior_games`` 0 and null features."""
    frame = _bucketed_history().rowsBetween(-window, -1)
    rows = with_halo(team_games, window)
    out = rows.select("*", F.count(F.lit(1)).over(frame).cast("int").alias("prior_games"),
                      *_window_form(frame, scale)).where(F.col("_own"))
    return out.drop("_bucket", "_own")


def point_in_time_team_features(team_games: DataFrame, window: int = 5, scale: float = 1.0) -> DataFrame:
    return with_point_in_time_features(team_games, window, scale).select(
        "game_id", "team_code", "prior_games", *AVG_COLUMNS)


def recent_games(team_games: DataFrame, last_n: int = 5) -> DataFrame:
    """Each code's newest ``last_n`` rows with their recency rank (1 = newest).

    The rank filter is planned as a group limit on both sides of the shuffle.
    """
    w = Window.partitionBy("team_code").orderBy(F.col("game_date").desc(), F.col("game_id").desc())
    return team_games.withColumn("recency_rank", F.row_number().over(w)).where(F.col("recency_rank") <= last_n)


def form_aggregates() -> list:
    """A group of games as form: plain means, and shooting percentages to 2 places."""
    aggs = [F.avg("points").cast("double").alias("avg_points")]
    for c in FORM_COLUMNS:
        if c in RATIOS:
            made, att = RATIOS[c]
            aggs.append(percent_2dp(F.sum(made), F.sum(att)).alias(f"avg_{c}"))
        else:
            aggs.append(F.avg(c).cast("double").alias(f"avg_{c}"))
    return aggs


def team_form(team_games: DataFrame, last_n: int = 5) -> DataFrame:
    """Current form per team code over its newest ``last_n`` games.

    Means are unrounded; shooting percentages are 100 * sum(made) / sum(attempted)
    rounded exactly to 2 places (0 to 100 scale, as used for scoring).
    """
    return recent_games(team_games, last_n).groupBy("team_code").agg(*form_aggregates()).select(*TEAM_FORM_COLUMNS)


def team_recent_games(team_games: DataFrame, last_n: int = 5) -> DataFrame:
    return recent_games(team_games, last_n).select(
        "team_code", F.col("recency_rank").cast("int"), "game_id", "game_date", "points", "fgm", "fga")


def team_form_as_of(team_games: DataFrame, days: DataFrame, first_day: dt.date | str,
                    last_day: dt.date | str, last_n: int = 5) -> DataFrame:
    """Team form as it stood at the start of each day in ``days`` (column ``day``).

    ``days`` must lie within [first_day, last_day]. The form after a code's
    last game of a date holds from the next day up to and including the date
    of its next game. Each such form is computed once with a trailing window,
    its validity span is expanded to days and equi-joined to ``days``; no
    (team x day) product is formed.
    """
    part = _bucketed_history()
    frame = part.rowsBetween(-(last_n - 1), Window.currentRow)
    aggs = [F.avg("points").over(frame).cast("double").alias("avg_points")]
    for c in FORM_COLUMNS:
        if c in RATIOS:
            made, att = RATIOS[c]
            aggs.append(percent_2dp(F.sum(made).over(frame), F.sum(att).over(frame)).alias(f"avg_{c}"))
        else:
            aggs.append(F.avg(c).over(frame).cast("double").alias(f"avg_{c}"))
    lo = F.lit(first_day).cast("date")
    hi = F.lit(last_day).cast("date")
    rows = with_halo(team_games, last_n - 1)
    rolled = rows.select("team_code", "game_date", "_bucket", "_own",
                         F.lead("game_date").over(part).alias("lead_in_bucket"), *aggs).where(F.col("_own"))
    # The row after a bucket's last row is the first row of the code's next bucket;
    # the per-bucket table is bounded by the number of weeks per code.
    firsts = rows.where(F.col("_own")).groupBy("team_code", "_bucket").agg(F.min("game_date").alias("first_date"))
    firsts = firsts.select("team_code", "_bucket", F.lead("first_date").over(
        Window.partitionBy("team_code").orderBy("_bucket")).alias("next_bucket_date"))
    same = rolled["team_code"].eqNullSafe(firsts["team_code"]) & (rolled["_bucket"] == firsts["_bucket"])
    rolled = rolled.join(firsts, same).select(
        rolled["team_code"], "game_date", F.coalesce("lead_in_bucket", "next_bucket_date").alias("next_date"),
        *[F.col(c) for c in TEAM_FORM_COLUMNS[1:]])
    # Only a code's last game of a date starts a span; the next date ends it.
    rolled = rolled.where(F.col("next_date").isNull() | (F.col("next_date") > F.col("game_date")))
    spans = rolled.select(
        "*",
        F.greatest(F.date_add("game_date", 1), lo).alias("span_start"),
        F.least(F.coalesce("next_date", hi), hi).alias("span_end"),
    ).where(F.col("span_start") <= F.col("span_end"))
    exploded = spans.select("*", F.explode(F.sequence("span_start", "span_end")).alias("as_of_day"))
    # days holds at most one row per calendar day of [first_day, last_day].
    wanted = F.broadcast(days.select(F.col("day").alias("as_of_day")).distinct())
    return exploded.join(wanted, "as_of_day").select("team_code", "as_of_day", *TEAM_FORM_COLUMNS[1:])


def premier_days(team_games: DataFrame, league: str, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Distinct game days of one league within [start, end]."""
    return (team_games.where((F.col("league") == league)
                             & F.col("game_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
            .select(F.col("game_date").alias("day")).distinct())
