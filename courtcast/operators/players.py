"""Player reports: game log, short- versus long-term trends, identity and moves.

Per-player windows are keyed by ``player_id``; a player's history is a few
hundred games, and top-N rank filters run as group limits before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtcast.functions.rounding import hundredths
from courtcast.operators.flatten import first_player_lines, player_line_candidates
from courtcast.operators.form import with_halo

GAME_LOG_COLUMNS = ["game_id", "game_date", "team_code", "opp_team", "first_name", "last_name", "minutes",
                    "points", "tpm", "tpp", "fgm", "fgp", "ftm", "ftp", "tot_reb", "assists", "steals",
                    "blocks", "pra", "pa", "pr", "ra"]

# Trend measures: output name -> player-game columns summed per row.
TREND_MEASURES = [
    ("pts", ["points"]),
    ("tpm", ["tpm"]),
    ("reb", ["tot_reb"]),
    ("ast", ["assists"]),
    ("pra", ["points", "tot_reb", "assists"]),
    ("pr", ["points", "tot_reb"]),
    ("pa", ["points", "assists"]),
    ("ra", ["tot_reb", "assists"]),
    ("minutes", ["minutes"]),
]


def _measure(cols: list[str]):
    out = F.col(cols[0])
    for c in cols[1:]:
        out = out + F.col(c)
    return out
CHANGED = ["pts", "tpm", "reb", "ast"]

TREND_COLUMNS = ["player_id", "team_name", "team_code", "first_name", "last_name"]
for _name, _ in TREND_MEASURES:
    TREND_COLUMNS += [f"avg_{_name}_short", f"avg_{_name}_long"] + ([f"{_name}_change"] if _name in CHANGED else [])


def player_game_log(player_games: DataFrame, team_games: DataFrame) -> DataFrame:
    """Each player row paired with the other team of its game.

    A player whose team code matches neither side pairs with both teams.
    """
    opp = team_games.select("game_id", F.col("game_date"), F.col("team_code").alias("opp_team"))
    j = player_games.join(opp, "game_id").where(F.col("team_code") != F.col("opp_team"))
    return j.select(
        *GAME_LOG_COLUMNS[:18],
        (F.col("points") + F.col("tot_reb") + F.col("assists")).alias("pra"),
        (F.col("points") + F.col("assists")).alias("pa"),
        (F.col("points") + F.col("tot_reb")).alias("pr"),
        (F.col("tot_reb") + F.col("assists")).alias("ra"),
    )


def game_dates(dated: DataFrame) -> DataFrame:
    """One (game_id, game_date) row per game of a table keyed by game."""
    return dated.groupBy("game_id").agg(F.max("game_date").alias("game_date"))


def player_trends(player_games: DataFrame, dated_games: DataFrame, as_of: dt.date | str,
                  short: int = 3, long: int = 10, months: int = 3) -> DataFrame:
    """Short- and long-window means per player, and their change.

    ``dated_games`` supplies (game_id, game_date) and limits which games count.
    Only games dated after ``as_of`` minus ``months`` count (that day excluded).
    Means are exact two-place roundings; changes subtract the rounded means.
    """
    cutoff = F.add_months(F.lit(as_of).cast("date"), -months)
    rows = player_games.join(dated_games.select("game_id", "game_date"), "game_id").where(F.col("game_date") > cutoff)
    w = Window.partitionBy("player_id").orderBy(F.col("game_date").desc(), F.col("game_id").desc())
    ranked = rows.withColumn("rnk", F.row_number().over(w)).where(F.col("rnk") <= long)
    in_short = F.col("rnk") <= short
    aggs = [
        F.min_by(F.struct("team_name", "team_code", "first_name", "last_name"), F.col("rnk")).alias("who"),
        F.count(F.lit(1)).alias("n_long"),
        F.count(F.when(in_short, 1)).alias("n_short"),
    ]
    for name, cols in TREND_MEASURES:
        expr = _measure(cols)
        aggs.append(F.sum(expr).alias(f"s_long_{name}"))
        aggs.append(F.sum(F.when(in_short, expr)).alias(f"s_short_{name}"))
    g = ranked.groupBy("player_id").agg(*aggs)
    out = [F.col("player_id"), F.col("who.team_name"), F.col("who.team_code"),
           F.col("who.first_name"), F.col("who.last_name")]
    for name, _ in TREND_MEASURES:
        short_mean = hundredths(F.col(f"s_short_{name}"), F.col("n_short"))
        long_mean = hundredths(F.col(f"s_long_{name}"), F.col("n_long"))
        out += [short_mean.alias(f"avg_{name}_short"), long_mean.alias(f"avg_{name}_long")]
        if name in CHANGED:
            # Subtract whole hundredths so the change is exact to two places.
            change = (F.round(short_mean * 100) - F.round(long_mean * 100)) / 100.0
            out.append(change.alias(f"{name}_change"))
    return g.select(*out)


def player_latest_identity(player_games: DataFrame, dated_games: DataFrame) -> DataFrame:
    """Latest team and name per player, from their most recent dated game."""
    rows = player_games.join(game_dates(dated_games), "game_id")
    g = rows.groupBy("player_id").agg(
        F.max_by(F.struct("team_name", "team_code", "first_name", "last_name"),
                 F.struct("game_date", "game_id")).alias("who"),
        F.count(F.lit(1)).alias("games"),
        F.max("game_date").alias("last_game_date"),
    )
    return g.select("player_id", "who.team_name", "who.team_code", "who.first_name", "who.last_name",
                    "games", "last_game_date")


def player_team_changes(player_games: DataFrame, team_games: DataFrame) -> DataFrame:
    """Rows where a player's team code differs from their previous game's."""
    sides = team_games.select("game_id", "team_code", "game_date").dropDuplicates(["game_id", "team_code"])
    rows = player_games.select("player_id", "game_id", "team_code").join(sides, ["game_id", "team_code"])
    # The previous game is found per (player, week) with one borrowed earlier row.
    rows = with_halo(rows, 1, key="player_id")
    w = Window.partitionBy("player_id", "_bucket").orderBy("game_date", "game_id")
    moved = rows.select("*", F.lag("team_code").over(w).alias("from_team")).where(F.col("_own"))
    return moved.where(F.col("from_team").isNotNull() & (F.col("from_team") != F.col("team_code"))).select(
        "player_id", "game_id", F.col("game_date").alias("change_date"), "from_team",
        F.col("team_code").alias("to_team"))


def unmatched_player_teams(player_games: DataFrame, team_games: DataFrame) -> DataFrame:
    """Player rows whose team code is neither of their game's team codes."""
    sides = team_games.groupBy("game_id").agg(F.array_sort(F.collect_set("team_code")).alias("codes"))
    j = player_games.select("game_id", "player_id", "team_code").join(sides, "game_id")
    return j.where(~F.coalesce(F.array_contains("codes", F.col("team_code")), F.lit(False))).select(
        "game_id", "player_id", "team_code", F.array_join("codes", ",").alias("side_codes"))


# A listed player sat out when no minutes were played, or none are known and no points either.
SAT_OUT = "coalesce(minutes = 0, points IS NULL)"


def known_player_lines(player_box_feed: DataFrame, keep: tuple[str, ...] = ("league",)) -> DataFrame:
    """First delivery per game and player, with missing numbers left unknown,
    and ``played``: null for lines with unreadable values."""
    lines = player_line_candidates(first_player_lines(player_box_feed), null_as_zero=False, keep=keep)
    return lines.withColumn("played", F.when(F.col("reject_reason").isNull(), ~F.expr(SAT_OUT)))


def player_season_averages(player_box_feed: DataFrame) -> DataFrame:
    """Means per player, league and season over games played, each over the
    games where the number is known; players who never played keep a row."""
    lines = known_player_lines(player_box_feed).where("played is not null")

    def mean(stat: str):
        known = F.when(F.col("played"), F.col(stat))
        return hundredths(F.sum(known), F.count(known)).alias(f"avg_{stat}")

    def percent(made: str, attempted: str, name: str):
        known = F.col("played") & F.col(made).isNotNull() & F.col(attempted).isNotNull()
        return hundredths(F.sum(F.when(known, F.col(made))), F.sum(F.when(known, F.col(attempted))), 100).alias(name)

    return lines.groupBy("player_id", "league", "season").agg(
        F.count("*").alias("listed"), F.count_if("played").alias("played"),
        *[mean(c) for c in ("minutes", "points", "tot_reb", "assists", "steals", "blocks")],
        percent("fgm", "fga", "fgp"), percent("tpm", "tpa", "tpp"), percent("ftm", "fta", "ftp"))


def player_absence_effect(player_box_feed: DataFrame, team_games: DataFrame) -> DataFrame:
    """A team's mean margin with and without each player, between the player's
    first and last line for it.

    Running totals over a team's games give the sum over any span, so games a
    player missed are counted without pairing every player with every game.
    """
    lines = known_player_lines(player_box_feed).select("game_id", "player_id", "team_code", "played")
    sides = team_games.select("game_id", "team_code", "league", "season", "game_date", "plus_minus")
    listed = sides.join(lines.select("game_id", "team_code").distinct(), ["game_id", "team_code"], "left_semi")
    so_far = Window.partitionBy("league", "season", "team_code").orderBy("game_date", "game_id")
    listed = listed.select("*", F.row_number().over(so_far).alias("nth"), F.sum("plus_minus").over(
        so_far.rowsBetween(Window.unboundedPreceding, 0)).alias("total"))
    own = lines.join(listed, ["game_id", "team_code"])
    played, unread, margin = F.col("played"), F.col("played").isNull(), F.col("plus_minus")
    spans = own.groupBy("player_id", "league", "season", "team_code").agg(
        F.count_if(played).alias("games_with"), F.coalesce(F.sum(F.when(played, margin)), F.lit(0)).alias("sum_with"),
        F.count_if(unread).alias("unread"), F.coalesce(F.sum(F.when(unread, margin)), F.lit(0)).alias("sum_unread"),
        (F.max("nth") - F.min("nth") + 1).alias("span"),
        (F.max_by("total", "nth") - F.min_by(F.col("total") - margin, "nth")).alias("sum_span"))
    spans = spans.withColumn("games_without", F.col("span") - F.col("games_with") - F.col("unread"))
    rows = spans.where("games_with > 0 and games_without > 0").select(
        "player_id", "league", "season", "team_code", "games_with", "games_without",
        (F.col("sum_with") / F.col("games_with")).alias("margin_with"),
        ((F.col("sum_span") - F.col("sum_with") - F.col("sum_unread")) / F.col("games_without")).alias("margin_without"))
    return rows.withColumn("effect", F.col("margin_with") - F.col("margin_without"))
