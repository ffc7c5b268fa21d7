"""Winner, hit and underdog rules used to grade forecasts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def winner(home_plus_minus: Column, home_code: Column, visitor_code: Column) -> Column:
    """'TIE' at a zero margin, the home code when positive, else the visitor code."""
    return (
        F.when(home_plus_minus == 0, F.lit("TIE"))
        .when(home_plus_minus > 0, home_code)
        .when(home_plus_minus < 0, visitor_code)
    )


def hit_label(predicted: Column, actual: Column) -> Column:
    """'HIT' when the two winners agree, else the empty string (also if unplayed)."""
    return F.when(predicted == actual, F.lit("HIT")).otherwise(F.lit(""))


def underdog_pick(home_points: Column, visitor_points: Column, home_odds: Column, visitor_odds: Column) -> Column:
    """1 when the side with more forecast points carries the strictly higher price."""
    return F.when(
        ((home_points > visitor_points) & (home_odds > visitor_odds))
        | ((visitor_points > home_points) & (visitor_odds > home_odds)),
        F.lit(1),
    ).otherwise(F.lit(0))
