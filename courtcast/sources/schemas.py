"""Explicit schemas for the JSON text columns of the feeds.

Stat values are declared as strings: the feeds send numbers as text and
sometimes as bare numbers, and both must load before validation casts them.
"""

from pyspark.sql import types as T

# Team box-score statistic fields, in the order the feed sends them.
STAT_FIELDS = [
    "plusMinus", "fgm", "fga", "fgp", "ftm", "fta", "ftp", "tpm", "tpa", "tpp",
    "offReb", "defReb", "totReb", "assists", "pFouls", "steals", "turnovers", "blocks",
]

STATISTICS_SCHEMA = T.ArrayType(
    T.StructType([T.StructField(name, T.StringType()) for name in STAT_FIELDS])
)

OUTCOME = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("point", T.DoubleType()),
])
MARKET = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("last_update", T.StringType()),
    T.StructField("outcomes", T.ArrayType(OUTCOME)),
])
BOOKMAKER = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("last_update", T.StringType()),
    T.StructField("markets", T.ArrayType(MARKET)),
])
BOOKMAKERS_SCHEMA = T.ArrayType(BOOKMAKER)
