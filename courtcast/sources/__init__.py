"""Landed feed tables and the schemas of their nested JSON fields."""

from courtcast.sources.feeds import read_table, read_tables
from courtcast.sources.schemas import BOOKMAKERS_SCHEMA, STAT_FIELDS, STATISTICS_SCHEMA

__all__ = ["read_table", "read_tables", "BOOKMAKERS_SCHEMA", "STAT_FIELDS", "STATISTICS_SCHEMA"]
