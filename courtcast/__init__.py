"""courtcast: basketball feed loading, team and player form, score forecasting
and forecast grading, written as Spark DataFrame jobs.

Layout:
  sources/    landed feed tables and their nested schemas
  functions/  column expressions (number parsing, New York days, exact rounding, grading)
  operators/  DataFrame -> DataFrame transformations (flattening, form, matchups, reports)
  model/      MLlib feature encoding, splitting, training and scoring
  plans/      jobs that write tables: incremental loads, backfills, prediction store
  streaming/  Structured Streaming versions of the loads and reports
"""

__all__ = ["session"]
