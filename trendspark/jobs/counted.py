"""Jobs over the weekly counted feed: expansion, weighted window totals, merged streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendspark import config
from trendspark.operators import counted, windows
from trendspark.sources.tables import counted_events, read_table

WEEK_T = 52
WEEK_W = 4


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "keyword_counts")


def expand_counted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One (week, keyword) row per counted event."""
    return counted.expand_counted(_counts(spark, data_dir).select("week", "keyword", "cnt"))


EXPAND_COUNTED_ROWS_SQL = """
select week, keyword from (select week, keyword, unnest(range(cnt)) from keyword_counts where cnt > 0)
"""


def weighted_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword totals over the last four weeks, from counted rows used as weights."""
    return windows.weighted_window_counts(_counts(spark, data_dir), WEEK_T, WEEK_W)


WEIGHTED_WINDOW_COUNTS_SQL = """
select * from (
  select keyword, sum(cnt)::bigint as total from keyword_counts
  where week > 52 - 4 and week <= 52 and cnt > 0 group by keyword)
where total > 0
"""


def merge_event_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events (by week) and expanded counted rows as one ordered stream."""
    events = counted_events(spark, data_dir).select("seq", "ts", "keyword")
    return counted.merge_streams(events, _counts(spark, data_dir), config.TICKS_PER_WEEK)


MERGE_EVENT_STREAMS_SQL = """
with m as (
  select ceil(ts / 168)::bigint as ts, 1 as source_no, seq as o, keyword
  from keyword_events where keyword is not null
  union all
  select week, 2, 0, keyword from (select week, keyword, unnest(range(cnt)) from keyword_counts where cnt > 0))
select (row_number() over (order by ts, source_no, o, keyword) - 1)::bigint as position,
  ts, source_no::int as source_no, keyword
from m
"""
