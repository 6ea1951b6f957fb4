"""Jobs: window counts, top-K, stream totals.

Each job takes (spark, data_dir) and returns a DataFrame.  The ``*_SQL``
constants state the same result in plain SQL over the raw tables (registered
as views under their names); the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark import config
from trendspark.operators import ordering, ranking, windows
from trendspark.sources.tables import counted_events, keyword_events

WINDOW_T = 6000
WINDOW_W = config.TICKS_PER_WEEK
FINAL_W = config.TICKS_PER_WEEK
RUNNING_W = config.TICKS_PER_DAY
TOP_K = 10
NTH = 100


def window_counts_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword counts in the week ending at tick 6000."""
    return windows.window_counts_at(counted_events(spark, data_dir), WINDOW_T, WINDOW_W)


WINDOW_COUNTS_AT_SQL = """
select keyword, count(*)::bigint as count from keyword_events
where keyword is not null and ts > 6000 - 168 and ts <= 6000
group by keyword
"""


def final_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword counts in the last week of the stream."""
    return windows.final_window_counts(counted_events(spark, data_dir), FINAL_W)


FINAL_WINDOW_COUNTS_SQL = """
with t as (select max(ts) as t from keyword_events where keyword is not null)
select keyword, count(*)::bigint as count from keyword_events, t
where keyword is not null and ts > t.t - 168 and ts <= t.t
group by keyword
"""


def top_k_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten keywords with the most events."""
    return ranking.top_k_keywords(counted_events(spark, data_dir), TOP_K)


TOP_K_KEYWORDS_SQL = """
select * from (
  select row_number() over (order by count(*) desc, keyword)::int as rank, keyword,
         count(*)::bigint as count
  from keyword_events where keyword is not null group by keyword)
where rank <= 10
"""


def running_keyword_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event, same-keyword events in the trailing day right after it arrives."""
    out = windows.running_keyword_count(counted_events(spark, data_dir), RUNNING_W)
    return out.select("seq", "keyword", "ts", "count")


RUNNING_KEYWORD_COUNT_SQL = """
select seq, keyword, ts,
  (count(*) over (partition by keyword order by ts, seq rows between unbounded preceding and current row)
   - count(*) over (partition by keyword order by ts range between unbounded preceding and 24 preceding))::bigint
   as count
from keyword_events where keyword is not null
"""


def stream_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of the stream: events, distinct keywords and events, tick extent."""
    ev = keyword_events(spark, data_dir)
    return ev.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_events"),
        F.count_distinct("keyword").cast("bigint").alias("distinct_keywords"),
        F.count_distinct("event_id").cast("bigint").alias("distinct_events"),
        F.min("ts").cast("bigint").alias("min_ts"),
        F.max("ts").cast("bigint").alias("max_ts"),
    )


STREAM_SUMMARY_STATS_SQL = """
select count(*)::bigint as total_events, count(distinct keyword)::bigint as distinct_keywords,
  count(distinct event_id)::bigint as distinct_events, min(ts)::bigint as min_ts, max(ts)::bigint as max_ts
from keyword_events
"""


def global_event_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its 0-based position in (ts, seq) order."""
    ev = keyword_events(spark, data_dir).select("seq", "ts", "keyword")
    positioned, _ = ordering.stream_position(ev)
    return positioned.select("seq", "ts", "keyword", "position")


GLOBAL_EVENT_INDEX_SQL = """
select seq, ts, keyword, (row_number() over (order by ts, seq) - 1)::bigint as position
from keyword_events
"""


def every_nth_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 100th event of the ordered stream, the first one skipped."""
    ev = keyword_events(spark, data_dir).select("seq", "ts", "keyword")
    positioned, _ = ordering.stream_position(ev)
    return ordering.every_nth(positioned, NTH).select("position", "seq", "ts", "keyword")


EVERY_NTH_EVENT_SQL = """
select * from (
  select (row_number() over (order by ts, seq) - 1)::bigint as position, seq, ts, keyword
  from keyword_events)
where position > 0 and position % 100 = 0
"""
