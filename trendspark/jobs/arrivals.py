"""Jobs on arrival order: late events and the per-day count table merged by arrival day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendspark.operators.lateness import late_events
from trendspark.session import fresh_dir
from trendspark.sources.tables import keyword_events
from trendspark.streaming.daily_table import DailyCountTable, merge_arrivals

LATE_DELAY_SECONDS = 3600


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that arrived more than an hour behind the event-time high-water mark."""
    late = late_events(keyword_events(spark, data_dir), LATE_DELAY_SECONDS)
    return late.select("seq", "event_id", "keyword", "event_time", "high", "lateness_seconds")


LATE_EVENT_REPORT_SQL = """
with m as (
  select seq, event_id, keyword, event_time,
         max(event_time) over (order by seq rows between unbounded preceding and 1 preceding) as high
  from keyword_events)
select seq, event_id, keyword, event_time, high,
       (epoch_us(high) - epoch_us(event_time))::double / 1e6 as lateness_seconds
from m where high is not null and event_time < high - interval 1 hour
"""


def upsert_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every arrival day's events into a fresh per-(day, keyword) count table."""
    table = DailyCountTable(spark, fresh_dir(spark, "daily-counts"))
    return merge_arrivals(table, keyword_events(spark, data_dir))


UPSERT_DAILY_COUNTS_SQL = """
select (event_time at time zone 'UTC')::date as day, keyword, count(*)::bigint as count,
       max((arrival_time at time zone 'UTC')::date) as last_batch
from keyword_events where keyword is not null group by all
"""
