"""Job: the clean keyword event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendspark.session import fresh_dir
from trendspark.sources.ingest import ingest_events, spelling_groups
from trendspark.sources.tables import keyword_events


def ingest_keyword_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, deduplicate and write the events; return the clean table as written."""
    clean, _ = ingest_events(keyword_events(spark, data_dir), fresh_dir(spark, "ingest"))
    return clean


INGEST_KEYWORD_EVENTS_SQL = """
select event_id, seq, ts, keyword, event_time, arrival_time, source from (
  select *, row_number() over (partition by event_id order by seq) as r from keyword_events
  where keyword is not null and regexp_replace(keyword, '^[\\s\\xa0]+|[\\s\\xa0]+$', '', 'g') <> '')
where r = 1
"""


def keyword_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw spellings that fold to the same keyword (case and white space), with their events.

    One row per spelling of every folded keyword that has more than one
    spelling: key, variant, events, variants.  Shows which raw keywords a
    case-insensitive match merges and which spelling carries the volume.
    """
    events = keyword_events(spark, data_dir)
    return spelling_groups(events)


KEYWORD_VARIANTS_SQL = """
with e as (select keyword,
             lower(regexp_replace(regexp_replace(keyword, '^[\\s\\xa0]+|[\\s\\xa0]+$', '', 'g'),
                                  '[\\s\\xa0]+', ' ', 'g')) as key
           from keyword_events where keyword is not null),
s as (select key, keyword as variant, count(*)::bigint as events from e where key <> '' group by all),
v as (select *, count(*) over (partition by key)::bigint as variants from s)
select key, variant, events, variants from v where variants > 1
"""
