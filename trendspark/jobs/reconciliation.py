"""Job: the partner's weekly counts against the events received over the partner channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.functions.text import keyword_key
from trendspark.operators.comparison import ONLY_LEFT, ONLY_RIGHT, compare_tables
from trendspark.sources.tables import keyword_events, read_table

PARTNER = "partner_feed"
HOURS_PER_WEEK = 168


def partner_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week and keyword, both counts and whether they agree; a side without any has null.

    Keywords are compared without regard to case and white space.  A feed row that
    was sent twice and an event that was delivered twice count once.
    """
    cleaned = lambda df: df.withColumn("keyword", keyword_key(F.col("keyword"))).where("keyword <> ''")
    sent = read_table(spark, data_dir, "keyword_counts").where("cnt is not null").distinct()
    feed = cleaned(sent).groupBy("week", "keyword").agg(F.sum("cnt").alias("n"))
    received = keyword_events(spark, data_dir).where(F.col("source") == PARTNER)
    first = received.groupBy("event_id").agg(F.min_by(F.struct("keyword", "ts"), "seq").alias("first"))
    week = F.ceil(F.col("ts") / HOURS_PER_WEEK).alias("week")
    events = cleaned(first.select("first.*")).groupBy(week, "keyword").agg(F.count("*").alias("n"))
    status = F.col("status")
    return compare_tables(feed, events, ["week", "keyword"]).select(
        "week",
        "keyword",
        F.col("left.n").alias("feed_count"),
        F.col("right.n").alias("event_count"),
        F.when(status == ONLY_LEFT, F.lit("only_in_feed"))
        .when(status == ONLY_RIGHT, F.lit("only_in_events"))
        .otherwise(status)
        .alias("status"),
    )


PARTNER_FEED_RECONCILIATION_SQL = """
with f0 as (select distinct week, keyword, cnt from keyword_counts where cnt is not null),
f1 as (select week, lower(trim(regexp_replace(keyword, '[\\s\\xa0]+', ' ', 'g'))) as keyword, cnt from f0),
f as (select week, keyword, sum(cnt)::bigint as n from f1 where keyword <> '' group by week, keyword),
e0 as (select event_id, arg_min(struct_pack(k := keyword, ts := ts), seq) as r from keyword_events
       where source = 'partner_feed' group by event_id),
e1 as (select ceil(r.ts / 168.0)::bigint as week, lower(trim(regexp_replace(r.k, '[\\s\\xa0]+', ' ', 'g'))) as keyword
       from e0),
e as (select week, keyword, count(*)::bigint as n from e1 where keyword <> '' group by week, keyword)
select coalesce(f.week, e.week) as week, coalesce(f.keyword, e.keyword) as keyword,
  f.n as feed_count, e.n as event_count,
  case when e.n is null then 'only_in_feed' when f.n is null then 'only_in_events'
       when e.n = f.n then 'equal' else 'different' end as status
from f full join e on f.week = e.week and f.keyword = e.keyword
"""
