"""Jobs over the detection request log: keyword items, slugs, parameters, matched events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.functions.text import keyword_slug as slug_of
from trendspark.functions.text import signed_int, split_items
from trendspark.operators import requests as rq
from trendspark.sources.tables import counted_events, keyword_events, read_table


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detect_requests")


# Kept list items in SQL: split, trim (ASCII white space and no-break space), drop empties.
_ITEMS = """
with s as (select request_id, unnest(string_split(keywords, ',')) as raw,
                  generate_subscripts(string_split(keywords, ','), 1) as p
           from detect_requests where keywords is not null),
t as (select request_id, p, regexp_replace(raw, '^[\\s\\xa0]+|[\\s\\xa0]+$', '', 'g') as keyword from s),
items as (select request_id, (row_number() over (partition by request_id order by p))::int as item_no, keyword
          from t where keyword <> '')
"""


def parse_request_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's keyword list as one row per kept item."""
    return rq.request_items(_requests(spark, data_dir))


PARSE_REQUEST_KEYWORDS_SQL = _ITEMS + "select request_id, item_no, keyword from items"


def keyword_slug(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend file name expected for each requested keyword item."""
    return rq.with_slugs(rq.request_items(_requests(spark, data_dir)))


KEYWORD_SLUG_SQL = _ITEMS + """
select request_id, item_no, keyword, replace(replace(lower(keyword), ' ', '_'), '-', '_') || '.csv' as slug
from items
"""


def request_window_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's window length, method and threshold as detection will use them."""
    return rq.resolved_parameters(_requests(spark, data_dir))


REQUEST_WINDOW_LENGTH_SQL = """
select request_id, weeks,
  (case weeks when 4 then 400 when 8 then 800 when 12 then 1500 when 26 then 3000 when 52 then 6000
   else 1500 end)::int as window,
  case when method in ('diff', 'difference') then 'difference' else 'ratio' end as method_norm,
  coalesce(threshold, 2.0)::double as threshold_used
from detect_requests
"""


def requested_keyword_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events matching (ignoring case) the keywords of the earliest request with a list."""
    first = rq.earliest_listed_request(_requests(spark, data_dir))
    items = rq.request_items(first)
    events = keyword_events(spark, data_dir).select("seq", "keyword", "ts")
    return rq.events_matching_items(events, items)


REQUESTED_KEYWORD_EVENTS_SQL = """
with r as (select keywords from detect_requests
           where keywords is not null and regexp_replace(keywords, '^[\\s\\xa0]+|[\\s\\xa0]+$', '', 'g') <> ''
           order by requested_at, request_id limit 1),
t as (select regexp_replace(unnest(string_split(keywords, ',')), '^[\\s\\xa0]+|[\\s\\xa0]+$', '', 'g') as k from r),
i as (select distinct lower(k) as k from t where k <> '')
select seq, keyword, ts from keyword_events where lower(keyword) in (select k from i)
"""


def request_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every requested keyword: requests, the source that answers it, and its events."""
    asked = read_table(spark, data_dir, "detect_requests").select(
        "request_id", F.explode(F.array_distinct(split_items(F.col("keywords")))).alias("keyword")
    )
    items = asked.groupBy("keyword").agg(F.count_distinct("request_id").alias("requests"))
    items = items.withColumn("file_name", slug_of(F.col("keyword")))
    items = items.withColumn("folded", F.lower("keyword"))
    value = signed_int(F.col("c2"))
    files = (
        read_table(spark, data_dir, "trend_lines")
        .where((F.col("line_no") > 1) & value.isNotNull())
        .groupBy("file_name")
        .agg(F.sum(F.greatest(value, F.lit(1)).cast("long")).alias("real"))
    )
    stream = (
        counted_events(spark, data_dir)
        .groupBy(F.lower("keyword").alias("folded"))
        .agg(F.count("*").alias("streamed"))
    )
    source = (
        F.when(F.col("real").isNotNull(), "Real CSV")
        .when(F.col("streamed").isNotNull(), "Synthetic")
        .otherwise("None")
    )
    return items.join(files, "file_name", "left").join(stream, "folded", "left").select(
        "keyword",
        "requests",
        source.alias("data_source"),
        F.coalesce("real", "streamed", F.lit(0)).cast("long").alias("events"),
    )


REQUEST_SOURCE_COVERAGE_SQL = """
with i as (select request_id, regexp_replace(unnest(string_split(keywords, ',')),
             '^[\\s\\xa0]+|[\\s\\xa0]+$', '', 'g') as keyword from detect_requests),
r as (select keyword, count(distinct request_id) as requests from i where keyword <> '' group by keyword),
f as (select file_name, sum(greatest(regexp_extract(c2, '[+-]?[0-9]+')::int, 1))::bigint as n from trend_lines
      where line_no > 1 and regexp_matches(c2, '^[\\s\\xa0]*[+-]?[0-9]+[\\s\\xa0]*$') group by file_name),
e as (select lower(keyword) as k, count(*) as n from keyword_events where keyword is not null group by 1)
select r.keyword, requests,
  case when f.n is not null then 'Real CSV' when e.n is not null then 'Synthetic' else 'None' end as data_source,
  coalesce(f.n, e.n, 0) as events
from r left join f on f.file_name = replace(replace(lower(r.keyword), ' ', '_'), '-', '_') || '.csv'
  left join e on e.k = lower(r.keyword)
"""
