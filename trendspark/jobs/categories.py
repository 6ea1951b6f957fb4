"""Jobs: trends and accessibility per garment category, from raw events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendspark import config
from trendspark.functions.lifecycle import trend_label
from trendspark.functions.text import keyword_key
from trendspark.jobs.scoring import _S, _factors
from trendspark.operators import scoring
from trendspark.session import fresh_dir
from trendspark.sources.ingest import first_deliveries, ingest_events
from trendspark.sources.tables import keyword_events, read_table

UNCATEGORISED = "uncategorised"
TOP = 5


def _clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """ts and cleaned keyword of every event, redelivered copies and unusable rows dropped."""
    first = first_deliveries(keyword_events(spark, data_dir))
    usable, _ = ingest_events(first, fresh_dir(spark, "category-events"))
    return usable.select("ts", keyword_key(F.col("keyword")).alias("keyword"))


def _categorised(rows: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    categories = read_table(spark, data_dir, "keyword_categories")
    category = F.coalesce("category", F.lit(UNCATEGORISED))
    return rows.join(categories, "keyword", "left").withColumn("category", category)


_CLEAN = """
with d as (select *, row_number() over (partition by event_id order by seq) as copy from keyword_events),
k as (select ts, lower(regexp_replace(regexp_replace(keyword, '^[\\s\\xa0]+|[\\s\\xa0]+$', '', 'g'),
        '[\\s\\xa0]+', ' ', 'g')) as keyword from d where copy = 1),
e as (select ts, k.keyword, coalesce(c.category, 'uncategorised') as category
      from k left join keyword_categories c on c.keyword = k.keyword where k.keyword <> '')
"""


def category_accessibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean accessibility of what people look for, per category; unknown keywords count 0.5."""
    counts = _clean_events(spark, data_dir).groupBy("keyword").agg(F.count("*").alias("n"))
    scored = scoring.score_keywords(counts, _factors(spark, data_dir), missing_score=0.5)
    n, unknown = F.col("n"), F.col("label") == config.NO_DATA
    return (
        _categorised(scored, spark, data_dir)
        .groupBy("category")
        .agg(
            F.sum(n).alias("events"),
            F.sum(F.when(unknown, n).otherwise(0)).alias("unknown_events"),
            (F.sum(F.col("s") * n) / F.sum(n)).alias("accessibility"),
        )
    )


CATEGORY_ACCESSIBILITY_SQL = _CLEAN + f"""
select category, count(*) as events, count(*) filter (where f.keyword is null) as unknown_events,
       avg(case when f.keyword is null then 0.5 else {_S} end) as accessibility
from e left join (select * from factor_scores where keyword <> '_schema') f on f.keyword = e.keyword
group by category
"""


def category_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week and category its volume and its top five keywords; written as a table."""
    week = F.ceil(F.col("ts") / config.TICKS_PER_WEEK)
    weekly = _clean_events(spark, data_dir).groupBy(week.alias("week"), "keyword").agg(F.count("*").alias("cur"))
    before = weekly.select((F.col("week") + 1).alias("week"), "keyword", F.col("cur").alias("prev"))
    both = _categorised(weekly.join(before, ["week", "keyword"], "left").fillna(0, ["prev"]), spark, data_dir)
    totals = both.groupBy("week", "category").agg(F.sum("cur").alias("category_events"))
    order = Window.partitionBy("week", "category").orderBy(F.desc("cur"), "keyword")
    top = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)
    score = F.col("cur") / F.greatest("prev", F.lit(1))
    report = top.join(totals, ["week", "category"]).select(
        "week",
        "category",
        "rank",
        "keyword",
        "cur",
        "prev",
        F.when(score > config.BURST_THRESHOLD, score).otherwise(F.lit(0.0)).alias("burst_score"),
        trend_label(F.col("cur"), F.col("prev")).alias("label"),
        "category_events",
    )
    path = fresh_dir(spark, "category-trend-report")
    report.write.parquet(path)
    return spark.read.schema(report.schema).parquet(path)


CATEGORY_TREND_REPORT_SQL = _CLEAN + """,
w as (select ceil(ts / 168)::bigint as week, category, keyword, count(*) as cur from e group by all),
r as (select w.*, coalesce(p.cur, 0) as prev, sum(w.cur) over (partition by w.week, w.category)::bigint as category_events,
        row_number() over (partition by w.week, w.category order by w.cur desc, w.keyword)::int as rank
      from w left join w p on p.keyword = w.keyword and p.week = w.week - 1)
select week, category, rank, keyword, cur, prev,
  case when cur / greatest(prev, 1) > 2.0 then cur / greatest(prev, 1) else 0.0 end as burst_score,
  case when prev = 0 then 'New' when cur < prev then 'Fading' when cur > 1.3 * prev then 'New' else 'Cyclical' end as label,
  category_events
from r where rank <= 5
"""
