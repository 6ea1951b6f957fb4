"""Jobs: accessibility scores, ranking and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark import config
from trendspark.operators import bursts, scoring, windows
from trendspark.session import fresh_dir
from trendspark.sources.tables import counted_events, read_table

RANK_K = 10
TREND_WEEK = 52
SCORE_T = 6000
SCORE_W = config.TICKS_PER_WEEK

# Weighted accessibility score in SQL, same factor order and arithmetic.
_S = """(0.0::double
  + 0.20::double * ((coalesce(wheelchair_friendly, 0)::double - 0) / 1)
  + 0.25::double * ((coalesce(adaptive_wearability, 0)::double - 1) / 4)
  + 0.25::double * ((coalesce(size_inclusive, 0)::double - 1) / 4)
  + 0.15::double * ((coalesce(sensory_friendly, 0)::double - 0) / 1)
  + 0.15::double * ((coalesce(price_accessibility, 0)::double - 1) / 4))"""


def _label(s: str) -> str:
    return (
        f"case when {s} >= 0.80 then 'Highly Accessible' when {s} >= 0.55 then 'Moderately Accessible' "
        f"when {s} >= 0.30 then 'Limited Accessibility' else 'Low Accessibility' end"
    )


_FACTORS = f"""
with f as (select keyword, {_S} as s from factor_scores where keyword <> '_schema')
"""


def _factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.factor_table(read_table(spark, data_dir, "factor_scores"))


def accessibility_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label of every keyword of the factor table."""
    out = scoring.score_factors(_factors(spark, data_dir))
    return out.select("keyword", F.round("s", 4).alias("score"), "label")


ACCESSIBILITY_SCORES_SQL = _FACTORS + f"select keyword, round(s, 4) as score, {_label('s')} as label from f"


def score_window_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the keywords active in the week ending at tick 6000."""
    counts = windows.window_counts_at(counted_events(spark, data_dir), SCORE_T, SCORE_W)
    out = scoring.score_keywords(counts, _factors(spark, data_dir))
    return out.select("keyword", "count", F.round("s", 4).alias("score"), "label")


SCORE_WINDOW_KEYWORDS_SQL = _FACTORS + f""",
c as (select keyword, count(*)::bigint as count from keyword_events
      where keyword is not null and ts > 6000 - 168 and ts <= 6000 group by keyword)
select c.keyword, c.count, coalesce(round(f.s, 4), 0.0) as score,
  case when f.keyword is null then 'NO_DATA' else {_label('f.s')} end as label
from c left join f on c.keyword = f.keyword
"""


def detection_score_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accessibility of current-period keywords with the neutral default for unknown ones."""
    cp = bursts.cur_prev_counts(counted_events(spark, data_dir)).where(F.col("cur") > 0)
    out = scoring.detection_defaults(scoring.score_keywords(cp.select("keyword"), _factors(spark, data_dir)))
    return out.select("keyword", F.round("s", 3).alias("access"), F.col("label").alias("access_label"))


DETECTION_SCORE_DEFAULTS_SQL = _FACTORS + f""",
k as (select distinct keyword from keyword_events where keyword is not null and ts > 4380 and ts <= 8760)
select k.keyword, case when f.keyword is null then 0.65 else round(f.s, 3) end as access,
  case when f.keyword is null then 'Moderately Accessible' else {_label('f.s')} end as access_label
from k left join f on k.keyword = f.keyword
"""


def _week_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "keyword_counts").where(F.col("week") == TREND_WEEK)


def rank_by_accessibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """The week's trending keywords ranked by accessibility, top ten."""
    trends = _week_trends(spark, data_dir).where(F.col("cnt").isNotNull())
    trends = scoring.with_input_order(trends, [F.col("cnt").desc(), F.col("keyword").asc()])
    out = scoring.rank_by_accessibility(trends, _factors(spark, data_dir), RANK_K)
    return out.select(
        "rank", "keyword", "cnt", "input_order", "accessibility_score", "accessibility_label"
    )


RANK_BY_ACCESSIBILITY_SQL = _FACTORS + f""",
t as (select keyword, cnt, row_number() over (order by cnt desc, keyword)::bigint as input_order
      from keyword_counts where week = 52 and cnt is not null),
sc as (select t.*, coalesce(f.s, 0.0) as s,
         case when f.keyword is null then 'NO_DATA' else {_label('f.s')} end as lab
       from t left join f on t.keyword = f.keyword)
select * from (
  select row_number() over (order by s desc, input_order)::int as rank, keyword, cnt, input_order,
         round(s, 4) as accessibility_score, lab as accessibility_label from sc)
where rank <= 10
"""


def accessibility_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-52 trending keywords without factor data or with a low score."""
    return scoring.accessibility_alerts(_week_trends(spark, data_dir), _factors(spark, data_dir))


ACCESSIBILITY_ALERTS_SQL = _FACTORS + f""",
t as (select distinct keyword from keyword_counts where week = 52),
l as (select t.keyword, case when f.keyword is null then 'NO_DATA' else {_label('f.s')} end as accessibility_label
      from t left join f on t.keyword = f.keyword)
select * from l where accessibility_label in ('NO_DATA', 'Low Accessibility')
"""


def publish_factor_table(factor_scores: DataFrame, path: str) -> DataFrame:
    """Write the clean lookup table (documentation row dropped, values as they are).

    ``path`` must not exist yet; an existing table is never replaced.
    """
    clean = scoring.factor_table(factor_scores)
    clean.write.mode("errorifexists").parquet(path)
    return clean.sparkSession.read.schema(clean.schema).parquet(path)


def load_factor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the factor table as a lookup table and return it."""
    raw = read_table(spark, data_dir, "factor_scores")
    return publish_factor_table(raw, fresh_dir(spark, "factor_table"))


LOAD_FACTOR_TABLE_SQL = "select * from factor_scores where keyword <> '_schema'"
