"""Jobs: half-year counts, bursts, lifecycle labels and detection quality.

The current period is the second half of 2025 (4380 < ts <= 8760), the
previous one the first half (0 < ts <= 4380).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark import config
from trendspark.functions import bursts as bf
from trendspark.functions import lifecycle as lf
from trendspark.functions.text import keyword_key
from trendspark.operators import bursts
from trendspark.session import cut_lineage
from trendspark.sources.tables import counted_events, keyword_events, read_table

CONFUSION_THRESHOLD = 3.0
DETECT_METHOD = "difference"
DETECT_TOP_K = 20


def _cur_prev(spark: SparkSession, data_dir: str) -> DataFrame:
    return bursts.cur_prev_counts(counted_events(spark, data_dir))


_CUR_PREV = """
with cp as (
  select keyword, count(*) filter (where ts > 4380)::bigint as cur,
         count(*) filter (where ts <= 4380)::bigint as prev
  from keyword_events where keyword is not null and ts > 0 and ts <= 8760 group by keyword)
"""


def cur_prev_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyword, events in the current and the previous half-year."""
    return _cur_prev(spark, data_dir).select("keyword", "cur", "prev")


CUR_PREV_COUNTS_SQL = _CUR_PREV + "select keyword, cur, prev from cp"


def burst_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords with more than twice their previous count, strongest first."""
    out = bursts.detect_bursts(_cur_prev(spark, data_dir), "ratio", 2.0)
    return out.select("rank", "keyword", "score")


BURST_RATIO_SQL = _CUR_PREV + """
select row_number() over (order by score desc, keyword)::int as rank, keyword, score from (
  select keyword, cur::double / greatest(prev, 1) as score from cp) where score > 2.0
"""


def burst_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords that grew by more than ten events, largest growth first."""
    out = bursts.detect_bursts(_cur_prev(spark, data_dir), "difference", 10.0)
    return out.select("rank", "keyword", F.col("score").cast("bigint").alias("score"))


BURST_DIFFERENCE_SQL = _CUR_PREV + """
select row_number() over (order by score desc, keyword)::int as rank, keyword, score from (
  select keyword, (cur - prev)::bigint as score from cp) where score > 10
"""


def detect_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difference bursts at the method's default threshold, first twenty."""
    out = bursts.detect_bursts(_cur_prev(spark, data_dir), DETECT_METHOD, None, DETECT_TOP_K)
    return out.select("rank", "keyword", "score")


DETECT_BURSTS_SQL = _CUR_PREV + """
select * from (
  select row_number() over (order by score desc, keyword)::int as rank, keyword, score from (
    select keyword, (cur - prev)::double as score from cp) where score > 10)
where rank <= 20
"""


def burst_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detection-row burst fields of the current period's keywords."""
    return bursts.burst_flags(_cur_prev(spark, data_dir), config.BURST_THRESHOLD)


BURST_FLAGS_SQL = _CUR_PREV + """
select keyword, round(cur::double / greatest(prev, 1), 3) as bs_ratio, (cur - prev)::bigint as bs_diff,
  (case when cur::double / greatest(prev, 1) > 2.0 then cur::double / greatest(prev, 1) else 0.0 end) >= 2.0
  as is_burst
from cp where cur > 0
"""


def _truth(spark: SparkSession, data_dir: str) -> DataFrame:
    return bursts.truth_set(read_table(spark, data_dir, "burst_truth"))


def burst_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections against the labelled truth for every grid threshold."""
    grid = read_table(spark, data_dir, "sweep_grid")
    return bursts.sweep_thresholds(_cur_prev(spark, data_dir), _truth(spark, data_dir), grid)


_SWEEP = _CUR_PREV + """,
truth as (select distinct keyword from burst_truth where kind = 'burst'),
sc as (select keyword, cur::double / greatest(prev, 1) as ratio, (cur - prev)::double as difference,
         keyword in (select keyword from truth) as in_truth from cp),
n as (select (select count(*) from truth) as n_truth,
             (select count(*) from (select keyword from cp union select keyword from truth)) as n_union,
             (select count(*) from sc where not in_truth) as n_background),
hits as (
  select g.method, g.threshold,
    count(*) filter (where sc.in_truth and (case when g.method = 'ratio' then sc.ratio else sc.difference end) > g.threshold) as tp,
    count(*) filter (where not sc.in_truth and (case when g.method = 'ratio' then sc.ratio else sc.difference end) > g.threshold) as fp
  from (select distinct method, threshold from sweep_grid) g, sc group by g.method, g.threshold)
"""

BURST_THRESHOLD_SWEEP_SQL = _SWEEP + """
select g.method, g.threshold, coalesce(h.tp, 0)::bigint as true_positives, coalesce(h.fp, 0)::bigint as false_positives,
  case when n_truth > 0 then coalesce(h.tp, 0)::double / n_truth else 0.0 end as detection_rate,
  case when n_union - n_truth > 0 then coalesce(h.fp, 0)::double / (n_union - n_truth) else 0.0 end as false_positive_rate
from sweep_grid g left join hits h on g.method = h.method and g.threshold = h.threshold, n
"""


def sweep_rates_clamped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sweep with rates that divide by at least one."""
    grid = read_table(spark, data_dir, "sweep_grid")
    return bursts.sweep_thresholds_clamped(
        _cur_prev(spark, data_dir), _truth(spark, data_dir), grid
    )


SWEEP_RATES_CLAMPED_SQL = _SWEEP + """
select g.method, g.threshold, coalesce(h.tp, 0)::bigint as true_positives, coalesce(h.fp, 0)::bigint as false_positives,
  coalesce(h.tp, 0)::double / greatest(n_truth, 1) as detection_rate,
  coalesce(h.fp, 0)::double / greatest(n_background, 1) as false_positive_rate
from sweep_grid g left join hits h on g.method = h.method and g.threshold = h.threshold, n
"""


def detection_confusion_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits, false alarms and missed bursts at ratio threshold 3.0."""
    return bursts.confusion_sets(
        _cur_prev(spark, data_dir), _truth(spark, data_dir), CONFUSION_THRESHOLD
    )


DETECTION_CONFUSION_SETS_SQL = _CUR_PREV + """,
truth as (select distinct keyword from burst_truth where kind = 'burst'),
det as (select keyword from cp where cur::double / greatest(prev, 1) > 3.0)
select coalesce(d.keyword, t.keyword) as keyword,
  case when d.keyword is not null and t.keyword is not null then 'true_positive'
       when d.keyword is not null then 'false_positive' else 'missed' end as outcome
from det d full outer join truth t on d.keyword = t.keyword
"""


def _labelled(spark: SparkSession, data_dir: str, rule) -> DataFrame:
    cp = _cur_prev(spark, data_dir)
    b = bf.kept_burst(bf.ratio_score(F.col("cur"), F.col("prev")), config.BURST_THRESHOLD)
    return cp.select("keyword", "cur", "prev", rule(F.col("cur"), F.col("prev"), b).alias("label"))


def lifecycle_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifecycle label of every scored keyword from its two half-year counts."""
    return _labelled(spark, data_dir, lf.lifecycle_label)


_B = "(case when cur::double / greatest(prev, 1) > 2.0 then cur::double / greatest(prev, 1) else 0.0 end)"

LIFECYCLE_LABELS_SQL = _CUR_PREV + f"""
select keyword, cur, prev,
  case when prev = 0 and cur > 0 then 'New'
       when (cur - prev)::double < -0.3 then 'Fading'
       when {_B} >= 2.0 then 'New'
       when prev > 0 and cur::double / prev > 1.3 then 'New'
       when prev > 0 and cur > 0 and cur::double / prev between 0.7 and 1.3 then 'Cyclical'
       else 'Fading' end as label
from cp
"""


def lifecycle_labels_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifecycle label by the alternate growth/decline-first rules."""
    return _labelled(spark, data_dir, lf.fallback_label)


LIFECYCLE_LABELS_FALLBACK_SQL = _CUR_PREV + f"""
select keyword, cur, prev,
  case when prev = 0 and cur > 0 then 'New'
       when cur > 1.5 * prev then 'New'
       when cur < 0.7 * prev then 'Fading'
       when {_B} >= 2.0 then 'New'
       when prev > 0 and cur::double / greatest(prev, 1) between 0.7 and 1.3 then 'Cyclical'
       else 'Fading' end as label
from cp
"""


def change_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week 52 against week 51 of the counted feed: the change ratio per keyword."""
    counted = read_table(spark, data_dir, "keyword_counts").where(F.col("week").isin(51, 52))
    sums = counted.groupBy("keyword").agg(
        F.coalesce(F.sum(F.when(F.col("week") == 52, F.col("cnt"))), F.lit(0))
        .cast("bigint")
        .alias("cur"),
        F.coalesce(F.sum(F.when(F.col("week") == 51, F.col("cnt"))), F.lit(0))
        .cast("bigint")
        .alias("prev"),
    )
    return sums.withColumn("ratio", lf.change_ratio(F.col("cur"), F.col("prev")))


CHANGE_RATIO_SQL = """
with s as (select keyword, coalesce(sum(cnt) filter (where week = 52), 0)::bigint as cur,
                  coalesce(sum(cnt) filter (where week = 51), 0)::bigint as prev
           from keyword_counts where week in (51, 52) group by keyword)
select keyword, cur, prev,
  case when prev > 0 then cur::double / prev when cur > 0 then 'inf'::double else 1.0 end as ratio
from s
"""


def burst_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How annotators agree on each keyword's burst label (the truth of the sweeps)."""
    return bursts.label_agreement(read_table(spark, data_dir, "burst_truth"))


BURST_LABEL_AGREEMENT_SQL = """
with v as (select distinct keyword, annotator, kind from burst_truth)
select keyword, count(distinct annotator)::bigint as annotators,
       count(*) filter (where kind = 'burst')::bigint as burst_votes,
       count(*) filter (where kind = 'steady')::bigint as steady_votes,
       count(*) filter (where kind = 'burst') = 0 or count(*) filter (where kind = 'steady') = 0 as agreed
from v group by keyword
"""


def _utc_date(time: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def _daily(events: DataFrame) -> DataFrame:
    """Events per keyword and UTC day, written once: several passes read them."""
    return cut_lineage(events.groupBy("keyword", _utc_date("event_time").alias("day")).agg(F.count("*").alias("n")))


def burst_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each keyword's bursts began, peaked and ended: weeks against the week before."""
    return bursts.burst_episodes(_daily(counted_events(spark, data_dir)))


_DAILY = """
with d as (select keyword, (event_time at time zone 'UTC')::date as day, count(*) as n
           from keyword_events where keyword is not null group by all),
"""
# Burst days in SQL, from the daily counts d.
_BURST_DAYS = """
b as (select min(day) + 13 as lo, max(day) as hi from d),
x as (select keyword, day + o::int as day, case when o < 7 then n else 0 end as c,
        case when o >= 7 then n else 0 end as p, case when o = 0 then n else 0 end as own
      from d, range(14) t(o)),
s as (select keyword, day, sum(c) / greatest(sum(p), 1) as score, sum(own) as own
      from x, b where day between lo and hi group by keyword, day),
"""

BURST_EPISODES_SQL = _DAILY + _BURST_DAYS + """
g as (select *, day - row_number() over (partition by keyword order by day)::int as run from s where score > 2.0)
select keyword, min(day) as start_day, max(day) as end_day, first(day order by score desc, day) as peak_day,
       max(score) as peak_score, sum(own)::bigint as events
from g group by keyword, run
"""


def burst_aftermath(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which bursts left lasting demand: the month before each against the second month after it began."""
    return bursts.burst_aftermath(_daily(counted_events(spark, data_dir)))


BURST_AFTERMATH_SQL = _DAILY + _BURST_DAYS + """
g as (select *, day - row_number() over (partition by keyword order by day)::int as run from s where score > 2.0),
e as (select keyword, min(day) as start_day from g group by keyword, run),
c as (select e.keyword, start_day,
        coalesce(sum(n) filter (where d.day between start_day - 34 and start_day - 7), 0)::bigint as before,
        coalesce(sum(n) filter (where d.day between start_day + 28 and start_day + 55), 0)::bigint as after
      from e join d on d.keyword = e.keyword group by e.keyword, start_day)
select keyword, start_day, before, after,
  case when start_day - 34 < (select min(day) from d) or start_day + 55 > (select max(day) from d) then 'unknown'
       when after > 1.3 * before then 'lasting' else 'passing' end as outcome
from c
"""


def request_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days after its first burst day each keyword was first asked for; negative if before.

    Keywords are compared without regard to case and white space.  Of an event
    delivered more than once the first delivery counts.
    """
    log = read_table(spark, data_dir, "detect_requests").select("requested_at", "keywords")
    log = log.unionByName(read_table(spark, data_dir, "request_archive").select("requested_at", "keywords"))
    asked = (
        log.select("requested_at", F.explode(F.split("keywords", ",")).alias("item"))
        .groupBy(keyword_key(F.col("item")).alias("keyword"))
        .agg(F.min("requested_at").alias("first_requested"))
        .where("keyword <> ''")
    )
    delivered = keyword_events(spark, data_dir).groupBy("event_id")
    events = delivered.agg(F.min_by(F.struct("keyword", "event_time"), "seq").alias("e")).select("e.*")
    events = events.withColumn("keyword", keyword_key(F.col("keyword"))).where("keyword <> ''")
    first = bursts.burst_days(_daily(events)).groupBy("keyword").agg(F.min("day").alias("first_burst_day"))
    return asked.join(first, "keyword", "left").select(
        "keyword",
        "first_requested",
        "first_burst_day",
        F.datediff(_utc_date("first_requested"), "first_burst_day").alias("latency_days"),
    )


REQUEST_LATENCY_REPORT_SQL = """
with first as (select * from keyword_events qualify row_number() over (partition by event_id order by seq) = 1),
clean as (select trim(lower(regexp_replace(keyword, '[\\s\\xa0]+', ' ', 'g'))) as keyword, event_time from first),
d as (select keyword, (event_time at time zone 'UTC')::date as day, count(*) as n
      from clean where keyword <> '' group by all),
""" + _BURST_DAYS + """
f as (select keyword, min(day) as first_burst_day from s where score > 2.0 group by keyword),
l as (select requested_at, keywords from detect_requests union all select requested_at, keywords from request_archive),
i as (select requested_at, unnest(string_split(keywords, ',')) as item from l),
r as (select trim(lower(regexp_replace(item, '[\\s\\xa0]+', ' ', 'g'))) as keyword, min(requested_at) as first_requested
      from i group by 1)
select keyword, first_requested, first_burst_day,
  (first_requested at time zone 'UTC')::date - first_burst_day as latency_days
from r left join f using (keyword) where keyword <> ''
"""
