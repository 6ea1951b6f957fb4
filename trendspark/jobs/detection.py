"""Jobs: half-versus-half detection for logged requests, and its JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendspark.operators import detection, requests, scoring
from trendspark.sources.tables import counted_events, read_table


def _run(spark: SparkSession, data_dir: str, reqs: DataFrame) -> detection.Detection:
    return detection.detect(
        reqs,
        read_table(spark, data_dir, "trend_lines"),
        counted_events(spark, data_dir).select("keyword", "ts"),
        scoring.factor_table(read_table(spark, data_dir, "factor_scores")),
    )


def detect_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detection rows of every logged request, each with its own parameters."""
    return _run(spark, data_dir, read_table(spark, data_dir, "detect_requests")).rows


def detect_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detection rows for the keyword list of the earliest logged request that has one."""
    first = requests.earliest_listed_request(read_table(spark, data_dir, "detect_requests"))
    return _run(spark, data_dir, first.drop("rank")).rows.drop("request_id")


def detection_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON document per logged request with a keyword list: request_id, document."""
    det = _run(spark, data_dir, read_table(spark, data_dir, "detect_requests"))
    return detection.json_documents(det)


# Brute force in SQL: every request's events are materialised and numbered
# with a plain row_number, then each half is windowed at its last event.
DETECT_REQUEST_BATCH_SQL = """
with h as (select file_name, c2 as keyword from trend_lines where line_no = 1 and c1 = 'date'),
d as (select t.file_name, t.line_no, t.c2 from trend_lines t join h using (file_name)
      where not (t.line_no = 1 and t.c1 = 'date')),
v as (select file_name, line_no,
             try_cast(regexp_extract(c2, '^[\\s\\xa0]*([+-]?[0-9]+)[\\s\\xa0]*$', 1) as integer) as value
      from d where regexp_matches(c2, '^[\\s\\xa0]*[+-]?[0-9]+[\\s\\xa0]*$')),
ps as (select file_name, greatest(value, 1)::bigint as m,
         (row_number() over w + coalesce(sum(greatest(value, 1)) over
           (w rows between unbounded preceding and 1 preceding), 0))::bigint as start
       from v window w as (partition by file_name order by line_no)),
pe as (select file_name, unnest(range(start, start + m))::bigint as ts from ps),
sp as (select request_id, unnest(string_split(keywords, ',')) as raw,
              generate_subscripts(string_split(keywords, ','), 1) as p
       from detect_requests where keywords is not null),
tr as (select request_id, p, regexp_replace(raw, '^[\\s\\xa0]+|[\\s\\xa0]+$', '', 'g') as keyword from sp),
it as (select request_id, row_number() over (partition by request_id order by p) as item_no, keyword
       from tr where keyword <> ''),
ki as (select request_id, lower(keyword) as lk, arg_min(keyword, item_no) as keyword, min(item_no) as item_no
       from it group by request_id, lower(keyword)),
sr as (select ki.*, replace(replace(lower(keyword), ' ', '_'), '-', '_') || '.csv' as slug,
         (replace(replace(lower(keyword), ' ', '_'), '-', '_') || '.csv') in (select file_name from pe) as real
       from ki),
nk as (select request_id, count(*) as n_items from ki group by request_id),
pr as (select r.request_id,
         case r.weeks when 4 then 400 when 8 then 800 when 12 then 1500 when 26 then 3000 when 52 then 6000
              else 1500 end as win,
         case when r.method in ('diff', 'difference') then 'difference' else 'ratio' end as mth,
         coalesce(r.threshold, 2.0)::double as thr, least(coalesce(r.k, 5), nk.n_items) as kk
       from detect_requests r join nk using (request_id)),
ev as (select sr.request_id, sr.item_no, sr.keyword, 0 as src, pe.ts, 0::bigint as seq
       from sr join pe on pe.file_name = sr.slug where sr.real
       union all
       select sr.request_id, sr.item_no, sr.keyword, 1, e.ts, e.seq
       from sr join keyword_events e on lower(e.keyword) = sr.lk where not sr.real),
o as (select *, row_number() over (partition by request_id order by ts, src, item_no, seq) - 1 as i,
             count(*) over (partition by request_id) as n from ev),
hh as (select *, i < n // 2 as is_prev from o),
en as (select request_id, is_prev, max(ts) as t from hh group by request_id, is_prev),
wn as (select hh.* from hh join en using (request_id, is_prev) join pr using (request_id)
       where hh.ts > en.t - pr.win),
cp as (select request_id, item_no, keyword, src, count(*) filter (where not is_prev)::bigint as cur,
              count(*) filter (where is_prev)::bigint as prev
       from wn group by request_id, item_no, keyword, src),
sc as (select cp.*, pr.thr, pr.kk,
         case when pr.mth = 'difference' then (cur - prev)::double else cur::double / greatest(prev, 1) end as score
       from cp join pr using (request_id)),
cu as (select *, case when score > thr then score else 0.0 end as burst from sc where cur > 0),
f as (select keyword, (0.0::double
  + 0.20::double * ((coalesce(wheelchair_friendly, 0)::double - 0) / 1)
  + 0.25::double * ((coalesce(adaptive_wearability, 0)::double - 1) / 4)
  + 0.25::double * ((coalesce(size_inclusive, 0)::double - 1) / 4)
  + 0.15::double * ((coalesce(sensory_friendly, 0)::double - 0) / 1)
  + 0.15::double * ((coalesce(price_accessibility, 0)::double - 1) / 4)) as s
  from factor_scores where keyword <> '_schema'),
rw as (select cu.*, row_number() over (partition by request_id order by cur desc, cu.keyword) as position,
         f.s, f.keyword is not null as hit
       from cu left join f on f.keyword = cu.keyword)
select request_id, position::int as position, keyword, cur as freq, prev,
  case when prev = 0 and cur > 0 then 'New'
       when (cur - prev)::double < -0.3 then 'Fading'
       when burst >= 2.0 then 'New'
       when prev > 0 and cur::double / prev > 1.3 then 'New'
       when prev > 0 and cur > 0 and cur::double / prev between 0.7 and 1.3 then 'Cyclical'
       else 'Fading' end as label,
  round(cur::double / greatest(prev, 1), 3) as bs_ratio, (cur - prev)::bigint as bs_diff,
  burst >= thr as is_burst,
  case when not hit then 0.65 else round(round(s, 4), 3) end as access,
  case when not hit then 'Moderately Accessible' when s >= 0.80 then 'Highly Accessible'
       when s >= 0.55 then 'Moderately Accessible' when s >= 0.30 then 'Limited Accessibility'
       else 'Low Accessibility' end as access_label,
  case when src = 0 then 'Real CSV' else 'Synthetic' end as data_source,
  position <= kk as in_top_k
from rw
"""
