"""Jobs: lifecycle, seasonality and half-versus-half trends of the monthly interest files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendspark.functions.lifecycle import CYCLICAL, FADING, NEW, trend_label
from trendspark.functions.text import signed_int
from trendspark.jobs.scoring import _S, _factors, _label
from trendspark.operators import correlation, forecast, scoring
from trendspark.operators.ranking import top_k
from trendspark.session import fresh_dir, stored
from trendspark.sources import trend_lines as tl
from trendspark.sources.tables import read_table

#: Days before a half's last month that its window covers.
HALF_WINDOW_DAYS = 84
TOP_K = 5


def _months(lines: DataFrame) -> DataFrame:
    """file_name, keyword, month, value: the last valid line of each month."""
    per_month = tl.valid_lines(lines).groupBy("file_name", "keyword", "month")
    return per_month.agg(F.max_by("value", "line_no").alias("value"))


_MONTHS = """
with h as (select file_name, c2 as keyword from trend_lines where line_no = 1 and c1 = 'date'),
v as (select file_name, keyword, c1::date as month, line_no,
        regexp_extract(c2, '^[\\s\\xa0]*([+-]?[0-9]+)[\\s\\xa0]*$', 1)::int as value
      from trend_lines join h using (file_name)
      where line_no > 1 and regexp_matches(c2, '^[\\s\\xa0]*[+-]?[0-9]+[\\s\\xa0]*$')),
m as (select file_name, keyword, month, arg_max(value, line_no) as value from v group by all)
"""


def monthly_lifecycle_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every file by its last two months and the slope of its whole series."""
    lines = read_table(spark, data_dir, "trend_lines")
    by_month = Window.partitionBy("file_name").orderBy("month")
    series = _months(lines).withColumn("x", F.row_number().over(by_month))
    last_two = F.sort_array(F.collect_list(F.struct("month", "value")), asc=False)
    per_file = series.groupBy("file_name").agg(
        F.regr_slope("value", "x").alias("slope"), last_two.alias("last")
    )
    value = lambda i: F.coalesce(F.get("last", F.lit(i))["value"], F.lit(0))
    rows = tl.header_keywords(lines).join(per_file, "file_name", "left").select(
        "file_name",
        "keyword",
        value(1).alias("prev"),
        value(0).alias("cur"),
        F.coalesce("slope", F.lit(0.0)).alias("slope"),
    )
    cur, prev = F.col("cur"), F.col("prev")
    label = (
        F.when((prev == 0) & (cur > 0), NEW)
        .when(F.col("slope") < -0.3, FADING)
        .when((cur > 0) & (cur > 1.3 * prev), NEW)
        .when((prev > 0) & (cur > 0) & (cur >= 0.7 * prev), CYCLICAL)
        .otherwise(FADING)
    )
    return rows.withColumn("label", label).withColumn("slope", F.round("slope", 6))


MONTHLY_LIFECYCLE_LABELS_SQL = _MONTHS + """,
s as (select *, row_number() over (partition by file_name order by month) as x,
        row_number() over (partition by file_name order by month desc) as back from m),
f as (select h.file_name, h.keyword, coalesce(max(value) filter (where back = 2), 0)::int as prev,
        coalesce(max(value) filter (where back = 1), 0)::int as cur,
        case when count(value) < 2 then 0.0 else regr_slope(value, x) end as slope
      from h left join s using (file_name) group by h.file_name, h.keyword)
select file_name, keyword, prev, cur, round(slope, 6) as slope,
  case when prev = 0 and cur > 0 then 'New' when slope < -0.3 then 'Fading'
       when cur > 0 and cur > 1.3 * prev then 'New'
       when prev > 0 and cur > 0 and cur >= 0.7 * prev then 'Cyclical' else 'Fading' end as label
from f
"""


def monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak and low calendar month of every file, and how much the calendar month explains.

    ``strength`` is 1 - (squares within calendar months) / (squares overall).
    Both follow from counts, sums and sums of squares per calendar month.
    """
    value = F.col("value").cast("long")
    per_month = (
        _months(read_table(spark, data_dir, "trend_lines"))
        .groupBy("file_name", "keyword", F.month("month").alias("m"))
        .agg(F.count("*").alias("n"), F.sum(value).alias("s"), F.sum(value * value).alias("q"))
    )
    mean, m = F.col("s") / F.col("n"), F.col("m")
    within = F.sum(F.col("q") - F.col("s") * F.col("s") / F.col("n"))
    overall = F.sum("q") - F.sum("s") * F.sum("s") / F.sum("n")
    strength = F.when(overall > 1e-9, 1 - within / overall).otherwise(F.lit(0.0))
    return per_month.groupBy("file_name", "keyword").agg(
        F.max_by("m", F.struct(mean, -m)).alias("peak_month"),
        F.min_by("m", F.struct(mean, m)).alias("low_month"),
        F.round(F.greatest(strength, F.lit(0.0)), 4).alias("strength"),
    )


MONTHLY_SEASONALITY_SQL = _MONTHS + """,
c as (select file_name, keyword, month(month)::int as m, value,
        avg(value) over (partition by file_name) as a,
        avg(value) over (partition by file_name, month(month)) as b from m)
select file_name, keyword,
  first(m order by b desc, m) as peak_month, first(m order by b, m) as low_month,
  case when sum((value - a) ^ 2) < 1e-9 then 0.0
       else round(greatest(1 - sum((value - b) ^ 2) / sum((value - a) ^ 2), 0), 4) end as strength
from c group by all
"""


def detect_trends_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the later half of all months with the earlier one, per file.

    The months of all files together (a few hundred) are split in two; each
    half counts the months of its last 84 days.  The detections are written under
    the shared work folder, with the list of the most frequent keywords and
    that of the bursts, strongest first, beside them.
    """
    detections = _month_detections(spark, data_dir)
    base = fresh_dir(spark, "month_trends")
    detections.write.mode("errorifexists").parquet(f"{base}/detections")
    stored = spark.read.schema(detections.schema).parquet(f"{base}/detections")
    top_k(stored, TOP_K, "freq").select("rank", "keyword", "freq").write.parquet(f"{base}/top_k")
    bursts = stored.where("is_burst").select("keyword", "bs_ratio", "bs_diff")
    bursts.orderBy(F.col("bs_ratio").desc(), "keyword").write.parquet(f"{base}/bursts")
    return stored


def _month_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    months = _months(read_table(spark, data_dir, "trend_lines"))
    calendar = months.agg(F.array_sort(F.collect_set("month")).alias("all"))
    half = F.floor(F.size("all") / 2).cast("int")
    ends = calendar.select(
        F.get("all", half - 1).alias("prev_end"), F.get("all", F.size("all") - 1).alias("cur_end")
    )
    month, n = F.col("month"), F.greatest("value", F.lit(1)).cast("long")
    earlier = F.coalesce(month <= F.col("prev_end"), F.lit(False))
    end = F.when(earlier, F.col("prev_end")).otherwise(F.col("cur_end"))
    counted = months.join(F.broadcast(ends), month <= F.col("cur_end")).where(
        month > F.date_sub(end, HALF_WINDOW_DAYS)
    )
    total = lambda flag: F.sum(F.when(flag, n).otherwise(0))
    counts = (
        counted.groupBy("file_name", "keyword")
        .agg(total(~earlier).alias("freq"), total(earlier).alias("prev"))
        .where("freq > 0")
    )
    freq, prev = F.col("freq"), F.col("prev")
    ratio = freq / F.greatest(prev, F.lit(1))
    # 1.3 times already covers every burst, so the report rules give the same label
    trends = counts.select(
        "*",
        ratio.alias("bs_ratio"),
        (freq - prev).alias("bs_diff"),
        (ratio > 2.0).alias("is_burst"),
        trend_label(freq, prev).alias("trend"),
    )
    scored = scoring.detection_defaults(scoring.score_keywords(trends, _factors(spark, data_dir)))
    return scored.select(
        "file_name", "keyword", "freq", "prev", "bs_ratio", "bs_diff", "is_burst",
        F.col("trend").alias("label"), F.col("s").alias("access"), F.col("label").alias("access_label"),
    )


DETECT_TRENDS_BY_MONTH_SQL = _MONTHS + f""",
a as (select list_sort(list(distinct month)) as months from m),
e as (select months[len(months) // 2] as p, months[len(months)] as c from a),
f as (select file_name, keyword,
        coalesce(sum(greatest(value, 1)) filter (where (p is null or month > p) and month > c - 84), 0)::bigint as freq,
        coalesce(sum(greatest(value, 1)) filter (where month <= p and month > p - 84), 0)::bigint as prev
      from m, e group by all)
select f.file_name, f.keyword, freq, prev, freq / greatest(prev, 1) as bs_ratio, freq - prev as bs_diff,
  freq / greatest(prev, 1) > 2.0 as is_burst,
  case when prev = 0 then 'New' when freq < prev then 'Fading' when freq > 1.3 * prev then 'New'
       else 'Cyclical' end as label,
  case when s.keyword is null then 0.65 else {_S} end as access,
  case when s.keyword is null then 'Moderately Accessible' else {_label(_S)} end as access_label
from f left join (select * from factor_scores where keyword <> '_schema') s on s.keyword = f.keyword
where freq > 0
"""


def related_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every monthly file, the five others whose interest rises and falls most like its own."""
    month = F.to_date("c1")
    months = (
        read_table(spark, data_dir, "trend_lines")
        .withColumn("value", signed_int(F.col("c2")))
        .where("line_no > 1 and value is not null")
        .groupBy(F.col("file_name").alias("name"), (F.year(month) * 12 + F.month(month)).alias("period"))
        .agg(F.max_by("value", "line_no").alias("value"))
    )
    alike = correlation.most_alike(months)
    return alike.withColumnsRenamed({"name": "file_name", "related": "related_file"})


RELATED_TRENDS_SQL = """
with v as (select file_name, c1, arg_max(regexp_extract(c2, '[+-]?[0-9]+')::bigint, line_no) as value from trend_lines
           where line_no > 1 and regexp_matches(c2, '^[\\s\\xa0]*[+-]?[0-9]+[\\s\\xa0]*$') group by all),
p as (select a.file_name, b.file_name as related_file, count(*) as n, sum(a.value) as x, sum(b.value) as y,
        sum(a.value * a.value) as xx, sum(b.value * b.value) as yy, sum(a.value * b.value) as xy
      from v a join v b on a.c1 = b.c1 and a.file_name <> b.file_name group by all),
c as (select file_name, related_file,
        round((n * xy - x * y)::double / (sqrt((n * xx - x * x)::double) * sqrt((n * yy - y * y)::double)), 6) as correlation
      from p where n >= 12 and n * xx > x * x and n * yy > y * y),
r as (select *, row_number() over (partition by file_name order by correlation desc, related_file)::int as rank from c)
select file_name, rank, related_file, correlation from r where rank <= 5
"""


def interest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file's interest in the coming year, and a test of the method on the last known one.

    The test's mean absolute error is written as a table beside that of the
    simple forecast, the value a year before; see ``forecast_errors``.
    """
    lines = read_table(spark, data_dir, "trend_lines")
    series = stored(
        _months(lines).select(F.col("file_name").alias("name"), forecast.month_number(F.col("month")).alias("period"), "value"),
        "monthly-series",
    )
    last = series.agg(F.max("period")).first()[0] or 0
    test = forecast.yearly_forecast(series, last - 12).withColumn("part", F.lit("test"))
    known = test.select("name").distinct()
    future = forecast.yearly_forecast(series, last).join(known, "name", "left_semi").withColumn("part", F.lit("future"))
    rows = test.unionByName(future).join(series.withColumnRenamed("value", "actual"), ["name", "period"], "left")
    rows = stored(rows, "interest-forecast")
    forecast_errors(series, rows).write.parquet(fresh_dir(spark, "interest-forecast-errors"))
    named = rows.join(tl.header_keywords(lines).withColumnRenamed("file_name", "name"), "name")
    month = F.make_date(F.floor(F.col("period") / 12).cast("int"), F.col("period") % 12 + 1, F.lit(1))
    return named.select(F.col("name").alias("file_name"), "keyword", "part", month.alias("month"), "forecast", "actual")


def forecast_errors(series: DataFrame, rows: DataFrame) -> DataFrame:
    """One row: mean absolute error of the test forecasts, and of the values a year before, over ``months``."""
    tested = rows.where("part = 'test' and actual is not null")
    simple = forecast.year_before(series, tested.select("name", "period"))
    return tested.join(simple, ["name", "period"]).agg(
        F.count("*").alias("months"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("error"),
        F.avg(F.abs(F.col("simple") - F.col("actual"))).alias("simple_error"),
    )
