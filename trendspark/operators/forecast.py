"""A year's forecast of monthly series from their level and their seasons.

The forecast of a month is the mean of the last year, plus what the same calendar
month usually differs from the mean, both over the last eight years.  Of several
spans for both means this pair had the smallest error in the years before the last one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEASON_YEARS = 8


def month_number(date: Column) -> Column:
    """Months since year 0, so that neighbours differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def yearly_forecast(series: DataFrame, last: int, years: int = SEASON_YEARS) -> DataFrame:
    """name, period, forecast for the 12 months after ``last``, from those up to it.

    ``series`` has one row per (name, period, value); see ``month_number``.  Series
    without a value up to ``last`` are left out.  Where a mean has no values the
    next wider one stands in, and 0 if there are none at all.  Never negative.
    """
    period, value = F.col("period"), F.col("value")
    recent = period > last - 12 * years
    months = series.where(period <= last).groupBy("name", (period % 12).alias("season")).agg(
        F.count(F.when(recent, value)).alias("n"),
        F.coalesce(F.sum(F.when(recent, value)), F.lit(0)).alias("total"),
        F.avg(F.when(period > last - 12, value)).alias("newest"),
    )
    # at most twelve rows a series
    seasons = months.groupBy("name").agg(
        F.map_from_entries(F.collect_list(F.struct("season", F.try_divide("total", "n")))).alias("usual"),
        F.try_divide(F.sum("total"), F.sum("n")).alias("base"),
        F.avg("newest").alias("level"),
    )
    base = F.coalesce("base", F.lit(0.0))
    ahead = seasons.withColumn("period", F.explode(F.sequence(F.lit(last + 1), F.lit(last + 12))))
    usual = F.coalesce(F.try_element_at("usual", period % 12), base)
    return ahead.select(
        "name", "period", F.greatest(usual + F.coalesce("level", base) - base, F.lit(0.0)).alias("forecast")
    )


def year_before(series: DataFrame, wanted: DataFrame) -> DataFrame:
    """name, period, simple: the latest value at least 12 months older than each of ``wanted``, 0 if none."""
    old = series.select("name", F.col("period").alias("then"), "value")
    found = wanted.join(old, (wanted["name"] == old["name"]) & (old["then"] <= wanted["period"] - 12), "left")
    latest = F.coalesce(F.max_by("value", "then"), F.lit(0))
    return found.groupBy(wanted["name"], wanted["period"]).agg(latest.alias("simple"))
