"""Forecasts of monthly interest: their rule, what they may look at, and their error."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from trendspark.jobs import monthly
from trendspark.operators.forecast import yearly_forecast
from trendspark.sources.tables import read_table


def test_level_and_season(spark):
    rows = [("wave", t, 10 * (t >= 24) + (6 if t % 12 == 3 else 0)) for t in range(36)]
    rows += [("old", -200, 7), ("new", 40, 9)]
    series = spark.createDataFrame(rows, "name string, period int, value int")
    found = {(r[0], r[1]): r[2] for r in yearly_forecast(series, 35).collect()}
    assert {k[0] for k in found} == {"wave", "old"}
    assert {k[1] for k in found} == set(range(36, 48))
    # the last year lies 20/3 above the mean of all three
    assert found["wave", 39] == pytest.approx(10 / 3 + 6 + 20 / 3)
    assert found["wave", 40] == pytest.approx(10 / 3 + 20 / 3)
    assert found["old", 36] == 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_forecasts_ignore_their_own_year(spark, monkeypatch, sf):
    found = monthly.interest_forecast(spark, data_dir(sf)).collect()
    assert len({(r["file_name"], r["month"]) for r in found}) == len(found) > 0
    assert all(r["forecast"] >= 0 for r in found)
    start = min(r["month"] for r in found)

    changed = (F.col("c1") >= str(start)) & (F.col("c1") != "date") & F.col("c2").rlike("^[0-9]+$")
    monkeypatch.setattr(
        monthly, "read_table", lambda *a: read_table(*a).withColumn("c2", F.when(changed, "77").otherwise(F.col("c2")))
    )
    again = monthly.interest_forecast(spark, data_dir(sf)).where("part = 'test'").collect()
    before = {(r["file_name"], r["month"]): r["forecast"] for r in found if r["part"] == "test"}
    assert {(r["file_name"], r["month"]): r["forecast"] for r in again} == pytest.approx(before)


def test_error_is_below_that_of_the_year_before(spark, monkeypatch):
    errors, measure = [], monthly.forecast_errors
    monkeypatch.setattr(monthly, "forecast_errors", lambda *a: errors.append(measure(*a)) or errors[-1])
    monthly.interest_forecast(spark, data_dir("sf0.01"))
    report = errors[0].first()
    assert report["months"] > 100
    assert report["error"] < report["simple_error"]
