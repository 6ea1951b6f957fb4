"""Worked cases of the core operators: each input is built from the rule it checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trendspark import config
from trendspark.operators import bursts, counted, scoring
from trendspark.operators.series import least_squares_slope

FACTORS = (
    "keyword string, wheelchair_friendly int, adaptive_wearability int, "
    "size_inclusive int, sensory_friendly int, price_accessibility int"
)


def _events(spark, rows):
    data = [(i, ts, kw) for i, (ts, kw) in enumerate(rows)]
    return spark.createDataFrame(data, "seq bigint, ts bigint, keyword string")


def _counts(df):
    return {r["keyword"]: r["count"] for r in df.collect()}


def _cur_prev(spark, rows):
    return spark.createDataFrame(rows, "keyword string, cur bigint, prev bigint")


def test_burst_thresholds_are_strict(spark):
    """prev = 7 throughout; cur runs through the threshold."""
    rows = _cur_prev(spark, [(f"c{cur:02}", cur, 7) for cur in range(19, 24)])
    names = lambda df: [r["keyword"] for r in df.orderBy("rank").collect()]
    assert names(bursts.detect_bursts(rows, "ratio", 3.0)) == ["c23", "c22"]  # 21 / 7 is not above 3
    assert names(bursts.detect_bursts(rows, "difference", 14)) == ["c23", "c22"]  # nor 21 - 7 above 14
    assert names(bursts.detect_bursts(rows, "ratio", 1.0, top_k=2)) == ["c23", "c22"]
    with pytest.raises(ValueError):
        bursts.detect_bursts(rows, "median")


def test_burst_scores_without_previous_events(spark):
    rows = _cur_prev(spark, [("new", 17, 0), ("gone", 0, 17)])
    scores = {m: {r["keyword"]: r["score"] for r in bursts.scored(rows, m).collect()} for m in ("ratio", "difference")}
    assert scores == {"ratio": {"new": 17.0, "gone": 0.0}, "difference": {"new": 17, "gone": -17}}


@pytest.mark.parametrize("slope,start,n", [(3, 2, 6), (-4, 50, 9), (0, 13, 5), (0, 6, 1)])
def test_slope_of_a_straight_line(spark, slope, start, n):
    points = spark.createDataFrame([("s", i, start + slope * i) for i in range(n)], "k string, x int, y int")
    assert least_squares_slope(points, "k").first()["slope"] == pytest.approx(slope)


def test_scores_of_known_and_unknown_keywords(spark):
    """Each keyword has all factors at one end, but for one; the score is that factor's weight."""
    best, worst = (1, 5, 5, 1, 5), (0, 1, 1, 0, 1)
    weights = (0.20, 0.25, 0.25, 0.15, 0.15)
    rows = [(f"only{i}", *worst[:i], best[i], *worst[i + 1 :]) for i in range(5)]
    factors = spark.createDataFrame([*rows, ("all", *best), ("none", *worst)], FACTORS)
    keywords = spark.createDataFrame([(r[0],) for r in rows] + [("all",), ("none",), ("poncho",)], "keyword string")
    got = {r["keyword"]: (round(r["s"], 4), r["label"]) for r in scoring.score_keywords(keywords, factors).collect()}
    assert [got[f"only{i}"][0] for i in range(5)] == list(weights)
    assert got["all"][0] == 1.0 and got["none"][0] == 0.0
    assert got["poncho"] == (0.0, config.NO_DATA)
    # a caller may give unknown keywords a score and label of their own
    neutral = scoring.score_keywords(keywords, factors, missing_score=0.5, missing_label="unrated")
    assert {r["keyword"]: (r["s"], r["label"]) for r in neutral.collect()}["poncho"] == (0.5, "unrated")


def test_sweep_over_a_large_grid(spark):
    """Keyword i has ratio i; a threshold t is exceeded by the keywords above it, of which even ones are true."""
    n = 6000
    rows = _cur_prev(spark, [(f"k{i}", i, 1) for i in range(1, 41)])
    truth = spark.createDataFrame([(f"k{i}",) for i in range(2, 41, 2)], "keyword string")
    thresholds = [50 * i / n for i in range(n)]
    grid = spark.createDataFrame([("ratio", t) for t in thresholds], "method string, threshold double")
    got = {r["threshold"]: tuple(r)[2:4] for r in bursts.sweep_thresholds_clamped(rows, truth, grid).collect()}
    above = lambda t, odd: sum(i > t and i % 2 == odd for i in range(1, 41))
    assert got == {t: (above(t, 0), above(t, 1)) for t in thresholds}


def test_copies_of_one_large_count_spread_over_partitions(spark):
    events = _events(spark, [(1, "cape"), (200, "cape")])
    weeks = spark.createDataFrame([(1, "shawl", 60_000)], "week bigint, keyword string, cnt bigint")
    merged = counted.merge_streams(events, weeks, 168)
    assert merged.agg(F.count_distinct("position"), F.min("position"), F.max("position")).first()[0] == 60_002
    shares = merged.where("keyword = 'shawl'").groupBy(F.spark_partition_id()).count().collect()
    assert len(shares) >= 4
