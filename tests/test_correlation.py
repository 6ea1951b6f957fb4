"""The most similar series, against a plain comparison of every pair."""

from __future__ import annotations

import random
from statistics import correlation, pstdev

import pytest

from trendspark.operators.correlation import most_alike


@pytest.mark.parametrize("block", [3, 500])
def test_most_alike_equals_comparing_every_pair(spark, block):
    draw = random.Random(6)
    series = {f"s{i}": {m: draw.randint(0, 9) for m in range(40) if draw.random() < 0.6} for i in range(10)}
    series["copy"] = dict(series["s1"])
    series["level"] = dict.fromkeys(range(40), 5)
    series["short"] = {m: m for m in range(6)}
    rows = [(name, m, v) for name, own in series.items() for m, v in own.items()]
    found = most_alike(spark.createDataFrame(rows, "name string, period int, value int"), 4, 12, block)

    want = []
    for name, own in series.items():
        scores = []
        for other, values in series.items():
            both = sorted(own.keys() & values.keys())
            x, y = [own[m] for m in both], [values[m] for m in both]
            if other != name and len(both) >= 12 and pstdev(x) and pstdev(y):
                scores.append((-round(correlation(x, y), 6), other))
        want += [(name, i, other, -score) for i, (score, other) in enumerate(sorted(scores)[:4], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_no_series_give_no_rows(spark):
    assert most_alike(spark.createDataFrame([], "name string, period int, value int")).count() == 0
