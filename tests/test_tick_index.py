"""The tick index against plain counting, and detection for very many requests."""

import random

from pyspark.sql import functions as F

from trendspark.operators.detection import detect
from trendspark.operators.tick_index import TickIndex


def test_counts_and_positions_equal_plain_counting(spark):
    draw = random.Random(1)
    cells = [(k, draw.choice([-7, 0, draw.randint(-300, 5000)]), draw.randint(1, 5)) for k in "abc" for _ in range(80)]
    index = TickIndex.build(spark.createDataFrame(cells, "key string, ts long, n long"))
    until = lambda keys, t: sum(n for k, ts, n in cells for key in keys if k == key and ts <= t)

    ticks = [-10_000, -301, -7, -6, 0, 77, 4999, 5000, 70_000, *(draw.randint(-300, 5000) for _ in range(30))]
    asked = [(i, k, t) for i, (k, t) in enumerate((k, t) for k in "abcx" for t in ticks)]
    found = index.count_until(spark.createDataFrame(asked, "id long, key string, t long"), {"n": F.col("t")}).collect()
    assert {r["id"]: r["n"] for r in found} == {i: until(k, t) for i, k, t in asked}

    groups = {g: (keys, n) for g, (keys, n) in enumerate((k, n) for k in ("a", "ab", "aac") for n in (1, 2, 40, 200, until(k, 9999)))}
    members = spark.createDataFrame([(g, k) for g, (keys, _) in groups.items() for k in keys], "group long, key string")
    places = index.tick_of(spark.createDataFrame([(g, n) for g, (_, n) in groups.items()], "group long, n long"), members)
    expected = {g: min(ts for _, ts, _ in cells if until(keys, ts) >= n) for g, (keys, n) in groups.items()}
    assert {r["group"]: r["tick"] for r in places.collect()} == expected


def test_no_cells(spark):
    index = TickIndex.build(spark.createDataFrame([], "key string, ts long, n long"))
    asked = spark.createDataFrame([(1, "a")], "id long, key string")
    assert [r["n"] for r in index.count_until(asked, {"n": F.lit(5)}).collect()] == [0]


def test_many_requests_for_the_same_keywords(spark):
    draw = random.Random(6)
    events = [(draw.choice(["Boxy Trench", "boxy trench", "cape", "clogs"]), draw.randint(1, 9000)) for _ in range(3000)]
    events = spark.createDataFrame(events, "keyword string, ts long")
    lines = spark.createDataFrame([("cape.csv", 1, "date", "cape"), ("cape.csv", 2, "2025-01-01", "40")],
                                  "file_name string, line_no int, c1 string, c2 string")
    factors = "keyword string, wheelchair_friendly int, adaptive_wearability int, size_inclusive int, sensory_friendly int, price_accessibility int"
    requests = spark.range(100_000).selectExpr(
        "id as request_id", "'clogs, boxy trench,cape' as keywords", "int(12) as weeks", "int(2) as k", "'ratio' as method", "double(1.0) as threshold"
    )
    table = spark.createDataFrame([], factors)
    one = detect(requests.limit(1), lines, events, table).rows.drop("request_id")
    many = detect(requests, lines, events, table).rows
    assert one.count() > 1
    shared = many.groupBy(one.columns).count()
    assert shared.where("count <> 100000").count() == 0
    assert shared.drop("count").exceptAll(one).count() == 0
    assert shared.count() == one.count()
