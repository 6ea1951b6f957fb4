"""Table comparison against a brute-force version, with nulls and repeated rows."""

import random
from collections import Counter, defaultdict

import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from trendspark.jobs import reconciliation
from trendspark.operators.comparison import compare_tables, differences


def test_rows_that_differ(spark):
    draw = random.Random(3)
    row = lambda: (draw.choice([None, 1, 2, 3, 4]), draw.choice([None, "a", "b"]), draw.choice([None, 0.5, 2.0]))
    shared = [row() for _ in range(12)]
    sides = [shared + [row() for _ in range(4)] for _ in range(2)]
    left = spark.createDataFrame(sides[0], "k int, name string, v double")
    right = spark.createDataFrame(sides[1], "k long, name string, v double").select("v", "k", "name")
    for key in (["k"], ["k", "name"]):
        groups = [defaultdict(Counter), defaultdict(Counter)]
        for rows, own in zip(sides, groups, strict=True):
            for r in rows:
                own[r[: len(key)]][r] += 1
        expected = {}
        for k in groups[0].keys() | groups[1].keys():
            a, b = groups[0].get(k), groups[1].get(k)
            status = "only_in_right" if not a else "only_in_left" if not b else "equal" if a == b else "different"
            expected[k] = (status, sum((a or {}).values()), sum((b or {}).values()))
        read = lambda df: {tuple(r[c] for c in key): (r["status"], r["n_left"], r["n_right"]) for r in df.collect()}
        assert read(compare_tables(left, right, key)) == expected
        assert read(differences(left, right, key, buckets=5)) == {k: v for k, v in expected.items() if v[0] != "equal"}


def test_equal_and_unlike_tables(spark):
    table = spark.range(100).selectExpr("id", "id % 7 as v")
    assert differences(table, table.repartition(3), ["id"]).count() == 0
    assert differences(table.limit(0), table.limit(0), ["id"]).count() == 0
    with pytest.raises(ValueError):
        compare_tables(table, table.drop("v"), ["id"])


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_partner_counts_against_events(spark, sf):
    found = reconciliation.partner_feed_reconciliation(spark, data_dir(sf))
    assert_same_rows(found, duck(sf), reconciliation.PARTNER_FEED_RECONCILIATION_SQL)
