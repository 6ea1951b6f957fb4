"""Loading raw events into the clean table, more than once."""

import datetime as dt

from trendspark.session import fresh_dir
from trendspark.sources.ingest import ingest_events
from trendspark.sources.tables import KEYWORD_EVENTS

NOON = dt.datetime(2025, 5, 1, 12)


def _raw(spark, rows):
    return spark.createDataFrame([(e, s, 1, k, NOON, NOON, "web") for e, s, k in rows], KEYWORD_EVENTS)


def test_a_second_load_adds_its_rows_and_a_rerun_none(spark):
    folder = fresh_dir(spark, "ingest")
    ids = lambda df: sorted((r["event_id"], r["seq"]) for r in df.collect())
    first = _raw(spark, [(1, 10, "hat"), (2, 11, None), (1, 12, "hat")])
    second = _raw(spark, [(3, 20, "cap"), (1, 21, "hat"), (4, 22, " ")])
    for load, clean, bad in (
        (first, [(1, 10)], [(2, 11)]),
        (first, [(1, 10)], [(2, 11)]),
        (second, [(1, 10), (3, 20)], [(2, 11), (4, 22)]),
        (second, [(1, 10), (3, 20)], [(2, 11), (4, 22)]),
    ):
        tables = ingest_events(load, folder)
        assert [ids(t) for t in tables] == [clean, bad]
