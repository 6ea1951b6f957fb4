"""Late events and the per-day count table merged by arrival day."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import data_dir, duck, rows_of_duck, rows_of_spark
from trendspark.jobs.arrivals import LATE_EVENT_REPORT_SQL, UPSERT_DAILY_COUNTS_SQL
from trendspark.operators.lateness import late_events, with_high_water_mark
from trendspark.session import fresh_dir
from trendspark.sources.tables import keyword_events
from trendspark.streaming.daily_table import (
    DailyCountTable,
    arrival_batches,
    batch_rows,
    merge_arrivals,
)

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def _events(spark, rows):
    """Made-up events: (seq, event offset in minutes, arrival offset in minutes, keyword)."""
    data = [
        (seq, seq, 1, kw, T0 + dt.timedelta(minutes=e), T0 + dt.timedelta(minutes=a), "web")
        for seq, e, a, kw in rows
    ]
    schema = (
        "event_id bigint, seq bigint, ts bigint, keyword string, event_time timestamp, "
        "arrival_time timestamp, source string"
    )
    return spark.createDataFrame(data, schema)


def _brute_high(rows):
    out, high = {}, None
    for seq, e, _, _ in sorted(rows):
        out[seq] = high
        high = e if high is None else max(high, e)
    return out


@pytest.mark.parametrize("block", [1, 3, 1 << 16])
def test_high_water_mark_matches_brute_force(spark, block):
    rows = [
        (1, 100, 100, "a"),
        (2, 50, 101, "b"),  # 50 minutes behind: not late at one hour
        (3, 200, 102, None),
        (4, 120, 103, "a"),  # 80 minutes behind
        (5, 139, 104, "c"),  # exactly 61 minutes behind
        (6, 140, 105, "c"),  # exactly one hour behind: not late
        (9, 10, 106, ""),
        (10, 300, 107, "a"),
        (11, 239, 108, "a"),
    ]
    df = _events(spark, rows)
    got = {r["seq"]: r["high"] for r in with_high_water_mark(df, block=block).collect()}
    want = {s: (None if h is None else T0 + dt.timedelta(minutes=h)) for s, h in _brute_high(rows).items()}
    assert got == want
    late = {r["seq"]: r["lateness_seconds"] for r in late_events(df, 3600, block=block).collect()}
    assert late == {4: 4800.0, 5: 3660.0, 9: 11400.0, 11: 3660.0}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_late_report_with_small_blocks_matches_sql(spark, sf):
    df = late_events(keyword_events(spark, data_dir(sf)), 3600, block=997).select(
        "seq", "event_id", "keyword", "event_time", "high", "lateness_seconds"
    )
    _, want = rows_of_duck(duck(sf), LATE_EVENT_REPORT_SQL)
    assert sorted(rows_of_spark(df)) == sorted(want)


def test_rerun_and_restart_leave_the_table_unchanged(spark):
    sf = "odd"
    events = keyword_events(spark, data_dir(sf))
    batches = arrival_batches(batch_rows(events))
    root = fresh_dir(spark, "daily")
    table = DailyCountTable(spark, root)
    half = len(batches) // 2
    table.merge(batch_rows(events), batches[:half])
    # a new handle on the same folder resumes after the last merged day
    resumed = DailyCountTable(spark, root)
    assert resumed.merged_batches() == batches[:half]
    final = merge_arrivals(resumed, events)
    _, want = rows_of_duck(duck(sf), UPSERT_DAILY_COUNTS_SQL)
    assert sorted(rows_of_spark(final)) == sorted(want)
    # rerunning already merged batches writes nothing and changes nothing
    assert not resumed.merge(batch_rows(events), batches[:4])
    assert sorted(rows_of_spark(resumed.counts())) == sorted(want)


def test_merging_day_by_day_equals_one_merge(spark):
    rows = [
        (1, 0, 0, "a"),
        (2, 60 * 24, 60 * 24, "a"),
        (3, -60 * 24, 60 * 24 * 2, "a"),  # a day late: updates the older day
        (4, 0, 60 * 24 * 2, "b"),
        (5, 5, 60 * 24 * 3, None),
    ]
    df = _events(spark, rows)
    batches = arrival_batches(batch_rows(df))
    daily = DailyCountTable(spark, fresh_dir(spark, "d1"))
    for batch in batches:
        assert daily.merge(batch_rows(df), [batch])
    one = daily.counts()
    whole = merge_arrivals(DailyCountTable(spark, fresh_dir(spark, "d2")), df)
    assert sorted(rows_of_spark(one)) == sorted(rows_of_spark(whole))
    got = {(r["day"], r["keyword"]): (r["count"], r["last_batch"]) for r in one.collect()}
    d = T0.date()
    assert got == {
        (d, "a"): (1, d),
        (d + dt.timedelta(days=1), "a"): (1, d + dt.timedelta(days=1)),
        (d - dt.timedelta(days=1), "a"): (1, d + dt.timedelta(days=2)),
        (d, "b"): (1, d + dt.timedelta(days=2)),
    }


def test_a_merge_that_dies_keeps_its_finished_days(spark, monkeypatch):
    rows = [(i, 60 * 24 * i - (90 if i % 3 else 0), 60 * 24 * i, "ab"[i % 2]) for i in range(12)]
    df = _events(spark, rows)
    root = fresh_dir(spark, "dying")
    publish, published = DailyCountTable.publish, []

    def dying(table, staged, batch):
        if len(published) == 5:
            raise RuntimeError("lost")
        published.append(batch)
        publish(table, staged, batch)

    monkeypatch.setattr(DailyCountTable, "publish", dying)
    with pytest.raises(RuntimeError):
        merge_arrivals(DailyCountTable(spark, root), df)
    monkeypatch.undo()
    days = [T0.date() + dt.timedelta(days=i) for i in range(12)]
    assert published == DailyCountTable(spark, root).merged_batches() == days[:5]
    # the rest follows, and the folders are then merged into one
    monkeypatch.setattr("trendspark.streaming.daily_table.COMPACT_EVERY", 3)
    resumed = merge_arrivals(DailyCountTable(spark, root), df)
    whole = merge_arrivals(DailyCountTable(spark, fresh_dir(spark, "whole")), df)
    assert sorted(rows_of_spark(resumed)) == sorted(rows_of_spark(whole))
    assert len(resumed.inputFiles()) <= 8
    assert DailyCountTable(spark, root).merged_batches() == days
    more = _events(spark, [(50, 60 * 24 * 20, 60 * 24 * 20, "a")])
    assert merge_arrivals(DailyCountTable(spark, root), more).count() == resumed.count() + 1
