"""Jobs whose result is not one fixed table: checked against exact counts and laws."""

from __future__ import annotations

import json
import tempfile

import pytest

from tests.conftest import data_dir, duck
from trendspark.jobs import approx, detection
from trendspark.sources.ingest import ingest_events
from trendspark.sources.tables import keyword_events


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_heavy_hitters_meet_their_bounds(spark, sf):
    con = duck(sf)
    exact = dict(con.sql(
        "select keyword, count(*) from keyword_events where keyword is not null group by keyword"
    ).fetchall())
    n = sum(exact.values())
    got = {r["keyword"]: r["est_count"] for r in approx.approx_top_k_keywords(spark, data_dir(sf)).collect()}
    for k, c in exact.items():
        if c >= 0.001 * n:
            assert k in got, k
    for k, est in got.items():
        assert exact[k] >= 0.0005 * n
        assert abs(est - exact[k]) <= 0.0005 * n


def test_heavy_hitters_among_more_keywords_than_are_tracked(spark):
    """5,000 distinct keywords, of which the sketch tracks under 3,000."""
    from trendspark.operators.sketches import heavy_hitters

    rows = [("a",)] * 5000 + [("b",)] * 3000 + [(f"k{i}",) for i in range(5000)] + [(None,)] * 9
    df = spark.createDataFrame(rows, "keyword string").repartition(4)
    found = {r["keyword"]: r["est_count"] for r in heavy_hitters(df, 0.02, 0.01, 0.005).collect()}
    assert found.keys() == {"a", "b"}
    assert abs(found["a"] - 5000) <= 65 and abs(found["b"] - 3000) <= 65


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_per_day_within_five_percent(spark, sf):
    con = duck(sf)
    con.execute("SET TimeZone = 'UTC'")
    exact = dict(con.sql(
        "select (event_time at time zone 'UTC')::date as d, count(distinct keyword) from keyword_events "
        "where keyword is not null group by d"
    ).fetchall())
    got = {r["day"]: r["est_distinct"] for r in approx.approx_distinct_keywords(spark, data_dir(sf)).collect()}
    assert set(got) == set(exact)
    good = sum(1 for d, v in exact.items() if abs(got[d] - v) <= 0.05 * v)
    assert good >= 0.95 * len(exact)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_ingest_laws_and_rerun(spark, sf):
    raw = keyword_events(spark, data_dir(sf))
    out = tempfile.mkdtemp(prefix="ingest-test-") + "/run"
    clean, bad = ingest_events(raw, out)
    n_in, n_clean, n_bad = raw.count(), clean.count(), bad.count()
    good_rows = n_in - n_bad
    assert clean.select("event_id").distinct().count() == n_clean
    dropped = good_rows - n_clean
    assert n_clean + n_bad + dropped == n_in
    assert set(r["reason"] for r in bad.select("reason").distinct().collect()) <= {
        "null keyword",
        "blank keyword",
    }
    again, _ = ingest_events(raw, out)
    assert sorted(again.collect()) == sorted(clean.collect())


@pytest.mark.parametrize("sf", ["sf0.01"])
def test_detection_documents_match_rows(spark, sf):
    docs = detection.detection_json_export(spark, data_dir(sf)).collect()
    rows = detection.detect_request_batch(spark, data_dir(sf)).collect()
    by_req = {}
    for r in rows:
        by_req.setdefault(r["request_id"], []).append(r)
    assert docs
    for d in docs:
        doc = json.loads(d["document"])
        mine = sorted(by_req.get(d["request_id"], []), key=lambda r: r["position"])
        assert [x["keyword"] for x in doc["results"]] == [r["keyword"] for r in mine]
        assert [x["keyword"] for x in doc["top_k"]] == [r["keyword"] for r in mine if r["in_top_k"]]
        assert set(doc["csv_keywords"]) | set(doc["synthetic_keywords"]) == set(doc["keywords"])
        assert doc["total_events"] >= sum(x["freq"] for x in doc["results"])
        assert len({b["keyword"] for b in doc["bursts"]}) == len(doc["bursts"])


def test_sweep_counts_equal_brute_force(spark):
    from trendspark.operators import bursts as ob

    # made-up counts, with ties on scores and thresholds equal to scores
    rows = [("a", 10, 1), ("b", 4, 2), ("c", 3, 0), ("d", 0, 5), ("e", 6, 3), ("f", 2, 1), ("g", 9, 9)]
    cur_prev = spark.createDataFrame(rows, "keyword string, cur bigint, prev bigint")
    truth = spark.createDataFrame([("a",), ("c",), ("x",)], "keyword string")
    grid_rows = [("ratio", t) for t in (0.0, 1.0, 2.0, 3.0, 10.0, 11.0)] + [
        ("difference", t) for t in (-5.0, 0.0, 1.0, 2.0, 3.0, 9.0)
    ]
    grid = spark.createDataFrame(grid_rows, "method string, threshold double")
    counted = ob._sweep_counts(ob._marked(cur_prev, truth), grid)

    def brute():
        out = set()
        for m, t in grid_rows:
            tp = fp = 0
            for k, c, p in rows:
                sc = c / max(p, 1) if m == "ratio" else c - p
                if sc > t:
                    if k in ("a", "c"):
                        tp += 1
                    else:
                        fp += 1
            out.add((m, t, tp, fp))
        return out

    assert {tuple(r) for r in counted.collect()} == brute()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_detect_trends_is_the_batch_row_set_of_the_earliest_listed_request(spark, sf):
    from tests.conftest import rows_of_duck, rows_of_spark

    con = duck(sf)
    first = con.execute(
        "select request_id from detect_requests where keywords is not null "
        "and regexp_replace(keywords, '^[\\s\\xa0]+|[\\s\\xa0]+$', '', 'g') <> '' "
        "order by requested_at, request_id limit 1"
    ).fetchall()[0][0]
    cols, rows = rows_of_duck(con, detection.DETECT_REQUEST_BATCH_SQL)
    rid = cols.index("request_id")
    want = sorted(r[:rid] + r[rid + 1 :] for r in rows if r[rid] == first)
    got_df = detection.detect_trends(spark, data_dir(sf))
    assert got_df.columns == [c for c in cols if c != "request_id"]
    assert want and sorted(rows_of_spark(got_df)) == want


def test_spelling_groups_fold_case_and_white_space(spark):
    from trendspark.sources.ingest import spelling_groups

    # made-up raw keywords: padded, non-breaking spaces, tabs, inner runs, case
    raw = [
        "Boxy Trench",
        "boxy trench",
        "boxy trench",
        "\u00a0boxy  trench ",
        "boxy\ttrench",
        "cape coat",
        "  ",
        None,
        "Ribbed Tank",
    ]
    events = spark.createDataFrame([(k,) for k in raw], "keyword string")
    got = {(r["key"], r["variant"]): (r["events"], r["variants"]) for r in spelling_groups(events).collect()}
    assert got == {
        ("boxy trench", "Boxy Trench"): (1, 4),
        ("boxy trench", "boxy trench"): (2, 4),
        ("boxy trench", "\u00a0boxy  trench "): (1, 4),
        ("boxy trench", "boxy\ttrench"): (1, 4),
    }
