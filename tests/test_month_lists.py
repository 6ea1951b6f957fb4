"""The lists that the monthly detection writes beside its rows."""

import os

from tests.conftest import data_dir
from trendspark.jobs import monthly


def test_top_list_and_bursts_lie_beside_the_detections(spark):
    found = monthly.detect_trends_by_month(spark, data_dir("sf0.01"))
    base = os.path.dirname(os.path.dirname(found.inputFiles()[0]))
    rows = found.collect()
    top = spark.read.parquet(f"{base}/top_k").orderBy("rank").collect()
    most = sorted(rows, key=lambda r: (-r["freq"], r["keyword"]))[:5]
    assert [(r["keyword"], r["freq"]) for r in top] == [(r["keyword"], r["freq"]) for r in most]
    bursts = [(r["keyword"], r["bs_ratio"]) for r in spark.read.parquet(f"{base}/bursts").collect()]
    strongest = sorted(((r["keyword"], r["bs_ratio"]) for r in rows if r["is_burst"]), key=lambda r: (-r[1], r[0]))
    assert bursts == strongest != []
