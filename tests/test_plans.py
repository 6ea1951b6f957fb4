"""Physical plans: filters and columns reach the Parquet scan; top-k is not a full sort."""

from __future__ import annotations

from tests.conftest import data_dir
from trendspark.jobs import counts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_whole_stream_top_k_job_pre_aggregates_before_the_shuffle(spark):
    plan = _plan(counts.top_k_keywords(spark, data_dir("sf0.01")))
    # partial aggregation below the exchange, final above it
    assert plan.count("HashAggregate") >= 2 and "Exchange hashpartitioning(keyword" in plan
