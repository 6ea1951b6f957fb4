"""Burst scores between a current and a previous count."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendspark import config

METHODS = ("ratio", "difference")


def resolve_method(method: str) -> str:
    """Validate a burst method name; an unknown one is an argument error."""
    if method not in METHODS:
        raise ValueError(f"unknown burst method {method!r}; expected one of {METHODS}")
    return method


def normalise_method(method: Column) -> Column:
    """Request-style method text: 'diff' and 'difference' mean difference, anything else ratio."""
    return F.when(method.isin("diff", "difference"), F.lit("difference")).otherwise(F.lit("ratio"))


def resolve_threshold(method: str, threshold: float | None) -> float:
    return float(config.DEFAULT_THRESHOLDS[method] if threshold is None else threshold)


def ratio_score(cur: Column, prev: Column) -> Column:
    """cur / max(prev, 1) as double: a keyword absent before counts as 1."""
    return cur.cast("double") / F.greatest(prev, F.lit(1)).cast("double")


def difference_score(cur: Column, prev: Column) -> Column:
    return cur - prev


def burst_score(method: str, cur: Column, prev: Column) -> Column:
    """Score by a fixed method name, as double."""
    resolve_method(method)
    if method == "ratio":
        return ratio_score(cur, prev)
    return difference_score(cur, prev).cast("double")


def score_by_method(method: Column, cur: Column, prev: Column) -> Column:
    """Score when the method is a column ('ratio' or 'difference')."""
    return F.when(method == "difference", difference_score(cur, prev).cast("double")).otherwise(
        ratio_score(cur, prev)
    )


def kept_burst(score: Column, threshold: float) -> Column:
    """The score when it is strictly above the threshold, else 0.0."""
    return F.when(score > F.lit(float(threshold)), score).otherwise(F.lit(0.0))
