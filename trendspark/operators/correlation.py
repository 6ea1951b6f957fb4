"""The series that rise and fall most alike, over all pairs, in blocks.

Series are dealt into blocks of bounded size.  For two blocks, the sums that a
correlation needs (over the months both series have) are products of small
matrices.  Each pair of blocks keeps only its best partners per series, so what
is shuffled afterwards grows with series times blocks, not with pairs of series.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# sent along with the tasks: executors need only numpy and pandas
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SERIES = 500
PLACES = 6


def series_matrices(own: pd.DataFrame, first: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Values and presence (0/1) of each series in ``width`` periods from ``first`` on."""
    values, present = np.zeros((len(own), width)), np.zeros((len(own), width))
    for row, (at, value) in enumerate(zip(own["periods"], own["numbers"], strict=True)):
        values[row, at - first] = value
        present[row, at - first] = 1
    return values, present


def correlations(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], least: int) -> np.ndarray:
    """Pearson correlation of every series of ``a`` with every one of ``b`` over their common periods.

    NaN where these are fewer than ``least``, or where a series is constant over them.
    """
    (x, in_x), (y, in_y) = a, b
    n, sx, sy = in_x @ in_y.T, x @ in_y.T, in_x @ y.T
    spread_x, spread_y = n * ((x * x) @ in_y.T) - sx * sx, n * (in_x @ (y * y).T) - sy * sy
    usable = (n >= least) & (spread_x > 0) & (spread_y > 0)
    scale = np.where(usable, np.sqrt(np.abs(spread_x)) * np.sqrt(np.abs(spread_y)), np.nan)
    return np.clip(np.round((n * (x @ y.T) - sx * sy) / scale, PLACES), -1, 1) + 0.0


def best_in_blocks(rows: pd.DataFrame, k: int, least: int) -> pd.DataFrame:
    """(name, related, correlation): for each series of the left block its ``k`` best in the right one."""
    left, right = rows[rows["left"]], rows[~rows["left"]].sort_values("name")
    first = min(p.min() for p in rows["periods"])
    width = max(p.max() for p in rows["periods"]) - first + 1
    found = correlations(series_matrices(left, first, width), series_matrices(right, first, width), least)
    names, others = left["name"].to_numpy(), right["name"].to_numpy()
    found[names[:, None] == others[None, :]] = np.nan
    best = np.argsort(-found, axis=1, kind="stable")[:, :k]  # NaN comes last, ties stay in order of name
    at = np.repeat(np.arange(len(names)), best.shape[1])
    score = found[at, best.ravel()]
    pairs = pd.DataFrame({"name": names[at], "related": others[best.ravel()], "correlation": score})
    return pairs[~np.isnan(score)]


def most_alike(series: DataFrame, k: int = 5, least: int = 12, block: int = BLOCK_SERIES) -> DataFrame:
    """name, rank, related, correlation: the ``k`` series most correlated with each one.

    ``series`` has one row per (name, period, value), period a whole number.  Every
    pair with at least ``least`` common periods, over which neither is constant, is
    considered.  Correlations are rounded to six places; ties go by name.
    """
    packed = series.groupBy("name").agg(F.sort_array(F.collect_list(F.struct("period", "value"))).alias("points"))
    blocks = max(1, -(-series.select("name").distinct().count() // block))
    own, other = F.pmod(F.xxhash64("name"), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    packed = packed.select(
        "name",
        F.col("points.period").cast("array<int>").alias("periods"),
        F.col("points.value").cast("array<double>").alias("numbers"),
        own.cast("int").alias("own"),
        other.alias("other"),
    )
    columns = ("name", "periods", "numbers")
    lefts = packed.select(*columns, F.lit(True).alias("left"), F.col("own").alias("i"), F.col("other").alias("j"))
    rights = packed.select(*columns, F.lit(False).alias("left"), F.col("other").alias("i"), F.col("own").alias("j"))
    best = lefts.unionByName(rights).groupBy("i", "j").applyInPandas(
        lambda rows: best_in_blocks(rows, k, least), "name string, related string, correlation double"
    )
    order = Window.partitionBy("name").orderBy(F.desc("correlation"), "related")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("name", "rank", "related", "correlation")
