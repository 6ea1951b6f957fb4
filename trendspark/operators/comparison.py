"""Comparison of any two tables by key: missing, extra and differing rows.

Rows are compared by fingerprints, sums of two row hashes, so the order of
rows doesn't matter and repeated ones count each time.  Both tables go through
one aggregation by key, which needs no join: null keys meet like any others, and
a key with very many rows is summed up before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ONLY_LEFT, ONLY_RIGHT, EQUAL, DIFFERENT = "only_in_left", "only_in_right", "equal", "different"
SIDES = ("left", "right")


def _hashed(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
    """The rows of both tables: the key, is_left, the other columns as a struct, and two hashes of the row."""
    if set(left.columns) != set(right.columns) or not set(key) <= set(left.columns):
        raise ValueError("both tables need the same columns, and the key among them")
    others = [c for c in left.columns if c not in key]
    # equal numbers of different types have different hashes
    alike = right.select(*[F.col(f.name).cast(f.dataType) for f in left.schema])

    def side(df: DataFrame, is_left: bool) -> DataFrame:
        return df.select(
            F.struct(*key).alias("key"),
            F.lit(is_left).alias("is_left"),
            F.struct(*(others or [F.lit(True).alias("present")])).alias("row"),
            # a null is skipped by the hash, so which columns are null is hashed as well
            F.xxhash64(*left.columns, *[F.col(c).isNull() for c in left.columns]).alias("h1"),
            F.xxhash64(F.lit(1), *left.columns, *[F.col(c).isNull() for c in left.columns]).alias("h2"),
        )

    return side(left, True).unionByName(side(alike, False))


def _fingerprints() -> list:
    """Per side the number of rows and the sums of their hashes, in halves that cannot overflow."""
    parts = [F.lit(1), *[f(F.col(h)) for h in ("h1", "h2") for f in (_high, _low)]]
    on = {"left": F.col("is_left"), "right": ~F.col("is_left")}
    return [F.array(*[F.sum(F.when(on[s], p).otherwise(0)) for p in parts]).alias(f"{s}_print") for s in SIDES]


def _high(h):
    return F.shiftright(h, 32)


def _low(h):
    return h.bitwiseAND(F.lit(0xFFFFFFFF))


def compare_tables(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
    """One row per key of either table: the key, left, right, n_left, n_right and status.

    ``left`` and ``right`` hold the other columns of the key's row as a struct (of
    repeated keys the smallest row), null where a table lacks the key.  status is
    only_in_left, only_in_right, equal or different; rows of a repeated key
    are equal if both tables have the same ones equally often.
    """
    return _compared(_hashed(left, right, key))


def _compared(rows: DataFrame) -> DataFrame:
    on = {"left": F.col("is_left"), "right": ~F.col("is_left")}
    one = [F.min(F.when(on[s], F.col("row"))).alias(s) for s in SIDES]
    by_key = rows.groupBy("key").agg(*one, *_fingerprints())
    n = {s: F.col(f"{s}_print")[0] for s in SIDES}
    status = (
        F.when(n["right"] == 0, F.lit(ONLY_LEFT))
        .when(n["left"] == 0, F.lit(ONLY_RIGHT))
        .when(F.col("left_print") == F.col("right_print"), F.lit(EQUAL))
        .otherwise(F.lit(DIFFERENT))
    )
    return by_key.select("key.*", *SIDES, *[n[s].alias(f"n_{s}") for s in SIDES], status.alias("status"))


def differences(left: DataFrame, right: DataFrame, key: list[str], buckets: int = 10_000) -> DataFrame:
    """``compare_tables`` without the equal keys, for large tables that hardly differ.

    Keys are hashed into buckets, and each table's buckets are summed up where they
    lie.  Only rows of buckets that differ are shuffled and compared.
    """
    rows = _hashed(left, right, key).withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets)))
    sums = rows.groupBy("bucket").agg(*_fingerprints())
    # one number per bucket at most
    changed = F.broadcast(sums.where("left_print <> right_print").select("bucket"))
    return _compared(rows.join(changed, "bucket", "left_semi")).where(F.col("status") != EQUAL)
