"""Accessibility scoring of keywords through the factor lookup table.

The factor table grows with the number of keywords, not with events, so the
lookup join is left to Spark: AQE turns it into a broadcast hash join at run
time when the table is small and keeps a sort-merge join otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark import config
from trendspark.functions.scoring import accessibility_label, accessibility_score
from trendspark.operators.ordering import rank_by, top_k_rows

DOC_ROW = "_schema"
_HIT = "__factor_hit"


def factor_table(factor_scores: DataFrame) -> DataFrame:
    """The lookup table: every row except the documentation row ``_schema``."""
    return factor_scores.where(F.col("keyword") != F.lit(DOC_ROW))


def score_factors(factors: DataFrame) -> DataFrame:
    """keyword, ``s`` (unrounded score) and ``label`` of every row of the factor table."""
    scored = factors.withColumn("s", accessibility_score())
    return scored.select("keyword", "s", accessibility_label(F.col("s")).alias("label"))


def score_keywords(
    keywords: DataFrame,
    factors: DataFrame,
    weights: Mapping[str, float] | None = None,
    missing_score: float = 0.0,
    missing_label: str = config.NO_DATA,
) -> DataFrame:
    """Add ``s`` (unrounded score) and ``label`` to each row by exact keyword.

    Rows without a factor row get ``missing_score`` / ``missing_label``.
    """
    cols = ["keyword", *config.FACTOR_COLUMNS]
    looked_up = keywords.join(
        factors.select(*cols).withColumn(_HIT, F.lit(True)), "keyword", "left"
    )
    s = accessibility_score(weights)
    hit = F.col(_HIT).isNotNull()
    out = looked_up.withColumn("s", F.when(hit, s).otherwise(F.lit(float(missing_score))))
    out = out.withColumn(
        "label", F.when(hit, accessibility_label(F.col("s"))).otherwise(F.lit(missing_label))
    )
    return out.drop(_HIT, *config.FACTOR_COLUMNS)


def detection_defaults(scored: DataFrame) -> DataFrame:
    """Replace the no-data pair (0.0, NO_DATA) by the neutral detection default."""
    nodata = (F.col("s") == 0.0) & (F.col("label") == config.NO_DATA)
    others = [c for c in scored.columns if c not in ("s", "label")]
    return scored.select(
        *others,
        F.when(nodata, F.lit(config.DETECTION_DEFAULT_SCORE)).otherwise(F.col("s")).alias("s"),
        F.when(nodata, F.lit(config.DETECTION_DEFAULT_LABEL))
        .otherwise(F.col("label"))
        .alias("label"),
    )


def rank_by_accessibility(
    trends: DataFrame, factors: DataFrame, k: int, weights: Mapping[str, float] | None = None
) -> DataFrame:
    """Keep the k trend rows with the highest score, ties by ``input_order``.

    ``trends`` must carry ``input_order``; all its columns are kept.  The
    selection is a ``TakeOrderedAndProject`` (k rows per partition at most).
    """
    scored = score_keywords(trends, factors, weights)
    top = top_k_rows(scored, [F.col("s").desc(), F.col("input_order").asc()], k)
    return top.withColumn("accessibility_score", F.round("s", 4)).withColumnRenamed(
        "label", "accessibility_label"
    ).drop("s")


def accessibility_alerts(trends: DataFrame, factors: DataFrame) -> DataFrame:
    """Distinct trend keywords with no factor data or a low score, with that label."""
    scored = score_keywords(trends.select("keyword").distinct(), factors)
    return scored.where(F.col("label").isin(config.NO_DATA, config.LOW_ACCESSIBILITY)).select(
        "keyword", F.col("label").alias("accessibility_label")
    )


def with_input_order(trends: DataFrame, order: list) -> DataFrame:
    """1-based ``input_order`` of trend rows in the given order (distributed rank)."""
    return rank_by(trends, order, name="input_order").withColumn(
        "input_order", F.col("input_order").cast("bigint")
    )
