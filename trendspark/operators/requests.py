"""Detection requests: keyword lists, window lengths, methods and thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark import config
from trendspark.functions.bursts import normalise_method
from trendspark.functions.text import keyword_slug, split_items, strip_ws
from trendspark.operators.joins import bounded_broadcast
from trendspark.operators.ordering import top_k_rows


def request_items(requests: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per kept item of each request's list: request_id, item_no (1-based), keyword.

    Items are split on ',', trimmed, and empty ones dropped; case and repeats
    stay.  ``extra`` request columns are carried along.
    """
    items = requests.where(F.col("keywords").isNotNull()).select(
        "request_id", *extra, F.posexplode(split_items(F.col("keywords"))).alias("pos", "keyword")
    )
    return items.select(
        "request_id", *extra, (F.col("pos") + 1).cast("int").alias("item_no"), "keyword"
    )


def with_slugs(items: DataFrame) -> DataFrame:
    return items.withColumn("slug", keyword_slug(F.col("keyword")))


def window_for_weeks(weeks: Column) -> Column:
    """Event window length of a request's weeks; the default for any other value."""
    expr = None
    for w, length in config.WINDOW_BY_WEEKS.items():
        cond = weeks == F.lit(w)
        expr = F.when(cond, F.lit(length)) if expr is None else expr.when(cond, F.lit(length))
    return expr.otherwise(F.lit(config.DEFAULT_WINDOW)).cast("int")


def resolved_parameters(requests: DataFrame) -> DataFrame:
    """Per request: weeks, window, method_norm and threshold_used (2.0 when unset)."""
    return requests.select(
        "request_id",
        "weeks",
        window_for_weeks(F.col("weeks")).alias("window"),
        normalise_method(F.col("method")).alias("method_norm"),
        F.coalesce(F.col("threshold"), F.lit(config.BURST_THRESHOLD)).cast("double").alias(
            "threshold_used"
        ),
    )


def earliest_listed_request(requests: DataFrame) -> DataFrame:
    """The earliest request (requested_at, then request_id) whose list is not blank."""
    listed = requests.where(F.col("keywords").isNotNull() & (strip_ws(F.col("keywords")) != ""))
    return top_k_rows(listed, [F.col("requested_at").asc(), F.col("request_id").asc()], 1)


def events_matching_items(events: DataFrame, items: DataFrame) -> DataFrame:
    """Events whose lower-cased keyword equals a lower-cased item (event keyword untrimmed).

    ``items`` is the item list of one request.  It is broadcast when its
    checked size is small (the event scan stays a map-side join), else the
    semi join shuffles both sides.
    """
    wanted = bounded_broadcast(items.select(F.lower(F.col("keyword")).alias("_k")).distinct())
    return events.join(wanted, F.lower(events["keyword"]) == wanted["_k"], "left_semi")
