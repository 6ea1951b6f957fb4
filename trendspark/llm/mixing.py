"""Mixing sources to target weights, by weighted sampling without replacement.

Each source gets a target of words.  Whole epochs come first: every document of
the source is taken as often as its target covers the source.  What is left of
the target is filled by sampling after Efraimidis and Spirakis: each document
draws an exponential key, divided by its quality, and the source's documents
are taken in the order of their keys until the budget is used.

Only the key at which a source's budget ends is needed to decide about any of
its documents.  It is found by narrowing down: words are summed by key range,
the range in which the budget ends is divided again, and only the documents of
the last, tiny range are put in order.  So no source is ever sorted in one task.
All steps are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspark.operators.joins import bounded_broadcast
from trendspark.session import cut_lineage

WORD = "[^\\x20\\x09-\\x0D]+"
#: Key ranges per source and step, and the number of steps.
RANGES, STEPS = 4096, 2


def word_count(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def letter_quality(text: Column) -> Column:
    """1 for plain prose, less the more of the text is symbols, and at least 0.1."""
    plain = F.length(F.translate(text, "#*$%&|<>{}[]=_~^", ""))
    return F.greatest(F.lit(0.1), F.coalesce(plain / F.nullif(F.length(text), F.lit(0)), F.lit(1.0)))


def sampling_key(id_col: str, text: Column, seed: int) -> Column:
    """A document's place in its source, from 0 to 1: 1 - exp(-key) of its exponential key."""
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), text), 11) + 0.5) / float(2**53)
    return F.least(1 - F.pow(draw, 1 / letter_quality(text)), F.lit(1 - 2.0**-53))


def measured(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    """(id, source, size, key) of every row."""
    text = F.col(text_col)
    return docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).cast("string").alias("source"),
        word_count(text).alias("size"),
        sampling_key(id_col, text, seed).alias("key"),
    )


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_epochs: float) -> DataFrame:
    """(source, source_size, target): a budget of ``share`` times all words, dealt by weight.

    Sources in the order of their names (null last) take the weights in turn.
    No target exceeds ``most_epochs`` times its source; the excess goes to the
    others by weight.  So every target is the smaller of its cap and its weight
    times one common level, and the level is where the targets fill the budget.
    The table has one row per source, few enough for one task.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(nth - 1, F.lit(len(weights))) + 1).cast("int"))
    everyone = Window.partitionBy(F.lit(0))
    rising = everyone.orderBy("fills_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(rising), F.lit(0.0))
    return (
        by_source.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(most_epochs)))
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everyone) * F.lit(float(share)))
        # the level if all sources that fill up earlier are full and no other is; later ones come out too low
        .withColumn("level", (F.col("budget") - before("cap")) / (F.sum("weight").over(everyone) - before("weight")))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everyone))
        .select("source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target"))
    )


def key_limits(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """(source, source_size, target, epochs, last_key) of every source.

    Documents are taken ``epochs`` times, and those with keys up to ``last_key``
    once more; it is -1 where whole epochs reach the target.  The last document
    is taken or left, whichever ends nearer to the budget.
    """
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    left = F.least(F.col("target") - F.col("epochs") * F.col("source_size"), F.col("source_size"))
    targets = cut_lineage(targets.withColumn("epochs", epochs.cast("int")).withColumn("left", left))
    # the range of keys in which each budget ends, and what is left of the budget there
    ends = targets.select(F.col("source").alias("of"), "left", F.lit(0).cast("long").alias("range"))
    same = F.col("source").eqNullSafe(F.col("of"))
    parts = 1
    for _ in range(STEPS):
        within = same & (F.floor(F.col("key") * parts) == F.col("range"))
        parts *= RANGES
        sums = (
            sizes.join(bounded_broadcast(ends), within)
            .groupBy("of", "left", F.floor(F.col("key") * parts).alias("range"))
            .agg(F.sum("size").alias("words"))
        )
        until = F.sum("words").over(Window.partitionBy("of").orderBy("range"))
        first = F.min(F.struct("range", (F.col("until") - F.col("words")).alias("before"))).alias("end")
        ends = sums.withColumn("until", until).where("until >= left").groupBy("of", "left").agg(first)
        ends = cut_lineage(ends.select("of", (F.col("left") - F.col("end.before")).alias("left"), "end.range"))
    within = same & (F.floor(F.col("key") * parts) == F.col("range"))
    until = F.sum("words").over(Window.partitionBy("of").orderBy("key"))
    fits = F.col("until") - F.col("words") / 2 <= F.col("left")
    just_below = F.first("range") / float(parts) - 2.0**-53
    last = (
        sizes.join(bounded_broadcast(ends), within)
        .groupBy("of", "left", "range", "key")
        .agg(F.sum("size").alias("words"))
        .withColumn("until", until)
        .groupBy("of")
        .agg(F.coalesce(F.max(F.when(fits, F.col("key"))), just_below).alias("last_key"))
    )
    last_key = F.when(F.col("left") > 0, F.col("last_key")).otherwise(F.lit(-1.0))
    limits = targets.join(last, same, "left").select("source", "source_size", "target", "epochs", last_key.alias("last_key"))
    return cut_lineage(limits)


def mixture(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most_epochs: float = 2.0,
    seed: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """The measured rows (id, source, size, key), and each source's limits."""
    sizes = cut_lineage(measured(docs, id_col, text_col, source_col, seed))
    return sizes, key_limits(sizes, source_targets(sizes, weights, share, most_epochs))


def copies_taken(key: Column) -> Column:
    """How often a row with this key is in the mix, next to its source's limits."""
    return F.col("epochs") + (key <= F.col("last_key")).cast("int")


def mix_report(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """(id, size, source_size, target, taken, copies) of every row of ``docs``.

    Sizes, targets and ``taken`` count words.  Null texts and texts without
    words have size 0.  Rows without a source form a source of their own, the
    last.  Rows with equal id and text have equal keys and are taken together.
    Other columns are ignored; an empty table gives no rows.  See ``mixture``
    for the options.
    """
    sizes, limits = mixture(docs, id_col=id_col, **options)
    limits = limits.withColumnRenamed("source", "of")
    return (
        sizes.join(bounded_broadcast(limits), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("copies", copies_taken(F.col("key")))
        .select(
            F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
        )
    )


def mix_sources(
    docs: DataFrame,
    seed: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    **options,
) -> DataFrame:
    """The mix itself: each row of ``docs``, with all its columns, as often as it is taken."""
    names = {"id_col": id_col, "text_col": text_col, "source_col": source_col}
    limits = mixture(docs, seed=seed, **names, **options)[1].withColumnRenamed("source", "of")
    packed = docs.select(
        F.col(source_col).cast("string").alias("source"),
        sampling_key(id_col, F.col(text_col), seed).alias("key"),
        F.struct("*").alias("row"),
    )
    copies = packed.join(bounded_broadcast(limits), F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "copies", copies_taken(F.col("key"))
    )
    return copies.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
