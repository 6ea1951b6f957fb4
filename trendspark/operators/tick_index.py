"""Counts of events up to any tick, for many keys and many questions at once.

The ticks of every key form a tree whose nodes have 16 slots: a node stores how
many of its events lie in its first slot, in its first two, and so on.  A count up
to a tick adds up one slot of each level, and the tick that holds the n-th event of
several keys together is found by going down level by level.  Either takes as
many joined rows per question as the tree has levels (4 for 65,536 ticks),
however many events there are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.session import stored

SLOTS, BITS = 16, 4


@dataclass
class TickIndex:
    """nodes: key, level (0 at the root), prefix, upto (16 running counts); totals: key, total, last_tick."""

    nodes: DataFrame
    totals: DataFrame
    low: int
    levels: int

    @classmethod
    def build(cls, cells: DataFrame) -> TickIndex:
        """Index ``cells`` (key, ts, n): n events of a key at a tick; cells of one tick add up."""
        cells = stored(cells.select("key", "ts", "n").where("n > 0"), "cells")
        low, high = cells.agg(F.min("ts"), F.max("ts")).first()
        low, high = low or 0, high or 0
        levels = 1
        while SLOTS**levels <= high - low + 1:
            levels += 1
        at = F.col("ts") - F.lit(low)
        level = F.explode(F.array(*[F.struct(F.lit(i).alias("level"), *_place(at, i, levels)) for i in range(levels)]))
        placed = cells.select("key", "n", level.alias("at")).select("key", "n", "at.*")
        upto = [F.sum(F.when(F.col("slot") <= i, F.col("n")).otherwise(0)) for i in range(SLOTS)]
        nodes = placed.groupBy("key", "level", "prefix").agg(F.array(*upto).alias("upto"))
        totals = cells.groupBy("key").agg(F.sum("n").alias("total"), F.max("ts").alias("last_tick"))
        return cls(stored(nodes, "tick-index"), stored(totals, "tick-totals"), low, levels)

    def count_until(self, questions: DataFrame, ticks: dict[str, Column]) -> DataFrame:
        """``questions`` (id, key, ...) with one count per entry of ``ticks``: the key's events up to that tick.

        Every question needs an id of its own.
        """
        most = SLOTS**self.levels - 1
        probes = []
        for name, tick in ticks.items():
            # events up to a tick are those before the next
            after = F.least(F.greatest(tick + 1 - F.lit(self.low), F.lit(0)), F.lit(most)).cast("long")
            for i in range(self.levels):
                probes.append(F.struct(F.lit(name).alias("name"), F.lit(i).alias("level"), *_place(after, i, self.levels)))
        asked = questions.select("id", "key", F.explode(F.array(*probes)).alias("at")).select("id", "key", "at.*")
        found = asked.where("slot > 0").join(self.nodes, ["key", "level", "prefix"])
        before = F.element_at("upto", F.col("slot").cast("int"))
        sums = [F.sum(F.when(F.col("name") == name, before).otherwise(0)).alias(name) for name in ticks]
        counts = questions.join(found.groupBy("id").agg(*sums), "id", "left")
        return counts.fillna(0, list(ticks))

    def tick_of(self, groups: DataFrame, members: DataFrame) -> DataFrame:
        """(group, tick): the tick of each group's n-th event, over all its members together.

        ``groups`` has group and n (from 1 to the group's number of events),
        ``members`` has group and key; a key given twice counts twice.
        """
        state = groups.select("group", F.col("n").alias("rest"), F.lit(0).cast("long").alias("prefix"))
        members = members.select("group", "key")
        for i in range(self.levels):
            nodes = self.nodes.where(F.col("level") == i).drop("level")
            counts = members.join(state, "group").join(nodes, ["key", "prefix"])
            upto = F.array(*[F.sum(F.col("upto")[slot]) for slot in range(SLOTS)])
            summed = counts.groupBy("group", "rest", "prefix").agg(upto.alias("upto"))
            slot = F.size(F.filter("upto", lambda n: n < F.col("rest")))
            summed = summed.withColumn("slot", slot)
            passed = F.when(F.col("slot") > 0, F.element_at("upto", F.greatest("slot", F.lit(1)))).otherwise(0)
            state = summed.select(
                "group", (F.col("rest") - passed).alias("rest"), (F.col("prefix") * SLOTS + F.col("slot")).alias("prefix")
            )
        return state.select("group", (F.col("prefix") + F.lit(self.low)).alias("tick"))


def _place(at: Column, level: int, levels: int) -> tuple[Column, Column]:
    """The node of a level that holds a tick, and the slot in it."""
    below = BITS * (levels - level - 1)
    slot = F.shiftright(at, below)
    return F.shiftright(slot, BITS).alias("prefix"), slot.bitwiseAND(F.lit(SLOTS - 1)).alias("slot")
