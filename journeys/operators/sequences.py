"""Sequences that many others contain, in order but not necessarily side by side.

Paths grow by one item at a time. Each sequence keeps, for every frequent path
that it follows, only what is left behind the earliest match, and sequences with
the same rest are counted together. So a sequence takes part in a path once, and
paths that too few follow are never extended.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeys.sources.sinks import stored


def frequent_paths(sequences: DataFrame, counts: tuple[str, ...], least: int) -> DataFrame:
    """All paths that the sequences follow at least ``least`` times, with the sums of their ``counts``.

    ``sequences`` has an array ``items`` without NULLs, and columns of counts, of which the first decides
    whether a path is frequent. Returns ``path`` and the counts.
    """
    sums = [F.sum(c).alias(c) for c in counts]
    nothing = F.slice("items", 1, 0).alias("path")
    state = stored(sequences.select(nothing, "items", *counts).groupBy("path", "items").agg(*sums))
    levels = []
    while True:
        following = state.select("*", F.explode(F.array_distinct("items")).alias("item"))
        found = stored(following.groupBy("path", "item").agg(*sums).where(F.col(counts[0]) >= least))
        longer = F.concat("path", F.array("item")).alias("path")
        levels.append(found.select(longer, *counts))
        if found.isEmpty():
            return reduce(DataFrame.unionByName, levels)
        rest = F.expr("slice(items, array_position(items, item) + 1, size(items))").alias("items")
        kept = following.join(found.select("path", "item"), ["path", "item"], "left_semi").select(longer, rest, *counts)
        state = stored(kept.where(F.size("items") > 0).groupBy("path", "items").agg(*sums))
