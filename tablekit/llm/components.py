"""Connected components of a graph given as links, for graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.sources.catalog import checkpointed


def _hang_on_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours (its larger ones, or all smaller ones and itself) to the least of them.

    The least neighbour is a map-side combined minimum, joined back to the
    links, so a node with very many neighbours is never gathered in one task.
    """
    least = links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    joined = links.join(least, "u")
    if larger_only:
        out = joined.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        out = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m").alias("v")))
    return out.filter("u != v").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node it can reach) for every node of ``links`` (a, b).

    Alternates two contractions until nothing changes: every node hangs its
    larger neighbours on its least neighbour, then its smaller ones. The number
    of rounds grows with the logarithm of the longest chain; links never grow
    in number. Each round is saved, so a lost executor repeats one round only.
    Links from a node to itself and repeated links are allowed; null ends are
    left out.
    """
    down = links.filter("a IS NOT NULL AND b IS NOT NULL AND a != b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    down = checkpointed(down)
    before = None
    while True:
        both = down.union(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hang_on_least(both, larger_only=True)
        down = checkpointed(_hang_on_least(large, larger_only=False))
        state = down.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return down.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        down.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
