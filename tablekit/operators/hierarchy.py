"""Totals over everything below each row of a hierarchy, however deep and even with loops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.sources.catalog import checkpointed


def loop_heads(nodes: DataFrame) -> DataFrame:
    """``id`` and ``head``, the least id in its loop, of the nodes (``id``, ``parent``) that lie in a loop.

    Pointers are doubled: after each round they lead twice as far up. Once
    they are longer than the table has rows, those that still lead anywhere end in
    loops, and the least id met on the way is that of the whole loop.
    """
    count, length = nodes.count(), 1
    state = checkpointed(nodes.where("parent IS NOT NULL").select("id", F.col("parent").alias("up"), F.col("id").alias("head")))
    while length < count and not state.isEmpty():
        above = state.select(F.col("id").alias("up"), F.col("up").alias("further"), F.col("head").alias("head_above"))
        # without a match the way up has ended, so neither this node nor those below it reach a loop
        state = checkpointed(state.join(above, "up").select("id", F.col("further").alias("up"), F.least("head", "head_above").alias("head")))
        length *= 2
    return state.join(state.select(F.col("up").alias("id")).distinct(), "id", "left_semi").select("id", "head")


def totals_below(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``id`` and the sum of each column of ``values`` over the node and all nodes below it, each counted once.

    ``nodes`` has a unique ``id`` and a ``parent``, which may be null, unknown or
    lead in a circle. All nodes of a loop count as one, since each is below the others. Every
    round adds what lies twice as far down, so their number grows with the
    logarithm of the depth, and a parent of very many nodes is summed map-side.
    """
    nodes = checkpointed(nodes)
    known = nodes.join(nodes.select(F.col("id").alias("parent")), "parent", "left_semi").select("id", "parent")
    heads = checkpointed(loop_heads(nodes.select("id").join(known, "id", "left")))
    merged = nodes.select("id", *values).join(known, "id", "left").join(heads, "id", "left").withColumn("unit", F.coalesce("head", "id"))
    above = heads.select(F.col("id").alias("parent"), F.col("head").alias("parent_head"))
    up = F.when(F.col("head").isNull(), F.coalesce("parent_head", "parent"))  # a loop has nothing above it
    merged = checkpointed(merged.join(above, "parent", "left").select("id", "unit", up.alias("up"), *values))
    state = checkpointed(merged.groupBy("unit").agg(F.max("up").alias("up"), *[F.sum(v).alias(v) for v in values]))
    while not state.where("up IS NOT NULL").isEmpty():
        below = state.where("up IS NOT NULL").groupBy(F.col("up").alias("unit")).agg(*[F.sum(v).alias(f"{v}_below") for v in values])
        further = state.select(F.col("unit").alias("up"), F.col("up").alias("further"))
        kinds = dict(state.dtypes)
        state = checkpointed(
            state.join(below, "unit", "left").join(further, "up", "left")
            .select("unit", F.col("further").alias("up"), *[(F.col(v) + F.coalesce(f"{v}_below", F.lit(0))).cast(kinds[v]).alias(v) for v in values]))
    return merged.select("id", "unit").join(state, "unit").select("id", *values)
