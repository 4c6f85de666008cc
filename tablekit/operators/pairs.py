"""Pairs of different rows that share a key, spread over tasks even for hot keys.

A self equi-join emits ``k * (k - 1)`` pairs for a key held by ``k`` rows, so one
hot key would put quadratic work into a single task. Here the pairs of a key form
a grid: its rows are hashed into ``ceil(k / side)`` slices, and a cell of the grid
holds the pairs of one slice with another, about ``side * side`` of them however
large the group is. Small groups have one cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_grid(df: DataFrame, keys: Sequence[str], id_col: str, side: int) -> DataFrame:
    """``df`` with ``__slices``, the slices of the row's key, and ``__slice``, the row's own."""
    sizes = df.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / side).cast("int").alias("__slices"))
    return df.join(sizes, list(keys)).withColumn("__slice", F.pmod(F.xxhash64(id_col), F.col("__slices")).cast("int"))


def pairs_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    left: Sequence[Column],
    right: Sequence[Column],
    side: int = 1_000,
) -> DataFrame:
    """All ordered pairs (A, B) of rows with equal ``keys`` and different ``id_col``.

    ``left`` and ``right`` are the output columns, written against aliases
    ``a`` and ``b`` (e.g. ``F.col("a.CustomerId").alias("id_1")``). Rows with a
    NULL key never pair.
    """
    keys = list(keys)
    sliced = with_grid(df.dropna(subset=keys), keys, id_col, side)
    others = F.explode(F.sequence(F.lit(0), F.col("__slices") - 1))
    a = sliced.withColumn("__i", F.col("__slice")).withColumn("__j", others).alias("a")
    b = sliced.withColumn("__j", F.col("__slice")).withColumn("__i", others).alias("b")
    cond = F.col(f"a.{id_col}") != F.col(f"b.{id_col}")
    for k in [*keys, "__i", "__j"]:
        cond = cond & (F.col(f"a.{k}") == F.col(f"b.{k}"))
    return a.join(b, cond).select(*left, *right)
