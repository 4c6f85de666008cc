"""Ranking and top-N per group.

Every window here is partitioned by its group keys, so rows shuffle once on
those keys and no window runs over the whole table in one task. Filters on a
rank with a literal bound let Catalyst insert a per-partition group limit
before the shuffle (``WindowGroupLimit``), which keeps the shuffle small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.functions.numeric import mean_half_up
from tablekit.operators.changes import dense_ids


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def rank_in_group(df: DataFrame, groups: Sequence[str], value: str, name: str = "rank") -> DataFrame:
    """Add ``name`` = 1 + number of rows in the group with a larger ``value``.

    Equal to ``rank() OVER (PARTITION BY groups ORDER BY value DESC)`` (NULL
    values rank last, a NULL group is a group), but no group is gathered into
    one task: the rows get global positions from a range-partitioned sort on
    ``(groups, value desc)``, so a large group spans many tasks. A row's rank
    is then the first position of its ``(group, value)`` run minus the first
    position of its group, plus one; both firsts come from map-side combined
    aggregates joined back on their keys.
    """
    order = [F.col(g).asc_nulls_first() for g in groups] + [F.col(value).desc_nulls_last()]
    numbered = dense_ids(df, "__gpos", order, 0)
    keys = list(groups) + [value]
    firsts = numbered.groupBy(*keys).agg(F.min("__gpos").alias("__v0"))
    starts = numbered.groupBy(*groups).agg(F.min("__gpos").alias("__g0"))
    a = numbered.alias("a")
    v = firsts.alias("v")
    with_value = a.join(v, _null_safe_on(a, v, keys)).select("a.*", "v.__v0")
    g = starts.alias("g")
    w = with_value.alias("w")
    ranked = w.join(g, _null_safe_on(w, g, groups)).select("w.*", "g.__g0")
    return ranked.withColumn(name, (F.col("__v0") - F.col("__g0") + 1).cast("int")).drop("__gpos", "__v0", "__g0")


def top_n_mean_with_ties(df: DataFrame, groups: Sequence[str], value: str, n: int, name: str) -> DataFrame:
    """Mean of the rows ranked ``<= n`` (ties at the cut kept), rounded half up.

    The mean is exact on decimals (``value`` has two decimal places), then
    rounded to two places. Sorted by the mean, largest first.
    """
    # A window rank: the literal bound lets Catalyst keep only the top ranks
    # of each group per task before the shuffle (WindowGroupLimit).
    w = Window.partitionBy(*groups).orderBy(F.col(value).desc())
    ranked = df.withColumn("__rank", F.rank().over(w)).where(F.col("__rank") <= n)
    out = ranked.groupBy(*groups).agg(
        mean_half_up(F.col(value).cast("decimal(20,2)")).alias(name)
    )
    return out.orderBy(F.col(name).desc())


def top_n_mean_exact(df: DataFrame, groups: Sequence[str], value: str, n: int, name: str) -> DataFrame:
    """Unrounded mean of exactly the ``n`` largest values of each group.

    Rows with a NULL group key are left out. ``row_number`` takes exactly
    ``n`` rows even when ties straddle the cut; tied rows carry equal values,
    so the mean does not depend on which of them is taken.
    """
    keyed = df
    for g in groups:
        keyed = keyed.where(F.col(g).isNotNull())
    w = Window.partitionBy(*groups).orderBy(F.col(value).desc())
    top = keyed.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n)
    return top.groupBy(*groups).agg(F.avg(value).alias(name))


def newest_id_per_key(df: DataFrame, keys: Sequence[str], id_col: str, order: Sequence[str]) -> DataFrame:
    """Per key, the ``id_col`` of the row with the largest ``order`` tuple.

    A ``max_by`` aggregation, so partial aggregation runs before the shuffle
    and only one small row per key and map task crosses it.
    """
    best = df.groupBy(*keys).agg(F.max_by(F.col(id_col), F.struct(*order)).alias(id_col))
    return best.select(id_col)
