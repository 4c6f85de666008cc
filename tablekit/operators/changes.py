"""Table changes expressed as DataFrame transforms.

Parquet tables are not changed in place: each function returns the table as
it is after the statement, to be written to a new location. Updates evaluate
every assignment against the row as it was before the statement, and deletes
keep rows whose predicate is NULL, as SQL does.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.sources.catalog import checkpointed


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """``UPDATE t SET a = x, b = y WHERE p`` as one projection."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.withColumns(
        {name: F.when(hit, value).otherwise(F.col(name)) for name, value in assignments.items()}
    )


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """``DELETE FROM t WHERE p``: drop rows where ``p`` is true, keep NULL."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def dense_ids(
    df: DataFrame,
    id_col: str,
    order: Sequence[Column],
    last_id: Column | int,
    checkpoint: bool = True,
) -> DataFrame:
    """Number rows ``last_id + 1 .. last_id + N`` following ``order``.

    Distributed, with no global single-task window: the rows are range
    partitioned by ``order``; each partition numbers its rows locally, and a
    running sum over the per-partition counts (one small row per partition)
    gives each partition its offset. The numbered rows are checkpointed to
    the shared checkpoint folder first, so the counts and the numbering read
    the same materialized rows even if a task is retried.

    ``last_id`` may be an int or a scalar Column (e.g. a ``.scalar()``
    subquery of the stored maximum).
    """
    sorted_rows = df.orderBy(*order)
    local = sorted_rows.withColumn("__pid", F.spark_partition_id()).withColumn(
        "__mid", F.monotonically_increasing_id()
    )
    # monotonically_increasing_id = (partition id << 33) + position in partition
    local = local.withColumn("__pos", F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33))
    if checkpoint:
        local = checkpointed(local)
    counts = local.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__pid",
        (F.sum("__n").over(_all_partitions_window()) - F.col("__n")).alias("__offset"),
    )
    base = last_id if isinstance(last_id, Column) else F.lit(int(last_id))
    numbered = local.join(F.broadcast(offsets), "__pid").withColumn(
        id_col, (base + F.col("__offset") + F.col("__pos") + 1).cast("long")
    )
    return numbered.drop("__pid", "__mid", "__pos", "__offset")


def _all_partitions_window():
    # A running total over the partition-count table, which has one row per
    # input partition, so a single ordered window over it is small by design.
    return Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def append_rows(
    df: DataFrame,
    new_rows: DataFrame,
    id_col: str | None = None,
    order: Sequence[Column] = (),
) -> DataFrame:
    """``INSERT INTO t (cols) ...``: add rows naming only some columns.

    Columns the new rows do not name are NULL. With ``id_col``, the new rows
    get ids after the largest stored id, in ``order``.
    """
    if id_col is not None:
        last = df.select(F.coalesce(F.max(id_col), F.lit(0))).scalar()
        new_rows = dense_ids(new_rows, id_col, list(order) or [F.lit(1)], last)
    aligned = new_rows.select(
        *[
            (F.col(f.name) if f.name in new_rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in df.schema.fields
        ]
    )
    return df.unionByName(aligned)
