"""Intermediate tables saved where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablekit.sources.catalog import fresh_path


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written under the shared checkpoint folder and read again.

    Cuts the lineage like a checkpoint. Unlike one, the table has a known size,
    so Spark broadcasts it in a join only where it is small enough.
    """
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
