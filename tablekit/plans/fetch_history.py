"""What each page said about each territory, from when until when.

Every load stores what its fetches showed; periods are worked out from all
stored fetches when the history is read. So a late fetch falls where it belongs in time,
and the order and size of loads don't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.plans import indicators as I
from tablekit.sources.catalog import folder_names, fresh_path, path_exists, read_table


def _stored(spark: SparkSession, path: str, part: str) -> DataFrame | None:
    """``part`` of all complete loads; a load is complete once its fetches are, which are written last."""
    loads = [n for n in folder_names(spark, f"{path}/fetches") if path_exists(spark, f"{path}/fetches/{n}/_SUCCESS")]
    return spark.read.parquet(*[f"{path}/{part}/{n}" for n in loads]) if loads else None


def add_fetches(spark: SparkSession, path: str, pages: DataFrame) -> None:
    """Store the good fetches of ``pages`` that ``path`` lacks, with the territories that each shows.

    A load that is repeated finds nothing new; one that was stopped counts for nothing and may be run again.
    """
    new, before = pages.where("http_status = 200"), _stored(spark, path, "fetches")
    if before is not None:
        new = new.join(before.select("page_id"), "page_id", "left_anti")
    load = f"load-{len(folder_names(spark, f'{path}/shown')):08d}"
    shown = I.clean_rows(I.page_table_text(I.good_pages(new))).select("page_id", "Country", "GDP", "Year").distinct()
    shown.write.parquet(f"{path}/shown/{load}")
    new.select("page_id", "url", "fetched_at").write.parquet(f"{path}/fetches/{load}")


def history(spark: SparkSession, path: str) -> DataFrame:
    """One row per URL, value and unbroken run of fetches that show it. ``valid_to`` is null while it still holds."""
    fetches = _stored(spark, path, "fetches").groupBy("url", "fetched_at").agg(F.max("page_id").alias("page_id"))
    of_url = Window.partitionBy("url").orderBy("fetched_at")
    placed = fetches.withColumns({"place": F.row_number().over(of_url), "until": F.lead("fetched_at").over(of_url)})
    value = ["url", "Country", "GDP", "Year"]
    rows = _stored(spark, path, "shown").join(placed, "page_id")
    # within a run, the place among all fetches and among those with the value grow alike
    run = F.col("place") - F.row_number().over(Window.partitionBy(*value).orderBy("place"))
    return rows.withColumn("run", run).groupBy(*value, "run").agg(
        F.min("fetched_at").alias("valid_from"), F.max_by("until", "place").alias("valid_to")).drop("run")


def gdp_fetch_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history of all fetches, loaded into a new store."""
    path = fresh_path(spark, "fetch-history")
    add_fetches(spark, path, read_table(spark, base_dir, "gdp_pages"))
    return history(spark, path)
