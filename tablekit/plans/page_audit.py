"""Accounts for every fetched page: what the indicator job loads from it, and what it leaves out and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.text import strip_footnote_markers
from tablekit.plans import indicators as I
from tablekit.sources.catalog import checkpointed, fresh_path, read_table
from tablekit.sources.html_tables import extract_columns

COUNTS = ["total", "missing", "bad", "good"]


def judged_rows(pages: DataFrame) -> DataFrame:
    """Every body row of every page's table with its text cells and its ``kind``, one of ``COUNTS``.

    A page that has the table also has a row of kind ``head``. Bad text is told apart, never cast.
    """
    text = extract_columns(pages, [I.COUNTRY_PATH, I.GDP_PATH, I.YEAR_PATH], ["Country", "GDP", "Year"], heads=True)
    missing = F.col("GDP").eqNullSafe(I.MISSING_MARKER) | F.col("Year").eqNullSafe(I.MISSING_MARKER)
    gdp = F.regexp_replace("GDP", ",", "").try_cast("double")
    year = strip_footnote_markers(F.col("Year")).try_cast("bigint")
    kind = (
        F.when(F.col("row_idx") < 0, "head").when(F.col("Country").eqNullSafe(I.TOTAL_ROW_LABEL), "total")
        .when(missing, "missing").when(gdp.isNull() | year.isNull(), "bad").otherwise("good"))
    return text.withColumn("kind", kind)


def audit(pages: DataFrame, judged: DataFrame) -> DataFrame:
    """One row per page: its ``outcome``, the rows of its table and how many were of each kind."""
    counts = judged.groupBy("page_id").agg(
        F.count_if(F.col("kind") != "head").alias("table_rows"), *[F.count_if(F.col("kind") == k).alias(f"{k}_rows") for k in COUNTS])
    kept = I.newest_good_fetch_ids(pages).select("page_id", F.lit(True).alias("kept"))
    outcome = (
        F.when(F.col("http_status") != 200, "failed").when(F.col("kept").isNull(), "superseded")
        .when(F.col("table_rows").isNull(), "no table").otherwise("loaded"))
    numbers = ["table_rows", *[f"{k}_rows" for k in COUNTS]]
    return pages.select("page_id", "url", "http_status").join(kept, "page_id", "left").join(counts, "page_id", "left").select(
        "page_id", "url", outcome.alias("outcome"), *[F.coalesce(c, F.lit(0)).alias(c) for c in numbers])


def set_aside(judged: DataFrame, path: str) -> DataFrame:
    """Store the unreadable rows with their text as found, and return them."""
    bad = judged.where("kind = 'bad'").select("page_id", "row_idx", "Country", "GDP", "Year")
    bad.write.parquet(path)
    return judged.sparkSession.read.schema(bad.schema).parquet(path)


def page_load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What became of every fetched page and its rows; unreadable rows are stored apart."""
    pages = read_table(spark, base_dir, "gdp_pages")
    judged = checkpointed(judged_rows(pages))
    set_aside(judged, fresh_path(spark, "unreadable-rows"))
    return audit(pages, judged)
