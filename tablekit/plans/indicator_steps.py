"""The single steps of the indicator ETL, each runnable on its own over the input tables.

The composed jobs in :mod:`tablekit.plans.indicators` and
:mod:`tablekit.plans.indicator_jobs` chain these steps; running one alone is
how a data team checks or reuses it. Every step reads the page and lookup
tables (or what Spark derives from them), so its work grows with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.text import strip_footnote_markers
from tablekit.plans import indicator_jobs as J
from tablekit.plans import indicators as I
from tablekit.sources.catalog import checkpointed, fresh_name, fresh_path, read_table
from tablekit.sources.html_tables import extract_cells, select_header_paths
from tablekit.sources.region_lookup import flatten_payloads

# Positional names given to the three picked columns, left to right.
POSITIONAL_NAMES = ["Country", "GDP_USD_million", "Year"]


def rename_positional(df: DataFrame, names: list[str]) -> DataFrame:
    """Replace every column name by position (``df.toDF``); the count must match."""
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    return df.toDF(*names)


def append_records(records: DataFrame, table: str) -> None:
    """Append cleaned records under the table's column mapping (GDP -> GDP_USD_billion).

    Ids are not assigned here; a rerun appends the same rows again.
    """
    spark = records.sparkSession
    target = spark.table(table).columns
    mapped = records.select(
        F.lit(None).cast("long").alias("id"),
        "Country",
        F.col("GDP").alias("GDP_USD_billion"),
        "Region",
        "Year",
        "release",
    ).select(*target)
    mapped.write.mode("append").insertInto(table)


def _latest_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.latest_text_rows(read_table(spark, base_dir, "gdp_pages"))


def select_by_header_path(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells of every fetch regrouped into one row per body row by (group, leaf) header.

    Works on the long cell table: a ``groupBy(page_id, row_idx)`` with one
    conditional aggregate per header path; pages lacking a path give no rows.
    """
    cells = extract_cells(read_table(spark, base_dir, "gdp_pages"))
    return select_header_paths(cells, [I.COUNTRY_PATH, I.GDP_PATH, I.YEAR_PATH], ["Country", "GDP_text", "Year_text"])


def rename_positional_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three picked text columns of the newest good fetches, renamed by position."""
    picked = _latest_text(spark, base_dir).select("Country", "GDP_text", "Year_text")
    return rename_positional(picked, POSITIONAL_NAMES)


def drop_total_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text rows of the newest good fetches without the World total row."""
    return I.drop_total_row(_latest_text(spark, base_dir))


def drop_missing_markers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text rows of the newest good fetches without rows whose GDP or Year is the missing marker."""
    return I.drop_missing_markers(_latest_text(spark, base_dir))


def strip_footnotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year text with footnote markers such as ``[n 1]`` removed and outer space trimmed."""
    rows = _latest_text(spark, base_dir)
    return rows.select("page_id", "row_idx", "Year_text", strip_footnote_markers(F.col("Year_text")).alias("Year"))


def cast_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept text rows with GDP as a double in millions and Year as an integer."""
    rows = I.drop_missing_markers(I.drop_total_row(_latest_text(spark, base_dir)))
    return I.typed_values(rows).select("page_id", "row_idx", "Country", "GDP_millions", "Year")


def rescale_round(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows with GDP in billions at two places (half to even)."""
    rows = I.clean_rows(_latest_text(spark, base_dir))
    return rows.select("page_id", "Country", "GDP")


def nested_json_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookup payloads flattened to one (Country, Region) row per entry, spelling as given."""
    return flatten_payloads(read_table(spark, base_dir, "region_payloads"))


def lookup_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows with their region by exact name; no match gives NULL, repeats multiply rows."""
    return I.cleaned_from(spark, base_dir)


def json_records_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the cleaned records as JSON into a new folder; return the written lines.

    NULL fields are written as ``null`` and non-ASCII text is not escaped.
    """
    path = fresh_path(spark, "gdp_json")
    J.write_json_records(I.cleaned_from(spark, base_dir), path)
    return spark.read.text(path)


def json_records_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read back JSON records written by the sink, with an explicit schema."""
    path = fresh_path(spark, "gdp_json")
    J.write_json_records(I.cleaned_from(spark, base_dir), path)
    return J.read_json_records(spark, path)


def create_table_if_absent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create the typed indicator table twice under one name; the second call changes nothing.

    The table is filled from the pages in between, so the result shows that
    an existing table keeps its rows.
    """
    table, path = fresh_name("gdp_by_country"), fresh_path(spark, "gdp_table")
    J.create_table_if_absent(spark, table, path)
    append_records(I.cleaned_from(spark, base_dir), table)
    J.create_table_if_absent(spark, table, path)
    return spark.table(table)


def bulk_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the cleaned records twice to a new typed table; every row is there twice."""
    table, path = fresh_name("gdp_by_country"), fresh_path(spark, "gdp_table")
    J.create_table_if_absent(spark, table, path)
    records = checkpointed(I.cleaned_from(spark, base_dir))
    append_records(records, table)
    append_records(records, table)
    return spark.table(table)
