"""The indicator ETL: GDP list pages plus region lookups to clean, typed rows.

Pages are raw HTML fetches; lookups are JSON payloads. The job keeps the
newest good fetch of every page URL, extracts the first ``wikitable`` on it,
cleans the text cells into typed values, adds each territory's region and
produces two reports: the territories at or above a GDP threshold and the mean
of the largest values per region.

Plan shape: a Python parse per scan partition (``mapInPandas``) that emits
only the three wanted columns, so the HTML is never shuffled; a map-side
combined aggregation over the fetch metadata (no HTML) that picks the newest
good fetch per URL and a semi-join on its ids; built-in expressions for
cleaning; and one equi-join with the lookup.
The join is left to the optimizer: AQE turns it into a broadcast when the
lookup is small at run time and keeps a shuffle join when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.functions.numeric import millions_to_billions, strict_cast
from tablekit.functions.text import strip_footnote_markers, url_query_param
from tablekit.operators import ranking
from tablekit.sources.catalog import checkpointed, read_table
from tablekit.sources.html_tables import extract_cells, extract_columns
from tablekit.sources.region_lookup import region_lookup

# The header paths of the page table that the job reads, top to bottom.
COUNTRY_PATH = ("Country/Territory", "Country/Territory")
GDP_PATH = ("IMF[1][13]", "Forecast")
YEAR_PATH = ("IMF[1][13]", "Year")

TOTAL_ROW_LABEL = "World"
MISSING_MARKER = "—"
CLEAN_COLUMNS = ["release", "page_id", "Country", "GDP", "Year", "Region"]
REQUIRED_COLUMNS = ["Country", "GDP", "Region", "Year"]


def good_pages(pages: DataFrame) -> DataFrame:
    """Fetches with status 200 as ``page_id, release, html``.

    ``release`` is the URL's ``release`` query parameter.
    """
    return pages.where(F.col("http_status") == 200).select(
        "page_id", url_query_param(F.col("url"), "release").alias("release"), "html"
    )


def newest_good_fetch_ids(pages: DataFrame) -> DataFrame:
    """Per URL, the ``page_id`` of its status-200 fetch with the newest ``fetched_at``.

    Ties on ``fetched_at`` go to the larger ``page_id``. Reads only the small
    fetch metadata columns, never the HTML, and aggregates map-side first.
    """
    return ranking.newest_id_per_key(
        pages.where(F.col("http_status") == 200), ["url"], "page_id", ["fetched_at", "page_id"]
    )


def page_table_text(pages: DataFrame) -> DataFrame:
    """The text cells of the three wanted columns, one row per table body row."""
    return extract_columns(
        pages,
        [COUNTRY_PATH, GDP_PATH, YEAR_PATH],
        ["Country", "GDP_text", "Year_text"],
        carry=["release"],
    )


def drop_total_row(rows: DataFrame, label: str = TOTAL_ROW_LABEL) -> DataFrame:
    """Remove summary rows whose Country is exactly ``label`` (NULL Country stays)."""
    return rows.where(~F.col("Country").eqNullSafe(F.lit(label)))


def drop_missing_markers(rows: DataFrame, columns=("GDP_text", "Year_text"),
                         marker: str = MISSING_MARKER) -> DataFrame:
    """Remove rows where any listed text column is exactly the missing marker."""
    keep = F.lit(True)
    for c in columns:
        keep = keep & ~F.col(c).eqNullSafe(F.lit(marker))
    return rows.where(keep)


def typed_values(rows: DataFrame) -> DataFrame:
    """GDP text to a double in millions (``,`` removed) and Year text to an integer.

    Footnote markers such as ``[n 1]`` are removed from the year first. Text
    that does not parse fails the job.
    """
    gdp_millions = strict_cast(F.regexp_replace("GDP_text", ",", ""), "double", "GDP")
    year = strict_cast(strip_footnote_markers(F.col("Year_text")), "bigint", "Year")
    return rows.withColumns({"GDP_millions": gdp_millions, "Year": year})


def clean_rows(text_rows: DataFrame) -> DataFrame:
    """Drop total and incomplete rows, then type GDP (billions) and Year.

    Bad numeric text fails the job rather than turning into NULL.
    """
    typed = typed_values(drop_missing_markers(drop_total_row(text_rows)))
    return typed.select(
        "page_id",
        "release",
        "Country",
        millions_to_billions(F.col("GDP_millions")).alias("GDP"),
        "Year",
    )


def enrich_with_region(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join on the exact country name; repeated lookup entries multiply rows."""
    dim = lookup.select("Country", "Region").where(F.col("Country").isNotNull())
    return rows.join(dim, "Country", "left")


def latest_text_rows(pages: DataFrame) -> DataFrame:
    """Text cells of the wanted columns for the newest good fetch of every URL.

    The HTML is parsed where it is scanned, so it never crosses a shuffle;
    the rows of the newest good fetch per URL are then kept by a semi-join
    with the ids chosen from the fetch metadata. A later filter on a typed
    column must not move below that join, or its cast would fail on bad text in
    a superseded fetch; a row number that the rows depend on keeps it above.
    """
    kept = page_table_text(good_pages(pages)).join(newest_good_fetch_ids(pages), "page_id", "left_semi")
    return kept.withColumn("__row", F.monotonically_increasing_id()).where("__row >= 0").drop("__row")


def clean_and_enrich(pages: DataFrame, payloads: DataFrame) -> DataFrame:
    """Raw pages and lookup payloads to ``release, page_id, Country, GDP, Year, Region``."""
    typed = clean_rows(latest_text_rows(pages))
    enriched = enrich_with_region(typed, region_lookup(payloads))
    return enriched.select(*CLEAN_COLUMNS)


def threshold_report(cleaned: DataFrame, n: float = 100.0, name_col: str = "Country",
                     value_col: str = "GDP") -> DataFrame:
    """Names (with release) of territories whose value is at least ``n``."""
    return cleaned.where(F.col(value_col) >= n).select("release", name_col)


def top_n_mean_exact(cleaned: DataFrame, n: int = 5) -> DataFrame:
    """Per release and region, the unrounded mean of the ``n`` largest GDP values."""
    return ranking.top_n_mean_exact(cleaned, ["release", "Region"], "GDP", n, "top5_mean")


def top_n_mean_with_ties(cleaned: DataFrame, n: int = 5, value_col: str = "GDP") -> DataFrame:
    """Per release and region, the rounded mean of rows ranked ``<= n``, ties kept."""
    return ranking.top_n_mean_with_ties(cleaned, ["release", "Region"], value_col, n, "Mean_GDP")


def rank_in_group(cleaned: DataFrame) -> DataFrame:
    """Every cleaned row with its GDP rank inside its release and region.

    The cleaned rows are saved once first: the distributed ranking reads its
    input several times (sampling for the range sort, then the sort), and the
    rows come from parsing HTML.
    """
    return ranking.rank_in_group(checkpointed(cleaned), ["release", "Region"], "GDP", "Rank_Per_Region").withColumn(
        "Rank_Per_Region", F.col("Rank_Per_Region").cast("int")
    )


def not_null_gate(cleaned: DataFrame, batch_col: str = "page_id",
                  required: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Per batch, the number of NULLs in each required column.

    One aggregation pass (``count_if`` per column, map-side combined), then
    ``stack`` to long form: ``(batch, column, violations)``. A batch may be
    written only when all of its violations are 0.
    """
    counts = cleaned.groupBy(batch_col).agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in required]
    )
    pairs = ", ".join(f"'{c}', `{c}`" for c in required)
    return counts.select(
        batch_col, F.expr(f"stack({len(required)}, {pairs}) AS (column, violations)")
    )


def passing_batches(cleaned: DataFrame, batch_col: str = "page_id",
                    required: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """The rows of batches that have no NULL in any required column."""
    bad = cleaned.where(
        F.greatest(*[F.col(c).isNull() for c in required])
    ).select(batch_col).distinct()
    return cleaned.join(bad, batch_col, "left_anti")


def release_revisions(cleaned: DataFrame) -> DataFrame:
    """Per territory and release, its GDP next to the same territory's previous release.

    One value per (Country, release): the largest GDP of its cleaned rows. The
    previous release is the nearest earlier one in which the territory appears
    (releases are ``YYYY-MM`` text, so text order is time order). The window
    runs per territory, which holds one row per release, so no group is large.
    """
    per_release = cleaned.where(F.col("Country").isNotNull() & F.col("GDP").isNotNull()).groupBy(
        "Country", "release"
    ).agg(F.max("GDP").alias("GDP"))
    w = Window.partitionBy("Country").orderBy("release")
    return per_release.select(
        "Country",
        "release",
        "GDP",
        F.lag("release").over(w).alias("prev_release"),
        F.lag("GDP").over(w).alias("prev_GDP"),
    ).withColumn("change", F.col("GDP") - F.col("prev_GDP"))


# --- entry points over a folder of input tables ------------------------------------


def load_inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "gdp_pages"), read_table(spark, base_dir, "region_payloads")


def cleaned_from(spark: SparkSession, base_dir: str) -> DataFrame:
    pages, payloads = load_inputs(spark, base_dir)
    return clean_and_enrich(pages, payloads)


def html_table_extract_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """All cells of the first ``wikitable`` of every fetch, under header paths."""
    return extract_cells(read_table(spark, base_dir, "gdp_pages"))


def region_lookup_flatten_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookup payloads flattened to ``payload_id, Country, Region``."""
    return region_lookup(read_table(spark, base_dir, "region_payloads"))


def clean_and_enrich_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, enriched rows of the newest good fetch of every page URL."""
    return cleaned_from(spark, base_dir)


def threshold_report_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Territories with GDP of at least 100 billion USD, per release."""
    return threshold_report(cleaned_from(spark, base_dir), 100.0)


def top_n_mean_exact_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unrounded mean of the five largest GDP values per release and region."""
    return top_n_mean_exact(cleaned_from(spark, base_dir), 5)


def top_n_mean_with_ties_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rounded mean GDP of the top five ranks (ties kept) per release and region."""
    return top_n_mean_with_ties(cleaned_from(spark, base_dir), 5)


def rank_in_group_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """GDP rank of every cleaned row inside its release and region."""
    return rank_in_group(cleaned_from(spark, base_dir))


def gdp_release_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """GDP of every territory per release with its change since the previous release."""
    return release_revisions(cleaned_from(spark, base_dir))


def not_null_gate_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per page, NULL counts of the required columns of its cleaned rows."""
    return not_null_gate(cleaned_from(spark, base_dir))
