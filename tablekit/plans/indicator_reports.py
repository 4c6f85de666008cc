"""Reports that set page values against other sources: later estimates, populations, lookup names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.plans import indicators as I
from tablekit.sources.catalog import checkpointed
from tablekit.sources.html_tables import extract_cells, select_header_paths
from tablekit.sources.region_lookup import ENTRY_SCHEMA, PAGE_SPELLINGS, flatten_payloads, remap_values

#: Header paths of the value and the year of each source on a page; those that estimate first, the preferred one at the top.
SOURCES = {
    "World Bank": (("World Bank[14]", "Estimate"), ("World Bank[14]", "Year")),
    "United Nations": (("United Nations[15]", "Estimate"), ("United Nations[15]", "Year")),
    "IMF": (I.GDP_PATH, I.YEAR_PATH),
}
FORECASTING = "IMF"
POPULATION_SCHEMA = "array<struct<name: struct<common: string>, subregion: string, population: bigint>>"


def values_by_source(pages: DataFrame, names: list[str]) -> dict[str, DataFrame]:
    """Cleaned rows of each named source, from one parse of the newest good fetches.

    The wanted cells are saved once, so a bad number in a superseded fetch is
    never cast. Each source's columns are picked on their own: a page that lacks those of one still gives the others.
    """
    good = I.good_pages(pages)
    sources = {name: [I.COUNTRY_PATH, *SOURCES[name]] for name in names}
    wanted = [F.array(*map(F.lit, path)) for path in {p for paths in sources.values() for p in paths}]
    cells = extract_cells(good).where(F.col("header").isin(wanted)).join(I.newest_good_fetch_ids(pages), "page_id", "left_semi")
    cells = checkpointed(cells)
    return {
        name: I.clean_rows(select_header_paths(cells, paths, ["Country", "GDP_text", "Year_text"]).join(good.select("page_id", "release"), "page_id"))
        for name, paths in sources.items()}


def _unless_zero(name: str) -> Column:
    return F.when(F.col(name) != 0, F.col(name))


def forecasts_and_estimates(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cleaned forecasts, and cleaned estimates of the source that estimates first."""
    values = values_by_source(pages, ["IMF", "World Bank"])
    return values["IMF"], values["World Bank"]


def forecast_accuracy(forecasts: DataFrame, estimates: DataFrame) -> DataFrame:
    """Each forecast next to the estimate that the latest later release gives for its territory and year.

    If the latest release with an estimate isn't later than the forecast's,
    none is, so one estimate per territory and year suffices.
    """
    latest = estimates.groupBy("Country", "Year").agg(F.max(F.struct("release", "GDP")).alias("last"))
    error = 100 * (F.col("forecast") - F.col("estimate")) / _unless_zero("estimate")
    return (
        forecasts.join(latest, ["Country", "Year"]).where(F.col("last.release") > F.col("release"))
        .select("release", "Country", "Year", F.col("GDP").alias("forecast"),
                F.col("last.release").alias("estimate_release"), F.col("last.GDP").alias("estimate"))
        .withColumn("error_pct", error)
    )


def populations(payloads: DataFrame) -> DataFrame:
    """``Country, subregion, population`` of the newest lookup entry of each territory, in page spelling."""
    entries = payloads.select(
        "fetched_at", "payload_id", F.posexplode(F.from_json("body", POPULATION_SCHEMA)).alias("place", "e")
    ).select("fetched_at", "payload_id", "place", F.col("e.name.common").alias("Country"), "e.subregion", "e.population")
    newest = remap_values(entries, PAGE_SPELLINGS, ["Country"]).where("Country IS NOT NULL").groupBy("Country").agg(
        F.max_by(F.struct("subregion", "population"), F.struct("fetched_at", "payload_id", "place")).alias("e"))
    return newest.select("Country", "e.*")


def gdp_per_capita(rows: DataFrame, people: DataFrame) -> DataFrame:
    """Per release and subregion, GDP per head over the territories whose population is known."""
    return rows.join(people.where("population > 0"), "Country").groupBy("release", "subregion").agg(
        F.count("*").alias("territories"), F.sum("GDP").alias("gdp"), F.sum("population").alias("population"),
    ).withColumn("gdp_per_capita", F.col("gdp") * 1_000_000_000 / F.col("population"))


def dated_regions(payloads: DataFrame) -> DataFrame:
    """Every lookup entry in page spelling: ``Country, Region``, and ``fetched_at, payload_id, place``, which order them in time."""
    entries = payloads.select("fetched_at", "payload_id", F.posexplode(F.from_json("body", ENTRY_SCHEMA)).alias("place", "e")).select(
        "fetched_at", "payload_id", "place", F.col("e.name.common").alias("Country"), F.col("e.region").alias("Region"))
    return remap_values(entries, PAGE_SPELLINGS, ["Country", "Region"]).where("Country IS NOT NULL")


def regions_as_known(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """``rows`` (with ``Country`` and ``known_at``) and the ``Region`` of the last entry fetched until then.

    Only the different pairs of territory and time are placed among the entries, so neither a
    page of many rows nor a repeated entry adds to the sort. Without an entry so far, ``Region`` and ``region_fetched_at`` are null.
    """
    asked = rows.where("Country IS NOT NULL").select("Country", F.col("known_at").alias("fetched_at")).distinct()
    found = F.struct("Region", "fetched_at").alias("found")
    both = entries.select("Country", "fetched_at", "payload_id", "place", F.lit(False).alias("asks"), found).unionByName(
        asked.withColumn("asks", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy("Country").orderBy("fetched_at", "asks", "payload_id", "place").rowsBetween(Window.unboundedPreceding, 0)
    placed = both.withColumn("found", F.last("found", ignorenulls=True).over(so_far)).where("asks").select(
        "Country", F.col("fetched_at").alias("known_at"), "found.Region", F.col("found.fetched_at").alias("region_fetched_at"))
    return rows.join(placed, ["Country", "known_at"], "left")


def _name_words(name: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), 0))


def lookup_gaps(territories: DataFrame, names: DataFrame) -> DataFrame:
    """Territories that no lookup name equals, each with the unused names that share most of its words.

    Both inputs have one column, ``Country`` and ``candidate``. Pairs meet on a
    shared word, so names without one are never compared.
    """
    territories = territories.where("Country IS NOT NULL").distinct()
    names = names.where("candidate IS NOT NULL").distinct()
    same = F.col("Country") == F.col("candidate")
    gaps = checkpointed(territories.join(names, same, "left_anti"))
    left = gaps.select("Country", _name_words(F.col("Country")).alias("words"))
    right = names.join(territories, same, "left_anti").select("candidate", _name_words(F.col("candidate")).alias("words"))
    by_word = lambda side, name: side.select(name, F.size("words").alias(f"n_{name}"), F.explode("words").alias("word"))
    scored = by_word(left, "Country").join(by_word(right, "candidate"), "word").groupBy(
        "Country", "candidate", "n_Country", "n_candidate").agg(F.count("*").alias("both")).select(
        "Country", "candidate", (F.col("both") / (F.col("n_Country") + F.col("n_candidate") - F.col("both"))).alias("score"))
    place = F.rank().over(Window.partitionBy("Country").orderBy(F.desc("score")))
    best = scored.withColumn("place", place).where("place = 1").drop("place")
    return gaps.join(best, "Country", "left")


def yearly_series(values: DataFrame) -> DataFrame:
    """One GDP value for each territory and year, out of all that the sources ever published for it.

    ``values`` holds ``source, page_id, release, Country, GDP, Year``. Estimates go before
    forecasts, then later releases before earlier ones, then sources in the order of ``SOURCES``.
    ``published`` counts the values to choose from and ``spread_pct`` tells how far apart they
    lie. ``growth_pct`` is null where the year before has no value.
    """
    rank = F.array_position(F.array(*map(F.lit, SOURCES)), F.col("source"))
    order = F.struct(~F.col("source").isin(FORECASTING), "release", -rank, "page_id", "GDP")
    chosen = values.where("Country IS NOT NULL").groupBy("Country", "Year").agg(
        F.max_by(F.struct("GDP", "source", "release"), order).alias("best"),
        F.count("*").alias("published"), F.min("GDP").alias("least"), F.max("GDP").alias("most"),
    ).select("Country", "Year", "best.*", "published", (100 * (F.col("most") - F.col("least")) / _unless_zero("least")).alias("spread_pct"))
    years = Window.partitionBy("Country").orderBy("Year")  # a row for each year
    before = F.when(F.lag("Year").over(years) == F.col("Year") - 1, F.lag("GDP").over(years))
    return chosen.withColumn("before", before).withColumn("growth_pct", 100 * (F.col("GDP") - F.col("before")) / _unless_zero("before")).drop("before")


def gdp_forecast_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far published GDP forecasts were from the estimates of later releases."""
    return forecast_accuracy(*forecasts_and_estimates(I.load_inputs(spark, base_dir)[0]))


def subregion_gdp_per_capita(spark: SparkSession, base_dir: str) -> DataFrame:
    """GDP per head of every subregion in each release."""
    pages, payloads = I.load_inputs(spark, base_dir)
    return gdp_per_capita(I.clean_rows(I.latest_text_rows(pages)), populations(payloads))


def region_lookup_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page territories missing from the region lookup, with likely respellings."""
    pages, payloads = I.load_inputs(spark, base_dir)
    territories = checkpointed(I.clean_rows(I.latest_text_rows(pages)).select("Country").distinct())
    return lookup_gaps(territories, flatten_payloads(payloads).select(F.col("Country").alias("candidate")))


def region_as_of_fetch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cleaned page row with the region that the lookup gave when its page was fetched."""
    pages, payloads = I.load_inputs(spark, base_dir)
    rows = I.clean_rows(I.latest_text_rows(pages)).join(pages.select("page_id", F.col("fetched_at").alias("known_at")), "page_id")
    return regions_as_known(checkpointed(rows), dated_regions(payloads)).select("release", "page_id", "Country", "GDP", "Year", "Region", "region_fetched_at")


def gdp_yearly_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The GDP of every territory year by year, with the best value that any source and release gives."""
    values = values_by_source(I.load_inputs(spark, base_dir)[0], list(SOURCES))
    return yearly_series(reduce(DataFrame.unionByName, [rows.withColumn("source", F.lit(name)) for name, rows in values.items()]))
