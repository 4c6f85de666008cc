"""Reports over small hand-made rows (all names and values are made up for the tests), and the linear model."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablekit.operators.profiling import linear_model
from tablekit.plans import indicator_reports as R
from tablekit.plans import indicators as I
from tablekit.plans import vehicles


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_forecasts_meet_the_latest_later_estimate(spark):
    columns = "release STRING, Country STRING, GDP DOUBLE, Year BIGINT"
    forecasts = spark.createDataFrame([("2022-04", "A", 11.0, 2022), ("2023-10", "A", 9.0, 2022), ("2022-04", "B", 1.0, 2022)], columns)
    estimates = spark.createDataFrame(
        [("2022-10", "A", 5.0, 2022), ("2023-10", "A", 8.0, 2022), ("2023-10", "A", 10.0, 2022), ("2023-10", "B", 0.0, 2022)], columns)
    assert rows(R.forecast_accuracy(forecasts, estimates)) == [
        ("2022-04", "A", 2022, 11.0, "2023-10", 10.0, 10.0), ("2022-04", "B", 2022, 1.0, "2023-10", 0.0, None)]


def test_newest_population_counts(spark):
    payloads = spark.createDataFrame(
        [(1, 5, '[{"name":{"common":"A"},"subregion":"S","population":10},{"name":{"common":"Zyphia-Est"},"population":4}]'),
         (2, 4, '[{"name":{"common":"A"},"subregion":"T","population":99}]'), (3, 9, '[{"name":{"common":"B"},"population":0}]'), (4, 9, None)],
        "payload_id BIGINT, fetched_at INT, body STRING")
    gdp = spark.createDataFrame([("r", "A", 2.0), ("r", "East Zyphia", 1.0), ("r", "B", 7.0), ("r", "C", 7.0)], "release STRING, Country STRING, GDP DOUBLE")
    assert rows(R.gdp_per_capita(gdp, R.populations(payloads))) == [("r", "S", 1, 2.0, 10, 2e8), ("r", None, 1, 1.0, 4, 2.5e8)]


def test_gaps_get_the_most_similar_unused_names(spark):
    territories = spark.createDataFrame([("East Zyphia",), ("Arvenia",), ("Lone",), (None,)], "Country STRING")
    names = spark.createDataFrame([("zyphia, EAST",), ("Zyphia",), ("Arvenia",), ("Arvenia East",), (None,)], "candidate STRING")
    assert rows(R.lookup_gaps(territories, names)) == [("East Zyphia", "zyphia, EAST", 1.0), ("Lone", None, None)]


def test_reports_over_stored_pages(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    accuracy = R.gdp_forecast_accuracy(spark, base)
    assert accuracy.where("estimate_release > release AND abs(error_pct) < 100").count() > 0
    assert accuracy.where("estimate_release <= release").count() == 0
    assert R.subregion_gdp_per_capita(spark, base).where("gdp_per_capita > 0").count() > 0
    gaps = {r.Country: r.candidate for r in R.region_lookup_gaps(spark, base).collect()}
    assert all(gaps[c] == name for c, name in (("Quorrland", "Republic of Quorrland"), ("Wexmoor", "Wexmoor Federation")) if c in gaps)


def test_linear_model_matches_least_squares(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    got = {r.term: r.coefficient for r in vehicles.mpg_linear_model(spark, base).collect()}
    names = [c for c in got if c != "intercept"]
    cars = vehicles._cars(spark, base).select("mpg", *names).dropna().toPandas().astype(float)
    want = np.linalg.lstsq(np.column_stack([np.ones(len(cars)), cars[names]]), cars["mpg"], rcond=None)[0]
    assert np.allclose([got["intercept"], *(got[c] for c in names)], want, rtol=1e-6)


def test_undetermined_model_fails(spark):
    same = spark.createDataFrame([(float(i), float(i), 2.0 * i) for i in range(9)], "y DOUBLE, a DOUBLE, b DOUBLE")
    with pytest.raises(ValueError, match="determine"):
        linear_model(same, "y", ["a", "b"])


def test_pages_without_estimates_keep_their_forecasts(spark, data_root):
    pages, _ = I.load_inputs(spark, os.path.join(data_root, "sf0.001"))
    forecasts, estimates = R.forecasts_and_estimates(pages)
    assert rows(forecasts) == rows(I.clean_rows(I.latest_text_rows(pages)))
    assert estimates.count() > 0
    without, none = R.forecasts_and_estimates(pages.withColumn("html", F.replace("html", F.lit("World Bank"), F.lit("Other"))))
    assert (without.count(), none.count()) == (forecasts.count(), 0)


def test_regions_as_known_at_the_time(spark):
    payloads = spark.createDataFrame([
        (1, 10, '[{"name":{"common":"A"},"region":"old"},{"name":{"common":"A"},"region":"first"},{"name":{"common":"Zyphia-Est"},"region":"Z"}]'),
        (3, 20, '[{"name":{"common":"A"}}]'), (2, 20, '[{"name":{"common":"A"},"region":"tie"}]'), (4, 30, '[{"name":{"common":"A"},"region":"new"}]'), (5, 1, None),
    ], "payload_id BIGINT, fetched_at INT, body STRING")
    asked = [("A", 9), ("A", 10), ("A", 10), ("A", 19), ("A", 25), ("A", 99), ("East Zyphia", 50), ("B", 50), (None, 50)]
    got = R.regions_as_known(spark.createDataFrame(asked, "Country STRING, known_at INT"), R.dated_regions(payloads))
    assert rows(got.select("Country", "known_at", "Region", "region_fetched_at")) == sorted([
        ("A", 9, None, None), ("A", 10, "first", 10), ("A", 10, "first", 10), ("A", 19, "first", 10), ("A", 25, None, 20), ("A", 99, "new", 30),
        ("East Zyphia", 50, "Z", 10), ("B", 50, None, None), (None, 50, None, None)], key=str)


def test_region_as_of_fetch_keeps_every_cleaned_row(spark, data_root):
    base = os.path.join(data_root, "odd")
    got = R.region_as_of_fetch(spark, base)
    pages, _ = I.load_inputs(spark, base)
    assert rows(got.select("page_id", "release", "Country", "GDP", "Year")) == rows(I.clean_rows(I.latest_text_rows(pages)))
    assert got.where("region_fetched_at IS NOT NULL").count() > 0


def test_the_best_value_of_each_year(spark):
    values = [
        ("IMF", 1, "2024-10", "A", 10.0, 2022), ("United Nations", 1, "2023-04", "A", 8.0, 2022), ("World Bank", 1, "2023-04", "A", 9.0, 2022),  # estimates first
        ("World Bank", 2, "2023-04", "A", 12.0, 2023), ("United Nations", 3, "2024-04", "A", 18.0, 2023),  # then the later release
        ("IMF", 4, "2024-04", "A", 20.0, 2025), ("IMF", 4, "2024-10", "A", 30.0, 2025),  # no value for the year before
        ("IMF", 4, "2024-10", "B", 0.0, 2021), ("IMF", 4, "2024-10", "B", 5.0, 2022), ("IMF", 4, "2024-10", None, 5.0, 2022)]
    got = R.yearly_series(spark.createDataFrame(values, "source STRING, page_id BIGINT, release STRING, Country STRING, GDP DOUBLE, Year BIGINT"))
    assert got.columns == ["Country", "Year", "GDP", "source", "release", "published", "spread_pct", "growth_pct"]
    assert rows(got) == [
        ("A", 2022, 9.0, "World Bank", "2023-04", 3, 25.0, None), ("A", 2023, 18.0, "United Nations", "2024-04", 2, 50.0, 100.0),
        ("A", 2025, 30.0, "IMF", "2024-10", 2, 50.0, None),
        ("B", 2021, 0.0, "IMF", "2024-10", 1, None, None), ("B", 2022, 5.0, "IMF", "2024-10", 1, 0.0, None)]


def test_yearly_series_covers_every_published_year(spark, data_root):
    base = os.path.join(data_root, "odd")
    got = R.gdp_yearly_series(spark, base)
    published = [v.select("Country", "Year") for v in R.values_by_source(I.load_inputs(spark, base)[0], list(R.SOURCES)).values()]
    every = published[0].union(published[1]).union(published[2]).where("Country IS NOT NULL")
    assert rows(got.select("Country", "Year")) == rows(every.distinct())
    assert got.agg(F.sum("published")).first()[0] == every.count()
