"""Indicator ETL: cleaning rules, and the whole job against a plain-Python version."""

import json
import os
import re
from urllib.parse import parse_qs, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException, SparkRuntimeException

from tablekit.plans import indicators as I
from tablekit.sources.html_tables import parse_first_table
from tablekit.sources.region_lookup import PAGE_SPELLINGS

TEXT_SCHEMA = "page_id BIGINT, release STRING, Country STRING, GDP_text STRING, Year_text STRING"


def test_clean_rows_rules(spark):
    rows = [
        (1, "2024-04", "Alpha", "1,234,567", "[n 1]2024"),
        (1, "2024-04", "Beta", "1,005", "2023[note 9]"),
        (1, "2024-04", "World", "100,000,000", "2024"),
        (1, "2024-04", "Gamma", "—", "2024"),
        (1, "2024-04", "Delta", "12", "—"),
        (1, "2024-04", "Eps", "2,345", " 2022 "),
    ]
    got = {r.Country: (r.GDP, r.Year) for r in I.clean_rows(spark.createDataFrame(rows, TEXT_SCHEMA)).collect()}
    assert got == {"Alpha": (1234.57, 2024), "Beta": (1.0, 2023), "Eps": (2.35, 2022)}


def test_footnote_without_space_is_not_a_marker(spark):
    df = spark.createDataFrame([(1, "r", "A", "10", "[1]2024")], TEXT_SCHEMA)
    with pytest.raises((PythonException, SparkRuntimeException, Exception)):
        I.clean_rows(df).collect()


def _py_clean_and_enrich(base):
    """The job written in plain Python over the same files, one page at a time."""
    pages = pq.read_table(f"{base}/gdp_pages.parquet").to_pylist()
    best = {}
    for p in pages:
        if p["http_status"] != 200:
            continue
        k = (p["fetched_at"], p["page_id"])
        if p["url"] not in best or k > best[p["url"]][0]:
            best[p["url"]] = (k, p)
    lookup = {}
    for payload in pq.read_table(f"{base}/region_payloads.parquet").to_pylist():
        for e in json.loads(payload["body"]) or []:
            name = (e.get("name") or {}).get("common")
            if name is None:
                continue
            name = PAGE_SPELLINGS.get(name, name)
            region = e.get("region")
            region = PAGE_SPELLINGS.get(region, region) if region is not None else None
            lookup.setdefault(name, []).append(region)
    marker = re.compile(r"\[\w+ \d+\]")
    out = []
    for _, p in best.values():
        parsed = parse_first_table(p["html"])
        if parsed is None:
            continue
        headers, body = parsed
        paths = [["Country/Territory", "Country/Territory"], ["IMF[1][13]", "Forecast"], ["IMF[1][13]", "Year"]]
        pos = [headers.index(x) if x in headers else None for x in paths]
        if None in pos:
            continue
        release = parse_qs(urlparse(p["url"]).query).get("release", [""])[0]
        for line in body:
            country, gdp_t, year_t = (line[i] if i < len(line) else None for i in pos)
            if country == "World" or gdp_t == "—" or year_t == "—":
                continue
            v = None if gdp_t is None else float(gdp_t.replace(",", "")) / 1000 * 100
            gdp = None if v is None else round(v) / 100  # Python round() is half to even, like rint
            year = None if year_t is None else int(marker.sub("", year_t).strip())
            for region in lookup.get(country, [None]):
                out.append((release, p["page_id"], country, gdp, year, region))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_clean_and_enrich_matches_plain_python(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    got = sorted((tuple(r) for r in I.cleaned_from(spark, base).collect()), key=repr)
    assert got == _py_clean_and_enrich(base)


def test_reports(spark):
    rows = [
        ("r1", 1, "A", 500.0, 2024, "Asia"), ("r1", 1, "B", 300.0, 2024, "Asia"),
        ("r1", 1, "C", 300.0, 2024, "Asia"), ("r1", 1, "D", 99.99, 2024, "Asia"),
        ("r1", 1, "E", 100.0, 2024, None), ("r1", 1, "F", 1.0, 2024, "Asia"),
        ("r1", 1, "G", 1.0, 2024, "Asia"), ("r1", 1, "H", 1.0, 2024, "Asia"),
    ]
    df = spark.createDataFrame(rows, "release STRING, page_id BIGINT, Country STRING, GDP DOUBLE, Year BIGINT, Region STRING")
    assert sorted(r.Country for r in I.threshold_report(df).collect()) == ["A", "B", "C", "E"]
    exact = {r.Region: r.top5_mean for r in I.top_n_mean_exact(df).collect()}
    assert exact == {"Asia": pytest.approx((500 + 300 + 300 + 99.99 + 1) / 5)}
    ties = {r.Region: r.Mean_GDP for r in I.top_n_mean_with_ties(df).collect()}
    # ranks 1,2,2,4,5,5,5 -> all seven Asia rows are within rank 5
    assert ties["Asia"] == round((500 + 300 + 300 + 99.99 + 3) / 7, 2)
    ranks = {r.Country: r.Rank_Per_Region for r in I.rank_in_group(df).collect()}
    assert ranks["B"] == ranks["C"] == 2 and ranks["D"] == 4 and ranks["F"] == 5


def test_not_null_gate(spark):
    rows = [("r", 1, "A", 1.0, 2024, "Asia"), ("r", 1, "B", 2.0, 2024, None), ("r", 2, "C", 3.0, 2024, "Europe")]
    df = spark.createDataFrame(rows, "release STRING, page_id BIGINT, Country STRING, GDP DOUBLE, Year BIGINT, Region STRING")
    gate = {(r.page_id, r.column): r.violations for r in I.not_null_gate(df).collect()}
    assert gate[(1, "Region")] == 1 and gate[(2, "Region")] == 0 and gate[(1, "GDP")] == 0
    assert [r.Country for r in I.passing_batches(df).collect()] == ["C"]


def test_release_revisions(spark):
    rows = [
        ("2022-04", 1, "A", 10.0, 2022, "Asia"), ("2022-10", 2, "A", 12.0, 2022, "Asia"),
        ("2022-10", 2, "A", 11.0, 2022, "Asia"), ("2023-04", 3, "A", 15.5, 2023, "Asia"),
        ("2022-10", 2, "B", 7.0, 2022, None), ("2023-04", 3, None, 1.0, 2023, None),
    ]
    df = spark.createDataFrame(rows, "release STRING, page_id BIGINT, Country STRING, GDP DOUBLE, Year BIGINT, Region STRING")
    got = {(r.Country, r.release): (r.GDP, r.prev_release, r.prev_GDP, r.change) for r in I.release_revisions(df).collect()}
    assert got == {
        ("A", "2022-04"): (10.0, None, None, None),
        ("A", "2022-10"): (12.0, "2022-04", 10.0, 2.0),
        ("A", "2023-04"): (15.5, "2022-10", 12.0, 3.5),
        ("B", "2022-10"): (7.0, None, None, None),
    }
