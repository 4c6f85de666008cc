"""The fetch history on made-up pages, loaded at once, in parts, late and repeatedly."""

import os

from pyspark.sql import functions as F

from tablekit.plans import fetch_history as H
from tablekit.plans import indicators as I
from tablekit.sources.catalog import fresh_path, read_table
from tests.test_page_audit import page


def bag(df):
    return sorted(map(repr, df.collect()))


def test_periods_open_and_close(spark):
    a, b = ("A", "1,000", "2024"), ("A", "2,000", "2024")
    fetches = [(1, 10, page(a, a)), (2, 20, page(a)), (3, 30, page(b)), (4, 40, "<p>moved</p>"), (5, 50, page(a)), (6, 30, page(a, b))]
    pages = spark.createDataFrame([(i, "u?release=2024-04", t, 200, h) for i, t, h in fetches] + [(7, "u?release=2024-04", 15, 503, None)],
                                  "page_id long, url string, fetched_at int, http_status int, html string")
    path = fresh_path(spark, "history")
    for part in ("page_id IN (5, 1)", "page_id = 1", "page_id IN (3, 4, 7)", "page_id IN (2, 3, 6)"):
        H.add_fetches(spark, path, pages.where(part))
    # Made up for the test: a load that stopped after its first write.
    spark.read.parquet(f"{path}/shown/load-00000000").write.parquet(f"{path}/shown/load-00000004")
    got = sorted(((r.GDP, r.valid_from, r.valid_to) for r in H.history(spark, path).collect()), key=str)
    assert got == [(1.0, 10, 40), (1.0, 50, None), (2.0, 30, 40)]


def test_what_still_holds_is_what_the_indicator_job_gives(spark, data_root):
    base = os.path.join(data_root, "odd")
    pages = read_table(spark, base, "gdp_pages")
    whole = H.gdp_fetch_history(spark, base)
    now = I.clean_rows(I.latest_text_rows(pages)).join(pages.select("page_id", "url"), "page_id").select("url", "Country", "GDP", "Year").distinct()
    assert bag(whole.where("valid_to IS NULL").select("url", "Country", "GDP", "Year")) == bag(now)
    path = fresh_path(spark, "history")
    for k in (1, 0, 1):
        H.add_fetches(spark, path, pages.where(F.col("page_id") % 2 == k))
    assert bag(H.history(spark, path)) == bag(whole)
