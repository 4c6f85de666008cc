"""The page audit on made-up pages, and against the rows that the indicator job loads."""

import os

from pyspark.sql import functions as F

from tablekit.plans import indicators as I
from tablekit.plans import page_audit as A
from tablekit.sources.catalog import fresh_path, read_table


def page(*rows):
    """A page made up for the test, with one table row for each tuple."""
    head = ('<table class="wikitable"><tr><th rowspan="2">Country/Territory</th><th colspan="2">IMF[1][13]</th></tr>'
            "<tr><th>Forecast</th><th>Year</th></tr>")
    return head + "".join("<tr>" + "".join(f"<td>{c}</td>" for c in row) + "</tr>" for row in rows) + "</table>"


def test_every_row_is_accounted_for(spark):
    table = page(("World", "n/a", "x"), ("A", "—", "2024"), ("B", "1,000", "[n 1]2024"), ("C", "n/a", "2024"), ("D", "5"), ("E", "5", "soon"))
    fetches = [(1, "u", 1, 200, table), (2, "u", 2, 200, page()), (3, "u", 3, 503, None), (4, "v", 1, 200, "<p>moved</p>"), (5, "w", 1, 200, table)]
    pages = spark.createDataFrame(fetches, "page_id long, url string, fetched_at int, http_status int, html string")
    judged = A.judged_rows(pages)
    got = {r.page_id: tuple(r)[2:] for r in A.audit(pages, judged).collect()}
    assert got == {
        1: ("superseded", 6, 1, 1, 3, 1), 2: ("loaded", 0, 0, 0, 0, 0), 3: ("failed", 0, 0, 0, 0, 0), 4: ("no table", 0, 0, 0, 0, 0), 5: ("loaded", 6, 1, 1, 3, 1)}
    bad = A.set_aside(judged.where("page_id = 5"), fresh_path(spark, "bad"))
    assert sorted((r.row_idx, r.Country, r.GDP) for r in bad.collect()) == [(3, "C", "n/a"), (4, "D", "5"), (5, "E", "5")]


def test_loaded_rows_are_those_of_the_indicator_job(spark, data_root):
    base = os.path.join(data_root, "odd")
    pages = read_table(spark, base, "gdp_pages")
    got = A.page_load_audit(spark, base)
    assert got.count() == pages.count()
    assert got.where("table_rows != total_rows + missing_rows + bad_rows + good_rows").count() == 0
    assert got.where("outcome = 'loaded'").agg(F.sum("good_rows")).first()[0] == I.clean_rows(I.latest_text_rows(pages)).count()
