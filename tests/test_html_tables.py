"""The HTML table reader: first table with the class token, spans expanded, text cleaned."""

import pandas as pd

from tablekit.sources import html_tables
from tablekit.sources.html_tables import extract_cells, extract_columns, parse_first_table

# A made-up page for the test: a navigation table first, then the wanted table
# with a two-row header, spans, hidden text, entities and a nested table.
PAGE = """
<html><body>
<table class="navbox"><tr><th>Nav</th></tr><tr><td>skip me</td></tr></table>
<table class="sortable  wikitable">
 <tr><th rowspan="2">Country/Territory</th><th colspan="2">IMF<sup>[1]</sup></th></tr>
 <tr><th>Forecast</th><th>Year</th></tr>
 <tr><td><span style="display:none">hidden</span>A&amp;B&#160;Land</td><td>1,234</td><td>[n 1]2024</td></tr>
 <tr><td>  Two
   Words </td><td colspan="2">—</td></tr>
 <tr><td rowspan="2">Tall</td><td>5</td><td>2023</td></tr>
 <tr><td>6<table><tr><td>inner</td></tr></table></td><td>2022</td></tr>
</table>
<table class="wikitable"><tr><th>Notes</th></tr><tr><td>later table</td></tr></table>
</body></html>
"""


def test_parse_first_table_grid():
    headers, body = parse_first_table(PAGE)
    assert headers == [
        ["Country/Territory", "Country/Territory"],
        ["IMF[1]", "Forecast"],
        ["IMF[1]", "Year"],
    ]
    assert body == [
        ["A&B Land", "1,234", "[n 1]2024"],
        ["Two Words", "—", "—"],
        ["Tall", "5", "2023"],
        ["Tall", "6", "2022"],
    ]


def test_token_must_match_whole_word():
    assert parse_first_table('<table class="wikitables"><tr><td>x</td></tr></table>') is None
    assert parse_first_table('<table class="Wikitable"><tr><td>x</td></tr></table>') is None
    assert parse_first_table(None) is None
    assert parse_first_table("") is None


def test_extract_cells_and_columns(spark):
    pages = spark.createDataFrame(
        [(1, PAGE), (2, "<html>moved</html>"), (3, None)], "page_id BIGINT, html STRING"
    )
    cells = extract_cells(pages)
    assert cells.count() == 12
    got = {(r.row_idx, r.col_idx): (list(r.header), r.value) for r in cells.where("page_id = 1").collect()}
    assert got[(0, 0)] == (["Country/Territory", "Country/Territory"], "A&B Land")
    assert got[(3, 1)] == (["IMF[1]", "Forecast"], "6")

    cols = extract_columns(
        pages,
        [("Country/Territory", "Country/Territory"), ("IMF[1]", "Year")],
        ["Country", "Year_text"],
    ).orderBy("row_idx")
    assert [(r.Country, r.Year_text) for r in cols.collect()] == [
        ("A&B Land", "[n 1]2024"), ("Two Words", "—"), ("Tall", "2023"), ("Tall", "2022"),
    ]


def test_page_without_wanted_path_gives_no_rows(spark):
    pages = spark.createDataFrame([(1, PAGE)], "page_id BIGINT, html STRING")
    cols = extract_columns(pages, [("No", "Such")], ["x"])
    assert cols.count() == 0


def test_markup_edge_cases():
    # Made-up page for the test: decoy tables inside a comment and a script,
    # then the real table written with uppercase tags and mixed attribute quoting.
    page = (
        '<!-- <table class="wikitable"><tr><td>comment</td></tr></table> -->'
        "<script>var s = '<table class=\"wikitable\"><tr><td>script</td></tr></table>';</script>"
        "<TABLE CLASS='x wikitable'>"
        "<TR><TH>A</TH><TH colspan=2>B</TH></TR>"
        "<tr><td>1<br/>2</td><td rowspan='x'>p &lt; q</td><td style='display: NONE'>hidden</td></tr>"
        "</TABLE>"
    )
    headers, body = parse_first_table(page)
    assert headers == [["A"], ["B"], ["B"]]
    # A hidden cell is not displayed; the grid position it leaves free has no text.
    assert body == [["12", "p < q", None]]


def _body(rows):
    return parse_first_table(f'<table class="wikitable"><tr><th>A</th><th>B</th></tr>{rows}</table>')[1]


def test_unclosed_hidden_elements_end_with_their_cell_or_row():
    assert _body('<tr><td><span style="display:none"><b>x</span>1</td><td>2</td></tr><tr><td>3</td><td>4</td></tr>') == [["1", "2"], ["3", "4"]]
    assert _body('<tr><td>1</td><td style="display:none">x<tr><td>3</td><td>4</td></tr>') == [["1", None], ["3", "4"]]
    assert _body('<tr><td><i style="display:none">x<td>2</td></tr>') == [["", "2"]]


def test_short_rows_are_padded():
    assert _body("<tr><td>1</td></tr><tr><td>3</td><td>4</td></tr>") == [["1", None], ["3", "4"]]


def test_rows_of_many_pages_are_handed_back_in_parts():
    batch = pd.DataFrame({"page_id": range(4_000), "html": [PAGE.encode()] * 4_000})
    path = ["Country/Territory", "Country/Territory"]
    for run, rows in [
        (html_tables._cells_of_batches("wikitable"), 48_000),
        (html_tables._columns_of_batches("wikitable", [path], ["Country"], [], False), 16_000),
    ]:
        sizes = [len(frame) for frame in run(iter([batch]))]
        assert sum(sizes) == rows and max(sizes) <= 10_000
