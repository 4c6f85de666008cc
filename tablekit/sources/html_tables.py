"""Extract HTML tables from a table of fetched pages.

Each page is parsed on the executors inside ``mapInPandas``; nothing passes
through the Spark driver. A single regular expression splits the page into
tags and text (comments, declarations and the raw text of ``script`` and
``style`` elements handled as a browser would); entities are decoded in text
and attribute values. The parser takes the first ``<table>`` whose class attribute holds a
given token, expands ``rowspan``/``colspan`` into a full grid, reads the
leading all-``<th>`` rows as a multi-level header and returns the body cells.

Two output shapes are offered:

* :func:`extract_cells` -- one row per body cell with its header path
  (``page_id, row_idx, col_idx, header, value``).
* :func:`extract_columns` -- one row per body row with only the wanted header
  paths as columns. Catalyst cannot prune columns inside Python, so asking for
  the paths here avoids emitting and regrouping every cell.

This module only imports the standard library and pandas, and it is shipped to
Python workers by value so that executors do not need the package installed.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence
from html import unescape
from itertools import batched

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Elements that never hold a table cell's visible text.
_VOID_TAGS = {"br", "img", "hr", "meta", "link", "input", "wbr", "col", "source"}
_WS = re.compile(r"\s+", re.UNICODE)
_DISPLAY_NONE = re.compile(r"display\s*:\s*none", re.IGNORECASE)


def _span(value: str | None) -> int:
    """A ``rowspan``/``colspan`` value; anything but a positive integer counts as 1."""
    if value is None:
        return 1
    text = value.strip()
    if text.isdecimal() and text.isascii():
        n = int(text)
        return n if n > 0 else 1
    try:
        n = int(text)
    except ValueError:
        return 1
    return n if n > 0 else 1


# One token per match: comment, declaration or processing instruction (all
# skipped), an element with raw text content, a start or end tag, or text.
_TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<[!?][^>]*>"
    r"|<(script|style)\b((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>(.*?)(?:</\1\s*>|\Z)"
    r"|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|([^<]+|<)",
    re.S | re.I,
)
_ATTRS = re.compile(r"""([^\s=/>][^\s=>]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")


def _attributes(text: str) -> list[tuple[str, str | None]]:
    out = []
    for m in _ATTRS.finditer(text):
        name = m.group(1).lower()
        if name == "/":
            continue
        value = next((v for v in m.group(2, 3, 4) if v is not None), None)
        out.append((name, unescape(value) if value and "&" in value else value))
    return out


def _feed(parser: "_FirstTableParser", page_html: str) -> None:
    """Drive ``parser`` with the tags and text of ``page_html``; stop once it is done."""
    for m in _TOKENS.finditer(page_html):
        if parser.done:
            return
        if not parser.found:
            # Before the wanted table only a <table> start tag can matter.
            if m.group(5) is not None and not m.group(4) and m.group(5).lower() == "table":
                parser.handle_starttag("table", _attributes(m.group(6)))
            continue
        text = m.group(7)
        if text is not None:
            parser.handle_data(unescape(text) if "&" in text else text)
            continue
        raw_tag = m.group(1)
        if raw_tag is not None:
            tag = raw_tag.lower()
            parser.handle_starttag(tag, _attributes(m.group(2)))
            if m.group(3):
                parser.handle_data(m.group(3))
            parser.handle_endtag(tag)
            continue
        tag = m.group(5)
        if tag is None:
            continue  # comment or declaration
        tag = tag.lower()
        if m.group(4):
            parser.handle_endtag(tag)
            continue
        attrs_text = m.group(6)
        parser.handle_starttag(tag, _attributes(attrs_text))
        if attrs_text.rstrip().endswith("/"):
            parser.handle_endtag(tag)


_ROW_GROUPS = ("thead", "tbody", "tfoot")


class _FirstTableParser:
    """Collects the rows of the first table carrying ``css_token``.

    Rows are lists of ``(is_header, text, rowspan, colspan)`` tuples. Nested
    tables inside the wanted table are ignored; hidden elements are skipped.
    """

    def __init__(self, css_token: str) -> None:
        self.css_token = css_token
        self.rows: list[list[tuple[bool, str, int, int]]] = []
        self.found = False
        self.done = False
        self._table_depth = 0  # depth inside the wanted table (1 = its own level)
        self._row: list[tuple[bool, str, int, int]] | None = None
        self._cell: list[str] | None = None
        self._cell_meta: tuple[bool, int, int] = (False, 1, 1)
        self._hidden_stack: list[str] = []

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        a = dict(attrs)
        if not self.found:
            if tag == "table" and self.css_token in (a.get("class") or "").split():
                self.found = True
                self._table_depth = 1
            return
        if tag == "table":
            self._table_depth += 1
            return
        if self._table_depth != 1:
            return
        if self._hidden_stack and self._ends_hidden(tag):
            self._hidden_stack.clear()
        if self._hidden_stack:
            if tag not in _VOID_TAGS:
                self._hidden_stack.append(tag)
            return
        if _DISPLAY_NONE.search(a.get("style") or "") and tag not in _VOID_TAGS:
            self._hidden_stack.append(tag)
            return
        if tag == "tr":
            self._close_row()
            self._row = []
        elif tag in ("td", "th"):
            self._close_cell()
            if self._row is None:
                self._row = []
            self._cell = []
            self._cell_meta = (tag == "th", _span(a.get("rowspan")), _span(a.get("colspan")))

    def handle_endtag(self, tag):
        if self.done or not self.found:
            return
        if tag == "table":
            self._table_depth -= 1
            if self._table_depth == 0:
                self._close_row()
                self.done = True
            return
        if self._table_depth != 1:
            return
        if tag in self._hidden_stack:
            while self._hidden_stack.pop() != tag:
                pass  # elements inside it that were never closed
            return
        if self._hidden_stack:
            if not self._ends_hidden(tag):
                return
            self._hidden_stack.clear()
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()

    def _ends_hidden(self, tag):
        """Whether the start or end of a cell or row closes the hidden element left open in it."""
        outer = self._hidden_stack[0]
        if tag == "tr":
            return outer not in _ROW_GROUPS
        return tag in ("td", "th") and outer != "tr" and outer not in _ROW_GROUPS

    def handle_data(self, data):
        if self.found and not self.done and self._table_depth == 1:
            if self._cell is not None and not self._hidden_stack:
                self._cell.append(data)

    def _close_cell(self):
        if self._cell is not None and self._row is not None:
            text = _WS.sub(" ", "".join(self._cell).replace("\xa0", " ")).strip()
            is_th, rs, cs = self._cell_meta
            self._row.append((is_th, text, rs, cs))
        self._cell = None

    def _close_row(self):
        self._close_cell()
        if self._row:
            self.rows.append(self._row)
        self._row = None


def parse_first_table(
    page_html: str | None, css_token: str = "wikitable"
) -> tuple[list[list[str]], list[list[str]]] | None:
    """Parse one page into ``(header_paths, body_grid)``.

    ``header_paths[c]`` is the list of header texts above grid column ``c``,
    top to bottom; ``body_grid[r][c]`` is the text of body row ``r``, or None
    where a short row has no cell. Returns
    ``None`` when the page holds no table with the class token.
    """
    if not page_html:
        return None
    parser = _FirstTableParser(css_token)
    _feed(parser, page_html)
    if not parser.found:
        return None
    parser._close_row()

    # Expand spans into a grid; pending[c] = (rows_left, is_th, text).
    grid: list[list[tuple[bool, str]]] = []
    pending: dict[int, tuple[int, bool, str]] = {}
    for raw in parser.rows:
        out: dict[int, tuple[bool, str]] = {}
        col = 0
        cells = iter(raw)
        while True:
            while col in pending:
                left, is_th, text = pending[col]
                out[col] = (is_th, text)
                if left <= 1:
                    del pending[col]
                else:
                    pending[col] = (left - 1, is_th, text)
                col += 1
            cell = next(cells, None)
            if cell is None:
                break
            is_th, text, rs, cs = cell
            for _ in range(cs):
                while col in pending:
                    left, p_th, p_text = pending[col]
                    out[col] = (p_th, p_text)
                    if left <= 1:
                        del pending[col]
                    else:
                        pending[col] = (left - 1, p_th, p_text)
                    col += 1
                out[col] = (is_th, text)
                if rs > 1:
                    pending[col] = (rs - 1, is_th, text)
                col += 1
        # Cells still covered by a rowspan to the right of the last cell.
        for c in sorted(k for k in pending if k >= col):
            left, is_th, text = pending[c]
            out[c] = (is_th, text)
            if left <= 1:
                del pending[c]
            else:
                pending[c] = (left - 1, is_th, text)
        if out:
            width = max(out) + 1
            grid.append([out.get(c, (False, "")) for c in range(width)])

    n_header = 0
    for row in grid:
        if all(is_th for is_th, _ in row):
            n_header += 1
        else:
            break
    width = max((len(r) for r in grid), default=0)
    headers = [
        [grid[r][c][1] if c < len(grid[r]) else "" for r in range(n_header)]
        for c in range(width)
    ]
    body = [[text for _, text in row] + [None] * (width - len(row)) for row in grid[n_header:]]
    return headers, body


CELL_SCHEMA = StructType(
    [
        StructField("page_id", LongType()),
        StructField("row_idx", IntegerType()),
        StructField("col_idx", IntegerType()),
        StructField("header", ArrayType(StringType())),
        StructField("value", StringType()),
    ]
)


#: Rows handed back at once. A batch may hold thousands of pages, whose rows together would fill a worker's memory.
FRAME_ROWS = 10_000


def _pages(batches: Iterator[pd.DataFrame], carry: Sequence[str] = ()) -> Iterator[tuple]:
    """``page_id``, the text of ``html`` and the carried values of each page, decoded one page at a time."""
    for pdf in batches:
        for page_id, page_html, *carried in zip(pdf["page_id"], pdf["html"], *(pdf[c] for c in carry)):
            yield int(page_id), None if page_html is None else page_html.decode(), carried


def _frames(rows: Iterator[tuple], names: Sequence[str]) -> Iterator[pd.DataFrame]:
    for some in batched(rows, FRAME_ROWS):
        yield pd.DataFrame(dict(zip(names, map(list, zip(*some)))))


def _cells_of_batches(css_token: str):
    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for page_id, page_html, _ in _pages(batches):
            headers, body = parse_first_table(page_html, css_token) or ([], [])
            for r, line in enumerate(body):
                for c, value in enumerate(line):
                    yield page_id, r, c, headers[c] if c < len(headers) else [], value

    return lambda batches: _frames(cells(batches), CELL_SCHEMA.names)


def _columns_of_batches(
    css_token: str, paths: Sequence[Sequence[str]], names: Sequence[str], carry: Sequence[str], heads: bool
):
    wanted = [list(p) for p in paths]

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for page_id, page_html, carried in _pages(batches, carry):
            parsed = parse_first_table(page_html, css_token)
            if parsed is None:
                continue
            headers, body = parsed
            if any(path not in headers for path in wanted):
                continue  # a page lacking a wanted header path gives no rows
            positions = [headers.index(path) for path in wanted]
            for r, line in [*([(-1, [])] if heads else []), *enumerate(body)]:
                yield page_id, *carried, r, *(line[p] if p < len(line) else None for p in positions)

    return lambda batches: _frames(rows(batches), ["page_id", *carry, "row_idx", *names])


# Ship this module to Python workers by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _split_for_parsing(pages: DataFrame, parse_tasks: int | None) -> DataFrame:
    """Pages as they are scanned, or dealt out to ``parse_tasks`` tasks, which shuffles the HTML.

    The HTML goes to Python as bytes: a batch of Python strings takes up to four times the memory.
    """
    dealt = pages if parse_tasks is None else pages.repartition(parse_tasks)
    return dealt.withColumn("html", F.col("html").cast("binary"))


def extract_cells(pages: DataFrame, css_token: str = "wikitable", parse_tasks: int | None = None) -> DataFrame:
    """One row per body cell of the first ``css_token`` table of each page.

    ``pages`` needs ``page_id`` and ``html`` columns. Parsing runs per
    partition in Arrow batches; pages are not regrouped by key. ``parse_tasks``
    spreads a table stored in few large row groups over more tasks.
    """
    narrow = _split_for_parsing(pages.select("page_id", "html"), parse_tasks)
    return narrow.mapInPandas(_cells_of_batches(css_token), CELL_SCHEMA)


def extract_columns(
    pages: DataFrame,
    paths: Sequence[Sequence[str]],
    names: Sequence[str],
    css_token: str = "wikitable",
    carry: Sequence[str] = (),
    parse_tasks: int | None = None,
    heads: bool = False,
) -> DataFrame:
    """One row per body row with the cells under each wanted header path.

    ``paths[i]`` is a full header path such as ``["IMF[1][13]", "Forecast"]``
    and becomes column ``names[i]``. A page whose table lacks any of the paths
    yields no rows. Columns named in ``carry`` are copied from the page to
    each of its rows. With ``heads``, every page that has the table also gives a
    row with ``row_idx`` -1, so tables without body rows can be told from pages
    without a table. Output columns: ``page_id, *carry, row_idx, *names``.
    """
    schema = StructType(
        [StructField("page_id", LongType())]
        + [pages.schema[c] for c in carry]
        + [StructField("row_idx", IntegerType())]
        + [StructField(n, StringType()) for n in names]
    )
    narrow = _split_for_parsing(pages.select("page_id", *carry, "html"), parse_tasks)
    return narrow.mapInPandas(_columns_of_batches(css_token, paths, names, list(carry), heads), schema)


def select_header_paths(cells: DataFrame, paths: Sequence[Sequence[str]], names: Sequence[str]) -> DataFrame:
    """Regroup cell rows (from :func:`extract_cells`) into one row per body row.

    The DataFrame form of picking columns by ``(group, leaf)`` header: only cells
    under a wanted path are kept, then a ``groupBy(page_id, row_idx)`` takes one
    value per path. Every row of a table has a cell under each header, so a row
    lacks a path exactly if its page does; such rows are dropped.
    """
    wanted = [F.array(*[F.lit(p) for p in path]) for path in paths]
    under = [F.col("header") == w for w in wanted]
    grouped = cells.where(F.col("header").isin(wanted)).groupBy("page_id", "row_idx").agg(
        *[F.max(F.when(hit, F.col("value"))).alias(name) for hit, name in zip(under, names)],
        *[F.max(hit).alias(f"__has_{name}") for hit, name in zip(under, names)],
    )
    for name in names:
        grouped = grouped.where(f"__has_{name}")
    return grouped.select("page_id", "row_idx", *names)
