"""Text expressions against plain-Python definitions, over generated strings."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tablekit.functions.text import like_ascii_ci, strip_footnote_markers, url_query_param

ALPHABET = "aAbBeEfFkKsSuUéÉßİı _%\\[]n1 9"


def _py_like_ascii_ci(value, pattern):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    regex = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in pattern.translate(fold))
    return re.fullmatch(regex, value.translate(fold), re.S) is not None


@settings(max_examples=40, deadline=None)
@given(
    values=st.lists(st.text(alphabet=ALPHABET, max_size=6), min_size=1, max_size=20),
    pattern=st.text(alphabet=ALPHABET, max_size=4),
)
def test_like_ascii_ci_matches_python(spark, values, pattern):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, v STRING")
    got = {r.i for r in df.where(like_ascii_ci(df.v, pattern)).collect()}
    want = {i for i, v in enumerate(values) if _py_like_ascii_ci(v, pattern)}
    assert got == want


def test_strip_footnote_markers_and_url_param(spark):
    rows = [("[n 1]2024",), ("2024[note 9]",), (" 2023 ",), ("[1]2024",), ("[é 2]2022",), (None,)]
    df = spark.createDataFrame(rows, "t STRING")
    got = [r[0] for r in df.select(strip_footnote_markers(df.t)).collect()]
    assert got == ["2024", "2024", "2023", "[1]2024", "2022", None]
    urls = spark.createDataFrame(
        [("https://example.org/list?section=a&release=2024-04",), ("https://example.org/list?section=b",)], "u STRING"
    )
    assert [r[0] for r in urls.select(url_query_param(urls.u, "release")).collect()] == ["2024-04", ""]
