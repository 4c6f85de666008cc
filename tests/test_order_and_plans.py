"""Row order of sorted queries, independence from partitioning, and plan shape."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from tablekit.operators.changes import dense_ids
from tablekit.operators import profiling as P
from tablekit.plans import indicators, store, store_changes, vehicles
from tests.oracle import duck

# query, its SQL (with ORDER BY), and the columns whose sequence the order fixes
ORDERED = [
    (store.sort_numeric, store.SORT_NUMERIC_SQL, ["Bytes"]),
    (store.sort_text, store.SORT_TEXT_SQL, ["LastName"]),
    (store.sort_multi_key, store.SORT_MULTI_KEY_SQL, ["Bytes", "Name"]),
    (store.top_k, store.TOP_K_SQL, ["CustomerId", "FirstName"]),
    (store.head_rows, store.HEAD_ROWS_SQL, ["TrackId"]),
    (store.tail_rows, store.TAIL_ROWS_SQL, ["TrackId"]),
    (store.group_count, store.GROUP_COUNT_SQL, ["n"]),
    (store.sort_by_computed, store.SORT_BY_COMPUTED_SQL, ["n", "Country"]),
    (store.group_having, store.GROUP_HAVING_SQL, ["n"]),
    (store.child_counts, store.CHILD_COUNTS_SQL, ["n_albums"]),
    (store.union_distinct, store.UNION_DISTINCT_SQL, ["LastName"]),
    (store.union_all, store.UNION_ALL_SQL, ["LastName"]),
    (vehicles.value_counts, vehicles.VALUE_COUNTS_SQL, ["count", "gear", "am"]),
    (vehicles.correlation_ranking, vehicles.CORRELATION_RANKING_SQL, ["abs_r"]),
    (vehicles.top_correlated_pairs, vehicles.TOP_CORRELATED_PAIRS_SQL, ["col_a", "col_b"]),
]


def _seq(rows, n):
    return [tuple(round(v, 9) if isinstance(v, float) else v for v in r[:n]) for r in rows]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql,cols", ORDERED, ids=[o[0].__name__ for o in ORDERED])
def test_order_matches_sql(spark, data_root, folder, fn, sql, cols):
    base = os.path.join(data_root, folder)
    got = fn(spark, base).select(*cols).collect()
    con = duck(base)
    want = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    assert _seq(got, len(cols)) == _seq(want, len(cols))


def test_results_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 2000).select((F.col("id") * 37 % 101).alias("k"), F.col("id").alias("v"))
    runs = []
    for parts in (1, 3, 11):
        ids = dense_ids(df.repartition(parts), "n", [F.col("k"), F.col("v")], 0)
        runs.append(sorted((r.k, r.v, r.n) for r in ids.collect()))
    assert runs[0] == runs[1] == runs[2]
    m = {(r.col_a, r.col_b): r.r for r in P.correlation_matrix(
        df.withColumn("w", F.col("k") * F.col("v") % 17), ["k", "v", "w"]).collect()}
    assert all(m[(a, b)] == pytest.approx(m[(b, a)]) for a, b in m)  # symmetric


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_python_runs_only_in_the_html_parse(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    relational = [store.inner_join, store.child_counts, store.not_in_subquery, store.self_join_pairs,
                  store_changes.store_change_script, vehicles.correlation_matrix, vehicles.column_histograms]
    for fn in relational:
        plan = _plan(fn(spark, base))
        assert "Python" not in plan and "MapInPandas" not in plan, fn.__name__
    plan = _plan(indicators.cleaned_from(spark, base))
    assert "MapInPandas" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
