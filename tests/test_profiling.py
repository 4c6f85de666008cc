"""Profiling operators against direct computations with numpy/pandas on the same rows."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablekit.operators import profiling as P
from tablekit.sources.spec_sheet import NUMERIC_COLUMNS, SPEC_SCHEMA, read_spec_csv, write_spec_csv


@pytest.fixture(scope="module")
def cars(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "odd", "car_specs.parquet"))


def test_histograms_brute_force(cars):
    pdf = cars.toPandas()
    got = {(r.column, r.bin): r for r in P.column_histograms(cars, NUMERIC_COLUMNS, 10).collect()}
    assert len(got) == 10 * len(NUMERIC_COLUMNS)
    for c in NUMERIC_COLUMNS:
        x = pdf[c].dropna().astype(float).to_numpy()
        lo, hi = x.min(), x.max()
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        w = (hi - lo) / 10
        edges = [lo + i * w for i in range(11)]
        for b in range(10):
            upper_ok = (x < edges[b + 1]) if b < 9 else (x <= hi)
            n = int(((x >= edges[b]) & upper_ok).sum())
            assert got[(c, b)]["count"] == n, (c, b)
        assert sum(got[(c, b)]["count"] for b in range(10)) == len(x)


def test_correlation_matrix_pairwise_complete(cars):
    pdf = cars.toPandas()[NUMERIC_COLUMNS].astype(float)
    got = {(r.col_a, r.col_b): r.r for r in P.correlation_matrix(cars, NUMERIC_COLUMNS).collect()}
    for a in NUMERIC_COLUMNS:
        for b in NUMERIC_COLUMNS:
            if a == b:
                want = 1.0 if pdf[a].dropna().std() > 0 else float("nan")
            else:
                both = pdf[[a, b]].dropna()
                want = both[a].corr(both[b])
            if want is None or math.isnan(want):
                assert got[(a, b)] is None
            else:
                assert got[(a, b)] == pytest.approx(want, abs=1e-9)


def test_top_pairs_and_ranking(spark):
    # Made-up measures: y is exactly 2x (perfect, dropped), z falls with x, w is noise.
    rng = np.random.default_rng(7)
    x = np.arange(50, dtype=float)
    rows = pd.DataFrame({"x": x, "y": 2 * x, "z": -x + rng.normal(0, 5, 50), "w": rng.normal(0, 1, 50)})
    df = spark.createDataFrame(rows)
    m = P.correlation_matrix(df, ["x", "y", "z", "w"])
    top = P.top_correlated_pairs(m, 2).collect()
    assert [(r.col_a, r.col_b) for r in top][0] in {("x", "z"), ("y", "z")}
    assert all(round(r.abs_r, 12) != 1 for r in top)
    ranking = P.correlation_ranking(m).collect()
    assert len(ranking) == 10  # 12 off-diagonal minus the perfect pair in both orders
    assert [r.abs_r for r in ranking] == sorted((r.abs_r for r in ranking), reverse=True)


def test_crosstab_and_counts(spark):
    rows = [(3, 0), (3, 0), (4, 1), (5, 1), (None, 1), (4, None)]
    df = spark.createDataFrame(rows, "gear BIGINT, am BIGINT")
    ct = {r.gear: (r.am_0, r.am_1) for r in P.crosstab(df, "gear", "am").collect()}
    assert ct == {3: (2, 0), 4: (0, 1), 5: (0, 1)}
    vc = [(r.gear, r.am, r["count"]) for r in P.value_counts(df, ["gear", "am"]).collect()]
    assert vc == [(3, 0, 2), (4, 1, 1), (5, 1, 1)]


def test_describe_exact_quartiles(spark):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in [1, 2, 3, 4, None]], "a DOUBLE")
    r = P.describe_numeric(df, ["a"], exact=True).collect()[0]
    assert (r["count"], r["mean"], r["min"], r["max"]) == (4, 2.5, 1.0, 4.0)
    assert (r.q25, r.q50, r.q75) == (1.75, 2.5, 3.25)  # linear interpolation
    assert r["std"] == pytest.approx(np.std([1, 2, 3, 4], ddof=1))


def test_csv_round_trip(spark, cars):
    import tempfile

    path = os.path.join(tempfile.mkdtemp(prefix="specs-"), "sheet")
    write_spec_csv(cars, path)
    header = open([os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".csv")][0]).readline()
    assert header.startswith('"",') or header.startswith(",")
    back = read_spec_csv(spark, path)
    assert back.schema == SPEC_SCHEMA
    assert back.exceptAll(cars).count() == 0 and cars.exceptAll(back).count() == 0


def test_correlation_of_constant_or_tiny_columns_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0, 1.0), (2.0, 5.0, None), (3.0, 5.0, 2.0)], "a DOUBLE, c DOUBLE, d DOUBLE")
    m = {(r.col_a, r.col_b): r.r for r in P.correlation_matrix(df, ["a", "c", "d"]).collect()}
    assert m[("a", "c")] is None and m[("c", "c")] is None  # constant column, no error
    assert m[("a", "d")] == pytest.approx(1.0) and m[("a", "a")] == 1.0
    one = spark.createDataFrame([(1.0, 2.0)], "a DOUBLE, b DOUBLE")
    assert all(r.r is None for r in P.correlation_matrix(one, ["a", "b"]).collect())


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (3.0,), (None,)], "a DOUBLE")
    r = P.describe_numeric(df, ["a"]).collect()[0]
    assert (r["count"], r["mean"], r["max"], r.q50) == (2, 2.0, 3.0, 2.0)
    h = P.column_histograms(df, ["a"], 2).collect()
    assert sum(x["count"] for x in h) == 2


def test_exact_quartiles_equal_percentile(cars):
    got = {r.column: (r.q25, r.q50, r.q75) for r in P.describe_numeric(cars, NUMERIC_COLUMNS).collect()}
    for c in NUMERIC_COLUMNS:
        want = cars.agg(F.percentile(P.measure(c), P.QUARTILES)).first()[0]
        assert got[c] == pytest.approx(tuple(want)), c


def test_crosstab_has_a_column_per_value_present(spark):
    df = spark.createDataFrame([(3, 0), (3, 2), (4, 2)], "gear BIGINT, am BIGINT")
    ct = P.crosstab(df, "gear", "am")
    assert ct.columns == ["gear", "am_0", "am_2"]
    assert sorted(tuple(r) for r in ct.collect()) == [(3, 1, 1), (4, 0, 1)]
    with pytest.raises(ValueError):
        P.crosstab(df, "gear", "am", most_columns=1)
