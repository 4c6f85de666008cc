"""Ranking and top-N per group against Spark's window functions and plain Python."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tablekit.operators import ranking as R


def _rows(seed=3, n=3000):
    rnd = random.Random(seed)
    groups = ["a", "b", "c", None]
    out = []
    for i in range(n):
        g = rnd.choices(groups, weights=[60, 25, 10, 5])[0]  # one hot group
        v = None if rnd.random() < 0.05 else float(rnd.randint(0, 200))  # many ties
        out.append((i, g, rnd.choice(["x", "y"]), v))
    return out


def test_rank_in_group_equals_window_rank(spark):
    df = spark.createDataFrame(_rows(), "id BIGINT, g STRING, h STRING, v DOUBLE").repartition(5)
    got = R.rank_in_group(df, ["g", "h"], "v", "r")
    w = Window.partitionBy("g", "h").orderBy(F.col("v").desc())
    want = df.withColumn("r", F.rank().over(w).cast("int"))
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_top_n_means(spark):
    rows = _rows(seed=5, n=800)
    df = spark.createDataFrame(rows, "id BIGINT, g STRING, h STRING, v DOUBLE")
    exact = {(r.g, r.h): r.m for r in R.top_n_mean_exact(df, ["g", "h"], "v", 5, "m").collect()}
    by = {}
    for _, g, h, v in rows:
        if g is not None and h is not None and v is not None:
            by.setdefault((g, h), []).append(v)
    assert set(exact) == set(by)
    for k, vals in by.items():
        top = sorted(vals, reverse=True)[:5]
        assert abs(exact[k] - sum(top) / len(top)) < 1e-9
