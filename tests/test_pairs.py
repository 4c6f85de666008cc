"""Pairs within groups: salting hot keys changes nothing in the result."""

import random

from pyspark.sql import functions as F

from tablekit.operators.pairs import pairs_within_groups, with_grid


def test_salted_pairs_equal_plain_join(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(600):
        city = rnd.choices(["hot", "b", "c", None], weights=[70, 15, 10, 5])[0]  # one hot key
        company = rnd.choice(["X", "Y", None]) if city != "hot" else "X"
        rows.append((i, f"n{i % 7}", city, company))
    df = spark.createDataFrame(rows, "id BIGINT, name STRING, city STRING, company STRING")
    got = pairs_within_groups(
        df, ["city", "company"], "id",
        [F.col("a.id").alias("id_1"), F.col("a.name").alias("name_1")],
        [F.col("b.id").alias("id_2"), F.col("a.city").alias("city")],
        side=40,
    )
    a, b = df.alias("a"), df.alias("b")
    want = a.join(
        b, (F.col("a.city") == F.col("b.city")) & (F.col("a.company") == F.col("b.company"))
        & (F.col("a.id") != F.col("b.id"))
    ).select(F.col("a.id").alias("id_1"), F.col("a.name").alias("name_1"), F.col("b.id").alias("id_2"), F.col("a.city").alias("city"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    hot = sum(1 for r in rows if r[2] == "hot")
    assert got.where("city = 'hot'").count() == hot * (hot - 1)


def test_cells_of_a_hot_group_stay_small(spark):
    df = spark.range(1000).select("id", F.lit("k").alias("key"))
    sliced = with_grid(df, ["key"], "id", side=50)
    largest = sliced.groupBy("__slice").count().agg(F.max("count")).first()[0]
    assert sliced.first()["__slices"] == 20 and largest <= 100  # so at most 100 * 100 pairs in a cell
