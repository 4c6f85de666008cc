"""Change transforms and the indicator jobs that write: ids, NULL predicates, reruns."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from tablekit.operators import changes as C
from tablekit.plans import indicator_jobs as J
from tablekit.plans import indicators as I
from tablekit.plans import store_changes as SC


def test_dense_ids_equal_row_number(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 97).alias("k"), (F.col("id") * 7919 % 5000).alias("v")
    )
    got = C.dense_ids(df, "new_id", [F.col("k").desc(), F.col("v")], 1000)
    w = Window.orderBy(F.col("k").desc(), F.col("v"))
    want = df.withColumn("new_id", F.row_number().over(w) + 1000)
    assert got.count() == 5000
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_update_and_delete_with_null_predicate(spark):
    df = spark.createDataFrame([(1, "A", "x"), (2, None, "y"), (3, "B", "z")], "id INT, s STRING, t STRING")
    upd = {r.id: (r.s, r.t) for r in C.update_where(df, F.col("s") == "A", {"t": F.lit("hit"), "s": F.lit("Z")}).collect()}
    assert upd == {1: ("Z", "hit"), 2: (None, "y"), 3: ("B", "z")}
    # Every assignment sees the row as it was before the statement.
    swap = C.update_where(df, F.col("id") == 1, {"s": F.col("t"), "t": F.col("s")}).where("id = 1").first()
    assert (swap.s, swap.t) == ("x", "A")
    kept = sorted(r.id for r in C.delete_where(df, F.col("s") == "B").collect())
    assert kept == [1, 2]  # the row with NULL s stays


def test_append_rows_fills_unnamed_columns(spark):
    table = spark.createDataFrame([(5, "a", "b")], "Id BIGINT, A STRING, B STRING")
    new = spark.createDataFrame([("q",), ("r",)], "A STRING")
    out = C.append_rows(table, new, id_col="Id", order=[F.col("A")]).orderBy("Id").collect()
    assert [(r.Id, r.A, r.B) for r in out] == [(5, "a", "b"), (6, "q", None), (7, "r", None)]


def test_insert_names_continue_ids(spark):
    artists = spark.createDataFrame([(3, "x"), (9, "y")], "ArtistId BIGINT, Name STRING")
    out = SC.insert_names(artists, ["p", "q"], "ArtistId", "Name").orderBy("ArtistId").collect()
    assert [(r.ArtistId, r.Name) for r in out][-2:] == [(10, "p"), (11, "q")]


def test_history_load_is_idempotent(spark, data_root):
    base = os.path.join(data_root, "odd")
    snapshots = J.period_snapshots(I.cleaned_from(spark, base))
    path = os.path.join(tempfile.mkdtemp(prefix="hist-"), "history")
    # Load one period first, as if a previous run stopped after it.
    first_period = snapshots.select("year", "quarter").orderBy("year", "quarter").first()
    part = snapshots.where((F.col("year") == first_period.year) & (F.col("quarter") == first_period.quarter))
    J.load_history(part, path)
    full = J.load_history(snapshots, path)
    again = J.load_history(snapshots, path)
    want = snapshots.select("country", "year", "quarter", "region", "gdp")
    assert full.count() == want.count() == again.count()
    assert full.exceptAll(want).count() == 0 and want.exceptAll(full).count() == 0
    assert full.groupBy("country", "year", "quarter").count().where("count > 1").count() == 0
    one = J.read_period(spark, path, first_period.year, first_period.quarter)
    assert one.count() == part.count()


def test_surrogate_ids_follow_insert_order(spark):
    rows = [
        ("r", 1, "A", 5.0, 2024, "Asia"), ("r", 1, "B", 7.0, 2024, "Asia"),
        ("r", 2, "C", 9.0, 2024, None), ("r", 3, "D", 6.0, 2024, "Europe"),
    ]
    df = spark.createDataFrame(rows, "release STRING, page_id BIGINT, Country STRING, GDP DOUBLE, Year BIGINT, Region STRING")
    got = [(r.id, r.Country) for r in J.surrogate_ids(df, 1000).orderBy("id").collect()]
    assert got == [(1001, "B"), (1002, "D"), (1003, "A")]  # page 2 refused: NULL Region


def test_table_job_appends_on_rerun(spark, data_root):
    base = os.path.join(data_root, "odd")
    pages, payloads = I.load_inputs(spark, base)
    name = "gdp_test_" + os.urandom(4).hex()
    path = os.path.join(tempfile.mkdtemp(prefix="tbl-"), "t")
    r1 = J.etl_to_table(pages, payloads, name, path)
    n1 = r1.table.count()
    r2 = J.etl_to_table(pages, payloads, name, path)
    ids = [r.id for r in r2.table.select("id").collect()]
    assert len(ids) == 2 * n1 and sorted(ids) == list(range(1, 2 * n1 + 1))
    nulls = r2.table.where(F.col("Region").isNull() | F.col("GDP_USD_billion").isNull()).count()
    assert nulls == 0


def test_not_in_is_null_aware(spark):
    from tablekit.plans import store

    # Made-up tables for the test: one invoice has no customer id.
    base = tempfile.mkdtemp(prefix="store-")
    customers = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "CustomerId BIGINT, FirstName STRING")
    customers.write.parquet(os.path.join(base, "customers.parquet"))
    invoices = spark.createDataFrame([(10, 1), (11, 1)], "InvoiceId BIGINT, CustomerId BIGINT")
    invoices.write.parquet(os.path.join(base, "invoices.parquet"))
    assert sorted(r.CustomerId for r in store.not_in_subquery(spark, base).collect()) == [2, 3]
    assert sorted(r.CustomerId for r in store.in_subquery(spark, base).collect()) == [1]

    with_null = tempfile.mkdtemp(prefix="store-")
    customers.write.parquet(os.path.join(with_null, "customers.parquet"))
    spark.createDataFrame([(10, 1), (12, None)], "InvoiceId BIGINT, CustomerId BIGINT").write.parquet(
        os.path.join(with_null, "invoices.parquet")
    )
    assert store.not_in_subquery(spark, with_null).count() == 0  # NOT IN (..., NULL) is never true
    assert sorted(r.CustomerId for r in store.in_subquery(spark, with_null).collect()) == [1]


def test_json_records_round_trip_keeps_nulls(spark):
    rows = [("2024-04", 1, "Émeraude", 12.5, 2024, None), ("2024-04", 1, "A&B", 1.0, 2024, "Asia")]
    df = spark.createDataFrame(rows, J.RECORD_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="json-"), "records")
    J.write_json_records(df, path)
    J.write_json_records(df, path)  # overwrite, not append
    lines = [r.value for r in spark.read.text(path).collect()]
    assert len(lines) == 2
    assert any('"Region":null' in line for line in lines)
    assert any("Émeraude" in line for line in lines)  # written as is, not escaped
    back = J.read_json_records(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
