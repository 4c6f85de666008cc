"""Team revenue, customers of any period and parts ordered together against plain versions."""

import os
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tablekit.operators.hierarchy import loop_heads, totals_below
from tablekit.plans import sales_reports as R
from tablekit.sources.catalog import fresh_path, read_table


def below(parents, start):
    """Everyone below ``start``, itself included, by walking down."""
    found, todo = {start}, [start]
    while todo:
        boss = todo.pop()
        for person, parent in parents.items():
            if parent == boss and person not in found:
                found.add(person)
                todo.append(person)
    return found


@pytest.mark.parametrize("parents", [
    {1: None},
    {i: i - 1 if i else None for i in range(40)},  # a deep chain
    {1: 2, 2: 3, 3: 1, 4: 3, 5: 4, 6: 6, 7: 6, 8: 99, 9: 8, 10: 9, 11: None},  # loops, one of a single node, and an unknown parent
    {**{i: i % 7 for i in range(7, 30)}, **{i: (i + 1) % 7 for i in range(7)}},  # a long loop with branches
])
def test_totals_below(spark, parents):
    nodes = spark.createDataFrame([(i, p, i * i) for i, p in parents.items()], "id long, parent long, worth long")
    got = {r.id: r.worth for r in totals_below(nodes, ["worth"]).collect()}
    assert got == {i: sum(x * x for x in below(parents, i)) for i in parents}


def test_loop_heads(spark):
    nodes = spark.createDataFrame([(5, 4), (4, 6), (6, 5), (7, 5), (8, 8), (9, None), (1, 9)], "id long, parent long")
    assert {r.id: r["head"] for r in loop_heads(nodes).collect()} == {5: 4, 4: 4, 6: 4, 8: 8}


def test_team_revenue_with_loops_and_repeated_invoices(spark):
    people = spark.createDataFrame([(1, "A", "a", 2), (2, "B", "b", 1), (3, "C", "c", 2), (4, "D", "d", 77)], "EmployeeId long, FirstName string, LastName string, ReportsTo long")
    customers = spark.createDataFrame([(10, 1), (11, 3), (12, None), (13, 500)], "CustomerId long, SupportRepId long")
    rows = [(1, 10, Decimal("1.10")), (1, 10, Decimal("1.10")), (2, 11, Decimal("2.20")), (3, 12, Decimal("9.00")), (4, 13, Decimal("9.00")), (5, 99, Decimal("9.00"))]
    invoices = spark.createDataFrame(rows, "InvoiceId long, CustomerId long, Total decimal(10,2)")
    got = {r.EmployeeId: (r.team_size, str(r.own_revenue), str(r.team_revenue)) for r in R.team_revenue(people, customers, invoices).collect()}
    assert got == {1: (3, "1.10", "3.30"), 2: (3, "0.00", "3.30"), 3: (1, "2.20", "2.20"), 4: (1, "0.00", "0.00")}


def test_customers_of_any_period(spark, data_root):
    invoices = read_table(spark, os.path.join(data_root, "sf0.01"), "invoices")
    path = fresh_path(spark, "customer-months")
    assert R.stored_months(spark, path) is None
    parts = [invoices.where(F.col("InvoiceId") % 3 == k) for k in range(3)]
    for part in [*parts, parts[0]]:  # the first load arrives twice
        R.add_invoices(spark, path, part)
    months = R.stored_months(spark, path)
    assert months.agg(F.max(F.length("customers"))).first()[0] < 20_000
    by_month = {r.month: set(r.ids) for r in invoices.groupBy(F.trunc("InvoiceDate", "month").alias("month")).agg(F.collect_set("CustomerId").alias("ids")).collect()}
    got = {(r.first_month, r.last_month): r.customers for r in R.customers_between(months).collect()}
    assert set(got) == {(a, b) for a in by_month for b in by_month if a <= b}
    for (a, b), estimate in got.items():
        exact = len(set().union(*(ids for m, ids in by_month.items() if a <= m <= b)))
        assert abs(estimate - exact) <= 0.05 * exact, (a, b)


def test_a_stopped_load_of_months_is_ignored(spark):
    invoices = spark.sql("SELECT id AS CustomerId, TIMESTAMP_NTZ'2024-02-03 00:00:00' AS InvoiceDate FROM range(10)")
    path = fresh_path(spark, "customer-months")
    R.add_invoices(spark, path, invoices)
    # Made up for the test: a second load that stopped before it was complete.
    invoices.limit(0).write.parquet(f"{path}/load=00000001/part")
    assert [round(r.customers) for r in R.customers_between(R.stored_months(spark, path)).collect()] == [10]
    R.add_invoices(spark, path, invoices.withColumn("CustomerId", F.col("CustomerId") + 5))
    assert [round(r.customers) for r in R.customers_between(R.stored_months(spark, path)).collect()] == [15]
    assert R.customers_between(R.stored_months(spark, path).limit(0)).count() == 0


def test_parts_ordered_together(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    names = {r.p_partkey: r.p_name for r in read_table(spark, base, "part").collect()}
    orders = {}
    for r in read_table(spark, base, "lineitem").select("l_orderkey", "l_partkey").collect():
        orders.setdefault(r.l_orderkey, set()).update({names[r.l_partkey]} if names.get(r.l_partkey) else ())
    held = Counter(s for items in orders.values() for k in range(1, 6) for s in combinations(sorted(items), k))
    n = len(orders)
    want = {s: c for s, c in held.items() if len(s) > 1 and 1000 * c >= 4 * n}
    got = {tuple(r.names): r for r in R.parts_ordered_together(spark, base).collect()}
    assert {s: r.orders for s, r in got.items()} == want
    for s, r in got.items():
        chance = 1.0
        for name in s:
            chance *= held[name,] / n
        assert r.lift == pytest.approx(r.orders / n / chance)


def test_orders_without_known_parts_still_count(spark):
    lines = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (2, 1), (2, 3), (3, None), (4, 9)], "l_orderkey long, l_partkey long")
    parts = spark.createDataFrame([(1, "nut"), (2, "bolt"), (3, "bolt"), (4, None)], "p_partkey long, p_name string")
    assert [(r.names, r.orders, r.lift) for r in R.bought_together(lines, parts).collect()] == [(["bolt", "nut"], 2, 2.0)]
    assert R.bought_together(lines.limit(0), parts).count() == 0


def test_larger_sets_are_searched_only_where_they_can_be(spark):
    orders = ["abc", "abcd", "ab", "cd", "ad", "e"]
    baskets = spark.createDataFrame([(i, list(names)) for i, names in enumerate(orders)], "l_orderkey LONG, items ARRAY<STRING>")
    pairs = R.frequent_pairs(baskets, 2)
    assert {"".join(r.names): r.orders for r in pairs.collect()} == {"ab": 3, "ac": 2, "bc": 2, "ad": 2, "cd": 2}
    larger = R.candidates_for_larger_sets(baskets, pairs)
    assert sorted("".join(sorted(r["items"])) for r in larger.collect()) == ["abc", "abcd"]
    lines = baskets.select("l_orderkey", F.explode("items").alias("l_partkey"))
    parts = lines.select(F.col("l_partkey").alias("p_partkey"), F.col("l_partkey").alias("p_name")).distinct()
    got = {"".join(r.names): r.orders for r in R.bought_together(lines, parts, per_thousand=300).collect()}
    assert got == {"ab": 3, "ac": 2, "bc": 2, "ad": 2, "cd": 2, "abc": 2}
