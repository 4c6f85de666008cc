"""Column profile, scatter points, tables created once, and a plain limit, against the source rows."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablekit.operators.profiling import column_profile
from tablekit.plans import store, store_changes, vehicles
from tablekit.sources.catalog import fresh_name, fresh_path, read_table


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "odd")


def test_column_profile_counts_what_is_there(spark):
    table = spark.createDataFrame([("a", None, 1.5), (None, None, 2.5), ("c", 3, None)], "name string, `the size` bigint, x double")
    assert [tuple(r) for r in column_profile(table).orderBy("position").collect()] == [
        (0, "name", "string", 2), (1, "the size", "bigint", 1), (2, "x", "double", 2)]


def test_top_pair_points_are_those_of_the_source(spark, base):
    cars = read_table(spark, base, "car_specs").collect()
    pairs = [(r.col_a, r.col_b) for r in vehicles.top_correlated_pairs(spark, base).collect()]
    want = Counter((a, b, float(r[a]), float(r[b])) for r in cars for a, b in pairs if r[a] is not None and r[b] is not None)
    assert Counter(map(tuple, vehicles.top_pair_points(spark, base).collect())) == want
    assert len(pairs) == 4


def test_a_table_is_created_only_once(spark):
    name, path = fresh_name("once"), fresh_path(spark, "once")
    first = store_changes.save_as_new_table(spark.range(3), name, path)
    assert first.count() == 3
    assert sorted(r.id for r in store_changes.save_as_new_table(spark.range(10, 15), name, path).collect()) == [0, 1, 2]


def test_an_empty_copy_has_the_same_columns(spark, base):
    copy = store_changes.empty_schema_copy(spark, base)
    assert copy.dtypes == read_table(spark, base, "customers").dtypes
    assert copy.count() == 0


def test_limit_gives_three_customers_of_the_country(spark, base):
    customers = read_table(spark, base, "customers").where(F.col("Country") == "Belmora")
    got = store.limit_rows(spark, base)
    assert got.count() == min(3, customers.count()) > 0
    assert got.exceptAll(customers.select(*got.columns)).count() == 0


def test_approximate_quartiles_lie_near_the_exact_ones(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact, near = ({r["column"]: r for r in q(spark, folder).collect()} for q in (vehicles.describe_numeric, vehicles.describe_numeric_approx))
    assert exact.keys() == near.keys()
    for name, row in exact.items():
        assert near[name]["count"] == row["count"] and near[name]["max"] == row["max"]
        values = sorted(v for (v,) in read_table(spark, folder, "car_specs").select(name).collect() if v is not None)
        for share, field in ((0.25, 4), (0.5, 5), (0.75, 6)):
            found = near[name][field + 1]
            below, upto = sum(v < found for v in values), sum(v <= found for v in values)
            assert below - 0.01 * len(values) - 1 <= share * len(values) <= upto + 0.01 * len(values) + 1, (name, field)
