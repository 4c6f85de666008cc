"""Each query that states its result as SQL returns what DuckDB returns for that SQL.

Pairs are found by name: constant ``NAME_SQL`` belongs to function ``name`` (or
``name_query``) of the same module. They run over the smallest scale and over
the small tables with nulls, repeated rows and repeated keys.
"""

import os

import pytest

from tablekit.plans import composers, sales_reports, store, store_changes, vehicles
from tablekit.streaming import event_sessions
from tests.oracle import duck, spark_columns, spark_rows, sql_columns, sql_rows


def _pairs():
    out = []
    for mod in (store, store_changes, vehicles, sales_reports, composers, event_sessions):
        for attr in dir(mod):
            if not attr.endswith("_SQL") or attr.startswith("_"):
                continue
            base = attr[: -len("_SQL")].lower()
            fn = getattr(mod, base, None) or getattr(mod, base + "_query", None)
            if callable(fn):
                out.append((f"{mod.__name__.rsplit('.', 1)[-1]}.{base}", fn, getattr(mod, attr)))
    return out


PAIRS = _pairs()


def test_pairs_found():
    assert len(PAIRS) >= 75


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_sql(spark, data_root, folder, name, fn, sql):
    base = os.path.join(data_root, folder)
    result, con = fn(spark, base), duck(base)
    assert spark_columns(result) == sql_columns(con, sql)
    assert spark_rows(result) == sql_rows(con, sql)
