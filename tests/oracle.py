"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "gdp_pages", "region_payloads", "customers", "employees", "invoices",
    "artists", "albums", "genres", "tracks", "car_specs", "events",
]


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{base_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return normalized_rows([tuple(r) for r in df.collect()])


def sql_rows(con, sql: str) -> list[tuple]:
    return normalized_rows(con.execute(sql).fetchall())


KINDS = {
    "integer": ("tinyint", "smallint", "int", "integer", "bigint", "hugeint"), "float": ("float", "double"), "text": ("string", "varchar"),
    "timestamp": ("timestamp", "timestamp_ntz", "timestamp with time zone"),
}


def _kind(type_name: str) -> str:
    """What both engines call a type, widths and precisions apart."""
    name = type_name.lower().split("(")[0]
    return next((kind for kind, names in KINDS.items() if name in names), name)


def spark_columns(df) -> list[tuple[str, str]]:
    """Name and kind of type of every column."""
    return [(name, _kind(t)) for name, t in df.dtypes]


def sql_columns(con, sql: str) -> list[tuple[str, str]]:
    return [(r[0], _kind(str(r[1]))) for r in con.execute(f"DESCRIBE {sql}").fetchall()]
