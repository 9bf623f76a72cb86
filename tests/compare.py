"""Order-insensitive comparison of a Spark result with a DuckDB statement over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLE_FILES = (
    "alquiler pago cliente direccion pelicula pelicula_categoria inventario categoria idioma empleado "
    "presupuestos gastos region nation customer supplier part orders lineitem "
    "persona profesor asignatura matricula"
).split()


def duckdb_rows(path: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_FILES:
        file = os.path.join(path, f"{name}.parquet")
        if os.path.exists(file):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def assert_same(df, path: str, sql: str, ordered: bool = False) -> None:
    """The Spark DataFrame ``df`` has the columns and rows of ``sql`` run over folder ``path``."""
    names, expected = duckdb_rows(path, sql)
    assert df.columns == names, f"columns {df.columns} != {names}"
    got = [tuple(r) for r in df.collect()]
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), f"{len(got)} rows != {len(expected)}"
    a, b = normalised(got), normalised(expected)
    for x, y in zip(a, b):
        assert x == y, f"row {x} != {y}"
