"""Whole-data-set quality reports: repeated keys and dangling references of the rental and budget
tables, each computed for all tables in a single job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablero.operators.quality import check_keys, check_references
from tablero.sources.schemas import KEYS, REFERENCES
from tablero.sources.tables import Tables


def key_report(db: Tables) -> DataFrame:
    """Key values found on two or more rows, for every table with a declared key."""
    return check_keys({name: db[name] for name in KEYS}, KEYS)


def reference_report(db: Tables) -> DataFrame:
    """Foreign-key values with no parent row, for every declared reference."""
    names = {t for ref in REFERENCES for t in (ref[0], ref[2])}
    return check_references({name: db[name] for name in names}, REFERENCES)


def _key_sql(table: str, key: tuple[str, ...]) -> str:
    text = " || ',' || ".join(f"COALESCE(CAST({c} AS VARCHAR), 'NULL')" for c in key)
    cols = ", ".join(key)
    return (
        f"SELECT '{table}' AS table_name, {text} AS key_value, SUM(n) AS n_rows, COUNT(*) AS n_distinct "
        f"FROM (SELECT *, COUNT(*) AS n FROM {table} GROUP BY ALL) x GROUP BY {cols} HAVING SUM(n) > 1"
    )


CHECK_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT table_name, key_value, CAST(n_rows AS BIGINT) AS n_rows, n_distinct FROM ({_key_sql(t, k)})"
    for t, k in KEYS.items()
)

CHECK_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}.{cc}' AS reference, CAST({cc} AS BIGINT) AS missing_id, COUNT(*) AS n_rows FROM {c} "
    f"WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) GROUP BY {cc}"
    for c, cc, p, pc in REFERENCES
)


def run_check_keys(spark: SparkSession, path: str) -> DataFrame:
    return key_report(Tables.at(spark, path))


def run_check_references(spark: SparkSession, path: str) -> DataFrame:
    return reference_report(Tables.at(spark, path))
