"""The rental store's set-up: what is missing appears, what exists stays, and a second run changes nothing."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablero.plans.rental_setup import LOG_TABLES, prepare_rental_tables
from tablero.sources.schemas import SCHEMAS
from tablero.sources.sinks import append, read_snapshot, write_snapshot


def _files(folder):
    return sorted(os.path.join(d, f) for d, _, names in os.walk(folder) for f in names)


def test_set_up_twice_and_after_changes(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "mi tienda")
    customers = [(i, "n", "a", None, 1, 1, dt.datetime(2024, 1, 1)) for i in (1, 2, 3)]
    write_snapshot(spark.createDataFrame(customers, StructType(SCHEMAS["cliente"].fields[:7])), f"{store}/cliente")
    write_snapshot(spark.createDataFrame([(1, "Drama", 7)], SCHEMAS["categoria"]), f"{store}/categoria")  # has its counter
    write_snapshot(spark.createDataFrame([(1, "n", "a", None)], "id_empleado bigint, nombre string, apellidos string, id_almacen bigint"), f"{store}/empleado")
    first = {r["tabla"]: tuple(r)[1:] for r in prepare_rental_tables(spark, store).collect()}
    assert first == {"cliente": (8, 3, 3), "categoria": (3, 1, 0), "empleado": (5, 1, 1)} | {
        name: (len(StructType.fromDDL(columns)), 0, None) for name, columns in LOG_TABLES.items()
    }
    before = _files(store)
    assert {r["tabla"]: tuple(r)[1:] for r in prepare_rental_tables(spark, store).collect()} == first
    assert _files(store) == before
    # Later rows and figures survive another run.
    write_snapshot(read_snapshot(spark, f"{store}/cliente").withColumn("saldo_pendiente", F.lit(5).cast("decimal(18,2)")), f"{store}/cliente")
    notice = spark.createDataFrame([(1, 1, "made up", dt.datetime(2025, 1, 1))], LOG_TABLES["notificaciones"])
    append(notice, f"{store}/notificaciones")
    after = {r["tabla"]: tuple(r)[1:] for r in prepare_rental_tables(spark, store).collect()}
    assert after["cliente"] == (8, 3, 0) and after["notificaciones"] == (4, 1, None)
