"""Setting up the rental store: its log and report tables, and the counters and balances it keeps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablero.functions.numeric import MONEY_TYPE
from tablero.sources.sinks import add_columns, create_table

# Tables that the maintenance jobs write, with their columns.
LOG_TABLES = {
    "auditoria_cliente": (
        "id_auditoria bigint, id_cliente bigint, fecha timestamp_ntz, accion string, datos_anteriores string, datos_nuevos string"
    ),
    "historial_costo_pelicula": (
        f"id_historial bigint, id_pelicula bigint, fecha_cambio timestamp_ntz, costo_anterior {MONEY_TYPE}, costo_nuevo {MONEY_TYPE}"
    ),
    "notificaciones": "id_notificacion bigint, id_alquiler bigint, mensaje string, fecha timestamp_ntz",
    "informe_alquileres_mensual": (
        f"id_informe bigint, mes int, anio int, total_alquileres bigint, total_ingresos {MONEY_TYPE}, fecha_generacion timestamp_ntz"
    ),
    "alertas_peliculas": "id_alerta bigint, id_pelicula bigint, mensaje string, fecha_alerta timestamp_ntz",
}
# Stored figures that start at 0 for every row: table, column and type.
STORED_FIGURES = [
    ("cliente", "saldo_pendiente", MONEY_TYPE),
    ("categoria", "cantidad_alquileres", "int"),
    ("empleado", "total_alquileres", "int"),
]


def prepare_rental_tables(spark: SparkSession, store: str) -> DataFrame:
    """Create the store's absent log and report tables and add its missing counters and balances.

    ``store`` is the folder that holds ``cliente``, ``categoria`` and ``empleado`` as written by
    ``write_snapshot``. What exists already stays as it is, rows included, so the job can run again at any
    time, also after it stopped half-way. Returns one row per table: ``tabla``, its number of ``columnas`` and
    ``filas``, and ``ceros``, the rows whose stored figure is 0 (null for the log and report tables).
    """
    tables = {name: (add_columns(spark, f"{store}/{name}", {figure: (0, kind)}), figure) for name, figure, kind in STORED_FIGURES}
    for name, columns in LOG_TABLES.items():
        tables[name] = create_table(spark, f"{store}/{name}", StructType.fromDDL(columns)), None
    counts = [
        table.agg(
            F.lit(name).alias("tabla"), F.lit(len(table.columns)).alias("columnas"), F.count(F.lit(1)).alias("filas"),
            (F.count_if(F.col(figure) == 0) if figure else F.lit(None).cast("bigint")).alias("ceros"),
        )
        for name, (table, figure) in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)
