"""Declared schemas of the tables the library reads.

Reading with a declared schema keeps column types stable across files (ids are always bigint,
money is always decimal(18,2), times are timestamps without zone) and lets a bad file fail at
read time instead of producing silently different types further down a plan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    # Film rentals: catalogue
    "idioma": _schema(("id_idioma", LongType()), ("nombre", StringType())),
    "categoria": _schema(
        ("id_categoria", LongType()), ("nombre", StringType()), ("cantidad_alquileres", IntegerType())
    ),
    "pelicula": _schema(
        ("id_pelicula", LongType()),
        ("titulo", StringType()),
        ("id_idioma", LongType()),
        ("rental_rate", MONEY),
        ("duracion", IntegerType()),
    ),
    "pelicula_categoria": _schema(("id_pelicula", LongType()), ("id_categoria", LongType())),
    "inventario": _schema(("id_inventario", LongType()), ("id_pelicula", LongType()), ("id_almacen", LongType())),
    "empleado": _schema(
        ("id_empleado", LongType()),
        ("nombre", StringType()),
        ("apellidos", StringType()),
        ("id_almacen", LongType()),
        ("total_alquileres", IntegerType()),
    ),
    # Film rentals: customers
    "direccion": _schema(
        ("id_direccion", LongType()), ("direccion", StringType()), ("id_ciudad", LongType()), ("ciudad", StringType())
    ),
    "cliente": _schema(
        ("id_cliente", LongType()),
        ("nombre", StringType()),
        ("apellidos", StringType()),
        ("email", StringType()),
        ("id_direccion", LongType()),
        ("activo", IntegerType()),
        ("fecha_creacion", TimestampNTZType()),
        ("saldo_pendiente", MONEY),
    ),
    # Film rentals: facts
    "alquiler": _schema(
        ("id_alquiler", LongType()),
        ("id_cliente", LongType()),
        ("id_inventario", LongType()),
        ("id_empleado", LongType()),
        ("fecha_alquiler", TimestampNTZType()),
        ("fecha_devolucion", TimestampNTZType()),
        ("fecha_carga", TimestampNTZType()),
    ),
    "pago": _schema(
        ("id_pago", LongType()),
        ("id_alquiler", LongType()),
        ("id_cliente", LongType()),
        ("total", MONEY),
        ("fecha_pago", TimestampNTZType()),
    ),
    # Budgets
    "presupuestos": _schema(
        ("id", LongType()), ("nombre", StringType()), ("monto", MONEY), ("fecha", DateType()), ("estado", StringType())
    ),
    "gastos": _schema(
        ("id_gasto", LongType()),
        ("presupuesto_id", LongType()),
        ("monto", MONEY),
        ("fecha", TimestampNTZType()),
        ("descripcion", StringType()),
    ),
    # Order-entry tables used to derive the university, shop, car and country catalogues
    "region": _schema(("r_regionkey", IntegerType()), ("r_name", StringType())),
    "nation": _schema(("n_nationkey", IntegerType()), ("n_name", StringType()), ("n_regionkey", IntegerType())),
    "customer": _schema(
        ("c_custkey", LongType()),
        ("c_name", StringType()),
        ("c_nationkey", IntegerType()),
        ("c_acctbal", DoubleType()),
        ("c_mktsegment", StringType()),
    ),
    "supplier": _schema(
        ("s_suppkey", LongType()), ("s_name", StringType()), ("s_nationkey", IntegerType()), ("s_acctbal", DoubleType())
    ),
    "part": _schema(
        ("p_partkey", LongType()),
        ("p_name", StringType()),
        ("p_brand", StringType()),
        ("p_type", StringType()),
        ("p_size", IntegerType()),
        ("p_retailprice", DoubleType()),
    ),
    "orders": _schema(
        ("o_orderkey", LongType()),
        ("o_custkey", LongType()),
        ("o_orderstatus", StringType()),
        ("o_totalprice", DoubleType()),
        ("o_orderdate", TimestampNTZType()),
        ("o_orderpriority", StringType()),
    ),
    "lineitem": _schema(
        ("l_orderkey", LongType()),
        ("l_partkey", LongType()),
        ("l_suppkey", LongType()),
        ("l_linenumber", IntegerType()),
        ("l_quantity", DoubleType()),
        ("l_extendedprice", DoubleType()),
        ("l_discount", DoubleType()),
        ("l_tax", DoubleType()),
        ("l_returnflag", StringType()),
        ("l_linestatus", StringType()),
        ("l_shipdate", TimestampNTZType()),
    ),
    # University
    "persona": _schema(
        ("id", LongType()), ("nif", StringType()), ("nombre", StringType()), ("apellido1", StringType()), ("apellido2", StringType()),
        ("telefono", StringType()), ("sexo", StringType()), ("tipo", StringType()), ("fecha_nacimiento", DateType()),
    ),
    "profesor": _schema(("id_profesor", LongType()), ("id_departamento", LongType()), ("departamento", StringType())),
    "asignatura": _schema(
        ("id", LongType()), ("nombre", StringType()), ("curso", IntegerType()), ("cuatrimestre", IntegerType()), ("id_grado", LongType()),
        ("grado", StringType()), ("id_profesor", LongType()),
    ),
    "matricula": _schema(("id_alumno", LongType()), ("id_asignatura", LongType()), ("anyo_inicio", IntegerType()), ("anyo_fin", IntegerType())),
}

# Key of each rental-domain table: its first column, except the film-category bridge.
KEYS: dict[str, tuple[str, ...]] = {
    "alquiler": ("id_alquiler",),
    "pago": ("id_pago",),
    "cliente": ("id_cliente",),
    "direccion": ("id_direccion",),
    "pelicula": ("id_pelicula",),
    "pelicula_categoria": ("id_pelicula", "id_categoria"),
    "inventario": ("id_inventario",),
    "categoria": ("id_categoria",),
    "idioma": ("id_idioma",),
    "empleado": ("id_empleado",),
    "presupuestos": ("id",),
    "gastos": ("id_gasto",),
}

# Foreign keys: (child table, child column, parent table, parent column).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("alquiler", "id_cliente", "cliente", "id_cliente"),
    ("alquiler", "id_inventario", "inventario", "id_inventario"),
    ("alquiler", "id_empleado", "empleado", "id_empleado"),
    ("pago", "id_alquiler", "alquiler", "id_alquiler"),
    ("pago", "id_cliente", "cliente", "id_cliente"),
    ("inventario", "id_pelicula", "pelicula", "id_pelicula"),
    ("pelicula", "id_idioma", "idioma", "id_idioma"),
    ("pelicula_categoria", "id_pelicula", "pelicula", "id_pelicula"),
    ("pelicula_categoria", "id_categoria", "categoria", "id_categoria"),
    ("cliente", "id_direccion", "direccion", "id_direccion"),
    ("gastos", "presupuesto_id", "presupuestos", "id"),
)
