"""Hand-made cases for the operators: nulls, ties, empty inputs, thresholds and repeated rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tablero.operators.guards import GuardRejected, ensure_accepted, label
from tablero.operators.quality import check_keys, check_references
from tablero.operators.relational import assign_dense_ids, covering_groups, distinct_rows, latest_per_key, not_in, top_k
from tablero.plans import budgets, rental_jobs, rentals
from tablero.sources.schemas import SCHEMAS
from tablero.sources.tables import Tables

D = Decimal


def _order(row):
    return tuple((v is None, 0 if v is None else v) for v in row)


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*(cols or df.columns)).collect()), key=_order)


def test_not_in_follows_sql_null_rules(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k bigint")
    right = spark.createDataFrame([(2,)], "k bigint")
    assert rows(not_in(left, "k", right, "k")) == [(1,)]
    with_null = spark.createDataFrame([(2,), (None,)], "k bigint")
    assert rows(not_in(left, "k", with_null, "k")) == []
    empty = spark.createDataFrame([], "k bigint")
    assert len(rows(not_in(left, "k", empty, "k"))) == 3


def test_dense_ids_follow_order_even_with_a_hot_leading_value(spark):
    data = [(dt.date(2025, 1, 1), i) for i in range(50)] + [(dt.date(2024, 1, 1), 100 + i) for i in range(5)]
    df = spark.createDataFrame(data, "fecha date, orig bigint")
    out = assign_dense_ids(df, ["fecha", "orig"], 10).orderBy("id").collect()
    assert [r["id"] for r in out] == list(range(11, 66))
    assert [r["orig"] for r in out] == [100 + i for i in range(5)] + list(range(50))


def test_dense_ids_over_many_partitions_are_complete(spark):
    n = 3_000_000
    df = spark.range(n, numPartitions=8).select((F.xxhash64("id") % 1000).alias("a"), "id")
    out = assign_dense_ids(df, ["a", "id"], 0, "n")
    assert tuple(out.agg(F.count("*"), F.count_distinct("n"), F.min("n"), F.max("n")).first()) == (n, n, 1, n)


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([(3, 5), (1, 5), (2, 7)], "id bigint, n bigint")
    assert [r["id"] for r in top_k(df, [F.col("n").desc(), F.col("id")], 2).collect()] == [2, 1]


def test_latest_change_wins(spark):
    changes = spark.createDataFrame([(1, 1, "a"), (1, 3, "c"), (1, 2, "b"), (2, 1, "x")], "id bigint, seq int, v string")
    assert rows(latest_per_key(changes, "id", "seq", ["v"])) == [(1, "c"), (2, "x")]


def test_covering_groups_needs_every_member(spark):
    facts = spark.createDataFrame([(1, 10), (1, 11), (2, 10), (2, 10)], "who bigint, film bigint")
    groups = spark.createDataFrame([(7, 10), (7, 11), (8, 12)], "cat bigint, film bigint")
    assert rows(covering_groups(facts, "who", "film", groups, "cat")) == [(1, 7)]


def test_guard_treats_null_condition_as_accepted(spark):
    df = spark.createDataFrame([(1, D("-1.00")), (2, None), (3, D("0.00"))], "id bigint, monto decimal(18,2)")
    out = rows(budgets.budget_insert_guard(df), "id", "aceptado", "sqlstate")
    assert out == [(1, False, "45000"), (2, True, None), (3, True, None)]
    with pytest.raises(GuardRejected):
        ensure_accepted(label(df, F.col("monto") < 0, "negativo"))


def _budget_db(spark, budget_rows, expense_rows):
    return Tables.of(
        spark,
        presupuestos=spark.createDataFrame(budget_rows, SCHEMAS["presupuestos"]),
        gastos=spark.createDataFrame(expense_rows, SCHEMAS["gastos"]),
    )


def test_apply_expenses_null_expense_nulls_the_budget_and_batches_compose(spark):
    day = dt.date(2025, 1, 1)

    def t(d):
        return dt.datetime(2025, 1, d)

    db = _budget_db(
        spark,
        [(1, "a", D("100.00"), day, "ABIERTO"), (2, "b", D("50.00"), day, "ABIERTO"), (3, "c", None, day, "ABIERTO")],
        [
            (10, 1, D("10.00"), t(1), None),
            (11, 1, D("5.00"), t(3), None),
            (12, 2, None, t(2), None),
            (13, 3, D("1.00"), t(1), None),
            (14, 99, D("1.00"), t(1), None),
        ],
    )
    whole = rows(budgets.apply_expenses(db), "id", "monto")
    assert whole == [(1, D("85.00")), (2, None), (3, None)]
    first = budgets.apply_expenses(db, None, t(2))
    second = budgets.apply_expenses(db.with_tables(presupuestos=first), t(2), None)
    assert rows(second, "id", "monto") == whole


def test_percent_spent_exact_half_up_and_zero_amount(spark):
    day = dt.date(2025, 1, 1)
    db = _budget_db(
        spark,
        [(1, "a", D("8.00"), day, "X"), (2, "b", D("0.00"), day, "X"), (3, "c", None, day, "X"), (4, "d", D("-3.00"), day, "X")],
        [(1, 1, D("0.01"), dt.datetime(2025, 1, 1), None), (2, 4, D("1.00"), dt.datetime(2025, 1, 1), None)],
    )
    # 0.01 / 8 * 100 = 0.125 -> 0.13; 1 / -3 * 100 = -33.333 -> -33.33
    assert rows(budgets.budget_percent_spent(db)) == [(1, D("0.13")), (2, D("0.00")), (3, None), (4, D("-33.33"))]


def test_update_budgets_last_seq_wins_and_unknown_ids_do_nothing(spark):
    day = dt.date(2025, 1, 1)
    b = spark.createDataFrame([(3, " x ", D("1.00"), day, "ABIERTO"), (4, "y", D("2.00"), day, "ABIERTO")], SCHEMAS["presupuestos"])
    changes = spark.createDataFrame(
        [(3, 1, "x", D("101.00")), (3, 2, "x", D("0.00")), (-3, 1, "x", D("5.00"))],
        "id bigint, seq int, nombre string, monto decimal(18,2)",
    )
    assert rows(budgets.update_budgets(b, changes), "id", "nombre", "monto") == [(3, "x", D("0.00")), (4, "y", D("2.00"))]
    assert rows(budgets.budget_update_log(b, changes), "presupuesto_id", "seq") == [(3, 1), (3, 2)]


def test_close_old_budgets_is_idempotent(spark):
    b = spark.createDataFrame(
        [(1, "a", D("1.00"), dt.date(2024, 6, 30), "abierto "), (2, "b", D("1.00"), dt.date(2024, 7, 1), "ABIERTO")],
        SCHEMAS["presupuestos"],
    )
    once = budgets.close_old_budgets(Tables.of(spark, presupuestos=b))
    twice = budgets.close_old_budgets(Tables.of(spark, presupuestos=once))
    assert rows(once, "id", "estado") == [(1, "CERRADO"), (2, "ABIERTO")] == rows(twice, "id", "estado")


def _rental(i, customer, loaded, returned=None, employee=1):
    rented = dt.datetime(2025, 5, 1)
    return (i, customer, 1, employee, rented, returned, loaded)


def test_rental_insert_guard_rejects_debtors_and_all_but_the_first_new_rental(spark):
    before, after = dt.datetime(2025, 5, 2), dt.datetime(2025, 6, 2)
    alquiler = spark.createDataFrame(
        [
            _rental(1, 10, before),  # unpaid -> customer 10 owes
            _rental(2, 20, before),  # paid
            _rental(3, 10, after),
            _rental(4, 20, after + dt.timedelta(hours=1)),
            _rental(5, 20, after),
            _rental(5, 20, after),  # repeated delivery
            _rental(6, 30, after),
        ],
        SCHEMAS["alquiler"],
    )
    pago = spark.createDataFrame([(1, 2, 20, D("1.00"), before)], SCHEMAS["pago"])
    out = rows(rental_jobs.rental_insert_guard(Tables.of(spark, alquiler=alquiler, pago=pago)), "id_alquiler", "aceptado")
    assert out == [(3, False), (4, False), (5, True), (6, True)]


def test_check_keys_separates_repeats_from_conflicts(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (2, "b"), (None, "z"), (None, "z"), (3, "c")], "k bigint, v string")
    out = rows(check_keys({"t": df}, {"t": ("k",)}))
    assert out == [("t", "1", 2, 1), ("t", "2", 2, 2), ("t", "NULL", 2, 1)]


def test_check_keys_on_a_composite_key_with_nulls_and_a_hot_key(spark):
    data = [(1, None, None)] * 50 + [(1, None, "x"), (1, 2, None), (1, 2, None), (2, 2, "y"), (3, 1, "z")]
    df = spark.createDataFrame(data, "a bigint, b bigint, v string")
    out = rows(check_keys({"t": df}, {"t": ("a", "b")}))
    assert out == [("t", "1,2", 2, 1), ("t", "1,NULL", 51, 2)]


def test_check_references_counts_each_child_row(spark):
    child = spark.createDataFrame([(1,), (5,), (5,), (None,)], "p bigint")
    parent = spark.createDataFrame([(1,)], "id bigint")
    out = rows(check_references({"c": child, "p": parent}, [("c", "p", "p", "id")]))
    assert out == [("c.p", 5, 2)]


def test_monthly_report_gives_a_row_for_an_empty_month(spark):
    db = Tables.of(
        spark,
        alquiler=spark.createDataFrame([], SCHEMAS["alquiler"]),
        pago=spark.createDataFrame([], SCHEMAS["pago"]),
    )
    assert rows(rental_jobs.monthly_rental_report(db, "2025-03-31")) == [(2, 2025, 0, D("0.00"))]


def test_category_totals_counts_instalments_but_distinct_does_not(spark):
    t = dt.datetime(2025, 1, 1)
    db = Tables.of(
        spark,
        alquiler=spark.createDataFrame([(1, 1, 1, 1, t, None, t), (2, 1, 1, 1, t, None, t)], SCHEMAS["alquiler"]),
        pago=spark.createDataFrame([(1, 1, 1, D("2.00"), t), (2, 1, 1, D("3.00"), t)], SCHEMAS["pago"]),
        inventario=spark.createDataFrame([(1, 7, 1)], SCHEMAS["inventario"]),
        pelicula_categoria=spark.createDataFrame([(7, 1), (7, 2)], SCHEMAS["pelicula_categoria"]),
        categoria=spark.createDataFrame([(1, "A", 0), (2, "B", 0), (3, "C", 0)], SCHEMAS["categoria"]),
    )
    assert rows(rentals.category_totals(db), "id_categoria", "total_alquileres", "total_ingresos") == [
        (1, 3, D("5.00")),
        (2, 3, D("5.00")),
    ]
    assert rows(rentals.category_totals_distinct(db), "id_categoria", "total_alquileres") == [(1, 2), (2, 2)]
    assert rows(rentals.category_revenue(db), "id_categoria", "total_ingresos") == [
        (1, D("5.00")),
        (2, D("5.00")),
        (3, D("0.00")),
    ]


def test_staff_counter_batches_compose_and_refresh_jobs_are_idempotent(spark):
    t = dt.datetime(2025, 1, 1)
    rows_ = [
        (1, 1, 1, 1, t, None, dt.datetime(2025, 1, 1)),
        (2, 1, 1, 2, t, None, dt.datetime(2025, 1, 5)),
        (2, 1, 1, 2, t, None, dt.datetime(2025, 1, 5)),
        (3, 2, 1, 1, t, None, dt.datetime(2025, 1, 9)),
    ]
    alquiler = spark.createDataFrame(rows_, SCHEMAS["alquiler"])
    empleado = spark.createDataFrame([(1, "A", "B", 1, 3), (2, "C", "D", 1, 0)], SCHEMAS["empleado"])
    db = Tables.of(spark, alquiler=alquiler, empleado=empleado)
    once = rental_jobs.staff_rental_counts(db)
    cut = dt.datetime(2025, 1, 6)
    first = rental_jobs.staff_rental_counts(db, None, cut)
    stored = empleado.drop("total_alquileres").join(first, "id_empleado").select(*SCHEMAS["empleado"].fieldNames())
    second = rental_jobs.staff_rental_counts(db.with_tables(empleado=stored), cut, None)
    assert rows(second) == rows(once) == [(1, 5), (2, 1)]

    pago = spark.createDataFrame([(1, 1, 1, D("1.00"), t)], SCHEMAS["pago"])
    inventario = spark.createDataFrame([(1, 9, 1)], SCHEMAS["inventario"])
    pelicula = spark.createDataFrame([(9, "T", 1, D("2.50"), 90)], SCHEMAS["pelicula"])
    cliente = spark.createDataFrame(
        [(1, "n", "a", None, 1, 1, t, D("99.00")), (2, "m", None, None, 1, 1, t, None)], SCHEMAS["cliente"]
    )
    full = Tables.of(spark, alquiler=alquiler, pago=pago, inventario=inventario, pelicula=pelicula, cliente=cliente)
    balance = rental_jobs.refresh_pending_balance(full)
    again = rental_jobs.refresh_pending_balance(full.with_tables(cliente=balance))
    assert rows(balance, "id_cliente", "saldo_pendiente") == rows(again, "id_cliente", "saldo_pendiente")
    assert rows(balance, "id_cliente", "saldo_pendiente") == [(1, D("2.50")), (2, D("2.50"))]


def test_a_payment_delivered_many_times_counts_once(spark):
    t = dt.datetime(2025, 6, 10)
    alquiler = spark.createDataFrame([(1, 1, 1, 1, t, None, t), (2, 2, 1, 1, t, None, t)], SCHEMAS["alquiler"])
    copies_of_one = [(1, 1, 1, D("4.00"), t)] * 2000
    pago = spark.createDataFrame(copies_of_one + [(2, 2, 2, D("1.00"), t)], SCHEMAS["pago"])
    cliente = spark.createDataFrame(
        [(1, "n", "a", None, 1, 1, t, None), (2, "m", "b", None, 1, 1, t, None)], SCHEMAS["cliente"]
    )
    db = Tables.of(spark, alquiler=alquiler, pago=pago, cliente=cliente)
    assert rows(rentals.vip_flag(db), "id_cliente", "num_pagos", "total") == [(1, 1, D("4.00")), (2, 1, D("1.00"))]
    assert rows(rental_jobs.monthly_rental_report(db), "total_alquileres", "total_ingresos") == [(2, D("5.00"))]


def test_payment_gaps_lists_unpaid_returns_once_per_rental(spark):
    day = dt.datetime(2025, 6, 1)
    later = dt.datetime(2025, 7, 2)
    alquiler = spark.createDataFrame(
        [
            (1, 10, 100, 1, day, day, day),  # unpaid, delivered twice
            (1, 10, 100, 1, day, day, day),
            (2, 10, 100, 1, day, day, day),  # paid
            (3, 10, 101, 1, day, later, day),  # returned after the cut-off
            (4, 10, 999, 1, day, day, day),  # copy missing from the inventory
            (5, 11, 101, 1, day, None, day),  # not returned
            (6, 12, 101, 1, day, day, day),  # customer missing from the customer table
        ],
        SCHEMAS["alquiler"],
    )
    pago = spark.createDataFrame([(1, 2, 10, Decimal("2.99"), day)], SCHEMAS["pago"])
    inventario = spark.createDataFrame([(100, 1000, 1), (101, 1001, 1)], SCHEMAS["inventario"])
    pelicula = spark.createDataFrame(
        [(1000, "A", 1, Decimal("2.99"), 90), (1001, "B", 1, Decimal("4.99"), 90)], SCHEMAS["pelicula"]
    )
    # Made-up customers for the test.
    cliente = spark.createDataFrame(
        [(10, "Ana", "Gil", "a@x", 1, 1, day, Decimal("0")), (11, "Luis", "Paz", None, 1, 1, day, Decimal("0"))],
        SCHEMAS["cliente"],
    )
    db = Tables.of(spark, alquiler=alquiler, pago=pago, inventario=inventario, pelicula=pelicula, cliente=cliente)
    out = [tuple(r) for r in rentals.payment_gaps(db, as_of="2025-07-01").collect()]
    assert out == [
        (12, None, None, None, 1, Decimal("4.99"), day),
        (10, "Ana", "Gil", "a@x", 2, Decimal("2.99"), day),
    ]


def test_distinct_rows_equals_a_full_distinct(spark):
    data = [(1, "a")] * 30 + [(1, "b"), (2, "a"), (None, "z"), (None, "z"), (None, None), (3, None), (3, None), (4, "x")]
    df = spark.createDataFrame(data, "k bigint, v string")
    assert rows(distinct_rows(df, "k")) == rows(df.distinct())
    assert rows(distinct_rows(df.limit(0), "k")) == []
    pairs = spark.createDataFrame(
        [(1, None, "a"), (1, None, "a"), (1, None, "b"), (1, 2, "a"), (2, 2, None), (2, 2, None)], "a bigint, b bigint, v string"
    )
    assert rows(distinct_rows(pairs, ["a", "b"])) == rows(pairs.distinct())


def test_overdue_rentals_lists_open_rentals_past_the_cut_off_once(spark):
    start = dt.datetime(2025, 6, 1, 18)
    recent = dt.datetime(2025, 6, 28)
    alquiler = spark.createDataFrame(
        [
            (1, 10, 100, 1, start, None, start),  # open, delivered twice
            (1, 10, 100, 1, start, None, start),
            (2, 10, 100, 1, start, dt.datetime(2025, 6, 3), start),  # returned
            (3, 10, 100, 1, recent, None, recent),  # open, but too recent
            (4, 12, 999, 1, start, None, start),  # unknown customer and copy
        ],
        SCHEMAS["alquiler"],
    )
    inventario = spark.createDataFrame([(100, 1000, 1)], SCHEMAS["inventario"])
    pelicula = spark.createDataFrame([(1000, "A", 1, Decimal("2.99"), 90)], SCHEMAS["pelicula"])
    # Made-up customer for the test.
    cliente = spark.createDataFrame([(10, "Ana", "Gil", "a@x", 1, 1, start, Decimal("0"))], SCHEMAS["cliente"])
    db = Tables.of(spark, alquiler=alquiler, inventario=inventario, pelicula=pelicula, cliente=cliente)
    out = [tuple(r) for r in rentals.overdue_rentals(db, as_of="2025-07-01", days=7).collect()]
    assert out == [
        (1, 10, "Ana", "Gil", "a@x", "A", start, 30),
        (4, 12, None, None, None, None, start, 30),
    ]
