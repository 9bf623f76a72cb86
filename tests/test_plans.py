"""Plan checks: date windows reach the Parquet scan, and no report evaluates Python or builds a
cartesian product."""

import os
import re

import pytest

from tablero.operators.quality import repeated_keys
from tablero.plans import budgets, rental_jobs, rentals
from tablero.sources.ingest import judge_rentals, read_raw
from tablero.sources.tables import Tables

REPORTS = [
    rentals.top_films, rentals.top_customer, rentals.category_totals, rentals.category_revenue,
    rentals.customer_year_revenue, rentals.vip_flag, rentals.category_completists, rentals.store_revenue,
    rentals.largest_payment, rentals.top_revenue_categories, rentals.lapsed_customers, rentals.days_rented,
    rental_jobs.refresh_pending_balance, rental_jobs.rental_insert_guard, rental_jobs.monthly_rental_report,
    rental_jobs.rental_facts, budgets.budget_percent_spent, budgets.apply_expenses, budgets.daily_budget_summary,
    rentals.payment_gaps, rentals.overdue_rentals,
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _whole_row_shuffles_sit_above_semi_joins(plan, column):
    """Every exchange that carries ``column`` (a non-key column) has a semi join in its own subtree."""
    lines = plan.splitlines()
    wide = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(" in line and column in line]
    for i in wide:
        depth = len(lines[i]) - len(lines[i].lstrip(" :|+-"))
        subtree = []
        for line in lines[i + 1:]:
            if len(line) - len(line.lstrip(" :|+-")) <= depth:
                break
            subtree.append(line)
        assert any("LeftSemi" in line for line in subtree), lines[i]
    return len(wide)


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_no_python_and_no_products(spark, data_root, report):
    plan = _plan(report(Tables.at(spark, os.path.join(data_root, "sf0.001"))))
    assert not [word for word in FORBIDDEN if word in plan]


def test_date_window_is_pushed_to_the_scan(spark, data_root):
    plan = _plan(rentals.top_films(Tables.at(spark, os.path.join(data_root, "sf0.001"))))
    assert "GreaterThanOrEqual(fecha_alquiler,2024-07-01T00:00)" in plan


def test_only_needed_columns_are_read(spark, data_root):
    plan = _plan(rentals.top_customer(Tables.at(spark, os.path.join(data_root, "sf0.001"))))
    assert "ReadSchema: struct<id_alquiler:bigint,id_cliente:bigint,fecha_alquiler:timestamp_ntz>" in plan


def test_key_check_shuffles_whole_rows_only_for_repeated_keys(spark, data_root):
    db = Tables.at(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(repeated_keys(db.alquiler, ["id_alquiler"]))
    # Every shuffle that carries all columns sits above the semi join with the repeated keys.
    assert _whole_row_shuffles_sit_above_semi_joins(plan, "fecha_carga") > 0
    # The count per key shuffles the key alone.
    assert "Exchange hashpartitioning(id_alquiler#" in plan


def test_ingestion_shuffles_whole_rows_once_to_find_copies(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    db = Tables.at(spark, path)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(judge_rentals(read_raw(spark, os.path.join(path, "alquiler.parquet"), "alquiler"), db.cliente, db.inventario))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # Besides the scan of whole rows, each key check reads its own column alone.
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert sum("fecha_carga" in columns for columns in scans) == 1
    by_row = [line for line in plan.splitlines() if re.search(r"Exchange hashpartitioning\(.*fecha_carga", line)]
    assert len(by_row) == 1 and "LeftSemi" not in plan


def test_open_rental_filters_reach_the_scan(spark, data_root):
    plan = _plan(rentals.overdue_rentals(Tables.at(spark, os.path.join(data_root, "sf0.001"))))
    assert "IsNull(fecha_devolucion)" in plan
    assert "LessThan(fecha_alquiler,2025-06-24T00:00)" in plan
