"""Every report and job with a reference statement matches it on the small and the odd data sets."""

import importlib
import os

import pytest

from tests.compare import assert_same

MODULES = [
    "tablero.plans.rentals",
    "tablero.plans.rental_jobs",
    "tablero.plans.budgets",
    "tablero.plans.insights",
    "tablero.plans.enrolments",
    "tablero.plans.quality",
    "tablero.sources.ingest",
]
ORDERED = {"frequent_customers", "category_fans", "daily_store_rentals", "payment_gaps", "overdue_rentals"}


def _cases():
    for name in MODULES:
        module = importlib.import_module(name)
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL"):
                query = attr[:-4].lower()
                yield pytest.param(module, query, id=f"{name.rsplit('.', 1)[1]}.{query}")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,query", list(_cases()))
def test_matches_reference_sql(spark, data_root, folder, module, query):
    path = os.path.join(data_root, folder)
    df = getattr(module, f"run_{query}")(spark, path)
    assert_same(df, path, getattr(module, f"{query.upper()}_SQL"), ordered=query in ORDERED)
