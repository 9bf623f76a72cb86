"""The forecast follows a trend, reads nothing after its date, and its error is measured on weeks held back."""

import datetime as dt

from tablero.plans import forecast
from tablero.sources.schemas import SCHEMAS
from tablero.sources.tables import Tables


def _tables(spark, later=0):
    corte, rows = dt.datetime(2025, 3, 31), []
    for week in range(-70, 3):  # store 1 grows by one rental every week, store 2 shrinks to none, store 3 has none
        for copy, n in ((1, 80 + week), (2, max(0, -week // 4))):
            n = n if week < 0 else later
            rows += [(copy, corte + dt.timedelta(weeks=week, hours=i)) for i in range(n)]
    rentals = [(i, 1, copy, 1, at, None, at) for i, (copy, at) in enumerate(rows)]
    return Tables.of(
        spark, alquiler=spark.createDataFrame(rentals + rentals[:9], SCHEMAS["alquiler"]),
        inventario=spark.createDataFrame([(1, 1, 1), (2, 1, 2), (3, 1, 3)], SCHEMAS["inventario"]),
    )


def test_trends_are_carried_on_and_later_rentals_are_not_read(spark):
    found = sorted(tuple(r) for r in forecast.rental_forecast(_tables(spark)).collect())
    assert len(found) == 39 and found == sorted(tuple(r) for r in forecast.rental_forecast(_tables(spark, later=50)).collect())
    for store, day, n in found:
        week = (day - dt.date(2025, 3, 31)).days // 7
        assert 0 <= week < 13 and day.weekday() == 0
        assert abs(n - {1: 80 + week, 2: 0, 3: 0}[store]) < 1


def test_error_is_that_of_weeks_held_back(spark):
    rows = {r["id_almacen"]: r for r in forecast.forecast_error(_tables(spark)).collect()}
    assert rows[1]["alquileres"] == sum(80 + week for week in range(-13, 0))
    assert rows[1]["error"] < 1 and abs(rows[1]["error_media"] - sum(i + 4.5 for i in range(13))) < 1e-6
    assert rows[3]["error"] == rows[3]["error_media"] == 0
