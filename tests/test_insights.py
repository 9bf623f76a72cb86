"""Recommendations, retention and missing returns on hand-made rentals with ties, repeats and a busy customer."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from tablero.operators import related
from tablero.plans import insights
from tablero.sources.schemas import SCHEMAS
from tablero.sources.tables import Tables


def _rental(i, customer, copy, start, back=None):
    return (i, customer, copy, 1, start, back, start)


@pytest.mark.parametrize(("cells", "pairs", "k"), [(4_000_000, 4_000_000, 3), (90, 7, 3), (1, 1, 100)])
def test_related_items_match_counting_all_pairs(spark, monkeypatch, cells, pairs, k):
    monkeypatch.setattr(related, "_CELLS", cells)
    monkeypatch.setattr(related, "_PAIRS", pairs)
    pick = random.Random(7)
    items = [7 * i - 20 for i in range(30)]
    held = [(0, i) for i in items]  # one owner has everything
    held += [(owner, pick.choice(items[: pick.choice([3, 12, 30])])) for owner in range(1, 40) for _ in range(pick.randint(1, 9))]
    held += held[:50] + [(None, 1), (3, None), (99, 5000)]
    pick.shuffle(held)
    owners = defaultdict(set)
    for owner, item in held:
        if owner is not None and item is not None:
            owners[item].add(owner)
    expected = []
    for item in owners:
        shared = Counter({other: len(owners[item] & owners[other]) for other in owners if other != item})
        best = sorted((-n, other) for other, n in shared.items() if n)[:k]
        expected += [(item, place, other, -n) for place, (n, other) in enumerate(best, 1)]
    table = spark.createDataFrame(held, "o bigint, i bigint").repartition(3)
    assert sorted(tuple(r) for r in related.related_items(table, "o", "i", k).collect()) == sorted(expected)
    assert related.related_items(table.filter("i = 5000 or o is null"), "o", "i", k).count() == 0
    assert related.related_items(table.limit(0), "o", "i", k).count() == 0


def test_cohorts_add_up_whatever_is_repeated(spark):
    day = lambda m, d=1, y=2024: dt.datetime(y, m, d)
    rows = [(1, 1, 1, day(11, 30)), (2, 1, 1, day(12)), (3, 1, 1, day(1, 5, 2025)), (4, 2, 1, day(11)), (5, 2, 1, day(11, 9)), (6, 3, 1, day(12)), (7, 77, 1, day(1))]
    alquiler = spark.createDataFrame([_rental(*r) for r in [*rows, rows[0], rows[0]]], SCHEMAS["alquiler"])
    cliente = spark.createDataFrame([(i, "n", "a", None, 1, 1, day(12, 31), None) for i in (1, 2, 3, 4)], SCHEMAS["cliente"])
    found = insights.customer_cohorts(Tables.of(spark, alquiler=alquiler, cliente=cliente))
    nov, dec = dt.date(2024, 11, 1), dt.date(2024, 12, 1)
    assert sorted(tuple(r) for r in found.collect()) == [(nov, 0, 2, 2), (nov, 1, 1, 2), (nov, 2, 1, 2), (dec, 0, 1, 1)]


def test_missing_returns_need_a_strictly_later_rental(spark):
    day = lambda m, d: dt.datetime(2025, m, d)
    rows = [
        (1, 1, 1, day(1, 1)), (2, 1, 1, day(1, 1)), (3, 2, 1, day(1, 9), day(1, 8)), (4, 2, 1, day(3, 1)), (5, 3, 1, day(6, 1)),
        (6, 3, 2, day(1, 1)), (7, 9, 3, day(1, 5)), (8, 9, 3, day(2, 5), day(2, 6)),
    ]
    table = spark.createDataFrame([_rental(*r) for r in [*rows, rows[0], rows[6]]], SCHEMAS["alquiler"])
    found = {r["id_alquiler"]: r["devuelta_antes_de"] for r in insights.missing_returns(Tables.of(spark, alquiler=table)).collect()}
    assert found == {1: day(1, 9), 2: day(1, 9), 4: day(6, 1), 7: day(2, 5)}


def test_stock_outs_with_open_rentals_and_touching_ends(spark):
    day = lambda d, h=0: dt.datetime(2025, 1, d, h)
    rows = [
        (1, 1, 1, day(1), day(3)), (2, 1, 2, day(2), day(4)), (3, 1, 1, day(4), day(5)), (4, 1, 2, day(5), None), (5, 1, 2, day(9), day(9, 12)),  # film 1
        (6, 1, 3, day(1), None), (7, 1, 3, day(1), day(2)), (8, 1, 4, day(2), day(2)), (9, 1, 99, day(1), None), (10, 1, 5, dt.datetime(2025, 8, 1), None),
    ]
    stock = [(1, 1, 1), (2, 1, 1), (3, 2, 1), (4, 3, 1), (5, 4, 1), (6, 4, 1)]
    db = Tables.of(spark, alquiler=spark.createDataFrame([_rental(*r) for r in [*rows, rows[1]]], SCHEMAS["alquiler"]), inventario=spark.createDataFrame(stock, SCHEMAS["inventario"]))
    found = {r["id_pelicula"]: tuple(r)[1:] for r in insights.stock_outs(db, day(11)).collect()}
    hour = 3600.0
    assert found == {1: (2, 2, 24 * hour), 2: (1, 1, 240 * hour), 3: (1, 0, 0.0), 4: (2, 0, 0.0)}


def test_title_words_ignore_case_and_accents(spark):
    titles = ["El PERÚ, perú y el Perú", None, " \t-- ", "Ñandú 3x3 ½", ""]
    db = Tables.of(spark, pelicula=spark.createDataFrame([(i, t, 1, None, 90) for i, t in enumerate(titles)], SCHEMAS["pelicula"]))
    found = {(r["palabra"], r["id_pelicula"]): r["veces"] for r in insights.title_search_index(db).collect()}
    assert found == {("el", 0): 2, ("peru", 0): 3, ("y", 0): 1, ("nandu", 3): 1, ("3x3", 3): 1, ("½", 3): 1}
