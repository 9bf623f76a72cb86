"""Filters replayed in every order, against applying them to the rows one after another."""

from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tablero.llm import filter_audit
from tablero.llm.filter_audit import TextTrie, audit_filters, first_copies

# Made-up documents: copies, an empty and a null text, shared beginnings, a repeated id, no id, odd extra columns.
ROWS = [
    (1, "shared beginning, one", "a", "x"), (2, "shared beginning, two", "a", None), (3, "shared beginning, one", None, "x"),
    (4, None, "", "x"), (5, "", "a", "x"), (6, "shared", "a", "x"), (7, "shared beginning, one", "a", "x"), (8, "ñ🙂 LOUD", "b", "x"),
    (8, "ñ🙂 LOUD", "b", "x"), (8, "shared", "b", "x"), (None, "", "b", "x"), (9, "LOUD " * 5000, "b", "x"), (10, "LOUD " * 5000 + "!", "b", "x"),
]
SCHEMA = "doc_id bigint, text string, source string, _mask string"
LABELS = [(3, 1, 0), (5, 1, 1), (7, 0, 1), (9, 1, 0), (99, 1, 1)]


def apply_in_turn(order, part):
    """(kept, removed, redundant, unique fails, good lost, toxic lost) after each filter of ``order``."""
    labels = {i: (good, toxic) for i, good, toxic in LABELS}
    fails = {
        "S": lambda i, t: len(t) < 10,
        "L": lambda i, t: "LOUD" in t,
        "C": lambda i, t: i is not None and any(o is not None and o < i and (u or "") == t for o, u, *_ in ROWS),
    }
    docs = [(i, t or "") for i, t, source, _ in ROWS if (source or "") == part]
    kept, out = docs, []
    for name in order:
        gone = [d for d in kept if fails[name](*d)]
        kept = [d for d in kept if not fails[name](*d)]
        failing = [d for d in docs if fails[name](*d)]
        alone = [d for d in failing if sum(f(*d) for f in fails.values()) == 1]
        lost = [sum(labels.get(i, (0, 0))[k] for i, _ in gone) for k in (0, 1)]
        out.append((len(kept), len(gone), len(failing) - len(gone), len(alone), *lost))
    return out


@pytest.mark.parametrize("trie_texts", [50_000, 2])
def test_every_order_matches_filtering_in_turn(spark, monkeypatch, trie_texts):
    monkeypatch.setattr(filter_audit, "_TRIE_TEXTS", trie_texts)
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    found = audit_filters(
        docs, {"S": F.length(F.coalesce("text", F.lit(""))) < 10, "L": F.col("text").contains("LOUD")}, "C", F.col("source"),
        {"good": F.col("good") == 1, "toxic": F.col("toxic") == 1}, labels=spark.createDataFrame(LABELS, "doc_id bigint, good int, toxic int"),
    )
    assert found.columns == [
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley",
    ]
    rows = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in found.collect()}
    expected = {}
    for part in ("", "a", "b"):
        steps = {(order, at): row for order in permutations("SLC") for at, row in enumerate(apply_in_turn(order, part))}
        for (order, at), row in steps.items():
            shapley = sum(r[1] for (o, k), r in steps.items() if o[k] == order[at])
            expected[part, "".join(order), at + 1] = (*row, shapley)
    assert rows == expected


def test_a_trie_returns_its_texts_with_the_smallest_value():
    texts = [b"", b"a", b"ab", b"abc", b"abd", b"b" * 5000, b"b" * 4999 + b"c", "ñ".encode(), "ò".encode(), b"ab"]
    trie = TextTrie()
    for i, text in enumerate(texts):
        trie.insert(text, (-i, 0))
    assert dict(trie.items()) == {text: (-i, 0) for i, text in enumerate(texts)}
    assert trie.count == len(set(texts))


def test_empty_tables_and_first_copies(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert audit_filters(empty, {"S": F.length("text") < 10}, "C", F.col("source"), {}).count() == 0
    docs = spark.createDataFrame(ROWS, SCHEMA)
    assert sorted(r["id"] for r in first_copies(docs).collect()) == [1, 2, 4, 6, 8, 9, 10]
