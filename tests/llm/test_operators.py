"""Operators over small tables against brute force; rows include nulls, copies, ties and odd texts."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tablero.llm import lines, mixing, passages, personal_data, quality, queries, sharding, simhash, toxicity, winnowing
from tablero.llm.common import text_of

SCHEMA = "doc_id bigint, text string, source string, n_lines string"


def words(seed, n):
    letters = lambda k: "bcdfghklmnprst"[k % 14] + "aeiou"[k // 14 % 5]
    return " ".join(letters(seed * i) + letters(seed * i * i % 89) + letters(i * i * i % 101) for i in range(1, n + 1))


ROWS = [
    (1, "Menu\nfirst text\n menu ", "a", "clash"), (2, "menu\nsecond", "a", None), (3, "MENU\t\n\nthird", None, None),
    (4, None, "b", None), (5, "", "b", None), (6, words(3, 400), "b", None), (7, words(3, 399) + " changed", "b", None),
    (8, words(3, 400), None, None), (9, "call +1 (314) 555-6532 4663622617512349 now", "c", None), (10, "one", "c", None),
    (11, words(5, 90) + "\n" + words(11, 90), "c", None), (12, words(7, 80) + " and " + words(11, 90) + "\nmenu", "c", None),
    (None, "menu\nno id", "c", None), (13, "🙂 mail a.b@c.d.e and x@y, ip 10.0.0.1 or 300.1.1.1", "c", None),
    (14, "ha " * 3000, "a", None), (15, "🙂" * 200 + words(11, 90), "a", None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_common_lines_go_and_others_keep_their_place(docs, empty):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))
    split = {r[0]: (r[1] or "").split("\n") for r in ROWS}
    count = Counter(k for own in split.values() for k in {key(x) for x in own} if k)
    kept = {i: "\n".join(x for x in own if not key(x) or count[key(x)] < 3) for i, own in split.items()}
    out = lines.drop_common_lines(docs, min_docs=3)
    assert out.columns == docs.columns + ["n_dropped"]
    assert {r["doc_id"]: r["text"] for r in out.collect()} == kept
    assert {r["doc_id"]: r["n_lines"] for r in out.collect()} == {i: len(own) for i, own in split.items()}
    assert lines.drop_common_lines(empty).count() == 0


def test_common_lines_leave_other_columns_alone(spark):
    rows = [(i, "menu\nown " + str(i), "a", "b", "c", "d", "e") for i in range(12)]
    table = spark.createDataFrame(rows, "doc_id int, Text string, N_Lines string, _id string, _mark string, _row string, `a.b` string")
    plain = lines.drop_common_lines(table, n_lines=None, n_dropped=None)
    assert plain.columns == table.columns
    assert {tuple(r) for r in plain.collect()} == {(i, f"own {i}", *others) for i, _, *others in rows}
    counted = lines.drop_common_lines(table)
    assert counted.columns == [*table.columns, "n_dropped"]
    assert {(r[2], r["n_dropped"]) for r in counted.collect()} == {(2, 1)}


@pytest.mark.parametrize("shard_rows", [20_000, 2])
def test_near_duplicates_match_all_pairs(spark, docs, empty, shard_rows):
    close = [(100 + i, words(13, 120 + i), "s", None) for i in range(40)]
    rows = [r for r in ROWS if r[0] is not None] + close
    prints = {r[0]: simhash.fingerprint(r[1]) for r in rows}
    root = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            root[i] = min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    found = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA), shard_rows=shard_rows)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == root
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(root.values()))
    assert simhash.near_duplicates(empty).count() == 0
    assert simhash.drop_near_duplicates(docs).filter("doc_id is null").count() == 1


def test_connected_components_of_a_long_chain(spark):
    chain = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {tuple(r) for r in simhash.connected(chain).collect()} == {(i, 0) for i in range(1, 200)}


def test_repeated_passages_stay_in_the_first_document_only(docs, empty):
    out = {r["doc_id"]: r for r in passages.drop_repeated_passages(docs).collect()}
    texts = {r[0]: r[1] or "" for r in ROWS}
    passage = words(11, 90)
    assert out[11]["text"] == texts[11] and out[6]["text"] == texts[6]
    assert out[8]["text"] == "" and out[8]["n_dropped_bytes"] == len(texts[8])
    for i in (12, 15):
        assert passage[120:-120] not in out[i]["text"] and 11 in {p["first_id"] for p in out[i]["passages"]}
        data, at = texts[i].encode(), 0
        for p in out[i]["passages"]:
            assert data[p["start"] : p["end"]].decode() in texts[p["first_id"]]
    assert all(out[i]["text"] == texts[i] for i in (1, 2, 3, 4, 5, 9, 10, 13, None))
    assert passages.drop_repeated_passages(empty).count() == 0


def test_short_passages_are_found_at_any_offset_up_to_their_edges(spark):
    # Made-up words; every document has its own around a passage of 51 words, or of 80 bytes.
    own = lambda seed, n: " ".join(hashlib.md5(f"{seed} {i}".encode()).hexdigest()[: 3 + (seed + i) % 6] for i in range(n))
    rows, left = [], {}
    for k in range(150):
        passage = own(1000 + k, 51) if k % 2 else own(1000 + k, 40)[:80].replace(" ", "x", k % 3)
        before, after = own(2000 + k, k % 37), own(3000 + k, 20)
        rows += [(k, f"{own(4000 + k, k % 23)} {passage} {own(5000 + k, 9)}"), (500 + k, f"{before} {passage} {after}")]
        left[500 + k] = f"{before} {after}".split()
    out = {r["doc_id"]: r["text"] for r in passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert {i: out[i].split() for i in left} == left
    assert all(out[i] == text for i, text in rows if i < 500)


def _base_spans(text):
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    ]
    return [(k, m.start(), m.end()) for k, (rule, valid) in enumerate(rules) for m in re.finditer(rule, text) if valid(m[0])]


def test_personal_data_has_all_exact_formats_and_what_runs_together(spark, empty):
    # Made-up numbers and addresses.
    mixed = [
        f"note {i} {'card' if i % 2 else 'pay'} {4539578763621486 + 0 * i} tel +{i} (212) 555-0{100 + i} a{i}.b@mail{i}.example.com. ids {i}1234567890123 1.2.3.{i}"
        for i in range(1, 120)
    ]
    odd = ["", "x@y", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8 999.1.1.1 001.2.3.4", "é🙂 4539 5787 6362 1486, 4539-5787-6362-1487", "+1((((", "9" * 5000, "a" * 20000 + "@",
           "call +1 (314) 555-6532 4539578763621486 now", "0" * 40 + ".0.0.0"]
    rows = [(i, t, "s", None) for i, t in enumerate(mixed + odd)] + [(None, None, None, None)]
    out = {r["doc_id"]: r for r in personal_data.spans_by_document(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, text, *_ in rows:
        assert [tuple(s) for s in out[i]["base"]] == _base_spans(text or ""), text
        assert {tuple(s) for s in out[i]["base"]} <= {tuple(s) for s in out[i]["spans"]}
    joined = out[len(mixed) + 8]
    assert [tuple(s) for s in joined["base"]] == [] and [tuple(s) for s in joined["spans"]] == [(2, 23, 39), (3, 5, 22)]
    assert personal_data.spans_by_document(empty).count() == 0
    spans = spark.createDataFrame([("to a@b.cd or 1.2.3.4", [(0, 3, 9), (1, 13, 20)])], "t string, s array<struct<kind:int,start:bigint,end:bigint>>")
    assert spans.select(personal_data.redact(F.col("t"), F.col("s"))).first()[0] == "to [email] or [ip]"


def test_personal_data_in_other_formats_is_found(spark):
    # Made-up numbers and addresses. Most phone numbers lack the plus sign of the exact format.
    usual = [f"tel (212) 555-0{100 + i} or +1 (212) 555-0{100 + i}, card 4539578763621486, a{i}@b.example.com, ids {i}1234567890123 1.2.3.{i}" for i in range(1, 120)]
    asked = {
        "call +1 (314) 555-6532 4539 5787 6362 1486 now": [(2, 23, 42), (3, 5, 22)],
        "reach us at (314) 555-6532 today": [(3, 12, 26)],
        "paid with 378282246310005 then": [(2, 10, 25)],
        "write to jane (at) example (dot) com soon": [(0, 9, 36)],
        "look @ this. Then 4539 5787 6362 1487 fails": [],
    }
    rows = list(enumerate([*usual, *asked]))
    out = {r["doc_id"]: r["spans"] for r in personal_data.spans_by_document(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert {t: [tuple(s) for s in out[i]] for i, t in rows if t in asked} == asked


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    # Made-up numbers and addresses.
    texts = ["1.2.3.4 and 5.6.7.8", "4539578763621486", "a@b.cd, c@d.ef, +1 212 555 0100", "+1 212 555 0100, 1.2.3.4, a@b.cd", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: (r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]) for r in queries.find_personal_data(spark, str(tmp_path)).collect()}
    assert found == {0: (0, 2, 0, 0), 1: (0, 0, 1, 0), 2: (2, 0, 0, 1), 3: (1, 1, 0, 1), 4: (0, 0, 0, 0)}


def test_every_example_of_personal_data_counts(spark):
    # Made-up card numbers: 25,000 right ones and as many with a wrong check digit.
    rows = spark.range(50_000).select(
        "id", F.xxhash64("id").alias("mark"), F.lit("card").alias("kind"), F.lit(5).cast("bigint").alias("start"), F.lit("").alias("before"), F.lit("").alias("after"),
        F.when(F.col("id") % 2 == 0, "4539578763621486").otherwise("4539578763621487").alias("hit"), (1.0 - F.col("id") % 2).alias("label"),
    )
    known = personal_data._examples(rows).collect()
    assert len(known) == 4 and {(r["label"], r["f_luhn"]) for r in known} == {(0.0, 0.0), (1.0, 1.0)}
    assert sum(r["n"] for r in known) == 50_000 and 0 < sum(r["n"] for r in known if r["held"]) < 12_000


def test_quality_counts_match_brute_force(docs, empty):
    for r in quality.score_quality(docs).collect():
        text = next(t or "" for i, t, *_ in ROWS if i == r["doc_id"])
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        grams = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
        seen = Counter(grams)
        covered = {k for i, g in enumerate(grams) if seen[g] > 1 for k in range(i, i + 3)}
        full = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(own), sum(map(len, own)), len(covered))
        assert r["n_dup_lines"] == len(full) - len(set(full)) and 0 <= r["quality"] <= 1
    assert quality.score_quality(empty).count() == 0


def test_estimation_weighs_votes():
    # Rules 0 and 1 find one kind of junk, rule 2 alone another kind and little else.
    patterns = Counter({(1, 1, 1): 2700, (-1, -1, 1): 140, (-1, 0, 1): 10, (1, 1, -1): 150})
    prior, weights = quality.estimate(sorted(patterns.items()))
    odds = lambda *votes: prior + sum(w.get(v, 0) for w, v in zip(weights, votes))
    assert odds(1, 1, 1) > 0 > odds(1, 1, -1) > odds(-1, -1, 1) and odds(0, 0, 0) > 0
    assert quality.estimate([]) == (0.0, [])


def test_mixing_meets_targets_with_whole_epochs_first(spark, empty):
    rows = [(i, None, [None, "b", "a", "a", "a"][i % 5], 1 + i * 7 % 40, 0.1 + i % 3) for i in range(4000)] + [(None, None, "a", None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int, weight double")
    out = mixing.mix(docs).collect()
    assert {(r["doc_id"], r["copies"]) for r in out} == {(r["doc_id"], r["copies"]) for r in mixing.mix(docs.repartition(5)).collect()}
    total, taken, target, copies = Counter(), Counter(), {}, defaultdict(set)
    for r in out:
        total[r["source"]] += r["size"] or 0
        taken[r["source"]] += (r["size"] or 0) * r["copies"]
        target[r["source"]] = r["target"]
        copies[r["source"]].add(r["copies"])
    assert sum(target.values()) == pytest.approx(1.5 * sum(total.values()))
    for s in total:
        assert abs(taken[s] - target[s]) <= 20 and target[s] <= 2 * total[s] and len(copies[s]) <= 2
    chosen = lambda w: [r["copies"] > 0 for r in out if r["source"] is None and r["weight"] == pytest.approx(w)]
    assert sum(chosen(2.1)) / len(chosen(2.1)) >= sum(chosen(0.1)) / len(chosen(0.1))
    assert mixing.mix(empty.withColumn("size", F.lit(1)).withColumn("weight", F.lit(1.0))).count() == 0
    assert mixing.targets({"a": 10, "b": 10, "c": 0}, {"a": 3, "b": 1, "c": 9}, 30) == {"a": 20, "b": 10.0, "c": 0.0}


def test_shards_are_even_gapless_and_keep_copies_together(spark, docs, empty):
    rows = [(i, f"text {i // 3} " * (i // 3 % 9), None, None) for i in range(3000)] + [(i, "hot text", None, None) for i in range(3000, 5000)]
    out = sharding.assign_shards(spark.createDataFrame(rows, SCHEMA), slack=0.05).collect()
    size, slots, texts = Counter(), defaultdict(list), defaultdict(set)
    for r in out:
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        texts[rows[r["doc_id"]][1]].add(r["shard"])
    assert sorted(size) == list(range(16)) and max(size.values()) < 1.1 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {t for t, s in texts.items() if len(s) > 1} == {"hot text"}
    assert sharding.assign_shards(docs).count() == len(ROWS) and sharding.assign_shards(empty).count() == 0


def test_written_shards_hold_all_rows(spark, docs, tmp_path):
    whole = docs.filter("doc_id is not null")
    sharding.write_shards(whole, str(tmp_path / "shards"), shards=3)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert {r["doc_id"]: r["text"] for r in back.collect()} == {r[0]: r[1] for r in ROWS if r[0] is not None}
    assert {r["shard"] for r in back.collect()} == {0, 1, 2}


def test_fingerprint_columns(docs, empty):
    pairs = docs.withColumn("copy", F.col("text")).withColumn("other", F.lit("entirely different words stand here"))
    out = winnowing.with_fingerprints(pairs, others={"copy": "copy", "other": "other"})
    for r in out.collect():
        assert r["copy_fingerprint"] == r["fingerprint"] and r["near_copy"] == 1.0 and r["near_other"] == 0.0
    assert winnowing.with_fingerprints(empty).count() == 0


def test_toxicity_is_learned_and_found_in_disguise(spark, empty):
    # Made-up labelled texts: "grubling" stands for an insult.
    text = lambda i: words(i + 3, 30) + (" you grubling " if i % 4 == 0 else " you friend ") + words(i + 5, 10)
    rows = [(i, text(i), "s", None) for i in range(200)] + [(900, "a GRUB1ING!", None, None), (901, None, None, None), (902, "g r u b l i n g", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)] + [(150, None), (None, 1)], "doc_id bigint, toxic int")
    scored = toxicity.with_toxicity(docs, toxicity.fit(docs, labels)).collect()
    found = {r["doc_id"] for r in scored if r["score"] >= 0.7}
    assert found == {i for i in range(200) if i % 4 == 0} | {900, 902}
    assert toxicity.drop_toxic(docs, labels).columns == docs.columns
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == len(rows)
    assert toxicity.drop_toxic(empty, labels).count() == 0


def test_null_texts_are_empty(docs):
    assert docs.filter("doc_id = 4").select(text_of("text")).first()[0] == ""
    assert hashlib.sha256(b"").hexdigest() == docs.filter("doc_id = 4").select(F.sha2(text_of("text"), 256)).first()[0]
