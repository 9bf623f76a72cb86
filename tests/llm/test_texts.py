"""Functions over single texts against plain restatements of what they compute."""

import os
import re
import types

import numpy as np
import pytest
import sentencepiece
import xxhash

from tablero.llm import passages, pieces, simhash, toxicity, winnowing

# Made-up texts with repeats, marks, several scripts, one very long and odd blanks.
TEXTS = [
    "", " ", "a", "one two", "one two three", "The cat sat.\nThe cat sat.\n\nthe CAT sat on the mat", "ab" * 300,
    "x" * 500, "naïve café — 日本語 😀 test\x0b\x0cend", "  two  blanks ", "\n\n", "word " * 700,
    " ".join(f"w{i * i % 97}" for i in range(2500)),
]


def _slow_winnow(text, gram, window):
    size = min(gram, len(text))
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    with np.errstate(over="ignore"):
        hashes = [int(winnowing._gram_hashes(codes[i : i + size], size)[0]) for i in range(len(text) - size + 1)] if text else []
    chosen = []
    for i in range(max(1, len(hashes) - window + 1)):
        part = hashes[i : i + window]
        if part:
            at = i + max(j for j, h in enumerate(part) if h == min(part))
            if at not in chosen[-1:]:
                chosen.append(at)
    return [hashes[i] for i in chosen], chosen


@pytest.mark.parametrize("block", [1 << 20, 150])
def test_winnow_selects_the_rightmost_smallest_hash_of_every_window(monkeypatch, block):
    monkeypatch.setattr(winnowing, "_BLOCK", block)
    for text in TEXTS:
        hashes, places = winnowing.winnow(text, 6, 9)
        assert (hashes.tolist(), places.tolist()) == _slow_winnow(text, 6, 9)
        again = winnowing.decode(winnowing.encode(hashes, places))
        assert [x.tolist() for x in again] == [hashes.tolist(), places.tolist()]


def test_a_shared_passage_shares_a_hash():
    passage = "a passage of the guaranteed length that two texts have in common"[: 16 + 49 - 1]
    a, b = ("".join(chr(97 + i * k % 26) for i in range(300)) for k in (7, 11))
    shared = np.intersect1d(winnowing.winnow(a + passage + b)[0], winnowing.winnow(b + passage + a)[0])
    assert len(passage) == 64 and len(shared)
    assert winnowing.likeness(*[winnowing.winnow(a)[0]] * 2) == 1.0
    assert winnowing.likeness(winnowing.winnow(a)[0], winnowing.winnow("")[0]) == 0.0


def _slow_fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_is_the_majority_of_shingle_hashes():
    assert [simhash.fingerprint(t) for t in TEXTS] == [_slow_fingerprint(t) for t in TEXTS]


def test_bk_tree_finds_all_values_within_the_radius():
    random = np.random.default_rng(1)
    centres = random.integers(0, 1 << 63, 30)
    values = sorted({int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in centres for a, b in random.integers(0, 63, (20, 2))})
    tree = simhash.BKTree()
    for v in values:
        tree.add(v)
    for v in values[::17]:
        assert {tree.values[i] for i in tree.search(v, 3)} == {w for w in values if (v ^ w).bit_count() <= 3}


def test_chunks_cover_the_text_and_survive_an_insertion():
    for text in TEXTS:
        data = text.encode()
        ends = passages.chunk_ends(data)
        parts = [data[a:b] for a, b in zip([0, *ends], ends)]
        assert b"".join(parts) == data and all(len(p) <= passages.MOST for p in parts)
        assert all(len(p) >= passages.LEAST for p in parts[:-1])
        [p.decode() for p in parts]
    words = [f"w{i * i * 31 % 9973}" for i in range(2000)]
    cut = lambda t: {t[a:b] for e in [passages.chunk_ends(t)] for a, b in zip([0, *e], e)}
    before, after = cut(" ".join(words).encode()), cut(" ".join(["inserted", *words[:900], "again", *words[900:]]).encode())
    assert len(before - after) <= 8


@pytest.fixture(scope="module")
def table():
    return pieces.PieceTable.load()


def test_pieces_equal_the_models_own_encoding_and_decode_to_the_text(table):
    own = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))
    encoded = [np.frombuffer(b, np.int32).tolist() for b in table.encode(TEXTS)]
    assert encoded == own.encode(TEXTS)
    assert [table.decode(ids) for ids in encoded] == TEXTS


def test_encoding_holds_only_a_block_of_texts(table):
    read = []
    texts = (read.append(i) or f"text {i} " * 10_000 for i in range(100))
    assert next(table.encode(texts)) and len(read) < 20


def test_restoring_undoes_look_alikes_spacing_and_repetition():
    model = toxicity.log_model(toxicity.letter_trigrams(["you stupid idiot, what a moron and a pathetic loser"] * 50))
    # Made-up insults, disguised for the test.
    disguised = {"1d10t": "idiot", "m0r0n": "moron", "$tuuupid": "stupid", "i.d.i.o.t": "idiot", "p4th3t1c": "pathetic", "llooserr": "loser"}
    assert {noisy: toxicity.restore(noisy, model) for noisy in disguised} == disguised
    scorer = toxicity.Scorer({"idiot": 0.9}, model)
    for text in ("an 1D10T!", "an i d i o t here", "idiooot", "(idiot)", "idiots"):
        assert scorer.score(text) == pytest.approx(0.9), text
    assert scorer.score("a 1.5 idea, plain and simple 192.168.0.1") == 0.0


def test_decoding_needs_only_what_pieces_spell(spark):
    spelled = types.SimpleNamespace(spelled=[b"", b" one", b" two", "é".encode()])
    rows = spark.createDataFrame([([1, 2, 3],), ([],), (None,)], "pieces array<int>")
    assert [r["text"] for r in pieces.decode(rows, spelled).collect()] == ["one twoé", "", ""]


def test_decoding_runs_without_python_and_equals_the_tables(spark, table):
    broken = [table.bytes[b] for b in (0xE2, 0x82, 0x41, 0xFF, 0xC3, 0xC3, 0xA9)]
    ids = [np.frombuffer(b, np.int32).tolist() for b in table.encode(["", "  two blanks", *TEXTS])] + [broken]
    decoded = pieces.decode(spark.createDataFrame([(i, row) for i, row in enumerate(ids)], "id int, pieces array<int>"), table)
    assert "EvalPython" not in decoded._jdf.queryExecution().executedPlan().toString()
    assert [r["text"] for r in decoded.orderBy("id").collect()] == [table.decode(row) for row in ids]
