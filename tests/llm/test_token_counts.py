"""Token counts against the tokenizers library on whole texts."""

import os

import pytest
from tokenizers import Tokenizer

from tablero.llm import token_counts

# Made-up texts: special strings, blanks of all kinds, long words, characters younger than some Unicode tables.
TEXTS = [
    None, "", " ", "one two  two\n\n three\t", "<|endoftext|>", "a<|endoftext|> b<|endoftext|><|endoftext|>", "end<|endoftext|",
    "don't we'll I'M 12３ ½² x_y --", "\x1c\x85  　 y \r\n ", "x" * 3000, " " * 500 + "z", "🙂👩‍👩‍👧 ñandú é", "࢏ ꟎ x1",
    "one two  two\n\n three\t",
]


@pytest.mark.parametrize(("cached", "long_text"), [(300_000, 1 << 20), (3, 4)])
def test_counts_equal_those_of_the_library(spark, monkeypatch, cached, long_text):
    monkeypatch.setattr(token_counts, "_CACHED", cached)
    monkeypatch.setattr(token_counts, "_LONG_TEXT", long_text)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER))
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string").repartition(3)
    found = token_counts.count_tokens(docs, frequent=5)
    assert found.columns == ["doc_id", "text", "n_tokens"]
    expected = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}
    assert {r["doc_id"]: r["n_tokens"] for r in found.collect()} == expected


def test_empty_table_other_columns_and_unsuited_tokenizers(spark):
    assert token_counts.count_tokens(spark.createDataFrame([], "doc_id int, text string")).count() == 0
    clash = spark.createDataFrame([("kept", "a b")], "n_tokens string, text string")
    assert token_counts.count_tokens(clash, name="tokens").first().asDict() == {"n_tokens": "kept", "text": "a b", "tokens": 2}
    with pytest.raises(ValueError):
        token_counts.count_tokens(clash, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_frequent_pre_tokens_come_from_all_texts(spark):
    docs = spark.createDataFrame([("the cat, the hat",)] * 30 + [("rare words",), (None,)], "text string").repartition(5)
    assert set(token_counts.frequent_pre_tokens(docs, count=5)) == {"the", " cat", ",", " the", " hat"}
