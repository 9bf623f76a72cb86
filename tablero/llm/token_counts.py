"""Exact token counts of whole texts under a byte-level BPE tokenizer.

A text's count is the sum over its pre-tokens (a word with the blank before it, a run of digits,
signs or blanks). The lengths of the corpus's frequent pre-tokens are worked out once and broadcast;
every worker encodes the others itself and remembers them. Pre-tokens are never shuffled.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablero.llm.common import text_of

TOKENIZER = "byte_bpe_50k.json"
# How byte-level BPE cuts a text before merging.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_FREQUENT = r" ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
_GROUPS = 64  # sketches are merged in so many groups before the last merge
_CACHED = 300_000  # pre-tokens that a worker remembers, of at most _SHORT characters each
_SHORT = 48
_LONG_TEXT = 1 << 20  # the pre-tokens of longer texts are not listed all at once


def frequent_pre_tokens(docs: DataFrame, text: str = "text", count: int = 10_000) -> list[str]:
    """About the ``count`` most frequent pre-tokens of all texts, from sketches of fixed size.

    Each task sketches its own texts. Only sketches travel, first within groups of tasks.
    """
    kept = 4 * count
    words = docs.select(F.explode(F.regexp_extract_all(text_of(text), F.lit(_FREQUENT), F.lit(0))).alias("word"))
    groups = words.groupBy(F.spark_partition_id() % _GROUPS).agg(F.expr(f"approx_top_k_accumulate(word, {kept})").alias("sketch"))
    # Grouped by a constant, as Spark cannot combine no sketches at all.
    top = groups.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {kept}), {count})").alias("top"))
    return [row["item"] for found in top.collect() for row in found["top"]]


class _Lengths(dict):
    """Tokens per pre-token: the frequent ones for good, others encoded when they first occur."""

    def __init__(self, tokenizer: str, frequent: dict[str, int]):
        super().__init__(frequent)
        self.frequent = frequent
        self.library = Tokenizer.from_str(tokenizer)
        specials = sorted((t["content"] for t in json.loads(tokenizer)["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, specials)) or "(?!)")
        self.pre_tokens = regex.compile(PRE_TOKEN)

    def __missing__(self, word: str) -> int:
        length = self.encoded(word)
        if len(word) <= _SHORT:
            if len(self) >= len(self.frequent) + _CACHED:
                self.clear()
                self.update(self.frequent)
            self[word] = length
        return length

    def encoded(self, text: str) -> int:
        return len(self.library.encode(text, add_special_tokens=False).ids)

    def count(self, text: str) -> int:
        """The tokens of a whole text; special strings in it are one token each."""
        # Libraries may disagree on the class of characters that Unicode has added since.
        if not text.isascii() and "Cn" in map(unicodedata.category, set(text)):
            return self.encoded(text)
        total = 0
        for i, part in enumerate(self.special.split(text)):
            words = self.pre_tokens.findall(part) if len(part) < _LONG_TEXT else (m[0] for m in self.pre_tokens.finditer(part))
            total += sum(map(self.__getitem__, words)) + (i > 0)
        return total


def count_tokens(
    docs: DataFrame, path: str | None = None, text: str = "text", name: str = "n_tokens", frequent: int = 10_000
) -> DataFrame:
    """``docs`` with the number of tokens of each whole text in column ``name``.

    ``path`` names the tokenizer's JSON file; by default it is in the folder that TOKENIZER_DIR names.
    Counts equal those of the tokenizers library without added start, end or padding tokens. A null
    text counts as empty and has 0. Repeated rows are counted each by itself, an empty table stays
    empty, and other columns stay as they are, but for an input column called ``name``, which the
    counts replace.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        tokenizer = file.read()
    parts = json.loads(tokenizer)
    cut = parts["pre_tokenizer"] or {}
    plain = not any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in parts["added_tokens"])
    if parts["normalizer"] or cut.get("type") != "ByteLevel" or cut["add_prefix_space"] or not cut["use_regex"] or not plain:
        raise ValueError("the tokenizer must be byte-level BPE without a normalizer or a blank put in front")
    library = Tokenizer.from_str(tokenizer)
    words = frequent_pre_tokens(docs, text, frequent)
    lengths = {w: len(library.encode(w, add_special_tokens=False).ids) for w in words if len(w) <= _SHORT}
    shared = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer, "frequent": lengths})

    @F.arrow_udf("bigint")
    def tokens(texts: pa.Array) -> pa.Array:
        known = shared.value
        if "lengths" not in known:  # a worker keeps the broadcast value, and so its table, from task to task
            known["lengths"] = _Lengths(known["tokenizer"], known["frequent"])
        return pa.array([known["lengths"].count(value.as_py()) for value in texts], pa.int64())

    return docs.withColumn(name, tokens(text_of(text)))
