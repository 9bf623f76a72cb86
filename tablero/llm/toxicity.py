"""Toxicity scores for texts that hide their insults.

Writers dodge word filters with look-alike characters (``1d10t``), spacing (``i d i o t``) and
repetition (``idiooot``). Each suspicious string is read as the output of a noisy channel: every
character spans a few readings, and a Viterbi search picks the likeliest string under a letter
trigram model of the whole corpus. Original and restored words are then scored together.

Scores come from markers: word beginnings, or whole words, that labelled toxic documents share and
clean ones lack.
"""

from __future__ import annotations

import heapq
import itertools
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablero.llm.common import text_of

# Characters that stand in for letters, with the letters they resemble.
LOOK_ALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l", "(": "c",
}

# The model's symbols: 0 for anything but a letter, then a-z, the Latin-1 small letters and the rest.
SYMBOLS = 64
_OTHER_LETTER = SYMBOLS - 1
_GRAMS = SYMBOLS**3
_BLOCK = 1 << 20

# Log-probabilities of the channel: reading a look-alike, leaving one out, halving a double letter.
_READ, _SKIP, _HALVE = -0.5, -20.0, -2.0
_CACHE = 1_000_000

# Letters in the beginnings of words that can be markers.
SHORTEST, LONGEST = 3, 12

# How many times likelier a marker is in toxic documents than in clean ones, if any clean one has it.
LIFT = 200

_LETTERS = re.compile(r"[^\W\d_]+")
_RUN = re.compile(r"(.)\1\1")
_DOUBLES = re.compile(r"(.)\1")
_SPACED = re.compile(r"(?<!\S)\S(?:[^\S\n]\S){3,}(?!\S)")


def _symbol_table() -> np.ndarray:
    table = np.zeros(0x110000, np.uint8)
    for point in range(128, 0x3000):
        table[point] = _OTHER_LETTER * chr(point).isalpha()
    table[0x3000:] = _OTHER_LETTER
    for i in range(26):
        table[ord("a") + i] = 1 + i
    for i, point in enumerate(p for p in range(0xDF, 0x100) if p != 0xF7):
        table[point] = 27 + i
    return table


def letter_trigrams(texts: Iterable[str]) -> np.ndarray:
    """Counts of successive symbol triples in the lower-cased texts, by packed triple."""
    table, counts = _symbol_table(), np.zeros(_GRAMS, np.int64)

    def add(part: str) -> None:
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        s = table[codes].astype(np.int32)
        counts.__iadd__(np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=_GRAMS))

    waiting, size = [], 0
    for text in texts:
        for at in range(0, len(text), _BLOCK):  # blocks overlap by two, so no triple is lost
            waiting.append(text[at : at + _BLOCK + 2].lower())
            size += len(waiting[-1])
            if size >= _BLOCK:
                add("  " + "  ".join(waiting) + "  ")
                waiting, size = [], 0
    if waiting:
        add("  " + "  ".join(waiting) + "  ")
    return counts


def letter_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log-probabilities of each symbol after two others, from all of ``docs``.

    Every task sends its counts of at most 64 x 64 x 64 triples, so the model's size is fixed.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = letter_trigrams(t for b in batches for t in b.column(0).to_pylist())
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["gram", "n"])

    parts = docs.select(text_of(text).alias("t")).mapInArrow(count, "gram bigint, n bigint")
    counts = np.zeros(_GRAMS)
    for row in parts.groupBy("gram").agg(F.sum("n").alias("n")).collect():
        counts[row["gram"]] = row["n"]
    return log_model(counts)


def log_model(counts: np.ndarray) -> np.ndarray:
    pairs = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS).astype(float) + 0.05
    return np.log(pairs / pairs.sum(axis=2, keepdims=True)).astype(np.float32).ravel()


def restore(noisy: str, model: np.ndarray, symbols: np.ndarray | None = None) -> str:
    """The likeliest plain reading of a lower-case string: a Viterbi search over its character lattice."""
    symbols = _symbol_table() if symbols is None else symbols
    best = {(0, 0): (0.0, "")}
    for char, run in itertools.groupby(noisy):
        n = len(list(run))
        if char in LOOK_ALIKES:
            edges = [(letter * k, _READ) for letter in LOOK_ALIKES[char] for k in {1, min(n, 2)}] + [("", _SKIP)]
        elif char.isalpha():
            edges = [(char, _HALVE if n == 2 else 0.0)] + [(char * 2, 0.0)] * (n > 1) if n > 1 else [(char, 0.0)]
        else:
            edges = [("", 0.0)]
        step: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, prefix) in best.items():
            for letters, cost in edges:
                x, y, total = a, b, score + cost
                for letter in letters:
                    z = int(symbols[ord(letter)])
                    total += float(model[(x * SYMBOLS + y) * SYMBOLS + z])
                    x, y = y, z
                if (x, y) not in step or total > step[x, y][0]:
                    step[x, y] = (total, prefix + letters)
        best = step
    ended = [(score + float(model[(a * SYMBOLS + b) * SYMBOLS]), word) for (a, b), (score, word) in best.items()]
    return max(ended)[1]


def suspicious(word: str) -> bool:
    """Whether a lower-case string without outer marks may hide a word."""
    if word.isalpha():
        return bool(_RUN.search(word)) or len(_DOUBLES.findall(word)) >= 3
    return sum(map(str.isalpha, word)) * 3 >= len(word)


def features(word: str) -> list[str]:
    """The word's beginnings, and the whole word marked by a final blank."""
    return [word[:n] for n in range(SHORTEST, min(LONGEST, len(word)) + 1)] + [word + " "]


def _features_of(words: list[str], size: int) -> set[str]:
    """The beginnings of ``size`` letters among ``words``, or for 0 the marked whole words."""
    return {w[:size] for w in words if len(w) >= size} if size else {w + " " for w in words}


def without_copies(docs: list[list[str]], sketch: int = 8) -> list[list[str]]:
    """``docs`` (lists of distinct words) without those that share most words with an earlier one.

    Documents are compared by the ``sketch`` smallest hashes of their words.
    """
    having, kept = defaultdict(list), []
    for words in docs:
        least = heapq.nsmallest(sketch, (xxhash.xxh32_intdigest(w.encode("utf-8", "surrogatepass")) for w in words))
        shared = Counter(i for h in least for i in having[h])
        if max(shared.values(), default=0) <= 0.6 * len(least):
            for h in least:
                having[h].append(len(kept))
            kept.append(words)
    return kept


def learn_markers(toxic: list[list[str]], clean: list[list[str]], share: float, support: int = 3) -> dict[str, float]:
    """Markers with the probability that a document having one is toxic.

    ``toxic`` and ``clean`` hold each document's distinct words, ``share`` is the share of toxic
    documents. A marker is (almost) absent from clean documents, and either so frequent in toxic ones
    that chance cannot explain it, or found in at least ``support`` that have no other marker. Of
    the beginnings that mark the same documents the longest is kept. Near copies count once, as
    words that merely accompany an insult in them would look like markers too.
    """
    toxic, clean = without_copies(toxic), without_copies(clean)
    luck = math.log(len(toxic) / (len(toxic) + len(clean) + 1)) if toxic else 0.0
    found: dict[str, set[int]] = {}
    chance, tested = {}, 1
    for size in [*range(SHORTEST, LONGEST + 1), 0]:  # one length at a time keeps few strings in memory
        count = Counter(f for words in toxic for f in _features_of(words, size))
        tested += len(count)
        count = {f: n for f, n in count.items() if n >= support}
        seen = Counter(f for words in clean for f in _features_of(words, size) if f in count)
        for f, n in count.items():
            lift = n / len(toxic) * (len(clean) + 1) / (seen[f] + 0.5)
            if not seen[f] or lift >= LIFT:
                chance[f], found[f] = share * lift / (share * lift + 1 - share), set()
        for i, words in enumerate(toxic):
            for f in _features_of(words, size):
                if f in found:
                    found[f].add(i)
    markers, explained = {}, set()
    related = lambda f: any(f.startswith(m) or m.startswith(f.rstrip()) for m in markers)
    order = sorted(chance, key=lambda f: (-len(found[f]), f.endswith(" "), -len(f), f))
    for f in order:
        if len(found[f]) * luck < math.log(0.01 / tested) and not related(f):
            markers[f] = chance[f]
            explained |= found[f]
    queue = [(-len(found[f]), i) for i, f in enumerate(order) if f not in markers]
    heapq.heapify(queue)
    while queue:
        promised, i = heapq.heappop(queue)
        left = len(found[order[i]] - explained)
        if left < support:
            continue
        if left < -promised:
            heapq.heappush(queue, (-left, i))
            continue
        markers[order[i]] = chance[order[i]]
        explained |= found[order[i]]
    return markers


class Scorer:
    """Scores texts by the markers among their words and restored words."""

    def __init__(self, markers: dict[str, float], model: np.ndarray):
        self.markers, self.model, self.symbols = markers, model, _symbol_table()
        self.known: dict[str, tuple[str, ...]] = {}

    def marks(self, token: str) -> tuple[str, ...]:
        """Markers of one lower-case string between blanks."""
        words = _LETTERS.findall(token)
        core = token.strip(".,;:?\"'()[]{}*#%&<>=-_/\\~^`!|")
        if core and suspicious(core):
            words.append(restore(core, self.model, self.symbols))
            if token[0] in LOOK_ALIKES and token[0] != core[0]:
                words.append(restore(token[: token.index(core) + len(core)], self.model, self.symbols))
        return tuple({f for w in words for f in features(w) if f in self.markers})

    def score(self, text: str) -> float:
        lower = text.lower()
        known, hits = self.known, set()
        tokens = set(lower.split())
        tokens.update(re.sub(r"\s", "", m) + "." for m in _SPACED.findall(lower))
        for token in tokens:
            marks = known.get(token)
            if marks is None:
                if len(known) >= _CACHE:
                    known.clear()
                marks = known[token] = self.marks(token)
            if marks:
                hits.update(marks)
        return 1.0 - math.prod(1.0 - self.markers[m] for m in sorted(hits))


def fit(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = 2000) -> Scorer:
    """A scorer for ``docs``, from the corpus and ``labels`` (id, 0 or 1; null labels are passed over).

    The letter model counts all documents. Markers are learned from at most ``sample`` labelled
    documents of either class, those with the smallest hashes of their ids. Without toxic examples
    every score is 0.
    """
    marked = labels.filter(F.col(label).isin(0, 1)).select(F.col(id).alias("_id"), F.col(label).alias("_y"))
    sizes = {r["_y"]: r["count"] for r in marked.groupBy("_y").count().collect()}
    chosen = [marked.filter(F.col("_y") == y).orderBy(F.xxhash64("_id"), "_id").limit(sample) for y in (0, 1)]
    known = F.broadcast(chosen[0].unionByName(chosen[1]))
    words = F.array_distinct(F.split(F.lower(text_of(text)), r"[^\p{L}]+"))
    examples = docs.join(known, docs[id] == F.col("_id")).select("_y", words.alias("words")).collect()
    by_class = {y: [[w for w in r["words"] if w] for r in examples if r["_y"] == y] for y in (0, 1)}
    share = sizes.get(1, 0) / max(1, sum(sizes.values()))
    markers = learn_markers(by_class[1], by_class[0], share) if by_class[1] else {}
    return Scorer(markers, letter_model(docs, text))


def with_toxicity(docs: DataFrame, scorer: Scorer, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with a toxicity score from 0 to 1 for each whole text; null and empty texts score 0."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([scorer.score(t) for t in texts], dtype="float64")

    return docs.withColumn(name, score(text_of(text)))


def drop_toxic(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", limit: float = 0.7) -> DataFrame:
    """``docs`` without those whose score reaches ``limit``; all columns stay."""
    scored = with_toxicity(docs, fit(docs, labels, id, text), text, "_toxicity")
    return scored.filter(F.col("_toxicity") < limit).drop("_toxicity")
