"""SentencePiece encoding and decoding over a lattice of pieces.

A word's lattice has an edge for every substring, of at most the longest piece's length, that the
piece table holds. A fold over the word's positions keeps the best path to each. The model's pieces
carry merge ranks, not probabilities, so the best path is not the one with the largest sum of scores
but the one whose neighbouring pieces would not have been merged or cut otherwise; exactly one path
to each position has that property, and it is the model's own encoding.

Each task builds the lattice of a word once, however often its documents repeat it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablero.llm.common import text_of

MODEL = "piece_bpe_32k.model"
_SPACE = "▁"  # how pieces spell a blank
_WORDS = re.compile(f"{_SPACE}*[^{_SPACE}\n]+|{_SPACE}+|\n")
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")
_CACHE = 300_000  # words that a task remembers, none longer than _LONG characters
_JOINS = 500_000  # pairs of pieces that a task remembers
_BLOCK = 1 << 20  # characters of text whose words are looked up together
_TOGETHER = 20_000  # words in one lattice
_LONG = 40  # longer words are encoded on their own
_BASE, _SEED = np.uint64(0x9E3779B97F4A7C15), np.uint64(0x51ED270B)


def _hash(text: str) -> np.uint64:
    value = np.uint64(ord(text[0])) + _SEED
    for char in text[1:]:
        value = value * _BASE + np.uint64(ord(char))
    return value


class PieceTable:
    """The pieces of a byte-pair SentencePiece model with byte fallback."""

    def __init__(self, pieces: list[str], scores: list[float]):
        self.pieces = pieces
        self.bytes = {int(m[1], 16): i for i, p in enumerate(pieces) if (m := _BYTE.fullmatch(p))}
        special = {i for i, p in enumerate(pieces) if re.fullmatch(r"<unk>|</?s>", p)} | set(self.bytes.values())
        rank = {p: -scores[i] for i, p in enumerate(pieces) if i not in special}
        self.rank = rank
        self.left, self.right = {}, {}  # by piece: its parts at either edge while it was merged, smallest first
        for i, p in enumerate(pieces):
            if i not in special and (edges := self._edges(p)):
                self.left[i], self.right[i] = edges
        self.ids = {pieces[i]: i for i in self.left}
        # The lattice also needs to know which strings only begin a piece.
        begun = {p[:n] for p in self.ids for n in range(1, len(p))}
        self.steps = dict.fromkeys(begun, -1) | self.ids
        self.longest = max(map(len, self.ids), default=1)
        with np.errstate(over="ignore"):
            self.table = pd.Index(np.array([_hash(t) for t in self.steps], np.uint64))
        self.found = np.array([*self.steps.values()], np.int64)
        self.spelled = [b"" if i in special else p.replace(_SPACE, " ").encode() for i, p in enumerate(pieces)]
        for value, i in self.bytes.items():
            self.spelled[i] = bytes([value])
        self.joins: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}

    @classmethod
    def load(cls, path: str | None = None) -> PieceTable:
        """Read a model file; by default the one in the folder that TOKENIZER_DIR names."""
        model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
        ids = range(model.vocab_size())
        return cls([model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids])

    def _edges(self, piece: str) -> tuple[list[str], list[str]] | None:
        """The growing first and last part of ``piece`` as its characters merge, or None if they never do.

        Neighbours with the best rank merge first, the leftmost of equals before the others.
        """
        parts, left, right = list(piece), [piece[0]], [piece[-1]]
        while len(parts) > 1:
            best, at = min((self.rank.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == np.inf:
                return None
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            if at == 0:
                left.append(parts[0])
            if at == len(parts) - 1:
                right.append(parts[-1])
        return left, right

    def stay_apart(self, a: int, b: int) -> bool:
        """Whether pieces ``a`` and ``b``, side by side, are how the model spells their string.

        Follows the last part of ``a`` and the first part of ``b`` as they grow. The two pieces do not
        survive if at some point the parts at the border would merge with each other first.
        """
        rank, ends, starts = self.rank, self.right[a], self.left[b]
        i = j = 0
        while True:
            grow_a = rank[ends[i + 1]] if i + 1 < len(ends) else np.inf
            grow_b = rank[starts[j + 1]] if j + 1 < len(starts) else np.inf
            across = rank.get(ends[i] + starts[j], np.inf)
            if across < grow_a and across <= grow_b:
                return False
            if grow_a == grow_b == np.inf:
                return True
            if grow_a <= grow_b:
                i += 1
            else:
                j += 1

    def encode_word(self, word: str) -> list[int]:
        """The ids of one word, with leading blanks spelled as in the pieces."""
        steps, joins, size = self.steps, self.joins, len(word)
        count = len(self.pieces)
        last = [-1] * (size + 1)  # the piece that ends at each position; -1: none, or bytes
        back = [-1] * (size + 1)
        for start in range(size):
            before, end = last[start], start + 1
            piece = steps.get(word[start:end])
            if piece is None or piece < 0 and word[start] not in self.ids:
                back[end] = start  # spelled as bytes, which nothing merges with
                continue
            while piece is not None:
                if piece >= 0 and back[end] < 0:
                    apart = True
                    if before >= 0:
                        apart = joins.get(before * count + piece)
                        if apart is None:
                            apart = joins[before * count + piece] = self.stay_apart(before, piece)
                    if apart:
                        last[end], back[end] = piece, start
                end += 1
                if end > size:
                    break
                piece = steps.get(word[start:end])
        out, end = [], size
        while end > 0:
            start = back[end]
            if last[end] < 0:
                out += [self.bytes[b] for b in reversed(word[start:end].encode("utf-8", "surrogatepass"))]
            else:
                out.append(last[end])
            end = start
        return out[::-1]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of many words, each as 32-bit integers, from one lattice over all their characters.

        Substrings are spread out length by length, as long as they begin a piece, and matched with
        the piece table. The fold then passes over the words' positions, all words at a time.
        """
        sizes = np.array([len(w) for w in words])
        codes = np.frombuffer("\0".join(["", *words, ""]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        first = np.cumsum(np.concatenate(([1], sizes[:-1] + 1)))  # character k of a word lies between nodes k and k + 1
        place = np.arange(len(codes)) - np.repeat(np.concatenate(([0], first)), np.concatenate(([1], sizes + 1)))
        starts, hashes, edges = np.flatnonzero(codes), np.zeros(len(codes), np.uint64), []
        for length in range(1, self.longest + 1):
            hashes = hashes[: len(starts)] * _BASE + codes[starts + length - 1] if length > 1 else codes[starts] + _SEED
            match = self.table.get_indexer(hashes)
            starts, hashes, match = starts[match >= 0], hashes[match >= 0], match[match >= 0]
            piece = self.found[match]
            whole = piece >= 0
            edges.append(np.stack([place[starts[whole]], starts[whole], starts[whole] + length, piece[whole]]).astype(np.int32))
        edges = np.concatenate(edges, axis=1)
        edges = edges[:, np.argsort(edges[0], kind="stable")]
        last, back = np.full(len(codes) + 1, -1), np.full(len(codes) + 1, -1)
        if len(self.joins) >= _JOINS:
            self.joins.clear()
        joins, count = self.joins, len(self.pieces)
        bounds = np.searchsorted(edges[0], np.arange(sizes.max() + 1))
        for a, b in zip(bounds, bounds[1:]):
            _, start, end, piece = edges[:, a:b]
            before = last[start]
            which, pairs = pd.factorize(np.where(before < 0, -1, before * count + piece))
            apart = [k < 0 or joins.get(k) for k in pairs.tolist()]
            for i in [i for i, known in enumerate(apart) if known is None]:
                apart[i] = joins[int(pairs[i])] = self.stay_apart(*divmod(int(pairs[i]), count))
            good = np.array(apart, bool)[which] & (back[end] < 0)
            last[end[good]], back[end[good]] = piece[good], start[good]
        path, at = np.zeros(len(codes) + 1, bool), first + sizes
        while len(at):
            path[at] = True
            at = back[at]
            at = at[place[at] > 0]
        ids = last[path].astype(np.int32).tobytes()
        ends = np.cumsum(path)[first + sizes] * 4
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of whole texts as 32-bit integers, text by text; an empty text has none.

        Only a block of texts is held at a time, however many there are.
        """
        waiting: list[list[str]] = []
        size = 0
        for text in texts:
            waiting.append(_WORDS.findall(_SPACE + text.replace(" ", _SPACE)) if text else [])
            size += len(text)
            if size >= _BLOCK:
                yield from self._encode_block(waiting)
                waiting, size = [], 0
        yield from self._encode_block(waiting)

    def _encode_block(self, texts: list[list[str]]) -> Iterator[bytes]:
        self._learn({w for words in texts for w in words})
        for words in texts:
            yield b"".join(map(self.known.__getitem__, words))

    def _learn(self, words: set[str]) -> None:
        if len(self.known) >= _CACHE:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        unknown = "".join(c for c in set().union(*new) if c not in self.ids)
        spelled = re.compile(f"[{re.escape(unknown)}]").search if unknown else lambda word: None
        plain = [w for w in new if len(w) <= _LONG and not spelled(w)]
        for at in range(0, len(plain), _TOGETHER):
            some = plain[at : at + _TOGETHER]
            self.known.update(zip(some, self.encode_words(some)))
        for word in new:
            if word not in self.known:
                self.known[word] = np.array(self.encode_word(word), np.int32).tobytes()

    def decode(self, ids: list[int]) -> str:
        """The text that ``ids`` spell, without the blank that encoding puts in front."""
        text = b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def encode(docs: DataFrame, table: PieceTable, text: str = "text", name: str = "pieces") -> DataFrame:
    """``docs`` with the ids of each whole text as an array; null and empty texts have an empty one."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        packed, ends = bytearray(), [0]
        for found in table.encode(text.as_py() for text in texts):
            packed += found
            ends.append(len(packed) // 4)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(packed, np.int32)))

    return docs.withColumn(name, ids(text_of(text)))


def decode(docs: DataFrame, table: PieceTable, pieces: str = "pieces", name: str = "text") -> DataFrame:
    """``docs`` with the text that the ids in ``pieces`` spell; a null array gives an empty text.

    This undoes :func:`encode` for every text without U+2581, which pieces use for the blank. It is a plain
    Spark expression that looks ids up in a constant list, so tasks need no Python process for it.
    """
    spelled = F.split(F.lit(",".join(p.hex() for p in table.spelled)), ",")
    parts = F.transform(F.coalesce(pieces, F.array().cast("array<int>")), lambda i: F.unhex(F.element_at(spelled, i + 1)).cast("string"))
    written = docs.withColumn(name, F.make_valid_utf8(F.array_join(parts, "")))
    return written.withColumn(name, F.when(F.startswith(name, F.lit(" ")), F.substring(name, 2, 2**31 - 1)).otherwise(F.col(name)))
