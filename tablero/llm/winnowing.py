"""Winnowing fingerprints of documents.

Every run of ``gram`` characters is hashed, and of every ``window`` successive hashes the smallest is
selected, the rightmost one on ties. Two texts that share a passage of at least
``gram + window - 1`` characters therefore share a selected hash, wherever the passage stands, and
nothing shorter than ``gram`` characters ever matches. Positions are kept, so a match can be located.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablero.llm.common import text_of

GRAM, WINDOW = 16, 49
_BLOCK = 1 << 20


def _gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """32-bit hashes of all runs of ``gram`` code points.

    The polynomial over a run is put together from runs of 1, 2, 4, ... characters, so the cost per
    character grows with the logarithm of the run's length.
    """
    base, power = np.uint64(0x9E3779B97F4A7C15), codes.astype(np.uint64) + np.uint64(1)
    length, total, done = 1, None, 0
    factor = base
    while length <= gram:
        if gram & length:
            if total is None:
                total = power
            else:  # total covers ``done`` characters, followed by ``length`` more
                size = len(power) - done
                total = total[:size] * factor + power[done:]
            done += length
        if 2 * length <= gram:
            power = power[:-length] * factor + power[length:]
            factor = factor * factor
        length *= 2
    total = (total ^ (total >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return total >> np.uint64(32)


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The selected hashes and their positions (code points), in text order.

    A text shorter than ``gram`` has one hash, that of the whole text; an empty text has none.
    Memory stays bounded for texts of any length: they are read in overlapping blocks.
    """
    if not text:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes, places = [], []
    with np.errstate(over="ignore"):
        for start in range(0, len(text), _BLOCK):
            part = text[start : start + _BLOCK + gram + window - 2]
            codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
            if start and len(codes) < gram + window - 1:
                break  # the block before has seen every window
            grams = _gram_hashes(codes, min(gram, len(codes)))
            # The smallest key has the smallest hash and, among equal hashes, the largest position.
            keys = (grams << np.uint64(32)) | (np.uint64(0xFFFFFFFF) - np.arange(len(grams), dtype=np.uint64))
            width, reach = min(window, len(keys)), 1
            least = keys
            while 2 * reach <= width:
                least = np.minimum(least[:-reach], least[reach:])
                reach *= 2
            if reach < width:
                least = np.minimum(least[: len(keys) - width + 1], least[width - reach :])
            chosen = least[np.concatenate(([True], least[1:] != least[:-1]))]
            hashes.append(chosen >> np.uint64(32))
            places.append((np.uint64(0xFFFFFFFF) - (chosen & np.uint64(0xFFFFFFFF))).astype(np.int64) + start)
    found, at = np.concatenate(hashes), np.concatenate(places)
    if len(hashes) > 1:
        first = np.concatenate(([True], at[1:] != at[:-1]))
        found, at = found[first], at[first]
    return found, at


def encode(hashes: np.ndarray, places: np.ndarray) -> str:
    """The fingerprint as text: for each selected hash 8 hex digits, then its position in 8 more."""
    return ((hashes << np.uint64(32)) | places.astype(np.uint64)).astype(">u8").tobytes().hex()


def decode(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of a fingerprint made by :func:`encode`."""
    packed = np.frombuffer(bytes.fromhex(fingerprint), ">u8").astype(np.uint64)
    return packed >> np.uint64(32), (packed & np.uint64(0xFFFFFFFF)).astype(np.int64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared distinct hashes over all distinct hashes; two empty fingerprints are alike."""
    a, b = np.unique(a), np.unique(b)
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared) if len(a) or len(b) else 1.0


def with_fingerprints(
    docs: DataFrame, text: str = "text", others: dict[str, str] | None = None, gram: int = GRAM, window: int = WINDOW
) -> DataFrame:
    """``docs`` with ``fingerprint``, and for each further text column how alike it is.

    ``others`` maps text columns to short names: for ``{"draft": "draft"}`` the result also has
    ``draft_fingerprint`` and ``near_draft`` (0 to 1). Null texts count as empty ones, whose
    fingerprint is the empty string.
    """
    others = others or {}
    fields = ["fingerprint string"] + [f"f{i} string, n{i} double" for i in range(len(others))]

    @F.pandas_udf(", ".join(fields))
    def prints(*columns: pd.Series) -> pd.DataFrame:
        rows = []
        for texts in zip(*columns):
            own = winnow(texts[0], gram, window)
            row = [encode(*own)]
            for text in texts[1:]:
                other = winnow(text, gram, window)
                row += [encode(*other), likeness(own[0], other[0])]
            rows.append(row)
        return pd.DataFrame(rows, columns=["fingerprint"] + [f"{k}{i}" for i in range(len(others)) for k in "fn"])

    found = docs.withColumn("_prints", prints(*[text_of(c) for c in [text, *others]]))
    out = {"fingerprint": F.col("_prints.fingerprint")}
    for i, name in enumerate(others.values()):
        out |= {f"{name}_fingerprint": F.col(f"_prints.f{i}"), f"near_{name}": F.col(f"_prints.n{i}")}
    return found.withColumns(out).drop("_prints")
