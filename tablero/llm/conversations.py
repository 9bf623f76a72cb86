"""Repair of chat conversations at the lowest cost.

A repaired conversation is empty or has an optional system turn and then pairs of a user and an
assistant turn. What the rest of a conversation costs depends only on its remaining turns' roles and
faults and on who may speak next. Conversations that end alike therefore share the nodes of one
automaton, built from the end, and each node is solved once for every grammar state.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLANKS = " \t\n\x0b\f\r"
_PREFIX = 64  # turns from the end that place a conversation in a range
_BATCH = 4096

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
_REROLE_COST, _DELETE_COST, _INSERT_COST, _TRUNCATED_COST = 1, 2, 5, 5
# Grammar states: nothing said yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
_STATE = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_MAY_FOLLOW = {START: "su", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
_SUPPLIED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # whom a changed or inserted turn becomes
_ROLE = {USER: "user", ASSISTANT: "assistant"}

# Signature letters: the role's initial (o: any other role), upper case if truncated; x: must go.
_MUST_GO = "x"


def _cheapest_from(turn: str, after: list[tuple]) -> list[tuple]:
    """For each grammar state (cost, edits) before ``turn``, given those after it.

    Edits are linked: a letter and the edits that follow. Of equal costs the first letter by ASCII wins;
    in one state a letter can only lead to one other state, so no two edits of one letter compete.
    """
    best = []
    for state in range(4):
        cost, rest = after[state]
        found = (cost + _DELETE_COST, DELETE, rest)
        if turn != _MUST_GO:
            extra, role = (_TRUNCATED_COST if turn.isupper() else 0), turn.lower()
            cost, rest = after[_SUPPLIED[state]]
            found = min(found, (cost + _REROLE_COST + extra, REROLE, rest), key=itemgetter(0, 1))
            if role in _MAY_FOLLOW[state]:
                cost, rest = after[_STATE[role]]
                found = min(found, (cost + extra, KEEP, rest), key=itemgetter(0, 1))
        best.append(found)
    return _with_insertions(best)


def _with_insertions(best: list[tuple]) -> list[tuple]:
    """(cost, edits) per state once a turn may also be inserted first; ``best`` has (cost, letter, edits after it)."""

    def inserted(cost: float, edits: tuple | None) -> tuple:
        return cost + _INSERT_COST, INSERT, edits

    def solved(option: tuple) -> tuple:
        return option[0], option[1:] if option[1] else None

    cheaper = lambda a, b: solved(min(a, b, key=itemgetter(0, 1)))
    # Inserting both a user and an assistant turn leads back to the same state, so it never pays.
    user = cheaper(best[USER], inserted(*solved(best[ASSISTANT])))
    assistant = cheaper(best[ASSISTANT], inserted(*solved(best[USER])))
    return [cheaper(best[START], inserted(*user)), cheaper(best[SYSTEM], inserted(*user)), user, assistant]


_NEVER = float("inf"), "", None
_END = _with_insertions([(0, "", None), _NEVER, _NEVER, (0, "", None)])


def _letters(edits: tuple | None) -> Iterator[str]:
    while edits:
        yield edits[0]
        edits = edits[1]


class Automaton:
    """Solves signatures given from their last turn to the first, in sorted order.

    Neighbours in that order share their ends, so the nodes of the last signature's path are all that
    has to be kept, and no node is solved twice.
    """

    def __init__(self):
        self.signature, self.path = "", [_END]

    def solve(self, signature: str) -> tuple[int, str]:
        """The lowest cost and the edits, first turn first."""
        if signature != self.signature:
            shared = 0
            for a, b in zip(signature, self.signature):
                if a != b:
                    break
                shared += 1
            del self.path[shared + 1 :]
            for turn in signature[shared:]:
                self.path.append(_cheapest_from(turn, self.path[-1]))
            self.signature = signature
        cost, edits = self.path[-1][START]
        return cost, "".join(_letters(edits))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = _BATCH) -> Iterator[pa.RecordBatch]:
    waiting = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*waiting), schema.types)], schema=schema)
            waiting = []
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*waiting), schema.types)], schema=schema)


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal"]
_FOUND = pa.schema([("conv", pa.int64()), *[(c, pa.int64()) for c in _COUNTS], ("ending", pa.string())])
_SOLVED = pa.schema([("conv", pa.int64()), *[(c, pa.int64()) for c in _COUNTS], ("cost", pa.int64()), ("audit", pa.string())])
_REPAIRED = pa.schema([("conv", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])
_DIGEST = pa.schema([("conv", pa.int64()), ("sha256", pa.string())])


def _inspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and signature of each conversation, whose turns come together and in order."""

    def found() -> Iterator[tuple]:
        for conv, turns in groupby(_rows(batches), itemgetter(0)):
            count, seen, letters, before = dict.fromkeys(_COUNTS, 0), set(), [], None
            first = last = None
            distinct = 0
            for _, turn, role, mark, blank, closed in turns:
                if turn is not None:
                    first, distinct, last = turn if first is None else first, distinct + (turn != last), turn
                initial = role[:1]
                if before is not None and before + initial not in ("su", "ua", "au"):
                    count["illegal"] += 1
                before = initial
                fault = "blank" if blank else "duplicate" if (role, mark) in seen else None if closed else "truncated"
                seen.add((role, mark))
                letter = initial if initial in _STATE else "o"
                if fault:
                    count[fault] += 1
                    letter = letter.upper() if fault == "truncated" else _MUST_GO
                letters.append(letter)
            count["gaps"] = last - first + 1 - distinct if distinct else 0
            yield conv, *count.values(), "".join(reversed(letters))

    return _batches(found(), _FOUND)


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = Automaton()
    return _batches(((*row[:-1], *automaton.solve(row[-1])) for row in _rows(batches)), _SOLVED)


def _columns(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'bigint'}" for f in schema)


def _turns(rows: DataFrame, id: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns under fixed names; equal turn numbers are ordered by role and by a hash of the text."""
    said = F.coalesce(F.col(text), F.lit(""))
    return rows.select(
        F.col(id).cast("bigint").alias("conv"), F.col(turn).cast("bigint").alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.xxhash64(said).alias("mark"), said.alias("text"),
    )


def find_edits(rows: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Per conversation its faults and the cheapest edits that repair it.

    Turns are taken by ``turn``, nulls first. Returns ``id``; ``gaps``, the turn numbers missing between the
    least and the largest; the turns that are ``blank``, else ``duplicate`` (role and text said before), else
    ``truncated`` (not ending in ``.``, ``!`` or ``?``); ``illegal``, neighbours whose roles may not follow each
    other; ``cost``; and ``audit``, one letter an edit. Keeping a turn (K) costs 0, giving it the role that is
    due (R) 1, deleting it (D) 2 and inserting an empty turn (I) 5. Blank and duplicate turns must go, and a
    truncated one that stays costs 5 more. Of equally cheap audits the first in ASCII order is given.

    A null text is blank, and a null role is none of the known ones. Rows without an id form one
    conversation. An empty table gives no rows, and other columns are not read. Texts are not shuffled.
    """
    bare = F.btrim("text", F.lit(_BLANKS))
    small = _turns(rows, id, turn, role, text).select(
        "conv", "turn", "role", "mark", (bare == "").alias("blank"), F.right(bare, F.lit(1)).isin(".", "!", "?").alias("closed")
    )
    together = small.repartition("conv").sortWithinPartitions("conv", F.col("turn").asc_nulls_first(), "role", "mark")
    found = together.mapInArrow(_inspect, _columns(_FOUND))
    # A common ending is cut further by the conversations' ids.
    ranged = found.repartitionByRange(F.left("ending", F.lit(_PREFIX)), "conv").sortWithinPartitions("ending")
    return ranged.mapInArrow(_solve, _columns(_SOLVED)).withColumnRenamed("conv", id)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def repaired() -> Iterator[tuple]:
        for conv, turns in groupby(_rows(batches), itemgetter(0)):
            audit, state, position = next(turns)[2], START, 0
            for edit in audit:
                _, role, text = (None, "", "") if edit == INSERT else next(turns)
                if edit == DELETE:
                    continue
                state = _STATE[role[:1]] if edit == KEEP else _SUPPLIED[state]
                yield conv, position, role if edit == KEEP else _ROLE[state], text
                position += 1

    return _batches(repaired(), _REPAIRED, 512)


def apply_edits(
    rows: DataFrame, edits: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The repaired turns: ``id``, ``position`` from 0, ``role`` and ``text``.

    ``edits`` comes from :func:`find_edits` over the same rows. A conversation's turns lie together and in order
    in one partition of the result; a conversation left empty has none.
    """
    turns = _turns(rows, id, turn, role, text)
    audits = edits.select(F.col(id).alias("conv"), F.lit(None).cast("bigint").alias("turn"), F.lit("").alias("role"), F.lit(0).cast("bigint").alias("mark"), F.col("audit").alias("text"))
    both = audits.withColumn("said", F.lit(False)).unionByName(turns.withColumn("said", F.lit(True)))
    together = both.repartition("conv").sortWithinPartitions("conv", "said", F.col("turn").asc_nulls_first(), "role", "mark")
    return together.select("conv", "role", "text").mapInArrow(_apply, _columns(_REPAIRED)).withColumnRenamed("conv", id)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digests() -> Iterator[tuple]:
        for conv, turns in groupby(_rows(batches), itemgetter(0)):
            _, role, text = next(turns)
            total = hashlib.sha256(f"{role}:{text}".encode())
            for _, role, text in turns:
                total.update(f"\n{role}:{text}".encode())
            yield conv, total.hexdigest()

    return _batches(digests(), _DIGEST)


def digest(repaired: DataFrame, id: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation that :func:`apply_edits` returned, as lines of ``role:text``."""
    return repaired.select(id, "role", "text").mapInArrow(_digest, _columns(_DIGEST)).withColumnRenamed("conv", id)
