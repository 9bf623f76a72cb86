"""Repaired conversations against a plain search over all edits."""

import hashlib
import heapq
import random
import re

from tablero.llm import conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, cost string"


def cheapest(turns):
    """(cost, audit, repaired turns) by trying edits in order of cost, then of letters."""
    waiting, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, out = heapq.heappop(waiting)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, out
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        options = [(5, "I", at, r, "") for r in ("user", "assistant")]
        if at < len(turns):
            role, text, fault = turns[at]
            options.append((2, "D", at + 1, "", None))
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                options += [(more, "K", at + 1, role, text), (more + 1, "R", at + 1, "user", text), (more + 1, "R", at + 1, "assistant", text)]
        for price, letter, then, role, text in options:
            new = roles + role[:1]
            if text is None or (role and re.fullmatch("s?(ua)*u?", new)):
                said = out if text is None else (*out, (role, text))
                heapq.heappush(waiting, (cost + price, audit + letter, then, new, said))


def expected(turns):
    """All result columns for one conversation's (turn, role, text) rows in order."""
    numbers = [t for t, _, _ in turns if t is not None]
    faults, seen = [], set()
    for _, role, text in turns:
        bare = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, out = cheapest([(r, x, f) for (_, r, x), f in zip(turns, faults)])
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit), out


def test_edits_match_a_search_over_all_repairs(spark):
    pick = random.Random(5)
    talks = {0: [(1, "user", "Alone.")], 1: [(1, "system", "Be kind.")], 2: [(None, "user", "A.")], 3: [(4, "tool", "Made up.")]}
    for conv in range(4, 160):  # made-up chats with every kind of fault
        numbers = sorted(pick.sample(range(12), pick.randint(1, 9)))
        talks[conv] = [
            (n, pick.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), pick.choice(["Yes.", "No!", "cut o", " \t", "", f"{n}? ", "🙂."]))
            for n in numbers
        ]
    rows = [(c, t, r, x, "clash") for c, turns in talks.items() for t, r, x in turns]
    pick.shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    edits = conversations.find_edits(table)
    repaired = conversations.apply_edits(table, edits)
    digests = {r["conv_id"]: r["sha256"] for r in conversations.digest(repaired).collect()}
    said = {}
    for r in repaired.orderBy("conv_id", "position").collect():
        said.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    found = {r["conv_id"]: tuple(r)[1:] for r in edits.collect()}
    assert found.keys() == talks.keys()
    for conv, turns in talks.items():
        counts, out = expected(turns)
        assert found[conv] == counts, turns
        assert said.get(conv, []) == list(out)
        assert digests.get(conv) == (hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest() if out else None)


def test_nulls_ties_and_empty_tables(spark):
    rows = [(1, None, None, "No role.", ""), (1, None, "user", None, ""), (1, 2, "user", "Hi.", ""), (1, 2, "user", "Hi.", ""), (None, 1, "user", "Who?", "")]
    found = {r["conv_id"]: tuple(r)[1:] for r in conversations.find_edits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: (0, 1, 1, 0, 3, 6, "RDRD"), None: (0, 0, 0, 0, 0, 2, "D")}
    empty = spark.createDataFrame([], SCHEMA)
    assert conversations.apply_edits(empty, conversations.find_edits(empty)).count() == 0


def test_a_very_long_conversation_is_solved_in_one_pass():
    automaton = conversations.Automaton()
    assert automaton.solve("au" * 50_000) == (0, "K" * 100_000)
    assert automaton.solve("au" * 50_000 + "s") == (0, "K" * 100_001)
