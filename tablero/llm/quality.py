"""Document quality from rules that vote, weighed by weak supervision.

Each rule looks at one measure of a text and votes good or bad, or abstains. Nobody says which rules
are right: expectation-maximisation estimates every rule's accuracy from how the votes of all
documents agree, and a document's posterior probability of being good replaces a filter that all
rules must pass. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablero.llm.common import stored, text_of


@dataclass(frozen=True)
class Rule:
    """Votes good up to ``good``, bad from ``bad`` on, and abstains in between or without a value."""

    measure: str
    good: float
    bad: float


RULES = (
    Rule("symbols_per_word", 0.1, 0.3),
    Rule("exclamations_per_word", 0.1, 0.5),
    Rule("upper_share", 0.2, 0.5),
    Rule("duplicate_line_share", 0.1, 0.4),
    Rule("repeated_word_share", 0.2, 0.5),
    Rule("odd_word_length", 6.0, 20.0),
)
MIN_WORDS, MAX_REPEATED = 50, 0.5
BELIEF, HIT_RATE, FALSE_ALARMS = 5, 0.25, 0.002
_USUAL_LENGTH = 6.0
_BLANKS = " \t\n\x0b\f\r"


def _repeated_words(words: Column) -> Column:
    """How many words lie in a 3-word window that occurs twice or more in the text.

    Windows are compared by 64-bit hashes. Sorting (hash, position) puts equal windows side by side,
    so the cost is that of a sort, however long or repetitive the text.
    """
    rest = lambda items, n: F.slice(items, n + 1, F.greatest(F.size(items) - n, F.lit(0)))
    pairs = F.zip_with(words, rest(words, 1), lambda a, b: F.xxhash64(a, b))
    hashes = F.slice(F.zip_with(pairs, rest(words, 2), lambda h, c: F.xxhash64(h, c)), 1, F.greatest(F.size(words) - 2, F.lit(0)))
    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # Lambdas over one-element arrays name a value once, so that it is computed once.
    named = lambda value, use: F.element_at(F.transform(F.array(value), use), 1)
    equal = lambda s: F.flatten(F.zip_with(s, rest(s, 1), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>"))))
    starts = F.sort_array(F.array_distinct(named(ordered, equal)))
    steps = lambda p: F.zip_with(p, rest(p, 1), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3))))
    covered = F.aggregate(named(starts, steps), F.lit(0), lambda total, n: total + n)
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(covered).cast("bigint")


def measures(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, counts over the whole text, and the measures that rules read.

    Words are runs of characters other than ASCII blanks. A null text has no words, as has an empty
    one; measures per word or line are then null and their rules abstain.
    """
    whole = text_of("_text")
    words = F.split(F.btrim(whole, F.lit(_BLANKS)), r"[\x20\x09-\x0D]+", -1)
    lines = F.filter(F.split(whole, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    read = docs.select(F.col(id).alias("_id"), F.col(text).alias("_text"))
    split = read.withColumns({
        "_words": F.filter(words, lambda w: w != ""), "_lines": lines, "n_symbols": F.regexp_count(whole, F.lit("[#*$%&|<>]")).cast("bigint"),
        "_stops": F.regexp_count(whole, F.lit("!")), "_upper": F.regexp_count(whole, F.lit(r"\p{Lu}")),
    })
    counted = split.select(
        "_id", "n_symbols", "_stops", "_upper", F.size("_lines").alias("_n_lines"),
        F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        _repeated_words(F.col("_words")).alias("n_repeat_words"),
    )
    per = lambda n, of: F.when(F.col(of) > 0, F.col(n) / F.col(of))
    return counted.select(
        F.col("_id").alias(id), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        per("n_symbols", "n_words").alias("symbols_per_word"), per("_stops", "n_words").alias("exclamations_per_word"),
        per("_upper", "word_chars").alias("upper_share"), per("n_dup_lines", "_n_lines").alias("duplicate_line_share"),
        per("n_repeat_words", "n_words").alias("repeated_word_share"),
        F.abs(per("word_chars", "n_words") - _USUAL_LENGTH).alias("odd_word_length"),
    )


def vote(rule: Rule) -> Column:
    """1 for good, -1 for bad, 0 for an abstention."""
    value = F.col(rule.measure)
    return F.when(value >= rule.bad, -1).when(value <= rule.good, 1).otherwise(0)


def estimate(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[float, list[dict[int, float]]]:
    """Expectation-maximisation over vote patterns and how many documents show each.

    Returns the log-odds of a good document before any vote and, per rule, what a vote of 1 or -1 adds
    to them: the logarithm of how much likelier good documents get that vote than bad ones. At the
    start, documents with a bad vote are taken for bad. Without patterns everything is 0.

    Junk of one kind usually upsets one rule only, which votes alone cannot tell from a false alarm.
    So estimation starts from a belief, worth ``BELIEF`` times the documents: a rule fires on
    ``HIT_RATE`` of the bad documents and on ``FALSE_ALARMS`` of the good ones.
    """
    if not patterns:
        return 0.0, []
    rules = range(len(patterns[0][0]))
    good = [0.1 if -1 in votes else 0.9 for votes, _ in patterns]
    for _ in range(rounds):
        total = sum(n for _, n in patterns)
        share = (sum(g * n for g, (_, n) in zip(good, patterns)) + 1) / (total + 2)
        weights = []
        for j in rules:
            held = BELIEF * total
            tally = {(-1, 1): held * FALSE_ALARMS, (1, 1): held * (1 - FALSE_ALARMS)}
            tally |= {(-1, 0): held * HIT_RATE, (1, 0): held * (1 - HIT_RATE)}
            for g, (votes, n) in zip(good, patterns):
                if votes[j]:
                    tally[votes[j], 1] += g * n
                    tally[votes[j], 0] += (1 - g) * n
            sums = [tally[1, y] + tally[-1, y] for y in (0, 1)]
            weights.append({v: math.log(tally[v, 1] / sums[1] * sums[0] / tally[v, 0]) for v in (1, -1)})
        prior = math.log(share / (1 - share))
        odds = [prior + sum(weights[j][votes[j]] for j in rules if votes[j]) for votes, _ in patterns]
        good = [1 / (1 + math.exp(-max(-500.0, min(500.0, x)))) for x in odds]
    return prior, weights


def score_quality(docs: DataFrame, id: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of :func:`measures` with ``quality``, the posterior probability of being good.

    Accuracies are estimated from all documents. The votes of n rules make at most 3^n patterns, and
    only the patterns' counts are brought together. Repeated rows are documents of their own.
    """
    measured = stored(measures(docs, id, text), "measures")
    votes = measured.select(F.array(*[vote(r) for r in rules]).alias("votes")).groupBy("votes").count()
    prior, weights = estimate(sorted((tuple(r["votes"]), r["count"]) for r in votes.collect()))
    odds = F.lit(prior)
    for rule, weight in zip(rules, weights):
        odds = odds + F.when(vote(rule) == 1, weight[1]).when(vote(rule) == -1, weight[-1]).otherwise(0.0)
    return measured.withColumn("quality", 1 / (1 + F.exp(-odds)))
