"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Exact formats with their checks give the base spans, which are always reported. A format that runs
into its neighbour fails, though (a phone number followed by a card number is 27 digits in a row), so
high-recall generators propose further, overlapping spans, numbers at every start of a digit group.
Boosted trees judge them. Right examples are base spans and proposals that follow a word such as
"phone"; wrong ones failed a check. Other proposals teach nothing, as most are simply written in
another format. A threshold calibrated on held-out examples selects what is added. Everything runs as
DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablero.llm.common import stored, text_of

KINDS = ("email", "ip", "card", "phone")

# Formats of the base spans. Possessive repeats (++) and starts at the edge of a run match the same
# strings as plain repeats would, in time linear in the text's length.
BASE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Generators of proposals. They may overlap each other and the base spans. Those in STEPPED consume only
# the first character and capture the hit, with a letter that follows it, so that hits of one kind overlap too.
# Four groups of four digits hold no phone number.
PROPOSALS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]{1,3}(?:[.,][0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])(?=((?:[0-9]{13,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3})(?![0-9])[A-Za-z_]?))[0-9]",
    "phone": r"(?<![0-9])(?![0-9]{4}[\x20-][0-9]{4}[\x20-][0-9]{4}[\x20-][0-9]{4}(?![0-9])|(?<=[0-9]{4}[\x20-])[0-9]{4}[\x20-][0-9]{4}[\x20-][0-9]{4}(?![0-9]))(?=((?:\+[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{2,4}\)|(?<![0-9])[0-9]{2,4})[\x20.-][0-9]{3,4}[\x20.-][0-9]{4}(?![0-9])[A-Za-z_]?))[+(0-9]",
}
STEPPED = ("card", "phone")
# Plus signs, other marks, the length and the words before a hit are no features: they would only restate how
# the right examples were found.
FEATURES = ("kind", "digits", "luhn", "octets", "address", "joined_left", "joined_right")
_HINTS = r"(?i)(mail|card|visa|credit|phone|tel|call|mobile|contact|\bip\b|server|host)\W*\w*\W*$"
PRECISION = 0.9


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a string of 13 to 19 digits has a valid Luhn checksum."""
    value = lambda c, i: F.coalesce(c.try_cast("int"), F.lit(0)) * (1 + i % 2)
    folded = F.transform(F.split(F.reverse(digits), ""), lambda c, i: value(c, i) - F.when(value(c, i) > 9, 9).otherwise(0))
    total = F.aggregate(folded, F.lit(0), lambda a, b: a + b)
    return F.length(digits).between(13, 19) & F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(False)


def _octets(hit: Column) -> Column:
    """Whether every run of digits is a number up to 255."""
    return ~F.exists(F.regexp_extract_all(hit, F.lit("[0-9]+"), F.lit(0)), lambda n: F.length(F.ltrim(n, F.lit("0"))) > 3) & ~F.exists(
        F.regexp_extract_all(hit, F.lit("[0-9]+"), F.lit(0)), lambda n: F.coalesce(n.try_cast("int"), F.lit(999)) > 255
    )


def matches(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, mark, base, kind, start, end, hit, before, after): all format matches, before any check.

    Offsets count code points, the end is exclusive. ``mark`` hashes the text, as ids may repeat.
    ``base`` tells exact formats from proposals. Offsets are running sums over the pieces between the
    matches, in a window over one text's matches.
    """
    named = docs.select(F.col(id).alias("id"), F.xxhash64(text_of(text)).alias("mark"), text_of(text).alias("text"))
    rules = [(True, k, BASE[k]) for k in KINDS] + [(False, k, PROPOSALS[k]) for k in KINDS]
    hits = {
        f"h{i}": F.when(F.col("text").rlike(r"@|\(at\)|\[at\]" if kind == "email" else "[0-9]"), F.regexp_extract_all("text", F.lit(rule), F.lit(int(not base and kind in STEPPED))))
        for i, (base, kind, rule) in enumerate(rules)
    }
    found = named.withColumns(hits).filter(reduce(lambda a, b: a | b, [F.size(h) > 0 for h in hits]))
    gaps = {f"g{i}": F.when(F.size(f"h{i}") > 0, F.split("text", rule, -1)) for i, (_, _, rule) in enumerate(rules)}
    split = found.withColumns(gaps).drop("text")
    rows = []
    for i, (base, kind, _) in enumerate(rules):
        stepped = not base and kind in STEPPED
        hit = lambda z: F.regexp_replace(z["hit"], "[A-Za-z_]$", "") if stepped else z["hit"]
        after = lambda z: F.regexp_extract(z["hit"], "[A-Za-z_]$", 0) if stepped else F.left(z["next"], F.lit(1))
        zipped = F.arrays_zip(F.col(f"h{i}").alias("hit"), F.col(f"g{i}").alias("gap"), F.slice(f"g{i}", 2, F.greatest(F.size(f"g{i}"), F.lit(1))).alias("next"))
        rows.append(
            F.transform(
                F.coalesce(zipped, F.array().cast("array<struct<hit:string,gap:string,next:string>>")),
                lambda z, n: F.struct(
                    F.lit(base).alias("base"), F.lit(kind).alias("kind"), n.alias("n"), F.length(z["gap"]).cast("bigint").alias("gap"),
                    hit(z).alias("hit"), F.right(z["gap"], F.lit(40)).alias("before"), after(z).alias("after"),
                    (F.lit(1) if stepped else F.length(z["hit"])).alias("used"),
                ),
            )
        )
    flat = split.select("id", "mark", F.inline(F.flatten(F.array(*rows)))).filter(F.col("hit").isNotNull()).dropDuplicates(["id", "mark", "base", "kind", "n"])
    in_text = Window.partitionBy("id", "mark", "base", "kind").orderBy("n")
    start = F.sum(F.col("gap") + F.col("used")).over(in_text) - F.col("used")
    return flat.withColumn("start", start).withColumn("end", F.col("start") + F.length("hit")).drop("n", "gap", "used")


def _valid() -> Column:
    digits = _digits(F.col("hit"))
    return (
        F.when(F.col("kind") == "ip", _octets(F.col("hit")))
        .when(F.col("kind") == "card", F.length(digits).between(16, 19) & _luhn(digits))
        .when(F.col("kind") == "phone", F.length(digits).between(8, 15))
        .otherwise(True)
    )


def _passes() -> Column:
    """Whether a proposal passes the check of its kind. In an address, blanks stand only around spelled-out marks."""
    hit = F.col("hit")
    address = ~hit.rlike(r"\x20\.|\.\x20|\x20@\x20") & hit.rlike("[A-Za-z]{2}$")
    return F.when(F.col("kind") == "email", address).when(F.col("kind") == "card", _luhn(_digits(hit))).otherwise(_valid())


def _labelled(proposals: DataFrame, base: DataFrame) -> DataFrame:
    """``proposals`` with ``exact`` (is a base span), ``free`` (overlaps none) and ``label``, null where nothing is known.

    A base span overlaps a proposal if, of those that start before its end, the furthest end lies
    behind its start. So one running maximum in text order finds all overlaps.
    """
    both = proposals.withColumn("base", F.lit(False)).unionByName(base.withColumn("base", F.lit(True)), allowMissingColumns=True)
    order = Window.partitionBy("id", "mark").orderBy(F.when(F.col("base"), F.col("start")).otherwise(F.col("end")), "base")
    reach = lambda chosen: F.coalesce(F.max(F.when(F.col("base") & chosen, F.col("end"))).over(order), F.lit(0)) > F.col("start")
    marked = both.withColumns({"_any": reach(F.lit(True)), "_other": reach(F.col("kind") != "phone")}).filter(~F.col("base")).alias("p")
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("id", "mark", "kind", "start", "end")]
    joined = marked.join(base.alias("b"), same, "left").select("p.*", F.col("b.kind").isNotNull().alias("exact"))
    label = (
        F.when(F.col("exact"), 1.0)
        .when(~_passes() | ((F.col("kind") == "phone") & F.col("_other")), 0.0)
        .when(F.col("before").rlike(_HINTS), 1.0)
    )
    return joined.withColumns({"label": label, "free": ~F.col("_any")}).drop("_any", "_other", "base")


def _best_apart(spans: Column) -> Column:
    """The spans (end, start, kind, p), sorted, that do not overlap and have the largest sum of ``p`` times length.

    The fold keeps, for each end that improves the sum, the best choice up to there.
    """
    chosen = "array<struct<end:bigint,start:bigint,kind:string,p:double>>"
    state = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0.0).alias("sum"), F.array().cast(chosen).alias("spans"))

    def step(states: Column, s: Column) -> Column:
        prior = F.element_at(F.filter(states, lambda t: t["end"] <= s["start"]), -1)
        total = prior["sum"] + s["p"] * (s["end"] - s["start"])
        new = F.struct(s["end"].alias("end"), total.alias("sum"), F.concat(prior["spans"], F.array(s)).cast(chosen).alias("spans"))
        return F.when(total > F.element_at(states, -1)["sum"], F.concat(states, F.array(new))).otherwise(states)

    return F.aggregate(spans, F.array(state), step, lambda states: F.element_at(states, -1)["spans"])


def _measured(proposals: DataFrame) -> DataFrame:
    """``proposals`` with a number for each of ``FEATURES``; all of them are flags or short counts."""
    digits, hit = _digits(F.col("hit")), F.col("hit")
    values = {
        "kind": reduce(lambda c, k: c.when(F.col("kind") == k, KINDS.index(k)), KINDS[1:], F.when(F.col("kind") == KINDS[0], 0)),
        "digits": F.when(F.col("kind") != "email", F.length(digits)),
        "luhn": _luhn(digits), "octets": _octets(hit), "address": (F.col("kind") == "email") & _passes(),
        "joined_left": F.col("before").rlike(r"[\w.-]$"), "joined_right": F.col("after").rlike(r"[\w]"),
    }
    return proposals.withColumns({f"f_{name}": F.coalesce(value.cast("double"), F.lit(0.0)) for name, value in values.items()})


def _with_features(measured: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=[f"f_{name}" for name in FEATURES], outputCol="features").transform(measured)


def _examples(proposals: DataFrame) -> DataFrame:
    """All labelled proposals, those with equal features, label and ``held`` as one row with their number ``n``.

    Features take few values, so there are at most some hundred rows however many proposals there are.
    """
    held = F.pmod(F.xxhash64("id", "start"), F.lit(5)) == 0
    labelled = _measured(proposals.filter("label is not null")).withColumn("held", held)
    return labelled.groupBy("label", "held", *[f"f_{name}" for name in FEATURES]).agg(F.count(F.lit(1)).cast("double").alias("n"))


def _probability(model: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("p", vector_to_array("probability")[1]).drop("rawPrediction", "probability", "prediction")


def _threshold(judged: DataFrame, precision: float) -> float:
    """The lowest of 100 probabilities from which on proposals are right often enough; 2 if none is."""
    steps = judged.groupBy(F.floor(F.col("p") * 100).alias("step")).agg(F.sum("n").alias("n"), F.sum(F.col("label") * F.col("n")).alias("good"))
    best, n, good = 2.0, 0.0, 0.0
    for row in sorted(steps.collect(), key=lambda r: -r["step"]):
        n, good = n + row["n"], good + row["good"]
        if good >= precision * n:
            best = row["step"] / 100
    return best


def find_spans(docs: DataFrame, id: str = "doc_id", text: str = "text", precision: float = PRECISION) -> DataFrame:
    """(id, mark, kind, start, end, base): personal data in the whole texts, by code points.

    Rows with ``base`` come from exact formats; the others are proposals that the trees accept and
    that overlap no base span. Of those that overlap each other, the best set
    is taken. All examples count: the trees learn from four fifths of them, and the rest sets the
    threshold. Without both right and wrong examples
    there is nothing to learn, and only base spans are returned. Null texts have no spans; rows that
    repeat id and text are one document.
    """
    found = stored(matches(docs, id, text), "matches")
    base = found.filter("base").filter(_valid()).select("id", "mark", "kind", "start", "end")
    proposals = stored(_labelled(found.filter(~F.col("base")), base), "proposals")
    known = stored(_examples(proposals), "examples")
    result = base.withColumn("base", F.lit(True))
    if known.filter(~F.col("held")).select("label").distinct().count() < 2:
        return result
    learner = GBTClassifier(labelCol="label", weightCol="n", maxIter=8, maxDepth=3, seed=7)
    model = learner.fit(_with_features(known.filter(~F.col("held"))))
    least = _threshold(_probability(model, _with_features(known.filter("held"))), precision)
    open_ones = proposals.filter("free and (label is null or label = 1)")
    new = _probability(model, _with_features(_measured(open_ones))).filter(F.col("p") >= least)
    ordered = Window.partitionBy("id", "mark").orderBy("start", "end", "kind")
    reached = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce((F.col("start") >= reached).cast("int"), F.lit(1))
    group = new.withColumn("apart", apart).withColumn("group", F.sum("apart").over(ordered))
    overlapping = group.groupBy("id", "mark", "group").agg(F.sort_array(F.collect_list(F.struct("end", "start", "kind", "p"))).alias("spans"))
    best = overlapping.select("id", "mark", F.explode(_best_apart(F.col("spans"))).alias("s"))
    return result.unionByName(best.select("id", "mark", "s.kind", "s.start", "s.end", F.lit(False).alias("base")))


def spans_by_document(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``base`` and ``spans``, sorted arrays of (kind, start, end).

    ``base`` has the exact formats alone, ``spans`` also what the trees added; kinds are numbered in
    the order of ``KINDS``. Both are empty for a document without personal data.
    """
    spans = find_spans(docs, id, text)
    order = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")).cast("int") - 1
    one = F.struct(order.alias("kind"), "start", "end")
    lists = spans.groupBy(F.col("id").alias("_of"), F.col("mark").alias("_as")).agg(
        F.sort_array(F.collect_list(F.when(F.col("base"), one))).alias("_base"), F.sort_array(F.collect_list(one)).alias("_spans")
    )
    marked = docs.select(F.col(id).alias("_id"), F.xxhash64(text_of(text)).alias("_mark"))
    joined = marked.join(lists, F.col("_id").eqNullSafe(F.col("_of")) & (F.col("_mark") == F.col("_as")), "left")
    none = F.array().cast("array<struct<kind:int,start:bigint,end:bigint>>")
    return joined.select(F.col("_id").alias(id), F.coalesce("_base", none).alias("base"), F.coalesce("_spans", none).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span, given in text order without overlaps, replaced by its kind in brackets."""
    starts, ends = F.transform(spans, lambda s: s["start"]), F.transform(spans, lambda s: s["end"])
    names = F.transform(spans, lambda s: F.concat(F.lit("["), F.element_at(F.array(*[F.lit(k) for k in KINDS]), s["kind"] + 1), F.lit("]")))
    size = F.length(text).cast("bigint")
    pieces = F.zip_with(F.concat(F.array(F.lit(0).cast("bigint")), ends), F.concat(starts, F.array(size)), lambda a, b: F.substring(text, (a + 1).cast("int"), (b - a).cast("int")))
    return F.array_join(F.zip_with(pieces, names, lambda p, n: F.concat(p, F.coalesce(n, F.lit("")))), "")
