"""Removal of lines that many documents share (menus, licences, boilerplate)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablero.llm.common import text_of

_SALTS = 16  # tasks that share the rows of one common line
_BLANKS = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without blanks at both ends, A-Z lower-cased.

    For lines of ASCII alone ``lower`` does the same as ``translate``, several times faster.
    """
    bare = F.btrim(line, F.lit(_BLANKS))
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, _UPPER, _LOWER))


def _digest(key: Column) -> Column:
    """128 bits of two independently seeded hashes, so that different lines do not meet."""
    return F.struct(F.xxhash64(key).alias("h"), F.xxhash64(F.lit(1), key).alias("g"))


def drop_common_lines(
    docs: DataFrame, id: str = "doc_id", text: str = "text", min_docs: int = 10, min_chars: int = 1,
    n_lines: str | None = "n_lines", n_dropped: str | None = "n_dropped",
) -> DataFrame:
    """``docs`` with every line dropped whose key occurs in at least ``min_docs`` documents.

    Lines are cut at newlines and compared by :func:`line_key`; keys shorter than ``min_chars`` are
    never counted. The other lines keep their order and are joined by newlines again. ``n_lines`` (before
    dropping) and ``n_dropped`` name the counts to add, or are None to add none; a column of that name, in any
    case, is replaced, and all others stay as they are, whatever their names. A null text counts as one empty
    line and comes back empty. Rows that repeat an id count as one document, as do all rows without an id.

    Keys are counted as hashes, once per document, so a line found everywhere is summed up before it
    is shuffled. Only the numbers of the lines to drop travel back to the documents, by id and text. The rows of
    one common line are looked up in several tasks.
    """
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    said = text_of(F.col("_row")[text])
    lines = F.split(said, "\n", -1)
    split = whole.select("_row", F.col("_row")[id].alias("_id"), F.xxhash64(said).alias("_mark"), lines.alias("_lines"))
    keyed = split.select("_id", "_mark", F.posexplode("_lines").alias("_at", "_line"))
    keyed = keyed.select("_id", "_mark", "_at", line_key(F.col("_line")).alias("_key")).filter(F.length("_key") >= min_chars)
    keyed = keyed.select("_id", "_mark", "_at", _digest(F.col("_key")).alias("_key"))
    counts = keyed.select("_id", "_key").distinct().groupBy("_key").agg(F.count(F.lit(1)).alias("_n"))
    common = counts.filter(F.col("_n") >= min_docs).select("_key", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("_salt"))
    dropped = (
        keyed.withColumn("_salt", F.pmod(F.hash("_id", "_mark"), F.lit(_SALTS)))
        .join(common, ["_key", "_salt"], "left_semi")
        .groupBy(F.col("_id").alias("_of"), F.col("_mark").alias("_as"))
        .agg(F.collect_set("_at").alias("_drop"))
    )
    matched = split.join(dropped, F.col("_id").eqNullSafe(F.col("_of")) & (F.col("_mark") == F.col("_as")), "left")
    numbers = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_drop"))
    kept = F.when(F.col("_drop").isNull(), F.col("_lines")).otherwise(F.transform(numbers, lambda i: F.get("_lines", i)))
    added = {text: F.array_join(kept, "\n")}
    if n_lines:
        added[n_lines] = F.size("_lines").cast("bigint")
    if n_dropped:
        added[n_dropped] = F.coalesce(F.size("_drop"), F.lit(0)).cast("bigint")
    replaced = {name.lower(): name for name in added}
    out = [added.pop(replaced[c.lower()]).alias(c) if c.lower() in replaced else F.col("_row")[c].alias(c) for c in docs.columns]
    return matched.select(*out, *[value.alias(name) for name, value in added.items()])
