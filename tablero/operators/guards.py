"""Guards: checks applied to a batch of rows before it is written.

A guard does not abort a whole statement on the first bad row. It labels every row as accepted or
rejected, with the SQL state ``45000`` and a reason for rejected rows, so a job can write both
sets. ``strict=True`` restores all-or-nothing behaviour: the job raises before writing anything
when any row is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REJECT_STATE = "45000"


class GuardRejected(Exception):
    """Raised in strict mode when a guarded batch holds rejected rows."""


def label(df: DataFrame, rejected: Column, reason: str) -> DataFrame:
    """Add ``aceptado``, ``sqlstate`` and ``motivo``; a null condition counts as accepted."""
    bad = F.coalesce(rejected, F.lit(False))
    return df.withColumns(
        {
            "aceptado": ~bad,
            "sqlstate": F.when(bad, F.lit(REJECT_STATE)).otherwise(F.lit(None).cast("string")),
            "motivo": F.when(bad, F.lit(reason)).otherwise(F.lit(None).cast("string")),
        }
    )


def split(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) rows of a labelled batch."""
    return labelled.filter(F.col("aceptado")), labelled.filter(~F.col("aceptado"))


def ensure_accepted(labelled: DataFrame) -> None:
    """Strict mode: raise when any row is rejected (a bounded check, nothing is collected)."""
    bad = labelled.filter(~F.col("aceptado")).select("motivo").limit(1).collect()
    if bad:
        raise GuardRejected(f"{REJECT_STATE}: {bad[0]['motivo']}")
