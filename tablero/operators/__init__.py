"""Generic relational operators, guards and data-quality checks."""

from tablero.operators.changes import add_column, append_rows, delete_where, update_from, update_where
from tablero.operators.guards import GuardRejected, ensure_accepted, label, split
from tablero.operators.quality import check_keys, check_references, dangling_references, repeated_keys
from tablero.operators.relational import (
    assign_dense_ids,
    covering_groups,
    distinct_by_key,
    distinct_rows,
    first_per_key,
    latest_per_key,
    nearest_value,
    not_in,
    reachable,
    running_totals,
    spread_join,
    top_k,
    with_neighbour,
)

__all__ = [
    "GuardRejected",
    "add_column",
    "append_rows",
    "delete_where",
    "update_from",
    "update_where",
    "assign_dense_ids",
    "check_keys",
    "check_references",
    "covering_groups",
    "dangling_references",
    "distinct_by_key",
    "distinct_rows",
    "ensure_accepted",
    "first_per_key",
    "label",
    "latest_per_key",
    "nearest_value",
    "not_in",
    "reachable",
    "repeated_keys",
    "running_totals",
    "split",
    "spread_join",
    "top_k",
    "with_neighbour",
]
