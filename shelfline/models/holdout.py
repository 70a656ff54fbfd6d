"""SQL expressions that split rows into a `train` set and a held-out `test` set."""

from __future__ import annotations

# Product codes end in a uniformly distributed hex digit, so this holds out about a fifth of them.
CODE_IS_HELD_OUT = "right(upc, 1) IN ('0', '1', '2')"

FETCH_IS_HELD_OUT = "fetch_id % 5 = 0"


def usage(is_held_out: str, is_labelled: str = "true") -> str:
    """Build the SQL expression for the `usage` split column. Rows in all splits get predictions."""
    return (
        f"if({is_labelled}, if({is_held_out}, 'test', 'train'), 'unlabelled') AS usage"
    )
