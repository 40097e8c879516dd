"""Equi-joins used by the register workflows.

Large register tables are always joined by shuffle (sort-merge); adaptive
execution splits a partition that holds a hot key.  Reference tables of fixed
size (coordinates, code dictionaries) are broadcast, but only after their row
count has been checked against a bound; above it the join falls back to a
shuffle and adaptive execution decides from the measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscope.operators.relational import prefix_columns

# Row bound under which a reference table is shipped to every executor
# (a few tens of MB for the narrow coordinate and dictionary rows).
BROADCAST_MAX_ROWS = 500_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows, counted where they lie: no row moves for it."""
    return df.count() <= max_rows


def bounded_broadcast(
    df: DataFrame,
    max_rows: int = BROADCAST_MAX_ROWS,
    bounded_by: DataFrame | None = None,
) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    ``bounded_by`` names a table whose row count bounds that of ``df`` (for
    example the table an aggregate or projection of ``df`` comes from); it is
    checked instead, so the check stays a plain scan of a small table.  Above the
    bound the frame is returned unmarked and the join is planned by shuffle.
    """
    if has_at_most(bounded_by if bounded_by is not None else df, max_rows):
        return F.broadcast(df)
    return df


def join_prefixed(
    left: DataFrame,
    right: DataFrame,
    key: str,
    prefix: str = "df1_",
    how: str = "inner",
) -> DataFrame:
    """Join on one shared column after prefixing the left side's other columns.

    Output order: key, prefixed left columns, right columns.  NULL and unmatched
    keys drop (inner join); repeated left rows give repeated output rows.
    """
    return prefix_columns(left, key, prefix).join(right, on=key, how=how)


def join_on_expression(
    left: DataFrame,
    right: DataFrame,
    left_key: str | None = None,
    right_key: str | None = None,
    condition: Column | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join on a condition between differently named columns; both keys stay.

    Either give ``left_key`` and ``right_key`` (equality) or a full ``condition``.
    No prefix is added.
    """
    if condition is None:
        if left_key is None or right_key is None:
            raise ValueError("give left_key and right_key, or a condition")
        condition = left[left_key] == right[right_key]
    return left.join(right, condition, how)


def enrich_counts(
    counts: DataFrame, side: DataFrame, key: str, prefix: str = "df1_"
) -> DataFrame:
    """Attach every side row of a count row's key, prefixing the count columns.

    A key with *m* side rows repeats each count row *m* times, exact repeats of
    side rows included.  The side table is broadcast when its size allows.
    """
    return join_prefixed(counts, bounded_broadcast(side), key, prefix)
