"""Merging establishments with their legal units, and attaching coordinates.

Two shapes of the merge are offered:

* ``register_merge`` keeps every establishment line (row level).  Both registers
  are large, so the join is a shuffle join on ``siren``; a legal unit with a huge
  number of establishments lands in one shuffle partition, which adaptive
  execution's skew-join handling splits across tasks.
* ``merged_key_counts`` answers counting questions from the few columns they need.
  Most legal units have few lines, so the lines are joined as they are; they are
  counted per legal unit first only where distinct legal units are asked for.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscope.functions.codes import department_code
from regiscope.operators.joins import bounded_broadcast, join_on_expression, join_prefixed
from regiscope.schemas import (
    ACTIVITY,
    COMMUNE_CODE,
    DEPARTMENT,
    ESTABLISHMENT_PREFIX,
    LEGAL_CATEGORY,
    MERGED_COMMUNE_CODE,
    POSTAL_CODE,
    SIREN,
)

GEO_COLUMNS = [LEGAL_CATEGORY, ACTIVITY, "latitude", "longitude", POSTAL_CODE]


def register_merge(
    establishments: DataFrame,
    legal_units: DataFrame,
    key: str = SIREN,
    prefix: str = ESTABLISHMENT_PREFIX,
    commune_code: str = COMMUNE_CODE,
    department: str = DEPARTMENT,
    join_hint: str | None = "merge",
) -> DataFrame:
    """Every establishment line with its legal unit and department.

    Columns: key, the other establishment columns prefixed, the legal-unit
    columns, then the department (first two characters of the commune code).
    Lines without a legal unit drop; repeated lines stay repeated.

    The legal-unit register grows with the establishments, so the join is a
    sort-merge join at every size (never a broadcast of a register): the merged
    rows come out in as many partitions as the shuffle has, which keeps the
    write that usually follows parallel, and adaptive execution splits the
    partition of a siren with a very large number of lines.  ``join_hint=None``
    leaves the choice to adaptive execution, for a small establishments side
    such as one micro-batch.
    """
    units = legal_units.hint(join_hint) if join_hint else legal_units
    merged = join_prefixed(establishments, units, key, prefix)
    return merged.withColumn(department, department_code(prefix + commune_code))


def heavy_keys(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys that hold at least ``min_share`` of the rows of ``df``.

    There can be at most ``1 / min_share`` such keys, which bounds the result
    whatever the data.  One counting job sizes the threshold; the per-key counts
    are partially aggregated in every task.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be in (0, 1]")
    total = df.count()
    threshold = max(1, math.ceil(min_share * total))
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") >= threshold)
        .select(key)
    )


def register_merge_splitting_hot_keys(
    establishments: DataFrame,
    legal_units: DataFrame,
    min_share: float = 0.01,
    key: str = SIREN,
    prefix: str = ESTABLISHMENT_PREFIX,
    commune_code: str = COMMUNE_CODE,
    department: str = DEPARTMENT,
) -> DataFrame:
    """The row-level merge with legal units holding many lines joined apart.

    Sirens with at least ``min_share`` of all lines (at most ``1 / min_share``
    of them) are found first.  Their lines are joined to their few legal units
    by broadcast, so those lines are never shuffled and no task receives a hot
    key's lines whole; all other lines go through the sort-merge join.  The
    result equals ``register_merge``.  It costs one extra pass over the siren
    column, in exchange for not depending on adaptive skew handling.
    """
    hot = F.broadcast(heavy_keys(establishments.select(key), key, min_share))
    hot_units = F.broadcast(legal_units.join(hot, on=key, how="left_semi"))
    hot_lines = establishments.join(hot, on=key, how="left_semi")
    other_lines = establishments.join(hot, on=key, how="left_anti")
    hot_merged = register_merge(hot_lines, hot_units, key, prefix, commune_code, department, None)
    other_merged = register_merge(other_lines, legal_units, key, prefix, commune_code, department)
    return hot_merged.unionByName(other_merged)


def geo_subset(
    merged: DataFrame,
    coordinates: DataFrame,
    left_key: str = MERGED_COMMUNE_CODE,
    right_key: str = POSTAL_CODE,
    columns: Sequence[str] = GEO_COLUMNS,
    how: str = "inner",
) -> DataFrame:
    """Merged rows paired with every coordinate row whose postal code equals their commune code.

    A code matching m coordinate rows gives m rows; unmatched rows drop (with
    ``how="left"`` they stay, with NULL coordinates).  The coordinate file has a
    fixed size, so it is broadcast (after a size check) and the large side is
    never shuffled for this join.
    """
    joined = join_on_expression(
        merged, bounded_broadcast(coordinates), left_key, right_key, how=how
    )
    return joined.select(*columns)


def located_lines(
    establishments: DataFrame,
    coordinates: DataFrame,
    commune_code: str = COMMUNE_CODE,
    postal_code: str = POSTAL_CODE,
) -> DataFrame:
    """The lines whose commune code matches a coordinate row, dropped before any shuffle of lines."""
    codes = bounded_broadcast(coordinates.select(F.col(postal_code).alias(commune_code)).distinct())
    return establishments.join(codes, commune_code, "left_semi").select(establishments.columns)


def merged_key_counts(
    establishments: DataFrame,
    legal_units: DataFrame,
    establishment_keys: Mapping[str, Column] | None = None,
    unit_columns: Sequence[str] = (),
    establishment_filter: Column | None = None,
    unit_filter: Column | None = None,
    key: str = SIREN,
    count: str = "n",
    per_unit: bool = False,
) -> DataFrame:
    """Merged-row counts with grouping values, from the narrow columns alone.

    ``establishment_keys`` maps output names to expressions over establishment
    columns; ``unit_columns`` are legal-unit columns to carry.  ``count`` is the number
    of merged rows that a row stands for: summing it over any grouping equals counting
    the row-level merge.  Lines are shuffled once, by siren, for the join.  With
    ``per_unit`` they are first counted per (siren, establishment key values), which
    costs a second shuffle: counting rows then counts distinct legal units.
    """
    keys = dict(establishment_keys or {})
    lines = establishments
    if establishment_filter is not None:
        lines = lines.where(establishment_filter)
    partial = lines.select(F.col(key), *[expr.alias(name) for name, expr in keys.items()])
    if per_unit:
        partial = partial.groupBy(key, *keys).agg(F.count(F.lit(1)).alias(count))
    else:
        partial = partial.withColumn(count, F.lit(1).cast("long"))
    units = legal_units
    if unit_filter is not None:
        units = units.where(unit_filter)
    if unit_columns:
        return partial.join(units.select(key, *unit_columns), on=key, how="inner")
    return partial.join(units.select(key), on=key, how="left_semi")


def department_expr(commune_code: str = COMMUNE_CODE) -> Column:
    return department_code(commune_code)


def has_department(commune_code: str = COMMUNE_CODE) -> Column:
    """Lines whose department is defined: the commune code is neither NULL nor empty.

    Written as plain column tests so Spark pushes them into the Parquet scan.
    """
    c = F.col(commune_code)
    return c.isNotNull() & (c != "")
