"""Per-group ranking, option lists and first-row selection.

Top-n per group uses ``row_number`` filtered by ``<= n``; Spark plans that as a
``WindowGroupLimit`` which keeps at most n rows per group inside each task before
the shuffle, so a large group never travels whole.  First-row-per-key is an
aggregate (minimum of a struct of the ordering columns), which is partially
aggregated on the map side and therefore safe for hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiscope.session import shared_dir


def top_n_per_group(
    df: DataFrame,
    group: str | Sequence[str],
    order: Sequence[Column],
    n: int = 10,
    drop_null_groups: bool = True,
) -> DataFrame:
    """The first ``n`` rows of each group under a total ``order``.

    Ties at place n are cut by the order; groups shorter than n are kept whole.
    NULL group keys drop unless ``drop_null_groups`` is False.
    """
    groups = [group] if isinstance(group, str) else list(group)
    if drop_null_groups:
        for g in groups:
            df = df.where(F.col(g).isNotNull())
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


# monotonically_increasing_id puts the partition index in the upper 31 bits and
# the record number inside the partition in the lower 33 bits.
PARTITION_BITS = 33


def sorted_options(df: DataFrame, column: str, position: str = "position") -> DataFrame:
    """Distinct non-NULL values of ``column``, ascending by character code, with a 1-based position.

    The numbering is distributed: the distinct values are range-partitioned and
    sorted, ``monotonically_increasing_id`` tags each row with its partition index
    and its place inside the partition, and the rows are checkpointed so those
    tags are fixed.  Positions are then the place inside the partition plus the
    number of values in earlier partitions, an offset table with one row per
    partition.  No task ever holds all the values.
    """
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    tagged = values.orderBy(F.col(column).asc()).withColumn("_id", F.monotonically_increasing_id())
    shared_dir(df.sparkSession)
    tagged = tagged.checkpoint()
    part = F.shiftright(F.col("_id"), PARTITION_BITS)
    local = F.col("_id").bitwiseAND(F.lit((1 << PARTITION_BITS) - 1))
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: the running sum runs over the partition count only.
    before = F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")
    offsets = sizes.select("_part", before.alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), part == offsets["_part"])
    return numbered.select(
        (F.col("_offset") + local + 1).cast("int").alias(position), F.col(column)
    )


def ranked_slice(
    df: DataFrame,
    key: str,
    value: str,
    label: str = "label",
    total: str = "total",
    position: str = "position",
) -> DataFrame:
    """One key's (label, total) series, largest total first, with its position.

    Ties on the total are ordered by label.  The slice is a filter first, so only
    that key's rows are ranked.
    """
    part = df.where(F.col(key) == F.lit(value))
    w = Window.orderBy(F.col(total).desc(), F.col(label).asc())
    return part.select(F.row_number().over(w).cast("int").alias(position), label, total)


def nulls_last_key(c: Column) -> list[Column]:
    """Sort-key fields that order ``c`` ascending with NULLs last inside a struct."""
    return [c.isNull(), c]


def first_row_per_key(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    columns: Sequence[str],
) -> DataFrame:
    """The first row of each non-NULL key under ``order``, keeping ``columns``.

    ``order`` lists ascending sort-key expressions (negate numbers for descending
    order, use ``nulls_last_key`` for NULL placement).  The first row is the
    minimum of a struct of those keys and the payload, which Spark aggregates
    partially in every task, so one key with many rows costs no more than others.
    """
    sort_fields = [o.alias(f"_k{i}") for i, o in enumerate(order)]
    payload = [F.col(c).alias(f"_v{i}") for i, c in enumerate(columns)]
    best = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(F.struct(*sort_fields, *payload)).alias("_best"))
    )
    return best.select(
        key, *[F.col(f"_best._v{i}").alias(c) for i, c in enumerate(columns) if c != key]
    )
