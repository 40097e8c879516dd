"""Projections, renames, filters and unions.

Each operator is a plain function from DataFrame to DataFrame with the column
names as parameters, so the register workflows and any other table can use them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Leaves nine digits for how often a value occurs.
EXACT_SUM_TYPE = "decimal(28,18)"


def nonzero_sum(
    size: Column, times: Column, add: Callable[[Column], Column] = lambda total: total
) -> Column:
    """Whether ``size * times`` sums to non-zero; ``add`` may turn the sums into window sums.

    Values that decimals cannot hold exactly (very large or very small ones) are summed as doubles.
    """
    exact = size.try_cast(EXACT_SUM_TYPE)
    fits = F.coalesce(exact.cast("double") == size, F.lit(False)) & (F.abs(times) < 1e9)
    inexact = add(F.sum(F.when(~fits & (times != 0), 1)))
    total = add(F.try_sum(F.when(fits, exact * times.try_cast("decimal(9,0)"))))
    return F.when(inexact.isNull() & total.isNotNull(), total != 0).otherwise(add(F.sum(size * times)) != 0)


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the listed columns in the given order; rows are neither dropped nor merged."""
    return df.select(*columns)


def prefix_columns(df: DataFrame, key: str, prefix: str) -> DataFrame:
    """Prefix every column except ``key``, whether or not the names would collide."""
    return df.toDF(*[c if c == key else prefix + c for c in df.columns])


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Give all columns new (display) names by position."""
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)


def tag_literal(df: DataFrame, name: str, value: str) -> DataFrame:
    """Append a constant text column, such as the key of a slice."""
    return df.withColumn(name, F.lit(value).cast("string"))


def filter_code_prefix(
    df: DataFrame, column: str, prefix: str, regex: bool = False
) -> DataFrame:
    """Keep rows whose code starts with ``prefix``; NULL codes drop.

    A literal prefix becomes ``startswith``, which Spark pushes down to the Parquet
    reader.  With ``regex=True`` the prefix is a regular expression anchored at the
    start of the code (not pushed down).
    """
    c = F.col(column)
    return df.where(c.rlike("^" + prefix) if regex else c.startswith(prefix))


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Keep rows whose column equals ``value`` exactly; NULL matches nothing."""
    return df.where(F.col(column) == F.lit(value))


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL in any column (or any column of ``subset``)."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def filter_groups_nonzero_sum(df: DataFrame, key: str, value: str) -> DataFrame:
    """Keep whole ``key`` groups whose non-NULL ``value`` entries sum to non-zero.

    Groups whose values are all NULL, or cancel out exactly, drop whole; NULL rows
    inside a kept group stay.  Opposite values are cancelled first, then the rest is
    summed exactly where decimals can hold it, so the outcome does not depend on the
    order in which partitions add up.  Group sums are computed with (partially
    pre-aggregated) groupBys and joined back, so a group holding a large share of
    the rows never has to sit in one task.
    """
    size = F.abs(F.col(value))
    left = df.groupBy(key, size.alias("_size")).agg(F.sum(F.signum(value)).alias("_times")).where("_times != 0")
    kept = (
        left.groupBy(key)
        .agg(nonzero_sum(F.col("_size"), F.col("_times")).alias("_nonzero"))
        .where("_nonzero")
        .select(F.col(key).alias("_kept_key"))
    )
    return df.join(kept, df[key].eqNullSafe(kept["_kept_key"]), "left_semi")


def union_all(*frames: DataFrame) -> DataFrame:
    """Append frames aligned by column name, keeping duplicates; missing columns are NULL."""
    if not frames:
        raise ValueError("union_all needs at least one DataFrame")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
