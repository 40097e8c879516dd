"""Counting, frequency and quantile operators.

Every count is a ``groupBy`` with Spark's partial (map-side) aggregation, so a
hot value is combined inside each task before anything is shuffled.  Quantiles
are taken over already aggregated columns (frequencies, totals), whose size is
bounded by the number of distinct codes, never over raw register rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUANTILE_DECIMALS = 9


def count_values(df: DataFrame, column: str) -> DataFrame:
    """Rows per value of ``column``; NULL is a group of its own.  Columns: value, count."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Distinct values of a grouping key, NULL included, computed distributed."""
    return df.select(key).distinct()


def counts_by_key(df: DataFrame, value: str, key: str) -> DataFrame:
    """Rows per (value, key) as ``(value, count, key)``.

    Rows with a NULL key drop; a NULL value is a group of its own.
    """
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(value, key)
        .agg(F.count(F.lit(1)).alias("count"))
        .select(value, "count", key)
    )


def stack_targets(df: DataFrame, targets: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per (input row, target): ``(*keep, target, code)``.

    ``target`` holds the column name, so a NULL code of one target is never
    confused with another target's rows.
    """
    pairs = F.array(
        *[
            F.struct(F.lit(t).alias("target"), F.col(t).cast("string").alias("code"))
            for t in targets
        ]
    )
    return df.select(*keep, F.inline(pairs))


def counts_multi_target(
    df: DataFrame,
    targets: Sequence[str],
    key: str,
    weight: str | None = None,
) -> DataFrame:
    """Counts per (target, code, key) for several target columns in one pass.

    Columns: target, code, count, key.  Rows with a NULL key drop.  With
    ``weight`` the rows are already partial counts and are summed instead of
    counted.
    """
    keep = [key] + ([weight] if weight else [])
    stacked = stack_targets(df.where(F.col(key).isNotNull()), targets, keep)
    measure = F.sum(weight) if weight else F.count(F.lit(1))
    return (
        stacked.groupBy("target", "code", key)
        .agg(measure.cast("long").alias("count"))
        .select("target", "code", "count", key)
    )


def value_frequencies(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-NULL value of ``column``.  Columns: value, count."""
    return count_values(df.where(F.col(column).isNotNull()), column)


def exact_quantile_expr(column: str | Column, probability: float) -> Column:
    """Exact quantile with linear interpolation at position p(k-1), rounded to 9 places.

    ``percentile`` keeps a value-to-frequency map, so its memory follows the
    number of distinct values; it is meant for aggregated columns.
    """
    c = F.col(column) if isinstance(column, str) else column
    return F.round(F.percentile(c.cast("double"), F.lit(probability)), QUANTILE_DECIMALS)


def exact_quantile(
    df: DataFrame, column: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """One row with one exact quantile per output name, e.g. ``{"q20": 0.2}``."""
    return df.agg(
        *[exact_quantile_expr(column, p).alias(name) for name, p in probabilities.items()]
    )


def approx_quantile_floor(df: DataFrame, column: str, probability: float, name: str) -> DataFrame:
    """Floor of an estimate of the ``probability`` quantile, within a small rank error.

    The two order statistics around position p(k-1) come from
    ``percentile_approx`` (a mergeable sketch, no exact value map) and are
    interpolated linearly.  The sketch accuracy keeps the rank error below one
    position for up to a million rows and far below 1% of the rows beyond that.
    One small job counts the rows to place the two ranks.  NULL when empty.
    """
    values = df.where(F.col(column).isNotNull())
    k = values.count()
    if k == 0:
        return df.sparkSession.range(1).select(F.lit(None).cast("long").alias(name))
    position = probability * (k - 1)
    low = int(position)
    frac = position - low
    high = min(low + 1, k - 1)
    # percentile_approx at p returns the smallest value with at least ceil(p*k) rows
    # at or below it; aiming at the middle of a rank selects exactly that rank.
    ranks = [(low + 0.5) / k, (high + 0.5) / k]
    est = values.agg(
        F.percentile_approx(F.col(column).cast("double"), ranks, 1_000_000).alias("_q")
    )
    x_low = F.col("_q")[0]
    x_high = F.col("_q")[1]
    value = F.round(x_low + F.lit(frac) * (x_high - x_low), QUANTILE_DECIMALS)
    return est.select(F.floor(value).cast("long").alias(name))


def filter_frequent_values(
    df: DataFrame, column: str, probability: float = 0.2
) -> DataFrame:
    """Keep rows whose value is more frequent than a quantile of all values' frequencies.

    A value's frequency is its number of rows; q is the exact ``probability``
    quantile of the frequencies of the distinct non-NULL values.  Rows whose value
    has frequency strictly above q stay; NULL values drop, and when all
    frequencies are equal nothing stays.  The threshold is a scalar subquery over
    the frequency table (one row per distinct value), which Spark evaluates once;
    the kept values join back with a left-semi join that adaptive execution
    broadcasts once it has measured them.
    """
    freq = value_frequencies(df, column)
    threshold = freq.agg(exact_quantile_expr("count", probability)).scalar()
    kept = freq.where(F.col("count") > threshold).select(F.col(column).alias("_kept_value"))
    return df.join(kept, df[column] == kept["_kept_value"], "left_semi")


def quantile_domain(df: DataFrame, column: str = "total", probability: float = 0.8) -> DataFrame:
    """Upper bound of a colour scale: floor of the exact quantile, as one row (NULL if empty)."""
    return df.agg(
        F.floor(exact_quantile_expr(column, probability)).cast("long").alias("intensity_max")
    )


def post_process_counts(
    counts: Mapping[str, DataFrame],
    processors: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
) -> dict[str, DataFrame]:
    """Apply a caller's transform to the counts of the targets it declares.

    Without processors every target passes through unchanged; with processors,
    targets they do not declare produce no output at all.
    """
    if processors is None:
        return dict(counts)
    return {t: df.transform(processors[t]) for t, df in counts.items() if t in processors}
