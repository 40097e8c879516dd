"""Replacing a stored register table with a newly delivered full snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regiscope.sources.storage import current_version, replace_table


def snapshot_refresh(
    delivery: DataFrame, table_path: str, files: int | None = None
) -> str:
    """Replace the table at ``table_path`` with the delivered rows, whole; returns the folder that holds them.

    No row of an earlier snapshot survives.  The earlier one stays in force until the new one is
    complete, so a failed write loses nothing.
    """
    return replace_table(delivery, table_path, files)


def read_snapshot(spark: SparkSession, table_path: str, like: DataFrame) -> DataFrame:
    """The snapshot in force; a plain table that was never refreshed is read as it is."""
    return spark.read.schema(like.schema).parquet(current_version(spark, table_path) or table_path)
