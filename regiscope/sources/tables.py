"""Reading the stored register tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regiscope.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table; register tables get their declared text schema.

    The schema is declared rather than taken from the files so that every code
    stays text whatever wrote the files.  Parquet keeps the scan columnar, so a
    plan that needs two columns reads two columns.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def establishments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "establishments")


def establishments_previous(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "establishments_previous")


def legal_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "legal_units")


def commune_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "commune_coordinates")


def legal_category_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "legal_category_labels")


def activity_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "activity_labels")


def old_activity_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "old_activity_labels")
