"""The scheduled batch jobs: merge, counts and the daily refresh.

The jobs communicate through stored tables, as the dashboard expects:

* the merge job stores the merged register (``unite_etab_joined``) and the
  located subset (``activity_category_postal_codes``) as Parquet;
* the count job reads those tables and publishes three CSV extracts;
* the daily refresh first replaces the stored registers with a new full
  delivery, then runs both jobs.

Every write replaces its output, so a rerun, or a restart after a failure at
any step, needs no manual cleanup and leaves the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiscope.plans import departments, geography, register
from regiscope.schemas import COMMUNE_COORDINATES, DEPARTMENT, ESTABLISHMENTS, LEGAL_UNITS
from regiscope.sources.csv import csv_scan, csv_scan_declared, csv_sink
from regiscope.sources.extracts import extract_sink
from regiscope.sources.snapshot import snapshot_refresh
from regiscope.sources.storage import current_version, path_exists, write_table

MERGED_TABLE = "unite_etab_joined"
LOCATED_TABLE = "activity_category_postal_codes"
POSTAL_EXTRACT = "activitePrincipaleUniteLegale_by_codes_postaux"
SUMMARY_SCHEMA = "extract string, rows bigint, total bigint"


@dataclass(frozen=True)
class Delivery:
    """Where a register delivery lies and how it is encoded.

    ``format`` is ``"parquet"`` or ``"csv"`` (header CSV, every code text; the
    coordinate file is ``;``-separated).  Inputs are always read with the
    declared schemas; CSV columns are matched by header name, so a delivery
    with more columns, or in another order, reads the same.
    """

    establishments: str
    legal_units: str
    coordinates: str
    format: str = "parquet"
    coordinates_sep: str = ";"

    def read(self, spark: SparkSession, which: str) -> DataFrame:
        path, schema, sep = {
            "establishments": (self.establishments, ESTABLISHMENTS, ","),
            "legal_units": (self.legal_units, LEGAL_UNITS, ","),
            "coordinates": (self.coordinates, COMMUNE_COORDINATES, self.coordinates_sep),
        }[which]
        if self.format == "csv":
            return csv_scan_declared(spark, path, schema, sep=sep)
        return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class Store:
    """The folder layout of the stored tables and published extracts."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def merged(self) -> str:
        return self.path(MERGED_TABLE)

    @property
    def located(self) -> str:
        return self.path(LOCATED_TABLE)

    @property
    def extracts(self) -> str:
        return self.path("extracts")

    def register_table(self, name: str) -> str:
        """Where a register and its version before are kept, for ``snapshot_refresh``."""
        return self.path(f"registers/{name}")

    def register(self, name: str) -> str:
        """The folder with the rows of a register that are in force."""
        return current_version(SparkSession.active(), self.register_table(name)) or self.register_table(name)


def merge_datasets_job(
    spark: SparkSession,
    establishments: DataFrame,
    legal_units: DataFrame,
    coordinates: DataFrame,
    store: Store,
    files: int | None = None,
    hot_key_share: float | None = None,
) -> DataFrame:
    """Store the merged register and the located subset; return the stored subset.

    The register join runs once: the located subset is computed from the stored
    merged table (reading only the columns it needs), not by re-running the join.
    ``files`` bounds the number of files of each output.  With ``hot_key_share``,
    legal units holding at least that share of the lines are joined apart by
    broadcast (see ``register_merge_splitting_hot_keys``); otherwise adaptive
    execution splits hot sirens inside the sort-merge join.
    """
    if hot_key_share:
        merged = register.register_merge_splitting_hot_keys(
            establishments, legal_units, hot_key_share
        )
    else:
        merged = register.register_merge(establishments, legal_units)
    write_table(merged, store.merged, files=files, mode="overwrite")
    stored = spark.read.schema(merged.schema).parquet(store.merged)
    located = register.geo_subset(stored, coordinates)
    write_table(located, store.located, files=files, mode="overwrite")
    return spark.read.schema(located.schema).parquet(store.located)


def run_merge_job(
    spark: SparkSession,
    delivery: Delivery,
    store: Store,
    files: int | None = None,
    hot_key_share: float | None = None,
) -> DataFrame:
    """The merge job's entry point: read the delivery with declared schemas, then merge."""
    return merge_datasets_job(
        spark,
        delivery.read(spark, "establishments"),
        delivery.read(spark, "legal_units"),
        delivery.read(spark, "coordinates"),
        store,
        files,
        hot_key_share,
    )


def extract_counts_job(
    spark: SparkSession,
    store: Store,
    coordinates: DataFrame,
    activity_labels: DataFrame,
) -> DataFrame:
    """Publish the two department extracts and the postal-code activity extract.

    Both department extracts come from one aggregation of the stored merged
    register; the postal extract ranks counts of the stored located subset.  An
    extract without rows is not written, and an earlier one is emptied.  Returns (extract, rows, total) per
    written extract, read back from the published files.
    """
    merged = spark.read.parquet(store.merged)
    counts = departments.counts_by_department_from_merged(merged)
    written = extract_sink(counts, store.extracts, DEPARTMENT, departments.DEPARTMENT_TARGETS)

    located = spark.read.parquet(store.located)
    postal = geography.top_activities_by_postal_code(
        geography.located_counts_from_subset(located), coordinates, activity_labels
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        path = f"{store.extracts}/{POSTAL_EXTRACT}"
        if not postal.isEmpty():
            written[POSTAL_EXTRACT] = csv_sink(postal, path, mode="overwrite")
        elif path_exists(spark, path):
            csv_sink(postal, path, mode="overwrite")
    finally:
        postal.unpersist()
    return extract_summary(spark, written)


def extract_summary(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    """(extract, rows, total) for published extracts, read back from their files.

    The total is the sum of the extract's count column (``count`` or ``total``).
    """
    parts = []
    for name, path in written.items():
        df = csv_scan(spark, path)
        measure = "count" if "count" in df.columns else "total"
        parts.append(
            df.agg(
                F.count(F.lit(1)).cast("long").alias("rows"),
                F.sum(F.col(measure).cast("long")).cast("long").alias("total"),
            ).select(F.lit(name).alias("extract"), "rows", "total")
        )
    if not parts:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def daily_refresh(
    spark: SparkSession,
    delivery: Delivery,
    store: Store,
    activity_labels: DataFrame,
    files: int | None = None,
    hot_key_share: float | None = None,
) -> DataFrame:
    """Replace the stored registers with a full delivery, then run both jobs.

    Returns the count job's summary.  Every step overwrites its outputs, so
    running again on the same delivery, or after a stop at any step, completes
    with identical tables and no row of an earlier delivery survives.
    """
    stored = {}
    for name, schema in (("establishments", ESTABLISHMENTS), ("legal_units", LEGAL_UNITS)):
        path = snapshot_refresh(delivery.read(spark, name), store.register_table(name), files=files)
        stored[name] = spark.read.schema(schema).parquet(path)
    coordinates = delivery.read(spark, "coordinates")
    merge_datasets_job(
        spark, stored["establishments"], stored["legal_units"], coordinates, store, files, hot_key_share
    )
    return extract_counts_job(spark, store, coordinates, activity_labels)


def register_merge_by_department(merged: DataFrame, path: str) -> str:
    """Store the merged register split into one folder per department (plus one for NULL).

    The ``rebalance`` hint asks adaptive execution to size the writer tasks from
    the measured data: a department holding a large share of the rows is split
    over several tasks (several files), small departments are packed together,
    and no department becomes one file per upstream task.  Re-running replaces
    the whole layout.
    """
    laid_out = merged.hint("rebalance", DEPARTMENT)
    laid_out.write.mode("overwrite").partitionBy(DEPARTMENT).parquet(path)
    return path


def read_by_department(
    spark: SparkSession, path: str, schema: T.StructType, department: str | None = None
) -> DataFrame:
    """Read the department layout with the department kept as text.

    With ``department`` given, only that department's folder is read (partition
    pruning); the NULL department is the folder Spark writes for NULL keys.
    """
    df = spark.read.schema(schema).parquet(path)
    if department is not None:
        df = df.where(F.col(DEPARTMENT) == F.lit(department))
    return df
