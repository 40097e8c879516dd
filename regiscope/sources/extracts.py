"""Published count extracts and per-key part folders.

An extract is a header CSV folder named ``<target>_by_<key>`` with columns
``(<target>, count, <key>)``; the dashboard reads them.  Extracts are written
by executors (no rows pass through the driver) and replace any earlier extract
of the same name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiscope.sources.csv import CSV_OPTIONS, NULL_MARKER, csv_scan, csv_sink
from regiscope.sources.storage import path_exists


def extract_name(target: str, key: str) -> str:
    return f"{target}_by_{key}"


def extract_sink(
    counts: DataFrame,
    root: str,
    key: str = "dpt",
    targets: Sequence[str] | None = None,
    files: int | None = None,
    persist: bool = True,
) -> dict[str, str]:
    """Publish each target's rows of stacked ``(target, code, count, key)`` counts.

    Writes ``root/<target>_by_<key>`` with columns ``(<target>, count, <key>)``
    and no index column, replacing an earlier extract of that name.  A target
    without rows writes nothing, but empties an earlier extract.  The counts are persisted once and the row
    count per target comes from one small aggregate, so each target's write
    reads the persisted counts instead of recomputing them (pass
    ``persist=False`` for counts read from storage).  Returns ``{extract name:
    path}`` for the extracts written.
    """
    if persist:
        counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        present = {
            r["target"]: r["rows"]
            for r in counts.groupBy("target").agg(F.count(F.lit(1)).alias("rows")).collect()
        }
        wanted = list(targets) if targets is not None else sorted(present)
        written = {}
        for target in wanted:
            name = extract_name(target, key)
            path = f"{root.rstrip('/')}/{name}"
            rows = counts.where(F.col("target") == target).select(
                F.col("code").alias(target), "count", key
            )
            if present.get(target):
                written[name] = csv_sink(rows, path, files, "overwrite")
            elif path_exists(counts.sparkSession, path):
                csv_sink(rows, path, 1, "overwrite")
        return written
    finally:
        if persist:
            counts.unpersist()


def extract_scan(
    spark: SparkSession,
    path: str,
    code: str,
    key: str = "dpt",
    count: str = "count",
    has_index: bool = True,
) -> DataFrame:
    """Read a count extract with declared types: code and key as text, count as integer.

    A leading unnamed index column (a row number written by a data-frame
    library) is declared and dropped; codes such as ``07`` or ``2A`` stay text.  An
    empty field is NULL and a quoted one is empty text.
    """
    fields = [T.StructField(code, T.StringType()), T.StructField(count, T.LongType())]
    fields.append(T.StructField(key, T.StringType()))
    if has_index:
        fields.insert(0, T.StructField("_index", T.LongType()))
    df = csv_scan(spark, path, schema=T.StructType(fields), null_value=NULL_MARKER)
    return df.drop("_index") if has_index else df


def keyed_directory_scan(
    spark: SparkSession,
    root: str,
    key: str = "dpt",
    schema: T.StructType | None = None,
    sep: str = ",",
    pattern: str = "*.csv",
    null_value: str | None = None,
) -> DataFrame:
    """Read every CSV part file in every sub-folder of ``root``, tagged with its folder.

    The key is the name of the folder holding the file (for ``name=value``
    folders, the value), always text.  Files are listed recursively, so folders
    with several part files are read whole and no partition type inference can
    turn ``07`` into 7.  ``null_value`` is the NULL marker the parts were
    written with, if any (see ``csv_sink``).
    """
    reader = (
        spark.read.options(**CSV_OPTIONS)
        .option("sep", sep)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
    )
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(root)
    folder = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
    value = F.element_at(F.split(folder, "="), -1)
    return df.select(value.alias(key), *df.columns)
