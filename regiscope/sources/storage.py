"""Writing intermediate and published tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on whichever file system it names."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def _written_at(spark: SparkSession, path: str) -> int:
    """When Spark finished writing ``path``, in milliseconds; -1 if it never did."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    store = mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.getFileStatus(mark).getModificationTime() if store.exists(mark) else -1


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder that holds the newest complete version of a table kept by ``replace_table``."""
    written = {f"{path}/{side}": _written_at(spark, f"{path}/{side}") for side in ("a", "b")}
    newest = max(written, key=written.__getitem__)
    return newest if written[newest] >= 0 else None


def spare_version(spark: SparkSession, path: str) -> str:
    """The folder for the next version of a table kept by ``replace_table``."""
    return f"{path}/b" if current_version(spark, path) == f"{path}/a" else f"{path}/a"


def replace_table(df: DataFrame, path: str, files: int | None = None) -> str:
    """Write ``df`` as the new version of the table at ``path`` and return the version's folder.

    Two versions take turns.  The current one stays readable while the other is written, and it
    stays current if that write fails.
    """
    return write_table(df, spare_version(df.sparkSession, path), files, mode="overwrite")


def files_mark(spark: SparkSession, *paths: str) -> str:
    """A short text that changes whenever a file below ``paths`` does, from their names, sizes and times alone."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    told = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
    found = listed.select(told.alias("file")).agg(F.count("*").alias("n"), F.sum("file").alias("sum")).first()
    return f"{found['n']}-{abs(int(found['sum'] or 0)):x}"


def write_table(
    df: DataFrame,
    path: str,
    files: int | None = None,
    mode: str = "errorifexists",
    partition_by: Sequence[str] | None = None,
) -> str:
    """Write ``df`` as Parquet and return the path.

    An existing path is an error unless the caller asks for ``mode="overwrite"``
    (the scheduled jobs do, since replacing their tables is their purpose).

    ``files`` bounds the number of output files with ``repartition`` (a shuffle),
    not ``coalesce``, so the stages that compute the rows keep their full
    parallelism and only the final write is narrowed.  Without it every task
    writes its own file in parallel.
    """
    if files:
        df = df.repartition(files)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_stored(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """Read a table written by ``write_table``, optionally with the schema of ``like``."""
    reader = spark.read
    if like is not None:
        reader = reader.schema(like.schema)
    return reader.parquet(path)
