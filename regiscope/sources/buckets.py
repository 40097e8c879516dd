"""Tables stored in buckets of one column, so that joins and counts by that column move no rows."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from regiscope.schemas import SIREN
from regiscope.sources.storage import current_version, spare_version


@dataclass(frozen=True)
class BucketedTables:
    """Tables under ``root`` that are all dealt into the same ``buckets`` by ``key``.

    Spark keeps the number of buckets in its catalog, not in the files.  It is part of the folder's
    name here, and a session that finds the files but no catalog entry makes one.
    """

    root: str
    buckets: int
    key: str = SIREN

    def _place(self, name: str) -> str:
        return f"{self.root}/{name}-{self.buckets}"

    def _entry(self, name: str, version: str) -> str:
        return f"{name}_{hashlib.sha256(version.encode()).hexdigest()[:12]}"

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Store ``df`` as the table ``name`` and return it as stored.

        The earlier table stays in force until the new one is complete.  A key with very many rows is
        written by several tasks, into several files of its bucket.
        """
        version = spare_version(df.sparkSession, self._place(name))
        dealt = df.hint("rebalance", self.buckets, self.key)
        writer = dealt.write.bucketBy(self.buckets, self.key).sortBy(self.key).mode("overwrite")
        writer.option("path", version).saveAsTable(self._entry(name, version))
        return df.sparkSession.table(self._entry(name, version))

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """The table ``name`` as stored last, by this session or an earlier one."""
        version = current_version(spark, self._place(name))
        if version is None:
            raise FileNotFoundError(f"no table {name} in {self.buckets} buckets under {self.root}")
        entry = self._entry(name, version)
        if not spark.catalog.tableExists(entry):
            columns = spark.read.parquet(version).schema.toDDL()
            location = version.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(
                f"CREATE TABLE {entry} ({columns}) USING parquet "
                f"CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`) INTO {self.buckets} BUCKETS LOCATION '{location}'"
            )
        return spark.table(entry)
