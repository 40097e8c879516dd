"""The history of every establishment over successive full deliveries."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscope.schemas import ESTABLISHMENTS, SIRET
from regiscope.sources.storage import current_version, path_exists, replace_table, write_table


@dataclass(frozen=True)
class EstablishmentPeriods:
    """Periods in which successive deliveries gave an establishment the same values.

    The table ``lasting`` has the periods that last and those that the latest delivery ended.  Each
    delivery replaces it as a whole, in one pass over both registers.  Before that, the periods ended by the
    delivery before are put into a folder of that delivery under ``ended``, where they never change again.
    They are read from there only once the new table is complete, so a stop midway leaves the earlier
    state in force and the delivery can be added again.
    """

    root: str

    def last_delivery(self, spark: SparkSession) -> dt.date | None:
        """The date of the latest delivery added; None before the first."""
        path = current_version(spark, f"{self.root}/lasting")
        return None if path is None else spark.read.parquet(path).where(f"{SIRET} IS NULL").first()["valid_from"]

    def _latest(self, spark: SparkSession) -> tuple[DataFrame, bool]:
        """The periods in the table ``lasting``, and whether it has the ended ones too: older stores keep all of them under ``ended``."""
        table = spark.read.parquet(current_version(spark, f"{self.root}/lasting")).where(f"{SIRET} IS NOT NULL")
        has_ended = "valid_to" in table.columns
        return (table if has_ended else table.withColumn("valid_to", F.lit(None).cast("date"))), has_ended

    def add(self, delivered: dt.date, establishments: DataFrame) -> None:
        """Add a full delivery; one that was added before changes nothing.

        Repeated lines count once.  Deliveries must come in the order of their dates.  Lines are
        compared in all columns, NULL being equal to NULL.
        """
        spark = establishments.sparkSession
        last = self.last_delivery(spark)
        if last == delivered:
            return
        if last and last > delivered:
            raise ValueError(f"{self.root} already holds the later delivery of {last}")
        columns = ESTABLISHMENTS.fieldNames()
        lines = establishments.select(columns).where(f"{SIRET} IS NOT NULL").dropDuplicates([SIRET])
        never = F.lit(None).cast("date")
        if last is None:
            periods = lines.select("*", F.lit(delivered).alias("valid_from"), never.alias("valid_to"))
        else:
            latest, has_ended = self._latest(spark)
            if has_ended:
                write_table(latest.where("valid_to IS NOT NULL"), f"{self.root}/ended/{last}", mode="overwrite")
            stored, new = latest.where("valid_to IS NULL").alias("stored"), lines.alias("new")
            met = stored.join(new, F.col(f"stored.{SIRET}") == F.col(f"new.{SIRET}"), "full")
            alike = F.lit(True)
            for c in columns:
                alike &= F.col(f"stored.{c}").eqNullSafe(F.col(f"new.{c}"))

            def period(side: str, valid_from: Column, valid_to: Column) -> Column:
                return F.struct(*[F.col(f"{side}.{c}").alias(c) for c in columns], valid_from.alias("valid_from"), valid_to.alias("valid_to"))

            since = F.when(alike, F.col("stored.valid_from")).otherwise(F.lit(delivered))
            ended = F.when(F.col(f"stored.{SIRET}").isNotNull() & ~alike, period("stored", F.col("stored.valid_from"), F.lit(delivered)))
            lasting = F.when(F.col(f"new.{SIRET}").isNotNull(), period("new", since, never))
            periods = met.select(F.explode(F.array(ended, lasting)).alias("period")).where("period IS NOT NULL").select("period.*")
        mark = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in ESTABLISHMENTS], F.lit(delivered).alias("valid_from"), never.alias("valid_to"))
        replace_table(periods.union(mark), f"{self.root}/lasting")

    def read(self, spark: SparkSession) -> DataFrame:
        """All periods: the columns of the establishments, valid_from and valid_to (NULL while one lasts)."""
        last = self.last_delivery(spark)
        if last is None:
            raise FileNotFoundError(f"no deliveries under {self.root}")
        latest, has_ended = self._latest(spark)
        if not path_exists(spark, f"{self.root}/ended"):
            return latest
        ended = spark.read.schema(latest.schema).option("recursiveFileLookup", "true").parquet(f"{self.root}/ended")
        return latest.union(ended.where(F.col("valid_to") < F.lit(last) if has_ended else F.col("valid_to") <= F.lit(last)))

    def state_on(self, spark: SparkSession, date: dt.date) -> DataFrame:
        """The register as the latest delivery up to ``date`` gave it, each line once."""
        periods = self.read(spark).where((F.col("valid_from") <= F.lit(date)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(date))))
        return periods.drop("valid_from", "valid_to")
