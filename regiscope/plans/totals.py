"""Department counts that follow the deliveries by counting only what changed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscope.operators.counts import counts_multi_target
from regiscope.plans.departments import DEPARTMENT_TARGETS, counts_by_department
from regiscope.plans.register import department_expr, has_department
from regiscope.schemas import DEPARTMENT, SIREN
from regiscope.sources.storage import current_version, replace_table


def department_count_differences(
    previous: DataFrame, current: DataFrame, legal_units: DataFrame, targets: Sequence[str] = DEPARTMENT_TARGETS
) -> DataFrame:
    """(target, code, count, dpt): by how much each department count rises or falls from one delivery to the next.

    Lines are added up per legal unit and department, those of the earlier delivery as -1.  What is in
    both cancels out in the tasks that read it or right after the shuffle, so only the differing lines
    meet the legal units.  Repeated lines count each time.
    """

    def signed(lines: DataFrame, sign: int) -> DataFrame:
        return lines.where(has_department()).select(SIREN, department_expr().alias(DEPARTMENT), F.lit(sign).cast("long").alias("n"))

    moved = signed(previous, -1).union(signed(current, 1)).groupBy(SIREN, DEPARTMENT).agg(F.sum("n").alias("n")).where("n != 0")
    changed = moved.join(legal_units.select(SIREN, *targets), SIREN)
    return counts_multi_target(changed, list(targets), DEPARTMENT, weight="n").where("count != 0")


@dataclass(frozen=True)
class DepartmentTotals:
    """Stored department counts, and the name of the delivery that they stand for.

    Counts and name are one table, which is replaced as a whole.  So a stop midway leaves the earlier
    delivery's counts in force, and the update can simply be repeated.
    """

    root: str

    def _stored(self, spark: SparkSession) -> DataFrame | None:
        path = current_version(spark, self.root)
        return spark.read.parquet(path) if path else None

    def _replace(self, counts: DataFrame, delivery: str) -> None:
        # The row without a target keeps the name where no count is left.
        name = counts.sparkSession.range(1).select(
            F.lit(None).cast("string").alias("target"),
            F.lit(None).cast("string").alias("code"),
            F.lit(0).cast("long").alias("count"),
            F.lit(None).cast("string").alias(DEPARTMENT),
        )
        replace_table(counts.union(name).withColumn("delivery", F.lit(delivery)), self.root)

    def delivery(self, spark: SparkSession) -> str | None:
        """The delivery that the stored counts stand for; None before the first."""
        stored = self._stored(spark)
        return None if stored is None else stored.where("target IS NULL").first()["delivery"]

    def read(self, spark: SparkSession) -> DataFrame:
        """(target, code, count, dpt) of the delivery applied last."""
        stored = self._stored(spark)
        if stored is None:
            raise FileNotFoundError(f"no counts under {self.root}")
        return stored.where("target IS NOT NULL").drop("delivery")

    def start(self, delivery: str, establishments: DataFrame, legal_units: DataFrame) -> None:
        """Count a whole delivery and store the result in place of whatever is there."""
        self._replace(counts_by_department(establishments, legal_units), delivery)

    def apply(self, delivery: str, establishments: DataFrame, after: str, previous: DataFrame, legal_units: DataFrame) -> None:
        """Bring the counts from the delivery ``after``, whose lines are ``previous``, to ``delivery``.

        Applying the delivery that the counts already stand for changes nothing; any other order of
        deliveries is an error.
        """
        spark = establishments.sparkSession
        stored = self.delivery(spark)
        if stored == delivery:
            return
        if stored != after:
            raise ValueError(f"{self.root} holds the counts of {stored}, not of {after}")
        changes = department_count_differences(previous, establishments, legal_units)
        counts = self.read(spark).unionByName(changes).groupBy("target", "code", DEPARTMENT).agg(F.sum("count").alias("count"))
        self._replace(counts.where("count > 0").select("target", "code", "count", DEPARTMENT), delivery)
