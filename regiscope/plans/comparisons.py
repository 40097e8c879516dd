"""What changed between two full deliveries of the establishments."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscope.plans.departments import counts_by_department_from_merged
from regiscope.plans.register import department_expr
from regiscope.schemas import DEPARTMENT, HEAD_OFFICE, SIREN, SIRET
from regiscope.sources.storage import current_version, read_stored, replace_table


@dataclass(frozen=True)
class RegisterHistory:
    """Merged registers of several deliveries, each at its own fixed place under ``root``."""

    root: str

    def has(self, spark: SparkSession, delivery: str) -> bool:
        """Whether the delivery was stored, in this session or an earlier one."""
        return current_version(spark, f"{self.root}/{delivery}") is not None

    def keep(self, delivery: str, merged: DataFrame) -> DataFrame:
        """Store a delivery's merged register, in place of what was stored for that delivery only."""
        return read_stored(merged.sparkSession, replace_table(merged, f"{self.root}/{delivery}"), like=merged)

    def read(self, spark: SparkSession, delivery: str) -> DataFrame:
        """A stored delivery, as it was merged."""
        path = current_version(spark, f"{self.root}/{delivery}")
        if path is None:
            raise FileNotFoundError(f"no delivery {delivery} under {self.root}")
        return read_stored(spark, path)


def department_count_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Department counts of two merged registers side by side; 0 where one lacks the combination."""
    before = counts_by_department_from_merged(previous).withColumns({"count_previous": F.col("count"), "count_current": F.lit(0)})
    after = counts_by_department_from_merged(current).withColumns({"count_previous": F.lit(0), "count_current": F.col("count")})
    return before.unionByName(after).groupBy("target", "code", DEPARTMENT).agg(
        F.sum("count_previous").cast("long").alias("count_previous"),
        F.sum("count_current").cast("long").alias("count_current"),
    )


def delivery_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Establishments that only one delivery has, or that differ in any column.

    Repeated lines are copies, so one of them stands for all before the deliveries meet.
    ``changed_columns`` names the differing columns in table order.
    """
    before = previous.dropDuplicates([SIRET]).withColumn("there", F.lit(True)).alias("before")
    after = current.dropDuplicates([SIRET]).withColumn("there", F.lit(True)).alias("after")
    differing = [
        F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c)) for c in current.columns if c != SIRET
    ]
    change = (
        F.when(F.col("before.there").isNull(), "added").when(F.col("after.there").isNull(), "removed").otherwise("changed")
    )
    compared = before.join(after, F.col(f"before.{SIRET}") == F.col(f"after.{SIRET}"), "full").select(
        F.coalesce(f"after.{SIRET}", f"before.{SIRET}").alias(SIRET),
        F.coalesce(f"after.{SIREN}", f"before.{SIREN}").alias(SIREN),
        change.alias("change"),
        F.concat_ws(",", *differing).alias("changed_columns"),
    )
    return compared.where("change != 'changed' OR changed_columns != ''").withColumn(
        "changed_columns", F.when(F.col("change") == "changed", F.col("changed_columns"))
    )


def head_office_moves(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Per department, the establishments of both deliveries that became or ceased to be head offices.

    The deliveries are stacked and reduced to one row per establishment, so each narrow line moves once.
    """
    is_head = F.coalesce(F.col(HEAD_OFFICE) == "true", F.lit(False))
    before = previous.select(SIRET, is_head.alias("was"), F.lit(None).cast("boolean").alias("now"), F.lit(None).cast("string").alias(DEPARTMENT))
    after = current.select(SIRET, F.lit(None).cast("boolean").alias("was"), is_head.alias("now"), department_expr().alias(DEPARTMENT))
    both = before.union(after).groupBy(SIRET).agg(
        F.bool_or("was").alias("was"), F.bool_or("now").alias("now"), F.max(DEPARTMENT).alias(DEPARTMENT)
    )
    return both.where(f"was != now AND {DEPARTMENT} IS NOT NULL").groupBy(DEPARTMENT).agg(
        F.count_if("now").alias("became"), F.count_if("was").alias("ceased")
    )


def legal_unit_coverage(legal_units: DataFrame, previous: DataFrame, current: DataFrame) -> DataFrame:
    """(siren, registered, lines_previous, lines_current) for every siren of the three registers.

    Each part starts from one register and keeps its layout, so registers stored in buckets of siren
    are compared where they lie.  A union that is grouped afterwards, or a chain of full joins, would
    move the rows.
    """
    units = legal_units.select(SIREN).distinct()
    before = previous.groupBy(SIREN).agg(F.count("*").alias("lines_previous"))
    now = current.groupBy(SIREN).agg(F.count("*").alias("lines_current"))
    parts = [
        (units.join(before, SIREN, "left").join(now, SIREN, "left"), True),
        (now.join(units, SIREN, "left_anti").join(before, SIREN, "left"), False),
        (before.join(units, SIREN, "left_anti").join(now, SIREN, "left_anti").withColumn("lines_current", F.lit(0)), False),
    ]
    columns = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("lines_previous", "lines_current")]
    first, *others = [part.select(SIREN, F.lit(registered).alias("registered"), *columns) for part, registered in parts]
    for other in others:
        first = first.union(other)
    return first
