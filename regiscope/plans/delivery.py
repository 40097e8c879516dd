"""Checks on how up to date the lines of a delivery are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscope.functions.codes import department_code
from regiscope.schemas import COMMUNE_CODE, DEPARTMENT, SIREN

PROCESSED = "dateDernierTraitementEtablissement"


def late_lines_by_department(
    establishments: DataFrame, min_days: int = 30, commune_code: str = COMMUNE_CODE
) -> DataFrame:
    """Lines per department and how many lag behind their legal unit.

    A line is late when its last-processing time is at least ``min_days`` days
    before the latest one of any line with the same siren.  That depends on the
    rows alone, not on their order or files.  Lines without a siren or a time are
    never late; lines without a department are left out, but their times count.
    Columns: dpt, lines, late_lines, late_share (rounded to 6 decimals).
    """
    latest = establishments.groupBy(SIREN).agg(F.max(PROCESSED).alias("_latest"))
    lines = establishments.select(
        SIREN, PROCESSED, department_code(commune_code).alias(DEPARTMENT)
    ).where(F.col(DEPARTMENT).isNotNull())
    threshold = F.col("_latest") - F.expr(f"INTERVAL {int(min_days)} DAYS")
    late = F.coalesce((F.col(PROCESSED) <= threshold).cast("int"), F.lit(0))
    per_dpt = (
        lines.join(latest, SIREN, "left")
        .groupBy(DEPARTMENT)
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(late).alias("late_lines"))
    )
    return per_dpt.withColumn("late_share", F.round(F.col("late_lines") / F.col("lines"), 6))
