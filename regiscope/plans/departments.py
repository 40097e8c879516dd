"""Department-level counts and the two department dashboards' data.

Both department extracts (legal category and activity) come from a single pass:
the target columns are stacked next to each row and one aggregation counts
(target, code, department).  The per-key driver loop of a naive implementation
(one filter and one job per department) is replaced by one ``groupBy``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscope.functions.codes import normalize_code
from regiscope.operators.counts import counts_multi_target
from regiscope.operators.joins import bounded_broadcast
from regiscope.operators.labels import decode_labels
from regiscope.operators.ranking import top_n_per_group
from regiscope.plans.register import department_expr, has_department, merged_key_counts
from regiscope.schemas import (
    ACTIVITY,
    COMMUNE_CODE,
    DEPARTMENT,
    LEGAL_CATEGORY,
    NOMENCLATURE,
    SIREN,
)

DEPARTMENT_TARGETS = (LEGAL_CATEGORY, ACTIVITY)


def counts_by_department_from_merged(
    merged: DataFrame,
    targets: Sequence[str] = DEPARTMENT_TARGETS,
    department: str = DEPARTMENT,
) -> DataFrame:
    """(target, code, count, dpt) over an already merged register, in one pass."""
    return counts_multi_target(merged, targets, department)


def counts_by_department(
    establishments: DataFrame,
    legal_units: DataFrame,
    targets: Sequence[str] = DEPARTMENT_TARGETS,
    commune_code: str = COMMUNE_CODE,
) -> DataFrame:
    """(target, code, count, dpt) straight from the two registers.

    Establishment lines are pre-counted per (siren, dpt) before meeting the legal
    units (see ``merged_key_counts``); the stacked targets are then summed.
    Lines with no department never leave the scan.
    """
    partial = merged_key_counts(
        establishments,
        legal_units,
        {DEPARTMENT: department_expr(commune_code)},
        list(targets),
        establishment_filter=has_department(commune_code),
    )
    return counts_multi_target(partial, targets, DEPARTMENT, weight="n")


def target_counts(counts: DataFrame, target: str) -> DataFrame:
    """One target's rows of the stacked counts as (code, count, dpt)."""
    return counts.where(F.col("target") == target).select("code", "count", DEPARTMENT)


def top_legal_categories_by_department(
    legal_counts: DataFrame, labels: DataFrame, n: int = 10
) -> DataFrame:
    """Top ``n`` labelled legal categories per department: (label, total, dpt).

    NULL codes drop, codes are normalised to plain integers, unknown codes drop
    and the rest are decoded *before* ranking; ties go to the smaller code.
    """
    rows = legal_counts.where(F.col("code").isNotNull()).select(
        normalize_code("code").alias("code"), "count", DEPARTMENT
    )
    return _rank_labelled(rows, labels, n)


def top_activities_by_department(
    activity_counts: DataFrame, labels: DataFrame, n: int = 10
) -> DataFrame:
    """Top ``n`` labelled activities per department: (label, total, dpt).

    Unknown, old-nomenclature and NULL codes drop before ranking.
    """
    return _rank_labelled(activity_counts, labels, n)


def _rank_labelled(rows: DataFrame, labels: DataFrame, n: int) -> DataFrame:
    decoded = decode_labels(rows.withColumn("label", F.col("code")), "label", labels)
    ranked = top_n_per_group(
        decoded, DEPARTMENT, [F.col("count").desc(), F.col("code").asc_nulls_last()], n
    )
    return ranked.select("label", F.col("count").alias("total"), DEPARTMENT)


def department_totals(
    establishments: DataFrame, legal_units: DataFrame, commune_code: str = COMMUNE_CODE
) -> DataFrame:
    """Merged establishments and distinct legal units per department.

    After the per-(siren, dpt) pre-count, each row is one legal unit in one
    department, so counting rows gives distinct legal units exactly without a
    separate distinct aggregation.
    """
    partial = merged_key_counts(
        establishments,
        legal_units,
        {DEPARTMENT: department_expr(commune_code)},
        establishment_filter=has_department(commune_code),
        per_unit=True,
    )
    return partial.groupBy(DEPARTMENT).agg(
        F.sum("n").cast("long").alias("establishments"),
        F.count(F.lit(1)).cast("long").alias("legal_units"),
    )


def approx_distinct_legal_units_by_department(
    establishments: DataFrame,
    legal_units: DataFrame,
    relative_error: float = 0.01,
    commune_code: str = COMMUNE_CODE,
) -> DataFrame:
    """Estimated distinct legal units per department (HyperLogLog++).

    One shuffle (the semi-join that drops lines without a legal unit); the
    per-department sketches are built partially in every task and merged, so no
    exact distinct set is ever shuffled.  ``relative_error`` is the sketch's
    standard error; the default keeps estimates well within 5%.
    """
    lines = establishments.where(has_department(commune_code)).select(
        SIREN, department_expr(commune_code).alias(DEPARTMENT)
    )
    matched = lines.join(legal_units.select(SIREN), on=SIREN, how="left_semi")
    return matched.groupBy(DEPARTMENT).agg(
        F.approx_count_distinct(SIREN, relative_error).cast("long").alias("legal_units_estimate")
    )


def department_slice_counts(
    establishments: DataFrame,
    legal_units: DataFrame,
    department: str,
    value: str = LEGAL_CATEGORY,
    commune_code: str = COMMUNE_CODE,
) -> DataFrame:
    """Counts of ``value`` among one department's merged rows, tagged with the department.

    The department test is written as a commune-code prefix, which reaches the
    Parquet scan as a pushed filter (a department is exactly the first two
    characters, so a two-character prefix selects the same lines).
    """
    if len(department) == 2:
        selected = F.col(commune_code).startswith(department)
    else:
        selected = department_expr(commune_code) == F.lit(department)
    partial = merged_key_counts(
        establishments, legal_units, {}, [value], establishment_filter=selected
    )
    return (
        partial.groupBy(value)
        .agg(F.sum("n").cast("long").alias("count"))
        .withColumn(DEPARTMENT, F.lit(department))
    )


def unknown_codes(
    establishments: DataFrame,
    legal_units: DataFrame,
    dictionary: DataFrame,
    value: str,
    with_nomenclatures: bool = False,
) -> DataFrame:
    """Codes in use among merged rows that the dictionary lacks, with what they cover.

    The dictionary test runs first on the legal units (a broadcast anti-join),
    so only units with unknown codes meet the pre-counted establishment lines.
    Columns: code, [nomenclatures,] establishments, legal_units.
    """
    units = legal_units.where(F.col(value).isNotNull())
    codes = bounded_broadcast(
        dictionary.select(F.col("code").alias("_dict_code")), bounded_by=dictionary
    )
    unknown_units = units.join(codes, units[value] == codes["_dict_code"], "left_anti")
    carried = [value] + ([NOMENCLATURE] if with_nomenclatures else [])
    partial = merged_key_counts(establishments, unknown_units, {}, carried, per_unit=True)
    aggs = [
        F.sum("n").cast("long").alias("establishments"),
        F.count(F.lit(1)).cast("long").alias("legal_units"),
    ]
    if with_nomenclatures:
        nomenclatures = F.array_join(F.array_sort(F.collect_set(NOMENCLATURE)), ",")
        aggs.insert(0, F.nullif(nomenclatures, F.lit("")).alias("nomenclatures"))
    return partial.groupBy(F.col(value).alias("code")).agg(*aggs)


def department_profile(
    establishments: DataFrame, legal_units: DataFrame, commune_code: str = COMMUNE_CODE
) -> DataFrame:
    """One row per department describing its merged establishments, in one pass.

    Columns: dpt; establishments (merged lines); active (lines whose
    administrative state is ``A``); head_offices (lines flagged as head office);
    legal_units (distinct siren); first_processed and last_processed (range of
    the lines' last-processing times).  Lines are pre-aggregated per (siren, dpt)
    before the join, so a legal unit with many establishments adds one row.
    """
    lines = establishments.where(has_department(commune_code))
    partial = (
        lines.select(
            SIREN,
            department_expr(commune_code).alias(DEPARTMENT),
            (F.col("etatAdministratifEtablissement") == "A").cast("int").alias("_active"),
            (F.col("etablissementSiege") == "true").cast("int").alias("_head"),
            F.col("dateDernierTraitementEtablissement").alias("_processed"),
        )
        .groupBy(SIREN, DEPARTMENT)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("_active").alias("active"),
            F.sum("_head").alias("head"),
            F.min("_processed").alias("first"),
            F.max("_processed").alias("last"),
        )
        .join(legal_units.select(SIREN), on=SIREN, how="left_semi")
    )
    return partial.groupBy(DEPARTMENT).agg(
        F.sum("n").cast("long").alias("establishments"),
        F.coalesce(F.sum("active"), F.lit(0)).cast("long").alias("active"),
        F.coalesce(F.sum("head"), F.lit(0)).cast("long").alias("head_offices"),
        F.count(F.lit(1)).cast("long").alias("legal_units"),
        F.min("first").alias("first_processed"),
        F.max("last").alias("last_processed"),
    )


def establishments_by_status(
    establishments: DataFrame,
    legal_units: DataFrame,
    status: str = "etatAdministratifEtablissement",
    value: str = LEGAL_CATEGORY,
    commune_code: str = COMMUNE_CODE,
) -> DataFrame:
    """Merged establishments per (dpt, legal category, establishment state).

    The state is an establishment column, so it joins the department in the
    per-siren pre-count.  Columns: dpt, value, status, establishments.
    """
    partial = merged_key_counts(
        establishments,
        legal_units,
        {DEPARTMENT: department_expr(commune_code), status: F.col(status)},
        [value],
        establishment_filter=has_department(commune_code),
    )
    return partial.groupBy(DEPARTMENT, value, status).agg(
        F.sum("n").cast("long").alias("establishments")
    )


def activity_concentration(activity_counts: DataFrame) -> DataFrame:
    """Each department's most frequent activity and its share of the department's establishments.

    Input: (code, count, dpt) activity counts.  The top activity is the non-NULL
    code with the highest count (ties to the smaller code), chosen as the minimum
    of a (negated count, code) struct so it is an aggregate, not a window.
    Columns: dpt, establishments, top_activity, top_count, top_share (rounded to
    6 decimals).
    """
    best = F.min(F.when(F.col("code").isNotNull(), F.struct((-F.col("count")).alias("neg"), F.col("code").alias("code"))))
    per_dpt = activity_counts.groupBy(DEPARTMENT).agg(
        F.sum("count").cast("long").alias("establishments"), best.alias("_best")
    )
    top_count = (-F.col("_best.neg")).cast("long")
    return per_dpt.select(
        DEPARTMENT,
        "establishments",
        F.col("_best.code").alias("top_activity"),
        top_count.alias("top_count"),
        F.round(top_count / F.col("establishments"), 6).alias("top_share"),
    )


def size_bands_by_department(
    establishments: DataFrame,
    legal_units: DataFrame,
    band: str = "trancheEffectifsUniteLegale",
    commune_code: str = COMMUNE_CODE,
) -> DataFrame:
    """Merged establishments and distinct legal units per department and head-count band.

    The band is a legal-unit column (NULL is a band of its own).  After the
    per-(siren, dpt) pre-count each row is one legal unit in one department, so
    counting rows gives distinct legal units.  Columns: dpt, band, establishments,
    legal_units.
    """
    partial = merged_key_counts(
        establishments,
        legal_units,
        {DEPARTMENT: department_expr(commune_code)},
        [band],
        establishment_filter=has_department(commune_code),
        per_unit=True,
    )
    return partial.groupBy(DEPARTMENT, band).agg(
        F.sum("n").cast("long").alias("establishments"),
        F.count(F.lit(1)).cast("long").alias("legal_units"),
    )


def creations_by_year(
    establishments: DataFrame,
    legal_units: DataFrame,
    created: str = "dateCreationEtablissement",
    state: str = "etatAdministratifEtablissement",
    commune_code: str = COMMUNE_CODE,
) -> DataFrame:
    """Merged establishments per department and creation year, and how many are still active.

    The year is the first four characters of a ``YYYY-MM-DD`` creation date (NULL
    when the date is missing or not of that form).  Columns: dpt, year,
    establishments, active.
    """
    date = F.col(created)
    year = F.when(date.rlike("^[0-9]{4}-"), F.substring(date, 1, 4))
    partial = merged_key_counts(
        establishments,
        legal_units,
        {
            DEPARTMENT: department_expr(commune_code),
            "year": year,
            "_active": (F.col(state) == "A").cast("int"),
        },
        establishment_filter=has_department(commune_code),
    )
    return partial.groupBy(DEPARTMENT, "year").agg(
        F.sum("n").cast("long").alias("establishments"),
        F.coalesce(F.sum(F.col("n") * F.col("_active")), F.lit(0)).cast("long").alias("active"),
    )


def closure_rate_by_activity(
    establishments: DataFrame,
    legal_units: DataFrame,
    labels: DataFrame,
    activity: str = ACTIVITY,
    state: str = "etatAdministratifEtablissement",
) -> DataFrame:
    """Closed establishments per activity code of their legal unit, with the code's label.

    A line is closed when its administrative state is ``F``.  NULL activity codes
    are left out; unknown codes keep a NULL label.  Columns: code, label, lines,
    closed, closed_share (rounded to 6 decimals).
    """
    partial = merged_key_counts(
        establishments,
        legal_units,
        {"_closed": (F.col(state) == "F").cast("int")},
        [activity],
        unit_filter=F.col(activity).isNotNull(),
    )
    per_code = partial.groupBy(F.col(activity).alias("code")).agg(
        F.sum("n").cast("long").alias("lines"),
        F.coalesce(F.sum(F.col("n") * F.col("_closed")), F.lit(0)).cast("long").alias("closed"),
    )
    named = bounded_broadcast(
        labels.select(F.col("code").alias("_code"), F.col("label")), bounded_by=labels
    )
    return per_code.join(named, per_code["code"] == named["_code"], "left").select(
        "code",
        "label",
        "lines",
        "closed",
        F.round(F.col("closed") / F.col("lines"), 6).alias("closed_share"),
    )
