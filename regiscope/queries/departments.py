"""Department-level queries: extracts, top-ten dashboards, totals and code checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscope.operators import ranking
from regiscope.operators.counts import counts_multi_target as stacked_counts
from regiscope.plans import delivery
from regiscope.plans import departments as plans
from regiscope.plans.register import department_expr, has_department, merged_key_counts
from regiscope.queries.sql import (
    DEPARTMENT_COUNTS_CTE,
    MERGED_CTE,
    normalize_code_sql,
    with_ctes,
)
from regiscope.schemas import DEPARTMENT, LEGAL_CATEGORY
from regiscope.session import new_run_dir
from regiscope.sources import tables
from regiscope.sources.extracts import extract_name, extract_sink
from regiscope.sources.storage import read_stored, write_table


def _department_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.counts_by_department(
        tables.establishments(spark, tables_dir), tables.legal_units(spark, tables_dir)
    )


def counts_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged establishments per department, by legal category and by activity.

    Both extracts come from one pass over the registers: the stacked counts are
    stored once (Parquet), published from storage as
    ``categorieJuridiqueUniteLegale_by_dpt`` and ``activitePrincipaleUniteLegale_by_dpt``
    (CSV, no index column), and returned from storage.
    """
    counts = _department_counts(spark, tables_dir)
    run = new_run_dir(spark, "department-extracts")
    stored = read_stored(spark, write_table(counts, f"{run}/counts"), like=counts)
    extract_sink(stored, run, DEPARTMENT, plans.DEPARTMENT_TARGETS, persist=False)
    return stored


COUNTS_BY_DEPARTMENT_SQL = with_ctes(MERGED_CTE, DEPARTMENT_COUNTS_CTE) + "SELECT * FROM dept_counts"


def counts_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged establishments per (legal category, department); NULL categories kept, NULL departments dropped."""
    counts = _department_counts(spark, tables_dir)
    return plans.target_counts(counts, LEGAL_CATEGORY).select(
        F.col("code").alias(LEGAL_CATEGORY), "count", DEPARTMENT
    )


COUNTS_BY_KEY_SQL = with_ctes(MERGED_CTE) + (
    "SELECT categorieJuridiqueUniteLegale, CAST(count(*) AS BIGINT) AS count, dpt "
    "FROM merged WHERE dpt IS NOT NULL GROUP BY 1, 3"
)

MULTI_TARGETS = (
    "categorieJuridiqueUniteLegale",
    "activitePrincipaleUniteLegale",
    "etab_etatAdministratifEtablissement",
)


def counts_multi_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department counts for three targets at once, one of them an establishment column.

    The establishment-side target joins the department in the per-siren
    pre-count, so the registers are still read once.
    """
    partial = merged_key_counts(
        tables.establishments(spark, tables_dir),
        tables.legal_units(spark, tables_dir),
        {
            DEPARTMENT: department_expr(),
            "etab_etatAdministratifEtablissement": F.col("etatAdministratifEtablissement"),
        },
        list(MULTI_TARGETS[:2]),
        establishment_filter=has_department(),
    )
    return stacked_counts(partial, MULTI_TARGETS, DEPARTMENT, weight="n")


COUNTS_MULTI_TARGET_SQL = with_ctes(MERGED_CTE) + " UNION ALL ".join(
    f"SELECT '{t}' AS target, {t} AS code, CAST(count(*) AS BIGINT) AS count, dpt "
    f"FROM merged WHERE dpt IS NOT NULL GROUP BY 2, 4"
    for t in MULTI_TARGETS
)


def top_n_per_group(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent legal-category codes per department, no dictionary applied."""
    legal = plans.target_counts(_department_counts(spark, tables_dir), LEGAL_CATEGORY)
    order = [F.col("count").desc(), F.col("code").asc_nulls_last()]
    return ranking.top_n_per_group(legal, DEPARTMENT, order, n)


TOP_N_PER_GROUP_SQL = with_ctes(MERGED_CTE, DEPARTMENT_COUNTS_CTE) + (
    "SELECT code, count, dpt FROM (SELECT *, row_number() OVER (PARTITION BY dpt "
    "ORDER BY count DESC, code ASC NULLS LAST) AS rn FROM dept_counts "
    "WHERE target = 'categorieJuridiqueUniteLegale') WHERE rn <= 10"
)


def top_legal_categories_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten labelled legal categories per department: the first dashboard chart's data."""
    legal = plans.target_counts(_department_counts(spark, tables_dir), LEGAL_CATEGORY)
    return plans.top_legal_categories_by_department(
        legal, tables.legal_category_labels(spark, tables_dir)
    )


TOP_LEGAL_CTE = (
    "top_legal AS (SELECT label, total, dpt FROM ("
    "SELECT l.label, d.count AS total, d.dpt, row_number() OVER (PARTITION BY d.dpt "
    "ORDER BY d.count DESC, d.code ASC) AS rn FROM (SELECT "
    + normalize_code_sql("code")
    + " AS code, count, dpt FROM dept_counts WHERE target = 'categorieJuridiqueUniteLegale' "
    "AND code IS NOT NULL) d JOIN legal_category_labels l ON d.code = l.code) WHERE rn <= 10)"
)

TOP_LEGAL_CATEGORIES_BY_DEPARTMENT_SQL = (
    with_ctes(MERGED_CTE, DEPARTMENT_COUNTS_CTE, TOP_LEGAL_CTE) + "SELECT * FROM top_legal"
)


def top_activities_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten labelled activities per department: the second dashboard chart's data."""
    activity = plans.target_counts(_department_counts(spark, tables_dir), "activitePrincipaleUniteLegale")
    return plans.top_activities_by_department(activity, tables.activity_labels(spark, tables_dir))


TOP_ACTIVITIES_BY_DEPARTMENT_SQL = with_ctes(MERGED_CTE, DEPARTMENT_COUNTS_CTE) + (
    "SELECT label, total, dpt FROM (SELECT l.label, d.count AS total, d.dpt, "
    "row_number() OVER (PARTITION BY d.dpt ORDER BY d.count DESC, d.code ASC) AS rn "
    "FROM dept_counts d JOIN activity_labels l ON d.code = l.code "
    "WHERE d.target = 'activitePrincipaleUniteLegale') WHERE rn <= 10"
)


def sorted_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The department selector's options: departments of the first chart, sorted as text."""
    top = top_legal_categories_by_department(spark, tables_dir)
    return ranking.sorted_options(top, DEPARTMENT)


SORTED_OPTIONS_SQL = with_ctes(MERGED_CTE, DEPARTMENT_COUNTS_CTE, TOP_LEGAL_CTE) + (
    "SELECT CAST(row_number() OVER (ORDER BY dpt COLLATE \"binary\") AS INTEGER) AS position, dpt "
    "FROM (SELECT DISTINCT dpt FROM top_legal)"
)


def ranked_slice(spark: SparkSession, tables_dir: str, department: str = "13") -> DataFrame:
    """One department's (label, total) bars, largest first, with their position."""
    top = top_legal_categories_by_department(spark, tables_dir)
    return ranking.ranked_slice(top, DEPARTMENT, department)


RANKED_SLICE_SQL = with_ctes(MERGED_CTE, DEPARTMENT_COUNTS_CTE, TOP_LEGAL_CTE) + (
    "SELECT CAST(row_number() OVER (ORDER BY total DESC, label COLLATE \"binary\" ASC) AS INTEGER) "
    "AS position, label, total FROM top_legal WHERE dpt = '13'"
)


def tag_literal(spark: SparkSession, tables_dir: str, department: str = "75") -> DataFrame:
    """Legal-category counts of one department's merged rows, tagged with that department."""
    return plans.department_slice_counts(
        tables.establishments(spark, tables_dir), tables.legal_units(spark, tables_dir), department
    )


TAG_LITERAL_SQL = with_ctes(MERGED_CTE) + (
    "SELECT categorieJuridiqueUniteLegale, CAST(count(*) AS BIGINT) AS count, '75' AS dpt "
    "FROM merged WHERE dpt = '75' GROUP BY 1"
)


def department_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged establishments and distinct legal units per department."""
    return plans.department_totals(
        tables.establishments(spark, tables_dir), tables.legal_units(spark, tables_dir)
    )


DEPARTMENT_TOTALS_SQL = with_ctes(MERGED_CTE) + (
    "SELECT dpt, CAST(count(*) AS BIGINT) AS establishments, "
    "CAST(count(DISTINCT siren) AS BIGINT) AS legal_units FROM merged WHERE dpt IS NOT NULL GROUP BY 1"
)


def approx_distinct_legal_units_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct legal units per department from mergeable sketches (HyperLogLog++)."""
    return plans.approx_distinct_legal_units_by_department(
        tables.establishments(spark, tables_dir), tables.legal_units(spark, tables_dir)
    )


def unknown_legal_category_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legal-category codes in use that the dictionary lacks, with the lines and units they cover."""
    return plans.unknown_codes(
        tables.establishments(spark, tables_dir),
        tables.legal_units(spark, tables_dir),
        tables.legal_category_labels(spark, tables_dir),
        LEGAL_CATEGORY,
    )


UNKNOWN_LEGAL_CATEGORY_CODES_SQL = with_ctes(MERGED_CTE) + (
    "SELECT categorieJuridiqueUniteLegale AS code, CAST(count(*) AS BIGINT) AS establishments, "
    "CAST(count(DISTINCT siren) AS BIGINT) AS legal_units FROM merged "
    "WHERE categorieJuridiqueUniteLegale IS NOT NULL AND categorieJuridiqueUniteLegale NOT IN "
    "(SELECT code FROM legal_category_labels) GROUP BY 1"
)


def unknown_activity_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity codes in use that the dictionary lacks (old nomenclatures included), with coverage."""
    return plans.unknown_codes(
        tables.establishments(spark, tables_dir),
        tables.legal_units(spark, tables_dir),
        tables.activity_labels(spark, tables_dir),
        "activitePrincipaleUniteLegale",
        with_nomenclatures=True,
    )


UNKNOWN_ACTIVITY_CODES_SQL = with_ctes(MERGED_CTE) + (
    "SELECT activitePrincipaleUniteLegale AS code, "
    "string_agg(DISTINCT nomenclatureActivitePrincipaleUniteLegale, ',' "
    "ORDER BY nomenclatureActivitePrincipaleUniteLegale) AS nomenclatures, "
    "CAST(count(*) AS BIGINT) AS establishments, "
    "CAST(count(DISTINCT siren) AS BIGINT) AS legal_units FROM merged "
    "WHERE activitePrincipaleUniteLegale IS NOT NULL AND activitePrincipaleUniteLegale NOT IN "
    "(SELECT code FROM activity_labels) GROUP BY 1"
)


def department_extract_names() -> list[str]:
    return [extract_name(t, DEPARTMENT) for t in plans.DEPARTMENT_TARGETS]


def department_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department: merged establishments, active ones, head offices, legal units, processing span."""
    return plans.department_profile(
        tables.establishments(spark, tables_dir), tables.legal_units(spark, tables_dir)
    )


DEPARTMENT_PROFILE_SQL = with_ctes(MERGED_CTE) + (
    "SELECT dpt, CAST(count(*) AS BIGINT) AS establishments, "
    "CAST(count(*) FILTER (WHERE etab_etatAdministratifEtablissement = 'A') AS BIGINT) AS active, "
    "CAST(count(*) FILTER (WHERE etab_etablissementSiege = 'true') AS BIGINT) AS head_offices, "
    "CAST(count(DISTINCT siren) AS BIGINT) AS legal_units, "
    "min(etab_dateDernierTraitementEtablissement) AS first_processed, "
    "max(etab_dateDernierTraitementEtablissement) AS last_processed "
    "FROM merged WHERE dpt IS NOT NULL GROUP BY 1"
)


def establishments_by_status_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged establishments per department, legal category and establishment state (active or closed)."""
    return plans.establishments_by_status(
        tables.establishments(spark, tables_dir), tables.legal_units(spark, tables_dir)
    )


ESTABLISHMENTS_BY_STATUS_BY_DEPARTMENT_SQL = with_ctes(MERGED_CTE) + (
    "SELECT dpt, categorieJuridiqueUniteLegale, etab_etatAdministratifEtablissement AS "
    "etatAdministratifEtablissement, CAST(count(*) AS BIGINT) AS establishments "
    "FROM merged WHERE dpt IS NOT NULL GROUP BY 1, 2, 3"
)


def activity_concentration_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each department's most frequent activity and the share of its establishments it holds."""
    activity = plans.target_counts(_department_counts(spark, tables_dir), "activitePrincipaleUniteLegale")
    return plans.activity_concentration(activity)


CONCENTRATION_CTE = (
    "a AS (SELECT * FROM dept_counts WHERE target = 'activitePrincipaleUniteLegale'), "
    "tot AS (SELECT dpt, CAST(sum(count) AS BIGINT) AS establishments FROM a GROUP BY 1), "
    "best AS (SELECT dpt, code, count, row_number() OVER (PARTITION BY dpt ORDER BY count DESC, code) "
    "AS rn FROM a WHERE code IS NOT NULL)"
)

ACTIVITY_CONCENTRATION_BY_DEPARTMENT_SQL = with_ctes(
    MERGED_CTE, DEPARTMENT_COUNTS_CTE, CONCENTRATION_CTE
) + (
    "SELECT t.dpt, t.establishments, b.code AS top_activity, b.count AS top_count, "
    "round(b.count / t.establishments, 6) AS top_share FROM tot t "
    "LEFT JOIN best b ON b.dpt = t.dpt AND b.rn = 1"
)


def late_lines_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Establishment lines per department and how many lag at least 30 days behind their legal unit."""
    return delivery.late_lines_by_department(tables.establishments(spark, tables_dir))


LATE_LINES_BY_DEPARTMENT_SQL = (
    "WITH newest AS (SELECT siren, max(dateDernierTraitementEtablissement) AS latest FROM establishments GROUP BY siren), "
    "lines AS (SELECT NULLIF(substr(codeCommuneEtablissement, 1, 2), '') AS dpt, "
    "COALESCE(CAST(dateDernierTraitementEtablissement <= latest - INTERVAL 30 DAYS AS INT), 0) AS late "
    "FROM establishments LEFT JOIN newest USING (siren)) "
    "SELECT dpt, CAST(count(*) AS BIGINT) AS lines, CAST(sum(late) AS BIGINT) AS late_lines, "
    "round(sum(late) / count(*), 6) AS late_share FROM lines WHERE dpt IS NOT NULL GROUP BY dpt"
)


def legal_unit_size_bands_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged establishments and distinct legal units per department and legal-unit head-count band."""
    return plans.size_bands_by_department(
        tables.establishments(spark, tables_dir), tables.legal_units(spark, tables_dir)
    )


LEGAL_UNIT_SIZE_BANDS_BY_DEPARTMENT_SQL = with_ctes(MERGED_CTE) + (
    "SELECT dpt, trancheEffectifsUniteLegale, CAST(count(*) AS BIGINT) AS establishments, "
    "CAST(count(DISTINCT siren) AS BIGINT) AS legal_units FROM merged WHERE dpt IS NOT NULL GROUP BY 1, 2"
)


def creations_by_year_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged establishments per department and creation year, with how many are still active."""
    return plans.creations_by_year(
        tables.establishments(spark, tables_dir), tables.legal_units(spark, tables_dir)
    )


CREATIONS_BY_YEAR_BY_DEPARTMENT_SQL = with_ctes(MERGED_CTE) + (
    "SELECT dpt, CASE WHEN regexp_matches(etab_dateCreationEtablissement, '^[0-9]{4}-') "
    "THEN substr(etab_dateCreationEtablissement, 1, 4) END AS year, "
    "CAST(count(*) AS BIGINT) AS establishments, "
    "CAST(count(*) FILTER (WHERE etab_etatAdministratifEtablissement = 'A') AS BIGINT) AS active "
    "FROM merged WHERE dpt IS NOT NULL GROUP BY 1, 2"
)


def closure_rate_by_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, closed lines and closed share per activity code of the legal unit, with its label."""
    return plans.closure_rate_by_activity(
        tables.establishments(spark, tables_dir),
        tables.legal_units(spark, tables_dir),
        tables.activity_labels(spark, tables_dir),
    )


CLOSURE_CTE = (
    "c AS (SELECT activitePrincipaleUniteLegale AS code, CAST(count(*) AS BIGINT) AS lines, "
    "CAST(count(*) FILTER (WHERE etab_etatAdministratifEtablissement = 'F') AS BIGINT) AS closed "
    "FROM merged WHERE activitePrincipaleUniteLegale IS NOT NULL GROUP BY 1)"
)

CLOSURE_RATE_BY_ACTIVITY_SQL = with_ctes(MERGED_CTE, CLOSURE_CTE) + (
    "SELECT c.code, l.label, c.lines, c.closed, round(c.closed / c.lines, 6) AS closed_share "
    "FROM c LEFT JOIN activity_labels l ON l.code = c.code"
)
