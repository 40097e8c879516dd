"""Queries over the registers themselves: the merge, its building blocks and checks.

Each function takes the session and the folder holding the stored tables and
returns a lazy DataFrame.  The ``*_SQL`` constants state the same result in
plain SQL over the tables (DuckDB dialect) and serve as reference queries.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscope.functions.codes import department_code as department_code_expr
from regiscope.functions.codes import normalize_code as normalize_code_expr
from regiscope.operators import counts, joins, labels, relational
from regiscope.plans import register
from regiscope.queries.sql import (
    ESTABLISHMENT_COLUMNS,
    MERGED_CTE,
    MERGED_SELECT,
    UNIT_COLUMNS,
    normalize_code_sql,
    with_ctes,
)
from regiscope.schemas import (
    ACTIVITY,
    COMMUNE_CODE,
    ESTABLISHMENT_PREFIX,
    LEGAL_CATEGORY,
    MERGED_COMMUNE_CODE,
    POSTAL_CODE,
    SIREN,
)
from regiscope.session import new_run_dir, shared_dir
from regiscope.sources import tables
from regiscope.sources.storage import read_stored, replace_table, write_table

MERGED_TABLE = "unite_etab_joined"
LOCATED_TABLE = "activity_category_postal_codes"


def register_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every establishment line joined to its legal unit, with its department.

    The merged register is stored as ``unite_etab_joined``, once for each folder of tables, and a
    rerun replaces it.  The stored table is returned, so later steps read Parquet instead of
    recomputing the join.
    """
    merged = register.register_merge(
        tables.establishments(spark, tables_dir), tables.legal_units(spark, tables_dir)
    )
    source = hashlib.sha256(tables_dir.encode()).hexdigest()[:12]
    path = replace_table(merged, f"{shared_dir(spark)}/{MERGED_TABLE}/{source}")
    return read_stored(spark, path, like=merged)


REGISTER_MERGE_SQL = MERGED_SELECT


def join_prefixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Establishments joined to legal units on siren, establishment columns prefixed ``etab_``."""
    return joins.join_prefixed(
        tables.establishments(spark, tables_dir),
        tables.legal_units(spark, tables_dir),
        SIREN,
        ESTABLISHMENT_PREFIX,
    )


JOIN_PREFIXED_SQL = MERGED_SELECT.replace(
    ", NULLIF(substr(e.codeCommuneEtablissement, 1, 2), '') AS dpt", ""
)


def prefix_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The establishments with every column but siren renamed ``etab_<name>``."""
    return relational.prefix_columns(
        tables.establishments(spark, tables_dir), SIREN, ESTABLISHMENT_PREFIX
    )


PREFIX_COLUMNS_SQL = (
    "SELECT siren, "
    + ", ".join(f"{c} AS etab_{c}" for c in ESTABLISHMENT_COLUMNS)
    + " FROM establishments"
)


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Establishment lines reduced to (siren, commune code), duplicates kept."""
    return relational.project_columns(
        tables.establishments(spark, tables_dir), [SIREN, COMMUNE_CODE]
    )


PROJECT_COLUMNS_SQL = "SELECT siren, codeCommuneEtablissement FROM establishments"


def join_on_expression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged register joined to every coordinate row whose postal code equals its commune code."""
    merged = register.register_merge(
        register.located_lines(
            tables.establishments(spark, tables_dir), tables.commune_coordinates(spark, tables_dir)
        ),
        tables.legal_units(spark, tables_dir),
    )
    coordinates = joins.bounded_broadcast(tables.commune_coordinates(spark, tables_dir))
    return joins.join_on_expression(merged, coordinates, MERGED_COMMUNE_CODE, POSTAL_CODE)


JOIN_ON_EXPRESSION_SQL = with_ctes(MERGED_CTE) + (
    "SELECT m.*, c.* FROM merged m "
    "JOIN commune_coordinates c ON m.etab_codeCommuneEtablissement = c.codes_postaux"
)


def geo_subset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The located subset: five map columns of merged rows paired with matching coordinate rows.

    Stored as ``activity_category_postal_codes`` and returned from storage.
    """
    merged = register.register_merge(
        register.located_lines(
            tables.establishments(spark, tables_dir), tables.commune_coordinates(spark, tables_dir)
        ),
        tables.legal_units(spark, tables_dir),
    )
    located = register.geo_subset(merged, tables.commune_coordinates(spark, tables_dir))
    path = write_table(located, f"{new_run_dir(spark, 'located')}/{LOCATED_TABLE}")
    return read_stored(spark, path, like=located)


GEO_SUBSET_SQL = with_ctes(MERGED_CTE) + (
    "SELECT m.categorieJuridiqueUniteLegale, m.activitePrincipaleUniteLegale, "
    "c.latitude, c.longitude, c.codes_postaux FROM merged m "
    "JOIN commune_coordinates c ON m.etab_codeCommuneEtablissement = c.codes_postaux"
)


def department_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every establishment line with the department derived from its commune code."""
    e = tables.establishments(spark, tables_dir)
    return e.select("siret", COMMUNE_CODE, department_code_expr(COMMUNE_CODE).alias("dpt"))


DEPARTMENT_CODE_SQL = (
    "SELECT siret, codeCommuneEtablissement, "
    "NULLIF(substr(codeCommuneEtablissement, 1, 2), '') AS dpt FROM establishments"
)


def orphan_establishments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Establishments whose siren has no legal unit: the lines the merge drops.

    One row per siret with its siren, commune code and number of lines.  The
    anti-join runs first (adaptive execution splits a hot siren), then the few
    orphan lines are grouped.  Lines sharing a siret are copies of one line, so
    grouping by (siret, siren, commune code) yields one row per siret and stays
    a hash aggregation that combines copies inside each task.
    """
    e = tables.establishments(spark, tables_dir).select("siret", SIREN, COMMUNE_CODE)
    u = tables.legal_units(spark, tables_dir).select(SIREN)
    orphans = e.join(u, on=SIREN, how="left_anti")
    return orphans.groupBy("siret", SIREN, COMMUNE_CODE).agg(
        F.count(F.lit(1)).cast("long").alias("lines")
    )


ORPHAN_ESTABLISHMENTS_SQL = (
    "SELECT siret, min(siren) AS siren, min(codeCommuneEtablissement) AS codeCommuneEtablissement, "
    "CAST(count(*) AS BIGINT) AS lines FROM establishments e "
    "WHERE NOT EXISTS (SELECT 1 FROM legal_units u WHERE u.siren = e.siren) GROUP BY siret"
)


def distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct departments of the merged register, NULL included."""
    e = tables.establishments(spark, tables_dir)
    lines = e.select(SIREN, department_code_expr(COMMUNE_CODE).alias("dpt")).distinct()
    matched = lines.join(tables.legal_units(spark, tables_dir).select(SIREN), SIREN, "left_semi")
    return counts.distinct_keys(matched, "dpt")


DISTINCT_KEYS_SQL = with_ctes(MERGED_CTE) + "SELECT DISTINCT dpt FROM merged"


def count_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Establishment lines per commune code; NULL and empty codes are values of their own."""
    return counts.count_values(tables.establishments(spark, tables_dir), COMMUNE_CODE).select(
        COMMUNE_CODE, F.col("count").cast("long").alias("count")
    )


COUNT_VALUES_SQL = (
    "SELECT codeCommuneEtablissement, CAST(count(*) AS BIGINT) AS count "
    "FROM establishments GROUP BY 1"
)


def filter_code_prefix(spark: SparkSession, tables_dir: str, prefix: str = "2A") -> DataFrame:
    """Establishment lines whose commune code starts with a literal department prefix."""
    return relational.filter_code_prefix(
        tables.establishments(spark, tables_dir), COMMUNE_CODE, prefix
    )


FILTER_CODE_PREFIX_SQL = (
    "SELECT * FROM establishments WHERE starts_with(codeCommuneEtablissement, '2A')"
)


def filter_equals(spark: SparkSession, tables_dir: str, value: str = "1000") -> DataFrame:
    """Legal units whose legal category is exactly the given text."""
    return relational.filter_equals(tables.legal_units(spark, tables_dir), LEGAL_CATEGORY, value)


FILTER_EQUALS_SQL = "SELECT * FROM legal_units WHERE categorieJuridiqueUniteLegale = '1000'"


def drop_null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legal units with no NULL in any column."""
    return relational.drop_null_rows(tables.legal_units(spark, tables_dir))


DROP_NULL_ROWS_SQL = "SELECT * FROM legal_units WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in ["siren", *UNIT_COLUMNS]
)


def filter_known_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legal units whose legal category appears in the category dictionary."""
    return labels.filter_known_codes(
        tables.legal_units(spark, tables_dir),
        LEGAL_CATEGORY,
        tables.legal_category_labels(spark, tables_dir),
    )


FILTER_KNOWN_CODES_SQL = (
    "SELECT * FROM legal_units u WHERE categorieJuridiqueUniteLegale IN "
    "(SELECT code FROM legal_category_labels)"
)


def decode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legal units with the category code replaced by its label; unknown codes drop."""
    return labels.decode_labels(
        tables.legal_units(spark, tables_dir),
        LEGAL_CATEGORY,
        tables.legal_category_labels(spark, tables_dir),
    )


DECODE_LABELS_SQL = (
    "SELECT u.siren, u.statutDiffusionUniteLegale, u.dateCreationUniteLegale, "
    "u.denominationUniteLegale, l.label AS categorieJuridiqueUniteLegale, "
    "u.activitePrincipaleUniteLegale, u.nomenclatureActivitePrincipaleUniteLegale, "
    "u.etatAdministratifUniteLegale, u.trancheEffectifsUniteLegale, "
    "u.dateDernierTraitementUniteLegale FROM legal_units u "
    "JOIN legal_category_labels l ON u.categorieJuridiqueUniteLegale = l.code"
)


def normalize_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legal units' category codes written as plain integers, comparable with dictionary keys."""
    u = tables.legal_units(spark, tables_dir)
    return u.select(SIREN, LEGAL_CATEGORY, normalize_code_expr(LEGAL_CATEGORY).alias("code_normalized"))


NORMALIZE_CODE_SQL = (
    "SELECT siren, categorieJuridiqueUniteLegale, "
    + normalize_code_sql("categorieJuridiqueUniteLegale")
    + " AS code_normalized FROM legal_units"
)


def value_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legal units per non-NULL activity code."""
    return counts.value_frequencies(tables.legal_units(spark, tables_dir), ACTIVITY).select(
        ACTIVITY, F.col("count").cast("long").alias("count")
    )


VALUE_FREQUENCIES_SQL = (
    "SELECT activitePrincipaleUniteLegale, CAST(count(*) AS BIGINT) AS count "
    "FROM legal_units WHERE activitePrincipaleUniteLegale IS NOT NULL GROUP BY 1"
)


def exact_quantile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 0.2 and 0.8 quantiles of the activity-code frequencies among legal units."""
    freq = counts.value_frequencies(tables.legal_units(spark, tables_dir), ACTIVITY)
    return counts.exact_quantile(freq, "count", {"q20": 0.2, "q80": 0.8})


EXACT_QUANTILE_SQL = (
    "WITH f AS (SELECT count(*) AS c FROM legal_units "
    "WHERE activitePrincipaleUniteLegale IS NOT NULL GROUP BY activitePrincipaleUniteLegale) "
    "SELECT round(quantile_cont(c, 0.2), 9) AS q20, round(quantile_cont(c, 0.8), 9) AS q80 FROM f"
)


def filter_frequent_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legal units whose activity is more frequent than the 0.2 quantile of activity frequencies."""
    return counts.filter_frequent_values(tables.legal_units(spark, tables_dir), ACTIVITY, 0.2)


FILTER_FREQUENT_VALUES_SQL = (
    "WITH f AS (SELECT activitePrincipaleUniteLegale AS v, count(*) AS c FROM legal_units "
    "WHERE activitePrincipaleUniteLegale IS NOT NULL GROUP BY 1), "
    "q AS (SELECT round(quantile_cont(c, 0.2), 9) AS q FROM f) "
    "SELECT u.* FROM legal_units u WHERE u.activitePrincipaleUniteLegale IN "
    "(SELECT v FROM f, q WHERE f.c > q.q)"
)


def union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both code dictionaries appended by column name, duplicates kept."""
    return relational.union_all(
        tables.legal_category_labels(spark, tables_dir),
        tables.activity_labels(spark, tables_dir),
    )


UNION_ALL_SQL = (
    "SELECT code, label FROM legal_category_labels UNION ALL SELECT code, label FROM activity_labels"
)


def rename_positional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The activity dictionary under the display names of the dashboard's selector."""
    return relational.rename_positional(tables.activity_labels(spark, tables_dir), ["value", "label"])


RENAME_POSITIONAL_SQL = "SELECT code AS value, label FROM activity_labels"
