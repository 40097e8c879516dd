"""Coordinate, postal-code and activity-map queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscope.functions.codes import parse_decimal_comma as parse_decimal_comma_expr
from regiscope.functions.codes import scale_linear_clamped as scale_expr
from regiscope.operators import counts, joins, ranking, relational
from regiscope.plans import geography as plans
from regiscope.plans.register import merged_key_counts
from regiscope.queries.sql import (
    GEO_CTE,
    MERGED_CTE,
    POSTAL_TOP_CTE,
    parse_decimal_comma_sql,
    with_ctes,
)
from regiscope.schemas import ACTIVITY, COMMUNE_CODE, LEGAL_CATEGORY, POSTAL_CODE
from regiscope.session import new_run_dir, shared_dir
from regiscope.sources import tables
from regiscope.sources.csv import csv_scan, csv_sink

POSTAL_EXTRACT = "activitePrincipaleUniteLegale_by_codes_postaux"
COORDINATE_COLUMNS = [
    "codes_postaux",
    "code_commune",
    "nom_commune",
    "numero_departement",
    "latitude",
    "longitude",
]


def parse_decimal_comma(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinate rows with latitude and longitude parsed (decimal comma or point)."""
    c = tables.commune_coordinates(spark, tables_dir)
    return c.select(
        POSTAL_CODE,
        "latitude",
        "longitude",
        parse_decimal_comma_expr("latitude").alias("latitude_value"),
        parse_decimal_comma_expr("longitude").alias("longitude_value"),
    )


PARSE_DECIMAL_COMMA_SQL = (
    "SELECT codes_postaux, latitude, longitude, "
    + parse_decimal_comma_sql("latitude")
    + " AS latitude_value, "
    + parse_decimal_comma_sql("longitude")
    + " AS longitude_value FROM commune_coordinates"
)


def unparsed_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinate rows whose latitude or longitude cannot be read as a number."""
    c = tables.commune_coordinates(spark, tables_dir)
    parsed = c.select(
        *COORDINATE_COLUMNS,
        parse_decimal_comma_expr("latitude").alias("latitude_value"),
        parse_decimal_comma_expr("longitude").alias("longitude_value"),
    )
    return parsed.where(F.col("latitude_value").isNull() | F.col("longitude_value").isNull())


UNPARSED_COORDINATES_SQL = (
    "SELECT * FROM (SELECT *, "
    + parse_decimal_comma_sql("latitude")
    + " AS latitude_value, "
    + parse_decimal_comma_sql("longitude")
    + " AS longitude_value FROM commune_coordinates) "
    "WHERE latitude_value IS NULL OR longitude_value IS NULL"
)


def filter_groups_nonzero_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinate rows of postal codes whose parsed longitudes sum to non-zero."""
    c = tables.commune_coordinates(spark, tables_dir).withColumn(
        "longitude_value", parse_decimal_comma_expr("longitude")
    )
    return relational.filter_groups_nonzero_sum(c, POSTAL_CODE, "longitude_value")


FILTER_GROUPS_NONZERO_SUM_SQL = (
    "WITH c AS (SELECT *, "
    + parse_decimal_comma_sql("longitude")
    + " AS longitude_value FROM commune_coordinates) "
    "SELECT * FROM c WHERE codes_postaux IN "
    "(SELECT codes_postaux FROM c GROUP BY 1 HAVING sum(longitude_value) <> 0)"
)


def unmatched_commune_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commune codes of merged rows that match no coordinate row, with their row counts.

    The broadcast anti-join against the coordinate codes runs first, so only
    the few unmatched lines are counted and checked against the legal units.
    """
    e = tables.establishments(spark, tables_dir)
    coordinates = tables.commune_coordinates(spark, tables_dir)
    codes = joins.bounded_broadcast(
        coordinates.select(F.col(POSTAL_CODE).alias("_code")), bounded_by=coordinates
    )
    unmatched = e.join(codes, e[COMMUNE_CODE] == codes["_code"], "left_anti")
    partial = merged_key_counts(
        unmatched, tables.legal_units(spark, tables_dir), {"code": F.col(COMMUNE_CODE)}
    )
    return partial.groupBy("code").agg(F.sum("n").cast("long").alias("establishments"))


UNMATCHED_COMMUNE_CODES_SQL = with_ctes(MERGED_CTE) + (
    "SELECT etab_codeCommuneEtablissement AS code, CAST(count(*) AS BIGINT) AS establishments "
    "FROM merged m WHERE NOT EXISTS (SELECT 1 FROM commune_coordinates c "
    "WHERE c.codes_postaux = m.etab_codeCommuneEtablissement) GROUP BY 1"
)


def _located_counts(spark: SparkSession, tables_dir: str, target: str = ACTIVITY) -> DataFrame:
    return plans.located_activity_counts(
        tables.establishments(spark, tables_dir),
        tables.legal_units(spark, tables_dir),
        tables.commune_coordinates(spark, tables_dir),
        activity=target,
    )


def enrich_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located activity counts per postal code, repeated per coordinate row of the code.

    This is the stored postal extract's layout: (codes_postaux,
    df1_activitePrincipaleUniteLegale, df1_count, latitude, longitude).
    """
    return plans.enrich_postal_counts(
        _located_counts(spark, tables_dir), tables.commune_coordinates(spark, tables_dir)
    )


ENRICH_CTE = (
    "enriched AS (SELECT pc.p AS codes_postaux, pc.a AS df1_activitePrincipaleUniteLegale, "
    "pc.c AS df1_count, cc.latitude, cc.longitude FROM (SELECT activitePrincipaleUniteLegale AS a, "
    "codes_postaux AS p, CAST(count(*) AS BIGINT) AS c FROM geo GROUP BY 1, 2) pc "
    "JOIN commune_coordinates cc ON cc.codes_postaux = pc.p)"
)

ENRICH_COUNTS_SQL = with_ctes(MERGED_CTE, GEO_CTE, ENRICH_CTE) + "SELECT * FROM enriched"


def first_row_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per activity of the postal extract, under a fixed total order."""
    return plans.first_activity_rows(enrich_counts(spark, tables_dir))


FIRST_ROW_PER_KEY_SQL = with_ctes(MERGED_CTE, GEO_CTE, ENRICH_CTE) + (
    "SELECT df1_activitePrincipaleUniteLegale, df1_count, latitude, longitude FROM ("
    "SELECT *, row_number() OVER (PARTITION BY df1_activitePrincipaleUniteLegale ORDER BY "
    "df1_count DESC, codes_postaux, "
    + parse_decimal_comma_sql("latitude")
    + " ASC NULLS LAST, "
    + parse_decimal_comma_sql("longitude")
    + " ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST) AS rn "
    "FROM enriched WHERE df1_activitePrincipaleUniteLegale IS NOT NULL) WHERE rn = 1"
)


def _postal_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.top_activities_by_postal_code(
        _located_counts(spark, tables_dir),
        tables.commune_coordinates(spark, tables_dir),
        tables.activity_labels(spark, tables_dir),
    )


def _map_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The postal-code top activities, checkpointed once in the shared folder.

    The map queries aggregate these rows several times (label frequencies, the
    rarity threshold, the colour bound); checkpointing the small ranked table
    computes it once and cuts the lineage back to the registers.
    """
    shared_dir(spark)
    return _postal_top(spark, tables_dir).checkpoint()


def top_activities_by_postal_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most frequent labelled activities per located postal code, with parsed coordinates.

    Published as the ``activitePrincipaleUniteLegale_by_codes_postaux`` extract
    (header CSV); the published rows are returned, read back with their types.
    """
    top = _postal_top(spark, tables_dir)
    path = csv_sink(top, f"{new_run_dir(spark, 'postal-extract')}/{POSTAL_EXTRACT}", mode="overwrite")
    return csv_scan(spark, path, schema=top.schema)


TOP_ACTIVITIES_BY_POSTAL_CODE_SQL = (
    with_ctes(MERGED_CTE, GEO_CTE, POSTAL_TOP_CTE) + "SELECT * FROM postal_top"
)


def post_process_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postal-code counts of two targets, of which only the activity target has a processor.

    The processor turns activity counts into the labelled top ten; the legal
    category target is undeclared and produces nothing (and is never computed).
    """
    coordinates = tables.commune_coordinates(spark, tables_dir)
    labels = tables.activity_labels(spark, tables_dir)
    per_target = {t: _located_counts(spark, tables_dir, t) for t in (LEGAL_CATEGORY, ACTIVITY)}

    def activity_top(c: DataFrame) -> DataFrame:
        return plans.top_activities_by_postal_code(c, coordinates, labels)

    outputs = counts.post_process_counts(per_target, {ACTIVITY: activity_top})
    tagged = [df.select(F.lit(t).alias("target"), "*") for t, df in outputs.items()]
    return relational.union_all(*tagged)


POST_PROCESS_COUNTS_SQL = with_ctes(MERGED_CTE, GEO_CTE, POSTAL_TOP_CTE) + (
    "SELECT 'activitePrincipaleUniteLegale' AS target, * FROM postal_top"
)


def scale_linear_clamped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point weights of the postal-code top activities: totals mapped from [0.125, 50] to [1, 400]."""
    top = _postal_top(spark, tables_dir)
    return top.select(POSTAL_CODE, "label", "total", scale_expr("total").alias("weight"))


SCALE_LINEAR_CLAMPED_SQL = with_ctes(MERGED_CTE, GEO_CTE, POSTAL_TOP_CTE) + (
    "SELECT codes_postaux, label, total, CASE WHEN total IS NOT NULL THEN "
    "1 + (least(greatest(total, 0.125), 50) - 0.125) * 399 / 49.875 END AS weight FROM postal_top"
)


def activity_map_points(
    spark: SparkSession, tables_dir: str, label: str | None = None
) -> DataFrame:
    """Points of the activity map, without rare activities, optionally for one activity."""
    return plans.activity_map_points(_map_rows(spark, tables_dir), label)


MAP_CTE = (
    "freq AS (SELECT label, count(*) AS c FROM postal_top GROUP BY 1), "
    "thr AS (SELECT round(quantile_cont(c, 0.2), 9) AS q FROM freq), "
    "kept AS (SELECT * FROM postal_top WHERE label IN (SELECT label FROM freq, thr WHERE c > q)), "
    "bound AS (SELECT CAST(floor(round(quantile_cont(total, 0.8), 9)) AS BIGINT) AS intensity_max "
    "FROM kept)"
)

ACTIVITY_MAP_POINTS_SQL = with_ctes(MERGED_CTE, GEO_CTE, POSTAL_TOP_CTE, MAP_CTE) + (
    "SELECT codes_postaux, label, total, latitude, longitude, "
    "1 + (least(greatest(total, 0.125), 50) - 0.125) * 399 / 49.875 AS weight, intensity_max "
    "FROM kept, bound"
)


def activity_map_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The activity selector's options: labels left on the map, sorted by character code."""
    return ranking.sorted_options(activity_map_points(spark, tables_dir), "label")


ACTIVITY_MAP_OPTIONS_SQL = with_ctes(MERGED_CTE, GEO_CTE, POSTAL_TOP_CTE, MAP_CTE) + (
    "SELECT CAST(row_number() OVER (ORDER BY label COLLATE \"binary\") AS INTEGER) AS position, "
    "label FROM (SELECT DISTINCT label FROM kept)"
)


def quantile_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upper bound of the map's colour scale over all points kept by the rarity filter."""
    kept = counts.filter_frequent_values(_map_rows(spark, tables_dir), "label", 0.2)
    return counts.quantile_domain(kept, "total", 0.8)


QUANTILE_DOMAIN_SQL = with_ctes(MERGED_CTE, GEO_CTE, POSTAL_TOP_CTE, MAP_CTE) + (
    "SELECT intensity_max FROM bound"
)


def approx_quantile_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated colour-scale bound from a quantile sketch instead of exact values."""
    kept = counts.filter_frequent_values(_map_rows(spark, tables_dir), "label", 0.2)
    return counts.approx_quantile_floor(kept, "total", 0.8, "intensity_max_estimate")


def true_activity_counts_by_postal_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged rows per postal code and activity, with repeated coordinate rows removed first."""
    return plans.true_activity_counts_by_postal_code(
        tables.establishments(spark, tables_dir),
        tables.legal_units(spark, tables_dir),
        tables.commune_coordinates(spark, tables_dir),
    )


DEDUPLICATED_POINTS_CTE = (
    "pts AS (SELECT codes_postaux, lat, lon FROM (SELECT *, row_number() OVER ("
    "PARTITION BY codes_postaux ORDER BY lat ASC NULLS LAST, lon ASC NULLS LAST, "
    "code_commune ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST) AS rn "
    "FROM (SELECT *, "
    + parse_decimal_comma_sql("latitude")
    + " AS lat, "
    + parse_decimal_comma_sql("longitude")
    + " AS lon FROM commune_coordinates)) WHERE rn = 1)"
)

TRUE_ACTIVITY_COUNTS_BY_POSTAL_CODE_SQL = with_ctes(MERGED_CTE, DEDUPLICATED_POINTS_CTE) + (
    "SELECT p.codes_postaux, m.activitePrincipaleUniteLegale, CAST(count(*) AS BIGINT) AS count, "
    "p.lat AS latitude, p.lon AS longitude FROM merged m "
    "JOIN pts p ON m.etab_codeCommuneEtablissement = p.codes_postaux GROUP BY 1, 2, 4, 5"
)
