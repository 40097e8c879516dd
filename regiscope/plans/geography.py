"""Postal-code activity counts and the activity map's data.

The located subset pairs every merged row with every coordinate row of its
commune code, so a postal code P with m coordinate rows counts each merged row m
times.  Rather than materialising those pairs to count them, the count of
(activity A, P) is computed as (merged rows with A and code P) x m, which is the
same number; the coordinate table (fixed size) is broadcast for both joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiscope.functions.codes import parse_decimal_comma, scale_linear_clamped
from regiscope.operators.counts import filter_frequent_values, quantile_domain
from regiscope.operators.joins import bounded_broadcast
from regiscope.operators.labels import decode_labels
from regiscope.operators.ranking import first_row_per_key, nulls_last_key, top_n_per_group
from regiscope.operators.relational import nonzero_sum
from regiscope.plans.register import merged_key_counts
from regiscope.schemas import ACTIVITY, COMMUNE_CODE, POSTAL_CODE
from regiscope.sources.extracts import keyed_directory_scan
from regiscope.sources.csv import csv_scan, csv_sink

PREFIXED_ACTIVITY = "df1_" + ACTIVITY
PREFIXED_COUNT = "df1_count"


def coordinate_points(coordinates: DataFrame) -> DataFrame:
    """(codes_postaux, latitude, longitude) with the coordinates parsed as numbers."""
    return coordinates.select(
        POSTAL_CODE,
        parse_decimal_comma("latitude").alias("latitude"),
        parse_decimal_comma("longitude").alias("longitude"),
    )


def located_activity_counts(
    establishments: DataFrame,
    legal_units: DataFrame,
    coordinates: DataFrame,
    activity: str = ACTIVITY,
    commune_code: str = COMMUNE_CODE,
) -> DataFrame:
    """(activity, codes_postaux, count): rows of the located subset per activity and postal code.

    Equal to counting the located subset (merged rows x matching coordinate rows),
    computed from the pre-counted merge and the per-code coordinate multiplicity.
    Lines whose commune code has no coordinate row are dropped by a broadcast
    semi-join before anything is shuffled.
    """
    multiplicity = bounded_broadcast(
        coordinates.groupBy(F.col(POSTAL_CODE).alias("_code")).agg(
            F.count(F.lit(1)).alias("_m")
        ),
        bounded_by=coordinates,
    )
    lines = establishments.join(
        multiplicity.select("_code"),
        establishments[commune_code] == multiplicity["_code"],
        "left_semi",
    )
    partial = merged_key_counts(lines, legal_units, {"_code": F.col(commune_code)}, [activity])
    per_code = partial.groupBy(activity, "_code").agg(F.sum("n").alias("_n"))
    return per_code.join(multiplicity, on="_code").select(
        activity,
        F.col("_code").alias(POSTAL_CODE),
        (F.col("_n") * F.col("_m")).cast("long").alias("count"),
    )


def located_counts_from_subset(geo: DataFrame, activity: str = ACTIVITY) -> DataFrame:
    """(activity, codes_postaux, count) by counting a stored located subset."""
    return geo.groupBy(activity, POSTAL_CODE).agg(F.count(F.lit(1)).cast("long").alias("count"))


def enrich_postal_counts(
    counts: DataFrame, coordinates: DataFrame, activity: str = ACTIVITY
) -> DataFrame:
    """The stored postal extract layout: every count row repeated per coordinate row of its code.

    Columns: codes_postaux, df1_<activity>, df1_count, latitude, longitude (text).
    """
    side = bounded_broadcast(
        coordinates.select(POSTAL_CODE, "latitude", "longitude"), bounded_by=coordinates
    )
    return (
        counts.select(
            POSTAL_CODE,
            F.col(activity).alias("df1_" + activity),
            F.col("count").alias(PREFIXED_COUNT),
        )
        .join(side, on=POSTAL_CODE)
        .select(POSTAL_CODE, "df1_" + activity, PREFIXED_COUNT, "latitude", "longitude")
    )


def rank_postal_activities(
    rows: DataFrame, code: str, count: str, n: int = 10, group: str = POSTAL_CODE
) -> DataFrame:
    """Top ``n`` rows per postal code: count descending, code, latitude, longitude ascending (NULLs last)."""
    order = [
        F.col(count).desc(),
        F.col(code).asc_nulls_last(),
        F.col("latitude").asc_nulls_last(),
        F.col("longitude").asc_nulls_last(),
    ]
    return top_n_per_group(rows, group, order, n)


def top_activities_by_postal_code(
    counts: DataFrame,
    coordinates: DataFrame,
    labels: DataFrame,
    n: int = 10,
    activity: str = ACTIVITY,
) -> DataFrame:
    """Up to ``n`` labelled activities per located postal code, with parsed coordinates.

    Steps, in this order: repeat each (activity, code, count) row per coordinate
    row of the code with parsed coordinates; keep the first ``n`` per code
    (unknown and NULL codes compete and use up places); drop unknown codes and
    decode the rest; drop every remaining row of a code unless its non-NULL
    longitudes sum to non-zero.  Columns: codes_postaux, label, total, latitude,
    longitude.
    """
    points = bounded_broadcast(coordinate_points(coordinates), bounded_by=coordinates)
    repeated = counts.join(points, on=POSTAL_CODE)
    top = rank_postal_activities(repeated, activity, "count", n)
    decoded = decode_labels(top, activity, labels)
    return keep_nonzero_longitude_groups(
        decoded.select(
            POSTAL_CODE,
            F.col(activity).alias("label"),
            F.col("count").alias("total"),
            "latitude",
            "longitude",
        )
    )


def keep_nonzero_longitude_groups(rows: DataFrame, group: str = POSTAL_CODE) -> DataFrame:
    """Drop every row of a group whose non-NULL longitudes sum to zero (or are all NULL).

    The groups here are at most n rows each (after the per-code ranking), so a
    window over the group is cheap.  Opposite values cancel first (see ``nonzero_sum``).
    """
    size = F.abs("longitude")
    times = F.sum(F.signum("longitude")).over(Window.partitionBy(group, size))
    # Each of k rows of one size carries the sign they leave together, so all sums are k times too
    # large per size unless one row of each size is counted.
    place = F.row_number().over(Window.partitionBy(group, size).orderBy("longitude"))
    marked = rows.withColumn("_times", F.when(place == 1, times).otherwise(0.0))
    nonzero = nonzero_sum(size, F.col("_times"), lambda total: total.over(Window.partitionBy(group)))
    return marked.withColumn("_nonzero", nonzero).where("_nonzero").drop("_times", "_nonzero")


def activity_map_points(top_rows: DataFrame, label: str | None = None) -> DataFrame:
    """Map points: postal-code top activities without rare labels, with weight and colour bound.

    Rows whose label is not more frequent than the 0.2 quantile of label
    frequencies drop; ``intensity_max`` (floor of the 0.8 quantile of totals over
    the kept rows, taken before any label is chosen) is attached to every row;
    ``weight`` maps the total onto point sizes; then an optional label slice.
    The bound is a scalar subquery, evaluated once and attached as a constant.
    """
    kept = filter_frequent_values(top_rows, "label", 0.2)
    bound = quantile_domain(kept, "total", 0.8).scalar()
    points = kept.select(
        POSTAL_CODE,
        "label",
        "total",
        "latitude",
        "longitude",
        scale_linear_clamped("total").alias("weight"),
        bound.alias("intensity_max"),
    )
    if label is not None:
        points = points.where(F.col("label") == F.lit(label))
    return points


def first_activity_rows(enriched: DataFrame) -> DataFrame:
    """One row per activity of the stored postal extract, under a fixed total order.

    Order: count descending, postal code, parsed latitude then longitude (NULLs
    last), then the coordinate texts.  Columns: activity, count, latitude and
    longitude text.
    """
    lat = parse_decimal_comma("latitude")
    lon = parse_decimal_comma("longitude")
    order = [
        -F.col(PREFIXED_COUNT),
        F.col(POSTAL_CODE),
        *nulls_last_key(lat),
        *nulls_last_key(lon),
        *nulls_last_key(F.col("latitude")),
        *nulls_last_key(F.col("longitude")),
    ]
    return first_row_per_key(
        enriched, PREFIXED_ACTIVITY, order, [PREFIXED_COUNT, "latitude", "longitude"]
    )


def deduplicated_coordinates(coordinates: DataFrame) -> DataFrame:
    """One coordinate row per postal code: smallest parsed latitude, then longitude (NULLs last).

    Further ties go to the smaller commune code (NULL last), then the coordinate
    texts.  Columns: codes_postaux, latitude, longitude (parsed).
    """
    lat = parse_decimal_comma("latitude")
    lon = parse_decimal_comma("longitude")
    order = [
        *nulls_last_key(lat),
        *nulls_last_key(lon),
        *nulls_last_key(F.col("code_commune")),
        *nulls_last_key(F.col("latitude")),
        *nulls_last_key(F.col("longitude")),
    ]
    kept = first_row_per_key(
        coordinates.withColumn("_lat", lat).withColumn("_lon", lon),
        POSTAL_CODE,
        order,
        ["_lat", "_lon"],
    )
    return kept.select(POSTAL_CODE, F.col("_lat").alias("latitude"), F.col("_lon").alias("longitude"))


def true_activity_counts_by_postal_code(
    establishments: DataFrame,
    legal_units: DataFrame,
    coordinates: DataFrame,
    activity: str = ACTIVITY,
    commune_code: str = COMMUNE_CODE,
) -> DataFrame:
    """Merged rows per (postal code, activity) with coordinates deduplicated first.

    Repeated coordinate rows no longer multiply counts.  Columns: codes_postaux,
    activity, count, latitude, longitude (parsed values of the kept row).
    """
    points = bounded_broadcast(deduplicated_coordinates(coordinates), bounded_by=coordinates)
    lines = establishments.join(
        points.select(F.col(POSTAL_CODE).alias("_code")),
        establishments[commune_code] == F.col("_code"),
        "left_semi",
    )
    partial = merged_key_counts(lines, legal_units, {"_code": F.col(commune_code)}, [activity])
    per_code = partial.groupBy(F.col("_code").alias(POSTAL_CODE), activity).agg(
        F.sum("n").cast("long").alias("count")
    )
    return per_code.join(points, on=POSTAL_CODE).select(
        POSTAL_CODE, activity, "count", "latitude", "longitude"
    )


ENRICHED_PART_SCHEMA = T.StructType(
    [
        T.StructField(POSTAL_CODE, T.StringType()),
        T.StructField(PREFIXED_ACTIVITY, T.StringType()),
        T.StructField(PREFIXED_COUNT, T.LongType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
    ]
)


def clean_activity_extract(
    spark: SparkSession,
    parts_root: str,
    labels: DataFrame,
    output_path: str | None = None,
    n: int = 10,
    key: str = "dpt",
    null_value: str | None = None,
) -> DataFrame:
    """Combine stored per-department postal count parts into one labelled top-ten table.

    Every part file of every department folder under ``parts_root`` is read and
    tagged with its folder name; coordinates are parsed; each postal code keeps
    its first ``n`` rows (count descending, code, latitude, longitude, NULLs
    last); unknown and NULL codes then drop and codes become labels.  There is
    no longitude test.  With ``output_path`` the combined table is written there
    (replacing an earlier one) and returned from storage.  Columns: dpt,
    codes_postaux, label, total, latitude, longitude.
    """
    parts = keyed_directory_scan(
        spark, parts_root, key, schema=ENRICHED_PART_SCHEMA, null_value=null_value
    )
    rows = parts.select(
        key,
        POSTAL_CODE,
        F.col(PREFIXED_ACTIVITY).alias("code"),
        F.col(PREFIXED_COUNT).alias("total"),
        parse_decimal_comma("latitude").alias("latitude"),
        parse_decimal_comma("longitude").alias("longitude"),
    )
    top = rank_postal_activities(rows, "code", "total", n)
    decoded = decode_labels(top, "code", labels).select(
        key, POSTAL_CODE, F.col("code").alias("label"), "total", "latitude", "longitude"
    )
    if output_path is None:
        return decoded
    csv_sink(decoded, output_path, mode="overwrite")
    return csv_scan(spark, output_path, schema=decoded.schema)
