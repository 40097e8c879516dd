"""Physical-plan properties the workflows are designed around."""

from __future__ import annotations

import contextlib
import io

from regiscope.plans import departments as department_plans
from regiscope.queries import departments, geography, registers
from regiscope.sources import tables
from support import tables_dir


def formatted(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_no_python_evaluation_in_headline_plans(spark):
    folder = tables_dir("sf0.001")
    for fn in (
        departments.top_legal_categories_by_department,
        departments.top_activities_by_department,
        geography.activity_map_points,
        registers.orphan_establishments,
    ):
        text = formatted(fn(spark, folder))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_top_n_is_limited_per_group_before_shuffle(spark):
    df = departments.top_legal_categories_by_department(spark, tables_dir("sf0.001"))
    assert "WindowGroupLimit" in formatted(df)


def test_department_filter_reaches_the_scan(spark):
    df = departments.tag_literal(spark, tables_dir("sf0.001"))
    text = formatted(df)
    assert "StringStartsWith(codeCommuneEtablissement,75)" in text


def test_counts_read_only_needed_columns_once(spark):
    folder = tables_dir("sf0.001")
    df = department_plans.counts_by_department(
        tables.establishments(spark, folder), tables.legal_units(spark, folder)
    )
    text = formatted(df)
    assert "ReadSchema: struct<siren:string,codeCommuneEtablissement:string>" in text
    assert text.count("establishments.parquet") == 1


def test_row_level_merge_is_a_sort_merge_join(spark):
    from regiscope.plans import register

    folder = tables_dir("sf0.001")
    merged = register.register_merge(tables.establishments(spark, folder), tables.legal_units(spark, folder))
    text = formatted(merged)
    assert "SortMergeJoin" in text and "BroadcastHashJoin" not in text


def test_broadcast_only_within_the_checked_bound(spark):
    from regiscope.operators import joins

    big = spark.range(50).selectExpr("CAST(id AS STRING) AS k")
    small = spark.createDataFrame([("1", "a"), ("2", "b")], "k string, v string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        within = formatted(big.join(joins.bounded_broadcast(small, max_rows=10), "k"))
        beyond = formatted(big.join(joins.bounded_broadcast(small, max_rows=1), "k"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in within
    assert "BroadcastHashJoin" not in beyond


def test_hot_key_split_broadcasts_only_the_hot_part(spark):
    from regiscope.plans import register

    folder = tables_dir("odd")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = register.register_merge_splitting_hot_keys(
            tables.establishments(spark, folder), tables.legal_units(spark, folder), 0.01
        )
        text = formatted(merged)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in text and "BroadcastHashJoin" in text
