"""Balances that must hold between queries, checked on the odd tables (nulls, repeats, skew)."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from regiscope.plans import register
from regiscope.queries import departments, geography, registers
from regiscope.sources import tables
from regiscope.streaming import register as streams
from support import tables_dir


def merged(spark, folder):
    return register.register_merge(tables.establishments(spark, folder), tables.legal_units(spark, folder))


def test_department_counts_sum_to_merged_rows_per_target(spark):
    folder = tables_dir("odd")
    expected = merged(spark, folder).where(F.col("dpt").isNotNull()).count()
    counts = departments.counts_multi_target(spark, folder)
    sums = {r.target: r.total for r in counts.groupBy("target").agg(F.sum("count").alias("total")).collect()}
    assert set(sums.values()) == {expected} and len(sums) == 3


def test_orphan_lines_balance_the_merge(spark):
    folder = tables_dir("odd")
    lines = tables.establishments(spark, folder).count()
    orphans = registers.orphan_establishments(spark, folder).agg(F.sum("lines")).collect()[0][0]
    assert orphans == lines - merged(spark, folder).count()


def test_unmatched_codes_balance_the_located_subset(spark):
    folder = tables_dir("odd")
    m = merged(spark, folder)
    codes = tables.commune_coordinates(spark, folder).select(F.col("codes_postaux").alias("c")).distinct()
    located_rows = m.join(codes, m["etab_codeCommuneEtablissement"] == codes["c"], "left_semi").count()
    unmatched = geography.unmatched_commune_codes(spark, folder).agg(F.sum("establishments")).collect()[0][0]
    assert unmatched == m.count() - located_rows


def test_true_counts_sum_to_matched_rows(spark):
    folder = tables_dir("odd")
    m = merged(spark, folder)
    codes = tables.commune_coordinates(spark, folder).select(F.col("codes_postaux").alias("c")).distinct()
    matched = m.join(codes, m["etab_codeCommuneEtablissement"] == codes["c"], "left_semi").count()
    total = geography.true_activity_counts_by_postal_code(spark, folder).agg(F.sum("count")).collect()[0][0]
    assert total == matched


def test_top_ten_keeps_no_lower_known_code_above_a_kept_one(spark):
    folder = tables_dir("odd")
    top = departments.top_legal_categories_by_department(spark, folder)
    per_dpt = Counter(r.dpt for r in top.collect())
    assert max(per_dpt.values()) <= 10
    floor = {r.dpt: r.m for r in top.groupBy("dpt").agg(F.min("total").alias("m")).collect()}
    kept = Counter((r.dpt, r.total) for r in top.collect())
    labels = tables.legal_category_labels(spark, folder)
    counts = departments.counts_by_key(spark, folder).where(F.col("categorieJuridiqueUniteLegale").isNotNull())
    known = counts.join(labels, counts["categorieJuridiqueUniteLegale"] == labels["code"], "left_semi")
    for r in known.collect():
        if per_dpt[r.dpt] == 10:
            assert r["count"] <= floor[r.dpt] or kept[(r.dpt, r["count"])] > 0


def test_department_slice_equals_department_counts(spark):
    folder = tables_dir("odd")
    slice_rows = Counter(tuple(r) for r in departments.tag_literal(spark, folder).collect())
    by_key = departments.counts_by_key(spark, folder).where(F.col("dpt") == "75")
    assert slice_rows == Counter(tuple(r) for r in by_key.collect())


def test_streaming_top_ten_survives_a_restart(spark, scratch):
    folder = tables_dir("odd")
    lines = tables.establishments(spark, folder)
    units = tables.legal_units(spark, folder)
    labels = tables.legal_category_labels(spark, folder)
    landing = f"{scratch}/landing"
    halves = lines.randomSplit([0.5, 0.5], seed=17)
    for part in halves:
        part.write.mode("append").parquet(landing)
        q = streams.start_top_legal_categories(
            spark, landing, units, labels, f"{scratch}/top", f"{scratch}/ck", max_files_per_trigger=2
        )
        q.awaitTermination()
    got = Counter(tuple(r) for r in spark.read.parquet(f"{scratch}/top").collect())
    expected = departments.top_legal_categories_by_department(spark, folder)
    assert got == Counter(tuple(r) for r in expected.collect())
