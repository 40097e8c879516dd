"""Batch jobs and streaming queries on the smallest tables, with reruns and restarts."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from regiscope.plans import departments, jobs, register
from regiscope.sources import tables
from regiscope.streaming import register as streams
from support import tables_dir


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def delivery(folder):
    return jobs.Delivery(
        tables.table_path(folder, "establishments"),
        tables.table_path(folder, "legal_units"),
        tables.table_path(folder, "commune_coordinates"),
    )


def test_daily_refresh_is_repeatable_and_replaces_earlier_deliveries(spark, scratch):
    small, odd = tables_dir("sf0.001"), tables_dir("odd")
    store = jobs.Store(scratch)
    labels = tables.activity_labels(spark, small)
    jobs.daily_refresh(spark, delivery(odd), store, labels)
    first = rows(jobs.daily_refresh(spark, delivery(small), store, labels))
    again = rows(jobs.daily_refresh(spark, delivery(small), store, labels))
    assert first == again
    stored = spark.read.parquet(store.register("establishments"))
    assert rows(stored) == rows(tables.establishments(spark, small))
    merged = spark.read.parquet(store.merged)
    expected = register.register_merge(tables.establishments(spark, small), tables.legal_units(spark, small))
    assert merged.count() == expected.count()
    names = {r.extract for r in jobs.daily_refresh(spark, delivery(small), store, labels).collect()}
    assert names == {
        "categorieJuridiqueUniteLegale_by_dpt",
        "activitePrincipaleUniteLegale_by_dpt",
        "activitePrincipaleUniteLegale_by_codes_postaux",
    }


def test_merge_job_honours_file_count(spark, scratch):
    store = jobs.Store(scratch)
    jobs.run_merge_job(spark, delivery(tables_dir("sf0.001")), store, files=3)
    parquet = [f for f in os.listdir(store.merged) if f.endswith(".parquet")]
    assert 1 <= len(parquet) <= 3


def test_department_layout_reads_one_department(spark, scratch):
    folder = tables_dir("odd")
    merged = register.register_merge(tables.establishments(spark, folder), tables.legal_units(spark, folder))
    path = jobs.register_merge_by_department(merged, f"{scratch}/by_dpt")
    back = jobs.read_by_department(spark, path, merged.schema)
    assert rows(back) == rows(merged)
    only = jobs.read_by_department(spark, path, merged.schema, "07")
    assert rows(only) == rows(merged.where(F.col("dpt") == "07"))
    assert back.where(F.col("dpt").isNull()).count() == merged.where(F.col("dpt").isNull()).count()


def _land(df, landing):
    df.repartition(2).write.mode("append").parquet(landing)


def test_streaming_merge_and_counts_survive_a_restart(spark, scratch):
    folder = tables_dir("odd")
    lines = tables.establishments(spark, folder)
    units = tables.legal_units(spark, folder)
    early = F.col("dateDernierTraitementEtablissement") < F.lit("2021-01-01").cast("timestamp")
    landing = f"{scratch}/landing"
    for wave in (lines.where(early), lines.where(~early)):
        _land(wave, landing)
        for start, out in (
            (streams.start_register_merge, "merged"),
            (streams.start_department_counts, "counts"),
        ):
            q = start(spark, landing, units, f"{scratch}/{out}", f"{scratch}/ck_{out}", max_files_per_trigger=1)
            q.awaitTermination()
    expected_merge = register.register_merge(lines, units)
    assert rows(streams.read_merged(spark, f"{scratch}/merged", units)) == rows(expected_merge)
    expected_counts = departments.counts_by_department(lines, units)
    assert rows(spark.read.parquet(f"{scratch}/counts")) == rows(expected_counts)


def test_merge_job_with_hot_key_split_stores_the_same_tables(spark, scratch):
    folder = tables_dir("odd")
    plain = jobs.Store(f"{scratch}/plain")
    split = jobs.Store(f"{scratch}/split")
    jobs.run_merge_job(spark, delivery(folder), plain)
    jobs.run_merge_job(spark, delivery(folder), split, hot_key_share=0.005)
    assert rows(spark.read.parquet(split.merged)) == rows(spark.read.parquet(plain.merged))
    assert rows(spark.read.parquet(split.located)) == rows(spark.read.parquet(plain.located))


def test_count_job_writes_nothing_for_an_empty_extract(spark, scratch):
    folder = tables_dir("sf0.001")
    store = jobs.Store(scratch)
    jobs.run_merge_job(spark, delivery(folder), store)
    no_labels = spark.createDataFrame([], "code string, label string")
    summary = jobs.extract_counts_job(spark, store, tables.commune_coordinates(spark, folder), no_labels)
    assert {r.extract for r in summary.collect()} == {
        "categorieJuridiqueUniteLegale_by_dpt",
        "activitePrincipaleUniteLegale_by_dpt",
    }
    assert not os.path.exists(f"{store.extracts}/{jobs.POSTAL_EXTRACT}")
