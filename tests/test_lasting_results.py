"""Reruns and restarts: nothing stale survives, nothing stored is lost, and sums are exact."""

from __future__ import annotations

import shutil

import pytest

from regiscope.operators.relational import filter_groups_nonzero_sum
from regiscope.plans.geography import keep_nonzero_longitude_groups
from regiscope.sources.extracts import extract_scan
from regiscope.sources.tables import establishments, legal_units
from regiscope.streaming.register import read_merged, start_department_counts, start_register_merge
from support import tables_dir

SUMS = {
    "huge": ([1e30], True),
    "tiny": ([1e-20], True),
    "cancel": ([0.1, 0.2, -0.2, -0.1, None], False),
    "tiny after huge": ([1e30, -1e30, 1e-20], True),
    "three": ([0.5, 0.25, -0.75], False),
    "three times": ([2.5, 2.5, 2.5, -7.5], False),
    "none": ([None], False),
    "zero": ([0.0, -0.0], False),
}


def test_group_sums_are_exact(spark):
    rows = [(k, v) for k, (values, _) in SUMS.items() for v in values]
    df = spark.createDataFrame(rows, "codes_postaux string, longitude double")
    expected = sorted(k for k, (values, kept) in SUMS.items() if kept for _ in values)
    for kept in (filter_groups_nonzero_sum(df, "codes_postaux", "longitude"), keep_nonzero_longitude_groups(df)):
        assert sorted(r.codes_postaux for r in kept.collect()) == expected


def test_new_stream_keeps_stored_lines(spark, scratch):
    folder, units = tables_dir("sf0.001"), legal_units(spark, tables_dir("sf0.001"))
    establishments(spark, folder).limit(500).write.parquet(f"{scratch}/in")
    for checkpoint in ("first", "second"):
        start_register_merge(spark, f"{scratch}/in", units, f"{scratch}/out", f"{scratch}/{checkpoint}").awaitTermination()
        stored = read_merged(spark, f"{scratch}/out", units).count()
        once = stored if checkpoint == "first" else once
    assert stored == 2 * once > 0


def test_missing_totals_stop_the_stream(spark, scratch):
    folder, units = tables_dir("sf0.001"), legal_units(spark, tables_dir("sf0.001"))
    lines = establishments(spark, folder).limit(500)
    lines.write.parquet(f"{scratch}/in")
    run = lambda: start_department_counts(spark, f"{scratch}/in", units, f"{scratch}/out", f"{scratch}/check", totals_dir=f"{scratch}/totals").awaitTermination()
    run()
    shutil.move(f"{scratch}/totals/turn-0", f"{scratch}/moved")
    lines.write.mode("append").parquet(f"{scratch}/in")
    with pytest.raises(Exception, match="turn-0"):
        run()
