"""Readers and writers: exact round trips in fresh folders."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from regiscope.sources import dictionary, extracts, snapshot

# Made-up labels for the test: trailing spaces, U+00A0, quotes and separators.
LABELS = [("1000", "Entrepreneur individuel "), ("5499", "Société à responsabilité "), ("7", 'Dit "x", ou y')]


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_label_dictionary_scan(spark, scratch):
    path = os.path.join(scratch, "labels.json")
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(dict(LABELS), fh, ensure_ascii=False)
    back = dictionary.label_dictionary_scan(spark, path)
    assert rows(back) == Counter(LABELS)


def test_extract_scan_drops_index_and_keeps_codes_as_text(spark, scratch):
    path = os.path.join(scratch, "extract.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(",categorieJuridiqueUniteLegale,count,dpt\n0,5499,12,07\n1,,3,07\n0,1000,4,2A\n")
    back = extracts.extract_scan(spark, path, "categorieJuridiqueUniteLegale")
    assert back.columns == ["categorieJuridiqueUniteLegale", "count", "dpt"]
    assert rows(back) == Counter({("5499", 12, "07"): 1, (None, 3, "07"): 1, ("1000", 4, "2A"): 1})


def test_keyed_directory_scan_reads_every_part(spark, scratch):
    for key, parts in {"07": 2, "2A": 1, "97": 3}.items():
        for i in range(parts):
            os.makedirs(os.path.join(scratch, key), exist_ok=True)
            with open(os.path.join(scratch, key, f"part-{i}.csv"), "w") as fh:
                fh.write(f"codes_postaux,n\n{key}100,{i}\n")
    back = extracts.keyed_directory_scan(spark, scratch)
    assert back.count() == 6
    assert all(r.dpt == r.codes_postaux[:2] for r in back.collect())


def test_keyed_directory_scan_reads_name_value_folders(spark, scratch):
    df = spark.createDataFrame([("07100", "07"), ("2A004", "2A")], "codes_postaux string, d string")
    df.write.partitionBy("d").option("header", True).csv(f"{scratch}/parts")
    back = extracts.keyed_directory_scan(spark, f"{scratch}/parts")
    assert rows(back) == Counter({("07", "07100"): 1, ("2A", "2A004"): 1})


def test_snapshot_refresh_replaces_whole_table(spark, scratch):
    path = f"{scratch}/table"
    ab = spark.createDataFrame([("a",), ("b",)], "k string")
    bc = spark.createDataFrame([("b",), ("c",)], "k string")
    ab.write.parquet(path)
    assert rows(snapshot.read_snapshot(spark, path, ab)) == Counter({("a",): 1, ("b",): 1})
    snapshot.snapshot_refresh(ab, path)
    snapshot.snapshot_refresh(bc, path)
    assert rows(snapshot.read_snapshot(spark, path, ab)) == Counter({("b",): 1, ("c",): 1})
    assert rows(spark.read.parquet(snapshot.snapshot_refresh(bc, path))) == Counter({("b",): 1, ("c",): 1})
    assert rows(snapshot.read_snapshot(spark, path, ab)) == Counter({("b",): 1, ("c",): 1})


def test_failed_refresh_keeps_the_earlier_snapshot(spark, scratch):
    path = f"{scratch}/table"
    ab = spark.createDataFrame([("a",), ("b",)], "k string")
    for _ in range(2):
        snapshot.snapshot_refresh(ab, path)
    with pytest.raises(Exception, match="delivery is broken"):
        snapshot.snapshot_refresh(ab.select(F.raise_error(F.lit("delivery is broken")).cast("string").alias("k")), path)
    assert rows(snapshot.read_snapshot(spark, path, ab)) == Counter({("a",): 1, ("b",): 1})
