"""Registers stored in buckets of siren, closure estimates, and translated activity codes, on invented lines."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from regiscope.plans.closures import ClosureRisks
from regiscope.plans.comparisons import legal_unit_coverage
from regiscope.plans.register import register_merge
from regiscope.queries import history
from regiscope.schemas import ESTABLISHMENTS, LEGAL_UNITS
from regiscope.sources.buckets import BucketedTables
from support import tables_dir


def table(spark, schema, *some):
    return spark.createDataFrame([tuple(row.get(name) for name in schema.fieldNames()) for row in some], schema)


def lines(spark, *some):
    """Lines from (siren, establishment number)."""
    return table(spark, ESTABLISHMENTS, *[{"siren": s, "siret": f"{s}{n}", "codeCommuneEtablissement": "07001"} for s, n in some])


def units(spark, *sirens):
    return table(spark, LEGAL_UNITS, *[{"siren": s} for s in sirens])


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture
def without_broadcasts(spark):
    """Joins planned as for large registers."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_stored_registers_meet_without_moving(spark, scratch, without_broadcasts):
    hot = [("h", n % 50) for n in range(500)]
    previous, current, legal = lines(spark, ("a", 1), ("b", 1), ("x", 1), *hot), lines(spark, ("a", 1), ("a", 1), ("y", 1), *hot), units(spark, "a", "h", "n", " a")
    store = BucketedTables(f"{scratch}/it's a store", 4)
    stored = [store.replace(name, df) for name, df in (("units", legal), ("previous", previous), ("current", current))]
    for kept, df in zip(stored, (legal, previous, current), strict=True):
        assert rows(kept) == rows(df)
    merged, covered = register_merge(stored[2], stored[0]), legal_unit_coverage(*stored)
    assert "Exchange" not in plan_of(merged) and "Exchange" not in plan_of(covered)
    assert rows(merged) == rows(register_merge(current, legal))
    assert rows(covered) == Counter(
        [("a", True, 1, 2), ("h", True, 500, 500), ("n", True, 0, 0), (" a", True, 0, 0), ("b", False, 1, 0), ("x", False, 1, 0), ("y", False, 0, 1)]
    )


def test_stored_register_is_replaced_and_found_again(spark, scratch, without_broadcasts):
    store = BucketedTables(f"{scratch}/store", 4)
    with pytest.raises(FileNotFoundError):
        store.read(spark, "lines")
    first = store.replace("lines", lines(spark, ("a", 1), ("b", 1)))
    store.replace("lines", lines(spark, ("c", 1)))
    assert first.count() == 2  # what an earlier reader holds stays readable
    assert [r.siren for r in store.read(spark, "lines").collect()] == ["c"]
    # A new session has its own catalog entries to make; dropping them leaves the files.
    for entry in spark.catalog.listTables():
        if entry.name.startswith("lines_"):
            spark.sql(f"DROP TABLE {entry.name}")
    again = store.read(spark, "lines")
    assert [r.siren for r in again.collect()] == ["c"]
    assert "Exchange" not in plan_of(again.groupBy("siren").count())
    store.replace("lines", lines(spark).limit(0))
    assert store.read(spark, "lines").count() == 0


def activity_lines(spark, *some):
    return table(spark, ESTABLISHMENTS, *[{"siren": s, "activitePrincipaleEtablissement": a} for s, a in some])


def activity_units(spark, *some):
    names = ("siren", "nomenclatureActivitePrincipaleUniteLegale", "activitePrincipaleUniteLegale")
    return table(spark, LEGAL_UNITS, *[dict(zip(names, row, strict=True)) for row in some])


def test_closures_are_learned_from_the_signs(spark, scratch):
    rng = random.Random(3)
    before, after = [], []
    for i in range(3000):
        line = {"siret": f"{i:05}", "etatAdministratifEtablissement": "A" if i % 10 else "F", "etablissementSiege": "true" if i % 3 else "false"}
        before += [line] * (1 + (i % 50 == 0))
        if rng.random() < (0.02 if i % 3 else 0.3):
            if i % 2:  # half of the closed ones are missing, half are marked
                after.append(line | {"etatAdministratifEtablissement": "F"})
        else:
            after.append(line)
    after.append({"siret": "new", "etatAdministratifEtablissement": "A"})
    previous, current = table(spark, ESTABLISHMENTS, *before), table(spark, ESTABLISHMENTS, *after)
    risks = ClosureRisks(f"{scratch}/risks")
    assert not risks.has(spark, "first")
    risks.learn("first", previous, current)
    assert risks.has(spark, "first")
    found = {r.siret: r.risk for r in risks.apply("first", current).collect()}
    assert found.keys() == {x["siret"] for x in after if x["etatAdministratifEtablissement"] == "A"}
    heads = [r for s, r in found.items() if s != "new" and int(s) % 3]
    others = [r for s, r in found.items() if s != "new" and not int(s) % 3]
    assert 0.01 < sum(heads) / len(heads) < 0.04 and 0.24 < sum(others) / len(others) < 0.36
    (measured,) = risks.measures(spark, "first").collect()
    assert 400 < measured.establishments < 700 and abs(measured.closed - measured.closed_expected) < 0.4 * measured.closed
    assert measured.mean_risk_of_closed > 2 * measured.mean_risk_of_open


def test_nothing_closed(spark, scratch):
    same = table(spark, ESTABLISHMENTS, *[{"siret": str(i), "etatAdministratifEtablissement": "A"} for i in range(40)])
    risks = ClosureRisks(f"{scratch}/risks")
    risks.learn("same", same, same)
    assert all(0 <= r.risk < 0.01 for r in risks.apply("same", same).collect())
    with pytest.raises(ValueError, match="no active establishment"):
        risks.learn("none", same.limit(0), same)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_mean_risk_follows_the_closures(spark, folder):
    path = tables_dir(folder)
    found = history.closure_risk(spark, path).collect()
    states = {}
    for name in ("establishments_previous", "establishments"):
        stored = spark.read.parquet(f"{path}/{name}.parquet").where("etatAdministratifEtablissement = 'A'")
        states[name] = {r.siret for r in stored.select("siret").collect()}
    before, now = states.values()
    assert sorted(r.siret for r in found) == sorted(now)
    share = len(before - now) / len(before)
    assert abs(sum(r.risk for r in found) / len(found) - share) <= 0.25 * share
