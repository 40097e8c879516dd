"""Stores that follow successive deliveries: counts, periods, merged registers, and registers that arrive as streams."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from regiscope.operators.components import linked_groups
from regiscope.plans.comparisons import RegisterHistory, delivery_changes
from regiscope.plans.departments import counts_by_department
from regiscope.plans.periods import EstablishmentPeriods
from regiscope.plans.register import register_merge
from regiscope.plans.totals import DepartmentTotals
from regiscope.schemas import ESTABLISHMENTS, LEGAL_UNITS
from regiscope.sources.storage import current_version, files_mark
from regiscope.streaming.register import read_merged, start_merge_of_both_registers


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def lines(spark, *some):
    """Invented establishment lines from (siret, commune code, shop sign)."""
    filled = [{"siren": s[:1], "siret": s, "codeCommuneEtablissement": c, "enseigne1Etablissement": sign} for s, c, sign in some]
    return spark.createDataFrame([tuple(x.get(f) for f in ESTABLISHMENTS.fieldNames()) for x in filled], ESTABLISHMENTS)


def units(spark, *some):
    """Invented legal units from (siren, legal category, activity)."""
    filled = [{"siren": s, "categorieJuridiqueUniteLegale": c, "activitePrincipaleUniteLegale": a} for s, c, a in some]
    return spark.createDataFrame([tuple(x.get(f) for f in LEGAL_UNITS.fieldNames()) for x in filled], LEGAL_UNITS)


@pytest.fixture
def deliveries(spark):
    first = lines(spark, ("a1", "75001", None), ("a1", "75001", None), ("a2", "07001", "x"), ("b1", None, ""), ("z1", "75002", "no unit"))
    second = lines(spark, ("a1", "75001", None), ("a2", "75001", "x"), ("b1", "2A004", None), ("c1", "", "new"))
    return first, second, units(spark, ("a", "1000", None), ("b", None, "01.11Z"), ("c", "5499", "01.11Z"))


def test_counts_follow_the_deliveries(spark, scratch, deliveries):
    first, second, legal = deliveries
    totals = DepartmentTotals(f"{scratch}/totals")
    totals.start("first", first, legal)
    assert rows(totals.read(spark)) == rows(counts_by_department(first, legal))
    for _ in range(2):  # the second time changes nothing
        totals.apply("second", second, "first", first, legal)
        assert rows(totals.read(spark)) == rows(counts_by_department(second, legal))
    with pytest.raises(ValueError, match="second"):
        totals.apply("third", second, "first", first, legal)
    totals.apply("first", first, "second", second, legal)
    assert rows(totals.read(spark)) == rows(counts_by_department(first, legal))
    totals.apply("none", first.limit(0), "first", first, legal)
    assert totals.read(spark).count() == 0 and totals.delivery(spark) == "none"


def test_periods_give_the_register_of_any_date(spark, scratch, deliveries):
    first, second, _ = deliveries
    days = [dt.date(2024, 1, 1), dt.date(2024, 4, 1), dt.date(2024, 7, 1)]
    periods = EstablishmentPeriods(f"{scratch}/periods")
    for day, delivery in zip(days, (first, second, first), strict=True):
        for _ in range(2):  # the second time changes nothing
            periods.add(day, delivery)
    for day, delivery in zip(days, (first, second, first), strict=True):
        assert rows(periods.state_on(spark, day)) == rows(delivery.distinct())
    assert rows(periods.state_on(spark, dt.date(2024, 5, 5))) == rows(second.distinct())
    assert periods.state_on(spark, dt.date(2023, 12, 31)).count() == 0
    known = {(r.siret, r.valid_from, r.valid_to) for r in periods.read(spark).collect()}
    assert ("a1", days[0], None) in known and {("c1", days[1], days[2]), ("b1", days[0], days[1]), ("b1", days[2], None)} <= known
    with pytest.raises(ValueError, match="later delivery"):
        periods.add(days[1], second)


def test_unfinished_delivery_is_not_read(spark, scratch, deliveries):
    first, second, _ = deliveries
    periods = EstablishmentPeriods(f"{scratch}/periods")
    periods.add(dt.date(2024, 1, 1), first)
    before = rows(periods.read(spark))
    broken = second.withColumn("nic", F.when(F.col("siret") == "c1", F.raise_error(F.lit("stopped"))).otherwise(F.col("nic")))
    with pytest.raises(Exception, match="stopped"):
        periods.add(dt.date(2024, 4, 1), broken)
    assert rows(periods.read(spark)) == before
    periods.add(dt.date(2024, 4, 1), second)
    assert rows(periods.state_on(spark, dt.date(2024, 4, 1))) == rows(second.distinct())


def test_a_delivery_is_read_once(spark, scratch, deliveries):
    first, second, _ = deliveries
    periods = EstablishmentPeriods(f"{scratch}/periods")
    periods.add(dt.date(2024, 1, 1), first)
    read = spark.sparkContext.accumulator(0)

    def note(siret):
        read.add(1)
        return siret

    periods.add(dt.date(2024, 4, 1), second.withColumn("siret", F.udf(note, "string").asNondeterministic()("siret")))
    assert read.value == second.count()


def test_periods_stored_apart_are_still_read(spark, scratch, deliveries):
    first, second, _ = deliveries
    days = [dt.date(2024, 1, 1), dt.date(2024, 4, 1), dt.date(2024, 7, 1)]
    new, old = EstablishmentPeriods(f"{scratch}/new"), EstablishmentPeriods(f"{scratch}/old")
    new.add(days[0], first)
    new.add(days[1], second)
    # Older stores kept all ended periods in folders of their own.
    table = spark.read.parquet(current_version(spark, f"{new.root}/lasting"))
    table.where("valid_to IS NULL").drop("valid_to").write.parquet(f"{old.root}/lasting/a")
    table.where("valid_to IS NOT NULL").write.parquet(f"{old.root}/ended/{days[1]}")
    assert rows(old.read(spark)) == rows(new.read(spark))
    for periods in (new, old):
        periods.add(days[2], first)
    assert rows(old.read(spark)) == rows(new.read(spark))


def test_lines_wait_for_their_legal_unit(spark, scratch, deliveries):
    first, second, legal = deliveries
    arrivals = [(first, legal.where("siren = 'c'")), (second.limit(0), legal.where("siren = 'a'")), (second, legal.where("siren = 'b'"))]
    for k, (new_lines, new_units) in enumerate(arrivals):
        new_lines.write.mode("append").parquet(f"{scratch}/lines")
        new_units.write.mode("append").parquet(f"{scratch}/units")
        run = start_merge_of_both_registers(spark, f"{scratch}/lines", f"{scratch}/units", f"{scratch}/out", f"{scratch}/check")
        run.awaitTermination()
        merged = read_merged(spark, f"{scratch}/out", legal)
        assert merged.count() == (0, 3, 8)[k]
    assert rows(merged) == rows(register_merge(first.union(second), legal))


def test_history_is_found_again(spark, scratch, deliveries):
    first, _, legal = deliveries
    history = RegisterHistory(f"{scratch}/history")
    assert not history.has(spark, "first")
    history.keep("first", register_merge(first, legal))
    assert RegisterHistory(f"{scratch}/history").has(spark, "first")
    mark = files_mark(spark, f"{scratch}/history")
    assert mark == files_mark(spark, f"{scratch}/history")
    history.keep("second", register_merge(first, legal))
    assert mark != files_mark(spark, f"{scratch}/history")


def test_new_line_without_values_is_a_change(spark):
    before = spark.createDataFrame([("1", "1", "x")], "siret string, siren string, sign string")
    after = spark.createDataFrame([("1", "1", None), ("2", None, None)], "siret string, siren string, sign string")
    assert rows(delivery_changes(before, after)) == Counter({("1", "1", "changed", "sign"): 1, ("2", None, "added", None): 1})


def test_groups_of_chains_and_single_nodes(spark):
    chain = [(f"n{i:03}", f"n{i + 1:03}") for i in range(60)] + [("a", "z"), ("n030", "m")]
    nodes = spark.createDataFrame([(n,) for n in sorted({n for pair in chain for n in pair} | {"alone"})], "node string")
    links = spark.createDataFrame(chain + [(b, a) for a, b in chain], "a string, b string")
    found = {r.node: r.component for r in linked_groups(nodes, links).collect()}
    assert found == {"alone": "alone", "a": "a", "z": "a", "m": "m"} | {f"n{i:03}": "m" for i in range(61)}
