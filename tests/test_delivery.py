"""Late lines, worked out by hand."""

from __future__ import annotations

import datetime as dt

from regiscope.plans import delivery

SCHEMA = "siren string, codeCommuneEtablissement string, dateDernierTraitementEtablissement timestamp"


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def test_late_lines_depend_on_the_rows_and_not_on_their_order(spark):
    rows = [
        ("1", "01001", day(0)),  # exactly 30 days behind
        ("1", "01002", day(1)),  # 29 days behind
        ("1", None, day(30)),  # no department, but the latest time of its legal unit
        ("2", "01001", day(0)),  # the only line of its legal unit
        ("3", "2A004", day(0)),
        ("3", "2A004", day(0)),  # a repeated line counts again
        ("3", "01001", day(90)),
        ("3", "2A004", None),
        (None, "2A004", day(0)),
        (None, "2A004", day(90)),
    ]
    for order in (rows, rows[::-1]):
        out = delivery.late_lines_by_department(spark.createDataFrame(order, SCHEMA).repartition(3))
        assert {tuple(r) for r in out.collect()} == {("01", 4, 1, 0.25), ("2A", 5, 2, 0.4)}


def test_an_empty_delivery_gives_no_rows(spark):
    assert delivery.late_lines_by_department(spark.createDataFrame([], SCHEMA)).count() == 0
