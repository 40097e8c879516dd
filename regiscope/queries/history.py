"""Queries that compare the current full delivery with the one before it."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from regiscope.plans import comparisons
from regiscope.plans.closures import ClosureRisks
from regiscope.plans.periods import EstablishmentPeriods
from regiscope.plans.register import register_merge
from regiscope.plans.totals import DepartmentTotals
from regiscope.queries.sql import DEPARTMENT_COUNTS_CTE, ESTABLISHMENT_COLUMNS, MERGED_CTE, MERGED_SELECT, with_ctes
from regiscope.session import lasting_dir
from regiscope.sources import tables
from regiscope.sources.buckets import BucketedTables
from regiscope.sources.storage import files_mark


def register_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both deliveries' merged registers kept side by side, and their department counts compared.

    A delivery is stored under a name that its files give it.  A later run, in this session or another,
    finds it there and merges only what is new.
    """
    history = comparisons.RegisterHistory(f"{lasting_dir(spark)}/register-history")
    units = tables.legal_units(spark, tables_dir)
    stored = []
    for name in ("establishments_previous", "establishments"):
        delivery = f"{name}-{_delivery_mark(spark, tables_dir, name, 'legal_units')}"
        if not history.has(spark, delivery):
            history.keep(delivery, register_merge(tables.read_table(spark, tables_dir, name), units))
        stored.append(history.read(spark, delivery))
    return comparisons.department_count_changes(*stored)


def _delivery_mark(spark: SparkSession, tables_dir: str, *names: str) -> str:
    return files_mark(spark, *[tables.table_path(tables_dir, name) for name in names])


REGISTER_HISTORY_SQL = with_ctes(
    f"deliveries AS (SELECT 1 AS now, * FROM ({MERGED_SELECT}) UNION ALL "
    f"SELECT 0, * FROM ({MERGED_SELECT.replace('FROM establishments e', 'FROM establishments_previous e')}))"
) + " UNION ALL ".join(
    f"SELECT '{target}' AS target, {target} AS code, dpt, count(*) FILTER (WHERE now = 0) AS count_previous, "
    "count(*) FILTER (WHERE now = 1) AS count_current FROM deliveries WHERE dpt IS NOT NULL GROUP BY 2, 3"
    for target in ("categorieJuridiqueUniteLegale", "activitePrincipaleUniteLegale")
)


def delivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The establishments that the current delivery added, removed or altered, and the altered columns."""
    return comparisons.delivery_changes(
        tables.establishments_previous(spark, tables_dir), tables.establishments(spark, tables_dir)
    )


CHANGED_COLUMNS_SQL = "concat_ws(',', {})".format(
    ", ".join(f"CASE WHEN p.{c} IS DISTINCT FROM c.{c} THEN '{c}' END" for c in ["siren", *ESTABLISHMENT_COLUMNS] if c != "siret")
)

DELIVERY_CHANGES_SQL = (
    "WITH p AS (SELECT DISTINCT * FROM establishments_previous), c AS (SELECT DISTINCT * FROM establishments) "
    "SELECT siret, c.siren, 'added' AS change, CAST(NULL AS VARCHAR) AS changed_columns FROM c ANTI JOIN p USING (siret) "
    "UNION ALL SELECT siret, p.siren, 'removed', NULL FROM p ANTI JOIN c USING (siret) "
    f"UNION ALL SELECT siret, c.siren, 'changed', {CHANGED_COLUMNS_SQL} AS names FROM c JOIN p USING (siret) WHERE names != ''"
)


def head_office_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department, how many establishments became or ceased to be a head office since the last delivery."""
    return comparisons.head_office_moves(
        tables.establishments_previous(spark, tables_dir), tables.establishments(spark, tables_dir)
    )


HEAD_OFFICE_MOVES_SQL = (
    "WITH moves AS (SELECT DISTINCT c.siret, NULLIF(substr(c.codeCommuneEtablissement, 1, 2), '') AS dpt, "
    "c.etablissementSiege IS NOT DISTINCT FROM 'true' AS now, p.etablissementSiege IS NOT DISTINCT FROM 'true' AS was "
    "FROM establishments c JOIN establishments_previous p ON c.siret = p.siret) "
    "SELECT dpt, count(*) FILTER (WHERE now) AS became, count(*) FILTER (WHERE was) AS ceased "
    "FROM moves WHERE now != was AND dpt IS NOT NULL GROUP BY dpt"
)


#: Lines of the current delivery for each bucket of the stored registers, about 100 MB.
BUCKET_LINES = 1_000_000


def registers_by_legal_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three registers stored in buckets of siren, and which legal units each of them covers.

    Merges and comparisons by siren then read the stored registers without moving them.  There is one
    store for each folder of tables, and a rerun replaces it.  The number of buckets is a power of two
    that follows the size of the register.
    """
    current = tables.establishments(spark, tables_dir)
    buckets = 1 << max(3, (current.count() // BUCKET_LINES).bit_length())
    source = hashlib.sha256(tables_dir.encode()).hexdigest()[:12]
    store = BucketedTables(f"{lasting_dir(spark)}/registers-by-legal-unit/{source}", buckets)
    return comparisons.legal_unit_coverage(
        store.replace("legal_units", tables.legal_units(spark, tables_dir)),
        store.replace("establishments_previous", tables.establishments_previous(spark, tables_dir)),
        store.replace("establishments", current),
    )


REGISTERS_BY_LEGAL_UNIT_SQL = (
    "WITH seen AS (SELECT siren, 1 AS unit, 0 AS p, 0 AS c FROM legal_units UNION ALL SELECT siren, 0, 1, 0 FROM establishments_previous "
    "UNION ALL SELECT siren, 0, 0, 1 FROM establishments) SELECT siren, max(unit) = 1 AS registered, "
    "sum(p) AS lines_previous, sum(c) AS lines_current FROM seen GROUP BY siren"
)


def closure_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each active establishment is to have closed by the next delivery.

    What was learned from a pair of deliveries is kept, so a later run only applies it.
    """
    previous, current = tables.establishments_previous(spark, tables_dir), tables.establishments(spark, tables_dir)
    risks = ClosureRisks(f"{lasting_dir(spark)}/closure-risks")
    learned = _delivery_mark(spark, tables_dir, "establishments_previous", "establishments")
    if not risks.has(spark, learned):
        risks.learn(learned, previous, current)
    return risks.apply(learned, current)


def department_counts_from_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department counts of the current delivery, from those stored for the one before it and what changed since.

    The counts are kept for each pair of deliveries, so a later run finds them up to date.
    """
    previous, current = tables.establishments_previous(spark, tables_dir), tables.establishments(spark, tables_dir)
    units = tables.legal_units(spark, tables_dir)
    mark = _delivery_mark(spark, tables_dir, "establishments_previous", "establishments", "legal_units")
    totals = DepartmentTotals(f"{lasting_dir(spark)}/department-totals/{mark}")
    if totals.delivery(spark) is None:
        totals.start("previous", previous, units)
    totals.apply("current", current, "previous", previous, units)
    return totals.read(spark)


DEPARTMENT_COUNTS_FROM_CHANGES_SQL = with_ctes(MERGED_CTE, DEPARTMENT_COUNTS_CTE) + "SELECT * FROM dept_counts"

#: When the two deliveries were made.
PREVIOUS_DELIVERY, CURRENT_DELIVERY = dt.date(2024, 10, 1), dt.date(2025, 1, 1)


def establishment_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every establishment's history over both deliveries: from when until when it had which values."""
    mark = _delivery_mark(spark, tables_dir, "establishments_previous", "establishments")
    periods = EstablishmentPeriods(f"{lasting_dir(spark)}/establishment-periods/{mark}")
    if periods.last_delivery(spark) is None:
        periods.add(PREVIOUS_DELIVERY, tables.establishments_previous(spark, tables_dir))
    periods.add(CURRENT_DELIVERY, tables.establishments(spark, tables_dir))
    return periods.read(spark)


LINE_SQL = ", ".join(["siren", *ESTABLISHMENT_COLUMNS])

ESTABLISHMENT_PERIODS_SQL = (
    f"WITH p AS (SELECT DISTINCT {LINE_SQL} FROM establishments_previous), c AS (SELECT DISTINCT {LINE_SQL} FROM establishments), "
    "alike AS (SELECT * FROM p INTERSECT SELECT * FROM c) "
    "SELECT *, DATE '2024-10-01' AS valid_from, CAST(NULL AS DATE) AS valid_to FROM alike "
    "UNION ALL SELECT *, DATE '2024-10-01', DATE '2025-01-01' FROM (SELECT * FROM p EXCEPT SELECT * FROM alike) "
    "UNION ALL SELECT *, DATE '2025-01-01', NULL FROM (SELECT * FROM c EXCEPT SELECT * FROM alike)"
)
