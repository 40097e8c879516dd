"""SQL fragments shared by the reference queries (DuckDB dialect).

The reference queries state, in plain SQL over the stored tables, what each
query returns; the test suite runs them with DuckDB and compares results.
"""

from __future__ import annotations

from regiscope.functions.codes import WHITE_SPACE

ESTABLISHMENT_COLUMNS = [
    "nic",
    "siret",
    "statutDiffusionEtablissement",
    "dateCreationEtablissement",
    "trancheEffectifsEtablissement",
    "activitePrincipaleEtablissement",
    "etablissementSiege",
    "etatAdministratifEtablissement",
    "enseigne1Etablissement",
    "codePostalEtablissement",
    "libelleCommuneEtablissement",
    "codeCommuneEtablissement",
    "dateDernierTraitementEtablissement",
]

UNIT_COLUMNS = [
    "statutDiffusionUniteLegale",
    "dateCreationUniteLegale",
    "denominationUniteLegale",
    "categorieJuridiqueUniteLegale",
    "activitePrincipaleUniteLegale",
    "nomenclatureActivitePrincipaleUniteLegale",
    "etatAdministratifUniteLegale",
    "trancheEffectifsUniteLegale",
    "dateDernierTraitementUniteLegale",
]

DECIMAL_PATTERN = r"^([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)$"



def parse_number_sql(expr: str) -> str:
    """A finite double read from text, else NULL."""
    trimmed = f"trim({expr}, '{WHITE_SPACE}')"
    value = f"TRY_CAST(NULLIF(regexp_extract({trimmed}, '{DECIMAL_PATTERN}', 1), '') AS DOUBLE)"
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def parse_decimal_comma_sql(expr: str) -> str:
    return parse_number_sql(f"replace({expr}, ',', '.')")


def normalize_code_sql(expr: str) -> str:
    return f"CAST(TRY_CAST(trunc({parse_number_sql(expr)}) AS BIGINT) AS VARCHAR)"


MERGED_SELECT = (
    "SELECT e.siren, "
    + ", ".join(f"e.{c} AS etab_{c}" for c in ESTABLISHMENT_COLUMNS)
    + ", "
    + ", ".join(f"u.{c}" for c in UNIT_COLUMNS)
    + ", NULLIF(substr(e.codeCommuneEtablissement, 1, 2), '') AS dpt"
    + " FROM establishments e JOIN legal_units u ON e.siren = u.siren"
)

MERGED_CTE = f"merged AS ({MERGED_SELECT})"

GEO_CTE = (
    "geo AS (SELECT m.categorieJuridiqueUniteLegale, m.activitePrincipaleUniteLegale, "
    "c.latitude, c.longitude, c.codes_postaux FROM merged m "
    "JOIN commune_coordinates c ON m.etab_codeCommuneEtablissement = c.codes_postaux)"
)

DEPARTMENT_COUNTS_CTE = (
    "dept_counts AS ("
    "SELECT 'categorieJuridiqueUniteLegale' AS target, categorieJuridiqueUniteLegale AS code, "
    "CAST(count(*) AS BIGINT) AS count, dpt FROM merged WHERE dpt IS NOT NULL GROUP BY 2, 4 "
    "UNION ALL "
    "SELECT 'activitePrincipaleUniteLegale', activitePrincipaleUniteLegale, "
    "CAST(count(*) AS BIGINT), dpt FROM merged WHERE dpt IS NOT NULL GROUP BY 2, 4)"
)

POSTAL_TOP_CTE = (
    "postal_counts AS (SELECT activitePrincipaleUniteLegale AS a, codes_postaux AS p, "
    "CAST(count(*) AS BIGINT) AS c FROM geo GROUP BY 1, 2), "
    "repeated AS (SELECT pc.p, pc.a, pc.c, "
    + parse_decimal_comma_sql("cc.latitude")
    + " AS lat, "
    + parse_decimal_comma_sql("cc.longitude")
    + " AS lon FROM postal_counts pc JOIN commune_coordinates cc ON cc.codes_postaux = pc.p), "
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY p ORDER BY c DESC, "
    "a ASC NULLS LAST, lat ASC NULLS LAST, lon ASC NULLS LAST) AS rn FROM repeated), "
    "labelled AS (SELECT r.p AS codes_postaux, l.label, r.c AS total, r.lat AS latitude, "
    "r.lon AS longitude FROM ranked r JOIN activity_labels l ON r.a = l.code WHERE r.rn <= 10), "
    "postal_top AS (SELECT * FROM labelled WHERE codes_postaux IN ("
    "SELECT codes_postaux FROM labelled GROUP BY 1 HAVING sum(longitude) <> 0))"
)


def with_ctes(*ctes: str) -> str:
    return "WITH " + ", ".join(ctes) + " "
