"""Declared schemas of the delivered register tables.

Every code is text: leading zeros (``07``) and letters (``2A``) are part of the
value, so nothing is ever inferred.  Only the last-processing times are
timestamps.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


ESTABLISHMENTS = T.StructType(
    _text(
        "siren",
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
    )
    + [T.StructField("dateDernierTraitementEtablissement", T.TimestampType(), True)]
)

LEGAL_UNITS = T.StructType(
    _text(
        "siren",
        "statutDiffusionUniteLegale",
        "dateCreationUniteLegale",
        "denominationUniteLegale",
        "categorieJuridiqueUniteLegale",
        "activitePrincipaleUniteLegale",
        "nomenclatureActivitePrincipaleUniteLegale",
        "etatAdministratifUniteLegale",
        "trancheEffectifsUniteLegale",
    )
    + [T.StructField("dateDernierTraitementUniteLegale", T.TimestampType(), True)]
)

COMMUNE_COORDINATES = T.StructType(
    _text(
        "codes_postaux",
        "code_commune",
        "nom_commune",
        "numero_departement",
        "latitude",
        "longitude",
    )
)

CODE_LABELS = T.StructType(_text("code", "label"))

OLD_CODE_LABELS = T.StructType(_text("code", "nomenclature", "label"))

TABLE_SCHEMAS = {
    "establishments": ESTABLISHMENTS,
    "establishments_previous": ESTABLISHMENTS,
    "legal_units": LEGAL_UNITS,
    "commune_coordinates": COMMUNE_COORDINATES,
    "legal_category_labels": CODE_LABELS,
    "activity_labels": CODE_LABELS,
    "old_activity_labels": OLD_CODE_LABELS,
}

# Register column names used as defaults by the workflows.
SIREN = "siren"
SIRET = "siret"
HEAD_OFFICE = "etablissementSiege"
COMMUNE_CODE = "codeCommuneEtablissement"
LEGAL_CATEGORY = "categorieJuridiqueUniteLegale"
ACTIVITY = "activitePrincipaleUniteLegale"
NOMENCLATURE = "nomenclatureActivitePrincipaleUniteLegale"
POSTAL_CODE = "codes_postaux"
DEPARTMENT = "dpt"
ESTABLISHMENT_PREFIX = "etab_"
MERGED_COMMUNE_CODE = ESTABLISHMENT_PREFIX + COMMUNE_CODE
