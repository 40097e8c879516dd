"""Code dictionaries: membership tests and decoding codes into labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscope.operators.joins import bounded_broadcast


def filter_known_codes(
    df: DataFrame, column: str, dictionary: DataFrame, code: str = "code"
) -> DataFrame:
    """Keep rows whose ``column`` equals a dictionary code exactly; NULL drops.

    A left-semi join keeps each row once whatever the dictionary holds.
    """
    codes = bounded_broadcast(
        dictionary.select(F.col(code).alias("_known_code")), bounded_by=dictionary
    )
    return df.join(codes, df[column] == codes["_known_code"], "left_semi")


def decode_labels(
    df: DataFrame,
    column: str,
    dictionary: DataFrame,
    code: str = "code",
    label: str = "label",
) -> DataFrame:
    """Replace each code in ``column`` by its label, in place; unknown codes drop.

    Codes that share a label stay separate rows: nothing is re-aggregated.  The
    dictionary's codes are unique, so the inner join never repeats a row.
    """
    labels = bounded_broadcast(
        dictionary.select(F.col(code).alias("_dict_code"), F.col(label).alias("_dict_label")),
        bounded_by=dictionary,
    )
    joined = df.join(labels, df[column] == labels["_dict_code"], "inner")
    return joined.select(
        *[F.col("_dict_label").alias(c) if c == column else df[c] for c in df.columns]
    )
