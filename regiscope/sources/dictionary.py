"""Code dictionaries delivered as one JSON object ``{code: label}``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def label_dictionary_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON object mapping codes to labels as a (code, label) table.

    Each file is read whole (a dictionary is one object) and parsed natively into
    a map, then exploded into rows; labels are kept verbatim.  Several files under
    ``path`` are read as several dictionaries and appended.
    """
    text = spark.read.text(path, wholetext=True)
    parsed = text.select(F.from_json("value", "map<string,string>").alias("entries"))
    return parsed.select(F.explode("entries").alias("code", "label"))
