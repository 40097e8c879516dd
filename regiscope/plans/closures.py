"""How likely establishments are to close, learned from two successive deliveries."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscope.plans.register import department_expr
from regiscope.schemas import HEAD_OFFICE, SIRET
from regiscope.session import new_run_dir
from regiscope.sources.storage import path_exists, write_table

#: Slots into which the signs of an establishment are hashed.
SLOTS = 1 << 13
#: How far a sign is expected to move the log-odds; rare signs need more evidence to move them further.
EXPECTED_EFFECT = 0.5
#: One of so many establishments is kept out of the learning to measure the estimates.
HELD_OUT = 5


def active(establishments: DataFrame) -> DataFrame:
    """The lines of active establishments, repeated lines once."""
    return establishments.where(f"etatAdministratifEtablissement = 'A' AND {SIRET} IS NOT NULL").dropDuplicates([SIRET])


def with_signs(establishments: DataFrame) -> DataFrame:
    """(siret, signs): what a delivery says about each line that may tell how long it lasts, as a sparse vector."""
    signs = {
        "head_office": F.col(HEAD_OFFICE),
        "size_band": F.coalesce("trancheEffectifsEtablissement", F.lit("none")),
        "activity": F.col("activitePrincipaleEtablissement"),
        "activity_division": F.substring("activitePrincipaleEtablissement", 1, 2),
        "department": department_expr(),
        "decade": F.substring("dateCreationEtablissement", 1, 3),
        "has_sign": F.col("enseigne1Etablissement").isNotNull(),
        "diffusion": F.col("statutDiffusionEtablissement"),
    }
    told = establishments.select(SIRET, *[sign.alias(name) for name, sign in signs.items()])
    return FeatureHasher(numFeatures=SLOTS, inputCols=list(signs), outputCol="signs").transform(told).select(SIRET, "signs")


def outcomes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """(siret, signs, closed) for the establishments active in ``previous``: 1 if they no longer are."""
    still = active(current.select(SIRET, "etatAdministratifEtablissement")).select(SIRET, F.lit(0.0).alias("closed"))
    return with_signs(active(previous)).join(still, SIRET, "left").fillna(1.0, ["closed"])


def fit(known: DataFrame) -> LogisticRegressionModel:
    rows = known.count()
    if not rows:
        raise ValueError("the earlier delivery has no active establishment to learn from")
    return LogisticRegression(
        featuresCol="signs",
        labelCol="closed",
        family="binomial",
        regParam=1 / (rows * EXPECTED_EFFECT**2),
        standardization=False,
        maxIter=50,
    ).fit(known)


def estimated(model: LogisticRegressionModel, signs: DataFrame) -> DataFrame:
    """``signs`` with the estimated chance of closing as ``risk``."""
    return model.transform(signs).withColumn("risk", vector_to_array("probability")[1])


@dataclass(frozen=True)
class ClosureRisks:
    """What was learned from pairs of deliveries, each kept under its own name below ``root``."""

    root: str

    def has(self, spark: SparkSession, name: str) -> bool:
        """Whether learning under this name was completed."""
        return path_exists(spark, f"{self.root}/{name}/current/_SUCCESS")

    def learn(self, name: str, previous: DataFrame, current: DataFrame) -> None:
        """Learn from what became of the establishments of ``previous`` by the time of ``current``.

        A first model, which has not seen one of five establishments, is measured on these.  The model
        that is kept learns from all of them.  It is in force once the measures are written.
        """
        spark = previous.sparkSession
        path = write_table(outcomes(previous, current), f"{new_run_dir(spark, 'closures')}/outcomes")
        known = spark.read.parquet(path)
        held_out = F.pmod(F.xxhash64(SIRET), F.lit(HELD_OUT)) == 0
        measured = estimated(fit(known.where(~held_out)), known.where(held_out))
        version = uuid.uuid4().hex[:12]
        fit(known).write().save(f"{self.root}/{name}/models/{version}")
        # Whether closed establishments got higher risks shows in the two means.
        measures = measured.agg(
            F.count("*").alias("establishments"),
            F.sum("closed").cast("long").alias("closed"),
            F.sum("risk").alias("closed_expected"),
            F.avg(F.when(F.col("closed") == 1, F.col("risk"))).alias("mean_risk_of_closed"),
            F.avg(F.when(F.col("closed") == 0, F.col("risk"))).alias("mean_risk_of_open"),
        )
        write_table(measures.withColumn("model", F.lit(version)), f"{self.root}/{name}/current", mode="overwrite")

    def measures(self, spark: SparkSession, name: str) -> DataFrame:
        """One row: how the estimates fared on the establishments kept out of the learning."""
        return spark.read.parquet(f"{self.root}/{name}/current")

    def apply(self, name: str, establishments: DataFrame) -> DataFrame:
        """(siret, risk) for every active establishment of a delivery."""
        version = self.measures(establishments.sparkSession, name).first()["model"]
        model = LogisticRegressionModel.load(f"{self.root}/{name}/models/{version}")
        return estimated(model, with_signs(active(establishments))).select(SIRET, "risk")
