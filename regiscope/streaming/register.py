"""Keeping the merged register and its department counts current as lines arrive.

Establishment lines arrive as files in a landing folder and are read with
Structured Streaming; the legal units and dictionaries are static tables.

* ``start_register_merge`` writes every micro-batch's merged lines to a folder
  named by the micro-batch id, in overwrite mode, so a micro-batch replayed after
  a restart replaces its own output and no line is lost or written twice.
* ``start_merge_of_both_registers`` does the same while the legal units arrive as a stream too.
* ``start_department_counts`` folds every micro-batch into running counts per
  (target, code, dpt), kept as versions keyed by micro-batch id (no watermark:
  late lines count like any other), and republishes the full, bounded count
  table after every micro-batch.
* ``start_top_legal_categories`` republishes the labelled top ten per
  department from the same running counts after every micro-batch.

Checkpoints belong in a folder shared by the cluster (see
``regiscope.session.shared_dir``).
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from regiscope.operators.counts import counts_multi_target
from regiscope.plans import departments, register
from regiscope.plans.register import department_expr, has_department, merged_key_counts
from regiscope.schemas import DEPARTMENT, ESTABLISHMENTS, LEGAL_CATEGORY, LEGAL_UNITS

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("target", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField(DEPARTMENT, T.StringType()),
    ]
)


def arriving_lines(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Establishment lines arriving as Parquet files in ``landing_dir``, with the declared schema."""
    reader = spark.readStream.schema(ESTABLISHMENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _start(writer, available_now: bool, processing_time: str | None):
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer


def batch_folder(spark: SparkSession, output_dir: str, checkpoint_dir: str, batch_id: int) -> str:
    """The folder of one micro-batch, under the id that Spark keeps in the checkpoint.

    Micro-batches count from 0 for every new checkpoint, so their number alone would let a
    new stream overwrite the lines of an earlier one.
    """
    metadata = spark.read.text(f"{checkpoint_dir.rstrip('/')}/metadata").first()[0]
    return f"{output_dir.rstrip('/')}/stream-{json.loads(metadata)['id']}/batch-{batch_id:012d}"


def start_register_merge(
    spark: SparkSession,
    landing_dir: str,
    legal_units: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Merge arriving lines with their legal units and add them to the table at ``output_dir``.

    Each micro-batch is merged as an ordinary batch query, where adaptive
    execution sees the real batch size (and can broadcast a small batch instead
    of shuffling the legal units), and is written to its own folder named by the
    stream and the micro-batch id in overwrite mode.  A micro-batch replayed after a stop keeps
    its id and rewrites the same folder, so no line is lost or written twice.
    Late and repeated lines are kept as they are.  With ``available_now`` the
    query processes what has arrived and stops; otherwise it runs on
    ``processing_time`` triggers.  Read the table with ``read_merged``.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        merged = register.register_merge(batch, legal_units, join_hint=None)
        merged.write.mode("overwrite").parquet(batch_folder(spark, output_dir, checkpoint_dir, batch_id))

    writer = (
        arriving_lines(spark, landing_dir, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(append)
    )
    return _start(writer, available_now, processing_time).start()


ON_DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
}


def start_merge_of_both_registers(
    spark: SparkSession,
    lines_dir: str,
    units_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Merge establishment lines and legal units while both arrive as Parquet files.

    A line that comes before its legal unit waits for it, however long that takes, and is merged by the
    micro-batch that brings the unit.  Neither the order of arrival nor a stop changes the merged rows.
    Read the table at ``output_dir`` with ``read_merged``.

    Spark keeps the lines and units in its state, spread by siren over as many parts as the session has
    shuffle partitions at the first start.  No time limit ends the wait, so the state grows with the
    registers; it is kept on the executors' disks and in ``checkpoint_dir``, not in memory.
    """
    units = spark.readStream.schema(LEGAL_UNITS).parquet(units_dir)
    merged = register.register_merge(arriving_lines(spark, lines_dir), units, join_hint=None)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(spark, output_dir, checkpoint_dir, batch_id))

    writer = merged.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(append)
    # A query keeps the settings that its session has when it starts.
    before = {key: spark.conf.get(key, None) for key in ON_DISK_STATE}
    for key, value in ON_DISK_STATE.items():
        spark.conf.set(key, value)
    try:
        return _start(writer, available_now, processing_time).start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def read_merged(spark: SparkSession, output_dir: str, legal_units: DataFrame) -> DataFrame:
    """The merged table written by ``start_register_merge`` (all micro-batch folders)."""
    schema = register.register_merge(
        spark.createDataFrame([], ESTABLISHMENTS), legal_units, join_hint=None
    ).schema
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .parquet(output_dir)
    )


def batch_department_counts(
    lines: DataFrame, legal_units: DataFrame, targets=departments.DEPARTMENT_TARGETS
) -> DataFrame:
    """(target, code, count, dpt) for one micro-batch of lines, counted before the join."""
    partial = merged_key_counts(
        lines,
        legal_units,
        {DEPARTMENT: department_expr()},
        list(targets),
        establishment_filter=has_department(),
    )
    return counts_multi_target(partial, list(targets), DEPARTMENT, weight="n")


def _running_totals(
    spark: SparkSession,
    totals_dir: str,
    legal_units: DataFrame,
    targets,
    publish: Callable[[DataFrame], None],
):
    """A foreachBatch function that folds each micro-batch into versioned running totals.

    Version *N* is version *N-1* plus the counts of micro-batch *N*.  Two folders take
    turns, so version *N* overwrites *N-2* and old versions do not pile up.  Micro-batch
    ids are consecutive and a replayed batch keeps its id, so replaying after a stop
    rewrites the same version and nothing is counted twice.  If the version before is
    missing or is not *N-1*, the stream stops with an error.  The totals are bounded by (targets x
    codes x departments), whatever the number of lines.
    """

    versioned = T.StructType([*TOTALS_SCHEMA.fields, T.StructField("version", T.LongType())])

    def fold(batch: DataFrame, batch_id: int) -> None:
        counts = batch_department_counts(batch, legal_units, targets)
        if batch_id:
            stored = spark.read.schema(versioned).parquet(f"{totals_dir}/turn-{(batch_id - 1) % 2}")
            if stored.where(F.col("version") != batch_id - 1).limit(1).count():
                raise ValueError(f"{totals_dir} does not hold the totals of micro-batch {batch_id - 1}")
            counts = counts.unionByName(stored.drop("version"))
        totals = counts.groupBy("target", "code", DEPARTMENT).agg(
            F.sum("count").cast("long").alias("count")
        )
        version = f"{totals_dir}/turn-{batch_id % 2}"
        numbered = totals.select(*TOTALS_SCHEMA.fieldNames(), F.lit(batch_id).cast("long").alias("version"))
        numbered.write.mode("overwrite").parquet(version)
        publish(spark.read.schema(TOTALS_SCHEMA).parquet(version))

    return fold


def start_department_counts(
    spark: SparkSession,
    landing_dir: str,
    legal_units: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    totals_dir: str | None = None,
) -> StreamingQuery:
    """Keep both targets' department counts current in ``output_dir``.

    Each micro-batch is counted per (siren, dpt) before it meets the legal units,
    so the join input is small and skew-free and adaptive execution can broadcast
    it instead of shuffling the legal units every batch.  The running totals are
    republished whole (they are small) after every micro-batch.
    """
    totals = totals_dir or f"{checkpoint_dir.rstrip('/')}-totals"

    def publish(current: DataFrame) -> None:
        current.write.mode("overwrite").parquet(output_dir)

    fold = _running_totals(spark, totals, legal_units, departments.DEPARTMENT_TARGETS, publish)
    writer = (
        arriving_lines(spark, landing_dir, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(fold)
    )
    return _start(writer, available_now, processing_time).start()


def start_top_legal_categories(
    spark: SparkSession,
    landing_dir: str,
    legal_units: DataFrame,
    labels: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    n: int = 10,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    totals_dir: str | None = None,
) -> StreamingQuery:
    """Keep the labelled top ``n`` legal categories per department current in ``output_dir``."""
    totals = totals_dir or f"{checkpoint_dir.rstrip('/')}-totals"

    def publish(current: DataFrame) -> None:
        legal = current.select("code", "count", DEPARTMENT)
        top = departments.top_legal_categories_by_department(legal, labels, n)
        top.write.mode("overwrite").parquet(output_dir)

    fold = _running_totals(spark, totals, legal_units, (LEGAL_CATEGORY,), publish)
    writer = (
        arriving_lines(spark, landing_dir, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(fold)
    )
    return _start(writer, available_now, processing_time).start()


def read_published(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    reader = spark.read
    if like is not None:
        reader = reader.schema(like.schema)
    return reader.parquet(path)
