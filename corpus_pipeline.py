"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, tables_dir).  Its result is written to the shared folder
and read again as the next stage's documents.  All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscope.llm import decontamination, jaccard_join, line_dedup, packing, quality
from regiscope.llm.queries import GOOD, table
from regiscope.llm.staging import free_name, staged


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.train_quality_model(docs, table(spark, tables_dir, "labels"))
    score = free_name(docs, "score")
    return quality.with_quality(docs, model, score).where(F.col(score) >= GOOD).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out line blocks that earlier documents have.

    A document that keeps less than a tenth of its text was a copy with small changes.  It goes
    whole, since what is left of it would be a scrap.
    """
    removed, length = free_name(docs, "lines_removed"), free_name(docs, "length")
    shortened = line_dedup.without_repeated_lines(docs.withColumn(length, F.length("text")), column=removed)
    left = 10 * F.length(F.trim(F.col("text"), F.lit("\n ")))
    return shortened.where((F.col(removed) == 0) | (left > 0) & (left >= F.col(length))).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that contain benchmark items."""
    return decontamination.without_benchmark(docs, table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lay the documents' tokens out in training sequences."""
    return packing.pack_sequences(packing.token_pieces(docs))


STAGES = [
    ("quality", keep_good_texts),
    ("lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in ``tables_dir``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
