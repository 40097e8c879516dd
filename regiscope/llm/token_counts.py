"""Corpus size in tokens for every context limit at once, from an exact histogram of text lengths."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiscope.llm.staging import staged
from regiscope.llm.tokens import token_ids, vocabulary

#: Neighbouring lengths are summed in blocks of this many, so no task holds the whole histogram.
BLOCK = 4096


def token_lengths(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """(length) per document: the tokens of its whole text, 0 for NULL and empty texts."""
    ranks = documents.sparkSession.sparkContext.broadcast(vocabulary(tokenizer_dir))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [len(token_ids(text.as_py(), ranks.value)) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], ["length"])

    return documents.select("text").mapInArrow(measure, "length long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per length that occurs, with what the corpus amounts to if that is the context limit.

    documents: texts of exactly this length; documents_within, tokens_within: texts up to this
    length and their tokens; share_within: their share of all texts, so the length is that quantile;
    documents_longer: texts that the limit cuts; tokens_truncated: tokens left if every text is cut
    to the limit; tokens_total: tokens without a limit.  A limit between two rows keeps the document
    counts of the lower row and adds ``documents_longer`` tokens for each token above it.
    """
    counted = staged(lengths.groupBy("length").agg(F.count("*").alias("documents")), "lengths")
    counted = counted.withColumn("block", F.floor(F.col("length") / BLOCK))
    tokens = F.col("length") * F.col("documents")
    blocks = counted.groupBy("block").agg(F.sum("documents").alias("d"), F.sum(tokens).alias("t"))
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    later = blocks.select(
        "block",
        F.coalesce(F.sum("d").over(above), F.lit(0)).alias("d_above"),
        F.coalesce(F.sum("t").over(above), F.lit(0)).alias("t_above"),
        F.sum("d").over(whole).alias("d_all"),
        F.sum("t").over(whole).alias("tokens_total"),
    )
    inside = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.col("d_above") + F.coalesce(F.sum("documents").over(inside), F.lit(0))
    longer_tokens = F.col("t_above") + F.coalesce(F.sum(tokens).over(inside), F.lit(0))
    return (
        counted.join(later, "block")
        .withColumns({"documents_longer": longer, "longer_tokens": longer_tokens})
        .select(
            "length",
            "documents",
            (F.col("d_all") - F.col("documents_longer")).alias("documents_within"),
            (F.col("tokens_total") - F.col("longer_tokens")).alias("tokens_within"),
            ((F.col("d_all") - F.col("documents_longer")) / F.col("d_all")).alias("share_within"),
            "documents_longer",
            (F.col("tokens_total") - F.col("longer_tokens") + F.col("length") * F.col("documents_longer")).alias("tokens_truncated"),
            "tokens_total",
        )
    )


def token_count_report(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The length histogram of ``documents``; an empty table gives no row."""
    return length_histogram(token_lengths(documents, tokenizer_dir))
