"""The operators of this subpackage applied to whole tables: ``f(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds documents, labels, benchmark, pages and embeddings as Parquet.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscope.llm import (
    decontamination,
    fill_in_middle,
    importance_resampling,
    jaccard_join,
    line_dedup,
    neighbours,
    packing,
    piece_encoding,
    quality,
    substring_dedup,
    token_counts,
    toxicity,
    url_rules,
)

#: Documents scored at least this high are good enough to train on.
GOOD = 0.7
#: Toxicity is learnt per language group first, then overall.
TOXICITY = ["toxic_english", "toxic_other", "toxic"]
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality score, and whether it was held out from training."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.train_quality_model(documents, table(spark, tables_dir, "labels"))
    return quality.with_quality(documents, model).select(
        "doc_id",
        quality.is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text without the blocks of lines that an earlier document has."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(documents)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, with the edits between them."""
    documents, benchmark = table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")
    return decontamination.benchmark_hits(documents, benchmark)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity probabilities, and 1 in ``toxic`` where the overall one reaches one half."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    marked = table(spark, tables_dir, "labels").join(documents.select("doc_id", "lang"), "doc_id")
    english = F.coalesce(F.col("lang") == "en", F.lit(False)).cast("int")
    labels = marked.select(
        "doc_id", (F.col("toxic") * english).alias(TOXICITY[0]), (F.col("toxic") * (1 - english)).alias(TOXICITY[1]), "toxic"
    )
    chain = toxicity.train_chain(documents, labels, TOXICITY)
    scored = toxicity.with_toxicity(documents.select("doc_id", "text"), chain, TOXICITY).drop("text")
    return scored.withColumn("toxic", (F.col("p_toxic") >= 0.5).cast("int"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The allow or block verdict of every page, by rule or through its aliases."""
    return url_rules.judged_pages(table(spark, tables_dir, "pages"), URL_RULES)


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens of the corpus for every context limit."""
    return token_counts.token_count_report(table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's token pieces lie in training sequences of 1024 tokens."""
    return packing.pack_sequences(packing.token_pieces(table(spark, tables_dir, "documents")))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = table(spark, tables_dir, "embeddings")
    return neighbours.nearest_vectors(vectors.where("vec_id % 20 = 0"), vectors)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near copies, and the size of its set of five-word shingles."""
    return jaccard_join.similar_groups(table(spark, tables_dir, "documents"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without 200-byte strings that occur more than once."""
    return substring_dedup.without_repeated_strings(table(spark, tables_dir, "documents")).drop("kept")


def rearranged_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document was cut for filling in the middle, with digests of the new text and of the text got back."""
    cut = fill_in_middle.fill_in_middle(table(spark, tables_dir, "documents"))
    original = fill_in_middle.original_text(F.col("text"), F.col("form"))
    return cut.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(original, 256).alias("restored_sha256"),
    )


def encoded_pieces(spark: SparkSession, tables_dir: str, model: str = "piece_bpe_32k.model") -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them.  ``model`` lies in TOKENIZER_DIR."""
    pieces = piece_encoding.piece_model(os.path.join(os.environ["TOKENIZER_DIR"], model))
    encoded = piece_encoding.encoded_texts(table(spark, tables_dir, "documents"), pieces)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [row.values.to_numpy().astype("<u4").tobytes() for row in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                    batch.column("text"),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "text"],
            )

    decoded = piece_encoding.decoded_texts(encoded, pieces)
    return decoded.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, text string").select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256")
    )


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five in a hundred documents, drawn by their likeness to the benchmark's texts; all documents have a row."""
    return importance_resampling.resampled(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
