"""Removing every byte that lies in a long string which the corpus holds more than once.

This is suffix sorting cut down to what a fixed string length needs.  A difference cover is a sample
of positions such that any two suffixes have sampled positions at the same distance ahead.  Here the
sample follows the content: of each stretch of ``length`` bytes, the position with the smallest hash
is taken, so equal strings contain equal samples at equal places, and about one position in 64 is enough.

Each sampled position stands for the run of strings that chose it.  It gets a triple: the name of the
bytes at the sample, the name of the whole run, and its place in it.  Sorting the triples settles most runs: a
sample that occurs once has no repeated string, and runs with equal names are repeated whole.  Only
where equal samples have unequal surroundings are the remaining strings merged in and compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiscope.llm.shingles import AS_WRITTEN, hash_sums, mixed, span_hashes, text_buffer
from regiscope.llm.staging import staged, text_chunks

#: Rows whose strings are compared at a time; a larger group of equal samples is taken whole.
COMPARED_ROWS = 20_000


def sampled_runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with the same sample: text row, first string, number, sample, two names."""
    empty = np.zeros(0, np.int64)
    reach = 1 << (length * 2 // 3).bit_length() - 1
    width = length - reach + 1
    if len(data) < length:
        return empty, empty, empty, empty, empty, empty
    sums = hash_sums(data, AS_WRITTEN)
    at = np.arange(len(data) - width + 1)
    # The smallest hash of each stretch, with its position in the lower half; the first of equals wins.
    least = span_hashes(sums, at, at + width) >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)
    step = 1
    while step < reach:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    sizes = np.maximum(np.diff(bounds) - length + 1, 0)
    row = np.repeat(np.arange(len(sizes)), sizes)
    first = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + bounds[:-1][row]
    sample = (least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    heads = np.flatnonzero(np.r_[True, sample[1:] != sample[:-1]]) if len(sample) else empty
    count = np.diff(np.r_[heads, len(sample)])
    row, first, sample = row[heads], first[heads], sample[heads]
    name = span_hashes(sums, sample, sample + width)
    whole = mixed(span_hashes(sums, first, first + count + length - 1) + (sample - first).astype(np.uint64))
    return row, first - bounds[row], count, sample - first, name.view(np.int64), whole.view(np.int64)


def runs_of(texts: DataFrame, length: int) -> DataFrame:
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text"):
            row, *columns = sampled_runs(*text_buffer(chunk.column("text")), length)
            ids = [chunk.column(c).take(pa.array(row)) for c in ("doc_id", "text_hash")]
            yield pa.RecordBatch.from_arrays(
                [*ids, *(pa.array(c) for c in columns)], ["doc_id", "text_hash", "first", "strings", "place", "sample", "run"]
            )

    return texts.mapInArrow(
        sample, "doc_id long, text_hash long, first long, strings long, place long, sample long, run long"
    )


def compared(surroundings: DataFrame, length: int) -> DataFrame:
    """The strings of runs (sample, single, first, bytes) that another run with that sample has too, as spans."""

    def spans(rows: pa.Table) -> pa.RecordBatch:
        texts = rows.column("bytes").to_pylist()
        sizes = np.array([len(x) - length + 1 for x in texts])
        row = np.repeat(np.arange(len(texts)), sizes)
        inside = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        starts = inside + np.repeat(np.cumsum(sizes + length - 1) - sizes - length + 1, sizes)
        names = span_hashes(hash_sums(np.frombuffer(b"".join(texts), np.uint8), AS_WRITTEN), starts, starts + length)
        order = np.argsort(names)
        equal = names[order][1:] == names[order][:-1]
        again = np.zeros(len(names), bool)
        again[order] = np.r_[equal, False] | np.r_[False, equal]
        again &= rows.column("single").to_numpy()[row]
        joined = np.r_[False, again[1:] & again[:-1] & (row[1:] == row[:-1])]
        heads = np.flatnonzero(again & ~joined)
        tails = np.flatnonzero(again & ~np.r_[joined[1:], False])
        at = rows.column("first").to_numpy()[row[heads]]
        ids = [rows.column(c).combine_chunks().take(pa.array(row[heads])) for c in ("doc_id", "text_hash")]
        return pa.RecordBatch.from_arrays(
            [*ids, pa.array(at + inside[heads]), pa.array(at + inside[tails] + length)], ["doc_id", "text_hash", "start", "stop"]
        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(x.num_rows for x in held) >= COMPARED_ROWS:
                rows = pa.Table.from_batches(held)
                samples = rows.column("sample").to_numpy()
                whole = int(np.searchsorted(samples, samples[-1]))  # the last group may go on
                if whole:
                    yield spans(rows.slice(0, whole))
                    held = rows.slice(whole).to_batches()
        if held and sum(x.num_rows for x in held):
            yield spans(pa.Table.from_batches(held))

    return (
        surroundings.repartition("sample")
        .sortWithinPartitions("sample")
        .mapInArrow(compare, "doc_id long, text_hash long, start long, stop long")
    )


def without_repeated_strings(documents: DataFrame, length: int = 200) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept) per row of ``documents``.

    A byte of the UTF-8 text goes if it lies in a string of ``length`` bytes that also starts at
    another position of any text.  Strings are judged on the texts as given, and none crosses texts.
    ``n_spans`` counts the maximal removed stretches and ``kept`` holds the remaining bytes.  NULL
    counts as an empty text.  Rows that repeat a doc_id are texts of their own.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    same_sample, same_run = Window.partitionBy("sample"), Window.partitionBy("sample", "run")
    counted = (
        runs_of(texts, length)
        .repartition("sample")
        .withColumn("alike", F.count("*").over(same_run))
        .withColumn("turn", F.row_number().over(same_run.orderBy("doc_id", "text_hash", "first")))
        .withColumns({"total": F.count("*").over(same_sample), "fewest": F.min("alike").over(same_sample)})
        .where("total > 1")
    )
    repeats = staged(counted.drop("run", "total"), "repeats")
    whole = repeats.where("alike > 1").select("doc_id", "text_hash", F.col("first").alias("start"), (F.col("first") + F.col("strings") + length - 1).alias("stop"))
    unsettled = repeats.where("fewest = 1 AND turn = 1").groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct("sample", "first", "strings", (F.col("alike") == 1).alias("single"))).alias("runs")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text = batch.column("text")[row].as_py().encode()
                runs = batch.column("runs")[row].values
                first, strings = runs.field("first").to_pylist(), runs.field("strings").to_pylist()
                parts = [text[a : a + n + length - 1] for a, n in zip(first, strings, strict=True)]
                ids = [pa.repeat(batch.column(c)[row], len(parts)) for c in ("doc_id", "text_hash")]
                yield pa.RecordBatch.from_arrays(
                    [*ids, runs.field("sample"), runs.field("single"), runs.field("first"), pa.array(parts, pa.binary())],
                    ["doc_id", "text_hash", "sample", "single", "first", "bytes"],
                )

    def keyed(rows: DataFrame) -> DataFrame:
        return rows.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})

    same_text = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("text_hash").eqNullSafe(F.col("_hash"))
    surroundings = texts.join(keyed(unsettled), same_text).select("doc_id", "text_hash", "text", "runs")
    merged = compared(
        surroundings.mapInArrow(cut, "doc_id long, text_hash long, sample long, single boolean, first long, bytes binary"), length
    )
    spans = whole.union(merged).groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column("text"), batch.column("spans"), strict=True):
                data, kept, end, stretches = text.as_py().encode(), [], 0, 0
                for span in sorted((x["start"], x["stop"]) for x in found.as_py() or ()):
                    if span[0] > end or not stretches:
                        kept.append(data[end : span[0]])
                        stretches += 1
                    end = max(end, span[1])
                left = b"".join([*kept, data[end:]])
                rows.append((len(data), len(data) - len(left), stretches, hashlib.sha256(left).hexdigest(), left))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else [pa.array([], t) for t in kinds]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return (
        texts.join(keyed(spans), same_text, "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    )
