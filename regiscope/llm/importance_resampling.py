"""Choosing the documents that look most like a target corpus.

Each text is described by its word n-grams, hashed into buckets.  A bucket's gain is the logarithm of
how much more often the target corpus has it than the documents do.  A document weighs the sum of its
gains.  Noise drawn per document turns the best weights into a sample without replacement.

The lowest score drawn is found exactly without sorting all documents.  Every group of rows names its
median; the median of those, weighted by the groups' sizes, has a guaranteed share of the rows on
either side, so each step throws such a share away.  Only the documents drawn are sorted.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiscope.llm.shingles import LOWERED, WORD, run_bounds, text_buffer
from regiscope.llm.staging import staged, text_chunks

#: Words are runs of ASCII letters, digits and non-ASCII characters.
LETTERS = np.zeros_like(WORD)
LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Words longer than this are checksummed one by one.
SHORT = 32
#: Rows of which a task takes one median.
GROUP_ROWS = 10_000

CRC_STEP = np.array([zlib.crc32(bytes([b]), 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)], np.uint32)


def crc_shifts() -> np.ndarray:
    """What following bytes do to a checksum, by (digit, number of bytes, byte of the checksum, its value).

    A checksum is linear: that of two joined texts is that of the second, XOR that of the first moved
    on by as many zero bytes.  Numbers of bytes are written with digits to base 64.
    """
    out = np.zeros((5, 64, 4, 256), np.uint32)
    start = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)
    out[:, 0] = start
    for n in range(1, 64):
        out[0, n] = CRC_STEP[out[0, n - 1] & 255] ^ (out[0, n - 1] >> 8)
    for digit in range(1, 5):
        one = moved_on(out[digit - 1], start, np.full(start.shape, 63))
        one = moved_on(out[digit - 1], one, np.full(start.shape, 1))
        for n in range(1, 64):
            out[digit, n] = one if n == 1 else moved_on(out[digit], out[digit, n - 1], np.full(start.shape, 1))
    return out


def moved_on(shift: np.ndarray, crc: np.ndarray, n: np.ndarray) -> np.ndarray:
    out = shift[n, 0, crc & 255]
    for k in (1, 2, 3):
        out = out ^ shift[n, k, (crc >> np.uint32(8 * k)) & 255]
    return out


SHIFTS = crc_shifts()


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Checksums of pairs of joined texts, from those of both and the byte length of the second."""
    out = moved_on(SHIFTS[0], first, length & 63)
    long = np.flatnonzero(length > 63)
    for digit in range(1, 5):
        if len(long):
            out[long] = moved_on(SHIFTS[digit], out[long], (length[long] >> (6 * digit)) & 63)
    return out ^ second


def word_checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of each word."""
    short = np.minimum(lengths, SHORT).astype(np.uint8)
    order = np.argsort(SHORT - short, kind="stable")  # longest first, so the unfinished ones lead
    unfinished = len(short) - np.cumsum(np.bincount(short, minlength=SHORT + 1))[:SHORT]
    at, state = starts[order], np.full(len(short), 0xFFFFFFFF, np.uint32)
    for k, n in enumerate(unfinished.tolist()):
        state[:n] = CRC_STEP[(state[:n] ^ data[at[:n] + k]) & 255] ^ (state[:n] >> 8)
    out = np.empty_like(state)
    out[order] = ~state
    for row in np.flatnonzero(lengths > SHORT).tolist():
        out[row] = zlib.crc32(data[starts[row] : starts[row] + lengths[row]])
    return out


def feature_buckets(column: pa.Array, width: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2 ... ``width`` words: the bucket of each run, and where each row's runs start and end.

    A run is its lower-cased words joined by single spaces.  The ends are one column per row boundary.
    """
    data, bounds = text_buffer(column)
    data = LOWER[data]
    starts, ends = run_bounds(data, bounds, LETTERS)
    lengths = ends - starts
    first = np.searchsorted(starts, bounds)
    words = word_checksums(data, starts, lengths)
    spaced = joined_crc(np.full(len(words), zlib.crc32(b" "), np.uint32), words, lengths)
    runs = words
    for k in range(1, width + 1):
        if k > 1:
            runs = joined_crc(runs[:-1], spaced[k - 1 :], lengths[k - 1 :] + 1)
        stop = np.maximum(first[1:] - (k - 1), first[:-1])
        yield (runs % np.uint32(buckets)).astype(np.int64), np.stack([first[:-1], stop])


def bucket_counts(documents: DataFrame, width: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for chunk in text_chunks(batches, "text"):
            for runs, (start, stop) in feature_buckets(chunk.column("text"), width, buckets):
                inside = np.zeros(len(runs) + width + 1, np.int64)
                np.add.at(inside, start, 1)
                np.add.at(inside, stop, -1)
                total += np.bincount(runs[np.cumsum(inside)[: len(runs)] > 0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = documents.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    table = counted.toArrow()  # at most one row per bucket
    out = np.zeros(buckets, np.int64)
    out[table.column("bucket").to_numpy()] = table.column("n").to_numpy()
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed share in the target and in the documents, rounded down."""
    all_documents, all_target, buckets = int(documents.sum()), int(target.sum()), len(documents)
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * (all_documents + buckets) / ((s + 1) * (all_target + buckets))))
            for s, t in zip(documents.tolist(), target.tolist(), strict=True)
        ],
        np.int64,
    )


def noise(seed: int, doc_id: int) -> int:
    """1000 times a standard Gumbel value that depends on the seed and the document alone, rounded down."""
    h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def with_scores(documents: DataFrame, gains: np.ndarray, width: int = 3, seed: int = 42) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) per document."""
    shared = documents.sparkSession.sparkContext.broadcast(gains)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text"):
            weight, n, words = np.zeros((3, chunk.num_rows), np.int64)
            for k, (runs, (start, stop)) in enumerate(feature_buckets(chunk.column("text"), width, len(shared.value))):
                sums = np.r_[0, np.cumsum(shared.value[runs])]
                has = start < stop
                weight[has] += sums[stop[has]] - sums[start[has]]
                n += stop - start
                words = words if k else stop - start
            noises = np.array([noise(seed, doc_id) for doc_id in chunk.column("doc_id").to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id"), *map(pa.array, (words, n, weight, weight + noises))],
                ["doc_id", "n_words", "n_features", "weight", "score"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        score, "doc_id long, n_words long, n_features long, weight long, score long"
    )


def weighted_median(keys: list[tuple[int, int]], sizes: list[int]) -> tuple[int, int]:
    half, passed = sum(sizes) / 2, 0
    for key, size in sorted(zip(keys, sizes, strict=True)):
        passed += size
        if passed >= half:
            return key
    raise ValueError("no keys")


def cutoff_key(keys: DataFrame, place: int) -> tuple[int, int]:
    """The key (a, b) at ``place`` (from 1) among all rows of ``keys``, in ascending order.

    One job per step compares every row with the last median and takes medians on both sides of it.
    At least an eighth of the rows left goes with each step.  A task holds ``GROUP_ROWS`` rows at a
    time, and a step sends the driver at most two medians per task.
    """
    a, b = keys.columns
    low = high = pivot = None

    def medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: tuple[list, list] = ([], [])
        equal = 0
        for batch in batches:
            x, y = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            order = np.lexsort((y, x))
            x, y = x[order], y[order]
            if pivot is None:
                sides = [(0, len(x)), (0, 0)]
            else:
                below = x < pivot[0]
                same = (x == pivot[0]) & (y == pivot[1])
                start = int((below | ((x == pivot[0]) & (y < pivot[1]))).sum())
                equal += int(same.sum())
                sides = [(0, start), (start + int(same.sum()), len(x))]
            for side, (start, stop) in enumerate(sides):
                for at in range(start, stop, GROUP_ROWS):
                    end = min(at + GROUP_ROWS, stop)
                    middle = (at + end - 1) // 2
                    found[side].append(((int(x[middle]), int(y[middle])), end - at))
        rows = [(side, *weighted_median(*zip(*some, strict=True)), sum(n for _, n in some)) for side, some in enumerate(found) if some]
        rows += [(2, 0, 0, equal)] if equal else []
        columns = zip(*rows, strict=True) if rows else [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["side", "a", "b", "n"])

    while True:
        rest = keys
        if low is not None:
            rest = rest.where((F.col(a) > low[0]) | ((F.col(a) == low[0]) & (F.col(b) > low[1]))).where(F.col(a) >= low[0])
        if high is not None:
            rest = rest.where((F.col(a) < high[0]) | ((F.col(a) == high[0]) & (F.col(b) < high[1]))).where(F.col(a) <= high[0])
        rows = rest.mapInArrow(medians, "side long, a long, b long, n long").collect()
        sides = [[r for r in rows if r.side == side] for side in range(3)]
        below, _, equal = (sum(r.n for r in some) for some in sides)
        if pivot is None or place <= below:
            high, side = pivot, sides[0]
        elif place <= below + equal:
            return pivot
        else:
            place -= below + equal
            low, side = pivot, sides[1]
        pivot = weighted_median([(r.a, r.b) for r in side], [r.n for r in side])


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their place in ``order`` as ``rank``, from 1, numbered without passing through one task."""
    tagged = staged(rows.orderBy(*order).withColumn("part", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()), "drawn")
    parts = tagged.groupBy("part").agg(F.count("*").alias("size"), F.min("place").alias("start"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")  # one row per partition
    parts = parts.select("part", "start", before.alias("before"))
    return tagged.join(F.broadcast(parts), "part").select(*rows.columns, (F.col("place") - F.col("start") + F.col("before") + 1).alias("rank"))


def resampled(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 5,
    least_words: int = 20,
    width: int = 3,
    buckets: int = 10_000,
    seed: int = 42,
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) per document; ``rank`` is NULL where it was not drawn.

    Of the documents with at least ``least_words`` words, ``percent`` (rounded down) are drawn: those
    with the highest scores, ties to the smaller doc_id.  NULL and empty texts have no features and
    weigh 0; they can only be drawn if ``least_words`` is 0.  Repeated rows each take a place.
    Rows with a NULL doc_id are left out, but their words count.  An empty target or table is fine.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    gains = bucket_gains(bucket_counts(documents, width, buckets), bucket_counts(target, width, buckets))
    scored = staged(with_scores(documents.where("doc_id IS NOT NULL"), gains, width, seed), "scores")
    may_go = F.col("n_words") >= least_words
    drawn = percent * scored.where(may_go).count() // 100
    shown = ["doc_id", "n_features", "weight", "score"]
    if not drawn:
        return scored.select(*shown, F.lit(None).cast("long").alias("rank"))
    # Sorted parts let each step skip the stretches that earlier steps threw away.
    keys = scored.where(may_go).select((-F.col("score")).alias("order"), "doc_id").sortWithinPartitions("order", "doc_id")
    last = cutoff_key(staged(keys, "keys"), drawn)
    wins = may_go & ((F.col("score") > -last[0]) | ((F.col("score") == -last[0]) & (F.col("doc_id") <= last[1])))
    winners = ranked(scored.where(wins).select(*shown), [F.desc("score"), "doc_id"])
    winners = winners.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return winners.unionByName(scored.where(~wins).select(*shown, F.lit(None).cast("long").alias("rank")))
