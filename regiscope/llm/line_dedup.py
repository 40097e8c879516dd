"""Removing blocks of lines that an earlier document already has.

Every shortest run of neighbouring lines that is long enough to be rare, often a single line, leads
from the later documents that have it to the first one.  Each such pair of documents is aligned by
patience diff: lines that occur once in both, in the same order, anchor the alignment, which then
grows into the lines around them.  What is left is aligned again, for blocks that were moved.  Blocks
whose lines repeat within a document are matched by their runs.  Matched blocks go from the later document.  The first document that has a
line never loses it, so every removed line survives somewhere.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscope.llm.staging import free_name, staged

#: Runs are hashed as polynomials of their lines' hashes, so that long ones cost no more than short ones.
PRIME, BASE = (1 << 61) - 1, 1_000_003_141_592_653


def patience_matches(a: list, b: list) -> list[tuple[int, int]]:
    """Index pairs (i, j) of equal entries of ``a`` and ``b``, rising in both."""
    found, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        where = {a[i]: i for i in range(a0, a1) if in_a[a[i]] == 1}
        piles: list[int] = []
        tops: list[tuple[int, int, tuple | None]] = []
        for j in range(b0, b1):
            if in_b[b[j]] == 1 and (i := where.get(b[j])) is not None:
                pile = bisect_left(piles, i)
                entry = (i, j, tops[pile - 1] if pile else None)
                piles[pile : pile + 1], tops[pile : pile + 1] = [i], [entry]
        link = tops[-1] if tops else None
        while link:
            i, j, link = link
            found.append((i, j))
            todo.append((i + 1, a1, j + 1, b1))
            a1, b1 = i, j
            if not link:
                todo.append((a0, i, b0, j))
    return sorted(found)


def shortest_runs(lines: list[dict], least: int) -> dict[tuple[int, int], int]:
    """Hashes of the shortest runs of neighbouring lines with ``least`` characters, by (start, end).

    One run starts and one ends at each line that has enough neighbours on that side.  Together they
    cover every line of every longer run.
    """
    chars, hashes, powers = [0], [0], [1]
    for x in lines:
        chars.append(chars[-1] + x["chars"])
        hashes.append((hashes[-1] * BASE + x["line"]) % PRIME)
        powers.append(powers[-1] * BASE % PRIME)
    gaps = [k for k in range(1, len(lines)) if lines[k]["at"] != lines[k - 1]["at"] + 1]
    spans = set()
    for low, high in zip([0, *gaps], [*gaps, len(lines)], strict=True):
        for k in range(low, high):
            end = max(bisect_left(chars, chars[k] + least), k + 1)
            if end <= high:
                spans.add((k, end))
            start = min(bisect_right(chars, chars[k + 1] - least) - 1, k)
            if start >= low:
                spans.add((start, k + 1))
    return {(i, j): (hashes[j] - hashes[i] * powers[j - i]) % PRIME for i, j in spans}


def aligned_blocks(earlier: list[dict], later: list[dict]) -> tuple[list[list[int]], list[int]]:
    """The blocks that ``later`` has in common with ``earlier``, as places in ``later``, and the places left open.

    An alignment keeps the order of lines.  So what it matched is set aside and the rest is aligned
    again, which finds the blocks that were moved.  Places are left open where the order has so little
    in common, as in a list sorted the other way, that an alignment matches less than an eighth of them.
    """
    blocks: list[list[int]] = []
    there, rest = [x["line"] for x in earlier], list(range(len(later)))
    while matches := patience_matches(there, [later[k]["line"] for k in rest]):
        before = None
        for i, j in matches:
            here = earlier[i]["at"], later[rest[j]]["at"]
            if before is None or here != (before[0] + 1, before[1] + 1):
                blocks.append([])
            blocks[-1].append(rest[j])
            before = here
        few = 8 * len(matches) < len(rest)
        matched = {j for _, j in matches}
        rest = [k for j, k in enumerate(rest) if j not in matched]
        if few:
            return blocks, rest
    return blocks, []


def repeated_lines(earlier: list[dict], later: list[dict], least: int) -> list[int]:
    """Numbers of the lines of ``later`` that lie in blocks which ``earlier`` has too.

    Both list a document's shared lines as {at, line, chars} in order.  A block is a run of
    neighbouring lines, and it counts from ``least`` characters on.  Lines that a document repeats
    cannot anchor an alignment.  Runs with such lines, or with lines that the alignment left open, are
    looked up by their hashes.
    """
    blocks, left = aligned_blocks(earlier, later)
    out = {k for block in blocks if sum(later[k]["chars"] for k in block) >= least for k in block}
    often = {line for lines in (earlier, later) for line, n in Counter(x["line"] for x in lines).items() if n > 1}
    open_places = {*left, *(k for k, x in enumerate(later) if x["line"] in often)}
    if open_places and len(out) < len(later):
        known, done = set(shortest_runs(earlier, least).values()), 0
        before = [0, *accumulate(k in open_places for k in range(len(later)))]
        for (start, end), run in sorted(shortest_runs(later, least).items()):
            if before[start] < before[end] and run in known:
                out.update(range(max(start, done), end))
                done = max(done, end)
    return [later[k]["at"] for k in sorted(out)]


def without_repeated_lines(documents: DataFrame, least_chars: int = 60, column: str = "lines_removed") -> DataFrame:
    """``documents`` with shortened texts, and in ``column`` the number of lines each one lost.

    Lines end at ``\\n``.  Blocks of fewer than ``least_chars`` characters stay.  Earlier means a
    smaller doc_id, then the smaller text hash.  Rows equal in doc_id and text are one document and
    stay alike; rows with a NULL doc_id or text stay as they are.  Other columns pass through.
    """
    documents = documents.drop(column)
    text_hash, found_id, found_hash, lost_lines = (free_name(documents, c) for c in ("text_hash", "found_id", "found_hash", "lost_lines"))
    marked = documents.withColumn(text_hash, F.xxhash64("text"))
    key = F.struct(F.col("doc_id").cast("long").alias("id"), F.col(text_hash).alias("hash"))
    lines = staged(
        marked.where("doc_id IS NOT NULL AND text IS NOT NULL")
        .select(key.alias("doc"), F.posexplode(F.split("text", "\n")).alias("at", "text"))
        .select("doc", "at", F.xxhash64("text").alias("line"), F.length("text").alias("chars")),
        "lines",
    )
    shared = lines.groupBy("line", "chars").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
    held = staged(lines.join(shared.where("first != last").drop("last"), ["line", "chars"]), "shared-lines")
    orders = held.groupBy("doc").agg(F.sort_array(F.collect_set(F.struct("at", "line", "chars"))).alias("lines"))

    def join_short_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted({run for (i, j), run in shortest_runs(x.as_py(), least_chars).items() if j - i > 1}) for x in batch.column("lines")]
            owners = pa.array([k for k, runs in enumerate(found) for _ in runs], pa.int64())
            columns = [batch.column("id").take(owners), batch.column("hash").take(owners), pa.array([run for runs in found for run in runs], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "hash", "run"])

    runs = staged(
        orders.where(F.exists("lines", lambda x: x["chars"] < least_chars))
        .select("doc.id", "doc.hash", "lines")
        .mapInArrow(join_short_lines, "id long, hash long, run long")
        .select(F.struct("id", "hash").alias("doc"), "run"),
        "line-runs",
    )
    shared_runs = runs.groupBy("run").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first != last")
    links = held.where(F.col("chars") >= least_chars).select("first", "doc").union(runs.join(shared_runs, "run").select("first", "doc"))
    pairs = links.where(F.col("first") < F.col("doc")).distinct()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gone = [
                repeated_lines(x.as_py(), y.as_py(), least_chars)
                for x, y in zip(batch.column("earlier"), batch.column("later"), strict=True)
            ]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("hash"), pa.array(gone, pa.list_(pa.int32()))], ["id", "hash", "gone"])

    gone = (
        pairs.join(orders.withColumnRenamed("lines", "later"), "doc")
        .join(orders.select(F.col("doc").alias("first"), F.col("lines").alias("earlier")), "first")
        .select("doc.id", "doc.hash", "earlier", "later")
        .mapInArrow(align, "id long, hash long, gone array<int>")
        .groupBy(F.col("id").alias(found_id), F.col("hash").alias(found_hash))
        .agg(F.array_distinct(F.flatten(F.collect_list("gone"))).alias(lost_lines))
    )

    names = documents.columns

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, lost in zip(batch.column("text"), batch.column(lost_lines), strict=True):
                text, lost = text.as_py(), set(lost.as_py() or ())
                counts.append(len(lost))
                texts.append("\n".join(x for i, x in enumerate(text.split("\n")) if i not in lost) if lost else text)
            columns = [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int32())], [*names, column])

    joined = marked.join(gone, (F.col("doc_id") == F.col(found_id)) & (F.col(text_hash) == F.col(found_hash)), "left")
    schema = documents.withColumn(column, F.lit(0)).schema
    return joined.select(*names, lost_lines).mapInArrow(shorten, schema)
