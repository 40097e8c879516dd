"""Packing tokenized texts into as few fixed-length training sequences as possible.

Groups of pieces are packed side by side, each by best fit, longest piece first.  Sequences that
come out nearly full are final.  The underfull ones go on as single items, merge into fewer groups,
and are packed again, until one group is left or merging no longer saves anything.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscope.llm.staging import staged
from regiscope.llm.tokens import token_ids, vocabulary

#: Items that one task packs; the number of groups follows from it.
GROUP_ITEMS = 50_000
#: A sequence with at most this share of free room is final.
NEARLY_FULL = 1 / 256
PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(
    documents: DataFrame, size: int = 1024, end_id: int = 2, tokenizer_dir: str | None = None
) -> DataFrame:
    """Each text's ids, closed by ``end_id``, in pieces of ``size``; the first one takes the remainder.

    ``ids_crc32`` is the checksum of the piece's ids as little-endian unsigned 32-bit integers.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(vocabulary(tokenizer_dir))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.append(token_ids(text.as_py(), ranks.value), end_id).astype("<u4")
                ends = range(len(ids) % size or size, len(ids) + 1, size)
                for piece, (start, end) in enumerate(zip([0, *ends], ends, strict=False)):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECE_COLUMNS)


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bin and the place in it for each item, and each bin's filled length.

    Bins are stacked by free room, and a bit set of the rooms in use gives the tightest fit.
    """
    by_room: dict[int, list[int]] = {}
    rooms, filled = 0, []
    bins, places = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = size, len(filled)
            filled.append(0)
        bins[item], places[item] = at, filled[at]
        filled[at] += length
        left = size - filled[at]
        by_room.setdefault(left, []).append(at)
        rooms |= 1 << left
    return bins, places, np.array(filled, np.int64)


def packed_groups(items: DataFrame, groups: int, size: int, level: int) -> DataFrame:
    """(id, bin, place, filled) for items (id, length): one best-fit packing per group."""

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        bins, places, filled = best_fit(table.column("length").to_numpy(), size)
        named = bins + (level << 58) + (int(key[0].as_py()) << 32)
        return pa.table({"id": table.column("id"), "bin": named, "place": places, "filled": filled[bins]})

    dealt = items.withColumn("part", F.pmod(F.xxhash64("id", F.lit(level)), F.lit(groups)))
    return dealt.groupBy("part").applyInArrow(pack, "id long, bin long, place long, filled long")


def pack_sequences(pieces: DataFrame, size: int = 1024) -> DataFrame:
    """``pieces`` with sequence_id and offset: where each piece lies, without gaps from offset 0.

    Needs a ``length`` of 1 to ``size`` in each row.  Full pieces are sequences of their own.  A
    table without rows gives none.
    """
    pieces = staged(pieces.withColumn("id", F.monotonically_increasing_id()), "pieces")
    full = pieces.where(F.col("length") == size)
    # placed: each piece's bin and its place there; current: the bins (as items) that may still merge.
    placed = pieces.where(F.col("length") < size).select("id", F.col("id").alias("bin"), F.lit(0).cast("long").alias("place"))
    current = pieces.where(F.col("length") < size).select("id", "length")
    count, level = current.count(), 1
    while count:
        groups = -(-count // GROUP_ITEMS)
        step = staged(packed_groups(current, groups, size, level), "packed")
        moved = step.select(F.col("id").alias("bin"), F.col("bin").alias("to"), F.col("place").alias("shift"))
        placed = staged(
            placed.join(moved, "bin", "left").select(
                "id", F.coalesce("to", "bin").alias("bin"), (F.col("place") + F.coalesce("shift", F.lit(0))).alias("place")
            ),
            "placed",
        )
        current = step.where(F.col("filled") < size * (1 - NEARLY_FULL)).select(F.col("bin").alias("id"), F.col("filled").alias("length")).distinct()
        before, count, level = count, current.count(), level + 1
        if groups == 1 or (level > 2 and count > 0.99 * before):
            break
    own = full.select("*", (-1 - F.col("id")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    shared = pieces.join(placed, "id").withColumnsRenamed({"bin": "sequence_id", "place": "offset"})
    return shared.unionByName(own).drop("id")
