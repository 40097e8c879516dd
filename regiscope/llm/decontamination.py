"""Finding benchmark items in documents, a few edits apart.

An item may occur with up to a budget of character edits.  Cut into budget + 1 pieces, at least one
piece must then occur unchanged.  All pieces are searched at once, and around every hit the smallest
edit distance is computed bit-parallel, one machine-word operation per character and block of the item.

Letter case and the amount of white space make no difference.  Short items whose budget is 0 only
count as whole words, since they occur inside longer ones by chance.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Edits allowed per 100 characters of an item.
EDITS_PERCENT = 6
#: Shorter items that allow no edits have to be whole words.
LONG_CHARS = 30
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese, where no space separates words.
UNSPACED = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")
#: Characters of benchmark items searched in one pass over the documents; more take more passes.
BLOCK_CHARS = 16 << 20


def plain(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def splits_word(text: str, at: int) -> bool:
    """Whether a cut before position ``at`` goes through a word or number of ``text``."""
    around = text[at - 1 : at + 1] if 0 < at < len(text) else ""
    return around != "" and all(unicodedata.category(c)[0] in "LMN" and not UNSPACED.match(c) for c in around)


def budget(item: str, percent: int) -> int:
    return len(item) * percent // 100


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """``edits`` + 1 pieces that cover the item, with their offsets."""
    cuts = [len(item) * k // (edits + 1) for k in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def least_edits(item: str, text: str, most: int) -> int | None:
    """The smallest edit distance between ``item`` and any part of ``text``, or None if over ``most``.

    Myers' bit vectors: bit i tells how the distance changes from row i to row i + 1 of the table.
    """
    where: dict[str, int] = {}
    for i, char in enumerate(item):
        where[char] = where.get(char, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, now = full, 0, len(item)
    best = now
    for char in text:
        equal = where.get(char, 0)
        across = (((equal & up) + up) ^ up) | equal
        vertical = equal | down
        rise, fall = down | (full & ~(across | up)), up & across
        now += bool(rise & last) - bool(fall & last)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | (full & ~(vertical | rise)), rise & vertical
        best = min(best, now)
    return best if best <= most else None


class ItemSearch:
    """All pieces of many items in one automaton."""

    def __init__(self, items: tuple[str, ...], percent: int):
        self.items, self.edits = items, [budget(x, percent) for x in items]
        self.automaton = ahocorasick.Automaton()
        for k, item in enumerate(items):
            for offset, piece in pieces(item, self.edits[k]):
                owners = self.automaton.get(piece, None)
                if owners is None:
                    owners = []
                    self.automaton.add_word(piece, owners)
                owners.append((k, offset + len(piece)))
        if items:
            self.automaton.make_automaton()

    def found(self, text: str) -> dict[int, int]:
        """The items that occur in ``text`` and their smallest distances."""
        best: dict[int, int] = {}
        checked: dict[int, int] = {}
        for end, owners in self.automaton.iter(text) if self.items else ():
            for k, piece_end in owners:
                edits, start = self.edits[k], end + 1 - piece_end
                # The hits of one occurrence put its start up to ``edits`` off.  The part that was
                # checked around an earlier hit is wide enough for every hit that close to it.
                if best.get(k) == 0 or abs(start - checked.get(k, -1 << 60)) <= edits:
                    continue
                if not edits and len(self.items[k]) < LONG_CHARS and (splits_word(text, start) or splits_word(text, end + 1)):
                    continue
                checked[k] = start
                around = text[max(0, start - 2 * edits) : start + len(self.items[k]) + 3 * edits]
                distance = least_edits(self.items[k], around, edits)
                if distance is not None:
                    best[k] = min(distance, best.get(k, distance))
        return best


@lru_cache(maxsize=1)
def item_search(items: tuple[str, ...], percent: int) -> ItemSearch:
    return ItemSearch(items, percent)


def plain_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([plain(x.as_py()) for x in batch.column("text")], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("item_id"), texts], ["item_id", "item"])


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, percent: int = EDITS_PERCENT) -> DataFrame:
    """(doc_id, item_id, edits): the items that each document contains, with their smallest distance.

    An item may differ by ``percent`` edits per 100 characters.  NULL and blank texts match nothing.
    Rows that repeat a doc_id or an item_id give one row.  A text that several items share is
    searched once and found for each of them.  Very short items occur in many documents;
    leave them out of ``benchmark`` to ignore them.
    """
    spark = documents.sparkSession
    items = (
        benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
        .mapInArrow(plain_items, "item_id long, item string")
        .where("item != ''")
        .withColumn("item_hash", F.xxhash64("item"))
    )
    distinct = items.select("item", "item_hash").distinct()
    blocks = -(-(distinct.agg(F.sum(F.length("item"))).first()[0] or 1) // BLOCK_CHARS)
    hits = spark.createDataFrame([], "doc_id long, item_hash long, edits int")
    for block in range(blocks):
        rows = distinct.where(F.pmod("item_hash", F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast((tuple(r.item for r in rows), [r.item_hash for r in rows]))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            texts, hashes = shared.value
            finder = item_search(texts, percent)
            for batch in batches:
                out = [
                    (doc_id, hashes[k], edits)
                    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True)
                    for k, edits in finder.found(plain(text.as_py())).items()
                ]
                columns = zip(*out, strict=True) if out else ([], [], [])
                kinds = (pa.int64(), pa.int64(), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["doc_id", "item_hash", "edits"])

        found = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        hits = hits.union(found.mapInArrow(search, "doc_id long, item_hash long, edits int"))
    owners = items.select("item_hash", "item_id").distinct()
    return hits.join(owners, "item_hash").groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def without_benchmark(documents: DataFrame, benchmark: DataFrame, percent: int = EDITS_PERCENT) -> DataFrame:
    """``documents`` without those that contain a benchmark item; all columns stay."""
    leaks = benchmark_hits(documents, benchmark.dropDuplicates(["text"]), percent).select("doc_id").distinct()
    return documents.join(leaks, "doc_id", "left_anti").select(*documents.columns)
