"""Texts that share most of their word n-grams: an exact set-similarity join.

Two texts link when the Jaccard similarity of their n-gram sets reaches a threshold.  A set is
ordered rare-first, by how often the rarest word of each n-gram occurs in the corpus.  Two sets can
only reach the threshold if the leading parts of that order (the prefixes) share an n-gram, so the
join runs on prefix n-grams alone.  Length, positional and suffix filters then drop pairs that
cannot reach the threshold; what is left is verified on the whole texts, once per pair.

Texts with equal sets are joined through one representative.  Within the texts that share a prefix
n-gram, a first round compares all of them with the most central one, so that a group of near copies
is tied together by as many comparisons as it has members.  A second round compares whatever that
left in different components.  No link between components is lost, and no pair inside one is made.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscope.llm.components import connected_components
from regiscope.llm.shingles import distinct_sorted, runs_of_words, shingle_sets, word_hashes
from regiscope.llm.staging import staged, text_chunks

#: Words are counted in this many slots; the counts only order n-grams, so shared slots do no harm.
WORD_SLOTS = 1 << 18
#: Parts into which the suffix filter splits a set by hash.
PARTS = 256
#: Hash slots for the ids of documents whose texts are needed; a task gets at most this many.
ID_SLOTS = 1 << 20
#: Texts with one n-gram that are compared in one piece.
BLOCK_TEXTS = 4096


def word_rarity(documents: DataFrame) -> np.ndarray:
    """How often the words of each slot occur in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(WORD_SLOTS, np.int64)
        for chunk in text_chunks(batches, "text"):
            words, _ = word_hashes(chunk.column("text"))
            total += np.bincount((words % WORD_SLOTS).astype(np.int64), minlength=WORD_SLOTS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    counted = documents.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    table = counted.toArrow()  # at most WORD_SLOTS rows
    out = np.zeros(WORD_SLOTS, np.int64)
    out[table.column("slot").to_numpy()] = table.column("n").to_numpy()
    return out


def prefix_sets(documents: DataFrame, rarity: np.ndarray, width: int, percent: int) -> DataFrame:
    """(doc_id, n, key, parts, prefix) per document.

    ``key`` identifies the set, ``parts`` counts its n-grams by hash (255 means that many or more),
    and ``prefix`` holds the rarest n-grams, rarest first.
    """
    shared = documents.sparkSession.sparkContext.broadcast(rarity.astype(np.int32))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text"):
            words, bounds = word_hashes(chunk.column("text"))
            common = shared.value[(words % WORD_SLOTS).astype(np.int64)]
            grams = runs_of_words(words, width) if len(words) >= width else words[:0]
            rarest = common[: len(grams)].copy()
            for k in range(1, width):
                np.minimum(rarest, common[k : k + len(grams)], out=rarest)
            rows: tuple[list, ...] = ([], [], [], [])
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                if b - a >= width:
                    values, ranks = grams[a : b - width + 1], rarest[a : b - width + 1]
                else:
                    values = runs_of_words(words[a:b], b - a) if b > a else words[:0]
                    ranks = common[a : a + len(values)]
                order = np.argsort(values)
                values, ranks = values[order], ranks[order]
                if len(values):
                    first = np.r_[True, values[1:] != values[:-1]]
                    values, ranks = values[first], ranks[first]
                n = len(values)
                kept = n - (percent * n + 99) // 100 + 1 if n else 0
                # Equal n-grams get equal ranks in every text, and ties fall back to the hash order.
                lead = values[np.argsort(ranks, kind="stable")[:kept]]
                rows[0].append(n)
                rows[1].append(values.sum(dtype=np.uint64).tobytes() + np.bitwise_xor.reduce(values * values).tobytes() if n else b"")
                rows[2].append(np.minimum(np.bincount((values % PARTS).astype(np.int64), minlength=PARTS), 255).astype(np.uint8).tobytes())
                rows[3].append(lead.view(np.int64))
            offsets = np.cumsum([0, *map(len, rows[3])]).astype(np.int32)
            flat = np.concatenate(rows[3]) if rows[3] else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    chunk.column("doc_id"),
                    pa.array(rows[0], pa.int64()),
                    pa.array(rows[1], pa.binary()),
                    pa.array(rows[2], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
                ],
                ["doc_id", "n", "key", "parts", "prefix"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n long, key binary, parts binary, prefix array<long>"
    )


def grouped_by_gram(postings: DataFrame) -> DataFrame:
    """The postings of n-grams that several texts have, each with the most central text as its hub.

    A text is central if few of its n-grams are rarer.  Rows arrive sorted, so a task holds one
    batch at a time however many texts share an n-gram.
    """

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.RecordBatch | None = None  # the first row of the group that a batch ended in
        gram_before, hub_before = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            gram = batch.column("gram").to_numpy()
            doc = batch.column("doc_id").to_numpy()
            first = np.r_[gram_before is None or gram[0] != gram_before, gram[1:] != gram[:-1]]
            hub = doc[np.maximum.accumulate(np.where(first, np.arange(len(gram)), 0))]
            if not first[0]:
                run = len(gram) if first[1:].sum() == 0 else int(np.flatnonzero(first)[0])
                hub[:run] = hub_before
            alone = first & np.r_[first[1:], False]
            if held is not None and not first[0]:
                yield held
            held = None
            if first[-1]:
                alone[-1] = True
                held = out_rows(batch, hub, np.array([len(gram) - 1]))
            yield out_rows(batch, hub, np.flatnonzero(~alone))
            gram_before, hub_before = gram[-1], hub[-1]

    def out_rows(batch: pa.RecordBatch, hub: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [*(batch.column(c).take(pa.array(at)) for c in ("gram", "doc_id", "at")), pa.array(hub[at])],
            ["gram", "doc_id", "at", "hub"],
        )

    return (
        postings.repartition("gram")
        .sortWithinPartitions("gram", "at", "doc_id")
        .mapInArrow(tie, "gram long, doc_id long, at int, hub long")
    )


def could_share(x: np.ndarray, y: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Suffix filter: whether sets with the part counts ``x`` and ``y``, of ``sizes`` together, may link."""
    share = np.minimum(x, y).sum(axis=-1, dtype=np.int64)
    return (np.maximum(x, y) == 255).any(axis=-1) | (100 * share >= percent * (sizes - share))


def part_counts(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, PARTS)


def may_reach(pairs: DataFrame, stats: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) left by the length and suffix filters.

    Lengths are compared first, so that the wider part counts are only fetched for what is left.
    """

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            keep = could_share(part_counts(batch.column("parts_a")), part_counts(batch.column("parts_b")), sizes, percent)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    def side(c: str, value: str) -> DataFrame:
        return stats.select(F.col("doc_id").alias(c), F.col(value).alias(f"{value}_{c}"))

    sized = pairs.join(side("a", "n"), "a").join(side("b", "n"), "b")
    sized = staged(sized.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")), "sized")
    return sized.join(side("a", "parts"), "a").join(side("b", "parts"), "b").mapInArrow(bounded, "a long, b long")


def texts_of(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The documents that ``pairs`` may name, found without moving the other texts.

    The ids are reduced to at most ID_SLOTS hash slots, which every task gets.  Some other documents
    fall into the same slots; the join that follows drops them.
    """
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(ID_SLOTS))
    slots = staged(ids.select(slot.alias("slot")).distinct(), "slots")
    return staged(documents.join(F.broadcast(slots), slot == F.col("slot"), "left_semi"), "texts")


def verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole texts reach the threshold."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple = (None, None)
        for chunk in text_chunks(batches, "text_b"):
            others = shingle_sets(chunk.column("text_b"), width)
            keep = []
            for a, row, other in zip(chunk.column("a").to_pylist(), range(len(others)), others, strict=True):
                if last[0] != a:
                    last = a, shingle_sets(chunk.column("text_a").slice(row, 1), width)[0]
                both = len(last[1]) + len(other)
                shared = both - len(distinct_sorted(np.concatenate([last[1], other])))
                keep.append(100 * shared >= percent * (both - shared))
            yield chunk.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    named = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    named = named.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    return named.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def pairs_between_components(postings: DataFrame, labels: DataFrame, stats: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a, b) that share a prefix n-gram, lie in different components and pass all filters.

    The texts that share an n-gram also share its hub.  So texts are put together by hub, which takes
    one row for all n-grams that a text shares with it, and compared once, each at the place of its
    first such n-gram.  Groups that lie in one component are left out.  The positional filter adds up
    what can still follow those places in both orders.  The texts of a large group are dealt into
    blocks, and each pair of blocks is compared on its own.
    """
    held = staged(postings.groupBy("hub", "doc_id").agg(F.min("at").alias("at")).join(labels, "doc_id"), "held")
    across = held.groupBy("hub").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo != hi")
    led = held.join(across.select("hub"), "hub").withColumnRenamed("hub", "leader")
    blocks = led.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK_TEXTS).alias("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    tiles = (
        led.join(blocks, "leader")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
        .withColumn("other", other)
        .withColumn("tile", F.xxhash64("leader", F.least("block", "other"), F.greatest("block", "other")))
        .select("tile", "doc_id", "at", "component", "block")
    )
    dealt = staged(tiles, "tiles").join(stats, "doc_id").select("tile", "doc_id", "n", "at", "component", "block", "parts")

    def compare(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        doc, n, at, component, block = (tile.column(c).to_numpy() for c in ("doc_id", "n", "at", "component", "block"))
        parts = part_counts(tile.column("parts"))
        across = block.min() != block.max()
        first, second = [doc[:0]], [doc[:0]]
        for start in range(0, len(doc), 128):
            some = slice(start, start + 128)
            sizes = n[some, None] + n
            follow = np.minimum((n - at)[some, None], n - at)
            # Comparing one way only gives each pair once.
            fits = (component[some, None] < component) & (100 * follow >= percent * (sizes - follow))
            fits &= 100 * np.minimum(n[some, None], n) >= percent * np.maximum(n[some, None], n)
            if across:
                fits &= block[some, None] != block
            i, j = np.nonzero(fits)
            for k in range(0, len(i), 16384):
                x, y = i[k : k + 16384], j[k : k + 16384]
                keep = could_share(parts[x + start], parts[y], sizes[x, y], percent)
                first.append(doc[x[keep] + start])
                second.append(doc[y[keep]])
        return np.concatenate(first), np.concatenate(second)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in chain(batches, [None]):
            rows = held if batch is None else pa.Table.from_batches([batch])
            if batch is not None and held is not None:
                rows = pa.concat_tables([held, rows])
            if rows is None or not rows.num_rows:
                continue
            tile = rows.column("tile").to_numpy()
            cuts = np.flatnonzero(np.r_[True, tile[1:] != tile[:-1]]).tolist()
            if batch is None:
                cuts.append(len(tile))
            held = rows.slice(cuts[-1])
            found = [compare(rows.slice(a, b - a)) for a, b in zip(cuts, cuts[1:], strict=False) if b - a > 1]
            for a, b in found:
                yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["a", "b"])

    return dealt.repartition("tile").sortWithinPartitions("tile").mapInArrow(pairs, "a long, b long").distinct()


def similar_groups(documents: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document: its set size and its group.

    Documents link when ``100 * |shared| >= percent * |union|`` over their sets of ``width``-word
    n-grams; a group is what links reach, named by its smallest doc_id.  A document with fewer words
    has one n-gram, all its words.  NULL, empty and blank texts have no n-gram and stay alone.
    Rows with a NULL doc_id are left out.  Other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    sets = staged(prefix_sets(documents, word_rarity(documents), width, percent), "sets")
    equal = sets.where("n > 0").groupBy("n", "key").agg(F.min("doc_id").alias("first"))
    members = staged(
        sets.select("doc_id", "n", "key").join(equal, ["n", "key"], "left").select("doc_id", "n", F.coalesce("first", "doc_id").alias("first")),
        "equal-sets",
    )
    # Repeats are the smaller part: while their ids are few, they are sent to the sets, which stay in place.
    repeats = staged(members.where("doc_id != first").select("doc_id"), "repeats")
    firsts = sets.where("n > 0").join(repeats, "doc_id", "left_anti")
    postings = staged(
        grouped_by_gram(
            firsts.select("doc_id", F.posexplode("prefix").alias("at", "gram")).select("gram", "doc_id", "at")
        ),
        "postings",
    )
    busy = postings.select("doc_id").distinct()
    stats = staged(sets.select("doc_id", "n", "parts").join(busy, "doc_id", "left_semi"), "stats")
    to_hubs = postings.where("hub != doc_id").select(F.greatest("hub", "doc_id").alias("a"), F.least("hub", "doc_id").alias("b"))
    near = staged(may_reach(to_hubs.distinct(), stats, percent), "near")
    links = staged(verified(near, texts_of(near, documents), width, percent), "links")
    tied = connected_components(links)
    component = F.coalesce("component", "doc_id").alias("component")
    labels = staged(stats.join(tied, F.col("doc_id") == F.col("node"), "left").select("doc_id", component), "labels")
    # The pairs that the first round turned down need no second look.
    rest = staged(pairs_between_components(postings, labels, stats, percent).join(near, ["a", "b"], "left_anti"), "rest")
    more = staged(verified(rest, texts_of(rest, documents), width, percent), "links")
    groups = connected_components(links.union(more))
    return members.join(groups, F.col("first") == F.col("node"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "first").alias("component_id")
    )


def one_per_group(documents: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest doc_id stays."""
    groups = similar_groups(documents, width, percent)
    repeats = groups.where("component_id != doc_id").select("doc_id")
    return documents.join(repeats, "doc_id", "left_anti").select(*documents.columns)
