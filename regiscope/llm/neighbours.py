"""Nearest vectors by inner product, from tiles of an integer matrix product.

Queries and candidates are cut into blocks.  Each pair of blocks is one tile: a product of vectors
rounded to 8-bit integers, whose rounding errors have a known bound.  Only pairs that the bound leaves
in the running are computed again in double precision.  The best of each tile meet in one heap per
query.  The result is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors per block, for candidates and for queries.
CANDIDATES = 4096
QUERIES = 1024


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) as doubles, without NULL or zero vectors and those with a NULL or non-finite part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    )


def blocks_of(vectors: DataFrame, size: int, name: str, most_alike: int | None = None) -> tuple[DataFrame, int]:
    """One row per block of about ``size`` vectors of one length, as packed arrays, and the number of blocks.

    Of equal vectors in a block only the ``most_alike`` smallest ids are kept: no other can be among
    the nearest of any query.
    """
    count = -(-vectors.count() // size) or 1

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        order = np.argsort(table.column("vec_id").to_numpy(), kind="stable")
        ids = table.column("vec_id").to_numpy()[order]
        rows = table.column("embedding").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[order] + 0.0
        if most_alike:
            _, kind = np.unique(np.ascontiguousarray(rows).view(f"V{rows.shape[1] * 8}").ravel(), return_inverse=True)
            by_kind = np.argsort(kind, kind="stable")
            starts = np.flatnonzero(np.r_[True, np.diff(kind[by_kind]) != 0])
            place = np.arange(len(kind)) - np.repeat(starts, np.diff(np.r_[starts, len(kind)]))
            keep = np.sort(by_kind[place < most_alike])
            ids, rows = ids[keep], rows[keep]
        return pa.table({f"{name}_block": [key[0].as_py()], "size": pa.array([key[1].as_py()], pa.int32()), f"{name}_ids": [ids.tobytes()], f"{name}_rows": [rows.tobytes()]})

    dealt = vectors.withColumns({"block": F.pmod(F.xxhash64("vec_id"), F.lit(count)), "size": F.size("embedding")})
    packed = dealt.groupBy("block", "size").applyInArrow(pack, f"{name}_block long, size int, {name}_ids binary, {name}_rows binary")
    return packed, count


def rounded(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit values (held as floats that multiply exactly), their scales, and the sums of their sizes."""
    scale = np.abs(rows).max(axis=1) / 127
    values = np.rint(rows / scale[:, None])
    return values.astype(np.float32 if rows.shape[1] <= 1024 else np.float64), scale, np.abs(values).sum(axis=1)


def best_of_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query_id, vec_id, score) of each query's ``k`` nearest in the tile."""
    (a, sa, na), (b, sb, nb) = rounded(queries), rounded(rows)
    steps = sa[:, None] * sb
    near = (a @ b.T) * steps
    # Each part is off by at most half a step on both sides; a little more covers float rounding.
    slack = steps * (0.5 * (na[:, None] + nb) + 0.25 * rows.shape[1]) * (1 + 1e-6)
    near[query_ids[:, None] == ids] = -np.inf
    least = near - slack
    bar = np.partition(least, len(ids) - k, axis=1)[:, len(ids) - k] if len(ids) > k else np.full(len(a), -np.inf)
    q, c = np.nonzero((near + slack >= bar[:, None]) & (near > -np.inf))
    scores = np.concatenate([np.einsum("ij,ij->i", queries[q[i : i + 65536]], rows[c[i : i + 65536]]) for i in range(0, len(q), 65536)] or [np.zeros(0)])
    order = np.lexsort((ids[c], -scores, q))
    q, c, scores = q[order], c[order], scores[order]
    starts = np.searchsorted(q, q)
    best = np.arange(len(q)) - starts < k
    return query_ids[q[best]], ids[c[best]], scores[best]


def nearest_vectors(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` candidates with the largest inner product per query.

    Ties go to the smaller vec_id, and a query is not its own neighbour.  Vectors that are NULL,
    zero, or hold a NULL or non-finite part take no part; only vectors of one length are compared.
    """
    packed_queries, _ = blocks_of(usable_vectors(queries).dropDuplicates(["vec_id"]), QUERIES, "query")
    packed, blocks = blocks_of(usable_vectors(candidates).dropDuplicates(["vec_id"]), CANDIDATES, "vector", k + 1)
    dealt = packed_queries.withColumn("vector_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["vector_ids"], np.int64)
                found = best_of_tile(
                    query_ids,
                    np.frombuffer(row["query_rows"]).reshape(len(query_ids), -1),
                    ids,
                    np.frombuffer(row["vector_rows"]).reshape(len(ids), -1),
                    k,
                )
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list[tuple[float, int]]] = {}
        for batch in batches:
            for query_id, vec_id, score in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                heap = heaps.setdefault(query_id, [])
                if len(heap) < k:
                    heapq.heappush(heap, (score, -vec_id))
                else:
                    heapq.heappushpop(heap, (score, -vec_id))
        rows = [(q, rank, -v, s) for q, heap in heaps.items() for rank, (s, v) in enumerate(sorted(heap, reverse=True), 1)]
        columns = zip(*rows, strict=True) if rows else ([],) * 4
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.float64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["query_id", "rank", "vec_id", "score"])

    tiles = dealt.join(packed, ["vector_block", "size"]).select("query_ids", "query_rows", "vector_ids", "vector_rows")
    best = tiles.repartition(F.xxhash64("query_ids", "vector_ids")).mapInArrow(multiply, "query_id long, vec_id long, score double")
    return best.repartition("query_id").mapInArrow(merge, "query_id long, rank int, vec_id long, score double")
