"""Approximate nearest neighbours by counting collisions on random lines.

Every vector is projected on a number of random lines, each kept as a sorted array.  A
query opens a window around its own projection on every line and widens all of them
together (virtual rehashing: wider buckets without another index).  Vectors that fall
into enough windows are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Not null, not all zero, and without null, NaN or infinite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def collision_search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                     k: int, lines: int, share: float, budget: float, growth: float = 1.3):
    """(query id, id, distance) of each query's best ``k`` in one block of vectors.

    A vector is verified once ``share`` of the lines have it in their window; the
    windows stop widening when ``budget`` of the block (and 2k at least) are.
    """
    axes = np.random.default_rng(5).normal(size=(vectors.shape[1], lines))
    shadows, spots = vectors @ axes, queries @ axes
    order = np.argsort(shadows, axis=0)
    ranked = np.ascontiguousarray(np.take_along_axis(shadows, order, axis=0).T)
    order = np.ascontiguousarray(order.T.astype(np.int32))
    enough, wanted = int(np.ceil(share * lines)), min(len(ids), max(2 * k, int(budget * len(ids))) + 1)
    first = max(float(np.median(np.abs(shadows - np.median(shadows, axis=0)))) / 4, 1e-12)
    found = []
    for query, spot, query_id in zip(queries, spots, query_ids):
        middle = np.array([np.searchsorted(r, s) for r, s in zip(ranked, spot)])
        low, high = middle.copy(), middle.copy()
        hits, width = np.zeros(len(ids), dtype=np.int16), first
        while True:
            parts = []
            for i in range(lines):
                a = np.searchsorted(ranked[i], spot[i] - width)
                b = np.searchsorted(ranked[i], spot[i] + width, side="right")
                parts += [order[i, a:low[i]], order[i, high[i]:b]]
                low[i], high[i] = min(a, low[i]), max(b, high[i])
            hits += np.bincount(np.concatenate(parts), minlength=len(ids)).astype(np.int16)
            near = np.flatnonzero(hits >= enough)
            if len(near) >= wanted or (low == 0).all() and (high == len(ids)).all():
                break
            width *= growth
        near = near[ids[near] != query_id]
        distance = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
        best = np.lexsort((ids[near], distance))[:k]
        found += [(query_id, ids[near[j]], distance[j]) for j in best]
    return found


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, vec_id: str = "vec_id",
                       vector: str = "embedding", lines: int = 64, share: float = 0.7, budget: float = 0.2,
                       block_rows: int = 4_096) -> DataFrame:
    """Each query's ``k`` nearest vectors: ``query_id, rank, vec_id, score`` (Euclidean distance).

    ``queries`` has the columns of ``vectors``; a query never finds its own id.  All
    vectors are searched, in blocks of about ``block_rows``; blocks of queries meet blocks
    of vectors, so no task holds more than one of each.  Vectors that are not ``usable``,
    or of another length than most, take no part.  Ties go to the smaller id; an empty table gives no rows.
    """
    pick = lambda df: df.select(F.col(vec_id).cast("long").alias("id"),
                                F.col(vector).cast("array<double>").alias("v")).where(usable(F.col("v")))
    vectors, queries = pick(vectors), pick(queries)
    size = F.size("v")
    usual = vectors.groupBy(size.alias("size")).count().orderBy(F.desc("count"), "size").first()
    length, rows = usual or (0, 0)
    vectors, queries = vectors.where(size == length), queries.where(size == length)
    blocks = max(1, -(-rows // block_rows))
    groups = max(1, -(-queries.count() // block_rows))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    data = vectors.withColumn("block", own(blocks)).withColumn("group", every(groups))
    asked = queries.withColumn("group", own(groups)).withColumn("block", every(blocks))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        if len(left) and len(right):
            read = lambda t: (t.column("id").to_numpy(), np.array(t.column("v").to_pylist()))
            rows = collision_search(*read(left), *read(right), k, lines, share, budget)
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    found = data.groupBy("block", "group").cogroup(asked.groupBy("block", "group")).applyInArrow(
        search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
