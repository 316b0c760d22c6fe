"""Exact top-k search by inner product, reading sorted lists without random access.

Each dimension's components form a list that is read from its large end for queries with a
positive component there, and from its small end for negative ones. What has been read gives
every vector a lower and an upper bound on its score. Reading stops when few vectors can still
reach the k-th best lower bound; only those are scored in full.

Vectors and queries are dealt into blocks, and each pair of blocks is searched on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterworks.llm.scratch import Scratch

BLOCK_VECTORS, BLOCK_QUERIES = 4096, 512
DEPTHS = (1 / 8, 1 / 4, 1 / 2, 1)   # shares of the lists after which bounds are compared
CANDIDATES_PER_RESULT = 8           # below this many, scoring in full is cheaper than reading on


def search(vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int
           ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its number, and the positions and scores of its k best vectors.

    ``rows`` numbers the vectors. The one with the query's ``own`` number is left out; equal scores
    go to smaller ``ids``.
    """
    n, dims = vectors.shape
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(dims, 1)
    kind = np.float64 if largest < 2 ** 53 else np.int64  # both add up exactly
    v, q = vectors.astype(kind), queries.astype(kind)
    order = np.argsort(v, axis=0, kind="stable")
    rank = np.empty_like(order)
    np.put_along_axis(rank, order, np.arange(n)[:, None], axis=0)
    ascending = np.take_along_axis(v, order, axis=0)
    active = np.arange(len(q))
    for depth in DEPTHS:
        read = min(n, int(np.ceil(n * depth)))
        up, down = np.maximum(q[active], 0), np.minimum(q[active], 0)
        from_top, from_bottom = rank >= n - read, rank < read
        next_top, next_bottom = ascending[max(n - read - 1, 0)], ascending[min(read, n - 1)]
        # An unread component lies between the last one read and the list's far end.
        low = up @ np.where(from_top, v, ascending[0]).T + down @ np.where(from_bottom, v, ascending[-1]).T
        high = up @ np.where(from_top, v, next_top).T + down @ np.where(from_bottom, v, next_bottom).T
        low[own[active][:, None] == rows[None, :]] = np.iinfo(np.int64).min if kind is np.int64 else -np.inf
        cut = np.partition(low, n - k - 1, axis=1)[:, n - k - 1] if n > k + 1 else low.min(axis=1)
        open_ = high >= cut[:, None]
        done = (open_.sum(axis=1) <= k * CANDIDATES_PER_RESULT) | (read == n)
        for i in np.flatnonzero(done):
            at = np.flatnonzero(open_[i] & (rows != own[active[i]]))
            scores = v[at] @ q[active[i]]
            best = np.lexsort((ids[at], -scores))[:k]
            yield int(active[i]), at[best], scores[best].astype(np.int64)
        active = active[~done]
        if not len(active):
            return


def _block_search(k: int):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[list] = [[], [], [], []]
        if left.num_rows and right.num_rows:
            sides = [(t["vec_id"].to_numpy(), t["row"].to_numpy(),
                      np.array([len(x) for x in t["v"].to_pylist()]), t["v"].to_pylist()) for t in (left, right)]
            (ids, row, size, v), (query_id, own, q_size, q) = sides
            for dims in np.unique(q_size):  # vectors of another length have no product with a query
                rows, asked = np.flatnonzero(size == dims), np.flatnonzero(q_size == dims)
                if not dims or not len(rows):
                    continue
                vs, qs = np.array([v[i] for i in rows], np.int64), np.array([q[i] for i in asked], np.int64)
                for i, at, scores in search(vs, ids[rows], row[rows], qs, own[asked], k):
                    found[0].append(np.full(len(at), query_id[asked[i]]))
                    found[1].append(np.full(len(at), own[asked[i]]))
                    found[2].append(ids[rows][at])
                    found[3].append(scores)
        none = [np.zeros(0, np.int64)]
        return pa.table({c: pa.array(np.concatenate(none + f), pa.int64())
                         for c, f in zip(("query_id", "row", "vec_id", "score"), found)})
    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """Each query's ``k`` best partners among all other vectors, by exact inner product.

    ``vectors`` needs a bigint ``vec_id`` and an array ``embedding``; other columns are ignored.
    ``is_query``, on ``vec_id``, picks the queries. Components are turned into the integers
    floor(scale * x) first, so scores are exact. Rows without an id, and vectors that are null,
    empty or hold a null, infinite or undefined component, take no part. Every other row counts,
    also one that repeats another; a query skips its own row only.

    Returns ``query_id``, ``rank`` (from 1; equal scores go to the smaller id), ``vec_id`` and
    ``score``, with fewer than ``k`` rows where there are fewer partners. Two query rows
    under one id get a list each. An empty table gives an empty result.
    """
    scratch = Scratch(vectors.sparkSession, "top-k")
    x = F.col("embedding")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    whole = scratch.keep(
        vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & (F.size(x) > 0)).where(finite)
        .select(F.col("vec_id").cast("long").alias("vec_id"),
                F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("long")).alias("v"))
        .withColumn("row", F.monotonically_increasing_id()))
    queries = whole.where(F.coalesce(is_query, F.lit(False)))
    n_vectors = -(-whole.count() // BLOCK_VECTORS) or 1
    n_queries = -(-queries.count() // BLOCK_QUERIES) or 1
    # Both sides must number blocks by the same type, or equal numbers go to different partitions.
    mine, theirs = (F.pmod(F.xxhash64("row"), F.lit(n)).cast("int") for n in (n_vectors, n_queries))
    left = whole.select("vec_id", "v", "row", mine.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(n_queries - 1))).alias("turn"))
    right = queries.select("vec_id", "v", "row", theirs.alias("turn"),
                           F.explode(F.sequence(F.lit(0), F.lit(n_vectors - 1))).alias("block"))
    found = (left.groupBy("block", "turn").cogroup(right.groupBy("block", "turn"))
             .applyInArrow(_block_search(k), "query_id long, row long, vec_id long, score long"))
    best = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best partners of every hundredth vector of the embeddings table."""
    return top_k(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
