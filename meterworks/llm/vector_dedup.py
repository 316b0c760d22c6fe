"""Near-duplicate vectors: spherical k-means cells and blocked cosine products inside them.

Every vector belongs to the cell of its closest centre. It also visits the cells behind whose
border a similar vector can lie. Large cells are dealt into blocks, so no task holds a whole cell;
each pair of blocks is one matrix product, of which only link counts and a spanning forest leave
the task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.llm.components import components
from meterworks.llm.scratch import Scratch

SAMPLE_ROWS = 50_000   # vectors from which the centres are learnt, at most about this many
CELL_ROWS = 4096       # vectors a cell should have
MOST_CELLS = 4096      # bounds the table of centres that every task holds
BLOCK_ROWS = 4096      # vectors on each side of one comparison task
ROUNDS = 12            # of k-means
_TILE = 512            # rows of a product held at once


def _unit_rows(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of length one in double precision, short ones ending in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(sizes), width))
    rows[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    rows /= np.abs(rows).max(axis=1, initial=0, keepdims=True)  # so that squares stay in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def centres(rows: np.ndarray, k: int) -> np.ndarray:
    """Up to ``k`` directions, each the mean of the rows closest to it."""
    found = rows[np.linspace(0, len(rows) - 1, min(k, len(rows))).astype(int)]
    for _ in range(ROUNDS):
        cell = np.concatenate([(rows[i:i + _TILE] @ found.T).argmax(axis=1) for i in range(0, len(rows), _TILE)])
        order = np.argsort(cell, kind="stable")
        used, first = np.unique(cell[order], return_index=True)
        total = np.add.reduceat(rows[order], first)
        size = np.linalg.norm(total, axis=1, keepdims=True)
        found[used] = np.where(size > 0, total / np.where(size > 0, size, 1), found[used])
    return found


def _learnt_centres(vectors: DataFrame, n: int, width: int) -> np.ndarray:
    k = max(1, min(MOST_CELLS, math.ceil(n / CELL_ROWS)))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if parts:
            table = pa.Table.from_batches(parts).sort_by("order")
            found = centres(_unit_rows(table["embedding"], width), k)
            yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()], pa.binary())], ["centres"])

    share = min(1.0, SAMPLE_ROWS / max(1, n))
    sample = (vectors.select(F.xxhash64("id", F.lit(7)).alias("order"), "embedding")
              .where(F.pmod("order", F.lit(1 << 30)) <= int(share * (1 << 30))))
    row = sample.repartition(1).mapInArrow(learn, "centres binary").first()
    return np.frombuffer(row["centres"]).reshape(-1, width) if row else np.eye(1, width)


def _cells(middle: np.ndarray, reach: float):
    """Rows (id, copies, embedding, cell, home): one for a vector's own cell and one per visit."""
    apart = np.linalg.norm(middle[:, None] - middle[None], axis=2) if len(middle) <= 256 else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _TILE):
                part = batch.slice(at, _TILE)
                near = _unit_rows(part.column(2), middle.shape[1]) @ middle.T
                home = near.argmax(axis=1)
                gap = near.max(axis=1, keepdims=True) - near
                width = apart[home] if apart is not None else np.sqrt(np.maximum(2 - 2 * (middle @ middle.T)[home], 0))
                row, cell = np.nonzero((gap <= reach * width) | (np.arange(len(middle)) == home[:, None]))
                yield pa.RecordBatch.from_arrays(
                    [*part.take(pa.array(row)).columns, pa.array(cell.astype(np.int32)), pa.array(cell == home[row])],
                    ["id", "copies", "embedding", "cell", "home"])
    return run


def forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest number that the links a-b connect with each of 0 .. n-1."""
    root = np.arange(n)
    while len(a):
        x, y = root[a], root[b]
        open_links = x != y
        a, b, x, y = a[open_links], b[open_links], x[open_links], y[open_links]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
    return root


def _compared(width: int, cosine: float):
    """Links between one block's home vectors and all vectors of another block of the cell."""
    def run(group: pa.Table) -> pa.Table:
        sides = [group.filter(group["left"]), group.filter(pa.compute.invert(group["left"]))]
        ids = [s["id"].to_numpy() for s in sides]
        x, y = (_unit_rows(s["embedding"], width) if len(s) else np.zeros((0, width)) for s in sides)
        copies, names = sides[1]["copies"].to_numpy(), np.union1d(*ids)
        place = [np.searchsorted(names, i) for i in ids]
        links, a, b = np.zeros(len(names), np.int64), [np.zeros(0, int)], [np.zeros(0, int)]
        for at in range(0, len(x), _TILE):
            alike = x[at:at + _TILE] @ y.T >= cosine
            alike &= ids[0][at:at + _TILE, None] != ids[1][None]
            links[place[0][at:at + _TILE]] = alike @ copies
            row, column = np.nonzero(alike)
            # A forest of the tile's links says as much about groups as all of them.
            p, q = place[0][at + row], place[1][column]
            root = forest(p, q, len(names))
            joined = np.flatnonzero(root != np.arange(len(names)))
            a.append(joined)
            b.append(root[joined])
        root = forest(np.concatenate(a), np.concatenate(b), len(names))
        told = (links > 0) | (root != np.arange(len(names)))
        return pa.table({"id": names[told], "links": links[told], "root": names[root[told]]})
    return run


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95, deviations: float = 4.0) -> DataFrame:
    """Links and groups of vectors whose cosine is at least ``cosine`` (above 0).

    ``vectors`` needs a bigint ``vec_id`` and an array of numbers ``embedding``; other columns are
    ignored. Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest vec_id that links reach) and ``kept`` (the row's vec_id is that one).

    No link falls below ``cosine``. A link across the border of two cells is found unless the two
    vectors differ almost straight across it: by more than ``deviations`` standard deviations of
    what a random difference shows in that direction. For vectors of up to ``deviations`` squared
    components no link can be missed.

    Vectors that are null, empty or zero, or hold a null or non-finite component, have no links.
    Shorter vectors count as ending in zeros. A repeated row is linked with its copies; a row without
    a vec_id has no links, a null component and is kept. An empty table gives an empty result.
    """
    scratch = Scratch(vectors.sparkSession, "vector-duplicates")
    usable = (F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))))
    content = [F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")]
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").withColumn("usable", F.coalesce(usable, F.lit(False)))
    rows = rows.withColumns({f"key{i}": F.when(F.col("usable"), c) for i, c in enumerate(content)})

    # Equal vectors act as one from here on, under their smallest id.
    one = scratch.keep(rows.where("usable").groupBy("key0", "key1")
                       .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")))
    n, width = one.agg(F.count("*"), F.max(F.size("embedding"))).first()
    width = width or 1
    middle = _learnt_centres(one, n, width)
    reach = math.sqrt(1 - cosine ** 2) / cosine * min(1.0, deviations / math.sqrt(width)) + 1e-9
    kind = one.schema["embedding"].dataType.simpleString()
    placed = scratch.keep(one.select("id", "copies", "embedding").mapInArrow(
        _cells(middle, reach), f"id long, copies long, embedding {kind}, cell int, home boolean"))

    # One row per cell, so the table is bounded by MOST_CELLS.
    blocks = placed.groupBy("cell").agg(F.ceil(F.count_if("home") / BLOCK_ROWS).cast("int").alias("lefts"),
                                        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("rights"))
    dealt = placed.join(F.broadcast(blocks.where("lefts > 0")), "cell")

    def side(rows: DataFrame, own: str, other: str, left: bool):
        mine = F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own)
        return rows.select("cell", mine, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other),
                           "id", "copies", "embedding", F.lit(left).alias("left"))

    pairs = side(dealt.where("home"), "lefts", "rights", True).unionByName(side(dealt, "rights", "lefts", False))
    found = scratch.keep(pairs.groupBy("cell", "lefts", "rights").applyInArrow(
        _compared(width, cosine), "id long, links long, root long"))

    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), scratch)
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (one.drop("embedding").join(links, "id", "left").join(roots, "id", "left")
               .select("key0", "key1", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("root", "id").alias("root")))
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("root", "vec_id"))
    return (rows.select("vec_id", "key0", "key1").join(classes, ["key0", "key1"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of the embeddings table."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
