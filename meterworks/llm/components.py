"""Connected components of a link table, by repeated hooking and contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.llm.scratch import Scratch


def _ordered(a, b) -> list:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _flattened(hooks: DataFrame, scratch: Scratch) -> DataFrame:
    """Point every id of a forest (id, root) straight at the root of its tree."""
    while True:
        above = hooks.select(F.col("id").alias("root"), F.col("root").alias("top"))
        higher = scratch.keep(hooks.join(above, "root", "left")
                              .select("id", F.coalesce("top", "root").alias("root"),
                                      F.col("top").isNotNull().alias("moved")))
        scratch.drop(hooks)
        if higher.where("moved").isEmpty():
            return higher
        hooks = higher


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """For every id in ``links`` (a, b): id and root, the smallest id that links reach.

    Each id hooks onto its smallest neighbour; the trees become single ids, and the links
    between them are handled in the next pass. An id that most links share costs one partial
    aggregate per task, and no pass gathers an id's neighbours.
    """
    edges = scratch.keep(links.select(*_ordered(F.col("a"), F.col("b"))).where("a < b").distinct())
    roots = None
    while not edges.isEmpty():
        hooks = scratch.keep(edges.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("root")))
        hooks = _flattened(hooks, scratch).select("id", "root")
        new_a = hooks.select(F.col("id").alias("a"), F.col("root").alias("ra"))
        new_b = hooks.select(F.col("id").alias("b"), F.col("root").alias("rb"))
        shorter = scratch.keep(
            edges.join(new_a, "a", "left").join(new_b, "b", "left")
            .select(*_ordered(F.coalesce("ra", "a"), F.coalesce("rb", "b")))
            .where("a < b").distinct())
        if roots is None:
            roots = hooks
        else:
            moved = hooks.select(F.col("id").alias("root"), F.col("root").alias("top"))
            old = roots.join(moved, "root", "left").select("id", F.coalesce("top", "root").alias("root"))
            roots = scratch.keep(old.unionByName(hooks))
        scratch.drop(edges)
        edges = shorter
    smallest = edges.select(F.col("a").alias("id"), F.col("b").alias("root")) if roots is None else roots
    tops = smallest.select("root").distinct().select(F.col("root").alias("id"), "root")
    return smallest.unionByName(tops.join(smallest, "id", "left_anti"))
