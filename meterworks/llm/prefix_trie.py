"""A trie of conversations that begin alike, built as a z-fast trie in tables.

A conversation is a path of marks; the mark at a depth is the hash of all turns up to there. The trie
is stored compacted: a node is a run of marks in which nothing branches or ends. Each node can be
found by its handle, the mark at the depth within the run that is divisible by the highest power of
two. So a conversation finds where it leaves the trie with a binary search over its own depths, one
join per step. Conversations are inserted in batches: of those that leave the trie at one place with
the same next turn, one becomes a new node, and the others search again from there.

Marks have 64 bits: the odds that any two of a billion different beginnings clash are below 3 %.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.llm.scratch import Scratch
from meterworks.llm.text import mix

ROOT = 0        # the mark before the first turn
IDS_IN_ROW = 500  # ids that are joined before the digest of a list is computed
NODE = "begin int, marks array<long>, sizes array<long>"


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks and text bytes up to each depth, from 0 on, out of the turns' hashes and sizes."""
    for batch in batches:
        length = batch.column(1).value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        start = np.cumsum(length) - length
        place = np.arange(length.sum()) - np.repeat(start, length) + 1

        def up_to(values: np.ndarray) -> np.ndarray:
            total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])
            return total[1:] - np.repeat(total[start], length)

        turns = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        marks = mix(up_to(mix(turns ^ mix(place.astype(np.uint64)))) + place.astype(np.uint64)).view(np.int64)
        sizes = up_to(batch.column(2).flatten().to_numpy(zero_copy_only=False).astype(np.int64))
        ends = pa.array(np.concatenate([[0], np.cumsum(length + 1)]).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.ListArray.from_arrays(ends, pa.array(np.insert(v, start, 0))) for v in (marks, sizes))],
            ["conv_id", "marks", "sizes"])


def _last(values: str) -> Column:
    return F.element_at(values, -1)


def _fattest(low: str, high: str) -> Column:
    """The number above ``low`` and up to ``high`` that the highest power of two divides."""
    return F.expr(f"cast(shiftleft(shiftright({high}, length(bin({low} ^ {high})) - 1), length(bin({low} ^ {high})) - 1) as int)")


def _exits(waiting: DataFrame, nodes: DataFrame, steps: int) -> DataFrame:
    """For each path: ``depth`` at which it leaves the trie, and the node (by ``first`` mark) that it leaves inside."""
    ends = nodes.where("size(marks) > 1").withColumn("finish", F.expr("begin + size(marks) - 1"))
    handles = ends.select(F.get("marks", _fattest("begin", "finish") - F.col("begin")).alias("key"),
                          F.col("begin").alias("up"), F.col("finish").alias("down"), _last("marks").alias("end"))
    at = waiting.withColumns({"low": F.lit(0), "high": F.size("marks") - 1})
    for _ in range(steps):
        # Finished searches keep a key of their own, so that they spread over the tasks.
        at = at.withColumn("step", F.when(F.expr("low < high"), _fattest("low", "high")))
        at = at.withColumn("key", F.coalesce(F.get("marks", "step"), "tip")).join(handles, "key", "left")
        hit = F.col("step").isNotNull() & F.col("end").isNotNull()
        whole = F.coalesce(F.get("marks", "down") == F.col("end"), F.lit(False))
        at = at.select(
            "tip", "marks", "sizes",
            F.when(hit & whole, F.col("down")).when(hit, F.col("up")).otherwise(F.col("low")).alias("low"),
            F.when(hit & ~whole, F.col("up")).when(F.col("step").isNotNull() & ~hit, F.col("step") - 1)
            .otherwise(F.col("high")).alias("high"))
    below = ends.select(F.get("marks", F.lit(1)).alias("key"), F.col("marks").alias("run"))
    at = at.withColumn("key", F.coalesce(F.get("marks", F.col("low") + 1), "tip")).join(below, "key", "left")
    inside = F.expr("low + 1 < size(marks) and run is not null")
    shared = F.expr("size(filter(run, (m, i) -> i > 0 and m = get(marks, low + i)))")
    return at.select("tip", "marks", "sizes", F.when(inside, F.col("low") + shared).otherwise(F.col("low")).alias("depth"),
                     F.when(inside & (shared < F.size("run") - 1), F.col("key")).alias("first"))


def _inserted(paths: DataFrame, scratch: Scratch) -> DataFrame:
    """The compacted trie of distinct paths (tip, marks, sizes), in which every path ends with a node."""
    spark = scratch.spark
    nodes = spark.createDataFrame([(0, [ROOT], [0])], NODE)
    waiting = paths.where("size(marks) > 1").select("tip", "marks", "sizes")
    longest = waiting.agg(F.max(F.size("marks"))).first()[0]
    steps = 0
    while longest:
        left = scratch.keep(_exits(waiting, nodes, steps))
        onward = left.where("depth + 1 < size(marks)").withColumn("next", F.expr("get(marks, depth + 1)"))
        chosen = scratch.keep(onward.groupBy("next").agg(F.min_by(F.struct("tip", "depth", "marks", "sizes"), F.xxhash64("tip")).alias("c"))
                              .select("c.*"))
        added = chosen.select(F.col("depth").alias("begin"), *(F.expr(f"slice({v}, depth + 1, size({v}))").alias(v) for v in ("marks", "sizes")))

        # A node is cut wherever paths leave or end inside it.
        cuts = left.where("first is not null").groupBy("first").agg(F.array_sort(F.collect_set("depth")).alias("cuts"))
        bounds = F.expr("concat(array(0), transform(coalesce(cuts, array()), c -> c - begin), array(size(marks) - 1))")
        whole = nodes.withColumn("first", F.get("marks", F.lit(1))).join(cuts, "first", "left").withColumn("bounds", bounds)
        pieces = whole.select("*", F.explode(F.expr("sequence(1, greatest(size(bounds) - 1, 1))")).alias("i")).select(
            F.expr("begin + bounds[i - 1]").alias("begin"),
            *(F.expr(f"slice({v}, bounds[i - 1] + 1, bounds[i] - bounds[i - 1] + 1)").alias(v) for v in ("marks", "sizes")))
        old, nodes = nodes, scratch.keep(pieces.unionByName(added))
        waiting = scratch.keep(onward.select("tip", "marks", "sizes").join(chosen.select("tip"), "tip", "left_anti"))
        scratch.drop(old, left, chosen)
        if waiting.isEmpty():
            break
        steps = int(longest - 1).bit_length() + 1
    return nodes


def _with_subtrees(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Sums over each node's subtree; ``up`` moves to the parent, then 2, 4, 8 ... levels up."""
    sums = {"n_convs": F.sum, "least": F.min, "to_ends": F.sum, "below": F.sum, "n_leaves": F.sum}
    nodes = scratch.keep(nodes)
    while not nodes.where("up is not null").isEmpty():
        lower = nodes.where("up is not null").groupBy(F.col("up").alias("node")).agg(*(f(c).alias(f"_{c}") for c, f in sums.items()))
        above = nodes.select(F.col("node").alias("key"), F.lit(True).alias("open"), F.col("up").alias("next"))
        moved = (nodes.withColumns({"key": F.coalesce("up", "node"), "open": F.col("up").isNotNull()})
                 .join(above, ["key", "open"], "left").join(lower, "node", "left"))
        merged = [F.least(c, f"_{c}").alias(c) if f is F.min else (F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c)
                  for c, f in sums.items()]
        old, nodes = nodes, scratch.keep(moved.select("node", F.col("next").alias("up"), *merged))
        scratch.drop(old)
    return nodes.drop("up")


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Consecutive ids of one node as comma-joined text, at most ``IDS_IN_ROW`` together."""
    for batch in batches:
        node, ids = (batch.column(i).to_numpy() for i in (0, 1))
        starts = np.flatnonzero(np.diff(node, prepend=node[:1] - 1))
        cuts = [c for s, e in zip(starts, [*starts[1:], len(node)]) for c in range(s, e, IDS_IN_ROW)]
        texts = [",".join(map(str, ids[s:e].tolist())) for s, e in zip(cuts, [*cuts[1:], len(node)])]
        yield pa.RecordBatch.from_arrays([pa.array(node[cuts]), pa.array(ids[cuts]), pa.array(texts, pa.string())],
                                         ["node", "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, so_far = None, None
    for batch in batches:
        done = []
        for node, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
            if node != last:
                if so_far:
                    done.append((last, so_far.hexdigest()))
                last, so_far = node, hashlib.sha256()
            else:
                so_far.update(b",")
            so_far.update(ids.as_buffer())
        yield pa.RecordBatch.from_pydict({"node": pa.array([n for n, _ in done], pa.int64()),
                                          "ends_sha256": pa.array([d for _, d in done], pa.string())})
    if so_far:
        yield pa.RecordBatch.from_pydict({"node": [last], "ends_sha256": [so_far.hexdigest()]})


def end_digests(ends: DataFrame) -> DataFrame:
    """Per node of ``ends`` (node, conv_id): the SHA-256 of its ids, ascending and comma-joined.

    A digest reads its text in order, so one task handles a node's whole list; it streams through
    texts that other tasks have joined and never holds the list.
    """
    joined = (ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
              .mapInArrow(_joined_ids, "node long, first long, ids string"))
    return (joined.repartition("node").sortWithinPartitions("node", "first").select("node", "ids")
            .mapInArrow(_digests, "node long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of conversations by their first turns, and where each conversation ends in it.

    ``turns`` needs a bigint ``conv_id`` and ``turn``, ``role`` and ``text``; ``conversations`` may name
    further ids (``conv_id``) that have no turns. Other columns are ignored. Turns are equal if role
    and text are. They are ordered by ``turn``, null first; equal numbers are ordered by a hash of
    their content. A null role or text counts as empty, and rows without a conv_id are left out.
    A repeated row is a turn of its own.

    The first result has one row per distinct beginning: ``node`` (its mark), ``conv_id`` (the smallest
    conversation that begins so), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes
    without children, from this one down) and ``saved_bytes`` (text of last turns that would be stored
    once instead of once per conversation, from this node down). The root has depth 0 and no parent.
    The second has ``conv_id`` and ``node``. Without conversations both are empty. The hashes and sizes
    of one conversation's turns, not its texts, have to fit into a task.
    """
    scratch = Scratch(turns.sparkSession, "conversation-trie")
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.xxhash64(role, text).alias("hash"), F.octet_length(text).cast("long").alias("size"))
    listed = (turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
              .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select("conv_id", "t.hash", "t.size"))
    if conversations is not None:
        every = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        listed = every.join(listed, "conv_id", "full")
    paths = scratch.keep(listed.mapInArrow(_paths, "conv_id long, marks array<long>, sizes array<long>")
                         .withColumn("tip", _last("marks")))
    one = scratch.keep(paths.groupBy("tip").agg(F.count("*").alias("copies"), F.min("conv_id").alias("least"),
                                                F.first("marks").alias("marks"), F.first("sizes").alias("sizes")))
    nodes = _inserted(one, scratch)
    if one.isEmpty():
        nodes = nodes.limit(0)

    # What a conversation stores on its way is its text so far; what the trie stores is each edge once.
    children = nodes.where("size(marks) > 1").groupBy(F.get("marks", F.lit(0)).alias("node")).agg(F.count("*").alias("children"))
    own = one.select(F.col("tip").alias("node"), "copies", "least", (F.col("copies") * _last("sizes")).alias("to_ends"))
    counted = (nodes.select(_last("marks").alias("node"), F.when(F.size("marks") > 1, F.get("marks", F.lit(0))).alias("up"),
                            (_last("sizes") - F.get("sizes", F.lit(0))).alias("below"))
               .join(own, "node", "left").join(children, "node", "left")
               .select("node", "up", F.coalesce("copies", F.lit(0)).alias("n_convs"), "least", F.coalesce("to_ends", F.lit(0)).alias("to_ends"),
                       "below", F.when(F.col("children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves")))
    totals = _with_subtrees(counted, scratch)

    parents = totals.select(F.col("node").alias("parent"), F.col("least").alias("parent_least"))
    edges = (nodes.select("begin", "marks", "sizes", _last("marks").alias("node"), F.get("marks", F.lit(0)).alias("parent"))
             .join(totals, "node").join(parents, "parent").join(children, "node", "left"))
    # Every mark of an edge is a node of its own; only the root's edge has no mark but its first.
    step = F.explode(F.expr("if(size(marks) = 1, array(0), sequence(1, size(marks) - 1))")).alias("i")
    before = F.expr("get(sizes, greatest(i - 1, 0))")
    trie = edges.select("*", step).select(
        F.expr("get(marks, i)").alias("node"), F.col("least").alias("conv_id"), (F.col("begin") + F.col("i")).cast("long").alias("depth"),
        F.when(F.col("i") == 1, F.col("parent_least")).when(F.col("i") > 1, F.col("least")).alias("parent_conv_id"), "n_convs",
        F.expr("if(i + 1 < size(marks), 1L, coalesce(children, 0L))").alias("n_children"), "n_leaves",
        (F.col("to_ends") - F.col("n_convs") * before - F.col("below") + before - F.get("sizes", F.lit(0))).alias("saved_bytes"))
    return trie, paths.select("conv_id", F.col("tip").alias("node"))


def conversation_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie, each with a digest of the conversations that end there."""
    scratch = Scratch(turns.sparkSession, "conversation-nodes")
    trie, ends = prefix_trie(turns, conversations)
    digests = scratch.keep(end_digests(ends))
    return trie.join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
