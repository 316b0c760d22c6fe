"""Near-duplicate documents: one-permutation MinHash, banded buckets, star-shaped links.

Every text becomes its set of word shingles. One hash function splits the hash range into
bins and keeps each bin's minimum; bins that stay empty borrow from a bin drawn for them, so
that short texts get full signatures too. Runs of bins form bands, and documents that agree
on a band share a bucket. In a bucket, members are compared only with a few central members
(the hubs), so comparisons grow with the number of members, not of pairs. Members that the hubs do
not settle meet other hubs in the next pass, as long as a pass settles half of what is open. What
then is left are families of texts about as similar as the threshold, and outsiders of large groups:
these are compared block by block, and no pairs but links are written.
Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.llm.components import components
from meterworks.llm.scratch import Scratch
from meterworks.llm.text import chunks, mix, multipliers, shingle_sets

BANDS, BAND_ROWS = 32, 4
BINS = BANDS * BAND_ROWS
HUBS = 4    # members of a bucket with whom all others are compared in one pass
BLOCK_ROWS, BLOCK_SHINGLES = 256, 1 << 19   # about how much of a bucket one block holds
SLICE = 4096    # shingles that are compared at once

#: Row i: the order in which bin i looks for a bin to borrow from, itself first.
_LENDERS = np.argsort(mix(np.arange(BINS * BINS, dtype=np.uint64)).reshape(BINS, BINS), axis=1)
_LENDERS = np.where(_LENDERS == np.arange(BINS)[:, None], _LENDERS[:, :1], _LENDERS)
_LENDERS[:, 0] = np.arange(BINS)


def signature(shingles: np.ndarray) -> np.ndarray:
    """One minimum per bin from an ascending, non-empty array of distinct shingle hashes."""
    bins = (shingles >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    filled, least = np.zeros(BINS, bool), np.zeros(BINS, np.uint64)
    filled[bins[first]], least[bins[first]] = True, shingles[first]
    lender = _LENDERS[np.arange(BINS), filled[_LENDERS].argmax(axis=1)]
    return least[lender]


def _sketches(size: int):
    weights, names = multipliers(BAND_ROWS, 101), multipliers(BANDS, 201)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                counts, low, high, bands = [], [], [], []
                for s in shingle_sets(chunk, size):
                    counts.append(len(s))
                    low.append(mix(s).sum(dtype=np.uint64))
                    high.append(mix(s ^ weights[0]).sum(dtype=np.uint64))
                    if len(s):
                        rows = signature(s).reshape(BANDS, BAND_ROWS) * weights
                        bands.append(mix(rows.sum(axis=1, dtype=np.uint64) + names))
                has = np.array(counts) > 0
                values = np.concatenate(bands).view(np.int64) if bands else np.zeros(0, np.int64)
                ends = np.concatenate([[0], np.cumsum(has * BANDS)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(chunk.first, len(counts)),
                    pa.array(counts, pa.int64()),
                    pa.array(np.array(low, np.uint64).view(np.int64), mask=~has),
                    pa.array(np.array(high, np.uint64).view(np.int64), mask=~has),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(values))],
                    ["doc_id", "n_shingles", "set_low", "set_high", "bands"])
    return run


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                sets = [s.tobytes() for s in shingle_sets(chunk, size)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, len(sets)), pa.array(sets, pa.binary())],
                    ["id", "shingles"])
    return run


def _confirmed(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for i, (x, y) in enumerate(zip(batch.column(2), batch.column(3))):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
                    continue
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep[i] = 100 * both >= percent * (len(x) + len(y) - both)
            yield batch.select([0, 1]).filter(pa.array(keep))
    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    ``docs`` needs a bigint ``doc_id`` and a ``text``; other columns are ignored. Two documents
    are linked when their sets of ``shingle_words``-word shingles (words between ASCII white
    space, A-Z lower-cased) have a Jaccard similarity of at least ``percent`` per cent. A text
    of fewer words is one shingle.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    doc_id that links reach) and ``kept`` (the document is that one). Texts without words, null
    texts included, are linked with nothing. A row without a doc_id keeps its count, takes no
    part in links and is kept, with a null component. Rows that share a doc_id belong to the
    components of their own texts. An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = scratch.keep(docs.mapInArrow(
        _sketches(shingle_words), "doc_id long, n_shingles long, set_low long, set_high long, bands array<long>"))

    # Documents with equal sets act as one from here on, under their smallest id.
    same = ["set_low", "set_high"]
    sets = scratch.keep(sketches.where("n_shingles > 0 and doc_id is not null")
                        .groupBy(*same).agg(F.min_by(F.struct("doc_id", "n_shingles", "bands"), "doc_id").alias("m"))
                        .select(*same, F.col("m.doc_id").alias("id"), "m.n_shingles", "m.bands"))
    slots = sets.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    sizes = slots.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = scratch.keep(slots.join(sizes, "bucket"))
    links = _links(docs, shared, shingle_words, percent, scratch)

    roots = components(links, scratch)
    named = sets.drop("bands", "n_shingles").join(roots, "id", "left").select(*same, F.coalesce("root", "id").alias("root"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return (sketches.drop("bands").join(named, same, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _links(docs: DataFrame, shared: DataFrame, size: int, percent: int, scratch: Scratch) -> DataFrame:
    """Confirmed links (a, b) that connect all similar members of the shared buckets."""
    # Who shares most buckets lies in the middle of its group, and makes the best hub.
    members = scratch.keep(shared.groupBy("id").agg(F.sum("size").alias("company")))
    full = docs.join(members.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    full = scratch.keep(full.mapInArrow(_full_sets(size), "id long, shingles binary"))
    open_slots = scratch.keep(shared.join(members, "id")
                              .select("bucket", "id", "n_shingles", "company", F.col("id").alias("root")))
    left = full.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = full.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    links = tried = None
    turn, slots = 0, open_slots.count()
    while slots:
        # Hubs differ from turn to turn, but stay near the middle. The first turn's two outer ids are
        # always distinct, so that it compares all pairs of a bucket of up to three members.
        outer = [F.min(F.struct("id", "root")), F.max(F.struct("id", "root"))] if tried is None else []
        inner = [_hub(turn + i) for i in range(HUBS - len(outer))]
        hubs = open_slots.groupBy("bucket").agg(F.array_distinct(F.array(*inner, *outer)).alias("hubs"))
        pairs = (open_slots.join(hubs, "bucket").select("id", "root", F.explode("hubs").alias("hub"))
                 .where("root != hub.root")
                 .select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")).distinct())
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = scratch.keep(pairs)
        found = scratch.keep(pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y")
                             .mapInArrow(_confirmed(percent), "a long, b long"))
        links = found if links is None else links.unionByName(found)
        tried = pairs if tried is None else tried.unionByName(pairs)
        turn += HUBS
        roots = components(links, scratch).withColumnRenamed("root", "new")
        named = scratch.keep(open_slots.join(roots, "id", "left")
                             .select("bucket", "id", "n_shingles", "company", F.coalesce("new", "id").alias("root")))
        # Buckets whose members are all connected by now are done, and so are those of three.
        mixed = (named.groupBy("bucket").agg(F.min("root").alias("r"), F.max("root").alias("s"), F.count("*").alias("n"))
                 .where("r != s and n > 3"))
        open_slots = scratch.keep(named.join(mixed.select("bucket"), "bucket", "left_semi"))
        before, slots = slots, open_slots.count()
        if 2 * slots > before:  # hubs settle little more: compare all that is left
            rest = _cells(open_slots).join(full, "id").groupBy("bucket", "i", "j")
            return links.unionByName(scratch.keep(rest.applyInArrow(_cell_links(percent), "a long, b long")))
    return shared.select(F.col("id").alias("a"), F.col("id").alias("b")) if links is None else links


def _cells(slots: DataFrame) -> DataFrame:
    """Deal the members of each bucket into blocks, and pairs of blocks into cells (bucket, i, j).

    Two members meet in a cell unless both belong to the bucket's largest connected group. A large
    group with few outsiders thus costs one comparison per member and outsider.
    """
    groups = slots.groupBy("bucket", "root").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("w"), F.bit_xor(F.xxhash64("id")).alias("who"))
    buckets = groups.groupBy("bucket").agg(
        F.sum("n").alias("n"), F.sum("w").alias("w"), F.bit_xor("who").alias("who"),
        F.max(F.struct("n", "w", "root")).alias("top"))
    # Several bands can gather the same members; one of these buckets is enough.
    buckets = buckets.groupBy("n", "w", "who").agg(F.min(F.struct("bucket", "top")).alias("b"))

    def blocks(n: Column, w: Column) -> Column:
        return F.ceil(F.greatest(n / BLOCK_ROWS, w / BLOCK_SHINGLES)).cast("int")
    top = F.col("b.top")
    plan = buckets.select("b.bucket", top.root.alias("top"), blocks(top.n, top.w).alias("tops"),
                          blocks(F.col("n") - top.n, F.col("w") - top.w).alias("others"))
    luck = F.xxhash64("id", F.lit(7))
    block = F.when(F.col("root") == F.col("top"), F.col("others") + F.pmod(luck, "tops")).otherwise(F.pmod(luck, "others"))
    last = F.when(F.col("block") < F.col("others"), F.col("others") + F.col("tops")).otherwise(F.col("others")) - 1
    return (slots.join(plan, "bucket").withColumn("block", block.cast("int"))
            .select("bucket", "id", "root", "block", F.explode(F.sequence(F.lit(0), last)).alias("other"))
            .select("bucket", "id", "root", "block", F.least("block", "other").alias("i"),
                    F.greatest("block", "other").alias("j")))


def _cell_links(percent: int):
    """Links between the groups that meet in one cell, one for each two groups."""
    def run(cell: pa.Table) -> pa.Table:
        ids, roots = cell["id"].to_numpy(), cell["root"].to_numpy()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in cell["shingles"]]
        sizes = np.array([len(s) for s in sets])
        first = cell["block"].to_numpy() == cell["i"].to_numpy()
        rows = np.flatnonzero(first)
        columns = np.flatnonzero(~first) if cell["i"][0] != cell["j"][0] else rows
        both = _overlaps(sets, rows, columns)
        enough = 100 * both >= percent * (sizes[rows][:, None] + sizes[columns] - both)
        x, y = np.nonzero(enough & (roots[rows][:, None] != roots[columns]))
        x, y = rows[x], columns[y]
        _, one = np.unique(np.sort(np.stack([roots[x], roots[y]], axis=1), axis=1), axis=0, return_index=True)
        return pa.table({"a": np.minimum(ids[x], ids[y])[one], "b": np.maximum(ids[x], ids[y])[one]})
    return run


def _overlaps(sets: list[np.ndarray], rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """How many shingles the sets numbered ``rows`` share with those numbered ``columns``."""
    values = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    number = np.cumsum(np.diff(values, prepend=values[:1]) != 0)
    common = np.bincount(number)[number] > 1
    number, owners = np.unique(number[common], return_inverse=True)[1], owners[common]
    both = np.zeros((len(rows), len(columns)), np.int64)
    for start in range(0, int(number[-1]) + 1 if len(number) else 0, SLICE):
        a, b = np.searchsorted(number, [start, start + SLICE])
        has = np.zeros((len(sets), SLICE), np.float32)
        has[owners[a:b], number[a:b] - start] = 1
        both += (has[rows] @ has[columns].T).astype(np.int64)
    return both


def _hub(turn: int) -> Column:
    """The member with most company; from the second turn on, luck has a say."""
    luck = 1 + turn * F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(1024)) / 1024
    return F.max_by(F.struct("id", "root"), F.struct(F.col("company") / luck, "id"))


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of the documents table, on shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), shingle_words=4)
