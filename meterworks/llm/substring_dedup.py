"""Passages that recur in several documents, exactly or with small changes.

Selected runs of words (seeds) are joined with the first document that holds them. The first
holder of a seed may share a few words only, so where neighbouring seeds have different first
holders, longer keys have first holders of their own: every run of as many words as a passage has
at least, and pairs of seeds, which also survive changes in between. Matches in the same order on both sides are chained, and the
texts around a chain are aligned. Every document is compared with first holders only, so a
passage in n documents costs n - 1 comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.llm.chaining import chains, passages
from meterworks.llm.scratch import Scratch
from meterworks.llm.sieve import Sieve
from meterworks.llm.text import Chunk, Words, chunks, mix, multipliers, runs, winnowed, words

SEED_WORDS, WINDOW = 4, 4       # every 7 words in a row hold a seed, also where each fifth word differs
SPREAD = 8                      # words between the outer seeds of a chain, at least
STEP = 8                        # words between the matches that a run of equal words keeps
NEAR, FAR = 16, 40              # words between the seeds of a pair: more than NEAR, up to FAR
GAP_COST = 5 / 128              # a seed pays for a gap of about 50 words on both sides
MARGIN = 512                    # characters around a chain that are aligned too
IDENTITY = 0.8


def _places(chunk: Chunk, w: Words, at: np.ndarray) -> np.ndarray:
    """Where words begin in their texts: the word's number, and in the lower half the character's."""
    character = np.concatenate([[0], np.cumsum((chunk.data & 0xC0) != 0x80)])
    doc = w.doc[at]
    return ((at - w.bounds[doc]) << 32) + character[w.start[at]] - character[chunk.offsets[doc]]


def _first_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each seed of a text once, at its first place."""
    for batch in batches:
        for chunk in chunks(batch.column(1)):
            w = words(chunk)
            at, seed = winnowed(w, SEED_WORDS, WINDOW)
            leads = np.unique(seed + w.doc[at].astype(np.uint64) * multipliers(1, 401), return_index=True)[1]
            yield _seed_rows(batch, chunk, w, at[leads], seed[leads])


def _recurring_seeds(recurs: Sieve):
    """Seeds at every place, without most of those that only one document holds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                w = words(chunk)
                at, seed = winnowed(w, SEED_WORDS, WINDOW)
                found = recurs(seed)
                yield _seed_rows(batch, chunk, w, at[found], seed[found])
    return run


def _seed_rows(batch: pa.RecordBatch, chunk: Chunk, w: Words, at: np.ndarray, seed: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(seed.view(np.int64)), batch.column(0).take(pa.array(w.doc[at] + chunk.first)), pa.array(_places(chunk, w, at))],
        ["seed", "doc_id", "place"])


def _mixed_runs(w: Words, at: np.ndarray, recurs: np.ndarray, holder: np.ndarray, shift: np.ndarray, size: int) -> np.ndarray:
    """First words of the runs of ``size`` words that recur and whose seeds have several first holders.

    Near a run's ends, the words around it decide which seeds are selected; those seeds do not
    count, so all documents that hold a run judge it alike.
    """
    n = len(w.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    low = np.searchsorted(at, np.arange(n) + WINDOW - 1)
    high = np.searchsorted(at, np.arange(n) + max(WINDOW - 1, size - SEED_WORDS - WINDOW + 2))
    alone = np.concatenate([[0], np.cumsum(~recurs)])
    turns = np.concatenate([[0, 0], np.cumsum((np.diff(holder) != 0) | (np.diff(shift) != 0))])[:len(at) + 1]
    mixed = turns[high] > turns[np.minimum(low + 1, high)]
    return np.flatnonzero((w.doc[:n] == w.doc[size - 1:]) & (alone[high] == alone[low]) & mixed)


def _seed_pairs(w: Words, at: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each seed, the one with the least hash among those that follow at a distance."""
    least, partner = np.full(len(at), np.iinfo(np.uint64).max), np.full(len(at), -1)
    for step in range(1, min(FAR + 1, len(at))):
        distance = at[step:] - at[:-step]
        better = ((distance > NEAR) & (distance <= FAR) & (w.doc[at[step:]] == w.doc[at[:-step]])
                  & (seed[step:] < least[:-step]))
        found = np.flatnonzero(better)
        least[found], partner[found] = seed[found + step], found + step
    first = np.flatnonzero(partner >= 0)
    return first, partner[first]


def _long_keys(least_words: int):
    size = max(least_words, SEED_WORDS)
    weights = multipliers(2, 401)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                w = words(chunk)
                at, seed = winnowed(w, SEED_WORDS, WINDOW)
                near = batch.column(2).slice(chunk.first, len(chunk.offsets) - 1).flatten()
                other, _, there, known = (near.field(i).to_numpy(zero_copy_only=False) for i in range(4))
                known, row = np.unique(known.view(np.uint64), return_index=True)
                row = row[np.minimum(np.searchsorted(known, seed), len(known) - 1)]
                recurs, holder, there = np.isin(seed, known), other[row], there[row] >> 32
                begin = _mixed_runs(w, at, recurs, holder, there - at, size)
                at, seed, holder, there = at[recurs], seed[recurs], holder[recurs], there[recurs]
                i, j = _seed_pairs(w, at, seed)
                # Seeds that lie together in their first holder lead there on their own.
                apart = (holder[i] != holder[j]) | (there[j] <= there[i]) | (there[j] > there[i] + 2 * FAR)
                i, j = i[apart], j[apart]
                key = np.concatenate([runs(w, size)[begin], mix(seed[i] * weights[0] + seed[j] * weights[1])])
                first, last = np.concatenate([begin, at[i]]), np.concatenate([begin + size - SEED_WORDS, at[j]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), batch.column(0).take(pa.array(w.doc[first] + chunk.first)),
                     pa.array(_places(chunk, w, first)), pa.array(_places(chunk, w, last))],
                    ["key", "doc_id", "place", "last"])
    return run


def _thinned(other: np.ndarray, place: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, ...]:
    """Matches by other document and place; of those at equal distance, one in ``STEP`` words and the ends."""
    x, shift = place >> 32, (place >> 32) - (there >> 32)
    order = np.lexsort((x, shift, other))
    other, place, there, x, shift = (v[order] for v in (other, place, there, x, shift))
    goes_on = (np.diff(other) == 0) & (np.diff(shift) == 0) & (np.diff(x) <= 2 * STEP)
    inner = np.zeros(len(x), bool)
    inner[1:-1] = goes_on[:-1] & goes_on[1:] & (np.diff(x // STEP)[:-1] == 0)
    other, place, there = other[~inner], place[~inner], there[~inner]
    order = np.lexsort((place, other))
    return other[order], place[order], there[order]


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: list[tuple] = []
        for doc, near, far in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            matches = [near.values.field(i).to_numpy(zero_copy_only=False) for i in range(3)]
            matches = [m[matches[0] != doc] for m in matches]
            if far.is_valid:
                far = [far.values.field(i).to_numpy(zero_copy_only=False) for i in range(5)]
                matches = [np.concatenate(m) for m in zip(matches, far[:3], [far[0], *far[3:]])]
            if not len(matches[0]):
                continue
            other, place, there = _thinned(*matches)
            for one in np.split(np.arange(len(other)), np.flatnonzero(np.diff(other)) + 1):
                if len(one) < 2 or (place[one[-1]] >> 32) - (place[one[0]] >> 32) < SPREAD:
                    continue
                x, y = place[one], there[one]
                for n, chain in enumerate(chains(x >> 32, y >> 32, SEED_WORDS, GAP_COST)):
                    if (x[chain[-1]] >> 32) - (x[chain[0]] >> 32) >= SPREAD:
                        rows.append((doc, int(other[one[0]]), n, (x[chain] & 0xFFFFFFFF).tolist(),
                                     (y[chain] & 0xFFFFFFFF).tolist()))
        columns = list(zip(*rows)) or [()] * 5
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32())]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         ["doc_id", "other_id", "chain", "here", "there"])


def _aligned(least_words: int, identity: float):
    names = ["doc_id", "start", "end", "other_id", "other_start", "other_end", "n_words", "identity"]
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, other, here, there, left, right in zip(*(batch.column(i) for i in range(6))):
                here, there = here.as_py(), there.as_py()
                a, b = max(0, here[0] - MARGIN), max(0, there[0] - MARGIN)
                anchors = [(i - a, j - b) for i, j in zip(here, there)]
                for s, e, s2, e2, n, share in passages(left.as_py() or "", right.as_py() or "", anchors, least_words, identity):
                    rows.append((doc.as_py(), s + a, e + a, other.as_py(), s2 + b, e2 + b, n, share))
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
    return run


def repeated_passages(docs: DataFrame, least_words: int = 50, identity: float = IDENTITY) -> DataFrame:
    """Passages of at least ``least_words`` words that an earlier document holds too.

    ``docs`` needs a bigint ``doc_id`` and a ``text``; other columns are ignored. Words lie between
    ASCII white space and are compared with A-Z lower-cased; ``identity`` is the share of words
    that must agree, in order, between both places. The document with the smallest id that holds
    a passage keeps it.

    Returns one row per passage and earlier document: ``doc_id``, ``start``, ``end`` (characters),
    ``other_id`` (always smaller), ``other_start``, ``other_end``, ``n_words`` and ``identity``.
    Passages of one document may overlap. Null, empty and short texts and rows without an id have
    none; of rows that share an id, one text is compared and the others are not reported against
    it. An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "passages")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    kind = "seed long, doc_id long, place long"
    first = (docs.mapInArrow(_first_seeds, kind)
             .groupBy("seed").agg(F.min("doc_id").alias("other_id"), F.max("doc_id").alias("end"), F.min_by("place", "doc_id").alias("there"))
             .where("other_id < end").drop("end"))
    first = scratch.keep(first)
    seeds = docs.mapInArrow(_recurring_seeds(Sieve(first, "seed", bits_per_key=8)), kind)
    near = scratch.keep(seeds.join(first, "seed").groupBy("doc_id").agg(
        F.collect_list(F.struct("other_id", "place", "there", "seed")).alias("near")))
    scratch.drop(first)

    keys = scratch.keep(docs.join(near, "doc_id").select("doc_id", "text", "near")
                        .mapInArrow(_long_keys(least_words), "key long, doc_id long, place long, last long"))
    first = (keys.groupBy("key").agg(F.min("doc_id").alias("other_id"), F.max("doc_id").alias("end"),
                                     F.min(F.struct("doc_id", "place", "last")).alias("m"))
             .where("other_id < end").select("key", "other_id", F.col("m.place").alias("there"), F.col("m.last").alias("last_there")))
    first = scratch.keep(first)
    far = (keys.join(first, "key").where("doc_id > other_id").groupBy("doc_id")
           .agg(F.collect_list(F.struct("other_id", "place", "there", "last", "last_there")).alias("far")))
    found = scratch.keep(near.join(far, "doc_id", "left").select("doc_id", "near", "far").mapInArrow(
        _chained, "doc_id long, other_id long, chain int, here array<int>, there array<int>"))
    scratch.drop(near, keys, first)

    # Both texts around a chain, cut out where the texts are, then brought together.
    key = ["doc_id", "other_id", "chain"]
    sides = found.select(*key, F.explode(F.array(
        F.struct(F.col("doc_id").alias("holder"), F.col("here").alias("at"), F.lit(True).alias("left")),
        F.struct(F.col("other_id").alias("holder"), F.col("there").alias("at"), F.lit(False).alias("left")))).alias("side"))
    sides = sides.select(*key, "side.*")
    begin = F.greatest(F.lit(0), F.element_at("at", 1) - MARGIN)
    texts = docs.withColumnRenamed("doc_id", "holder")
    cut = sides.join(texts, "holder").select(
        *key, "at", "left", F.substring("text", begin + 1, F.element_at("at", -1) + MARGIN - begin).alias("part"))

    def side(column: str, left: bool):
        return F.max(F.when(F.col("left") == left, F.col(column)))

    pairs = cut.groupBy(*key).agg(side("at", True).alias("here"), side("at", False).alias("there"),
                                  side("part", True).alias("x"), side("part", False).alias("y"))
    return pairs.drop("chain").mapInArrow(
        _aligned(least_words, identity),
        "doc_id long, start int, end int, other_id long, other_start int, other_end int, n_words int, identity double")


def without_passages(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with the passages ``found`` (doc_id, start, end) cut out of their texts.

    A column ``n_chars`` then counts the characters that are left. Other columns stay as they are,
    and documents without passages are unchanged.
    """
    @F.arrow_udf("string")
    def rest(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, cuts in zip(texts.to_pylist(), spans.to_pylist()):
            if text is not None and cuts:
                kept, at = [], 0
                for cut in sorted(cuts, key=lambda c: c["start"]):
                    kept.append(text[at:max(at, cut["start"])])
                    at = max(at, cut["end"])
                text = "".join([*kept, text[at:]])
            out.append(text)
        return pa.array(out, pa.string())

    # A later filter on the text would otherwise cut a second time, in a second Python worker for each task.
    rest = rest.asNondeterministic()
    spans = found.groupBy(F.col("doc_id").alias("_holder")).agg(F.collect_set(F.struct("start", "end")).alias("_spans"))
    cut = (docs.join(spans, docs["doc_id"] == F.col("_holder"), "left")
           .withColumn("text", F.when(F.col("_holder").isNull(), F.col("text")).otherwise(rest("text", "_spans"))))
    if "n_chars" in docs.columns:
        left = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(F.col("_holder").isNull(), F.col("n_chars")).otherwise(left))
    return cut.select(*docs.columns)


def document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of 50 words or more that several documents of the documents table share."""
    return repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))
