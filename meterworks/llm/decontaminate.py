"""Benchmark passages inside training documents, found by winnowing.

Every ten words in a row contain six runs of five words; the run with the least hash stands for
them. Both sides choose alike, so a shared passage of ten words always shares a chosen run. Runs
are joined, and each hit is extended to its full window in the document's own text.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.llm.expressions import ascii_lower, let, positions
from meterworks.llm.scratch import Scratch

WINDOW_WORDS, RUN_WORDS = 10, 5
RUNS_IN_WINDOW = WINDOW_WORDS - RUN_WORDS + 1
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_list(text: Column) -> Column:
    """Words of digits, a-z and non-ASCII characters, A-Z lower-cased; none for a null text."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NO_WORD), "")


def _hash(x: Column, y: Column) -> Column:
    return F.xxhash64(x, y)


def _least(x: Column, y: Column) -> Column:
    return F.least(x, y)


def _with_later(values: Column, steps: int, merge: Callable[[Column, Column], Column]) -> Column:
    """Each value merged with the one ``steps`` places on, or with null past the end."""
    return F.zip_with(values, F.slice(values, steps + 1, F.size(values)), merge)


def _first(values: Column, n: Column) -> Column:
    return F.slice(values, 1, F.greatest(n, F.lit(0)))


def run_hashes(words: Column) -> Column:
    """The hash of the five words from each place on, put together from hashes of pairs."""
    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda one:
               let(_with_later(one, 1, _hash), lambda two:
                   let(_with_later(two, 2, _hash), lambda four:
                       _first(F.zip_with(four, F.slice(one, RUN_WORDS, F.size(one)), _hash),
                              F.size(one) - RUN_WORDS + 1))))


def least_runs(words: Column) -> Column:
    """The distinct least hashes of all windows of six runs, which are ten words each."""
    return let(run_hashes(words), lambda runs:
               let(_with_later(runs, 1, _least), lambda two:
                   let(_with_later(two, 2, _least), lambda four:
                       F.array_distinct(_first(_with_later(four, 2, _least), F.size(runs) - RUNS_IN_WINDOW + 1)))))


def chosen_runs(words: Column) -> Column:
    """For each window of the text, by its place: where its least run begins, and the run's hash."""
    def choice(runs: Column) -> Column:
        return F.transform(positions(F.size(runs) - RUNS_IN_WINDOW + 1), lambda i: let(
            F.slice(runs, i, RUNS_IN_WINDOW),
            lambda near: let(F.array_min(near), lambda least: F.struct(
                (i + F.array_position(near, least) - 1).cast("int").alias("at"), least.alias("run")))))
    return let(run_hashes(words), choice)


def _item_windows(items: DataFrame, short_items: bool) -> DataFrame:
    """One row per window of each item: how to find it (run, lead, span) and its own hash."""
    items = items.select(F.col("item_id"), word_list(F.col("text")).alias("words")).where(F.size("words") > 0)
    whole = (items.where(F.size("words") >= WINDOW_WORDS)
             .select("item_id", "words", F.posexplode(chosen_runs(F.col("words"))).alias("i", "chosen"))
             .select("item_id", F.col("chosen.run").alias("run"), (F.col("chosen.at") - F.col("i") - 1).alias("lead"),
                     F.lit(WINDOW_WORDS).alias("span"),
                     F.xxhash64(F.lit(1), F.slice("words", F.col("i") + 1, WINDOW_WORDS)).alias("window")))
    if not short_items:
        return whole.distinct()
    short = (items.where(F.size("words") < WINDOW_WORDS)
             .select("item_id", F.xxhash64(F.lit(2), "words").alias("run"), F.lit(0).alias("lead"),
                     F.size("words").alias("span"), F.xxhash64(F.lit(1), "words").alias("window")))
    return whole.unionByName(short).distinct()


def _covered(found: Column) -> Column:
    """How many words lie in any of the hits, which may overlap."""
    nothing = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))

    def add(so_far: Column, hit: Column) -> Column:
        end = F.greatest(so_far["end"], hit["start"] + hit["span"] - 1)
        fresh = end - F.greatest(so_far["end"], hit["start"] - 1)
        return F.struct((so_far["n"] + F.greatest(fresh, F.lit(0))).alias("n"), end.alias("end"))
    return F.aggregate(F.array_sort(found), nothing, add, lambda total: total["n"])


def benchmark_hits(docs: DataFrame, items: DataFrame, short_items: bool = True) -> DataFrame:
    """Which words of each document lie in passages of the benchmark ``items``, and in which items.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other columns are
    ignored. A passage is ten consecutive words of an item. An item of fewer words is one passage
    as a whole, unless ``short_items`` is false, which leaves such items out.

    Returns one row per document row: ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence
    of a passage) and ``items`` (distinct item ids, ascending as text). Null and empty texts have no
    words and no hits, items without words or without an id are never found, and repeated rows on
    either side change nothing. An empty table on either side gives no hits.
    """
    scratch = Scratch(docs.sparkSession, "benchmark-hits")
    index = scratch.keep(_item_windows(items.where("item_id is not null"), short_items))
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))

    words = F.col("words")
    spans = [r["span"] for r in index.where(F.col("span") < WINDOW_WORDS).select("span").distinct().collect()]

    def short_runs(worded: DataFrame) -> list[DataFrame]:
        """Items too short for a window are looked up whole, at every place; at most nine lengths."""
        return [worded.select("row", F.posexplode(F.transform(
            positions(F.size(words) - span + 1), lambda i: F.xxhash64(F.lit(2), F.slice(words, i, span)))).alias("at", "run"))
            .select("row", (F.col("at") + 1).alias("at"), "run") for span in spans]

    # Most documents share no run with any item, and need no places.
    worded = docs.select("row", word_list(F.col("text")).alias("words"))
    values = [worded.select("row", F.explode(least_runs(words)).alias("run")), *(r.drop("at") for r in short_runs(worded))]
    touched = scratch.keep(reduce(DataFrame.unionByName, values)
                           .join(index.select("run").distinct(), "run", "left_semi").select("row").distinct())

    # From here on only the texts of touched documents are read.
    texts = scratch.keep(docs.join(touched, "row", "left_semi").select("row", "text"))
    worded = texts.select("row", word_list(F.col("text")).alias("words"))
    places = worded.select("row", F.explode(F.array_distinct(chosen_runs(words))).alias("r")).select("row", "r.at", "r.run")
    runs = reduce(DataFrame.unionByName, [places, *short_runs(worded)])
    start = F.col("at") - F.col("lead")
    hits = (runs.join(index, "run").where(start >= 1)
            .groupBy("row").agg(F.collect_set(F.struct(start.alias("start"), "span", "window", "item_id")).alias("hits")))
    hits = scratch.keep(hits)

    # A hit counts if the whole window stands in the document's text.
    # Copies make both tables look small on disk, so neither is broadcast.
    joined = texts.join(hits.hint("merge"), "row").select("row", word_list(F.col("text")).alias("words"), "hits")
    same = F.filter("hits", lambda h: F.xxhash64(F.lit(1), F.slice(F.col("words"), h["start"], h["span"])) == h["window"])
    names = F.transform(F.col("found"), lambda h: h["item_id"].cast("string"))
    found = scratch.keep(joined.select("row", F.explode(F.array(same)).alias("found"))
                         .select("row", _covered(F.col("found")).alias("n_hit"), F.array_sort(F.array_distinct(names)).alias("items"))
                         .dropDuplicates(["row"]))

    # All documents meet the hits as ids and numbers, without their texts.
    counted = docs.select("doc_id", "row", F.size(word_list(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages in the documents table, with a digest of the items found."""
    hits = benchmark_hits(*(spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "benchmark")))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))
