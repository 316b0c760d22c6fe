"""URL filtering by host and path rules, and by character language models beyond them.

URLs that the rules allow or block train two smoothed Markov models of variable order. A URL
that no rule fits is judged by the difference of its log-likelihoods, per character, against a
threshold that is calibrated on the ruled URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.llm.expressions import ascii_lower, positions
from meterworks.llm.scratch import Scratch

ORDER = 5              # longest run of characters counted: four predict the fifth
SMOOTHING = 2.0        # weight of the next shorter context, in observations
SYMBOLS = 256          # size of the alphabet behind the shortest context
BEGIN, END = "\x02", "\x03"


class Rule(NamedTuple):
    """``site`` is a host and the beginning of a path, such as ``example.org/en/``."""
    site: str
    allow: bool


#: Which parts of the crawl are wanted and which are not.
SITE_RULES = (Rule("org/", True), Rule("example.org/es/", False), Rule("example.org/en/1", False),
              Rule("com/fr/", True), Rule("com/de/", False))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty where ``://`` is missing."""
    parts = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 2)


def _whole(url: Column) -> Column:
    """The URL with its scheme and host lower-cased (A-Z); empty for a null one."""
    url = F.coalesce(url, F.lit(""))
    site = F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*", 0)
    return F.concat(ascii_lower(site), F.substr(url, F.char_length(site) + 1))


def _fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits the host, or a domain above it, and begins the path."""
    fitted = F.lit(None).cast("struct<site:string,allow:boolean>")
    for rule in sorted(rules, key=lambda r: len(r.site)):
        domain, slash, rest = rule.site.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        fitted = F.when(fits, F.struct(F.lit(rule.site).alias("site"), F.lit(rule.allow).alias("allow"))).otherwise(fitted)
    return fitted


def _runs(text: Column) -> Column:
    """Every run of ``ORDER`` characters, with the text's beginning and end marked."""
    marked = F.concat(F.array_repeat(F.lit(BEGIN), ORDER - 1), F.split(text, ""), F.array(F.lit(END)))
    return F.transform(positions(F.char_length(text) + 1), lambda i: F.array_join(F.slice(marked, i, ORDER), ""))


def _language_models(runs: DataFrame) -> DataFrame:
    """``gain`` of each run: how much likelier its last character is in allowed than in blocked URLs.

    ``runs`` has a row per run with its counts ``allowed`` and ``blocked``. A context that was
    seen rarely leans on the context that is one character shorter.
    """
    sums = [F.sum(c).alias(c) for c in ("allowed", "blocked")]
    shorter = None
    for size in range(1, ORDER + 1):
        level = runs.groupBy(F.substring("run", ORDER - size + 1, size).alias("tail")).agg(*sums)
        level = level.withColumn("context", F.substring("tail", 1, size - 1))
        contexts = level.groupBy("context").agg(F.sum("allowed").alias("all_allowed"), F.sum("blocked").alias("all_blocked"))
        level = level.join(contexts, "context")
        if shorter is None:
            before = [F.lit(1 / SYMBOLS)] * 2
        else:
            level = level.withColumn("next", F.substring("tail", 2, size - 1)).join(shorter, "next")
            before = [F.col("p_allowed"), F.col("p_blocked")]
        p = [(F.col(c) + SMOOTHING * b) / (F.col("all_" + c) + SMOOTHING) for c, b in zip(("allowed", "blocked"), before)]
        shorter = level.select(F.col("tail").alias("next"), p[0].alias("p_allowed"), p[1].alias("p_blocked"))
    return shorter.select(F.col("next").alias("run"), (F.ln("p_allowed") - F.ln("p_blocked")).alias("gain"))


def filter_urls(pages: DataFrame, rules: Sequence[Rule] = SITE_RULES) -> DataFrame:
    """A verdict on every URL: allow or block.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored. A rule fits its host and all
    hosts below it if the path begins with the rule's; the longest fitting rule decides.

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule`` (null if none fits),
    ``verdict`` and ``score`` (the models' difference per character, positive for URLs like the
    allowed ones). The models read the whole URL, query string and fragment included. A null URL, or
    one without ``://``, has an empty host and path; the models judge its text like any other. Without ruled URLs on both sides the threshold is 0. Repeated rows
    get equal verdicts. An empty table gives an empty result.
    """
    scratch = Scratch(pages.sparkSession, "urls")
    host, path = host_and_path(F.col("url"))
    sites = pages.select("page_id", host.alias("host"), path.alias("path"), _whole(F.col("url")).alias("address"))
    sites = sites.withColumn("rule", _fitting_rule(F.col("host"), F.col("path"), rules))
    sites = sites.select("page_id", "host", "path", F.col("rule.site").alias("rule"), F.col("rule.allow").alias("allow"),
                         "address")

    # Equal addresses are scored once and count as often as they occur.
    addresses = scratch.keep(sites.groupBy("address").agg(
        F.count(F.when(F.col("allow"), 1)).alias("allowed"), F.count(F.when(~F.col("allow"), 1)).alias("blocked")))
    runs = addresses.select("address", "allowed", "blocked", F.explode(_runs(F.col("address"))).alias("run"))
    counts = scratch.keep(runs.groupBy("run").agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked")))
    models = scratch.keep(_language_models(counts))
    scores = scratch.keep(runs.select("address", "allowed", "blocked", "run").join(models, "run")
                          .groupBy("address").agg(F.avg("gain").alias("score"), F.first("allowed").alias("allowed"),
                                                  F.first("blocked").alias("blocked")))
    threshold = _threshold(scores)
    judged = sites.join(scores.select("address", "score"), "address")
    allow = F.coalesce("allow", F.col("score") >= threshold)
    return judged.select("page_id", "host", "path", "rule", F.when(allow, "allow").otherwise("block").alias("verdict"), "score")


def _threshold(scores: DataFrame) -> float:
    """The score as many deviations below the mean of allowed URLs as above that of blocked ones."""
    def moments(weight: str) -> list[Column]:
        n = F.sum(weight)
        mean = F.sum(F.col("score") * F.col(weight)) / F.nullif(n, F.lit(0))
        square = F.sum(F.col("score") ** 2 * F.col(weight)) / F.nullif(n, F.lit(0))
        return [mean, F.sqrt(F.greatest(square - mean * mean, F.lit(1e-12)))]
    up, up_width, down, down_width = scores.agg(*moments("allowed"), *moments("blocked")).first()
    return 0.0 if up is None or down is None else (up * down_width + down * up_width) / (up_width + down_width)


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Verdicts on every URL of the pages table under the site rules."""
    return filter_urls(spark.read.parquet(f"{tables}/pages.parquet"))
