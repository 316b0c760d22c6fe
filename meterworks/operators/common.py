"""Small relational helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def zero():
    """A bigint 0, for filling empty aggregates."""
    return F.lit(0).cast("bigint")


def unique_events(events: DataFrame, *columns: str) -> DataFrame:
    """Usage events with exact copies removed (copies share their ``id``).

    Copies are equal in every column, so the rows are made distinct over ``id`` and the
    requested columns. Every kept column is then a grouping key, which lets Catalyst
    push later filters (time ranges, status) below the aggregate into the Parquet scan.
    Only these columns travel through the shuffle, and partial aggregation collapses
    copies inside each task first, so a large group of copies costs one row per task.
    """
    cols = list(dict.fromkeys(("id",) + columns)) if columns else events.columns
    return events.select(*cols).distinct()


def first_by(df: DataFrame, key: list[str], order: list[str], *, alias: str = "_first") -> DataFrame:
    """The row with the smallest ``order`` per ``key``, via a grouped ``min`` of a struct.

    A grouped aggregate (partial, then final) instead of a window keeps a hot key from
    landing whole in one task.
    """
    others = [c for c in df.columns if c not in key]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in others])
    agg = df.groupBy(*key).agg(F.min(packed).alias(alias))
    return agg.select(*key, *[F.col(f"{alias}._v_{c}").alias(c) for c in others])


def last_by(df: DataFrame, key: list[str], order: list[str], *, alias: str = "_last") -> DataFrame:
    """The row with the largest ``order`` per ``key``."""
    others = [c for c in df.columns if c not in key]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in others])
    agg = df.groupBy(*key).agg(F.max(packed).alias(alias))
    return agg.select(*key, *[F.col(f"{alias}._v_{c}").alias(c) for c in others])


def rank_within(df: DataFrame, key: list[str], order: list, k: int | None = None,
                name: str = "rank") -> DataFrame:
    """1-based ``row_number`` per key; with ``k`` only ranks 1..k are kept.

    With a ``k``, Spark inserts a partial group limit before the shuffle, so a hot key
    sends at most ``k`` rows per task.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    out = df.withColumn(name, F.row_number().over(w))
    return out.filter(F.col(name) <= k) if k is not None else out


def with_position(df: DataFrame, order: list, keep) -> DataFrame:
    """``df`` with ``position``, its 0-based place in the whole table's ``order``.

    Each sorted partition numbers its own rows, and the sizes of the partitions before it give
    the rest; only these sizes, one row per partition, meet in one task. ``keep`` writes a table, so
    that rows keep their partition numbers.
    """
    numbered = keep(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    sizes = numbered.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), zero()).alias("_start"))
    return (numbered.withColumn("_part", part).join(starts, "_part")
            .withColumn("position", F.col("_start") + F.col("_at").bitwiseAND((1 << 33) - 1)).drop("_at", "_part", "_start"))
