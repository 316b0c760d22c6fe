"""Operator reports over the whole customer base.

Paged lists take the first page by a descending ``(time, id)`` key with a global top-k
(``orderBy().limit()``, planned as a bounded sort) and report the total as a scalar
subquery, never a cross join.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterworks.functions.money import pct_change
from meterworks.functions.time import instant, month_start, add_months
from meterworks.operators.common import unique_events, with_position, zero



def first_page(df: DataFrame, order: list, limit: int, after: tuple | None = None,
               keys: tuple[str, str] | None = None) -> DataFrame:
    """Top ``limit`` rows in ``order`` with a 1-based ``rank``.

    With a cursor ``after = (time, id)`` and its ``keys`` column names, only rows
    strictly below the cursor in ``(time, id)`` order are paged (keyset paging; the
    next page's cursor is the last row's pair).
    """
    if after is not None:
        ts, tie = keys
        at = F.lit(instant(after[0]))
        df = df.filter((F.col(ts) < at) | ((F.col(ts) == at) & (F.col(tie) < F.lit(after[1]))))
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def count_of(df: DataFrame):
    return df.select(F.count("*")).scalar()


def list_customers(customers: DataFrame, limit: int = 100, after: tuple | None = None) -> DataFrame:
    """A page of customers, newest sign-ups first, with the total count."""
    order = [F.col("created_at").desc(), F.col("id").desc()]
    p = first_page(customers, order, limit, after, ("created_at", "id"))
    return p.select("rank", "id", "name", "email", "created_at",
                    count_of(customers).alias("total"))


def invoice_lines(lines: DataFrame, invoice_id) -> DataFrame:
    """The line items of one invoice, any status, with their position by line id; an unknown id gives none."""
    place = F.row_number().over(Window.partitionBy("invoice_id").orderBy("id")).cast("int")
    return lines.filter(F.col("invoice_id") == invoice_id).select(
        place.alias("position"), "id", "description", "units", "unit_price_minor", "total_minor", "overridden_at")


def search_customers(customers: DataFrame, text: str) -> DataFrame:
    """Literal, case-insensitive substring match on name or email."""
    needle = F.lower(F.lit(text))
    hit = F.contains(F.lower("name"), needle) | F.contains(F.lower("email"), needle)
    return customers.filter(hit).select("id", "name", "email")


def customer_detail(customers: DataFrame, invoices: DataFrame, credits: DataFrame) -> DataFrame:
    """Each customer with its invoices (newest period first) and credits (newest first)."""
    inv = (invoices.groupBy("customer_id")
           .agg(F.sort_array(F.collect_list(F.struct("period_start", "id", "status", "total_minor")),
                             asc=False).alias("_i"))
           .select(F.col("customer_id").alias("id"),
                   F.transform("_i", lambda x: F.struct(x["id"].alias("id"),
                                                        x["period_start"].alias("period_start"),
                                                        x["status"].alias("status"),
                                                        x["total_minor"].alias("total_minor")))
                   .alias("invoices")))
    cr = (credits.groupBy("customer_id")
          .agg(F.sort_array(F.collect_list(F.struct("created_at", "idempotency_key", "amount_minor",
                                                    "reason")), asc=False).alias("_c"))
          .select(F.col("customer_id").alias("id"),
                  F.transform("_c", lambda x: F.struct(
                      x["idempotency_key"].alias("idempotency_key"),
                      x["amount_minor"].alias("amount_minor"), x["reason"].alias("reason"),
                      x["created_at"].alias("created_at"))).alias("credits")))
    e_inv = F.array().cast("array<struct<id:string,period_start:timestamp,status:string,"
                           "total_minor:bigint>>")
    e_cr = F.array().cast("array<struct<idempotency_key:string,amount_minor:bigint,"
                          "reason:string,created_at:timestamp>>")
    return (customers.join(inv, "id", "left").join(cr, "id", "left")
            .select("id", "name", "email", "created_at",
                    F.coalesce("invoices", e_inv).alias("invoices"),
                    F.coalesce("credits", e_cr).alias("credits")))


def customer_balances(customers: DataFrame, invoices: DataFrame, credits: DataFrame) -> DataFrame:
    """Lifetime billed, open balance (not paid) and number of credits; credits never
    reduce either amount."""
    b = (invoices.groupBy("customer_id")
         .agg(F.sum("total_minor").alias("billed_minor"),
              F.sum(F.when(F.col("status") != "paid", F.col("total_minor"))).alias("open_minor")))
    c = credits.groupBy("customer_id").agg(F.count("*").alias("credits"))
    return (customers.select(F.col("id").alias("customer_id"))
            .join(b, "customer_id", "left").join(c, "customer_id", "left")
            .select("customer_id", *[F.coalesce(x, zero()).alias(x)
                                     for x in ("billed_minor", "open_minor", "credits")]))


def customer_usage_30d(customers: DataFrame, events: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per customer and each of the ``days`` UTC dates ending today: units (late
    included, ``timestamp >= as_of - days``), zero-filled; total; rounded 7-day mean."""
    t = instant(as_of)
    today = t.date()
    first = today - timedelta(days=days - 1)
    e = unique_events(events, "customer_id", "timestamp", "units").filter(
        (F.col("timestamp") >= F.lit(t - timedelta(days=days)))
        & (F.to_date("timestamp") >= F.lit(first)) & (F.to_date("timestamp") <= F.lit(today)))
    daily = e.groupBy("customer_id", F.to_date("timestamp").alias("day")).agg(
        F.sum("units").alias("units"))
    grid = customers.select(F.col("id").alias("customer_id"),
                            F.explode(F.sequence(F.lit(first), F.lit(today))).alias("day"))
    j = grid.join(daily, ["customer_id", "day"], "left").withColumn(
        "units", F.coalesce("units", zero()))
    w = Window.partitionBy("customer_id")
    last7 = F.sum(F.when(F.col("day") > F.lit(today - timedelta(days=7)), F.col("units"))).over(w)
    avg = F.round(last7.cast("decimal(38,0)") / F.lit(7), 0).cast("bigint")
    return j.select("customer_id", "day", "units", F.sum("units").over(w).alias("total_30d"),
                    avg.alias("avg_7d"))


def overview(customers: DataFrame, invoices: DataFrame, flags: DataFrame, as_of,
             days: int = 30) -> DataFrame:
    """Eight KPIs and three percentage changes in one row, from one aggregate per table."""
    t = instant(as_of)
    d = timedelta(days=max(days, 1))
    c = customers.select(F.count("*").alias("customers"),
                         F.count_if(F.col("created_at") < F.lit(t - d)).alias("prev_customers"))
    paid = F.col("status") == "paid"
    pe = F.col("period_end")
    i = invoices.select(
        F.coalesce(F.sum(F.when(paid & (pe >= F.lit(t - d)), F.col("total_minor"))), zero())
        .alias("revenue_minor"),
        F.coalesce(F.sum(F.when(paid & (pe >= F.lit(t - 2 * d)) & (pe < F.lit(t - d)),
                                F.col("total_minor"))), zero()).alias("prev_revenue_minor"),
        F.count_if(F.col("status").isin("draft", "issued")).alias("open_invoices"))
    open_ = F.col("resolved_at").isNull()
    fa = F.col("flagged_at")
    f = flags.select(
        F.count_if(open_ & (fa >= F.lit(t - d))).alias("active_anomalies"),
        F.count_if(open_ & (fa >= F.lit(t - 2 * d)) & (fa < F.lit(t - d))).alias("prev_active_anomalies"),
        F.count_if(open_).alias("total_open_anomalies"))
    spark = customers.sparkSession
    row = spark.range(1).select(
        *[df.select(col).scalar().alias(col) for df, cols in
          ((c, c.columns), (i, i.columns), (f, f.columns)) for col in cols])
    return row.select("*",
                      pct_change(F.col("customers"), F.col("prev_customers")).alias("customers_change_pct"),
                      pct_change(F.col("revenue_minor"), F.col("prev_revenue_minor")).alias("revenue_change_pct"),
                      pct_change(F.col("active_anomalies"), F.col("prev_active_anomalies"))
                      .alias("anomalies_change_pct"))


def revenue_daily(invoices: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Paid totals by UTC date of period_end over the ``days`` dates ending today, zero-filled."""
    t = instant(as_of)
    today = t.date()
    first = today - timedelta(days=days - 1)
    g = (invoices.filter((F.col("status") == "paid") & (F.col("period_end") >= F.lit(t - timedelta(days=days))))
         .groupBy(F.to_date("period_end").alias("day")).agg(F.sum("total_minor").alias("revenue_minor")))
    spine = date_spine(invoices, first, today)
    j = spine.join(g, "day", "left").withColumn("revenue_minor", F.coalesce("revenue_minor", zero()))
    yesterday = F.max(F.when(F.col("day") == F.lit(today - timedelta(days=1)), F.col("revenue_minor"))) \
        .over(Window.partitionBy())
    return j.select("day", "revenue_minor", F.coalesce(yesterday, zero()).alias("yesterday_minor"))


def date_spine(df: DataFrame, first, last) -> DataFrame:
    """A one-column ``day`` frame from ``first`` to ``last`` inclusive."""
    return df.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))


def events_by_hour(events: DataFrame, as_of) -> DataFrame:
    """Events since UTC midnight by hour of day ("00".."23"), zero-filled, with the
    earliest peak hour (null when all are 0). Later days fold into their hour."""
    t = instant(as_of)
    midnight = t.replace(hour=0, minute=0, second=0, microsecond=0)
    e = unique_events(events, "timestamp").filter(F.col("timestamp") >= F.lit(midnight))
    g = e.groupBy(F.hour("timestamp").alias("h")).agg(F.count("*").alias("events"))
    spine = events.sparkSession.range(24).select(F.col("id").cast("int").alias("h"))
    j = spine.join(g, "h", "left").withColumn("events", F.coalesce("events", zero()))
    best = F.min(F.struct((-F.col("events")).alias("n"), F.col("h"))).over(Window.partitionBy())
    peak = F.when(best["n"] < 0, F.lpad(best["h"].cast("string"), 2, "0"))
    return j.select(F.lpad(F.col("h").cast("string"), 2, "0").alias("hour"), "events",
                    peak.alias("peak_hour"))


def list_all_invoices(invoices: DataFrame, customers: DataFrame, limit: int = 100,
                      after: tuple | None = None) -> DataFrame:
    """A page of invoices of known customers, newest first, with names and the total."""
    names = customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"))
    known = invoices.join(names.select("customer_id"), "customer_id", "left_semi")
    p = first_page(known, [F.col("created_at").desc(), F.col("id").desc()], limit, after,
                   ("created_at", "id"))
    return p.join(names, "customer_id", "inner").select(
        "rank", "id", "customer_id", "customer_name", "period_start", "status", "total_minor",
        "created_at", count_of(known).alias("total"))


def list_all_credits(credits: DataFrame, customers: DataFrame, limit: int = 100,
                     after: tuple | None = None) -> DataFrame:
    """A page of credits, newest first (creating request's seq breaks ties), with names."""
    names = customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"))
    known = credits.join(names.select("customer_id"), "customer_id", "left_semi")
    p = first_page(known, [F.col("created_at").desc(), F.col("seq").desc()], limit, after,
                   ("created_at", "seq"))
    return p.join(names, "customer_id", "inner").select(
        "rank", "idempotency_key", "customer_id", "customer_name", "amount_minor", "reason",
        "created_by", "created_at", count_of(known).alias("total"))


def list_anomalies(flags: DataFrame, customers: DataFrame, limit: int = 100,
                   after: tuple | None = None) -> DataFrame:
    """A page of all flags, newest first, with names; the total counts open flags only."""
    names = customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"))
    known = flags.join(names.select("customer_id"), "customer_id", "left_semi")
    p = first_page(known, [F.col("flagged_at").desc(), F.col("id").desc()], limit, after,
                   ("flagged_at", "id"))
    open_total = known.select(F.count_if(F.col("resolved_at").isNull())).scalar()
    return p.join(names, "customer_id", "inner").select(
        "rank", "id", "customer_id", "customer_name", "signal_type", "value", "threshold",
        "flagged_at", "resolved_at", open_total.alias("open_total"))


def signup_curve(customers: DataFrame, as_of, weeks: int = 12) -> DataFrame:
    """Sign-ups per rolling week (week 0 oldest) and their running sum."""
    t = instant(as_of)
    week_us = 7 * 24 * 3600 * 1_000_000
    ago = F.floor((F.unix_micros(F.lit(t)) - F.unix_micros("created_at")) / week_us)
    g = (customers.select(ago.alias("ago")).filter((F.col("ago") >= 0) & (F.col("ago") < weeks))
         .groupBy((F.lit(weeks - 1) - F.col("ago")).cast("int").alias("week"))
         .agg(F.count("*").alias("signups")))
    spine = customers.sparkSession.range(weeks).select(F.col("id").cast("int").alias("week"))
    j = spine.join(g, "week", "left").withColumn("signups", F.coalesce("signups", zero()))
    run = F.sum("signups").over(Window.orderBy("week").rowsBetween(Window.unboundedPreceding, 0))
    return j.select("week", "signups", run.alias("cumulative"))


def new_customers_this_month(customers: DataFrame, as_of) -> DataFrame:
    start = month_start(as_of)
    end = add_months(start, 1)
    return customers.select(F.count_if((F.col("created_at") >= F.lit(start))
                                       & (F.col("created_at") < F.lit(end))).alias("new_customers"))


# -- every page of the lists -----------------------------------------------------------------
def list_entries(customers: DataFrame, invoices: DataFrame, credits: DataFrame, flags: DataFrame) -> DataFrame:
    """Entries of the four lists: list, item_id, sorted_at, and number, a credit's request number.

    A list is ordered by sorted_at, number and item_id, all descending.
    """
    known = customers.select(F.col("id").alias("customer_id"))
    none = F.lit(None).cast("long")

    def entries(name: str, df: DataFrame, item, at: str, number=none) -> DataFrame:
        return df.select(F.lit(name).alias("list"), item.alias("item_id"), F.col(at).alias("sorted_at"), number.alias("number"))
    return (entries("customers", customers, F.col("id"), "created_at")
            .unionByName(entries("invoices", invoices.join(known, "customer_id", "left_semi"), F.col("id"), "created_at"))
            .unionByName(entries("credits", credits.join(known, "customer_id", "left_semi"), F.col("seq").cast("string"), "created_at", F.col("seq")))
            .unionByName(entries("anomalies", flags.join(known, "customer_id", "left_semi"), F.col("id"), "flagged_at")))


def newest_first() -> list:
    return [F.desc(c) for c in ("sorted_at", "number", "item_id")]


def list_pages(entries: DataFrame, size: int, keep) -> DataFrame:
    """All entries with their page and rank; ``has_next`` is true on full pages."""
    placed = with_position(entries, ["list", *newest_first()], keep)
    lists = placed.groupBy("list").agg(F.min("position").alias("first"), F.count("*").alias("n"))
    place = F.col("position") - F.col("first")
    page = F.floor(place / size) + 1
    return placed.join(lists, "list").select("list", page.alias("page"), (place % size + 1).cast("int").alias("rank"), "item_id", "sorted_at",
                                            (page * size <= F.col("n")).alias("has_next"))


def list_page(entries: DataFrame, name: str, size: int, after: tuple | None = None) -> DataFrame:
    """One page of one list: the entries right after ``after``, the (sorted_at, item_id) of the last one seen."""
    rows = entries.filter(F.col("list") == name)
    if after is not None:
        at, item = F.lit(instant(after[0])), after[1]
        below = F.col("number") < int(item) if name == "credits" else F.col("item_id") < item
        rows = rows.filter((F.col("sorted_at") < at) | ((F.col("sorted_at") == at) & below))
    top = rows.orderBy(*newest_first()).limit(size)
    return top.select("list", F.row_number().over(Window.orderBy(*newest_first())).cast("int").alias("rank"), "item_id", "sorted_at",
                      (F.count("*").over(Window.partitionBy("list")) == size).alias("has_next"))


# -- one tenant, one invoice ---------------------------------------------------------------------
def tenant_records(customer_id, events: DataFrame, invoices: DataFrame, lines: DataFrame, record_id: str | None = None) -> DataFrame:
    """All records of one tenant, or the one with ``record_id``: kind, id, invoice_id, status, units, total_minor.

    Invoice lines belong to the invoice's customer. The tenant's id and the record's id are compared in
    the scans. Another tenant's record is not found, just like an unknown one.
    """
    none = F.lit(None)
    own = invoices.filter(F.col("customer_id") == customer_id)
    parts = [unique_events(events, "customer_id", "status", "units").filter(F.col("customer_id") == customer_id)
             .select(F.lit("event").alias("kind"), "id", none.cast("string").alias("invoice_id"), "status", "units", none.cast("long").alias("total_minor")),
             own.select(F.lit("invoice").alias("kind"), "id", none.cast("string").alias("invoice_id"), "status", none.cast("long").alias("units"), "total_minor"),
             lines.join(own.select(F.col("id").alias("invoice_id")), "invoice_id", "left_semi")
             .select(F.lit("line").alias("kind"), "id", "invoice_id", none.cast("string").alias("status"), "units", "total_minor")]
    if record_id is not None:
        parts = [p.filter(F.col("id") == record_id) for p in parts]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
