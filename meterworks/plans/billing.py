"""Billing jobs and reports: windows, plans, rating, invoices, reconciliation."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.functions.time import add_months, billing_months, instant, previous_month
from meterworks.operators import anomalies, metering, rating, reconcile
from meterworks.plans import settings as S
from meterworks.sources.store import Store
from meterworks.sources.tables import TableFolder
from meterworks.sources.tiers import parse_price_tiers as decode_tiers


def _store(spark: SparkSession, store: Store | None) -> Store:
    return store if store is not None else Store(spark)


def commit_key(*parts) -> str:
    """A short deterministic key for a job's commit, from its run parameters."""
    return hashlib.sha256("|".join(str(p) for p in parts).encode()).hexdigest()[:16]


def current_invoices(t: TableFolder, store: Store,
                     exclude_commit: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Invoices and line items as stored: the input tables plus invoices the jobs wrote,
    with the latest status, total and line overrides applied. ``exclude_commit`` leaves
    out the changes of a commit that is being rewritten."""
    x = exclude_commit
    inv = t.invoices.unionByName(store.read("invoices", exclude_commit=x))
    lines = (t.invoice_line_items.withColumn("tier_index", F.lit(None).cast("int"))
             .unionByName(store.read("invoice_line_items", exclude_commit=x)))
    status = store.read("invoice_status_changes", exclude_commit=x)
    if store.has("invoice_status_changes"):
        if store.has("withdrawn_status_changes"):
            status = status.join(store.read("withdrawn_status_changes"), ["invoice_id", "seq"], "left_anti")
        last = (status.groupBy("invoice_id").agg(F.max(F.struct("seq", "status")).alias("_s"))
                .select(F.col("invoice_id").alias("id"), F.col("_s.status").alias("_new_status")))
        inv = (inv.join(last, "id", "left")
               .withColumn("status", F.coalesce("_new_status", "status")).drop("_new_status"))
    if store.has("invoice_total_changes"):
        tot = (store.read("invoice_total_changes", exclude_commit=x).groupBy("invoice_id")
               .agg(F.max(F.struct("seq", "new_total")).alias("_t"))
               .select(F.col("invoice_id").alias("id"), F.col("_t.new_total").alias("_new_total")))
        inv = (inv.join(tot, "id", "left")
               .withColumn("total_minor", F.coalesce("_new_total", "total_minor")).drop("_new_total"))
    if store.has("line_overrides"):
        ov = (store.read("line_overrides", exclude_commit=x).groupBy("item_id")
              .agg(F.max(F.struct("seq", "total_minor", "overridden_at")).alias("_o"))
              .select(F.col("item_id").alias("id"), F.col("_o.total_minor").alias("_nt"),
                      F.col("_o.overridden_at").alias("_na")))
        lines = (lines.join(ov, "id", "left")
                 .withColumn("total_minor", F.coalesce("_nt", "total_minor"))
                 .withColumn("overridden_at", F.coalesce("_na", "overridden_at")).drop("_nt", "_na"))
    return inv, lines


def stored_events(store: Store, exclude_commit: str | None = None) -> DataFrame:
    """Events in the store, without those that an event of an earlier batch has replaced."""
    events = store.read("usage_events", exclude_commit=exclude_commit)
    if store.has("superseded_events"):
        gone = store.read("superseded_events", exclude_commit=exclude_commit)
        events = events.join(gone, ["request_id", "batch_id"], "left_anti")
    return events


def current_events(t: TableFolder, store: Store, exclude_commit: str | None = None) -> DataFrame:
    """Usage events: the input history plus events the ingest jobs stored."""
    stored = stored_events(store, exclude_commit).drop("event_month", "batch_id")
    return t.usage_events.unionByName(stored)


def current_flags(t: TableFolder, store: Store, exclude_commit: str | None = None) -> DataFrame:
    """Anomaly flags: the input table plus flags the jobs appended."""
    return t.anomaly_flags.unionByName(store.read("anomaly_flags", exclude_commit=exclude_commit))


# -- reports without writes ---------------------------------------------------------------
def parse_price_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every plan's tier list decoded into ordered typed tiers."""
    return decode_tiers(TableFolder(spark, tables_dir).price_plans)


def _billing_periods(t: TableFolder, first: str, last: str) -> DataFrame:
    return rating.month_periods(t.customers, billing_months(first, last))


def plan_as_of(spark: SparkSession, tables_dir: str, first_month: str = S.FIRST_BILLING_MONTH,
               last_month: str = S.LAST_BILLING_MONTH) -> DataFrame:
    """Each customer's plan at the start of each billing month."""
    t = TableFolder(spark, tables_dir)
    chosen = rating.plan_as_of(_billing_periods(t, first_month, last_month)
                               .select("customer_id", "period_start"), t.plan_assignments)
    names = t.price_plans.select(F.col("id").alias("price_plan_id"), F.col("name").alias("plan_name"))
    return (chosen.join(names, "price_plan_id", "left")
            .select("customer_id", "period_start", "price_plan_id", "plan_name", "assigned_at"))


def period_usage(spark: SparkSession, tables_dir: str, first_month: str = S.FIRST_BILLING_MONTH,
                 last_month: str = S.LAST_BILLING_MONTH) -> DataFrame:
    """Billable (normal) units per customer with a plan, per billing month."""
    t = TableFolder(spark, tables_dir)
    lo, hi = instant(first_month), add_months(instant(last_month), 1)
    billable = rating.plan_as_of(_billing_periods(t, first_month, last_month)
                                 .select("customer_id", "period_start"), t.plan_assignments)
    ev = t.usage_events.filter((F.col("timestamp") >= F.lit(lo)) & (F.col("timestamp") < F.lit(hi)))
    return (rating.period_usage(metering.hourly_windows(ev), billable)
            .select("customer_id", "period_start", "units"))


def rate_period_usage(spark: SparkSession, tables_dir: str, as_of: str = S.INVOICE_RUN_AT) -> DataFrame:
    """Graduated-tier lines for each billable customer's usage in the month before as_of."""
    t = TableFolder(spark, tables_dir)
    start, end = previous_month(as_of)
    billable = rating.plan_as_of(rating.month_periods(t.customers, [start])
                                 .select("customer_id", "period_start"), t.plan_assignments)
    ev = t.usage_events.filter((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))
    usage = rating.period_usage(metering.hourly_windows(ev),
                                billable.withColumnRenamed("price_plan_id", "plan_id"))
    lines = rating.apply_tiers(usage, rating.tier_schedule(t.price_plans))
    return lines.select("customer_id", "tier_index", "description",
                        F.col("line_units").alias("units"), "unit_price_minor",
                        F.col("line_total").alias("total_minor"))


def compare_plan_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every customer's usage would have cost on every plan."""
    t = TableFolder(spark, tables_dir)
    return rating.compare_plan_costs(t.customers, metering.hourly_windows(t.usage_events), t.plan_assignments, t.price_plans)


def explain_invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every invoice should have charged, and why its total differs."""
    t = TableFolder(spark, tables_dir)
    return reconcile.explain_invoice_totals(t.usage_events, t.invoices, t.invoice_line_items, t.plan_assignments, t.price_plans)


def charge_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly charges by API key and endpoint."""
    t = TableFolder(spark, tables_dir)
    return reconcile.charge_breakdown(t.usage_events, t.plan_assignments, t.price_plans)


def invalid_key_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly usage billed on keys that were not valid, and the refund it calls for."""
    t = TableFolder(spark, tables_dir)
    return reconcile.invalid_key_charges(t.usage_events, t.api_keys, t.plan_assignments, t.price_plans)


def forecast_month_bills(spark: SparkSession, tables_dir: str, as_of: str = S.FORECAST_AS_OF) -> DataFrame:
    """Each customer's expected usage and bill for the running month."""
    t = TableFolder(spark, tables_dir)
    return rating.forecast_month_bills(t.customers, t.usage_events, t.plan_assignments, t.price_plans, as_of)


def billing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: events, invoices and total billed."""
    t = TableFolder(spark, tables_dir)
    return reconcile.billing_summary(t.customers, t.usage_events, t.invoices)


def usage_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each invoice's billed units against the normal and late units now on record."""
    t = TableFolder(spark, tables_dir)
    return reconcile.usage_drift(t.usage_events, t.invoices, t.invoice_line_items)


def late_adjustments(spark: SparkSession, tables_dir: str, review_threshold: int = 100_000) -> DataFrame:
    """Late usage missed by issued and paid invoices, priced as next-invoice adjustments."""
    t = TableFolder(spark, tables_dir)
    return reconcile.late_adjustments(t.usage_events, t.invoices, t.invoice_line_items,
                                      t.plan_assignments, t.price_plans, review_threshold)


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking the store's uniqueness, foreign-key, value and required-field rules."""
    t = TableFolder(spark, tables_dir)
    return reconcile.constraint_violations(t.customers, t.api_keys, t.price_plans,
                                           t.plan_assignments, t.usage_events, t.invoices,
                                           t.invoice_line_items, t.anomaly_flags)


def approx_distinct_request_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct request ids per customer and month, for sizing dedup state."""
    return reconcile.approx_distinct_request_ids(TableFolder(spark, tables_dir).usage_events)


# -- jobs with writes ------------------------------------------------------------------------
def build_hourly_windows(spark: SparkSession, tables_dir: str, store: Store | None = None) -> DataFrame:
    """Roll normal usage into customer-hour windows and merge them into the window store.

    A recomputed window replaces the stored total; stored windows absent from the new
    result stay. Running twice gives the same store. Returns the windows computed.
    """
    t = TableFolder(spark, tables_dir)
    st = _store(spark, store)
    fresh = st.stage(metering.hourly_windows(current_events(t, st)), "windows-" + commit_key("hourly"))
    merge_into_window_store(st, fresh, "hourly")
    return fresh


def merge_into_window_store(st: Store, fresh: DataFrame, label: str) -> None:
    fresh_m = fresh.withColumn("window_month", F.to_date(F.date_trunc("MONTH", "window_start")))
    months = fresh_m.select("window_month").distinct()
    stored = st.read_partitioned("usage_windows").join(months, "window_month", "left_semi")
    merged = metering.merge_windows(stored.drop("window_month"), fresh).withColumn(
        "window_month", F.to_date(F.date_trunc("MONTH", "window_start")))
    st.replace_partitions("usage_windows", merged, "window_month", "merge-" + label)


def _known_invoices(t: TableFolder, st: Store) -> DataFrame:
    """Every invoice in the input or issued by an earlier run, as it was issued."""
    issued = st.read("issued_invoices").withColumn("created_at", F.col("period_end"))
    return t.invoices.unionByName(issued.select(*t.invoices.columns))


def _issue(st: Store, new: DataFrame, run: str) -> DataFrame:
    """Record the new invoices, then their lines and headers. Returns all invoices of ``run``.

    Invoice ids hash the natural key ``(customer_id, period_start)``. An invoice on record
    never changes; lines and headers that an interrupted run left out are added by the next.
    """
    st.append("issued_invoices", new.withColumn("id", rating.invoice_id()).withColumn("run", F.lit(run)), ["id"])
    staged = st.read("issued_invoices").filter(F.col("run") == run)
    st.append("invoice_line_items", rating.line_records(staged), ["id"])
    st.append("invoices", staged.select("id", "customer_id", "period_start", "period_end", "status",
                                       "total_minor", F.col("period_end").alias("created_at")),
              ["id"])
    return staged


def generate_monthly_invoices(spark: SparkSession, tables_dir: str, store: Store | None = None,
                              as_of: str = S.INVOICE_RUN_AT) -> DataFrame:
    """The monthly invoice job: bill last month for every billable customer not yet
    invoiced. Writes line items, then headers; a second run for the month adds nothing.
    Returns the invoices this run created."""
    t = TableFolder(spark, tables_dir)
    st = _store(spark, store)
    commit = "monthly-" + commit_key("monthly", instant(as_of).isoformat())
    invoices = _known_invoices(t, st)
    start, end = previous_month(as_of)
    ev = current_events(t, st).filter((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))
    new = rating.generate_invoices(metering.hourly_windows(ev), t.customers, t.plan_assignments,
                                   t.price_plans, invoices, as_of)
    staged = _issue(st, new, commit)
    return staged.select("customer_id", "period_start", "period_end", "status", "total_minor",
                         "line_count", "lines")


def backfill_invoices(spark: SparkSession, tables_dir: str, store: Store | None = None,
                      as_of: str = S.BACKFILL_AS_OF) -> DataFrame:
    """Bill every past month with usage and no invoice, late events included."""
    t = TableFolder(spark, tables_dir)
    st = _store(spark, store)
    commit = "backfill-" + commit_key("backfill", instant(as_of).isoformat())
    invoices = _known_invoices(t, st)
    new = rating.backfill_invoices(current_events(t, st), t.plan_assignments, t.price_plans, invoices, as_of)
    staged = _issue(st, new, commit)
    return staged.select("customer_id", "period_start", "period_end", "status", "total_minor",
                         "line_count", "lines")


def month_end_close(spark: SparkSession, tables_dir: str, store: Store | None = None,
                    as_of: str = S.INVOICE_RUN_AT) -> DataFrame:
    """Close last month on one snapshot of the events: build the windows, invoice the
    billable customers from those same windows, and flag invoice spikes against each
    customer's previous invoice."""
    t = TableFolder(spark, tables_dir)
    st = _store(spark, store)
    commit = "close-" + commit_key("close", instant(as_of).isoformat())
    windows = st.stage(metering.hourly_windows(current_events(t, st)), f"close-windows-{commit}")
    merge_into_window_store(st, windows, commit)
    invoices = _known_invoices(t, st)
    new = rating.generate_invoices(windows, t.customers, t.plan_assignments, t.price_plans,
                                   invoices, as_of)
    staged = _issue(st, new, commit)
    start, _ = previous_month(as_of)
    prev = (invoices.filter(F.col("period_start") < F.lit(start))
            .groupBy("customer_id").agg(F.max(F.struct("period_start", "id", "total_minor")).alias("_p"))
            .select("customer_id", F.col("_p.total_minor").alias("prev_total")))
    out = (staged.join(prev, "customer_id", "left")
           .withColumn("spike", F.coalesce((F.col("prev_total") > 0)
                                           & (F.col("total_minor") > F.col("prev_total") * 3),
                                           F.lit(False))))
    result = st.stage(out.select("customer_id", "units", "total_minor", "line_count", "spike",
                                 "prev_total"), f"close-result-{commit}")
    flags = result.filter("spike").select(
        "customer_id", F.lit("invoice_spike").alias("signal_type"),
        F.col("total_minor").cast("double").alias("value"),
        (F.col("prev_total") * 3).cast("double").alias("threshold"))
    fresh = anomalies.new_flags(flags, current_flags(t, st), as_of)
    st.append("anomaly_flags", fresh.select(
        anomalies.flag_id(F.col("customer_id"), F.col("signal_type"), F.col("flagged_at")).alias("id"),
        "customer_id", "signal_type", "value", "threshold", "flagged_at",
        F.lit(None).cast("timestamp").alias("resolved_at")), ["id"])
    return result.drop("prev_total")
