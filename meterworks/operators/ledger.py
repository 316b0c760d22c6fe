"""Payments, credits, line overrides, the audit trail and API key changes.

Change requests carry a unique arrival number ``seq``; "first wins" and "last wins"
rules follow it. Every rule is a grouped aggregate or a join, so a request log of any
length is processed in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterworks.operators.common import first_by
from meterworks.sources.payments import classify_payment_log


# -- payments -------------------------------------------------------------------------
def payment_outcomes(log: DataFrame, invoices: DataFrame, secret: bytes,
                     seen_deliveries: DataFrame | None = None) -> DataFrame:
    """One row per log row: seq, received_at, outcome, delivery_id, invoice_id.

    Outcomes: unauthorized, bad_request, replay (delivery id seen on an earlier parsed
    row or already processed), applied (an issued invoice becomes paid) or no_change
    (unknown, draft or already paid invoice; the delivery still counts as processed).
    Among several first deliveries for one invoice only the earliest can apply.
    """
    rows = classify_payment_log(log, secret)
    ok = rows.filter(F.col("check") == "ok")
    first = (ok.groupBy("delivery_id").agg(F.min("seq").alias("first_seq")))
    if seen_deliveries is not None:
        first = first.join(seen_deliveries.select("delivery_id").distinct(), "delivery_id",
                           "left_anti")
    firsts = ok.join(first, (ok.delivery_id == first.delivery_id) & (ok.seq == first.first_seq),
                     "left_semi")
    status = invoices.select(F.col("id").alias("invoice_id"), F.col("status").alias("_st"))
    earliest = (firsts.groupBy("invoice_id").agg(F.min("seq").alias("_win_seq")))
    decided = (firsts.join(status, "invoice_id", "left").join(earliest, "invoice_id", "left")
               .withColumn("outcome", F.when((F.col("_st") == "issued")
                                             & (F.col("seq") == F.col("_win_seq")), "applied")
                           .otherwise("no_change"))
               .select("seq", "outcome"))
    out = rows.join(decided, "seq", "left")
    outcome = (F.when(F.col("check") != "ok", F.col("check"))
               .otherwise(F.coalesce(F.col("outcome"), F.lit("replay"))))
    return out.select("seq", "received_at", outcome.alias("outcome"), "delivery_id",
                      "invoice_id")


def dedup_deliveries(verified: DataFrame) -> DataFrame:
    """One row per delivery id: first_seq, first_received_at, invoice_id, deliveries."""
    g = (verified.groupBy("delivery_id")
         .agg(F.min(F.struct("seq", "received_at", "invoice_id")).alias("_f"),
              F.count("*").alias("deliveries")))
    return g.select("delivery_id", F.col("_f.seq").alias("first_seq"),
                    F.col("_f.received_at").alias("first_received_at"),
                    F.col("_f.invoice_id").alias("invoice_id"), "deliveries")


def apply_payments(invoices: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Invoices with ``issued`` turned ``paid`` where a delivery applied; nothing else
    changes, and no amount or payment date is recorded."""
    paid = outcomes.filter(F.col("outcome") == "applied").select(
        F.col("invoice_id").alias("id"), F.lit(True).alias("_paid")).distinct()
    j = invoices.join(paid, "id", "left")
    return (j.withColumn("status", F.when(F.col("_paid") & (F.col("status") == "issued"), "paid")
                         .otherwise(F.col("status"))).drop("_paid"))


# -- credits --------------------------------------------------------------------------
def credit_outcomes(requests: DataFrame, customers: DataFrame,
                    existing_credits: DataFrame | None = None) -> DataFrame:
    """One row per credit request: seq, received_at, outcome, idempotency_key,
    customer_id, amount_minor, credit_seq, plus the request's reason and actor.

    ``invalid_amount`` (null or <= 0), then ``unknown_customer``. The first valid
    request per idempotency key (exact text, global) is ``created``; later valid ones
    are ``replay`` and return the original credit. Invalid requests claim no key.
    """
    r = requests.filter(F.col("kind") == "credit")
    known = customers.select(F.col("id").alias("customer_id")).distinct().withColumn("_known",
                                                                                     F.lit(True))
    r = r.join(known, "customer_id", "left")
    check = (F.when(F.col("amount_minor").isNull() | (F.col("amount_minor") <= 0), "invalid_amount")
             .when(F.col("_known").isNull(), "unknown_customer"))
    r = r.withColumn("_check", check)
    valid = r.filter(F.col("_check").isNull())
    cols = ["idempotency_key", "seq", "customer_id", "amount_minor"]
    originals = first_by(valid.select(*cols), ["idempotency_key"], ["seq"])
    if existing_credits is not None:
        prior = existing_credits.select("idempotency_key", "seq", "customer_id", "amount_minor")
        originals = first_by(originals.unionByName(prior), ["idempotency_key"], ["seq"])
    originals = originals.select("idempotency_key", F.col("seq").alias("credit_seq"),
                                 F.col("customer_id").alias("_c_customer"),
                                 F.col("amount_minor").alias("_c_amount"))
    j = r.join(originals, "idempotency_key", "left")
    is_valid = F.col("_check").isNull()
    outcome = (F.when(~is_valid, F.col("_check"))
               .when(F.col("credit_seq") == F.col("seq"), "created").otherwise("replay"))
    return j.select("seq", "received_at", outcome.alias("outcome"),
                    F.when(is_valid, F.col("idempotency_key")).alias("idempotency_key"),
                    F.when(is_valid, F.col("_c_customer")).alias("customer_id"),
                    F.when(is_valid, F.col("_c_amount")).alias("amount_minor"),
                    F.when(is_valid, F.col("credit_seq")).alias("credit_seq"),
                    "reason", "actor_id", "actor_email")


def created_credits(outcomes: DataFrame) -> DataFrame:
    """The credits that requests created: seq, idempotency_key, customer_id,
    amount_minor, reason, created_by, created_at."""
    return (outcomes.filter(F.col("outcome") == "created")
            .select("seq", "idempotency_key", "customer_id", "amount_minor", "reason",
                    F.col("actor_id").alias("created_by"),
                    F.col("received_at").alias("created_at")))


def credit_id() -> F.Column:
    """The id of a credit, from its idempotency key."""
    return F.sha2(F.concat(F.lit("credit:"), F.col("idempotency_key")), 256).substr(1, 32)


# -- overrides ------------------------------------------------------------------------
def override_checks(requests: DataFrame, invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Each override request with ``reason`` (null when accepted), in check order:
    invalid_total, invoice_not_found, invoice_paid, line_not_found.

    Invoices may carry ``paid_seq``, the arrival number of the notice that paid them; until
    then they are open."""
    if "paid_seq" not in invoices.columns:
        invoices = invoices.withColumn("paid_seq", F.lit(None).cast("long"))
    r = requests.filter(F.col("kind") == "override").select(
        "seq", "received_at", "actor_id", "actor_email", "reason", "invoice_id", "item_id",
        "total_minor").withColumnRenamed("reason", "request_reason")
    inv = invoices.select(F.col("id").alias("invoice_id"), F.col("status").alias("_inv_status"), "paid_seq")
    ln = lines.select(F.col("id").alias("item_id"), F.col("invoice_id").alias("_line_invoice"),
                      F.col("total_minor").alias("stored_total"))
    j = r.join(inv, "invoice_id", "left").join(ln, "item_id", "left")
    reason = (F.when(F.col("total_minor").isNull() | (F.col("total_minor") < 0), "invalid_total")
              .when(F.col("_inv_status").isNull(), "invoice_not_found")
              .when((F.col("_inv_status") == "paid") | (F.col("paid_seq") < F.col("seq")), "invoice_paid")
              .when(F.col("_line_invoice").isNull()
                    | (F.col("_line_invoice") != F.col("invoice_id")), "line_not_found"))
    return j.withColumn("check", reason).drop("_inv_status", "_line_invoice", "paid_seq")


def accepted_overrides(checked: DataFrame) -> DataFrame:
    """Accepted requests with ``before_total``: the line's total just before each one,
    following earlier accepted overrides of that line."""
    a = checked.filter(F.col("check").isNull())
    w = Window.partitionBy("item_id").orderBy("seq")
    return a.withColumn("before_total",
                        F.coalesce(F.lag("total_minor").over(w), F.col("stored_total")))


def overridden_lines(accepted: DataFrame) -> DataFrame:
    """Per line: final total (highest seq), overridden_at, previous_total, accepted_count."""
    g = (accepted.groupBy("item_id", "invoice_id")
         .agg(F.max(F.struct("seq", "total_minor", "received_at")).alias("_l"),
              F.min_by("stored_total", "seq").alias("previous_total"), F.count("*").alias("accepted_count")))
    return g.select("item_id", "invoice_id", F.col("_l.total_minor").alias("total_minor"),
                    F.col("_l.received_at").alias("overridden_at"), "previous_total",
                    "accepted_count")


def apply_overrides(lines: DataFrame, overridden: DataFrame) -> DataFrame:
    """Line items with overridden totals and ``overridden_at`` set; units and price stay."""
    o = overridden.select(F.col("item_id").alias("id"), F.col("total_minor").alias("_new"),
                          F.col("overridden_at").alias("_at"))
    j = lines.join(o, "id", "left")
    return (j.withColumn("total_minor", F.coalesce("_new", "total_minor"))
            .withColumn("overridden_at", F.coalesce("_at", "overridden_at")).drop("_new", "_at"))


def recompute_totals(invoices: DataFrame, lines_after: DataFrame,
                     overridden: DataFrame) -> DataFrame:
    """For invoices with an accepted override: old_total (stored) and new_total (sum of
    all its lines after the overrides)."""
    touched = overridden.select("invoice_id").distinct()
    sums = (lines_after.join(touched, "invoice_id", "left_semi").groupBy("invoice_id")
            .agg(F.sum("total_minor").alias("new_total")))
    inv = invoices.select(F.col("id").alias("invoice_id"), F.col("total_minor").alias("old_total"))
    return (inv.join(touched, "invoice_id", "left_semi").join(sums, "invoice_id", "left")
            .withColumn("new_total", F.coalesce("new_total", F.lit(0).cast("bigint")))
            .select("invoice_id", "old_total", "new_total"))


# -- audit ------------------------------------------------------------------------------
def audit_entries(credits: DataFrame, accepted: DataFrame) -> DataFrame:
    """Audit rows: credit_issued per created credit, line_item_overridden per accepted
    override, with before and after totals. Columns follow the request's seq."""
    c = credits.select("seq", F.lit("credit_issued").alias("action"),
                       F.lit("credit").alias("entity_type"), F.lit(None).cast("string").alias("item_id"),
                       "customer_id", "amount_minor",
                       F.lit(None).cast("bigint").alias("before_total"),
                       F.lit(None).cast("bigint").alias("after_total"),
                       F.col("created_by").alias("actor_id"), "actor_email", "reason",
                       "created_at")
    o = accepted.select("seq", F.lit("line_item_overridden").alias("action"),
                        F.lit("invoice_line_item").alias("entity_type"), "item_id",
                        F.lit(None).cast("string").alias("customer_id"),
                        F.lit(None).cast("bigint").alias("amount_minor"), "before_total",
                        F.col("total_minor").alias("after_total"), "actor_id", "actor_email",
                        F.col("request_reason").alias("reason"),
                        F.col("received_at").alias("created_at"))
    return c.unionByName(o)


# -- API keys ---------------------------------------------------------------------------
def key_change_results(keys: DataFrame, changes: DataFrame) -> DataFrame:
    """Each change with ``result`` applied or refused, and what it does.

    A create needs id, customer_id, name and prefix and an id that is not yet a key;
    the first such create of an id applies. A revoke applies when the key exists at
    that point, belongs to the given customer and is not yet revoked; only the first
    such revoke of a key applies.
    """
    snap = keys.select(F.col("id"), F.col("customer_id").alias("_owner"),
                       F.col("revoked_at").alias("_snap_revoked"), F.lit(True).alias("_in_snap"))
    ch = changes.join(snap, "id", "left")
    create_ok = ((F.col("op") == "create") & F.col("_in_snap").isNull()
                 & F.col("id").isNotNull() & F.col("customer_id").isNotNull()
                 & F.col("name").isNotNull() & F.col("prefix").isNotNull())
    creates = ch.filter(create_ok)
    first_create = (creates.groupBy("id")
                    .agg(F.min(F.struct("seq", "customer_id")).alias("_c"))
                    .select("id", F.col("_c.seq").alias("_create_seq"),
                            F.col("_c.customer_id").alias("_new_owner")))
    ch = ch.join(first_create, "id", "left")
    owner = F.coalesce("_owner", "_new_owner")
    exists_then = F.col("_in_snap").isNotNull() | (F.col("_create_seq") < F.col("seq"))
    revoke_ok = ((F.col("op") == "revoke") & exists_then & (F.col("customer_id") == owner)
                 & F.col("_snap_revoked").isNull())
    ch = ch.withColumn("_revoke_ok", F.coalesce(revoke_ok, F.lit(False)))
    first_revoke = (ch.filter("_revoke_ok").groupBy("id").agg(F.min("seq").alias("_rev_seq")))
    ch = ch.join(first_revoke, "id", "left")
    applied = ((F.col("op") == "create") & create_ok & (F.col("seq") == F.col("_create_seq"))) | \
              (F.col("_revoke_ok") & (F.col("seq") == F.col("_rev_seq")))
    return ch.select("seq", "received_at", "op", "id", "customer_id", "name", "prefix",
                     F.when(F.coalesce(applied, F.lit(False)), "applied").otherwise("refused")
                     .alias("result"))


def with_key_changes(keys: DataFrame, results: DataFrame) -> DataFrame:
    """The keys after all changes that ``results`` reports as applied."""
    applied = results.filter(F.col("result") == "applied")
    created = applied.filter(F.col("op") == "create").select(
        "id", "customer_id", "name", "prefix", F.col("received_at").alias("created_at"),
        F.lit(None).cast("timestamp").alias("revoked_at")).join(keys.select("id"), "id", "left_anti")
    revoked = applied.filter(F.col("op") == "revoke").select(
        "id", F.col("received_at").alias("_revoked"))
    allk = keys.select(*created.columns).unionByName(created)
    return (allk.join(revoked, "id", "left")
            .withColumn("revoked_at", F.coalesce("revoked_at", "_revoked")).drop("_revoked"))


def key_lifetimes(keys: DataFrame, results: DataFrame) -> DataFrame:
    """Keys before and after the changes in ``results``, with the arrival numbers of both.

    Columns: id, customer_id, revoked_at (before the changes), since_seq (null for keys that were
    there), revoke_seq and revoke_at (null if no change revoked the key).
    """
    applied = results.filter(F.col("result") == "applied")
    created = applied.filter(F.col("op") == "create").select(
        "id", "customer_id", F.lit(None).cast("timestamp").alias("revoked_at"), F.col("seq").alias("since_seq"))
    revoked = applied.filter(F.col("op") == "revoke").select(
        "id", F.col("seq").alias("revoke_seq"), F.col("received_at").alias("revoke_at"))
    known = keys.select("id", "customer_id", "revoked_at", F.lit(None).cast("long").alias("since_seq"))
    return known.unionByName(created).join(revoked, "id", "left")


def apply_key_changes(keys: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The key snapshot after all changes, and the per-change results."""
    results = key_change_results(keys, changes)
    return with_key_changes(keys, results), results
