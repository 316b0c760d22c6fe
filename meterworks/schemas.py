"""Explicit schemas of the billing tables. Nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, TS, D, I, B, BIN = (T.StringType(), T.LongType(), T.TimestampType(), T.DoubleType(),
                          T.IntegerType(), T.BooleanType(), T.BinaryType())


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TABLES: dict[str, T.StructType] = {
    "customers": _struct(("id", S), ("name", S), ("email", S), ("created_at", TS)),
    "api_keys": _struct(("id", S), ("customer_id", S), ("name", S), ("prefix", S),
                        ("created_at", TS), ("revoked_at", TS)),
    "key_changes": _struct(("seq", L), ("received_at", TS), ("op", S), ("id", S),
                           ("customer_id", S), ("name", S), ("prefix", S)),
    "price_plans": _struct(("id", S), ("name", S), ("effective_from", TS), ("tiers", S)),
    "plan_assignments": _struct(("customer_id", S), ("price_plan_id", S), ("assigned_at", TS)),
    "usage_events": _struct(("id", S), ("request_id", S), ("customer_id", S), ("api_key_id", S),
                            ("endpoint", S), ("units", L), ("timestamp", TS), ("status", S)),
    "event_batches": _struct(("batch_id", S), ("seq", L), ("received_at", TS),
                             ("customer_id", S), ("body", S)),
    "event_addresses": _struct(("batch_id", S), ("pos", L), ("client_ip", S)),
    "invoices": _struct(("id", S), ("customer_id", S), ("period_start", TS), ("period_end", TS),
                        ("status", S), ("total_minor", L), ("created_at", TS)),
    "invoice_line_items": _struct(("id", S), ("invoice_id", S), ("description", S), ("units", L),
                                  ("unit_price_minor", L), ("total_minor", L),
                                  ("overridden_at", TS)),
    "ops_requests": _struct(("seq", L), ("received_at", TS), ("kind", S), ("actor_id", S),
                            ("actor_email", S), ("reason", S), ("customer_id", S),
                            ("amount_minor", L), ("idempotency_key", S), ("invoice_id", S),
                            ("item_id", S), ("total_minor", L)),
    "payment_log": _struct(("seq", L), ("received_at", TS), ("body", BIN), ("signature", S)),
    "anomaly_flags": _struct(("id", S), ("customer_id", S), ("signal_type", S), ("value", D),
                             ("threshold", D), ("flagged_at", TS), ("resolved_at", TS)),
}

TIER = T.StructType([T.StructField("up_to", L, True),
                     T.StructField("unit_price_minor", L, True)])

LINE = T.StructType([T.StructField("tier_index", I, True), T.StructField("description", S, True),
                     T.StructField("units", L, True), T.StructField("unit_price_minor", L, True),
                     T.StructField("total_minor", L, True)])

# Tables the jobs write into the store, beyond the input tables above.
STORE_TABLES: dict[str, T.StructType] = {
    "usage_events": _struct(*[(f.name, f.dataType) for f in TABLES["usage_events"].fields],
                            ("event_month", T.DateType()), ("batch_id", S)),
    "planned_batches": _struct(("batch_id", S)),
    "superseded_events": _struct(("request_id", S), ("batch_id", S)),
    "processed_events": _struct(("request_id", S), ("processed_at", TS)),
    "batch_receipts": _struct(("batch_id", S), ("seq", L), ("customer_id", S), ("outcome", S),
                              ("reason", S), ("accepted", L), ("duplicate", L)),
    "rejected_batches": _struct(("batch_id", S), ("seq", L), ("received_at", TS),
                                ("customer_id", S), ("body", S), ("reason", S),
                                ("bad_pos", I)),
    "usage_windows": _struct(("customer_id", S), ("window_start", TS), ("units_total", L),
                             ("window_month", T.DateType())),
    "invoices": TABLES["invoices"],
    "invoice_line_items": _struct(*[(f.name, f.dataType)
                                    for f in TABLES["invoice_line_items"].fields],
                                  ("tier_index", I)),
    "invoice_status_changes": _struct(("invoice_id", S), ("status", S), ("changed_at", TS),
                                      ("seq", L)),
    "withdrawn_status_changes": _struct(("invoice_id", S), ("seq", L)),
    "line_overrides": _struct(("item_id", S), ("invoice_id", S), ("total_minor", L),
                              ("overridden_at", TS), ("seq", L)),
    "invoice_total_changes": _struct(("invoice_id", S), ("old_total", L), ("new_total", L),
                                     ("seq", L)),
    "issued_invoices": _struct(("id", S), ("run", S), ("customer_id", S), ("period_start", TS),
                               ("period_end", TS), ("status", S), ("units", L), ("total_minor", L),
                               ("line_count", I), ("lines", T.ArrayType(LINE))),
    "payment_outcomes": _struct(("seq", L), ("received_at", TS), ("outcome", S),
                                ("delivery_id", S), ("invoice_id", S)),
    "override_outcomes": _struct(("seq", L), ("received_at", TS), ("actor_id", S), ("actor_email", S),
                                 ("request_reason", S), ("invoice_id", S), ("item_id", S),
                                 ("total_minor", L), ("stored_total", L), ("check", S)),
    "webhook_deliveries": _struct(("delivery_id", S), ("invoice_id", S), ("seq", L),
                                  ("received_at", TS), ("processed_at", TS)),
    "credits": _struct(("id", S), ("customer_id", S), ("invoice_id", S), ("amount_minor", L),
                       ("reason", S), ("created_by", S), ("created_at", TS),
                       ("idempotency_key", S), ("seq", L)),
    "audit_log": _struct(("id", S), ("actor_id", S), ("actor_email", S), ("action", S),
                         ("entity_type", S), ("entity_id", S), ("before_val", S),
                         ("after_val", S), ("reason", S), ("created_at", TS), ("seq", L)),
    "anomaly_flags": TABLES["anomaly_flags"],
    "api_keys": TABLES["api_keys"],
    "key_change_results": _struct(("seq", L), ("received_at", TS), ("op", S), ("id", S),
                                  ("customer_id", S), ("name", S), ("prefix", S), ("result", S)),
    "rejected_requests": _struct(("seq", L), ("kind", S), ("reason", S)),
}
