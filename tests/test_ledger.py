"""Payments, credits, overrides, audit and key changes against step-by-step versions."""

from __future__ import annotations

import hashlib
import hmac
import json
from datetime import datetime, timedelta

import pytest

from meterworks.operators import ledger
from tests.conftest import data_root

SECRET = b"whsec_synthetic_4f1d9c0b7e2a46a8b35c"
INV = "0c6f0a6e-2a55-4c1e-9d6e-7e0f3f0d9b11"


def invoices(spark, rows):
    return spark.createDataFrame(
        [(i, c, datetime(2026, 5, 1), datetime(2026, 6, 1), s, t, datetime(2026, 6, 1)) for i, c, s, t in rows],
        "id string, customer_id string, period_start timestamp, period_end timestamp, status string, "
        "total_minor bigint, created_at timestamp")


def log(spark, rows):
    return spark.createDataFrame([(seq, datetime(2026, 6, 2) + timedelta(minutes=seq), bytearray(b), s)
                                  for seq, b, s in rows],
                                 "seq bigint, received_at timestamp, body binary, signature string")


def sign(body: bytes) -> str:
    return hmac.new(SECRET, body, hashlib.sha256).hexdigest()


def test_signed_replay_of_unknown_invoice_records_one_delivery(spark):
    # A made-up notice for an invoice that does not exist, sent twice.
    body = json.dumps({"delivery_id": "dlv_1", "invoice_id": INV}).encode()
    out = ledger.payment_outcomes(log(spark, [(1, body, sign(body)), (2, body, sign(body))]),
                                  invoices(spark, []), SECRET)
    got = {r.seq: r.outcome for r in out.collect()}
    assert got == {1: "no_change", 2: "replay"}


def test_signature_rules(spark):
    body = json.dumps({"delivery_id": "dlv_2", "invoice_id": INV, "extra": 1}).encode()
    good = sign(body)
    rows = [(1, body, None), (2, body, "sha256=" + good), (3, body, good[:-1] + "0"),
            (4, body, good.upper()), (5, b'{"delivery_id": 5, "invoice_id": "x"}', sign(b'{"delivery_id": 5, "invoice_id": "x"}')),
            (6, b"not json", sign(b"not json"))]
    out = ledger.payment_outcomes(log(spark, rows), invoices(spark, [(INV, "c", "issued", 10)]), SECRET)
    got = {r.seq: r.outcome for r in out.collect()}
    assert got == {1: "unauthorized", 2: "unauthorized", 3: "unauthorized", 4: "applied",
                   5: "bad_request", 6: "bad_request"}


def test_only_issued_turns_paid_once(spark):
    other = "1c6f0a6e-2a55-4c1e-9d6e-7e0f3f0d9b11"
    draft = "2c6f0a6e-2a55-4c1e-9d6e-7e0f3f0d9b11"
    b = lambda d, i: json.dumps({"delivery_id": d, "invoice_id": i}).encode()
    rows = [(1, b("d1", INV), sign(b("d1", INV))), (2, b("d2", INV), sign(b("d2", INV))),
            (3, b("d3", draft), sign(b("d3", draft))), (4, b("d4", other), sign(b("d4", other)))]
    inv = invoices(spark, [(INV, "c", "issued", 10), (draft, "c", "draft", 5), (other, "c", "paid", 7)])
    out = ledger.payment_outcomes(log(spark, rows), inv, SECRET)
    assert {r.seq: r.outcome for r in out.collect()} == {1: "applied", 2: "no_change", 3: "no_change",
                                                         4: "no_change"}
    after = {r.id: r.status for r in ledger.apply_payments(inv, out).collect()}
    assert after == {INV: "paid", draft: "draft", other: "paid"}


def requests(spark, rows):
    return spark.createDataFrame(
        [(seq, datetime(2026, 6, 1) + timedelta(hours=seq), kind, "op1", "ops@example.test", "Made-up reason",
          cust, amount, key, inv, item, total) for seq, kind, cust, amount, key, inv, item, total in rows],
        "seq bigint, received_at timestamp, kind string, actor_id string, actor_email string, reason string, "
        "customer_id string, amount_minor bigint, idempotency_key string, invoice_id string, item_id string, "
        "total_minor bigint")


def customers(spark, ids):
    return spark.createDataFrame([(i, i, f"{i}@example.test", datetime(2026, 1, 1)) for i in ids],
                                 "id string, name string, email string, created_at timestamp")


def test_credit_replay_returns_the_original(spark):
    r = requests(spark, [(1, "credit", "cA", 5000, "k1", None, None, None),
                         (2, "credit", "cA", 7000, "k1", None, None, None),
                         (3, "credit", "cA", 0, "k2", None, None, None),
                         (4, "credit", "zz", 10, "k2", None, None, None),
                         (5, "credit", "cA", 10, "k2", None, None, None)])
    out = {x.seq: (x.outcome, x.amount_minor, x.credit_seq) for x in
           ledger.credit_outcomes(r, customers(spark, ["cA"])).collect()}
    assert out == {1: ("created", 5000, 1), 2: ("replay", 5000, 1), 3: ("invalid_amount", None, None),
                   4: ("unknown_customer", None, None), 5: ("created", 10, 5)}


def lines(spark, rows):
    return spark.createDataFrame([(i, inv, "Line", u, p, t, None) for i, inv, u, p, t in rows],
                                 "id string, invoice_id string, description string, units bigint, "
                                 "unit_price_minor bigint, total_minor bigint, overridden_at timestamp")


def test_override_chain_and_audit(spark):
    inv = invoices(spark, [("i1", "cA", "issued", 10000), ("i2", "cA", "paid", 1)])
    ln = lines(spark, [("l1", "i1", 10000, 1, 10000), ("l2", "i2", 1, 1, 1)])
    r = requests(spark, [(1, "override", None, None, None, "i1", "l1", 5000),
                         (2, "override", None, None, None, "i1", "l1", 7000),
                         (3, "override", None, None, None, "i1", "l1", -1),
                         (4, "override", None, None, None, "i9", "l1", 1),
                         (5, "override", None, None, None, "i2", "l2", 1),
                         (6, "override", None, None, None, "i1", "l2", 1)])
    checked = ledger.override_checks(r, inv, ln)
    assert {x.seq: x.check for x in checked.collect()} == {
        1: None, 2: None, 3: "invalid_total", 4: "invoice_not_found", 5: "invoice_paid", 6: "line_not_found"}
    acc = ledger.accepted_overrides(checked)
    audit = sorted((x.seq, x.before_total, x.after_total) for x in
                   ledger.audit_entries(spark.createDataFrame([], "seq bigint, idempotency_key string, "
                                        "customer_id string, amount_minor bigint, reason string, "
                                        "created_by string, created_at timestamp, actor_email string"),
                                        acc).collect())
    assert audit == [(1, 10000, 5000), (2, 5000, 7000)]
    per_line = ledger.overridden_lines(acc)
    assert [(x.item_id, x.total_minor, x.previous_total, x.accepted_count) for x in per_line.collect()] == \
        [("l1", 7000, 10000, 2)]
    totals = ledger.recompute_totals(inv, ledger.apply_overrides(ln, per_line), per_line).collect()
    assert [(t.invoice_id, t.old_total, t.new_total) for t in totals] == [("i1", 10000, 7000)]


def keys_loop(keys, changes):
    """Apply key changes one at a time, as a single-threaded service would."""
    state = {k["id"]: dict(k) for k in keys}
    for c in sorted(changes, key=lambda c: c["seq"]):
        if c["op"] == "create":
            if all(c[f] is not None for f in ("id", "customer_id", "name", "prefix")) and c["id"] not in state:
                state[c["id"]] = {"id": c["id"], "customer_id": c["customer_id"], "name": c["name"],
                                  "prefix": c["prefix"], "created_at": c["received_at"], "revoked_at": None}
        elif c["op"] == "revoke":
            k = state.get(c["id"])
            if k and k["customer_id"] == c["customer_id"] and k["revoked_at"] is None:
                k["revoked_at"] = c["received_at"]
    return state


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_key_changes_match_step_by_step(spark, dataset):
    from meterworks.sources.tables import TableFolder
    t = TableFolder(spark, str(data_root() / dataset))
    keys = [r.asDict() for r in t.api_keys.collect()]
    changes = [r.asDict() for r in t.key_changes.collect()]
    want = keys_loop(keys, changes)
    got, _ = ledger.apply_key_changes(t.api_keys, t.key_changes)
    got = {r.id: r.asDict() for r in got.collect()}
    assert got == want


def test_key_revoke_before_create_and_twice(spark):
    k = spark.createDataFrame([("k0", "cA", "n", "sk_x", datetime(2026, 1, 1), None)],
                              "id string, customer_id string, name string, prefix string, "
                              "created_at timestamp, revoked_at timestamp")
    ch = spark.createDataFrame([
        (1, datetime(2026, 7, 1, 1), "revoke", "k1", "cA", None, None),
        (2, datetime(2026, 7, 1, 2), "create", "k1", "cA", "new", "sk_y"),
        (3, datetime(2026, 7, 1, 3), "create", "k1", "cA", "again", "sk_z"),
        (4, datetime(2026, 7, 1, 4), "revoke", "k1", "cB", None, None),
        (5, datetime(2026, 7, 1, 5), "revoke", "k1", "cA", None, None),
        (6, datetime(2026, 7, 1, 6), "revoke", "k1", "cA", None, None),
        (7, datetime(2026, 7, 1, 7), "create", "k2", "cA", None, "sk_w")],
        "seq bigint, received_at timestamp, op string, id string, customer_id string, name string, prefix string")
    keys, res = ledger.apply_key_changes(k, ch)
    assert {r.seq: r.result for r in res.collect()} == {1: "refused", 2: "applied", 3: "refused", 4: "refused",
                                                        5: "applied", 6: "refused", 7: "refused"}
    got = {r.id: (r.name, r.revoked_at) for r in keys.collect()}
    assert got == {"k0": ("n", None), "k1": ("new", datetime(2026, 7, 1, 5))}
