"""De-identified tables: same sums, no ids, keys that need the secret."""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import functions as F

from billing_ledger.operators.deidentify import deidentified
from billing_ledger.plans import maintenance
from billing_ledger.sources.ledger import read_ledger


def test_keys_link_tables_and_hide_ids(spark, ledger_dir):
    ledger = read_ledger(spark, ledger_dir)
    out = deidentified(ledger, "a made-up secret")
    sessions = ledger.session_logs.collect()

    def key(value):
        return hmac.new(b"a made-up secret", value.encode(), hashlib.sha256).hexdigest() if value else None

    want = {(key(s.id), key(s.user_id), key(s.client_id), key(s.invoice_id), s.fee_amount) for s in sessions}
    got = {(r.session_key, r.tenant_key, r.client_key, r.invoice_key, r.fee_amount) for r in out["session_logs"].collect()}
    assert got == want
    # joined on keys, payments add up per client as in the ledger
    plain = ledger.payments.join(ledger.invoices.select(F.col("id").alias("invoice_id"), "client_id"), "invoice_id").groupBy("client_id").agg(F.sum("amount"))
    hidden = out["payments"].drop("created_at").join(out["invoices"].select("invoice_key", "client_key"), "invoice_key").groupBy("client_key").agg(F.sum("amount"))
    assert {key(r[0]): r[1] for r in plain.collect()} == {r[0]: r[1] for r in hidden.collect()}
    named = {"name", "code", "email", "google_sub", "notes", "invoice_number", "description", "address", "gstin", "pan", "method", "id", "user_id", "client_id"}
    assert not named & {c for df in out.values() for c in df.columns}


def test_every_run_without_a_secret_has_its_own_keys(spark, ledger_dir):
    once, again = ({r[0] for r in maintenance.ledger_deidentify(spark, ledger_dir).select("session_key").collect()} for _ in range(2))
    assert len(once) == len(again) and not once & again
