"""Batches in arrival order, against the same batches applied one request at a time."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from billing_ledger.plans import batch, requests
from tests import whole_batch

AS_OF = dt.date(2026, 4, 15)


def test_invoice_desk_run_matches_one_request_at_a_time(spark, ledger_dir):
    want, _ = whole_batch.apply(ledger_dir, AS_OF, ("invoice",))
    got = {("invoice", r.action, r.request_id): (r.reason, r.invoice_number, r.amount, r.balance_after) for r in requests.invoice_desk_run(spark, ledger_dir).collect()}
    assert got == want


def test_whole_batch_matches_one_request_at_a_time(spark, ledger_dir):
    want, books = whole_batch.apply(ledger_dir, AS_OF)
    ledger, outcomes = batch.apply_batch(spark, ledger_dir)
    got = {(r.request_table.removesuffix("_requests"), r.action, r.request_id): r.reason for r in outcomes.collect()}
    assert {k: v for k, v in got.items() if k[0] != "account"} == {k: v[0] for k, v in want.items()}
    assert {k[1] for k in got if k[0] == "account"} <= {"register", "google", "logout"}
    sessions = Counter((s["client_id"], s["session_date"], s["fee_amount"], s["invoice_id"] is None) for s in books.sessions.values())
    stored = ledger.session_logs.select("client_id", "session_date", "fee_amount", "invoice_id").collect()
    assert Counter((s.client_id, s.session_date, s.fee_amount, s.invoice_id is None) for s in stored) == sessions
    assert {i.invoice_number for i in ledger.invoices.collect()} == {i["invoice_number"] for i in books.invoices.values()}
    counters = {c.id: c.next_invoice_sequence for c in ledger.practice_clients.collect()}
    assert {k: counters[k] for k in books.clients} == {k: c["next_invoice_sequence"] for k, c in books.clients.items()}
