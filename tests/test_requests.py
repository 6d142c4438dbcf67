"""Request jobs: small edge cases and whole-table checks against the
one-request-at-a-time versions in tests/brute.py."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from billing_ledger.operators import  intake
from billing_ledger.plans import requests as jobs
from tests import brute
from tests.helpers import make_ledger, make_requests

AS_OF = dt.date(2026, 4, 15)
T0 = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def _invoice(**kw):
    base = dict(id="inv1", user_id="u1", client_id="c1", invoice_number="ACME-0001", invoice_kind="manual",
                billing_month="", issue_date=dt.date(2026, 3, 1), due_date=dt.date(2026, 3, 31),
                amount=Decimal("100.00"), description="", item_name="", hsn_sac="", quantity=1.0,
                rate=Decimal("100.00"), gst_rate=0.0, country_of_supply="India", place_of_supply="",
                supply_type="intra", created_at=T0)
    base.update(kw)
    return base


def _client(**kw):
    base = dict(id="c1", user_id="u1", name="Asha", code="ACME", client_type="therapy",
                default_therapy_fee=Decimal("2500.00"), default_supervision_fee=Decimal("5000.00"),
                address="", city="", state="", pincode="", gstin="", pan="", next_invoice_sequence=7,
                created_at=T0)
    base.update(kw)
    return base


def _req(seq, **kw):
    base = dict(request_id=f"r{seq}", seq=seq, received_at=T0 + dt.timedelta(minutes=seq), user_id="u1")
    base.update(kw)
    return base


def test_onboarding_codes(spark):
    ledger = make_ledger(spark)
    reqs = make_requests(spark, "client_requests", [
        _req(1, action="create", name="A", code=" ac-me "),
        _req(2, action="create", name="B", code="ACME"),
        _req(3, action="create", name="C", code="ACME", user_id="u2"),
        _req(4, action="create", name="D", code="--"),
        _req(5, action="create", name="E", code="X1", default_therapy_fee="1,800", default_supervision_fee="-5"),
    ])
    got = {r["request_id"]: r for r in intake.client_onboarding(ledger, reqs).results.collect()}
    assert got["r1"]["reason"] is None and got["r1"]["code"] == "ACME"
    assert got["r2"]["reason"] == "duplicate_code"
    assert got["r3"]["reason"] is None
    assert got["r4"]["reason"] == "missing_name_or_code"
    assert got["r5"]["default_therapy_fee"] == Decimal("0.00")
    assert got["r5"]["default_supervision_fee"] == Decimal("-5.00")


def test_session_fees_and_durations(spark):
    ledger = make_ledger(spark, practice_clients=[_client()])
    rows = [
        _req(1, action="create", client_id="c1", session_date="2026-04-02", fee_amount="", duration_minutes=""),
        _req(2, action="create", client_id="c1", session_date="2026-04-02", fee_amount="-5", duration_minutes="0.4"),
        _req(3, action="create", client_id="c1", session_date="2026-04-02", fee_amount="abc", duration_minutes="49.5"),
        _req(4, action="create", client_id="c1", session_date="2026-04-02", fee_amount="0.004", duration_minutes="0"),
        _req(5, action="create", client_id="c1", session_date="2026-04-02", user_id="u2"),
        _req(6, action="create", client_id="c1", session_date="2026-4-2"),
        _req(7, action="create", client_id="c1", session_date="2026-04-02", session_type=" SUPERVISION ",
             fee_amount="", notes="  hello  "),
    ]
    got = {r["request_id"]: r for r in intake.session_logging(ledger, make_requests(spark, "session_requests", rows)).results.collect()}
    assert (got["r1"]["reason"], got["r1"]["fee_amount"], got["r1"]["duration_minutes"]) == (None, Decimal("2500.00"), 50)
    assert (got["r2"]["reason"], got["r2"]["fee_amount"], got["r2"]["duration_minutes"]) == (None, Decimal("2500.00"), 0)
    assert (got["r3"]["reason"], got["r3"]["duration_minutes"]) == (None, 50)
    assert got["r4"]["reason"] == "invalid_duration"
    assert got["r5"]["reason"] == "unknown_client"
    assert got["r6"]["reason"] == "invalid_date"
    assert (got["r7"]["session_type"], got["r7"]["fee_amount"], got["r7"]["notes"]) == (
        "supervision", Decimal("5000.00"), "hello")


# whole-table checks against the sequential versions ------------------------------------

def test_payment_posting_matches_sequential(spark, ledger_dir):
    want = brute.payment_posting(ledger_dir, AS_OF)
    got = {r["request_id"]: (r["reason"], r["balance_after"]) for r in jobs.payment_posting(spark, ledger_dir).collect()}
    assert got == want


def test_billing_matches_sequential(spark, ledger_dir):
    want = brute.month_end_billing(ledger_dir)
    got = {}
    for r in jobs.month_end_billing(spark, ledger_dir).collect():
        if r["reason"] is None:
            got[r["request_id"]] = (None, r["invoice_number"], r["amount"], r["quantity"], r["rate"])
        else:
            got[r["request_id"]] = (r["reason"],)
    assert got == want


def test_onboarding_matches_sequential(spark, ledger_dir):
    want = brute.client_onboarding(ledger_dir)
    got = {r["request_id"]: r["reason"] for r in jobs.client_onboarding(spark, ledger_dir).collect()}
    assert got == want


@pytest.mark.parametrize("job", ["session_removal", "client_removal", "invoice_void", "payment_reversal"])
def test_removals_match_sequential(spark, ledger_dir, job):
    sessions = brute.load(ledger_dir, "session_logs")
    invoices = brute.load(ledger_dir, "invoices")
    clients = brute.load(ledger_dir, "practice_clients")
    client_ids = {c["id"] for c in clients}
    inv_user = {i["id"]: i["user_id"] for i in invoices}
    if job == "session_removal":
        want = brute.first_target_removal(ledger_dir, "session_requests", "delete",
                                          {s["id"]: s["user_id"] for s in sessions},
                                          {s["id"] for s in sessions if s["invoice_id"] is not None},
                                          "unknown_session", "invoiced_session")
    elif job == "client_removal":
        deps = {(s["client_id"], s["user_id"]) for s in sessions} | {(i["client_id"], i["user_id"]) for i in invoices}
        want = brute.first_target_removal(ledger_dir, "client_requests", "delete",
                                          {c["id"]: c["user_id"] for c in clients},
                                          {c["id"] for c in clients if (c["id"], c["user_id"]) in deps},
                                          "unknown_client", "has_dependents")
    elif job == "invoice_void":
        paid = {p["invoice_id"] for p in brute.load(ledger_dir, "payments")}
        want = brute.first_target_removal(ledger_dir, "invoice_requests", "void",
                                          {i["id"]: i["user_id"] for i in invoices if i["client_id"] in client_ids},
                                          paid, "unknown_invoice", "has_payments")
    else:
        pays = brute.load(ledger_dir, "payments")
        want = brute.first_target_removal(ledger_dir, "invoice_requests", "unpay",
                                          {p["id"]: inv_user[p["invoice_id"]] for p in pays if p["invoice_id"] in inv_user},
                                          set(), "unknown_payment", "unknown_payment")
    got = {r["request_id"]: r["reason"] for r in getattr(jobs, job)(spark, ledger_dir).collect()}
    assert got == want


def test_session_logging_matches_sequential(spark, ledger_dir):
    want = brute.session_logging(ledger_dir)
    got = {}
    for r in jobs.session_logging(spark, ledger_dir).collect():
        if r["reason"] is None:
            got[r["request_id"]] = (None, r["session_type"], r["session_date"], r["duration_minutes"],
                                    r["fee_amount"], r["notes"])
        else:
            got[r["request_id"]] = (r["reason"],)
    assert got == want


def test_session_correction_matches_sequential(spark, ledger_dir):
    want = brute.session_correction(ledger_dir)
    got = {}
    for r in jobs.session_correction(spark, ledger_dir).collect():
        if r["reason"] is None:
            got[r["request_id"]] = (None, r["client_id"], r["session_type"], r["session_date"],
                                    r["duration_minutes"], r["fee_amount"], r["notes"])
        else:
            got[r["request_id"]] = (r["reason"],)
    assert got == want
