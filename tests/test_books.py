"""Statements, postings and credits against plain loops over the invoice status."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from billing_ledger.operators import books as operators
from billing_ledger.plans import books, reports
from tests import brute
from tests.helpers import make_ledger
from tests.test_requests import T0, _client, _invoice

AS_OF = dt.date(2026, 4, 15)


@pytest.fixture(scope="module")
def invoices(ledger_dir):
    status = brute.invoice_status(ledger_dir, AS_OF)
    return {i["id"]: {**i, **status[i["id"]]} for i in brute.load(ledger_dir, "invoices") if i["id"] in status}


def test_statement_runs_through_each_client(spark, ledger_dir, invoices):
    clients = {(c["id"], c["user_id"]) for c in brute.load(ledger_dir, "practice_clients") if brute.owned(c["user_id"])}
    entries = defaultdict(list)
    for i in invoices.values():
        if (i["client_id"], i["user_id"]) in clients:
            entries[i["client_id"]].append((i["issue_date"], "invoice", i["created_at"], i["id"], i["amount"]))
    for p in brute.load(ledger_dir, "payments"):
        i = invoices.get(p["invoice_id"])
        if i and (i["client_id"], i["user_id"]) in clients:
            entries[i["client_id"]].append((p["payment_date"], "payment", p["created_at"], p["id"], -p["amount"]))
    want = set()
    for client, rows in entries.items():
        total = Decimal(0)
        for k, (day, kind, _, entry, amount) in enumerate(sorted(rows)):
            total += amount
            want.add((client, k + 1, kind, entry, day, amount, total))
        assert total == sum(i["balance"] for i in invoices.values() if i["client_id"] == client and (client, i["user_id"]) in clients)
    got = [(r.client_id, r.position, r.entry_type, r.entry_id, r.entry_date, r.amount, r.running_balance) for r in books.client_statement(spark, ledger_dir).collect()]
    assert len(got) == len(want) and set(got) == want


def test_journal_balances(spark, ledger_dir, invoices):
    rows = books.accounting_journal(spark, ledger_dir).collect()
    status = {r.invoice_id: r for r in reports.invoice_status(spark, ledger_dir).collect()}
    moves = {(r.entry_type, r.entry_id, r.account): r.debit - r.credit for r in rows}
    want = {}
    for k, s in status.items():
        taxes = {"cgst": s.cgst_amount, "sgst": s.sgst_amount, "igst": s.igst_amount}
        want |= {("invoice", k, a): -v for a, v in (taxes | {"income": s.amount - sum(taxes.values()), "receivables": -s.amount}).items() if v}
    for p in brute.load(ledger_dir, "payments"):
        if p["invoice_id"] in status and p["amount"]:
            want |= {("payment", p["id"], "bank"): p["amount"], ("payment", p["id"], "receivables"): -p["amount"]}
    assert moves == want and len(rows) == len(want)
    assert all(r.debit >= 0 and r.credit >= 0 and (r.debit == 0) != (r.credit == 0) for r in rows)
    owed = defaultdict(Decimal)
    for i in invoices.values():
        owed[i["user_id"]] += i["balance"]
    totals = operators.trial_balance(books.accounting_journal(spark, ledger_dir)).filter("account = 'receivables'").collect()
    assert {r.user_id: r.debit_total - r.credit_total for r in totals} == {u: v for u, v in owed.items() if u in {r.user_id for r in totals}}


def settle(invoices: list) -> list:
    """Use up each credit and each debt in turn."""
    credits = sorted([i["issue_date"], i["id"], -i["balance"]] for i in invoices if i["balance"] < 0)
    debts = sorted([i["due_date"], i["id"], i["balance"]] for i in invoices if i["balance"] > 0)
    out = []
    while credits and debts:
        amount = min(credits[0][2], debts[0][2])
        credits[0][2] -= amount
        debts[0][2] -= amount
        out.append((credits[0][1], debts[0][1], amount, credits[0][2], debts[0][2]))
        credits, debts = ([x for x in side if x[2]] for side in (credits, debts))
    return out


def test_credits_settle_debts_in_turn(spark, ledger_dir, invoices):
    accounts = defaultdict(list)
    for i in invoices.values():
        accounts[i["user_id"], i["client_id"]].append(i)
    want = sorted(row for mine in accounts.values() for row in settle(mine))
    assert sorted(tuple(r)[2:] for r in books.credit_allocation(spark, ledger_dir).collect()) == want


def test_credits_of_50_and_30_against_debts_of_60_and_40(spark):
    day = dt.date(2026, 1, 1)
    made = {"c1": 0, "c2": 0, "d1": 60, "d2": 40}
    rows = [_invoice(id=k, amount=Decimal(v or 1), issue_date=day, due_date=day) for k, v in made.items()]
    paid = [dict(id=k, invoice_id=k, amount=Decimal(v), payment_date=day, method="", created_at=T0) for k, v in (("c1", 51), ("c2", 31))]
    found = operators.credit_allocation(make_ledger(spark, practice_clients=[_client()], invoices=rows, payments=paid)).collect()
    assert sorted((r.credit_invoice_id, r.debt_invoice_id, int(r.amount), int(r.credit_left), int(r.debt_left)) for r in found) == [
        ("c1", "d1", 50, 0, 10), ("c2", "d1", 10, 20, 0), ("c2", "d2", 20, 0, 20),
    ]
