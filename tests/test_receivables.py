"""Invoice status, tax split and receivables reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from billing_ledger.operators import receivables, reports
from billing_ledger.plans import reports as jobs
from tests import brute
from tests.helpers import make_ledger
from tests.test_requests import T0, _client, _invoice

AS_OF = dt.date(2026, 4, 15)


def _pay(pid, inv, amount, day=dt.date(2026, 4, 1)):
    return dict(id=pid, invoice_id=inv, amount=Decimal(amount), payment_date=day, method="", created_at=T0)


def test_status_cases(spark):
    yesterday, today = dt.date(2026, 4, 14), dt.date(2026, 4, 15)
    invoices = [
        _invoice(id="partial_late", due_date=yesterday),
        _invoice(id="pending_today", due_date=today),
        _invoice(id="overdue", due_date=yesterday),
        _invoice(id="overpaid", due_date=yesterday),
        _invoice(id="zero_amount", amount=Decimal("0"), rate=Decimal("100"), gst_rate=18.0, due_date=yesterday),
        _invoice(id="orphan", client_id="missing"),
        _invoice(id="legacy", user_id=""),
    ]
    pays = [_pay("p1", "partial_late", "40"), _pay("p2", "overpaid", "120")]
    ledger = make_ledger(spark, practice_clients=[_client()], invoices=invoices, payments=pays)
    st = {r["invoice_id"]: r for r in receivables.invoice_status(ledger, AS_OF).collect()}
    assert set(st) == {"partial_late", "pending_today", "overdue", "overpaid", "zero_amount"}
    assert st["partial_late"]["status"] == "Partial"
    assert st["pending_today"]["status"] == "Pending"
    assert st["overdue"]["status"] == "Overdue"
    assert (st["overpaid"]["status"], st["overpaid"]["balance"]) == ("Paid", Decimal("-20.00"))
    assert (st["zero_amount"]["amount"], st["zero_amount"]["balance"]) == (Decimal("118.00"), Decimal("118.00"))
    pending = {r["invoice_id"] for r in receivables.pending_invoices(ledger, AS_OF).collect()}
    assert "zero_amount" not in pending and "partial_late" in pending
    overdue = receivables.overdue_invoices(make_ledger(
        spark, tenants=[dict(id="u1", email="a@x.test", display_name="", created_at=T0)],
        practice_clients=[_client()], invoices=invoices, payments=pays), AS_OF).first()
    # part-paid late invoices count as overdue here, though their status is
    # Partial; so do invoices whose client is missing
    assert (overdue["overdue_count"], overdue["overdue_balance"]) == (3, Decimal("260.00"))
    outstanding = receivables.client_outstanding(ledger).first()
    # 60 + 100 + 100 - 20 + 0 over the client's own invoices
    assert outstanding["outstanding"] == Decimal("240.00")


def test_gst_examples(spark):
    invoices = [
        _invoice(id="inter", quantity=2.0, rate=Decimal("2500"), gst_rate=18.0, supply_type="inter"),
        _invoice(id="intra", quantity=1.0, rate=Decimal("100.05"), gst_rate=18.0, supply_type="intra"),
        _invoice(id="small", quantity=1.0, rate=Decimal("40.20"), gst_rate=5.0, supply_type=""),
        _invoice(id="upper", quantity=1.0, rate=Decimal("100"), gst_rate=18.0, supply_type="INTER"),
    ]
    g = {r["invoice_id"]: r for r in receivables.gst_breakdown(make_ledger(spark, invoices=invoices)).collect()}
    assert (g["inter"]["igst_amount"], g["inter"]["total"], g["inter"]["tax_label_two"]) == (
        Decimal("900.00"), Decimal("5900.00"), "Tax 2")
    assert (g["intra"]["cgst_amount"], g["intra"]["sgst_amount"], g["intra"]["total"]) == (
        Decimal("9.01"), Decimal("9.01"), Decimal("118.07"))
    assert (g["small"]["cgst_amount"], g["small"]["total"]) == (Decimal("1.00"), Decimal("42.20"))
    assert g["upper"]["tax_label_one"] == "CGST"


def test_invoice_status_matches_rule_on_whole_table(spark, ledger_dir):
    want = brute.invoice_status(ledger_dir, AS_OF)
    got = {r["invoice_id"]: r for r in jobs.invoice_status(spark, ledger_dir).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert (g["amount"], g["paid_amount"], g["balance"], g["status"]) == (
            w["amount"], w["paid"], w["balance"], w["status"]), k


def test_month_report_time_bases(spark):
    session = dict(id="s1", user_id="u1", client_id="c1", session_type="therapy", session_date=dt.date(2024, 4, 20),
                   duration_minutes=50, fee_amount=Decimal("100"), notes="", invoice_id="inv1", created_at=T0)
    invoice = _invoice(issue_date=dt.date(2024, 5, 1), due_date=dt.date(2024, 5, 8))
    ledger = make_ledger(spark, practice_clients=[_client()], session_logs=[session], invoices=[invoice],
                         payments=[_pay("p1", "inv1", "40", dt.date(2024, 6, 10))])
    expected = {
        "2024-04": (1, 1, "0.00", "0.00", "0.00"),
        "2024-05": (0, 1, "100.00", "0.00", "60.00"),
        "2024-06": (0, 1, "0.00", "40.00", "0.00"),
    }
    for month, want in expected.items():
        r = reports.client_month_report(ledger, month).first()
        got = (r["session_count"], r["invoice_count"], str(r["invoiced_total"]), str(r["collected_total"]),
               str(r["pending_total"]))
        assert got == want, month
    history = {r["month"] for r in reports.client_month_history(ledger).collect()}
    assert history == set(expected)


def test_client_reports_sum_to_tenant_metrics(spark, ledger_dir):
    ledger_path = ledger_dir
    per_client = jobs.client_month_report(spark, ledger_path).groupBy("user_id").sum("session_count").collect()
    per_tenant = {r["user_id"]: r["session_count"] for r in jobs.monthly_metrics(spark, ledger_path).collect()}
    for r in per_client:
        assert r[1] <= per_tenant[r["user_id"]]


def test_aging_buckets_match_status_rule(spark, ledger_dir):
    status = brute.invoice_status(ledger_dir, AS_OF)
    invoices = {i["id"]: i for i in brute.load(ledger_dir, "invoices")}
    want: dict[tuple, list] = {}
    for inv_id, s in status.items():
        if s["balance"] <= Decimal("0.001"):
            continue
        days = (AS_OF - invoices[inv_id]["due_date"]).days
        bucket = ("not_due" if days <= 0 else "1-30" if days <= 30 else "31-60" if days <= 60
                  else "61-90" if days <= 90 else "90+")
        acc = want.setdefault((s["user_id"], bucket), [0, Decimal("0"), None])
        acc[0] += 1
        acc[1] += s["balance"]
        acc[2] = days if acc[2] is None else max(acc[2], days)
    got = {(r["user_id"], r["bucket"]): [r["invoice_count"], r["balance_total"], r["max_days_past_due"]]
           for r in jobs.receivables_aging(spark, ledger_dir).collect()}
    assert got == want


def test_gst_breakdown_matches_rule_on_whole_table(spark, ledger_dir):
    want = brute.gst_breakdown(ledger_dir)
    cols = ["taxable_amount", "cgst_amount", "sgst_amount", "igst_amount", "total"]
    got = {r["invoice_id"]: {c: r[c] for c in cols} for r in jobs.gst_breakdown(spark, ledger_dir).collect()}
    assert got == want


def test_status_tax_columns_match_rule(spark, ledger_dir):
    invoices = {i["id"]: i for i in brute.load(ledger_dir, "invoices")}
    rows = jobs.invoice_status(spark, ledger_dir).collect()
    for r in rows:
        i = invoices[r["invoice_id"]]
        if i["invoice_kind"] == "monthly_sessions":
            want = {"taxable_amount": i["amount"], "cgst_amount": 0, "sgst_amount": 0, "igst_amount": 0}
        else:
            q = i["quantity"] if i["quantity"] else 1.0
            rate = i["rate"] if i["rate"] else (i["amount"] if i["amount"] else Decimal("0"))
            gst = (i["gst_rate"] or 0.0) if i["rate"] else 0.0
            want = brute.gst_split(q, rate, gst, i["supply_type"])
            want.pop("total")
        got = {k: r[k] for k in want}
        assert got == want, r["invoice_id"]
