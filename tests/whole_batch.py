"""A whole request batch applied one request at a time, in plain Python."""

from __future__ import annotations

import re
from decimal import Decimal

from tests.brute import MONTH, _duration, _session_type, firsts, invoice_status, load, number, owned, r2, real_date, trim


class Books:
    """The ledger as requests leave it, with one method per kind of request."""

    def __init__(self, path: str, as_of):
        self.clients = {c["id"]: dict(c) for c in load(path, "practice_clients")}
        self.sessions = {s["id"]: dict(s) for s in load(path, "session_logs")}
        self.invoices = {i["id"]: dict(i) for i in load(path, "invoices")}
        self.payments = {p["id"]: dict(p) for p in load(path, "payments")}
        self.balance = {k: v["balance"] for k, v in invoice_status(path, as_of).items()}
        self.of_client: dict = {}
        for s in self.sessions.values():
            self.of_client.setdefault(s["client_id"], {})[s["id"]] = s
        self.on_invoice: dict = {}
        for s in self.sessions.values():
            self.on_invoice.setdefault(s["invoice_id"], []).append(s)
        self.invoices_of: dict = {}
        for i in self.invoices.values():
            self.invoices_of.setdefault(i["client_id"], {})[i["id"]] = i
        self.paid: dict = {}
        for p in self.payments.values():
            self.paid[p["invoice_id"]] = self.paid.get(p["invoice_id"], 0) + 1
        self.codes = {(c["user_id"], c["code"]): c["id"] for c in self.clients.values()}

    def client(self, r, key="client_id"):
        c = self.clients.get(r[key])
        return c if c and c["user_id"] == r["user_id"] and r["user_id"] is not None else None

    def invoice(self, r, key):
        i = self.invoices.get(r[key])
        return i if i and i["user_id"] == r["user_id"] and r["user_id"] is not None and i["client_id"] in self.clients else None

    def client_create(self, r):
        name, code = trim(r["name"]), re.sub("[^A-Z0-9]", "", trim(r["code"]).upper())
        if not name or not code:
            return "missing_name_or_code"
        if (r["user_id"], code) in self.codes:
            return "duplicate_code"
        self.codes[r["user_id"], code] = "new"
        return None

    def client_delete(self, r):
        c = self.client(r, "id")
        if c is None:
            return "unknown_client"
        mine = [*self.of_client.get(c["id"], {}).values(), *self.invoices_of.get(c["id"], {}).values()]
        if any(x["user_id"] == c["user_id"] for x in mine):
            return "has_dependents"
        del self.clients[c["id"]]
        del self.codes[c["user_id"], c["code"]]
        return None

    def session_create(self, r):
        c = self.client(r)
        if c is None:
            return "unknown_client"
        kind, date, duration, fee = _session_type(r["session_type"]), real_date(r["session_date"]), _duration(r["duration_minutes"]), number(r["fee_amount"])
        fee = r2(fee) if fee is not None and fee > 0 else c[f"default_{kind}_fee"]
        if date is None or duration is None or fee <= 0:
            return "invalid_date" if date is None else "invalid_duration" if duration is None else "invalid_fee"
        new = {"id": r["request_id"], "user_id": r["user_id"], "client_id": c["id"], "session_date": date, "fee_amount": fee, "invoice_id": None}
        self.of_client.setdefault(c["id"], {})[new["id"]] = self.sessions[new["id"]] = new
        return None

    def open_session(self, r):
        s = self.sessions.get(r["id"])
        if s is None or s["user_id"] != r["user_id"] or r["user_id"] is None:
            return None, "unknown_session"
        return s, "invoiced_session" if s["invoice_id"] is not None else None

    def session_edit(self, r):
        s, reason = self.open_session(r)
        if reason:
            return reason
        if self.client(r) is None:
            return "unknown_client"
        date, duration, fee = real_date(r["session_date"]), _duration(r["duration_minutes"]), number(r["fee_amount"] or "0")
        if date is None or duration is None:
            return "invalid_date_or_duration"
        if fee is None or fee <= 0:
            return "invalid_fee"
        del self.of_client[s["client_id"]][s["id"]]
        s.update(client_id=r["client_id"], session_date=date, fee_amount=r2(fee))
        self.of_client.setdefault(s["client_id"], {})[s["id"]] = s
        return None

    def session_delete(self, r):
        s, reason = self.open_session(r)
        if reason:
            return reason
        del self.sessions[s["id"]], self.of_client[s["client_id"]][s["id"]]
        return None

    def invoice_bill(self, r):
        c, issue, due = self.client(r), real_date(r["issue_date"]), real_date(r["due_date"])
        if c is None:
            return "unknown_client"
        if r["billing_month"] is None or not MONTH.fullmatch(r["billing_month"]):
            return "invalid_month"
        if issue is None or due is None or due < issue:
            return "invalid_dates"
        mine = [
            s for s in self.of_client.get(c["id"], {}).values()
            if owned(s["user_id"]) and s["user_id"] == c["user_id"] and s["invoice_id"] is None and s["session_date"].strftime("%Y-%m") == r["billing_month"]
        ]
        if not mine:
            return "no_unbilled_sessions"
        new = {"id": r["request_id"], "user_id": r["user_id"], "client_id": c["id"], "invoice_number": f"{c['code']}-{c['next_invoice_sequence']:04d}"}
        c["next_invoice_sequence"] += 1
        self.invoices[new["id"]] = self.invoices_of.setdefault(c["id"], {})[new["id"]] = new
        for s in mine:
            s["invoice_id"] = new["id"]
        self.balance[new["id"]] = self.amount = sum((s["fee_amount"] for s in mine), Decimal(0))
        self.about = new
        return None

    def invoice_void(self, r):
        i = self.invoice(r, "id")
        if i is None:
            return "unknown_invoice"
        if self.paid.get(i["id"]):
            return "has_payments"
        for s in self.on_invoice.get(i["id"], []):
            s["invoice_id"] = None
        del self.invoices[i["id"]], self.invoices_of[i["client_id"]][i["id"]]
        self.balance.pop(i["id"], None)
        self.about = i
        return None

    def invoice_share(self, r):
        self.about = self.invoice(r, "invoice_id")
        return None if self.about else "unknown_invoice"

    def invoice_pay(self, r):
        i, value = self.invoice(r, "invoice_id"), number(r["amount"])
        if i is None or i["id"] not in self.balance:
            return "unknown_invoice"
        if real_date(r["payment_date"]) is None:
            return "missing_date"
        if value is None or value <= 0:
            return "invalid_amount"
        if r2(value) > self.balance[i["id"]]:
            return "exceeds_balance"
        self.balance[i["id"]] -= r2(value)
        self.paid[i["id"]] = self.paid.get(i["id"], 0) + 1
        self.about, self.amount = i, r2(value)
        return None

    def invoice_unpay(self, r):
        p = self.payments.get(r["id"])
        i = p and self.invoices.get(p["invoice_id"])
        if not i or i["user_id"] != r["user_id"] or r["user_id"] is None:
            return "unknown_payment"
        del self.payments[p["id"]]
        self.paid[i["id"]] -= 1
        if i["id"] in self.balance:
            self.balance[i["id"]] += p["amount"]
        self.about, self.amount = i, p["amount"]
        return None


def apply(path: str, as_of, tables=("client", "session", "invoice")) -> tuple[dict, Books]:
    """(table, request) -> (reason, invoice number, amount, balance after), and the books at the end."""
    actions = {"client": {"create", "delete"}, "session": {"create", "edit", "delete"}, "invoice": {"bill", "pay", "unpay", "void", "share"}}
    # a request id counts once per action, like a form of its own
    rows = [(r["seq"], t, a, r) for t in tables for a in actions[t] for r in firsts(load(path, f"{t}_requests"), {a})]
    books, out = Books(path, as_of), {}
    for _, table, action, r in sorted(rows, key=lambda x: x[0]):
        books.about = books.amount = None
        reason = getattr(books, f"{table}_{action}")(r)
        about = books.about if reason is None else None
        out[table, action, r["request_id"]] = (reason, about and about["invoice_number"], books.amount if about else None, books.balance.get(about["id"]) if about else None)
    return out, books
