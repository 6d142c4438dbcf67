"""Plain-Python, one-request-at-a-time versions of the order-dependent jobs.

They follow the written rules literally, with mutable state and a loop in
``seq`` order, and share no code with the Spark jobs, so comparing the two
checks the set-based formulation (windows, first-per-target ranks, the
per-invoice fold) against the sequential meaning.
"""

from __future__ import annotations

import math
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

_SPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace() or c in (0xFEFF, 0x2028, 0x2029))
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
MONTH = re.compile(r"[0-9]{4}-[0-9]{2}")
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def load(path: str, table: str) -> list[dict]:
    return pq.read_table(f"{path}/{table}.parquet").to_pylist()


def trim(s):
    return "" if s is None else s.strip(_SPACE)


def number(s):
    t = trim(s)
    if not NUMBER.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def r2(x: float) -> Decimal:
    d = Decimal(x).copy_abs().quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return -d if x < 0 else d


def real_date(s):
    import datetime as dt

    if s is None or not DATE.fullmatch(s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def firsts(rows: list[dict], actions) -> list[dict]:
    """One row per request_id at its lowest seq, in seq order."""
    best: dict[str, dict] = {}
    for r in rows:
        if r["action"] not in actions:
            continue
        cur = best.get(r["request_id"])
        if cur is None or r["seq"] < cur["seq"]:
            best[r["request_id"]] = r
    return sorted(best.values(), key=lambda r: r["seq"])


def owned(uid) -> bool:
    return uid is not None and uid != ""


def invoice_status(path: str, as_of) -> dict[str, dict]:
    """Status rule for every tenant invoice whose client exists."""
    clients = {c["id"] for c in load(path, "practice_clients")}
    paid: dict[str, Decimal] = {}
    for p in load(path, "payments"):
        paid[p["invoice_id"]] = paid.get(p["invoice_id"], Decimal("0")) + p["amount"]
    out = {}
    for i in load(path, "invoices"):
        if not owned(i["user_id"]) or i["client_id"] not in clients:
            continue
        stored = i["amount"]
        q = i["quantity"] if i["quantity"] else 1.0
        rate = i["rate"] if i["rate"] else (stored if stored else Decimal("0"))
        if i["invoice_kind"] == "monthly_sessions":
            total = stored
        else:
            gst = (i["gst_rate"] or 0.0) if i["rate"] else 0.0
            taxable = r2(q * float(rate))
            tax = r2(float(taxable) * (gst / 100))
            if i["supply_type"] == "inter":
                c = s = Decimal("0")
                g = tax
            else:
                c = s = r2(float(tax) / 2)
                g = Decimal("0")
            total = r2(float(taxable) + float(c) + float(s) + float(g))
        amount = stored if stored else (total if total else Decimal("0"))
        pa = paid.get(i["id"], Decimal("0"))
        bal = amount - pa
        if bal <= Decimal("0.001"):
            status = "Paid"
        elif bal < amount:
            status = "Partial"
        elif i["due_date"] < as_of:
            status = "Overdue"
        else:
            status = "Pending"
        out[i["id"]] = {"user_id": i["user_id"], "amount": amount, "paid": pa, "balance": bal, "status": status}
    return out


def payment_posting(path: str, as_of) -> dict[str, tuple]:
    status = invoice_status(path, as_of)
    remaining = {k: v["balance"] for k, v in status.items()}
    out = {}
    for r in firsts(load(path, "invoice_requests"), {"pay"}):
        inv = status.get(r["invoice_id"])
        if inv is None or inv["user_id"] != r["user_id"]:
            out[r["request_id"]] = ("unknown_invoice", None)
            continue
        value = number(r["amount"])
        if real_date(r["payment_date"]) is None:
            reason = "missing_date"
        elif value is None or value <= 0:
            reason = "invalid_amount"
        elif r2(value) > remaining[r["invoice_id"]]:
            reason = "exceeds_balance"
        else:
            reason = None
            remaining[r["invoice_id"]] -= r2(value)
        out[r["request_id"]] = (reason, remaining[r["invoice_id"]])
    return out


def first_target_removal(path: str, request_table: str, action: str, target_rows: dict[str, str],
                         blocked: set[str], found_reason: str, blocked_reason: str) -> dict[str, str | None]:
    """Generic 'delete once' rule: target must exist for the user; blocked
    targets are refused; a deleted target is unknown to later requests."""
    alive = dict(target_rows)
    out = {}
    for r in firsts(load(path, request_table), {action}):
        owner = alive.get(r["id"])
        if owner is None or owner != r["user_id"]:
            out[r["request_id"]] = found_reason
        elif r["id"] in blocked:
            out[r["request_id"]] = blocked_reason
        else:
            out[r["request_id"]] = None
            del alive[r["id"]]
    return out


def client_onboarding(path: str) -> dict[str, str | None]:
    taken = {(c["user_id"], c["code"]) for c in load(path, "practice_clients")}
    out = {}
    for r in firsts(load(path, "client_requests"), {"create"}):
        name = trim(r["name"])
        code = re.sub("[^A-Z0-9]", "", trim(r["code"]).upper())
        if not name or not code:
            out[r["request_id"]] = "missing_name_or_code"
        elif (r["user_id"], code) in taken:
            out[r["request_id"]] = "duplicate_code"
        else:
            out[r["request_id"]] = None
            taken.add((r["user_id"], code))
    return out


def month_end_billing(path: str) -> dict[str, tuple]:
    clients = {c["id"]: c for c in load(path, "practice_clients")}
    counters = {cid: c["next_invoice_sequence"] for cid, c in clients.items()}
    open_sessions: dict[tuple, list] = {}
    for s in load(path, "session_logs"):
        if s["invoice_id"] is None and owned(s["user_id"]):
            key = (s["user_id"], s["client_id"], s["session_date"].strftime("%Y-%m"))
            open_sessions.setdefault(key, []).append(s)
    out = {}
    for r in firsts(load(path, "invoice_requests"), {"bill"}):
        c = clients.get(r["client_id"])
        issue, due = real_date(r["issue_date"]), real_date(r["due_date"])
        if c is None or c["user_id"] != r["user_id"]:
            out[r["request_id"]] = ("unknown_client",)
            continue
        if r["billing_month"] is None or not MONTH.fullmatch(r["billing_month"]):
            out[r["request_id"]] = ("invalid_month",)
            continue
        if issue is None or due is None or due < issue:
            out[r["request_id"]] = ("invalid_dates",)
            continue
        key = (r["user_id"], r["client_id"], r["billing_month"])
        sessions = open_sessions.pop(key, [])
        if not sessions:
            out[r["request_id"]] = ("no_unbilled_sessions",)
            continue
        amount = sum((s["fee_amount"] for s in sessions), Decimal("0"))
        number_ = f"{c['code']}-{counters[c['id']]:04d}"
        counters[c["id"]] += 1
        out[r["request_id"]] = (None, number_, amount, float(len(sessions)), r2(float(amount) / len(sessions)))
    return out


def identity_sign_in(path: str) -> dict[str, tuple]:
    """Sign-in rule, one request at a time: (reason, outcome, user or None)."""
    tenants = load(path, "tenants")
    by_sub = {t["google_sub"]: t["id"] for t in sorted(tenants, key=lambda t: t["created_at"], reverse=True)
              if t["google_sub"]}
    by_email = {t["email"]: t for t in tenants}
    sub_of = {t["id"]: t["google_sub"] for t in tenants}
    out = {}
    for r in firsts(load(path, "account_requests"), {"google"}):
        sub = r["sub"] or ""
        email = trim(r["email"]).lower()
        if not sub or not email:
            out[r["request_id"]] = ("incomplete_profile", None, None)
        elif r["email_verified"] is not True:
            out[r["request_id"]] = ("unverified_email", None, None)
        elif sub in by_sub:
            out[r["request_id"]] = (None, "signed_in", by_sub[sub])
        elif email in by_email:
            t = by_email[email]
            if sub_of.get(t["id"]):
                out[r["request_id"]] = ("linked_elsewhere", None, None)
            else:
                sub_of[t["id"]] = sub
                by_sub[sub] = t["id"]
                out[r["request_id"]] = (None, "linked", t["id"])
        else:
            new_id = "new:" + r["request_id"]
            by_email[email] = {"id": new_id}
            sub_of[new_id] = sub
            by_sub[sub] = new_id
            out[r["request_id"]] = (None, "created", new_id)
    return out


def gst_split(quantity: float, rate, gst_rate: float, supply_type) -> dict:
    """Tax split with each step rounded by the exact value, halves up."""
    taxable = r2(quantity * float(rate))
    tax = r2(float(taxable) * (gst_rate / 100))
    zero = Decimal("0.00")
    if supply_type == "inter":
        c = s = zero
        g = tax
    else:
        c = s = r2(float(tax) / 2)
        g = zero
    total = r2(float(taxable) + float(c) + float(s) + float(g))
    return {"taxable_amount": taxable, "cgst_amount": c, "sgst_amount": s, "igst_amount": g, "total": total}


def gst_breakdown(path: str) -> dict[str, dict]:
    return {i["id"]: gst_split(i["quantity"], i["rate"], i["gst_rate"], i["supply_type"])
            for i in load(path, "invoices")}


def _session_type(raw) -> str:
    return "supervision" if trim(raw).lower() == "supervision" else "therapy"


def _duration(raw):
    value = number("50" if raw is None or raw == "" else raw)
    if value is None or value <= 0:
        return None
    rounded = math.floor(value + 0.5)
    return rounded if rounded <= 2147483647 else None


def session_logging(path: str) -> dict[str, tuple]:
    clients = {(c["id"], c["user_id"]): c for c in load(path, "practice_clients")}
    out = {}
    for r in firsts(load(path, "session_requests"), {"create"}):
        client = clients.get((r["client_id"], r["user_id"]))
        stype = _session_type(r["session_type"])
        date = real_date(r["session_date"])
        duration = _duration(r["duration_minutes"])
        manual = number(r["fee_amount"])
        if client is None:
            out[r["request_id"]] = ("unknown_client",)
            continue
        if manual is not None and manual > 0:
            fee = r2(manual)
        else:
            fee = client["default_supervision_fee"] if stype == "supervision" else client["default_therapy_fee"]
        if date is None:
            out[r["request_id"]] = ("invalid_date",)
        elif duration is None:
            out[r["request_id"]] = ("invalid_duration",)
        elif fee <= 0:
            out[r["request_id"]] = ("invalid_fee",)
        else:
            out[r["request_id"]] = (None, stype, date, duration, fee, trim(r["notes"]))
    return out


def session_correction(path: str) -> dict[str, tuple]:
    sessions = {(s["id"], s["user_id"]): s for s in load(path, "session_logs")}
    clients = {(c["id"], c["user_id"]) for c in load(path, "practice_clients")}
    out = {}
    for r in firsts(load(path, "session_requests"), {"edit"}):
        s = sessions.get((r["id"], r["user_id"]))
        fee = number("0" if r["fee_amount"] is None or r["fee_amount"] == "" else r["fee_amount"])
        date = real_date(r["session_date"])
        duration = _duration(r["duration_minutes"])
        if s is None:
            out[r["request_id"]] = ("unknown_session",)
        elif s["invoice_id"] is not None:
            out[r["request_id"]] = ("invoiced_session",)
        elif (r["client_id"], r["user_id"]) not in clients:
            out[r["request_id"]] = ("unknown_client",)
        elif date is None or duration is None:
            out[r["request_id"]] = ("invalid_date_or_duration",)
        elif fee is None or fee <= 0:
            out[r["request_id"]] = ("invalid_fee",)
        else:
            out[r["request_id"]] = (None, r["client_id"], _session_type(r["session_type"]), date, duration,
                                    r2(fee), trim(r["notes"]))
    return out


def invoice_desk(path: str, as_of) -> dict[str, tuple]:
    """Voids, shares, payment removals and payments in one seq order:
    (reason, balance after for payments)."""
    status = invoice_status(path, as_of)
    clients = {c["id"] for c in load(path, "practice_clients")}
    invoices = load(path, "invoices")
    owner = {i["id"]: i["user_id"] for i in invoices}
    alive = {i["id"] for i in invoices if i["client_id"] in clients}
    balance = {k: v["balance"] for k, v in status.items()}
    payments = {p["id"]: p for p in load(path, "payments")}
    count: dict[str, int] = {}
    for p in payments.values():
        count[p["invoice_id"]] = count.get(p["invoice_id"], 0) + 1
    removed: set = set()
    out = {}
    for r in firsts(load(path, "invoice_requests"), {"void", "share", "unpay", "pay"}):
        a = r["action"]
        if a == "unpay":
            p = payments.get(r["id"])
            if p is None or r["id"] in removed or p["invoice_id"] not in owner or owner[p["invoice_id"]] != r["user_id"]:
                out[r["request_id"]] = ("unknown_payment", None)
                continue
            removed.add(r["id"])
            count[p["invoice_id"]] -= 1
            if p["invoice_id"] in balance:
                balance[p["invoice_id"]] += p["amount"]
            out[r["request_id"]] = (None, None)
            continue
        inv = r["id"] if a == "void" else r["invoice_id"]
        if inv not in alive or owner.get(inv) != r["user_id"]:
            out[r["request_id"]] = ("unknown_invoice", None)
            continue
        if a == "void":
            if count.get(inv, 0) > 0:
                out[r["request_id"]] = ("has_payments", None)
            else:
                alive.discard(inv)
                out[r["request_id"]] = (None, None)
        elif a == "share":
            out[r["request_id"]] = (None, None)
        else:
            value = number(r["amount"])
            if real_date(r["payment_date"]) is None:
                reason = "missing_date"
            elif value is None or value <= 0:
                reason = "invalid_amount"
            elif r2(value) > balance[inv]:
                reason = "exceeds_balance"
            else:
                reason = None
                balance[inv] -= r2(value)
                count[inv] = count.get(inv, 0) + 1
            out[r["request_id"]] = (reason, balance[inv])
    return out
