"""Column and preview jobs against their rules on whole tables."""

from __future__ import annotations

from decimal import Decimal

from billing_ledger.plans import columns, requests
from tests import brute


def test_round_amounts(spark, ledger_dir):
    want = {}
    for r in brute.load(ledger_dir, "invoice_requests"):
        if r["action"] != "pay" or r["seq"] in want:
            continue
        v = brute.number(r["amount"])
        if v is None:
            want[r["seq"]] = Decimal("0.00")
        else:
            d = brute.r2(v)
            want[r["seq"]] = d if abs(d) < Decimal("1e16") else None
    got = {r["seq"]: r["amount_value"] for r in columns.round_amounts(spark, ledger_dir).collect()}
    assert got == want


def test_billing_rollup(spark, ledger_dir):
    groups: dict[tuple, list] = {}
    for s in brute.load(ledger_dir, "session_logs"):
        if s["invoice_id"] is None and brute.owned(s["user_id"]):
            key = (s["user_id"], s["client_id"], s["session_date"].strftime("%Y-%m"))
            groups.setdefault(key, []).append(s)
    want = {}
    for key, rows in groups.items():
        amount = sum((r["fee_amount"] for r in rows), Decimal("0"))
        types = {r["session_type"] for r in rows}
        mix = types.pop() if len(types) == 1 else "mixed"
        want[key] = (amount, len(rows), brute.r2(float(amount) / len(rows)), mix, mix[:1].upper() + mix[1:] + " sessions")
    got = {(r["user_id"], r["client_id"], r["month"]): (r["amount"], r["quantity"], r["rate"], r["session_mix"],
                                                         r["item_name"])
           for r in requests.billing_rollup(spark, ledger_dir).collect()}
    assert got == want


def _group(digits: str) -> str:
    """Indian grouping of a string of digits: last three, then pairs."""
    if len(digits) <= 3:
        return digits
    head, tail = digits[:-3], digits[-3:]
    pairs = []
    while len(head) > 2:
        pairs.insert(0, head[-2:])
        head = head[:-2]
    return ",".join([head] + pairs + [tail])


def test_format_amounts(spark, ledger_dir):
    want = {}
    for p in brute.load(ledger_dir, "payments"):
        a = p["amount"]
        whole, frac = f"{abs(a):.2f}".split(".")
        want[p["id"]] = ("-" if a < 0 else "") + "₹" + _group(whole) + "." + frac
    got = {r["payment_id"]: r["amount_text"] for r in columns.format_amounts(spark, ledger_dir).collect()}
    assert got == want


def test_format_quantities(spark, ledger_dir):
    def text(v):
        d = brute.r2(v)
        whole, frac = f"{abs(d):.2f}".split(".")
        frac = frac.rstrip("0")
        body = _group(whole) + ("." + frac if frac else "")
        return ("-" if d < 0 else "") + body

    want = {i["id"]: (text(i["quantity"]), text(i["gst_rate"]) + "%") for i in brute.load(ledger_dir, "invoices")}
    got = {r["invoice_id"]: (r["quantity_text"], r["gst_rate_text"])
           for r in columns.format_quantities(spark, ledger_dir).collect()}
    assert got == want


ONES = ["", "ONE", "TWO", "THREE", "FOUR", "FIVE", "SIX", "SEVEN", "EIGHT", "NINE", "TEN", "ELEVEN", "TWELVE",
        "THIRTEEN", "FOURTEEN", "FIFTEEN", "SIXTEEN", "SEVENTEEN", "EIGHTEEN", "NINETEEN"]
TENS = ["", "", "TWENTY", "THIRTY", "FORTY", "FIFTY", "SIXTY", "SEVENTY", "EIGHTY", "NINETY"]


def _words(n: int) -> str | None:
    def below_thousand(x: int) -> list[str]:
        out = []
        if x >= 100:
            out += [ONES[x // 100], "HUNDRED"]
            x %= 100
        if x >= 20:
            out.append(TENS[x // 10])
            if x % 10:
                out.append(ONES[x % 10])
        elif x:
            out.append(ONES[x])
        return out

    if n < 0 or n > 19_999_999_999:
        return None
    if n == 0:
        return "ZERO RUPEES ONLY"
    parts = []
    for value, unit in ((n // 10_000_000, "CRORE"), (n // 100_000 % 100, "LAKH"), (n // 1000 % 100, "THOUSAND")):
        if value:
            parts += below_thousand(value) + [unit]
    parts += below_thousand(n % 1000)
    return " ".join(parts) + " RUPEES ONLY"


def test_amounts_in_words(spark, ledger_dir):
    from decimal import ROUND_HALF_UP

    want = {i["id"]: _words(int(i["amount"].quantize(Decimal("1"), rounding=ROUND_HALF_UP)))
            for i in brute.load(ledger_dir, "invoices")}
    got = {r["invoice_id"]: r["words"] for r in columns.amounts_in_words(spark, ledger_dir).collect()}
    assert got == want
