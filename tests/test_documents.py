"""Invoice documents, statements, HTML and PDF."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from billing_ledger.operators import documents, pdf
from tests.helpers import make_ledger
from tests.test_requests import T0, _client, _invoice

AS_OF = dt.date(2026, 4, 15)
# a made-up issuer for the test
PROFILE = {
    "companyName": "Test Practice", "addressLines": ["1 Road", "Town"], "gstin": "GST1", "pan": "PAN1",
    "countryOfSupply": "India", "stateName": "State", "stateCode": "00",
    "bankDetails": {"accountName": "Acct", "accountNumber": "0001", "ifsc": "IFSC0", "accountType": "Current",
                    "bankName": "Bank"},
    "signatoryName": "Signer", "brandTagline": "Tagline",
}


def _ledger(spark, payments=()):
    sessions = [
        dict(id=f"s{i}", user_id="u1", client_id="c1", session_type=t, session_date=dt.date(2026, 3, d),
             duration_minutes=50, fee_amount=Decimal("1000"), notes=n, invoice_id="inv1",
             created_at=T0 + dt.timedelta(minutes=i))
        for i, (t, d, n) in enumerate([("therapy", 9, "b <note>"), ("supervision", 2, ""), ("therapy", 9, "a")])
    ]
    return make_ledger(
        spark,
        practice_clients=[_client(name="A", state="S")],
        invoices=[
            _invoice(id="inv1", invoice_kind="monthly_sessions", billing_month="2026-03", amount=Decimal("3000"),
                     quantity=3.0, rate=Decimal("1000")),
            _invoice(id="inv2", invoice_number="ACME-0002", description="", item_name="", quantity=1.5,
                     amount=Decimal("150"), billing_month=""),
        ],
        session_logs=sessions,
        payments=list(payments),
    )


def test_party_blocks_drop_empty_parts(spark):
    got = {r["invoice_id"]: r for r in documents.party_blocks(_ledger(spark), PROFILE).collect()}
    assert got["inv1"]["billed_to"] == ["A", "S"]
    assert got["inv1"]["billed_by"] == ["Test Practice", "1 Road", "Town", "GSTIN: GST1", "PAN: PAN1"]


def test_lines_and_documents(spark):
    ledger = _ledger(spark, payments=[
        dict(id="p1", invoice_id="inv1", amount=Decimal("500"), payment_date=dt.date(2026, 4, 2), method="",
             created_at=T0),
        dict(id="p2", invoice_id="inv1", amount=Decimal("700"), payment_date=dt.date(2026, 4, 5), method="UPI",
             created_at=T0),
    ])
    lines = {(r["invoice_id"], r["line_no"]): r for r in documents.invoice_lines(ledger).collect()}
    assert [lines[("inv1", i)]["session_id"] for i in (1, 2, 3)] == ["s1", "s0", "s2"]
    assert lines[("inv1", 1)]["item"] == "Supervision" and lines[("inv1", 1)]["quantity_text"] == "50 min"
    summary = lines[("inv2", 1)]
    assert (summary["item"], summary["quantity_text"], summary["session_id"]) == (
        "Professional services", "1.5 session(s)", None)
    docs = {r["invoice_id"]: r for r in documents.invoice_documents(ledger, PROFILE, AS_OF).collect()}
    d1, d2 = docs["inv1"], docs["inv2"]
    assert (d1["note"], d1["session_count"], d1["month_label"]) == ("March 2026 sessions", "3", "March 2026")
    assert [p["method"] for p in d1["payments"]] == ["UPI", ""]
    assert (d1["paid_amount"], d1["balance"]) == (Decimal("1200.00"), Decimal("1800.00"))
    assert d1["amount_words"] == "THREE THOUSAND RUPEES ONLY"
    assert (d2["note"], d2["session_count"], d2["month_label"]) == ("March 2026 sessions", "1.5", None)
    text = {(r["invoice_id"], r["line_no"]): r["text"] for r in
            documents.statement_lines(documents.invoice_documents(ledger, PROFILE, AS_OF)).collect()}
    assert text[("inv1", 1)] == "Invoice" and text[("inv1", 2)] == ""
    assert text[("inv1", 5)] == "Issue Date: 01 Mar 2026"
    assert text[("inv1", 9)] == "Balance: ₹1,800.00"
    assert text[("inv1", 11)] == "05 Apr 2026 | UPI | ₹700.00"
    assert text[("inv1", 12)] == "02 Apr 2026 | Payment | ₹500.00"
    assert text[("inv2", 11)] == "No payments recorded yet."
    html = {r["invoice_id"]: r["html"] for r in documents.invoice_html(
        documents.invoice_documents(ledger, PROFILE, AS_OF), PROFILE).collect()}
    assert "b &lt;note&gt;" in html["inv1"] and "<note>" not in html["inv1"]
    assert "Payments" in html["inv1"] and "Payments" not in html["inv2"]
    assert "Billing month: March 2026" in html["inv1"] and "Billing month" not in html["inv2"]


def _check_pdf(data: bytes) -> int:
    """Validate the cross-reference table; return the page count."""
    assert data.startswith(b"%PDF-1.4") and data.rstrip().endswith(b"%%EOF")
    start = int(re.search(rb"startxref\n(\d+)", data).group(1))
    assert data[start:start + 4] == b"xref"
    count = int(re.search(rb"xref\n0 (\d+)", data).group(1))
    entries = re.findall(rb"(\d{10}) 00000 n ", data[start:])
    assert len(entries) == count - 1
    for num, off in enumerate(entries, start=1):
        assert data[int(off):].startswith(f"{num} 0 obj".encode())
    return int(re.search(rb"/Count (\d+)", data).group(1))


def test_pdf_structure_and_pagination():
    lines = [f"line {i} (paren) back\\slash ₹" for i in range(120)]
    data = pdf.render_pdf(lines)
    assert _check_pdf(data) == 3
    assert b"\\(paren\\)" in data and b"back\\\\slash" in data


def _read_back(data: bytes) -> str:
    """The text of a PDF as a reader takes it: exact text where given, else what is printed."""
    out = []
    for exact, shown in re.findall(rb"(?:ActualText <FEFF([0-9A-F]*)> >> BDC )?\(((?:[^\\()]|\\.)*)\) Tj", data):
        out.append(bytes.fromhex(exact.decode()).decode("utf-16-be") if exact else re.sub(rb"\\(.)", rb"\1", shown).decode("cp1252"))
    return "".join(out)


def test_pdf_keeps_long_and_foreign_names():
    # made-up names
    names = ["Client: " + "Anneliese von und zu Sonnenberg-Hohenlohe " * 9, "Client: अनुराधा श्रीनिवासन (डॉ.)", "Client: " + "W" * 200, "Wer? Œuvre – 張偉"]
    data = pdf.render_pdf(names)
    _check_pdf(data)
    assert _read_back(data) == "".join(names)
    for name in names:
        assert all(pdf.text_width(piece.rstrip()) <= pdf.PAGE_WIDTH - 2 * pdf.LEFT for piece in pdf.wrap(name))


def test_pdf_export_names_files(spark):
    docs = documents.invoice_documents(_ledger(spark), PROFILE, dt.date(2026, 4, 15))
    out = {r["file_name"]: r["pdf"] for r in pdf.invoice_pdfs(docs).collect()}
    assert set(out) == {"u1/ACME-0001.pdf", "u1/ACME-0002.pdf"}
    for data in out.values():
        assert _check_pdf(bytes(data)) == 1
        assert b"INR 3,000.00" in bytes(data) or b"INR 150.00" in bytes(data)
