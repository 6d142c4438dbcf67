"""Invoice documents: parties, lines, payments and totals, built for every
invoice at once, and their bulk HTML, text and PDF renderings.

Each child collection (lines, payments) is first reduced to one array per
invoice and then joined once, so building documents never fans out. An
invoice's arrays hold only its own lines and payments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from billing_ledger.functions.dates import display_date, month_label, month_of
from billing_ledger.functions.numbers import amount_in_words, format_quantity, format_rupees, shortest_decimal
from billing_ledger.functions.text import blank_to_null, capitalize_first, escape_markup
from billing_ledger.operators.common import number_rows, owned
from billing_ledger.operators.receivables import invoice_balances, invoice_status_full
from billing_ledger.sources.ledger import Ledger


def _non_empty(values: Column) -> Column:
    return F.filter(values, lambda x: x.isNotNull() & (x != ""))


def billed_to(name: Column, address: Column, city: Column, state: Column, pincode: Column,
              gstin: Column, pan: Column) -> Column:
    """Client block: name, address, 'city, state', pincode, GSTIN and PAN
    lines, empty parts dropped; values print as stored."""
    city_state = F.array_join(_non_empty(F.array(city, state)), ", ")
    return _non_empty(
        F.array(
            name,
            address,
            city_state,
            pincode,
            F.when(gstin != "", F.concat(F.lit("GSTIN: "), gstin)),
            F.when(pan != "", F.concat(F.lit("PAN: "), pan)),
        )
    )


def billed_by(profile: Row) -> Column:
    """Issuer block: company name, each address line, GSTIN and PAN."""
    lines = [profile["companyName"], *(profile["addressLines"] or []),
             f"GSTIN: {profile['gstin']}", f"PAN: {profile['pan']}"]
    return F.array(*[F.lit(v) for v in lines])


def _client_parties(ledger: Ledger) -> DataFrame:
    c = ledger.practice_clients
    return c.select(
        F.col("id").alias("_party_client"),
        billed_to(F.col("name"), F.col("address"), F.col("city"), F.col("state"), F.col("pincode"),
                  F.col("gstin"), F.col("pan")).alias("billed_to"),
    )


def party_blocks(ledger: Ledger, profile: Row) -> DataFrame:
    """Billed-to and billed-by blocks of every invoice_balances row."""
    inv = invoice_balances(ledger).select("invoice_id", "client_id")
    df = inv.join(_client_parties(ledger), inv.client_id == F.col("_party_client"), "inner")
    return df.select("invoice_id", "billed_to", billed_by(profile).alias("billed_by"))


def _attached_sessions(ledger: Ledger) -> DataFrame:
    """Sessions carrying an invoice id whose client exists."""
    clients = ledger.practice_clients.select(F.col("id").alias("_cid"))
    s = ledger.session_logs.filter(F.col("invoice_id").isNotNull())
    return s.join(clients, s.client_id == clients._cid, "left_semi")


def invoice_lines(ledger: Ledger) -> DataFrame:
    """Billable lines of each tenant invoice: attached sessions by date,
    creation time and id; with none, one summary line from the invoice."""
    inv = owned(ledger.invoices)
    inv_ids = inv.select(F.col("id").alias("_iid"))
    sessions = _attached_sessions(ledger)
    sessions = sessions.join(inv_ids, sessions.invoice_id == inv_ids._iid, "left_semi")
    lines = number_rows(
        sessions,
        ["invoice_id"],
        [F.col("session_date").asc(), F.col("created_at").asc(), F.col("id").asc()],
        day="session_date",
        name="line_no",
    ).select(
        "invoice_id",
        "line_no",
        F.col("id").alias("session_id"),
        capitalize_first(F.col("session_type")).alias("item"),
        F.col("notes").alias("detail"),
        F.col("session_date").alias("line_date"),
        F.concat(F.col("duration_minutes").cast("string"), F.lit(" min")).alias("quantity_text"),
        F.col("fee_amount").alias("amount"),
    )
    with_sessions = sessions.select(F.col("invoice_id").alias("_with")).distinct()
    summary = inv.join(with_sessions, inv.id == with_sessions._with, "left_anti").select(
        F.col("id").alias("invoice_id"),
        F.lit(1).alias("line_no"),
        F.lit(None).cast("string").alias("session_id"),
        F.coalesce(blank_to_null(F.col("item_name")), F.lit("Professional services")).alias("item"),
        F.col("description").alias("detail"),
        F.col("issue_date").alias("line_date"),
        F.concat(format_quantity(F.col("quantity")), F.lit(" session(s)")).alias("quantity_text"),
        F.col("amount"),
    )
    return lines.unionByName(summary)


def _payment_arrays(ledger: Ledger) -> DataFrame:
    """Per invoice, its payments newest first (date, then creation, then id)."""
    newest_first = [(-F.unix_date("payment_date")).alias("_date"), (-F.unix_micros("created_at")).alias("_created"), F.col("id")]
    return ledger.payments.groupBy(F.col("invoice_id").alias("_pay_invoice")).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct(*newest_first, "payment_date", "method", "amount"))),
            lambda x: F.struct(
                x["payment_date"].alias("payment_date"), x["method"].alias("method"), x["amount"].alias("amount")
            ),
        ).alias("payments")
    )


def _line_arrays(ledger: Ledger) -> DataFrame:
    lines = invoice_lines(ledger)
    return lines.groupBy(F.col("invoice_id").alias("_line_invoice")).agg(
        F.array_sort(
            F.collect_list(F.struct("line_no", "item", "detail", "line_date", "quantity_text", "amount"))
        ).alias("lines"),
        F.count("session_id").alias("_attached"),
    )


_PAYMENT_TYPE = "array<struct<payment_date:date,method:string,amount:decimal(18,2)>>"


def invoice_documents(ledger: Ledger, profile: Row, as_of: dt.date) -> DataFrame:
    """One nested document per invoice_status row: parties, lines, payments,
    note, session count, totals and amount in words. No tax figures."""
    st = invoice_status_full(ledger, as_of)
    parties = _client_parties(ledger)
    df = (
        st.join(parties, st.client_id == parties._party_client, "inner")
        .join(_line_arrays(ledger), st.invoice_id == F.col("_line_invoice"), "left")
        .join(_payment_arrays(ledger), st.invoice_id == F.col("_pay_invoice"), "left")
    )
    billing_label = month_label(F.col("billing_month"))
    label_for_note = F.when(F.col("billing_month") == "", month_label(month_of(F.col("issue_date")))).otherwise(
        billing_label
    )
    quantity_text = F.when(
        F.col("stored_quantity").isNull() | (F.col("stored_quantity") == 0) | F.isnan(F.col("stored_quantity")), None
    ).otherwise(
        F.when(
            (F.col("stored_quantity") == F.floor(F.col("stored_quantity"))) & (F.abs(F.col("stored_quantity")) < 1e15),
            F.col("stored_quantity").cast("bigint").cast("string"),
        ).otherwise(shortest_decimal(F.col("stored_quantity")))
    )
    session_count = F.when(F.col("_attached") > 0, F.col("_attached").cast("string")).otherwise(
        F.coalesce(quantity_text, F.lit("1"))
    )
    return df.select(
        "invoice_id",
        "user_id",
        "invoice_number",
        "issue_date",
        "due_date",
        F.when(F.col("billing_month") == "", F.lit(None).cast("string")).otherwise(billing_label).alias("month_label"),
        "billed_to",
        billed_by(profile).alias("billed_by"),
        F.coalesce(F.col("lines"), F.array().cast(
            "array<struct<line_no:int,item:string,detail:string,line_date:date,quantity_text:string,amount:decimal(18,2)>>"
        )).alias("lines"),
        F.coalesce(F.col("payments"), F.array().cast(_PAYMENT_TYPE)).alias("payments"),
        F.coalesce(blank_to_null(F.col("description")), F.concat(label_for_note, F.lit(" sessions"))).alias("note"),
        session_count.alias("session_count"),
        "amount",
        "paid_amount",
        "balance",
        amount_in_words(F.col("amount")).alias("amount_words"),
        "client_name",
    )


DOCUMENT_COLUMNS = [
    "invoice_id", "user_id", "invoice_number", "issue_date", "due_date", "month_label", "billed_to", "billed_by",
    "lines", "payments", "note", "session_count", "amount", "paid_amount", "balance", "amount_words",
]


def statement_text(symbol: str = "₹") -> Column:
    """An invoice document's plain-text statement as a list of lines: ten header
    lines, then one line per payment (newest first) or a no-payments line."""
    header = F.array(
        F.lit("Invoice"),
        F.lit(""),
        F.concat(F.lit("Invoice: "), F.col("invoice_number")),
        F.concat(F.lit("Client: "), F.col("client_name")),
        F.concat(F.lit("Issue Date: "), display_date(F.col("issue_date"))),
        F.concat(F.lit("Due Date: "), display_date(F.col("due_date"))),
        F.concat(F.lit("Amount: "), format_rupees(F.col("amount"), symbol)),
        F.concat(F.lit("Paid: "), format_rupees(F.col("paid_amount"), symbol)),
        F.concat(F.lit("Balance: "), format_rupees(F.col("balance"), symbol)),
        F.lit(""),
    )
    pay_lines = F.transform(
        F.col("payments"),
        lambda p: F.concat_ws(
            " | ",
            display_date(p["payment_date"]),
            F.when(p["method"] == "", F.lit("Payment")).otherwise(p["method"]),
            format_rupees(p["amount"], symbol),
        ),
    )
    body = F.when(F.size(F.col("payments")) > 0, pay_lines).otherwise(F.array(F.lit("No payments recorded yet.")))
    return F.concat(header, body)


def statement_lines(docs: DataFrame) -> DataFrame:
    """The plain-text statement of each invoice, one row per line, numbered from 1."""
    return docs.select("invoice_id", F.posexplode(statement_text()).alias("_pos", "text")).select(
        "invoice_id", (F.col("_pos") + 1).cast("int").alias("line_no"), "text"
    )


def _html_list(items: Column) -> Column:
    return F.array_join(F.transform(items, lambda x: F.concat(F.lit("<div>"), escape_markup(x), F.lit("</div>"))), "")


def invoice_html(docs: DataFrame, profile: Row) -> DataFrame:
    """A self-contained HTML page per invoice with its billing month (omitted
    on manual invoices), parties, lines, payments (omitted when there are none), totals in words, bank details, signatory
    and terms. Every value is escaped."""
    bank = profile["bankDetails"] or {}

    def esc(v: object) -> str:
        s = "" if v is None else str(v)
        return (s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")
                .replace('"', "&quot;").replace("'", "&#39;"))

    bank_html = (
        "<section class=\"bank\"><h3>Bank details</h3>"
        f"<div>Account name: {esc(bank['accountName'])}</div>"
        f"<div>Account number: {esc(bank['accountNumber'])}</div>"
        f"<div>IFSC: {esc(bank['ifsc'])}</div>"
        f"<div>Account type: {esc(bank['accountType'])}</div>"
        f"<div>Bank: {esc(bank['bankName'])}</div></section>"
    )
    footer = (
        f"<section class=\"sign\"><div>For {esc(profile['companyName'])}</div>"
        f"<div>{esc(profile['signatoryName'])}</div></section>"
        "<section class=\"terms\"><h3>Terms</h3><div>Payment is due by the due date shown above.</div></section>"
        f"<footer>{esc(profile['brandTagline'])}</footer></body></html>"
    )
    line_rows = F.array_join(
        F.transform(
            F.col("lines"),
            lambda x: F.concat(
                F.lit("<tr><td>"), escape_markup(x["item"]),
                F.lit("</td><td>"), escape_markup(F.coalesce(x["detail"], F.lit(""))),
                F.lit("</td><td>"), display_date(x["line_date"]),
                F.lit("</td><td>"), escape_markup(x["quantity_text"]),
                F.lit("</td><td>"), format_rupees(x["amount"]), F.lit("</td></tr>"),
            ),
        ),
        "",
    )
    pay_rows = F.array_join(
        F.transform(
            F.col("payments"),
            lambda p: F.concat(
                F.lit("<tr><td>"), display_date(p["payment_date"]),
                F.lit("</td><td>"), escape_markup(F.when(p["method"] == "", F.lit("Payment")).otherwise(p["method"])),
                F.lit("</td><td>"), format_rupees(p["amount"]), F.lit("</td></tr>"),
            ),
        ),
        "",
    )
    payments_block = F.when(
        F.size(F.col("payments")) > 0,
        F.concat(F.lit("<section class=\"payments\"><h3>Payments</h3><table>"), pay_rows, F.lit("</table></section>")),
    ).otherwise(F.lit(""))
    html = F.concat(
        F.lit("<!DOCTYPE html><html><head><meta charset=\"utf-8\"><title>Invoice "),
        escape_markup(F.col("invoice_number")),
        F.lit("</title></head><body><h1>Invoice "),
        escape_markup(F.col("invoice_number")),
        F.lit("</h1><div>Issue date: "), display_date(F.col("issue_date")),
        F.lit("</div><div>Due date: "), display_date(F.col("due_date")),
        F.coalesce(F.concat(F.lit("</div><div>Billing month: "), escape_markup(F.col("month_label"))), F.lit("")),
        F.lit("</div><section class=\"parties\"><div class=\"to\"><h3>Billed to</h3>"),
        _html_list(F.col("billed_to")),
        F.lit("</div><div class=\"by\"><h3>Billed by</h3>"),
        _html_list(F.col("billed_by")),
        F.lit("</div></section><p class=\"note\">"), escape_markup(F.col("note")),
        F.lit("</p><table class=\"lines\"><tr><th>Item</th><th>Detail</th><th>Date</th><th>Quantity</th><th>Amount</th></tr>"),
        line_rows,
        F.lit("</table><div>Sessions: "), escape_markup(F.col("session_count")),
        F.lit("</div><div>Amount: "), format_rupees(F.col("amount")),
        F.lit("</div><div>Paid: "), format_rupees(F.col("paid_amount")),
        F.lit("</div><div>Balance: "), format_rupees(F.col("balance")),
        F.lit("</div><div class=\"words\">"), F.coalesce(F.col("amount_words"), F.lit("")),
        F.lit("</div>"),
        payments_block,
        F.lit(bank_html + footer),
    )
    return docs.select(
        "invoice_id",
        F.concat(F.regexp_replace(F.col("invoice_number"), "[^A-Za-z0-9._-]", "_"), F.lit(".html")).alias("file_name"),
        html.alias("html"),
    )

