"""Joined views, registers, directories and latest-first listings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billing_ledger.functions.dates import display_date, month_label
from billing_ledger.functions.numbers import format_rupees
from billing_ledger.operators.common import number_rows, owned, top_rows
from billing_ledger.operators.receivables import (
    client_receivables,
    enrich_status,
    invoice_balances,
    invoice_status_full,
    pending_invoices,
)
from billing_ledger.sources.ledger import Ledger

RECENT_LIMIT = 12


def _client_names(ledger: Ledger) -> DataFrame:
    return ledger.practice_clients.select(
        F.col("id").alias("_client_id"), F.col("name").alias("client_name"), F.col("code").alias("client_code")
    )


def sessions_with_client(ledger: Ledger) -> DataFrame:
    """Every session with its client's name and code (matched on client id alone)."""
    s = ledger.session_logs
    clients = _client_names(ledger)
    return s.join(clients, s.client_id == clients._client_id, "inner").select(
        F.col("id").alias("session_id"),
        "user_id",
        "client_id",
        "client_name",
        "client_code",
        "session_type",
        "session_date",
        "fee_amount",
        "invoice_id",
        "created_at",
    )


def invoices_with_client(ledger: Ledger) -> DataFrame:
    """Every invoice with its client's name, code, address and tax identifiers."""
    inv = ledger.invoices.select(F.col("id").alias("invoice_id"), "user_id", "invoice_number", "client_id")
    c = ledger.practice_clients.select(
        F.col("id").alias("_client_id"),
        F.col("name").alias("client_name"),
        F.col("code").alias("client_code"),
        "address",
        "city",
        "state",
        "pincode",
        "gstin",
        "pan",
    )
    return inv.join(c, inv.client_id == c._client_id, "inner").drop("_client_id")


def payments_with_owner(ledger: Ledger) -> DataFrame:
    """Every payment with the tenant, invoice number and client it belongs to."""
    p = ledger.payments
    inv = ledger.invoices.select(
        F.col("id").alias("_inv_id"), "user_id", "invoice_number", F.col("client_id").alias("client_id")
    )
    clients = _client_names(ledger)
    df = p.join(inv, p.invoice_id == inv._inv_id, "inner")
    df = df.join(clients, df.client_id == clients._client_id, "inner")
    return df.select(
        F.col("id").alias("payment_id"),
        "invoice_id",
        "user_id",
        "invoice_number",
        "client_id",
        "client_name",
        "amount",
        "payment_date",
        "method",
        "created_at",
    )


def invoice_share_status(ledger: Ledger) -> DataFrame:
    """Each tenant invoice with '/share/<token>', or '' when it has no link."""
    inv = owned(ledger.invoices).select(F.col("id").alias("invoice_id"), "user_id")
    links = ledger.invoice_share_links.select(
        F.col("invoice_id").alias("_link_invoice"), "token", F.col("created_at").alias("shared_at")
    )
    df = inv.join(links, inv.invoice_id == links._link_invoice, "left")
    return df.select(
        "invoice_id",
        "user_id",
        F.when(F.col("token").isNotNull(), F.concat(F.lit("/share/"), F.col("token")))
        .otherwise(F.lit(""))
        .alias("share_path"),
        "shared_at",
    )


def shared_invoice_lookup(ledger: Ledger, as_of: dt.date) -> DataFrame:
    """The public view behind every share token, with no tenant filter.

    Unknown tokens and links to missing invoices or clients give no row.
    """
    status = enrich_status(invoice_balances(ledger, owned_only=False), as_of)
    links = ledger.invoice_share_links.select("token", F.col("invoice_id").alias("_link_invoice"))
    df = links.join(status, links._link_invoice == status.invoice_id, "inner")
    return df.select(
        "token",
        "invoice_id",
        "invoice_number",
        "client_name",
        "issue_date",
        "due_date",
        "amount",
        "paid_amount",
        "balance",
        "status",
    )


def payment_history(ledger: Ledger) -> DataFrame:
    """All payments of every tenant invoice, newest first per invoice."""
    inv = owned(ledger.invoices).select(F.col("id").alias("_inv_id"), "user_id")
    p = ledger.payments
    df = p.join(inv, p.invoice_id == inv._inv_id, "inner")
    df = number_rows(
        df,
        ["invoice_id"],
        [F.col("payment_date").desc(), F.col("created_at").desc(), F.col("id").asc()],
        day="payment_date",
        newest_first=True,
    )
    return df.select(
        F.col("id").alias("payment_id"),
        "invoice_id",
        "user_id",
        "payment_date",
        "amount",
        "method",
        "created_at",
        "position",
    )


def recent_sessions(ledger: Ledger, k: int = RECENT_LIMIT) -> DataFrame:
    """The ``k`` latest sessions of each tenant with client name and code."""
    df = owned(sessions_with_client(ledger))
    df = top_rows(
        df,
        ["user_id"],
        [F.col("session_date").desc(), F.col("created_at").desc(), F.col("session_id").asc()],
        k,
    )
    return df.select(
        "user_id",
        "position",
        "session_id",
        "client_name",
        "client_code",
        "session_type",
        "session_date",
        "fee_amount",
        F.col("invoice_id").isNotNull().alias("invoiced"),
    )


def recent_payments(ledger: Ledger, k: int = RECENT_LIMIT) -> DataFrame:
    """The ``k`` latest payments of each tenant with invoice number and client name."""
    df = owned(payments_with_owner(ledger))
    df = top_rows(
        df,
        ["user_id"],
        [F.col("payment_date").desc(), F.col("created_at").desc(), F.col("payment_id").asc()],
        k,
    )
    return df.select(
        "user_id", "position", "payment_id", "invoice_number", "client_name", "payment_date", "amount", "method"
    )


def client_directory(ledger: Ledger) -> DataFrame:
    """Each tenant's clients newest first, with fees, outstanding and invoice count."""
    c = owned(ledger.practice_clients)
    stats = client_receivables(ledger).select(
        F.col("client_id").alias("_cid"), F.col("user_id").alias("_uid"), "outstanding", "invoice_count"
    )
    df = c.join(stats, (c.id == stats._cid) & (c.user_id == stats._uid), "left")
    df = number_rows(
        df, ["user_id"], [F.col("created_at").desc(), F.col("id").asc()], day="created_at", newest_first=True
    )
    return df.select(
        "user_id",
        "position",
        F.col("id").alias("client_id"),
        "name",
        "code",
        "client_type",
        "default_therapy_fee",
        "default_supervision_fee",
        "outstanding",
        "invoice_count",
    )


def invoice_register(ledger: Ledger, as_of: dt.date) -> DataFrame:
    """Each tenant's invoices newest first with month label, amounts, status,
    settled flag and share path."""
    status = invoice_status_full(ledger, as_of)
    links = ledger.invoice_share_links.select(F.col("invoice_id").alias("_link_invoice"), "token")
    df = status.join(links, status.invoice_id == links._link_invoice, "left")
    df = number_rows(
        df, ["user_id"], [F.col("created_at").desc(), F.col("invoice_id").asc()], day="created_at", newest_first=True
    )
    return df.select(
        "user_id",
        "position",
        "invoice_id",
        "invoice_number",
        month_label(F.col("billing_month")).alias("month_label"),
        "amount",
        "paid_amount",
        "balance",
        "status",
        (F.col("status") == "Paid").alias("settled"),
        F.when(F.col("token").isNotNull(), F.concat(F.lit("/share/"), F.col("token")))
        .otherwise(F.lit(""))
        .alias("share_path"),
    )


def overdue_notices(ledger: Ledger, as_of: dt.date) -> DataFrame:
    """Reminder list of past-due unpaid or part-paid invoices per tenant."""
    df = pending_invoices(ledger, as_of).drop("position").filter(F.col("due_date") < F.lit(as_of))
    df = number_rows(
        df, ["user_id"], [F.col("due_date").asc(), F.col("invoice_id").asc()], day="due_date"
    )
    return df.select(
        "user_id",
        "invoice_id",
        "invoice_number",
        "client_name",
        "status",
        F.datediff(F.lit(as_of), F.col("due_date")).alias("days_overdue"),
        format_rupees(F.col("balance")).alias("balance_text"),
        display_date(F.col("due_date")).alias("due_text"),
        "position",
    )


def invoice_dependents(ledger: Ledger) -> DataFrame:
    """Per tenant invoice: payments and sessions that depend on it, and whether
    it may be deleted (only payments block deletion)."""
    inv = owned(ledger.invoices).select(F.col("id").alias("invoice_id"), "user_id")
    pays = ledger.payments.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("payment_count"))
    sess = (
        ledger.session_logs.filter(F.col("invoice_id").isNotNull())
        .groupBy("invoice_id", "user_id")
        .agg(F.count(F.lit(1)).alias("session_count"))
    )
    df = inv.join(pays, "invoice_id", "left").join(sess, ["invoice_id", "user_id"], "left")
    zero = F.lit(0).cast("bigint")
    df = df.select(
        "invoice_id",
        "user_id",
        F.coalesce("payment_count", zero).alias("payment_count"),
        F.coalesce("session_count", zero).alias("session_count"),
    )
    return df.withColumn("deletable", F.col("payment_count") == 0)


def client_dependents(ledger: Ledger) -> DataFrame:
    """Per tenant client: sessions and invoices that depend on it, and whether
    it may be deleted (both must be 0; balances play no part)."""
    c = owned(ledger.practice_clients).select(F.col("id").alias("client_id"), "user_id")
    sess = ledger.session_logs.groupBy("client_id", "user_id").agg(F.count(F.lit(1)).alias("session_count"))
    inv = ledger.invoices.groupBy("client_id", "user_id").agg(F.count(F.lit(1)).alias("invoice_count"))
    df = c.join(sess, ["client_id", "user_id"], "left").join(inv, ["client_id", "user_id"], "left")
    zero = F.lit(0).cast("bigint")
    df = df.select(
        "client_id",
        "user_id",
        F.coalesce("session_count", zero).alias("session_count"),
        F.coalesce("invoice_count", zero).alias("invoice_count"),
    )
    return df.withColumn("deletable", (F.col("session_count") == 0) & (F.col("invoice_count") == 0))


def tenant_directory(ledger: Ledger) -> DataFrame:
    """All tenant accounts oldest first, their count, and the earliest marked.

    The count is a one-row aggregate broadcast to every row; accounts are
    numbered within their day, so no task sorts all of them.
    """
    t = ledger.tenants
    count = t.agg(F.count(F.lit(1)).alias("tenant_count"))
    df = number_rows(t, [], [F.col("created_at").asc(), F.col("id").asc()], day="created_at")
    df = df.crossJoin(F.broadcast(count))
    return df.select(
        F.col("id").alias("user_id"),
        "email",
        "created_at",
        "position",
        "tenant_count",
        (F.col("position") == 1).alias("is_earliest"),
    )


def active_logins(ledger: Ledger, now: dt.datetime) -> DataFrame:
    """Login records still valid at ``now`` with the account's email."""
    logins = ledger.logins.filter(F.col("expires_at") >= F.lit(now))
    t = ledger.tenants.select(F.col("id").alias("_tid"), "email")
    return logins.join(t, logins.user_id == t._tid, "inner").select(
        F.col("id").alias("login_id"), "user_id", "email", "expires_at"
    )
