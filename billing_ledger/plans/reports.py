"""Report jobs: each reads the ledger snapshot at ``path`` and returns a DataFrame.

The reporting clock is an argument. The defaults are those of the current
snapshot: a March 2026 report month, status dates of 15 April 2026, and the
36 months from April 2023 that the ledger spans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from billing_ledger.operators import listings, receivables, reports
from billing_ledger.sources.ledger import read_ledger

REPORT_MONTH = "2026-03"
AS_OF = dt.date(2026, 4, 15)
NOW = dt.datetime(2026, 4, 15, tzinfo=dt.timezone.utc)
SPAN = ("2023-04", "2026-03")


def payment_totals(spark: SparkSession, path: str) -> DataFrame:
    return receivables.payment_totals(read_ledger(spark, path))


def invoice_balances(spark: SparkSession, path: str) -> DataFrame:
    return receivables.invoice_balances(read_ledger(spark, path)).select(
        "invoice_id", "user_id", "client_id", "invoice_number", "client_name", "client_code",
        "amount", "paid_amount", "balance",
    )


def gst_breakdown(spark: SparkSession, path: str) -> DataFrame:
    return receivables.gst_breakdown(read_ledger(spark, path))


def invoice_status(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    return receivables.invoice_status(read_ledger(spark, path), as_of)


def pending_invoices(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    return receivables.pending_invoices(read_ledger(spark, path), as_of)


def overdue_invoices(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    return receivables.overdue_invoices(read_ledger(spark, path), as_of)


def portfolio_summary(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    return receivables.portfolio_summary(read_ledger(spark, path), as_of)


def client_outstanding(spark: SparkSession, path: str) -> DataFrame:
    return receivables.client_outstanding(read_ledger(spark, path))


def client_invoice_counts(spark: SparkSession, path: str) -> DataFrame:
    return receivables.client_invoice_counts(read_ledger(spark, path))


def receivables_by_status(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    return receivables.receivables_by_status(read_ledger(spark, path), as_of)


def gst_liability_by_month(spark: SparkSession, path: str) -> DataFrame:
    return receivables.gst_liability_by_month(read_ledger(spark, path))


def monthly_metrics(spark: SparkSession, path: str, month: str = REPORT_MONTH) -> DataFrame:
    return reports.monthly_metrics(read_ledger(spark, path), month)


def client_month_report(spark: SparkSession, path: str, month: str = REPORT_MONTH) -> DataFrame:
    return reports.client_month_report(read_ledger(spark, path), month)


def income_by_month(spark: SparkSession, path: str, span: tuple[str, str] = SPAN) -> DataFrame:
    return reports.income_by_month(read_ledger(spark, path), *span)


def client_month_history(spark: SparkSession, path: str) -> DataFrame:
    return reports.client_month_history(read_ledger(spark, path))


def unbilled_backlog(spark: SparkSession, path: str) -> DataFrame:
    return reports.unbilled_backlog(read_ledger(spark, path))


def late_logged_sessions(spark: SparkSession, path: str) -> DataFrame:
    return reports.late_logged_sessions(read_ledger(spark, path))


def monthly_invoice_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    return reports.monthly_invoice_reconciliation(read_ledger(spark, path))


def active_clients_approx(spark: SparkSession, path: str) -> DataFrame:
    return reports.active_clients_approx(read_ledger(spark, path))


def sessions_with_client(spark: SparkSession, path: str) -> DataFrame:
    return listings.sessions_with_client(read_ledger(spark, path)).select(
        "session_id", "user_id", "client_id", "client_name", "client_code", "session_date", "fee_amount", "invoice_id"
    )


def invoices_with_client(spark: SparkSession, path: str) -> DataFrame:
    return listings.invoices_with_client(read_ledger(spark, path))


def payments_with_owner(spark: SparkSession, path: str) -> DataFrame:
    return listings.payments_with_owner(read_ledger(spark, path)).select(
        "payment_id", "invoice_id", "user_id", "invoice_number", "client_id", "client_name", "amount", "payment_date"
    )


def invoice_share_status(spark: SparkSession, path: str) -> DataFrame:
    return listings.invoice_share_status(read_ledger(spark, path))


def shared_invoice_lookup(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    return listings.shared_invoice_lookup(read_ledger(spark, path), as_of)


def payment_history(spark: SparkSession, path: str) -> DataFrame:
    return listings.payment_history(read_ledger(spark, path))


def recent_sessions(spark: SparkSession, path: str) -> DataFrame:
    return listings.recent_sessions(read_ledger(spark, path))


def recent_payments(spark: SparkSession, path: str) -> DataFrame:
    return listings.recent_payments(read_ledger(spark, path))


def client_directory(spark: SparkSession, path: str) -> DataFrame:
    return listings.client_directory(read_ledger(spark, path))


def invoice_register(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    return listings.invoice_register(read_ledger(spark, path), as_of)


def overdue_notices(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    return listings.overdue_notices(read_ledger(spark, path), as_of)


def invoice_dependents(spark: SparkSession, path: str) -> DataFrame:
    return listings.invoice_dependents(read_ledger(spark, path))


def client_dependents(spark: SparkSession, path: str) -> DataFrame:
    return listings.client_dependents(read_ledger(spark, path))


def tenant_directory(spark: SparkSession, path: str) -> DataFrame:
    return listings.tenant_directory(read_ledger(spark, path))


def active_logins(spark: SparkSession, path: str, now: dt.datetime = NOW) -> DataFrame:
    return listings.active_logins(read_ledger(spark, path), now)


def receivables_aging(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    return receivables.receivables_aging(read_ledger(spark, path), as_of)


def collection_lag_by_month(spark: SparkSession, path: str) -> DataFrame:
    return reports.collection_lag_by_month(read_ledger(spark, path))
