"""The dashboard job: one summary row per tenant plus the report tables behind
each tenant's dashboard, computed for all tenants in one run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billing_ledger.operators import listings, receivables, reports
from billing_ledger.sources.ledger import Ledger, read_ledger
from billing_ledger.sources.snapshot import publish_outputs

REPORT_MONTH = "2026-03"
AS_OF = dt.date(2026, 4, 15)


def dashboard_summary(ledger: Ledger, month: str, as_of: dt.date) -> DataFrame:
    """Per tenant with its email: the month's metrics and the lifetime
    portfolio figures, zero-filled. Both inputs are one row per tenant, so
    the join is one-to-one."""
    metrics = reports.monthly_metrics(ledger, month)
    portfolio = receivables.portfolio_summary(ledger, as_of)
    tenants = ledger.tenants.select(F.col("id").alias("user_id"), "email")
    return tenants.join(metrics, "user_id", "left").join(portfolio, "user_id", "left").select(
        "user_id",
        "email",
        "session_count",
        "billed_from_sessions",
        "collected_from_payments",
        "pending_for_month",
        "client_count",
        "invoice_count",
        "pending_invoice_count",
        "overdue_invoice_count",
        "total_collected",
        "total_outstanding",
    )


def dashboard_tables(ledger: Ledger, month: str, as_of: dt.date) -> dict[str, DataFrame]:
    """The report tables each dashboard shows, for every tenant."""
    return {
        "tenant_dashboard": dashboard_summary(ledger, month, as_of),
        "client_month_report": reports.client_month_report(ledger, month),
        "pending_invoices": receivables.pending_invoices(ledger, as_of),
        "recent_sessions": listings.recent_sessions(ledger),
        "recent_payments": listings.recent_payments(ledger),
        "client_directory": listings.client_directory(ledger),
        "invoice_register": listings.invoice_register(ledger, as_of),
    }


def tenant_dashboard(spark: SparkSession, path: str, month: str = REPORT_MONTH, as_of: dt.date = AS_OF) -> DataFrame:
    return dashboard_summary(read_ledger(spark, path), month, as_of)


def publish_dashboards(
    spark: SparkSession, path: str, root: str, run_id: str, month: str = REPORT_MONTH, as_of: dt.date = AS_OF
) -> str:
    """Write the summary and every side table of one run, then commit them together."""
    return publish_outputs(spark, dashboard_tables(read_ledger(spark, path), month, as_of), root, run_id)
