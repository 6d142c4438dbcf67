"""Income and activity reports by tenant, client and month.

Each report unions per-row *contributions* from sessions, payments and
invoices, keyed by (owner, month), and aggregates them in one grouped pass.
Dates are filtered with ranges so the predicate reaches the Parquet scan.
Month measures follow the ledger's mixed time bases:

* sessions count by ``session_date``, invoiced or not;
* collections count by ``payment_date``, on invoices of any month;
* pending amounts count by ``issue_date``, net of payments of *any* date;
* ``billing_month`` plays no part.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billing_ledger.functions.dates import month_of, month_start, months_between_inclusive, next_month_start
from billing_ledger.functions.money import as_money, sum_money, zero_money
from billing_ledger.operators.common import owned
from billing_ledger.operators.receivables import payment_totals
from billing_ledger.sources.ledger import Ledger

_MEASURES = ["session_count", "billed_from_sessions", "collected_from_payments", "pending_for_month"]


def _in_range(d: Column, first: dt.date | None, end: dt.date | None) -> Column:
    """``first <= d < end``; a missing bound leaves that side open."""
    cond = F.lit(True)
    if first is not None:
        cond = cond & (d >= F.lit(first))
    if end is not None:
        cond = cond & (d < F.lit(end))
    return cond


def _contributions(ledger: Ledger, first: dt.date | None, end: dt.date | None, keys: list[str]) -> DataFrame:
    """Long-form measure contributions keyed by ``keys`` + month, for dates in [first, end).

    ``keys`` is ``['user_id']`` for tenant reports or ``['client_id', 'user_id']``
    for client reports; payments take their keys from their invoice.
    """
    zero_n = F.lit(0).cast("bigint")
    sessions = ledger.session_logs.filter(_in_range(F.col("session_date"), first, end)).select(
        *keys,
        month_of(F.col("session_date")).alias("month"),
        F.lit(1).cast("bigint").alias("session_count"),
        F.col("fee_amount").alias("billed_from_sessions"),
        zero_money().alias("collected_from_payments"),
        zero_money().alias("pending_for_month"),
    )

    invoice_keys = ledger.invoices.select(F.col("id").alias("_inv_id"), *keys)
    pays = ledger.payments.filter(_in_range(F.col("payment_date"), first, end))
    collected = pays.join(invoice_keys, pays.invoice_id == invoice_keys._inv_id, "inner").select(
        *keys,
        month_of(F.col("payment_date")).alias("month"),
        zero_n.alias("session_count"),
        zero_money().alias("billed_from_sessions"),
        F.col("amount").alias("collected_from_payments"),
        zero_money().alias("pending_for_month"),
    )

    paid = payment_totals(ledger).select(F.col("invoice_id").alias("_paid_id"), "paid_amount")
    issued = ledger.invoices.filter(_in_range(F.col("issue_date"), first, end))
    pending = issued.join(paid, issued.id == paid._paid_id, "left").select(
        *keys,
        month_of(F.col("issue_date")).alias("month"),
        zero_n.alias("session_count"),
        zero_money().alias("billed_from_sessions"),
        zero_money().alias("collected_from_payments"),
        as_money(F.col("amount") - F.coalesce(F.col("paid_amount"), zero_money())).alias("pending_for_month"),
    )
    return sessions.unionByName(collected).unionByName(pending)


def _aggregate(contrib: DataFrame, keys: list[str]) -> DataFrame:
    return contrib.groupBy(*keys, "month").agg(
        F.sum("session_count").cast("bigint").alias("session_count"),
        sum_money(F.col("billed_from_sessions")).alias("billed_from_sessions"),
        sum_money(F.col("collected_from_payments")).alias("collected_from_payments"),
        sum_money(F.col("pending_for_month")).alias("pending_for_month"),
    )


def _zero_fill(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "session_count": F.coalesce(F.col("session_count"), F.lit(0).cast("bigint")),
            "billed_from_sessions": F.coalesce(F.col("billed_from_sessions"), zero_money()),
            "collected_from_payments": F.coalesce(F.col("collected_from_payments"), zero_money()),
            "pending_for_month": F.coalesce(F.col("pending_for_month"), zero_money()),
        }
    )


def monthly_metrics(ledger: Ledger, month: str) -> DataFrame:
    """Per tenant for one 'YYYY-MM' month: sessions and their fees, payments
    received, and what is still owed on invoices issued that month."""
    per_user = _aggregate(
        _contributions(ledger, month_start(month), next_month_start(month), ["user_id"]), ["user_id"]
    ).drop("month")
    tenants = ledger.tenants.select(F.col("id").alias("user_id"))
    return _zero_fill(tenants.join(per_user, "user_id", "left")).select("user_id", *_MEASURES)


def income_by_month(ledger: Ledger, first_month: str, last_month: str) -> DataFrame:
    """monthly_metrics for every tenant and every month of a span, zero-filled.

    The tenant-by-month grid is built by exploding the (fixed, small) list of
    months on each tenant row; no join multiplies rows.
    """
    months = months_between_inclusive(first_month, last_month)
    measures = _aggregate(
        _contributions(ledger, month_start(first_month), next_month_start(last_month), ["user_id"]),
        ["user_id"],
    )
    grid = ledger.tenants.select(
        F.col("id").alias("user_id"), F.explode(F.array(*[F.lit(m) for m in months])).alias("month")
    )
    return _zero_fill(grid.join(measures, ["user_id", "month"], "left")).select(
        "user_id", "month", *_MEASURES
    )


def _client_history(ledger: Ledger, first: dt.date | None, end: dt.date | None) -> DataFrame:
    """Per (client, tenant, month) with any activity in [first, end)."""
    keys = ["client_id", "user_id"]
    zero_n = F.lit(0).cast("bigint")
    contrib = _contributions(ledger, first, end, keys).withColumn("invoiced_total", zero_money())
    issued = ledger.invoices.filter(_in_range(F.col("issue_date"), first, end)).select(
        *keys,
        month_of(F.col("issue_date")).alias("month"),
        zero_n.alias("session_count"),
        zero_money().alias("billed_from_sessions"),
        zero_money().alias("collected_from_payments"),
        zero_money().alias("pending_for_month"),
        F.col("amount").alias("invoiced_total"),
    )
    return contrib.unionByName(issued).groupBy(*keys, "month").agg(
        F.sum("session_count").cast("bigint").alias("session_count"),
        sum_money(F.col("invoiced_total")).alias("invoiced_total"),
        sum_money(F.col("collected_from_payments")).alias("collected_total"),
        sum_money(F.col("pending_for_month")).alias("pending_total"),
    )


def _lifetime_invoice_counts(ledger: Ledger) -> DataFrame:
    return ledger.invoices.groupBy("client_id", "user_id").agg(F.count(F.lit(1)).alias("invoice_count"))


def client_month_report(ledger: Ledger, month: str) -> DataFrame:
    """Per tenant client for one month: sessions, lifetime invoice count,
    amount invoiced, collected and still pending. Idle clients get zeros.

    Invoices, payments and sessions are each read once: payments are summed per
    invoice (in all, and those of the month) before they meet the invoices."""
    keys = ["client_id", "user_id"]
    first, end = month_start(month), next_month_start(month)
    clients = owned(ledger.practice_clients).select(
        F.col("id").alias("client_id"), "user_id", F.col("name").alias("client_name")
    )
    paid = ledger.payments.groupBy(F.col("invoice_id").alias("_paid_id")).agg(
        sum_money(F.col("amount")).alias("paid"),
        sum_money(F.when(_in_range(F.col("payment_date"), first, end), F.col("amount"))).alias("collected"),
    )
    issued = _in_range(F.col("issue_date"), first, end)
    pending = F.col("amount") - F.coalesce(F.col("paid"), zero_money())
    invoices = ledger.invoices.join(paid, F.col("id") == F.col("_paid_id"), "left").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("invoice_count"),
        sum_money(F.when(issued, F.col("amount"))).alias("invoiced_total"),
        sum_money(F.col("collected")).alias("collected_total"),
        sum_money(F.when(issued, pending)).alias("pending_total"),
    )
    sessions = ledger.session_logs.filter(_in_range(F.col("session_date"), first, end)).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("session_count")
    )
    df = clients.join(sessions, keys, "left").join(invoices, keys, "left")
    return df.select(
        "client_id",
        "user_id",
        "client_name",
        F.coalesce("session_count", F.lit(0).cast("bigint")).alias("session_count"),
        F.coalesce("invoice_count", F.lit(0).cast("bigint")).alias("invoice_count"),
        F.coalesce("invoiced_total", zero_money()).alias("invoiced_total"),
        F.coalesce("collected_total", zero_money()).alias("collected_total"),
        F.coalesce("pending_total", zero_money()).alias("pending_total"),
    )


def client_month_history(ledger: Ledger) -> DataFrame:
    """client_month_report measures for every client and every month in which
    it had a session, an invoice issued or a payment on one of its invoices."""
    clients = owned(ledger.practice_clients).select(F.col("id").alias("client_id"), "user_id")
    history = _client_history(ledger, None, None)
    df = history.join(clients, ["client_id", "user_id"], "left_semi").join(
        _lifetime_invoice_counts(ledger), ["client_id", "user_id"], "left"
    )
    return df.select(
        "client_id",
        "month",
        "user_id",
        "session_count",
        F.coalesce("invoice_count", F.lit(0).cast("bigint")).alias("invoice_count"),
        "invoiced_total",
        "collected_total",
        "pending_total",
    )


def unbilled_backlog(ledger: Ledger) -> DataFrame:
    """Per tenant and session month, the sessions on no invoice: count, fees,
    clients affected, earliest session and last logging instant."""
    open_sessions = owned(ledger.session_logs).filter(F.col("invoice_id").isNull())
    return open_sessions.groupBy("user_id", month_of(F.col("session_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("session_count"),
        sum_money(F.col("fee_amount")).alias("fee_total"),
        F.countDistinct("client_id").alias("client_count"),
        F.min("session_date").alias("earliest_session_date"),
        F.max("created_at").alias("last_logged_at"),
    )


def late_logged_sessions(ledger: Ledger) -> DataFrame:
    """Sessions logged after their month was already billed for their client.

    Monthly invoices are first reduced to the earliest creation instant per
    (client, tenant, billing month); a session is late when it was created
    after that instant. The join is many-to-one, so it never fans out.
    """
    first_billed = (
        ledger.invoices.filter(F.col("invoice_kind") == "monthly_sessions")
        .groupBy("client_id", "user_id", F.col("billing_month").alias("month"))
        .agg(F.min("created_at").alias("first_billed_at"))
    )
    sessions = owned(ledger.session_logs).withColumn("month", month_of(F.col("session_date")))
    df = sessions.join(first_billed, ["client_id", "user_id", "month"], "inner").filter(
        F.col("first_billed_at") < F.col("created_at")
    )
    return df.select(
        F.col("id").alias("session_id"),
        "user_id",
        "client_id",
        "session_date",
        "created_at",
        "invoice_id",
        F.datediff(F.to_date(F.col("created_at")), F.col("session_date")).alias("lag_days"),
        "first_billed_at",
    )


def monthly_invoice_reconciliation(ledger: Ledger) -> DataFrame:
    """Monthly session invoices whose stored amount or quantity disagrees with
    the sessions attached to them."""
    attached = ledger.session_logs.filter(F.col("invoice_id").isNotNull()).groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("session_count"), sum_money(F.col("fee_amount")).alias("session_fee_total")
    )
    inv = owned(ledger.invoices).filter(F.col("invoice_kind") == "monthly_sessions")
    df = inv.join(attached, inv.id == attached.invoice_id, "left").select(
        F.col("id").alias("invoice_id"),
        "user_id",
        "invoice_number",
        "amount",
        F.coalesce("session_fee_total", zero_money()).alias("session_fee_total"),
        "quantity",
        F.coalesce("session_count", F.lit(0).cast("bigint")).alias("session_count"),
    )
    df = df.filter(
        (F.col("amount") != F.col("session_fee_total")) | (F.col("quantity") != F.col("session_count").cast("double"))
    )
    return df.withColumn("amount_gap", as_money(F.col("amount") - F.col("session_fee_total")))


def active_clients_approx(ledger: Ledger, log2_buckets: int = 14) -> DataFrame:
    """Approximate distinct clients per tenant and session month (HyperLogLog).

    Each task keeps a fixed-size sketch per group, so the shuffle carries
    sketches rather than client ids.
    """
    return owned(ledger.session_logs).groupBy("user_id", month_of(F.col("session_date")).alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("client_id", log2_buckets)).cast("double").alias("active_clients")
    )


def collection_lag_by_month(ledger: Ledger) -> DataFrame:
    """Per tenant and payment month: payments received on the tenant's
    invoices, their total, and how many days after the invoice's issue date
    they came (average and longest). Payments dated before the issue date
    count with a negative lag. Payments are joined to their invoice once
    (many-to-one) and aggregated with partial aggregation map-side."""
    inv = owned(ledger.invoices).select(F.col("id").alias("_inv"), "user_id", "issue_date")
    p = ledger.payments
    df = p.join(inv, p.invoice_id == inv._inv, "inner")
    lag = F.datediff(F.col("payment_date"), F.col("issue_date"))
    return df.groupBy("user_id", month_of(F.col("payment_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("payment_count"),
        sum_money(F.col("amount")).alias("collected"),
        F.round(F.avg(lag), 2).alias("avg_days_to_pay"),
        F.max(lag).alias("max_days_to_pay"),
    )
