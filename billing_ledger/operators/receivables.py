"""Receivables: what each invoice has been paid, what it still owes and its status.

Every report here first reduces payments to one row per invoice
(:func:`payment_totals`) and only then joins them to invoices, so the join
never fans out and sums are never multiplied by other child rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billing_ledger.functions.dates import month_of
from billing_ledger.functions.money import as_money, round_half_up, sum_money, zero_money
from billing_ledger.operators.common import number_rows, owned
from billing_ledger.sources.ledger import Ledger

# An invoice still owes money when its balance is above this (money is exact
# to the paisa, so this means "above zero").
OWING = 0.001


def payment_totals(ledger: Ledger) -> DataFrame:
    """Amount paid, number of payment rows and last payment date per invoice id.

    Covers every invoice_id referenced by payments, including ids that match
    no invoice. Partial aggregation happens map-side, so the shuffle carries
    at most one row per invoice per task.
    """
    return ledger.payments.groupBy("invoice_id").agg(
        sum_money(F.col("amount")).alias("paid_amount"),
        F.count(F.lit(1)).alias("payment_count"),
        F.max("payment_date").alias("last_payment_date"),
    )


def _paid(ledger: Ledger) -> DataFrame:
    return payment_totals(ledger).select(
        F.col("invoice_id").alias("_paid_invoice_id"), "paid_amount"
    )


def invoice_balances(ledger: Ledger, owned_only: bool = True) -> DataFrame:
    """Every tenant invoice with its client's name and code, amount paid and balance.

    Invoices without an owner (unless ``owned_only`` is False) or whose client
    does not exist give no row. The client is matched on id alone.
    ``balance`` is stored amount minus payments, exact and not clamped.
    """
    clients = ledger.practice_clients.select(
        F.col("id").alias("_client_id"),
        F.col("name").alias("client_name"),
        F.col("code").alias("client_code"),
    )
    inv = owned(ledger.invoices) if owned_only else ledger.invoices
    joined = inv.join(clients, inv.client_id == clients._client_id, "inner").join(
        _paid(ledger), F.col("id") == F.col("_paid_invoice_id"), "left"
    )
    paid = F.coalesce(F.col("paid_amount"), zero_money())
    return joined.select(
        F.col("id").alias("invoice_id"),
        "user_id",
        "client_id",
        "invoice_number",
        "client_name",
        "client_code",
        "amount",
        paid.alias("paid_amount"),
        as_money(F.col("amount") - paid).alias("balance"),
        # invoice fields used by status, documents and registers
        "invoice_kind",
        "billing_month",
        "issue_date",
        "due_date",
        "description",
        "item_name",
        "quantity",
        "rate",
        "gst_rate",
        "supply_type",
        "created_at",
    )


def _with_gst(df: DataFrame, quantity: str, rate: str, gst_rate: str, supply_type: str) -> DataFrame:
    """Add the tax columns one projection at a time, so that each rounding
    step is evaluated once instead of being inlined into the next."""
    inter = F.coalesce(F.col(supply_type) == "inter", F.lit(False))
    df = df.withColumn("_inter", inter)
    df = df.withColumn("taxable_amount", round_half_up(F.col(quantity) * F.col(rate).cast("double")))
    df = df.withColumn(
        "_tax", round_half_up(F.col("taxable_amount").cast("double") * (F.col(gst_rate) / F.lit(100.0)))
    )
    df = df.withColumn("_half", round_half_up(F.col("_tax").cast("double") / F.lit(2.0)))
    df = df.withColumns(
        {
            "cgst_amount": F.when(F.col("_inter"), zero_money()).otherwise(F.col("_half")),
            "sgst_amount": F.when(F.col("_inter"), zero_money()).otherwise(F.col("_half")),
            "igst_amount": F.when(F.col("_inter"), F.col("_tax")).otherwise(zero_money()),
        }
    )
    df = df.withColumn(
        "total",
        round_half_up(
            F.col("taxable_amount").cast("double")
            + F.col("cgst_amount").cast("double")
            + F.col("sgst_amount").cast("double")
            + F.col("igst_amount").cast("double")
        ),
    )
    return df.withColumns(
        {
            "tax_label_one": F.when(F.col("_inter"), F.lit("IGST")).otherwise(F.lit("CGST")),
            "tax_one": F.when(F.col("_inter"), F.col("igst_amount")).otherwise(F.col("cgst_amount")),
            "tax_label_two": F.when(F.col("_inter"), F.lit("Tax 2")).otherwise(F.lit("SGST")),
            "tax_two": F.when(F.col("_inter"), zero_money()).otherwise(F.col("sgst_amount")),
        }
    ).drop("_inter", "_tax", "_half")


def gst_breakdown(ledger: Ledger) -> DataFrame:
    """Tax split of every invoice from its stored quantity, rate, tax rate and
    supply type, with no fallbacks. Only exactly 'inter' is inter-state."""
    df = _with_gst(ledger.invoices.select(
        F.col("id").alias("invoice_id"), "quantity", "rate", "gst_rate", "supply_type"
    ), "quantity", "rate", "gst_rate", "supply_type")
    return df.select(
        "invoice_id",
        "taxable_amount",
        "cgst_amount",
        "sgst_amount",
        "igst_amount",
        "tax_label_one",
        "tax_one",
        "tax_label_two",
        "tax_two",
        "total",
    )


def _missing_number(c: Column) -> Column:
    """A stored number counts as missing when it is null, zero or NaN."""
    return c.isNull() | (c == 0) | F.isnan(c.cast("double"))


def status_of(balance: Column, amount: Column, due_date: Column, as_of: dt.date) -> Column:
    """Four-way payment status, first match wins: Paid, Partial, Overdue, Pending."""
    return (
        F.when(balance <= OWING, F.lit("Paid"))
        .when(balance < amount, F.lit("Partial"))
        .when(due_date < F.lit(as_of), F.lit("Overdue"))
        .otherwise(F.lit("Pending"))
    )


def enrich_status(balances: DataFrame, as_of: dt.date) -> DataFrame:
    """Apply the display fallbacks, tax columns, rounded balance and status to
    invoice_balances rows. Keeps every input column; the stored amount stays
    available as ``stored_amount``."""
    monthly = F.col("invoice_kind") == "monthly_sessions"
    df = balances.withColumnRenamed("amount", "stored_amount").withColumnsRenamed(
        {"quantity": "stored_quantity", "rate": "stored_rate", "gst_rate": "stored_gst_rate"}
    )
    df = df.withColumns(
        {
            "quantity": F.when(_missing_number(F.col("stored_quantity")), F.lit(1.0)).otherwise(
                F.col("stored_quantity")
            ),
            "rate": F.when(~_missing_number(F.col("stored_rate")), F.col("stored_rate"))
            .when(~_missing_number(F.col("stored_amount")), F.col("stored_amount"))
            .otherwise(zero_money()),
            "gst_rate": F.when(monthly | _missing_number(F.col("stored_rate")), F.lit(0.0)).otherwise(
                F.when(_missing_number(F.col("stored_gst_rate")), F.lit(0.0)).otherwise(F.col("stored_gst_rate"))
            ),
        }
    )
    df = _with_gst(df, "quantity", "rate", "gst_rate", "supply_type")
    df = df.withColumns(
        {
            "taxable_amount": F.when(monthly, F.col("stored_amount")).otherwise(F.col("taxable_amount")),
            "cgst_amount": F.when(monthly, zero_money()).otherwise(F.col("cgst_amount")),
            "sgst_amount": F.when(monthly, zero_money()).otherwise(F.col("sgst_amount")),
            "igst_amount": F.when(monthly, zero_money()).otherwise(F.col("igst_amount")),
            "total": F.when(monthly, F.col("stored_amount")).otherwise(F.col("total")),
        }
    )
    df = df.withColumn(
        "amount",
        F.when(~_missing_number(F.col("stored_amount")), F.col("stored_amount"))
        .when(~_missing_number(F.col("total")), F.col("total"))
        .otherwise(zero_money()),
    )
    # amount and paid_amount are exact decimals, so their difference is already
    # the paisa-rounded balance.
    df = df.withColumn("balance", as_money(F.col("amount") - F.col("paid_amount")))
    return df.withColumn("status", status_of(F.col("balance"), F.col("amount"), F.col("due_date"), as_of))


STATUS_COLUMNS = [
    "invoice_id",
    "user_id",
    "quantity",
    "rate",
    "gst_rate",
    "taxable_amount",
    "cgst_amount",
    "sgst_amount",
    "igst_amount",
    "amount",
    "paid_amount",
    "balance",
    "status",
]


def invoice_status_full(ledger: Ledger, as_of: dt.date) -> DataFrame:
    """invoice_status with every invoice and client field kept, for reuse."""
    return enrich_status(invoice_balances(ledger), as_of)


def invoice_status(ledger: Ledger, as_of: dt.date) -> DataFrame:
    """Each tenant invoice with fallback amounts, tax columns, balance and status."""
    return invoice_status_full(ledger, as_of).select(*STATUS_COLUMNS)


def pending_invoices(ledger: Ledger, as_of: dt.date) -> DataFrame:
    """Per tenant, invoices still owing money, earliest due first.

    The stored balance (before any fallback) selects the rows, so an invoice
    stored with amount 0 never appears; amount, balance and status then come
    from the status rule.
    """
    owing = invoice_balances(ledger).filter(F.col("balance") > OWING)
    df = enrich_status(owing, as_of)
    df = number_rows(
        df, ["user_id"], [F.col("due_date").asc(), F.col("invoice_id").asc()], day="due_date"
    )
    return df.select(
        "user_id",
        "invoice_id",
        "invoice_number",
        "client_name",
        "due_date",
        "amount",
        "paid_amount",
        "balance",
        "status",
        "position",
    )


def _tenant_invoices(ledger: Ledger) -> DataFrame:
    """Invoices of each tenant (client need not exist) with stored balance."""
    inv = owned(ledger.invoices).select(
        F.col("id").alias("invoice_id"), "user_id", "amount", "due_date"
    )
    joined = inv.join(_paid(ledger), F.col("invoice_id") == F.col("_paid_invoice_id"), "left")
    paid = F.coalesce(F.col("paid_amount"), zero_money())
    return joined.select(
        "invoice_id",
        "user_id",
        "amount",
        "due_date",
        paid.alias("paid_amount"),
        as_money(F.col("amount") - paid).alias("balance"),
    )


def overdue_invoices(ledger: Ledger, as_of: dt.date) -> DataFrame:
    """Per tenant, invoices owing money and past due (part-paid ones included)."""
    overdue = (F.col("balance") > OWING) & (F.col("due_date") < F.lit(as_of))
    per_user = _tenant_invoices(ledger).groupBy("user_id").agg(
        F.count_if(overdue).alias("overdue_count"),
        sum_money(F.when(overdue, F.col("balance"))).alias("overdue_balance"),
    )
    tenants = ledger.tenants.select(F.col("id").alias("user_id"))
    return tenants.join(per_user, "user_id", "left").select(
        "user_id",
        F.coalesce(F.col("overdue_count"), F.lit(0)).cast("bigint").alias("overdue_count"),
        F.coalesce(F.col("overdue_balance"), zero_money()).alias("overdue_balance"),
    )


def portfolio_summary(ledger: Ledger, as_of: dt.date) -> DataFrame:
    """Per tenant lifetime counts and totals, in one conditional aggregate over
    the tenant's invoices plus a client count."""
    pending = F.col("balance") > OWING
    per_user = _tenant_invoices(ledger).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.count_if(pending).alias("pending_invoice_count"),
        F.count_if(pending & (F.col("due_date") < F.lit(as_of))).alias("overdue_invoice_count"),
        sum_money(F.col("paid_amount")).alias("total_collected"),
        sum_money(F.col("balance")).alias("total_outstanding"),
    )
    clients = ledger.practice_clients.groupBy("user_id").agg(F.count(F.lit(1)).alias("client_count"))
    tenants = ledger.tenants.select(F.col("id").alias("user_id"))
    df = tenants.join(clients, "user_id", "left").join(per_user, "user_id", "left")
    zero = F.lit(0).cast("bigint")
    return df.select(
        "user_id",
        F.coalesce("client_count", zero).alias("client_count"),
        F.coalesce("invoice_count", zero).alias("invoice_count"),
        F.coalesce("pending_invoice_count", zero).alias("pending_invoice_count"),
        F.coalesce("overdue_invoice_count", zero).alias("overdue_invoice_count"),
        F.coalesce("total_collected", zero_money()).alias("total_collected"),
        F.coalesce("total_outstanding", zero_money()).alias("total_outstanding"),
    )


def _client_invoice_stats(ledger: Ledger) -> DataFrame:
    """Per (client, tenant): invoice count and sum of stored balances."""
    return _tenant_invoices_by_client(ledger).groupBy("client_id", "user_id").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        sum_money(F.col("balance")).alias("outstanding"),
    )


def _tenant_invoices_by_client(ledger: Ledger) -> DataFrame:
    inv = owned(ledger.invoices).select(F.col("id").alias("invoice_id"), "user_id", "client_id", "amount")
    joined = inv.join(_paid(ledger), F.col("invoice_id") == F.col("_paid_invoice_id"), "left")
    return joined.select(
        "client_id",
        "user_id",
        as_money(F.col("amount") - F.coalesce(F.col("paid_amount"), zero_money())).alias("balance"),
    )


def client_receivables(ledger: Ledger) -> DataFrame:
    """Per tenant client: lifetime outstanding and invoice count (0 when none).

    A client's invoices carry its id and its user_id.
    """
    clients = owned(ledger.practice_clients).select(F.col("id").alias("client_id"), "user_id")
    df = clients.join(_client_invoice_stats(ledger), ["client_id", "user_id"], "left")
    return df.select(
        "client_id",
        "user_id",
        F.coalesce("outstanding", zero_money()).alias("outstanding"),
        F.coalesce("invoice_count", F.lit(0).cast("bigint")).alias("invoice_count"),
    )


def client_outstanding(ledger: Ledger) -> DataFrame:
    """Lifetime amount still owed by each client; negative when overpaid."""
    return client_receivables(ledger).select("client_id", "user_id", "outstanding")


def client_invoice_counts(ledger: Ledger) -> DataFrame:
    """Lifetime number of invoices of each client."""
    return client_receivables(ledger).select("client_id", "user_id", "invoice_count")


def receivables_by_status(ledger: Ledger, as_of: dt.date) -> DataFrame:
    """Per tenant and status: invoice count, balances, amounts paid and overdue count.

    Overdue counts rows whose *stored* balance is owing and past due, so
    'Partial' rows can count as overdue while 'Paid' rows never do.
    """
    df = invoice_status_full(ledger, as_of)
    stored_balance = F.col("stored_amount") - F.col("paid_amount")
    overdue = (stored_balance > OWING) & (F.col("due_date") < F.lit(as_of))
    return df.groupBy("user_id", "status").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        sum_money(F.col("balance")).alias("balance_total"),
        sum_money(F.col("paid_amount")).alias("paid_total"),
        F.count_if(overdue).alias("overdue_count"),
    )


def gst_liability_by_month(ledger: Ledger) -> DataFrame:
    """Tax owed per tenant and issue month, from invoice_status tax columns.

    The status date does not affect any tax figure, so any date may be used.
    """
    df = invoice_status_full(ledger, dt.date(1970, 1, 1))
    return df.groupBy("user_id", month_of(F.col("issue_date")).alias("issue_month")).agg(
        F.count(F.lit(1)).alias("invoice_count"),
        sum_money(F.col("taxable_amount")).alias("taxable_total"),
        sum_money(F.col("cgst_amount")).alias("cgst_total"),
        sum_money(F.col("sgst_amount")).alias("sgst_total"),
        sum_money(F.col("igst_amount")).alias("igst_total"),
        sum_money(F.col("amount")).alias("amount_total"),
    )


# Days-past-due buckets of the aging report: (label, first day, last day).
AGING_BUCKETS = [
    ("not_due", None, 0),
    ("1-30", 1, 30),
    ("31-60", 31, 60),
    ("61-90", 61, 90),
    ("90+", 91, None),
]


def receivables_aging(ledger: Ledger, as_of: dt.date) -> DataFrame:
    """Per tenant and days-past-due bucket: invoices still owing money (status
    balance above 0.001), their count and balances. Days past due run from the
    due date to ``as_of``; an invoice due on or after ``as_of`` is not due."""
    st = invoice_status_full(ledger, as_of).filter(F.col("balance") > OWING)
    days = F.datediff(F.lit(as_of), F.col("due_date"))
    bucket = None
    for label, first, last in AGING_BUCKETS:
        cond = F.lit(True)
        if first is not None:
            cond = cond & (days >= first)
        if last is not None:
            cond = cond & (days <= last)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    return st.groupBy("user_id", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("invoice_count"),
        sum_money(F.col("balance")).alias("balance_total"),
        F.max(days).alias("max_days_past_due"),
    )
