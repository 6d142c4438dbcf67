"""The books: month-end closes, client statements, double-entry postings and credits.

All of them treat invoices and payments as dated changes of what is owed, and take
running sums of the changes instead of reading the ledger once per month or client.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billing_ledger.functions.dates import month_start, months_between_inclusive
from billing_ledger.functions.money import as_money, sum_money, zero_money
from billing_ledger.operators.common import number_rows, owned
from billing_ledger.operators.receivables import OWING, invoice_status_full
from billing_ledger.sources.ledger import Ledger

# Amounts don't depend on the day a status is taken at.
_ANY_DAY = dt.date(1970, 1, 1)


def month_end_close(ledger: Ledger, first: str, last: str) -> DataFrame:
    """Each tenant's books at the end of every month from ``first`` to ``last``.

    opening_balance + invoiced_total - collected_total = closing_balance, over stored
    invoice amounts and payments on these invoices, by their own dates: a payment counts
    from its date on, even for an invoice issued later. overdue_balance is what invoices
    that were issued and past due at the close still owed then; unbilled_total the fees of
    sessions held by then and not yet on an issued invoice. Every row that moves one of
    these is a change in some month, and a balance is the sum of changes so far.
    """
    months = months_between_inclusive(first, last)
    start = month_start(first)

    def month(d: Column) -> Column:
        """0 for the first month, -1 for everything before."""
        return F.greatest((F.year(d) - start.year) * 12 + F.month(d) - start.month, F.lit(-1))

    invoices = ledger.invoices.select(F.col("id").alias("invoice_id"), "user_id", "amount", "issue_date", "due_date")
    paid = ledger.payments.groupBy("invoice_id", month(F.col("payment_date")).alias("m")).agg(sum_money(F.col("amount")).alias("paid"))
    # the first close that finds the invoice issued and past due: one due on the last day is not past due yet
    past_due = month(F.col("due_date")) + (F.col("due_date") == F.last_day("due_date")).cast("int")
    invoices = invoices.withColumn("due_from", F.greatest(month(F.col("issue_date")), past_due))
    payments = invoices.join(paid, "invoice_id")

    owed = invoices.select("invoice_id", "user_id", F.col("due_from").alias("m"), "amount").unionByName(
        payments.select("invoice_id", "user_id", F.greatest("m", "due_from").alias("m"), (-F.col("paid")).alias("amount"))
    )
    owed = owed.groupBy("invoice_id", "user_id", "m").agg(F.sum("amount").alias("amount"))
    in_order = Window.partitionBy("invoice_id").orderBy("m")
    left = owed.withColumn("left", F.sum("amount").over(in_order)).withColumn("left", F.when(F.col("left") > OWING, F.col("left")).otherwise(F.lit(0)))
    overdue = left.withColumn("change", F.col("left") - F.lag("left", 1, 0).over(in_order))

    held = ledger.session_logs.groupBy("user_id", "invoice_id", month(F.col("session_date")).alias("m")).agg(sum_money(F.col("fee_amount")).alias("fees"))
    issued = ledger.invoices.select(F.col("id").alias("_on"), month(F.col("issue_date")).alias("issued"))
    held = held.join(issued, F.col("invoice_id") == F.col("_on"), "left").filter("invoice_id IS NULL OR issued > m")

    kinds = ("invoiced", "collected", "overdue", "unbilled")

    def changes(df: DataFrame, kind: str, when: str, amount: Column) -> DataFrame:
        return df.groupBy("user_id", F.col(when).alias("m")).agg(F.sum(amount).alias(kind))

    parts = [
        changes(invoices.withColumn("m", month(F.col("issue_date"))), "invoiced", "m", F.col("amount")),
        changes(payments, "collected", "m", F.col("paid")),
        changes(overdue, "overdue", "m", F.col("change")),
        changes(held, "unbilled", "m", F.col("fees")),
        changes(held.filter("issued IS NOT NULL"), "unbilled", "issued", -F.col("fees")),
    ]
    moved = parts[0]
    for part in parts[1:]:
        moved = moved.unionByName(part, allowMissingColumns=True)
    moved = moved.groupBy("user_id", "m").agg(*[F.sum(k).alias(k) for k in kinds])
    grid = ledger.tenants.select(F.col("id").alias("user_id"), F.explode(F.sequence(F.lit(-1), F.lit(len(months) - 1))).alias("m"))
    so_far = Window.partitionBy("user_id").orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = grid.join(moved, ["user_id", "m"], "left").select("user_id", "m", *[F.coalesce(F.col(k), F.lit(0)).alias(k) for k in kinds])
    closing = F.sum(F.col("invoiced") - F.col("collected")).over(so_far)
    rows = rows.select(
        "user_id",
        "m",
        as_money(closing - F.col("invoiced") + F.col("collected")).alias("opening_balance"),
        as_money(F.col("invoiced")).alias("invoiced_total"),
        as_money(F.col("collected")).alias("collected_total"),
        as_money(closing).alias("closing_balance"),
        as_money(F.sum("overdue").over(so_far)).alias("overdue_balance"),
        as_money(F.sum("unbilled").over(so_far)).alias("unbilled_total"),
    )
    name = F.date_format(F.add_months(F.lit(start), F.col("m")), "yyyy-MM").alias("month")
    return rows.filter("m >= 0").select("user_id", name, *[c for c in rows.columns if c not in ("user_id", "m")])


def client_statement(ledger: Ledger) -> DataFrame:
    """Each client's invoices and payments in date order with a running balance.

    Invoices carry the client's id and user_id and count with their status amount;
    payments on them count negative. The last balance is what the client owes.
    """
    clients = owned(ledger.practice_clients).select(F.col("id").alias("client_id"), "user_id")
    invoices = invoice_status_full(ledger, _ANY_DAY).join(clients, ["client_id", "user_id"])
    keep = ["client_id", "user_id", "invoice_id", "invoice_number"]
    billed = invoices.select(
        *keep, F.lit("invoice").alias("entry_type"), F.col("invoice_id").alias("entry_id"),
        F.col("issue_date").alias("entry_date"), "amount", "created_at",
    )
    payments = ledger.payments.select(
        F.col("id").alias("entry_id"), "invoice_id", F.col("payment_date").alias("entry_date"), as_money(-F.col("amount")).alias("amount"), "created_at"
    )
    paid = payments.join(invoices.select(*keep), "invoice_id").withColumn("entry_type", F.lit("payment"))
    order = [F.asc("entry_date"), F.asc("entry_type"), F.asc("created_at"), F.asc("entry_id")]
    rows = number_rows(billed.unionByName(paid), ["client_id", "user_id"], order, day="entry_date", running=("amount", "running_balance"))
    return rows.select(
        "client_id", "user_id", "position", "entry_type", "entry_id", "entry_date", "invoice_id", "invoice_number", "amount", "running_balance"
    )


def accounting_journal(ledger: Ledger) -> DataFrame:
    """Balanced postings: one row per invoice or payment and account it moves.

    An invoice debits receivables and credits income and the three taxes; a payment
    debits the bank and credits receivables. A negative value goes to the other side.
    """
    invoices = invoice_status_full(ledger, _ANY_DAY)

    def post(df: DataFrame, kind: str, entry: str, date: str, moves: dict[str, Column]) -> DataFrame:
        """Rows for amounts that are positive where they are debits."""
        lines = F.array(*[F.struct(F.lit(a).alias("account"), as_money(v).alias("value")) for a, v in moves.items()])
        rows = df.select("user_id", F.lit(kind).alias("entry_type"), F.col(entry).alias("entry_id"), F.col(date).alias("entry_date"), "invoice_number", F.inline(lines))
        debit, credit = F.greatest(F.col("value"), zero_money()), F.greatest(as_money(-F.col("value")), zero_money())
        return rows.filter("value != 0").select(*[c for c in rows.columns if c != "value"], debit.alias("debit"), credit.alias("credit"))

    taxes = {a: -F.col(f"{a}_amount") for a in ("cgst", "sgst", "igst")}
    income = F.col("cgst_amount") + F.col("sgst_amount") + F.col("igst_amount") - F.col("amount")
    billed = post(invoices, "invoice", "invoice_id", "issue_date", {"receivables": F.col("amount"), **taxes, "income": income})
    payments = ledger.payments.select(F.col("id").alias("payment_id"), "invoice_id", "payment_date", F.col("amount").alias("paid"))
    received = payments.join(invoices.select("invoice_id", "user_id", "invoice_number"), "invoice_id")
    return billed.unionByName(post(received, "payment", "payment_id", "payment_date", {"bank": F.col("paid"), "receivables": -F.col("paid")}))


def trial_balance(journal: DataFrame) -> DataFrame:
    """Debit and credit totals per tenant and account."""
    return journal.groupBy("user_id", "account").agg(sum_money(F.col("debit")).alias("debit_total"), sum_money(F.col("credit")).alias("credit_total"))


def credit_allocation(ledger: Ledger) -> DataFrame:
    """Which overpaid invoice of a client settles which open one, and by how much.

    Credits in order of issue date and debts in order of due date are laid end to end on
    two lines. Where a credit or a debt ends, the amount since the last end moved from the
    credit to the debt that lie there.
    """
    balances = invoice_status_full(ledger, _ANY_DAY).filter("balance != 0").select(
        "user_id", "client_id", "invoice_id", F.abs("balance").alias("size"), (F.col("balance") < 0).alias("credit"),
        F.when(F.col("balance") < 0, F.col("issue_date")).otherwise(F.col("due_date")).alias("turn"),
    )
    account = ["user_id", "client_id"]
    line = Window.partitionBy(*account, "credit").orderBy("turn", "invoice_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = balances.withColumn("end", F.sum("size").over(line))
    order = Window.partitionBy(*account).orderBy("end", "credit")
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)

    def lies_here(credit: bool) -> Column:
        here = F.when(F.col("credit") == F.lit(credit), F.struct("invoice_id", "end"))
        return F.first(here, ignorenulls=True).over(onward)

    met = ends.select(*account, "end", (F.col("end") - F.lag("end", 1, 0).over(order)).alias("amount"), lies_here(True).alias("c"), lies_here(False).alias("d"))
    return met.filter("amount > 0 AND c IS NOT NULL AND d IS NOT NULL").select(
        *account,
        F.col("c.invoice_id").alias("credit_invoice_id"),
        F.col("d.invoice_id").alias("debt_invoice_id"),
        as_money(F.col("amount")).alias("amount"),
        as_money(F.col("c.end") - F.col("end")).alias("credit_left"),
        as_money(F.col("d.end") - F.col("end")).alias("debt_left"),
    )


def client_retention(ledger: Ledger) -> DataFrame:
    """Per tenant and month of first session: how many of these clients had a session
    each month since, and the fees of those sessions. Months without any give no row."""
    month = F.year("session_date") * 12 + F.month("session_date") - 1
    monthly = owned(ledger.session_logs).groupBy("user_id", "client_id", month.alias("m")).agg(sum_money(F.col("fee_amount")).alias("fees"))
    monthly = monthly.withColumn("first", F.min("m").over(Window.partitionBy("user_id", "client_id")))
    rows = monthly.groupBy("user_id", "first", (F.col("m") - F.col("first")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_clients"), sum_money(F.col("fees")).alias("fee_total")
    )
    # all clients of a cohort come in its first month
    size = F.first("active_clients").over(Window.partitionBy("user_id", "first").orderBy("months_since"))
    cohort = F.format_string("%04d-%02d", F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1)
    return rows.select("user_id", cohort.alias("cohort_month"), "months_since", size.alias("cohort_size"), "active_clients", "fee_total")
