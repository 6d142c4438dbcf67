"""Column jobs: the ledger's per-value helpers applied to whole tables.

Each job is a projection of built-in column expressions, so it stays inside
whole-stage code generation and needs no shuffle beyond de-duplicating
delivery copies of requests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billing_ledger.functions.dates import clean_month, display_date, effective_month, iso_date, month_label
from billing_ledger.functions.money import parse_number, round_half_up, zero_money
from billing_ledger.functions.numbers import amount_in_words, format_percent, format_quantity, format_rupees
from billing_ledger.functions.text import (
    capitalize_first,
    clean_code,
    clean_session_type,
    clean_text,
    clean_upper,
    escape_markup,
)
from billing_ledger.operators.common import distinct_seq
from billing_ledger.sources.ledger import read_ledger, read_requests

AS_OF = dt.date(2026, 4, 15)


def round_amounts(spark: SparkSession, path: str) -> DataFrame:
    """Raw payment amounts as two-decimal money: exact value, halves up,
    non-numbers as 0.00, null when too large for the money type."""
    req = distinct_seq(read_requests(spark, path, "invoice_requests"), "pay")
    value = parse_number(F.col("amount"))
    rounded = F.when(value.isNull(), zero_money()).otherwise(round_half_up(value))
    return req.select("seq", "request_id", "amount", rounded.alias("amount_value"))


def clean_months(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Billing months normalised to 'YYYY-MM' or '', and the effective report month."""
    req = distinct_seq(read_requests(spark, path, "invoice_requests"), "bill")
    clean = clean_month(F.col("billing_month"))
    return req.select(
        "seq",
        "billing_month",
        clean.alias("month_clean"),
        effective_month(clean, as_of).alias("month_effective"),
    )


def month_labels(spark: SparkSession, path: str) -> DataFrame:
    """'April 2024' style labels for every distinct billing month in invoices
    and billing requests; 'Unscheduled' for malformed ones."""
    inv = read_ledger(spark, path).invoices.select("billing_month")
    req = read_requests(spark, path, "invoice_requests").filter(F.col("action") == "bill").select("billing_month")
    months = inv.unionByName(req).filter(F.col("billing_month").isNotNull()).distinct()
    return months.select("billing_month", month_label(F.col("billing_month")).alias("label"))


def format_dates(spark: SparkSession, path: str) -> DataFrame:
    s = read_ledger(spark, path).session_logs
    return s.select(
        F.col("id").alias("session_id"),
        iso_date(F.col("session_date")).alias("date_iso"),
        display_date(F.col("session_date")).alias("date_display"),
    )


def format_amounts(spark: SparkSession, path: str) -> DataFrame:
    p = read_ledger(spark, path).payments
    return p.select(F.col("id").alias("payment_id"), format_rupees(F.col("amount")).alias("amount_text"))


def format_quantities(spark: SparkSession, path: str) -> DataFrame:
    inv = read_ledger(spark, path).invoices
    return inv.select(
        F.col("id").alias("invoice_id"),
        format_quantity(F.col("quantity")).alias("quantity_text"),
        format_percent(F.col("gst_rate")).alias("gst_rate_text"),
    )


def report_labels(spark: SparkSession, path: str) -> DataFrame:
    s = read_ledger(spark, path).session_logs
    invoiced = F.col("invoice_id").isNotNull()
    return s.select(
        F.col("id").alias("session_id"),
        capitalize_first(F.col("session_type")).alias("type_label"),
        F.concat(F.col("duration_minutes").cast("string"), F.lit(" min")).alias("duration_label"),
        F.when(invoiced, F.lit("Invoiced")).otherwise(F.lit("Open")).alias("state_label"),
        F.when(invoiced, F.lit("Locked")).alias("lock_label"),
        F.when(F.col("notes") == "", F.lit("No notes")).otherwise(F.col("notes")).alias("notes_label"),
    )


def amounts_in_words(spark: SparkSession, path: str) -> DataFrame:
    inv = read_ledger(spark, path).invoices
    return inv.select(F.col("id").alias("invoice_id"), amount_in_words(F.col("amount")).alias("words"))


def escape_notes(spark: SparkSession, path: str) -> DataFrame:
    s = read_ledger(spark, path).session_logs
    return s.select(F.col("id").alias("session_id"), escape_markup(F.col("notes")).alias("notes_html"))


def clean_client_fields(spark: SparkSession, path: str) -> DataFrame:
    req = distinct_seq(read_requests(spark, path, "client_requests"), "create")
    return req.select(
        "seq",
        "request_id",
        clean_text(F.col("name")).alias("name"),
        clean_code(F.col("code")).alias("code"),
        clean_text(F.col("address")).alias("address"),
        clean_text(F.col("city")).alias("city"),
        clean_text(F.col("state")).alias("state"),
        clean_text(F.col("pincode")).alias("pincode"),
        clean_upper(F.col("gstin")).alias("gstin"),
        clean_upper(F.col("pan")).alias("pan"),
    )


def clean_session_types(spark: SparkSession, path: str) -> DataFrame:
    req = distinct_seq(read_requests(spark, path, "session_requests"), ["create", "edit"])
    return req.select(
        "seq",
        "request_id",
        "session_type",
        clean_session_type(F.col("session_type")).alias("session_type_clean"),
    )

