"""Dates and months as column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from billing_ledger.functions.text import trim_all

# 'YYYY-MM': four ASCII digits, '-', two ASCII digits and nothing else.
# ``\z`` because Java's ``$`` would also accept a trailing newline.
MONTH_PATTERN = r"^[0-9]{4}-[0-9]{2}\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(text: Column) -> Column:
    """A real calendar date written exactly 'yyyy-MM-dd', else null. Not trimmed."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def is_month(text: Column) -> Column:
    return F.coalesce(text.rlike(MONTH_PATTERN), F.lit(False))


def clean_month(text: Column) -> Column:
    """Trimmed 'YYYY-MM', else ''. Month numbers are not range-checked."""
    t = trim_all(F.coalesce(text, F.lit("")))
    return F.when(is_month(t), t).otherwise(F.lit(""))


def effective_month(clean: Column, as_of: dt.date) -> Column:
    """The cleaned month, else the month of ``as_of``."""
    return F.when(clean != "", clean).otherwise(F.lit(as_of.strftime("%Y-%m")))


def month_of(d: Column) -> Column:
    """'YYYY-MM' of a date."""
    return F.date_format(d, "yyyy-MM")


def month_start(month: str) -> dt.date:
    y, m = (int(p) for p in month.split("-"))
    return dt.date(y, m, 1)


def next_month_start(month: str) -> dt.date:
    y, m = (int(p) for p in month.split("-"))
    return dt.date(y + (m // 12), m % 12 + 1, 1)


def in_month(d: Column, month: str) -> Column:
    """Date range test for a 'YYYY-MM' month; reaches the Parquet scan as a pushed filter."""
    return (d >= F.lit(month_start(month))) & (d < F.lit(next_month_start(month)))


def month_label(month: Column) -> Column:
    """'April 2024' for 'YYYY-MM' (months roll over: '2024-13' is January 2025),
    'Unscheduled' for anything else."""
    y = F.substring(month, 1, 4).cast("int")
    m = F.substring(month, 6, 2).cast("int")
    first = F.add_months(F.make_date(F.when(is_month(month), y).otherwise(F.lit(2000)), F.lit(1), F.lit(1)), m - 1)
    return F.when(is_month(month), F.date_format(first, "MMMM yyyy")).otherwise(F.lit("Unscheduled"))


def display_date(d: Column) -> Column:
    """Two-digit day, English three-letter month and four-digit year: '05 Sep 2025'."""
    return F.date_format(d, "dd MMM yyyy")


def iso_date(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM-dd")


def months_between_inclusive(first: str, last: str) -> list[str]:
    """The 'YYYY-MM' months from ``first`` to ``last`` inclusive."""
    out = []
    y, m = (int(p) for p in first.split("-"))
    ly, lm = (int(p) for p in last.split("-"))
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out
