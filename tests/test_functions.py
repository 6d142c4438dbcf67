"""Column functions on small, hand-made values, including odd ones."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from billing_ledger.functions.dates import clean_month, display_date, month_label, parse_date
from billing_ledger.functions.money import money, parse_number, round_half_up
from billing_ledger.functions.numbers import amount_in_words, format_quantity, format_rupees
from billing_ledger.functions.text import (
    capitalize_first,
    clean_code,
    clean_session_type,
    clean_text,
    escape_markup,
)


def _one_col(spark, values, ddl):
    if ddl.startswith("decimal"):
        values = [None if v is None else Decimal(v) for v in values]
    return spark.createDataFrame([(v,) for v in values], f"v {ddl}")


def _apply(spark, values, ddl, fn):
    df = _one_col(spark, values, ddl)
    return [r[0] for r in df.select(fn(F.col("v")).alias("out")).collect()]


def test_money_rounds_exact_binary_value_half_up(spark):
    got = _apply(spark, ["1.005", "2.675", "0.125", "250.005", "-1.005", None], "string",
                 lambda c: money(parse_number(c)))
    assert [str(x) for x in got] == ["1.00", "2.67", "0.13", "250.00", "-1.00", "0.00"]


def test_parse_number_accepts_only_plain_decimals(spark):
    values = ["NaN", "Infinity", "0x10", "1,800", "", "abc", "1e3", " 12.5 ", "5.", ".5", "1e400", "+7", None]
    got = _apply(spark, values, "string", parse_number)
    assert got == [None, None, None, None, None, None, 1000.0, 12.5, 5.0, 0.5, None, 7.0, None]


def test_round_half_up_is_null_beyond_money_range(spark):
    got = _apply(spark, ["99999999999999999", "9999999999999999.99"], "string", lambda c: round_half_up(parse_number(c)))
    assert got[0] is None


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=-1e9, max_value=1e9, allow_nan=False), min_size=1, max_size=40))
def test_round_half_up_matches_exact_decimal(spark, values):
    got = _apply(spark, values, "double", round_half_up)
    for v, g in zip(values, got):
        exact = Decimal(v)
        want = exact.copy_abs().quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        if v < 0:
            want = -want
        assert g == want, (v, g, want)


def test_indian_grouping_and_sign(spark):
    got = _apply(spark, ["999", "100000", "12345678.5", "0", "-1234.5"], "decimal(18,2)", format_rupees)
    assert got == ["₹999.00", "₹1,00,000.00", "₹1,23,45,678.50", "₹0.00", "-₹1,234.50"]


def test_quantities_drop_trailing_zeros(spark):
    got = _apply(spark, [1.0, 1.5, 1234567.891, 18.0, 12.5, -3.456, 0.0, 100000.0], "double", format_quantity)
    assert got == ["1", "1.5", "12,34,567.89", "18", "12.5", "-3.46", "0", "1,00,000"]


def test_amounts_in_words(spark):
    values = ["0.49", "100.50", "12345678", "10000000000", "19999999999", "20000000000", "-3", "1000"]
    got = _apply(spark, values, "decimal(18,2)", amount_in_words)
    assert got[0] == "ZERO RUPEES ONLY"
    assert got[1] == "ONE HUNDRED ONE RUPEES ONLY"
    assert got[2] == (
        "ONE CRORE TWENTY THREE LAKH FORTY FIVE THOUSAND SIX HUNDRED SEVENTY EIGHT RUPEES ONLY"
    )
    assert got[3] == "TEN HUNDRED CRORE RUPEES ONLY"
    assert got[4].startswith("NINETEEN HUNDRED NINETY NINE CRORE")
    assert got[5] is None and got[6] is None
    assert got[7] == "ONE THOUSAND RUPEES ONLY"


def test_month_labels_roll_over_and_reject_malformed(spark):
    values = ["2024-13", "2024-00", "2024-4", "", " 2026-03", "2026-03\n", "2024-04"]
    got = _apply(spark, values, "string", month_label)
    assert got == ["January 2025", "December 2023", "Unscheduled", "Unscheduled", "Unscheduled",
                   "Unscheduled", "April 2024"]


def test_clean_month_trims_unicode_space(spark):
    values = [" 2026-03﻿", "2026-3", None, "2026-13"]
    assert _apply(spark, values, "string", clean_month) == ["2026-03", "", "", "2026-13"]


def test_strict_dates(spark):
    values = ["2026-02-30", "2026-1-05", "2024-02-29", " 2026-01-01", "2026-01-01\n"]
    got = _apply(spark, values, "string", parse_date)
    assert [None if g is None else g.isoformat() for g in got] == [None, None, "2024-02-29", None, None]


def test_display_date(spark):
    df = spark.createDataFrame([("2025-09-05",)], "d string").select(F.col("d").cast("date").alias("d"))
    assert df.select(display_date(F.col("d"))).first()[0] == "05 Sep 2025"


def test_text_cleaning(spark):
    assert _apply(spark, [" ac-me ", "--", "a b"], "string", clean_code) == ["ACME", "", "AB"]
    assert _apply(spark, [" Supervision ", "group", None, "SUPERVISION\t"], "string", clean_session_type) == [
        "supervision", "therapy", "therapy", "supervision"]
    assert _apply(spark, ["﻿ x y  ", None], "string", clean_text) == ["x y", ""]
    assert _apply(spark, ["therapy", "", "mIXED"], "string", capitalize_first) == ["Therapy", "", "MIXED"]


def test_escape_round_trips(spark):
    # made-up note text for the test
    notes = ["<a>&'", 'say "hi" & <b>bye</b>\n\ttab', "plain ünïcode"]
    escaped = _apply(spark, notes, "string", escape_markup)
    assert escaped[0] == "&lt;a&gt;&amp;&#39;"
    for original, e in zip(notes, escaped):
        back = (e.replace("&#39;", "'").replace("&quot;", '"').replace("&gt;", ">")
                .replace("&lt;", "<").replace("&amp;", "&"))
        assert back == original
