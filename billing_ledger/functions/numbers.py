"""Printing amounts and quantities the Indian way, and amounts in words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from billing_ledger.functions.money import round_half_up

# Indian digit grouping: the last three digits of the integer part, then
# groups of two, e.g. 1,23,45,678.50.
_GROUP_BEFORE_POINT = r"(\d)(?=(\d\d)*\d{3}\.)"
_GROUP_INTEGER = r"(\d)(?=(\d\d)*\d{3}\z)"

RUPEE = "₹"


def group_indian(digits_with_point: Column) -> Column:
    """Insert Indian grouping commas into unsigned 'digits.digits' text."""
    return F.regexp_replace(digits_with_point, _GROUP_BEFORE_POINT, "$1,")


def format_rupees(amount: Column, symbol: str = RUPEE) -> Column:
    """'₹1,23,45,678.50' for a DECIMAL(18,2) amount; '-' goes before the symbol."""
    body = group_indian(F.abs(amount).cast("decimal(18,2)").cast("string"))
    sign = F.when(amount < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(amount.isNotNull(), F.concat(sign, F.lit(symbol), body))


def format_quantity(value: Column) -> Column:
    """A double rounded half up to at most two decimals, trailing zeros and a
    bare point dropped, integer part grouped Indian style: '12,34,567.89'."""
    rounded = round_half_up(value, 2)
    text = F.abs(rounded).cast("string")
    parts_int = F.split_part(text, F.lit("."), F.lit(1))
    frac = F.regexp_replace(F.split_part(text, F.lit("."), F.lit(2)), "0+\\z", "")
    grouped = F.regexp_replace(parts_int, _GROUP_INTEGER, "$1,")
    sign = F.when(rounded < 0, F.lit("-")).otherwise(F.lit(""))
    body = F.when(frac == "", grouped).otherwise(F.concat(grouped, F.lit("."), frac))
    return F.when(rounded.isNotNull(), F.concat(sign, body))


def format_percent(value: Column) -> Column:
    return F.concat(format_quantity(value), F.lit("%"))


def shortest_decimal(value: Column) -> Column:
    """A double in shortest decimal form without a trailing '.0': 2.0 -> '2', 1.5 -> '1.5'."""
    text = value.cast("string")
    return F.regexp_replace(text, r"\.0\z", "")


# Number words of the Indian system, 0 to 19 and the tens; index 0 is unused.
_ONES = [
    "", "ONE", "TWO", "THREE", "FOUR", "FIVE", "SIX", "SEVEN", "EIGHT", "NINE",
    "TEN", "ELEVEN", "TWELVE", "THIRTEEN", "FOURTEEN", "FIFTEEN", "SIXTEEN",
    "SEVENTEEN", "EIGHTEEN", "NINETEEN",
]
_TENS = ["", "", "TWENTY", "THIRTY", "FORTY", "FIFTY", "SIXTY", "SEVENTY", "EIGHTY", "NINETY"]

# The largest whole-rupee amount that can be spelled (crore part up to 1999).
WORDS_LIMIT = 19_999_999_999


def _word(table: list[str], index: Column) -> Column:
    arr = F.array(*[F.lit(w) for w in table])
    return F.get(arr, index.cast("int"))


def _below_hundred(n: Column) -> Column:
    """Words for 1..99, null for 0."""
    tens_word = _word(_TENS, F.floor(n / 10))
    unit = n % 10
    over_twenty = F.when(unit == 0, tens_word).otherwise(F.concat_ws(" ", tens_word, _word(_ONES, unit)))
    return F.when(n == 0, F.lit(None).cast("string")).when(n < 20, _word(_ONES, n)).otherwise(over_twenty)


def _group_words(n: Column) -> Column:
    """Words for a part below 2000, hundreds spelled as 'NINETEEN HUNDRED'; null for 0."""
    hundreds = F.floor(n / 100)
    rest = n % 100
    hundred_words = F.when(hundreds > 0, F.concat(_word(_ONES, hundreds), F.lit(" HUNDRED")))
    return F.when(n == 0, F.lit(None).cast("string")).otherwise(
        F.concat_ws(" ", hundred_words, _below_hundred(rest))
    )


def amount_in_words(amount: Column) -> Column:
    """Whole rupees in capital Indian-system words ending 'RUPEES ONLY'.

    The amount is rounded half up to whole rupees. Null outside 0 to
    19,999,999,999, where the hundreds of crore run past NINETEEN.
    """
    n = F.round(amount.cast("decimal(18,2)"), 0).cast("bigint")
    crore = F.floor(n / 10_000_000)
    lakh = F.floor((n % 10_000_000) / 100_000)
    thousand = F.floor((n % 100_000) / 1_000)
    last = n % 1_000

    def part(value: Column, unit: str) -> Column:
        return F.when(value > 0, F.concat(_group_words(value), F.lit(unit)))

    words = F.concat_ws(
        " ",
        part(crore, " CRORE"),
        part(lakh, " LAKH"),
        part(thousand, " THOUSAND"),
        _group_words(last),
    )
    spelled = F.when(n == 0, F.lit("ZERO")).otherwise(words)
    return F.when((n >= 0) & (n <= WORDS_LIMIT), F.concat(spelled, F.lit(" RUPEES ONLY")))
