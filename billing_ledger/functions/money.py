"""Money as column expressions: number parsing and exact half-up rounding.

Money is stored as DECIMAL(18,2). Values that arrive as text, or are computed
by multiplying and dividing, are doubles first. The ledger rounds such a double
by its *exact binary value*, halves up: 1.005 is stored in binary just below
1.005 and so becomes 1.00, while 0.125 is exact and becomes 0.13. Spark's
``round`` and decimal casts round the shortest decimal text instead, so they
are not used for this.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from billing_ledger.functions.text import trim_all

MONEY_TYPE = "decimal(18,2)"

# A number, once trimmed: optional sign, decimal digits with an optional
# fraction, and an optional exponent. Hex, grouping commas, NaN and Infinity
# are not numbers.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Doubles at or above this cannot be stored as DECIMAL(18,2).
_MONEY_LIMIT = 1e16
# 2^27 + 1, the splitting constant of Dekker's exact product.
_SPLITTER = 134217729.0


def bind(value: Column, body) -> Column:
    """Evaluate ``body`` with ``value`` bound to one lambda variable.

    The optimizer inlines a derived column into every expression that uses
    it; an expression that repeats its input (exact rounding uses it a dozen
    times) would then grow with each use. Binding the input once keeps every
    copy small, and the input is computed once per row.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def parse_number(text: Column) -> Column:
    """Parse raw text to a finite double, or null when it is not a number."""

    def parse(t: Column) -> Column:
        return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))

    def finite(v: Column) -> Column:
        return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)

    return bind(bind(trim_all(text), parse), finite)


def round_half_up(value: Column, scale: int = 2) -> Column:
    """Round a double by its exact binary value, halves away from zero.

    ``x * 10^scale`` is computed as a double ``p`` together with its exact
    rounding error ``err`` (Dekker's error-free product; ``10^scale`` splits
    exactly), so a fraction of ``p`` that looks like exactly one half can be
    resolved against the true value. Returns DECIMAL(18, scale), or null when
    the value is null, NaN, infinite or too large for the type.
    """
    factor = float(10**scale)

    def rounded(v: Column) -> Column:
        x = F.abs(v)
        p = x * F.lit(factor)
        c = x * F.lit(_SPLITTER)
        hi = c - (c - x)
        lo = x - hi
        err = (hi * F.lit(factor) - p) + lo * F.lit(factor)
        base = F.floor(p)
        frac = p - base
        bump = (frac > 0.5) | ((frac == 0.5) & (err >= 0))
        units = base + F.when(bump, F.lit(1)).otherwise(F.lit(0))
        signed = F.when(v < 0, -units).otherwise(units)
        scaled = signed.cast("decimal(20,0)") * F.lit(10 ** -scale).cast(f"decimal({scale + 1},{scale})")
        fits = v.isNotNull() & ~F.isnan(v) & (x < F.lit(_MONEY_LIMIT))
        return F.when(fits, scaled.try_cast(f"decimal(18,{scale})"))

    return bind(value.cast("double"), rounded)


def money(value: Column) -> Column:
    """Round a double to money; null, NaN and infinite values become 0.00."""
    return F.coalesce(
        F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), round_half_up(value)),
        F.lit(0).cast(MONEY_TYPE),
    )


def as_money(value: Column) -> Column:
    """Cast an exact decimal expression (sums, differences) back to money."""
    return value.cast(MONEY_TYPE)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY_TYPE)


def sum_money(value: Column) -> Column:
    """Sum of money values; 0.00 for an empty group, never null."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY_TYPE)
