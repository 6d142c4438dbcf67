"""Text cleaning and labelling as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space a form field may carry around its value: ASCII white space,
# every Unicode space separator (no-break space included), line and paragraph
# separators, and the byte-order mark U+FEFF. Spark's ``trim`` strips only
# the ASCII space.
_EDGE_SPACE = r"[\s\p{Z}\x{FEFF}]"
_TRIM_PATTERN = rf"^{_EDGE_SPACE}+|{_EDGE_SPACE}+\z"


def trim_all(c: Column) -> Column:
    """Trim outer white space, Unicode spaces and U+FEFF; null stays null."""
    return F.regexp_replace(c, _TRIM_PATTERN, "")


def clean_text(c: Column) -> Column:
    """Trimmed text with null read as ''."""
    return trim_all(F.coalesce(c, F.lit("")))


def clean_upper(c: Column) -> Column:
    """Trimmed, upper-cased text (tax identifiers)."""
    return F.upper(clean_text(c))


def clean_code(c: Column) -> Column:
    """Client code: upper-cased and reduced to A-Z and 0-9."""
    return F.regexp_replace(F.upper(clean_text(c)), "[^A-Z0-9]", "")


def clean_session_type(c: Column) -> Column:
    """'supervision' when the trimmed, lower-cased text says so; else 'therapy'."""
    return F.when(F.lower(clean_text(c)) == "supervision", F.lit("supervision")).otherwise(
        F.lit("therapy")
    )


def clean_email(c: Column) -> Column:
    """Trimmed, lower-cased email; null read as ''."""
    return F.lower(clean_text(c))


def capitalize_first(c: Column) -> Column:
    """Upper-case only the first character; later characters stay as they are."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.substring(c, 2, 2147483647))


def blank_to_null(c: Column) -> Column:
    """'' as null, for fallbacks where an empty value counts as missing."""
    return F.when(c != "", c)


def has_owner(user_id: Column) -> Column:
    """A row belongs to a tenant when its user_id is neither null nor ''."""
    return user_id.isNotNull() & (user_id != "")


def escape_markup(c: Column) -> Column:
    """Escape text for HTML: '&' first, then '<', '>', '"' and "'"."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit(">"), F.lit("&gt;"))
    out = F.replace(out, F.lit('"'), F.lit("&quot;"))
    return F.replace(out, F.lit("'"), F.lit("&#39;"))
