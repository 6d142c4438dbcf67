"""Personal numbers, dates and addresses in texts replaced by pseudonyms of the
same format.

Each value is permuted by a keyed Feistel network within the set of valid values
of its kind, so the same value has the same pseudonym in every document, two
values never share one, and card numbers keep a right check digit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billing_ledger.llm.columns import bind

ROUNDS = 8

# Length of an IBAN -> the countries that use it.
IBAN_COUNTRIES: dict[int, str] = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}

# Calling codes of one and two digits; all others have three.
CALLING_CODE = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

_GAP = r"[ \u00a0\u202f./()-]{0,3}"
_DATE_END = r"(?:(?=T\d)|(?![\w/-]))"

# Kind -> where it may stand in a text. None starts or ends inside a longer word or number.
PATTERNS: dict[str, str] = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![\w-])",
    "iban": r"(?<!\w)(?=[A-Za-z]{2}\d\d)(?i:" + "|".join(rf"(?:{c})\d\d(?:[ -]?[A-Z0-9]){{{n - 4}}}" for n, c in IBAN_COUNTRIES.items()) + r")(?!\w)",
    "iso_date": r"(?<![\w./-])\d{4}-\d{1,2}-\d{1,2}" + _DATE_END,
    "date": r"(?<![\w./-])\d{1,2}(?:\.\d{1,2}\.|/\d{1,2}/|-\d{1,2}-)\d{4}" + _DATE_END,
    "ip": r"(?<![\w.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\w|\.\d)",
    # numbers of ten digits and of France and Spain end where they are complete, others with their last digit
    "phone": r"(?<![\w+])\+(?:\d{1,3}[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}|3[34](?:" + _GAP + r"[1-9])(?:" + _GAP + r"\d){8}|\d(?:" + _GAP + r"\d){7,14})(?!\w)",
    "ssn": r"(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "ten_digit_phone": r"(?<![\w+.(-])(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])",
    "trunk_phone": r"(?<![\w+.,/(-])(?:0[1-9](?:[ \u00a0\u202f.-]?\d\d){4}|\(0[1-9]\d{0,4}\)(?:[ ./-]{0,3}\d){5,10}|0[1-9](?:[ ./-]{0,3}\d){7,10})(?![\w-])",
    # amounts written in threes look the same; a number left readable would be worse than a changed amount
    "nine_digit_phone": r"(?<![\w+.,/-]|\d )[679]\d{2}(?:(?: \d{2}){3}|(?: \d{3}){2})(?![\w-]| \d)",
    "card": r"(?<![\w+.-])\d(?:[ -]?\d){12,18}(?![\w-])",
}

# The Gregorian calendar repeats after 400 years, which are 146,097 = 189 * 773 days.
CALENDAR_START, CALENDAR_DAYS = "1800-01-01", (189, 773)


def _feistel_digits(start: Column, left: Column, right: Column, key: Column) -> Column:
    """Two digits a and b, of radix ``left`` and ``right``, permuted together.

    Every round adds a keyed hash of one to the other and swaps them; an even
    number of rounds leaves each with its own radix.
    """

    def one_round(state: Column, k: Column) -> Column:
        radix = F.when(k % 2 == 0, left).otherwise(right)
        mixed = F.sha2(F.concat_ws("|", key, k, left, right, state["b"]), 256)
        return F.struct(
            state["b"].alias("a"),
            F.pmod(state["a"] + F.conv(F.substring(mixed, 1, 12), 16, 10).cast("long"), radix).alias("b"),
        )

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, one_round)


def feistel(value: Column, left: Column, right: Column, key: Column) -> Column:
    """``value`` permuted within 0 to left * right - 1."""
    start = bind(value, lambda v: F.struct(F.floor(v / right).cast("long").alias("a"), F.pmod(v, right).alias("b")))
    return bind(_feistel_digits(start, left, right, key), lambda s: s["a"] * right + s["b"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _power(n: Column) -> Column:
    return F.pow(F.lit(10), n).cast("decimal(20,0)").cast("long")


def permute_digits(digits: Column, key: Column) -> Column:
    """A string of 2 to 28 digits permuted among those of its length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    start = F.struct(F.substr(digits, F.lit(1), rest).cast("long").alias("a"), F.substr(digits, rest + 1, half).cast("long").alias("b"))
    radixes = F.struct(_power(rest).alias("left"), _power(half).alias("right"))
    permuted = bind(radixes, lambda radix: _feistel_digits(start, radix["left"], radix["right"], key))
    return bind(permuted, lambda p: F.concat(F.lpad(p["a"].cast("string"), rest, "0"), F.lpad(p["b"].cast("string"), half, "0")))


def luhn_sum(digits: Column) -> Column:
    """Luhn sum of a string of digits, the last of which counts once."""
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, place: Column) -> Column:
        digit = F.substr(digits, place, F.lit(1)).cast("int")
        twice = (F.length(digits) - place) % 2
        return total + digit * (twice + 1) - F.when((twice == 1) & (digit > 4), 9).otherwise(0)

    return F.aggregate(places, F.lit(0), add)


def _card(found: Column, key: Column) -> Column:
    def renumbered(digits: Column) -> Column:
        payload = permute_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key)
        return F.when(luhn_sum(digits) % 10 == 0, bind(payload, lambda p: F.concat(p, _check_digit(p))))

    return bind(_digits(found), lambda digits: _refill(found, renumbered(digits)))


def _check_digit(payload: Column) -> Column:
    return F.pmod(F.lit(10) - luhn_sum(F.concat(payload, F.lit("0"))) % 10, F.lit(10)).cast("string")


def _refill(found: Column, digits: Column) -> Column:
    """``found`` with its digits replaced in order, its other characters kept."""

    def character(k: Column, new: Column) -> Column:
        old, nth = F.substr(found, k, F.lit(1)), F.length(_digits(F.substr(found, F.lit(1), k)))
        return F.when(old.rlike(r"\d"), F.substr(new, nth, F.lit(1))).otherwise(old)

    places = F.sequence(F.lit(1), F.length(found))
    return bind(digits, lambda new: F.when(new.isNotNull(), F.array_join(F.transform(places, lambda k: character(k, new)), "")))


def _permute_number(digits: Column, key: Column) -> Column:
    """A string of 2 to 18 digits that begins with no zero, permuted among those of its length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    first = _power(F.length(digits) - 1)
    sizes = F.struct(first.alias("first"), (9 * _power(F.length(digits) - half - 1)).alias("left"), _power(half).alias("right"))
    return bind(sizes, lambda s: (s["first"] + feistel(digits.cast("long") - s["first"], s["left"], s["right"], key)).cast("string"))


def _phone(found: Column, key: Column) -> Column:
    """The calling code and zeros before the number stay, so a number has the same pseudonym with and without them."""
    before = F.when(found.startswith("+"), F.regexp_extract(_digits(found), CALLING_CODE + "0*", 0)).otherwise(F.regexp_extract(_digits(found), "^(?:1(?=[0-9]{10}$))?0*", 0))

    def renumbered(start: Column) -> Column:
        number = F.substr(_digits(found), F.length(start) + 1)
        return F.when(F.length(number) > 3, F.concat(start, bind(number, lambda n: _permute_number(n, key))))

    return _refill(found, bind(before, renumbered))


def _mod97(text: Column) -> Column:
    """Remainder of digits and capital letters, where A counts as 10 and Z as 35."""

    def add(total: Column, place: Column) -> Column:
        code = F.ascii(F.substr(text, place, F.lit(1)))
        return F.when(code < 65, total * 10 + code - 48).otherwise(total * 100 + code - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(text)), F.lit(0), add)


def _iban(found: Column, key: Column) -> Column:
    """The country and the letters, which name a bank, stay; the check digits are made anew."""

    def renumbered(plain: Column) -> Column:
        country, check, account = F.substring(plain, 1, 2), F.substring(plain, 3, 2), F.substr(plain, F.lit(5))
        valid = check.between("02", "98") & (_mod97(F.concat(account, country, check)) == 1)

        def with_check(digits: Column) -> Column:
            rest = bind(F.concat(_refill(account, digits), country, F.lit("00")), _mod97)
            return F.concat(F.lpad((98 - rest).cast("string"), 2, "0"), digits)

        return F.when(valid, bind(bind(_digits(account), lambda d: permute_digits(d, key)), with_check))

    return _refill(found, bind(F.upper(F.regexp_replace(found, "[ -]", "")), renumbered))


def _ip(found: Column, key: Column) -> Column:
    parts = F.transform(F.split(found, r"\."), lambda p: p.cast("long"))
    value = F.aggregate(parts, F.lit(0).cast("long"), lambda total, p: total * 256 + p)
    permuted = feistel(value, F.lit(65536), F.lit(65536), key)
    octets = bind(permuted, lambda v: F.concat_ws(".", *[F.shiftright(v, s).bitwiseAND(F.lit(255)) for s in (24, 16, 8, 0)]))
    return F.when(F.forall(parts, lambda p: p < 256), octets)


def _ssn(found: Column, key: Column) -> Column:
    """Valid numbers have an area of 001 to 899 but not 666, a group from 01 and a serial from 0001."""
    area, group, serial = (F.substring(found, at, n).cast("long") for at, n in ((1, 3), (5, 2), (8, 4)))
    index = area - F.when(area > 666, 2).otherwise(1)
    permuted = feistel((index * 99 + group - 1) * 9999 + serial - 1, F.lit(898 * 99), F.lit(9999), key)
    valid = (area > 0) & (area < 900) & (area != 666) & (group > 0) & (serial > 0)

    def written(value: Column) -> Column:
        place = F.floor(value / (99 * 9999))
        new_area = place + F.when(place >= 665, 2).otherwise(1)
        return F.format_string("%03d-%02d-%04d", new_area, F.pmod(F.floor(value / 9999), F.lit(99)) + 1, F.pmod(value, F.lit(9999)) + 1)

    return F.when(valid, bind(permuted, written))


def _date(found: Column, key: Column) -> Column:
    """Dates begin with the year, the day or, if that makes no date, the month."""
    start, (left, right) = F.lit(CALENDAR_START).cast("date"), CALENDAR_DAYS
    slashes = F.translate(found, ".-", "//")
    year_first, month_first = found.rlike(r"^\d{4}"), F.try_to_date(slashes, "d/M/yyyy").isNull() & ~found.contains(".")
    date = F.when(year_first, F.try_to_date(slashes, "yyyy/M/d")).when(month_first, F.try_to_date(slashes, "M/d/yyyy")).otherwise(F.try_to_date(slashes, "d/M/yyyy"))

    def permuted(day: Column) -> Column:
        return feistel(day, F.lit(left), F.lit(right), key)

    def past_twelfth(day: Column) -> Column:
        """Permuted on to a day that can't be read as a month, as the first one was."""
        again = F.sequence(F.lit(1), F.lit(64))
        return F.aggregate(again, permuted(day), lambda d, _: F.when(F.dayofmonth(F.date_add(start, d.cast("int"))) > 12, d).otherwise(permuted(d)))

    def written(new: Column) -> Column:
        short = found.rlike(r"(?<!\d)\d(?!\d)")
        year, month, day = F.year(new).cast("string"), *(F.when(short, n.cast("string")).otherwise(F.lpad(n.cast("string"), 2, "0")) for n in (F.month(new), F.dayofmonth(new)))
        mark = F.regexp_extract(found, r"\D", 0)
        return F.when(year_first, F.concat_ws("-", year, month, day)).when(month_first, F.concat(month, mark, day, mark, year)).otherwise(F.concat(day, mark, month, mark, year))

    def replaced(day: Column) -> Column:
        new = F.when(month_first & ~year_first, past_twelfth(day)).otherwise(permuted(day))
        return F.when((day >= 0) & (day < left * right), bind(F.date_add(start, new.cast("int")), written))

    return bind(F.datediff(date, start).cast("long"), replaced)


def _email(found: Column, key: Column) -> Column:
    """Addresses have no numbering to permute, so the name becomes a keyed digest."""
    return F.concat(F.lit("user-"), F.substring(F.sha2(F.concat_ws("|", key, F.lower(found)), 256), 1, 20), F.lit("@example.com"))


def pseudonym(found: Column, key: Column) -> Column:
    """The pseudonym of a matched string, or null if it isn't a valid value."""
    return (
        F.when(found.contains("@"), _email(found, key))
        .when(found.rlike("^[A-Za-z]"), _iban(found, key))
        .when(found.rlike(r"^(?:\d{4}-\d{1,2}-\d{1,2}|\d{1,2}([./-])\d{1,2}\1\d{4})$"), _date(found, key))
        .when(found.rlike(r"^\d{3}-\d{2}-\d{4}$"), _ssn(found, key))
        .when(found.rlike(r"^\d+[.]\d+[.]\d+[.]\d+$"), _ip(found, key))
        .when(found.rlike("^[+(]") | (F.length(_digits(found)) < 13), _phone(found, key))
        .otherwise(_card(found, key))
    )


def pseudonymize(docs: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """``docs`` with personal values in ``text`` replaced by their pseudonyms.

    Values that fail their check (a card number with a wrong check digit, an
    impossible date) stay as they are. Null texts stay null; repeated rows
    change alike. ``count`` names a column for the number of values replaced.
    """
    # the pieces between matches, and each match or its pseudonym, in turn
    any_kind = "|".join(PATTERNS.values())
    source = docs[text]
    found = F.regexp_extract_all(source, F.lit(f"({any_kind})"), 1)
    columns = [c for c in docs.columns if c != text and c != count]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns], F.lit(None).alias("_")).alias("row"),
        source.alias("text"),
        F.when(source.rlike(r"[0-9@]"), found).alias("found"),
    )
    changed = F.transform("found", lambda f: pseudonym(f, F.lit(key)))
    rows = rows.withColumn("changed", F.when(F.size("found") > 0, changed))
    pieces = F.zip_with(
        F.split("text", any_kind, -1),
        F.zip_with("found", "changed", lambda f, c: F.coalesce(c, f)),
        lambda piece, value: F.concat(piece, F.coalesce(value, F.lit(""))),
    )
    written = F.when(F.size("found") > 0, F.array_join(pieces, "")).otherwise(F.col("text"))
    replaced = F.coalesce(F.size(F.filter("changed", lambda c: c.isNotNull())), F.lit(0)).cast("long")
    out = {c: F.col("row")[c] for c in columns} | {text: written} | ({count: replaced} if count else {})
    order = [c for c in docs.columns if c in out] + ([count] if count and count not in docs.columns else [])
    return rows.select(*[out[c].alias(c) for c in order])
