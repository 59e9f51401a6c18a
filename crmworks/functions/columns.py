"""Column expressions shared by the operators.

Everything here returns a `Column` built from `pyspark.sql.functions`, so the
work stays inside whole-stage code generation. Nothing here runs Python per row.
"""

from __future__ import annotations

import string
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 4)
QTY = DecimalType(12, 3)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: ASCII and Unicode white space.
WHITE_SPACE = " \t\n\r\x0b\x0c\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000\ufeff" + "".join(map(chr, range(0x2000, 0x200B)))


def strip_space(c: str | Column) -> Column:
    """Text without white space of any kind around it."""
    return F.btrim(col(c), F.lit(WHITE_SPACE))


def lower_ascii(c: str | Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    return F.translate(col(c), string.ascii_uppercase, string.ascii_lowercase)


def is_blank(c: str | Column) -> Column:
    """True when the text is NULL or the empty string (spaces are not blank)."""
    c = col(c)
    return c.isNull() | (c == F.lit(""))


def present(c: str | Column) -> Column:
    return ~is_blank(c)


def empty_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def contains_ci(field: str | Column, text: str) -> Column:
    """Literal, case-insensitive substring test; a NULL field reads as empty."""
    return F.lower(F.coalesce(col(field), F.lit(""))).contains(F.lit(text.lower()))


def parse_stamp(c: str | Column) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DDTHH:MM:SS.fffZ' as UTC; other text is NULL.

    The zone is written into the text before parsing, so the session time zone
    does not change the instant.
    """
    c = col(c)
    plain = c.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    iso = c.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$")
    return (
        F.when(plain, F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))
        .when(iso, F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")))
        .otherwise(F.lit(None).cast("timestamp"))
    )


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(col(ts), F.current_timezone()))


def weighted_round(val: str | Column, prob: str | Column) -> Column:
    """floor(val x prob + 0.5), NULL read as 0: halves round toward +infinity."""
    v = F.coalesce(col(val), F.lit(0.0))
    p = F.coalesce(col(prob), F.lit(0.0))
    return F.floor(v * p + F.lit(0.5)).cast("long")


def round_half_up(x: Column) -> Column:
    return F.floor(x + F.lit(0.5))


# Country spellings folded to one name (lower-cased, trimmed key -> canonical name).
COUNTRY_NAMES = {
    "usa": "United States",
    "united states": "United States",
    "uk": "United Kingdom",
    "united kingdom": "United Kingdom",
    "the netherlands": "Netherlands",
    "netherlands": "Netherlands",
}


def canonical_country(c: str | Column) -> Column:
    """NULL and '' stay; known spellings map; anything else is returned trimmed."""
    c = col(c)
    trimmed = strip_space(c)
    mapping = F.create_map(*[F.lit(x) for kv in COUNTRY_NAMES.items() for x in kv])
    mapped = F.coalesce(F.try_element_at(mapping, F.lower(trimmed)), trimmed)
    return F.when(c.isNull() | (c == F.lit("")), c).otherwise(mapped)


def website_host(c: str | Column) -> Column:
    """Lower-cased, trimmed website without scheme, leading www. and any path."""
    w = F.lower(strip_space(c))
    w = F.regexp_replace(w, r"^https?://", "")
    w = F.regexp_replace(w, r"^www\.", "")
    w = F.regexp_replace(w, r"/.*$", "")
    return F.when(w == F.lit(""), F.lit(None).cast("string")).otherwise(w)


def normalized_name(c: str | Column) -> Column:
    """Lower-cased, trimmed, inner white-space runs made one space; '' becomes NULL."""
    n = F.regexp_replace(F.lower(strip_space(c)), r"\s+", " ")
    return F.when(n == F.lit(""), F.lit(None).cast("string")).otherwise(n)


def email_domain(c: str | Column) -> Column:
    """Lower-cased, trimmed part after the last '@'; NULL when there is none."""
    e = F.lower(strip_space(c))
    d = F.regexp_extract(e, r"@([^@]*)$", 1)
    return F.when(e.contains("@") & (d != F.lit("")), d)


def numeric_text(c: str | Column) -> Column:
    """Parse trimmed text as a double when it is a plain decimal number, else NULL."""
    t = strip_space(c)
    ok = t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
    return F.when(ok, t.try_cast("double"))


def money(x: Column) -> Column:
    """Round once to 4 decimals, halves away from zero."""
    return F.round(x, 4).cast(MONEY)


def line_amount(qty: str | Column, price: str | Column) -> Column:
    """Exact qty x unit price with NULL read as 0."""
    q = F.coalesce(col(qty), F.lit(0)).cast(QTY)
    p = F.coalesce(col(price), F.lit(0)).cast(MONEY)
    return q * p


def quote_amounts(subtotal: Column, discount: Column, mode: Column, freight: Column,
                  tax_pct: Column) -> dict[str, Column]:
    """Discount, tax and total of a quote, computed in exact decimals.

    raw discount = subtotal x d / 100 for mode 'pct' or NULL, else d; clamped to
    [0, subtotal]; taxable = subtotal - discount + freight; tax = taxable x
    tax_pct / 100. The clamp allows a percentage to be held between 0 and 100
    first, which leaves room for every decimal of the products, so the final
    rounding is the only one.
    """
    exact, percent = DecimalType(38, 13), F.lit(Decimal("0.01"))
    sub = subtotal.cast(DecimalType(25, 7))
    d = F.coalesce(discount, F.lit(0)).cast(MONEY)
    rate = F.least(F.greatest(d, F.lit(0)), F.lit(100)).cast(DecimalType(7, 4)) * percent
    raw = F.when(mode.isNull() | (mode == F.lit("pct")), (sub * rate).cast(exact)).otherwise(d.cast(exact))
    clamped = F.least(F.greatest(raw, F.lit(0).cast(exact)), sub.cast(exact))
    fr = F.coalesce(freight, F.lit(0)).cast(MONEY)
    taxable = (sub.cast(exact) - clamped + fr).cast(DecimalType(26, 13))
    tax = taxable * (F.coalesce(tax_pct, F.lit(0)).cast(DecimalType(7, 4)) * percent)
    total = taxable + tax
    return {"discount": clamped, "taxable": taxable, "tax": tax, "total": total}


# Symbols for display money; any other currency shows '$'.
CURRENCY_SYMBOLS = {"EUR": "€", "GBP": "£"}


def format_money(amount: Column, currency: Column) -> Column:
    """Symbol, '-' when negative, then |amount| rounded half away from zero, grouped."""
    symbol = F.coalesce(
        F.try_element_at(F.create_map(*[F.lit(x) for kv in CURRENCY_SYMBOLS.items() for x in kv]),
                         F.coalesce(currency, F.lit(""))),
        F.lit("$"),
    )
    rounded = F.round(F.abs(amount).cast(DecimalType(38, 6)), 2)
    sign = F.when(amount < F.lit(0), F.lit("-")).otherwise(F.lit(""))
    return F.concat(symbol, sign, F.format_number(rounded, 2))


def base36(n: Column) -> Column:
    return F.upper(F.conv(n.cast("string"), 10, 36))
