"""Price and cost parsers for locale text, as native Spark expressions.

Four parsers coexist because the sources disagree on what a dot or a comma
means; they must not be merged:

* ``integer_price`` - shop A prices: the text before the first comma or
  Arabic decimal separator, every other non-digit dropped (so every dot is
  a thousands mark).
* ``rescale_cost`` - supplier costs: spaces removed, comma as decimal mark,
  truncated, and hundredfold costs above a limit divided back.
* ``decimal_price`` - keep digits, commas and dots; comma as decimal mark.
* ``supplier_price`` - ``decimal_price`` rewritten as ``'<units>,000'``.
* ``coerce_numeric`` - the whole text must be a number, else null.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.columns import as_col
from vitrine.functions.text import strip_ws


def _digit_table() -> tuple[str, str]:
    """Every decimal digit of any script outside ASCII, and its ASCII value."""
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


DIGITS_FROM, DIGITS_TO = _digit_table()
ARABIC_DECIMAL_SEPARATOR = "٫"
NBSP = " "

# A plain decimal number: optional sign, digits with an optional dot.
PLAIN_NUMBER = r"^[+-]?(\p{Nd}+(\.\p{Nd}*)?|\.\p{Nd}+)$"
# The same with an optional exponent.
FLOAT_NUMBER = r"^[+-]?(\p{Nd}+(\.\p{Nd}*)?|\.\p{Nd}+)([eE][+-]?\p{Nd}+)?$"
# Digits, commas and dots only, at most one dot once commas became dots.
UNSIGNED_DECIMAL = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def ascii_digits(c) -> Column:
    """Decimal digits of any script replaced by their ASCII form."""
    return F.translate(as_col(c), DIGITS_FROM, DIGITS_TO)


def integer_price(c) -> Column:
    """Whole units from shop A price text, never negative.

    ``'1 244,000'`` and ``'1.244,000'`` give 1244, ``'339.9'`` gives 3399.
    Null when no digit remains or the value exceeds BIGINT.
    """
    head = F.substring_index(F.translate(as_col(c), ARABIC_DECIMAL_SEPARATOR, ","), ",", 1)
    digits = ascii_digits(F.regexp_replace(head, r"[^\p{Nd}]", ""))
    return F.nullif(digits, F.lit("")).try_cast("bigint")


def _parse_plain(text: Column) -> Column:
    return F.when(text.rlike(PLAIN_NUMBER), ascii_digits(text).try_cast("double"))


def rescale_cost(c, limit: int | None = 10000, divisor: int = 100) -> Column:
    """Whole units from supplier cost text, hundredfold costs divided back.

    ASCII spaces and NBSP are removed and commas become dots; the rest must
    be a plain number. The value is truncated toward zero, and one strictly
    above ``limit`` is floor-divided by ``divisor``. ``limit=None`` keeps
    every value as parsed.
    """
    text = strip_ws(F.translate(as_col(c), "," + " " + NBSP, "."))
    units = _parse_plain(text).try_cast("bigint")
    if limit is None:
        return units
    divided = F.floor(units.cast("decimal(20,0)") / F.lit(divisor).cast("decimal(20,0)")).cast("bigint")
    return F.when(units > F.lit(limit), divided).otherwise(units)


def decimal_price(c) -> Column:
    """Digits, commas and dots kept, comma as decimal mark; the sign is lost."""
    text = F.translate(F.regexp_replace(as_col(c), r"[^0-9,.]", ""), ",", ".")
    return F.when(text.rlike(UNSIGNED_DECIMAL), text.try_cast("double"))


def supplier_price(c) -> Column:
    """Cost text in the supplier sheet format ``'<whole units>,000'``."""
    units = decimal_price(c).try_cast("bigint")
    return F.concat(units.cast("string"), F.lit(",000"))


def coerce_numeric(c) -> Column:
    """A number only when the whole trimmed text is numeric, else null."""
    text = strip_ws(c)
    return F.when(text.rlike(FLOAT_NUMBER), ascii_digits(text).try_cast("double"))
