"""The column rules of this package written as DuckDB SQL expressions.

They let tests state a query's answer in SQL, independently of the Spark
plan, over the same stored tables. Each function takes a SQL expression and
returns one.
"""

from __future__ import annotations

from vitrine.functions.prices import DIGITS_FROM, DIGITS_TO, FLOAT_NUMBER, PLAIN_NUMBER
from vitrine.functions.text import FOLD_FROM, FOLD_TO, LIGATURES, WS_CLASS


def q(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def strip_ws(x: str) -> str:
    return f"regexp_replace({x}, {q('^' + WS_CLASS + '+|' + WS_CLASS + '+$')}, '', 'g')"


def ascii_digits(x: str) -> str:
    return f"translate({x}, {q(DIGITS_FROM)}, {q(DIGITS_TO)})"


def integer_price(x: str) -> str:
    head = f"split_part(replace({x}, '٫', ','), ',', 1)"
    digits = ascii_digits(f"regexp_replace({head}, '[^\\p{{Nd}}]', '', 'g')")
    return f"TRY_CAST(NULLIF({digits}, '') AS BIGINT)"


def rescale_cost(x: str, limit: int = 10000, divisor: int = 100) -> str:
    text = strip_ws(f"replace(replace(replace({x}, ',', '.'), ' ', ''), chr(160), '')")
    value = (f"(CASE WHEN regexp_full_match({text}, {q(PLAIN_NUMBER)}) "
             f"THEN TRY_CAST(trunc(TRY_CAST({ascii_digits(text)} AS DOUBLE)) AS BIGINT) END)")
    return f"(CASE WHEN {value} > {limit} THEN {value} // {divisor} ELSE {value} END)"


def decimal_price(x: str) -> str:
    text = f"replace(regexp_replace({x}, '[^0-9,.]', '', 'g'), ',', '.')"
    return (f"(CASE WHEN regexp_full_match({text}, '([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({text} AS DOUBLE) END)")


def supplier_price(x: str) -> str:
    return f"(CAST(TRY_CAST(trunc({decimal_price(x)}) AS BIGINT) AS VARCHAR) || ',000')"


def coerce_numeric(x: str) -> str:
    text = strip_ws(x)
    return (f"(CASE WHEN regexp_full_match({text}, {q(FLOAT_NUMBER)}) "
            f"THEN TRY_CAST({ascii_digits(text)} AS DOUBLE) END)")


def round2_even(x: str) -> str:
    return f"(round_even(({x}) * 100.0, 0) / 100.0)"


def shop_margin(cost: str, price: str, tax: float = 1.07) -> str:
    c = f"CAST({cost} AS DOUBLE)"
    p = f"CAST({price} AS DOUBLE)"
    raw = f"abs(1.0 - {p} / CAST({tax!r} AS DOUBLE) / {c}) * 100.0"
    return f"(CASE WHEN {c} IS NOT NULL AND {c} <> 0 AND {p} IS NOT NULL THEN {round2_even(raw)} END)"


def fold_latin(x: str) -> str:
    out = f"translate({x}, {q(FOLD_FROM)}, {q(FOLD_TO)})"
    for src, dst in LIGATURES:
        out = f"replace({out}, {q(src)}, {q(dst)})"
    return out


def header_key(x: str) -> str:
    folded = fold_latin(f"coalesce({x}, '')")
    return f"regexp_replace(lower({folded}), '[^a-z0-9]', '', 'g')"


def slug(x: str) -> str:
    folded = fold_latin(f"coalesce({x}, '')")
    spaced = f"regexp_replace(lower({folded}), '[^a-z0-9]+', ' ', 'g')"
    return f"regexp_replace({spaced}, '^ +| +$', '', 'g')"


def clean_reference(x: str) -> str:
    return f"upper(regexp_replace({x}, '[^A-Za-z0-9]', '', 'g'))"


def reference_key(x: str) -> str:
    return f"NULLIF({clean_reference(x)}, '')"


def normalize_stock(x: str) -> str:
    return f"upper({strip_ws(x)})"


def utc_date(ts: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({ts}) / 86400000000) AS INTEGER))"
