"""Text keys and cleaners as native Spark column expressions.

Everything here compiles to JVM expressions (``translate``,
``regexp_replace``, ``lower``...), so it stays inside whole-stage codegen.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.columns import as_col


def _latin_fold_table() -> tuple[str, str]:
    """Latin letters with diacritics and the ASCII letter they decompose to.

    Built from the Unicode database: a character folds when its canonical
    decomposition is one ASCII letter followed only by combining marks.
    """
    src, dst = [], []
    for block in ((0x00C0, 0x0250), (0x1E00, 0x1F00)):
        for cp in range(*block):
            ch = chr(cp)
            dec = unicodedata.normalize("NFD", ch)
            if len(dec) < 2:
                continue
            base, marks = dec[0], dec[1:]
            if base.isascii() and base.isalpha() and all(unicodedata.combining(m) for m in marks):
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


FOLD_FROM, FOLD_TO = _latin_fold_table()

# Latin letters that fold to two letters.
LIGATURES = (("œ", "oe"), ("Œ", "OE"), ("æ", "ae"), ("Æ", "AE"), ("ǽ", "ae"), ("Ǽ", "AE"), ("ǣ", "ae"), ("Ǣ", "AE"), ("ß", "ss"), ("ẞ", "SS"))

# Unicode white space as Python's str.strip() sees it, written for both
# Java and RE2 regular expressions.
WS_CLASS = (
    r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)


def fold_latin(c) -> Column:
    """Latin accents removed; other scripts unchanged."""
    out = F.translate(as_col(c), FOLD_FROM, FOLD_TO)
    for src, dst in LIGATURES:
        out = F.replace(out, F.lit(src), F.lit(dst))
    # accents written as marks of their own, after their letter
    return F.regexp_replace(out, r"([A-Za-z])\p{M}+", "$1")


def strip_ws(c) -> Column:
    """Leading and trailing Unicode white space removed (tabs, NBSP...)."""
    return F.regexp_replace(as_col(c), f"^{WS_CLASS}+|{WS_CLASS}+$", "")


def header_key(c) -> Column:
    """Compact matching key: folded, lower-cased, only a-z and 0-9; null gives ''."""
    return F.regexp_replace(F.lower(fold_latin(F.coalesce(as_col(c), F.lit("")))), "[^a-z0-9]", "")


def slug(c) -> Column:
    """Folded, lower-cased, runs of other characters become one space, ends trimmed."""
    spaced = F.regexp_replace(F.lower(fold_latin(F.coalesce(as_col(c), F.lit("")))), "[^a-z0-9]+", " ")
    return F.regexp_replace(spaced, "^ +| +$", "")


def attribute_key(c) -> Column:
    """Dictionary key of an attribute name: its slug, else its lower-cased text.

    Names without any Latin letter or digit would all slug to '', so they
    keep their own lower-cased text and never collide.
    """
    s = slug(c)
    return F.when(s == "", F.lower(as_col(c))).otherwise(s)


def clean_reference(c) -> Column:
    """SKU as upper-case ASCII letters and digits; accented letters are deleted."""
    return F.upper(F.regexp_replace(as_col(c), "[^A-Za-z0-9]", ""))


def reference_key(c) -> Column:
    """Cleaned SKU for joins: a SKU of only punctuation becomes null."""
    return F.nullif(clean_reference(c), F.lit(""))


def strip_brackets(c) -> Column:
    """Square brackets removed; everything else kept."""
    return F.translate(as_col(c), "[]", "")


def normalize_stock(c) -> Column:
    """Stock label trimmed of Unicode white space and upper-cased."""
    return F.upper(strip_ws(c))


def is_blank(c) -> Column:
    """True for null, empty or white-space-only text."""
    return F.coalesce(strip_ws(c) == "", F.lit(True))
