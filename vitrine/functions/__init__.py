"""Column expressions: text keys, price parsers and margins (all JVM-side)."""
from vitrine.functions.prices import (
    ascii_digits,
    coerce_numeric,
    decimal_price,
    integer_price,
    rescale_cost,
    supplier_price,
)
from vitrine.functions.text import (
    attribute_key,
    clean_reference,
    fold_latin,
    header_key,
    is_blank,
    normalize_stock,
    reference_key,
    slug,
    strip_brackets,
    strip_ws,
)

__all__ = [
    "ascii_digits",
    "attribute_key",
    "clean_reference",
    "coerce_numeric",
    "decimal_price",
    "fold_latin",
    "header_key",
    "integer_price",
    "is_blank",
    "normalize_stock",
    "reference_key",
    "rescale_cost",
    "slug",
    "strip_brackets",
    "strip_ws",
    "supplier_price",
]
