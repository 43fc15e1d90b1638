"""Column-level helpers: trimming, measure parsing and identifier quoting."""

from civicstat.functions.text import (
    classify_measure,
    is_blank,
    normalize_number_text,
    parse_decimal,
    parse_double,
    parse_long,
    quote_ident,
    strip_ws,
)

__all__ = [
    "classify_measure",
    "is_blank",
    "normalize_number_text",
    "parse_decimal",
    "parse_double",
    "parse_long",
    "quote_ident",
    "strip_ws",
]
