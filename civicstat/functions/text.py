"""Column expressions for the text conventions of published statistics.

Every statistical table arrives as all-string columns. Category cells may carry
stray white space (including the ideographic space U+3000) and measure cells
hold numbers written in several ways: plain digits, thousands separators,
full-width digits, trailing blanks, or markers such as '' and '-' for "no
value". These helpers turn such cells into clean categories and numbers with
built-in Spark expressions only, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

# The characters Python's str.strip() removes, written as a Java regex class:
# ASCII controls \t \n \v \f \r, the separators \x1c-\x1f, space, NEL, NBSP,
# and the Unicode spaces up to and including the ideographic space U+3000.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \u0085\u00A0\u1680\u2000-\u200A"
    r"\u2028\u2029\u202F\u205F\u3000]"
)

# Full-width digits and their ASCII equivalents, in natural order.
FULL_WIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"

# A clean number: optional sign, digits, optional single decimal part.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

_STRIP_PATTERN = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Trim leading and trailing white space as Python's ``str.strip`` does.

    Spark's ``trim`` only removes ASCII spaces; published tables also pad
    cells with U+3000 and line breaks.
    """
    return F.regexp_replace(_col(c), _STRIP_PATTERN, "")


def is_blank(c: Column | str) -> Column:
    """True when a cell is NULL or holds only white space."""
    col = _col(c)
    return col.isNull() | (strip_ws(col) == F.lit(""))


def normalize_number_text(c: Column | str) -> Column:
    """Trim, map full-width digits to ASCII and drop commas between digits."""
    s = F.translate(strip_ws(c), FULL_WIDTH_DIGITS, ASCII_DIGITS)
    return F.regexp_replace(s, r"(?<=[0-9]),(?=[0-9])", "")


def parse_decimal(c: Column | str, scale: int = 4) -> Column:
    """Read a measure cell as ``decimal(38, scale)``; NULL when it is not a number.

    Casting to a decimal rounds half away from zero, so ``12.5`` read with
    scale 0 gives 13.
    """
    s = normalize_number_text(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast(DecimalType(38, scale)))


def parse_long(c: Column | str) -> Column:
    """Read a measure cell as a whole number (bigint), NULL when unreadable.

    Amounts such as fire damage exceed 2^31, so the result is a bigint.
    """
    return parse_decimal(c, 0).try_cast(LongType())


def strict_long(c: Column | str) -> Column:
    """Read a cell that must hold a plain number as a bigint, failing the job otherwise.

    For tables whose measures are known to be clean; a cell such as '' or
    '1,234' raises an error naming the value instead of becoming NULL.
    """
    col = _col(c)
    return F.when(col.rlike(NUMBER_PATTERN), col.cast(DecimalType(38, 0)).cast(LongType())).otherwise(
        F.raise_error(F.concat(F.lit("not a plain number: "), F.coalesce(col, F.lit("NULL"))))
    )


def parse_double(c: Column | str, scale: int = 4) -> Column:
    """Read a fractional measure (tonnes, ratios) as a decimal.

    Sums stay exact as decimals; callers cast the aggregate to double.
    """
    return parse_decimal(c, scale)


def classify_measure(c: Column | str) -> Column:
    """Label a measure cell 'clean', 'cleaned', 'missing' or 'invalid'.

    clean: plain ASCII number as stored. cleaned: a number only after
    trimming, dropping thousands commas and mapping full-width digits.
    missing: empty or '-' after trimming. invalid: anything else.
    """
    col = _col(c)
    trimmed = strip_ws(col)
    return (
        F.when(col.rlike(NUMBER_PATTERN), F.lit("clean"))
        .when(normalize_number_text(col).rlike(NUMBER_PATTERN), F.lit("cleaned"))
        .when(trimmed.isin("", "-"), F.lit("missing"))
        .otherwise(F.lit("invalid"))
    )


def quote_ident(name: str) -> str:
    """Backtick-quote a column name for Spark SQL expressions.

    Published headers contain CJK text, '/', '()', '【】' and dots, none of
    which parse as bare identifiers.
    """
    return "`" + name.replace("`", "``") + "`"
