"""The text conventions of ``civicstat.functions.text`` written as DuckDB SQL.

Queries that can be stated in SQL carry a DuckDB statement of their result built from these
fragments; tests run it in DuckDB over the same Parquet tables and compare it
with the Spark job. DuckDB's regular expressions have no look-around and its
``\\s`` is ASCII-only, so the white-space class is spelled out.
"""

from __future__ import annotations

from civicstat.functions.text import ASCII_DIGITS, FULL_WIDTH_DIGITS

# The characters Python's str.strip() removes, as an RE2 class.
WHITESPACE_CLASS_SQL = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

NUMBER_PATTERN_SQL = r"[+-]?[0-9]+(\.[0-9]+)?"


def trim_sql(expr: str) -> str:
    """DuckDB expression: ``expr`` with leading and trailing white space removed."""
    ws = WHITESPACE_CLASS_SQL
    return f"regexp_replace({expr}, '^{ws}+|{ws}+$', '', 'g')"


def number_text_sql(expr: str) -> str:
    """Trimmed, full-width digits mapped, commas between digits removed."""
    mapped = f"translate({trim_sql(expr)}, '{FULL_WIDTH_DIGITS}', '{ASCII_DIGITS}')"
    # Two passes, since a match consumes the digit after the comma.
    once = f"regexp_replace({mapped}, '([0-9]),([0-9])', '\\1\\2', 'g')"
    return f"regexp_replace({once}, '([0-9]),([0-9])', '\\1\\2', 'g')"


def decimal_sql(expr: str, scale: int = 4) -> str:
    """A measure cell as DECIMAL(38, scale), NULL when not a number."""
    s = number_text_sql(expr)
    return f"(CASE WHEN regexp_full_match({s}, '{NUMBER_PATTERN_SQL}') THEN TRY_CAST({s} AS DECIMAL(38,{scale})) END)"


def long_sql(expr: str) -> str:
    """A measure cell as BIGINT (rounded half away from zero), NULL when not a number."""
    return f"TRY_CAST({decimal_sql(expr, 0)} AS BIGINT)"


def member_sql(expr: str, *values: str) -> str:
    """True when the trimmed category cell is one of ``values``."""
    listed = ", ".join("'" + v.replace("'", "''") + "'" for v in values)
    return f"({trim_sql(expr)} IN ({listed}))"
