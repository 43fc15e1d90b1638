"""Operators over long-format statistical series.

A series table has period keys (municipality, year, month), category members
and text measures. Stored totals such as 総数 sit beside their breakdown
members, so every operator here selects members explicitly, and series from
two tables are aggregated to a shared grain before they are joined. Joining
first would multiply each side by the other's row count.

All operators are built-in DataFrame expressions: grouped sums run as partial
(map-side) plus final aggregation, so a municipality holding a large share of
the rows never lands whole in one task, and the per-key "latest N" filters
plan as a ``WindowGroupLimit`` that trims each map partition before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicstat.functions.text import strip_ws

__all__ = [
    "align", "change_from_previous", "joined_sums", "latest_per_key", "member_is",
    "period_sum", "select_members", "sum_where", "year_range",
]


def member_is(dim: str, *values: str) -> Column:
    """True when the trimmed category cell ``dim`` is one of ``values``."""
    return strip_ws(dim).isin(list(values))


def select_members(df: DataFrame, dim: str, values: Iterable[str]) -> DataFrame:
    """Rows whose trimmed ``dim`` cell is among ``values``.

    Use it to take either a stored total or its parts, never both.
    """
    return df.filter(member_is(dim, *values))


def year_range(df: DataFrame, year_col: str, start: str, end: str) -> DataFrame:
    """Inclusive range on a text year column, compared as text.

    Comparing the raw column (not a cast of it) keeps the predicate pushable
    into the Parquet scan.
    """
    return df.filter(F.col(year_col).between(F.lit(str(start)), F.lit(str(end))))


def period_sum(
    df: DataFrame, keys: Sequence[str | Column], measures: Mapping[str, Column]
) -> DataFrame:
    """Grouped sums of parsed measures; a group with no parsed value is NULL."""
    return df.groupBy(*keys).agg(*[F.sum(expr).alias(name) for name, expr in measures.items()])


def sum_where(cond: Column, value: Column, when_absent: int | None = 0) -> Column:
    """Aggregate: sum of ``value`` over rows meeting ``cond``.

    ``when_absent`` is returned when no row meets ``cond``; if rows meet it
    but none of their values parse the result is NULL.
    """
    summed = F.sum(F.when(cond, value))
    if when_absent is None:
        return summed
    return F.when(F.bool_or(cond), summed).otherwise(F.lit(when_absent))


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of each key in ``order`` and number them 1..n.

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle, so a key with millions of rows ships only ``n`` rows per map
    partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn(rank_col, F.row_number().over(w))
        .filter(F.col(rank_col) <= n)
        .withColumn(rank_col, F.col(rank_col).cast("int"))
    )


def change_from_previous(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, out_col: str
) -> DataFrame:
    """``value - lag(value)`` within each key, over present rows only.

    The first row of a key, and a row whose own or previous value is NULL,
    gets NULL. Missing periods are not filled in.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col))
    return df.withColumn(out_col, F.col(value_col) - F.lag(value_col).over(w))


def align(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join two series already aggregated to the same grain on ``keys``.

    Both sides hold one row per key, so the join cannot inflate either
    side's sums.
    """
    return left.join(right, list(keys), how)


def joined_sums(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    group: Sequence[str],
    left_sums: Mapping[str, Column] = {},
    right_sums: Mapping[str, Column] = {},
    left_maxes: Mapping[str, Column] = {},
    right_keys: Sequence[str] | None = None,
    right_zero_unmatched: Sequence[str] = (),
) -> DataFrame:
    """Sums as a left join on ``keys`` followed by grouping on ``group`` would give them.

    Joining first repeats each left row once per matching right row (at least
    once) and each right row once per left row. The same totals follow from
    per-side aggregates: a left sum times ``max(1, right rows)``, a right sum
    times the left row count; a maximum is unaffected. So the join's numbers
    are reproduced without ever building the pairs, whatever the key's size.
    ``right_keys`` names the right side's key columns when they differ.
    A right sum is NULL where no pair has a value; for the names in
    ``right_zero_unmatched`` (SQL's ``CASE ... ELSE 0``) a left row without
    partner counts 0, as it does in the joined query.
    """
    rkeys = list(right_keys or keys)
    l_agg = left.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_left_rows"),
        *[F.sum(e).alias(f"_ls_{n}") for n, e in left_sums.items()],
        *[F.max(e).alias(f"_lm_{n}") for n, e in left_maxes.items()],
    )
    r_agg = right.groupBy(*[F.col(rk).alias(k) for rk, k in zip(rkeys, keys)]).agg(
        F.count(F.lit(1)).alias("_right_rows"),
        *[F.sum(e).alias(f"_rs_{n}") for n, e in right_sums.items()],
        *[F.count(e).alias(f"_rc_{n}") for n, e in right_sums.items()],
    )
    joined = l_agg.join(r_agg, list(keys), "left")
    repeat_left = F.coalesce(F.col("_right_rows"), F.lit(1))
    unmatched = F.col("_right_rows").isNull()

    def right_total(n: str) -> Column:
        total = F.sum(F.col(f"_rs_{n}") * F.col("_left_rows"))
        if n not in right_zero_unmatched:
            return total
        valued = F.sum(F.coalesce(F.col(f"_rc_{n}"), F.lit(0)) * F.col("_left_rows")
                       + F.when(unmatched, F.col("_left_rows")).otherwise(F.lit(0)))
        return F.when(valued > 0, F.coalesce(total, F.lit(0)))

    return joined.groupBy(*group).agg(
        *[F.sum(F.col(f"_ls_{n}") * repeat_left).alias(n) for n in left_sums],
        *[right_total(n).alias(n) for n in right_sums],
        *[F.max(F.col(f"_lm_{n}")).alias(n) for n in left_maxes],
    )
